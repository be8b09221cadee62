"""Quality rules as a short-circuit cascade, ordered by rejections per cost.

Each rule is first timed on a random sample of the documents. The cascade then
tries the rules in order of rejected documents per second and stops at the first
that rejects, so that most bad documents never reach the costly rules. The order
changes only the cost: a document is kept if no rule rejects it.
"""

from __future__ import annotations

import time
from collections import Counter
from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triage.llm.columns import per_value

SAMPLE_ROWS = 2000
SPACES = " \t\n\r\x0b\x0c"
SYMBOLS = "#*$%&|<>"
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


class TextMeasures:
    """Measures of one text, each computed when a rule first asks for it.

    Words are runs of characters other than the six ASCII spaces. A null text
    counts as an empty one.
    """

    def __init__(self, text: str | None):
        self.text = text or ""

    @cached_property
    def words(self) -> list[bytes]:
        return self.text.encode().split()

    @cached_property
    def n_words(self) -> int:
        return len(self.words)

    @cached_property
    def word_chars(self) -> int:
        return len(self.text) - sum(map(self.text.count, SPACES))

    @cached_property
    def n_symbols(self) -> int:
        return sum(map(self.text.count, SYMBOLS))

    @cached_property
    def lines(self) -> list[str]:
        return [line for line in self.text.split("\n") if line.strip(SPACES)]

    @cached_property
    def n_dup_lines(self) -> int:
        return len(self.lines) - len(set(self.lines))

    @cached_property
    def n_repeat_words(self) -> int:
        """Words inside 3-word windows that occur at least twice, first ones included."""
        windows = list(zip(self.words, self.words[1:], self.words[2:]))
        counts = Counter(windows)
        if len(counts) == len(windows):
            return 0
        covered = end = 0
        for start, window in enumerate(windows):
            if counts[window] > 1:
                covered += start + 3 - max(start, end)
                end = start + 3
        return covered


# Name: whether the rule rejects a text.
RULES: dict[str, Callable[[TextMeasures], bool]] = {
    "few_words": lambda m: m.n_words < 50,
    "repeated_windows": lambda m: 100 * m.n_repeat_words > 50 * m.n_words,
    "symbols": lambda m: 10 * m.n_symbols > m.n_words,
    "duplicate_lines": lambda m: m.n_dup_lines > 3 and 10 * m.n_dup_lines > 3 * len(m.lines),
    "word_length": lambda m: not 2 * m.n_words <= m.word_chars <= 15 * m.n_words,
}


def ordered_rules(docs: DataFrame, rules: dict[str, Callable] = RULES, sample_rows: int = SAMPLE_ROWS) -> list[str]:
    """Rule names by falling rejections per second, measured on about ``sample_rows`` random rows."""
    total = docs.count()

    def timed(text: str | None) -> list[dict]:
        found = []
        for name, rejects in rules.items():
            measures, began = TextMeasures(text), time.perf_counter_ns()
            rejected = rejects(measures)
            found.append({"name": name, "cost": time.perf_counter_ns() - began, "rejected": int(rejected)})
        return found

    measure = per_value(lambda: timed, "array<struct<name:string,cost:long,rejected:int>>")
    sample = docs.select("text").sample(min(1.0, sample_rows / max(total, 1)), seed=7)
    stats = (sample.select(F.explode(measure("text")).alias("r"))
             .groupBy("r.name").agg(F.sum("r.rejected").alias("rejected"), F.sum("r.cost").alias("cost")).collect())
    gain = {row["name"]: (row["rejected"] / max(row["cost"], 1), -row["cost"]) for row in stats}
    return sorted(rules, key=lambda name: gain.get(name, (0, 0)), reverse=True)


def judge(docs: DataFrame, rules: dict[str, Callable] = RULES, measures: bool = False) -> DataFrame:
    """``docs`` with a struct column ``quality``: rejected_by is null for documents to keep.

    Where several rules reject a text, rejected_by names the one that was tried
    first. With ``measures``, the struct also holds all measures of every text.
    """
    order = ordered_rules(docs, rules)

    def verdict(text: str | None) -> dict:
        found = TextMeasures(text)
        rejected = next((name for name in order if rules[name](found)), None)
        return {"rejected_by": rejected} | ({k: getattr(found, k) for k in MEASURES} if measures else {})

    fields = ["rejected_by:string", *(f"{k}:long" for k in MEASURES if measures)]
    return docs.withColumn("quality", per_value(lambda: verdict, f"struct<{','.join(fields)}>")("text"))


def keep_good(docs: DataFrame, rules: dict[str, Callable] = RULES) -> DataFrame:
    """The documents that no rule rejects, with their columns unchanged."""
    # Judging only the text keeps a column named like the verdict out of its way.
    judged = judge(docs.select(F.struct(*docs.columns).alias("doc"), "text"), rules)
    return judged.filter(F.col("quality.rejected_by").isNull()).select("doc.*")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures of every document and whether the rules keep it."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    found = judge(docs, measures=True).select("doc_id", "quality.*")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return found.select("doc_id", *MEASURES, failed.alias("base_failed"), F.col("rejected_by").isNull().alias("kept"))
