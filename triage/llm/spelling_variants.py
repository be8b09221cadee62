"""Groups spelling variants: each word and the much more frequent word that is one edit away.

To find words one edit apart without comparing all, letters are first mapped to a few
symbols. Two words that differ by one edit then have equal reduced words, or reduced words
that also differ by one edit. So every word lists all reduced words within one edit of its
own and is joined to the words that have one of these; since few symbols stand for all
letters, the lists stay short. The original words of each pair are compared at the end.
Reduced words are never stored: a polynomial hash stands for each, so that a word of any
length takes a number per neighbour.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triage.session import run_folder

RUNS = re.compile("[a-z\xc0-\xff]+")
MIN_CHARS = 5
MIN_COUNT = 3
DOMINANCE = 2
SYMBOLS = 6
THINNED = 97
HELD_WORDS = 200_000
# Odd multipliers of the rolling hash and of the map from letters to symbols.
BASE = 0x9E3779B97F4A7C15
MIX = 0x9E3779B1


def thinned(doc_id: int, run: str) -> str:
    """The run, or for one in 97 of a document's runs the run without one letter.

    A checksum of document and run decides, so that rare variants of a word are made
    alike in every task.
    """
    mark = zlib.crc32(f"{doc_id}:{run}".encode())
    if mark % THINNED:
        return run
    at = mark % len(run)
    return run[:at] + run[at + 1:]


def count_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of words over the texts of a task, handed on whenever many words are held."""
    held: Counter = Counter()

    def counts() -> pa.RecordBatch:
        batch = pa.RecordBatch.from_pydict({"word": pa.array(list(held), pa.string()), "n": pa.array(list(held.values()), pa.int64())})
        held.clear()
        return batch

    for batch in batches:
        for doc_id, text in zip(batch["doc_id"], batch["text"]):
            # Bytes are lower-cased, since this leaves all but A-Z alone.
            runs = Counter(RUNS.findall((text.as_py() or "").encode().lower().decode()))
            for run, n in runs.items():
                if len(run) >= MIN_CHARS:
                    word = thinned(doc_id.as_py(), run)
                    if len(word) >= MIN_CHARS:
                        held[word] += n
            if len(held) > HELD_WORDS:
                yield counts()
    yield counts()


def word_counts(docs: DataFrame, min_count: int = MIN_COUNT) -> DataFrame:
    """(word, n) for the words of at least five letters that occur ``min_count`` times or more.

    Null texts have no words. A null doc_id counts as an id of its own, ``None``.
    """
    counts = docs.select("doc_id", "text").mapInArrow(count_runs, "word string, n long")
    return counts.groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= min_count)


def reduced(words: list[str], symbols: int) -> np.ndarray:
    """Symbols 1 to ``symbols`` for the letters of words of equal length, a row each."""
    codes = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).reshape(len(words), -1)
    return ((codes * np.uint32(MIX)) >> np.uint32(16)) % np.uint32(symbols) + np.uint32(1)


def neighbour_hashes(letters: np.ndarray, symbols: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of reduced words, and of all reduced words within one edit of each, a row per word.

    The hash of a word is the sum of its symbols times powers of ``BASE``, in 64 bits.
    Removing, replacing or inserting a symbol keeps the sum before it and shifts the one
    after it, so each neighbour takes a few operations.
    """
    n, size = letters.shape
    powers = np.full(size + 2, BASE, np.uint64)
    powers[0] = 1
    powers = np.cumprod(powers, dtype=np.uint64)
    terms = letters.astype(np.uint64) * powers[1:size + 1]
    head = np.concatenate([np.zeros((n, 1), np.uint64), np.cumsum(terms, axis=1, dtype=np.uint64)], axis=1)
    own = head[:, -1:]
    # What follows each place, moved up or down by one: the inverse of the odd base undoes a power.
    after = own - head
    earlier, later = after * np.uint64(pow(BASE, -1, 1 << 64)), after * np.uint64(BASE)
    parts = [own, head[:, :-1] + earlier[:, 1:]]
    for symbol in range(1, symbols + 1):
        place = np.uint64(symbol) * powers[1:]
        parts.append(head[:, :-1] + place[:size] + after[:, 1:])
        parts.append(head + place + later)
    return own[:, 0], np.concatenate(parts, axis=1)


def neighbour_rows(symbols: int):
    """An Arrow function from words to (word, n, own, near), with the hashes of all neighbours once each."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            by_length: dict[int, list[tuple[str, int]]] = {}
            for word, n in zip(batch["word"].to_pylist(), batch["n"].to_pylist()):
                by_length.setdefault(len(word), []).append((word, n))
            for rows in by_length.values():
                step = max(1, 200_000 // len(rows[0][0]))
                for at in range(0, len(rows), step):
                    words, counts = zip(*rows[at:at + step])
                    own, near = neighbour_hashes(reduced(list(words), symbols), symbols)
                    near = [np.unique(hashes).view(np.int64) for hashes in near]
                    yield pa.RecordBatch.from_pydict({
                        "word": pa.array(words, pa.string()), "n": pa.array(counts, pa.int64()),
                        "own": pa.array(own.view(np.int64)), "near": pa.array(near, pa.list_(pa.int64()))})

    return run


def near_words(words: DataFrame, symbols: int = SYMBOLS) -> DataFrame:
    """(word, n, other, other_n) for all ordered pairs of words that differ by exactly one edit.

    ``words`` has distinct words and their counts. More symbols give longer lists of
    neighbours and fewer pairs to compare; the result is the same.
    """
    coded = words.mapInArrow(neighbour_rows(symbols), "word string, n long, own long, near array<long>")
    queries = coded.select("word", "n", F.explode("near").alias("own"))
    others = coded.select("own", F.col("word").alias("other"), F.col("n").alias("other_n"))
    edits = F.levenshtein("word", "other", 1)
    # Spark estimates the lists of neighbours from the words, takes them for small, and would broadcast them.
    return queries.join(others.hint("merge"), "own").filter(edits == 1).drop("own")


def follow_forms(forms: DataFrame) -> DataFrame:
    """Add ``root``, the last word that is reached from ``word`` by its forms.

    Every step looks up the root of the root found so far, which doubles the way, and is
    written out, so that a lost executor costs no earlier step. Counts at least double
    from a word to its form, so the ways are short and have an end.
    """
    spark, folder = forms.sparkSession, run_folder(forms.sparkSession, "forms")
    roots = forms.select("word", F.coalesce("form", "word").alias("root"))
    turn = 0
    while True:
        roots.write.parquet(f"{folder}/{turn}")
        roots = spark.read.schema("word string, root string").parquet(f"{folder}/{turn}")
        moving = roots.filter("word != root")
        further = moving.select(F.col("word").alias("root"), F.col("root").alias("further")).hint("merge")
        if moving.join(further, "root", "left_semi").isEmpty():
            return forms.join(roots.hint("merge"), "word")
        roots = roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root"))
        turn += 1


def spelling_forms(words: DataFrame, symbols: int = SYMBOLS) -> DataFrame:
    """word, form, root, n, n_near and form_n of every word of ``words(word, n)``.

    The form is the most frequent word one edit away (of equally frequent ones the first
    in code-point order) if it is at least twice as frequent, else null. An empty table
    gives an empty result.
    """
    spark, folder = words.sparkSession, run_folder(words.sparkSession, "words")
    words.select("word", "n").write.parquet(folder)
    words = spark.read.schema("word string, n long").parquet(folder)
    best = near_words(words, symbols).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("other_n")).alias("less"), "other")).alias("best"))
    found = words.join(best.hint("merge"), "word", "left").withColumn("near_n", -F.col("best.less"))
    much = F.col("near_n") >= DOMINANCE * F.col("n")
    forms = found.select("word", F.when(much, F.col("best.other")).alias("form"), "n",
                         F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(much, F.col("near_n")).alias("form_n"))
    forms.write.parquet(f"{folder}-forms")
    forms = spark.read.schema(forms.schema).parquet(f"{folder}-forms")
    return follow_forms(forms).select("word", "form", "root", "n", "n_near", "form_n")


def document_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spelling variants among the words of all documents."""
    return spelling_forms(word_counts(spark.read.parquet(f"{data_dir}/documents.parquet")))
