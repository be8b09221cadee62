"""Benchmark decontamination with suffix arrays over shards of the corpus.

Every shard of documents gets an array of its word suffixes, sorted by their
first words. Each suffix of a benchmark text is then looked up in it by binary
search, which finds all places of the shard where the same words stand. Adjacent
places are joined to the longest verbatim matches. Suffixes that begin with three
words found nowhere in the benchmark can match nothing and are left out of the
array, which keeps it small.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from triage.llm.columns import per_slice

WINDOW_WORDS = 13
SHARD_ROWS = 2048
BLOCK_BYTES = 16_000_000
# Lower-cases A-Z and keeps a-z, 0-9 and all non-ASCII bytes; the rest separates words.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32
                   for b in range(256))
MATCHES = "struct<n_words:long,matches:array<struct<item_id:string,start:long,words:long>>>"


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(WORD_BYTES).split()


class BenchmarkSuffixes:
    """The suffixes of a block of benchmark texts, ready to be looked up in shards.

    A match has at least ``window`` words, or all words of a shorter item. Items
    without words match nothing.
    """

    def __init__(self, items: list[tuple[str, str | None]], window: int = WINDOW_WORDS):
        texts = [(item, words) for item, text in items if (words := words_of(text))]
        self.window = window
        self.names = [item for item, _ in texts]
        self.vocabulary = {w: i for i, w in enumerate(sorted({w for _, words in texts for w in words}), 1)}
        self.lead = min([3, *(len(words) for _, words in texts)])
        keys, owner, offset, size = [], [], [], []
        for number, (_, words) in enumerate(texts):
            ids = self.ids(words)
            length = min(window, len(ids))
            for start in range(len(ids) - length + 1):
                keys.append(ids[start:start + length].astype(">i4").tobytes())
                owner.append(number)
                offset.append(start)
                size.append(length)
        self.owner, self.offset, self.size = (np.array(x, np.int64) for x in (owner, offset, size))
        # A shorter item matches every suffix between its words padded with the least and the greatest id.
        self.low = np.array([k.ljust(4 * window, b"\0") for k in keys], f"S{4 * window}")
        self.high = np.array([k.ljust(4 * window, b"\xff") for k in keys], f"S{4 * window}")
        starts = [np.frombuffer(k[:4 * self.lead], ">i4").astype(np.int32) for k in keys]
        self.leads = np.unique(self.lead_codes(np.concatenate(starts))[::self.lead]) if keys else np.array([], np.int64)

    def ids(self, words: list[bytes]) -> np.ndarray:
        """A number for each word by alphabet; 0 for words of no item."""
        return np.fromiter(map(self.vocabulary.get, words, repeat(0)), np.int32, len(words))

    def lead_codes(self, ids: np.ndarray) -> np.ndarray:
        """A hash of the ``lead`` words that begin at each place."""
        padded = np.append(ids, np.zeros(self.lead - 1, np.int32)).astype(np.int64)
        code = np.zeros(len(ids), np.int64)
        for i in range(self.lead):
            code = (code + padded[i:i + len(ids)]) * 0x2545F4914F6CDD1D
        return code

    def search(self, texts: list[str | None]) -> list[dict]:
        """The word count and the longest matches of each text of a shard."""
        parts = [self.ids(words_of(text)) for text in texts]
        counts = [len(p) for p in parts]
        gap = np.zeros(self.window, np.int32)  # no match runs from one text into the next
        begins = np.cumsum([0, *(n + self.window for n in counts[:-1])])
        tokens = np.concatenate([x for p in parts for x in (p, gap)])
        found = [{"n_words": n, "matches": []} for n in counts]
        for text, item, start, words in self.matches(tokens, begins):
            found[text]["matches"].append({"item_id": self.names[item], "start": start, "words": words})
        return found

    def matches(self, tokens: np.ndarray, begins: np.ndarray) -> list[tuple[int, int, int, int]]:
        """Text, item, first word and length of each longest match, from the suffix array of ``tokens``."""
        suffixes = np.flatnonzero(np.isin(self.lead_codes(tokens), self.leads))
        suffixes = suffixes[(tokens[suffixes] > 0) & (suffixes <= len(tokens) - self.window)]
        if not len(suffixes):
            return []
        views = np.lib.stride_tricks.sliding_window_view(tokens, self.window)[suffixes].astype(">i4")
        keys = np.ascontiguousarray(views).view(f"S{4 * self.window}").ravel()
        order = np.argsort(keys, kind="stable")
        keys, suffixes = keys[order], suffixes[order]
        first, last = np.searchsorted(keys, self.low), np.searchsorted(keys, self.high, side="right")
        hits = last - first
        query = np.repeat(np.arange(len(hits)), hits)
        place = suffixes[np.arange(hits.sum()) - np.repeat(np.cumsum(hits) - hits, hits) + first[query]]
        if not len(place):
            return []
        # Hits of one item on one diagonal at adjacent places belong to the same match.
        item, diagonal, size = self.owner[query], place - self.offset[query], self.size[query]
        order = np.lexsort((place, diagonal, item))
        item, diagonal, place, size = item[order], diagonal[order], place[order], size[order]
        new = np.r_[True, (np.diff(item) != 0) | (np.diff(diagonal) != 0) | (np.diff(place) != 1)]
        heads, tails = np.flatnonzero(new), np.r_[np.flatnonzero(new)[1:], len(new)] - 1
        text = np.searchsorted(begins, place[heads], side="right") - 1
        words = place[tails] + size[tails] - place[heads]
        return list(zip(text.tolist(), item[heads].tolist(), (place[heads] - begins[text]).tolist(), words.tolist()))


def benchmark_blocks(benchmark: DataFrame, block_bytes: int = BLOCK_BYTES) -> list[list[tuple[str, str | None]]]:
    """The items as driver-side blocks of about ``block_bytes``, each small enough to broadcast."""
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    count = -(-size // block_bytes) or 1
    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(count))
    return [[tuple(row) for row in items.filter(block == n).toLocalIterator()] for n in range(count)]


def find_matches(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """``docs`` with a struct column ``found``: n_words, n_hit and the longest matches.

    n_hit counts the words of a document inside any match. A null text has no
    words. A benchmark beyond one block is searched block by block.
    """
    spark, found = docs.sparkSession, []
    for items in benchmark_blocks(benchmark):
        suffixes = spark.sparkContext.broadcast(BenchmarkSuffixes(items, window))
        found.append(per_slice(lambda s=suffixes: s.value.search, MATCHES, SHARD_ROWS)("text"))
    rows = docs.withColumn("found", F.array(*found))
    matches = F.flatten("found.matches")
    return rows.withColumn("found", F.struct(
        F.col("found")[0]["n_words"].alias("n_words"), covered_words(matches).alias("n_hit"), matches.alias("matches")))


def covered_words(matches: Column) -> Column:
    """How many words lie in at least one of the matches."""
    spans = F.array_sort(F.transform(matches, lambda m: F.struct(m["start"].alias("a"), (m["start"] + m["words"]).alias("b"))))
    start = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("end"))
    return F.aggregate(spans, start, lambda done, s: F.struct(
        (done["n"] + F.greatest(F.lit(0), s["b"] - F.greatest(done["end"], s["a"]))).alias("n"),
        F.greatest(done["end"], s["b"]).alias("end")), lambda done: done["n"])


def contaminated(found: Column) -> Column:
    """Whether at least a twentieth of a document's words stand in the benchmark."""
    return (found["n_hit"] > 0) & (20 * found["n_hit"] >= found["n_words"])


def remove_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that are not contaminated, with their columns unchanged."""
    rows = find_matches(docs.select(F.struct(*docs.columns).alias("doc"), "text"), benchmark)
    return rows.filter(~contaminated(F.col("found"))).select("doc.*")


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document stand in benchmark items, and in which."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    rows = find_matches(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    items = F.array_sort(F.array_distinct("found.matches.item_id"))
    return rows.select(
        "doc_id", "found.n_words", "found.n_hit", F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
        contaminated(F.col("found")).alias("contaminated"))
