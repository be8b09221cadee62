"""Removal of long repeated byte strings, found by the hashes of windows.

Only windows of ``WINDOW`` bytes matter, so suffixes aren't ordered. Shuffling each
window would move a multiple of the corpus; instead windows are dealt out by one digit
after another, and only those that still share all digits go on:

1. the least 24-byte string inside a window, by the order of hashes. Adjacent windows mostly
   have the same one, so a whole run of windows is one row. Runs with the hash of an earlier
   run are repeats throughout; runs whose digit nothing shares are done.
2. a 64-bit hash of the window's bytes, for the first of each kind of run. Windows with
   equal hashes are taken as equal; all but the earliest of a group are removed.

Bytes are not compared, so two different windows with the same hash would count as a repeat.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from triage.session import run_folder

WINDOW = 100
DIGIT = 24
# A run is shuffled as one number, its first start and, in the low bits, its number of windows: at most WINDOW - DIGIT + 1.
RUN_BITS = 7
CHUNK = 1 << 23
BASE = 0x9E3779B97F4A7C15 | 1
BYTE_VALUES = np.random.default_rng(100).integers(1, 1 << 63, 256, np.uint64)


class Hashes:
    """64-bit hashes of any substrings of a byte string, from sums over its prefixes."""

    powers = np.ones(1, np.uint64)
    inverses = np.ones(1, np.uint64)

    def __init__(self, data: np.ndarray):
        if len(self.powers) <= len(data):
            size = 2 * len(data) + 1
            for name, base in (("powers", BASE), ("inverses", pow(BASE, -1, 1 << 64))):
                steps = np.full(size, base, np.uint64)
                steps[0] = 1
                setattr(Hashes, name, np.cumprod(steps))
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(BYTE_VALUES[data] * self.powers[:len(data)])])

    def of(self, start: np.ndarray | slice, end: np.ndarray | slice) -> np.ndarray:
        code = (self.sums[end] - self.sums[start]) * self.inverses[:len(self.sums)][start]
        code ^= code >> np.uint64(32)
        return code * np.uint64(0xD6E8FEB86659FD93)


def sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` adjacent values."""
    span = 1
    while 2 * span <= width:
        values, span = np.minimum(values[:-span], values[span:]), 2 * span
    rest = width - span
    return np.minimum(values[:len(values) - rest], values[rest:]) if rest else values


def window_runs(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows with the same first digit: digit, hash of all the run's bytes, first and last start."""
    hashes = Hashes(data)
    digits = hashes.of(slice(0, len(data) - DIGIT + 1), slice(DIGIT, len(data) + 1))
    # The low bits hold the place, so that the leftmost of equal digits is chosen.
    placed = digits >> np.uint64(24) << np.uint64(24) | np.arange(len(digits), dtype=np.uint64)
    place = (sliding_least(placed, WINDOW - DIGIT + 1) & np.uint64((1 << 24) - 1)).astype(np.int64)
    first = np.flatnonzero(np.r_[True, place[1:] != place[:-1]])
    last = np.r_[first[1:], len(place)] - 1
    at = place[first]
    content = hashes.of(first, last + WINDOW) + ((at - first) * 1000 + last - first).astype(np.uint64) * np.uint64(BASE)
    # 40 bits of a digit tell nearly all apart, and take less room in a shuffle.
    return (digits[at] >> np.uint64(24) << np.uint64(24)).view(np.int64), content.view(np.int64), first, last


def chunks(text: str | None) -> Iterator[tuple[int, np.ndarray]]:
    """Parts of a text's bytes that together hold every window once, with their offsets."""
    data = np.frombuffer((text or "").encode(), np.uint8)
    for at in range(0, len(data) - WINDOW + 1, CHUNK):
        yield at, data[at:at + CHUNK + WINDOW - 1]


def emit_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, 256):
            ids, found = batch.column(0).slice(at, 256), []
            for row, text in enumerate(batch.column(1).slice(at, 256)):
                for offset, data in chunks(text.as_py()):
                    digit, content, first, last = window_runs(data)
                    found.append((np.full(len(first), row), digit, content, (first + offset) << RUN_BITS | last - first + 1))
            if found:
                row, *columns = map(np.concatenate, zip(*found))
                # Equal doc_ids next to a row's end compress together with the start of the next row.
                yield pa.RecordBatch.from_arrays([*map(pa.array, columns), ids.take(pa.array(row))],
                                                 ["digit", "content", "run", "doc_id"])


def emit_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hash and place of every window in the given runs of each document."""
    for batch in batches:
        for row in range(batch.num_rows):
            runs = spans(batch.column(2)[row])
            for offset, data in chunks(batch.column(1)[row].as_py()) if len(runs) else ():
                inside = runs[(runs[:, 0] >= offset) & (runs[:, 0] < offset + CHUNK)] - [offset, 0]
                starts = np.repeat(inside[:, 0] - np.cumsum(inside[:, 1]) + inside[:, 1], inside[:, 1]) + np.arange(inside[:, 1].sum())
                code = Hashes(data).of(starts, starts + WINDOW).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(code), pa.array(starts + offset), batch.column(0).take(pa.array(np.full(len(starts), row)))],
                    ["code", "start", "doc_id"])


def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each document's bytes without the given spans."""
    kind = pa.schema([("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept", pa.binary())])
    for batch in batches:
        for at in range(0, batch.num_rows, 256):
            rows = []
            for row in range(at, min(at + 256, batch.num_rows)):
                data = np.frombuffer((batch.column(1)[row].as_py() or "").encode(), np.uint8)
                gone = spans(batch.column(2)[row])
                edges = np.bincount(gone[:, 0], minlength=len(data) + 1) - np.bincount(gone.sum(axis=1), minlength=len(data) + 1)
                removed = np.cumsum(edges)[:len(data)] > 0
                rows.append({"doc_id": batch.column(0)[row].as_py(), "n_bytes": len(data), "n_removed": int(removed.sum()),
                             "n_spans": int((np.diff(removed.astype(np.int8), prepend=0) == 1).sum()), "kept": data[~removed].tobytes()})
            yield pa.RecordBatch.from_pylist(rows, kind)


def span(start, size) -> F.Column:
    """A place and a length as one number; Spark's strings are shorter than 2^31 bytes."""
    return F.shiftleft(start.cast("long"), 31) + size


def spans(packed: pa.Scalar) -> np.ndarray:
    """The places and lengths in an array of packed spans; none for null."""
    numbers = packed.values.to_numpy(zero_copy_only=False) if packed.is_valid else np.array([], np.int64)
    return np.column_stack([numbers >> 31, numbers & ((1 << 31) - 1)]).astype(np.int64)


def whole_copies(docs: DataFrame) -> DataFrame:
    """The doc_id of every text that equals one with a smaller doc_id and has a window at all.

    Written out, so that Spark knows the size of this short list when it plans the
    joins with it.
    """
    path = run_folder(docs.sparkSession, "copies")
    texts = docs.filter(F.octet_length("text") >= WINDOW).select("doc_id", F.sha2("text", 256).alias("digest"))
    first = texts.groupBy("digest").agg(F.min("doc_id").alias("first"), F.count("*").alias("copies")).filter("copies > 1")
    texts.join(first, "digest").filter("doc_id > first").select("doc_id").write.parquet(path)
    return docs.sparkSession.read.schema("doc_id long").parquet(path)


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Texts as UTF-8 without any byte inside a 100-byte string that also starts earlier.

    Earlier is in a document with a smaller doc_id, or further left in the same one.
    Returns doc_id, n_bytes, n_removed, n_spans and ``kept``, the remaining bytes,
    which may begin or end inside a character. A null text is empty. Rows with equal
    doc_id and text don't count as repeats of each other.
    """
    copies = whole_copies(docs)
    all_gone = docs.select("doc_id", F.octet_length("text").cast("long").alias("n_bytes")).join(copies, "doc_id").select(
        "doc_id", "n_bytes", F.col("n_bytes").alias("n_removed"), F.lit(1).cast("long").alias("n_spans"), F.lit(b"").alias("kept"))
    docs = docs.select("doc_id", "text").join(copies, "doc_id", "left_anti")
    runs = docs.mapInArrow(emit_runs, "digit long, content long, run long, doc_id long").repartition("digit")
    kinds = W.partitionBy("digit")
    same = W.partitionBy("digit", "content").orderBy("doc_id", "run")
    first, count = F.shiftright("run", RUN_BITS), F.col("run").bitwiseAND((1 << RUN_BITS) - 1)
    runs = runs.withColumn("turn", F.rank().over(same)).withColumn(
        "shared", F.min("content").over(kinds) != F.max("content").over(kinds))
    whole = runs.filter("turn > 1").select("doc_id", span(first, count + WINDOW - 1).alias("span"))
    open_runs = runs.filter("turn = 1 and shared").groupBy("doc_id").agg(
        F.collect_list(span(first, count)).alias("runs"))
    # Both joins deal out the texts in the same way, so that Spark shuffles them once.
    windows = docs.join(open_runs, "doc_id", "left").mapInArrow(emit_windows, "code long, start long, doc_id long")
    windows = windows.withColumn("turn", F.rank().over(W.partitionBy("code").orderBy("doc_id", "start")))
    single = windows.filter("turn > 1").select("doc_id", span(F.col("start"), F.lit(WINDOW)).alias("span"))
    gone = whole.unionByName(single).groupBy("doc_id").agg(F.collect_list("span").alias("spans"))
    rest = docs.join(gone, "doc_id", "left").mapInArrow(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
    return rest.unionByName(all_gone)


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats earlier text, and a digest of the rest."""
    found = remove_repeats(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
