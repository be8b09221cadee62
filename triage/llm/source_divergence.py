"""Audits how the sources of a corpus differ in their terms, language by language.

Texts are factored into chunks between white space. A first pass counts the documents of
each chunk, and each chunk that occurs anywhere is split into terms only once. This shows
which terms can be frequent enough to be kept. A second pass counts only the chunks that
have such a term, by source, and their terms are joined back to them.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from triage.session import run_folder

TERM = r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+"
MIN_DOCUMENTS = 30
PRIOR = 5
SCALE = 1_000_000_000
TOP_TERMS = 50
TERMS_AT_ONCE = 512
HELD_CHUNKS = 1_000_000
# Chunks that the second pass counts are marked by checksum, in so many places.
MARKS = 1 << 23
CHUNKS_AT_ONCE = 1_000_000


def chunks_of(text: str) -> list[bytes]:
    """The chunks between ASCII white space, with A-Z in lower case; other spaces are parts of terms."""
    return text.encode().lower().split()


def count_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(lang, chunk, docs), handed on whenever many chunks are held."""
    held: dict[str, Counter] = {}

    def rows() -> pa.RecordBatch:
        flat = [(lang, chunk.decode(), n) for lang, chunks in held.items() for chunk, n in chunks.items()]
        held.clear()
        return record_batch(flat, {"lang": pa.string(), "chunk": pa.string(), "docs": pa.int64()})

    for batch in batches:
        for lang, text in zip(batch["lang"], batch["text"]):
            held.setdefault(lang.as_py(), Counter()).update(set(chunks_of(text.as_py())))
            if sum(map(len, held.values())) > HELD_CHUNKS:
                yield rows()
    yield rows()


def count_marked(marks: Broadcast):
    """An Arrow function from (lang, source, text) to (lang, source, chunk, n) for chunks with a mark."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marked, held = marks.value, {}

        def rows() -> pa.RecordBatch:
            flat = [(*group, chunk.decode(), n) for group, chunks in held.items() for chunk, n in chunks.items()
                    if marked[crc32(chunk) % MARKS]]
            held.clear()
            return record_batch(flat, {"lang": pa.string(), "source": pa.string(), "chunk": pa.string(), "n": pa.int64()})

        for batch in batches:
            for lang, source, text in zip(batch["lang"], batch["source"], batch["text"]):
                held.setdefault((lang.as_py(), source.as_py()), Counter()).update(chunks_of(text.as_py()))
                if sum(map(len, held.values())) > HELD_CHUNKS:
                    yield rows()
        yield rows()

    return run


def find_chunks(wanted: Broadcast):
    """An Arrow function from (lang, text) to (lang, chunk, doc), a row per document and wanted chunk in it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc = TaskContext.get().partitionId() << 40
        for batch in batches:
            rows = []
            for lang, text in zip(batch["lang"], batch["text"]):
                doc += 1
                rows += [(lang.as_py(), chunk.decode(), doc) for chunk in wanted.value.intersection(chunks_of(text.as_py()))]
            yield record_batch(rows, {"lang": pa.string(), "chunk": pa.string(), "doc": pa.int64()})

    return run


def told_apart(docs: DataFrame, live: DataFrame, min_documents: int) -> DataFrame:
    """(lang, term) for the terms of ``live`` that are frequent enough when documents with several of their chunks count once.

    The chunks to look for are broadcast in blocks of bounded size, one pass each. All chunks
    of a term are in the same block.
    """
    spark, kept = docs.sparkSession, live.select("lang", "term").limit(0)
    blocks = -(-live.count() // CHUNKS_AT_ONCE)
    for block in range(blocks):
        part = live.filter(F.pmod(F.xxhash64("term"), F.lit(blocks)) == block)
        chunks = part.select("chunk").distinct().toArrow()["chunk"].to_pylist()
        wanted = spark.sparkContext.broadcast(frozenset(chunk.encode() for chunk in chunks))
        found = docs.select("lang", "text").mapInArrow(find_chunks(wanted), "lang string, chunk string, doc long")
        counts = found.join(part, ["lang", "chunk"]).select("lang", "term", "doc").distinct().groupBy("lang", "term").count()
        kept = kept.unionByName(counts.filter(F.col("count") >= min_documents).select("lang", "term"))
    return kept


def record_batch(rows: list[tuple], kinds: dict[str, pa.DataType]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else ([] for _ in kinds)
    return pa.RecordBatch.from_arrays([pa.array(values, kind) for values, kind in zip(columns, kinds.values())], list(kinds))


def stored(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def term_counts(docs: DataFrame, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """(lang, source, term, n) for the terms in at least ``min_documents`` documents of a language.

    ``docs`` has lang, source and text without nulls; each row is a document.
    """
    spark, folder = docs.sparkSession, run_folder(docs.sparkSession, "chunks")
    # Partitioned by chunk, the counts of all languages meet where the chunk is split into terms.
    chunks = (docs.select("lang", "text").mapInArrow(count_documents, "lang string, chunk string, docs long")
              .repartition("chunk").groupBy("chunk", "lang").agg(F.sum("docs").alias("docs"))
              .groupBy("chunk").agg(F.collect_list(F.struct("lang", "docs")).alias("langs")))
    terms = F.regexp_extract_all("chunk", F.lit(TERM), F.lit(0))
    # A chunk may hold a term several times.
    split = (chunks.select("langs", "chunk", F.explode(terms).alias("term")).select("chunk", "term", F.inline("langs"))
             .groupBy("chunk", "lang", "term").agg(F.first("docs").alias("docs"), F.count("*").alias("times")))
    split = stored(split, f"{folder}/terms")

    # A term is in no fewer documents than each of its chunks, and in no more than all of them together.
    possible = split.groupBy("lang", "term").agg(F.sum("docs").alias("most"), F.max("docs").alias("least")).filter(
        F.col("most") >= min_documents).select("lang", "term", (F.col("least") >= min_documents).alias("sure"))
    live = stored(split.drop("docs").join(possible, ["lang", "term"]), f"{folder}/live")
    places = live.select((F.crc32("chunk") % MARKS).alias("place")).distinct().toArrow()["place"].to_numpy()
    marks = np.zeros(MARKS, np.uint8)
    marks[places] = 1
    counted = docs.select("lang", "source", "text").mapInArrow(
        count_marked(spark.sparkContext.broadcast(marks.tobytes())), "lang string, source string, chunk string, n long")
    kept = possible.filter("sure").select("lang", "term").unionByName(told_apart(docs, live.filter("not sure"), min_documents))
    return (counted.join(live, ["lang", "chunk"]).groupBy("lang", "source", "term")
            .agg(F.sum(F.col("n") * F.col("times")).alias("n")).join(kept, ["lang", "term"]))


def share(count: Column, total: Column, n_terms: Column) -> Column:
    """The smoothed share of a term in billionths, plus one; exact for any counts."""
    part = (count + PRIOR).cast("decimal(20,0)") * F.lit(SCALE).cast("decimal(10,0)")
    return F.call_function("div", part, (total + PRIOR * n_terms).cast("decimal(30,0)")) + 1


def divergences(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, top: int = TOP_TERMS) -> DataFrame:
    """How each source differs from the other sources of its language, and by which terms.

    Columns lang, source, part, item, value and rank. Part ``pair`` lists every other source
    of the language with the sum of the differences of all terms' shares; part ``term`` the
    ``top`` terms that are more common in the source than in the language. Nulls in text,
    lang and source count as empty. A source without terms still is compared; an empty table
    gives an empty result.
    """
    spark, folder = docs.sparkSession, run_folder(docs.sparkSession, "shares")
    docs = docs.select(*(F.coalesce(F.col(name), F.lit("")).alias(name) for name in ["lang", "source", "text"]))
    term_counts(docs, min_documents).write.parquet(f"{folder}/counts")
    counts = spark.read.schema("lang string, term string, source string, n long").parquet(f"{folder}/counts")
    whole = counts.groupBy("lang", "term").agg(F.sum("n").alias("lang_n"))
    langs = whole.groupBy("lang").agg(F.sum("lang_n").alias("lang_total"), F.count("*").alias("n_terms"))
    totals = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = (docs.select("lang", "source").distinct().join(langs, "lang", "left").join(totals, ["lang", "source"], "left")
              .fillna(0, ["lang_total", "n_terms", "total"]))
    groups.write.parquet(f"{folder}/groups")
    groups = spark.read.schema(groups.schema).parquet(f"{folder}/groups")
    return pair_ranks(whole, counts, groups).unionByName(term_ranks(whole, counts, groups, top)).select(
        "lang", "source", "part", "item", "value", "rank")


def ranked(rows: DataFrame, part: str) -> DataFrame:
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return rows.withColumn("rank", F.row_number().over(order)).withColumn("part", F.lit(part))


def term_ranks(whole: DataFrame, counts: DataFrame, groups: DataFrame, top: int) -> DataFrame:
    """The terms by which each source exceeds its language most."""
    own = share(F.col("n"), F.col("total"), F.col("n_terms"))
    common = share(F.col("lang_n"), F.col("lang_total"), F.col("n_terms"))
    rows = counts.join(whole, ["lang", "term"]).join(groups, ["lang", "source"]).select(
        "lang", "source", F.col("term").alias("item"), (own - common).alias("value"))
    return ranked(rows.filter("value > 0"), "term").filter(F.col("rank") <= top)


def pair_ranks(whole: DataFrame, counts: DataFrame, groups: DataFrame) -> DataFrame:
    """The other sources of each source's language by distance.

    A language's terms are dealt into blocks. Each source has one array of shares a block,
    so pairs of sources are formed once a block and not once a term.
    """
    n_blocks = F.greatest(F.lit(1), F.ceil(F.col("n_terms") / TERMS_AT_ONCE)).cast("int")
    blocks = groups.select("*", F.explode(F.sequence(F.lit(0), n_blocks - 1)).alias("block"))
    sizes = groups.select("lang", n_blocks.alias("n_blocks")).distinct()
    dealt = whole.join(sizes, "lang").select("lang", "term", F.pmod(F.xxhash64("term"), "n_blocks").cast("int").alias("block"))
    dense = blocks.join(dealt, ["lang", "block"], "left").join(counts, ["lang", "source", "term"], "left")
    value = share(F.coalesce("n", F.lit(0)), F.col("total"), F.col("n_terms"))
    arrays = dense.groupBy("lang", "block", "source").agg(
        F.sort_array(F.collect_list(F.when(F.col("term").isNotNull(), F.struct("term", value.alias("share"))))).alias("terms"))
    arrays = arrays.select("lang", "block", "source", F.col("terms.share").alias("shares"))
    folder = run_folder(arrays.sparkSession, "blocks")
    arrays.write.parquet(folder)
    arrays = arrays.sparkSession.read.schema(arrays.schema).parquet(folder)
    others = arrays.select("lang", "block", F.col("source").alias("item"), F.col("shares").alias("other_shares"))
    apart = F.aggregate(F.zip_with("shares", "other_shares", lambda a, b: F.abs(a - b)), F.lit(0).cast("long"), lambda a, b: a + b)
    pairs = arrays.join(others, ["lang", "block"]).filter("source != item").select("lang", "source", "item", apart.alias("value"))
    return ranked(pairs.groupBy("lang", "source", "item").agg(F.sum("value").alias("value")), "pair")


def document_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Differences between the sources of all documents."""
    return divergences(spark.read.parquet(f"{data_dir}/documents.parquet"))
