"""Removal of lines that stand, almost unchanged, in several places.

Near-equal lines are found by an edit-distance join over segments. A line is cut
into one segment more than the edits allowed, so at least one segment of it stands
unchanged in any near-equal line, at a place that their lengths narrow down. Lines
are therefore indexed by their segments and by the substrings that may equal a
segment of a line up to ``EDITS`` characters shorter; lines that share a key are
compared by their edit distance. Only lines with equal numbers can be near-equal: readings,
dates and prices that differ are different data. Lines under ``MIN_CHARS``, which two edits can turn
into quite different ones, repeat only if they are equal. All of it is built-in column
functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from triage.session import run_folder

EDITS = 2
MIN_CHARS = 30
SHORT_REPEATS = 10  # short lines may repeat by chance; longer ones repeat from the second place on
BROADCAST_KEYS = 2_000_000  # 16 MB of keys
TALLIED = "eaoitnrs"  # frequent letters, whose counts tell most different lines apart


def text_lines(docs: DataFrame) -> DataFrame:
    """A row per line that isn't blank: doc_id, line_no from 0, line and its 64-bit hash ``id``."""
    lines = docs.select("doc_id", F.posexplode(F.split("text", "\n", -1)).alias("line_no", "line"))
    return lines.filter(F.trim("line") != "").withColumn("id", F.xxhash64("line"))


def numbers(line: Column) -> Column:
    """The numbers of a line in order."""
    return F.trim(F.regexp_replace(line, r"\P{Nd}+", " "))


def segment_keys(line: Column, length: Column, scope: Column, edits: int = EDITS) -> Column:
    """Hashes of the substrings that a line of ``length`` shares with any line within ``edits``, together with its ``scope``.

    For a shorter line of ``size`` characters, the i-th segment may have moved right
    by no more than the edits before it, and by no less than what the edits after it
    leave of the difference in length.
    """
    parts, keys = edits + 1, []
    for less in range(edits + 1):
        size = length - less
        for i in range(parts):
            start, end = F.floor(size * i / parts), F.floor(size * (i + 1) / parts)
            for shift in range(-edits, edits + 1):
                if abs(shift) <= i and abs(shift - less) <= edits - i:
                    keys.append(F.xxhash64(scope, F.lit(i), size, F.substring(line, start + 1 + shift, end - start)))
    return F.array(*keys)


def line_keys(lines: DataFrame, edits: int = EDITS) -> DataFrame:
    """id and key: a row per segment key of each line, whose scope is its numbers."""
    # Length and scope are columns of their own, as Spark would work them out again for each key inside ``explode``.
    measured = lines.select("id", "line", F.length("line").alias("length"), F.xxhash64(numbers(F.col("line"))).alias("scope"))
    return measured.select("id", F.explode(segment_keys(F.col("line"), F.col("length"), F.col("scope"), edits)).alias("key"))


def tallies(line: Column) -> Column:
    """How often each of the ``TALLIED`` letters stands in a line."""
    return F.array(*(F.length(line) - F.length(F.replace(line, F.lit(letter))) for letter in TALLIED))


def may_be_near(tallied: Column, other: Column, edits: int = EDITS) -> Column:
    """False only if two lines with these ``tallies`` lie more than ``edits`` apart, as each edit changes at most two counts by one."""
    return sum(F.abs(tallied[i] - other[i]) for i in range(len(TALLIED))) <= 2 * edits


def near_equal(lines: DataFrame, folder: str, edits: int = EDITS) -> DataFrame:
    """Pairs (id, other) of different lines with equal numbers within ``edits``, each in both directions."""
    keys = line_keys(lines, edits)
    # Keys are shuffled once and without the lines, since most belong to a single line and are of no use.
    sharing = Window.partitionBy("key")
    shared = keys.withColumn("low", F.min("id").over(sharing)).withColumn("high", F.max("id").over(sharing)).filter("low < high")
    shared.select("key", "id").distinct().write.parquet(f"{folder}/keys")
    shared = lines.sparkSession.read.parquet(f"{folder}/keys")
    ids = shared.select("id").distinct()
    if ids.count() <= BROADCAST_KEYS:
        ids = F.broadcast(ids)
    texts = lines.join(ids, "id", "left_semi").groupBy("id").agg(F.any_value("line").alias("line"))
    members = shared.join(texts.withColumn("tallied", tallies(F.col("line"))), "id")
    other = members.select("key", F.col("id").alias("other"), F.col("line").alias("other_line"), F.col("tallied").alias("other_tallied"))
    # Counts are compared first, since most lines that share a key are far apart and edit distances take long.
    pairs = members.join(other, "key").filter(
        (F.col("id") < F.col("other")) & may_be_near(F.col("tallied"), F.col("other_tallied"), edits)
        & (F.levenshtein("line", "other_line", edits) >= 0)).select("id", "other").distinct()
    return pairs.select(F.explode(F.array(F.struct("id", "other"), F.struct(
        F.col("other").alias("id"), F.col("id").alias("other")))).alias("pair")).select("pair.*")


def repeated_lines(lines: DataFrame, folder: str, edits: int = EDITS, short_repeats: int = SHORT_REPEATS) -> DataFrame:
    """Lines that stand in several places: id, and the first place.

    Several are two for lines of at least ``MIN_CHARS``, near-equal ones included, and
    ``short_repeats`` for shorter ones.
    """
    place = F.struct("doc_id", "line_no")
    counted = lines.groupBy("id").agg(
        F.min(place).alias("first"), F.count("*").alias("copies"), F.max(F.length("line")).alias("size"))
    near = near_equal(lines.filter(F.length("line") >= MIN_CHARS), folder, edits)
    near = near.join(counted.withColumnRenamed("id", "other"), "other")
    family = counted.unionByName(near.select("id", "first", "copies", "size")).groupBy("id").agg(
        F.min("first").alias("first"), F.sum("copies").alias("copies"), F.max("size").alias("size"))
    return family.filter(F.col("copies") >= F.when(F.col("size") < MIN_CHARS, short_repeats).otherwise(2)).select("id", "first")


def whole_copies(docs: DataFrame, folder: str) -> DataFrame:
    """doc_id of every text that equals one with a smaller doc_id, and the smallest such doc_id as ``original``."""
    texts = docs.select("doc_id", F.sha2("text", 256).alias("digest"))
    first = texts.groupBy("digest").agg(F.min("doc_id").alias("original"), F.count("*").alias("copies"))
    copies = texts.join(first.filter("copies > 1"), "digest").filter("doc_id > original")
    copies.groupBy("doc_id").agg(F.min("original").alias("original")).write.parquet(f"{folder}/copies")
    copies = docs.sparkSession.read.parquet(f"{folder}/copies")
    return F.broadcast(copies) if copies.count() <= BROADCAST_KEYS else copies


def remove_repeated_lines(docs: DataFrame, edits: int = EDITS, short_repeats: int = SHORT_REPEATS) -> DataFrame:
    """``docs`` without repeated lines in ``text``; all rows and other columns stay.

    A line goes if it and its near-equals (up to ``edits`` characters inserted,
    deleted or replaced, all numbers equal) stand in more than one place and this is not the first of them
    by doc_id and line. Lines under 30 characters have no near-equals and go only if they
    stand in at least ``short_repeats`` places; blank lines, which part paragraphs, stay. Documents with equal texts count as one
    and lose the same lines, so they stay equal, to be judged as a whole by document-level
    deduplication. A null text stays null. Of rows with the same doc_id, each is cut by
    its own lines only if their texts are equal.
    """
    spark, folder = docs.sparkSession, run_folder(docs.sparkSession, "lines")
    copies = whole_copies(docs, folder)
    lines = text_lines(docs.join(copies, "doc_id", "left_anti"))
    repeated_lines(lines, folder, edits, short_repeats).write.parquet(f"{folder}/repeated")
    repeated = spark.read.parquet(f"{folder}/repeated")
    gone = (lines.select("doc_id", "line_no", "id").join(repeated, "id")
            .filter(F.struct("doc_id", "line_no") > F.col("first"))
            .groupBy("doc_id").agg(F.collect_set("line_no").alias("gone")))
    gone.write.parquet(f"{folder}/gone")
    gone = spark.read.parquet(f"{folder}/gone")
    gone = gone.unionByName(gone.withColumnRenamed("doc_id", "original").join(copies, "original").select("doc_id", "gone"))
    rows = docs.select("doc_id", F.struct(*docs.columns).alias("doc")).join(gone, "doc_id", "left")
    text = F.col("doc.text")
    kept = F.filter(F.split(text, "\n", -1), lambda line, at: ~F.array_contains("gone", at))
    cut = F.when(F.col("gone").isNotNull(), F.array_join(kept, "\n")).otherwise(text)
    return rows.select(F.col("doc").withField("text", cut).alias("doc")).select("doc.*")


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without the lines that stand earlier."""
    return remove_repeated_lines(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"))
