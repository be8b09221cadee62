"""Profile of a labelled table: label frequency and message-length mix.

Every aggregate here is a single pass with map-side partial aggregation over
a handful of groups (six length bins or one row), so the shuffles carry a few
rows per task whatever the table size. Results have at most 6 x labels rows;
the windows that rank or share them run over those small results only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from triage.functions import text
from triage.functions.display import percent_half_even


def _c(name: str):
    return F.col(f"`{name}`")


def with_bins(labelled: DataFrame, closed: str = "right") -> DataFrame:
    """Add word_count and bin_order (null for messages without tokens)."""
    wc = text.word_count(F.col("message"))
    return labelled.withColumn("word_count", wc).withColumn(
        "bin_order", text.bin_order(F.col("word_count"), closed))


def bin_domain(spark: SparkSession) -> DataFrame:
    """The six bins: bin_order 1..6 and their names."""
    rows = [(i + 1, b) for i, b in enumerate(text.BIN_LABELS)]
    return spark.createDataFrame(rows, "bin_order int, word_count_bin string")


def bin_counts(labelled: DataFrame, names: list[str]) -> DataFrame:
    """Rows and rows valued 1 for each label, per length bin and for messages without tokens.

    One pass over the table gives these at most seven rows. They are fetched and
    returned as a local table, so that everything derived from them reads no more data.
    """
    rows = with_bins(labelled).groupBy("bin_order").agg(
        F.count(F.lit(1)).alias("rows"), F.array(*[F.count_if(_c(n) == 1) for n in names]).alias("ones"))
    return labelled.sparkSession.createDataFrame(rows.collect(), "bin_order int, rows bigint, ones array<bigint>")


def totals_of(counts: DataFrame, names: list[str]) -> DataFrame:
    """Rows valued 1 per label over all of ``bin_counts``: category, count."""
    named = F.arrays_zip(F.array(*map(F.lit, names)).alias("category"), F.col("ones").alias("count"))
    zeros = counts.sparkSession.createDataFrame([(name, 0) for name in names], "category string, count bigint")
    return counts.select(F.inline(named)).unionByName(zeros).groupBy("category").agg(F.sum("count").alias("count"))


def histogram_of(counts: DataFrame) -> DataFrame:
    """Messages per bin over all six bins: bin_order, word_count_bin, count."""
    return bin_domain(counts.sparkSession).join(counts, "bin_order", "left").select(
        "bin_order", "word_count_bin", F.coalesce("rows", F.lit(0)).cast("long").alias("count"))


def labels_by_bin_of(counts: DataFrame, names: list[str]) -> DataFrame:
    """Rows valued 1 per bin and label, zeros included: bin_order, word_count_bin, category, count."""
    ones = F.coalesce("ones", F.array_repeat(F.lit(0).cast("long"), len(names)))
    named = F.arrays_zip(F.array(*map(F.lit, names)).alias("category"), ones.alias("count"))
    return bin_domain(counts.sparkSession).join(counts, "bin_order", "left").select("bin_order", "word_count_bin", F.inline(named))


def label_totals(labelled: DataFrame, names: list[str]) -> DataFrame:
    """Rows valued 1 per label, all labels: category, count."""
    wide = labelled.agg(*[F.count_if(_c(n) == 1).alias(n) for n in names])
    return wide.unpivot([], [_c(n) for n in names], "category", "count")


def label_cardinality(labelled: DataFrame, names: list[str]) -> DataFrame:
    """Distinct non-null values per label column: category, n_distinct.

    The (label, value) pairs are aggregated map-side first, so each task sends
    at most labels x values rows to the final count.
    """
    pairs = (labelled.select([_c(n) for n in names])
             .unpivot([], [_c(n) for n in names], "category", "value")
             .where(F.col("value").isNotNull())
             .groupBy("category", "value").agg(F.count(F.lit(1)).alias("_n")))
    counted = pairs.groupBy("category").agg(F.count(F.lit(1)).alias("n_distinct"))
    dom = labelled.sparkSession.createDataFrame([(n,) for n in names], "category string")
    return (dom.join(F.broadcast(counted), "category", "left")
            .select("category", F.coalesce("n_distinct", F.lit(0)).cast("long").alias("n_distinct")))


def constant_label_filter(labelled: DataFrame, names: list[str]) -> DataFrame:
    """pos and name of every label holding at least two distinct values."""
    card = label_cardinality(labelled, names)
    pos = labelled.sparkSession.createDataFrame(
        [(i + 1, n) for i, n in enumerate(names)], "pos int, name string")
    return (pos.join(F.broadcast(card.where(F.col("n_distinct") >= 2)),
                     pos["name"] == card["category"], "left_semi")
            .select("pos", "name"))


def kept_labels(labelled: DataFrame, names: list[str]) -> list[str]:
    """Names of the non-constant labels, in name order (one small row collected)."""
    kept = {r["name"] for r in constant_label_filter(labelled, names).collect()}
    return [n for n in names if n in kept]


def top_categories(totals: DataFrame, k: int = 10) -> DataFrame:
    """The k labels with most positives, ties by name: rank, category, count."""
    top = totals.orderBy(F.desc("count"), F.asc("category")).limit(k)
    w = Window.orderBy(F.desc("count"), F.asc("category"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "category", "count")


def length_histogram(binned: DataFrame) -> DataFrame:
    """Messages per bin over all six bins: bin_order, word_count_bin, count."""
    counts = (binned.where(F.col("bin_order").isNotNull())
              .groupBy("bin_order").agg(F.count(F.lit(1)).alias("count")))
    dom = bin_domain(binned.sparkSession)
    return (dom.join(F.broadcast(counts), "bin_order", "left")
            .select("bin_order", "word_count_bin",
                    F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count")))


def label_by_bin(binned: DataFrame, names: list[str]) -> DataFrame:
    """Per bin (all six), the rows valued 1 for each label; bin_order kept."""
    sums = (binned.where(F.col("bin_order").isNotNull())
            .groupBy("bin_order").agg(*[F.count_if(_c(n) == 1).alias(n) for n in names]))
    dom = bin_domain(binned.sparkSession)
    return (dom.join(F.broadcast(sums), "bin_order", "left")
            .select("bin_order", "word_count_bin",
                    *[F.coalesce(_c(n), F.lit(0)).cast("long").alias(n) for n in names]))


def label_unpivot(by_bin: DataFrame, names: list[str]) -> DataFrame:
    """One row per bin and label: bin_order, word_count_bin, category, count."""
    return by_bin.unpivot(["bin_order", "word_count_bin"], [_c(n) for n in names],
                          "category", "count")


def category_totals(unpivoted: DataFrame) -> DataFrame:
    return unpivoted.groupBy("category").agg(F.sum("count").cast("long").alias("total_count"))


def category_total_join(unpivoted: DataFrame) -> DataFrame:
    """Each label's per-bin count with its total over the six bins."""
    totals = category_totals(unpivoted)
    return unpivoted.join(F.broadcast(totals), "category", "inner").select(
        "bin_order", "word_count_bin", "category", "count", "total_count")


def category_bin_share(joined: DataFrame) -> DataFrame:
    """Percentage of a label's positives in each bin, rounded half-even."""
    return joined.withColumn(
        "percentage", percent_half_even(F.col("count"), F.col("total_count")))


def share_ordering(shares: DataFrame) -> DataFrame:
    """Rows ordered by category ascending, then bin descending, with position."""
    w = Window.orderBy(F.asc("category"), F.desc("bin_order"))
    return shares.withColumn("position", F.row_number().over(w).cast("int")).drop("bin_order")


def length_bin_share(histogram: DataFrame) -> DataFrame:
    """Each bin's share of all binned messages (six rows)."""
    total = F.sum("count").over(Window.partitionBy())
    return histogram.select("bin_order", "word_count_bin", "count",
                            F.try_divide(F.col("count").cast("double"), total).alias("share"))
