"""Profile of the labelled table: top labels, length histogram, length mix.

``profile(spark, table)`` is the job over a stored table. The other functions
take a folder of raw inputs, prepare the clean rows in the same plan and
return one intermediate of the profile, so each can be inspected on its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triage.functions import text
from triage.operators import profile as O
from triage.plans.prepare import clean_rows
from triage.session import run_folder
from triage.sources import tables
from triage.sources.report import series_documents, write_series


def _binned(spark: SparkSession, data_dir: str):
    labelled, names = clean_rows(spark, data_dir)
    return O.with_bins(labelled.select("message", *[F.col(f"`{n}`") for n in names])), names


def _unpivoted(spark: SparkSession, data_dir: str) -> DataFrame:
    binned, names = _binned(spark, data_dir)
    return O.label_unpivot(O.label_by_bin(binned, names), names)


def _shares(spark: SparkSession, data_dir: str) -> DataFrame:
    return O.category_bin_share(O.category_total_join(_unpivoted(spark, data_dir)))


def profile_frames(labelled: DataFrame, names: list[str]) -> DataFrame:
    """The three datasets as one long table keyed by graph_id, from one pass over the labelled rows."""
    counts = O.bin_counts(labelled, names)
    top = O.top_categories(O.totals_of(counts, names))
    hist = O.histogram_of(counts)
    shares = O.share_ordering(O.category_bin_share(O.category_total_join(O.labels_by_bin_of(counts, names))))
    null_s, null_l, null_d = (F.lit(None).cast("string"), F.lit(None).cast("long"),
                              F.lit(None).cast("double"))
    g0 = top.select(F.lit("graph-0").alias("graph_id"), "category",
                    null_s.alias("word_count_bin"), "count", null_l.alias("total_count"),
                    null_d.alias("percentage"), F.col("rank").alias("_order"))
    g1 = hist.select(F.lit("graph-1").alias("graph_id"), null_s.alias("category"),
                     "word_count_bin", "count", null_l.alias("total_count"),
                     null_d.alias("percentage"), F.col("bin_order").alias("_order"))
    g2 = shares.select(
        F.lit("graph-2").alias("graph_id"), "category", "word_count_bin", "count",
        "total_count", "percentage", F.col("position").alias("_order"))
    return g0.unionByName(g1).unionByName(g2)


def profile(spark: SparkSession, table_name: str | None = None, location: str | None = None,
            report_dir: str | None = None) -> DataFrame:
    """The profile job over a stored labelled table; writes the JSON series."""
    labelled = tables.read_table(spark, table_name, location)
    names = tables.stored_label_names(spark, labelled, table_name)
    frames = profile_frames(labelled, names)
    if report_dir is not None:
        write_series(series_documents(frames), report_dir)
    return frames.drop("_order")


# ---- query functions over a folder of inputs ---------------------------------

def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    from triage.plans.prepare import messages_scan
    m = messages_scan(spark, data_dir).select("message").distinct()
    return m.select("message", text.word_count(F.col("message")).alias("word_count"))


def word_count_bin(spark: SparkSession, data_dir: str) -> DataFrame:
    wc = word_count(spark, data_dir)
    return wc.withColumn("word_count_bin", text.word_count_bin(F.col("word_count")))


def label_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    labelled, names = clean_rows(spark, data_dir)
    return O.label_totals(labelled, names)


def top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    return O.top_categories(label_totals(spark, data_dir))


def label_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    labelled, names = clean_rows(spark, data_dir)
    return O.label_cardinality(labelled, names)


def constant_label_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    labelled, names = clean_rows(spark, data_dir)
    return O.constant_label_filter(labelled, names)


def length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    binned, _ = _binned(spark, data_dir)
    return O.length_histogram(binned).select("word_count_bin", "count")


def dense_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    binned, _ = _binned(spark, data_dir)
    return O.length_histogram(binned)


def length_bin_share(spark: SparkSession, data_dir: str) -> DataFrame:
    binned, _ = _binned(spark, data_dir)
    return O.length_bin_share(O.length_histogram(binned)).select("word_count_bin", "count", "share")


def label_by_bin(spark: SparkSession, data_dir: str) -> DataFrame:
    binned, names = _binned(spark, data_dir)
    return O.label_by_bin(binned, names).drop("bin_order")


def label_unpivot(spark: SparkSession, data_dir: str) -> DataFrame:
    return _unpivoted(spark, data_dir).select("word_count_bin", "category", "count")


def category_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return O.category_totals(_unpivoted(spark, data_dir))


def category_total_join(spark: SparkSession, data_dir: str) -> DataFrame:
    return O.category_total_join(_unpivoted(spark, data_dir)).select(
        "word_count_bin", "category", "count", "total_count")


def category_bin_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return _shares(spark, data_dir).select(
        "category", "word_count_bin", "count", "total_count", "percentage")


def percent_round(spark: SparkSession, data_dir: str) -> DataFrame:
    return _shares(spark, data_dir).select("category", "word_count_bin", "percentage")


def share_ordering(spark: SparkSession, data_dir: str) -> DataFrame:
    return O.share_ordering(_shares(spark, data_dir)).select("position", "category", "word_count_bin", "percentage")


def profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepare and store the table, then profile it and write the JSON series."""
    from triage.plans.prepare import prepare
    from triage.sources.raw import table_path
    folder = run_folder(spark, "profile")
    prepare(spark, table_path(data_dir, "messages"), table_path(data_dir, "categories"),
            "labelled_messages", folder + "/table")
    return profile(spark, "labelled_messages", folder + "/table", folder + "/report")


def report_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """The JSON series documents graph-0 to graph-2, as written to files."""
    labelled, names = clean_rows(spark, data_dir)
    docs = series_documents(profile_frames(labelled, names))
    folder = run_folder(spark, "report")
    write_series(docs, folder)
    return spark.read.schema("graph_id string, series string").json(folder)
