"""Preparation: raw messages and packed labels to the clean labelled table.

Each public function of the form ``name(spark, data_dir)`` reads the inputs
from a folder holding ``messages.parquet`` and ``categories.parquet`` and
returns one result of the preparation; ``prepare`` is the job itself, taking
explicit input paths and a table name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triage.operators import labels as L
from triage.operators.joins import skew_aware_join
from triage.schemas import MESSAGE_COLUMNS
from triage.session import run_folder
from triage.sources import raw, tables


def scans(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    messages = raw.scan_messages(spark, raw.table_path(data_dir, "messages"))
    categories = raw.scan_categories(spark, raw.table_path(data_dir, "categories"))
    return messages, categories


def decode(messages: DataFrame, categories: DataFrame, names: list[str], distinct: bool = False) -> DataFrame:
    """Join messages to well-formed packed rows on id and widen to label columns.

    Repeated ids multiply and unmatched ids drop, as in any inner join. With ``distinct``,
    repeated rows are removed while their labels are still one short string.
    """
    good = L.well_formed(categories, names).select("id", L.label_flags(F.col("categories")).alias("flags"))
    joined = skew_aware_join(messages, good, "id", distinct=distinct)
    return L.widen(joined, names, MESSAGE_COLUMNS)


def clean(widened: DataFrame) -> DataFrame:
    """Distinct rows over all columns, nulls equal (after the clamp)."""
    return widened.dropDuplicates()


def build(spark: SparkSession, messages: DataFrame, categories: DataFrame
          ) -> tuple[DataFrame, list[str]]:
    names = L.resolve_label_names(categories)
    return decode(messages, categories, names, distinct=True), names


def prepare(spark: SparkSession, messages_path: str, categories_path: str,
            table_name: str, location: str, fmt: str = "parquet") -> tuple[DataFrame, list[str]]:
    """The preparation job: read, decode, de-duplicate and store the table.

    Returns the stored table as read back, and the ordered label names. The
    rejected packed rows are written beside the table with their reason.
    """
    messages = raw.scan_messages(spark, messages_path, fmt)
    categories = raw.scan_categories(spark, categories_path, fmt)
    names = L.resolve_label_names(categories)
    L.category_row_validation(categories, names).write.mode("overwrite").parquet(
        location.rstrip("/") + "_rejected")
    labelled = decode(messages, categories, names, distinct=True)
    tables.write_table(labelled, table_name, location, names)
    return tables.read_table(spark, table_name, location), names


# ---- query functions over a folder of inputs ---------------------------------

def clean_rows(spark: SparkSession, data_dir: str) -> tuple[DataFrame, list[str]]:
    messages, categories = scans(spark, data_dir)
    return build(spark, messages, categories)


def stored_clean_rows(spark: SparkSession, data_dir: str) -> tuple[DataFrame, list[str]]:
    """The clean rows from a working folder, for results that read them more than once."""
    labelled, names = clean_rows(spark, data_dir)
    folder = run_folder(spark, "clean-rows")
    labelled.write.parquet(folder)
    return spark.read.schema(labelled.schema).parquet(folder), names


def names_of(spark: SparkSession, data_dir: str) -> list[str]:
    return L.resolve_label_names(scans(spark, data_dir)[1])


def messages_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    return scans(spark, data_dir)[0]


def categories_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    return scans(spark, data_dir)[1]


def label_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.label_split(categories_scan(spark, data_dir))


def label_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.label_names(categories_scan(spark, data_dir))


def label_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.label_values(label_split(spark, data_dir))


def label_clamp(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.label_clamp(label_values(spark, data_dir))


def category_row_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    categories = categories_scan(spark, data_dir)
    return L.category_row_validation(categories, L.resolve_label_names(categories))


def message_label_join(spark: SparkSession, data_dir: str) -> DataFrame:
    messages, categories = scans(spark, data_dir)
    return skew_aware_join(messages, categories, "id").select(
        *MESSAGE_COLUMNS, "categories")


def label_widen(spark: SparkSession, data_dir: str) -> DataFrame:
    messages, categories = scans(spark, data_dir)
    return decode(messages, categories, L.resolve_label_names(categories))


def row_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean(label_widen(spark, data_dir))


def prepare_job(spark: SparkSession, data_dir: str) -> DataFrame:
    location = run_folder(spark, "labelled")
    table, _ = prepare(spark, raw.table_path(data_dir, "messages"),
                       raw.table_path(data_dir, "categories"), "labelled_messages", location)
    return table


def prepare_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows read, rejected, joined and kept, and the duplicates removed."""
    messages, categories = scans(spark, data_dir)
    names = L.resolve_label_names(categories)
    widened = decode(messages, categories, names)
    n_joined = widened.count()
    n_clean = clean(widened).count()
    rows = [
        ("messages_read", messages.count()),
        ("categories_read", categories.count()),
        ("categories_rejected", L.category_row_validation(categories, names).count()),
        ("joined", n_joined),
        ("clean", n_clean),
        ("duplicates_removed", n_joined - n_clean),
    ]
    return spark.createDataFrame(rows, "measure string, n bigint")


def unmatched_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids present in exactly one input, with the side that has them."""
    messages, categories = scans(spark, data_dir)
    m = messages.select("id").where(F.col("id").isNotNull()).distinct().withColumn("_m", F.lit(True))
    c = categories.select("id").where(F.col("id").isNotNull()).distinct().withColumn("_c", F.lit(True))
    both = m.join(c, "id", "full_outer")
    return (both.where(F.col("_m").isNull() | F.col("_c").isNull())
            .select("id", F.when(F.col("_m"), F.lit("messages_only"))
                    .otherwise(F.lit("categories_only")).alias("side")))


def conflicting_label_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids whose clean rows carry more than one distinct label vector."""
    labelled, names = clean_rows(spark, data_dir)
    vectors = labelled.select("id", F.array(*[F.col(f"`{n}`") for n in names]).alias("v"))
    # Distinct (id, vector) pairs first: map-side aggregation collapses a hot id.
    pairs = vectors.groupBy("id", "v").agg(F.count(F.lit(1)).alias("_n"))
    return (pairs.groupBy("id").agg(F.count(F.lit(1)).alias("n_variants"))
            .where(F.col("n_variants") >= 2))


def overwrite_roundtrip(spark: SparkSession, labelled: DataFrame, names: list[str],
                        table_name: str, location: str) -> DataFrame:
    """Store ``labelled`` as ``table_name``, replacing any earlier table of that
    name, and read the whole table back by name."""
    tables.write_table(labelled, table_name, location, names)
    return tables.read_table(spark, table_name)
