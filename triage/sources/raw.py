"""Readers for the raw inputs: message exports, packed label strings, arrivals.

Exports come as Parquet or as CSV. CSV files may hold quoted newlines and
doubled quotes; missing-value markers are turned into nulls after the scan so
that text such as ``' NA'`` or ``'na'`` stays as it is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from triage import schemas

# Strings a pandas CSV reader treats as missing by default, matched whole and
# case-sensitively.
NA_MARKERS = [
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
]


def null_markers(col: Column, markers: list[str] | None = None) -> Column:
    """Null a string column whose whole value is one of the markers."""
    markers = NA_MARKERS if markers is None else markers
    return F.when(col.isin(markers), F.lit(None).cast("string")).otherwise(col)


def read_table(spark: SparkSession, path: str, schema: T.StructType,
               fmt: str = "parquet") -> DataFrame:
    """Read one input with a declared schema, Parquet or CSV with a header."""
    reader = spark.read.schema(schema)
    if fmt == "parquet":
        return reader.parquet(path)
    if fmt == "csv":
        # A CSV export may carry newlines inside quoted fields; keep empty
        # strings as empty so that the marker rule decides what becomes null.
        return (reader.option("header", True).option("multiLine", True)
                .option("escape", '"').option("quote", '"')
                .option("nullValue", "\u0000").option("emptyValue", "")
                .csv(path))
    raise ValueError(f"unknown format {fmt!r}")


def scan_messages(spark: SparkSession, path: str, fmt: str = "parquet",
                  markers: list[str] | None = None) -> DataFrame:
    """Messages with NA markers nulled in the text columns; all rows kept."""
    df = read_table(spark, path, schemas.MESSAGES, fmt)
    return df.select(
        "id",
        null_markers(F.col("message"), markers).alias("message"),
        null_markers(F.col("original"), markers).alias("original"),
        null_markers(F.col("genre"), markers).alias("genre"),
    )


def scan_categories(spark: SparkSession, path: str, fmt: str = "parquet",
                    markers: list[str] | None = None) -> DataFrame:
    """Packed label strings with NA markers nulled; all rows kept."""
    df = read_table(spark, path, schemas.CATEGORIES, fmt)
    return df.select("id", null_markers(F.col("categories"), markers).alias("categories"))


def scan_arrivals(spark: SparkSession, path: str) -> DataFrame:
    """Arriving messages as delivered, with their declared schema."""
    return spark.read.schema(schemas.ARRIVALS).parquet(path)


def scan_lexicon(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schemas.LEXICON).parquet(path)


def scan_lemma_exceptions(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schemas.LEMMA_EXCEPTIONS).parquet(path)


def scan_label_weights(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schemas.LABEL_WEIGHTS).parquet(path)


def table_path(data_dir: str, name: str) -> str:
    """Location of one Parquet table inside a folder of inputs."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"
