"""The profile datasets as JSON series, one document per chart dataset."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Columns of each chart dataset, in the order a chart reads them.
SERIES_COLUMNS = {
    "graph-0": ["category", "count"],
    "graph-1": ["word_count_bin", "count"],
    "graph-2": ["category", "word_count_bin", "count", "total_count", "percentage"],
}


def series_documents(frames: DataFrame) -> DataFrame:
    """graph_id and series, a JSON object of equal-length arrays in chart order.

    Each dataset has at most 6 x labels rows, so one group per graph holds a
    bounded list.
    """
    cols = sorted({c for cs in SERIES_COLUMNS.values() for c in cs})
    grouped = frames.groupBy("graph_id").agg(
        F.sort_array(F.collect_list(F.struct("_order", *cols))).alias("rows"))
    docs = []
    for graph_id, columns in SERIES_COLUMNS.items():
        obj = F.struct(*[F.transform("rows", _field(c)).alias(c) for c in columns])
        docs.append(F.when(F.col("graph_id") == graph_id,
                           F.to_json(obj, {"ignoreNullFields": "false"})))
    return grouped.select("graph_id", F.coalesce(*docs).alias("series"))


def _field(name: str):
    return lambda row: row[name]


def write_series(docs: DataFrame, folder: str) -> None:
    """Write one JSON line per graph into ``folder``."""
    docs.coalesce(1).write.mode("overwrite").json(folder)
