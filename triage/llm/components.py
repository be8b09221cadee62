"""Connected components of an undirected graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triage.session import run_folder


def connected_components(edges: DataFrame) -> DataFrame:
    """(id, component) for every node of ``edges(a, b)``; the component is its smallest node.

    Alternates two steps until nothing changes: every node's larger neighbours are
    linked to its smallest one, then so are its smaller neighbours. Each step keeps
    the components, and stars around their smallest nodes remain after a number of
    rounds that grows with the logarithm of the graph. Each round is written out, so
    that a lost executor costs no earlier round.
    """
    spark, folder = edges.sparkSession, run_folder(edges.sparkSession, "components")
    edges, state = edges.filter("a != b").select("a", "b"), None
    for turn in range(100):
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
        outward = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = outward.groupBy("a").agg(F.min("b").alias("least"))
        inward = outward.join(least, "a").select(F.explode(F.array(
            F.struct("a", F.col("least").alias("b")), F.struct(F.col("b").alias("a"), F.col("least").alias("b")))).alias("e"))
        inward.select("e.*").filter("a != b").distinct().write.parquet(f"{folder}/{turn}")
        edges = spark.read.schema(edges.schema).parquet(f"{folder}/{turn}")
        before, state = state, edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % 1_000_003)).first()
        if state == before:
            break
    stars = edges.select(F.col("a").alias("id"), F.col("b").alias("component"))
    return stars.unionByName(stars.select(F.col("component").alias("id"), "component").distinct())
