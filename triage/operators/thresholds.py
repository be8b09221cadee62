"""The score cut-off at which each label reaches its best F1."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from triage.session import run_folder


def f1(hits: Column, predicted: Column, positives: Column) -> Column:
    """F1 from true positives, rows predicted 1 and rows that are 1; 0 if there are none of either."""
    return F.coalesce(F.try_divide(2.0 * hits, predicted + positives), F.lit(0.0))


def best_thresholds(scores: DataFrame) -> DataFrame:
    """category, threshold, best_f1 and f1_at_zero, from rows of (category, score, truth).

    A row is predicted 1 if its score is above the cut, so equal scores fall on one side.
    Scores are counted and sorted over ranges, one file each. Running counts within a file
    and the totals of the files with higher scores then give the confusion at every cut, and
    no task holds all scores of a label. A label without a row that is 1 gets F1 0.
    """
    spark, folder = scores.sparkSession, run_folder(scores.sparkSession, "scores")
    counted = scores.groupBy("category", "score").agg(F.count("*").alias("n"), F.sum("truth").cast("long").alias("ones"))
    counted.repartitionByRange("category", "score").write.parquet(folder)
    counted = spark.read.schema(counted.schema).parquet(folder).withColumn("file", F.input_file_name())

    higher = Window.partitionBy("category").orderBy(F.desc("top")).rowsBetween(Window.unboundedPreceding, -1)
    files = counted.groupBy("category", "file").agg(F.max("score").alias("top"), F.sum("n").alias("n"), F.sum("ones").alias("ones"))
    files = files.select("category", "file", F.coalesce(F.sum("n").over(higher), F.lit(0)).alias("n_before"),
                         F.coalesce(F.sum("ones").over(higher), F.lit(0)).alias("ones_before"))
    totals = counted.groupBy("category").agg(
        F.sum("ones").alias("positives"), F.sum(F.when(F.col("score") > 0, F.col("n")).otherwise(0)).alias("n_zero"),
        F.sum(F.when(F.col("score") > 0, F.col("ones")).otherwise(0)).alias("ones_zero"))

    down = Window.partitionBy("category", "file").orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, 0)
    running = counted.select("category", "file", "score", F.sum("n").over(down).alias("n"), F.sum("ones").over(down).alias("ones"))
    cuts = running.join(files, ["category", "file"]).join(totals, "category").select(
        "category", "score", f1(F.col("ones") + F.col("ones_before"), F.col("n") + F.col("n_before"), F.col("positives")).alias("f1"))
    best = cuts.groupBy("category").agg(F.max(F.struct("f1", "score")).alias("best")).select(
        "category", F.col("best.f1").alias("best_f1"), F.col("best.score").alias("lowest"))

    # The cut lies halfway between the lowest score that is predicted 1 and the next one below.
    below = counted.join(best, "category").filter(F.col("score") < F.col("lowest")).groupBy("category").agg(
        F.max("score").alias("below"))
    threshold = F.coalesce((F.col("lowest") + F.col("below")) / 2, F.col("lowest") - 1)
    return best.join(below, "category", "left").join(totals, "category").select(
        "category", threshold.alias("threshold"), "best_f1",
        f1(F.col("ones_zero"), F.col("n_zero"), F.col("positives")).alias("f1_at_zero"))
