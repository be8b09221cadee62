"""Probabilities from scores: the rising step function that fits the labels best.

Where a higher score has a lower share of true labels than the one before, both are pooled.
Which neighbours are pooled first doesn't change the result, so ranges of scores are pooled
on their own before the few steps that are left of them meet in one task per label.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STEP = "category string, step int, min_score double, max_score double, ones long, n_rows long"


def pool(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Merge neighbours, sorted by category and score, until the share of ones rises strictly."""
    category, steps = None, []

    def result() -> pd.DataFrame:
        rows = [(category, i, *step) for i, step in enumerate(steps, start=1)]
        return pd.DataFrame(rows, columns=["category", "step", "min_score", "max_score", "ones", "n_rows"])

    for batch in batches:
        for name, *step in zip(*(batch[c].tolist() for c in ["category", "min_score", "max_score", "ones", "n_rows"])):
            if name != category:
                if steps:
                    yield result()
                category, steps = name, []
            low, high, ones, rows = step
            while steps and steps[-1][2] * rows >= ones * steps[-1][3]:
                low, _, more_ones, more_rows = steps.pop()
                ones, rows = ones + more_ones, rows + more_rows
            steps.append((low, high, ones, rows))
    if steps:
        yield result()


def calibration_steps(scores: DataFrame) -> DataFrame:
    """category, step, min_score, max_score, probability and n_rows, from rows of (category, score, truth).

    Of all functions that never fall as the score rises, the probabilities have the least
    squared distance from the truths.
    """
    counted = scores.groupBy("category", "score").agg(F.sum("truth").cast("long").alias("ones"), F.count("*").alias("n_rows"))
    counted = counted.select("category", F.col("score").alias("min_score"), F.col("score").alias("max_score"), "ones", "n_rows")
    ranges = counted.repartitionByRange("category", "min_score").sortWithinPartitions("category", "min_score")
    pooled = ranges.mapInPandas(pool, STEP).repartition("category").sortWithinPartitions("category", "min_score")
    return pooled.mapInPandas(pool, STEP).select(
        "category", "step", "min_score", "max_score", (F.col("ones") / F.col("n_rows")).alias("probability"), "n_rows")
