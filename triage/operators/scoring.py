"""Scoring messages with a linear multi-label model held as a weights table.

A model is a table of (category, idx, weight) rows, idx -1 being the intercept, plus
the ordered label names. Its weights are broadcast as a sparse matrix and applied in the
Arrow step that hashes a message's terms, so that scoring keeps every row where it is. The
matrix is used only within a checked row count. A larger model is joined to the features
of each distinct message instead.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triage.functions import murmur
from triage.operators.features import INTERCEPT, Featurizer, with_intercept

MAX_BROADCAST_WEIGHTS = 5_000_000
ROWS_AT_ONCE = 1024


@dataclass
class WeightMatrix:
    """Weights by bucket: those of ``buckets[i]`` stand from ``starts[i]`` to ``starts[i + 1]``."""

    buckets: np.ndarray
    starts: np.ndarray
    label: np.ndarray
    weight: np.ndarray
    intercept: np.ndarray

    @classmethod
    def from_rows(cls, rows: pd.DataFrame, names: list[str]) -> "WeightMatrix":
        place = {name: i for i, name in enumerate(names)}
        rows = rows[rows["category"].isin(place)].sort_values("idx", kind="stable")
        label = rows["category"].map(place).to_numpy(np.int64)
        idx, weight = rows["idx"].to_numpy(np.int64), rows["weight"].to_numpy(np.float64)
        intercept = np.zeros(len(names))
        intercept[label[idx == INTERCEPT]] = weight[idx == INTERCEPT]
        idx, label, weight = (values[idx != INTERCEPT] for values in (idx, label, weight))
        buckets, starts = np.unique(idx, return_index=True)
        return cls(buckets, np.append(starts, len(idx)), label, weight, intercept)

    def scores(self, term_lists) -> np.ndarray:
        """The score of every list of terms (rows) for every label (columns)."""
        n, k = len(term_lists), len(self.intercept)
        rows, buckets, counts = murmur.count_arrays(term_lists)
        lengths = np.sqrt(np.bincount(rows, counts * counts, n))
        place = np.searchsorted(self.buckets, buckets)
        known = np.isin(buckets, self.buckets)
        rows, place, values = rows[known], place[known], (counts / lengths[rows])[known]
        first, each = self.starts[place], self.starts[place + 1] - self.starts[place]
        # Positions of all weights of each bucket, one bucket after the other.
        pick = np.arange(each.sum()) + np.repeat(first - np.cumsum(each) + each, each)
        sums = np.bincount(np.repeat(rows * k, each) + self.label[pick], np.repeat(values, each) * self.weight[pick], n * k)
        return sums.reshape(n, k) + self.intercept


def unique_weights(weights: DataFrame) -> DataFrame:
    """The weights without exact copies of rows, which count once."""
    return weights.select("category", "idx", "weight").dropDuplicates(["category", "idx"])


def score_terms(weights: DataFrame, names: list[str]):
    """A column function from a message's terms to its scores, one per label name."""
    matrix = weights.sparkSession.sparkContext.broadcast(WeightMatrix.from_rows(unique_weights(weights).toPandas(), names))

    @F.arrow_udf("array<double>")
    def scores(terms: pa.Array) -> pa.Array:
        parts = [matrix.value.scores(terms.slice(at, ROWS_AT_ONCE)).ravel() for at in range(0, len(terms), ROWS_AT_ONCE)]
        ends = pa.array(np.arange(len(terms) + 1) * len(names), pa.int32())
        return pa.ListArray.from_arrays(ends, np.concatenate([np.zeros(0), *parts]))

    return scores


def with_scores(df: DataFrame, featurizer: Featurizer, weights: DataFrame, names: list[str], text_col: str = "message",
                max_broadcast: int = MAX_BROADCAST_WEIGHTS) -> DataFrame:
    """Add ``scores``, one per label name in order; a label without weights scores 0.

    Null text counts as empty and is decided by the intercepts.
    """
    if weights.limit(max_broadcast + 1).count() <= max_broadcast:
        scores = score_terms(weights, names)
        return featurizer.terms(df, [], text_col).withColumn("scores", scores("terms")).select(*df.columns, "scores")
    texts = df.select(F.coalesce(text_col, F.lit("")).alias("_text")).distinct()
    found = label_scores(featurizer.features(texts, ["_text"], "_text"), texts, ["_text"], weights)
    by_label = found.groupBy("_text").agg(F.map_from_entries(F.collect_list(F.struct("category", "score"))).alias("_s"))
    joined = df.withColumn("_text", F.coalesce(text_col, F.lit(""))).join(by_label, "_text", "left")
    scores = F.array(*[F.coalesce(F.try_element_at("_s", F.lit(name)), F.lit(0.0)) for name in names])
    return joined.withColumn("scores", scores).select(*df.columns, "scores")


def label_scores(features: DataFrame, rows: DataFrame, key: list[str], weights: DataFrame) -> DataFrame:
    """key..., category, score for every label that has weights, by a join on the bucket."""
    joined = with_intercept(features, rows, key).join(unique_weights(weights), "idx")
    return joined.groupBy(*key, "category").agg(F.sum(F.col("value") * F.col("weight")).alias("score"))


def predictions(scores: Column, names: list[str], constants: dict[str, int] | None = None) -> Column:
    """One 0/1 per name in order: 1 when its score is above 0.

    ``constants`` gives a fixed value to labels that were constant when the model was fitted.
    """
    constants = constants or {}
    return F.array(*[F.lit(int(constants[name])) if name in constants else (F.get(scores, i) > 0).cast("int")
                     for i, name in enumerate(names)])


def long_predictions(arrays: DataFrame, key: list[str], names: list[str]) -> DataFrame:
    """key..., category, predicted: one row per name, from prediction arrays."""
    named = F.arrays_zip(F.array(*[F.lit(n) for n in names]).alias("category"),
                         F.col("predictions").alias("predicted"))
    return arrays.select(*key, F.inline(named)).select(*key, "category", "predicted")


def positive_labels(predicted: Column, names: list[str], display=None) -> Column:
    """The names predicted 1, in name order (display-mapped), from a prediction array."""
    shown = [display(F.lit(n)) if display else F.lit(n) for n in names]
    pairs = F.arrays_zip(F.array(*shown).alias("n"), predicted.alias("p"))
    return F.transform(F.filter(pairs, lambda x: x["p"] == 1), lambda x: x["n"])
