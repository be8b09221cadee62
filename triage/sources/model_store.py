"""Saving and loading a linear multi-label text model.

A model folder holds everything scoring needs, all written by Spark:

* ``weights``: Parquet rows (category, idx, weight), non-zero only, idx -1
  being the intercept;
* ``lexicon`` and ``exceptions``: the lemmatizer's input tables;
* ``meta``: one JSON row with the ordered label names, the n-gram range, the
  constant values of labels dropped at fitting, and the fitting parameters;
* ``calibration``, if the model was calibrated: the probability of each range of scores.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triage import schemas
from triage.operators.features import Featurizer
from triage.operators.lemmas import Lemmatizer
from triage.operators import scoring


@dataclass
class LinearTextModel:
    """Label names, weights and featurizing settings of a fitted model."""

    names: list[str]
    weights: DataFrame
    lexicon: DataFrame
    exceptions: DataFrame
    ngram_max: int = 1
    constants: dict = field(default_factory=dict)
    params: dict = field(default_factory=dict)
    _featurizer: Featurizer | None = None

    def featurizer(self) -> Featurizer:
        if self._featurizer is None:
            self._featurizer = Featurizer(Lemmatizer.from_tables(self.lexicon, self.exceptions),
                                          self.ngram_max)
        return self._featurizer

    def score(self, df: DataFrame, text_col: str = "message") -> DataFrame:
        """``df`` with its ``scores``, one per label name; null text counts as empty."""
        return scoring.with_scores(df, self.featurizer(), self.weights, self.names, text_col)

    def predict(self, df: DataFrame, text_col: str = "message") -> DataFrame:
        """``df`` with its ``predictions``, one 0/1 per label name."""
        predicted = scoring.predictions(F.col("scores"), self.names, self.constants)
        return self.score(df, text_col).withColumn("predictions", predicted).drop("scores")

    def save(self, path: str) -> None:
        self.weights.select("category", "idx", "weight").write.mode("overwrite").parquet(
            f"{path}/weights")
        self.lexicon.select("lemma").write.mode("overwrite").parquet(f"{path}/lexicon")
        self.exceptions.select("form", "lemma").write.mode("overwrite").parquet(
            f"{path}/exceptions")
        meta = json.dumps({"names": self.names, "ngram_max": self.ngram_max,
                           "constants": self.constants, "params": self.params})
        spark = self.weights.sparkSession
        spark.createDataFrame([(meta,)], "meta string").coalesce(1).write.mode(
            "overwrite").json(f"{path}/meta")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LinearTextModel":
        meta = json.loads(spark.read.schema("meta string").json(f"{path}/meta").first()["meta"])
        return cls(
            names=meta["names"],
            weights=spark.read.schema(schemas.LABEL_WEIGHTS).parquet(f"{path}/weights"),
            lexicon=spark.read.schema(schemas.LEXICON).parquet(f"{path}/lexicon"),
            exceptions=spark.read.schema(schemas.LEMMA_EXCEPTIONS).parquet(f"{path}/exceptions"),
            ngram_max=int(meta["ngram_max"]),
            constants={k: int(v) for k, v in meta["constants"].items()},
            params=meta.get("params", {}),
        )

