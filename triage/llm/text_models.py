"""Linear models over hashed words: classifier chains and graded quality.

Both are fitted on the driver from a random sample of the labelled documents,
bounded by ``fit_rows``, and applied to all documents. Their features are the words
and punctuation marks that a text contains, hashed into a fixed number of columns.
"""

from __future__ import annotations

import re
import zlib
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triage.llm.columns import per_value

BUCKETS = 1 << 18
FIT_ROWS = 12_000
FOLDS = 3
# Toxic documents are rare among the labels, so a probability below one half already marks one.
TOXIC_FROM = 0.3
TOP_GRADE = 2
TERM = re.compile(r"\w+|[^\w\s]")


def terms(text: str | None) -> np.ndarray:
    """The feature columns of a text in ascending order; none for a null one."""
    found = {zlib.crc32(term.encode()) % BUCKETS for term in set(TERM.findall((text or "").lower()))}
    return np.array(sorted(found), np.int64)


def sigmoid(x: np.ndarray | float) -> np.ndarray | float:
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))


@dataclass
class LogisticModel:
    """Sparse weights of hashed terms and dense ones of ``extra`` further inputs, the first a constant."""

    weights: np.ndarray
    extra: np.ndarray

    @classmethod
    def fit(cls, rows: list[np.ndarray], extra: np.ndarray, labels: np.ndarray, passes: int = 3,
            rate: float = 1.0, penalty: float = 12.0) -> LogisticModel:
        """Follow-the-regularised-leader with an L1 penalty, which leaves rare words without weight."""
        columns = BUCKETS + extra.shape[1]
        z, n, weights = np.zeros(columns), np.zeros(columns), np.zeros(columns)
        dense = np.arange(BUCKETS, columns)
        order = np.random.default_rng(0)
        for _ in range(passes):
            for row in order.permutation(len(rows)):
                at = np.concatenate([rows[row], dense])
                values = np.concatenate([np.ones(len(rows[row])), extra[row]])
                slope = (sigmoid(weights[at] @ values) - labels[row]) * values
                grown = n[at] + slope * slope
                z[at] += slope - (np.sqrt(grown) - np.sqrt(n[at])) / rate * weights[at]
                n[at] = grown
                limit = np.where(at < BUCKETS, penalty, 0)
                weights[at] = -np.sign(z[at]) * np.maximum(np.abs(z[at]) - limit, 0) / ((1 + np.sqrt(grown)) / rate)
        return cls(weights[:BUCKETS].astype(np.float32), weights[BUCKETS:])

    def odds(self, row: np.ndarray, extra: list[float]) -> float:
        return float(self.weights[row].sum() + self.extra @ extra)


@dataclass
class ClassifierChain:
    """One linear model per category; each also sees the probabilities of those before it."""

    models: list[LogisticModel]

    @classmethod
    def fit(cls, rows: list[np.ndarray], labels: np.ndarray) -> ClassifierChain:
        """Fit to 0/1 labels with a column per category.

        The probabilities that a later model is trained on come from models that
        haven't seen the document, as they will when the chain is applied.
        """
        fold, extra, models = np.arange(len(rows)) % FOLDS, np.ones((len(rows), 1)), []
        for category in range(labels.shape[1]):
            models.append(LogisticModel.fit(rows, extra, labels[:, category]))
            if category + 1 < labels.shape[1]:
                unseen = np.zeros(len(rows))
                for f in range(FOLDS):
                    rest, held = np.flatnonzero(fold != f), np.flatnonzero(fold == f)
                    part = LogisticModel.fit([rows[i] for i in rest], extra[rest], labels[rest, category])
                    unseen[held] = [sigmoid(part.odds(rows[i], extra[i])) for i in held]
                extra = np.column_stack([extra, unseen])
        return cls(models)

    def probabilities(self, text: str | None) -> list[float]:
        row, extra = terms(text), [1.0]
        for model in self.models:
            extra.append(float(sigmoid(model.odds(row, extra))))
        return extra[1:]


@dataclass
class GradeModel:
    """A cumulative-link model: one set of word weights and a threshold below each grade but the lowest."""

    model: LogisticModel

    @classmethod
    def fit(cls, rows: list[np.ndarray], grades: np.ndarray, top: int) -> GradeModel:
        """Fit whole grades from 0 to ``top``, of which some may have no rows.

        Each row stands once for every threshold, labelled by whether its grade
        reaches it. The word weights are shared and only the threshold differs. Without
        rows, every grade above 0 is reached with a probability of one half.
        """
        thresholds = np.tile(np.eye(top), (len(rows), 1))
        reached = (grades[:, None] > np.arange(top)).ravel()
        model = LogisticModel.fit([row for row in rows for _ in range(top)], thresholds, reached)
        model.extra = np.sort(model.extra)[::-1]  # a higher grade is never more likely to be reached
        return cls(model)

    def reach(self, text: str | None) -> list[float]:
        """The probability of reaching each grade above 0; their sum is the expected grade."""
        odds = float(self.model.weights[terms(text)].sum())
        return sigmoid(odds + self.model.extra).tolist()


def labelled_sample(docs: DataFrame, labels: DataFrame, fit_rows: int = FIT_ROWS) -> tuple[list[np.ndarray], np.ndarray]:
    """Terms and label values of about ``fit_rows`` labelled documents, chosen by a hash of their id.

    ``labels`` has doc_id and the label columns; rows with a null label are left out.
    """
    labels = labels.dropna()
    names = [c for c in labels.columns if c != "doc_id"]
    share = min(1.0, fit_rows / max(labels.count(), 1))
    chosen = labels.filter(F.pmod(F.xxhash64("doc_id", F.lit("fit")), F.lit(1_000_000)) < int(share * 1_000_000))
    values = chosen.select("doc_id", F.array(*(F.col(c).cast("double") for c in names)).alias("values"))
    hashed = per_value(lambda: terms, "array<int>")("text").alias("terms")
    found = docs.select("doc_id", "text").join(values, "doc_id").select("doc_id", hashed, "values").toArrow().sort_by("doc_id")
    rows = [t.values.to_numpy().astype(np.int64) for t in found.column("terms")]
    return rows, np.array(found.column("values").to_pylist()).reshape(-1, len(names))


def scored(docs: DataFrame, model: ClassifierChain | GradeModel) -> DataFrame:
    """doc_id and the model's probabilities as an array ``p``."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    score = per_value(lambda: getattr(shared.value, "reach", None) or shared.value.probabilities, "array<double>")
    return docs.select("doc_id", score("text").alias("p"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability that each document is toxic, by a chain from low quality to toxicity."""
    docs, labels = (spark.read.parquet(f"{data_dir}/{name}.parquet") for name in ("documents", "labels"))
    rows, values = labelled_sample(docs, labels.select("doc_id", 1 - F.col("quality"), "toxic"))
    found = scored(docs, ClassifierChain.fit(rows, values))
    return found.select("doc_id", F.col("p")[0].alias("p_low_quality"), F.col("p")[1].alias("p_toxic"),
                        (F.col("p")[1] >= TOXIC_FROM).alias("toxic"))


def document_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected grade of each document and whether to select it for training.

    Labelled documents are graded 0 for low quality, 1 for good but toxic and 2
    for good ones. Without any labels nothing is known, and no document is selected.
    """
    docs, labels = (spark.read.parquet(f"{data_dir}/{name}.parquet") for name in ("documents", "labels"))
    rows, grades = labelled_sample(docs, labels.select("doc_id", F.col("quality") * (2 - F.col("toxic"))))
    found = scored(docs, GradeModel.fit(rows, grades[:, 0], TOP_GRADE))
    return found.select("doc_id", (F.col("p")[0] + F.col("p")[1]).alias("expected_grade"), F.col("p")[1].alias("p_top"),
                        (F.col("p")[1] > 0.5).alias("selected"))
