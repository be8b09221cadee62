"""Reviewing a given model: where to cut its scores, which words it goes by, where it errs and what it finds.

Every function takes a folder of inputs with the model's ``label_weights``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from triage.functions.murmur import term_values
from triage.operators.features import INTERCEPT
from triage.operators.profile import kept_labels
from triage.operators.scoring import unique_weights
from triage.operators.thresholds import best_thresholds
from triage.plans.classify import distinct_arrivals, given_model
from triage.plans.prepare import stored_clean_rows
from triage.sources.model_store import LinearTextModel

TOP_WORDS = 10
USUAL_DAYS = 14


def label_values(labelled: DataFrame, model: LinearTextModel, kept: list[str]) -> DataFrame:
    """id, message, category, truth and score for every row and kept label."""
    place = {name: i for i, name in enumerate(model.names)}
    values = F.array(*[F.struct(F.lit(name).alias("category"), F.col(f"`{name}`").cast("int").alias("truth"),
                                F.get("scores", place[name]).alias("score")) for name in kept])
    return model.score(labelled).select("id", "message", F.inline(values))


def _labelled_values(spark: SparkSession, data_dir: str) -> DataFrame:
    labelled, names = stored_clean_rows(spark, data_dir)
    return label_values(labelled, given_model(spark, data_dir, names), kept_labels(labelled, names))


def label_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cut-off with the best F1 of each label, and the F1 at 0."""
    values = _labelled_values(spark, data_dir).select("category", F.round("score", 9).alias("score"), "truth")
    return best_thresholds(values)


def prediction_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled messages whose stored label the model contradicts."""
    wrong = _labelled_values(spark, data_dir).filter((F.col("score") > 0) != (F.col("truth") == 1))
    return wrong.groupBy("id", "message", "category", "truth", "score").agg(F.count("*").alias("n_rows"))


def label_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """The words that speak most for each label.

    The model knows buckets only. Every word of the labelled messages is hashed and finds
    its weights there, so words that share a bucket are all listed, each with its own sign.
    """
    labelled, names = stored_clean_rows(spark, data_dir)
    model = given_model(spark, data_dir, names)
    words = model.featurizer().terms(labelled.select("message"), []).select(F.explode("terms").alias("term")).distinct()
    hashed = words.select(F.inline(term_values(F.array("term"))))
    weights = hashed.join(unique_weights(model.weights).filter(F.col("idx") != INTERCEPT), "idx").select(
        "category", "term", (F.col("value") * F.col("weight")).alias("weight"))
    order = Window.partitionBy("category").orderBy(F.desc("weight"), "term")
    ranked = weights.filter("weight > 0").withColumn("rank", F.row_number().over(order))
    return ranked.filter(F.col("rank") <= TOP_WORDS).select("category", "rank", "term", "weight")


def with_labels(rows: DataFrame, model: LinearTextModel) -> DataFrame:
    """``rows`` with ``labels``, the names whose score to nine decimals is above 0."""
    found = [F.when(F.round(F.get("scores", i), 9) > 0, F.lit(name)) for i, name in enumerate(model.names)]
    return model.score(rows).withColumn("labels", F.array_compact(F.array(*found)))


def _arrival_labels(spark: SparkSession, data_dir: str) -> tuple[DataFrame, LinearTextModel]:
    """Distinct arrivals with their ``labels``."""
    model = given_model(spark, data_dir)
    return with_labels(distinct_arrivals(spark, data_dir), model), model


def prediction_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each word of an arriving message adds to the score of each label that the message gets."""
    arrivals, model = _arrival_labels(spark, data_dir)
    found = arrivals.filter(F.size("labels") > 0).select("arrival_id", "message", "labels")
    words = model.featurizer().terms(found, []).select("arrival_id", "labels", F.inline(term_values(F.col("terms"))))
    weights = unique_weights(model.weights).filter("weight != 0")
    return words.join(weights, "idx").filter(F.array_contains("labels", F.col("category"))).select(
        "arrival_id", "category", "term", (F.col("value") * F.col("weight")).alias("contribution"))


def daily_needs(arrivals: DataFrame, names: list[str]) -> DataFrame:
    """(day, category, count) for every name and every day from the first arrival to the last, from ``labels``.

    The day, in UTC, is that of sending, or of receipt where the former isn't known.
    """
    days = arrivals.select(F.coalesce("sent_at", "received_at").cast("date").alias("day"), "labels")
    counts = days.select("day", F.explode("labels").alias("category")).groupBy("day", "category").agg(F.count("*").alias("count"))
    span = days.agg(F.min("day").alias("first"), F.max("day").alias("last")).filter("first is not null")
    grid = span.select(F.explode(F.sequence("first", "last")).alias("day")).select(
        "day", F.explode(F.array(*map(F.lit, names))).alias("category"))
    return grid.join(counts, ["day", "category"], "left").fillna(0, ["count"])


def surges(daily: DataFrame, days: int = USUAL_DAYS) -> DataFrame:
    """Days whose count lies more than three standard deviations above the mean of the ``days`` before.

    Both sides are multiplied out to whole numbers, so that a count on the limit is no surge.
    """
    before = Window.partitionBy("category").orderBy("day").rowsBetween(-days, -1)
    count = F.col("count")
    stats = daily.select("day", "category", "count", F.count("*").over(before).alias("n"),
                         F.sum("count").over(before).alias("total"), F.sum(count * count).over(before).alias("squares"))
    above = days * count - F.col("total")
    surge = (above > 0) & (above * above > 9 * (days * F.col("squares") - F.col("total") * F.col("total")))
    return stats.filter((F.col("n") == days) & surge).select("day", "category", "count", (F.col("total") / days).alias("usual"))


def need_surges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days on which a need is reported far more often than in the two weeks before."""
    arrivals, model = _arrival_labels(spark, data_dir)
    return surges(daily_needs(arrivals, model.names))
