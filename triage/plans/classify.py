"""Scoring with a given linear model: the labelled table, new arrivals, and the
quality of the predictions against the labels.

The given model is the ``label_weights`` table (unigram features, label names
from the packed labels) with the folder's lexicon and exception list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triage.functions.display import display_name
from triage.operators import metrics as M
from triage.operators import scoring
from triage.operators.profile import kept_labels
from triage.plans.prepare import clean_rows, names_of, stored_clean_rows
from triage.session import run_folder
from triage.sources import raw
from triage.sources.model_store import LinearTextModel

KEY = ["id", "message"]
# A stream reads folders or patterns. This one matches just that name, be it a file or a folder.
ARRIVAL_FILES = "arrivals.parque[t]"


def given_model(spark: SparkSession, data_dir: str, names: list[str] | None = None
                ) -> LinearTextModel:
    names = names if names is not None else names_of(spark, data_dir)
    return LinearTextModel(
        names=names,
        weights=raw.scan_label_weights(spark, raw.table_path(data_dir, "label_weights")),
        lexicon=raw.scan_lexicon(spark, raw.table_path(data_dir, "lexicon")),
        exceptions=raw.scan_lemma_exceptions(spark, raw.table_path(data_dir, "lemma_exceptions")),
        ngram_max=1)


def distinct_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per arrival_id; a redelivery repeats the whole row."""
    return raw.scan_arrivals(spark, raw.table_path(data_dir, "arrivals")).dropDuplicates(
        ["arrival_id"])


def predict_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    labelled, names = clean_rows(spark, data_dir)
    model = given_model(spark, data_dir, names)
    return model.predict(labelled.select(*KEY).distinct())


def _arrival_arrays(spark: SparkSession, data_dir: str) -> tuple[DataFrame, list[str]]:
    names = names_of(spark, data_dir)
    model = given_model(spark, data_dir, names)
    arrivals = distinct_arrivals(spark, data_dir).select("arrival_id", "message")
    return model.predict(arrivals), names


def classify_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    arrays, names = _arrival_arrays(spark, data_dir)
    return scoring.long_predictions(arrays, ["arrival_id"], names)


def positive_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    arrays, names = _arrival_arrays(spark, data_dir)
    return arrays.select("arrival_id", scoring.positive_labels(F.col("predictions"), names).alias("labels"))


def predicted_label_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    arrays, names = _arrival_arrays(spark, data_dir)
    sums = arrays.agg(*[F.count_if(F.get(F.col("predictions"), i) == 1).alias(f"c{i}")
                        for i in range(len(names))])
    return sums.select(F.inline(F.array(*[
        F.struct(F.lit(n).alias("category"), F.col(f"c{i}").alias("count"))
        for i, n in enumerate(names)])))


def label_display_name(spark: SparkSession, data_dir: str) -> DataFrame:
    names = names_of(spark, data_dir)
    df = spark.createDataFrame([(n,) for n in names], "category string")
    return df.select("category", display_name(F.col("category")).alias("display_name"))


def classify(spark: SparkSession, model_path: str, arrivals: DataFrame, output: str) -> DataFrame:
    """Classify a table of new messages with a saved model and write the result.

    Output rows: arrival_id, message (as stored) and positive_labels, the
    display names of the labels predicted 1 in label-name order.
    """
    model = LinearTextModel.load(spark, model_path)
    unique = arrivals.dropDuplicates(["arrival_id"]).select("arrival_id", "message")
    labels = scoring.positive_labels(F.col("predictions"), model.names, display_name)
    result = model.predict(unique).select("arrival_id", "message", labels.alias("positive_labels"))
    result.write.mode("overwrite").parquet(output)
    return spark.read.parquet(output)


def classify_job(spark: SparkSession, data_dir: str) -> DataFrame:
    folder = run_folder(spark, "classify")
    given_model(spark, data_dir).save(f"{folder}/model")
    arrivals = raw.scan_arrivals(spark, raw.table_path(data_dir, "arrivals"))
    return classify(spark, f"{folder}/model", arrivals, f"{folder}/classified")


def model_save_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the given model, load it in a new session and score the clean rows."""
    folder = run_folder(spark, "model")
    given_model(spark, data_dir).save(folder)
    fresh = spark.newSession()
    model = LinearTextModel.load(fresh, folder)
    labelled, _ = clean_rows(fresh, data_dir)
    return model.predict(labelled.select(*KEY).distinct())


# ---- quality of the given model on the labelled table ------------------------

def truth_and_predictions(spark: SparkSession, data_dir: str) -> tuple[DataFrame, list[str]]:
    """Every clean row with y (kept labels) and y_hat (the model's, same labels)."""
    labelled, names = stored_clean_rows(spark, data_dir)
    kept = kept_labels(labelled, names)
    return compared(given_model(spark, data_dir, names), labelled, kept), kept


def compared(model: LinearTextModel, labelled: DataFrame, kept: list[str]) -> DataFrame:
    """y, the values of the kept labels, and y_hat, what the model predicts, of every row."""
    return model.predict(labelled).select(
        F.array(*[F.col(f"`{n}`") for n in kept]).alias("y"),
        F.array(*[F.get("predictions", model.names.index(n)) for n in kept]).alias("y_hat"))


def _scores(spark: SparkSession, data_dir: str) -> DataFrame:
    df, kept = truth_and_predictions(spark, data_dir)
    return M.weighted_scores(M.confusion(df, kept))


def subset_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    df, _ = truth_and_predictions(spark, data_dir)
    return M.subset_accuracy(df)


def weighted_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    return _scores(spark, data_dir).select("f1")


def weighted_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    return _scores(spark, data_dir).select("precision")


def weighted_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    return _scores(spark, data_dir).select("recall")


def custom_scorer(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.scorer_table(_scores(spark, data_dir), refit="accuracy")


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    df, kept = truth_and_predictions(spark, data_dir)
    return M.classification_report(M.confusion(df, kept))


# ---- arrivals as a stream ----------------------------------------------------

def classify_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the arrivals as a stream with the given model, then read the sink."""
    from triage.streaming.arrivals import classify_stream as start, read_classified
    folder = run_folder(spark, "stream")
    given_model(spark, data_dir).save(f"{folder}/model")
    query = start(spark, f"{data_dir}/{ARRIVAL_FILES}", f"{folder}/model", f"{folder}/sink",
                  f"{folder}/checkpoint")
    query.awaitTermination()
    return read_classified(spark, f"{folder}/sink")


def arrival_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the length histogram over the arrivals file as a stream, then read it."""
    from triage.streaming.arrivals import length_histogram_stream, read_histogram
    folder = run_folder(spark, "histogram")
    query = length_histogram_stream(spark, f"{data_dir}/{ARRIVAL_FILES}", f"{folder}/sink",
                                    f"{folder}/checkpoint")
    query.awaitTermination()
    return read_histogram(spark, f"{folder}/sink")


def needs_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the arrivals per hour and predicted need as a stream, then read the counts."""
    from triage.streaming.arrivals import needs_timeline_stream, read_timeline
    folder = run_folder(spark, "timeline")
    given_model(spark, data_dir).save(f"{folder}/model")
    query = needs_timeline_stream(spark, f"{data_dir}/{ARRIVAL_FILES}", f"{folder}/model", f"{folder}/sink", f"{folder}/checkpoint")
    query.awaitTermination()
    return read_timeline(spark, f"{folder}/sink")
