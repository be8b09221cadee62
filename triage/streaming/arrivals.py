"""Structured Streaming over arriving messages.

Both jobs read a folder of arrival files as a file stream, keep their
progress in a checkpoint folder and can be stopped and restarted at any
point between micro-batches without losing or repeating results:

* ``classify_stream`` scores every new arrival with a saved model. Redelivered
  arrivals (the same arrival_id, the whole row repeated) are dropped by
  Spark's streaming de-duplication, whose state holds the ids already seen.
  Each micro-batch writes its rows to a folder named by the batch id, in
  overwrite mode, so a batch replayed after a failure replaces its own output.
* ``length_histogram_stream`` keeps a running count of distinct arrivals per
  message-length bin; each micro-batch rewrites the complete (six-row) result.
* ``needs_timeline_stream`` counts messages per hour of sending and predicted need. Each
  micro-batch stores what it adds to any hour, earlier ones included, in its own folder.

Scoring is stateless per message, so arrival and device times play no part;
late or out-of-order files are scored like any other.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from triage import schemas
from triage.functions import text
from triage.operators import scoring
from triage.operators.profile import bin_domain
from triage.sources.model_store import LinearTextModel

STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def arrival_stream(spark: SparkSession, source: str, files_per_batch: int | None = None) -> DataFrame:
    """New arrivals, each arrival_id once, from a folder of Parquet files or a pattern of files and folders.

    Every id seen stays in the stream's state, as a redelivery may come at any time. The
    state is kept on disk, so it may outgrow an executor's memory.
    """
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)
    reader = spark.readStream.schema(schemas.ARRIVALS).option("recursiveFileLookup", "true")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source).dropDuplicates(["arrival_id"])


def start(stream: DataFrame, write_batch: Callable[[DataFrame, int], None], checkpoint_dir: str, available_now: bool,
          mode: str = "append") -> StreamingQuery:
    writer = stream.writeStream.outputMode(mode).foreachBatch(write_batch).option("checkpointLocation", checkpoint_dir)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def classify_stream(spark: SparkSession, source_dir: str, model_path: str, sink_dir: str,
                    checkpoint_dir: str,
                    files_per_batch: int | None = None, available_now: bool = True
                    ) -> StreamingQuery:
    """Start scoring arrivals into ``sink_dir`` (arrival_id, category, predicted)."""
    model = LinearTextModel.load(spark, model_path)
    names = model.names
    model.featurizer()
    stream = arrival_stream(spark, source_dir, files_per_batch).select("arrival_id", "message")

    def score_batch(batch: DataFrame, batch_id: int) -> None:
        rows = scoring.long_predictions(model.predict(batch), ["arrival_id"], names)
        rows.write.mode("overwrite").parquet(f"{sink_dir}/batch={batch_id}")

    return start(stream, score_batch, checkpoint_dir, available_now)


def read_classified(spark: SparkSession, sink_dir: str) -> DataFrame:
    return spark.read.schema("arrival_id bigint, category string, predicted int").parquet(
        f"{sink_dir}/batch=*")


def length_histogram_stream(spark: SparkSession, source_dir: str, sink_dir: str,
                            checkpoint_dir: str,
                            files_per_batch: int | None = None, available_now: bool = True
                            ) -> StreamingQuery:
    """Start the running histogram of distinct arrivals per length bin."""
    stream = arrival_stream(spark, source_dir, files_per_batch).select("arrival_id", "message")
    binned = stream.select(text.bin_order(text.word_count(F.col("message"))).alias("bin_order"))
    counts = binned.where(F.col("bin_order").isNotNull()).groupBy("bin_order").count()

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(sink_dir)

    return start(counts, write_batch, checkpoint_dir, available_now, "complete")


def read_histogram(spark: SparkSession, sink_dir: str) -> DataFrame:
    """The latest histogram over all six bins (empty bins as 0)."""
    counts = spark.read.schema("bin_order int, count bigint").parquet(sink_dir)
    return (bin_domain(spark).join(F.broadcast(counts), "bin_order", "left")
            .select("word_count_bin", F.coalesce("count", F.lit(0)).cast("long").alias("count")))


def needs_timeline_stream(spark: SparkSession, source_dir: str, model_path: str, sink_dir: str, checkpoint_dir: str,
                          files_per_batch: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Start counting arrivals per clock hour (UTC) and label that the model predicts.

    The hour is that of sending, or of receipt where the former isn't known.
    """
    model = LinearTextModel.load(spark, model_path)
    hour = F.date_trunc("hour", F.coalesce("sent_at", "received_at"))
    stream = arrival_stream(spark, source_dir, files_per_batch).select("message", hour.alias("hour"))

    def count_batch(batch: DataFrame, batch_id: int) -> None:
        labels = scoring.positive_labels(F.col("predictions"), model.names)
        counts = model.predict(batch).select("hour", F.explode(labels).alias("category")).groupBy("hour", "category").count()
        counts.write.mode("overwrite").parquet(f"{sink_dir}/batch={batch_id}")

    return start(stream, count_batch, checkpoint_dir, available_now)


def read_timeline(spark: SparkSession, sink_dir: str) -> DataFrame:
    """hour, category and count over all micro-batches so far."""
    added = spark.read.schema("hour timestamp, category string, count bigint").parquet(f"{sink_dir}/batch=*")
    return added.groupBy("hour", "category").agg(F.sum("count").alias("count"))
