"""Stream scoring survives a restart and matches batch scoring."""

import datetime
import os
import tempfile

from triage.operators.features import INTERCEPT
from triage.sources.model_store import LinearTextModel
from triage.streaming import arrivals as S


def _model(spark):
    # A made-up two-label model: an intercept for 'flood' and one bucket weight.
    weights = spark.createDataFrame([("flood", INTERCEPT, -0.5), ("flood", 38719, 2.0),
                                     ("fire", INTERCEPT, 0.25)],
                                    "category string, idx int, weight double")
    lex = spark.createDataFrame([("flood",)], "lemma string")
    exc = spark.createDataFrame([], "form string, lemma string")
    return LinearTextModel(names=["flood", "fire", "cold"], weights=weights, lexicon=lex,
                           exceptions=exc)


def _write_arrivals(spark, folder, name, rows):
    ts = datetime.datetime(2026, 3, 1)
    df = spark.createDataFrame([(i, ts, None, "sms", m) for i, m in rows],
                               "arrival_id long, received_at timestamp, sent_at timestamp, "
                               "channel string, message string")
    df.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, name))


def test_restart_without_loss_or_repeat(spark):
    root = tempfile.mkdtemp(prefix="stream-")
    src = os.path.join(root, "src")
    model_path = os.path.join(root, "model")
    _model(spark).save(model_path)
    _write_arrivals(spark, src, "a", [(1, "Floods everywhere"), (2, None), (3, "quiet")])
    args = (spark, src, model_path, os.path.join(root, "sink"), os.path.join(root, "ckpt"))
    S.classify_stream(*args).awaitTermination()
    # Second delivery: a redelivered arrival and a new one, after a restart.
    _write_arrivals(spark, src, "b", [(1, "Floods everywhere"), (4, "flood")])
    S.classify_stream(*args).awaitTermination()
    got = sorted(tuple(r) for r in S.read_classified(spark, os.path.join(root, "sink")).collect())
    assert len(got) == 4 * 3
    pred = {(a, c): p for a, c, p in got}
    assert pred[(2, "fire")] == 1 and pred[(2, "flood")] == 0 and pred[(3, "cold")] == 0
    assert pred[(1, "flood")] == 1 and pred[(4, "flood")] == 1 and pred[(3, "flood")] == 0


def test_histogram_stream_counts_distinct(spark):
    root = tempfile.mkdtemp(prefix="hist-")
    src = os.path.join(root, "src")
    _write_arrivals(spark, src, "a", [(1, "one two"), (2, None), (3, "?!")])
    _write_arrivals(spark, src, "b", [(1, "one two"), (4, " ".join(["w"] * 11))])
    S.length_histogram_stream(spark, src, os.path.join(root, "sink"), os.path.join(root, "ck"),
                              files_per_batch=1).awaitTermination()
    got = {r.word_count_bin: r["count"] for r in S.read_histogram(spark, os.path.join(root, "sink")).collect()}
    assert got == {"0-9": 1, "10-19": 1, "20-29": 0, "30-39": 0, "40-49": 0, "50+": 0}


def test_timeline_counts_late_and_repeated_arrivals_once(spark):
    root = tempfile.mkdtemp(prefix="timeline-")
    _model(spark).save(os.path.join(root, "model"))
    args = (spark, os.path.join(root, "src"), os.path.join(root, "model"), os.path.join(root, "sink"), os.path.join(root, "ckpt"))
    received, early = datetime.datetime(2026, 3, 2, 10, 5), datetime.datetime(2026, 3, 1, 9, 59)
    # Made-up deliveries: the second one, after a restart, repeats an arrival and brings a late one.
    for name, rows in [("a", [(1, None, "Floods"), (2, early, "quiet")]), ("b", [(1, None, "Floods"), (3, early, "flood")])]:
        df = spark.createDataFrame([(i, received, sent, "sms", text) for i, sent, text in rows], S.schemas.ARRIVALS)
        df.coalesce(1).write.parquet(os.path.join(root, "src", name))
        query = S.needs_timeline_stream(*args)
        query.awaitTermination()
        assert "rocksdb" in query.lastProgress.json.lower()
    got = {(r.hour.isoformat(), r.category): r["count"] for r in S.read_timeline(spark, args[3]).collect()}
    early, late = "2026-03-01T09:00:00", "2026-03-02T10:00:00"
    assert got == {(early, "fire"): 2, (early, "flood"): 1, (late, "fire"): 1, (late, "flood"): 1}
