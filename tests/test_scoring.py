"""Scores of the broadcast matrix against those of the join, and both against a sum by hand."""

import pytest

from triage.functions import murmur
from triage.operators import scoring
from triage.operators.features import INTERCEPT, Featurizer
from triage.operators.lemmas import Lemmatizer

NAMES = ["flood", "fire", "cold"]


def _model(spark):
    lexicon = spark.createDataFrame([("flood",)], "lemma string")
    featurizer = Featurizer(Lemmatizer.from_tables(lexicon, spark.createDataFrame([], "form string, lemma string")))
    bucket = {word: abs(int(murmur.murmur3_32([word])[0])) % murmur.N_FEATURES for word in ["flood", "street"]}
    # Made-up weights, with an exact copy of one row and a label that isn't asked for.
    rows = [("flood", bucket["flood"], 2.0), ("flood", bucket["flood"], 2.0), ("flood", INTERCEPT, -0.5),
            ("fire", bucket["street"], 0.25), ("fire", bucket["flood"], -1.0), ("other", bucket["flood"], 9.0)]
    return featurizer, spark.createDataFrame(rows, "category string, idx int, weight double")


def test_matrix_and_join_agree(spark):
    featurizer, weights = _model(spark)
    texts = ["Floods in the street", "flood flood", "?!", None, "", "quiet", "flood flood"]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id long, message string")
    found = [{r.id: r.scores for r in scoring.with_scores(rows, featurizer, weights, NAMES, max_broadcast=limit).collect()}
             for limit in (100, 3)]
    assert len(found[0]) == len(texts)
    for i in range(len(texts)):
        assert found[0][i] == pytest.approx(found[1][i])
    sign = 1 if murmur.murmur3_32(["flood"])[0] >= 0 else -1
    assert found[0][1] == pytest.approx([2 * sign - 0.5, -sign, 0])
    assert found[0][2] == found[0][3] == pytest.approx([-0.5, 0, 0])


def test_scoring_adds_no_shuffle(spark):
    featurizer, weights = _model(spark)
    rows = spark.createDataFrame([("flood",)], "message string")
    plan = scoring.with_scores(rows, featurizer, weights, NAMES)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan


def test_constant_labels_keep_their_value(spark):
    row = spark.createDataFrame([([1.0, -1.0, 0.0],)], "scores array<double>")
    assert row.select(scoring.predictions(row.scores, NAMES, {"fire": 1})).first()[0] == [1, 1, 0]
