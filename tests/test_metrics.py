import pytest

from triage.operators import metrics as M


def _rows(spark):
    y = [[1, 0], [1, 1], [0, 1], [1, 0]]
    p = [[1, 0], [1, 0], [0, 0], [0, 0]]
    return spark.createDataFrame(list(zip(y, p)), "y array<int>, y_hat array<int>")


def test_weighted_scores(spark):
    s = M.weighted_scores(M.confusion(_rows(spark), ["a", "b"])).first()
    assert s.accuracy == pytest.approx(0.25)
    assert s.precision == pytest.approx(0.6)
    assert s.recall == pytest.approx(0.4)
    assert s.f1 == pytest.approx(0.48)
    assert M.subset_accuracy(_rows(spark)).first()[0] == pytest.approx(0.25)


def test_report_second_label(spark):
    rep = M.classification_report(M.confusion(_rows(spark), ["a", "b"]))
    one = rep.where("category = 'b' and row = '1'").first()
    assert one.precision is None and one.recall == 0 and one.f1 == 0 and one.support == 2
    acc = rep.where("category = 'b' and row = 'accuracy'").first()
    assert acc.f1 == pytest.approx(0.5) and acc.support == 4


def test_report_skips_unseen_class(spark):
    df = spark.createDataFrame([([1], [1]), ([1], [1])], "y array<int>, y_hat array<int>")
    rows = {r.row for r in M.classification_report(M.confusion(df, ["a"])).collect()}
    assert rows == {"1", "accuracy", "macro avg", "weighted avg"}
