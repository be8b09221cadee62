from triage.operators import labels as L
from triage.plans import prepare as P


def test_values_and_clamp(spark):
    cats = spark.createDataFrame([(1, "a-2;b-10;c--1;d-x;e-")], "id long, categories string")
    vals = L.label_clamp(L.label_values(L.label_split(cats))).orderBy("pos").collect()
    assert [(r.pos, r.value) for r in vals] == [(1, 1), (2, 0), (3, 1), (4, None), (5, None)]


def test_names_and_validation(spark):
    rows = [(5, "a-1;b-0"), (3, "a-0;b-1"), (3, "a-0;b-0"), (7, None), (8, "a-1"),
            (9, "a-1;c-0"), (10, "a-1;b-x"), (11, "a-1;b-0;")]
    cats = spark.createDataFrame(rows, "id long, categories string")
    assert L.resolve_label_names(cats) == ["a", "b"]
    rejected = {r.id: r.reason for r in L.category_row_validation(cats, ["a", "b"]).collect()}
    assert rejected == {7: "null", 8: "field_count", 9: "name_mismatch", 10: "bad_value",
                        11: "field_count"}


def test_dedup_after_clamp_keeps_conflicts(spark):
    messages = spark.createDataFrame([(1, "m", None, "news"), (2, "n", None, "news")],
                                     "id long, message string, original string, genre string")
    cats = spark.createDataFrame([(1, "a-1;b-0"), (1, "a-2;b-0"), (2, "a-0;b-0"), (2, "a-1;b-0")],
                                 "id long, categories string")
    clean, names = P.build(spark, messages, cats)
    got = sorted((r.id, r.a, r.b) for r in clean.collect())
    assert names == ["a", "b"] and got == [(1, 1, 0), (2, 0, 0), (2, 1, 0)]


def test_join_multiplies_repeated_ids(spark):
    from triage.operators.joins import skew_aware_join
    left = spark.createDataFrame([(1, "x"), (1, "y"), (2, "z")] + [(9, f"h{i}") for i in range(300)],
                                 "id long, a string")
    right = spark.createDataFrame([(1, "p"), (1, "q"), (9, "r"), (None, "s")], "id long, b string")
    got = skew_aware_join(left, right, "id", share=0.5)
    assert got.count() == 4 + 300
    assert sorted(r.b for r in got.where("id = 1").collect()) == ["p", "p", "q", "q"]


def test_repeated_rows_go_before_labels_become_columns(spark):
    # The placeholder id 1 is frequent enough to be joined apart.
    messages = spark.createDataFrame([(i, "water", None, "news") for i in [1, 1, 1, *range(2, 150)]],
                                     "id long, message string, original string, genre string")
    packed = [(i, value) for i in range(1, 150) for value in ("a-0;b-1", "a-0;b-3", "a-1;b-0")]
    rows, names = P.build(spark, messages, spark.createDataFrame(packed, "id long, categories string"))
    assert names == ["a", "b"] and sorted((r.id, r.a, r.b) for r in rows.collect()) == sorted(
        (i, *labels) for i in range(1, 150) for labels in ((0, 1), (1, 0)))
    plan = rows._jdf.queryExecution().optimizedPlan().toString()
    assert all("flags" in line for line in plan.splitlines() if "Aggregate" in line)
