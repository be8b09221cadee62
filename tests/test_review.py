"""Thresholds, word contributions and surges against plain Python."""

import datetime
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from triage.functions.murmur import signed_counts, term_values
from triage.operators.thresholds import best_thresholds
from triage.plans.review import surges


def plain_f1(rows, cut):
    hits = sum(score > cut and truth for score, truth in rows)
    return 2 * hits / (sum(score > cut for score, _ in rows) + sum(truth for _, truth in rows) or 1)


def test_thresholds_reach_the_best_f1(spark):
    rng = random.Random(3)
    rows = defaultdict(list)
    for category, share in [("a", 0.5), ("b", 0.05), ("c", 0.9)]:
        # Few distinct scores, so that many rows tie.
        rows[category] = [(rng.randint(-9, 9) / 4, int(rng.random() < share)) for _ in range(300)]
    rows["none"], rows["one"] = [(0.5, 0), (-1.0, 0)], [(-2.0, 1)]
    flat = [(category, *row) for category, found in rows.items() for row in found]
    df = spark.createDataFrame(flat, "category string, score double, truth int")
    result = {r.category: r for r in best_thresholds(df.repartition(5)).collect()}
    assert set(result) == set(rows)
    for category, found in rows.items():
        best = max(plain_f1(found, cut) for cut in [-99, *(score for score, _ in found)])
        assert result[category].best_f1 == pytest.approx(best)
        assert plain_f1(found, result[category].threshold) == pytest.approx(best)
        assert result[category].f1_at_zero == pytest.approx(plain_f1(found, 0))


def test_term_values_add_up_to_the_vector(spark):
    terms = [["a", "b", "a", "flood"], []]
    found = [r[0] for r in spark.createDataFrame([(t,) for t in terms], "t array<string>").select(term_values(F.col("t"))).collect()]
    buckets, counts = signed_counts(terms)[0]
    length = sum(c * c for c in counts) ** 0.5
    assert {r.idx: r.value for r in found[0]} == pytest.approx({b: c / length for b, c in zip(buckets, counts)})
    assert found[1] == []


def test_a_count_on_the_limit_is_no_surge(spark):
    # Of these 14 days the mean is 2 and the deviation 1, so the limit is 5.
    counts = [1, 3] * 7 + [5, 0]
    days = [(datetime.date(2026, 3, 1) + datetime.timedelta(i), name, n + more * (i == 14))
            for name, more in [("at", 0), ("above", 1)] for i, n in enumerate(counts)]
    found = surges(spark.createDataFrame(days, "day date, category string, count long")).collect()
    assert [(r.day.day, r.category, r["count"], r.usual) for r in found] == [(15, "above", 6, 2.0)]
