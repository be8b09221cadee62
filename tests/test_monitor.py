"""Calibration and drift against plain Python."""

import datetime
import math
import random
from collections import Counter

import pyarrow as pa
import pytest

from triage.operators.calibration import calibration_steps
from triage.operators.drift import weekly_divergence


def best_rising(rows):
    """The best rising fit at each score: the highest, over starts up to it, of the lowest mean over ends from it."""
    scores = sorted({score for score, _ in rows})

    def mean(low, high):
        inside = [truth for score, truth in rows if low <= score <= high]
        return sum(inside) / len(inside)

    return {s: max(min(mean(low, high) for high in scores if high >= s) for low in scores if low <= s) for s in scores}


def test_calibration_is_the_best_rising_fit(spark):
    rng = random.Random(4)
    rows = {"a": [(s, int(rng.random() < 0.5 + s / 12)) for s in (rng.randint(-20, 20) / 4 for _ in range(300))],
            "one": [(0.5, 1)], "falls": [(-1.0, 1), (1.0, 0), (1.0, 0)]}
    flat = [(name, *row) for name, found in rows.items() for row in found]
    df = spark.createDataFrame(flat, "category string, score double, truth int").repartition(5)
    steps = calibration_steps(df).orderBy("category", "step").collect()
    for name, found in rows.items():
        mine = [r for r in steps if r.category == name]
        assert [r.step for r in mine] == list(range(1, len(mine) + 1)) and sum(r.n_rows for r in mine) == len(found)
        assert all(a.probability < b.probability and a.max_score < b.min_score for a, b in zip(mine, mine[1:]))
        for score, best in best_rising(found).items():
            assert [r.probability for r in mine if r.min_score <= score <= r.max_score] == pytest.approx([best])
    assert calibration_steps(df.limit(0)).count() == 0


def test_divergence_matches_its_definition(spark):
    weeks = [datetime.date(2026, 3, day) for day in (2, 9, 16, 23)]
    usual = {"words": Counter(a=3, b=1), "length": Counter({"0-9": 4})}
    found = {(weeks[0], "words"): Counter(a=6, b=2), (weeks[1], "words"): Counter(c=5), (weeks[2], "words"): Counter(a=1, c=2),
             (weeks[0], "length"): Counter({"0-9": 1, "50+": 1}), (weeks[0], "labels"): Counter(food=1)}
    weekly = spark.createDataFrame([(w, f, i, n) for (w, f), c in found.items() for i, n in c.items()],
                                   "week date, feature string, item string, n long")
    model = spark.createDataFrame([(f, i, n) for f, c in usual.items() for i, n in c.items()], "feature string, item string, n long")
    result = {(r.week, r.feature): r for r in weekly_divergence(
        weekly, model, spark.createDataFrame([(w,) for w in weeks], "week date")).collect()}
    assert len(result) == 12

    for key, row in result.items():
        week, base = found.get(key, Counter()), usual.get(key[1], Counter())
        assert row.n == week.total()
        if not week or not base:
            assert row.divergence is None
            continue
        total = 0.0
        for item in week | base:
            p, q = week[item] / week.total(), base[item] / base.total()
            total += sum(x * math.log2(2 * x / (p + q)) for x in (p, q) if x) / 2
        assert row.divergence == pytest.approx(total)
    assert result[weeks[0], "words"].divergence == 0 and result[weeks[1], "words"].divergence == 1
