"""The profile of a table of eight rows, worked out by hand."""

import json

import pytest

from triage.operators import profile as O
from triage.plans.profile import profile_frames
from triage.sources.report import series_documents

# fire and flood tie, cold is 0 and dry 1 in every row; nothing has 11 to 20 words.
ROWS = [(" ".join(["w"] * n), flood, fire, 0, 1) for n, flood, fire in
        [(0, 1, 0), (1, 1, 0), (10, 0, 1), (21, 1, 1), (30, 0, 1), (31, 0, 0), (60, 0, 0)]] + [(None, 0, 0, 0, 1)]
NAMES = ["flood", "fire", "cold", "dry"]


@pytest.fixture
def labelled(spark):
    return spark.createDataFrame(ROWS, "message string, flood int, fire int, cold int, dry int")


def test_datasets(labelled):
    frames = profile_frames(labelled, NAMES)
    rows = {g: [r for r in frames.orderBy("_order").collect() if r.graph_id == g] for g in ["graph-0", "graph-1", "graph-2"]}
    assert [(r.category, r["count"]) for r in rows["graph-0"]] == [("dry", 8), ("fire", 3), ("flood", 3), ("cold", 0)]
    assert [r["count"] for r in rows["graph-1"]] == [2, 0, 2, 1, 0, 1]
    mix = [(r.word_count_bin, r["count"], r.total_count, r.percentage) for r in rows["graph-2"] if r.category == "flood"]
    assert mix == [("50+", 0, 2, 0.0), ("40-49", 0, 2, 0.0), ("30-39", 0, 2, 0.0), ("20-29", 1, 2, 50.0),
                   ("10-19", 0, 2, 0.0), ("0-9", 1, 2, 50.0)]
    assert {r.percentage for r in rows["graph-2"] if r.category == "cold"} == {None}
    assert [r.category for r in rows["graph-2"]] == sorted(NAMES * 6)


def test_series(labelled):
    series = {r.graph_id: json.loads(r.series) for r in series_documents(profile_frames(labelled, NAMES)).collect()}
    assert series["graph-0"] == {"category": ["dry", "fire", "flood", "cold"], "count": [8, 3, 3, 0]}
    assert series["graph-1"]["count"] == [2, 0, 2, 1, 0, 1] and len(series["graph-2"]["percentage"]) == 24


def test_single_results_agree_with_the_one_pass(labelled):
    binned, counts = O.with_bins(labelled), O.bin_counts(labelled, NAMES)
    for one, other in [(O.label_totals(labelled, NAMES), O.totals_of(counts, NAMES)),
                       (O.length_histogram(binned), O.histogram_of(counts)),
                       (O.label_unpivot(O.label_by_bin(binned, NAMES), NAMES), O.labels_by_bin_of(counts, NAMES))]:
        assert sorted(map(tuple, one.collect())) == sorted(map(tuple, other.collect()))
    assert O.kept_labels(labelled, NAMES) == ["flood", "fire"]
    shares = [r.share for r in O.length_bin_share(O.histogram_of(counts)).orderBy("bin_order").collect()]
    assert shares == pytest.approx([1 / 3, 0, 1 / 3, 1 / 6, 0, 1 / 6])


def test_no_rows_give_zeros(labelled):
    rows = profile_frames(labelled.limit(0), NAMES).collect()
    assert len(rows) == 4 + 6 + 24 and {r["count"] for r in rows} == {0}
