import numpy as np
import pytest

from triage.operators import labels


def test_packed_row_with_a_final_newline_is_rejected(spark):
    rows = spark.createDataFrame([(1, "a-1;b-0"), (2, "a-1;b-0\n")], "id long, categories string")
    found = labels.category_row_validation(rows, ["a", "b"]).collect()
    assert [(r.id, r.reason) for r in found] == [(2, "name_mismatch")]
