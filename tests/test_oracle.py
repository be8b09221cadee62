"""Queries compared with their reference SQL run by DuckDB on the same tables."""

import duckdb
import pytest

from triage.plans import prepare, reference_sql

QUERIES = {
    "messages_scan": prepare.messages_scan,
    "categories_scan": prepare.categories_scan,
    "label_split": prepare.label_split,
    "label_names": prepare.label_names,
    "unmatched_ids": prepare.unmatched_ids,
    "category_row_validation": prepare.category_row_validation,
}


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_query_matches_sql(spark, small_dir, name):
    con = duckdb.connect()
    for table in ["messages", "categories"]:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM '{small_dir}/{table}.parquet'")
    expected = sorted(con.sql(reference_sql.load(name)).fetchall(), key=repr)
    got = sorted((tuple(r) for r in QUERIES[name](spark, small_dir).collect()), key=repr)
    assert got == expected
