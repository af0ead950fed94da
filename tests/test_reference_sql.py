"""Each query that has a reference SQL file beside its code returns exactly
the rows (and column names) of that SQL run by DuckDB over the same tables."""

from __future__ import annotations

from pathlib import Path

import pytest

import immunotally
from immunotally import jobs
from tests.helpers import assert_same_rows, duckdb_rows, spark_rows

SQL_FILES = sorted(Path(immunotally.__file__).parent.rglob("*.sql"))


def test_every_sql_file_names_a_job():
    assert SQL_FILES
    for path in SQL_FILES:
        assert hasattr(jobs, path.stem), path.stem


@pytest.mark.parametrize("path", SQL_FILES, ids=lambda p: p.stem)
def test_matches_reference_sql(spark, sf_medium, path):
    df = getattr(jobs, path.stem)(spark, sf_medium)
    cols, want = duckdb_rows(path.read_text(), sf_medium)
    assert df.columns == cols
    assert_same_rows(spark_rows(df), want)
