"""The SQL path: the dashboard query through ``spark.sql`` on views of the
stored tables gives the rows of the DataFrame job it mirrors."""

from __future__ import annotations

from immunotally import jobs
from immunotally import schema as S
from tests.helpers import assert_same_rows, spark_rows


def test_table_query_equals_annotated_frequencies(spark, sf_medium):
    got = jobs.table_query(spark, sf_medium)
    want = jobs.annotated_frequencies(spark, sf_medium)
    assert got.columns == want.columns
    assert_same_rows(spark_rows(got), spark_rows(want))


def test_table_query_with_very_large_counts(spark, scratch):
    rows = {"cell_counts": ([(1, "s", "b_cell", 10**18), (2, "s", "nk_cell", 3 * 10**18)], S.CELL_COUNTS),
            "samples": ([("s", "p", "PBMC", "miraclib", "yes", 0)], S.SAMPLES), "patients": ([("p", "prj", 40, "F", "melanoma")], S.PATIENTS)}
    for name, (data, schema) in rows.items():
        spark.createDataFrame(data, schema).write.parquet(f"{scratch}/{name}.parquet")
    assert {r.id: r.percentage for r in jobs.table_query(spark, scratch).collect()} == {1: 25.0, 2: 75.0}
