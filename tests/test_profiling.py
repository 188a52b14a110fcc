"""Estimated distinct counts against exact counts."""

from __future__ import annotations

import duckdb
import pytest

from tablewash.operators.profiling import approx_distinct_profile
from tablewash.plans import layoffs as L


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_layoffs_profile_within_five_percent(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    got = {r["column_name"]: r["distinct_values"] for r in L.layoffs_distinct_counts_approx(spark, data_dir).collect()}
    assert sorted(got) == sorted(L.COLUMNS)
    con = duckdb.connect()
    for c, estimate in got.items():
        exact = con.execute(f"SELECT count(DISTINCT {c}) FROM read_parquet('{data_dir}/layoffs.parquet')").fetchone()[0]
        assert abs(estimate - exact) <= 0.05 * exact, (c, estimate, exact)


def test_profile_counts_values_exactly_and_skips_null(spark):
    df = spark.createDataFrame(
        [("A", None, 0.0, 1), ("a", None, -0.0, 1), ("á", None, 2.5, None), ("A ", None, None, 2)],
        "t string, n string, x double, i int")
    got = {r["column_name"]: r["distinct_values"] for r in approx_distinct_profile(df).collect()}
    assert got == {"t": 4.0, "n": 0.0, "x": 2.0, "i": 2.0}


def test_profile_of_empty_table_has_a_row_per_column(spark):
    df = spark.range(0).selectExpr("cast(id AS string) AS a", "id AS b")
    assert sorted(tuple(r) for r in approx_distinct_profile(df).collect()) == [("a", 0.0), ("b", 0.0)]
