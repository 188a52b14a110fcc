"""Compare a Spark result with reference SQL run by DuckDB over the same files."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

TABLES = ["layoffs", "housing", "covid_deaths", "covid_vaccinations"]


def duckdb_rows(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(v):
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def normalise(rows) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in rows]


def assert_same_rows(df, sql: str, data_dir: str, ordered_by: list[str] | None = None) -> None:
    """Same column names and the same multiset of rows.

    With ``ordered_by``, also check that the Spark rows come sorted the way
    the SQL sorts them on those columns.
    """
    names, expected = duckdb_rows(sql, data_dir)
    got = [tuple(r) for r in df.collect()]
    assert df.columns == names, (df.columns, names)
    g, e = Counter(normalise(got)), Counter(normalise(expected))
    if g != e:
        missing = list((e - g).elements())[:5]
        extra = list((g - e).elements())[:5]
        raise AssertionError(f"{len(got)} rows vs {len(expected)} expected; "
                             f"missing {missing}; unexpected {extra}")
    if ordered_by:
        idx = [names.index(c) for c in ordered_by]
        got_keys = [tuple(_norm(r[i]) for i in idx) for r in got]
        exp_keys = [tuple(_norm(r[i]) for i in idx) for r in expected]
        assert got_keys == exp_keys, "rows are not in the expected order"
