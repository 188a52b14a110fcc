"""Merges write only the parts of a table that a delivery changes."""

from __future__ import annotations

import datetime
import uuid

import pytest
from pyspark.sql import functions as F

from tablewash.operators.buckets import add_buckets
from tablewash.plans import covid, housing, layoffs
from tablewash.sources.workspace import Change, Workspace
from tablewash.streaming.progress import SERIES, ProgressTables
from tests.test_incremental import assert_same_bag


@pytest.fixture
def ws(spark, scratch) -> Workspace:
    name = f"parts_{uuid.uuid4().hex[:8]}"
    return Workspace(spark, root=str(scratch / name), database=name)


def folders(ws: Workspace, name: str) -> set[str]:
    return set(ws._version(name).folders)


def test_spellings_of_one_name_share_a_bucket(spark):
    names = ["Acmé", "ACME", "acme", None, "", *map(str, range(300))]
    rows = spark.createDataFrame([(n,) for n in names], "name string")
    got = {r["name"]: r["b"] for r in add_buckets(rows, F.col("name"), "b", "UNICODE_CI_AI", 16).collect()}
    assert len(got) == 305
    assert got["Acmé"] == got["ACME"] == got["acme"]
    assert got[None] == got[""]
    assert set(got.values()) == set(range(16))
    few = add_buckets(rows.limit(2), F.col("name"), "b", "UNICODE_CI_AI", 16).collect()
    assert {r["b"] for r in few} == {got["ACME"]}


def test_replaced_added_and_kept_parts(spark, ws):
    rows = spark.range(12).select("id", (F.col("id") % 3).alias("part"))
    ws.save_all({"t": Change(rows, "part")})
    ws.save_all({"t": Change(rows.filter("id = 1 OR id = 3"), "part", [0])})
    assert sorted(r["id"] for r in ws.table("t").collect()) == [1, 1, 2, 3, 4, 5, 7, 8, 10, 11]
    assert [r["id"] for r in ws.table("t", [0]).collect()] == [3]
    assert spark.table(ws.qualified("t")).count() == 10
    ws.save_all({"t": Change(rows.filter("id < 0"), "part", [0, 1, 2])})
    assert ws.table("t").count() == 0
    assert ws.table("t").columns == ["id"]


def test_old_versions_are_dropped_on_request(spark, ws):
    ws.save(spark.range(3), "t")
    other = Workspace(spark, root=ws.root, database=ws.database)
    other.save(spark.range(4), "t")
    old = folders(ws, "t")
    last = other.save(spark.range(5), "t")
    other.drop_old_versions()
    assert last.count() == ws.table("t").count() == 5
    assert not any(spark._jvm.java.io.File(f.removeprefix("file:")).exists() for f in old)
    assert len(list(spark._jvm.java.io.File(ws.path("t")).list())) == 2  # the first one belongs to another object


def test_a_delivery_of_one_company_writes_one_bucket(spark, ws, sf0001):
    raw = layoffs.read_raw(spark, sf0001).cache()
    tables = layoffs.LayoffsTables(ws, monthly=True, buckets=8)
    tables.load(raw)
    before = {name: folders(ws, name) for name in (tables.STAGED, tables.CLEANED, tables.BY_BUCKET)}
    # made-up event of a company that the table spells otherwise
    late = spark.createDataFrame([("ORVANTIS GROUP ", "Oslo", None, 12, "0.5", "3/6/2023", "Seed", "Norway", 7)], layoffs.RAW_SCHEMA)
    cleaned = tables.merge(late)
    for name, old in before.items():
        assert len(folders(ws, name) - old) == len(old - folders(ws, name)) == 1
    expected = layoffs.clean(raw.unionByName(late))
    assert_same_bag(cleaned, expected)
    assert_same_bag(ws.table(tables.MONTHLY), layoffs.monthly_totals(expected))


def test_a_sale_that_moves_to_another_parcel_changes_both_buckets(spark, ws, sf0001):
    sales = housing.read_sales(spark, sf0001).cache()
    tables = housing.SalesTables(ws, buckets=16)
    tables.load(sales)
    before = folders(ws, tables.CLEANED)
    moved = sales.filter("parcel_id IS NOT NULL").orderBy("unique_id").limit(1).withColumn("parcel_id", F.lit("new parcel"))
    cleaned = tables.merge(moved)
    assert 1 <= len(folders(ws, tables.CLEANED) - before) <= 2
    assert_same_bag(cleaned, housing.clean(sales.join(moved, housing.KEY, "left_anti").unionByName(moved)))


def test_new_days_continue_the_count_and_late_days_raise_it(spark, ws, sf0001, monkeypatch):
    deaths, vaccinations = covid.read_deaths(spark, sf0001).cache(), covid.read_vaccinations(spark, sf0001).cache()
    both = deaths.withColumn(SERIES, F.lit(covid.DEATHS)).unionByName(
        vaccinations.withColumn(SERIES, F.lit(covid.VACCINATIONS)), allowMissingColumns=True).cache()
    tables = ProgressTables(ws)
    read, table = [], ws.table
    monkeypatch.setattr(ws, "table", lambda name, parts=None: read.append(name) or table(name, parts))
    late = (F.col("date") >= datetime.datetime(2021, 4, 10)) & (F.col("date") < datetime.datetime(2021, 4, 12))
    middle, end = datetime.datetime(2021, 6, 15), datetime.datetime(2021, 7, 3)
    days = both.filter(F.col("date") < end)

    def check(merged):
        expected = covid.vaccination_progress(*(merged.filter(F.col(SERIES) == s) for s in (covid.DEATHS, covid.VACCINATIONS)))
        assert_same_bag(tables.progress(), expected)

    tables.merge(days.filter((F.col("date") < middle) & ~late), 0)
    old = folders(ws, tables.BY_MONTH)
    read.clear()
    tables.merge(days.filter(F.col("date") >= middle), 1)  # continues within a month
    assert tables.ROWS not in read
    assert tables.BY_MONTH not in read
    assert old < folders(ws, tables.BY_MONTH)
    check(days.filter(~late))
    tables.merge(days.filter(late), 2)
    assert tables.ROWS in read
    assert len(old - folders(ws, tables.BY_MONTH)) == 1
    tables.merge(days.filter(late), 2)  # replayed after a failure
    check(days)
