"""Prices, incidence, roll-up checks, audits and rounds: against SQL, and small tables worked out by hand."""

from __future__ import annotations

import datetime as dt
import itertools
import statistics

import numpy as np
import pytest

from tablewash.functions.expressions import as_double, as_integer
from tablewash.functions.predicates import numeric_text_equals
from tablewash.operators.medians import exact_median
from tablewash.operators.similar_names import similar_names
from tablewash.plans import covid, covid_sql, housing, housing_sql, layoffs, layoffs_sql
from tablewash.plans.covid_monitoring import (covid_daily_panel, covid_rollup_check, covid_waves, covid_weekly_incidence, daily_panel,
                                              rollup_check, waves, weekly_incidence)
from tablewash.plans.housing_index import housing_price_index, price_index
from tablewash.plans.housing_market import (housing_parcel_address_conflicts, housing_publish_sales, housing_town_prices,
                                            publish_sales, town_prices)
from tablewash.plans.layoffs_review import (cleaning_audit, company_rounds, layoffs_cleaning_audit, layoffs_company_rounds,
                                            layoffs_company_variants, layoffs_repeated_reports, repeated_reports)
from tests.oracle import assert_same_rows

JOBS = [
    (housing_publish_sales, housing_sql.HOUSING_PUBLISH_SALES_SQL),
    (housing_town_prices, housing_sql.HOUSING_TOWN_PRICES_SQL),
    (housing_parcel_address_conflicts, housing_sql.HOUSING_PARCEL_ADDRESS_CONFLICTS_SQL),
    (covid_weekly_incidence, covid_sql.COVID_WEEKLY_INCIDENCE_SQL),
    (covid_rollup_check, covid_sql.COVID_ROLLUP_CHECK_SQL),
    (layoffs_cleaning_audit, layoffs_sql.LAYOFFS_CLEANING_AUDIT_SQL),
    (layoffs_company_rounds, layoffs_sql.LAYOFFS_COMPANY_ROUNDS_SQL),
    (layoffs_repeated_reports, layoffs_sql.LAYOFFS_REPEATED_REPORTS_SQL),
    (layoffs_company_variants, layoffs_sql.LAYOFFS_COMPANY_VARIANTS_SQL),
    (covid_waves, covid_sql.COVID_WAVES_SQL),
    (covid_daily_panel, covid_sql.COVID_DAILY_PANEL_SQL),
]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize(("job", "sql"), JOBS, ids=[job.__name__ for job, _ in JOBS])
def test_matches_reference_sql(spark, request, job, sql, folder):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(job(spark, data_dir), sql, data_dir)


def test_audit_reconciles_with_the_cleaned_table(spark, odd):
    touched = {r["step"]: r["rows_touched"] for r in layoffs_cleaning_audit(spark, odd).collect()}
    raw = layoffs.read_raw(spark, odd)
    assert raw.count() - touched["copies_removed"] - touched["rows_pruned"] == layoffs.clean(raw).count()
    assert len(touched) == 8
    none = {r["rows_touched"] for r in cleaning_audit(raw.limit(0)).collect()}
    assert none == {0}


def test_median_of_groups_of_any_size(spark):
    # made-up values: one group holds most rows, some are negative, equal, huge or missing
    values = {"hot": [i * i % 7919 for i in range(3001)], "even": [-5, 4, 4, 10**15], None: [-3], "pair": [-9, -2], "none": [None]}
    rows = [(k, 1, v) for k, vs in values.items() for v in vs]
    df = spark.createDataFrame(rows, "town string, year int, price long")
    want = {(k, 1): float(statistics.median(vs)) for k, vs in values.items() if vs != [None]}
    for bits in (16, 3):
        got = {(r["town"], r["year"]): r["m"] for r in exact_median(df, ["town", "year"], "price", "m", bits).collect()}
        assert got == want


def sale(i, address, price, when, vacant="No", parcel="p"):
    return i, parcel, "HOME", address, when, price, "ref", vacant, None


def test_published_sales_and_town_prices_by_hand(spark, sf0001):
    day, later, gap = dt.datetime(2013, 5, 1), dt.datetime(2014, 5, 1), dt.datetime(2016, 5, 1)
    rows = [sale(7, "1  A ST, B, TOWN ", 100, day, "Y"), sale(3, "1  A ST, B, TOWN ", 100, day, "Yes"),
            sale(4, "1  A ST, B, TOWN ", 100, day.replace(hour=2)), sale(5, " 2 ROAD", 0, day, parcel="q"),
            sale(6, " 2 ROAD", 30, later, parcel="q"), sale(8, "1  A ST, B, TOWN ", 150, later), sale(9, "1  A ST, B, TOWN ", None, gap)]
    sales = spark.createDataFrame(rows, housing.read_sales(spark, sf0001).schema)
    published = publish_sales(housing.clean(sales))
    got = {r["unique_id"]: (r["street"], r["town"], r["sold_as_vacant"]) for r in published.collect()}
    assert sorted(got) == [3, 4, 5, 6, 8, 9]
    assert got[3] == ("1  A ST", "B, TOWN", "Yes")
    assert got[5] == ("2 ROAD", None, "No")
    prices = sorted(map(tuple, town_prices(published).collect()), key=str)
    assert prices == sorted([("B, TOWN", 2013, 2, 100.0, None), ("B, TOWN", 2014, 1, 150.0, 50.0), ("B, TOWN", 2016, 1, None, None),
                             (None, 2013, 1, 0.0, None), (None, 2014, 1, 30.0, None)], key=str)


def test_incidence_measures_seven_days_and_rollups_keep_one_sided_days(spark, sf0001):
    def day(place, continent, number, cases, total, people=1000.0):
        return "X", continent, place, dt.datetime(2021, 3, number), people, None, cases, total, None

    rows = [day("A", "Asia", 1, 10.0, "5"), day("A", "Asia", 1, 10.0, "5"), day("A", "Asia", 7, 5.0, "6"), day("A", "Asia", 8, -2.0, None),
            day("A", "Asia", 20, None, "9"), day("B", "Asia", 7, 1.0, "1", None), day("Asia", None, 7, 0.0, "8"), day("Asia", None, 9, 0.0, "9"),
            day("World", None, 7, 0.0, "80")]
    deaths = spark.createDataFrame(rows, covid.read_deaths(spark, sf0001).schema)
    got = {(r["location"], r["date"].day): (r["cases_7_days"], r["incidence"]) for r in weekly_incidence(deaths).collect()}
    assert got == {("A", 1): (10.0, 1000.0), ("A", 7): (15.0, 1500.0), ("A", 8): (3.0, 300.0), ("A", 20): (None, None), ("B", 7): (1.0, None)}
    checked = {r["date"].day: tuple(r)[2:] for r in rollup_check(deaths).collect()}
    assert checked == {1: (5, None, None), 7: (7, 8, 1), 8: (None, None, None), 9: (None, 9, None), 20: (9, None, None)}


def test_rounds_of_one_company_in_several_spellings(spark):
    rows = [("acme", None, dt.date(2022, 1, 1)), ("Acmé", 5, dt.date(2022, 1, 11)), ("acme", 7, dt.date(2022, 1, 11)), ("ACME", 1, None)]
    cleaned = spark.createDataFrame(rows, "company string, total_laid_off int, date date")
    assert [tuple(r) for r in company_rounds(cleaned).orderBy("date").collect()] == [
        ("ACME", dt.date(2022, 1, 1), 1, None, None, None), ("ACME", dt.date(2022, 1, 11), 2, 10, 12, 12)]


def test_only_number_text_is_a_number(spark):
    texts = ["1", "1.0", "+1", "1e0", ".1e1", "1d", "1f", "0x1p0", " 1 ", "1\n", "one", "", "NaN", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r["t"] for r in df.filter(numeric_text_equals("t", 1)).collect()] == texts[:5]
    assert [r[0] for r in df.select(as_integer("t", strict=False)).collect()] == [1, *[None] * 13]
    for text, read in (("12d", as_double), (" 12 ", as_double), ("12d", as_integer), (" 12 ", as_integer), ("1.0", as_integer)):
        with pytest.raises(Exception, match="not a number"):
            df.filter("t IS NULL").fillna(text).select(read("t")).collect()


def test_events_reported_in_several_spellings(spark):
    day = dt.date(2022, 1, 1)
    rows = [("acme", "Zürich", 5, day), ("ACME", "zurich", 7, day), ("acme", "Zürich", None, day), ("acme", None, 5, day), ("acme", None, 5, day),
            ("b", "x", None, day), ("b", "x", None, day), ("c", "x", 3, day), ("c", "x", None, day), ("d", "x", 3, day), ("c", "x", 3, None)]
    got = repeated_reports(spark.createDataFrame(rows, "company string, location string, total_laid_off int, date date")).collect()
    assert sorted(map(tuple, got)) == [("ACME", "Zürich", day, 3, 5, 7, 5), ("b", "x", day, 2, None, None, None), ("c", "x", day, 2, 3, 3, 0)]


def test_waves_and_panel_by_hand(spark, sf0001):
    def day(number, cases, total=None, place="A", people=1000.0):
        return "X", "Asia", place, dt.datetime(2021, 3, number), people, total, cases, None, None

    rows = [day(1, 5.0, "5"), day(1, 5.0, "5"), day(2, None), day(3, -4.9, "4"), day(9, 6.0, "6"), day(24, 2.0, "4"), day(25, 0.0), day(3, 9.0, "7", "B", None)]
    deaths = spark.createDataFrame(rows, covid.read_deaths(spark, sf0001).schema)
    march = [None, *(dt.datetime(2021, 3, n) for n in range(1, 32))]
    # high days: 1 and 2, then 9 at exactly seven days' distance, then 24 and 25
    assert sorted(map(tuple, waves(deaths).collect())) == [
        ("A", 1, march[1], march[9], march[1], 500.0, pytest.approx(6.1)), ("A", 2, march[24], march[25], march[24], 200.0, 2.0)]
    schema = covid.read_vaccinations(spark, sf0001).schema
    doses = [{"location": "A", "date": march[n], "people_vaccinated": v} for n, v in ((5, "100"), (7, None), (8, "200"))]
    given = spark.createDataFrame([tuple(d.get(f.name) for f in schema) for d in doses], "struct<" + ",".join(
        f"`{f.name}`:{f.dataType.simpleString()}" for f in schema) + ">")
    panel = {(r["location"], r["date"].day): r for r in daily_panel(deaths, given).collect()}
    assert sorted(panel) == [("A", n) for n in range(1, 26)] + [("B", 3)]
    assert [panel["A", n]["people_vaccinated"] for n in (4, 5, 7, 8, 25)] == [None, 100, 100, 200, 200]
    assert [panel["A", n]["cases_added"] for n in (1, 2, 3, 9, 24)] == [5, 0, -1, 2, -2]
    assert panel["A", 25]["percent_vaccinated"] == 20.0 and panel["B", 3]["percent_vaccinated"] is None


def test_price_index_is_the_least_squares_fit(spark, odd):
    # made-up sales: parcels sold up to five times, one with very many sales, and two quarters that nothing links to the rest
    rng = np.random.default_rng(5)
    rows = [(f"p{rng.integers(40)}" if i % 3 else "hot", int(rng.integers(1, 9)), int(rng.integers(1, 10**6))) for i in range(300)]
    rows += [("apart", 10, 7), ("apart", 12, 9), ("once", 2, 1)]
    parcels, quarters = (sorted({r[k] for r in rows}) for k in (0, 1))
    known = np.zeros((len(rows), len(parcels) + len(quarters)))
    for i, (parcel, quarter, _) in enumerate(rows):
        known[i, parcels.index(parcel)] = known[i, len(parcels) + quarters.index(quarter)] = 1
    levels = np.linalg.lstsq(known, np.log([r[2] for r in rows]), rcond=None)[0][len(parcels):]
    sales = [(p, dt.date(2010 + q // 4, q % 4 * 3 + 2, 5), price) for p, q, price in rows] + [(None, dt.date(2009, 1, 1), 5), ("hot", dt.date(2009, 1, 1), 0)]
    table = spark.createDataFrame(sales, "parcel_id string, sale_date date, sale_price long")
    got = [tuple(r) for r in price_index(table).orderBy("quarter").collect()]
    assert [r[0] for r in got] == [dt.date(2010 + q // 4, q % 4 * 3 + 1, 1) for q in quarters]
    assert [r[1] for r in got] == [sum(r[1] == q for r in rows) for q in quarters]
    assert [r[2] for r in got] == [None if q >= 10 else pytest.approx(100 * np.exp(levels[i] - levels[0])) for i, q in enumerate(quarters)]
    assert price_index(table.limit(0)).count() == 0
    assert housing_price_index(spark, odd).orderBy("quarter").first()["price_index"] == 100


def test_similar_names_are_all_found(spark):
    # made-up names of few letters, so that many are close; a very long one, an empty one and accents
    long = "ab " * 3000
    names = ["".join(p) for n in range(5) for p in itertools.product("ab ", repeat=n) if not "".join(p).startswith(" ")]
    names += ["Ac\u00e9", "ACEX", "caE", "ac\u00e9x x", long + "c", long + "d", long + "c d", None]

    def slip(a, b):
        if len(a) == len(b):
            apart = [i for i in range(len(a)) if a[i] != b[i]]
            return len(apart) == 1 or len(apart) == 2 and apart[1] == apart[0] + 1 and a[apart[0]] == b[apart[1]] and a[apart[1]] == b[apart[0]]
        a, b = sorted((a, b), key=len)
        return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))

    plain = {n: n.lower().replace("\u00e9", "e") for n in names if n is not None}
    want = {(a, b, "extended") for a in plain for b in plain if plain[b].startswith(plain[a] + " ") and len(plain[b]) > len(plain[a]) + 1}
    want |= {(a, b, "slip") for a in plain for b in plain if a < b and slip(plain[a], plain[b])}
    rows = similar_names(spark.createDataFrame([(n,) for n in names], "name string"), "name").collect()
    got = [(r["first"]["name"], r["second"]["name"], r["kind"]) for r in rows]
    assert len(got) == len(set(got)) and set(got) == want
