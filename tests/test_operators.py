"""Operators on small tables built here, against brute-force equivalents.

The rows include NULL keys and values, repeated ids, a key holding most of
the rows, and spellings that differ only in case or accents.
"""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tablewash.functions.predicates import CASE_ACCENT_INSENSITIVE
from tablewash.operators import analysis, changes, cleaning, filters
from tablewash.session import FIRST_PARTITIONS, fine_shuffles
from tablewash.sources.tables import create_table, create_table_like
from tablewash.sources.workspace import Workspace

ROWS = [
    # (id, key, value)
    (1, "p1", None), (2, "p1", "a"), (3, "p1", "b"), (4, "p1", None),
    (5, "p2", None), (6, "p2", None),
    (7, None, None), (8, None, "z"),
    (9, "p3", "c"),
    (9, "p1", "d"),          # an id used twice
    (None, "p1", "e"),       # no id
] + [(100 + i, "hot", "v" if i % 3 else None) for i in range(60)]

SCHEMA = "id int, key string, value string"


def bag(df) -> Counter:
    return Counter(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def table(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


def brute_self_join(df, other_rows: bool):
    a, b = df.alias("a"), df.alias("b")
    cond = F.col("a.key") == F.col("b.key")
    if other_rows:
        cond = cond & (F.col("a.id") != F.col("b.id"))
    return (a.filter(F.col("a.value").isNull()).join(b, cond)
            .select(F.col("a.key").alias("k"), F.col("a.value").alias("v"),
                    F.col("b.key").alias("dk"), F.col("b.value").alias("dv")))


def test_update_from_join_fills_only_receivers(spark, table):
    source = spark.createDataFrame([("p1", "q"), ("p1", "m"), ("p2", None), (None, "n")], "key string, fill string")
    got = changes.update_from_join(table, source, ["key"], "value", "fill")
    expected = Counter((i, k, v if v is not None else ("m" if k == "p1" else None)) for i, k, v in ROWS)
    assert bag(got) == expected


def test_fill_from_peers_takes_smallest_donor(table):
    got = cleaning.fill_from_peers(table, ["key"], "value")
    smallest = {"p1": "a", "p2": None, "p3": "c", "hot": "v"}
    expected = Counter((i, k, v if v is not None or k is None else smallest[k]) for i, k, v in ROWS)
    assert bag(got) == expected


def test_remove_duplicates_under_collation_keeps_binary_first(spark):
    rows = [("Côte", 1), ("cote", 1), ("COTE", 1), ("cote ", 1), ("cote", None), ("cote", None), (None, 2), (None, 2)]
    df = spark.createDataFrame(rows, "name string, n int")
    got = cleaning.remove_duplicates(df, ["name", "n"], CASE_ACCENT_INSENSITIVE, row_num="row_num")
    assert bag(got) == Counter({("COTE", 1, 1): 1, ("cote ", 1, 1): 1, ("cote", None, 1): 1, (None, 2, 1): 1})
    surplus = cleaning.find_duplicates(df, ["name", "n"], CASE_ACCENT_INSENSITIVE)
    assert bag(surplus) == Counter({("Côte", 1, 2): 1, ("cote", 1, 3): 1, ("cote", None, 2): 1, (None, 2, 2): 1})


def test_filters(spark):
    df = spark.createDataFrame(
        [("Orvantis", "1", None), ("orvántis x", "1.0", 5), ("", "0.5", None), (None, "abc", None), (" ", None, 2)],
        "name string, pct string, n int")
    assert filters.filter_equals(df, "name", "ORVANTIS", CASE_ACCENT_INSENSITIVE).count() == 1
    assert filters.filter_prefix(df, "name", "orvant", CASE_ACCENT_INSENSITIVE).count() == 2
    assert filters.filter_missing(df, "name").count() == 2
    assert filters.filter_null(df, ["n"]).count() == 3
    assert filters.filter_not_null(df, "n").count() == 2
    assert filters.filter_numeric_text(df, "pct", 1).count() == 2
    assert filters.filter_compare(df, "n", ">", 3).count() == 1


def test_aggregate_expression(table):
    got = analysis.aggregate_expression(table, ["key"], F.col("id").cast("bigint"), "max", "top")
    expected = Counter()
    tops = {}
    for i, k, _ in ROWS:
        if i is not None:
            tops[k] = max(tops.get(k, i), i)
        else:
            tops.setdefault(k, None)
    expected.update((k, v) for k, v in tops.items())
    assert bag(got) == expected


def test_create_table_like_and_typed_table(spark, table, scratch):
    ws = Workspace(spark, root=str(scratch / "ops_tables"), database="tablewash_ops")
    like = create_table_like(ws, "copy_of_table", table)
    assert like.count() == 0 and like.schema == table.schema
    typed = create_table(ws, "typed", "a int, b decimal(10,2), c string")
    assert typed.count() == 0 and [f.dataType.simpleString() for f in typed.schema] == ["int", "decimal(10,2)", "string"]


def test_deduplication_sends_each_text_once(spark, capsys):
    rows = spark.createDataFrame([("Acme", "Oslo", 1), ("ACME", "oslo", 1), ("Bolt", None, 2)], "a string, b string, n int")
    kept = cleaning.remove_duplicates(rows, collation="UNICODE_CI_AI")
    kept.explain()
    below_last_exchange = capsys.readouterr().out.split("Exchange hashpartitioning", 1)[1].split("\n", 1)[1]
    assert "collate(" not in below_last_exchange      # no second copy of a text as a key column
    assert sorted(map(tuple, kept.collect()), key=str) == [("ACME", "oslo", 1), ("Bolt", None, 2)]


def test_written_results_start_with_fine_shuffles(spark):
    with fine_shuffles(spark):
        assert int(spark.conf.get(FIRST_PARTITIONS)) > int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert spark.conf.get(FIRST_PARTITIONS, None) is None
