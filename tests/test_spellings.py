"""Binary keys that stand for text compared ignoring case and accents."""

from __future__ import annotations

from pyspark.sql import functions as F

from tablewash.functions.predicates import collated, starts_with
from tablewash.operators import cleaning
from tablewash.operators.spellings import add_keys, other_spellings

COLLATION = "UNICODE_CI_AI"


def test_keys_are_equal_exactly_where_the_collation_says_so(spark):
    texts = [chr(i) for i in range(1, 0x250)] + [
        "", " a", "a ", "Café", "CAFE", "café", "café\u0007", "Straße", "STRASSE", "Æon", "aeon", "Łódź", "lodz", "日本", "ΩΣ", "ως", "a\tb", "a b"]
    df = spark.createDataFrame([(t,) for t in texts] + [(None,)], "t string")
    keyed, (key,) = add_keys(df, ["t"], other_spellings(df, ["t"], COLLATION))
    sets = keyed.select("t", key.alias("k")).groupBy("k").agg(F.sort_array(F.collect_list("t")).alias("same"))
    expected = df.groupBy(collated("t", COLLATION).alias("k")).agg(F.sort_array(F.collect_list("t")).alias("same"))
    assert sorted(r["same"] for r in sets.collect()) == sorted(r["same"] for r in expected.collect())


def test_prefixes_are_found_as_the_collation_finds_them(spark):
    df = spark.createDataFrame([("Crypto",), ("crypto x",), ("CRÝPTO",), (" crypto",), ("Cryp",), ("",), (None,)], "t string")
    rows = df.select(starts_with("t", "Crypto", COLLATION), collated("t", COLLATION).startswith(F.lit("Crypto"))).collect()
    assert all(a == b for a, b in rows) and sum(bool(a) for a, _ in rows) == 3


def test_copies_in_plain_text_are_removed_without_comparing_it_under_the_collation(spark):
    df = spark.createDataFrame([("Acme", "x", 1), ("ACME", "X", 1), ("acme", "y", 1)], "a string, b string, n int")
    kept = cleaning.remove_duplicates(df, collation=COLLATION)
    assert sorted(map(tuple, kept.collect())) == [("ACME", "X", 1), ("acme", "y", 1)]
    assert "collate" not in kept._jdf.queryExecution().optimizedPlan().toString().lower()
