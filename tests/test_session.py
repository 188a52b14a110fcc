"""Session settings that jobs change while they run."""

from __future__ import annotations

from tablewash.session import PARTITION_BYTES, fine_shuffles


def test_shuffles_are_cut_small_unless_the_session_says_otherwise(spark):
    assert spark.conf.get(PARTITION_BYTES, None) is None
    with fine_shuffles(spark):
        assert spark.conf.get(PARTITION_BYTES) == "16m"
    assert spark.conf.get(PARTITION_BYTES, None) is None
    spark.conf.set(PARTITION_BYTES, "1m")
    try:
        with fine_shuffles(spark):
            assert spark.conf.get(PARTITION_BYTES) == "1m"
        assert spark.conf.get(PARTITION_BYTES) == "1m"
    finally:
        spark.conf.unset(PARTITION_BYTES)
