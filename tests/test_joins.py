"""Join helpers: the size-checked broadcast and the null-safe equi-join."""

from __future__ import annotations

from ledgerflow.operators.joins import broadcast_if_small, join_null_safe


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_broadcast_only_within_the_row_bound(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
    try:
        big = spark.range(1000).withColumnRenamed("id", "k")
        small = spark.range(10).withColumnRenamed("id", "k")
        hinted = big.join(broadcast_if_small(small, max_rows=10), "k")
        unhinted = big.join(broadcast_if_small(small, max_rows=9), "k")
        assert "BroadcastHashJoin" in _plan(hinted)
        assert "BroadcastHashJoin" not in _plan(unhinted)
        assert hinted.count() == unhinted.count() == 10
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.autoBroadcastJoinThreshold")


def test_null_keys_match_each_other_only(spark):
    left = spark.createDataFrame([(1, "a"), (None, "b"), (2, "c")], "city_id int, l string")
    right = spark.createDataFrame([(1, "x"), (None, "y"), (3, "z")], "city_id int, r string")
    got = sorted(
        (tuple(r) for r in join_null_safe(left, right, ["city_id"]).collect()),
        key=lambda t: (t[0] is None, t[0] or 0),
    )
    assert got == [(1, "a", "x"), (None, "b", "y")]
    plan = _plan(join_null_safe(left, right, ["city_id"]))
    assert "NestedLoop" not in plan and "Cartesian" not in plan
