"""Station-day documents: build, store, flatten, and the per-group arrays."""

from __future__ import annotations

import datetime as dt
import json
import os
from decimal import Decimal

from pyspark.sql import functions as F
from dockyard.operators.groups import attach_group_values

DAY = dt.datetime(2020, 10, 17, 9, 0)


def _trip(trip_id, start="448", ride="standard", duration=600, user="Ann", birth="1990-01-01",
          when=DAY, membership="annual", end="500"):
    return (Decimal(trip_id), when, when, None if duration is None else Decimal(duration), start, end,
            "1", "classic", "1", user, birth, "F", ride, membership, "app")


def test_group_values_match_null_keys_and_skip_null_values(spark, scratch):
    df = spark.createDataFrame([("a", 1, "x"), ("a", 1, None), (None, 1, "y"), (None, 1, "z"),
                                ("b", None, None)], "k string, d int, v string")
    out = attach_group_values(df, ["k", "d"], {"vals": F.sort_array(F.collect_set("v"))},
                              os.path.join(scratch, "g"))
    got = sorted(((r.k, r.d, r.v, tuple(r.vals)) for r in out.collect()), key=repr)
    assert got == sorted([("a", 1, "x", ("x",)), ("a", 1, None, ("x",)), (None, 1, "y", ("y", "z")),
                          (None, 1, "z", ("y", "z")), ("b", None, None, ())], key=repr)


def test_group_values_without_broadcast_give_the_same_rows(spark, scratch):
    df = spark.createDataFrame([("a", i % 3) for i in range(30)], "k string, v int")
    small = attach_group_values(df, ["k"], {"n": F.count(F.lit(1))}, os.path.join(scratch, "a"))
    big = attach_group_values(df, ["k"], {"n": F.count(F.lit(1))}, os.path.join(scratch, "b"),
                              limit=0)
    assert sorted(small.collect(), key=repr) == sorted(big.collect(), key=repr)
    assert "BroadcastHashJoin" not in big._jdf.queryExecution().executedPlan().toString()


def test_measured_size_follows_the_data(spark, scratch):
    from dockyard.operators.groups import materialize_measured
    df = spark.createDataFrame([("a" * 100, [1, 2, 3], ["xy", None]), ("b", [], None)],
                               "s string, n array<int>, t array<string>")
    stored, rows, size = materialize_measured(df, os.path.join(scratch, "m"))
    assert rows == 2 and stored.count() == 2
    assert 100 + 1 + 3 * 4 + 2 <= size <= 400


def test_a_hot_key_is_split_over_several_tasks(spark, scratch):
    settings = {"spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1KB",
                "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64KB"}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        # Eight rows in ten share one key.
        df = spark.range(100000).select(
            F.when(F.col("id") % 10 < 8, F.lit("hot"))
             .otherwise((F.col("id") % 1000).cast("string")).alias("k"),
            F.col("id").alias("v"))
        out = attach_group_values(df, ["k"], {"n": F.count(F.lit(1))},
                                  os.path.join(scratch, "g"), limit=0)
        rows = out.where("k = 'hot'").select("n").distinct().collect()
        out.collect()
        final = out._jdf.queryExecution().executedPlan().toString()
    finally:
        for key in settings:
            spark.conf.unset(key)
    assert [r.n for r in rows] == [80000]
    assert "SortMergeJoin(skew=true)" in final
