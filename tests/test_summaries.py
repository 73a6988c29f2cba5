"""Monthly summaries: NULL handling, empty input, approximations, batch additivity."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from dockyard.operators import summaries
from dockyard.operators.duplicates import repeated_keys

SCHEMA = "starttime timestamp_ntz, duration decimal(38,0), user_name string"


def test_null_rider_and_null_duration(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 3), Decimal(10), None),
                                (dt.datetime(2024, 1, 4), None, "a"),
                                (None, Decimal(4), "b")], SCHEMA)
    got = {r.ride_month: tuple(r)[1:] for r in summaries.monthly_summary(df).collect()}
    assert got == {dt.datetime(2024, 1, 1): (Decimal(10), 2, 1), None: (Decimal(4), 1, 1)}
    fact = {r.month: (r.number_of_rides, r.avg_duration)
            for r in summaries.monthly_fact(df).collect()}
    assert fact[dt.datetime(2024, 1, 1)] == (2, Decimal("10.00"))


def test_latest_month_of_an_empty_table_is_one_null_row(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert [tuple(r) for r in summaries.latest_month(empty).collect()] == [(None,)]


def test_sketch_estimates_stay_within_five_percent(spark, data_root):
    trips = spark.read.parquet(os.path.join(data_root, "sf0.01", "trips.parquet"))
    exact = summaries.monthly_summary(trips, by=("start_station_id",))
    approx = summaries.monthly_unique_riders_approx(trips, by=("start_station_id",))
    joined = exact.join(approx, [exact.ride_month.eqNullSafe(approx.ride_month),
                                 exact.start_station_id.eqNullSafe(approx.start_station_id)])
    worst = joined.select(F.max(F.abs(F.col("approx_unique_users") - F.col("unique_user_cnt"))
                                / F.greatest(F.col("unique_user_cnt"), F.lit(1)))).first()[0]
    assert worst <= 0.05


def test_repeated_keys_count_copies_and_versions(spark, scratch):
    df = spark.createDataFrame([(1, "a"), (1, "a"), (1, None), (2, "b"), (None, "c"), (None, "c")],
                               "k int, v string")
    got = sorted(tuple(r) for r in repeated_keys(df, "k", os.path.join(scratch, "ids")).collect())
    assert got == [(1, 3, 2)]


rows = st.lists(st.tuples(st.integers(0, 2), st.one_of(st.none(), st.integers(-50, 500)),
                          st.sampled_from(["a", "b", None])), min_size=1, max_size=30)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=rows, cut=st.integers(0, 30))
def test_batch_facts_add_up_to_the_one_shot_fact(spark, rows, cut):
    data = [(dt.datetime(2024, 1 + m, 5), None if d is None else Decimal(d), u) for m, d, u in rows]
    whole = spark.createDataFrame(data, SCHEMA)
    parts = [spark.createDataFrame(data[:cut], SCHEMA), spark.createDataFrame(data[cut:], SCHEMA)]
    one_shot = {r.month: (r.number_of_rides, r.total_duration)
                for r in summaries.monthly_fact(whole).collect()}
    split = {}
    for part in parts:
        for r in summaries.monthly_fact(part).collect():
            rides, total = split.get(r.month, (0, None))
            if r.total_duration is not None:
                total = r.total_duration if total is None else total + r.total_duration
            split[r.month] = (rides + r.number_of_rides, total)
    assert split == one_shot


def test_preview_is_at_most_a_hundred_rows_of_trips(spark, data_root):
    from collections import Counter

    from dockyard.plans.trip_reports import trip_preview
    from tests.helpers import normalize

    data_dir = os.path.join(data_root, "sf0.001")
    trips = Counter(normalize(tuple(r)) for r in
                    spark.read.parquet(os.path.join(data_dir, "trips.parquet")).collect())
    preview = Counter(normalize(tuple(r)) for r in trip_preview(spark, data_dir).collect())
    assert sum(preview.values()) == min(100, sum(trips.values()))
    assert all(trips[row] >= n for row, n in preview.items())
