"""Scalar functions: time buckets and ranges, numbers, email domains, masking."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from dockyard.functions.masking import MASK, masked, role_allowed
from dockyard.functions.numbers import rounded_mean, text_equals_number
from dockyard.functions.timeops import (
    day_start,
    in_days,
    in_month,
    month_start,
    parse_zone_less_literal,
    time_literal,
)


def test_day_and_month_start_ignore_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([(dt.datetime(2023, 3, 12, 2, 30),)], "ts timestamp_ntz")
        row = df.select(day_start("ts").alias("d"), month_start("ts").alias("m")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert row.d == dt.datetime(2023, 3, 12)
    assert row.m == dt.datetime(2023, 3, 1)


def test_ranges_do_not_move_with_the_session_zone(spark):
    df = spark.createDataFrame([(dt.datetime(2023, 12, 31, 22, 0),), (dt.datetime(2024, 1, 31, 22, 0),)],
                               "ts timestamp_ntz")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        kept = [r.ts for r in df.where(in_month("ts", "2024-01-01T00:00:00Z")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert kept == [dt.datetime(2024, 1, 31, 22, 0)]


def test_whole_day_range_keeps_last_microsecond_and_drops_next_midnight(spark):
    times = [dt.datetime(2020, 10, 15, 23, 59, 59, 999999), dt.datetime(2020, 10, 16),
             dt.datetime(2020, 10, 18, 23, 59, 59, 999999), dt.datetime(2020, 10, 19), None]
    df = spark.createDataFrame([(t,) for t in times], "ts timestamp_ntz")
    kept = [r.ts for r in df.where(in_days("ts", "2020-10-16", "2020-10-18")).collect()]
    assert sorted(kept) == [dt.datetime(2020, 10, 16), dt.datetime(2020, 10, 18, 23, 59, 59, 999999)]


def test_month_literal_with_zone_suffix_and_non_month_start(spark):
    assert parse_zone_less_literal("2024-01-01T00:00:00Z") == dt.datetime(2024, 1, 1)
    df = spark.createDataFrame([(dt.datetime(2024, 1, 31, 23, 59),), (dt.datetime(2024, 2, 1),)],
                               "ts timestamp_ntz")
    assert df.where(in_month("ts", "2024-01-01T00:00:00Z")).count() == 1
    assert df.where(in_month("ts", "2024-01-02T00:00:00Z")).count() == 0


def test_month_range_reaches_the_parquet_scan(spark, scratch):
    spark.createDataFrame([(dt.datetime(2024, 1, 5),)], "starttime timestamp_ntz") \
         .write.parquet(f"{scratch}/t")
    plan = spark.read.parquet(f"{scratch}/t").where(in_month("starttime", "2024-01-01T00:00:00Z")) \
                ._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(starttime), GreaterThanOrEqual(starttime" in plan


@pytest.mark.parametrize("text,expected", [
    ("448", True), ("0448", True), ("448.0", True), (" 448 ", True),
    ("448.4", False), ("JC012", False), (None, False), ("", False)])
def test_text_equals_number(spark, text, expected):
    df = spark.createDataFrame([(text,)], "s string")
    assert df.select(text_equals_number("s", 448).alias("x")).first().x is expected


def test_rounded_mean_rounds_once_and_exactly(spark):
    # 12,496 ones and 87,504 zeros: the mean 0.12496 rounds to 0.12, not 0.13.
    df = spark.createDataFrame([(Decimal(12496), 100000), (Decimal(5), 2), (Decimal(-5), 2),
                                (Decimal(1), 0), (None, 0), (Decimal(2), 3)],
                               "s decimal(38,0), n bigint")
    got = [r.m for r in df.select(rounded_mean("s", "n").alias("m")).collect()]
    assert got == [Decimal("0.12"), Decimal("2.50"), Decimal("-2.50"), None, None, Decimal("0.67")]


def test_rounded_mean_halves_away_from_zero(spark):
    df = spark.createDataFrame([(Decimal(1), 8), (Decimal(-1), 8)], "s decimal(38,0), n bigint")
    assert [r.m for r in df.select(rounded_mean("s", "n").alias("m")).collect()] == \
        [Decimal("0.13"), Decimal("-0.13")]


@pytest.mark.parametrize("role,shown", [("ANALYST", True), ("sysadmin", True), ("SecurityAdmin", True),
                                        ("ACCOUNTADMIN", True), ("DEVELOPER", False),
                                        ("UNKNOWN", False)])
def test_masking_policy_by_role(spark, role, shown):
    assert role_allowed(role) is shown
    df = spark.createDataFrame([("1990-01-01",), (None,)], "v string")
    got = [r.v for r in df.select(masked("v", role).alias("v")).collect()]
    assert got == (["1990-01-01", None] if shown else [MASK, MASK])


def test_masking_policy_folds_to_a_constant(spark):
    df = spark.createDataFrame([("F",)], "gender string")
    plan = df.select(masked("gender", "DEVELOPER").alias("g"))._jdf.queryExecution() \
             .optimizedPlan().toString()
    assert "****" in plan and "CASE" not in plan.upper().replace("CASEWHEN", "CASE")



@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(times=st.lists(st.one_of(st.none(), st.datetimes(min_value=dt.datetime(2019, 12, 1),
                                                           max_value=dt.datetime(2021, 2, 1))),
                      min_size=1, max_size=40),
       first=st.dates(min_value=dt.date(2020, 1, 1), max_value=dt.date(2020, 12, 31)),
       days=st.integers(0, 40))
def test_ranges_equal_their_truncating_forms(spark, times, first, days):
    last = first + dt.timedelta(days=days)
    df = spark.createDataFrame([(t,) for t in times], "ts timestamp_ntz")
    ranged = df.select(in_days("ts", first.isoformat(), last.isoformat()).alias("a"),
                       day_start("ts").between(time_literal(dt.datetime.combine(first, dt.time())),
                                               time_literal(dt.datetime.combine(last, dt.time())))
                       .alias("b"),
                       in_month("ts", f"{first.year}-{first.month:02d}-01T00:00:00Z").alias("c"),
                       (month_start("ts") == time_literal(dt.datetime(first.year, first.month, 1)))
                       .alias("d")).collect()
    for r in ranged:
        assert bool(r.a) == bool(r.b) and bool(r.c) == bool(r.d)


@pytest.mark.parametrize("text,expected", [
    ("2024-01-01T00:00:00Z", dt.datetime(2024, 1, 1)),
    ("2024-01-01 00:00:00", dt.datetime(2024, 1, 1)),
    ("2024-01-01T05:30:00+02:00", dt.datetime(2024, 1, 1, 5, 30)),
    ("2024-02-01", dt.datetime(2024, 2, 1)),
    ("2024-01-01T00:00:00.25Z", dt.datetime(2024, 1, 1, 0, 0, 0, 250000)),
])
def test_iso_literals_read_as_zone_less(text, expected):
    assert parse_zone_less_literal(text) == expected


def test_bad_iso_literal_is_refused():
    with pytest.raises(ValueError):
        parse_zone_less_literal("January 2024")


def test_in_month_rejects_a_literal_that_is_not_a_month_start(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 15),)], "ts timestamp_ntz")
    assert df.where(in_month("ts", "2024-01-01T00:00:01Z")).count() == 0
    assert df.where(in_month("ts", "2024-01-01T00:00:00Z")).count() == 1


@pytest.mark.parametrize("text,expected", [
    ("5928.04", Decimal("5928.04")), (" 0448 ", Decimal("448.00")), ("448.0", Decimal("448.00")),
    ("JC012", None), ("", None), (None, None)])
def test_station_codes_as_numbers(spark, text, expected):
    from dockyard.functions.numbers import text_as_decimal
    df = spark.createDataFrame([(text,)], "s string")
    assert df.select(text_as_decimal(F.trim("s"), scale=2).alias("n")).first().n == expected
