"""Time-bucketed trip summaries.

All of these are a single grouped aggregation.  Spark computes partial
aggregates before the shuffle, so a hot station or month sends one partial row
per task rather than its rows; exact distinct counts shuffle on
(bucket, rider), which spreads a hot bucket over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dockyard.functions.numbers import rounded_mean
from dockyard.functions.timeops import day_start, month_start


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def monthly_summary(df: DataFrame, time_col: str = "starttime", duration_col: str = "duration",
                    rider_col: str = "user_name", by: tuple[str, ...] = (),
                    month_name: str = "ride_month") -> DataFrame:
    """Per month (and optional extra keys): total duration, trips, distinct riders.

    NULL times form one NULL-month group; NULL durations are left out of the
    total and NULL riders out of the distinct count.
    """
    return (df.groupBy(month_start(time_col).alias(month_name), *by)
              .agg(F.sum(duration_col).alias("total_duration"),
                   F.count(F.lit(1)).alias("number_of_trips"),
                   F.count_distinct(_col(rider_col)).alias("unique_user_cnt")))


def monthly_counts(df: DataFrame, time_col: str = "starttime") -> DataFrame:
    """Rows per month, newest month first."""
    return (df.groupBy(month_start(time_col).alias("month"))
              .agg(F.count(F.lit(1)).alias("trips"))
              .orderBy(F.col("month").desc_nulls_last()))


def monthly_fact(df: DataFrame, time_col: str = "starttime", duration_col: str = "duration",
                 by: tuple[str, ...] = (), count_type: T.DataType | None = None) -> DataFrame:
    """Per month: rides, total duration, and the mean duration to two places.

    The mean is rounded once and exactly from the sum and the count of
    non-NULL durations (see ``rounded_mean``).
    """
    rides = F.count(F.lit(1))
    if count_type is not None:
        rides = rides.cast(count_type)
    return (df.groupBy(month_start(time_col).alias("month"), *by)
              .agg(rides.alias("number_of_rides"),
                   F.sum(duration_col).alias("total_duration"),
                   F.count(duration_col).alias("_durations"))
              .withColumn("avg_duration", rounded_mean("total_duration", "_durations"))
              .drop("_durations"))


def latest_month(df: DataFrame, time_col: str = "starttime", name: str = "latest_month") -> DataFrame:
    """One row: the latest month holding a non-NULL time, NULL for an empty table.

    Truncating the maximum equals the maximum of the truncations and reads one
    value per task.
    """
    return df.agg(month_start(F.max(time_col)).alias(name))


def daily_counts(df: DataFrame, time_col: str = "starttime", rider_col: str = "user_name") -> DataFrame:
    """Per day: rows and distinct non-NULL riders."""
    return (df.groupBy(day_start(time_col).alias("day"))
              .agg(F.count(F.lit(1)).alias("trips"),
                   F.count_distinct(_col(rider_col)).alias("riders")))


def monthly_unique_riders_approx(df: DataFrame, time_col: str = "starttime",
                                 rider_col: str = "user_name", by: tuple[str, ...] = (),
                                 lg_config_k: int = 14) -> DataFrame:
    """Per month (and keys): exact trips and an HLL estimate of distinct riders.

    Uses mergeable HLL sketches (``hll_sketch_agg``).  A sketch keeps exact
    lists while a group is small and grows to at most 2^k four-bit registers,
    so many small groups (stations) stay cheap to shuffle and a huge group
    (a hub) stays bounded in memory.  At ``k=14`` the relative standard error
    is about 0.8%, well inside 5%.
    """
    # The sketch leaves out empty texts, which count as a rider like any other: hash first.
    rider = F.when(_col(rider_col).isNotNull(), F.xxhash64(_col(rider_col)))
    sketch = F.hll_sketch_agg(rider, lg_config_k)
    return (df.groupBy(month_start(time_col).alias("ride_month"), *by)
              .agg(F.count(F.lit(1)).alias("number_of_trips"),
                   F.hll_sketch_estimate(sketch).cast("double").alias("approx_unique_users")))


def duration_stats(df: DataFrame, by: tuple[str, ...], duration_col: str = "duration") -> DataFrame:
    """Per group: trips, and the least, median, 90 % point, greatest and mean duration.

    The median and the 90 % point are durations of the group: the least that at
    least that share of its non-NULL durations do not exceed.  Equal durations are
    counted before they are put in order, so a busy group is as long as its distinct
    durations, not as its trips.
    """
    counted = df.groupBy(*by, F.col(duration_col).alias("_duration")).agg(F.count(F.lit(1)).alias("_n"))
    known = F.when(F.col("_duration").isNotNull(), F.col("_n"))
    group = Window.partitionBy(*by)
    placed = counted.select(
        *by, "_duration", "_n", F.sum(known).over(group).alias("_known"),
        F.sum(known).over(group.orderBy(F.col("_duration").asc_nulls_last())).alias("_upto"))

    def point(percent: int) -> Column:
        return F.min(F.when(F.col("_upto") * 100 >= F.col("_known") * percent, F.col("_duration")))

    return (placed.groupBy(*by)
            .agg(F.sum("_n").alias("trips"), F.min("_duration").alias("min_duration"),
                 point(50).alias("median_duration"), point(90).alias("p90_duration"),
                 F.max("_duration").alias("max_duration"),
                 F.sum(F.col("_duration") * F.col("_n")).alias("_total"), F.max("_known").alias("_known"))
            .withColumn("avg_duration", rounded_mean("_total", "_known")).drop("_total", "_known"))
