"""Data-quality reports over trips: odd durations and station codes spelled several ways.

Both are single grouped aggregations with map-side partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockyard.functions.numbers import text_as_decimal
from dockyard.functions.timeops import day_start, month_start
from dockyard.operators.summaries import duration_stats
from dockyard.sources.tables import read_table

# Rides shorter than this many seconds are counted as short; rides of a day or
# more as multi-day.
SHORT_RIDE_SECONDS = 60
MULTI_DAY_SECONDS = 86400

TRIP_DURATION_ANOMALIES_SQL = """
SELECT CAST(date_trunc('month', starttime) AS TIMESTAMP) AS month,
       count(*) AS trips,
       count(*) FILTER (WHERE duration >= 0 AND duration < 60) AS short_rides,
       count(*) FILTER (WHERE duration >= 86400) AS multi_day_rides,
       count(*) FILTER (WHERE stoptime < starttime) AS stop_before_start,
       count(*) FILTER (WHERE stoptime IS NULL) AS missing_stoptime
FROM trips GROUP BY 1
"""


def trip_duration_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month: trips, short rides, multi-day rides, stops before starts, missing stops."""
    trips = read_table(spark, data_dir, "trips")
    d = F.col("duration")

    def count_where(cond):
        return F.count(F.when(cond, 1))

    return (trips.groupBy(month_start("starttime").alias("month"))
                 .agg(F.count(F.lit(1)).alias("trips"),
                      count_where((d >= 0) & (d < SHORT_RIDE_SECONDS)).alias("short_rides"),
                      count_where(d >= MULTI_DAY_SECONDS).alias("multi_day_rides"),
                      count_where(F.col("stoptime") < F.col("starttime")).alias("stop_before_start"),
                      count_where(F.col("stoptime").isNull()).alias("missing_stoptime")))


STATION_CODE_VARIANTS_SQL = """
SELECT TRY_CAST(trim(start_station_id) AS DECIMAL(38,2)) AS station_number,
       count(DISTINCT start_station_id) AS spellings,
       count(*) AS trips,
       list_sort(list_distinct(list(start_station_id))) AS spelled_as
FROM trips WHERE TRY_CAST(trim(start_station_id) AS DECIMAL(38,2)) IS NOT NULL
GROUP BY 1 HAVING count(DISTINCT start_station_id) > 1
"""


def station_code_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stations whose code is stored in more than one spelling ('448', '0448', '448.0', ' 448').

    One row per station number with the distinct spellings, sorted, and its trips.
    """
    trips = read_table(spark, data_dir, "trips")
    number = text_as_decimal(F.trim("start_station_id"), scale=2)
    spellings = (trips.select(number.alias("station_number"), "start_station_id")
                 .where(F.col("station_number").isNotNull())
                 .groupBy("station_number", "start_station_id")
                 .agg(F.count(F.lit(1)).alias("_trips")))
    return (spellings.groupBy("station_number")
                     .agg(F.count(F.lit(1)).alias("spellings"),
                          F.sum("_trips").alias("trips"),
                          F.sort_array(F.collect_list("start_station_id")).alias("spelled_as"))
                     .where(F.col("spellings") > 1))


STATION_DAY_DURATION_STATS_SQL = """
WITH placed AS (
  SELECT start_station_id, CAST(date_trunc('day', starttime) AS TIMESTAMP) AS day, duration,
         row_number() OVER (PARTITION BY start_station_id, date_trunc('day', starttime)
                            ORDER BY duration NULLS LAST) AS nth,
         count(duration) OVER (PARTITION BY start_station_id, date_trunc('day', starttime)) AS known
  FROM trips)
SELECT start_station_id, day, count(*) AS trips, min(duration) AS min_duration,
       min(duration) FILTER (nth * 100 >= known * 50) AS median_duration,
       min(duration) FILTER (nth * 100 >= known * 90) AS p90_duration,
       max(duration) AS max_duration,
       CASE WHEN count(duration) > 0 THEN CAST(
         sign(sum(duration)) * ((abs(CAST(sum(duration) AS HUGEINT)) * 200 + count(duration))
                                // (2 * count(duration))) AS DECIMAL(38,0)) * 0.01 END
         ::DECIMAL(38,2) AS avg_duration
FROM placed GROUP BY 1, 2
"""


def station_day_duration_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long rides took, per start station and day, to spot unusual days."""
    trips = read_table(spark, data_dir, "trips").select(
        "start_station_id", day_start("starttime").alias("day"), "duration")
    return duration_stats(trips, by=("start_station_id", "day"))
