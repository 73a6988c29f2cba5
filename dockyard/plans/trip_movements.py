"""Reports on how rides move through the day, between stations and over the months."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dockyard.functions.timeops import month_start
from dockyard.operators.overlaps import daily_peak
from dockyard.schemas import TIME
from dockyard.sources.tables import read_table

DAILY_PEAK_RIDES_SQL = """
WITH rides AS (SELECT starttime, stoptime FROM trips WHERE stoptime > starttime),
changes AS (SELECT starttime AS moment, 1 AS change FROM rides UNION ALL SELECT stoptime, -1 FROM rides
            UNION ALL SELECT unnest(generate_series(date_trunc('day', min(starttime))::TIMESTAMP, max(stoptime),
                                                    INTERVAL 1 DAY)), 0 FROM rides),
instants AS (SELECT moment, sum(sum(change)) OVER (ORDER BY moment) AS under_way FROM changes GROUP BY moment)
SELECT date_trunc('day', moment)::TIMESTAMP AS day, CAST(max(under_way) AS BIGINT) AS peak_rides,
       arg_min(moment, (-under_way, moment)) AS peak_at
FROM instants GROUP BY 1 HAVING max(under_way) > 0
"""


def daily_peak_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each day's greatest number of rides under way at once, and when it was first reached."""
    return (daily_peak(read_table(spark, data_dir, "trips"), "starttime", "stoptime")
            .select("day", F.col("peak").alias("peak_rides"), "peak_at"))


STATION_HOURLY_BALANCE_SQL = """
WITH moves AS (SELECT start_station_id AS station_id, starttime AS moment, 1 AS leaves FROM trips
               UNION ALL SELECT end_station_id, stoptime, 0 FROM trips),
hours AS (SELECT station_id, CAST(date_trunc('hour', moment) AS TIMESTAMP) AS hour, CAST(sum(leaves) AS BIGINT) AS departures,
                 CAST(sum(1 - leaves) AS BIGINT) AS arrivals
          FROM moves WHERE station_id IS NOT NULL AND moment IS NOT NULL GROUP BY 1, 2)
SELECT *, CAST(sum(arrivals - departures) OVER (PARTITION BY station_id ORDER BY hour) AS BIGINT) AS stock_change
FROM hours
"""


def station_hourly_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bikes that left and arrived per station and hour, and how its stock has shifted so far.

    Both ends of a trip come from one scan and are counted before they are put in order, so
    a hub's running total has as many rows as hours.
    """
    ends = F.explode(F.array(
        F.struct(F.col("start_station_id").alias("station_id"), F.col("starttime").alias("at"), F.lit(True).alias("out")),
        F.struct(F.col("end_station_id").alias("station_id"), F.col("stoptime").alias("at"), F.lit(False).alias("out"))))
    moves = (read_table(spark, data_dir, "trips").select(ends.alias("end")).select("end.*")
             .where("station_id is not null and at is not null"))
    # Truncated by its parts: a zone-less time stays clear of the session's time zone.
    hour = F.col("at").cast("date").cast(TIME) + F.make_dt_interval(hours=F.hour("at"))
    hours = (moves.groupBy("station_id", hour.alias("hour"))
             .agg(F.count_if("out").alias("departures"), F.count_if(~F.col("out")).alias("arrivals")))
    upto = Window.partitionBy("station_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, 0)
    return hours.withColumn("stock_change", F.sum(F.col("arrivals") - F.col("departures")).over(upto))


RIDER_RETENTION_COHORTS_SQL = """
WITH active AS (SELECT DISTINCT user_name, CAST(date_trunc('month', starttime) AS TIMESTAMP) AS active_month
                FROM trips WHERE user_name IS NOT NULL AND starttime IS NOT NULL),
firsts AS (SELECT *, min(active_month) OVER (PARTITION BY user_name) AS cohort_month FROM active)
SELECT cohort_month, active_month, count(*) AS riders,
       CAST(max(count(*)) OVER (PARTITION BY cohort_month) AS BIGINT) AS cohort_size
FROM firsts GROUP BY 1, 2
"""


def rider_retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Of the riders whose first trip fell in a month, how many ride in each later month.

    Trips shuffle once, by rider, as partial sets of months.
    """
    trips = read_table(spark, data_dir, "trips").where("starttime is not null and user_name is not null")
    riders = trips.groupBy("user_name").agg(F.collect_set(month_start("starttime")).alias("months"))
    pairs = riders.select(F.array_min("months").alias("cohort_month"), F.explode("months").alias("active_month"))
    counts = pairs.groupBy("cohort_month", "active_month").agg(F.count(F.lit(1)).alias("riders"))
    # All riders of a cohort ride in its first month.
    size = F.max("riders").over(Window.partitionBy("cohort_month"))
    return counts.withColumn("cohort_size", size)
