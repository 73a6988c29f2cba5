"""Reports over the trips table: monthly and daily summaries, counts, scans.

Each job takes the folder holding the tables and returns a DataFrame.  The
``*_SQL`` constants state the same results in plain SQL over a view named
``trips``; the test suite runs them in DuckDB against these jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockyard.functions.numbers import text_as_decimal
from dockyard.functions.timeops import in_month
from dockyard.operators import summaries
from dockyard.operators.duplicates import repeated_keys
from dockyard.schemas import NUMBER
from dockyard.session import Workspace, shared_dir
from dockyard.sources.tables import create_table_like, publish_table, read_table, register_table


def _trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "trips")


MONTHLY_TRIP_SUMMARY_SQL = """
SELECT CAST(date_trunc('month', starttime) AS TIMESTAMP) AS ride_month,
       CAST(sum(duration) AS DECIMAL(38,0)) AS total_duration,
       count(*) AS number_of_trips,
       count(DISTINCT user_name) AS unique_user_cnt
FROM trips GROUP BY 1 ORDER BY 1
"""


def monthly_trip_summary(spark: SparkSession, data_dir: str,
                         view_name: str = "monthly_trip_summary") -> DataFrame:
    """Monthly summary, defined as a named view and read back through it.

    Total duration, trips and exact distinct riders per month, oldest first.
    """
    summary = (summaries.monthly_summary(_trips(spark, data_dir))
               .orderBy(F.col("ride_month").asc_nulls_last()))
    summary.createOrReplaceTempView(view_name)
    return spark.table(view_name)


def publish_monthly_summary(spark: SparkSession, data_dir: str,
                            target: str | None = None,
                            table: str = "published_monthly_summary") -> DataFrame:
    """Publish the monthly summary as the named table; a rerun replaces its rows.

    Readers get the published files only: neither the query nor the trip rows.  They go
    below ``target``, by default a folder within the shared one.  A summary has one row
    per month, so it is gathered into one file; the repartition keeps the aggregation
    before it parallel.
    """
    summary = summaries.monthly_summary(_trips(spark, data_dir)).repartition(1)
    return publish_table(summary, table, target or f"{shared_dir(spark)}/published/monthly_summary")


MONTHLY_TRIP_COUNTS_SQL = """
SELECT CAST(date_trunc('month', starttime) AS TIMESTAMP) AS month, count(*) AS trips
FROM trips GROUP BY 1 ORDER BY 1 DESC
"""


def monthly_trip_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per month, newest first."""
    return summaries.monthly_counts(_trips(spark, data_dir))


MONTHLY_RIDE_FACT_SQL = """
SELECT CAST(date_trunc('month', starttime) AS TIMESTAMP) AS month,
       CAST(count(*) AS DECIMAL(38,0)) AS number_of_rides,
       CAST(sum(duration) AS DECIMAL(38,0)) AS total_duration,
       CASE WHEN count(duration) > 0 THEN CAST(
         sign(sum(duration)) * ((abs(CAST(sum(duration) AS HUGEINT)) * 200 + count(duration))
                                // (2 * count(duration))) AS DECIMAL(38,0)) * 0.01 END
         ::DECIMAL(38,2) AS avg_duration
FROM trips GROUP BY 1
"""


def monthly_ride_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rides, total duration and exact two-place mean duration per month."""
    return summaries.monthly_fact(_trips(spark, data_dir), count_type=NUMBER)


LATEST_TRIP_MONTH_SQL = """
SELECT CAST(date_trunc('month', max(starttime)) AS TIMESTAMP) AS latest_month FROM trips
"""


def latest_trip_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest month holding trips; one NULL row for an empty table."""
    return summaries.latest_month(_trips(spark, data_dir))


DAILY_TRIP_COUNTS_SQL = """
SELECT CAST(date_trunc('day', starttime) AS TIMESTAMP) AS day, count(*) AS trips,
       count(DISTINCT user_name) AS riders
FROM trips GROUP BY 1
"""


def daily_trip_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips and distinct riders per day."""
    return summaries.daily_counts(_trips(spark, data_dir))


MONTHLY_SUMMARY_BY_STATION_SQL = """
SELECT CAST(date_trunc('month', starttime) AS TIMESTAMP) AS ride_month, start_station_id,
       CAST(sum(duration) AS DECIMAL(38,0)) AS total_duration,
       count(*) AS number_of_trips, count(DISTINCT user_name) AS unique_user_cnt
FROM trips GROUP BY 1, 2
"""


def monthly_summary_by_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly summary per start station, the station code as stored."""
    return summaries.monthly_summary(_trips(spark, data_dir), by=("start_station_id",))


MONTHLY_SUMMARY_BY_MEMBERSHIP_SQL = """
SELECT CAST(date_trunc('month', starttime) AS TIMESTAMP) AS ride_month, membership_type,
       CAST(sum(duration) AS DECIMAL(38,0)) AS total_duration,
       count(*) AS number_of_trips, count(DISTINCT user_name) AS unique_user_cnt
FROM trips GROUP BY 1, 2
"""


def monthly_summary_by_membership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly summary per membership type, the type as stored."""
    return summaries.monthly_summary(_trips(spark, data_dir), by=("membership_type",))


def monthly_unique_riders_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact trips and approximate distinct riders per month."""
    return summaries.monthly_unique_riders_approx(_trips(spark, data_dir))


def station_month_unique_riders_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact trips and approximate distinct riders per start station and month."""
    return summaries.monthly_unique_riders_approx(_trips(spark, data_dir), by=("start_station_id",))


TRIP_ROW_COUNT_SQL = "SELECT count(*) AS n FROM trips"


def trip_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of trips rows; the scan reads no column values (an empty read schema)."""
    return _trips(spark, data_dir).agg(F.count(F.lit(1)).alias("n"))


def trip_preview(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """At most ``n`` unchanged trips rows; the limit is the feature."""
    return _trips(spark, data_dir).limit(n)


TRIPS_IN_MONTH_SQL = """
SELECT * FROM trips
WHERE date_trunc('month', starttime) = CAST('2024-01-01 00:00:00' AS TIMESTAMP)
"""


def trips_in_month(spark: SparkSession, data_dir: str,
                   month_literal: str = "2024-01-01T00:00:00Z") -> DataFrame:
    """Trips of the month starting at an ISO literal read as zone-less."""
    return _trips(spark, data_dir).where(in_month("starttime", month_literal))


TRIP_TABLE_SCAN_SQL = "SELECT * FROM trips"


def trip_table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read trips through the catalog by a database-qualified, mixed-case name."""
    ws = Workspace(spark, "trip_scan")
    register_table(spark, ws.table("trips"), f"{data_dir}/trips.parquet")
    return spark.table(f"{ws.database}.TRIPS")


def clone_trip_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create an empty table shaped like trips under its own name and read it."""
    ws = Workspace(spark, "trip_clone")
    return create_table_like(spark, ws.table("trips_clone"), _trips(spark, data_dir),
                             ws.path("trips_clone"))


REPEATED_TRIP_IDS_SQL = """
SELECT trip_id, CAST(sum(c) AS BIGINT) AS copies, count(*) AS versions
FROM (SELECT trip_id, count(*) AS c FROM trips WHERE trip_id IS NOT NULL
      GROUP BY trip_id, starttime, stoptime, duration, start_station_id, end_station_id,
               trip_order, bike_type, bike_id, user_name, user_birth_date, gender,
               ride_type, membership_type, verification_method) AS versions
GROUP BY trip_id HAVING sum(c) > 1
"""


def repeated_trip_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip ids held by more than one row, with how many distinct versions."""
    ws = Workspace(spark, "repeated_trip_ids")
    return repeated_keys(_trips(spark, data_dir), "trip_id", ws.path("repeated_ids"))


TRIPS_BY_NUMERIC_START_STATION_SQL = """
SELECT TRY_CAST(trim(start_station_id) AS DECIMAL(38,2)) AS station_number, count(*) AS trips
FROM trips WHERE TRY_CAST(trim(start_station_id) AS DECIMAL(38,2)) IS NOT NULL GROUP BY 1
"""


def trips_by_numeric_start_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per start station read as a number, so '448' and '0448' count together."""
    number = text_as_decimal(F.trim("start_station_id"), scale=2)
    return (_trips(spark, data_dir)
            .select(number.alias("station_number"))
            .where(F.col("station_number").isNotNull())
            .groupBy("station_number")
            .agg(F.count(F.lit(1)).alias("trips")))
