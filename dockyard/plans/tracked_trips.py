"""Jobs around the change-tracked copy of trips and its monthly fact table.

``fill_tracked_trips_table`` builds a tracked copy the way its producers do:
an empty table shaped like trips, then one insert per month.
``track_trip_changes`` wires a change stream and the monthly fact refresh
over any tracked table folder.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dockyard.functions.timeops import in_month, month_start
from dockyard.schemas import MONTHLY_FACT, TRIP_NAMES
from dockyard.session import Workspace
from dockyard.sources.tables import create_table_like, insert_into, read_table
from dockyard.streaming.changes import (
    ChangeStream,
    create_tracked_table,
    snapshot_at,
    snapshot_changes,
)
from dockyard.streaming.incremental import MonthlyFactRefresh

# The three monthly inserts that fill the tracked copy, as ISO month literals.
FILL_MONTHS = ("2024-01-01T00:00:00Z", "2024-02-01T00:00:00Z", "2024-03-01T00:00:00Z")

FILL_TRACKED_TRIPS_TABLE_SQL = """
SELECT * FROM trips
WHERE starttime >= TIMESTAMP '2024-01-01 00:00:00' AND starttime < TIMESTAMP '2024-04-01 00:00:00'
"""


def fill_tracked_trips_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create an empty copy of trips, then insert three months, one month per insert."""
    ws = Workspace(spark, "tracked_fill")
    trips = read_table(spark, data_dir, "trips")
    name = ws.table("trips_tracked")
    create_table_like(spark, name, trips, ws.path("trips_tracked"))
    for month in FILL_MONTHS:
        insert_into(trips.where(in_month("starttime", month)), name)
    return spark.table(name)


LATE_MONTH_FACT_ROWS_SQL = """
SELECT CAST(date_trunc('month', starttime) AS TIMESTAMP) AS month,
       count(DISTINCT appended_at) AS fact_rows,
       min(appended_at) AS first_insert, max(appended_at) AS last_insert
FROM trip_appends WHERE starttime IS NOT NULL GROUP BY 1
"""


def late_month_fact_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month: how many inserts brought its trips, the first and the last.

    Each such insert makes the incremental refresh write one fact row for the
    month, so months with late trips show more than one.
    """
    appends = read_table(spark, data_dir, "trip_appends").where(F.col("starttime").isNotNull())
    return (appends.groupBy(month_start("starttime").alias("month"))
                   .agg(F.count_distinct("appended_at").alias("fact_rows"),
                        F.min("appended_at").alias("first_insert"),
                        F.max("appended_at").alias("last_insert")))


@dataclass
class TrackedTrips:
    """A tracked table folder with its change stream and monthly fact refresh."""

    table: str
    location: str
    changes: ChangeStream
    refresh: MonthlyFactRefresh


def track_trip_changes(spark: SparkSession, ws: Workspace, schema: T.StructType,
                       insert_col: str | None = "appended_at",
                       fact_schema: T.StructType = MONTHLY_FACT, clock=None) -> TrackedTrips:
    """Create the tracked table (if absent) and its consumer in ``ws``."""
    table, location = ws.table("trips_tracked"), ws.path("trips_tracked")
    create_tracked_table(spark, table, schema, location)
    changes = ChangeStream(spark, location, schema, ws.path("fact_consumer"),
                           ws.table("consumed_files"))
    refresh = MonthlyFactRefresh(spark, changes, ws.table("fact_rides"), ws.path("fact_rides"),
                                 ws.table("fact_rides_log"), ws.path("fact_rides_log"),
                                 insert_col=insert_col, fact_schema=fact_schema, clock=clock)
    return TrackedTrips(table, location, changes, refresh)


_SNAPSHOT_VALUES = ", ".join(n for n in TRIP_NAMES if n != "trip_id")


def _snapshot_sql(moment: str) -> str:
    return f"""
  SELECT trip_id, {_SNAPSHOT_VALUES} FROM (
    SELECT *, row_number() OVER (PARTITION BY trip_id ORDER BY change_id DESC) AS nth
    FROM trip_changes WHERE committed_at <= TIMESTAMP '{moment}') AS log
  WHERE nth = 1 AND operation <> 'DELETE'"""


TRACKED_SNAPSHOT_CHANGES_SQL = f"""
WITH old AS ({_snapshot_sql("2024-01-01 00:00:00")}),
     new AS ({_snapshot_sql("2024-04-01 00:00:00")}),
     gone AS (SELECT * FROM old EXCEPT SELECT * FROM new),
     come AS (SELECT * FROM new EXCEPT SELECT * FROM old)
SELECT *, 'DELETE' AS action, trip_id IN (SELECT trip_id FROM new) AS is_update FROM gone
UNION ALL
SELECT *, 'INSERT', trip_id IN (SELECT trip_id FROM old) FROM come
"""


def tracked_snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the first quarter of 2024 changed in the trip table that ``trip_changes`` logs."""
    log = read_table(spark, data_dir, "trip_changes").select(
        "change_id", "committed_at", "operation", *TRIP_NAMES)
    return snapshot_changes(snapshot_at(log, "2024-01-01 00:00:00", "trip_id"),
                            snapshot_at(log, "2024-04-01 00:00:00", "trip_id"), ["trip_id"])
