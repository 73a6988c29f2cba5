"""Exporting a slice of trips to Parquet and loading it back.

The export slice is three days, 2024-02-01 through 2024-02-03.  Each job runs
the export into its own folder; the reload, schema and diff jobs then read
those files.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockyard.functions.timeops import in_days
from dockyard.operators.diff import multiset_diff
from dockyard.schemas import TRIP_NAMES
from dockyard.session import Workspace
from dockyard.sources.parquet_io import export_parquet, infer_parquet_schema, load_parquet
from dockyard.sources.tables import create_table_like, insert_into, read_table

log = logging.getLogger(__name__)

# The days the export covers, both included.
EXPORT_FIRST_DAY = "2024-02-01"
EXPORT_LAST_DAY = "2024-02-03"

_SLICE_SQL = """
SELECT * FROM trips
WHERE starttime >= TIMESTAMP '2024-02-01 00:00:00' AND starttime < TIMESTAMP '2024-02-04 00:00:00'
"""


def export_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trips of the export days; the range reaches the Parquet scan."""
    trips = read_table(spark, data_dir, "trips")
    return trips.where(in_days("starttime", EXPORT_FIRST_DAY, EXPORT_LAST_DAY))


def run_export(spark: SparkSession, data_dir: str, ws: Workspace) -> tuple[str, int]:
    """Export the slice under upper-case names into the workspace; return folder and rows."""
    location = ws.path("trip_export")
    rows = export_parquet(export_slice(spark, data_dir), location)
    return location, rows


EXPORT_TRIP_SLICE_PARQUET_SQL = "SELECT " + ", ".join(
    f"{n} AS {n.upper()}" for n in TRIP_NAMES) + " FROM (" + _SLICE_SQL + ") AS s"


def export_trip_slice_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the slice and return the exported files' rows (upper-case columns).

    The number of rows written, counted during the write, goes to the log.
    """
    location, rows = run_export(spark, data_dir, Workspace(spark, "trip_export"))
    log.info("exported %d trips to %s", rows, location)
    return spark.read.parquet(location)


def reload_into_new_table(spark: SparkSession, data_dir: str, ws: Workspace) -> DataFrame:
    """Create a table like trips and append the exported files to it, picked by exact name."""
    location, _ = run_export(spark, data_dir, ws)
    trips = read_table(spark, data_dir, "trips")
    target = create_table_like(spark, ws.table("trips_reloaded"), trips, ws.path("trips_reloaded"))
    insert_into(load_parquet(spark, location, target.schema), ws.table("trips_reloaded"))
    return spark.table(ws.table("trips_reloaded"))


RELOAD_TRIP_PARQUET_SQL = _SLICE_SQL


def reload_trip_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """The new trips-shaped table after loading the exported files."""
    return reload_into_new_table(spark, data_dir, Workspace(spark, "trip_reload"))


INFER_TRIP_PARQUET_SCHEMA_SQL = """
SELECT * FROM (VALUES
  ('TRIP_ID', 'decimal(38,0)', true, 1), ('STARTTIME', 'timestamp_ntz', true, 2),
  ('STOPTIME', 'timestamp_ntz', true, 3), ('DURATION', 'decimal(38,0)', true, 4),
  ('START_STATION_ID', 'string', true, 5), ('END_STATION_ID', 'string', true, 6),
  ('TRIP_ORDER', 'string', true, 7), ('BIKE_TYPE', 'string', true, 8),
  ('BIKE_ID', 'string', true, 9), ('USER_NAME', 'string', true, 10),
  ('USER_BIRTH_DATE', 'string', true, 11), ('GENDER', 'string', true, 12),
  ('RIDE_TYPE', 'string', true, 13), ('MEMBERSHIP_TYPE', 'string', true, 14),
  ('VERIFICATION_METHOD', 'string', true, 15)
) AS t(column_name, type, nullable, position)
"""


def infer_trip_parquet_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """The structure of the exported files, read from their footers."""
    ws = Workspace(spark, "trip_schema")
    location, _ = run_export(spark, data_dir, ws)
    return infer_parquet_schema(spark, location)


EXPORT_RELOAD_ROUND_TRIP_DIFF_SQL = "SELECT 'missing' AS side, * FROM trips WHERE false"


def export_reload_round_trip_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Surplus row copies between the slice and its reloaded table; none when lossless."""
    ws = Workspace(spark, "trip_round_trip")
    reloaded = reload_into_new_table(spark, data_dir, ws)
    return multiset_diff(export_slice(spark, data_dir), reloaded).select(
        "side", *[F.col(n) for n in TRIP_NAMES])
