"""Jobs over the change log of a trip table: inserts, corrections and deletions.

The log is a folder of Parquet files to which every commit adds some.  It is read as a
stream.  One job keeps the trip table that the log describes, the other also keeps the
monthly ride fact right.  Both take a workspace: used again, it carries on where it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from dockyard.schemas import TIME, TRIPS
from dockyard.session import Workspace
from dockyard.streaming.corrected import CorrectedMonthlyFact
from dockyard.streaming.keyed import KeyedTable, apply_changes

# The log's own columns, and the whole trip after the change.
TRIP_LOG = T.StructType([
    T.StructField("change_id", T.LongType()), T.StructField("committed_at", TIME),
    T.StructField("operation", T.StringType()), T.StructField("trip_id", T.LongType()),
    *[f for f in TRIPS.fields if f.name != "trip_id"]])


def _follow(spark: SparkSession, log_folder: str, ws: Workspace, max_files: int, buckets: int, then=None) -> KeyedTable:
    """Merge the changes that are new in the log into the trip table of ``ws``."""
    kept = T.StructType([f for f in TRIP_LOG.fields if f.name != "committed_at"])
    trips = KeyedTable(spark, ws.table("current_trips"), ws.path("current_trips"), kept, key="trip_id", buckets=buckets)
    apply_changes(log_folder, TRIP_LOG, trips, ws.path("checkpoint"), then, max_files=max_files).awaitTermination()
    return trips


def current_trips(spark: SparkSession, log_folder: str, ws: Workspace, max_files: int = 1000,
                  buckets: int = 64) -> DataFrame:
    """The trip table after all changes in the log: each trip once, with its latest values."""
    return _follow(spark, log_folder, ws, max_files, buckets).rows()


def corrected_fact(spark: SparkSession, log_folder: str, ws: Workspace, max_files: int = 1000,
                   buckets: int = 64) -> DataFrame:
    """Rides, total and mean duration per month, corrected after every batch of the log."""
    fact = CorrectedMonthlyFact(spark, ws.table("fact_rides"), ws.path("fact_rides"))
    _follow(spark, log_folder, ws, max_files, buckets, fact.correct)
    return fact.facts()
