"""A monthly fact that stays right while its trips are corrected and deleted.

Each batch of changes takes the old row of every changed trip out of its month and puts the
new one in.  Only sums are kept, so neither step needs the other trips of a month.  The fact
has one row per month; each batch writes it anew as a version of its own, starting from
the version before it, so a batch that runs twice changes nothing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dockyard.functions.numbers import rounded_mean
from dockyard.functions.timeops import month_start
from dockyard.operators.groups import materialize_measured
from dockyard.schemas import NUMBER, TIME
from dockyard.streaming.batches import BATCH_COLUMN, create_batched_table, fresh_table, overwrite_batch

SUMS = T.StructType([T.StructField("month", TIME), T.StructField("rides", T.LongType()),
                     T.StructField("duration", NUMBER), T.StructField("durations", T.LongType()),
                     T.StructField("version", T.LongType())])


class CorrectedMonthlyFact:
    """Rides, total duration and mean duration per month in the stored ``table``."""

    def __init__(self, spark: SparkSession, table: str, location: str):
        self.spark, self.table, self.location = spark, table, location
        create_batched_table(spark, table, SUMS, location)

    def _sums(self, spark: SparkSession, without: str | None = None) -> tuple[DataFrame, int]:
        """The latest version's sums and its number, less what an earlier attempt at a batch wrote."""
        versions = fresh_table(spark, self.table)
        if without is not None:
            versions = versions.where(F.col(BATCH_COLUMN) != without)
        latest = versions.agg(F.max("version")).first()[0] or 0
        return versions.where(F.col("version") == latest).drop(BATCH_COLUMN, "version"), latest

    def correct(self, done: DataFrame, part: str) -> None:
        """Apply what a batch did to the trips: ``before`` and ``after`` rows (see ``KeyedTable.merge``)."""
        changed = done.where(~F.col("before").eqNullSafe(F.col("after")))
        sides = F.explode(F.array(F.struct(F.lit(-1).alias("sign"), F.col("before").alias("row")),
                                  F.struct(F.lit(1).alias("sign"), F.col("after").alias("row"))))
        steps = changed.select(sides.alias("side")).select("side.*").where("row is not null")
        moved = steps.select(
            month_start("row.starttime").alias("month"), F.col("sign").cast("bigint").alias("rides"),
            (F.col("row.duration") * F.col("sign")).cast(NUMBER).alias("duration"),
            F.when(F.col("row.duration").isNotNull(), F.col("sign")).otherwise(0).cast("bigint").alias("durations"))
        held, version = self._sums(done.sparkSession, part)
        # A month left without trips keeps a row of zeros, so that the newest version is never empty.
        total = held.union(moved).groupBy("month").agg(
            *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("rides", "duration", "durations")])
        # Stored first, as a table can't be written from its own rows.
        total, _, _ = materialize_measured(total.withColumn("version", F.lit(version + 1)),
                                           f"{self.location}_work/{part}-{uuid.uuid4().hex}")
        overwrite_batch(total, self.table, part)

    def facts(self) -> DataFrame:
        """One row for each month that has trips."""
        known = F.col("durations") > 0
        return self._sums(self.spark)[0].where("rides > 0").select(
            "month", F.col("rides").cast(NUMBER).alias("number_of_rides"),
            F.when(known, F.col("duration")).alias("total_duration"),
            rounded_mean("duration", "durations").alias("avg_duration"))
