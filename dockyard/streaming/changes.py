"""A change stream over an append-only Parquet table.

The tracked table is a folder of Parquet files; every insert adds files.  A
consumer reads it as a Structured Streaming file source, so its checkpoint
decides what has been consumed, and records each consumed file in a ledger
from inside the same micro-batch.  That ledger lets anyone peek at the
pending changes without consuming them: the pending rows are those of the
table's files the ledger does not hold.  Only those files are read, so a peek
costs the size of the pending changes, not of the table.

Every change here is an insert: ``action`` is ``'INSERT'`` and ``is_update``
is false.  (Tracking updates and deletes needs two snapshots; see
``snapshot_changes``.)
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from dockyard.streaming.batches import (
    ANY_AGE,
    batch_partition,
    consumer_id,
    create_batched_table,
    overwrite_batch,
    table_rows,
)

CONSUMED_FILES = T.StructType([
    T.StructField("file_path", T.StringType()),
    T.StructField("rows", T.LongType()),
])

FILE_COLUMN = "_change_file"


def with_change_columns(rows: DataFrame) -> DataFrame:
    """Label appended rows as inserts."""
    return rows.withColumns({"action": F.lit("INSERT"), "is_update": F.lit(False)})


def create_tracked_table(spark: SparkSession, name: str, schema: T.StructType, location: str) -> None:
    """Create an append-only tracked table if absent, with its folder in place.

    The folder is made by one empty append at creation, so that the table can
    be listed and watched before its first insert.
    """
    if spark.catalog.tableExists(name.replace("`", "")):
        return
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    spark.sql(f"CREATE TABLE {name} ({cols}) USING parquet LOCATION '{location}'")
    spark.createDataFrame([], schema).write.mode("append").parquet(location)


class ChangeStream:
    """Unconsumed inserts of the table stored at ``table_location``.

    ``consumer_root`` holds the consumer's checkpoint and its ledger table,
    named ``ledger_table``.  The table's folder must exist (see
    ``create_tracked_table``).
    """

    def __init__(self, spark: SparkSession, table_location: str, schema: T.StructType,
                 consumer_root: str, ledger_table: str):
        self.spark = spark
        self.location = table_location
        self.schema = schema
        self.checkpoint = os.path.join(consumer_root, "checkpoint")
        self.ledger = ledger_table
        self.consumer = consumer_id(self.checkpoint)
        create_batched_table(spark, ledger_table, CONSUMED_FILES,
                             os.path.join(consumer_root, "consumed_files"))

    def pending_files(self) -> list[str]:
        """Files of the table the consumer has not taken yet.

        The table's listing is anti-joined with the ledger on the cluster; only
        the pending paths, which the read needs, come back to the driver.
        """
        listed = (self.spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet")
                  .load(self.location).select("path", F.col("_metadata.file_path").alias("file_path")))
        consumed = table_rows(self.spark, self.ledger).select("file_path")
        pending = listed.join(consumed, "file_path", "left_anti").collect()
        return sorted(r["path"] for r in pending)

    def peek(self) -> DataFrame:
        """Unconsumed rows with ``action`` and ``is_update``; reading consumes nothing."""
        files = self.pending_files()
        if not files:
            return with_change_columns(self.spark.createDataFrame([], self.schema))
        return with_change_columns(self.spark.read.schema(self.schema).parquet(*files))

    def has_data(self) -> bool:
        """True when unconsumed rows exist."""
        return not self.peek().isEmpty()

    def has_data_row(self) -> DataFrame:
        """One row, ``has_data``: whether unconsumed rows exist; reads at most one row."""
        return self.peek().limit(1).agg((F.count(F.lit(1)) > 0).alias("has_data"))

    def actions(self) -> DataFrame:
        """The distinct kinds of change waiting."""
        return self.peek().select("action", "is_update").distinct()

    def consume(self, process: Callable[[DataFrame, int], None], once: bool = True,
                interval: str = "1 minute") -> StreamingQuery:
        """Start the consumer: ``process(changes, batch_id)`` per micro-batch.

        After ``process`` returns, the batch's files are recorded in the
        ledger under the batch's partition; the checkpoint commits last.  A
        replayed batch rewrites the same partitions.  With ``once`` the
        stream stops after taking everything present (and runs no batch when
        nothing is new); otherwise it polls every ``interval``.

        Batches are not capped by file count: a cap could split one insert's
        files over two batches, and a consumer aggregating per insert would then
        write two rows for it.  A backlog is one larger batch, aggregated like
        any other distributed job.
        """
        source = (self.spark.readStream.schema(self.schema).option("maxFileAge", ANY_AGE).parquet(self.location)
                  .select("*", F.col("_metadata.file_path").alias(FILE_COLUMN)))
        ledger, consumer = self.ledger, self.consumer

        def run(batch: DataFrame, batch_id: int) -> None:
            process(with_change_columns(batch.drop(FILE_COLUMN)), batch_id)
            files = (batch.groupBy(FILE_COLUMN).agg(F.count(F.lit(1)).alias("rows"))
                     .select(F.col(FILE_COLUMN).alias("file_path"), "rows"))
            overwrite_batch(files, ledger, batch_partition(consumer, batch_id))

        writer = source.writeStream.foreachBatch(run).option("checkpointLocation", self.checkpoint)
        writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime=interval)
        return writer.start()


def snapshot_changes(before: DataFrame, after: DataFrame, key: list[str]) -> DataFrame:
    """Changes between two snapshots of a keyed table, as a change stream shows them.

    A new key is an ``INSERT``, a vanished key a ``DELETE``, and a changed
    row a flagged pair (``DELETE`` of the old row, ``INSERT`` of the new one,
    both with ``is_update``).  Unchanged rows give nothing.  Keys must be
    unique within each snapshot; NULL key parts match NULL.
    """
    cols = before.columns
    old = before.select(*[F.col(c).alias(f"_old_{c}") for c in cols], F.lit(True).alias("_old"))
    new = after.select(*[F.col(c).alias(f"_new_{c}") for c in cols], F.lit(True).alias("_new"))
    cond = None
    for k in key:
        term = old[f"_old_{k}"].eqNullSafe(new[f"_new_{k}"])
        cond = term if cond is None else cond & term
    pairs = old.join(new, cond, "full_outer")
    in_old, in_new = F.col("_old").isNotNull(), F.col("_new").isNotNull()
    same = F.lit(True)
    for c in cols:
        same = same & F.col(f"_old_{c}").eqNullSafe(F.col(f"_new_{c}"))

    def change(side: str, action: str) -> Column:
        return F.struct(*[F.col(f"_{side}_{c}").alias(c) for c in cols],
                        F.lit(action).alias("action"), (in_old & in_new).alias("is_update"))

    # The join runs once; a changed row gives both of its rows from there.
    deleted, inserted = change("old", "DELETE"), change("new", "INSERT")
    changes = (F.when(~in_old, F.array(inserted)).when(~in_new, F.array(deleted))
               .when(~same, F.array(deleted, inserted)))
    return pairs.select(F.explode(changes).alias("_change")).select("_change.*")


def snapshot_at(log: DataFrame, moment: str, key: str) -> DataFrame:
    """The keyed table that a change log describes, as it stood at ``moment``.

    ``log`` has ``change_id``, ``committed_at``, ``operation``, the key and the row
    after the change.  Each key has the values of its last change, unless that is a
    ``DELETE``.
    """
    values = [c for c in log.columns if c not in ("change_id", "committed_at", "operation", key)]
    last = (log.where(F.col("committed_at") <= F.lit(moment).cast("timestamp_ntz")).groupBy(key)
            .agg(F.max_by(F.struct("operation", *values), "change_id").alias("_last")))
    return (last.where(~F.col("_last.operation").eqNullSafe("DELETE"))
            .select(key, *[F.col(f"_last.{c}").alias(c) for c in values]))
