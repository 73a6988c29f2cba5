"""A stored table with one row per key, kept current from a log of changes.

The table lies in buckets by a hash of the key.  Each batch of changes is merged with the
buckets that it touches, and these are written anew as the batch's own version; all others
stay as they are.  A small list of versions, written last, says which batch wrote each
bucket, and readers take the latest version of every bucket.  A batch that runs again after a
failure starts from the versions before it and writes the same rows once more.

For each key the greatest change number wins, and the table keeps that number, for deleted
keys too.  So it does not matter how the log is split into batches, in what order they
come, or whether a change comes twice.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from dockyard.operators.groups import materialize_measured
from dockyard.streaming.batches import (
    ANY_AGE,
    BATCH_COLUMN,
    batch_partition,
    consumer_id,
    create_batched_table,
    fresh_table,
    overwrite_batch,
)


VERSIONS = T.StructType([T.StructField("bucket", T.IntegerType()), T.StructField("version", T.LongType())])


class KeyedTable:
    """The rows of ``table``, one for each ``key``, from changes numbered by ``order``.

    ``schema`` describes the log: the key, the change's number, its ``operation`` and the row
    after the change.  An operation of ``'DELETE'`` removes the key; any other one writes the
    whole row, whether the key is there or not.  ``buckets`` must stay the same over the table's
    life; choose it so that one bucket is a comfortable piece of work for a task.
    """

    def __init__(self, spark: SparkSession, table: str, root: str, schema: T.StructType, key: str,
                 order: str = "change_id", operation: str = "operation", buckets: int = 64):
        self.spark, self.table, self.root = spark, table, root
        self.key, self.order, self.operation, self.buckets = key, order, operation, buckets
        self.columns = [f.name for f in schema.fields]
        self.versions = f"{table[:-1]}_versions`" if table.endswith("`") else f"{table}_versions"
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
        spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({columns}, `{BATCH_COLUMN}` string, bucket int) "
                  f"USING parquet PARTITIONED BY (`{BATCH_COLUMN}`, bucket) LOCATION '{os.path.join(root, 'rows')}'")
        create_batched_table(spark, self.versions, VERSIONS, os.path.join(root, "versions"))

    def _others(self, spark: SparkSession, part: str | None) -> DataFrame:
        """The list of versions, less what an earlier attempt at batch ``part`` wrote."""
        versions = fresh_table(spark, self.versions)
        return versions if part is None else versions.where(F.col(BATCH_COLUMN) != part)

    def _state(self, spark: SparkSession, without: str | None = None, only: DataFrame | None = None) -> DataFrame:
        """The latest version of each bucket, deleted keys included.

        It has one row per bucket, so the choice is broadcast, and only the files of the
        wanted versions are read.
        """
        latest = self._others(spark, without).groupBy("bucket").agg(F.max_by(BATCH_COLUMN, "version").alias(BATCH_COLUMN))
        if only is not None:
            latest = latest.join(F.broadcast(only), "bucket", "left_semi")
        return (fresh_table(spark, self.table).join(F.broadcast(latest), ["bucket", BATCH_COLUMN], "left_semi")
                .select(*self.columns))

    def rows(self) -> DataFrame:
        """The current rows, without the columns that describe changes."""
        values = [c for c in self.columns if c not in (self.order, self.operation)]
        return self._state(self.spark).where(~F.col(self.operation).eqNullSafe("DELETE")).select(*values)

    def merge(self, changes: DataFrame, part: str) -> DataFrame:
        """Apply the batch of changes named ``part``; under the same name it may run again.

        Returns what it did to each key of the touched buckets: ``before`` and ``after``, the whole
        rows of the log, NULL where the key has none or is deleted.
        """
        spark = changes.sparkSession  # within a stream, not the one that started it
        bucket = F.pmod(F.xxhash64(self.key), F.lit(self.buckets)).cast("int")
        touched = changes.select(bucket.alias("bucket")).distinct()
        row = F.struct(*self.columns)
        held = self._state(spark, part, touched).select(self.key, self.order, row.alias("row"), row.alias("old"))
        new = changes.select(self.key, self.order, row.alias("row"), F.lit(None).cast(held.schema["row"].dataType).alias("old"))
        merged = (held.union(new).groupBy(self.key)
                  .agg(F.max_by("row", self.order).alias("row"), F.first("old", ignorenulls=True).alias("old"))
                  .select("row", "old", bucket.alias("bucket")))
        # Stored once: the rows to write and the effect of the batch both come from it.
        merged, _, _ = materialize_measured(merged, os.path.join(self.root, "merges", f"{part}-{uuid.uuid4().hex}"))
        view = f"merged_{uuid.uuid4().hex}"
        merged.select("row.*", "bucket").hint("rebalance", "bucket").createOrReplaceTempView(view)
        try:
            spark.sql(f"INSERT OVERWRITE TABLE {self.table} PARTITION (`{BATCH_COLUMN}` = '{part}', bucket) "
                      f"SELECT * FROM {view}")
        finally:
            spark.catalog.dropTempView(view)
        version = (self._others(spark, part).agg(F.max("version")).first()[0] or 0) + 1
        overwrite_batch(merged.select("bucket", F.lit(version)).distinct(), self.versions, part)

        def present(side: str):
            return F.when(~F.col(side)[self.operation].eqNullSafe("DELETE") & F.col(side).isNotNull(), F.col(side))

        return merged.select(present("old").alias("before"), present("row").alias("after"))


def apply_changes(log: str, schema: T.StructType, table: KeyedTable, checkpoint: str,
                  then: Callable[[DataFrame, str], None] | None = None, once: bool = True,
                  interval: str = "1 minute", max_files: int = 1000) -> StreamingQuery:
    """Read the change log stored at ``log`` as a stream and merge every batch into ``table``.

    ``then`` gets what each batch did (see :meth:`KeyedTable.merge`) and the batch's name.  The
    checkpoint advances last, so a restart resumes after the last batch that was applied whole.
    """
    consumer = consumer_id(checkpoint)

    def run(batch: DataFrame, batch_id: int) -> None:
        part = batch_partition(consumer, batch_id)
        done = table.merge(batch.select(*table.columns), part)
        if then is not None:
            then(done, part)

    writer = (table.spark.readStream.schema(schema).option("maxFileAge", ANY_AGE)
              .option("maxFilesPerTrigger", max_files).parquet(log)
              .writeStream.foreachBatch(run).option("checkpointLocation", checkpoint))
    return (writer.trigger(availableNow=True) if once else writer.trigger(processingTime=interval)).start()
