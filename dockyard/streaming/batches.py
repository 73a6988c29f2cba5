"""Idempotent writes: one table partition per writing batch.

``foreachBatch`` may run a batch again after a failure, and a bulk load may be
interrupted between its writes.  Each batch or load therefore writes into its
own partition of the target table with ``INSERT OVERWRITE ... PARTITION``: a
replay replaces exactly what the first attempt wrote.  Streaming partitions are
named after the consumer (its checkpoint) and the batch id, since a new
checkpoint restarts batch ids at 0.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

BATCH_COLUMN = "write_batch"

# File streams forget files much older than the newest one they have seen, a week by
# default.  Old files that land late must be taken too.
ANY_AGE = "36500d"


def consumer_id(checkpoint: str) -> str:
    """A stable short name for the consumer owning ``checkpoint``."""
    return hashlib.sha1(checkpoint.encode("utf-8")).hexdigest()[:10]


def batch_partition(consumer: str, batch_id: int) -> str:
    """The partition value a consumer's micro-batch writes under."""
    return f"{consumer}-{batch_id:012d}"


def create_batched_table(spark: SparkSession, name: str, schema: T.StructType, location: str) -> None:
    """A Parquet table partitioned by the writing batch; created if absent."""
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({cols}, `{BATCH_COLUMN}` string) "
              f"USING parquet PARTITIONED BY (`{BATCH_COLUMN}`) LOCATION '{location}'")


def overwrite_batch(df: DataFrame, table: str, partition: str) -> None:
    """Replace the rows ``partition`` holds in ``table`` with ``df`` (by position)."""
    spark = df.sparkSession
    target = [f for f in spark.table(table).schema.fields if f.name != BATCH_COLUMN]
    view = f"batch_rows_{uuid.uuid4().hex}"
    df.select([df[c].cast(f.dataType).alias(f.name) for c, f in zip(df.columns, target)]) \
      .createOrReplaceTempView(view)
    try:
        spark.sql(f"INSERT OVERWRITE TABLE {table} PARTITION (`{BATCH_COLUMN}` = '{partition}') "
                  f"SELECT * FROM {view}")
    finally:
        spark.catalog.dropTempView(view)
    # Readers of the table must not reuse a listing holding replaced files.
    spark.catalog.refreshTable(table.replace("`", ""))


def fresh_table(spark: SparkSession, table: str) -> DataFrame:
    """Read a batched table with a fresh file listing.

    Streaming batches write through the stream's own session, so another
    session's cached listing of the table may be out of date.
    """
    spark.catalog.refreshTable(table.replace("`", ""))
    return spark.table(table)


def written_batches(spark: SparkSession, table: str) -> list[str]:
    """The batch partitions a table holds (one per write: catalog metadata)."""
    rows = spark.sql(f"SHOW PARTITIONS {table}").collect()
    prefix = f"{BATCH_COLUMN}="
    return [r[0][len(prefix):] for r in rows if r[0].startswith(prefix)]


def table_rows(spark: SparkSession, table: str) -> DataFrame:
    """A batched table without its batch column, freshly listed."""
    return fresh_table(spark, table).drop(BATCH_COLUMN)
