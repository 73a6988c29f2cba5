"""Continuous ingest of files landing in a stage.

A Structured Streaming file source watches the stage; its checkpoint records
which files were taken, so each file is loaded once, a restart resumes where
the last run stopped, and emptying the target table does not make old files
load again.  Each micro-batch appends to the target through its own
partition (see ``batches``) and records the files it loaded in a ledger.

Two loaders:

* ``start_csv_ingest``: a fixed-schema CSV file with a header line per file,
  loaded as is (the sign-up landing table).  The header is each file's first
  line, whatever it says; every other line is a record, even a blank one or one
  that equals the header.  A file that holds only its header reaches the ledger
  with no rows;
* ``start_validated_ingest``: headerless CSV lines validated like the bulk
  load, so a file with any unconvertible value is rejected whole.  Files are
  complete within a micro-batch, so the decision is made per batch.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from dockyard.functions.csv import split_fields
from dockyard.operators.groups import materialize_measured
from dockyard.schemas import TRIP_COLUMNS
from dockyard.sources.stage import checked_lines, list_stage_folder
from dockyard.streaming.batches import (
    ANY_AGE,
    batch_partition,
    consumer_id,
    create_batched_table,
    overwrite_batch,
    table_rows,
)

INGEST_LEDGER = T.StructType([
    T.StructField("file_path", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("rows_loaded", T.LongType()),
])

# Files taken per micro-batch; bounds a batch's size and its file list.
DEFAULT_MAX_FILES = 1000


@dataclass
class IngestTables:
    """Where an ingest writes: the target, its file ledger and the checkpoint."""

    target: str
    target_location: str
    ledger: str
    ledger_location: str
    checkpoint: str

    def prepare(self, spark: SparkSession, schema: T.StructType) -> None:
        """Create the target and ledger tables if absent."""
        create_batched_table(spark, self.target, schema, self.target_location)
        create_batched_table(spark, self.ledger, INGEST_LEDGER, self.ledger_location)


def _watched_lines(spark: SparkSession, stage: str, max_files: int) -> DataFrame:
    """The lines of landing files, with their file, split and order."""
    return (spark.readStream.format("text").option("recursiveFileLookup", True).option("lineSep", "\n")
            .option("maxFilesPerTrigger", max_files).option("maxFileAge", ANY_AGE).load(stage)
            .select(F.col("_metadata.file_path").alias("file_path"),
                    F.col("_metadata.file_block_start").alias("_split"), F.col("value").alias("line")))


def _stored_batch(batch: DataFrame, tables: "IngestTables", part: str) -> DataFrame:
    """One stored copy of a batch, so that every step sees the same rows and reads them once."""
    location = f"{tables.ledger_location}_work/{part}-{uuid.uuid4().hex}"
    return materialize_measured(batch, location)[0]


def _trigger(writer, once: bool, interval: str):
    return writer.trigger(availableNow=True) if once else writer.trigger(processingTime=interval)


def start_csv_ingest(spark: SparkSession, stage: str, schema: T.StructType, tables: IngestTables,
                     header: bool = True, once: bool = True, interval: str = "1 minute",
                     max_files: int = DEFAULT_MAX_FILES) -> StreamingQuery:
    """Watch ``stage`` and append every new file's records to ``tables.target``.

    With ``header`` the first line of each file is skipped.
    """
    tables.prepare(spark, schema)
    consumer = consumer_id(tables.checkpoint)
    names = [f.name for f in schema.fields]

    def load(batch: DataFrame, batch_id: int) -> None:
        part = batch_partition(consumer, batch_id)
        lines = _stored_batch(batch.withColumn("_row", F.monotonically_increasing_id()), tables, part)
        # Rows of a split keep their order, and a file's first split starts at its first byte.
        files = lines.groupBy("file_path").agg(
            F.min(F.when(F.col("_split") == 0, F.col("_row"))).alias("_first"),
            F.count(F.lit(1)).alias("_lines"))
        records = lines
        if header:
            records = (lines.join(F.broadcast(files.select("file_path", "_first")), "file_path")
                       .where("_row != _first"))  # max_files rows at most
        fields = records.select(split_fields("line", names).alias("_fields"))
        overwrite_batch(fields.select(*[F.col("_fields")[f.name].cast(f.dataType).alias(f.name)
                                        for f in schema.fields]), tables.target, part)
        overwrite_batch(files.select("file_path", F.lit("LOADED").alias("status"),
                                     (F.col("_lines") - int(header)).cast("bigint").alias("rows_loaded")),
                        tables.ledger, part)

    writer = (_watched_lines(spark, stage, max_files).writeStream.foreachBatch(load)
              .option("checkpointLocation", tables.checkpoint))
    return _trigger(writer, once, interval).start()


def start_validated_ingest(spark: SparkSession, stage: str, tables: IngestTables,
                           columns=TRIP_COLUMNS, once: bool = True, interval: str = "1 minute",
                           max_files: int = DEFAULT_MAX_FILES) -> StreamingQuery:
    """Watch ``stage`` and load each new file whole, or reject it whole.

    Lines are split and converted exactly as the bulk load does.  The list of
    a batch's rejected files is bounded by ``max_files`` and broadcast.
    """
    schema = T.StructType([T.StructField(n, t) for n, t in columns])
    tables.prepare(spark, schema)
    consumer = consumer_id(tables.checkpoint)
    names = [n for n, _ in columns]
    def load(batch: DataFrame, batch_id: int) -> None:
        part = batch_partition(consumer, batch_id)
        checked = _stored_batch(checked_lines(batch, columns, keep=("file_path",)), tables, part)
        per_file = (checked.groupBy("file_path")
                    .agg(F.count(F.lit(1)).alias("_lines"),
                         F.count(F.when(F.col("bad"), 1)).alias("_bad")))
        report = per_file.select(
            "file_path",
            F.when(F.col("_bad") == 0, "LOADED").otherwise("SKIPPED").alias("status"),
            F.when(F.col("_bad") == 0, F.col("_lines")).otherwise(F.lit(0)).cast("bigint")
             .alias("rows_loaded"))
        rejected = F.broadcast(report.where(F.col("status") == "SKIPPED").select("file_path"))
        good = checked.join(rejected, "file_path", "left_anti").select(*names)
        overwrite_batch(good, tables.target, part)
        overwrite_batch(report, tables.ledger, part)

    writer = (_watched_lines(spark, stage, max_files).writeStream.foreachBatch(load)
              .option("checkpointLocation", tables.checkpoint))
    return _trigger(writer, once, interval).start()


def ingest_status(spark: SparkSession, stage: str, ledger_table: str) -> DataFrame:
    """One row: files loaded, files landed but not loaded yet, and rows loaded.

    The stage listing and the ledger are combined per file in one grouped
    aggregation, then totalled.
    """
    loaded = table_rows(spark, ledger_table).select(
        "file_path", F.lit(0).alias("landed"), F.lit(1).alias("loaded"), "rows_loaded")
    landed = list_stage_folder(spark, stage).select(
        "file_path", F.lit(1).alias("landed"), F.lit(0).alias("loaded"),
        F.lit(0).cast("bigint").alias("rows_loaded"))
    per_file = (loaded.unionByName(landed).groupBy("file_path")
                .agg(F.max("landed").alias("landed"), F.max("loaded").alias("loaded"),
                     F.sum("rows_loaded").alias("rows_loaded")))
    return per_file.agg(
        F.coalesce(F.sum("loaded"), F.lit(0)).cast("bigint").alias("files_loaded"),
        F.count(F.when((F.col("landed") == 1) & (F.col("loaded") == 0), 1)).alias("files_pending"),
        F.coalesce(F.sum("rows_loaded"), F.lit(0)).cast("bigint").alias("rows_loaded"))


def loaded_rows(spark: SparkSession, target_table: str) -> DataFrame:
    """The target table's rows without the batch column."""
    return table_rows(spark, target_table)
