"""Tables by name: registering files, creating, copying shapes, inserting.

Tables live in the session catalog as Parquet tables with an explicit
location, so their files sit on shared storage rather than in a local
warehouse folder.  Inserts bind by column position, as ``INSERT INTO``
does.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored in ``data_dir``."""
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


def _ddl(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def register_table(spark: SparkSession, qualified_name: str, location: str) -> DataFrame:
    """Name existing Parquet files as a catalog table (no data is copied)."""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {qualified_name} USING parquet LOCATION '{location}'")
    return spark.table(qualified_name)


def create_table(spark: SparkSession, qualified_name: str, schema: T.StructType,
                 location: str, replace: bool = False) -> DataFrame:
    """Create an empty typed Parquet table; with ``replace``, drop any earlier one.

    The files of a replaced table are overwritten by the first write, since
    Spark's Parquet catalog has no atomic ``CREATE OR REPLACE``.
    """
    if replace:
        spark.sql(f"DROP TABLE IF EXISTS {qualified_name}")
    spark.sql(f"CREATE TABLE IF NOT EXISTS {qualified_name} ({_ddl(schema)}) "
              f"USING parquet LOCATION '{location}'")
    return spark.table(qualified_name)


def create_table_like(spark: SparkSession, qualified_name: str, source: DataFrame,
                      location: str) -> DataFrame:
    """Create an empty table with the columns and types of ``source``; no rows are read."""
    return create_table(spark, qualified_name, source.schema, location)


def publish_table(df: DataFrame, qualified_name: str, folder: str) -> DataFrame:
    """Store ``df`` as a new copy below ``folder`` and point the named table at it.

    Readers of the name get the earlier rows until the copy is complete, then the new
    ones; a query that is running finishes on the copy it began with.  Earlier copies
    stay until their owner removes them.  A table of that name must have the same columns.
    """
    spark = df.sparkSession
    location = f"{folder.rstrip('/')}/{uuid.uuid4().hex}"
    df.write.parquet(location)
    columns = [(f.name, f.dataType) for f in register_table(spark, qualified_name, location).schema]
    if columns != [(f.name, f.dataType) for f in df.schema]:
        raise ValueError(f"{qualified_name} exists with other columns than the rows to publish")
    spark.sql(f"ALTER TABLE {qualified_name} SET LOCATION '{location}'")
    return spark.table(qualified_name)


def insert_into(df: DataFrame, qualified_name: str, overwrite: bool = False) -> None:
    """Append (or overwrite) rows by column position, casting to the table's types."""
    spark = df.sparkSession
    target = spark.table(qualified_name).schema
    if len(df.columns) != len(target.fields):
        raise ValueError(f"{qualified_name} has {len(target.fields)} columns, "
                         f"the query gives {len(df.columns)}")
    aligned = df.select([df[c].cast(f.dataType).alias(f.name)
                         for c, f in zip(df.columns, target.fields)])
    aligned.write.insertInto(qualified_name, overwrite=overwrite)


def truncate_table(spark: SparkSession, qualified_name: str) -> None:
    """Remove every row and keep the table and its schema.

    Spark refuses ``TRUNCATE`` on tables with an explicit location, so those
    are overwritten with no rows.  That must be a static overwrite: a dynamic one
    replaces only the partitions it writes to, which here are none.
    """
    name = qualified_name.replace("`", "")
    if spark.catalog.getTable(name).tableType == "MANAGED":
        spark.sql(f"TRUNCATE TABLE {qualified_name}")
        return
    schema = spark.table(qualified_name).schema
    mode = "spark.sql.sources.partitionOverwriteMode"
    before = spark.conf.get(mode, "static")
    spark.conf.set(mode, "static")
    try:
        spark.createDataFrame([], schema).write.insertInto(qualified_name, overwrite=True)
    finally:
        spark.conf.set(mode, before)


def reset_tables(spark: SparkSession, tables: dict[str, str]) -> DataFrame:
    """Empty each table and read it again.

    ``tables`` maps the names to report to qualified table names.  Returns ``table_name``,
    ``rows_before`` and ``rows_after``; the tables keep their columns and take new rows.
    """
    counts = []
    for name, table in tables.items():
        before = spark.table(table).count()
        truncate_table(spark, table)
        spark.catalog.refreshTable(table.replace("`", ""))
        counts.append((name, before, spark.table(table).count()))
    return spark.createDataFrame(counts, "table_name string, rows_before bigint, rows_after bigint")
