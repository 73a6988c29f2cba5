"""Exporting to and loading from Parquet files, and reading their structure.

An export writes a query's rows under upper-cased column names, replacing the
folder's earlier content, and counts the rows as they are written (an
observed metric, not a second pass).  A load picks each target column from
the file column whose name equals the target's in upper case, exactly; Spark
resolves Parquet columns ignoring case, so the match is made against the
file schema itself and a column without an exact match loads as NULL.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def export_parquet(df: DataFrame, location: str, upper_case: bool = True) -> int:
    """Write ``df`` to ``location`` as Parquet, replacing it; return the rows written."""
    out = df.toDF(*[c.upper() for c in df.columns]) if upper_case else df
    obs = Observation(f"exported_{uuid.uuid4().hex}")
    out.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").parquet(location)
    return int(obs.get["rows"])


def pick_and_cast(files: DataFrame, target: T.StructType, name_in_file=str.upper) -> DataFrame:
    """Project file columns onto ``target`` by exact (case-sensitive) name, casting.

    Each target column ``c`` takes the file column named ``name_in_file(c)``;
    without an exact match it is NULL.
    """
    stored = {f.name: f for f in files.schema.fields}
    cols = []
    for field in target.fields:
        source = name_in_file(field.name)
        if source in stored:
            cols.append(files[f"`{source}`"].cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return files.select(*cols)


def load_parquet(spark: SparkSession, location: str, target: T.StructType,
                 name_in_file=str.upper) -> DataFrame:
    """Read exported Parquet files into the ``target`` shape (see ``pick_and_cast``)."""
    return pick_and_cast(spark.read.parquet(location), target, name_in_file)


INFERRED_SCHEMA = T.StructType([
    T.StructField("column_name", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("nullable", T.BooleanType()),
    T.StructField("position", T.IntegerType()),
])


def infer_parquet_schema(spark: SparkSession, location: str) -> DataFrame:
    """The columns found in the Parquet files under ``location``, one row each.

    Only file footers are read (merging the schemas of all files); the
    result has one row per column, however many rows the files hold.
    """
    schema = spark.read.option("mergeSchema", True).parquet(location).schema
    rows = [(f.name, f.dataType.simpleString(), bool(f.nullable), i + 1)
            for i, f in enumerate(schema.fields)]
    return spark.createDataFrame(rows, INFERRED_SCHEMA)
