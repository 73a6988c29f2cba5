"""Finding keys loaded more than once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockyard.operators.groups import broadcast_limit, materialize_measured


def repeated_keys(df: DataFrame, key: str, location: str) -> DataFrame:
    """Keys held by more than one row: ``copies`` rows in ``versions`` distinct forms.

    First the repeated keys are found from the key column alone (map-side
    counts, one narrow column read) and stored under ``location``.  Only rows
    with those keys then go through the wide comparison of complete rows, so
    unique rows never enter a shuffle of all columns.  The repeated-key list
    is broadcast when its measured size allows, else joined by shuffle.  Both
    aggregations collapse identical rows map-side, so a key repeated millions
    of times is never one task's load.  Rows compare NULL equal to NULL.
    """
    counts = (df.where(F.col(key).isNotNull())
                .groupBy(key).agg(F.count(F.lit(1)).alias("copies"))
                .where(F.col("copies") > 1))
    repeated, _, size = materialize_measured(counts, location)
    limit = broadcast_limit(df.sparkSession)
    ids = repeated.select(key)
    ids = F.broadcast(ids) if 0 < limit and size <= limit else ids.hint("merge")
    versions = (df.join(ids, key, "left_semi")
                  .groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
                  .groupBy(key).agg(F.sum("_copies").alias("copies"), F.count(F.lit(1)).alias("versions")))
    return versions.select(key, "copies", "versions")
