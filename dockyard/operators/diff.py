"""Comparing two tables as multisets of rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def multiset_diff(expected: DataFrame, actual: DataFrame) -> DataFrame:
    """One row per surplus row copy: ``side`` then the columns.

    ``side`` is ``'missing'`` for a copy in ``expected`` but not in ``actual``
    and ``'extra'`` for the reverse; NULL equals NULL.  Copies are counted per
    distinct row with map-side partial sums, so identical rows collapse before
    the shuffle.  Equal inputs give no rows.
    """
    cols = expected.columns
    tagged = (expected.select(*cols, F.lit(1).alias("_expected"), F.lit(0).alias("_actual"))
              .unionByName(actual.select(*cols, F.lit(0).alias("_expected"),
                                         F.lit(1).alias("_actual"))))
    counts = (tagged.groupBy(*cols)
                    .agg(F.sum("_expected").alias("_e"), F.sum("_actual").alias("_a"))
                    .where(F.col("_e") != F.col("_a")))
    side = F.when(F.col("_e") > F.col("_a"), "missing").otherwise("extra")
    surplus = counts.select(side.alias("side"), *cols,
                            F.abs(F.col("_e") - F.col("_a")).alias("_n"))
    return repeat_rows(surplus, "_n").select("side", *cols)


# Copies generated per array when a row is repeated; bounds every array built.
COPY_CHUNK = 10000


def repeat_rows(df: DataFrame, count_col: str, chunk: int = COPY_CHUNK) -> DataFrame:
    """Each row ``count_col`` times, built in chunks so no array exceeds ``chunk``."""
    n = F.col(count_col)
    chunks = df.withColumn("_chunk", F.explode(F.sequence(F.lit(0), F.floor((n - 1) / chunk))))
    in_chunk = F.least(F.lit(chunk), n - F.col("_chunk") * chunk)
    return (chunks.withColumn("_copy", F.explode(F.sequence(F.lit(1), in_chunk.cast("bigint"))))
                  .drop("_chunk", "_copy"))
