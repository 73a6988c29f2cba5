"""Giving every row a value computed over its whole group.

A window over the group would put each group, however large, in one task.
Instead the group values are aggregated (with map-side partial aggregation),
written to the shared folder, measured, and joined back on the group keys with
NULL matching NULL.  The written side is broadcast only when its measured size
is under the limit; otherwise both sides are shuffled on the keys and adaptive
execution splits any hot key's rows over several tasks.  (Storing the group side
bucketed would save its shuffle, but a bucketed side turns off that skew split,
and a key may hold a large share of the rows.)
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql import types as T

DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024


_UNITS = {"": 1, "b": 1, "k": 2**10, "kb": 2**10, "m": 2**20, "mb": 2**20, "g": 2**30, "gb": 2**30}


def broadcast_limit(spark, default: int = DEFAULT_BROADCAST_BYTES) -> int:
    """The byte limit for broadcasting a measured side.

    It is the session's ``spark.sql.autoBroadcastJoinThreshold``, lower or higher than
    ``default``; -1 never broadcasts.
    """
    raw = spark.conf.get("spark.sql.autoBroadcastJoinThreshold", str(default)).strip().lower()
    number = raw.rstrip("bkmg")
    value = int(number) * _UNITS[raw[len(number):]]
    return -1 if value < 0 else value


def fixed_width(dtype: T.DataType) -> int:
    """Bytes a fixed-width value takes in a Spark row."""
    if isinstance(dtype, (T.ByteType, T.BooleanType, T.NullType)):
        return 1
    if isinstance(dtype, T.ShortType):
        return 2
    if isinstance(dtype, (T.IntegerType, T.FloatType, T.DateType)):
        return 4
    if isinstance(dtype, T.DecimalType):
        return 8 if dtype.precision <= 18 else 16
    return 8


def value_bytes(value: Column, dtype: T.DataType) -> Column:
    """An estimate of a value's size in bytes: text by its length, fixed-width
    types by their width, arrays, maps and structs by their parts."""
    if isinstance(dtype, (T.StringType, T.BinaryType)):
        return F.coalesce(F.octet_length(value), F.lit(0)).cast("bigint")
    if isinstance(dtype, T.ArrayType):
        element = dtype.elementType
        if isinstance(element, (T.StringType, T.BinaryType, T.ArrayType, T.MapType, T.StructType)):
            total = F.aggregate(value, F.lit(0).cast("bigint"),
                                lambda acc, x: acc + value_bytes(x, element))
        else:
            total = F.size(value).cast("bigint") * fixed_width(element)
        return F.coalesce(total, F.lit(0).cast("bigint")) + 16
    if isinstance(dtype, T.MapType):
        return (value_bytes(F.map_keys(value), T.ArrayType(dtype.keyType))
                + value_bytes(F.map_values(value), T.ArrayType(dtype.valueType)))
    if isinstance(dtype, T.StructType):
        parts = [value_bytes(value[f.name], f.dataType) for f in dtype.fields]
        return sum(parts[1:], parts[0]) if parts else F.lit(0).cast("bigint")
    if isinstance(dtype, T.VariantType):
        return F.coalesce(F.octet_length(F.to_json(value)), F.lit(0)).cast("bigint")
    return F.lit(fixed_width(dtype)).cast("bigint")


def materialize_measured(df: DataFrame, location: str) -> tuple[DataFrame, int, int]:
    """Write ``df`` as Parquet under the new folder ``location`` and read it back.

    Returns the stored frame, its row count and an estimate of its in-memory
    size, both observed during the write at no extra pass.  The stored copy
    also cuts the lineage, so a lost executor recomputes nothing before it.
    """
    obs = Observation(f"measured_{uuid.uuid4().hex}")
    row = value_bytes(F.struct(*df.columns), df.schema)
    measured = df.observe(
        obs,
        F.count(F.lit(1)).alias("rows"),
        F.coalesce(F.sum(row + 8), F.lit(0)).alias("bytes"),
    )
    # A fresh location: an existing one is an error, never overwritten.
    measured.write.mode("errorifexists").parquet(location)
    stats = obs.get
    stored = df.sparkSession.read.parquet(location)
    return stored, int(stats["rows"]), int(stats["bytes"])


def join_on_keys(rows: DataFrame, groups: DataFrame, keys: list[str], size_bytes: int,
                 limit: int) -> DataFrame:
    """Left-join per-group values onto rows, NULL keys matching NULL keys."""
    renamed = groups.select(*[F.col(k).alias(f"_group_{k}") for k in keys],
                            *[c for c in groups.columns if c not in keys])
    if 0 <= size_bytes <= limit and limit > 0:
        renamed = F.broadcast(renamed)
    else:
        # Over the measured limit: keep Spark from broadcasting on its own
        # (compressed) file-size estimate; both sides shuffle on the keys.
        renamed = renamed.hint("merge")
    condition = None
    for k in keys:
        term = rows[k].eqNullSafe(renamed[f"_group_{k}"])
        condition = term if condition is None else condition & term
    joined = rows.join(renamed, condition, "left")
    return joined.drop(*[f"_group_{k}" for k in keys])


def attach_group_values(df: DataFrame, keys: list[str], values: dict[str, Column],
                        location: str, limit: int | None = None) -> DataFrame:
    """Add columns computed over each row's group (NULL keys form groups).

    ``values`` maps new column names to aggregate expressions.  The groups are
    stored under ``location``.
    """
    groups = df.groupBy(*keys).agg(*[expr.alias(name) for name, expr in values.items()])
    stored, _, size = materialize_measured(groups, location)
    lim = broadcast_limit(df.sparkSession) if limit is None else limit
    return join_on_keys(df, stored, keys, size, lim)
