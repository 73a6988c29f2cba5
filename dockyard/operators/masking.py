"""Masking personal columns, chosen directly or through governance tags.

Tags are carried as column metadata (``{"tags": {name: value}}``), which
survives Parquet writes.  A policy bound to a tag masks every text column
carrying that tag.  Masking is applied straight after the scan, before any
filter, so a filter on a masked column sees the mask; a column derived from a
tagged one loses its tags, which is why masking must come first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dockyard.functions.masking import PRIVILEGED_ROLES, masked


def mask_columns(df: DataFrame, columns: list[str], role: str, allowed=PRIVILEGED_ROLES) -> DataFrame:
    """Apply the policy to ``columns`` (text columns only) for ``role``; order kept."""
    text = {f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)}
    chosen = [c for c in columns if c in text]
    return df.withColumns({c: masked(c, role, allowed) for c in chosen}) if chosen else df


def tagged_columns(tags: DataFrame, table_name: str, columns: list[str], tag_name: str) -> dict[str, str | None]:
    """Columns of ``table_name`` carrying ``tag_name``, with the tag's value.

    Table, column and tag names compare ignoring case; repeated assignments
    count once; tags naming columns the table lacks are ignored.  The result
    is bounded by the table's column count, so it is brought to the driver.
    """
    by_lower = {c.lower(): c for c in columns}
    rows = (tags.where((F.lower("table_name") == table_name.lower())
                       & (F.lower("tag_name") == tag_name.lower())
                       & F.lower("column_name").isin(list(by_lower)))
                .groupBy(F.lower("column_name").alias("column"))
                .agg(F.max("tag_value").alias("value"))
                .collect())
    return {by_lower[r["column"]]: r["value"] for r in rows}


def attach_tags(df: DataFrame, tags: DataFrame, table_name: str, tag_name: str) -> DataFrame:
    """Record ``tag_name`` assignments from a tag table as column metadata."""
    found = tagged_columns(tags, table_name, df.columns, tag_name)
    out = df
    for column, value in found.items():
        meta = dict(df.schema[column].metadata)
        meta["tags"] = {**meta.get("tags", {}), tag_name: value}
        out = out.withMetadata(column, meta)
    return out


def columns_with_tag(df: DataFrame, tag_name: str) -> list[str]:
    """Columns whose metadata carries ``tag_name``."""
    return [f.name for f in df.schema.fields if tag_name in f.metadata.get("tags", {})]


def mask_by_tag(df: DataFrame, tag_name: str, role: str, policy_bound: bool = True,
                allowed=PRIVILEGED_ROLES) -> DataFrame:
    """Mask every text column tagged ``tag_name``, if a policy is bound to the tag."""
    if not policy_bound:
        return df
    return mask_columns(df, columns_with_tag(df, tag_name), role, allowed)
