"""Masked views of trips and sign-ups for a role that may not see personal data.

The role is ``DEVELOPER`` here, outside the four privileged roles, so every
masked column reads ``'****'``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dockyard.operators.masking import attach_tags, mask_by_tag, mask_columns
from dockyard.schemas import TRIP_NAMES
from dockyard.session import shared_dir
from dockyard.sources.tables import publish_table, read_table

# The role reading the masked data, and the columns masked by the direct policy.
READER_ROLE = "DEVELOPER"
PERSONAL_TRIP_COLUMNS = ["user_birth_date", "gender"]
# The governance tag whose columns carry the masking policy.
SECURITY_TAG = "security_level"

MASK_TRIP_PII_BY_ROLE_SQL = "SELECT " + ", ".join(
    f"'****' AS {n}" if n in PERSONAL_TRIP_COLUMNS else n for n in TRIP_NAMES) + " FROM trips"


def mask_trip_pii_by_role(spark: SparkSession, data_dir: str, role: str = READER_ROLE) -> DataFrame:
    """Trips with birth date and gender masked for ``role``."""
    return mask_columns(read_table(spark, data_dir, "trips"), PERSONAL_TRIP_COLUMNS, role)


def _tag_mask_sql(table: str, text_columns: list[str], all_columns: list[str]) -> str:
    def expr(c: str) -> str:
        if c not in text_columns:
            return c
        return (f"CASE WHEN EXISTS (SELECT 1 FROM column_tags WHERE lower(table_name) = '{table}' "
                f"AND lower(column_name) = '{c}' AND lower(tag_name) = '{SECURITY_TAG}') "
                f"THEN '****' ELSE {c} END AS {c}")
    return "SELECT " + ", ".join(expr(c) for c in all_columns) + f" FROM {table}"


MASK_TRIP_PII_BY_TAG_SQL = _tag_mask_sql(
    "trips", [n for n in TRIP_NAMES if n not in ("trip_id", "starttime", "stoptime", "duration")],
    TRIP_NAMES)


def mask_trip_pii_by_tag(spark: SparkSession, data_dir: str, role: str = READER_ROLE) -> DataFrame:
    """Trips with every column tagged ``security_level`` masked for ``role``."""
    trips = attach_tags(read_table(spark, data_dir, "trips"),
                        read_table(spark, data_dir, "column_tags"), "trips", SECURITY_TAG)
    return mask_by_tag(trips, SECURITY_TAG, role)


_RIDER_COLUMNS = ["id", "first_name", "last_name", "email", "gender", "city"]
MASK_RIDER_PII_BY_TAG_SQL = _tag_mask_sql("riders", _RIDER_COLUMNS, _RIDER_COLUMNS)


def mask_rider_pii_by_tag(spark: SparkSession, data_dir: str, role: str = READER_ROLE) -> DataFrame:
    """Sign-up landing rows with every column tagged ``security_level`` masked for ``role``."""
    riders = attach_tags(read_table(spark, data_dir, "riders"),
                         read_table(spark, data_dir, "column_tags"), "riders", SECURITY_TAG)
    return mask_by_tag(riders, SECURITY_TAG, role)


PUBLISH_MASKED_TRIPS_SQL = MASK_TRIP_PII_BY_ROLE_SQL


def publish_masked_trips(spark: SparkSession, data_dir: str, role: str = READER_ROLE,
                         target: str | None = None, table: str = "published_masked_trips") -> DataFrame:
    """Publish trips masked for ``role`` as the named table; a rerun replaces its rows.

    The files go below ``target``, by default a folder within the shared one.
    """
    return publish_table(mask_trip_pii_by_role(spark, data_dir, role), table,
                         target or f"{shared_dir(spark)}/published/masked_trips")
