"""Parquet export and reload, tables by name, and masking by tag."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dockyard.operators.diff import multiset_diff
from dockyard.operators.masking import attach_tags, mask_by_tag, mask_columns
from dockyard.schemas import TRIPS
from dockyard.session import Workspace
from dockyard.sources.parquet_io import export_parquet, infer_parquet_schema, load_parquet
from dockyard.sources.tables import create_table_like, insert_into, publish_table, register_table, truncate_table


def _trips(spark):
    row = (Decimal(1), dt.datetime(2024, 2, 1, 0, 0, 0, 123456), None, Decimal(5), "448", None,
           "1", "classic", "9", "Zoë Ünal", "", "F", "standard", "annual", "app")
    return spark.createDataFrame([row, row], TRIPS)


def test_export_counts_rows_and_reload_by_exact_name(spark, scratch):
    trips = _trips(spark)
    location = os.path.join(scratch, "export")
    assert export_parquet(trips, location) == 2
    assert export_parquet(trips.limit(1), location) == 1          # replaces the earlier export
    files = spark.read.parquet(location)
    assert files.columns[0] == "TRIP_ID" and files.count() == 1
    back = load_parquet(spark, location, TRIPS)
    assert back.schema == TRIPS
    assert multiset_diff(trips.limit(1), back).count() == 0
    schema = {r.column_name: (r.type, r.nullable, r.position)
              for r in infer_parquet_schema(spark, location).collect()}
    assert schema["STARTTIME"] == ("timestamp_ntz", True, 2)
    assert schema["DURATION"] == ("decimal(38,0)", True, 4)


def test_a_column_whose_case_differs_loads_as_null(spark, scratch):
    location = os.path.join(scratch, "mixed")
    spark.createDataFrame([(1, "x")], "TRIP_ID long, Bike_Type string").write.parquet(location)
    target = T.StructType([T.StructField("trip_id", T.DecimalType(38, 0)),
                           T.StructField("bike_type", T.StringType())])
    row = load_parquet(spark, location, target).first()
    assert row.trip_id == Decimal(1) and row.bike_type is None


def test_multiset_diff_counts_copies(spark):
    a = spark.createDataFrame([(1, None), (1, None), (2, "x")], "k int, v string")
    b = spark.createDataFrame([(1, None), (3, "y")], "k int, v string")
    got = sorted((r.side, r.k) for r in multiset_diff(a, b).collect())
    assert got == [("extra", 3), ("missing", 1), ("missing", 2)]


def test_tables_by_name_create_like_insert_and_truncate(spark, scratch):
    ws = Workspace(spark, "tables_test")
    trips = _trips(spark)
    trips.write.parquet(os.path.join(scratch, "trips.parquet"))
    register_table(spark, ws.table("trips"), os.path.join(scratch, "trips.parquet"))
    assert spark.table(f"{ws.database}.TRIPS").count() == 2
    copy = create_table_like(spark, ws.table("copy"), trips, ws.path("copy"))
    assert copy.schema == TRIPS and copy.count() == 0
    insert_into(trips.select(*trips.columns), ws.table("copy"))
    assert spark.table(ws.table("copy")).count() == 2
    truncate_table(spark, ws.table("copy"))
    assert spark.table(ws.table("copy")).count() == 0


def test_masking_by_tag_follows_tags_case_insensitively(spark):
    trips = _trips(spark)
    # Tag assignments made up for the test: a repeat, an absent column, another tag.
    tags = spark.createDataFrame([
        ("TRIPS", "USER_BIRTH_DATE", "security_level", "pii"),
        ("trips", "gender", "security_level", None),
        ("trips", "gender", "security_level", None),
        ("trips", "home_zip", "security_level", "pii"),
        ("trips", "duration", "security_level", "pii"),
        ("trips", "bike_id", "owner", "fleet"),
        ("riders", "user_name", "security_level", "pii"),
    ], "table_name string, column_name string, tag_name string, tag_value string")
    tagged = attach_tags(trips, tags, "trips", "security_level")
    masked = mask_by_tag(tagged, "security_level", "developer").first()
    assert (masked.user_birth_date, masked.gender, masked.duration, masked.bike_id,
            masked.user_name) == ("****", "****", Decimal(5), "9", "Zoë Ünal")
    shown = mask_by_tag(tagged, "security_level", "Analyst").first()
    assert shown.gender == "F"
    unbound = mask_by_tag(tagged, "security_level", "developer", policy_bound=False).first()
    assert unbound.gender == "F"


def test_filters_after_masking_see_the_mask(spark):
    masked = mask_columns(_trips(spark), ["gender"], "DEVELOPER")
    assert masked.where(F.col("gender") == "F").count() == 0
    assert masked.where(F.col("gender") == "****").count() == 2


def test_publishing_again_replaces_the_snapshot(spark, data_root, scratch):
    from dockyard.plans.trip_reports import publish_monthly_summary
    data_dir = os.path.join(data_root, "sf0.001")
    target = os.path.join(scratch, "published")
    first = publish_monthly_summary(spark, data_dir, target=target)
    rows = first.collect()
    again = publish_monthly_summary(spark, os.path.join(data_root, "sf0.01"), target=target)
    assert spark.table("published_monthly_summary").collect() == again.collect() != rows
    assert first.collect() == rows                                # a reader that began earlier
    publish_monthly_summary(spark, data_dir, target=target)
    assert spark.table("published_monthly_summary").collect() == rows
    with pytest.raises(ValueError, match="other columns"):
        publish_table(spark.range(1), "published_monthly_summary", target)


def test_the_export_logs_the_rows_it_wrote(spark, data_root, caplog):
    from dockyard.plans.trip_export import export_trip_slice_parquet
    with caplog.at_level("INFO"):
        rows = export_trip_slice_parquet(spark, os.path.join(data_root, "sf0.01")).count()
    assert f"exported {rows} trips" in caplog.text


def test_repeat_rows_in_chunks(spark):
    from dockyard.operators.diff import repeat_rows
    df = spark.createDataFrame([("a", 7), ("b", 1), ("c", 3)], "k string, n bigint")
    got = sorted(r.k for r in repeat_rows(df, "n", chunk=2).collect())
    assert got == ["a"] * 7 + ["b"] + ["c"] * 3


def test_short_and_qualified_names_read_the_same_rows(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    ws = Workspace(spark, "names_test")
    qualified = register_table(spark, ws.table("trips"), os.path.join(data_dir, "trips.parquet"))
    previous = spark.catalog.currentDatabase()
    spark.catalog.setCurrentDatabase(ws.database)
    try:
        short = spark.table("Trips")
        assert short.count() == qualified.count() == \
            spark.read.parquet(os.path.join(data_dir, "trips.parquet")).count()
    finally:
        spark.catalog.setCurrentDatabase(previous)


def test_publishing_the_masked_copy_again_replaces_it(spark, data_root, scratch):
    from dockyard.plans.governance import publish_masked_trips

    data_dir = os.path.join(data_root, "sf0.001")
    target = os.path.join(scratch, "masked")
    first = publish_masked_trips(spark, data_dir, target=target)
    n = first.count()
    again = publish_masked_trips(spark, data_dir, target=target)
    assert again.count() == n == spark.table("published_masked_trips").count()
    assert again.where("gender <> '****' OR user_birth_date <> '****'").count() == 0


def test_the_schema_clone_has_the_trips_columns_and_no_rows(spark, data_root):
    from dockyard.plans.trip_reports import clone_trip_schema

    data_dir = os.path.join(data_root, "sf0.01")
    clone = clone_trip_schema(spark, data_dir)
    assert clone.schema == TRIPS and clone.count() == 0
