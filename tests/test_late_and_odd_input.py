"""Input that is old, oddly named or oddly shaped must load whole all the same.

All rows and files here are made up for these tests.
"""

from __future__ import annotations

import os
import time

from pyspark.sql import types as T
from dockyard.operators.groups import broadcast_limit
from dockyard.operators.summaries import monthly_unique_riders_approx
from dockyard.sources.tables import truncate_table
from dockyard.streaming.ingest import IngestTables, ingest_status, loaded_rows, start_csv_ingest

PAIR = T.StructType([T.StructField("id", T.StringType()), T.StructField("city", T.StringType())])


def _ingest(spark, folder, name):
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name} LOCATION '{folder}/db'")
    tables = IngestTables(f"{name}.landing", f"{folder}/landing", f"{name}.ledger", f"{folder}/ledger",
                          f"{folder}/checkpoint")
    return tables, lambda: start_csv_ingest(spark, f"{folder}/stage", PAIR, tables).awaitTermination()


def _land(folder, name, text, days_old=0):
    os.makedirs(f"{folder}/stage", exist_ok=True)
    with open(f"{folder}/stage/{name}", "w", encoding="utf-8") as file:
        file.write(text)
    at = time.time() - 86400 * days_old
    os.utime(f"{folder}/stage/{name}", (at, at))


def test_ingest_takes_old_files_and_every_line_after_the_first(spark, scratch):
    tables, ingest = _ingest(spark, scratch, "late_files")
    _land(scratch, "new.csv", "id,city\n1,Rome\n\nid,city\n")
    ingest()
    _land(scratch, "old one%20.csv", "number,town\n2,Oslo\n", days_old=30)
    _land(scratch, "header only.csv", "id,city\n", days_old=300)
    ingest()
    rows = sorted(map(tuple, loaded_rows(spark, tables.target).collect()), key=repr)
    assert rows == sorted([("1", "Rome"), (None, None), ("id", "city"), ("2", "Oslo")], key=repr)
    status = ingest_status(spark, f"{scratch}/stage", tables.ledger).first()
    assert (status.files_loaded, status.files_pending, status.rows_loaded) == (3, 0, 4)


def test_an_empty_rider_name_counts_as_a_rider(spark):
    rows = spark.createDataFrame([("2024-01-02 00:00:00", u) for u in ("", "a", None)], "t string, user_name string")
    rows = rows.selectExpr("cast(t as timestamp_ntz) as starttime", "user_name")
    assert monthly_unique_riders_approx(rows).first().approx_unique_users == 2


def test_truncation_empties_a_partitioned_table_in_dynamic_mode(spark, scratch):
    spark.sql(f"CREATE TABLE parted_rides (n int, day string) USING parquet PARTITIONED BY (day) LOCATION '{scratch}/t'")
    spark.sql("INSERT INTO parted_rides VALUES (1, 'a'), (2, 'b')")
    mode = "spark.sql.sources.partitionOverwriteMode"
    spark.conf.set(mode, "dynamic")
    try:
        truncate_table(spark, "parted_rides")
        assert spark.conf.get(mode) == "dynamic"
        assert spark.table("parted_rides").count() == 0
    finally:
        spark.conf.unset(mode)
        spark.sql("DROP TABLE parted_rides")


def test_the_broadcast_limit_is_the_sessions_own(spark):
    setting = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(setting)
    try:
        for value, expected in (("10MB", 10 * 2**20), ("256k", 256 * 2**10), ("-1", -1), ("5000", 5000)):
            spark.conf.set(setting, value)
            assert broadcast_limit(spark) == expected
    finally:
        spark.conf.set(setting, before)
