"""Continuous ingest, the change stream and the incremental monthly fact."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from dockyard.plans.tracked_trips import track_trip_changes
from dockyard.schemas import PEOPLE, TRACKED_TRIPS, TRIPS
from dockyard.session import Workspace
from dockyard.sources.tables import insert_into, truncate_table
from dockyard.streaming.changes import snapshot_changes
from dockyard.streaming.ingest import (
    IngestTables,
    ingest_status,
    loaded_rows,
    start_csv_ingest,
    start_validated_ingest,
)

HEADER = "id,first_name,last_name,email,gender,city"


def _write(path: str, lines: list[str]) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as out:
        out.write("".join(line + "\n" for line in lines))


def _signup_tables(ws: Workspace) -> IngestTables:
    return IngestTables(ws.table("landing"), ws.path("landing"), ws.table("ledger"),
                        ws.path("ledger"), ws.path("checkpoint"))


def test_ingest_loads_each_file_once_even_after_truncate(spark):
    ws = Workspace(spark, "ingest_test")
    stage = ws.path("stage")
    # Sign-ups made up for the test.
    _write(os.path.join(stage, "2024/01/05/a.csv"),
           [HEADER, '1,Ann,Lee,ann@x.org,F,"Springfield, East"', '2,"Bo ""B""",Ng,,M,'])
    tables = _signup_tables(ws)
    start_csv_ingest(spark, stage, PEOPLE, tables).awaitTermination()
    rows = sorted(loaded_rows(spark, tables.target).collect(), key=lambda r: r.id)
    assert [(r.id, r.first_name, r.email, r.city) for r in rows] == [
        ("1", "Ann", "ann@x.org", "Springfield, East"), ("2", 'Bo "B"', None, None)]

    truncate_table(spark, tables.target)
    start_csv_ingest(spark, stage, PEOPLE, tables).awaitTermination()
    assert loaded_rows(spark, tables.target).count() == 0

    _write(os.path.join(stage, "2024/01/06/b.csv"), [HEADER, "3,Cy,Oh,cy@x.org,X,Town"])
    _write(os.path.join(stage, "2024/01/07/empty.csv"), [HEADER])
    start_csv_ingest(spark, stage, PEOPLE, tables).awaitTermination()
    assert [r.id for r in loaded_rows(spark, tables.target).collect()] == ["3"]
    status = ingest_status(spark, stage, tables.ledger).first()
    assert (status.files_loaded, status.files_pending, status.rows_loaded) == (3, 0, 3)


def test_validated_ingest_rejects_a_bad_file_whole(spark):
    ws = Workspace(spark, "validated_test")
    stage = ws.path("stage")
    good = "1,2023-07-01 10:00:00,2023-07-01 10:10:00,600,448,500,1,classic,9,Ann,1990,F,standard,annual,app"
    _write(os.path.join(stage, "good.csv"), [good, good])
    _write(os.path.join(stage, "bad.csv"), [good, "2,n/a,,1"])
    tables = IngestTables(ws.table("trips"), ws.path("trips"), ws.table("ledger"),
                          ws.path("ledger"), ws.path("checkpoint"))
    start_validated_ingest(spark, stage, tables).awaitTermination()
    assert loaded_rows(spark, tables.target).count() == 2
    start_validated_ingest(spark, stage, tables).awaitTermination()
    assert loaded_rows(spark, tables.target).count() == 2


def _trip(trip_id, start, duration, appended):
    return (Decimal(trip_id), start, start, None if duration is None else Decimal(duration),
            "448", "500", "1", "classic", "1", f"user{trip_id}", "1990", "F", "standard",
            "annual", "app", appended)


JAN, FEB = dt.datetime(2024, 1, 10), dt.datetime(2024, 2, 10)
INSERT1, INSERT2 = dt.datetime(2024, 2, 5, 3), dt.datetime(2024, 3, 4, 3)


def test_peek_does_not_consume_and_refresh_appends_per_insert(spark):
    ws = Workspace(spark, "refresh_test")
    def clock():
        return dt.datetime(2024, 5, 1, 12)

    tracked = track_trip_changes(spark, ws, TRACKED_TRIPS, clock=clock)
    assert tracked.refresh.run_once() is False          # idle: writes nothing
    assert tracked.refresh.facts().count() == 0 and tracked.refresh.log().count() == 0

    insert_into(spark.createDataFrame([_trip(1, JAN, 100, INSERT1), _trip(2, JAN, None, INSERT1)],
                                      TRACKED_TRIPS), tracked.table)
    assert tracked.changes.peek().count() == 2
    assert tracked.changes.peek().count() == 2           # peeking again sees the same rows
    assert tracked.changes.has_data()
    assert [tuple(r) for r in tracked.changes.actions().collect()] == [("INSERT", False)]
    assert tracked.refresh.run_once() is True
    assert not tracked.changes.has_data()

    # A late January trip arrives with February's trips in a later insert.
    insert_into(spark.createDataFrame([_trip(3, FEB, 7, INSERT2), _trip(4, JAN, 3, INSERT2)],
                                      TRACKED_TRIPS), tracked.table)
    assert tracked.refresh.run_once() is True
    facts = sorted((r.month, r.number_of_rides, r.total_duration, r.avg_duration)
                   for r in tracked.refresh.facts().collect())
    assert facts == [(dt.datetime(2024, 1, 1), 1, 3, Decimal("3.00")),
                     (dt.datetime(2024, 1, 1), 2, 100, Decimal("100.00")),
                     (dt.datetime(2024, 2, 1), 1, 7, Decimal("7.00"))]
    log = sorted(tuple(r) for r in tracked.refresh.log().collect())
    assert log == [(dt.datetime(2024, 1, 1), clock()), (dt.datetime(2024, 2, 1), clock())]


def test_replayed_batch_and_restart_add_nothing(spark):
    ws = Workspace(spark, "replay_test")
    tracked = track_trip_changes(spark, ws, TRACKED_TRIPS)
    rows = spark.createDataFrame([_trip(1, JAN, 10, INSERT1)], TRACKED_TRIPS)
    insert_into(rows, tracked.table)
    batch = tracked.changes.peek()
    tracked.refresh.process(batch, 0)
    tracked.refresh.process(batch, 0)                    # the same batch again
    assert tracked.refresh.facts().count() == 1 and tracked.refresh.log().count() == 1
    # A restarted consumer over the same checkpoint resumes after what it took.
    tracked.refresh.run_once()
    again = track_trip_changes(spark, ws, TRACKED_TRIPS)
    assert again.refresh.run_once() is False
    assert again.refresh.facts().count() >= 1


def test_snapshot_changes(spark):
    before = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "k int, v string")
    after = spark.createDataFrame([(1, "a"), (3, "C"), (4, "d")], "k int, v string")
    got = sorted(tuple(r) for r in snapshot_changes(before, after, ["k"]).collect())
    assert got == [(2, "b", "DELETE", False), (3, "C", "INSERT", True), (3, "c", "DELETE", True),
                   (4, "d", "INSERT", False)]


def test_fill_counts_match_months(spark, data_root):
    from dockyard.plans.tracked_trips import fill_tracked_trips_table
    filled = fill_tracked_trips_table(spark, os.path.join(data_root, "sf0.001"))
    assert filled.schema == TRIPS
    months = {r.m for r in filled.select(F.trunc(F.col("starttime").cast("date"), "MM").alias("m"))
              .distinct().collect()}
    assert months <= {dt.date(2024, 1, 1), dt.date(2024, 2, 1), dt.date(2024, 3, 1)}


def test_refresh_repeats_on_a_timer_and_idle_triggers_write_nothing(spark):
    ws = Workspace(spark, "timer_test")
    tracked = track_trip_changes(spark, ws, TRACKED_TRIPS)
    insert_into(spark.createDataFrame([_trip(1, JAN, 10, INSERT1)], TRACKED_TRIPS), tracked.table)
    query = tracked.refresh.start(interval="1 second")
    try:
        query.processAllAvailable()
        insert_into(spark.createDataFrame([_trip(2, FEB, 20, INSERT2)], TRACKED_TRIPS), tracked.table)
        query.processAllAvailable()
    finally:
        query.stop()
    assert tracked.refresh.facts().count() == 2
    assert tracked.refresh.log().count() == 2


def test_an_empty_batch_appends_and_logs_nothing(spark):
    from dockyard.streaming.changes import with_change_columns
    for insert_col in ("appended_at", None):
        ws = Workspace(spark, "empty_batch_test")
        tracked = track_trip_changes(spark, ws, TRACKED_TRIPS, insert_col=insert_col)
        tracked.refresh.process(with_change_columns(spark.createDataFrame([], TRACKED_TRIPS)), 0)
        assert tracked.refresh.facts().count() == 0 and tracked.refresh.log().count() == 0


def test_peek_reads_only_the_pending_files(spark):
    ws = Workspace(spark, "peek_files_test")
    tracked = track_trip_changes(spark, ws, TRACKED_TRIPS)
    insert_into(spark.createDataFrame([_trip(1, JAN, 10, INSERT1)], TRACKED_TRIPS), tracked.table)
    tracked.refresh.run_once()
    def names(paths):
        return {os.path.basename(p) for p in paths}

    everything_before = names(spark.read.parquet(tracked.location).inputFiles())
    insert_into(spark.createDataFrame([_trip(2, FEB, 20, INSERT2)], TRACKED_TRIPS), tracked.table)
    new_files = names(spark.read.parquet(tracked.location).inputFiles()) - everything_before
    peek = tracked.changes.peek()
    read = names(peek.inputFiles())
    # The consumed insert's files are not read; the new insert's are.
    assert new_files <= read and not (read & everything_before - names(tracked.changes.pending_files()))
    assert [r.trip_id for r in peek.collect()] == [Decimal(2)]


def test_status_counts_a_file_landed_after_the_run_as_pending(spark):
    ws = Workspace(spark, "pending_test")
    stage = ws.path("stage")
    # Sign-ups made up for the test.
    _write(os.path.join(stage, "a.csv"), [HEADER, "1,Ann,Lee,ann@x.org,F,Town"])
    tables = _signup_tables(ws)
    start_csv_ingest(spark, stage, PEOPLE, tables).awaitTermination()
    _write(os.path.join(stage, "b.csv"), [HEADER, "2,Bo,Ng,bo@x.org,M,Town"])
    status = ingest_status(spark, stage, tables.ledger).first()
    assert (status.files_loaded, status.files_pending, status.rows_loaded) == (1, 1, 1)


@settings(max_examples=3, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(waves=st.lists(st.tuples(st.lists(st.integers(0, 3), min_size=1, max_size=3), st.booleans()),
                      min_size=1, max_size=3))
def test_ingest_takes_every_landed_file_once(spark, waves):
    ws = Workspace(spark, "ingest_property")
    stage = ws.path("stage")
    tables = _signup_tables(ws)
    records, files = 0, 0
    for wave, (sizes, run_after) in enumerate(waves):
        for number, size in enumerate(sizes):
            # Sign-ups made up for the test.
            rows = [f"{wave}{number}{i},N,L,n{i}@x.org,F,Town" for i in range(size)]
            _write(os.path.join(stage, f"w{wave}", f"f{number}.csv"), [HEADER] + rows)
            records, files = records + size, files + 1
        if run_after:
            start_csv_ingest(spark, stage, PEOPLE, tables).awaitTermination()
    start_csv_ingest(spark, stage, PEOPLE, tables).awaitTermination()
    assert loaded_rows(spark, tables.target).count() == records
    status = ingest_status(spark, stage, tables.ledger).first()
    assert (status.files_loaded, status.files_pending, status.rows_loaded) == (files, 0, records)


def test_snapshot_changes_match_null_key_parts(spark):
    before = spark.createDataFrame([(None, "a"), (1, "b")], "k int, v string")
    after = spark.createDataFrame([(None, "a"), (1, "c")], "k int, v string")
    got = sorted(tuple(r) for r in snapshot_changes(before, after, ["k"]).collect())
    assert got == [(1, "b", "DELETE", True), (1, "c", "INSERT", True)]


def test_an_empty_tracked_table_has_no_changes(spark):
    ws = Workspace(spark, "empty_tracked_test")
    tracked = track_trip_changes(spark, ws, TRACKED_TRIPS)
    assert tracked.changes.actions().count() == 0
    assert tracked.changes.has_data_row().first().has_data is False
