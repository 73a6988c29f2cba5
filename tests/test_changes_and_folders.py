"""Change logs, stage folders, bounded documents and histories against plain Python versions."""

from __future__ import annotations

import csv
import datetime as dt
import os
import random
from collections import defaultdict
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from dockyard.operators.overlaps import daily_peak
from dockyard.plans import trip_changes
from dockyard.session import Workspace
from dockyard.sources.tables import create_table, insert_into, reset_tables
from dockyard.streaming.batches import create_batched_table, overwrite_batch
from dockyard.streaming.corrected import CorrectedMonthlyFact
from dockyard.streaming.keyed import KeyedTable


def trip_log(changes: list[tuple]) -> list[tuple]:
    """Rows of the change log from (change_id, operation, trip_id, starttime, duration)."""
    return [(i, dt.datetime(2024, 1, 1), operation, trip, start, None, duration, *[None] * 11)
            for i, operation, trip, start, duration in changes]


def made_up_changes(seed: int, n: int) -> list[tuple]:
    pick = random.Random(seed)
    times = [None, *[dt.datetime(2024, month, 5, 7) for month in (1, 2, 3)]]
    out = []
    for i in range(n):
        operation = pick.choice(["INSERT", "UPDATE", "UPDATE", "DELETE"])
        gone = operation == "DELETE"
        out.append((i, operation, pick.randrange(n // 4), None if gone else pick.choice(times),
                    None if gone or pick.random() < 0.2 else Decimal(pick.randrange(-50, 900))))
    return out


def expected_state(changes: list[tuple]):
    last = {}
    for change in sorted(changes):
        last[change[2]] = change
    trips = {trip: (start, duration) for trip, (_, operation, _, start, duration) in last.items() if operation != "DELETE"}
    months = defaultdict(list)
    for start, duration in trips.values():
        months[start and start.replace(day=1, hour=0)].append(duration)
    fact = {month: (len(held), sum(d for d in held if d is not None) if any(d is not None for d in held) else None)
            for month, held in months.items()}
    return trips, fact


def test_changes_in_any_order_split_or_repeat_give_one_state(spark):
    changes = made_up_changes(1, 120)
    trips, fact = expected_state(changes)
    for seed in (2, 3):
        pick = random.Random(seed)
        shuffled = changes + pick.sample(changes, 20)
        pick.shuffle(shuffled)
        ws = Workspace(spark, "any_order")
        kept = trip_changes.TRIP_LOG
        table = KeyedTable(spark, ws.table("trips"), ws.path("trips"), kept, key="trip_id", buckets=5)
        facts = CorrectedMonthlyFact(spark, ws.table("fact"), ws.path("fact"))
        for k, at in enumerate(range(0, len(shuffled), 50)):
            batch = spark.createDataFrame(trip_log(shuffled[at:at + 50]), kept)
            for _ in range(2 if k == 1 else 1):  # one batch runs twice
                facts.correct(table.merge(batch, f"batch-{k}"), f"batch-{k}")
        assert {r.trip_id: (r.starttime, r.duration) for r in table.rows().collect()} == trips
        assert {r.month: (int(r.number_of_rides), r.total_duration) for r in facts.facts().collect()} == fact


def test_a_log_is_followed_across_restarts(spark):
    ws, changes, upto = Workspace(spark, "followed_log"), made_up_changes(4, 80), 0
    for part in (changes[:50], changes[50:], []):
        upto += len(part)
        if part:
            spark.createDataFrame(trip_log(part), trip_changes.TRIP_LOG).coalesce(1).write.mode("append").parquet(ws.path("log"))
        fact = trip_changes.corrected_fact(spark, ws.path("log"), ws)
        expected = expected_state(changes[:upto])[1]
        assert {r.month: (int(r.number_of_rides), r.total_duration) for r in fact.collect()} == expected


def test_a_merge_writes_only_the_buckets_it_touches(spark):
    ws = Workspace(spark, "touched_buckets")
    table = KeyedTable(spark, ws.table("trips"), ws.path("trips"), trip_changes.TRIP_LOG, key="trip_id", buckets=8)
    table.merge(spark.createDataFrame(trip_log([(i, "INSERT", i, None, None) for i in range(100)]), trip_changes.TRIP_LOG), "a")
    table.merge(spark.createDataFrame(trip_log([(200, "DELETE", 7, None, None)]), trip_changes.TRIP_LOG), "b")
    parts = [r[0] for r in spark.sql(f"SHOW PARTITIONS {table.table}").collect()]
    assert sum(p.startswith("write_batch=a") for p in parts) == 8 and sum(p.startswith("write_batch=b") for p in parts) == 1
    assert table.rows().count() == 99


LINES = {  # made-up stage files: path below the folder, and lines
    "2024/01/plain.csv": ["1,2024-01-05 10:00:00,,60,448", "", '2,,,,"a, ""b"""', "1,2024-01-05 10:00:00,,60,448"],
    "2024/02/odd name+50%.csv": ["3,,,7,one\rfield,x"],
    "bad.csv": ["4,,,5", "n/a"],
}


def test_daily_peaks_match_a_plain_sweep(spark):
    pick, start = random.Random(6), dt.datetime(2024, 2, 27, 22)
    rides = []
    for _ in range(150):
        begin = start + dt.timedelta(minutes=pick.randrange(4000), milliseconds=pick.choice([0, 0, 1]))
        rides.append((begin, begin + dt.timedelta(minutes=pick.choice([-5, 0, 1, 60, 120, 3000]))))
    midnight = dt.datetime(2024, 3, 10)
    rides += [(midnight - dt.timedelta(hours=1), midnight), (None, start), (start, None)]
    valid = [r for r in rides if None not in r and r[1] > r[0]]
    instants = {t for ride in valid for t in ride}
    days = {t.replace(hour=0, minute=0, second=0, microsecond=0) for t in instants}
    days = {min(days) + dt.timedelta(days=n) for n in range((max(days) - min(days)).days + 1)}
    expected = set()
    for day in days:
        under_way = {t: sum(a <= t < b for a, b in valid) for t in instants | {day} if t.date() == day.date()}
        most = max(under_way.values())
        if most:
            expected.add((day, most, min(t for t, n in under_way.items() if n == most)))
    found = daily_peak(spark.createDataFrame(rides, "a timestamp_ntz, b timestamp_ntz"), "a", "b")
    assert {tuple(r) for r in found.collect()} == expected
    assert daily_peak(spark.createDataFrame([], "a timestamp_ntz, b timestamp_ntz"), "a", "b").count() == 0


def test_reset_tables_are_empty_and_take_new_rows(spark):
    ws = Workspace(spark, "reset")
    plain, batched = ws.table("plain"), ws.table("batched")
    rows = spark.createDataFrame([(1,), (1,)], "n int")
    create_table(spark, plain, rows.schema, ws.path("plain"))
    create_batched_table(spark, batched, rows.schema, ws.path("batched"))
    for expected in (2, 2):
        insert_into(rows, plain)
        overwrite_batch(rows, batched, "one")
        counts = reset_tables(spark, {"plain": plain, "batched": batched}).collect()
        assert [tuple(r) for r in counts] == [("plain", expected, 0), ("batched", expected, 0)]
    assert spark.table(plain).columns == ["n"]
