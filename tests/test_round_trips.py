"""Properties: exporting then loading is the identity; a crashed refresh reruns cleanly."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from dockyard.operators.diff import multiset_diff
from dockyard.plans.tracked_trips import track_trip_changes
from dockyard.schemas import TRACKED_TRIPS, TRIPS
from dockyard.session import Workspace
from dockyard.sources.parquet_io import export_parquet, load_parquet
from dockyard.sources.tables import insert_into
from dockyard.streaming.incremental import MonthlyFactRefresh

text = st.one_of(st.none(), st.text(max_size=12))
times = st.one_of(st.none(), st.datetimes(min_value=dt.datetime(1990, 1, 1),
                                          max_value=dt.datetime(2030, 12, 31)))
numbers = st.one_of(st.none(), st.integers(-10**12, 10**12).map(Decimal))
trip_rows = st.lists(st.tuples(numbers, times, times, numbers, *[text] * 11), max_size=12)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=trip_rows)
def test_export_then_load_is_the_identity(spark, rows):
    df = spark.createDataFrame(rows, TRIPS)
    location = os.path.join(tempfile.mkdtemp(prefix="dockyard-prop-"), "export")
    assert export_parquet(df, location) == len(rows)
    assert multiset_diff(df, load_parquet(spark, location, TRIPS)).count() == 0


class FailingLog(MonthlyFactRefresh):
    """A refresh that dies after writing facts and before its audit row, once."""

    failed = False

    def process(self, changes, batch_id):
        if not FailingLog.failed:
            FailingLog.failed = True
            original = self.log_table
            self.log_table = "no_such_database.no_such_table"
            try:
                super().process(changes, batch_id)
            finally:
                self.log_table = original
        super().process(changes, batch_id)


def test_refresh_that_fails_between_writes_reruns_without_duplicates(spark):
    ws = Workspace(spark, "crash_test")
    tracked = track_trip_changes(spark, ws, TRACKED_TRIPS)
    row = (Decimal(1), dt.datetime(2024, 1, 5), None, Decimal(10), "448", None, "1", "classic",
           "1", "u", None, "F", "standard", "annual", "app", dt.datetime(2024, 1, 8, 3))
    insert_into(spark.createDataFrame([row], TRACKED_TRIPS), tracked.table)
    failing = FailingLog(spark, tracked.changes, ws.table("fact_rides"), ws.path("fact_rides"),
                         ws.table("fact_rides_log"), ws.path("fact_rides_log"),
                         insert_col="appended_at")
    with pytest.raises(Exception):
        failing.run_once()
    assert failing.facts().count() == 1 and failing.log().count() == 0
    rerun = track_trip_changes(spark, ws, TRACKED_TRIPS)
    assert rerun.refresh.run_once() is True
    assert rerun.refresh.facts().count() == 1 and rerun.refresh.log().count() == 1


steps = st.lists(st.tuples(st.lists(st.sampled_from([1, 2, 3]), max_size=4), st.booleans()),
                 min_size=1, max_size=3)


@settings(max_examples=3, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(plan=steps)
def test_refreshes_count_every_inserted_row_once(spark, plan):
    ws = Workspace(spark, "property_refresh")
    tracked = track_trip_changes(spark, ws, TRACKED_TRIPS)
    inserted, pairs, trip = [], set(), 0
    for number, (months, refresh_after) in enumerate(plan):
        commit = dt.datetime(2024, 5, 1) + dt.timedelta(days=number)
        rows = []
        for month in months:
            trip += 1
            rows.append((Decimal(trip), dt.datetime(2024, month, 10), None, Decimal(trip * 10),
                         "448", None, "1", "classic", "1", "u", None, "F", "standard", "annual",
                         "app", commit))
            pairs.add((commit, month))
        if rows:
            insert_into(spark.createDataFrame(rows, TRACKED_TRIPS), tracked.table)
            inserted += rows
        if refresh_after:
            tracked.refresh.run_once()
    tracked.refresh.run_once()
    facts = tracked.refresh.facts().collect()
    assert len(facts) == len(pairs)
    assert sum(r.number_of_rides for r in facts) == len(inserted)
    assert sum(r.total_duration for r in facts) == sum(r[3] for r in inserted)
    assert not tracked.changes.has_data()


names = st.one_of(st.none(), st.text(alphabet=st.sampled_from(list("aZé Ωж中,\"'\\")), max_size=30))
doc_rows = st.lists(st.tuples(st.sampled_from(["448", "0448", None]),
                              st.sampled_from([dt.datetime(2020, 10, 16, 8), dt.datetime(2020, 10, 17, 9),
                                               dt.datetime(2020, 10, 17, 23, 59, 59, 999999)]),
                              st.one_of(st.none(), st.integers(0, 10**9).map(Decimal)),
                              names, names), min_size=1, max_size=6)
