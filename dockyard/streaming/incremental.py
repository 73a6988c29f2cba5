"""Keeping a monthly fact table current from a change stream.

Each refresh consumes the new rows of the tracked table, aggregates them by
month and **appends** the result: a row that arrives late adds a further fact
row for its month, and no fact row is ever updated.  After a refresh that did
work, one audit row records the latest month the fact table holds and the
time of logging; a run with nothing new writes nothing.

When the tracked rows carry the commit time of their insert, facts are grouped
by (insert, month) and the log gets one row per insert.  The table then holds
exactly what one refresh per insert would have written, even if a refresh had
to catch up on several inserts at once.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from dockyard.functions.timeops import time_literal
from dockyard.operators.summaries import monthly_fact
from dockyard.schemas import FACT_LOG, MONTHLY_FACT
from dockyard.streaming.batches import (
    BATCH_COLUMN,
    batch_partition,
    create_batched_table,
    fresh_table,
    overwrite_batch,
    table_rows,
)
from dockyard.streaming.changes import ChangeStream

FACT_COLUMNS = ["month", "number_of_rides", "total_duration", "avg_duration"]


class MonthlyFactRefresh:
    """The refresh of ``fact_table`` (and its audit ``log_table``) from ``changes``."""

    def __init__(self, spark: SparkSession, changes: ChangeStream, fact_table: str,
                 fact_location: str, log_table: str, log_location: str,
                 insert_col: str | None = None, fact_schema: T.StructType = MONTHLY_FACT,
                 clock: Callable[[], dt.datetime] | None = None):
        self.spark = spark
        self.changes = changes
        self.fact_table = fact_table
        self.log_table = log_table
        self.insert_col = insert_col
        self.clock = clock
        create_batched_table(spark, fact_table, fact_schema, fact_location)
        create_batched_table(spark, log_table, FACT_LOG, log_location)

    def _now(self):
        return time_literal(self.clock()) if self.clock else F.localtimestamp()

    def process(self, changes: DataFrame, batch_id: int) -> None:
        """Append this batch's fact rows, then its audit rows (both replay-safe)."""
        spark = changes.sparkSession
        part = batch_partition(self.changes.consumer, batch_id)
        by = (self.insert_col,) if self.insert_col else ()
        facts = monthly_fact(changes, by=by).persist()
        try:
            # A batch of empty files appends no fact row, and its log below
            # (grouped, never a global aggregate) has no row either.
            overwrite_batch(facts.select(*FACT_COLUMNS), self.fact_table, part)
            earlier = (fresh_table(spark, self.fact_table).where(F.col(BATCH_COLUMN) != part)
                       .agg(F.max("month").alias("m")).first()["m"])
            earlier_col = time_literal(earlier) if earlier is not None else F.lit(None).cast("timestamp_ntz")
            if self.insert_col:
                # One audit row per insert, in commit order: the latest month
                # of all fact rows up to and including that insert.
                per_insert = facts.groupBy(self.insert_col).agg(F.max("month").alias("m"))
                upto = Window.orderBy(self.insert_col).rowsBetween(Window.unboundedPreceding, 0)
                log = per_insert.select(
                    F.greatest(F.max("m").over(upto), earlier_col).alias("max_loaded_month"),
                    self._now().alias("inserted_date"))
            else:
                log = (facts.groupBy(F.lit(1))
                            .agg(F.greatest(F.max("month"), earlier_col).alias("max_loaded_month"))
                            .select("max_loaded_month", self._now().alias("inserted_date")))
            overwrite_batch(log, self.log_table, part)
        finally:
            facts.unpersist()

    def run_once(self) -> bool:
        """One guarded refresh: skip when nothing is new, else consume all that is.

        Returns whether the refresh did work.
        """
        if not self.changes.has_data():
            return False
        query = self.changes.consume(self.process, once=True)
        query.awaitTermination()
        return True

    def start(self, interval: str = "1 minute") -> StreamingQuery:
        """Run the refresh every ``interval``; triggers without new files run no batch."""
        return self.changes.consume(self.process, once=False, interval=interval)

    def facts(self) -> DataFrame:
        """The fact table's rows."""
        return table_rows(self.spark, self.fact_table)

    def log(self) -> DataFrame:
        """The audit log's rows."""
        return table_rows(self.spark, self.log_table)


def fact_totals_by_month(facts: DataFrame) -> DataFrame:
    """Fold the fact rows of each month, late rows included, into one total row."""
    return (facts.groupBy("month")
                 .agg(F.sum("number_of_rides").alias("number_of_rides"),
                      F.sum("total_duration").alias("total_duration")))
