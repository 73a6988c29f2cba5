"""How many intervals overlap, at their peak, on each day.

Starts count +1 and stops -1, and a running sum over time is the number under way.  To run
in parallel, the sum is taken in three levels: within each minute, over the minutes of each
day, and over days.  No task sees more than the distinct instants of one minute, the 1440
minutes of one day, or one row per day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from dockyard.functions.timeops import day_start
from dockyard.schemas import TIME


def daily_peak(intervals: DataFrame, start: str, stop: str) -> DataFrame:
    """Per day, the most intervals under way at one instant, and the first such instant.

    An interval holds its start and not its stop.  Those with a NULL end, or that don't stop
    later than they start, are left out.  Returns ``day``, ``peak`` and ``peak_at`` for each day
    on which any interval is under way.
    """
    valid = intervals.where(F.col(stop) > F.col(start))
    ends = F.explode(F.array(F.struct(F.col(start).alias("at"), F.lit(1).alias("change")),
                             F.struct(F.col(stop).alias("at"), F.lit(-1).alias("change"))))
    instants = valid.select(ends.alias("end")).groupBy("end.at").agg(F.sum("end.change").alias("change"))
    # Each midnight is an instant, so that what a day takes over from the one before counts.
    midnights = (instants.agg(F.min("at").cast("date").alias("first"), F.max("at").cast("date").alias("last"))
                 .where("first is not null").select(F.explode(F.sequence("first", "last")).alias("day"))
                 .select(F.col("day").cast(TIME).alias("at"), F.lit(0).cast("bigint").alias("change")))
    instants = (instants.union(midnights).groupBy("at").agg(F.sum("change").alias("change"))
                .select("at", "change", day_start("at").alias("day"),
                        (F.hour("at") * 60 + F.minute("at")).alias("minute")))
    within = Window.partitionBy("day", "minute").orderBy("at")
    minutes = (instants.withColumn("sum", F.sum("change").over(within))
               .groupBy("day", "minute").agg(F.sum("change").alias("change"), F.max("sum").alias("most"),
                                             F.min_by("at", F.struct(-F.col("sum"), "at")).alias("at")))

    def earlier(window: WindowSpec) -> Column:
        return F.coalesce(F.sum("change").over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))

    minutes = minutes.withColumn("most", F.col("most") + earlier(Window.partitionBy("day").orderBy("minute")))
    days = minutes.groupBy("day").agg(F.sum("change").alias("change"), F.max("most").alias("most"),
                                      F.min_by("at", F.struct(-F.col("most"), "at")).alias("peak_at"))
    return (days.select("day", (F.col("most") + earlier(Window.orderBy("day"))).alias("peak"), "peak_at")
            .where("peak > 0"))
