"""Connected groups: from links between nodes to the smallest node of each group.

Two steps alternate until nothing changes.  The large star links every greater
neighbour of a node to the node's smallest neighbour; the small star does the
same with the smaller ones.  Each keeps the groups as they are and shortens the
ways within them, so a chain of any length needs few rounds.  A node's smallest
neighbour comes from a partial aggregation joined back, so a node with very many
links is never gathered in one place.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from dockyard.llm.storage import new_folder


def _towards_smallest(links: DataFrame) -> DataFrame:
    """Each row's ``near``, with the smallest node next to its ``node``."""
    smallest = links.groupBy("node").agg(F.min("near").alias("least"))
    return links.join(smallest, "node")


def component_ids(links: DataFrame) -> DataFrame:
    """Give every linked node the smallest node it can reach.

    ``links`` has two columns of one ordered type; direction, repeats, loops and
    rows with a NULL end don't matter.  Returns ``node`` and ``component``, one
    row for each node that is linked with another one.
    """
    spark = links.sparkSession
    a, b = links.columns[:2]
    edges = (links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("near"))
             .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b))).distinct())
    before = None
    while True:
        both = edges.union(edges.select(F.col("near").alias("node"), F.col("node").alias("near")))
        large = (_towards_smallest(both).where(F.col("near") > F.col("node"))
                 .select(F.col("near").alias("node"), F.least("least", "node").alias("near"))
                 .distinct())
        starred = _towards_smallest(large)
        small = (starred.select("node", F.col("least").alias("near"))
                 .union(starred.select(F.col("near").alias("node"), F.col("least").alias("near")))
                 .where("node != near").distinct())
        seen = Observation(f"links_{uuid.uuid4().hex}")
        counted = small.observe(seen, F.count(F.lit(1)).alias("n"),
                                F.bit_xor(F.xxhash64("node", "near")).alias("digest"))
        location = new_folder(spark, "links")
        counted.write.parquet(location)
        edges = spark.read.schema(small.schema).parquet(location)
        now = (seen.get["n"], seen.get["digest"])
        if now == before or not now[0]:
            break
        before = now
    return (edges.select("node", F.col("near").alias("component"))
            .union(edges.select(F.col("near").alias("node"), F.col("near").alias("component"))
                   .distinct()))
