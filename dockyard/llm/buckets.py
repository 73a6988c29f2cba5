"""From hash buckets of similar items to connected groups, without all pairs of a bucket.

A bucket may hold a large share of all items, for instance thousands of near
copies of one text.  First each item is compared with one item of each of its
buckets, by one of four orders; that already joins nearly all of a large group.  Where a
bucket still holds several groups, this can be repeated with other items in the centre.
Then only items of buckets that still hold several groups are compared, those
outside the bucket's largest group with all that are in another group than they are.  Every pair that shares a bucket is thus either compared or already
known to be connected.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockyard.llm.components import component_ids
from dockyard.llm.storage import stored


def _with_links(groups: DataFrame, links: DataFrame) -> DataFrame:
    """``groups`` (``node``, ``component``) after ``links`` (``a``, ``b``) connected more of their items.

    Only the groups that the links touch are connected with each other, not all their items again.
    """
    of_a, of_b = (groups.select(F.col("node").alias(end), F.col("component").alias(f"of_{end}")) for end in "ab")
    between = (links.join(of_a, "a", "left").join(of_b, "b", "left")
               .select(F.coalesce("of_a", "a").alias("a"), F.coalesce("of_b", "b").alias("b")))
    joined = stored(component_ids(between), "joined-groups")
    moved = joined.select(F.col("node").alias("component"), F.col("component").alias("into"))
    # An item that was alone so far is in no group yet.
    return stored(groups.join(moved, "component", "left").select("node", F.coalesce("into", "component").alias("component"))
                  .union(joined.join(groups, "node", "left_anti")), "groups")


def shared_buckets(buckets: DataFrame) -> DataFrame:
    """The rows of ``buckets`` (``bucket`` and ``node``, both long) whose bucket holds several items.

    ``centre`` is one item of the bucket.  Repeated rows count as one item, and stay.
    """
    # The centre is the bucket's least node after stirring.  Similar items share many
    # buckets, and with few ways to stir they mostly share the same few centres.
    stir = F.xxhash64(F.col("bucket").bitwiseAND(3))
    stirred = F.col("node").bitwiseXOR(stir)
    shared = (buckets.groupBy("bucket").agg(F.min(stirred).alias("stirred"), F.max(stirred).alias("last"))
              .where("stirred != last").select("bucket", F.col("stirred").bitwiseXOR(stir).alias("centre")))
    # Most items are alone in their buckets.  Stored, the shared buckets have a known size,
    # and Spark broadcasts them if that is small, instead of moving every item's buckets again.
    return stored(buckets.join(stored(shared, "shared-buckets"), "bucket"), "members")


def connected_in_buckets(members: DataFrame, sketches: DataFrame,
                         plausible: Callable[[Column, Column], Column],
                         confirmed: Callable[[DataFrame], DataFrame], more_centres: int = 0) -> DataFrame:
    """Connect items that share a bucket and are confirmed to be similar.

    ``members`` comes from :func:`shared_buckets`, ``sketches`` has one row for each of its
    nodes with ``node`` and ``sketch``.  ``plausible`` compares two sketches
    and must not turn away similar items; ``confirmed`` takes pairs ``a``, ``b``
    and returns those that are similar.  ``more_centres`` passes follow the first one.
    Returns ``node``, ``component``.
    """
    def with_sketches(pairs: DataFrame) -> DataFrame:
        return (pairs.join(sketches.select(F.col("node").alias("a"), F.col("sketch").alias("of_a")), "a")
                .join(sketches.select(F.col("node").alias("b"), F.col("sketch").alias("of_b")), "b")
                .where(plausible(F.col("of_a"), F.col("of_b"))).select("a", "b"))

    pairs = (members.where("node != centre")
             .select(F.least("node", "centre").alias("a"), F.greatest("node", "centre").alias("b"))
             .distinct())
    links = stored(confirmed(stored(with_sketches(pairs), "pairs")), "links")
    groups = stored(component_ids(links), "groups")

    def still_open(held: DataFrame) -> DataFrame:
        """Rows of ``held`` whose buckets hold several groups, with the largest of these."""
        grouped = (held.join(groups, "node", "left")
                   .withColumn("component", F.coalesce("component", "node")))
        mixed = (grouped.groupBy("bucket", "component").agg(F.count(F.lit(1)).alias("n"))
                 .groupBy("bucket").agg(F.count(F.lit(1)).alias("groups"),
                                        F.max_by("component", F.struct("n", "component")).alias("largest"))
                 .where("groups > 1").drop("groups"))
        return grouped.join(mixed, "bucket")

    open_ = stored(still_open(members.select("bucket", "node")).join(sketches, "node"), "open")
    for number in range(more_centres):
        item = F.struct("node", "component", "sketch")
        centres = open_.groupBy("bucket").agg(F.min_by(item, F.xxhash64("node", F.lit(number))).alias("centre"))
        near = (open_.join(centres, "bucket").where(F.col("component") != F.col("centre.component"))
                .where(plausible(F.col("sketch"), F.col("centre.sketch"))))
        pairs = near.select(F.least("node", "centre.node").alias("a"), F.greatest("node", "centre.node").alias("b"))
        groups = _with_links(groups, stored(confirmed(stored(pairs.distinct(), "pairs")), "links"))
        # Groups only grow together, so a bucket that held a single one still does.
        open_ = stored(still_open(open_.select("bucket", "node", "sketch")), "open")
    left = (open_.where("component != largest")
            .select("bucket", F.col("node").alias("x"), F.col("component").alias("of_x"),
                    F.col("sketch").alias("sketch_x")))
    right = open_.select("bucket", F.col("node").alias("y"), F.col("component").alias("of_y"),
                         F.col("sketch").alias("sketch_y"))
    rest = (left.join(right, (left["bucket"] == right["bucket"]) & (F.col("of_x") != F.col("of_y"))
                      & plausible(F.col("sketch_x"), F.col("sketch_y")))
            .select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct())
    return _with_links(groups, stored(confirmed(stored(rest, "pairs")), "links"))
