"""Groups of nearly parallel vectors, by a forest of random-projection trees.

Each tree splits the space again and again by a random direction.  Vectors near a
split go to both sides, so close ones seldom part; and what one tree parts another
one keeps together.  All vectors of a label that share a leaf are compared, and
links are taken from exact cosines only.  A dense group, whose vectors are mostly
linked with each other, is not split but compared whole, in blocks over many tasks.
The splits are fitted on a bounded sample; every vector is then dealt to its leaves.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockyard.llm.components import component_ids
from dockyard.llm.storage import stored


DIRECTIONS = 8  # tried for each split


class Tree(NamedTuple):
    """Splits by node: direction, threshold, how near to it both sides get a vector,
    and the two next nodes; a leaf's next is -1."""

    directions: np.ndarray
    thresholds: np.ndarray
    margins: np.ndarray
    lower: np.ndarray
    upper: np.ndarray


def grow_tree(sample: np.ndarray, leaf_rows: int, seed: int, spill: float, cosine: float) -> Tree:
    """Split a sample of unit vectors at the medians of random directions.

    Of a few directions the one is taken that parts the fewest links, those of ``cosine``
    or more, among some of a node's vectors.

    Vectors within ``spill`` of a threshold belong to both sides, but no more than
    about a tenth of a node, however close its vectors lie.

    A node of at most ``leaf_rows`` sampled vectors stays whole, and so does one
    that its direction can't part, or in which half of all pairs are linked.
    """
    random = np.random.default_rng(seed)
    directions, thresholds, margins, lower, upper = [], [], [], [], []
    waiting = [np.arange(len(sample))]
    for rows in waiting:  # grows meanwhile
        some = sample[random.choice(rows, min(len(rows), 300), replace=False)] if len(rows) else sample
        linked = some @ some.T >= cosine
        tried = random.standard_normal((DIRECTIONS, sample.shape[1]))
        tried /= np.maximum(np.linalg.norm(tried, axis=1, keepdims=True), 1e-300)
        sides = [some @ d < np.median(some @ d) if len(some) else np.zeros(0, bool) for d in tried]
        direction = tried[np.argmin([linked[side][:, ~side].sum() for side in sides])]
        at = sample[rows] @ direction
        middle = float(np.median(at)) if len(rows) else 0.0
        below = at < middle
        directions.append(direction)
        thresholds.append(middle)
        margins.append(min(spill, float(np.quantile(np.abs(at - middle), 0.1))) if len(rows) else 0.0)
        if len(rows) <= leaf_rows or not below.any() or linked.mean() >= 0.5:
            lower.append(-1)
            upper.append(-1)
            continue
        lower.append(len(waiting))
        upper.append(len(waiting) + 1)
        waiting += [rows[below], rows[~below]]
    return Tree(np.array(directions), np.array(thresholds), np.array(margins), np.array(lower),
                np.array(upper))


def leaves_of(tree: Tree, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows and leaves: each vector's leaf, and further ones where it is near a split."""
    rows, leaves = [], []
    waiting = [(0, np.arange(len(vectors)))]
    while waiting:
        node, held = waiting.pop()
        if not len(held):
            continue
        if tree.lower[node] < 0:
            rows.append(held)
            leaves.append(np.full(len(held), node))
            continue
        above = vectors[held] @ tree.directions[node] - tree.thresholds[node]
        margin = tree.margins[node]
        waiting += [(tree.lower[node], held[above < margin]), (tree.upper[node], held[above >= -margin])]
    if not rows:
        return np.zeros(0, "i8"), np.zeros(0, "i8")
    return np.concatenate(rows), np.concatenate(leaves)


def unit_vectors(values: pa.Array) -> tuple[np.ndarray, list[np.ndarray]]:
    """Places of the usable vectors and, for them, the vectors at length 1."""
    places, units = [], []
    for i, value in enumerate(values):
        if not value.is_valid:
            continue
        vector = value.values.to_numpy(zero_copy_only=False).astype("f8")
        largest = np.abs(vector).max() if len(vector) else 0.0
        if largest > 0 and np.isfinite(largest):
            vector = vector / largest  # no square over- or underflows
            places.append(i)
            units.append(vector / np.sqrt(vector @ vector))
    return np.array(places, "i8"), units


def _units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        places, units = unit_vectors(batch.column("embedding"))
        part = batch.select(["vec_id", "label"]).take(pa.array(places))
        yield part.append_column("unit", pa.array([u.tobytes() for u in units], pa.binary()))


def _deal(batches: Iterator[pa.RecordBatch], forests: dict[int, list[Tree]]) -> Iterator[pa.RecordBatch]:
    """A row for each vector and leaf, with all leaves of the vector, by tree."""
    for batch in batches:
        units = batch.column("unit").to_pylist()
        sizes = np.array([len(u) // 8 for u in units])
        for size in np.unique(sizes):
            own = np.flatnonzero(sizes == size)
            vectors = np.frombuffer(b"".join(units[i] for i in own), "f8").reshape(-1, size)
            rows, leaves = [], []
            for number, tree in enumerate(forests.get(int(size), [])):
                at, leaf = leaves_of(tree, vectors)
                rows.append(at)
                leaves.append(leaf + (number << 32))
            if not rows:
                continue
            rows, leaves = np.concatenate(rows), np.concatenate(leaves)
            order = np.lexsort((leaves, rows))
            rows, leaves = rows[order], leaves[order]
            ends = np.searchsorted(rows, np.arange(len(own)), side="right")
            all_leaves = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]), pa.int32()),
                                                  pa.array(leaves))
            part = batch.take(pa.array(own[rows]))
            yield pa.RecordBatch.from_arrays(
                [*part.columns, all_leaves.take(pa.array(rows)), pa.array(leaves),
                 pa.array(np.full(len(rows), size, "i4"))],
                [*batch.schema.names, "leaves", "leaf", "size"])


def _compare(group: pd.DataFrame, cosine: float) -> pd.DataFrame:
    """Links within a leaf, or between two parts of one: for each vector how many are new
    here, and the least vector that links lead to.

    A pair counts in the first leaf that both vectors share, so that no pair counts
    twice.  Vectors are compared in blocks; only counts and one partner are kept.
    """
    group = group.sort_values("node")
    nodes, copies = group["node"].to_numpy(), group["copies"].to_numpy().astype("f8")
    part, across = group["part"].to_numpy(), group["one"].iloc[0] != group["two"].iloc[0]
    vectors = np.frombuffer(b"".join(group["unit"]), "f8").reshape(len(group), -1)
    # Which vectors are in which of the leaves before this one.
    leaves = np.concatenate(group["leaves"].to_list())
    row = np.repeat(np.arange(len(group)), group["leaves"].str.len())
    before = leaves < group["leaf"].iloc[0]
    known, column = np.unique(leaves[before], return_inverse=True)
    earlier = np.zeros((len(group), len(known)), "f4")
    earlier[row[before], column] = 1
    links, least = np.zeros(len(group)), np.arange(len(group))
    for at in range(0, len(group), 512):
        close = np.triu(vectors[at:at + 512] @ vectors[at:].T >= cosine, 1)
        if across:
            close &= part[at:at + 512, None] != part[None, at:]
        for i in np.flatnonzero(close.any(axis=1)):
            joined = np.unique(np.append(least[at:][close[i]], least[at + i]))
            if len(joined) > 1:
                least[np.isin(least, joined)] = joined[0]
        new = close & (earlier[at:at + 512] @ earlier[at:].T == 0)
        links[at:at + 512] += new @ copies[at:]
        links[at:] += copies[at:at + 512] @ new
    linked = links > 0
    return pd.DataFrame({"node": nodes[linked], "links": links[linked].astype("i8"), "least": nodes[least[linked]]})


def vector_groups(vectors: DataFrame, cosine: float = 0.93, trees: int = 8, leaf_rows: int = 1500,
                  spill: float = 0.02, sample_rows: int = 20_000, task_rows: int = 4000) -> DataFrame:
    """Link vectors of one label whose cosine is at least ``cosine``.

    ``vectors`` has ``vec_id`` (an integer), ``embedding`` and ``label``; other columns
    are not read.  Vectors that are NULL, zero, or hold NULL or a number that is not
    finite link with nothing, nor do those without a label, nor vectors of different
    lengths.  No link below ``cosine`` is reported; a link is missed only if all
    ``trees`` part its ends.  The trees are fitted on at most about ``sample_rows``
    vectors, so that leaves hold some ``leaf_rows``, dense groups aside.  Leaves of more than
    ``task_rows`` are compared in parts of about that size, two parts to a task.

    Returns one row for each row of ``vectors``: ``vec_id``, ``n_links`` (other rows
    linked directly), ``component_id`` (the smallest ``vec_id`` that links lead to, the
    own one included) and ``kept`` (whether that is the own one).
    """
    rows = vectors.select(F.col("vec_id").cast("bigint").alias("vec_id"), "embedding", "label")
    label = rows.schema["label"].dataType.simpleString()
    units = stored(rows.where("label is not null and embedding is not null")
                   .mapInArrow(_units, f"vec_id bigint, label {label}, unit binary"), "units")
    # Equal vectors are one node, however many rows hold them.
    named = units.withColumn("node", F.xxhash64("label", "unit"))
    nodes = stored(named.groupBy("node").agg(F.first("label").alias("label"), F.first("unit").alias("unit"),
                                             F.count(F.lit(1)).alias("copies")), "distinct-vectors")
    total = nodes.count()
    forests: dict[int, list[Tree]] = {}
    sample = nodes.sample(min(1.0, sample_rows / max(total, 1)), seed=7).select("unit").toPandas()
    share = len(sample) / max(total, 1)
    for size, held in sample["unit"].groupby(sample["unit"].str.len() // 8):
        matrix = np.frombuffer(b"".join(held), "f8").reshape(-1, size)
        forests[int(size)] = [grow_tree(matrix, max(8, int(leaf_rows * share)), seed, spill, cosine)
                              for seed in range(trees)]
    for size, in nodes.select((F.octet_length("unit") / 8).cast("int")).distinct().collect():
        # Lengths that the sample missed are rare: their vectors share one leaf.
        forests.setdefault(size, [grow_tree(np.zeros((0, size)), 1, 0, 0.0, cosine)])
    dealt = nodes.select("node", "label", "copies", "unit").mapInArrow(
        partial(_deal, forests=forests),
        f"node bigint, label {label}, copies bigint, unit binary, leaves array<bigint>, leaf bigint, size int")
    large = stored(dealt.groupBy("label", "size", "leaf").agg(F.count(F.lit(1)).alias("n"))
                   .where(F.col("n") > task_rows), "large-leaves")
    # Each part of a leaf meets every other one, and itself, in a task of their own.
    parts = F.coalesce(F.ceil(F.col("n") / task_rows), F.lit(1))
    tasks = (dealt.join(large, ["label", "size", "leaf"], "left")
             .withColumn("part", F.pmod(F.xxhash64("node"), parts))
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), parts - 1)))
             .withColumn("one", F.least("part", "other")).withColumn("two", F.greatest("part", "other"))
             .drop("n", "other"))
    found = stored(tasks.groupBy("label", "size", "leaf", "one", "two").applyInPandas(
        lambda group: _compare(group, cosine), "node bigint, links bigint, least bigint"), "vector-links")
    groups = component_ids(found.select("node", "least"))
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    member = (named.select("vec_id", "node").join(nodes.select("node", "copies"), "node")
              .join(links, "node", "left").join(groups, "node", "left")
              .withColumn("component", F.coalesce("component", "node"))
              .withColumn("n_links", F.coalesce("links", F.lit(0)) + F.col("copies") - 1))
    first = member.groupBy("component").agg(F.min("vec_id").alias("first_id"))
    linked = member.join(first, "component").select("vec_id", "n_links", "first_id")
    unusable = rows.select("vec_id").exceptAll(linked.select("vec_id")).select(
        "vec_id", F.lit(0).cast("bigint").alias("n_links"), F.col("vec_id").alias("first_id"))
    return (linked.union(unusable)
            .select("vec_id", "n_links", F.col("first_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))))
