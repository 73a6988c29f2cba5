"""The exact k greatest inner products of each query vector, by cover trees.

A cover tree holds vectors in nested balls: a node has a centre and a covering radius, and
its children's balls of half that radius cover all that it holds.  Queries and data are
indexed together and searched as pairs of nodes.  From two centres and two radii follows
the greatest product that any vector of one node can have with any of the other.  If that
is below the worst kth score of the queries in a node, the pair is pruned.

A first tree, grown on a bounded sample, deals all vectors into cells; scores against the
sample give each query a kth score to begin with, and whole pairs of cells are pruned by
the cells' measured radii.  What is left is searched block by block, each block by a joint
tree of its own queries and data.  Vectors that no few balls can cover stay together in a
leaf and are compared directly, so nothing is lost where the data has no clusters.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dockyard.llm.storage import stored

FANOUT = 16  # balls of half the radius that may cover a node
LEAF_ROWS = 64
MOST_STEPS = 2**26  # components beyond it could give scores that no long holds


class Node(NamedTuple):
    """A ball: its centre's row, its covering radius, the rows it holds and its children."""

    centre: int
    radius: float
    rows: np.ndarray
    children: list[Node]


def cover_tree(points: np.ndarray, rows: np.ndarray | None = None, centre: int = 0) -> Node:
    """Nest ``points`` in balls, each level of half the radius of the one above.

    Centres are points, a child's own centre lies within its parent, and the centres of a
    node's children lie further apart than their radius.
    """
    rows = np.arange(len(points)) if rows is None else rows
    far = np.sqrt(((points[rows] - points[centre]) ** 2).sum(axis=1))
    radius = float(far.max(initial=0.0))
    children, left = [], rows
    if len(rows) > LEAF_ROWS and radius > 0:
        next_centre = centre
        while len(left) and len(children) < FANOUT:
            near = ((points[left] - points[next_centre]) ** 2).sum(axis=1) <= (radius / 2) ** 2
            children.append((left[near], next_centre))
            left = left[~near]
            next_centre = int(left[0]) if len(left) else centre
    if len(left):  # few balls don't cover the node, or it is small
        return Node(centre, radius, rows, [])
    return Node(centre, radius, rows, [cover_tree(points, held, c) for held, c in children])


def leaves(node: Node) -> list[Node]:
    return [leaf for child in node.children for leaf in leaves(child)] if node.children else [node]


def products(one: np.ndarray, two: np.ndarray) -> np.ndarray:
    """Exact inner products of rows of whole numbers."""
    most = float(np.abs(one).max(initial=0)) * float(np.abs(two).max(initial=0)) * one.shape[1]
    if most < 2**53:
        return one @ two.T  # no sum is rounded
    return (one.astype("i8") @ two.astype("i8").T).astype("O")


def greatest(one: np.ndarray, one_radius: np.ndarray, two: np.ndarray, two_radius: np.ndarray) -> np.ndarray:
    """No vector of a ball has a greater product with one of another ball.

    Arguments are the centres as rows, and the radii; the result has a row for each first ball.
    """
    lengths = [np.sqrt((c * c).sum(axis=1)) for c in (one, two)]
    bound = (one @ two.T + one_radius[:, None] * lengths[1] + lengths[0][:, None] * two_radius
             + one_radius[:, None] * two_radius)
    return bound + 1e-9 * (np.abs(bound) + (lengths[0][:, None] + one_radius[:, None]) * (lengths[1] + two_radius)) + 1e-6


class Best:
    """The k best scores of each query so far, with the vectors that have them."""

    def __init__(self, points: np.ndarray, nodes: np.ndarray, ids: np.ndarray, k: int, floors: np.ndarray):
        self.points, self.nodes, self.ids, self.k = points, nodes, ids, k
        self.floors = floors.copy()  # by row, what a score must reach to count
        self.found: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def compare(self, queries: np.ndarray, data: np.ndarray) -> None:
        """Compare rows of queries with rows of data, some queries at a time."""
        for at in range(0, len(queries), 64):
            own = queries[at:at + 64]
            scores = products(self.points[own], self.points[data])
            for query, row in zip(own.tolist(), scores):
                close = np.flatnonzero((row >= self.floors[query]) & (self.nodes[data] != self.nodes[query]))
                if not len(close):
                    continue
                rows, values = data[close], row[close]
                if query in self.found:
                    rows = np.append(self.found[query][0], rows)
                    values = np.append(self.found[query][1], values)
                order = np.lexsort((self.nodes[rows], self.ids[rows], -values))[:self.k]
                self.found[query] = rows[order], values[order]
                if len(order) == self.k:
                    self.floors[query] = max(self.floors[query], values[order[-1]])


def search(points: np.ndarray, is_query: np.ndarray, best: Best) -> None:
    """Find the best data rows of all query rows with one tree over both."""
    waiting = [(root := cover_tree(points), root)]
    while waiting:
        one, two = waiting.pop()
        queries, data = one.rows[is_query[one.rows]], two.rows[~is_query[two.rows]]
        if not len(queries) or not len(data):
            continue
        most = greatest(points[[one.centre]], np.array([one.radius]), points[[two.centre]], np.array([two.radius]))
        if most[0, 0] < best.floors[queries].min():
            continue
        if not one.children and not two.children:
            best.compare(queries, data)
        elif one.children and (one.radius >= two.radius or not two.children):
            waiting += [(child, two) for child in one.children]
        else:
            # The most promising child is searched first: it raises the kth scores.
            near = [float(points[one.centre] @ points[child.centre]) for child in two.children]
            waiting += [(one, two.children[i]) for i in np.argsort(near)]


def _whole_steps(batches: Iterator[pa.RecordBatch], steps: int) -> Iterator[pa.RecordBatch]:
    """Each usable vector in whole steps."""
    for batch in batches:
        places, vectors = [], []
        for i, value in enumerate(batch.column("embedding")):
            if value.is_valid and value.values.null_count == 0 and len(value.values):
                vector = np.floor(value.values.to_numpy(zero_copy_only=False).astype("f8") * steps)
                if (np.abs(vector) < MOST_STEPS).all():  # false for NaN as well
                    places.append(i)
                    vectors.append(vector.tobytes())
        part = batch.select(["vec_id", "query"]).take(pa.array(places, pa.int64()))
        yield part.append_column("vector", pa.array(vectors, pa.binary()))


def _matrix(vectors) -> np.ndarray:
    return np.frombuffer(b"".join(vectors), "f8").reshape(len(vectors), -1)


class Cells(NamedTuple):
    """The cells that a sample's tree makes for vectors of one length, and the sample."""

    centres: np.ndarray
    points: np.ndarray
    nodes: np.ndarray


def _deal(batches: Iterator[pa.RecordBatch], cells: dict[int, Cells], k: int) -> Iterator[pa.RecordBatch]:
    """Each vector's cell, how far it is from the centre, and a query's kth score in the sample."""
    for batch in batches:
        held = batch.column("vector").to_pylist()
        sizes = np.array([len(v) // 8 for v in held], "i8")
        cell, far, floor = np.zeros(len(held), "i8"), np.zeros(len(held)), np.full(len(held), -np.inf)
        queries, nodes = batch.column("query").to_numpy(zero_copy_only=False), batch.column("node").to_numpy()
        for size in np.unique(sizes).tolist():
            own = np.flatnonzero(sizes == size)
            vectors = _matrix([held[i] for i in own])
            if size not in cells:  # a length that the sample lacks is rare
                far[own] = np.sqrt((vectors ** 2).sum(axis=1))
                continue
            at, found = cells[size], np.zeros(len(own), "i8")
            gap = np.full(len(own), np.inf)
            for number, centre in enumerate(at.centres):
                apart = np.sqrt(((vectors - centre) ** 2).sum(axis=1))
                found, gap = np.where(apart < gap, number, found), np.minimum(apart, gap)
            cell[own], far[own] = found, gap
            asked = np.flatnonzero(queries[own])
            for some in np.array_split(asked, len(asked) // 256 + 1):
                scores = products(vectors[some], at.points).astype("f8")
                scores[nodes[own[some]][:, None] == at.nodes] = -np.inf
                if scores.shape[1] >= k:
                    floor[own[some]] = np.partition(scores, scores.shape[1] - k, axis=1)[:, -k]
        yield pa.RecordBatch.from_arrays(
            [*batch.columns, pa.array(sizes), pa.array(cell), pa.array(far), pa.array(floor)],
            [*batch.schema.names, "size", "cell", "far", "floor"])


def _search_block(group: pd.DataFrame, k: int) -> pd.DataFrame:
    points = _matrix(group["vector"].to_list())
    nodes, ids, asks = group["node"].to_numpy(), group["vec_id"].to_numpy(), group["asks"].to_numpy(bool)
    best = Best(points, nodes, ids, k, group["floor"].to_numpy())
    search(points, asks, best)
    found = [(nodes[q], ids[q], ids[r], nodes[r], int(s)) for q, (rows, scores) in best.found.items()
             for r, s in zip(rows.tolist(), scores.tolist())]
    return pd.DataFrame(found, columns=["query", "query_id", "vec_id", "node", "score"])


def _open_pairs(cells: dict[int, Cells], measured: list, k: int) -> list[tuple[int, int, int]]:
    """Length, query cell and data cell of each pair that may hold one of the k best."""
    pairs = []
    for size in {m["size"] for m in measured}:
        own = [m for m in measured if m["size"] == size]
        centres = cells[size].centres if size in cells else np.zeros((1, size))
        points, radii = centres[[m["cell"] for m in own]], np.array([m["radius"] for m in own])
        most = greatest(points, radii, points, radii)
        floors = np.array([np.inf if m["floor"] is None else m["floor"] for m in own])
        pairs += [(size, own[i]["cell"], own[j]["cell"]) for i, j in np.argwhere(most >= floors[:, None]).tolist()]
    return pairs


def top_products(vectors: DataFrame, is_query: Column, k: int = 10, steps: int = 1024,
                 sample_rows: int = 4096, block_rows: int = 8192) -> DataFrame:
    """Find the ``k`` vectors with the greatest inner product with each query.

    ``vectors`` has ``vec_id`` (an integer) and ``embedding``; ``is_query`` chooses the
    queries among its rows, and NULL there means no.  Every other row is a candidate, queries
    included.  Each component x counts as floor(``steps`` * x), so scores are whole numbers
    and exact.  Vectors take no part that are NULL or empty, or hold a NULL, a number that
    is not finite or one of 2**26 steps or more; only vectors of one length are compared.

    The first tree is grown on at most ``sample_rows`` vectors; a task compares about
    ``block_rows`` queries with as many candidates.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, by falling score; of
    equal scores the smaller ``vec_id`` ranks first.  A query with fewer candidates than ``k``
    gets them all.  Queries that repeat a ``vec_id`` are answered once each.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col("vec_id").cast("bigint").alias("vec_id"), "embedding",
                          F.coalesce(is_query, F.lit(False)).alias("query"))
    whole = stored(rows.mapInArrow(partial(_whole_steps, steps=steps), "vec_id bigint, query boolean, vector binary")
                   .withColumn("node", F.monotonically_increasing_id()), "whole-vectors")
    sample = whole.select("node", "vector").orderBy(F.xxhash64("node"), "node").limit(sample_rows).toPandas()
    cells = {}
    for size, held in sample.groupby(sample["vector"].str.len() // 8):
        points = _matrix(held["vector"].to_list())
        centres = points[[leaf.centre for leaf in leaves(cover_tree(points))]]
        cells[int(size)] = Cells(centres, points, held["node"].to_numpy())
    dealt = stored(whole.mapInArrow(
        partial(_deal, cells=cells, k=k),
        "vec_id bigint, query boolean, vector binary, node bigint, size bigint, cell bigint, far double, floor double"),
        "dealt-vectors")
    # One row for each cell, of which there are no more than sampled vectors.
    measured = (dealt.groupBy("size", "cell").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("query").alias("queries"), F.max("far").alias("radius"),
        F.min(F.when(F.col("query"), F.col("floor"))).alias("floor"))).collect()
    parts = spark.createDataFrame([(m["size"], m["cell"], -(-m["n"] // block_rows)) for m in measured],
                                  "size bigint, cell bigint, parts bigint")
    pairs = (spark.createDataFrame(_open_pairs(cells, measured, k), "size bigint, asking bigint, cell bigint")
             .join(parts, ["size", "cell"]))
    slices = max(1, -(-sum(m["queries"] for m in measured) // block_rows))

    def numbers(upto: Column) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("bigint"), upto - 1))

    held = ["size", "cell", "part", "slice", "node", "vec_id", "vector", "floor", "asks"]
    data = (dealt.join(F.broadcast(parts), ["size", "cell"])
            .withColumn("part", F.pmod(F.xxhash64("node"), "parts"))
            .withColumn("slice", numbers(F.lit(slices))).withColumn("asks", F.lit(False)))
    queries = (dealt.where("query").withColumnRenamed("cell", "asking").join(F.broadcast(pairs), ["size", "asking"])
               .withColumn("slice", F.pmod(F.xxhash64("node"), F.lit(slices)))
               .withColumn("part", numbers(F.col("parts"))).withColumn("asks", F.lit(True)))
    found = (data.select(*held).union(queries.select(*held)).groupBy("size", "cell", "part", "slice")
             .applyInPandas(lambda group: _search_block(group, k),
                            "query bigint, query_id bigint, vec_id bigint, node bigint, score bigint"))
    order = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id", "node")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
