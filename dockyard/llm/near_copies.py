"""Near copies of documents: MinHash buckets, odd sketches, then whole shingle sets.

Each document's set of word shingles is sampled by MinHash.  Bands of samples
put similar documents into common buckets.  The samples are also folded into an
odd sketch, a bitmap that holds the parity of what falls on each bit: the number
of bits in which two sketches differ tells how many samples differ, and most
precisely so when few do.  A second bitmap holds the parity of the whole set: two
sets differ in at least as many shingles as their bitmaps do in bits, which rules
out pairs of short texts for certain.  Pairs whose sketches allow the similarity are
then confirmed on their whole sets, so no reported link rests on an estimate.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockyard.llm.buckets import connected_in_buckets, shared_buckets
from dockyard.llm.storage import stored
from dockyard.llm.textblocks import LOWER, in_sequence, mixed, releasing, text_blocks, text_bytes, word_hashes

# A pair at similarity 0.8 shares none of 40 bands of 6 samples once in 190,000 times.
BANDS, ROWS = 40, 6
SKETCH_BITS = 512
SET_BITS = 1024
# A sketch is an array of longs: the samples' bitmap, the whole set's, and the set's size.
SAMPLE_LONGS, SET_LONGS = SKETCH_BITS // 64, SET_BITS // 64

# White space: space, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[9, 10, 11, 12, 13, 32]] = True

_random = np.random.default_rng(20)
_TIMES = _random.integers(0, 2**31, BANDS * ROWS, dtype="u4") * np.uint32(2) + np.uint32(1)
_PLUS = _random.integers(0, 2**32, BANDS * ROWS, dtype="u4")
_ORDER = np.arange(BANDS * ROWS, dtype="u8") << np.uint64(32)


def shingle_sets(texts: pa.ChunkedArray, width: int) -> Iterator[np.ndarray]:
    """Each text's distinct shingles of ``width`` words as sorted 64-bit hashes.

    Words are what white space separates, with A to Z in lower case.  A text of
    fewer words has its whole sequence as its one shingle; one without words, or
    NULL, has none.
    """
    data, offsets = text_bytes(texts)
    words, _, firsts = word_hashes(LOWER[data], offsets, WHITE_SPACE)
    for a, b in zip(firsts[:-1], firsts[1:]):
        yield np.unique(in_sequence(words[a:b], min(width, b - a))) if b > a else words[:0]


def minhash(shingles: np.ndarray) -> np.ndarray:
    """The least value of a set under each of the sampling orders."""
    least = np.full(BANDS * ROWS, 2**32 - 1, "u4")
    short = (shingles >> np.uint64(32)).astype("u4")
    for at in range(0, len(short), 2048):
        part = short[None, at:at + 2048] * _TIMES[:, None] + _PLUS[:, None]
        np.minimum(least, part.min(axis=1), out=least)
    return least


def parity_bits(values: np.ndarray, bits: int) -> np.ndarray:
    """A bitmap as longs: for each bit, whether an odd number of ``values`` falls on it."""
    parity = np.bincount((mixed(values) % np.uint64(bits)).astype("i8"), minlength=bits) & 1
    return np.packbits(parity.astype("u1")).view("i8")


@releasing
def _signatures(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    for block in text_blocks(batches, block_bytes=2 * 1024 * 1024):
        sizes, digests, bands, sketches = [], [], [], []
        for shingles in shingle_sets(block["text"], width):
            sizes.append(len(shingles))
            if not len(shingles):
                digests.append(None)
                bands.append(None)
                sketches.append(None)
                continue
            digests.append(int(np.add.reduce(mixed(shingles), keepdims=True).view("i8")[0]))
            samples = minhash(shingles).astype("u8") | _ORDER
            rows = samples.reshape(BANDS, ROWS)
            keys = np.zeros(BANDS, "u8")
            for k in range(ROWS):
                keys = mixed(keys + rows[:, k])
            bands.append(keys.view("i8"))
            sketches.append(np.concatenate([parity_bits(samples, SKETCH_BITS),
                                            parity_bits(shingles, SET_BITS), [len(shingles)]]))
        longs = pa.list_(pa.int64())
        yield pa.RecordBatch.from_arrays(
            [block["doc_id"].combine_chunks().cast(pa.int64()), block["row_hash"].combine_chunks(),
             pa.array(sizes, pa.int64()), pa.array(digests, pa.int64()),
             pa.array(bands, longs), pa.array(sketches, longs)],
            ["doc_id", "row_hash", "n_shingles", "node", "bands", "sketch"])


@releasing
def _sets(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    for block in text_blocks(batches, block_bytes=2 * 1024 * 1024):
        sets = [s.tobytes() for s in shingle_sets(block["text"], width)]
        yield pa.RecordBatch.from_arrays(
            [block["node"].combine_chunks(), pa.array(sets, pa.binary())], ["node", "shingles"])


@releasing
def _similar(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Keep the pairs of which the sets share ``percent`` of their union or more."""
    for batch in batches:
        keep = []
        for x, y in zip(batch.column("set_a"), batch.column("set_b")):
            one, two = np.frombuffer(x.as_py(), "u8"), np.frombuffer(y.as_py(), "u8")
            both = len(np.intersect1d(one, two, assume_unique=True))
            keep.append(100 * both >= percent * (len(one) + len(two) - both))
        yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


def most_differing_bits(percent: int, deviations: float = 4) -> int:
    """Bits in which the odd sketches of similar sets may differ.

    What is expected at the least similarity, plus ``deviations`` standard deviations:
    chance decides which samples are equal, and which bits the others fall on.
    """
    samples, apart = BANDS * ROWS, 1 - percent / 100
    thinned = math.exp(-4 * samples * apart / SKETCH_BITS)
    by_samples = 4 * thinned**2 * samples * apart * (1 - apart)
    by_bits = SKETCH_BITS / 4 * (1 - thinned**2)
    return math.ceil(SKETCH_BITS / 2 * (1 - thinned) + deviations * math.sqrt(by_samples + by_bits))


def _members(docs: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Each row's ``doc_id``, ``row_hash``, ``n_shingles`` and group, NULL for those without words."""
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text",
                        F.xxhash64("doc_id", "text").alias("row_hash"))
    signed = stored(texts.mapInArrow(
        partial(_signatures, width=shingle_words),
        "doc_id bigint, row_hash bigint, n_shingles bigint, node bigint, "
        "bands array<bigint>, sketch array<bigint>"), "signatures")
    # Equal sets are one node, however many documents hold them.
    nodes = signed.where("node is not null").dropDuplicates(["node"])
    buckets = nodes.select("node", F.explode("bands").alias("bucket"))
    limit = most_differing_bits(percent)

    def plausible(one: Column, two: Column) -> Column:
        differing = [F.bit_count(one[k].bitwiseXOR(two[k])) for k in range(SAMPLE_LONGS + SET_LONGS)]
        of_samples, of_sets = differing[:SAMPLE_LONGS], differing[SAMPLE_LONGS:]
        size_one, size_two = one[SAMPLE_LONGS + SET_LONGS], two[SAMPLE_LONGS + SET_LONGS]
        # Sets that share p % of their union differ in at most (100 - p) / (100 + p) of both sizes.
        return ((F.least(size_one, size_two) * 100 >= F.greatest(size_one, size_two) * percent)
                & (sum(of_samples[1:], of_samples[0]) <= limit)
                & (sum(of_sets[1:], of_sets[0]) * (100 + percent) <= (size_one + size_two) * (100 - percent)))

    def confirmed(pairs: DataFrame) -> DataFrame:
        wanted = pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct()
        chosen = (signed.join(wanted, "node").groupBy("node")
                  .agg(F.min("row_hash").alias("row_hash")))
        # Each wanted set is made once, from one of the texts that hold it.
        held = (texts.join(chosen, "row_hash").select("node", "text")
                .mapInArrow(partial(_sets, width=shingle_words), "node bigint, shingles binary"))
        sets = stored(held.dropDuplicates(["node"]), "sets")
        return (pairs.join(sets.select(F.col("node").alias("a"), F.col("shingles").alias("set_a")), "a")
                .join(sets.select(F.col("node").alias("b"), F.col("shingles").alias("set_b")), "b")
                .mapInArrow(partial(_similar, percent=percent), "a bigint, b bigint"))

    groups = connected_in_buckets(shared_buckets(buckets), nodes.select("node", "sketch"), plausible, confirmed)
    return (signed.select("doc_id", "row_hash", "n_shingles", "node").join(groups, "node", "left")
            .withColumn("component", F.coalesce("component", "node")))


def near_copies(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets share ``percent`` of their union or more.

    ``docs`` has ``doc_id`` (an integer) and ``text``; other columns are not read.
    Returns one row for each row of ``docs``: ``doc_id``, ``n_shingles``,
    ``component_id`` (the smallest ``doc_id`` that links lead to, the own one
    included) and ``kept`` (whether that is the own one).

    Rows without words, or with a NULL text, link with nothing.  Rows that repeat
    a ``doc_id`` get a row each.  A NULL ``doc_id`` is never a group's smallest one
    unless all are NULL; then ``component_id`` is NULL and ``kept`` is true.
    """
    member = _members(docs, shingle_words, percent)
    first = (member.where("component is not null").groupBy("component")
             .agg(F.min("doc_id").alias("first_id")))
    return (member.join(first, "component", "left")
            .select("doc_id", "n_shingles",
                    F.when(F.col("component").isNull(), F.col("doc_id"))
                    .otherwise(F.col("first_id")).alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))


def without_near_copies(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with the same columns and one row of each group of near copies.

    The one with the smallest ``doc_id`` stays (NULL last); rows that share it are told
    apart by their texts, and of rows equal in both one stays.  Rows without words all stay.
    """
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_hash")
    rows = (_members(docs, shingle_words, percent).where("component is not null")
            .groupBy("component", place.alias("place")).agg(F.count(F.lit(1)).alias("n")))
    rows = stored(rows, "grouped-rows")
    first = rows.groupBy("component").agg(F.min("place").alias("first"))
    copies = stored(rows.join(first, "component").where("not (place <=> first) or n > 1")
                    .select("place.row_hash", F.col("place").eqNullSafe(F.col("first")).alias("stays")), "copies")
    hashed = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("doc"),
                         F.xxhash64(docs["doc_id"], docs["text"]).alias("row_hash"))
    single = hashed.join(copies, "row_hash", "left_anti")
    repeated = hashed.join(copies.where("stays"), "row_hash", "left_semi").dropDuplicates(["row_hash"])
    return single.union(repeated).select("doc.*")
