"""Lines that repeat across documents, exactly or with small differences.

Lines are compared by their words in lower case.  A SimHash adds up a random pattern of bits
for each word and keeps the sign of every sum, so lines of mostly the same words have mostly
the same signs.  Here it is made in blocks, each from its own random choice of a line's
words.  An edit changes only the blocks that chose its word, and each block chooses so few
that all allowed edits together seldom touch every one: two similar lines then have a whole
block in common, and they meet there.  Such candidates are confirmed by the edit distance of
their word sequences.  Of each connected group of lines the first occurrence stays, by
``doc_id`` and place.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockyard.llm.buckets import connected_in_buckets, shared_buckets
from dockyard.llm.near_copies import WHITE_SPACE
from dockyard.llm.storage import stored
from dockyard.llm.textblocks import (
    LOWER,
    gather_ragged,
    mixed,
    ragged_binary,
    releasing,
    text_blocks,
    text_bytes,
    word_hashes,
)

# Longs of the bitmap that holds, for each bit, whether an odd number of a line's words falls on it.
PARITY_LONGS = 4
# A SimHash has this many blocks of 64 bits.  Of lines with as many changed words as allowed,
# 97 in 100 have a block in common; with fewer changes nearly all do.
BLOCKS = 8
# Blocks of fewer words are left out: many unlike lines would have them in common.
LEAST_WORDS = 4
# How many changed words, of as many as may change, a block holds on average.
CHANGED = 1.3
# Lines whose lengths differ by less than this factor choose their words alike.
CLASS = 1.4

# Each bit of a byte as a byte of its own.
_SPREAD = np.packbits(np.eye(8, dtype="u1")[:, ::-1], axis=1).ravel()  # single bits, least first
_SPREAD = ((np.arange(256, dtype="u1")[:, None] & _SPREAD) > 0).astype("u1").view("u8").ravel()


def _line_words(texts: pa.ChunkedArray):
    """Word hashes of a block, where each line begins among them, and whose line it is."""
    data, offsets = text_bytes(texts)
    words, begin, firsts = word_hashes(LOWER[data], offsets, WHITE_SPACE)
    breaks = np.flatnonzero(data == 10)
    text_of = np.searchsorted(offsets, begin, side="right") - 1
    line_of = np.searchsorted(breaks, begin)
    new = np.ones(len(begin), bool)
    new[1:] = (text_of[1:] != text_of[:-1]) | (line_of[1:] != line_of[:-1])
    starts = np.flatnonzero(new)
    numbers = line_of[starts] - np.searchsorted(breaks, offsets[text_of[starts]])
    return words, starts, text_of[starts], numbers


def _line_hashes(words: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """One 64-bit value for each line's sequence of words."""
    if not len(starts):
        return np.zeros(0, "i8")
    place = np.arange(len(words)) - np.repeat(starts, np.diff(starts, append=len(words)))
    return mixed(np.add.reduceat(mixed(words + mixed(place.astype("u8"))), starts)).view("i8")


def _parities(words: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A row of longs for each line: the parity bitmap of its words."""
    if not len(starts):
        return np.zeros((0, PARITY_LONGS), "i8")
    places = mixed(words)
    bits, longs = np.uint64(1) << (places & np.uint64(63)), (places >> np.uint64(6)) % np.uint64(PARITY_LONGS)
    return np.stack([np.bitwise_xor.reduceat(np.where(longs == k, bits, np.uint64(0)), starts)
                     for k in range(PARITY_LONGS)], axis=1).view("i8")


def most_edits(lengths: np.ndarray, similarity: float) -> np.ndarray:
    """Edits that may part lines of these lengths from a similar one, which may be longer."""
    return (((1 - similarity) * lengths + 1e-9) / similarity).astype("i8")


def _signs(words: np.ndarray, first: np.ndarray) -> np.ndarray:
    """64 bits for each group of words: whether most of them have the bit in their pattern."""
    sizes = np.diff(first, append=len(words))
    # Eight counts are added at a time, as the bytes of one integer.
    counts = np.add.reduceat(_SPREAD[mixed(words).view("u1").reshape(-1, 8)], first, axis=0)
    return np.packbits(counts.view("u1").reshape(len(first), 64) * np.int64(2) > sizes[:, None], axis=1).view("u8").ravel()


def simhash_blocks(words: np.ndarray, starts: np.ndarray, similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """Lines, in order, and the values of their SimHash blocks.

    The share of words that a block chooses depends on how many may change, and so on the
    line's class of length.  A line whose shortest similar line is in a lower class has blocks
    for that one too.  Lines too short for any edit have none.
    """
    lengths = np.diff(starts, append=len(words))
    shortest = np.ceil(lengths * similarity - 1e-9)
    of_line, of_shortest = (np.floor(np.log(np.maximum(n, 1)) / np.log(CLASS)).astype("i8") for n in (lengths, shortest))
    editable = most_edits(lengths, similarity) > 0
    lines, values = [np.zeros(0, "i8")], [np.zeros(0, "u8")]
    # Each word of a line counts once, or the bars of a table would decide most signs.
    # They are sorted by line and as many bits of the word as fit beside its number.
    line_of, bits = np.repeat(np.arange(len(starts)), lengths), np.uint64(max(len(starts).bit_length(), 1))
    order = np.argsort(line_of.astype("u8") << (np.uint64(64) - bits) | words >> bits)
    words, line_of = words[order], line_of[order]
    once = np.append(True, (words[1:] != words[:-1]) | (line_of[1:] != line_of[:-1]))[:len(words)]
    words, line_of = words[once], line_of[once]
    for classes, wanted in ((of_line, editable), (of_shortest, editable & (of_shortest < of_line))):
        edits = np.maximum(most_edits(CLASS ** (classes + 1.0), similarity), 1)
        share = (np.minimum(CHANGED / (2 * edits), 0.5) * 2**32).astype("u8")
        own = np.flatnonzero(wanted[line_of])
        line = line_of[own]
        held, limit = mixed(words[own]), share[line]
        for block in range(BLOCKS):
            chosen = np.flatnonzero((mixed(held + np.uint64(block + 1)) >> np.uint64(32)) < limit)
            if not len(chosen):
                continue
            of = line[chosen]
            first = np.flatnonzero(np.append(True, of[1:] != of[:-1]))
            enough = np.diff(first, append=len(of)) >= LEAST_WORDS
            place = mixed((classes[of[first]] * BLOCKS + block).astype("u8"))
            lines.append(of[first][enough])
            values.append(mixed(_signs(held[chosen], first) + place)[enough])
    lines, values = np.concatenate(lines), np.concatenate(values)
    order = np.argsort(lines, kind="stable")
    return lines[order], values[order].view("i8")


def _chosen_lines(words: np.ndarray, starts: np.ndarray, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The words of the ``chosen`` lines alone, and where each of these begins among them."""
    lengths = np.diff(starts, append=len(words))[chosen]
    return gather_ragged(words, starts[chosen], lengths), np.cumsum(lengths) - lengths


@releasing
def _lines(batches: Iterator[pa.RecordBatch], similarity: float) -> Iterator[pa.RecordBatch]:
    """A row for each line; of equal lines in a block of texts only the first has ``sketch`` and ``blocks``."""
    for block in text_blocks(batches, block_bytes=2 * 1024 * 1024):
        words, starts, text_of, numbers = _line_words(block["text"])
        nodes, rows = _line_hashes(words, starts), pa.array(text_of)
        firsts = np.sort(np.unique(nodes, return_index=True)[1])
        words, starts = _chosen_lines(words, starts, firsts)
        n, repeats = len(firsts), np.ones(len(nodes), bool)
        repeats[firsts] = False
        own = pa.array(np.cumsum(~repeats) - 1, mask=repeats)
        lines, blocks = simhash_blocks(words, starts, similarity)
        sketches = np.column_stack([_parities(words, starts), np.diff(starts, append=len(words))])
        yield pa.RecordBatch.from_arrays(
            [block["doc_id"].combine_chunks().take(rows), block["row_hash"].combine_chunks().take(rows),
             pa.array(numbers.astype("i4")), pa.array(nodes),
             pa.ListArray.from_arrays(pa.array(np.arange(n + 1, dtype="i4") * (PARITY_LONGS + 1)),
                                      pa.array(sketches.astype("i8").ravel())).take(own),
             pa.ListArray.from_arrays(pa.array(np.searchsorted(lines, np.arange(n + 1)).astype("i4")),
                                      pa.array(blocks)).take(own)],
            ["doc_id", "row_hash", "line", "node", "sketch", "blocks"])


@releasing
def _line_sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The word sequences of the lines in ``wanted``, each once for a block of texts."""
    for block in text_blocks(batches, block_bytes=2 * 1024 * 1024):
        words, starts, _, _ = _line_words(block["text"])
        nodes, firsts = np.unique(_line_hashes(words, starts), return_index=True)
        wanted = np.isin(nodes, block["wanted"].combine_chunks().flatten().to_numpy())
        words, starts = _chosen_lines(words, starts, firsts[wanted])
        yield pa.RecordBatch.from_arrays(
            [pa.array(nodes[wanted]), ragged_binary(words, np.append(starts, len(words))[1:])], ["node", "sequence"])


def within_distance(one: np.ndarray, two: np.ndarray, most: int) -> bool:
    """Whether at most ``most`` words inserted, removed or replaced turn one into two."""
    if abs(len(one) - len(two)) > most:
        return False
    n = min(len(one), len(two))
    same = one[:n] == two[:n]
    head = n if same.all() else int(same.argmin())
    one, two = one[head:], two[head:]
    n = min(len(one), len(two))
    if n:
        same = one[::-1][:n] == two[::-1][:n]
        tail = n if same.all() else int(same.argmin())
        one, two = one[:len(one) - tail], two[:len(two) - tail]
    if min(len(one), len(two)) == 0 or max(len(one), len(two)) <= most:
        return max(len(one), len(two)) <= most
    # Along a column of the distance table neighbours differ by one at most, so two
    # integers hold it: the places where it rises and those where it falls.
    places: dict[int, int] = {}
    for i, word in enumerate(one.tolist()):
        places[word] = places.get(word, 0) | 1 << i
    whole, last = (1 << len(one)) - 1, 1 << len(one) - 1
    rises, falls, distance = whole, 0, len(one)
    for left, word in zip(range(len(two) - 1, -1, -1), two.tolist()):
        same = places.get(word, 0)
        across = ((same & rises) + rises ^ rises) | same
        up, down = falls | whole & ~(across | rises), rises & across
        distance += bool(up & last) - bool(down & last)
        if distance - left > most:
            return False
        up, down, same = up << 1 | 1, down << 1, same | falls
        rises, falls = (down | ~(same | up)) & whole, up & same & whole
    return distance <= most


@releasing
def _near(batches: Iterator[pa.RecordBatch], similarity: float) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keep = []
        for x, y in zip(batch.column("x"), batch.column("y")):
            one, two = np.frombuffer(x.as_py(), "u8"), np.frombuffer(y.as_py(), "u8")
            most = int((1 - similarity) * max(len(one), len(two)) + 1e-9)
            keep.append(within_distance(one, two, most))
        yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


def repeated_lines(docs: DataFrame, similarity: float = 0.9) -> DataFrame:
    """The lines of each document that repeat an earlier line of any document.

    Lines repeat if their edit distance in words is at most ``1 - similarity`` of the
    longer one, or if a chain of such lines connects them.  About 4 in 100 pairs with as many
    edits as that are missed, unless other lines connect them; with a ``similarity`` below 0.9
    more are, up to 4 in 10 short lines at 0.8.  Lines without words
    never repeat.  The first occurrence by ``doc_id`` (NULL last) and line stays.

    Returns ``row_hash`` (``xxhash64`` of ``doc_id`` and ``text``) and ``repeated``,
    the numbers of the lines from 0; documents without any are left out.  Rows
    equal in ``doc_id`` and ``text`` count as one document.
    """
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text",
                        F.xxhash64("doc_id", "text").alias("row_hash"))
    lines = stored(texts.mapInArrow(
        partial(_lines, similarity=similarity), "doc_id bigint, row_hash bigint, line int, node bigint, "
        "sketch array<bigint>, blocks array<bigint>"), "lines")
    sketched = lines.where("sketch is not null")
    members = shared_buckets(sketched.select("node", F.explode("blocks").alias("bucket")))
    # A line that stands in several blocks of texts is in its buckets as often.
    members = stored(members.distinct(), "distinct-members")
    # Most lines meet no other one.  Only the rest is looked at from here on, and their texts are read once.
    met = stored(sketched.join(members.select("node").distinct(), "node").groupBy("node")
                 .agg(F.first("sketch").alias("sketch"), F.min("row_hash").alias("row_hash")), "met-lines")
    wanted = met.groupBy("row_hash").agg(F.collect_list("node").alias("wanted"))
    sequences = (texts.join(wanted, "row_hash").select("text", "wanted")
                 .mapInArrow(_line_sequences, "node bigint, sequence binary"))
    sequences = stored(sequences.dropDuplicates(["node"]), "sequences")

    def plausible(one: Column, two: Column) -> Column:
        size_one, size_two = one[PARITY_LONGS], two[PARITY_LONGS]
        most = F.floor(F.greatest(size_one, size_two) * (1 - similarity) + 1e-9)
        differing = [F.bit_count(one[k].bitwiseXOR(two[k])) for k in range(PARITY_LONGS)]
        # An edit takes one word away, or adds one, or both: it changes two bits at most.
        return (F.abs(size_one - size_two) <= most) & (sum(differing[1:], differing[0]) <= 2 * most)

    def confirmed(pairs: DataFrame) -> DataFrame:
        one = sequences.select(F.col("node").alias("a"), F.col("sequence").alias("x"))
        two = sequences.select(F.col("node").alias("b"), F.col("sequence").alias("y"))
        return (pairs.join(one, "a").join(two, "b")
                .mapInArrow(partial(_near, similarity=similarity), "a bigint, b bigint"))

    groups = connected_in_buckets(members, met.select("node", "sketch"), plausible, confirmed, more_centres=1)
    place = F.struct(F.coalesce("doc_id", F.lit(2**63 - 1)).alias("doc"), F.col("row_hash").alias("row"),
                     F.col("line").alias("line"))
    # Most lines stand in one place and are like no other one; they go before the groups are put together.
    several = (lines.groupBy("node").agg(F.count(F.lit(1)).alias("n"), F.min(place).alias("first"))
               .join(groups, "node", "left").where("n > 1 or component is not null")
               .select("node", F.coalesce("component", "node").alias("component"), "first"))
    several = stored(several, "repeated-lines")
    first = several.groupBy("component").agg(F.min("first").alias("first"))
    first = stored(several.select("node", "component").join(first, "component").select("node", "first"), "first-places")
    return (lines.join(first, "node").where(place != F.col("first"))
            .groupBy("row_hash").agg(F.collect_set("line").alias("repeated")))


def with_repeated_lines(docs: DataFrame, similarity: float = 0.9) -> DataFrame:
    """All rows of ``docs`` as a struct ``doc``, with ``repeated``, an array of line numbers.

    See :func:`repeated_lines`.  The array is empty where nothing repeats.
    """
    repeated = repeated_lines(docs, similarity)
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("doc"),
                       F.xxhash64(docs["doc_id"], docs["text"]).alias("row_hash"))
    return (rows.join(repeated, "row_hash", "left")
            .select("doc", F.coalesce("repeated", F.array().cast("array<int>")).alias("repeated")))


def without_lines(text: Column, numbers: Column) -> Column:
    """``text`` without the lines of the given numbers; unchanged if there are none."""
    left = F.filter(F.split(text, "\n", -1), lambda _, i: ~F.array_contains(numbers, i))
    return F.when(F.size(numbers) > 0, F.array_join(left, "\n")).otherwise(text)


def without_repeated_lines(docs: DataFrame, similarity: float = 0.9) -> DataFrame:
    """``docs`` with the same columns and each repeated line taken out of ``text``.

    A document of which only blank lines would remain is left out: all it said
    stands elsewhere.  Documents that had no words before stay as they are.
    """
    marked = with_repeated_lines(docs, similarity)
    cleaned = marked.select(
        F.col("doc").withField("text", without_lines(F.col("doc.text"), F.col("repeated"))).alias("doc"),
        "repeated")
    return (cleaned.where((F.size("repeated") == 0) | F.col("doc.text").rlike(r"[^ \t\r\n\f\x0B]"))
            .select("doc.*"))
