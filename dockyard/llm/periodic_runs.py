"""Runs within a text: stretches of words that repeat themselves with a period.

Within a run of period q, each word equals the one q places on.  A run that is long
enough thus holds two overlapping copies of itself, and any sequence of k words in it
comes again q places later.  So sequences of k words are indexed, and each one that
recurs in its text is a seed: two places and the lag between them.  A seed is extended
both ways as far as the words agree.  A table of how far each lag is covered skips the
seeds that an earlier extension has taken in, so a long run is walked through once.

Periods are looked for in classes.  For those from p on, k is the least overlap that such
a run must have, and the class ends at period k.  As k is no less than the period, a
sequence can't recur sooner than after one whole period: its next occurrence is enough,
and a word repeated a million times gives a million seeds, not all their pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from dockyard.llm.near_copies import WHITE_SPACE
from dockyard.llm.textblocks import gather_ragged, mixed, ragged_binary, releasing, text_blocks, text_bytes

BLOCK = 2 * 1024 * 1024

RUN = "struct<start:bigint,length:bigint,period:bigint>"

# Sequences are compared by two remainders; seeds are confirmed word by word.
PRIMES = (2147483647, 2147483629)
BASES = (1103515245, 1664525)


def period_classes(longest: int, exponent: int, least_words: int) -> Iterator[tuple[int, int]]:
    """First period and sequence length k of each class; its last period is k."""
    first = 1
    while max(least_words, exponent * first) <= longest:
        overlap = min(max(least_words, exponent * q) - q for q in range(first, first + least_words))
        yield first, overlap
        first = overlap + 1


def _powers(base: int, n: int, prime: int) -> np.ndarray:
    """Powers 0 to n - 1 of ``base`` modulo ``prime``."""
    held = np.ones(1, "i8")
    while len(held) < n:
        held = np.concatenate([held, held * pow(base, len(held), prime) % prime])
    return held[:n]


class _Sequences:
    """Keys of all sequences of one length, from running sums over a block's words."""

    def __init__(self, words: np.ndarray):
        self.parts = []
        for base, prime in zip(BASES, PRIMES):
            sums = np.cumsum((words.astype("i8") + 1) * _powers(base, len(words), prime) % prime)
            self.parts.append((prime, np.append(0, sums), _powers(pow(base, -1, prime), len(words), prime)))

    def keys(self, places: np.ndarray, width: int) -> np.ndarray:
        high, low = ((sums[places + width] - sums[places]) % prime * back[places] % prime
                     for prime, sums, back in self.parts)
        return (high.astype("u8") << np.uint64(31)) | low.astype("u8")


def _agreeing(one: np.ndarray, two: np.ndarray) -> int:
    """How many first values of two arrays of one length agree."""
    at, step = 0, 64
    while at < len(one):
        same = one[at:at + step] == two[at:at + step]
        if not same.all():
            return at + int(same.argmin())
        at, step = at + step, 2 * step
    return len(one)


def find_runs(words: np.ndarray, firsts: np.ndarray, exponent: int = 4, least_words: int = 6) -> np.ndarray:
    """All runs of ``exponent`` periods and ``least_words`` words or more.

    ``words`` holds a number for each word of all texts, text k's from ``firsts[k]`` to
    ``firsts[k + 1]``.  Returns rows of text, start (within the text), length and period,
    in that order.
    """
    lengths = np.diff(firsts)
    text_of = np.repeat(np.arange(len(lengths)), lengths)
    left = np.repeat(firsts[1:], lengths) - np.arange(len(words))  # words from here to the text's end
    found, sequences = [], None
    for first, width in period_classes(int(lengths.max(initial=0)), exponent, least_words):
        sequences = sequences or _Sequences(words)
        least = max(least_words, exponent * first)
        places = np.flatnonzero((left >= width) & (lengths >= least)[text_of])
        keys = sequences.keys(places, width) ^ mixed(text_of[places].astype("u8"))
        # Most sequences occur once; a small table of counts leaves them out before the sort.
        slots = (keys % np.uint64(4 * len(places) + 1)).astype("i8")
        again = np.bincount(slots, minlength=1)[slots] > 1
        places, keys = places[again], keys[again]
        order = np.argsort(keys, kind="stable")
        places, keys = places[order], keys[order]
        lags = np.diff(places)
        seed = (keys[1:] == keys[:-1]) & (lags >= first) & (lags <= width) & (
            text_of[places[1:]] == text_of[places[:-1]])
        places, lags = places[:-1][seed], lags[seed]
        order = np.lexsort((places, lags))
        places, lags = places[order], lags[order]
        covered, at = {}, 0  # by lag, the place up to which the words are known to agree
        while at < len(places):
            place, lag = int(places[at]), int(lags[at])
            begin, end = int(firsts[text_of[place]]), int(firsts[text_of[place] + 1])
            back = _agreeing(words[begin:place][::-1], words[begin + lag:place + lag][::-1])
            ahead = _agreeing(words[place:end - lag], words[place + lag:end])
            covered[lag] = place + max(ahead, 1)
            if back + ahead + lag >= max(least_words, exponent * lag):
                found.append((text_of[place], place - back - begin, back + ahead + lag, lag))
            # On to the first seed of this lag that is not covered, or else to the next lag.
            stop = int(np.searchsorted(lags, lag, side="right"))
            at += int(np.searchsorted(places[at:stop], covered[lag]))
    runs = np.array(found, "i8").reshape(-1, 4)
    return runs[np.lexsort((runs[:, 3], runs[:, 1], runs[:, 0]))]


def words_in(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each word's first byte and length, and each text's first word (one more than texts)."""
    inside = np.append(~WHITE_SPACE[data], False)
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    begin = np.flatnonzero(inside[:-1] & (edge[:-1] | np.append(True, ~inside[:-2])[:len(data)]))
    end = np.flatnonzero(inside[:-1] & (edge[1:] | ~inside[1:])) + 1
    return begin, end - begin, np.searchsorted(begin, offsets)


def _joined(data: np.ndarray, begin: np.ndarray, sizes: np.ndarray, kept: np.ndarray,
            firsts: np.ndarray) -> pa.Array:
    """Each text's kept words with one space between them."""
    words = np.flatnonzero(kept)
    ends = np.searchsorted(words, firsts[1:])  # of each text among the kept words
    last = np.zeros(len(words), bool)
    last[ends[ends > np.append(0, ends[:-1])] - 1] = True
    lengths = sizes[words] + ~last
    out = gather_ragged(np.append(data, np.uint8(32)), begin[words], lengths)
    upto = np.cumsum(lengths)
    out[upto[~last] - 1] = 32
    return ragged_binary(out, np.append(0, upto)[ends]).cast(pa.string())


@releasing
def _runs(batches: Iterator[pa.RecordBatch], exponent: int, least_words: int) -> Iterator[pa.RecordBatch]:
    for block in text_blocks(batches, block_bytes=BLOCK):
        data, offsets = text_bytes(block["text"])
        begin, sizes, firsts = words_in(data, offsets)
        letters = gather_ragged(data, begin, sizes)
        # Equal words, and no others, get equal numbers.
        words = (ragged_binary(letters, np.cumsum(sizes)).dictionary_encode().indices.to_numpy()
                 if len(begin) else np.zeros(0, "i4"))
        runs = find_runs(words, firsts, exponent, least_words)
        change = np.zeros(len(words) + 1, "i8")
        start = firsts[runs[:, 0]] + runs[:, 1]
        np.add.at(change, start + runs[:, 3], 1)
        np.add.at(change, start + runs[:, 2], -1)
        kept = np.cumsum(change[:-1]) == 0
        rows = pa.StructArray.from_arrays([pa.array(runs[:, k]) for k in (1, 2, 3)], ["start", "length", "period"])
        ends = np.searchsorted(runs[:, 0], np.arange(block.num_rows + 1))
        yield pa.RecordBatch.from_arrays(
            [block["doc_id"].combine_chunks(), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), rows),
             _joined(data, begin, sizes, kept, firsts)], ["doc_id", "runs", "collapsed"])


def periodic_runs(docs: DataFrame, exponent: int = 4, least_words: int = 6) -> DataFrame:
    """Find the runs of every text, and take their repeats out.

    ``docs`` has ``doc_id`` and ``text``; other columns are not read.  Words are what white
    space separates, compared exactly.  A run is a stretch whose words repeat with a period,
    its least one; it holds ``exponent`` periods (3 or more) and ``least_words`` words at
    least and ends where a further word would break the period.  Runs may overlap.

    Returns one row for each row of ``docs``: ``doc_id``; ``runs``, an array of start (word
    number from 0), length and period, by start, then period; and ``collapsed``, the text's
    words with one space between them, less those that stand in a run after its first
    period.  A text that is NULL or has no words has no runs, and its ``collapsed`` is empty.
    """
    if exponent < 3 or least_words < 2:
        raise ValueError("exponent must be 3 or more, and least_words 2 or more")
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        partial(_runs, exponent=exponent, least_words=least_words),
        f"doc_id {kind}, runs array<{RUN}>, collapsed string")
