"""Column-wise text handling inside a task: blocks of texts as one byte buffer.

Tasks read Arrow batches and work on a block of texts at a time.  A block is
bounded by its bytes, so memory does not grow with the partition; one text is
never cut, so a single very long text makes a block of its own.
"""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Callable, Iterator
from functools import wraps

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 8 * 1024 * 1024

_LETTER = np.zeros(256, bool)
_LETTER[[*range(65, 91), *range(97, 123)]] = True
_GRAPH = np.zeros(256, bool)
_GRAPH[33:127] = True
_PUNCTUATION = _GRAPH.copy()
_PUNCTUATION[[*range(48, 58), *range(65, 91), *range(97, 123)]] = False


def release_memory() -> None:
    """Give the memory that a worker no longer uses back to the system.

    Workers wait for further tasks between the stages of a job and would keep it all the while.
    """
    for name in _powers:
        _powers[name] = np.ones(1, "u8")
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(0)


def releasing(task: Callable[..., Iterator]) -> Callable[..., Iterator]:
    """Let a task that works on batches release its worker's memory when it ends."""
    @wraps(task)
    def run(*args, **options) -> Iterator:
        yield from task(*args, **options)
        release_memory()

    return run


def text_blocks(batches: Iterator[pa.RecordBatch], column: str = "text",
                block_bytes: int = BLOCK_BYTES) -> Iterator[pa.Table]:
    """Regroup record batches into tables holding about ``block_bytes`` of text each.

    NULL texts stay NULL.  Rows are neither dropped nor reordered.
    """
    held, size = [], 0
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(
            zero_copy_only=False).astype("i8")
        start = 0
        ends = np.cumsum(lengths)
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = int(np.searchsorted(ends, before + block_bytes - size, side="right"))
            stop = min(batch.num_rows, max(stop, start + (0 if held else 1)))
            if stop > start:
                held.append(batch.slice(start, stop - start))
                size += int(ends[stop - 1] - before)
            if stop < batch.num_rows:
                yield pa.Table.from_batches(held)
                held, size = [], 0
            start = stop
    if held:
        yield pa.Table.from_batches(held)


def text_bytes(texts: pa.ChunkedArray | pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts of a block as one UTF-8 buffer, with ``len(texts) + 1`` offsets.

    A NULL text takes no bytes.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
        if isinstance(texts, pa.ChunkedArray):
            texts = pa.concat_arrays(texts.chunks) if texts.num_chunks else pa.array([], pa.string())
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    offsets = np.frombuffer(texts.buffers()[1], "i8")[texts.offset:texts.offset + len(texts) + 1] \
        if len(texts) else np.zeros(1, "i8")
    data = texts.buffers()[2] if len(texts) else None
    if data is None or data.size == 0:
        return np.zeros(0, "u1"), offsets - offsets[0]
    return np.frombuffer(data, "u1")[offsets[0]:offsets[-1]], offsets - offsets[0]


def independent_pieces(data: np.ndarray, offsets: np.ndarray,
                       whole: tuple[bytes, ...] = ()) -> np.ndarray:
    """Offsets that cut texts only where a word-level tokenizer starts a new word anyway.

    Cuts fall before a single space between two visible characters and between a
    letter and the ASCII punctuation after it.  No word of the usual split
    patterns (letters, numbers, other signs, each with an optional space before
    it, and white space) reaches across such a place, so encoding the pieces and
    joining their ids gives the ids of the whole text.  Other places are left
    uncut; so are all places inside the strings of ``whole`` (special tokens).
    """
    n = len(data)
    cut = np.zeros(n + 1, bool)
    if n > 2:
        # The last byte of a visible character: ASCII, or a two-byte character
        # other than those of lead byte C2, which hold white space.
        visible_end = _GRAPH[data]
        visible_end[1:] |= (data[1:] >= 0x80) & (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
        # The first byte of a visible character; C2, E1, E2 and E3 may lead white space.
        lead = _GRAPH[data] | ((data >= 0xC3) & (data != 0xE1) & (data != 0xE2) & (data != 0xE3))
        cut[1:n - 1] = visible_end[:-2] & (data[1:-1] == 32) & lead[2:]
        letter_end = _LETTER[data]
        letter_end[1:] |= ((data[:-1] == 0xC3) & (data[1:] >= 0x80)
                           & (data[1:] != 0x97) & (data[1:] != 0xB7))
        cut[1:n] |= letter_end[:-1] & _PUNCTUATION[data[1:]]
        if whole:
            text = data.tobytes()
            for special in whole:
                at = text.find(special) if special else -1
                while at >= 0:
                    cut[at + 1:at + len(special)] = False
                    at = text.find(special, at + len(special))
    cut[offsets] = True
    return np.flatnonzero(cut)


def distinct_pieces(data: np.ndarray, cuts: np.ndarray) -> tuple[list[str], np.ndarray]:
    """The distinct pieces between ``cuts`` and, for each piece, its number among them."""
    if len(cuts) < 2:
        return [], np.zeros(0, "i8")
    pieces = pa.LargeStringArray.from_buffers(len(cuts) - 1, pa.py_buffer(cuts.astype("i8")),
                                              pa.py_buffer(np.ascontiguousarray(data)))
    coded = pieces.dictionary_encode()
    return coded.dictionary.to_pylist(), coded.indices.to_numpy().astype("i8")


LOWER = np.arange(256, dtype="u1")
LOWER[65:91] += 32

_FACTOR = 0x9E3779B97F4A7C15
_powers = {"up": np.ones(1, "u8"), "down": np.ones(1, "u8")}


def _factor_powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0 to n of an odd factor and of its inverse, modulo 2**64."""
    if len(_powers["up"]) <= n:
        for name, factor in (("up", _FACTOR), ("down", pow(_FACTOR, -1, 2**64))):
            steps = np.full(n + 1, factor, "u8")
            steps[0] = 1
            _powers[name] = np.cumprod(steps, dtype="u8")
    return _powers["up"], _powers["down"]


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    h = h ^ (h >> np.uint64(32))
    for _ in range(2):
        h *= np.uint64(0xD6E8FEB86659FD93)
        h ^= h >> np.uint64(32)
    return h


def word_hashes(data: np.ndarray, offsets: np.ndarray,
                separator: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """64-bit hashes of all words, each word's first byte, and each text's first word.

    Words are the runs of bytes for which the 256-entry table ``separator`` is
    false; they end at the end of their text.  Equal words hash equally wherever
    they stand.  The last array has one more entry than there are texts.
    """
    if not len(data):
        return np.zeros(0, "u8"), np.zeros(0, "i8"), np.zeros(len(offsets), "i8")
    apart = separator[data]
    first = ~apart
    first[1:] &= apart[:-1]
    edges = offsets[:-1][offsets[:-1] < len(data)]
    first[edges] = ~apart[edges]
    begin = np.flatnonzero(first)
    texts = np.searchsorted(begin, offsets)
    if not len(begin):
        return np.zeros(0, "u8"), begin, texts
    up, down = _factor_powers(len(data))
    terms = (data.astype("u8") + np.uint64(1)) * up[:len(data)]
    terms[apart] = 0
    return mixed(np.add.reduceat(terms, begin) * down[begin]), begin, texts


def in_sequence(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hashes of every ``width`` neighbours, in order; ``width - 1`` fewer than ``hashes``."""
    n = len(hashes) - width + 1
    if n <= 0:
        return np.zeros(0, "u8")
    out = np.full(n, width, "u8")
    for k in range(width):
        out = out * np.uint64(_FACTOR) + hashes[k:k + n]
    return mixed(out)


def gather_ragged(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``values[s:s + n]`` for each pair of ``starts`` and ``lengths``."""
    total = int(lengths.sum())
    kind = "i4" if max(total, len(values)) < 2**31 else "i8"
    ends = np.cumsum(lengths)
    at = np.repeat((starts - (ends - lengths)).astype(kind), lengths)
    at += np.arange(total, dtype=kind)
    return values[at]


def ragged_binary(values: np.ndarray, ends: np.ndarray) -> pa.Array:
    """One binary value for each run of ``values``; run k ends before ``ends[k]``."""
    width = values.dtype.itemsize
    offsets = np.concatenate([[0], ends]).astype("i8") * width
    return pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), len(ends),
        [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))]).cast(pa.binary())


def texts_in_pieces(texts: pa.ChunkedArray, whole: tuple[bytes, ...] = ()
                    ) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Distinct pieces of a block's texts, the number of each piece, and each text's last one.

    See :func:`independent_pieces`; text k ends before piece ``ends[k]``.
    """
    data, offsets = text_bytes(texts)
    cuts = independent_pieces(data, offsets, whole)
    pieces, codes = distinct_pieces(data, cuts)
    return pieces, codes, np.searchsorted(cuts, offsets[1:])
