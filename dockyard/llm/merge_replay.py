"""Byte-level BPE over a corpus: every merge replayed in rank order on all words at once.

A task takes a block of texts, splits them into words and lays the bytes of all
distinct words side by side.  An inverted index lists, for each merge, the places
where its pair stands.  Merges are then applied by rank, the least first; each
one changes all its places together and looks up new pairs only next to them.
The result equals encoding each word by itself.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Iterator
from functools import lru_cache, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from dockyard.llm.textblocks import gather_ragged, ragged_binary, releasing, text_blocks, texts_in_pieces

NEVER = 2**31 - 1


class Ranks(NamedTuple):
    """A rank file: its tokens, and what each pair of tokens merges to."""

    tokens: dict[bytes, int]
    by_id: dict[int, bytes]
    pairs: np.ndarray  # left * 2**31 + right, ascending
    merged: np.ndarray
    hasty: np.ndarray  # by token: whether a merge that contains it ranks before it


@lru_cache(maxsize=2)
def load_ranks(path: str) -> Ranks:
    """Read ``token rank`` lines with the token in base 64."""
    with open(path, "rb") as file:
        tokens = {base64.b64decode(token): int(rank)
                  for token, rank in (line.split() for line in file if line.strip())}
    found = [(tokens[token[:i]], tokens[token[i:]], rank) for token, rank in tokens.items()
             for i in range(1, len(token)) if token[:i] in tokens and token[i:] in tokens]
    left, right, merged = np.array(found, "i8").reshape(-1, 3).T
    keys = (left << 31) | right
    order = np.argsort(keys)
    hasty = np.zeros(max(tokens.values()) + 1, bool)
    hasty[left[merged < left]] = True
    hasty[right[merged < right]] = True
    return Ranks(tokens, {rank: token for token, rank in tokens.items()},
                 keys[order], merged[order], hasty)


def replay(words: list[bytes], ranks: Ranks) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all words, one after the other, and how many each word has."""
    lengths = np.fromiter(map(len, words), "i4", len(words))
    single = np.full(256, -1, "i4")
    for byte in range(256):
        single[byte] = ranks.tokens[bytes([byte])]
    n = int(lengths.sum())
    # The place n stands for the end of a word; its token is in no pair.
    token = np.append(single[np.frombuffer(b"".join(words), "u1")], np.int32(-1))
    word = np.repeat(np.arange(len(words), dtype="i4"), lengths)
    ends = np.cumsum(lengths)
    after, before = np.arange(1, n + 2, dtype="i4"), np.arange(-1, n, dtype="i4")
    after[ends - 1] = n
    before[(ends - lengths)[lengths > 0]] = n

    def merge_at(places: np.ndarray) -> np.ndarray:
        keys = (token[places].astype("i8") << 31) | token[after[places]]
        at = np.minimum(np.searchsorted(ranks.pairs, keys), len(ranks.pairs) - 1)
        return np.where((ranks.pairs[at] == keys) & (token[after[places]] >= 0), ranks.merged[at], NEVER)

    merge = np.full(n + 1, NEVER, "i4")
    index: dict[int, list[np.ndarray]] = {}
    waiting: list[int] = []

    def note(places: np.ndarray) -> None:
        """Look up the merges at these places and enter them into the index."""
        found = merge_at(places)
        merge[places] = found
        possible = found != NEVER
        places, found = places[possible], found[possible]
        if not len(places):
            return
        order = np.argsort(found, kind="stable")
        places, found = places[order], found[order]
        cuts = [0, *(np.flatnonzero(found[1:] != found[:-1]) + 1).tolist(), len(found)]
        for a, b, rank in zip(cuts, cuts[1:], found[cuts[:-1]].tolist()):
            if rank in index:
                index[rank].append(places[a:b])
            else:
                index[rank] = [places[a:b]]
                heapq.heappush(waiting, rank)

    for at in range(0, n, 1_000_000):
        note(np.arange(at, min(n, at + 1_000_000), dtype="i4"))
    taken = np.zeros(n + 1, bool)
    while waiting:
        rank = heapq.heappop(waiting)
        listed = index.pop(rank)
        places = listed[0] if len(listed) == 1 else np.unique(np.concatenate(listed))
        places = places[merge[places] == rank]
        if not len(places):
            continue
        taken[places] = True
        one_by_one = ranks.hasty[rank] or taken[after[places]].any()
        taken[places] = False
        if one_by_one:
            # Places of a word overlap, or its next merge may rank before this one.
            of = word[places]
            first = np.append(True, of[1:] != of[:-1])
            if not first.all():
                index[rank] = [places[~first]]
                heapq.heappush(waiting, rank)
                places = places[first]
        gone = after[places]
        token[places] = rank
        token[gone] = -1
        merge[gone] = NEVER
        following = after[gone]
        after[places] = following
        before[following] = places
        previous = before[places]
        note(np.concatenate([places, previous[previous < n]]))
    left = np.flatnonzero(token[:n] >= 0)
    return token[left], np.bincount(word[left], minlength=len(words))


def encode_words(words: list[bytes], ranks: Ranks) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids of distinct words: all ids, and where each word's begin and how many they are."""
    known = np.array([ranks.tokens.get(w, -1) for w in words], "i8")
    open_ = np.flatnonzero(known < 0)
    ids, sizes = replay([words[i] for i in open_.tolist()], ranks)
    starts, lengths = np.arange(len(words)) + len(ids), np.ones(len(words), "i8")
    starts[open_], lengths[open_] = np.cumsum(sizes) - sizes, sizes
    return np.concatenate([ids, known]).astype("u4"), starts, lengths


def _encode(batches: Iterator[pa.RecordBatch], path: str, pattern: str) -> Iterator[pa.RecordBatch]:
    import regex

    ranks, split = load_ranks(path), regex.compile(pattern)
    for block in text_blocks(batches):
        pieces, codes, ends = texts_in_pieces(block["text"])
        numbers: dict[str, int] = {}
        of_piece = [[numbers.setdefault(w, len(numbers)) for w in split.findall(p)] for p in pieces]
        word_ids, starts, lengths = encode_words([w.encode() for w in numbers], ranks)
        sizes = np.fromiter(map(len, of_piece), "i8", len(of_piece))
        flat = np.fromiter((w for ws in of_piece for w in ws), "i8", int(sizes.sum()))
        piece_ids = gather_ragged(word_ids, starts[flat], lengths[flat])
        word_ends = np.concatenate([[0], np.cumsum(lengths[flat])])
        piece_ends = word_ends[np.cumsum(sizes)]
        piece_starts = np.concatenate([[0], piece_ends])[:-1]
        piece_sizes = piece_ends - piece_starts
        ids = gather_ragged(piece_ids, piece_starts[codes], piece_sizes[codes])
        text_ends = np.concatenate([[0], np.cumsum(piece_sizes[codes])])[ends]
        columns = [block[c].combine_chunks() for c in block.column_names if c != "text"]
        yield pa.RecordBatch.from_arrays(
            [*columns, pa.array(np.diff(text_ends, prepend=0)), ragged_binary(ids, text_ends)],
            [*(c for c in block.column_names if c != "text"), "n_tokens", "ids"])


def encode(docs: DataFrame, ranks_path: str, pattern: str) -> DataFrame:
    """Encode every text by the ranks of a file, each match of ``pattern`` by itself.

    ``docs`` has ``doc_id`` and ``text``; other columns are not read.  A NULL text
    counts as an empty one and gives no ids.  ``pattern`` must match every
    character once and treat letters, numbers, other signs and white space as the
    usual patterns of byte-level tokenizers do, with at most one space before a word.
    No string in a text counts as a special token.

    Returns one row for each row of ``docs``: ``doc_id``, ``n_tokens`` and ``ids``,
    which are unsigned 32-bit integers, least byte first, one after the other.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        partial(_encode, path=ranks_path, pattern=pattern), f"doc_id {kind}, n_tokens bigint, ids binary")


def _decode(batches: Iterator[pa.RecordBatch], path: str) -> Iterator[pa.RecordBatch]:
    token = load_ranks(path).by_id.__getitem__
    for batch in batches:
        for at in range(0, batch.num_rows, 1000):
            part = batch.slice(at, 1000)
            texts = [None if ids is None else b"".join(map(token, np.frombuffer(ids, "<u4").tolist()))
                     for ids in part.column("ids").to_pylist()]
            yield part.append_column("decoded", pa.array(texts, pa.binary()))


def decode(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """Add ``decoded``, the bytes that the binary column ``ids`` stands for."""
    from pyspark.sql import types as T

    schema = T.StructType([*encoded.schema.fields, T.StructField("decoded", T.BinaryType())])
    return encoded.mapInArrow(partial(_decode, path=ranks_path), schema)


@releasing
def _round_trip(batches: Iterator[pa.RecordBatch], path: str, pattern: str) -> Iterator[pa.RecordBatch]:
    return _decode(_encode(batches, path, pattern), path)


def round_trip(docs: DataFrame, ranks_path: str, pattern: str) -> DataFrame:
    """What :func:`encode` returns, with ``decoded``, the bytes that the ids stand for.

    Both ways run in one Python worker, which takes half the memory of two.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        partial(_round_trip, path=ranks_path, pattern=pattern),
        f"doc_id {kind}, n_tokens bigint, ids binary, decoded binary")
