"""How two tokenizers cut the same texts, and which of their tokens go together.

A byte-level and a piece tokenizer encode each text.  Where tokens of both end at the same
byte, they are linked, and the tokens since the last such place make a group.  How often
two ids are linked in the whole corpus tells which id of one vocabulary stands for which
of the other.

Two tokens that end together at the same byte are alike: one is the end of the other.  So
the pairs that can occur follow from the vocabularies and number some hundred thousand,
however large the corpus.  A minimal perfect hash gives each pair a place of its own in
a dense vector.  Every task counts its links in such a vector, and the vectors are added up
in a tree.  A second pass aligns the documents again and looks their pairs up.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache, partial
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame

from dockyard.llm.textblocks import (
    distinct_pieces,
    gather_ragged,
    independent_pieces,
    mixed,
    ragged_binary,
    releasing,
    text_blocks,
    text_bytes,
)
from dockyard.llm.token_store import build_hash, places_of

# How byte-level tokenizers split a text into words before they merge bytes.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

BLOCK = 4 * 1024 * 1024
SLICE = 2**15  # counts in one piece of a vector
BRANCHES = 32  # vectors that are added up side by side


class Pairs(NamedTuple):
    """The pairs of ids that can end together, by their places in a minimal perfect hash."""

    lengths: list[int]
    bits: np.ndarray
    keys: np.ndarray

    def places(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Each pair's place; the stored keys confirm that it is there."""
        keys = pair_keys(first, second)
        at = places_of(mixed(keys), self.lengths, self.bits)
        if (at < 0).any() or (self.keys[at] != keys).any():
            raise ValueError("two tokens end together of which neither is the end of the other")
        return at


class Vocabulary(NamedTuple):
    """A tokenizer and the bytes of each id: all of them in a row, their starts and lengths."""

    encode: object
    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray


def pair_keys(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return (first.astype("u8") << np.uint64(32)) | second.astype("u8")


def byte_characters() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for.

    Visible Latin-1 characters stand for themselves, the other bytes for those from U+0100 on.
    """
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(other)}


def _vocabulary(encode, tokens: list[bytes]) -> Vocabulary:
    lengths = np.array([len(t) for t in tokens], "i8")
    return Vocabulary(encode, np.frombuffer(b"".join(tokens), "u1"), np.cumsum(lengths) - lengths, lengths)


@lru_cache(maxsize=2)
def byte_level(path: str) -> tuple[Vocabulary, list[bytes]]:
    """A byte-level tokenizer of a ``.json`` file; special strings in texts are plain text."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tiktoken import Encoding
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer.encode_special_tokens = True
    value = byte_characters()
    tokens = [b""] * tokenizer.get_vocab_size()
    for token, i in tokenizer.get_vocab().items():
        tokens[i] = bytes(value[c] for c in token) if all(c in value for c in token) else token.encode()
    special = tokenizer.get_added_tokens_decoder()
    settings = json.loads(tokenizer.to_str())
    merged = ["".join(pair if isinstance(pair, list) else pair.split(" ")) for pair in settings["model"]["merges"]]
    usual = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
    if (settings["normalizer"] is None and usual.items() <= settings["pre_tokenizer"].items()
            and [tokenizer.token_to_id(token) for token in merged] == list(range(256, 256 + len(merged)))):
        # Ids in the order of the merges serve as ranks: the same ids, several times as fast.
        ranks = Encoding("ranks", pat_str=WORD_PATTERN, special_tokens={},
                         mergeable_ranks={token: i for i, token in enumerate(tokens) if i not in special})
        return _vocabulary(lambda pieces: list(map(ranks.encode_ordinary, pieces)), tokens), tokens

    def encode(pieces: list[str]) -> list[list[int]]:
        return [e.ids for e in tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]

    return _vocabulary(encode, tokens), tokens


@lru_cache(maxsize=2)
def piece_level(path: str) -> tuple[Vocabulary, list[bytes]]:
    """A piece tokenizer of a ``.model`` file, which puts a space before each text itself."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    tokens = []
    for i in range(model.get_piece_size()):
        piece = model.id_to_piece(i)
        byte = re.fullmatch("<0x([0-9A-F]{2})>", piece)
        tokens.append(bytes([int(byte[1], 16)]) if byte else piece.replace("▁", " ").encode())

    def encode(pieces: list[str]) -> list[list[int]]:
        return model.encode([p[1:] for p in pieces], num_threads=1)

    return _vocabulary(encode, tokens), tokens


def possible_pairs(first: list[bytes], second: list[bytes]) -> Pairs:
    """All pairs of ids of which one token's bytes are the end of the other's."""
    def by_bytes(tokens: list[bytes]) -> dict[bytes, list[int]]:
        held: dict[bytes, list[int]] = {}
        for i, token in enumerate(tokens):
            if token:
                held.setdefault(token, []).append(i)
        return held

    ones, twos = by_bytes(first), by_bytes(second)
    found = {(i, j) for token, own in ones.items() for at in range(len(token))
             for j in twos.get(token[at:], ()) for i in own}
    found |= {(i, j) for token, own in twos.items() for at in range(1, len(token))
              for i in ones.get(token[at:], ()) for j in own}
    pairs = np.array(sorted(found), "i8").reshape(-1, 2)
    keys = pair_keys(pairs[:, 0], pairs[:, 1])
    lengths, bits = build_hash(mixed(keys))
    placed = np.zeros(len(keys), "u8")
    placed[places_of(mixed(keys), lengths, bits)] = keys
    return Pairs(lengths, bits, placed)


class Pieces(NamedTuple):
    """The distinct pieces of a block, aligned, and which of them make up each text.

    ``ids`` and ``ends`` are of both tokenizers: all pieces' tokens in a row and the byte at
    which each ends.  ``common`` holds the bytes at which both have an end and ``links`` the
    ids that end there.  ``good`` tells which pieces both tokenizers give back whole.
    """

    ids: tuple[np.ndarray, np.ndarray]
    ends: tuple[np.ndarray, np.ndarray]
    common: np.ndarray
    links: tuple[np.ndarray, np.ndarray]
    sizes: np.ndarray
    good: np.ndarray
    codes: np.ndarray
    texts: np.ndarray

    def good_texts(self, held: np.ndarray) -> np.ndarray:
        """Which texts have tokens: those ``held`` that both tokenizers give back whole."""
        bad = np.append(0, np.cumsum(~self.good[self.codes]))
        return held & (np.diff(bad[self.texts]) == 0)


def _tokens(vocabulary: Vocabulary, pieces: list[str], plain: int, sizes: np.ndarray):
    """Ids of all pieces in a row, and how many each has.

    The first ``plain`` pieces begin and end with visible characters, so that they can be
    encoded many to a text, which is faster; their bytes tell them apart.
    """
    ids: list[np.ndarray] = []
    counts = np.zeros(len(pieces), "i8")

    def one_by_one(first: int, last: int) -> None:
        for at in range(first, last, 10_000):
            found = vocabulary.encode(pieces[at:min(at + 10_000, last)])
            counts[at:at + len(found)] = np.fromiter(map(len, found), "i8", len(found))
            ids.append(np.array(list(chain.from_iterable(found)), "i8"))

    groups = [(at, min(at + 500, plain)) for at in range(0, plain, 500)]
    encoded = vocabulary.encode(["".join(pieces[a:b]) for a, b in groups])
    for (a, b), found in zip(groups, encoded):
        found = np.array(found, "i8")
        ends, upto = np.cumsum(vocabulary.lengths[found]), np.cumsum(sizes[a:b])
        last = np.searchsorted(ends, upto)
        if len(ends) and ends[-1] == upto[-1] and (ends[last] == upto).all():
            counts[a:b] = np.diff(last, prepend=-1)
            ids.append(found)
        else:
            one_by_one(a, b)
    one_by_one(plain, len(pieces))
    return np.concatenate(ids) if ids else np.zeros(0, "i8"), counts


def _whole(vocabulary: Vocabulary, pieces: list[str], plain: int, data: np.ndarray, sizes: np.ndarray):
    """Ids of all pieces in a row, the piece of each, and whether the ids give a piece back."""
    ids, counts = _tokens(vocabulary, pieces, plain, sizes)
    piece = np.repeat(np.arange(len(pieces)), counts)
    good = np.bincount(piece, vocabulary.lengths[ids], len(pieces)).astype("i8") == sizes
    own = ids[good[piece]]
    back = gather_ragged(vocabulary.data, vocabulary.starts[own], vocabulary.lengths[own])
    of_byte = np.repeat(np.arange(len(pieces)), sizes)
    of_byte, data = of_byte[good[of_byte]], data[good[of_byte]]
    good[of_byte[back != data]] = False
    return ids, piece, good


def align(texts: pa.ChunkedArray, first: Vocabulary, second: Vocabulary) -> Pieces:
    """Encode a block's texts, a space before each, by both tokenizers and align the tokens.

    Texts are cut before single spaces between visible characters, where no token of
    either kind reaches across, and each distinct piece is encoded once.
    """
    space, nothing = (pa.scalar(value, pa.large_string()) for value in (" ", ""))
    texts = pc.binary_join_element_wise(space, pc.fill_null(texts.cast(pa.large_string()), ""), nothing)
    data, offsets = text_bytes(texts)
    cuts = independent_pieces(data, offsets)
    cuts = cuts[np.append(data, np.uint8(32))[cuts] == 32]
    pieces, codes = distinct_pieces(data, cuts)
    sizes, last = np.zeros(len(pieces), "i8"), np.zeros(len(pieces), "i8")
    sizes[codes], last[codes] = np.diff(cuts), cuts[1:] - 1
    # Pieces with a visible ASCII character after the space and at the end come first.
    visible = (data > 32) & (data < 127)
    odd = ~(visible[last] & visible[last - sizes + np.minimum(sizes, 2)])
    order = np.argsort(odd, kind="stable")
    pieces, sizes = [pieces[i] for i in order.tolist()], sizes[order]
    codes, plain = np.argsort(order)[codes], int((~odd).sum())
    held = np.frombuffer("".join(pieces).encode(), "u1")
    ids, of, good = zip(*(_whole(v, pieces, plain, held, sizes) for v in (first, second)))
    good = good[0] & good[1]
    ids = tuple(i[good[p]] for i, p in zip(ids, of))
    sizes = np.where(good, sizes, 0)
    ends = tuple(np.cumsum(v.lengths[i]) for v, i in zip((first, second), ids))
    common, one, two = np.intersect1d(*ends, assume_unique=True, return_indices=True)
    return Pieces(ids, ends, common, (ids[0][one], ids[1][two]), sizes, good, codes,
                  np.searchsorted(cuts, offsets))


def _has_text(texts: pa.ChunkedArray) -> np.ndarray:
    return pc.fill_null(pc.greater(pc.binary_length(texts), 0), False).to_numpy().astype(bool)


@releasing
def _count(batches: Iterator[pa.RecordBatch], first: str, second: str, pairs: Pairs) -> Iterator[pa.RecordBatch]:
    """A task's vector of counts, in slices; those without any link are left out."""
    counts = np.zeros(-(-len(pairs.keys) // SLICE) * SLICE, "i8")
    for block in text_blocks(batches, block_bytes=BLOCK):
        found = align(block["text"], byte_level(first)[0], piece_level(second)[0])
        texts = found.good_texts(_has_text(block["text"]))
        own = np.repeat(texts, np.diff(found.texts))
        times = np.bincount(found.codes[own], minlength=len(found.sizes))
        piece = np.searchsorted(np.cumsum(found.sizes), found.common)
        np.add.at(counts, pairs.places(*found.links), times[piece])
    table = counts.reshape(-1, SLICE)
    held = np.flatnonzero(table.any(axis=1))
    branch = TaskContext.get().partitionId() % BRANCHES
    yield pa.RecordBatch.from_arrays(
        [pa.array(np.full(len(held), branch, "i4")), pa.array(held.astype("i4")),
         pa.array([table[k].tobytes() for k in held], pa.binary())], ["branch", "slice", "counts"])


def _add_up(batches: Iterator[pa.RecordBatch], by_branch: bool) -> Iterator[pa.RecordBatch]:
    """The sum of all vectors of each slice, held by branch or together."""
    sums: dict[tuple[int, int], np.ndarray] = {}
    for batch in batches:
        for branch, part, counts in zip(*(batch.column(k).to_pylist() for k in range(3))):
            key = (branch if by_branch else 0, part)
            sums[key] = sums.get(key, 0) + np.frombuffer(counts, "i8")
    yield pa.RecordBatch.from_arrays(
        [pa.array([b for b, _ in sums], pa.int32()), pa.array([s for _, s in sums], pa.int32()),
         pa.array([v.tobytes() for v in sums.values()], pa.binary())], ["branch", "slice", "counts"])


VECTOR = "branch int, slice int, counts binary"


def link_counts(docs: DataFrame, first: str, second: str, pairs: Pairs) -> np.ndarray:
    """How many links of all documents hold each pair, by its place."""
    vectors = docs.select("text").mapInArrow(partial(_count, first=first, second=second, pairs=pairs), VECTOR)
    vectors = vectors.repartition("branch", "slice").mapInArrow(partial(_add_up, by_branch=True), VECTOR)
    total = vectors.repartition("slice").mapInArrow(partial(_add_up, by_branch=False), VECTOR)
    counts = np.zeros(-(-len(pairs.keys) // SLICE) * SLICE, "i8")
    for row in total.collect():  # one vector in all, whose length the vocabularies set
        counts[row["slice"] * SLICE:(row["slice"] + 1) * SLICE] = np.frombuffer(row["counts"], "i8")
    return counts[:len(pairs.keys)]


def _written(found: Pieces, table: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """The groups of all pieces as text, a semicolon after each, and how long each piece's are."""
    groups = [np.searchsorted(found.common, e) for e in found.ends]
    last = [np.isin(e, found.common, assume_unique=True) for e in found.ends]
    # A group's tokens of the first kind come before those of the second.
    place = [np.arange(len(groups[0])) + np.searchsorted(groups[1], groups[0], side="left"),
             np.arange(len(groups[1])) + np.searchsorted(groups[0], groups[1], side="right")]
    ids, mark = (np.zeros(len(groups[0]) + len(groups[1]), kind) for kind in ("i8", "u1"))
    piece = np.zeros(len(ids), "i8")
    upto = np.cumsum(found.sizes)
    for k, sign in enumerate(b"|;"):
        ids[place[k]], mark[place[k]] = found.ids[k], np.where(last[k], sign, ord(","))
        piece[place[k]] = np.searchsorted(upto, found.ends[k])
    lengths = table.lengths[ids]
    text = gather_ragged(table.data, table.starts[ids], lengths)
    text[np.cumsum(lengths) - 1] = mark
    return text, np.bincount(piece, lengths, len(found.sizes)).astype("i8")


@releasing
def _describe(batches: Iterator[pa.RecordBatch], first: str, second: str, pairs: Pairs, counts: np.ndarray,
              best: np.ndarray) -> Iterator[pa.RecordBatch]:
    one, two = byte_level(first)[0], piece_level(second)[0]
    # Each id in decimal digits, with room for the sign after it.
    digits = _vocabulary(None, [b"%d " % i for i in range(max(len(one.lengths), len(two.lengths)))])
    for block in text_blocks(batches, block_bytes=BLOCK):
        found = align(block["text"], one, two)
        good = found.good_texts(_has_text(block["text"]))
        n, upto = len(found.sizes), np.cumsum(found.sizes)
        at = pairs.places(*found.links)
        of = np.searchsorted(upto, found.common)
        links = np.bincount(of, minlength=n)
        total = np.zeros(n, "i8")
        np.add.at(total, of, counts[at])
        by_piece = [np.bincount(np.searchsorted(upto, e), minlength=n) for e in found.ends]
        by_piece += [links, links, np.bincount(of[best[at]], minlength=n), total]
        # Texts without tokens take no pieces.
        codes = found.codes[np.repeat(good, np.diff(found.texts))]
        ends = np.cumsum(np.where(good, np.diff(found.texts), 0))
        sums = [np.diff(np.append(0, np.cumsum(p[codes]))[ends], prepend=0) for p in by_piece]
        text, lengths = _written(found, digits)
        begin, sizes = np.cumsum(lengths) - lengths, lengths[codes]
        sizes[ends[good] - 1] -= 1  # no semicolon after a text's last group
        groups = ragged_binary(gather_ragged(text, begin[codes], sizes), np.append(0, np.cumsum(sizes))[ends])
        yield pa.RecordBatch.from_arrays(
            [block["doc_id"].combine_chunks(), *(pa.array(s.astype("i8")) for s in sums), groups.cast(pa.string())],
            ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"])


def align_tokenizers(docs: DataFrame, byte_level_path: str, piece_path: str) -> DataFrame:
    """Align the tokens that two tokenizers give for every text.

    ``docs`` has ``doc_id`` and ``text``; other columns are not read.  ``byte_level_path`` names a
    byte-level tokenizer (A), which gets each text with a space before it, and ``piece_path`` a
    piece tokenizer (B), which adds that space itself.  Special strings in a text are plain text.

    Returns one row for each row of ``docs``: ``doc_id``; ``n_a`` and ``n_b``, the tokens of each;
    ``n_groups``; ``n_links``, the places where a token of A and one of B end together; ``n_best``,
    the links whose pair of ids is linked most often of all that have the same id of B, ties
    included; ``count_sum``, over the links, how often the whole corpus links their ids; and
    ``groups``, the ids of each group as ``a1,a2|b1``, with semicolons between groups.  A text that
    is NULL or empty, or that a tokenizer would not give back whole, has no tokens: its
    numbers are 0 and ``groups`` is empty.
    """
    pairs = possible_pairs(byte_level(byte_level_path)[1], piece_level(piece_path)[1])
    counts = link_counts(docs, byte_level_path, piece_path, pairs)
    second = (pairs.keys & np.uint64(2**32 - 1)).astype("i8")
    most = np.zeros(int(second.max(initial=0)) + 1, "i8")
    np.maximum.at(most, second, counts)
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        partial(_describe, first=byte_level_path, second=piece_path, pairs=pairs, counts=counts,
                best=counts == most[second]),
        f"doc_id {kind}, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, n_best bigint, "
        "count_sum bigint, groups string")
