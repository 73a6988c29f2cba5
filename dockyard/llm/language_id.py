"""Languages of texts and of the passages within them.

Each word is scored for every language by its character sequences.  The writing
system of a word leaves only the languages that use it.  The Viterbi algorithm then
finds the most likely language of each word in turn, where every change of language
costs a penalty; neighbouring words of one language make a span.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dockyard.llm.textblocks import LOWER, text_blocks, text_bytes

GRAM, BITS = 3, 16
BLOCK = 4 * 1024 * 1024

# First code points of writing systems, and of the ranges between them ("other").
SCRIPTS = [(0x0000, "latin"), (0x0250, "other"), (0x0370, "greek"), (0x0400, "cyrillic"),
           (0x0530, "armenian"), (0x0590, "hebrew"), (0x0600, "arabic"), (0x0700, "other"),
           (0x0900, "devanagari"), (0x0980, "other indic"), (0x0E00, "thai"), (0x0E80, "other"),
           (0x10A0, "georgian"), (0x1100, "hangul"), (0x1200, "other"), (0x1E00, "latin"),
           (0x1F00, "greek"), (0x2000, "other"), (0x3040, "kana"), (0x3100, "other"),
           (0x3400, "han"), (0xA000, "other"), (0xAC00, "hangul"), (0xD7B0, "other"),
           (0xF900, "han"), (0xFB00, "other"), (0x20000, "han"), (0x32000, "other")]
_STARTS = np.array([start for start, _ in SCRIPTS])
_NAMES = sorted({name for _, name in SCRIPTS})
_SCRIPT = np.array([_NAMES.index(name) for _, name in SCRIPTS])

# Words are runs of ASCII letters and non-ASCII characters; all else reads as a space.
_LETTERS = np.full(256, 32, "u1")
_LETTERS[[*range(65, 91), *range(97, 123), *range(128, 256)]] = LOWER[
    [*range(65, 91), *range(97, 123), *range(128, 256)]]


class Languages(NamedTuple):
    """Log probabilities by language and n-gram, and which languages use which script."""

    names: list[str]
    scores: np.ndarray
    uses: np.ndarray


class Words(NamedTuple):
    """Words of a block: first byte, end, writing system; n-grams; each text's first word."""

    begin: np.ndarray
    end: np.ndarray
    script: np.ndarray
    grams: np.ndarray
    firsts: np.ndarray


def words_of(data: np.ndarray, offsets: np.ndarray) -> Words:
    """Find the words of all texts and hash the n-gram that ends at each byte."""
    text = np.concatenate([np.full(GRAM - 1, 32, "u1"), _LETTERS[data], np.full(4, 32, "u1")])
    body = text[GRAM - 1:len(data) + GRAM - 1]
    letter = body != 32
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    before = np.append(False, letter[:-1])[:len(data)] & ~edge[:-1]
    after = np.append(letter[1:], False)[:len(data)] & ~edge[1:]
    begin, end = np.flatnonzero(letter & ~before), np.flatnonzero(letter & ~after) + 1
    h = np.zeros(len(data), "u4")
    for k in range(GRAM):
        h = h * np.uint32(0x9E3779B1) + text[k:k + len(data)]
    h = (h ^ (h >> np.uint32(15))) * np.uint32(0x85EBCA77)
    lead = [text[begin + GRAM - 1 + k].astype("i8") for k in range(4)]
    tail = [b & 0x3F for b in lead]
    code = np.select([lead[0] < 0x80, lead[0] < 0xE0, lead[0] < 0xF0],
                     [lead[0], (lead[0] & 0x1F) << 6 | tail[1],
                      (lead[0] & 0x0F) << 12 | tail[1] << 6 | tail[2]],
                     (lead[0] & 0x07) << 18 | tail[1] << 12 | tail[2] << 6 | tail[3])
    script = _SCRIPT[np.searchsorted(_STARTS, code, side="right") - 1]
    return Words(begin, end, script, (h >> np.uint32(32 - BITS)).astype("i4"),
                 np.searchsorted(begin, offsets))


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """N-grams (from 0) and words by script (below 0) of each language in a partition."""
    grams: dict[str, np.ndarray] = {}
    for block in text_blocks(batches, block_bytes=BLOCK):
        data, offsets = text_bytes(block["text"])
        words = words_of(data, offsets)
        languages = np.array(block["lang"].to_pylist(), object)
        inside = _LETTERS[data] != 32
        for name in set(languages):
            held = grams.setdefault(name, np.zeros(len(_NAMES) + 2**BITS, "i8"))
            for i in np.flatnonzero(languages == name).tolist():
                a, b = offsets[i], offsets[i + 1]
                np.add.at(held, len(_NAMES) + words.grams[a:b][inside[a:b]], 1)
                np.add.at(held, words.script[words.firsts[i]:words.firsts[i + 1]], 1)
    for name, held in grams.items():
        at = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array([name] * len(at)), pa.array(at - len(_NAMES)),
                                          pa.array(held[at])], ["lang", "feature", "n"])


def learn_languages(labelled: DataFrame, rows_per_language: int = 5_000) -> Languages:
    """Learn from rows with ``text`` and ``lang``; those with a NULL are left out.

    Each language is learned from at most ``rows_per_language`` different texts, those
    with the smallest hashes, so a rare language counts as much as a common one.
    """
    rows = (labelled.where("text is not null and lang is not null")
            .select("lang", "text", F.xxhash64("text").alias("hash")))
    # Texts with small hashes, twice as many as needed since the counts are estimates.
    sizes = rows.groupBy("lang").agg(F.approx_count_distinct("hash").alias("texts")).select(
        "lang", (2.0**64 * (2.0 * rows_per_language / F.greatest("texts", F.lit(1))) - 2.0**63).alias("below"))
    few = rows.join(F.broadcast(sizes), "lang").where("hash < below").select("lang", "text", "hash").distinct()
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("hash", "text"))
    chosen = few.withColumn("rank", rank).where(F.col("rank") <= rows_per_language).select("text", "lang")
    counts = (chosen.mapInArrow(_count, "lang string, feature bigint, n bigint")
              .groupBy("lang", "feature").agg(F.sum("n").alias("n")).toPandas())
    names = sorted(counts["lang"].unique())
    place = {name: k for k, name in enumerate(names)}
    table = np.zeros((len(names), len(_NAMES) + 2**BITS))
    table[counts["lang"].map(place).to_numpy("i8"), counts["feature"] + len(_NAMES)] = counts["n"]
    grams, scripts = table[:, len(_NAMES):] + 0.5, table[:, :len(_NAMES)]
    uses = scripts >= 0.001 * np.maximum(scripts.sum(axis=1, keepdims=True), 1)
    uses[:, ~uses.any(axis=0)] = True  # a script that no language uses tells nothing
    return Languages(names, np.log(grams / grams.sum(axis=1, keepdims=True)).astype("f4"), uses)


def best_path(scores: np.ndarray, firsts: np.ndarray, penalty: float) -> np.ndarray:
    """The most likely language of each word, for all texts side by side.

    ``scores`` has a row for each word, text k's from ``firsts[k]`` to ``firsts[k + 1]``.
    """
    lengths = np.diff(firsts)
    order = np.argsort(-lengths, kind="stable")
    begin, lengths = firsts[:-1][order], lengths[order]
    many = np.searchsorted(-lengths, -np.arange(1, lengths[0] + 1), side="right") if len(lengths) else []
    came = np.zeros(scores.shape, "i2")
    own = np.arange(scores.shape[1], dtype="i2")
    total = np.zeros((len(lengths), scores.shape[1]), "f8")
    for step, n in enumerate(many):
        at = begin[:n] + step
        if step:
            best = total[:n].argmax(axis=1)
            change = total[np.arange(n), best][:, None] - penalty
            stay = total[:n] >= change
            came[at] = np.where(stay, own, best[:, None])
            total[:n] = np.where(stay, total[:n], change)
        total[:n] += scores[at]
    path = np.zeros(len(scores), "i2")
    state = total.argmax(axis=1)
    for step in range(len(many) - 1, -1, -1):
        at = begin[:many[step]] + step
        path[at] = state[:many[step]]
        state[:many[step]] = came[at, state[:many[step]]]
    return path


def _label(batches: Iterator[pa.RecordBatch], model: Languages, penalty: float) -> Iterator[pa.RecordBatch]:
    names = np.array([*model.names, "und"], object)
    # Each word has a score for every language, so more languages make smaller blocks.
    for block in text_blocks(batches, block_bytes=BLOCK * 8 // max(len(model.names), 8)):
        data, offsets = text_bytes(block["text"])
        words = words_of(data, offsets)
        count, many = len(words.begin), len(model.names)
        scores = np.zeros((count, many), "f4")
        inside = _LETTERS[data] != 32
        for k in range(many if count else 0):
            scores[:, k] = np.add.reduceat(model.scores[k][words.grams] * inside, words.begin)
        if count and many:
            scores[~model.uses.T[words.script]] -= 100
        path = best_path(scores, words.firsts, penalty) if many else np.zeros(count, "i2")
        size = words.end - words.begin
        text_of = np.repeat(np.arange(block.num_rows), np.diff(words.firsts))
        share = np.bincount(text_of * max(many, 1) + path, size,
                            block.num_rows * max(many, 1)).reshape(-1, max(many, 1))
        letters, best = share.sum(axis=1), share.argmax(axis=1)
        none = (letters == 0) | (many == 0)
        plain = np.bincount(text_of, data[words.begin] < 0x80, block.num_rows)
        for i in np.flatnonzero(~none & (plain == 0)).tolist():
            # Only non-ASCII words: they may be signs and no letters.
            none[i] = not any(map(str.isalpha, block["text"][i].as_py()))
        score = np.where(none, 0.0, share[np.arange(len(best)), best] / np.maximum(letters, 1))
        new = np.ones(count, bool)
        new[1:] = (path[1:] != path[:-1]) | (text_of[1:] != text_of[:-1])
        new &= ~none[text_of]
        first = np.flatnonzero(new)
        last = np.append(first[1:], count) - 1 if len(first) else first
        if len(first):  # a span ends within its text
            last = np.minimum(last, words.firsts[text_of[first] + 1] - 1)
        characters = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
        base = characters[offsets[text_of[first]]]
        spans = pa.StructArray.from_arrays(
            [pa.array((characters[words.begin[first]] - base).astype("i4")),
             pa.array((characters[words.end[last]] - base).astype("i4")),
             pa.array(names[path[first]], pa.string())], ["start", "end", "lang"])
        ends = np.concatenate([[0], np.cumsum(np.bincount(text_of[first], minlength=block.num_rows))])
        yield pa.RecordBatch.from_arrays(
            [block["doc_id"].combine_chunks(), pa.array(names[np.where(none, many, best)], pa.string()),
             pa.array(score), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), spans)],
            ["doc_id", "lang_pred", "score", "spans"])


def label_languages(docs: DataFrame, model: Languages, penalty: float = 12.0) -> DataFrame:
    """Label each text and its spans with the learned languages.

    ``docs`` has ``doc_id`` and ``text``; other columns are not read.  Returns one row for
    each row of ``docs``: ``doc_id``, ``lang_pred`` (the language of most letters; ``und``
    for a NULL text, one without letters, or if no language was learned), ``score`` (that
    language's share of the letters) and ``spans`` (first character, end, language).
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        partial(_label, model=model, penalty=penalty),
        f"doc_id {kind}, lang_pred string, score double, spans array<struct<start:int,end:int,lang:string>>")
