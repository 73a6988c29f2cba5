"""Choosing documents like good ones, by importance resampling.

Two models count hashed n-grams: one over texts known to be good, one over all
texts.  A document's importance is the ratio of what the two expect of it.  Noise
from the Gumbel distribution is added to its logarithm and the greatest k sums
stay, which draws k documents without replacement by their importance.

Only n-grams that are surely more frequent in one model than in the other enter the
ratio.  What speaks for a text counts as an average over its n-grams, so that a long
good text can't outweigh an abusive passage; what speaks against it is measured
against the square root of the text's length, as chance is.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockyard.llm.near_copies import WHITE_SPACE
from dockyard.llm.storage import stored
from dockyard.llm.textblocks import LOWER, release_memory, releasing, text_blocks, text_bytes, word_hashes

GRAM, BITS = 4, 17
# Two more features: words that repeat the one before them, and words that don't.
FEATURES = 2**BITS + 2
BLOCK = 2 * 1024 * 1024


class Importance(NamedTuple):
    """Log ratios by feature, and the weight that nearly all good texts reach."""

    ratios: np.ndarray
    usual: float


def features(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The n-grams of all texts and each text's ends, then the same for its words' repeats."""
    data, offsets = text_bytes(texts)
    data = LOWER[data]
    count = max(len(data) - GRAM + 1, 0)
    h = np.zeros(count, "u4")
    for k in range(GRAM):
        h = h * np.uint32(0x9E3779B1) + data[k:k + count]
    h = (h ^ (h >> np.uint32(15))) * np.uint32(0x85EBCA77)
    grams = (h >> np.uint32(32 - BITS)).astype("i4")
    words, _, firsts = word_hashes(data, offsets, WHITE_SPACE)
    repeats = np.full(len(words), FEATURES - 1, "i4")
    repeats[1:][words[1:] == words[:-1]] = FEATURES - 2
    return grams, offsets, repeats, firsts


def _ends(offsets: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Where each text's n-grams begin and end; those that reach into the next are left out."""
    begin = np.minimum(offsets[:-1], count)
    return begin, np.maximum(begin, np.minimum(offsets[1:] - GRAM + 1, count))


@releasing
def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often a partition's texts have each feature: all texts, and the good ones."""
    every, good = np.zeros(FEATURES, "i8"), np.zeros(FEATURES, "i8")
    for block in text_blocks(batches, block_bytes=BLOCK):
        wanted = block["good"].to_numpy().astype(bool)
        grams, offsets, repeats, firsts = features(block["text"])
        begin, end = _ends(offsets, len(grams))
        for values, a, b in ((grams, begin, end), (repeats, firsts[:-1], firsts[1:])):
            change = np.zeros(len(values) + 1, "i4")
            np.add.at(change, a, 1)
            np.add.at(change, b, -1)
            every += np.bincount(values[np.cumsum(change[:-1]) > 0], minlength=FEATURES)
            change[:] = 0
            np.add.at(change, a[wanted], 1)
            np.add.at(change, b[wanted], -1)
            good += np.bincount(values[np.cumsum(change[:-1]) > 0], minlength=FEATURES)
    held = np.flatnonzero(every)
    yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(every[held]), pa.array(good[held])],
                                     ["feature", "n", "n_good"])


def log_weights(texts: pa.Array | pa.ChunkedArray, ratios: np.ndarray) -> np.ndarray:
    """The log importance of each text, 0 for one that nothing speaks for or against."""
    grams, offsets, repeats, firsts = features(texts)
    begin, end = _ends(offsets, len(grams))

    def total(ratios: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0.0], np.cumsum(ratios[grams], dtype="f8")])
        more = np.concatenate([[0.0], np.cumsum(ratios[repeats], dtype="f8")])
        return sums[end] - sums[begin] + more[firsts[1:]] - more[firsts[:-1]]

    size = np.maximum(end - begin, 1)
    # Rounded, as sums differ in their last digits with the texts that stand before.
    return np.round(total(np.maximum(ratios, 0)) / size + total(np.minimum(ratios, 0)) / np.sqrt(size), 6)


def log_ratios(every: np.ndarray, good: np.ndarray, deviations: float = 8) -> np.ndarray:
    """Log ratio of the good texts' model to the corpus's, 0 where chance may explain it."""
    ratios = np.zeros(len(every), "f4")
    for part in (slice(0, FEATURES - 2), slice(FEATURES - 2, FEATURES)):
        expected = every[part] * (good[part].sum() / max(every[part].sum(), 1))
        sure = np.abs(expected - good[part]) > deviations * np.sqrt(expected + 1)
        ratios[part] = np.where(sure, np.log((good[part] + 1) / (expected + 1)), 0)
    return ratios


def fit_importance(docs: DataFrame, labels: DataFrame, good_rows: int = 20_000,
                   spared: float = 0.995) -> Importance:
    """Count the n-grams of all ``docs`` and of those that ``labels`` call good.

    ``labels`` has ``doc_id``, ``quality`` and ``toxic``; good is quality 1 and toxic 0 in
    every label of a document.  At most ``good_rows`` good documents are used, chosen by
    hash; the corpus's model counts all texts.  ``spared`` is the share of good
    documents whose weight counts as usual.  Without any good document all ratios are 0
    and every weight is usual, so that nothing is rejected.
    """
    good = (labels.where("doc_id is not null").groupBy("doc_id")
            .agg(F.min(F.coalesce((F.col("quality") == 1) & (F.col("toxic") == 0), F.lit(False))).alias("good"))
            .where("good").orderBy(F.xxhash64("doc_id"), "doc_id").limit(good_rows))
    good = F.broadcast(stored(good, "good-documents"))  # good_rows at most
    texts = docs.select("doc_id", "text").join(good, "doc_id", "left").select(
        "text", F.coalesce("good", F.lit(False)).alias("good"))
    counts = (texts.mapInArrow(_count, "feature bigint, n bigint, n_good bigint")
              .groupBy("feature").agg(F.sum("n").alias("n"), F.sum("n_good").alias("n_good")).toPandas())
    every, known = np.zeros(FEATURES, "i8"), np.zeros(FEATURES, "i8")
    every[counts["feature"]], known[counts["feature"]] = counts["n"], counts["n_good"]
    ratios = log_ratios(every, known) if known.any() else np.zeros(FEATURES, "f4")
    usual = (texts.where("good").select(log_weight(F.col("text"), ratios).alias("w"))
             .agg(F.percentile_approx("w", 1 - spared, 10_000)).first()[0])
    return Importance(ratios, float("-inf") if usual is None else usual)


def log_weight(text: Column, ratios: np.ndarray) -> Column:
    """Column of log importances; 0 for a NULL or empty text."""
    @F.arrow_udf("double")
    def weigh(texts: pa.Array) -> pa.Array:
        out, at = [np.zeros(0)], 0
        sizes = np.cumsum(np.diff(text_bytes(texts)[1]))
        while at < len(texts):
            base = sizes[at - 1] if at else 0
            upto = max(at + 1, int(np.searchsorted(sizes, base + BLOCK)))
            out.append(log_weights(texts.slice(at, upto - at), ratios))
            at = upto
        release_memory()
        return pa.array(np.concatenate(out))

    return weigh(text)


def kth_greatest(keys: DataFrame, k: int, total: int, accuracy: int = 1_000_000) -> float:
    """The k-th greatest ``key`` of ``total`` rows.

    Estimates enclose it; only the different keys between them, a few of each
    ``accuracy`` rows, are then counted one by one.
    """
    at, margin = 1 - (k - 0.5) / total, 2 / accuracy
    low, high = keys.agg(F.percentile_approx(
        "key", F.array(F.lit(max(at - margin, 0.0)), F.lit(min(at + margin, 1.0))), F.lit(accuracy))).first()[0]
    above = keys.where(F.col("key") > high).count()
    near = keys.where(F.col("key").between(low, high)).groupBy("key").count().toPandas().sort_values(
        "key", ascending=False)
    return float(near["key"].iloc[int(np.searchsorted(near["count"].cumsum(), k - above))])


def resampled(docs: DataFrame, importance: Importance, keep: int | None = None,
              sharpness: float = 20.0, seed: int = 1) -> DataFrame:
    """Add ``log_weight`` and ``kept`` to all rows: the draw of ``keep`` documents.

    By default as many stay as have the usual weight of good documents.  A greater
    ``sharpness`` leaves less to chance.  The noise comes from each row's ``doc_id``, text
    and ``seed``, so a repeated run draws the same rows.  Ties at the last place all
    stay.  Columns of ``docs`` with these two names are replaced.
    """
    uniform = (F.pmod(F.xxhash64(F.lit(seed), docs["doc_id"], docs["text"]), F.lit(2**52)) + 0.5) / 2**52
    noise = -F.log(-F.log(uniform))
    weighed = docs.withColumn("log_weight", log_weight(docs["text"], importance.ratios))
    key = F.col("log_weight") * sharpness + noise
    keys = stored(weighed.select("log_weight", key.alias("key")), "keys")
    total, usual = keys.agg(F.count(F.lit(1)), F.count_if(F.col("log_weight") >= importance.usual)).first()
    keep = usual if keep is None else keep
    if keep >= total:
        return weighed.withColumn("kept", F.lit(True))
    if keep <= 0:
        return weighed.withColumn("kept", F.lit(False))
    return weighed.withColumn("kept", key >= kth_greatest(keys, keep, total))


def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The drawn documents, with the columns of ``docs``."""
    drawn = resampled(docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("doc"),
                                  docs["doc_id"], docs["text"]), fit_importance(docs, labels))
    return drawn.where("kept").select("doc.*")
