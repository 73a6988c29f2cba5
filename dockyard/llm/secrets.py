"""Secrets in texts: long tokens, and a random forest that tells which are none.

Every token long enough to be a key is a finding.  Most findings are harmless: long
words, digests, identifiers.  A random forest trained on labelled findings removes
them, judging a token's length, how its characters follow each other, how much of it
is made of common words, the path of its text and the words next to it.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockyard.llm.storage import new_folder, stored

# A token is a run of 16 or more characters that keys and their encodings are made of.
TOKEN = re.compile(r"[A-Za-z0-9+/_=\-]{16,}")
WORD = re.compile(r"[a-z]{4,}")
NEAR = 40  # characters looked at on either side
WORD_GROUPS, PATH_GROUPS = 32, 8

FINDINGS = "doc_id bigint, start int, end int, features array<double>"


class SecretModel(NamedTuple):
    """A trained forest, None if there was nothing to learn from, and the common words it knows."""

    forest: RandomForestClassificationModel | None
    common: frozenset[str]


def _group(value: str, groups: int) -> int:
    return zlib.crc32(value.encode()) % groups


def token_features(token: str, before: str, after: str, path: str, common: frozenset[str]) -> list[float]:
    """What the forest judges a finding by; every list has the same length."""
    kinds = ["d" if c.isdigit() else "u" if c.isupper() else "l" if c.islower() else "s" for c in token]
    follow = Counter(zip(kinds, kinds[1:]))
    pairs = max(len(token) - 1, 1)
    counts = np.array(list(Counter(token).values())) / len(token)
    lower, covered, at = token.lower(), 0, 0
    while at < len(lower):  # the longest common word at each place
        size = next((n for n in range(min(12, len(lower) - at), 3, -1) if lower[at:at + n] in common), 0)
        covered, at = covered + size, at + (size or 1)
    words = re.findall(r"[a-z0-9_]+", before.lower())[-2:]
    follower = re.findall(r"[a-z0-9_]+", after.lower())[:1]
    near = [0.0] * WORD_GROUPS
    for word in words:
        near[_group(word, WORD_GROUPS)] = 1.0
    folder = [0.0] * PATH_GROUPS
    for part in re.findall(r"[a-z]+", path.lower()):
        folder[_group(part, PATH_GROUPS)] = 1.0
    return [float(len(token)), *(follow[a, b] / pairs for a in "duls" for b in "duls"),
            float(-(counts * np.log2(counts)).sum()), covered / len(token),
            float(before.rstrip()[-1:] in ("=", ":") or before.rstrip(" \"'")[-1:] in ("=", ":")),
            float(before[-1:] in ("\"", "'")), float(_group(follower[0], WORD_GROUPS)) if follower else -1.0,
            *near, *folder]


def _find(batches: Iterator[pa.RecordBatch], common: frozenset[str]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, 500):
            part = batch.slice(at, 500)
            rows = []
            for doc_id, text, path in zip(*(part.column(c).to_pylist() for c in ("doc_id", "text", "path"))):
                for found in TOKEN.finditer(text or ""):
                    a, b = found.span()
                    rows.append((doc_id, a, b, token_features(
                        found[0], text[max(0, a - NEAR):a], text[b:b + NEAR], path or "", common)))
            columns = list(zip(*rows)) or [[], [], [], []]
            yield pa.RecordBatch.from_arrays(
                [pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int32()),
                 pa.array(columns[2], pa.int32()), pa.array(columns[3], pa.list_(pa.float64()))],
                ["doc_id", "start", "end", "features"])


def _texts(docs: DataFrame) -> DataFrame:
    path = F.col("path").cast("string") if "path" in docs.columns else F.lit(None).cast("string")
    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text", path.alias("path"))


def train_secret_model(docs: DataFrame, labels: DataFrame, most_rows: int = 5_000,
                       common_words: int = 2_000) -> SecretModel:
    """Train on findings that people have labelled.

    ``docs`` has ``doc_id``, ``text`` and, if known, ``path``; ``labels`` has ``doc_id``, ``start``
    (the token's first character) and ``secret`` (boolean).  About ``most_rows`` documents
    with labels are used at most, chosen by a hash of ``doc_id``.  The common words are
    those of the most of these documents.  Without any labelled finding there is no
    forest, and the model removes nothing.
    """
    named = labels.where("secret is not null and doc_id is not null").select(F.col("doc_id").cast("bigint")).distinct()
    picked = stored(named.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_rows), "labelled-documents")
    chosen = _texts(docs).where("text is not null").join(F.broadcast(picked), "doc_id")  # most_rows at most
    seen = (chosen.select("doc_id", F.explode(F.array_distinct(F.regexp_extract_all(
        F.lower("text"), F.lit(r"\b([a-z]{4,12})\b")))).alias("word"))
        .groupBy("word").count().orderBy(F.desc("count"), "word").limit(common_words))
    common = frozenset(row["word"] for row in seen.collect())
    known = labels.where("secret is not null").select("doc_id", "start", F.col("secret").cast("int").alias("label"))
    rows = (chosen.mapInArrow(partial(_find, common=common), FINDINGS).join(known, ["doc_id", "start"])
            .select(array_to_vector("features").alias("vector"), "label"))
    if rows.isEmpty():
        return SecretModel(None, common)
    forest = RandomForestClassifier(featuresCol="vector", labelCol="label", numTrees=40, maxDepth=8, seed=3)
    # A loaded forest no longer refers to its training rows, and so can go to the executors.
    location = new_folder(docs.sparkSession, "secret-forest")
    forest.fit(rows).save(location)
    return SecretModel(RandomForestClassificationModel.load(location), common)


def find_secrets(docs: DataFrame, model: SecretModel) -> DataFrame:
    """All findings in all texts, with the forest's verdict.

    ``docs`` is as for :func:`train_secret_model`.  Returns ``doc_id``, ``start`` and ``end`` (in
    characters), ``score`` (0 to 1) and ``secret`` (a score of 0.5 or more).  Texts that are
    NULL or have no long token give no row; repeated rows repeat their findings.  A model
    without a forest calls every finding a secret, with a score of 1.
    """
    found = _texts(docs).mapInArrow(partial(_find, common=model.common), FINDINGS)
    if model.forest is None:
        return found.select("doc_id", "start", "end", F.lit(1.0).alias("score"), F.lit(True).alias("secret"))
    judged = model.forest.transform(found.withColumn("vector", array_to_vector("features")))
    return (judged.select("doc_id", "start", "end", F.get(vector_to_array("probability"), F.lit(1)).alias("score"))
            .withColumn("secret", F.col("score") >= 0.5))
