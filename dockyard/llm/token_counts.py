"""Token counts of documents, kept in a cache by content and tokenizer version.

Encoding is the costly part of counting, so every distinct text is encoded once
for each version of a tokenizer and its count stored under the text's digest.
A later run joins its documents to the stored counts and encodes only what the
cache lacks.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockyard.llm.storage import stored
from dockyard.llm.textblocks import text_blocks, texts_in_pieces


@lru_cache(maxsize=2)
def load_tokenizer(path: str):
    """The tokenizer of a ``.json`` file, without truncation, padding or own threads."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def special_strings(tokenizer) -> tuple[bytes, ...]:
    """The strings that the tokenizer takes out of a text before it splits words."""
    return tuple(t.content.encode() for t in tokenizer.get_added_tokens_decoder().values())


def tokenizer_version(path: str) -> str:
    """Digest of the tokenizer's file and of the library version that runs it."""
    import tokenizers

    with open(path, "rb") as file:
        return hashlib.sha256(tokenizers.__version__.encode() + b"\0" + file.read()).hexdigest()[:32]


def _counts(batches: Iterator[pa.RecordBatch], path: str) -> Iterator[pa.RecordBatch]:
    tokenizer = load_tokenizer(path)
    whole = special_strings(tokenizer)
    for block in text_blocks(batches):
        pieces, codes, ends = texts_in_pieces(block["text"], whole)
        sizes = np.zeros(len(pieces) + 1, "i8")
        for at in range(0, len(pieces), 20_000):
            encoded = tokenizer.encode_batch_fast(pieces[at:at + 20_000], add_special_tokens=False)
            sizes[at:at + len(encoded)] = [len(e) for e in encoded]
        total = np.concatenate([[0], np.cumsum(sizes[codes])])[ends]
        yield pa.RecordBatch.from_arrays(
            [block["digest"].combine_chunks(), pa.array(np.diff(total, prepend=0))],
            ["digest", "n_tokens"])


def _cached(spark, cache: str, version: str) -> DataFrame:
    """The stored counts of this version; none if nothing was stored yet."""
    try:
        held = spark.read.schema("digest string, n_tokens bigint, version string").parquet(cache)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], "digest string, n_tokens bigint")
    # Two runs at once may both have stored a text.
    return held.where(F.col("version") == version).groupBy("digest").agg(F.min("n_tokens").alias("n_tokens"))


def count_tokens(docs: DataFrame, tokenizer_path: str, cache: str) -> DataFrame:
    """Count the tokens of every text and add what was missing to the cache.

    ``docs`` has ``doc_id`` and ``text``; other columns are not read.  A NULL text
    counts as an empty one.  ``cache`` is a folder that all executors reach; it is
    made on first use, grows by each run's new texts and holds a part for every
    tokenizer version.  Counts are the library's own, without begin, end or other
    added tokens; special strings inside a text count as one token each.

    Returns one row for each row of ``docs``: ``doc_id``, ``n_bytes`` (of the UTF-8
    text) and ``n_tokens``.
    """
    spark, version = docs.sparkSession, tokenizer_version(tokenizer_path)
    text = F.coalesce(docs["text"], F.lit(""))
    keyed = docs.select(docs["doc_id"], text.alias("text"), F.sha2(text, 256).alias("digest"),
                        F.xxhash64(docs["doc_id"], text).alias("row_hash"))
    # One row stands for all that hold a text, so copies of it are neither moved nor encoded.
    misses = stored(keyed.groupBy("digest").agg(F.min("row_hash").alias("row_hash"))
                    .join(_cached(spark, cache, version), "digest", "left_anti")
                    .select("row_hash"), "uncounted")
    new = (keyed.select("digest", "text", "row_hash").join(misses, "row_hash", "left_semi")
           .select("digest", "text")
           .mapInArrow(partial(_counts, path=tokenizer_path), "digest string, n_tokens bigint")
           .dropDuplicates(["digest"]))  # rows may repeat as a whole
    new.withColumn("version", F.lit(version)).write.mode("append").partitionBy("version").parquet(cache)
    return (keyed.select("doc_id", F.octet_length("text").cast("bigint").alias("n_bytes"), "digest")
            .join(_cached(spark, cache, version), "digest", "left")
            .select("doc_id", "n_bytes", "n_tokens"))
