"""Jobs over a folder of corpus tables: documents, embeddings, benchmark and labels.

Each takes the session and the folder and returns one row for each document or vector.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockyard.llm import merge_replay, token_store
from dockyard.llm.fuzzy_lines import with_repeated_lines, without_lines
from dockyard.llm.language_id import label_languages, learn_languages
from dockyard.llm.near_copies import near_copies
from dockyard.llm.quality import fit_importance, resampled
from dockyard.llm.periodic_runs import RUN, periodic_runs
from dockyard.llm.storage import new_folder
from dockyard.llm.token_alignment import WORD_PATTERN, align_tokenizers
from dockyard.llm.token_counts import count_tokens
from dockyard.llm.top_products import top_products
from dockyard.llm.vector_groups import vector_groups
from dockyard.llm.winnowing import shared_passages

CONTEXT_TOKENS = 1024


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def _tokenizer(name: str, folder: str | None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones.

    ``held_out`` tells which documents the model never learned from.
    """
    docs = _table(spark, sf_dir, "documents").withColumn(
        "held_out", F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 4 == 2)
    model = learn_languages(docs.where(~F.col("held_out")))
    return label_languages(docs, model).select(
        "doc_id", (F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 4 == 2).alias("held_out"),
        "lang_pred", "score", "spans")


def embedding_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of embeddings of one label with a cosine of 0.93 or more."""
    return vector_groups(_table(spark, sf_dir, "embeddings"), cosine=0.93)


def document_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents that share 80 % of their four-word shingles or more."""
    return near_copies(_table(spark, sf_dir, "documents"), shingle_words=4, percent=80)


def document_token_store(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents' token ids to binary shards and read each back by its key."""
    path = _tokenizer("word_bpe_49k.json", tokenizer_dir)
    store = token_store.write_store(_table(spark, sf_dir, "documents"), new_folder(spark, "token-ids"), path, end_id=1)
    return (token_store.read_documents(spark, store, store.keys)
            .select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"), "copy"))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which documents importance resampling keeps as being like the good ones."""
    docs = _table(spark, sf_dir, "documents").select("doc_id", "text")
    importance = fit_importance(docs, _table(spark, sf_dir, "labels"))
    return resampled(docs, importance).select("doc_id", "log_weight", "kept")


def document_token_counts(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None,
                          cache: str | None = None) -> DataFrame:
    """Token counts of all documents, and which exceed the context of a small model.

    Without ``cache`` a new one is begun; name a lasting folder to count each text once.
    """
    counts = count_tokens(_table(spark, sf_dir, "documents"), _tokenizer("byte_bpe_50k.json", tokenizer_dir),
                          cache or new_folder(spark, "token-counts"))
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def document_encoding(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of all documents' byte-level BPE ids and of the bytes decoded from them."""
    return encoding_digests(_table(spark, sf_dir, "documents"), tokenizer_dir)


def encoding_digests(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode and decode ``docs``; return ``doc_id``, ``n_tokens`` and two SHA-256 digests."""
    return encode_documents(docs, tokenizer_dir).select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), "decoded_sha256")


def encode_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Byte-level BPE ids of ``docs``: ``doc_id``, ``n_tokens``, ``ids`` and ``decoded_sha256``.

    ``ids`` are unsigned 32-bit integers, least byte first; the digest is that of the bytes
    decoded from them.
    """
    path = _tokenizer("byte_bpe_multi_50k.tiktoken", tokenizer_dir)
    decoded = merge_replay.round_trip(docs, path, WORD_PATTERN)
    return decoded.select("doc_id", "n_tokens", "ids", F.sha2("decoded", 256).alias("decoded_sha256"))


def document_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents without the lines that repeat earlier ones."""
    marked = with_repeated_lines(_table(spark, sf_dir, "documents"))
    return marked.select("doc.doc_id", F.size("repeated").alias("n_removed"),
                         without_lines(F.col("doc.text"), F.col("repeated")).alias("text"))


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of each document stand in a benchmark item, and in which items."""
    found = shared_passages(_table(spark, sf_dir, "documents"), _table(spark, sf_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For each hundredth embedding, the ten others with the greatest inner product."""
    found = top_products(_table(spark, sf_dir, "embeddings"), F.col("vec_id") % 100 == 0, k=10, steps=1024)
    return found.select("query_id", "rank", "vec_id", "score")


def run_digests(docs: DataFrame) -> DataFrame:
    """The runs of ``docs``: how many each text has, the one of most periods, and two digests."""
    found = periodic_runs(docs, exponent=4, least_words=6)
    # The runs come by start and period, so of equal ones the first stays.
    best = F.aggregate("runs", F.lit(None).cast(RUN), lambda best, run: F.when(
        best.isNull() | (run["length"] * best["period"] > best["length"] * run["period"]), run).otherwise(best))
    lines = F.transform("runs", lambda run: F.concat(F.concat_ws(",", *[run[c].cast("string") for c in (
        "start", "length", "period")]), F.lit("\n")))
    return (found.withColumn("best", best)
            .select("doc_id", F.size("runs").cast("bigint").alias("n_runs"), "best.start", "best.length", "best.period",
                    F.expr("1000 * best.length div best.period").alias("exponent_milli"),
                    F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
                    F.sha2("collapsed", 256).alias("collapsed_sha256")))


def document_token_alignment(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of a byte-level and of a piece tokenizer go together in each document."""
    found = align_tokenizers(_table(spark, sf_dir, "documents"), _tokenizer("byte_bpe_50k.json", tokenizer_dir),
                             _tokenizer("piece_bpe_32k.model", tokenizer_dir))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return found.withColumn("groups_sha256", digest).drop("groups")
