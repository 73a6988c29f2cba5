"""From raw documents to training tokens, in five stages.

Each stage takes the documents that the one before it kept and returns those that it
keeps, with the columns of ``documents``; the last one returns token ids.  Between
stages the documents are stored, so a failure repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dockyard.llm.fuzzy_lines import without_repeated_lines
from dockyard.llm.near_copies import without_near_copies
from dockyard.llm.quality import good_documents
from dockyard.llm.queries import encode_documents
from dockyard.llm.storage import stored
from dockyard.llm.winnowing import without_shared_passages


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that are like those labelled good."""
    return good_documents(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take out lines that repeat an earlier one."""
    return without_repeated_lines(docs)


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return without_near_copies(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    return without_shared_passages(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each text; the digest of the decoded bytes tells that nothing was lost."""
    return encode_documents(docs)


STAGES = [
    ("quality classifier", keep_good),
    ("line dedup", drop_repeated_lines),
    ("near-copy dedup", keep_one_copy),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("token ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` of the folder ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
