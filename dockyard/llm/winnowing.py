"""Benchmark passages in a corpus, found by winnowed fingerprints.

Of every ten neighbouring words, the least hash of their six-word sequences is
the fingerprint.  A passage of ten words that stands in both a document and a
benchmark item gives the same fingerprint in both, so none is missed.  Documents
that share a fingerprint with an item are looked at again: each shared place is
extended to its ten words and these are compared as text.

All steps are column expressions and joins.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockyard.llm.storage import new_folder, stored
from dockyard.operators.groups import broadcast_limit, materialize_measured

WINDOW = 10
SEQUENCE = 6

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words_of(text: Column) -> Column:
    """Runs of letters, digits and non-ASCII characters, with A to Z in lower case."""
    apart = F.regexp_replace(F.translate(F.coalesce(text, F.lit("")), _UPPER, _LOWER),
                             r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", " ")
    trimmed = F.trim(apart)
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, " "))


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often ``use`` refers to it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def fingerprints(words: Column, length: int) -> Column:
    """A hash for each ``length`` neighbouring words, by the place where they begin.

    For ten words it is the least hash of the six-word sequences among them, so
    neighbouring places mostly have the same one; for fewer, the hash of them all.
    """
    width = SEQUENCE if length == WINDOW else length

    def hashed(held: Column) -> Column:
        count = F.greatest(F.size(held) - width + 1, F.lit(0))
        return F.transform(F.slice(held, 1, count),
                           lambda _, i: F.xxhash64(F.lit(length), F.slice(held, i + 1, width)))

    def least(hashes: Column) -> Column:
        places = F.greatest(F.size(hashes) - (WINDOW - SEQUENCE), F.lit(0))
        return F.transform(F.slice(hashes, 1, places),
                           lambda _, i: F.array_min(F.slice(hashes, i + 1, WINDOW - SEQUENCE + 1)))

    hashes = _bound(words, hashed)
    return _bound(hashes, least) if length == WINDOW else hashes


def _sized(df: DataFrame, name: str) -> DataFrame:
    """Store ``df``; let joins broadcast it only if its measured size allows that."""
    spark = df.sparkSession
    held, _, size = materialize_measured(df, new_folder(spark, name))
    return F.broadcast(held) if size <= broadcast_limit(spark) else held.hint("merge")


def shared_passages(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Find the words of each document that stand in a passage of a benchmark item.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``;
    other columns are not read.  A passage is ten neighbouring words of an item, or
    all words of an item that has fewer.  Items without words match nothing.

    Returns one row for each row of ``docs``: ``doc_id``, ``row_hash``
    (``xxhash64`` of ``doc_id`` and ``text``), ``n_words``, ``n_hit`` (words inside
    any passage), ``items`` (the matched items' ids as strings, sorted; a NULL id
    counts as no name but its words are hit) and ``spans`` (first word and length
    of each matched passage, by place).
    """
    item_words = items.select(F.col("item_id").cast("string").alias("item_id"),
                              words_of(F.col("text")).alias("words")).where("size(words) > 0")
    item_words = item_words.withColumn("length", F.least(F.size("words"), F.lit(WINDOW)))
    lengths = sorted(r[0] for r in item_words.select("length").distinct().collect())  # ten at most
    passages = stored(item_words.select(
        "item_id", "length", "words",
        F.explode(F.sequence(F.lit(1), F.size("words") - F.col("length") + 1)).alias("at"))
        .select("item_id", "length",
                F.array_join(F.slice("words", F.col("at"), F.col("length")), " ").alias("passage"))
        .distinct(), "passages")
    marks = [item_words.where(F.col("length") == n)
             .select(F.explode(fingerprints(F.col("words"), n)).alias("mark")) for n in lengths]
    if not marks:
        return docs.select("doc_id", F.xxhash64("doc_id", "text").alias("row_hash"),
                           F.size(words_of(F.col("text"))).cast("bigint").alias("n_words"),
                           F.lit(0).cast("bigint").alias("n_hit"),
                           F.array().cast("array<string>").alias("items"),
                           F.array().cast("array<struct<start:int,length:int>>").alias("spans"))
    found = marks[0]
    for more in marks[1:]:
        found = found.union(more)
    item_marks = _sized(found.distinct(), "marks")

    # First look: which documents share any fingerprint.  One row for each goes on.
    split = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("row_hash"),
                        words_of(F.col("text")).alias("words"))
    doc_marks = F.array_distinct(F.concat(*[fingerprints(F.col("words"), n) for n in lengths]))
    counted = stored(split.select("doc_id", "row_hash", F.size("words").cast("bigint").alias("n_words"),
                                  doc_marks.alias("marks")), "document-marks")
    suspects = stored(counted.select("row_hash", F.explode("marks").alias("mark"))
                      .join(item_marks, "mark", "left_semi").select("row_hash").distinct(), "suspects")

    # Second look, at those documents only: extend each shared place to its words.
    again = split.join(suspects, "row_hash", "left_semi").dropDuplicates(["row_hash"])
    places = [again.select("row_hash", "words", F.posexplode(fingerprints(F.col("words"), n))
                           .alias("start", "mark"))
              .join(item_marks, "mark", "left_semi")
              .select("row_hash", "start", F.lit(n).alias("length"),
                      F.array_join(F.slice("words", F.col("start") + 1, n), " ").alias("passage"))
              for n in lengths]
    candidates = places[0]
    for more in places[1:]:
        candidates = candidates.union(more)
    hits = (candidates.join(_sized(passages, "sized-passages"), ["length", "passage"])
            .groupBy("row_hash")
            .agg(F.array_sort(F.collect_set("item_id")).alias("items"),
                 F.array_sort(F.collect_set(F.struct("start", "length"))).alias("spans")))
    return (counted.drop("marks").join(hits, "row_hash", "left")
            .select("doc_id", "row_hash", "n_words",
                    F.coalesce(covered("spans"), F.lit(0)).cast("bigint").alias("n_hit"),
                    F.coalesce("items", F.array().cast("array<string>")).alias("items"),
                    F.coalesce("spans", F.array().cast("array<struct<start:int,length:int>>"))
                    .alias("spans")))


def covered(spans: str) -> Column:
    """How many words the sorted spans cover together."""
    def further(so_far: Column, span: Column) -> Column:
        end = span["start"] + span["length"]
        return F.struct((so_far["n"] + F.greatest(end - F.greatest(span["start"], so_far["end"]), F.lit(0)))
                        .alias("n"), F.greatest(end, so_far["end"]).alias("end"))

    return F.aggregate(spans, F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")), further,
                       lambda total: total["n"])


def without_shared_passages(docs: DataFrame, items: DataFrame, least_words: int = WINDOW) -> DataFrame:
    """``docs`` with the same columns, less the documents that hold a benchmark passage.

    Only passages of ``least_words`` words count, by default ten.  Items of fewer, such as "Yes.",
    are phrases that any text may hold; a smaller ``least_words`` lets them remove documents too.
    """
    whole = F.exists("spans", lambda span: span["length"] >= least_words)
    leaks = shared_passages(docs, items).where(whole).select(F.col("row_hash").alias("_leak")).distinct()
    return docs.join(leaks, F.xxhash64(docs["doc_id"], docs["text"]) == leaks["_leak"], "left_anti")
