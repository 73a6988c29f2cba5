"""Token ids of a corpus as raw binary shards, with an index for access by document.

Shards hold nothing but ids, document after document in ascending ``doc_id``
order, as unsigned little-endian integers of two bytes where the vocabulary
allows it and else four.  The index is cut into parts of bounded size.  Each part
is a minimal perfect hash over its documents' keys: it gives every key a place of
its own in arrays that are exactly as long as there are keys, so a lookup costs
the same however many documents there are.  A stored fingerprint of each key
tells documents that the store lacks.

Minimal perfect hashing: keys are thrown on a row of bits; those that fall on a
bit alone keep it, the others go on to a next, shorter row.  A key's place is the
number of set bits before its own.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from functools import lru_cache, partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockyard.llm.storage import stored
from dockyard.llm.textblocks import gather_ragged, mixed, ragged_binary, text_blocks, texts_in_pieces
from dockyard.llm.token_counts import load_tokenizer, special_strings

KEYS_PER_PART = 100_000


class TokenStore(NamedTuple):
    """Where a store lies: the shards' folder, the tables ``shards`` and ``index``, and
    the ``keys`` of all its documents."""

    folder: str
    shards: DataFrame
    index: DataFrame
    keys: DataFrame
    parts: int


def _open_folder(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder (local, HDFS or object store) and the path in it."""
    if folder.startswith("file:/") and not folder.startswith("file://"):
        folder = "file://" + folder[len("file:"):]
    return fs.FileSystem.from_uri(folder)


# --- encoding -------------------------------------------------------------------------

@lru_cache(maxsize=2)
def _word_ends(path: str) -> np.ndarray | None:
    """For each id, whether its token ends a word; None if the vocabulary marks no ends."""
    tokenizer = load_tokenizer(path)
    suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
    if not suffix:
        return None
    ends = np.zeros(tokenizer.get_vocab_size(), bool)
    ends[[i for token, i in tokenizer.get_vocab().items() if token.endswith(suffix)]] = True
    return ends


def encode_pieces(pieces: list[str], path: str) -> tuple[np.ndarray, np.ndarray]:
    """All ids of the pieces, one after the other, and how many each piece has.

    Where the vocabulary marks the ends of words, plain words are encoded many to
    a text, which is faster, and told apart by those marks.
    """
    tokenizer, ends = load_tokenizer(path), _word_ends(path)
    words = [p[1:] if p[:1] == " " else p for p in pieces]
    plain = np.fromiter(map(str.isalpha, words), bool, len(words)) if ends is not None \
        else np.zeros(len(words), bool)
    ids: list[np.ndarray] = []
    order: list[np.ndarray] = []
    sizes = np.zeros(len(pieces), "i8")

    def one_by_one(which: np.ndarray) -> None:
        for at in range(0, len(which), 20_000):
            part = which[at:at + 20_000]
            found = [e.ids for e in tokenizer.encode_batch_fast([pieces[i] for i in part.tolist()],
                                                                add_special_tokens=False)]
            sizes[part] = [len(f) for f in found]
            ids.append(np.fromiter((i for f in found for i in f), "u4", int(sizes[part].sum())))
            order.append(part)

    one_by_one(np.flatnonzero(~plain))
    together = np.flatnonzero(plain)
    groups = [together[at:at + 500] for at in range(0, len(together), 500)]
    for at in range(0, len(groups), 40):
        some = groups[at:at + 40]
        texts = [" ".join([words[i] for i in group.tolist()]) for group in some]
        for group, encoded in zip(some, tokenizer.encode_batch_fast(texts, add_special_tokens=False)):
            found = np.array(encoded.ids, "u4")
            last = np.flatnonzero(ends[found])
            if len(last) != len(group):  # a letter that the tokenizer takes for two words
                one_by_one(group)
                continue
            sizes[group] = np.diff(last, prepend=-1)
            ids.append(found)
            order.append(group)
    if not order:
        return np.zeros(0, "u4"), sizes
    ranked = np.concatenate(order)
    flat = np.concatenate(ids)
    begin = np.zeros(len(pieces), "i8")
    begin[ranked] = np.cumsum(sizes[ranked]) - sizes[ranked]
    return gather_ragged(flat, begin, sizes), sizes


def _write_shard(batches: Iterator[pa.RecordBatch], folder: str, path: str, end_id: int,
                 width: int) -> Iterator[pa.RecordBatch]:
    """Write one partition's ids to a new file and describe its documents.

    A repeated attempt writes a file of its own; only the files named in the rows of
    successful attempts belong to the store.
    """
    shard = TaskContext.get().partitionId()
    name = f"ids-{shard:06d}-{uuid.uuid4().hex}.bin"
    system, place = _open_folder(folder)
    whole = special_strings(load_tokenizer(path))
    written, last, copies = 0, (), 0
    out = None
    for block in text_blocks(batches):
        if out is None:
            system.create_dir(place, recursive=True)
            out = system.open_output_stream(f"{place}/{name}")
        pieces, codes, ends = texts_in_pieces(block["text"], whole)
        # One more piece stands for the end of a document.
        piece_ids, sizes = encode_pieces(pieces, path)
        piece_ids = np.append(piece_ids, np.uint32(end_id)).astype(f"<u{width}")
        sizes = np.append(sizes, 1)
        begin = np.cumsum(sizes) - sizes
        codes = np.insert(codes, ends, len(pieces))
        ends = ends + np.arange(1, len(ends) + 1)
        out.write(gather_ragged(piece_ids, begin[codes], sizes[codes]))
        stops = np.concatenate([[0], np.cumsum(sizes[codes])])[ends]
        starts = np.concatenate([[0], stops[:-1]]) + written
        numbers = []
        for doc_id in block["doc_id"].to_pylist():
            copies = copies + 1 if last == (doc_id,) else 0
            last = (doc_id,)
            numbers.append(copies)
        n = len(ends)
        yield pa.RecordBatch.from_arrays(
            [block["doc_id"].combine_chunks(), pa.array(numbers, pa.int64()),
             pa.array(np.full(n, shard)), pa.array([name] * n), pa.array(starts),
             pa.array(np.diff(stops, prepend=0))],
            ["doc_id", "copy", "shard", "file", "first", "n_tokens"])
        written += int(stops[-1])
    if out is not None:
        out.close()


# --- minimal perfect hash -------------------------------------------------------------

def key_hashes(doc_ids: pd.Series, copies: pd.Series, seed: int) -> np.ndarray:
    """64-bit hashes of documents' keys: the id, or its absence, and the copy's number."""
    ids = doc_ids.fillna(0).astype("i8").to_numpy().astype("u8")
    more = copies.to_numpy("i8").astype("u8") + (doc_ids.isna().to_numpy().astype("u8") << np.uint64(62))
    return mixed(mixed(ids + mixed(np.array([seed], "u8"))) + more)


def build_hash(keys: np.ndarray) -> tuple[list[int], np.ndarray] | None:
    """Rows of bits that give each of the distinct ``keys`` a bit of its own.

    Returns the rows' lengths and their bits; None if two keys are equal.
    """
    lengths, rows, left = [], [], keys
    while len(left):
        if len(lengths) == 60:
            return None
        size = max(8, int(1.5 * len(left)))
        at = (mixed(left + np.uint64(len(lengths))) % np.uint64(size)).astype("i8")
        alone = np.bincount(at, minlength=size) == 1
        lengths.append(size)
        rows.append(alone)
        left = left[~alone[at]]
    return lengths, np.concatenate(rows) if rows else np.zeros(0, bool)


def places_of(keys: np.ndarray, lengths: list[int], bits: np.ndarray) -> np.ndarray:
    """The place of each key, from 0 to one less than there are keys; -1 for some others."""
    before = np.cumsum(bits) - bits
    out, open_, base = np.full(len(keys), -1, "i8"), np.arange(len(keys)), 0
    for level, size in enumerate(lengths):
        at = base + (mixed(keys[open_] + np.uint64(level)) % np.uint64(size)).astype("i8")
        own = bits[at]
        out[open_[own]] = before[at[own]]
        open_, base = open_[~own], base + size
    return out


def _fingerprints(keys: np.ndarray) -> np.ndarray:
    return (mixed(~keys) >> np.uint64(32)).astype("u4")


def _index_part(entries: pd.DataFrame) -> pd.DataFrame:
    built, seed = None, -1
    while built is None:  # equal hashes of different keys part under another seed
        seed += 1
        keys = key_hashes(entries["doc_id"], entries["copy"], seed)
        built = build_hash(keys)
    lengths, bits = built
    order = np.argsort(places_of(keys, lengths, bits))
    column = lambda name, kind: entries[name].to_numpy()[order].astype(kind).tobytes()
    return pd.DataFrame([{
        "part": entries["part"].iloc[0], "seed": seed, "lengths": lengths,
        "bits": np.packbits(bits).tobytes(), "fingerprints": _fingerprints(keys)[order].tobytes(),
        "shards": column("shard", "<i4"), "firsts": column("first", "<i8"),
        "sizes": column("n_tokens", "<i8")}])


def _find(wanted: pd.DataFrame, index: pd.DataFrame) -> pd.DataFrame:
    found = wanted[["doc_id", "copy"]].copy()
    if not len(index) or not len(wanted):
        return pd.DataFrame({"doc_id": [], "copy": [], "shard": [], "first": [], "n_tokens": []})
    part = index.iloc[0]
    lengths = list(part["lengths"])
    bits = np.unpackbits(np.frombuffer(part["bits"], "u1"), count=sum(lengths)).astype(bool)
    keys = key_hashes(wanted["doc_id"], wanted["copy"], int(part["seed"]))
    at = places_of(keys, lengths, bits)
    there = (at >= 0) & (np.frombuffer(part["fingerprints"], "u4")[at] == _fingerprints(keys))
    at = at[there]
    return found[there].assign(shard=np.frombuffer(part["shards"], "<i4")[at],
                               first=np.frombuffer(part["firsts"], "<i8")[at],
                               n_tokens=np.frombuffer(part["sizes"], "<i8")[at])


# --- the store ------------------------------------------------------------------------

def write_store(docs: DataFrame, folder: str, tokenizer_path: str, end_id: int) -> TokenStore:
    """Encode every text, append ``end_id`` to each and write shards and index.

    ``docs`` has ``doc_id`` (an integer) and ``text``; other columns are not read.  A
    NULL text has the end id only.  A NULL ``doc_id`` comes first.  Documents that
    repeat a ``doc_id`` follow each other and have the copy numbers 0, 1 and so on.
    ``folder`` must be new and on storage that all executors reach.
    """
    vocabulary = max(load_tokenizer(tokenizer_path).get_vocab_size(), end_id + 1)
    width = 2 if vocabulary <= 2**16 else 4
    ordered = (docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id", F.xxhash64("text")))
    entries = stored(ordered.mapInArrow(
        partial(_write_shard, folder=folder, path=tokenizer_path, end_id=end_id, width=width),
        "doc_id bigint, copy bigint, shard bigint, file string, first bigint, n_tokens bigint"), "entries")
    # One row for each shard, of which there are as many as tasks wrote.
    sums = (entries.groupBy("shard").agg(F.first("file").alias("file"), F.sum("n_tokens").alias("ids"),
                                         F.count(F.lit(1)).alias("documents")).orderBy("shard").collect())
    rows, before = [], 0
    for s in sums:
        rows.append((s["shard"], s["file"], before, width))
        before += s["ids"]
    shards = docs.sparkSession.createDataFrame(rows, "shard bigint, file string, before bigint, width int")
    parts = max(1, -(-sum(s["documents"] for s in sums) // KEYS_PER_PART))
    index = stored(
        entries.withColumn("part", F.pmod(F.xxhash64("doc_id", "copy"), F.lit(parts)))
        .groupBy("part").applyInPandas(
            _index_part, "part bigint, seed int, lengths array<bigint>, bits binary, fingerprints binary, "
            "shards binary, firsts binary, sizes binary"), "index")
    return TokenStore(folder, shards, index, entries.select("doc_id", "copy"), parts)


def _read_ids(batches: Iterator[pa.RecordBatch], folder: str) -> Iterator[pa.RecordBatch]:
    """Read each row's ids from its shard; rows come by shard and place."""
    system, place = _open_folder(folder)
    name, file = None, None
    for batch in batches:
        files = batch.column("file").to_pylist()
        first, size = batch.column("first").to_numpy(), batch.column("n_tokens").to_numpy()
        width = batch.column("width").to_numpy()
        at = 0
        while at < len(files):
            # Neighbours in a shard are read together, some 4 million ids at a time.
            upto = at + 1
            while (upto < len(files) and files[upto] == files[at]
                   and first[upto] == first[upto - 1] + size[upto - 1]
                   and first[upto] + size[upto] - first[at] < 4_000_000):
                upto += 1
            if files[at] != name:
                if file is not None:
                    file.close()
                name, file = files[at], system.open_input_file(f"{place}/{files[at]}")
            file.seek(int(first[at] * width[at]))
            ids = np.frombuffer(file.read(int(size[at:upto].sum() * width[at])), f"<u{width[at]}")
            part = batch.slice(at, upto - at)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), part.column("copy"),
                 pa.array(first[at:upto] + part.column("before").to_numpy()), part.column("n_tokens"),
                 ragged_binary(ids.astype("<u4"), np.cumsum(size[at:upto]))],
                ["doc_id", "copy", "start", "n_tokens", "ids"])
            at = upto
    if file is not None:
        file.close()


def read_documents(spark: SparkSession, store: TokenStore, keys: DataFrame) -> DataFrame:
    """Look up documents in the index and read their ids from the shards.

    ``keys`` has ``doc_id`` and ``copy`` (0 for the first document of an id), each
    pair once.  Keys that the store lacks give no row.  Returns ``doc_id``, ``copy``,
    ``start`` (ids of all documents before it), ``n_tokens`` and ``ids`` (unsigned
    32-bit integers, least byte first).
    """
    wanted = keys.select(F.col("doc_id").cast("bigint").alias("doc_id"),
                         F.col("copy").cast("bigint").alias("copy"))
    wanted = wanted.withColumn("part", F.pmod(F.xxhash64("doc_id", "copy"), F.lit(store.parts)))
    found = (wanted.groupBy("part").cogroup(store.index.groupBy("part"))
             .applyInPandas(_find, "doc_id bigint, copy bigint, shard bigint, first bigint, n_tokens bigint"))
    return (found.join(F.broadcast(store.shards), "shard")
            .repartitionByRange("shard", "first").sortWithinPartitions("shard", "first")
            .mapInArrow(partial(_read_ids, folder=store.folder),
                        "doc_id bigint, copy bigint, start bigint, n_tokens bigint, ids binary"))
