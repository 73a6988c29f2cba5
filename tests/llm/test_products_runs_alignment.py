"""Greatest products, periodic runs and aligned tokenizers against plain versions."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from dockyard.llm.periodic_runs import find_runs, periodic_runs
from dockyard.llm.queries import run_digests
from dockyard.llm.token_alignment import align_tokenizers
from dockyard.llm.top_products import cover_tree, leaves, top_products

# Texts that are missing, empty, blank, repeated, mixed or very long; one column has a clashing name.
ODD = [(1, None), (2, ""), (3, " \n\t "), (4, "one two"), (4, "one two"), (None, "a a a a a a a"),
       (5, "don't  stop\n\n we'll GO 12,5 <|endoftext|> <s> é É мир 你好 🎉 ½ x　y aaaaaaaaaaaa's "),
       (6, "a ▁b"), (7, " x  y"), (8, "to be or not " * 30_000), (9, "x\x00y   z")]


def docs_of(spark, rows):
    return spark.createDataFrame([(*row, 1) for row in rows], "doc_id bigint, text string, runs int")


# --- greatest products ----------------------------------------------------------------

def expected_products(rows: list[tuple], asked, k: int) -> list[tuple]:
    usable = [(i, v_id, [int(np.floor(1024 * x)) for x in v]) for i, (v_id, v) in enumerate(rows)
              if v and all(x is not None and np.isfinite(x) for x in v)]
    out = []
    for i, query, one in usable:
        if query is not None and asked(query):
            scores = sorted((-sum(a * b for a, b in zip(one, two)), v_id) for j, v_id, two in usable
                            if j != i and len(two) == len(one))
            out += [(query, rank, v_id, -score) for rank, (score, v_id) in enumerate(scores[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize("clustered", [True, False])
def test_greatest_products_match_all_pairs(spark, clustered):
    noise = np.random.default_rng(4)
    base = 3 * noise.standard_normal((6, 8))
    vectors = base[noise.integers(0, 6, 900)] + 0.05 * noise.standard_normal((900, 8)) if clustered \
        else noise.standard_normal((900, 8))
    vectors[300:600] = vectors[0]  # a third of all rows are copies
    rows = [(i, v.astype("f4").astype("f8").tolist()) for i, v in enumerate(vectors)]
    rows += [(1000, None), (1010, []), (1020, [None] * 8), (1030, [float("nan")] * 8), (1040, [1.0]), (1050, [2.0]),
             (1060, [0.0] * 8), (20, [1.0] * 8)]
    table = spark.createDataFrame([(*r, "x") for r in rows], "vec_id bigint, embedding array<double>, cell string")
    found = top_products(table, F.col("vec_id") % 10 == 0, k=5, sample_rows=200, block_rows=150).collect()
    assert sorted(map(tuple, found)) == expected_products(rows, lambda i: i % 10 == 0, 5)


def test_cover_trees_nest_and_separate():
    noise = np.random.default_rng(5)
    points = noise.standard_normal((5, 3))[noise.integers(0, 5, 2000)] * 4 + 0.1 * noise.standard_normal((2000, 3))
    root = cover_tree(points)
    assert sorted(np.concatenate([leaf.rows for leaf in leaves(root)])) == list(range(2000)) and root.children
    waiting = [root]
    while waiting:
        node = waiting.pop()
        assert np.linalg.norm(points[node.rows] - points[node.centre], axis=1).max() <= node.radius + 1e-9
        centres = points[[child.centre for child in node.children]]
        for i, child in enumerate(node.children):
            assert child.radius <= node.radius / 2 + 1e-9
            assert (np.linalg.norm(centres[:i] - centres[i], axis=1) > node.radius / 2).all()
        waiting += node.children


def test_greatest_products_of_no_vectors(spark):
    none = spark.createDataFrame([], "vec_id bigint, embedding array<float>")
    assert top_products(none, F.lit(True)).count() == 0
    one = spark.createDataFrame([(1, [1.0])], "vec_id bigint, embedding array<float>")
    assert top_products(one, F.lit(True)).count() == 0


# --- periodic runs --------------------------------------------------------------------

def plain_runs(words: list, exponent: int = 4, least: int = 6) -> list[tuple]:
    """All runs as (start, length, period), by trying every period."""
    out, n = [], len(words)
    for q in range(1, n // exponent + 1):
        i = 0
        while i + q < n:
            j = i
            while j + q < n and words[j] == words[j + q]:
                j += 1
            length = j - i + q
            if j > i and length >= max(least, exponent * q) and not any(
                    all(words[x] == words[x + p] for x in range(i, i + length - p)) for p in range(1, q)):
                out.append((i, length, q))
            i = j + 1
    return sorted(out, key=lambda run: (run[0], run[2]))


def test_runs_match_a_search_of_all_periods():
    pick = random.Random(1)
    for _ in range(400):
        texts = []
        for _ in range(3):
            words = [pick.randrange(pick.choice([2, 3, 6])) for _ in range(pick.randrange(60))]
            period = [pick.randrange(3) for _ in range(pick.randrange(1, 25))]
            at = pick.randrange(len(words) + 1)
            words[at:at] = (period * 9)[:pick.randrange(8 * len(period))]
            texts.append(words)
        firsts = np.cumsum([0] + [len(words) for words in texts])
        flat = np.array([word for words in texts for word in words], "i4")
        for exponent, least in ((4, 6), (3, 2), (5, 8)):
            expected = [(k, *run) for k, words in enumerate(texts) for run in plain_runs(words, exponent, least)]
            assert [tuple(run) for run in find_runs(flat, firsts, exponent, least).tolist()] == expected


def test_runs_and_what_is_left_of_odd_texts(spark):
    rows = ODD[:8] + [(6, "so so so so so so it it goes on and on and on and on and on end"), (7, "é " * 9 + "\n")]
    found = sorted((str(r.doc_id), [tuple(x) for x in r.runs], r.collapsed)
                   for r in periodic_runs(docs_of(spark, rows)).collect())
    expected = []
    for doc_id, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = plain_runs(words)
        gone = {i for start, length, q in runs for i in range(start + q, start + length)}
        expected.append((str(doc_id), runs, " ".join(w for i, w in enumerate(words) if i not in gone)))
    assert found == sorted(expected)
    long = periodic_runs(docs_of(spark, ODD)).where("doc_id = 8").first()
    assert [tuple(x) for x in long.runs] == [(0, 120_000, 4)] and long.collapsed == "to be or not"
    assert periodic_runs(docs_of(spark, [])).count() == 0


def test_run_digests_take_the_run_of_most_periods(spark):
    text = "a b c a b c a b c a b c x y y y y y y y z z z z z z z"
    row = run_digests(docs_of(spark, [(1, text), (2, None)])).orderBy("doc_id").collect()
    lines = "0,12,3\n13,7,1\n20,7,1\n"
    assert tuple(row[0])[:6] == (1, 3, 13, 7, 1, 7000)
    assert row[0].runs_sha256 == hashlib.sha256(lines.encode()).hexdigest()
    assert row[0].collapsed_sha256 == hashlib.sha256(b"a b c x y z").hexdigest()
    empty = hashlib.sha256(b"").hexdigest()
    assert tuple(row[1]) == (2, 0, None, None, None, None, empty, empty)


# --- aligned tokenizers ---------------------------------------------------------------

def test_alignment_matches_whole_texts_encoded_by_the_libraries(spark):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    paths = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    first, second = Tokenizer.from_file(paths[0]), SentencePieceProcessor(model_file=paths[1])
    first.encode_special_tokens = True
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in visible]
    value = {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(others)}
    pick = random.Random(2)
    rows = [row for row in ODD if row[0] != 8]
    rows += [(20 + i, "".join(pick.choice(["the ", "ing", " Über", "naïve", ".", ",", "\n", "  ", "x", "42", "ß", " "])
                              for _ in range(pick.randrange(40)))) for i in range(60)]

    def tokens(text):
        one = first.encode(" " + text, add_special_tokens=False).ids
        two = second.encode(text)
        spelled = [[bytes(value[c] for c in first.id_to_token(i)) for i in one],
                   [bytes([int(p[3:5], 16)]) if re.fullmatch("<0x..>", p) else p.replace("▁", " ").encode()
                    for p in map(second.id_to_piece, two)]]
        whole = all(b"".join(s) == (" " + text).encode() for s in spelled)
        return ([list(zip(np.cumsum([len(t) for t in s]).tolist(), ids)) for s, ids in zip(spelled, (one, two))]
                if text and whole else [[], []])

    encoded = [(doc_id, *map(dict, tokens(text or ""))) for doc_id, text in rows]
    counts = Counter((one[end], two[end]) for _, one, two in encoded for end in one.keys() & two.keys())
    most = {}
    for (_, b), n in counts.items():
        most[b] = max(n, most.get(b, 0))
    expected = []
    for doc_id, one, two in encoded:
        ends, groups, before = sorted(one.keys() & two.keys()), [], 0
        for end in ends:
            groups.append("|".join(",".join(str(i) for e, i in side.items() if before < e <= end) for side in (one, two)))
            before = end
        linked = [(one[end], two[end]) for end in ends]
        expected.append((str(doc_id), len(one), len(two), len(ends), len(ends),
                         sum(counts[pair] == most[pair[1]] for pair in linked), sum(counts[pair] for pair in linked),
                         ";".join(groups)))
    found = align_tokenizers(docs_of(spark, rows), *paths).collect()
    assert sorted((str(r.doc_id), *tuple(r)[1:]) for r in found) == sorted(expected)
    assert sum(row[1] == 0 for row in expected) in range(3, 15)
    assert align_tokenizers(docs_of(spark, []), *paths).count() == 0
