"""The corpus jobs on small made-up rows, against brute force, libraries and round trips."""

from __future__ import annotations

import glob
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from dockyard.llm import merge_replay, token_store
from dockyard.llm.buckets import _with_links, shared_buckets
from dockyard.llm.components import component_ids
from dockyard.llm.fuzzy_lines import (
    _lines,
    repeated_lines,
    simhash_blocks,
    with_repeated_lines,
    within_distance,
    without_repeated_lines,
)
from dockyard.llm.language_id import best_path, label_languages, learn_languages
from dockyard.llm.near_copies import near_copies, without_near_copies
from dockyard.llm.quality import (
    FEATURES,
    Importance,
    features,
    fit_importance,
    good_documents,
    kth_greatest,
    log_ratios,
    log_weights,
    resampled,
)
from dockyard.llm.queries import WORD_PATTERN
from dockyard.llm.secrets import find_secrets, train_secret_model
from dockyard.llm.storage import new_folder
from dockyard.llm.token_counts import count_tokens
from dockyard.llm.vector_groups import vector_groups
from dockyard.llm.winnowing import shared_passages, without_shared_passages
from dockyard.session import shared_dir

DOCS = "doc_id bigint, text string, row_hash string, _copy int"  # two columns with names the jobs use


def words(seed: int, n: int) -> list[str]:
    """Made-up words."""
    pick = random.Random(seed)
    return ["".join(pick.choice("abcdefghijklmnop") for _ in range(pick.randint(2, 8))) for _ in range(n)]


def docs_of(spark, texts: list[tuple]):
    return spark.createDataFrame([(*row, "x", 1) for row in texts], DOCS)


@pytest.fixture(scope="module")
def odd(spark):
    """Texts that are missing, empty, blank, very long, repeated or in many scripts."""
    long = " ".join(words(1, 40_000))
    changed = words(2, 100)
    near = changed[:50] + ["other"] + changed[51:]
    return docs_of(spark, [
        (1, " ".join(changed)), (2, " ".join(near)), (3, None), (4, ""), (5, " \n\t "), (6, long), (7, long),
        (8, "One two"), (9, "one  TWO"), (9, "one  TWO"), (None, "one two"), (None, None),
        (10, "don't  stop\n\n we'll GO 12,5 <|endoftext|> é É мир 你好 🎉 ½ x　y aaaaaaaaaaaa's")])


@pytest.fixture(scope="module")
def none(spark):
    return docs_of(spark, [])


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_components_of_a_chain_and_of_odd_links(spark):
    chain = [(i, i + 1) for i in range(1, 40)] + [(50, 50), (61, 60), (60, 61), (None, 1)]
    found = {r.node: r.component for r in component_ids(spark.createDataFrame(chain, "a int, b int")).collect()}
    assert found == {**{i: 1 for i in range(1, 41)}, 60: 60, 61: 60}
    assert component_ids(spark.createDataFrame([], "a int, b int")).count() == 0


def test_near_copies_match_all_pairs(spark, odd, none):
    pick, rows = random.Random(4), []
    for group in range(6):
        base = words(group, 60)
        for copy in range(5):
            text = list(base)
            for _ in range(copy):
                text[pick.randrange(60)] = "new"
            rows.append((100 + 10 * group + copy, " ".join(text)))
    docs = odd.union(docs_of(spark, rows))
    sets, parent = [], {}
    for r in docs.collect():
        held = re.findall(r"[^\x20\x09-\x0D]+", (r.text or "").lower())
        sets.append((r.doc_id, {tuple(held[i:i + 4]) for i in range(max(1, len(held) - 3))} if held else set()))

    def root(i):
        while parent.get(i, i) != i:
            i = parent[i]
        return i

    for i, (_, one) in enumerate(sets):
        for j, (_, two) in enumerate(sets[:i]):
            if one and two and 100 * len(one & two) >= 80 * len(one | two):
                parent[root(i)] = root(j)
    smallest = {}
    for i, (doc_id, _) in enumerate(sets):
        if doc_id is not None:
            smallest[root(i)] = min(doc_id, smallest.get(root(i), doc_id))
    expected = sorted((str(d), len(s), smallest.get(root(i))) for i, (d, s) in enumerate(sets))
    found = near_copies(docs, shingle_words=4).collect()
    assert sorted(((str(r.doc_id), r.n_shingles, r.component_id) for r in found), key=str) == sorted(expected, key=str)
    left = without_near_copies(odd)
    assert left.columns == odd.columns
    assert sorted(str(r.doc_id) for r in left.collect()) == ["1", "10", "3", "4", "5", "6", "8", "None"]
    assert near_copies(none).count() == 0


def test_near_copies_go_by_row_not_by_id(spark):
    copy, own, other, twice = (" ".join(words(seed, 30)) for seed in range(20, 24))
    docs = docs_of(spark, [(1, copy), (None, copy), (None, own), (7, copy), (7, other), (8, twice), (8, twice),
                           (None, None), (None, None)])
    left = sorted(((r.doc_id, r.text) for r in without_near_copies(docs).collect()), key=str)
    assert left == sorted([(1, copy), (None, own), (7, other), (8, twice), (None, None), (None, None)], key=str)


def test_edit_distance_matches_the_full_table():
    pick = random.Random(5)

    def distance(one, two):
        row = list(range(len(two) + 1))
        for i, x in enumerate(one, 1):
            new = [i]
            for j, y in enumerate(two, 1):
                new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
            row = new
        return row[-1]

    for _ in range(3000):
        one, two = ([pick.randrange(3) for _ in range(pick.randrange(10))] for _ in range(2))
        most = pick.randrange(5)
        assert within_distance(np.array(one, "u8"), np.array(two, "u8"), most) == (distance(one, two) <= most)


def edited(line: list, new: list, pick: random.Random) -> list:
    """``line`` after one edit for each of the ``new`` words: it replaces a word, is added, or one goes."""
    line = list(line)
    for word in new:
        at = pick.randrange(len(line))
        line[at:at + 1] = pick.choice([[word], [word, line[at]], [] if len(line) > 1 else [word]])
    return line


def test_similar_lines_have_a_simhash_block_in_common():
    pick = random.Random(12)
    for shortest, longest, similarity in ((10, 50, 0.9), (50, 1200, 0.9), (20, 100, 0.95)):
        flat, starts, upto = [], [], 0
        for _ in range(600):
            one = [pick.randrange(1, 5000) for _ in range(pick.randint(shortest, longest))]
            new = [pick.randrange(10**6, 10**9) for _ in range(int((1 - similarity) * len(one) + 1e-9))]
            two = edited(one, new, pick)
            for line in (one, two):
                starts.append(upto)
                flat += line
                upto += len(line)
        lines, blocks = simhash_blocks(np.array(flat, "u8"), np.array(starts), similarity)
        held = {}
        for line, block in zip(lines.tolist(), blocks.tolist()):
            held.setdefault(line, set()).add(block)
        met = sum(bool(held.get(2 * i, set()) & held.get(2 * i + 1, set())) for i in range(600))
        assert met >= 0.92 * 600, (shortest, similarity, met)
        assert not held.get(0, set()) & held.get(2, set())


def test_lines_of_usual_length_repeat_with_as_many_edits_as_allowed(spark):
    pick, rows = random.Random(13), []
    for k in range(200):
        line = words(100 + k, 10 + k % 41)
        near = edited(line, [f"new{pick.random()}" for _ in range(len(line) // 10)], pick)
        unlike = [f"other{i}" if i % 4 == 0 else word for i, word in enumerate(line)]
        rows += [(3 * k, " ".join(line)), (3 * k + 1, " ".join(near)), (3 * k + 2, " ".join(unlike))]
    found = {r.doc.doc_id: r.repeated for r in with_repeated_lines(docs_of(spark, rows)).collect()}
    repeated = {i for i in found if found[i] == [0]}
    # As many edits as are allowed: few of these lines may be missed, and no unlike one taken.
    assert repeated <= {i for i in found if i % 3 == 1} and len(repeated) >= 0.93 * 200


def test_lines_repeat_exactly_or_nearly(spark, odd, none):
    line = " ".join(words(6, 400))
    near = line.rsplit(" ", 1)[0] + " else"
    docs = docs_of(spark, [(1, f"{line}\nmine"), (2, f"own\n\n{line.upper()}"), (3, near), (4, None), (5, "mine\nown"),
                           (6, "")])
    found = {r.doc.doc_id: sorted(r.repeated) for r in with_repeated_lines(docs).collect()}
    assert found == {1: [], 2: [2], 3: [0], 4: [], 5: [0, 1], 6: []}
    cleaned = without_repeated_lines(docs)
    assert cleaned.columns == docs.columns
    assert {r.doc_id: r.text for r in cleaned.collect()} == {1: f"{line}\nmine", 2: "own\n", 4: None, 6: ""}
    assert with_repeated_lines(odd).count() == odd.count()
    assert without_repeated_lines(none).count() == 0


def test_passages_match_a_search_of_all_windows(spark, odd, none):
    text = words(7, 60)
    items = [(1, " ".join(text[10:35])), (2, "One, two!"), (3, None), (4, "..."), (5, " ".join(text[30:40])), (5, "x")]
    items = spark.createDataFrame([(*i, "n") for i in items], "item_id int, text string, marks string")
    docs = odd.union(docs_of(spark, [(20, " ".join(text)), (21, " ".join(text[:19])), (22, "-".join(text[12:22]))]))

    def split(value):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
                          re.sub("[A-Z]", lambda m: m[0].lower(), value or ""))

    windows = {}
    for item in items.collect():
        held = split(item.text)
        n = min(10, len(held))
        for i in range(len(held) - n + 1 if held else 0):
            windows.setdefault(tuple(held[i:i + n]), set()).add(str(item.item_id))
    expected = []
    for r in docs.collect():
        held, hit, found = split(r.text), set(), set()
        for n in {len(w) for w in windows}:
            for i in range(len(held) - n + 1):
                if tuple(held[i:i + n]) in windows:
                    hit.update(range(i, i + n))
                    found |= windows[tuple(held[i:i + n])]
        expected.append((str(r.doc_id), len(held), len(hit), sorted(found)))
    found = [(str(r.doc_id), r.n_words, r.n_hit, r["items"]) for r in shared_passages(docs, items).collect()]
    assert sorted(found) == sorted(expected)
    assert without_shared_passages(docs, items).columns == docs.columns
    assert shared_passages(none, items).count() == 0
    # Items of fewer than ten words remove documents only if that is asked for.
    for least, words_hit in ((10, 10), (1, 1)):
        left = sorted(str(r.doc_id) for r in without_shared_passages(docs, items, least).collect())
        assert left == sorted(i for i, _, n, _ in expected if n < words_hit)
    assert shared_passages(docs, items.limit(0)).where("n_hit > 0").count() == 0


def test_the_pipeline_keeps_good_documents_once(spark, tmp_path):
    import corpus_pipeline

    plain, item = words(30, 400), " ".join(words(31, 12))
    pick = random.Random(32)
    texts = {i: " ".join(pick.choice(plain) for _ in range(80)) for i in range(60)}
    texts |= {60: texts[3] + " more", 61: f"{texts[4][:200]} {item} {texts[5][:200]}", 62: None, 63: "Yes."}
    spark.createDataFrame([(i, t, "en", "made up", len(t or "")) for i, t in texts.items()],
                          "doc_id bigint, text string, lang string, source string, n_chars bigint"
                          ).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, 1, 0) for i in range(60)], "doc_id bigint, quality int, toxic int"
                          ).write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, item), (2, "Yes.")], "item_id bigint, text string"
                          ).write.parquet(f"{tmp_path}/benchmark.parquet")
    kept = {r.doc_id: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert len(set(range(60)) & set(kept)) >= 58 and not {60, 61} & set(kept)
    assert all(len(r.ids) == 4 * r.n_tokens for r in kept.values())


def test_merge_replay_gives_the_librarys_ids_and_the_text_back(odd, none):
    import tiktoken

    path = tokenizer("byte_bpe_multi_50k.tiktoken")
    library = tiktoken.Encoding("own", pat_str=WORD_PATTERN, special_tokens={},
                                mergeable_ranks=merge_replay.load_ranks(path).tokens)
    texts = sorted((r.text or "" for r in odd.collect()))
    rows = sorted(merge_replay.decode(merge_replay.encode(odd, path, WORD_PATTERN), path).collect(),
                  key=lambda r: bytes(r.decoded).decode())
    assert [bytes(r.decoded).decode() for r in rows] == texts
    for row, text in zip(rows, texts):
        assert np.frombuffer(row.ids, "<u4").tolist() == library.encode_ordinary(text)
    both = merge_replay.round_trip(odd, path, WORD_PATTERN)
    assert sorted((bytes(r.decoded), bytes(r.ids)) for r in both.collect()) == [
        (bytes(r.decoded), bytes(r.ids)) for r in sorted(rows, key=lambda r: (bytes(r.decoded), bytes(r.ids)))]
    assert merge_replay.encode(none, path, WORD_PATTERN).count() == 0


def test_token_counts_come_from_the_cache_the_second_time(spark, odd, none, monkeypatch):
    path, cache = tokenizer("byte_bpe_50k.json"), new_folder(spark, "counts")
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(path)
    expected = sorted((str(r.doc_id), len((r.text or "").encode()),
                       len(library.encode(r.text or "", add_special_tokens=False).ids)) for r in odd.collect())
    for _ in range(2):
        found = count_tokens(odd, path, cache).collect()
        assert sorted((str(r.doc_id), r.n_bytes, r.n_tokens) for r in found) == expected
        assert spark.read.parquet(cache).count() == odd.selectExpr("coalesce(text, '')").distinct().count()
    assert count_tokens(none, path, cache).count() == 0


def test_token_store_reads_back_what_the_library_encodes(spark, odd, none):
    from tokenizers import Tokenizer

    path = tokenizer("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    store = token_store.write_store(odd, new_folder(spark, "ids"), path, end_id=1)
    rows = sorted(token_store.read_documents(spark, store, store.keys).collect(), key=lambda r: r.start)
    assert [r.start for r in rows] == np.cumsum([0, *(r.n_tokens for r in rows[:-1])]).tolist()
    assert [r.doc_id for r in rows] == sorted((r.doc_id for r in odd.collect()), key=lambda i: (i is not None, i or 0))
    expected = [(str(r.doc_id), library.encode(r.text or "", add_special_tokens=False).ids + [1]) for r in odd.collect()]
    assert sorted((str(r.doc_id), np.frombuffer(r.ids, "<u4").tolist()) for r in rows) == sorted(expected)
    missing = spark.createDataFrame([(12345, 0), (1, 5), (1, 0)], "doc_id bigint, copy bigint")
    assert [r.doc_id for r in token_store.read_documents(spark, store, missing).collect()] == [1]
    empty = token_store.write_store(none, new_folder(spark, "ids"), path, end_id=1)
    assert token_store.read_documents(spark, empty, empty.keys).count() == 0


def test_perfect_hash_gives_each_key_its_own_place():
    keys = np.unique(np.random.default_rng(1).integers(0, 2**63, 5000, dtype="u8"))
    lengths, bits = token_store.build_hash(keys)
    assert sorted(token_store.places_of(keys, lengths, bits)) == list(range(len(keys)))
    assert token_store.build_hash(np.array([7, 7], "u8")) is None


def test_vector_links_match_all_cosines(spark):
    noise = np.random.default_rng(2)
    base = noise.standard_normal((40, 16))
    vectors = np.concatenate([base, base[:20] + 0.05 * noise.standard_normal((20, 16)), base[:5] * 3])
    rows = [(i, [float(x) for x in v], i % 20 % 3, "x") for i, v in enumerate(vectors)]
    odd = [None, [0.0] * 16, [float("nan")] * 16, [None] + [1.0] * 15, [float("inf")] * 16, [1.0]]
    rows += [(100 + i, v, 1, "x") for i, v in enumerate(odd)] + [(200, [1.0] * 16, None, "x"), (None, [1.0] * 16, 2, "x")]
    found = {r.vec_id: r for r in vector_groups(
        spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int, node string")).collect()}
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    labels = np.arange(len(vectors)) % 20 % 3
    close = (units @ units.T >= 0.93) & (labels[:, None] == labels)
    assert len(found) == len(rows)
    for i in range(len(vectors)):
        assert found[i].n_links == close[i].sum() - 1
        assert found[i].component_id == np.flatnonzero(close[i])[0]
    assert all(found[k].n_links == 0 and found[k].kept for k in [*range(100, 106), 200])
    assert vector_groups(spark.createDataFrame([], "vec_id bigint, embedding array<float>, label int")).count() == 0


def test_vector_links_in_a_group_much_larger_than_a_leaf(spark):
    noise = np.random.default_rng(3)
    near = noise.standard_normal(32) + 0.22 * noise.standard_normal((3000, 32))
    vectors = np.concatenate([near, noise.standard_normal((3000, 32))])
    rows = [(i, v.tolist(), 1) for i, v in enumerate(vectors)]
    found = vector_groups(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int"),
                          leaf_rows=200, task_rows=1000).collect()
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    expected = (units @ units.T >= 0.93).sum(axis=1) - 1
    links = np.array([r.n_links for r in sorted(found, key=lambda r: r.vec_id)])
    assert (links <= expected).all() and links.sum() >= 0.999 * expected.sum() > 1_000_000


def test_languages_of_mixed_text(spark, odd, none):
    english, greek = "the cat and the dog went to the house", "ο σκύλος και η γάτα πήγαν στο σπίτι"
    german = "der hund und die katze gingen nicht in das haus"
    rows = [(english, "en"), (german, "de"), (greek, "el"), (None, "en"), ("x", None)]
    model = learn_languages(spark.createDataFrame(rows, "text string, lang string"))
    docs = spark.createDataFrame([(1, f"{english}. {german} {german}"), (2, greek), (3, "12 🎉!"), (4, None)],
                                 "doc_id int, text string")
    found = {r.doc_id: r for r in label_languages(docs, model).collect()}
    assert [found[i].lang_pred for i in range(1, 5)] == ["de", "el", "und", "und"]
    spans = found[1].spans
    assert [s.lang for s in spans] == ["en", "de"] and spans[0].start == 0 and spans[1].end == len(
        f"{english}. {german} {german}")
    assert label_languages(odd, model).count() == odd.count()
    assert label_languages(none, model).count() == 0
    nothing = learn_languages(spark.createDataFrame([], "text string, lang string"))
    assert {r.lang_pred for r in label_languages(docs, nothing).collect()} == {"und"}


def test_two_hundred_languages_and_rare_ones_among_copies(spark):
    spoken = {f"l{k:03}": words(1000 + k, 12) for k in range(200)}  # made-up languages
    rows = [(" ".join(spoken[name]), name) for name in spoken] + [(" ".join(spoken["l007"]), "l007")] * 3000
    model = learn_languages(spark.createDataFrame(rows, "text string, lang string"), rows_per_language=5)
    assert model.names == sorted(spoken)
    docs = spark.createDataFrame([(name, " ".join(reversed(held))) for name, held in spoken.items()],
                                 "doc_id string, text string")
    assert all(r.doc_id == r.lang_pred for r in label_languages(docs, model).collect())


def test_language_path_matches_all_paths():
    from itertools import product

    pick = np.random.default_rng(4)
    sizes = [5, 0, 1, 6, 3]
    firsts = np.concatenate([[0], np.cumsum(sizes)])
    scores = pick.normal(size=(firsts[-1], 3))
    path = best_path(scores, firsts, 0.7)
    for a, b in zip(firsts[:-1], firsts[1:]):
        def worth(way):
            return sum(scores[a + i, x] for i, x in enumerate(way)) - 0.7 * sum(x != y for x, y in zip(way, way[1:]))
        assert worth(path[a:b]) == pytest.approx(max(map(worth, product(range(3), repeat=b - a))))


def test_importance_matches_a_plain_calculation():
    texts = ["good words are here", "bad bad words", "", None, "abc", "good " * 50]
    ratios = np.random.default_rng(5).normal(size=FEATURES).astype("f4")
    found = log_weights(pa.array(texts), ratios)
    for text, weight in zip(texts, found):
        grams, offsets, repeats, _ = features(pa.array([text]))
        own = [float(ratios[g]) for g in [*grams, *repeats]]
        size = max(len(text or "") - 3, 1)
        assert weight == pytest.approx(sum(x for x in own if x > 0) / size + sum(x for x in own if x < 0) / size**0.5,
                                       abs=1e-5)
    every, good = np.full(FEATURES, 1000), np.full(FEATURES, 100)
    good[0], good[1] = 1000, 0
    ratios = log_ratios(every, good)
    assert ratios[0] > 2 and ratios[1] < -4 and not ratios[2:].any()


def test_the_kth_greatest_key_is_exact_with_ties(spark):
    pick = random.Random(6)
    keys = [pick.random() for _ in range(3000)] + [0.5] * 1500 + [0.999] * 7
    rows, ordered = spark.createDataFrame([(k,) for k in keys], "key double").cache(), sorted(keys, reverse=True)
    for k, accuracy in [(1, 100), (5, 100), (1500, 100), (2000, 10_000), (3100, 50), (len(keys), 100)]:
        assert kth_greatest(rows, k, len(keys), accuracy) == ordered[k - 1]


def test_resampling_keeps_good_texts_and_drops_abuse(spark, odd, none):
    pick = random.Random(8)
    plain = words(9, 300)
    texts = [[pick.choice(plain) for _ in range(120)] for _ in range(400)]
    for i in range(0, 400, 4):  # made-up abuse in every fourth text
        texts[i][5::10] = ["zzqvile"] * len(texts[i][5::10])
    docs = docs_of(spark, [(i, " ".join(t)) for i, t in enumerate(texts)])
    labels = spark.createDataFrame([(i, 1, int(i % 4 == 0)) for i in range(0, 400, 2)] + [(None, 1, 0), (3, None, 0)],
                                   "doc_id bigint, quality int, toxic int")
    kept = {r.doc_id for r in good_documents(docs, labels).collect()}
    assert len([i for i in kept if i % 4]) >= 290 and not [i for i in kept if i % 4 == 0]
    importance = fit_importance(docs, labels)
    assert resampled(docs, importance, keep=50).where("kept").count() == 50
    assert resampled(odd, importance).count() == odd.count()
    assert resampled(none, importance).count() == 0
    assert isinstance(fit_importance(none, labels.limit(0)), Importance)
    assert good_documents(docs, labels.limit(0)).count() == 400  # nothing is known to be good


def test_secrets_are_told_from_look_alikes(spark, odd):
    pick = random.Random(10)
    rows, labels = [], []
    for i in range(300):  # made-up keys and checksums
        value = "".join(pick.choice("0123456789abcdef") for _ in range(32))
        before = "api_key = \"" if i % 2 else "checksum of file "
        rows.append((i, f"some words {before}{value}\" more", "a/b.txt"))
        labels.append((i, len(f"some words {before}"), bool(i % 2)))
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, path string")
    labels = spark.createDataFrame(labels, "doc_id bigint, start int, secret boolean")
    model = train_secret_model(docs.where("doc_id < 200"), labels)
    found = find_secrets(docs.where("doc_id >= 200"), model).collect()
    assert len(found) == 100 and all(r.secret == bool(r.doc_id % 2) for r in found)
    assert find_secrets(odd.limit(5), model).count() == 0
    assert find_secrets(docs.limit(0), model).count() == 0
    twice = find_secrets(docs.where("doc_id = 201").union(docs.where("doc_id = 201")), model).collect()
    assert len(twice) == 2 and twice[0] == twice[1]
    unlearned = train_secret_model(docs, labels.limit(0))
    assert unlearned.forest is None and find_secrets(docs, unlearned).where("secret").count() == 300


def test_texts_are_read_once_for_all_comparisons_of_lines(spark):
    def sequences():
        return set(glob.glob(f"{shared_dir(spark).removeprefix('file:')}/sequences-*"))

    words = [f"word{n}" for n in range(30)]
    texts = [" ".join([*words[:n], "other", *words[n + 1:]]) for n in range(0, 30, 3)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    before = sequences()
    assert repeated_lines(docs).count() == len(texts) - 1
    assert len(sequences() - before) == 1


def test_equal_lines_of_a_block_of_texts_are_sketched_once(spark):
    line, other = " ".join(words(21, 40)), " ".join(words(22, 40))
    batch = pa.RecordBatch.from_pydict({"doc_id": [1, 2, 3], "text": [line, f"{other}\n{line}", line],
                                        "row_hash": [1, 2, 3]})
    rows = pa.Table.from_batches(_lines(iter([batch]), 0.9)).to_pylist()
    assert [(r["doc_id"], r["line"], r["sketch"] is None, r["blocks"] is None) for r in rows] == [
        (1, 0, False, False), (2, 0, False, False), (2, 1, True, True), (3, 0, True, True)]
    assert rows[0]["node"] == rows[2]["node"] == rows[3]["node"] != rows[1]["node"]


def test_copies_of_a_line_in_many_blocks_count_as_one_item(spark):
    line = words(23, 40)
    near = " ".join([*line[:-1], "else"])
    # Each partition is a block of texts of its own.
    docs = docs_of(spark, [(k, " ".join(line)) for k in range(12)] + [(12, near)]).repartition(13, "doc_id")
    found = {r.doc.doc_id: r.repeated for r in with_repeated_lines(docs).collect()}
    assert found == {k: [0] if k else [] for k in range(13)}
    rows = spark.createDataFrame([(1, 7), (1, 7), (2, 7), (2, 8)], "bucket long, node long")
    assert {(r.bucket, r.node) for r in shared_buckets(rows).collect()} == {(2, 7), (2, 8)}


def test_links_between_groups_connect_all_their_items(spark):
    groups = spark.createDataFrame([(1, 1), (4, 1), (2, 2), (5, 2), (7, 7), (8, 7)], "node long, component long")
    links = spark.createDataFrame([(4, 5), (3, 8), (9, 10)], "a long, b long")
    found = {(r.node, r.component) for r in _with_links(groups, links).collect()}
    assert found == {(1, 1), (4, 1), (2, 1), (5, 1), (3, 3), (7, 3), (8, 3), (9, 9), (10, 9)}
