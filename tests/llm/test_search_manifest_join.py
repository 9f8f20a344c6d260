"""Lexical search, Merkle manifest and Jaccard join against plain versions, on small invented rows with odd cases."""

from __future__ import annotations

import math
import random
import re
import zlib
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest

from claimguard.llm import jaccard, merkle, queries, search

from .test_text_operators import ODD, brute_groups, table

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def brute_search(docs, items, top):
    """Score every document for every item, as the docstring of the operator states it."""
    counts = {i: Counter(terms(t)) for i, t in docs}
    filled = [c for c in counts.values() if c]
    n_docs, n_terms = len(filled), sum(sum(c.values()) for c in filled)
    holders = Counter(t for c in filled for t in c)
    rows = []
    for item, text in items:
        scores = []
        for doc, held in counts.items():
            norm = 50 + (50 * sum(held.values()) * n_docs) // max(n_terms, 1)
            weight = lambda t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders[t] + 1)))
            score = sum(weight(t) * (10**9 * held[t] // (1000 * held[t] + 20 * norm)) for t in set(terms(text)) if t in held)
            if score > 0:
                scores.append((-score, doc))
        rows += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:top], 1)]
    return rows


def test_search_equals_scoring_everything(spark, monkeypatch):
    monkeypatch.setattr(search, "QUERY_BLOCK", 9)
    random.seed(5)
    words = [f"w{i}" for i in range(300)]
    skewed = lambda n: " ".join(words[int(300 * random.random() ** 3)] for _ in range(n))
    texts = [*ODD, *[skewed(random.choice([3, 20, 60, 400])) for _ in range(250)]]
    texts += ["W1 w2-w3 w250 same"] * 40
    items = [(i, skewed(12)) for i in range(20)] + [(50, "w250 same"), (51, None), (52, "unknown words"), (53, "x 日本語 W1")]
    asked = spark.createDataFrame([*items, (None, "w1")], "item_id long, text string")
    got = search.search(table(spark, texts), asked, top=8)
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, got.collect())) == sorted(brute_search(enumerate(texts), items, 8))


def test_search_of_nothing_and_repeated_rows(spark):
    asked = spark.createDataFrame([(1, "one two")], "item_id long, text string")
    assert search.search(table(spark, []), asked).count() == 0
    assert search.search(table(spark, [None, "-"]), asked).count() == 0
    assert search.search(table(spark, ["one"]), asked.limit(0)).count() == 0
    docs = spark.createDataFrame([(1, "one two"), (1, "one two"), (1, "two"), (None, "one"), (2, "three")], "doc_id long, text string")
    assert [(r.rank, r.doc_id) for r in search.search(docs, asked).collect()] == [(1, 1)]


def test_bounds_are_never_too_low():
    random.seed(2)
    texts = [" ".join(random.choices("abcdefghij", k=random.choice([1, 5, 50, 500]))).encode() for _ in range(60)]
    owner, known, times = search.term_counts(texts)
    pending = search._Pending(7)
    lengths = np.bincount(owner, times).astype(np.int64)
    pending.add(np.arange(60), lengths, owner, known, times)
    index = {k: v[0] for k, v in pending.block().to_pydict().items()}
    distinct = np.unique(known)
    weights = np.array([[(7 * i + 3) % 11 for i in range(len(distinct))]], float)
    bound = search.upper_bounds(index, distinct, weights, 60, int(lengths.sum()))[0]
    norm = 50 + (50 * lengths * 60) // lengths.sum()
    score = np.zeros(60, np.int64)
    np.add.at(score, owner, weights[0][np.searchsorted(distinct, known)].astype(int) * search.part_score(times, norm[owner]))
    assert (bound >= score).all() and score.any()


def h(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def brute_tree(leaves):
    """(root, hashes beside each leaf's path), level by level."""
    levels = [leaves]
    while len(levels[-1]) > 1:
        levels.append([h(*levels[-1][i : i + 3]) for i in range(0, len(levels[-1]), 3)])
    proofs = []
    for leaf in range(len(leaves)):
        steps, i = [], leaf
        for level in levels[:-1]:
            start = i - i % 3
            steps.append(("".join(level[start:i]), "".join(level[i + 1 : start + 3])))
            i //= 3
        proofs.append(steps)
    return levels[-1][0], proofs


@pytest.mark.parametrize("tier_levels", [1, 8])
def test_manifest_equals_plain_trees(spark, monkeypatch, tier_levels):
    # Small blocks make trees of several tiers.
    monkeypatch.setattr(merkle, "TIER_LEVELS", tier_levels)
    monkeypatch.setattr(merkle, "BLOCK", 3**tier_levels)
    sizes = {None: 1, "": 2, "a": 40, "b": 27, "é": 10, "z": 3, "Z": 28}
    rows = [(source, i, h(str(source), str(i))) for source, n in sizes.items() for i in range(n)]
    rows += [("b", None, h("x")), ("b", None, h("x"))]
    random.seed(3)
    random.shuffle(rows)
    if tier_levels == 1:
        # Functions sent to Spark's workers read these sizes there, so the log is checked in this process.
        for leaves in (1, 2, 3, 4, 9, 10, 27, 28):
            levels = merkle.levels_for(leaves)
            names = [str(i) for i in range(leaves)]
            log = merkle.completion_order(names, levels)
            assert log[-1] == brute_tree(names)[0]
            nodes = names
            for level in range(levels + 1):
                assert [log[p] for p in merkle.position(level, np.arange(len(nodes)), leaves, levels)] == nodes
                nodes = [h(*nodes[i : i + 3]) for i in range(0, len(nodes), 3)]
        return
    df = spark.createDataFrame(rows, "source string, id long, leaf string").repartition(5)
    got = merkle.merkle_manifest(df, "source", ["id"]).withColumn("folded", merkle.fold(merkle.F.col("leaf"), merkle.F.col("beside"))).collect()
    trees = {}
    for source, i, leaf in sorted(rows, key=lambda r: (r[0] is not None, (r[0] or "").encode(), r[1] is not None, r[1] or 0, r[2])):
        trees.setdefault(source, []).append((i, leaf))
    proofs = {s: brute_tree([leaf for _, leaf in leaves]) for s, leaves in trees.items()}
    root, above = brute_tree([p[0] for p in proofs.values()])
    expected = Counter()
    for (source, leaves), path in zip(trees.items(), above, strict=True):
        for (i, leaf), steps in zip(leaves, proofs[source][1], strict=True):
            expected[source, i, leaf, proofs[source][0], root, tuple(steps + path)] += 1
    assert Counter((r.source, r.id, r.leaf, r.subroot, r.root, tuple(map(tuple, r.beside))) for r in got) == expected
    assert all(r.folded == root for r in got)


def test_manifest_of_a_tree_with_several_tiers(spark):
    n = merkle.BLOCK * 3 + 5
    df = spark.range(n).selectExpr("'s' as source", "id", "sha2(string(id), 256) as leaf")
    root, proofs = brute_tree([h(str(i)) for i in range(n)])
    got = merkle.merkle_manifest(df, "source", ["id"])
    assert got.where(merkle.fold(merkle.F.col("leaf"), merkle.F.col("beside")) != merkle.F.lit(root)).count() == 0
    for r in got.where("id % 4001 = 0 or id > 19680").collect():
        assert (r.subroot, r.root, [tuple(s) for s in r.beside]) == (root, root, proofs[r.id])


def test_manifest_of_nothing_and_of_one_row(spark):
    df = spark.createDataFrame([(None, 1, "leaf")], "source string, id long, leaf string")
    assert merkle.merkle_manifest(df.limit(0), "source", ["id"]).count() == 0
    assert [(r.subroot, r.root, r.beside) for r in merkle.merkle_manifest(df, "source", ["id"]).collect()] == [("leaf", "leaf", [])]


def test_manifest_query_finds_tampered_texts(spark, tmp_path):
    rows = [(i, f"line {i}\nnext" if i % 3 else None, "en" if i % 2 else None, f"s{i % 4}", i) for i in range(60)]
    rows += [(60, "no break", "en", None, 8)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    value = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    got = {r.doc_id: r for r in queries.document_manifest(spark, str(tmp_path)).collect()}
    assert len(got) == 61
    for i, text, lang, source, size in rows:
        assert got[i].leaf == h(*map(value, (i, source, lang, size, text)))
        broken = zlib.crc32(str(i).encode()) % 2 == 0 and "\n" in (text or "")
        assert got[i].verified == (not broken)


def made_up_copies(size, seed):
    random.seed(seed)
    words = [f"w{i}" for i in range(500)]
    passage = random.choices(words, k=60)
    texts = [*ODD, "one two three four five", "one two three four five six"]
    for _ in range(14):
        base = random.choices(words, k=random.choice([6, 9, 14, 30, 80, 300]))
        for _ in range(8):
            copy = [w if random.random() > 0.015 else random.choice(words) for w in base]
            cut = random.choice([0, 0, 1, len(copy) // 12])
            texts += [" ".join(copy[cut:])] * random.choice([1, 1, 3])
    texts += [" ".join(random.choices(words, k=25) + passage + random.choices(words, k=25)) for _ in range(size)]
    return texts


@pytest.mark.parametrize("costly", [3, 200])
def test_jaccard_groups_equal_all_pairs(spark, monkeypatch, costly):
    monkeypatch.setattr(jaccard, "COSTLY", costly)
    texts = made_up_copies(40, costly)
    sets, group = brute_groups(texts, 5, 80)
    got = {r.doc_id: r for r in jaccard.jaccard_groups(table(spark, texts)).collect()}
    assert [got[i].component_id for i in range(len(texts))] == group
    assert [got[i].n_shingles for i in range(len(texts))] == [len(s) for s in sets]


def test_similar_sets_always_share_a_key():
    """Every pair at the limit of 80 percent meets, however its shingles fall into segments."""
    rng = np.random.default_rng(1)
    edges = jaccard.bands(80)[0]
    for size in [1, 2, 3, 4, 5, 6, 8, 9, 11, 13, 18, 27, 45, 90, 200, 900]:
        for _ in range(60):
            small = rng.integers(0, 1 << 63, size, np.uint64) * np.uint64(2)
            lost = int(rng.integers(0, size // 9 + 1))
            gained = lost
            while 10 * (size - lost) >= 8 * (size + gained + 1):
                gained += 1
            assert 10 * (size - lost) >= 8 * (size + gained)
            other = np.concatenate([small[lost:], rng.integers(0, 1 << 63, gained, np.uint64)])
            pair = sorted([np.unique(small), np.unique(other)], key=len)
            band = np.full(2, np.searchsorted(edges, len(pair[0]), "right") - 1)
            owner, key, room, need = jaccard.segment_keys(pair, band, 80)
            common = np.intersect1d(key[owner == 0], key[owner == 1])
            # A set may leave out as many costly keys as it has room for, and must still be found.
            assert len(common) > max(room.max(), 0)
            assert len(common) >= need.max()


def test_jaccard_groups_of_nothing_and_repeated_rows(spark):
    assert jaccard.jaccard_groups(table(spark, [])).count() == 0
    docs = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, "a b"), (2, "A  b"), (3, None)], "doc_id long, text string")
    assert sorted((r.doc_id, r.component_id) for r in jaccard.jaccard_groups(docs).collect()) == [(1, 1), (1, 1), (2, 1), (3, 3)]
