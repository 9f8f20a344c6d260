"""The text operators against plain versions, on small invented rows with odd cases."""

from __future__ import annotations

import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

import corpus_pipeline
from claimguard.llm import bytebpe, language, licenses, mixing, neardup, neighbours, personal, ppm, quality, tokencount

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ODD = [None, "", " \t\n", "one", "one two", "Ünï cödé 日本語 🎉🎉", "a" * 30_000, "x y " * 5_000, "1 " * 3_000]


def ranks_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def table(spark, texts, **extra):
    """Documents with a column whose name an operator also uses."""
    rows = [(i, t, *[v[i] for v in extra.values()], "clash") for i, t in enumerate(texts)]
    kinds = ", ".join(f"{k} string" for k in extra)
    return spark.createDataFrame(rows, f"doc_id long, text string, {kinds + ', ' if kinds else ''}n_tokens string")


def lowered(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def brute_groups(texts, size, percent):
    sets = []
    for t in texts:
        w = lowered(t)
        sets.append({tuple(w[i : i + size]) for i in range(len(w) - size + 1)} or ({tuple(w)} if w else set()))
    group = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= percent * len(a | b):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    return sets, group


def test_near_duplicates_equal_all_pairs(spark):
    random.seed(1)
    words = [f"w{i}" for i in range(400)]
    texts = list(ODD)
    for _ in range(12):
        base = random.choices(words, k=random.choice([4, 30, 120]))
        for _ in range(8):
            copy = [w if random.random() > 0.03 else random.choice(words) for w in base]
            texts += [" ".join(copy)] * random.choice([1, 1, 3])
    sets, group = brute_groups(texts, 3, 85)
    got = {r.doc_id: r for r in neardup.near_duplicates(table(spark, texts), 3, 0.85).collect()}
    assert [got[i].component_id for i in range(len(texts))] == group
    assert [got[i].n_shingles for i in range(len(texts))] == [len(s) for s in sets]
    assert all(got[i].kept == (group[i] == i) for i in range(len(texts)))


def test_candidate_filter_keeps_every_candidate(spark):
    texts = spark.range(20_000).selectExpr("id - 500 as doc_id", "'x' as text")
    stars = texts.where("doc_id % 9 = 0").select("doc_id")
    kept = {r.doc_id for r in neardup.with_candidates(texts, stars.union(stars)).collect()}
    wanted = {i for i in range(-500, 19_500) if i % 9 == 0}
    assert wanted <= kept and len(kept) < 1.1 * len(wanted)


def test_near_duplicates_of_nothing(spark):
    assert neardup.near_duplicates(table(spark, [])).count() == 0


def test_language_is_found_in_held_out_text(spark):
    # Invented sentences in two languages.
    texts = ["the cat sat on the mat and the dog ran"] * 5 + ["der Hund und die Katze sind nicht hier"] * 5 + [None, "", "123 !?"]
    langs = ["en"] * 5 + ["de"] * 5 + [None, "en", "en"]
    prototypes = language.learn_languages(table(spark, texts, lang=langs))
    assert [*prototypes] == ["de", "en"]
    fresh = table(spark, ["the dog sat", "die Katze und der Hund", None, "", "42"])
    rows = language.identify_languages(fresh, prototypes).orderBy("doc_id").collect()
    assert [r.lang_pred for r in rows] == ["en", "de", "und", "und", "und"]
    assert all(0 <= r.score <= 1 for r in rows) and rows[2].score == 0
    assert {r.lang_pred for r in language.identify_languages(fresh, {}).collect()} == {"und"}


def test_corpus_without_labels_keeps_its_texts(spark):
    docs = table(spark, ["plain words", "слово", "12 + 3", "", None], lang=[None] * 5)
    kept = corpus_pipeline.keep_known_languages(spark, docs, "")
    assert kept.columns == docs.columns
    assert [(r.doc_id, r.lang) for r in kept.orderBy("doc_id").collect()] == [(0, None), (1, None)]


def test_bpe_equals_tiktoken_and_decodes(spark):
    with open(ranks_path()) as file:
        ranks = bytebpe.read_ranks([*file])
    library = tiktoken.Encoding("own", pat_str=bytebpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    texts = [*ODD, "It's 12 o'clock,\n\n  isn't it?  ", "<|endoftext|>", "a\x1cb\x85c d"]
    rows = bytebpe.encode_texts(table(spark, texts), ranks_path()).orderBy("doc_id").collect()
    codec = bytebpe.Codec(ranks)
    for row, text in zip(rows, texts, strict=True):
        assert row.token_ids == library.encode_ordinary(text or "")
        assert row.n_tokens == len(row.token_ids)
        assert codec.decode(row.token_ids) == (text or "").encode()


def test_perfect_hash_has_a_slot_for_every_key():
    ids = {str(i).encode(): i for i in range(3000)}
    table_ = bytebpe.PerfectHash(ids)
    assert len(table_.slots) == len(ids) and None not in table_.slots
    assert all(table_.get(k) == v for k, v in ids.items()) and table_.get(b"other") is None


def test_word_baseline_equals_plain_counts(spark):
    texts = [*ODD, "The cat sat.", "the CAT ran", "a cat"]
    docs = table(spark, texts).withColumn("held_out", F.col("doc_id") % 3 == 0)
    counts = Counter(w for i, t in enumerate(texts) if i % 3 for w in [*lowered(t), None])
    total, kinds = sum(counts.values()), len(counts)
    for r in ppm.score_texts(docs).collect():
        tokens = [*lowered(texts[r.doc_id]), None]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(tokens), sum(t in counts for t in tokens), total)
        assert r.base_score == pytest.approx(sum(math.log10((counts[t] + 1) / (total + kinds + 1)) for t in tokens))
        assert r.score < 0


def test_byte_probabilities_add_up_to_one():
    _, packed = ppm.sequences([b"abracadabra", b"banana ab", b"cab"])
    one = np.ones(len(packed))
    levels = [ppm._total(packed & np.uint64((1 << 8 * (k + 1)) - 1), one) for k in range(ppm.ORDER + 1)]
    usable = [b for b in range(0xF5) if b not in (0xC0, 0xC1)] + [ppm.END]
    for context in (b"abrac", b"zzzzz", b"zzzan"):
        grams = np.array([int.from_bytes(context + bytes([b]), "big") for b in usable], np.uint64)
        assert (10 ** ppm.log_probabilities(grams, levels)).sum() == pytest.approx(1)


def test_quality_statistics_equal_plain_counts(spark):
    texts = [*ODD, "a b c d e f a b c d e", "x\nx\n\n\ny\nx", "# a | b | c $ 5% & <b>"]
    rows = table(spark, texts).select("doc_id", F.inline(F.array(quality.statistics(F.col("text"))))).collect()
    for r in rows:
        text = texts[r.doc_id] or ""
        words, lines = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]
        runs = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        seen = Counter(runs)
        repeated = {k for i, run in enumerate(runs) if seen[run] > 1 for k in range(i, i + 5)}
        expected = (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated))
        assert tuple(r)[1:] == expected


def test_quality_verdict_does_not_depend_on_the_order(spark):
    docs = table(spark, ["plain words in a line", "A B C D!!!", "| | | a | b", None])
    rules = [quality.RULES, dict(reversed(quality.RULES.items()))]
    kept = [[r.kept for r in quality.judge_quality(docs, some).orderBy("doc_id").collect()] for some in rules]
    assert kept[0] == kept[1] == [True, False, False, True]


def test_capitals_are_compared_with_letters_of_all_scripts(spark):
    clean = ["Компьютеры IBM стояли в каждом отделе", "Οι υπολογιστές της IBM ήταν παντού", "كانت أجهزة IBM في كل مكتب", "사무실마다 IBM 컴퓨터가 있었다", "每个办公室都有 IBM 电脑"]
    shouted = ["КУПИТЕ НАШИ ТОВАРЫ сейчас", "BUY OUR GOODS now"]
    rows = quality.judge_quality(table(spark, clean + shouted)).orderBy("doc_id").collect()
    assert [r.rejected_by for r in rows] == [None] * len(clean) + ["capitals"] * len(shouted)


def test_neighbours_match_brute_force(spark):
    rng = np.random.default_rng(3)
    vectors = rng.standard_normal((1500, 24))
    vectors[100:160] = vectors[7]  # repeated rows
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)]
    rows += [(2000, None), (2001, [0.0] * 24), (2002, [float("nan")] * 24), (2003, [None] * 24), (2100, [1.0])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = neighbours.nearest(df, F.col("vec_id") % 100 == 0).collect()
    hits = 0
    for q in range(0, 1500, 100):
        distance = np.sqrt(((vectors - vectors[q]) ** 2).sum(1))
        distance[q] = np.inf
        best = np.lexsort((np.arange(1500), distance))[:10]
        mine = sorted((r.rank, r.vec_id, r.score) for r in found if r.query_id == q)
        assert [r[0] for r in mine] == [*range(1, 11)]
        assert all(r[2] == pytest.approx(distance[r[1]]) for r in mine)
        hits += len({*best} & {r[1] for r in mine})
    assert hits >= 0.9 * 150
    assert {r.query_id for r in found} == {*range(0, 1500, 100)}


def test_personal_data_is_found_and_masked(spark):
    # Invented addresses and numbers.
    texts = ["mail a.b@mail.example.com or +1 (743) 555-3824", "4111 1111 1111 1111 from 10.0.0.7, not 300.1.1.1", None, "", "nothing 12", "9" * 30_000, "a@" + "b." * 5_000 + "c"]
    found_ = personal.find_personal_data(table(spark, texts))
    rows = found_.select("spans", personal.redact(F.col("text"), F.col("spans")).alias("masked")).orderBy("doc_id").collect()
    assert rows[0].masked == "mail <EMAIL> or <PHONE>"
    assert rows[1].masked == "<CARD> from <IP>, not 300.1.1.1"
    assert rows[2].masked is None and [len(r.spans) for r in rows[2:6]] == [0, 0, 0, 0]
    assert [(s.start, s.end) for s in rows[6].spans] == [(0, len(texts[6]))]


def test_mix_reaches_targets(spark):
    random.seed(5)
    texts = ["w " * random.randrange(1, 60) for _ in range(900)] + [None, ""]
    sources = [random.choice(["a", "a", "a", "b", "c", None]) for _ in texts]
    rows = mixing.mix_sources(table(spark, texts, source=sources)).collect()
    assert len(rows) == len(texts)
    size, taken, target = Counter(), Counter(), {}
    for r in rows:
        size[r.source] += r.size
        taken[r.source] += r.size * r.copies
        target[r.source] = r.target
        assert 0 <= r.copies <= 2 and r.size == len(WORD.findall(r.text or ""))
    assert sum(target.values()) == pytest.approx(1.5 * sum(size.values()))
    assert all(target[s] <= 2 * size[s] and abs(taken[s] - target[s]) <= 120 for s in size)
    assert {(r.doc_id, r.copies) for r in rows} == {(r.doc_id, r.copies) for r in mixing.mix_sources(table(spark, texts, source=sources)).collect()}


def test_token_counts_equal_the_library(spark, tmp_path):
    import sentencepiece
    from sentencepiece import sentencepiece_model_pb2

    model = sentencepiece_model_pb2.ModelProto()
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        model.ParseFromString(file.read())
    model.trainer_spec.model_type = 1  # read the same pieces and scores as a unigram vocabulary
    for piece in model.pieces:
        piece.score = max(piece.score, -40_000.0)  # one huge score would drown the others in single precision
    (tmp_path / "unigram.model").write_bytes(model.SerializeToString())
    library = sentencepiece.SentencePieceProcessor(model_file=str(tmp_path / "unigram.model"))
    texts = [None, "", "the cat sat on the mat", "  two  blanks ", "日本 🎉 x", "inlynd thndhain, erntrett."]
    rows = tokencount.count_tokens(table(spark, texts), str(tmp_path / "unigram.model")).orderBy("doc_id").collect()
    assert [r.n_tokens for r in rows] == [len(library.encode(t or "")) for t in texts]


def test_license_notices_and_their_differences(spark):
    texts = ["Foo. Released under the MIT License.\nbar", "This work is licensed under the GNU General Public Licence, version 3.", "a driving license", None, ""]
    rows = licenses.scan_licenses(table(spark, texts)).orderBy("doc_id").collect()
    assert [(r.doc_id, r.license, r.differences) for r in rows] == [(0, "MIT", ""), (1, "GPL-3.0", "-license +licence")]
    assert texts[0][rows[0].start : rows[0].end] == "Released under the MIT License"


@pytest.mark.parametrize(
    "text, expected",
    [
        ("Licensed under the MIT License", ["MIT"]),
        ("# SPDX-License-Identifier: MIT\n# Licensed under CC-BY-4.0", ["MIT", "CC-BY-4.0"]),
        ("This work is licensed under the GNU Lesser General Public License, version 3", ["LGPL-3.0"]),
        ("This work is licensed under the GNU General Public License, version 7", []),
        (
            "This program is free software: you can redistribute it and/or modify\n# it under the terms of the GNU General"
            " Public License as published by\n# the Free Software Foundation, either version 3 of the License, or\n# (at your"
            " option) any later version.",
            ["GPL-3.0"],
        ),
        ("A driving license is needed. " * 2000 + "All rights reserved.", ["proprietary"]),
    ],
)
def test_common_license_wordings(text, expected):
    assert [name for name, *_ in licenses.notices(text)] == expected


def test_every_known_notice_is_found_inside_other_text():
    for template in licenses._templates()[0]:
        for notice in template.notices:
            wording = " ".join(notice)
            text = f"We wrote this tool last year. {wording}. More text follows here."
            start = text.index(wording)
            assert licenses.notices(text) == [(template.name, start, start + len(wording), "")]


def test_held_out_share_is_stable(spark):
    assert spark.range(3).select(F.crc32(F.col("id").cast("string")).alias("c")).collect()[2].c == zlib.crc32(b"2")
