"""Every stage of the corpus pipeline, and the whole, on invented rows with odd cases."""

from __future__ import annotations

import random
import re
import resource

import pytest
from pyspark.sql import functions as F

import corpus_pipeline as pipeline
from claimguard.llm import bytebpe, language

SCHEMA = (
    "doc_id long, text string, lang string, source string, n_chars long, "
    # Names that the operators use themselves.
    "lang_pred string, score string, spans string, size string, target string, copy string, copies string, `a.b` string"
)
CLASH = tuple("lpszgtyd")


@pytest.fixture(scope="module")
def docs(spark):
    random.seed(4)
    words = "the river runs past old mills and over stones toward a quiet sea where boats wait".split()
    long = " ".join(random.choices(words, k=40))
    rows = [
        (1, long, "en", "web", 1), (2, long, None, "web", 1), (3, None, "en", "web", None), (4, "", None, None, 0), (5, "12 34 !", "en", "web", 7),
        (6, "Write to ann@example.org today, please, before the sea is quiet", None, None, 3), (7, "the old mills", "en", "news", 13),
        (7, "the old mills", "en", "news", 13), (None, "a quiet sea", "en", "news", 11), (None, "a quiet sea", "en", "news", 11),
        (8, "der Fluss und die alte Stadt am Meer", "de", "news", 36),
    ]
    return spark.createDataFrame([r + CLASH for r in rows], SCHEMA)


def ids(df):
    return sorted((r.doc_id for r in df.collect()), key=lambda i: (i is None, i))


def texts_moved(df, capsys):
    """How many exchanges of a plan carry texts."""
    capsys.readouterr()
    df.explain("formatted")
    return len(re.findall(r"\) Exchange\nInput [^\n]*\btext#", capsys.readouterr().out))


@pytest.fixture
def small_broadcasts(spark):
    """Only tables below 4 kB are sent to every task, as if the corpus were large."""
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, "4000")
    yield
    spark.conf.set(name, before)


def test_language_stage(spark, docs):
    kept = pipeline.keep_known_languages(spark, docs, "")
    assert kept.schema.names == docs.schema.names
    assert ids(kept) == [1, 2, 6, 7, 7, 8, None, None]
    assert {r.doc_id: r.lang for r in kept.collect()} == {1: "en", 2: "en", 6: "en", 7: "en", 8: "de", None: "en"}
    assert {tuple(r)[5:] for r in kept.collect()} == {CLASH}


def test_language_is_predicted_once_per_text(spark, docs):
    kept = pipeline.keep_known_languages(spark, docs, "")
    assert kept._jdf.queryExecution().optimizedPlan().toString().count("ArrowEvalPython") == 1


def test_near_duplicate_stage(spark, docs):
    kept = pipeline.drop_near_duplicates(spark, docs, "")
    assert kept.schema.names == docs.schema.names
    assert ids(kept) == [1, 3, 4, 5, 6, 7, 8, None]


def test_near_duplicate_stage_moves_only_repeated_rows(spark, small_broadcasts, capsys, tmp_path):
    # Invented texts, all different but for the last two.
    text = F.sha2(F.least("id", F.lit(5998)).cast("string"), 256)
    spark.range(6000).select(F.col("id").alias("doc_id"), text.alias("text")).write.parquet(f"{tmp_path}/docs")
    docs = spark.read.parquet(f"{tmp_path}/docs")
    kept = pipeline.drop_near_duplicates(spark, docs, "")
    # The one exchange removes equal rows among those that repeat an id or have none.
    assert texts_moved(kept, capsys) == 1
    assert ids(kept) == list(range(5999))


def test_personal_data_stage(spark, docs):
    rows = pipeline.mask_personal_data(spark, docs, "").collect()
    assert len(rows) == docs.count() and {tuple(r)[5:] for r in rows} == {CLASH}
    (masked,) = [r for r in rows if r.doc_id == 6]
    assert "example.org" not in masked.text and masked.text.startswith("Write to ") and masked.n_chars == len(masked.text)
    assert [r.text for r in rows if r.doc_id == 8] == ["der Fluss und die alte Stadt am Meer"]


def test_mixing_stage(spark, docs):
    many = docs.where("doc_id = 1").select(F.explode(F.sequence(F.lit(1), F.lit(400))).alias("n"), "*")
    many = many.withColumns({"doc_id": F.col("n").cast("long"), "source": F.when(F.col("n") % 4 > 0, "b")}).drop("n")
    mixed = pipeline.mix_to_targets(spark, many, "")
    assert mixed.schema.names == docs.schema.names and {tuple(r)[5:] for r in mixed.limit(5).collect()} == {CLASH}
    # Together 150 percent: source "b" (300 documents) has weight 5, the one without a name (100) reaches its limit of 2 or weight 2.
    counts = {r.source: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert abs(counts["b"] - 600 * 5 / 7) <= 1 and abs(counts[None] - 600 * 2 / 7) <= 1


def test_mixing_stage_moves_texts_once(spark, docs, small_broadcasts, capsys):
    assert texts_moved(pipeline.mix_to_targets(spark, docs, ""), capsys) == 1


def test_whole_pipeline(spark, docs, tmp_path):
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    rows = pipeline.run(spark, str(tmp_path)).collect()
    assert rows and all(len(r.token_ids) == r.n_tokens > 0 for r in rows)
    assert {r.doc_id for r in rows} <= {1, 6, 7, 8, None}


def test_whole_pipeline_of_nothing(spark, docs, tmp_path):
    docs.limit(0).write.parquet(f"{tmp_path}/documents.parquet")
    assert pipeline.run(spark, str(tmp_path)).count() == 0


def test_scripts_with_many_letters_need_little_memory():
    random.seed(1)
    # Invented strings of Chinese characters, without meaning.
    chinese = lambda n: "".join(chr(random.randint(0x4E00, 0x9FFF)) for _ in range(n)).encode()
    before = resource.getrusage(resource.RUSAGE_SELF).ru_maxrss
    for texts in ([chinese(16) for _ in range(2048)], [chinese(300_000)]):
        vectors, lettered = language.profiles(texts)
        assert lettered.all() and vectors.shape == (len(texts), language.DIMENSIONS)
    assert resource.getrusage(resource.RUSAGE_SELF).ru_maxrss - before < 300_000
    codec = bytebpe.Codec({bytes([b]): b for b in range(256)})
    codec.encode(chinese(5000).decode())
    assert not len(codec)
