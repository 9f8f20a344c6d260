"""The text operators applied to the tables of a data folder, one function per query."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimguard.llm.bytebpe import round_trip_digests
from claimguard.llm.jaccard import jaccard_groups
from claimguard.llm.language import identify_languages, learn_languages
from claimguard.llm.licenses import scan_licenses
from claimguard.llm.merkle import fold, merkle_manifest, row_hash
from claimguard.llm.mixing import mix_sources
from claimguard.llm.neardup import near_duplicates
from claimguard.llm.neighbours import nearest
from claimguard.llm.personal import KINDS, find_personal_data
from claimguard.llm.ppm import score_texts
from claimguard.llm.quality import judge_quality, statistics
from claimguard.llm.search import search
from claimguard.llm.tokencount import count_tokens


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def _held_out(part: int, parts: int) -> Column:
    """A fixed share of the documents, told by their id."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % parts == part


def document_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language-model and word-frequency scores of every document; a seventh is held out of learning."""
    return score_texts(_table(spark, sf_dir, "documents").withColumn("held_out", _held_out(2, 7)))


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate groups over three-word shingles at a similarity of 85 percent."""
    return near_duplicates(_table(spark, sf_dir, "documents"), shingle_words=3, threshold=0.85)


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language of every document; a fifth of the documents is held out of learning."""
    docs = _table(spark, sf_dir, "documents").withColumn("held_out", _held_out(0, 5))
    prototypes = learn_languages(docs.where("not held_out"))
    return identify_languages(docs, prototypes, keep=["doc_id", "held_out"])


def document_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token counts and round-trip digests of every document under the multilingual byte-level vocabulary."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    return round_trip_digests(_table(spark, sf_dir, "documents").select("doc_id", "text"), ranks).drop("text")


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of every document the mix takes, with its source's target."""
    docs = _table(spark, sf_dir, "documents").select("doc_id", "source", "text")
    mixed = mix_sources(docs)
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Text statistics and quality verdict of every document."""
    judged = judge_quality(_table(spark, sf_dir, "documents").select("doc_id", "text"))
    # inline keeps the statistics from being computed once for every column that uses them.
    rows = judged.select("doc_id", "kept", F.inline(F.array(statistics(F.col("text")))))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return rows.select(*[c for c in rows.columns if c != "kept"], failed.alias("base_failed"), (~failed & F.col("kept")).alias("kept"))


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal data in every document: counts per kind, a digest of the pattern matches, and all spans."""
    spans = find_personal_data(_table(spark, sf_dir, "documents").select("doc_id", "text")).select("doc_id", "spans")
    exact = F.filter("spans", lambda s: s["exact"])
    count = lambda kind: F.size(F.filter(exact, lambda s: s["kind"] == kind))
    names = F.array(*[F.lit(k) for k in KINDS])
    listed = lambda some: F.array_join(
        F.transform(some, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ","
    )
    return spans.select(
        "doc_id",
        *[count(kind).cast("long").alias(f"n_{name}") for kind, name in enumerate(KINDS)],
        F.sha2(listed(exact), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )


def embedding_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth embedding."""
    return nearest(_table(spark, sf_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def document_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Number of unigram tokens of every document."""
    docs = _table(spark, sf_dir, "documents").select("doc_id", "text")
    return count_tokens(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")).drop("text")


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """License notices in all documents."""
    return scan_licenses(_table(spark, sf_dir, "documents"))


def benchmark_search(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 50 documents that fit each benchmark item best, by the terms they share."""
    return search(_table(spark, sf_dir, "documents"), _table(spark, sf_dir, "benchmark"))


def document_manifest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merkle proof of every document, and whether it exposes a copy of the table that was tampered with.

    The copy lacks all line breaks in about half of the texts.
    """
    docs = _table(spark, sf_dir, "documents")
    fields = lambda text: row_hash([F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars"), text])
    tampered = F.when(_held_out(0, 2), F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    leaves = docs.select("doc_id", "source", fields(F.col("text")).alias("leaf"), fields(tampered).alias("found_leaf"))
    proven = merkle_manifest(leaves, "source", ["doc_id"]).withColumn("folded_root", fold(F.col("found_leaf"), F.col("beside")))
    siblings = F.array_join(F.transform("beside", lambda step: F.concat(step["left"], step["right"])), "")
    return proven.select(
        "doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"), "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"),
    )


def similar_document_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents linked by every pair whose five-word shingles agree to 80 percent."""
    return jaccard_groups(_table(spark, sf_dir, "documents")).drop("kept")
