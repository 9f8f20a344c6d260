"""Prepare a training corpus from raw documents, one stage after the other.

Every stage takes (spark, docs, sf_dir) and returns the documents that go on;
its result is written as Parquet and read again as the next stage's input. All
stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimguard.llm.bytebpe import encode_texts
from claimguard.llm.components import written
from claimguard.llm.language import UNKNOWN, language_of, learn_languages
from claimguard.llm.mixing import mix_sources
from claimguard.llm.neardup import near_duplicates
from claimguard.llm.personal import find_personal_data, redact


def _aside(docs: DataFrame, *used: str) -> DataFrame:
    """``docs`` with all columns but ``used`` set aside in one, where no operator's column can clash with them."""
    others = [F.col(f"`{c}`") for c in docs.columns if c not in used]
    return docs.select(*used, F.struct(F.lit(0).alias("__"), *others).alias("__others"))


def _restored(docs: DataFrame, columns: list[str], *used: str, **changed: Column) -> DataFrame:
    """The given columns again, with new values for those in ``changed``."""
    value = lambda c: changed[c] if c in changed else F.col(c) if c in used else F.col(f"__others.`{c}`")
    return docs.select(*[value(c).alias(c) for c in columns])


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a letter (null and empty texts too), and name the language where none is given.

    Where no document teaches a language, for want of labels, ``lang`` stays as it
    is. Repeated rows and other columns pass unchanged.
    """
    lettered = docs.where(F.col("text").rlike(r"\p{L}"))
    languages = learn_languages(docs)
    if not languages:
        return lettered
    found = _aside(lettered, "text", "lang").withColumn("found", language_of(F.col("text"), languages))
    known = found.where(F.col("found.lang_pred") != UNKNOWN)
    return _restored(known, docs.columns, "text", lang=F.coalesce("lang", "found.lang_pred"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates: the one with the smallest id.

    Documents without words are alone in their group and stay. Rows that repeat
    an id, or have none, are kept once each unless they are equal in all columns.
    """
    kept = near_duplicates(docs.select("doc_id", "text")).groupBy("doc_id").agg(F.count_if("kept").alias("rows"))
    # Most ids are kept once. Only the others are looked up, so that texts stay where they are while those are few.
    others = written(kept.where("rows <> 1"), "others")
    ids = lambda rows: others.where(rows).select(F.col("doc_id").alias("__other"))
    single = docs.where("doc_id is not null").join(ids("true"), F.col("doc_id") == F.col("__other"), "left_anti")
    repeated = docs.join(ids("rows > 1"), F.col("doc_id") == F.col("__other"), "left_semi")
    return single.union(repeated.union(docs.where("doc_id is null")).distinct())


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind, and count ``n_chars`` anew.

    Null and empty texts, repeated rows and other columns pass unchanged.
    """
    masked = find_personal_data(_aside(docs, "text")).withColumn("text", redact(F.col("text"), F.col("spans")))
    return _restored(masked, docs.columns, "text", n_chars=F.length("text").cast("long"))


def mix_to_targets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources reach their target weights.

    A null source is a source of its own. A document without words has no size
    and follows the rate of its source like the others.
    """
    used = ("doc_id", "source", "text")
    mixed = mix_sources(_aside(docs, *used)).where("copies > 0")
    copies = mixed.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
    return _restored(copies, docs.columns, *used)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document; a null or empty text has none."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    return encode_texts(docs.select("doc_id", "lang", "source", "text"), ranks).drop("text")


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", mask_personal_data),
    ("mixing", mix_to_targets),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a data folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name)
    return docs
