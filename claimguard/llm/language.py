"""Language identification with hyperdimensional letter-trigram profiles.

Every letter has a random vector of +1 and -1. A trigram is the product of its
letters' vectors, each rotated by its place; a text is the sum of its trigrams,
and a language the sum of its texts. A text gets the language whose vector has
the highest cosine with its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimguard.llm.textblocks import blocks, mix

DIMENSIONS = 1024
UNKNOWN = "und"
_SLICE = 1024


def letter_vectors(letters: np.ndarray) -> np.ndarray:
    """One fixed random +1/-1 vector per code point."""
    words = np.arange(DIMENSIONS // 64, dtype=np.uint64)
    bits = mix(mix(letters.astype(np.uint64))[:, None] + words)
    return np.unpackbits(bits.view(np.uint8), axis=1).astype(np.float32) * 2 - 1


def _binder(letters: np.ndarray):
    """Function from trigram codes to their vectors; code 0 is a blank, others number ``letters``."""
    base = len(letters) + 1

    def rolled(codes: np.ndarray, turn: int) -> np.ndarray:
        vectors = letter_vectors(letters[np.maximum(codes, 1) - 1])
        vectors[codes == 0] = 1
        return np.roll(vectors, turn, 1)

    # Alphabets fit a table; the letters of larger scripts are made when needed.
    tables = [rolled(np.arange(base), turn) for turn in (2, 1, 0)] if 1 < base <= _SLICE else None

    def bind(grams: np.ndarray) -> np.ndarray:
        codes = (grams // base**2, grams // base % base, grams % base)
        if tables:
            return tables[0][codes[0]] * tables[1][codes[1]] * tables[2][codes[2]]
        return rolled(codes[0], 2) * rolled(codes[1], 1) * rolled(codes[2], 0)

    return bind


def profiles(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """(vectors, has_letter): the sum of its trigrams' vectors for every text.

    Case is folded; everything but letters separates words and counts as a blank.
    Trigrams with a blank in the middle say nothing about a word and are left out.
    Trigram vectors exist for _SLICE distinct trigrams at a time, so scripts with
    many letters need no more memory than others.
    """
    folded = [t.decode().lower() for t in texts]
    points = np.frombuffer((" " + "  ".join(folded) + "  ").encode("utf-32-le"), np.uint32)
    starts = np.cumsum([0] + [len(t) + 2 for t in folded])
    present = np.flatnonzero(np.bincount(points))
    letters = np.array([p for p in present if chr(p).isalpha()], np.int64)
    place = np.zeros(present[-1] + 1, np.int64)
    place[letters] = np.arange(1, len(letters) + 1)
    code = place[points]
    base = len(letters) + 1
    middle = np.flatnonzero(code[1:-1]) + 1
    gram = (code[middle - 1] * base + code[middle]) * base + code[middle + 1]
    row = np.searchsorted(starts, middle, "right") - 1
    if base**3 <= 1 << 22:
        uses = np.bincount(gram, minlength=1)
        known = np.flatnonzero(uses)
        place = np.zeros(base**3, np.int64)
        place[known] = np.arange(len(known))
        column, uses = place[gram], uses[known]
    else:
        known, column, uses = np.unique(gram, return_inverse=True, return_counts=True)
    bind = _binder(letters)
    total = np.zeros((len(texts), DIMENSIONS), np.float32)
    if 2 * len(known) > len(gram):
        # Mostly single uses: add up the vectors of each text, in reading order.
        for low in range(0, len(gram), _SLICE):
            owner = row[low : low + _SLICE]
            first = np.flatnonzero(np.diff(owner, prepend=-1))
            total[owner[first]] += np.add.reduceat(bind(gram[low : low + _SLICE]), first, axis=0)
        return total, np.bincount(row, minlength=len(texts)) > 0
    order = np.argsort(column.astype(np.uint16) if len(known) <= 1 << 16 else column, kind="stable")
    ends = np.concatenate([[0], np.cumsum(uses)])
    for low in range(0, len(known), _SLICE):
        part = known[low : low + _SLICE]
        used = order[ends[low] : ends[low + len(part)]]
        counts = np.bincount(row[used] * len(part) + column[used] - low, minlength=len(texts) * len(part))
        total += counts.reshape(len(texts), len(part)).astype(np.float32) @ bind(part)
    return total, np.bincount(row, minlength=len(texts)) > 0


def _bundle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum the text vectors of a task by language."""
    sums: dict[str, np.ndarray] = {}
    for batch in batches:
        langs = batch.column("lang").to_pylist()
        for start, texts in blocks(batch, "text"):
            vectors, _ = profiles(texts)
            names = np.array(langs[start : start + len(texts)], object)
            for name in set(names):
                sums[name] = sums.get(name, 0) + vectors[names == name].sum(0, dtype=np.float64)
    for name, total in sums.items():
        yield pa.record_batch({"lang": pa.array([name]), "bundle": pa.array([total], pa.list_(pa.float64()))})


def learn_languages(docs: DataFrame) -> dict[str, np.ndarray]:
    """Unit prototype vector per value of ``lang``, learned from ``text``.

    Rows with a null text or language teach nothing. What reaches the driver is
    one vector per language name, whatever the number of documents.
    """
    parts = docs.where("text is not null and lang is not null").select("text", "lang").mapInArrow(_bundle, "lang string, bundle array<double>")
    sums = (
        parts.select("lang", F.posexplode("bundle").alias("at", "value"))
        .groupBy("lang", "at")
        .agg(F.sum("value").alias("value"))
        .groupBy("lang")
        .agg(F.sort_array(F.collect_list(F.struct("at", "value"))).alias("bundle"))
        .collect()
    )
    prototypes = {r.lang: np.array([x.value for x in r.bundle]) for r in sums}
    return {k: v / np.linalg.norm(v) for k, v in sorted(prototypes.items()) if v.any()}


def language_of(text: Column, prototypes: dict[str, np.ndarray]) -> Column:
    """The language of a text and its cosine, as a struct ``lang_pred, score``.

    A null text or one without a letter gets the language ``und`` and score 0, as
    does every text when no language was learned. Equal cosines go to the first
    language by name.
    """
    names = [*prototypes]
    matrix = np.array([prototypes[n] for n in names], np.float32).reshape(len(names), DIMENSIONS).T

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            found: list[str] = []
            scores = [np.zeros(0)]
            for _, texts in blocks(pa.record_batch({"text": batch}), "text"):
                best, score = [UNKNOWN] * len(texts), np.zeros(len(texts))
                if names:
                    profile, lettered = profiles(texts)
                    cosine = (profile @ matrix) / np.maximum(np.linalg.norm(profile, axis=1), 1e-9)[:, None]
                    best = [names[t] if ok else UNKNOWN for t, ok in zip(cosine.argmax(1), lettered, strict=True)]
                    score = np.where(lettered, cosine.max(1).clip(0, 1), 0).astype(np.float64)
                found += best
                scores.append(score)
            yield pa.StructArray.from_arrays([pa.array(found, pa.string()), pa.array(np.concatenate(scores))], ["lang_pred", "score"])

    # Only the text goes to Python; Spark keeps the other columns of the row. Marked as
    # nondeterministic, since Spark would otherwise predict a second time to filter on the result.
    found = F.arrow_udf(run, "struct<lang_pred: string, score: double>", F.ArrowUDFType.SCALAR_ITER)
    return found.asNondeterministic()(text)


def identify_languages(docs: DataFrame, prototypes: dict[str, np.ndarray], keep: list[str | Column] | None = None) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1) to the columns ``keep`` of ``docs`` (default: all).

    Only ``text`` is read for the prediction; see ``language_of``.
    """
    found = language_of(F.col("text"), prototypes)
    return docs.select(*(keep or ["*"]), found.alias("__found")).select("*", "__found.*").drop("__found")
