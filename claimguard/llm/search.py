"""Ranked lexical search over bit-sliced Bloom signatures, with exact results.

Each document sets bits for its terms, and more bits for terms that occur often.
The signatures of a block of documents are stored by bit position: one slice of
the block holds one bit of every document. A term's slices, combined by AND, mark
all documents that hold it and a few others. Adding up term weights over these
marks therefore gives every document a score that its real one cannot exceed.

Documents whose bound is highest are scored first, on their texts. They show what
a document must reach, and every document whose bound reaches it is scored too.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimguard.llm.components import written
from claimguard.llm.textblocks import blocks, mix, word_hashes

#: Bytes that end a term: ASCII other than letters and digits.
BETWEEN = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
#: A term has one group of bits for each of these occurrence counts that it reaches.
REACHED = (1, 2, 3, 4, 5, 6, 8, 10, 13, 16, 20, 25, 32, 40, 50, 64, 80, 100, 128, 256)
HASHES = 5
#: Bits per signature entry, rounded up to a power of two for the whole signature.
BITS_PER_ENTRY = 14
BLOCK_BITS = 1 << 22
#: Queries searched at a time.
QUERY_BLOCK = 256

_INDEX = (
    "ids array<long>, lengths array<long>, filled long, total long, bits_log int, bits binary, "
    "terms array<long>, holders array<long>"
)


def term_counts(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text number, term, occurrences) of every distinct term of every text."""
    number, terms = word_hashes(texts, BETWEEN)
    order = np.lexsort((terms, number))
    number, terms = number[order], terms[order]
    first = np.flatnonzero(np.concatenate([[True], (terms[1:] != terms[:-1]) | (number[1:] != number[:-1])])[: len(terms)])
    return number[first], terms[first], np.diff(np.append(first, len(terms)))


def slice_rows(terms: np.ndarray, level: int, bits_log: int) -> np.ndarray:
    """The bit positions of each term at an occurrence level, one row per hash."""
    salt = mix(np.arange(HASHES, dtype=np.uint64) + np.uint64(HASHES * level + 1))
    return (mix(terms + salt[:, None]) >> np.uint64(64 - bits_log)).astype(np.int64)


class _Pending:
    """Documents of one signature size that wait for their block to fill."""

    def __init__(self, bits_log: int):
        self.bits_log, self.parts, self.count = bits_log, [], 0

    def add(self, ids: np.ndarray, lengths: np.ndarray, owner: np.ndarray, terms: np.ndarray, times: np.ndarray) -> bool:
        self.parts.append((ids, lengths, owner + self.count, terms, times))
        self.count += len(ids)
        return self.count << self.bits_log >= BLOCK_BITS

    def block(self) -> pa.RecordBatch:
        ids, lengths, owner, terms, times = (np.concatenate(x) for x in zip(*self.parts, strict=True))
        bits = np.zeros((1 << self.bits_log, self.count), bool)
        for level, least in enumerate(REACHED):
            often = times >= least
            for rows in slice_rows(terms[often], level, self.bits_log):
                bits[rows, owner[often]] = True
        known, holders = np.unique(terms, return_counts=True)
        self.parts, self.count = [], 0
        lists = lambda x: pa.array([x.view(np.int64)], pa.list_(pa.int64()))
        return pa.record_batch(
            {
                "ids": lists(ids),
                "lengths": lists(lengths),
                "filled": pa.array([int((lengths > 0).sum())]),
                "total": pa.array([int(lengths.sum())]),
                "bits_log": pa.array([self.bits_log], pa.int32()),
                "bits": pa.array([np.packbits(bits, axis=1).tobytes()], pa.binary()),
                "terms": lists(known),
                "holders": lists(holders),
            }
        )


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    pending: dict[int, _Pending] = {}
    for batch in batches:
        all_ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
        for start, texts in blocks(batch, "text"):
            owner, terms, times = term_counts(texts)
            lengths = np.bincount(owner, times, len(texts)).astype(np.int64)
            entries = sum(np.bincount(owner[times >= least], minlength=len(texts)) for least in REACHED)
            sizes = np.ceil(np.log2(np.maximum(BITS_PER_ENTRY * entries, 64))).astype(int)
            for size in np.unique(sizes[lengths > 0]).tolist():
                mine = (sizes == size) & (lengths > 0)
                held = mine[owner]
                block = pending.setdefault(size, _Pending(size))
                renumbered = np.cumsum(mine) - 1
                ids = all_ids[start : start + len(texts)][mine]
                if block.add(ids, lengths[mine], renumbered[owner[held]], terms[held], times[held]):
                    yield block.block()
    for block in pending.values():
        if block.count:
            yield block.block()


def part_score(times, norm):
    """What one term adds to a score, per unit of its weight, in whole numbers."""
    return (1_000_000_000 * times) // (1000 * times + 20 * norm)


class Queries(NamedTuple):
    """A block of queries: their terms, what each term weighs for each query, and what a document must reach."""

    ids: np.ndarray
    terms: np.ndarray
    weights: np.ndarray
    floor: np.ndarray
    last: np.ndarray

    def reach(self, scores: np.ndarray, docs: np.ndarray) -> np.ndarray:
        """Whether each document (columns) may still be among the best of each query (rows)."""
        floor = self.floor[:, None]
        return (scores > floor) | ((scores == floor) & (floor > 0) & (docs <= self.last[:, None]))


def upper_bounds(index: dict, terms: np.ndarray, weights: np.ndarray, filled: int, total: int) -> np.ndarray:
    """Highest possible score of every document of a block (columns) for every query (rows of ``weights``)."""
    lengths = np.array(index["lengths"], np.int64)
    slices = np.frombuffer(index["bits"], np.uint8).reshape(1 << index["bits_log"], -1)
    norm = 50 + (50 * lengths * filled) // total
    exact = np.float32 if weights.sum(1).max(initial=0) < 1 << 24 else np.float64
    bounds = np.zeros((len(weights), len(lengths)), np.int64)
    reached = np.zeros(len(lengths), np.int64)
    for level in range(len(REACHED)):
        rows = slice_rows(terms, level, index["bits_log"])
        marks = slices[rows[0]]
        for row in rows[1:]:
            marks &= slices[row]
        held = np.flatnonzero(marks.any(1))
        marked = np.unpackbits(marks[held], axis=1, count=len(lengths)).astype(exact)
        most = np.minimum(REACHED[level + 1] - 1, lengths) if level + 1 < len(REACHED) else lengths
        after = part_score(most, norm)
        bounds += (weights[:, held].astype(exact) @ marked).astype(np.int64) * (after - reached)
        reached = after
    return bounds


def _highest(queries: Queries, filled: int, total: int, top: int):
    """The ``top`` documents of a block by bound, for every query."""

    def run(table: pa.Table) -> pa.Table:
        parts = []
        for row in table.to_pylist():
            docs = np.array(row["ids"], np.int64)
            for query, bound in zip(queries.ids, upper_bounds(row, queries.terms, queries.weights, filled, total), strict=True):
                pick = np.flatnonzero(bound)
                if len(pick) > top:
                    pick = pick[np.argpartition(-bound[pick], top - 1)[:top]]
                parts.append((np.full(len(pick), query), docs[pick], bound[pick]))
        columns = [np.concatenate(x) for x in zip(*parts, strict=True)]
        return pa.table(dict(zip(("item_id", "doc_id", "bound"), map(pa.array, columns), strict=True)))

    return run


def _reaching(queries: Queries, filled: int, total: int):
    """Documents of a block whose bound reaches what some query asks for."""

    def run(table: pa.Table) -> pa.Table:
        found = []
        for row in table.to_pylist():
            docs = np.array(row["ids"], np.int64)
            bounds = upper_bounds(row, queries.terms, queries.weights, filled, total)
            found.append(docs[queries.reach(bounds, docs).any(0)])
        return pa.table({"doc_id": pa.array(np.concatenate(found))})

    return run


def _score(queries: Queries, filled: int, total: int):
    """Exact scores of whole texts; pairs below what the query asks for are left out."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in blocks(batch, "text"):
                docs = batch.column("doc_id").slice(start, len(texts)).to_numpy()
                owner, terms, times = term_counts(texts)
                norm = 50 + (50 * np.bincount(owner, times, len(texts)).astype(np.int64) * filled) // total
                place = np.minimum(np.searchsorted(queries.terms, terms), len(queries.terms) - 1)
                asked = queries.terms[place] == terms
                share = np.zeros((len(queries.terms), len(texts)))
                share[place[asked], owner[asked]] = part_score(times[asked], norm[owner[asked]])
                # Whole numbers below 2**53, so these sums are exact.
                scores = (queries.weights @ share).astype(np.int64)
                query, doc = np.nonzero(queries.reach(scores, docs))
                columns = queries.ids[query], docs[doc], scores[query, doc]
                yield pa.record_batch(dict(zip(("item_id", "doc_id", "score"), map(pa.array, columns), strict=True)))

    return run


def _terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, texts in blocks(batch, "text"):
            owner, terms, _ = term_counts(texts)
            items = batch.column("item_id").slice(start, len(texts)).take(pa.array(owner))
            yield pa.record_batch({"item_id": items, "term": pa.array(terms.view(np.int64))})


def query_blocks(weights: DataFrame) -> Iterator[Queries]:
    """The weighted terms in blocks of QUERY_BLOCK queries; only one block is held at a time."""
    items = weights.groupBy("item_id").agg(F.collect_list("term").alias("terms"), F.collect_list("weight").alias("weights"))
    rows = items.orderBy("item_id").toLocalIterator()
    while block := [*islice(rows, QUERY_BLOCK)]:
        terms, column = np.unique(np.concatenate([np.array(r.terms, np.int64).view(np.uint64) for r in block]), return_inverse=True)
        table = np.zeros((len(block), len(terms)))
        table[np.repeat(np.arange(len(block)), [len(r.terms) for r in block]), column] = np.concatenate([r.weights for r in block])
        none = np.zeros(len(block), np.int64)
        yield Queries(np.array([r.item_id for r in block], np.int64), terms, table, none, none)


def search(docs: DataFrame, queries: DataFrame, top: int = 50) -> DataFrame:
    """The ``top`` documents of every query, exactly as if every document were scored.

    ``docs`` has doc_id and text, ``queries`` item_id and text; ids are whole
    numbers and other columns are ignored. Terms are runs of letters and digits
    (all characters beyond ASCII count as letters), A-Z lower-cased. A term weighs
    more the fewer documents hold it; its share of a score grows with its
    occurrences, ever more slowly, and shrinks with the length of the document.

    Returns ``item_id, rank`` (from 1)``, doc_id, score``; documents that share no
    term with the query have no row, equal scores go by ascending doc_id. Null and
    empty texts hold no terms. Rows without an id take no part. Rows that share an
    item_id form one query. Rows that repeat a doc_id count as documents, but the
    id is listed once, with its highest score.
    """
    spark = docs.sparkSession
    texts = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    index = written(texts.mapInArrow(_sign, _INDEX), "signatures")
    filled, total = index.agg(F.sum("filled"), F.sum("total")).first()
    found = spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    asked = (
        queries.where("item_id is not null")
        .select(F.col("item_id").cast("long").alias("item_id"), "text")
        .mapInArrow(_terms, "item_id long, term long")
        .distinct()
    )
    holders = (
        index.select(F.inline(F.arrays_zip("terms", "holders")))
        .withColumnRenamed("terms", "term")
        .join(asked.select("term").distinct(), "term", "left_semi")
        .groupBy("term")
        .agg(F.sum("holders").alias("holders"))
    )
    rarity = F.floor(1000 * F.log(F.lit(2.0 * (filled or 0) + 2) / (2 * F.col("holders") + 1)))
    weights = written(asked.join(holders, "term").select("item_id", "term", rarity.alias("weight")), "query-terms")

    def ranked(rows: DataFrame, score: str) -> DataFrame:
        order = Window.partitionBy("item_id").orderBy(F.desc(score), "doc_id")
        return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)

    def scored(block: Queries, ids: DataFrame) -> DataFrame:
        some = texts.join(written(ids.select("doc_id").distinct(), "candidates"), "doc_id", "left_semi")
        rows = some.mapInArrow(_score(block, filled, total), "item_id long, doc_id long, score long")
        return ranked(rows.groupBy("item_id", "doc_id").agg(F.max("score").alias("score")), "score")

    signatures = index.select("ids", "lengths", "bits_log", "bits").groupBy(F.xxhash64("bits"))
    for block in query_blocks(weights):
        bounds = signatures.applyInArrow(_highest(block, filled, total, top), "item_id long, doc_id long, bound long")
        # One row per query: the last of its best documents so far.
        floors = {r.item_id: r for r in scored(block, ranked(bounds, "bound")).where(F.col("rank") == top).collect()}
        floor, last = ([getattr(floors.get(i), name, 0) for i in block.ids.tolist()] for name in ("score", "doc_id"))
        block = block._replace(floor=np.array(floor, np.int64), last=np.array(last, np.int64))
        candidates = signatures.applyInArrow(_reaching(block, filled, total), "doc_id long")
        found = found.union(scored(block, candidates).select(*found.columns))
    return found
