"""Near-duplicate documents: one-permutation MinHash, banded buckets, star-shaped candidates.

Each text becomes a set of word shingles. One hash function splits the set over
the bins of a signature; empty bins borrow from a random filled one. Bands of
bins put similar documents into common buckets. Every bucket contributes a star
(its hub linked to each member), so the number of candidate rows is at most
documents x bands. The members of a star are then compared on their full sets
inside one task through an inverted index, so every pair that shares a bucket is
decided exactly and only a spanning set of links leaves the task.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimguard.llm.components import components, written
from claimguard.llm.textblocks import blocks, mix, per_text, word_hashes

ROWS_PER_BAND = 6
MISS = 1e-5
STAR_SHINGLES = 500_000
#: Bits of the filter that holds back texts without candidates: 16 MB, whatever the corpus.
FILTER_BITS = 1 << 27


def bands_for(threshold: float) -> int:
    """Bands needed so that a pair exactly at ``threshold`` shares none with a chance below MISS."""
    return math.ceil(math.log(MISS) / math.log1p(-(threshold**ROWS_PER_BAND)))


def shingle_sets(texts: list[bytes], size: int) -> list[np.ndarray]:
    """The distinct shingles of each text as sorted 64-bit hashes.

    A text with fewer than ``size`` words has its whole word sequence as its one
    shingle; a text without words has none.
    """
    number, words = word_hashes(texts)
    bounds = per_text(number, len(texts))
    rolled = np.zeros(len(words), np.uint64)
    for k in range(min(size, len(words))):
        rolled[: len(words) - k] = mix(rolled[: len(words) - k] + words[k:])
    sets = []
    for a, b in zip(bounds[:-1], bounds[1:], strict=True):
        if 0 < b - a < size:
            whole = np.full(1, b - a, np.uint64)
            for k in range(a, b):
                whole = mix(whole + words[k : k + 1])
            sets.append(whole)
        else:
            sets.append(np.unique(rolled[a : max(a, b - size + 1)]))
    return sets


def signatures(sets: list[np.ndarray], bins: int) -> np.ndarray:
    """One-permutation MinHash of non-empty sets: one row of ``bins`` values each."""
    rows = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    values = np.concatenate(sets)
    none = np.uint64(2**64 - 1)
    flat = np.full(len(sets) * bins, none)
    place = ((values >> np.uint64(32)) * np.uint64(bins)) >> np.uint64(32)
    np.minimum.at(flat, rows * bins + place.astype(np.int64), mix(values))
    empty = np.flatnonzero(flat == none)
    filled, attempt = flat.copy(), 0
    while len(empty):
        attempt += 1
        row, column = np.divmod(empty, bins)
        other = mix(column.astype(np.uint64) * np.uint64(1 << 32) + np.uint64(attempt)) % np.uint64(bins)
        found = flat[row * bins + other.astype(np.int64)]
        hit = found != none
        filled[empty[hit]] = found[hit]
        empty = empty[~hit]
    return filled.reshape(len(sets), bins)


def _describe(size: int, bands: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in blocks(batch, "text"):
                sets = shingle_sets(texts, size)
                full = [i for i, s in enumerate(sets) if len(s)]
                keys: list = [None] * len(sets)
                content = np.zeros(len(sets), np.uint64)
                if full:
                    mins = signatures([sets[i] for i in full], bands * ROWS_PER_BAND).reshape(len(full), bands, ROWS_PER_BAND)
                    key = np.broadcast_to(np.arange(bands, dtype=np.uint64), mins.shape[:2])
                    for k in range(ROWS_PER_BAND):
                        key = mix(key + mins[:, :, k])
                    for i, row in zip(full, key.view(np.int64), strict=True):
                        keys[i] = row
                        content[i] = mix(sets[i]).sum()
                yield pa.record_batch(
                    {
                        "doc_id": batch.column("doc_id").slice(start, len(texts)),
                        "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
                        "content": pa.array(content.view(np.int64)),
                        "bands": pa.array(keys, pa.list_(pa.int64())),
                    }
                )

    return run


def links(sets: list[np.ndarray], threshold: float) -> np.ndarray:
    """Group number of each set: sets are grouped when a chain of pairs at or above ``threshold`` joins them.

    Overlaps are counted through an inverted index from shingle to sets, so a
    set is only compared where it has shingles in common. Once one group holds
    most of the sets, its members are no longer compared themselves: every pair
    that could still join something has its other end outside that group.
    """
    n = len(sets)
    sizes = np.array([len(s) for s in sets])
    _, term = np.unique(np.concatenate(sets), return_inverse=True)
    order = np.argsort(term, kind="stable")
    holders = np.repeat(np.arange(n, dtype=np.int32), sizes)[order]
    at = np.searchsorted(term[order], np.arange(term.max() + 2))
    ends = np.cumsum(sizes)
    group = np.arange(n)
    percent = round(threshold * 100)
    main = None
    for i in range(n):
        if main is not None and group[i] == group[main]:
            continue
        terms = term[ends[i] - sizes[i] : ends[i]]
        lengths = at[terms + 1] - at[terms]
        picks = np.repeat(at[terms] - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())
        shared = np.bincount(holders[picks], minlength=n)
        near = 100 * shared >= percent * (sizes + sizes[i] - shared)
        joined = np.unique(group[near])
        if len(joined) > 1:
            group[np.isin(group, joined)] = joined[0]
        if main is None and 2 * np.count_nonzero(group == group[i]) > n:
            main = i
    return group


def _confirm(size: int, threshold: float):
    def run(table: pa.Table) -> pa.Table:
        order = np.argsort(ids := table.column("doc_id").to_numpy(), kind="stable")
        ids, table = ids[order], table.take(pa.array(order))
        sets = [s for batch in table.to_batches() for _, texts in blocks(batch, "text") for s in shingle_sets(texts, size)]
        group = links(sets, threshold)
        other = group != np.arange(len(ids))
        return pa.table({"a": pa.array(ids[other], pa.int64()), "b": pa.array(ids[group[other]], pa.int64())})

    return run


def with_candidates(texts: DataFrame, stars: DataFrame) -> DataFrame:
    """The rows of ``texts`` whose doc_id is in ``stars``, and few others.

    Ids are hashed into a bitmap of fixed size that is sent to every task, so
    most texts that have nothing to be compared with are never shuffled. Ids that
    share a bit pass too; the join that follows drops them.
    """
    code = F.pmod(F.xxhash64("doc_id"), F.lit(FILTER_BITS))
    bucket, bit = F.bitmap_bucket_number(code), F.bitmap_bit_position(code)
    bitmaps = (
        stars.select(bucket.alias("part"), bit.alias("bit"))
        .distinct()
        .repartition("part")
        .groupBy("part")
        .agg(F.bitmap_construct_agg("bit").alias("bits"))
    )
    byte = F.conv(F.hex(F.substring("bits", (bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    marked = F.getbit(byte, (bit % 8).cast("int")) == 1
    return texts.withColumn("part", bucket).join(F.broadcast(bitmaps), "part").where(marked).select(*texts.columns)


def first_copies(described: DataFrame) -> DataFrame:
    """The smallest doc_id of every set of shingles: (n_shingles, content, first_id)."""
    return described.where("n_shingles > 0").groupBy("n_shingles", "content").agg(F.min("doc_id").alias("first_id"))


def group_linked(described: DataFrame, texts: DataFrame, shared: DataFrame, size: int, threshold: float) -> DataFrame:
    """Decide every pair that shares a bucket, and label each document with its group.

    ``described`` has one row per document (doc_id, n_shingles, content), ``shared``
    one row per bucket and member (doc_id, n_shingles, bucket, size), where only
    the first of equal sets is a member.
    """
    # The hub of a bucket is the member that meets most others over all its buckets.
    reach = shared.groupBy("doc_id").agg(F.sum("size").alias("reach"))
    hubs = (
        shared.join(reach, "doc_id")
        .groupBy("bucket")
        .agg(F.max(F.struct("reach", F.negative("doc_id").alias("id"))).alias("top"), F.count("*").alias("members"))
        .where("members > 1")
        .select("bucket", F.negative("top.id").alias("hub"))
    )
    stars = written(shared.join(hubs, "bucket").select("hub", "doc_id", "n_shingles").distinct(), "stars")
    # A star too large for one task is cut into parts, and every two parts meet in a task.
    parts = (
        stars.groupBy("hub")
        .agg(F.ceil(F.sum("n_shingles") / STAR_SHINGLES).cast("int").alias("parts"), F.count("*").alias("members"))
        .where("members > 1")
        .drop("members")
    )
    own = F.pmod(F.xxhash64("doc_id"), F.col("parts")).cast("int")
    dealt = (
        stars.join(parts, "hub")
        .select("hub", "doc_id", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("met"))
        .select("hub", "doc_id", F.least("own", "met").alias("i"), F.greatest("own", "met").alias("j"))
    )
    found = (
        dealt.join(with_candidates(texts, stars), "doc_id")
        .groupBy("hub", "i", "j")
        .applyInArrow(_confirm(size, threshold), "a long, b long")
    )
    groups = components(found)
    with_first = described.select("doc_id", "n_shingles", "content").join(first_copies(described), ["n_shingles", "content"], "left")
    smallest = F.coalesce("component", "first_id", "doc_id")
    return with_first.join(groups, with_first.first_id == groups.node, "left").select(
        "doc_id", "n_shingles", smallest.alias("component_id"), (smallest == F.col("doc_id")).alias("kept")
    )


def near_duplicates(docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    ``docs`` has ``doc_id`` (long, unique) and ``text``; other columns are ignored.
    ``threshold`` counts in whole percent. Returns one row per document:
    ``doc_id, n_shingles, component_id`` (smallest doc_id reachable over links,
    itself included) and ``kept`` (true for that smallest document).

    Null or empty texts and texts without words have no shingles and are linked
    with nothing. Equal sets are grouped first by a 64-bit content sum, so large
    groups of exact copies cost one comparison. Rows with a null doc_id are left out.
    """
    texts = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    bands = bands_for(threshold)
    described = written(
        texts.mapInArrow(_describe(shingle_words, bands), "doc_id long, n_shingles long, content long, bands array<long>"),
        "signatures",
    )
    members = (
        described.join(first_copies(described).select(F.col("first_id").alias("doc_id")), "doc_id", "left_semi")
        .select("doc_id", "n_shingles", F.explode("bands").alias("bucket"))
    )
    sizes = members.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    shared = written(members.join(sizes, "bucket"), "buckets")
    return group_linked(described, texts, shared, shingle_words, threshold)
