"""Exact Jaccard join of word-shingle sets by partitioning the universe of shingles.

Two sets that are similar enough differ in at most H shingles. Shingles are
hashed into M = H + 1 + g segments, so at least g + 1 segments of such a pair
are equal, and documents that agree in no segment need no comparison. Sizes fall
into bands with a partition of their own; a set takes part in the band of its
own size and in those of the smaller sets it may match.

The g spare segments are a budget for costly ones: a document leaves out its
empty segments, and those that very many documents share, while they number at
most g. A document with more empty segments also registers every segment with
one shingle deleted, which finds a pair whose segments differ by one shingle.
``allocate`` picks the g with the fewest keys expected. No pair is lost either
way, and every pair that meets is decided on the full sets.

Two similar sets also agree in a known number of segments, most of them more than
one. A document that shares fewer keys than that with all others together has no
match and is dropped before its text is read again.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimguard.llm.components import written
from claimguard.llm.neardup import first_copies, group_linked, shingle_sets
from claimguard.llm.textblocks import blocks, mix

#: Each band ends where sizes exceed its smallest by this factor. Wide bands need more
#: segments, narrow ones put each set into more bands; together they cost least near this.
BAND_GROWTH = 1.6
#: A segment shared by more documents than this is costly.
COSTLY = 200
#: One in so many documents is looked at for keys that a single task could not hold.
PROBE = 64
#: Such keys are found in at least one in so many of them, so their list has a bounded length.
PROBE_SHARE = 1000
#: Number of tasks over which the members of such a key are spread.
SPREAD = 1024


def _apart(size, percent: int):
    """Most shingles by which a set of ``size`` and one at least as large can differ."""
    return (size + 100 * size // percent) * (100 - percent) // (100 + percent)


def allocate(smallest: int, largest: int, percent: int) -> tuple[int, int]:
    """(segments, spare ones) of a band, for the fewest keys expected per document.

    Each spare segment costs a key. A document with more empty segments than
    spare ones costs a key for every shingle.
    """
    least = _apart(largest, percent) + 1
    best, spare = (math.inf, 0), 0
    while True:
        segments = least + spare
        empty = segments * math.exp(-smallest / segments)
        within = sum(math.exp(k * math.log(empty) - empty - math.lgamma(k + 1)) for k in range(spare + 1))
        best = min(best, (segments + (1 - within) * smallest, spare))
        if segments >= best[0]:
            return least + best[1], best[1]
        spare += 1


@cache
def bands(percent: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Smallest size, segments, spare segments and largest difference of every band up to 2**31 shingles."""
    edges = [1]
    while edges[-1] < 1 << 31:
        edges.append(max(edges[-1] + 1, int(edges[-1] * BAND_GROWTH)))
    pairs = [*zip(edges[:-1], edges[1:], strict=True)]
    # Beyond a few thousand shingles empty segments follow their mean, so the share of spare ones stays.
    plans, share = [], 0.0
    for low, high in pairs:
        if low < 4096:
            plans.append(allocate(low, high - 1, percent))
            share = plans[-1][1] / plans[-1][0]
        else:
            least = _apart(high - 1, percent) + 1
            spare = math.ceil(least * share / (1 - share))
            plans.append((least + spare, spare))
    apart = [_apart(high - 1, percent) for _, high in pairs]
    return np.array(edges[:-1]), np.array([p[0] for p in plans]), np.array([p[1] for p in plans]), np.array(apart)


def segment_keys(
    sets: list[np.ndarray], band: np.ndarray, percent: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(owner, key, room, need): keys under which each set is found in its given band.

    ``room`` is how many costly keys a set may still leave out, -1 for none.
    ``need`` is how many keys it has in common with any set that matches it.
    """
    _, segments, spare, apart = (of_band[band] for of_band in bands(percent))
    sizes = np.array([len(s) for s in sets])
    values = np.concatenate(sets)
    owner = np.repeat(np.arange(len(sets)), sizes)
    start = np.cumsum(segments) - segments
    # Shingles are sorted, and so are their segments.
    place = start[owner] + (((values >> np.uint64(32)) * segments[owner].astype(np.uint64)) >> np.uint64(32)).astype(np.int64)
    cut = np.searchsorted(place, np.arange(segments.sum() + 1))
    held = np.diff(cut)
    code = mix(values)
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(code)])
    total = total[cut[1:]] - total[cut[:-1]]
    of = np.repeat(np.arange(len(sets)), segments)
    tag = mix((band[of].astype(np.uint64) << np.uint64(32)) + (np.arange(len(of)) - start[of]).astype(np.uint64))
    empty = np.bincount(of[held == 0], minlength=len(sets))
    crowded = empty > spare
    # With too few segments of two or more shingles, only the empty ones make a match certain.
    bare = crowded & (np.bincount(of[held < 2], minlength=len(sets)) >= segments - apart // 2)
    whole = (held > 0) | bare[of]
    shorter = crowded[owner] & ((held[place] > 1) | bare[owner])
    less = mix(total[place[shorter]] - code[shorter] + tag[place[shorter]])
    return (
        np.concatenate([of[whole], owner[shorter]]),
        np.concatenate([mix(total + tag)[whole], less]),
        np.where(crowded, -1, spare - empty),
        np.maximum(1, segments - empty - _apart(sizes, percent)),
    )


def _describe(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in blocks(batch, "text"):
                sets = shingle_sets(texts, size)
                content = np.array([mix(s).sum() if len(s) else 0 for s in sets], np.uint64)
                yield pa.record_batch(
                    {
                        "doc_id": batch.column("doc_id").slice(start, len(texts)),
                        "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
                        "content": pa.array(content.view(np.int64)),
                    }
                )

    return run


def _keys(size: int, percent: int):
    edges = bands(percent)[0]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in blocks(batch, "text"):
                sets = shingle_sets(texts, size)
                count = np.array([len(s) for s in sets])
                ids = batch.column("doc_id").slice(start, len(texts))
                high = np.searchsorted(edges, count, "right") - 1
                low = np.searchsorted(edges, -(-percent * count // 100), "right") - 1
                for step in range(int((high - low).max()) + 1):
                    rows = np.flatnonzero((high - step >= low) & (count > 0))
                    if len(rows):
                        owner, key, room, need = segment_keys([sets[i] for i in rows], high[rows] - step, percent)
                        order = np.argsort(owner, kind="stable")
                        ends = np.cumsum(np.bincount(owner, minlength=len(rows)))
                        keys = pa.ListArray.from_arrays(np.concatenate([[0], ends]).astype(np.int32), key[order].view(np.int64))
                        yield pa.record_batch(
                            {
                                "doc_id": ids.take(pa.array(rows)),
                                "step": pa.array(np.full(len(rows), step, np.int32)),
                                "room": pa.array(room.astype(np.int64)),
                                "need": pa.array(need.astype(np.int64)),
                                "keys": keys,
                            }
                        )

    return run


def crowded_keys(probed: DataFrame) -> DataFrame:
    """Keys (``bucket``) that a fixed share of the probed documents have in common.

    They only decide how rows are spread over tasks, never which rows count.
    """
    least = max(20, probed.where("step = 0").count() // PROBE_SHARE)
    return probed.select(F.explode("keys").alias("bucket")).groupBy("bucket").count().where(F.col("count") >= least).select("bucket")


def shared_keys(roles: DataFrame, crowded: DataFrame) -> DataFrame:
    """Every key that two or more documents have: (doc_id, step, room, need, bucket, size).

    Rows are shuffled once. Members of ``crowded`` keys, which are shared for
    certain, need not meet for that and are spread over many tasks; their size is
    only known to be above COSTLY.
    """
    keys = roles.select("doc_id", "step", "room", "need", F.explode("keys").alias("bucket"))
    spread = F.when(F.col("crowded"), F.pmod(F.xxhash64("doc_id"), F.lit(SPREAD)))
    placed = keys.join(F.broadcast(crowded.withColumn("crowded", F.lit(True))), "bucket", "left").select(*keys.columns, spread.alias("spread"))
    size = F.when(F.col("spread").isNotNull(), F.lit(COSTLY + 1)).otherwise(F.count("*").over(Window.partitionBy("bucket", "spread")))
    return placed.withColumn("size", size).where("size > 1").drop("spread")


def jaccard_groups(docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8) -> DataFrame:
    """Connected groups of all documents linked by a Jaccard similarity of at least ``threshold``.

    ``docs`` has ``doc_id`` (long, unique) and ``text``; other columns are ignored.
    ``threshold`` counts in whole percent. Returns one row per document:
    ``doc_id, n_shingles, component_id`` (smallest doc_id reachable over links,
    itself included) and ``kept`` (true for that smallest document). Every link
    is found, not only likely ones.

    A text with fewer than ``shingle_words`` words is its own single shingle. Null
    or empty texts and texts without words have no shingles and are linked with
    nothing. Equal sets are grouped first and compared once. Rows with a null
    doc_id are left out; rows that repeat a doc_id give one row each.
    """
    percent = round(threshold * 100)
    texts = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    described = written(texts.mapInArrow(_describe(shingle_words), "doc_id long, n_shingles long, content long"), "shingle-sets")
    # Keys outweigh everything else, so they are made from the texts and never stored.
    keyed = lambda rows: rows.mapInArrow(_keys(shingle_words, percent), "doc_id long, step int, room long, need long, keys array<long>")
    probed = texts.where(F.pmod(F.xxhash64("doc_id"), F.lit(PROBE)) == 0)
    shared = written(shared_keys(keyed(texts), crowded_keys(keyed(probed))), "shared-keys")
    costly = F.col("size") > COSTLY
    found = shared.groupBy("doc_id", "step").agg(
        F.count("*").alias("found"), F.max("need").alias("need"), F.count_if(costly).alias("costly"), F.max("room").alias("room")
    )
    able = found.where("found >= need").select("doc_id", "step", (F.col("costly") > F.col("room")).alias("keeps_all"))
    kept = shared.join(able, ["doc_id", "step"]).where(~costly | F.col("keeps_all"))
    firsts = first_copies(described).select(F.col("first_id").alias("doc_id"), "n_shingles")
    members = kept.join(firsts, "doc_id").select("doc_id", "n_shingles", "bucket", "size")
    return group_linked(described, texts, members, shingle_words, threshold)
