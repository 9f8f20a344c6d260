"""Mix sources to target weights by systematic sampling, with DataFrame functions only.

A source's rate is its target divided by its size: the copies expected of each
of its documents. Walking through the source in a fixed order, the expected
copies are summed up, shifted by one random offset per source; a document is
emitted once for every whole number that the sum passes. Documents of similar
size stand together in that order, so the words taken stay close to the target.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimguard.llm.components import written
from claimguard.operators.ordering import with_position

WORD = r"[^\x20\x09-\x0D]+"
#: Documents of one source and size class are spread over this many groups.
SALTS = 64
ADDED = ("size", "source_size", "target", "copies")


def word_count(text: Column) -> Column:
    """Number of words; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sized: DataFrame, weights: Sequence[float], share: float, limit: float) -> DataFrame:
    """(source, source_size, target) from rows of (source, size).

    Sources sorted by name, null last, take the weights in turn and share
    ``share`` times all sizes. No target passes ``limit`` times its source's
    size; what is cut off goes to the other sources by weight, until none is
    above. Each step reads back three numbers, whatever the number of sources.
    """
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    placed = with_position(sources, [F.col("source").asc_nulls_last()], "nth")
    turns = F.array(*[F.lit(float(w)) for w in weights])
    placed = written(placed.withColumn("weight", F.element_at(turns, (F.col("nth") - 1) % len(weights) + 1)), "sources")
    top = F.col("source_size") * float(limit)
    level, still_open = 0.0, None
    while True:
        full = F.col("weight") * level >= top
        now = placed.agg(
            F.sum("source_size").alias("size"),
            F.sum(F.when(full, top)).alias("spent"),
            F.sum(F.when(~full, F.col("weight"))).alias("weight"),
            F.count(F.when(~full, 1)).alias("open"),
        ).first()
        if not now.open or now.open == still_open:
            break
        still_open = now.open
        level = (share * now.size - (now.spent or 0.0)) / now.weight
    return placed.select("source", "source_size", F.least(top, F.col("weight") * level).alias("target"))


def mix_sources(
    docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, limit: float = 2.0, seed: int = 0
) -> DataFrame:
    """Add to every row of ``docs`` how often the mix takes it.

    ``docs`` has ``doc_id``, ``source`` and ``text``. Added columns (replacing any
    of the same name): ``size`` (words; 0 for a null or empty text),
    ``source_size``, ``target`` (words wanted from the row's source) and
    ``copies``, which is at most ``limit`` rounded up. A null source is a source of
    its own. Results depend only on the rows and ``seed``; equal rows may swap
    their copies. ``docs`` is read twice, so write it first if it is costly.
    """
    rows = docs.drop(*ADDED).withColumn("size", word_count(F.col("text")))
    # Size classes 9 percent apart: a few hundred at most, since a text has at most 2**31 bytes.
    size_class = F.floor(F.log2(F.col("size") + 1) * 8).cast("int").alias("class")
    salt = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(SALTS)).cast("int").alias("salt")
    # One key for numbering and joining, so that texts move once. Structs are equal where their nulls are, too.
    group = F.struct("source", size_class, salt)
    groups = written(rows.groupBy(group.alias("__group")).agg(F.sum("size").alias("size"), F.count("*").alias("__rows")), "groups")
    targets = source_targets(groups.select("__group.source", "size"), weights, share, limit)
    earlier = Window.partitionBy("__group.source").orderBy("__group.class", "__group.salt").rowsBetween(Window.unboundedPreceding, -1)
    starts = groups.select("__group", F.coalesce(F.sum("__rows").over(earlier), F.lit(0)).alias("__before"))
    starts = starts.join(targets, F.col("__group.source").eqNullSafe(F.col("source"))).drop("source")
    # Numbers within a group, then over the source by what stands before the group.
    within = Window.partitionBy("__group").orderBy("size", "doc_id")
    numbered = rows.withColumn("__group", group).withColumn("__nth", F.row_number().over(within))
    joined = numbered.alias("d").join(starts.alias("g"), F.col("d.__group") == F.col("g.__group"))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    # A multiple of 1/65536 adds to whole rates without rounding.
    offset = F.pmod(F.xxhash64("g.__group.source", F.lit(seed)), F.lit(65536)) / 65536.0
    nth = F.col("__before") + F.col("__nth")
    copies = F.floor(offset + rate * nth) - F.floor(offset + rate * (nth - 1))
    return joined.select(*[F.col(f"d.`{c}`") for c in rows.columns], "source_size", "target", copies.cast("long").alias("copies"))
