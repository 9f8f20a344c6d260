"""Merkle manifest of a dataset: one tree of hashes per group of rows, and one over the groups.

A tree joins every WIDTH consecutive nodes to their hash, level by level, until
one node is left. Builders work on aligned blocks of leaves and append each node
to a log as soon as it is complete (postorder), so a builder holds one open run
per level. The roots of the blocks are the leaves of the next tier. Where a node
stands in the log follows from the sizes of the subtrees before it, so a proof is
read from the log by position, without a search or stored links.
"""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimguard.llm.components import written

WIDTH = 3
#: Levels that one builder completes, and the leaves of its block.
TIER_LEVELS = 8
BLOCK = WIDTH**TIER_LEVELS


def row_hash(columns: list[Column]) -> Column:
    """Hash of a row: each value as its length in bytes, a colon and its text; ``-`` for NULL."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def levels_for(leaves: int) -> int:
    """Levels above the leaves until one node is left."""
    levels = 0
    while WIDTH**levels < leaves:
        levels += 1
    return levels


def completion_order(leaves: list[str], levels: int) -> list[str]:
    """All nodes of a tree in the order in which they are complete; the last is its root."""
    log: list[str] = []
    runs: list[list[str]] = [[] for _ in range(levels + 1)]

    def add(level: int, node: str) -> None:
        log.append(node)
        runs[level].append(node)
        if level < levels and len(runs[level]) == WIDTH:
            close(level)

    def close(level: int) -> None:
        run, runs[level] = runs[level], []
        add(level + 1, sha256("".join(run).encode()).hexdigest())

    for leaf in leaves:
        add(0, leaf)
    for level in range(levels):
        if runs[level]:
            close(level)
    return log


def position(level: int, index: np.ndarray, leaves: int, levels: int) -> np.ndarray:
    """Where the nodes ``index`` of a level stand in the completion order of their tree."""
    end = np.minimum((index + 1) * WIDTH**level, leaves)
    inside = sum(-(-end // WIDTH**k) for k in range(level + 1))
    before = sum(index // WIDTH ** (k - level) for k in range(level + 1, levels + 1))
    return inside + before - 1


def _build(table: pa.Table) -> pa.Table:
    """Log of one block: its nodes in completion order, 64 letters each."""
    first = table.slice(0, 1).to_pylist()[0]
    order = np.argsort(table.column("place").to_numpy())
    nodes = table.column("node").take(pa.array(order)).to_pylist()
    log = completion_order(nodes, levels_for(min(first["leaves"], BLOCK)))
    return pa.table(
        {
            "tree": [first["tree"]],
            "place": pa.array([first["place"] // BLOCK], pa.int64()),
            "leaves": pa.array([-(-first["leaves"] // BLOCK)], pa.int64()),
            "node": [log[-1]],
            "held": pa.array([len(nodes)], pa.int64()),
            "levels": pa.array([levels_for(min(first["leaves"], BLOCK))], pa.int32()),
            "log": ["".join(log)],
        }
    )


def _prove(rows: pa.Table, logs: pa.Table) -> pa.Table:
    """Add to each row the hashes beside its path: within the block first, then above it."""
    if not rows.num_rows:
        return rows.append_column("beside", pa.nulls(0, BESIDE))
    block = logs.to_pylist()[0]
    log, leaves, levels = block["log"], block["held"], block["levels"]
    place = rows.column("place").to_numpy() % BLOCK
    paths: list[list] = [[] for _ in place]
    for level in range(levels):
        count = -(-leaves // WIDTH**level)
        nodes = np.arange(count)
        at = position(level, nodes, leaves, levels) * 64
        names = [log[a : a + 64] for a in at.tolist()]
        steps = []
        for i in nodes.tolist():
            start = i - i % WIDTH
            steps.append({"left": "".join(names[start:i]), "right": "".join(names[i + 1 : start + WIDTH])})
        for path, i in zip(paths, (place // WIDTH**level).tolist(), strict=True):
            path.append(steps[i])
    above = block["above"] or []
    return rows.append_column("beside", pa.array([path + above for path in paths], BESIDE))


BESIDE = pa.list_(pa.struct([("left", pa.string()), ("right", pa.string())]))
_BESIDE_SQL = "array<struct<left: string, right: string>>"


def number_leaves(rows: DataFrame, order: list[str]) -> DataFrame:
    """Add ``place`` (from 0 in the given order) and ``leaves`` (their number) within each ``tree``.

    Rows are dealt by ranges of the whole order, so a large tree spans many tasks;
    each task's share of a tree starts where those of earlier tasks end.
    """
    keys = ["tree", *order]
    tagged = written(
        rows.repartitionByRange(*keys)
        .sortWithinPartitions(*keys)
        .withColumn("part", F.spark_partition_id())
        .withColumn("row", F.monotonically_increasing_id()),
        "leaves",
    )
    shares = tagged.groupBy("tree", "part").agg(F.count("*").alias("n"), F.min("row").alias("first"))
    tree = Window.partitionBy("tree")
    earlier = tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = shares.select(
        "tree", "part", "first", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("start"), F.sum("n").over(tree).alias("leaves")
    )
    return tagged.join(starts, ["tree", "part"]).select(
        *rows.columns, (F.col("start") + F.col("row") - F.col("first")).alias("place"), "leaves"
    )


def append_log(leaves: DataFrame) -> list[DataFrame]:
    """Logs of all trees, one table per tier; the last holds one block, and so the root, of every tree.

    ``leaves`` has tree, place, leaves (their number in the tree) and node (the hash).
    """
    tiers = []
    nodes, most = leaves, leaves.agg(F.max("leaves")).first()[0] or 0
    while True:
        built = (
            nodes.select("tree", "place", "leaves", "node")
            .groupBy("tree", F.expr(f"place div {BLOCK}"))
            .applyInArrow(_build, "tree string, place long, leaves long, node string, held long, levels int, log string")
        )
        tiers.append(written(built, "merkle-log"))
        most = -(-most // BLOCK)
        if most <= 1:
            return tiers
        nodes = tiers[-1]


def add_proofs(leaves: DataFrame, tiers: list[DataFrame], above: DataFrame | None = None) -> DataFrame:
    """Add ``beside`` to the leaves: for each level up to the root, the hashes left and right of the path.

    ``above`` (tree, beside) continues the paths beyond the roots of the trees.
    """
    for rows, logs in zip([*tiers[-2::-1], leaves], tiers[::-1], strict=True):
        path = F.lit(None).cast(_BESIDE_SQL).alias("above")
        if above is None:
            logs = logs.select("tree", "place", "held", "levels", "log", path)
        else:
            on = ["tree", "place"] if "place" in above.columns else ["tree"]
            logs = logs.join(above.withColumnRenamed("beside", "above"), on, "left").select("tree", "place", "held", "levels", "log", "above")
        rows = rows.drop("log", "held", "levels")
        fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
        proven = (
            rows.groupBy("tree", F.expr(f"place div {BLOCK}"))
            .cogroup(logs.groupBy("tree", F.col("place")))
            .applyInArrow(_prove, f"{fields}, beside {_BESIDE_SQL}")
        )
        above = proven.select("tree", "place", "beside")
    return proven


def fold(leaf: Column, beside: Column) -> Column:
    """The root that follows from a leaf and the hashes beside its path."""
    return F.aggregate(beside, leaf, lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256))


def merkle_manifest(rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """Prove every row of a table that carries its hash in ``leaf``.

    Rows of one value of ``group`` (NULL counts as a value) form a tree in
    ascending ``order``; the roots of the trees, in ascending byte order of
    ``group`` with NULL first, form the tree over all. Returns the columns of
    ``rows`` with ``subroot`` (of the row's own tree), ``root`` (of all) and
    ``beside``: per level, from the leaf to the root, the hashes left and right of
    the path, each joined to one text; ``fold`` turns them into the root again.

    Rows equal in ``order`` stand in the order of their hashes, so the root does
    not depend on how the table is stored; repeated rows are leaves of their own,
    and NULLs sort first. A single row is its own root with nothing beside it.
    An empty table gives an empty result. Columns of ``rows`` must not be called
    tree, place, leaves, node, subroot, root or beside.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    leaves = number_leaves(rows.withColumn("tree", tree).withColumn("node", F.col("leaf")), [*order, "leaf"])
    tiers = append_log(leaves)
    subroots = tiers[-1].select(F.lit("all").alias("tree"), F.col("tree").alias("name"), "node")
    top_leaves = number_leaves(subroots, ["name"])
    top = append_log(top_leaves)
    root = top[-1].select("node").first()
    paths = add_proofs(top_leaves, top).select(F.col("name").alias("tree"), "beside")
    # The roots join while the rows are still narrow.
    named = leaves.join(subroots.select(F.col("name").alias("tree"), F.col("node").alias("subroot")), "tree")
    return add_proofs(named, tiers, paths).select(*rows.columns, "subroot", F.lit(root and root[0]).cast("string").alias("root"), "beside")
