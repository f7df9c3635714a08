"""A Merkle manifest of a data set, with a proof for every record.

Each tree hashes its leaves in runs of eight, level by level, up to its subroot;
the subroots hash to one root in the same way.  Builders take aligned blocks of
4,096 leaves each and append every node to the block's log as soon as the nodes
below it are complete, which is postorder.  The tops of the blocks are the leaves
of the next tier.  Where a node stands in a log follows from the sizes of the
subtrees before it, so a proof picks its siblings by position, without links or a search.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trackstream.session import ensure_checkpoint_dir, ship_package

FAN_OUT = 8
#: Levels of one builder's block; it has ``FAN_OUT ** BLOCK_LEVELS`` leaves.
BLOCK_LEVELS = 4
SIBLINGS = "array<struct<before: string, after: string>>"


def record_digest(*values: Column) -> Column:
    """SHA-256 of a record: each value as its length in bytes, a colon and the value, or ``-`` for null."""
    texts = [value.cast("string") for value in values]
    sized = [F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")) for text in texts]
    return F.sha2(F.concat(*sized).cast("binary"), 256)


def joint_digest(digests: list[str]) -> str:
    return sha256("".join(digests).encode()).hexdigest()


def tree_levels(leaves: int) -> int:
    """Levels above the leaves until one node is left."""
    levels = 0
    while FAN_OUT**levels < leaves:
        levels += 1
    return levels


def postorder_position(level: int, index: int, leaves: int, levels: int) -> int:
    """Where the log of a tree holds the node ``index`` of a ``level``, both from 0.

    The node completes with the last leaf below it.  By then every level up to
    its own has a node for each run that was begun, and the levels above have one
    for each run that an earlier leaf completed.
    """
    end = min((index + 1) * FAN_OUT**level, leaves)
    begun = sum(-(-end // FAN_OUT**below) for below in range(level + 1))
    return begun + sum((end - 1) // FAN_OUT**above for above in range(level + 1, levels + 1)) - 1


def append_nodes(leaves: list[str], levels: int) -> list[str]:
    """The log of one block: its leaves and all nodes above them in the order in which they complete."""
    log, waiting = [], [[] for _ in range(levels + 1)]

    def complete(level: int, digest: str) -> None:
        log.append(digest)
        waiting[level].append(digest)
        if level < levels and len(waiting[level]) == FAN_OUT:
            close(level)

    def close(level: int) -> None:
        run, waiting[level] = waiting[level], []
        complete(level + 1, joint_digest(run))

    for leaf in leaves:
        complete(0, leaf)
    for level in range(levels):
        if waiting[level]:
            close(level)
    return log


def sibling_path(log: list[str], leaf: int, leaves: int, levels: int) -> list[dict[str, str]]:
    """For each level, the digests before and after the leaf's own node in its run, each side put together."""
    path = []
    for level in range(levels):
        own = leaf // FAN_OUT**level
        run = own - own % FAN_OUT
        last = min(run + FAN_OUT, -(-leaves // FAN_OUT**level))
        sides = [
            "".join(log[postorder_position(level, index, leaves, levels)] for index in side)
            for side in (range(run, own), range(own + 1, last))
        ]
        path.append({"before": sides[0], "after": sides[1]})
    return path


def _build_block(tier: int):
    def build(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("rank")
        first = block.iloc[0]
        levels = min(max(tree_levels(int(first["size"])) - tier * BLOCK_LEVELS, 0), BLOCK_LEVELS)
        log = append_nodes(list(block["node"]), levels)
        row = (first["tree"], first["block"], first["rank"], first["size"], len(block), levels, log, log[-1])
        return pd.DataFrame([row], columns=["tree", "block", "start", "size", "leaves", "levels", "log", "top"])

    return build


def _leaf_paths(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The siblings of every leaf of some blocks, up to the root."""
    for blocks in batches:
        for block in blocks.itertuples():
            found = [
                (block.tree, block.start + leaf, [*sibling_path(block.log, leaf, block.leaves, block.levels), *_dicts(block.path)])
                for leaf in range(block.leaves)
            ]
            yield pd.DataFrame(found, columns=["tree", "rank", "path"])


def _dicts(path) -> list[dict[str, str]]:
    return [{"before": step["before"], "after": step["after"]} for step in path]


def _prove_block(leaves: pd.DataFrame, logs: pd.DataFrame) -> pd.DataFrame:
    """Give the leaves of one block their siblings."""
    block = next(logs.itertuples())
    upper = _dicts(block.path)
    offsets = leaves["rank"] - block.start
    paths = [[*sibling_path(block.log, int(leaf), block.leaves, block.levels), *upper] for leaf in offsets]
    return leaves[["tree", "doc_id", "node", "candidate"]].assign(siblings=paths)


def numbered(leaves: DataFrame, *order: str) -> DataFrame:
    """``leaves`` with ``rank`` in its tree, from 0 in the given order, and ``size`` of the tree.

    Rows are sorted over all tasks; only counts by task are added up, so a tree may hold most of the rows.
    """
    placed = (
        leaves.repartitionByRange("tree", *order)
        .sortWithinPartitions("tree", *order)
        .withColumns({"part": F.spark_partition_id(), "at": F.monotonically_increasing_id()})
        .checkpoint()
    )
    tree = Window.partitionBy("tree")
    before = tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (
        placed.groupBy("tree", "part")
        .agg(F.count("*").alias("rows"), F.min("at").alias("first"))
        .withColumns({"start": F.coalesce(F.sum("rows").over(before), F.lit(0)), "size": F.sum("rows").over(tree)})
        .select("tree", "part", (F.col("start") - F.col("first")).alias("shift"), "size")
    )
    return placed.join(parts, ["tree", "part"]).withColumn("rank", F.col("at") + F.col("shift")).drop("part", "at", "shift")


def append_logs(leaves: DataFrame) -> list[DataFrame]:
    """The logs of all blocks over ``leaves(tree, rank, size, node)``, one table for each tier, the lowest first.

    Every row is one block: ``tree``, ``block``, the rank of its first leaf (``start``), ``leaves``, ``levels``, its ``log`` and the ``top`` node.
    """
    schema = "tree string, block bigint, start bigint, size bigint, leaves int, levels int, log array<string>, top string"
    height = tree_levels(leaves.agg(F.max("size")).first()[0] or 0)
    tiers = []
    for tier in range(max(-(-height // BLOCK_LEVELS), 1)):
        block = F.floor(F.col("rank") / FAN_OUT**BLOCK_LEVELS)
        rows = leaves.select("tree", "rank", "size", "node", block.alias("block"))
        tiers.append(rows.groupBy("tree", "block").applyInPandas(_build_block(tier), schema).checkpoint())
        leaves = tiers[-1].select("tree", F.col("block").alias("rank"), "size", F.col("top").alias("node"))
    return tiers


def _paths_down(tiers: list[DataFrame], paths: DataFrame) -> DataFrame:
    """The blocks of the lowest tier with the ``path`` from their top to the root.

    ``paths(tree, path)`` leads from the top of each tree to the root.
    """
    blocks = tiers[-1].join(paths, "tree")
    for tier in reversed(tiers[:-1]):
        blocks = tier.join(_leaves_with_paths(blocks).withColumnRenamed("rank", "block"), ["tree", "block"])
    return blocks


def _leaves_with_paths(blocks: DataFrame) -> DataFrame:
    return blocks.mapInPandas(_leaf_paths, f"tree string, rank bigint, path {SIBLINGS}")


def prove_records(leaves: DataFrame) -> DataFrame:
    """Proofs for ``leaves(tree, doc_id, node, candidate)``: adds ``siblings``, ``subroot`` and ``root``.

    ``node`` is a record's digest.  ``siblings`` has the digests before and after
    the record's own node for each level up to the root; ``recomputed_root`` leads
    any digest along them.  ``candidate``, the digest of a copy to be verified, is passed through.

    Within a tree, leaves are ordered by ``doc_id``, null first, then by digest, so
    repeated rows give the same trees in any order of the input.  Trees are ordered by
    name; a null name is a tree of its own and comes first.  No rows give no rows.
    """
    ship_package(leaves.sparkSession)
    ensure_checkpoint_dir(leaves.sparkSession)
    # Names get a mark, so that null joins and sorts like a name.
    marked = F.coalesce(F.concat(F.lit("="), "tree"), F.lit("-"))
    named = leaves.select(marked.alias("tree"), "doc_id", "node", "candidate").checkpoint()
    ranked = numbered(named, "doc_id", "node").checkpoint()
    tiers = append_logs(ranked)
    tops = tiers[-1].select(F.lit("").alias("tree"), F.col("tree").alias("name"), F.col("top").alias("node"))
    subroots = numbered(tops, "name").checkpoint()
    forest = append_logs(subroots)
    root = forest[-1].select("tree", F.col("top").alias("root"))
    no_path = forest[-1].select("tree", F.array().cast(SIBLINGS).alias("path"))
    trees = (
        subroots.join(_leaves_with_paths(_paths_down(forest, no_path)), ["tree", "rank"])
        .join(root, "tree")
        .select(F.col("name").alias("tree"), F.col("node").alias("subroot"), "root", "path")
        .checkpoint()
    )
    blocks = _paths_down(tiers, trees.select("tree", "path")).select(F.col("tree").alias("of"), F.col("block").alias("part"), "start", "leaves", "levels", "log", "path")
    in_block = ranked.withColumn("block", F.floor(F.col("rank") / FAN_OUT**BLOCK_LEVELS))
    proved = (
        in_block.groupBy("tree", "block")
        .cogroup(blocks.groupBy("of", "part"))
        .applyInPandas(_prove_block, f"tree string, doc_id bigint, node string, candidate string, siblings {SIBLINGS}")
    )
    return proved.join(trees.drop("path"), "tree").withColumn("tree", F.expr("if(tree = '-', null, substr(tree, 2))"))


def proof_text(siblings: Column) -> Column:
    """All sibling digests of a proof in order, level by level."""
    return F.array_join(F.transform(siblings, lambda step: F.concat(step["before"], step["after"])), "")


def recomputed_root(digest: Column, siblings: Column) -> Column:
    """The root that a record of this digest would lead to."""
    return F.aggregate(
        siblings, digest, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]).cast("binary"), 256)
    )
