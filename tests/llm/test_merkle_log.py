"""Merkle logs and proofs against trees that are built level by level."""

import pytest
from pyspark.sql import functions as F

from trackstream.llm import merkle_log as log


def _levels(leaves):
    levels = [leaves]
    while len(levels[-1]) > 1:
        last = levels[-1]
        levels.append([log.joint_digest(last[at : at + 8]) for at in range(0, len(last), 8)])
    return levels


@pytest.mark.parametrize("leaves", [1, 2, 8, 9, 63, 64, 65, 513])
def test_positions_find_every_node_of_the_log(leaves):
    names = [f"leaf {number}" for number in range(leaves)]
    levels = _levels(names)
    nodes = log.append_nodes(names, len(levels) - 1)
    assert len(nodes) == sum(map(len, levels)) and log.tree_levels(leaves) == len(levels) - 1
    for level, row in enumerate(levels):
        for index, node in enumerate(row):
            assert nodes[log.postorder_position(level, index, leaves, len(levels) - 1)] == node


@pytest.mark.parametrize("block_levels", [1, 4])
def test_proofs_lead_to_the_root(spark, monkeypatch, block_levels):
    monkeypatch.setattr(log, "BLOCK_LEVELS", block_levels)
    # A large tree, a single leaf, a null name, repeated rows and a null id.
    rows = [("en", at, f"n{at}") for at in range(150)] + [("fr", 3, "x"), (None, 7, "y"), (None, None, "z"), ("en", 5, "n5")]
    leaves = spark.createDataFrame(rows, "tree string, doc_id bigint, node string").withColumn(
        "candidate", F.when(F.col("doc_id") == 9, F.lit("changed"))
    )
    proofs = log.prove_records(leaves)
    digest = F.coalesce("candidate", "node")
    found = proofs.withColumn("led", log.recomputed_root(digest, F.col("siblings"))).collect()
    trees = {}
    for tree, doc_id, node in rows:
        trees.setdefault(tree, []).append((doc_id is not None, doc_id or 0, node))
    tops = {tree: _levels([node for *_, node in sorted(leaves)])[-1][0] for tree, leaves in trees.items()}
    root = _levels([tops[tree] for tree in sorted(tops, key=lambda name: (name is not None, name or ""))])[-1][0]
    assert len(found) == len(rows)
    assert {(r.tree, r.subroot) for r in found} == set(tops.items())
    assert {r.root for r in found} == {root}
    assert {r.doc_id for r in found if r.led != root} == {9}


def test_digests_tell_nulls_and_borders_apart(spark):
    rows = [(None, "ab"), ("", "ab"), ("a", "b"), ("-", None)]
    found = spark.createDataFrame(rows, "a string, b string").select(log.record_digest(F.col("a"), F.col("b")).alias("d"))
    assert [r.d for r in found.collect()] == [log.joint_digest([text]) for text in ("-2:ab", "0:2:ab", "1:a1:b", "1:--")]


def test_no_records_give_no_proofs(spark):
    empty = spark.createDataFrame([], "tree string, doc_id bigint, node string, candidate string")
    assert log.prove_records(empty).count() == 0
