"""Merkle manifest of a dataset: one root digest, and a proof for every row.

*Trees.*  Every row is a leaf.  The leaves of one group (a source) are ordered by
id and reduced by ``FANOUT``: each run of 16 neighbours becomes the digest of
their digests, until one is left, the subroot.  The subroots, ordered by group,
are reduced in the same way to the root.

*Superblocks.*  A tree is cut into superblocks of 16**3 leaves.  Each is reduced
by itself to one node; these nodes form a tree that is 4096 times smaller and is
treated alike.  That gives each superblock its outer nodes: the siblings on its
way to the root.  Leaves and outer nodes are then cogrouped by superblock, and one
function reduces the superblock, completes each leaf's proof and folds it.  No task
holds more than one superblock, however large a source is.

*Checking.*  A row may come with a ``claimed`` leaf, the digest of the row as
someone delivered it.  Folding it with the siblings gives the root only if the row
is unchanged.

Defined results: a null field differs from an empty one; a null group is a group,
before all others; rows with equal ids follow each other by digest; no rows give
no rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.operators.numbering import number_rows
from tidewater.workspace import stored

FANOUT = 16
LEVELS = 3
SUPERBLOCK = FANOUT**LEVELS

_TOPS = "tree string, block long, node string, whole string"
_PATHS = "tree string, position long, before array<string>, after array<string>, top string"


def row_digest(*values: Column) -> Column:
    """SHA-256 of a row: each value's length in bytes and text, ``-`` for null."""
    fields = []
    for value in values:
        text = value.cast("string")
        fields.append(F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")))
    return F.sha2(F.concat(*fields), 256)


def digest(parts: Iterable[str]) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _reduce(nodes: list[str], levels: int | None) -> list[list[str]]:
    """All levels of a tree over ``nodes``, by ``levels`` steps or until one
    node is left."""
    tree = [nodes]
    while len(tree) <= levels if levels is not None else len(tree[-1]) > 1:
        last = tree[-1]
        tree.append([digest(last[i : i + FANOUT]) for i in range(0, len(last), FANOUT)])
    return tree


def _siblings(level: list[str], i: int) -> tuple[str, str]:
    """Digests before and after node ``i`` in its run."""
    first = i - i % FANOUT
    return "".join(level[first:i]), "".join(level[i + 1 : first + FANOUT])


def _block_top(rows: pd.DataFrame) -> pd.DataFrame:
    nodes = rows.sort_values("position")["digest"].tolist()
    # ``whole`` counts if the tree has no other superblock.
    tops = {"node": _reduce(nodes, LEVELS)[-1][0], "whole": _reduce(nodes, None)[-1][0]}
    return pd.DataFrame({"tree": rows["tree"].iloc[:1], "block": rows["block"].iloc[:1], **tops})


def _local(rows: pd.DataFrame, outer: pd.DataFrame) -> tuple[pd.DataFrame, list[list[str]], list[str], list[str], pd.Series]:
    rows, above = rows.sort_values("position"), outer.iloc[0]
    tree = _reduce(rows["digest"].tolist(), None if above["alone"] else LEVELS)
    return rows, tree, list(above["before"]), list(above["after"]), above


def _node_paths(rows: pd.DataFrame, outer: pd.DataFrame) -> pd.DataFrame:
    rows, tree, before, after, above = _local(rows, outer)
    paths = [[_siblings(level, i // FANOUT**n) for n, level in enumerate(tree[:-1])] for i in range(len(rows))]
    return pd.DataFrame(
        {
            "tree": rows["tree"],
            "position": rows["position"],
            "before": [[b for b, _ in path] + before for path in paths],
            "after": [[a for _, a in path] + after for path in paths],
            "top": above["top"],
        }
    )


def _leaf_proofs(rows: pd.DataFrame, outer: pd.DataFrame) -> pd.DataFrame:
    rows, tree, before, after, above = _local(rows, outer)
    # Each node's way up, from the top level down: its parent's way is shared.
    ways: list[list[tuple[str, str]]] = [list(zip(before, after))]
    for level in reversed(tree[1:-1]):
        ways = [[_siblings(level, i), *ways[i // FANOUT]] for i in range(len(level))]
    joined = ["".join(b + a for b, a in way) for way in ways]
    proofs, folded = [], []
    for i, (leaf, claimed) in enumerate(zip(rows["digest"], rows["claimed"])):
        here = _siblings(tree[0], i) if len(tree) > 1 else None
        proofs.append(digest([*(here or ()), joined[i // FANOUT]]))
        node = claimed if isinstance(claimed, str) else leaf
        for left, right in ([here] if here else []) + ways[i // FANOUT]:
            node = digest((left, node, right))
        folded.append(node)
    return pd.DataFrame(
        {
            "id": rows["id"],
            "leaf": rows["digest"],
            "subroot": above["subroot"],
            "root": above["top"],
            "proof_sha256": proofs,
            "folded_root": folded,
        }
    )


def _blocks(nodes: DataFrame) -> DataFrame:
    return nodes.withColumn("block", F.expr(f"position div {SUPERBLOCK}"))


def _outer_nodes(nodes: DataFrame) -> DataFrame:
    """For every superblock of ``nodes`` (``tree``, ``position``, ``digest``):
    the siblings ``before`` and ``after`` it on each level up to the ``top`` of
    its tree.  ``alone``: it is the whole tree."""
    tops = stored(_blocks(nodes).groupBy("tree", "block").applyInPandas(_block_top, _TOPS), "merkle")
    if tops.where("block > 0").isEmpty():
        none = F.array().cast("array<string>")
        return tops.select("tree", "block", none.alias("before"), none.alias("after"), F.col("whole").alias("top"), F.lit(True).alias("alone"))
    above = _paths(tops.select("tree", F.col("block").alias("position"), F.col("node").alias("digest")))
    alone = F.size("before") == 0
    joined = tops.join(above.withColumnRenamed("position", "block"), ["tree", "block"])
    return joined.select("tree", "block", "before", "after", F.when(alone, F.col("whole")).otherwise(F.col("top")).alias("top"), alone.alias("alone"))


def _paths(nodes: DataFrame) -> DataFrame:
    """The way of every node to the top of its tree."""
    outer = _outer_nodes(nodes)
    return _blocks(nodes).groupBy("tree", "block").cogroup(outer.groupBy("tree", "block")).applyInPandas(_node_paths, _PATHS)


def prove(rows: DataFrame) -> DataFrame:
    """Proofs for ``rows``: ``id``, ``group`` (string), ``leaf`` and ``claimed``
    (null: as ``leaf``).

    Returns ``id``, ``leaf``, ``subroot``, ``root``, ``proof_sha256`` (digest of
    all siblings from leaf to root), ``folded_root`` (from the claimed leaf) and
    ``verified``."""
    tree = F.coalesce(F.concat(F.lit("="), "group"), F.lit("-")).alias("tree")  # '-' sorts before '='
    leaves = rows.select("id", tree, F.col("leaf").alias("digest"), "claimed")
    leaves = stored(leaves, "merkle")  # numbering reads its rows twice: once to find even slices
    leaves = stored(number_rows(leaves, ["tree"], [F.asc("id"), F.asc("digest"), F.asc("claimed")]), "merkle")
    outer = stored(_outer_nodes(leaves.select("tree", "position", "digest")), "merkle")

    subroots = outer.where("block = 0").select(F.col("tree").alias("member"), F.col("top").alias("digest"))
    forest = stored(number_rows(subroots, [], [F.asc("member")]).withColumn("tree", F.lit("")), "merkle")
    ways = _paths(forest.select("tree", "position", "digest")).join(forest.select("position", "member"), "position")
    ways = ways.select(F.col("member").alias("tree"), F.col("before").alias("_before"), F.col("after").alias("_after"), F.col("top").alias("_root"))
    outer = outer.join(ways, "tree").select(
        "tree",
        "block",
        F.concat("before", "_before").alias("before"),
        F.concat("after", "_after").alias("after"),
        F.col("top").alias("subroot"),
        F.col("_root").alias("top"),
        "alone",
    )
    schema = f"id {rows.schema['id'].dataType.simpleString()}, leaf string, subroot string, root string, proof_sha256 string, folded_root string"
    found = _blocks(leaves).groupBy("tree", "block").cogroup(outer.groupBy("tree", "block")).applyInPandas(_leaf_proofs, schema)
    return found.withColumn("verified", F.col("folded_root") == F.col("root"))
