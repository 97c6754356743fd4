"""Merkle manifest of a dataset: one digest stands for all rows, and every row gets a proof.

The rows of a group are appended in order to a binary hash tree. An append
opens a subtree of one node; two open subtrees of equal height close into one,
and the witness of every node below is extended by its new sibling. Appends are
cut into aligned blocks, one for each task. The root of a block is a node to be
appended one storey up, so a witness is completed storey by storey, and no task
or driver holds a whole tree.
"""

from __future__ import annotations

from collections.abc import Sequence
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, StructField, StructType

from claimsbook.llm.workers import ship_subpackage
from claimsbook.operators.ranking import with_positions
from claimsbook.session import scratch_path

# Levels that one task builds: blocks of 4,096 nodes.
BLOCK_LEVELS = 12


def row_digest(values: Sequence[str | Column]) -> Column:
    """SHA-256 of a row's values, each as ``<bytes>:<value>`` in UTF-8, or ``-`` when null; binary."""
    texts = [(F.col(v) if isinstance(v, str) else v).cast("string") for v in values]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.unhex(F.sha2(F.concat(*parts), 256))


def joint_digest(*nodes: bytes) -> bytes:
    """Digest of the hexadecimal texts of consecutive nodes."""
    return sha256("".join(n.hex() for n in nodes).encode()).digest()


def append_nodes(nodes: Sequence[bytes], height: int) -> tuple[bytes, list[list[bytes | None]]]:
    """Root of ``nodes`` after ``height`` levels, and each node's siblings from the bottom up.

    A sibling is None where a node stands alone at the end of its level and is
    hashed by itself.
    """
    witnesses: list[list[bytes | None]] = [[] for _ in nodes]
    open_subtrees: list[tuple[int, int, bytes]] = []  # (level, first node, root), the largest first

    def close(level: int, first: int, root: bytes, end: int) -> tuple[int, int, bytes]:
        _, start, left = open_subtrees.pop()
        for w in witnesses[start:first]:
            w.append(root)
        for w in witnesses[first:end]:
            w.append(left)
        return level + 1, start, joint_digest(left, root)

    for at, node in enumerate(nodes):
        subtree = (0, at, node)
        while open_subtrees and open_subtrees[-1][0] == subtree[0]:
            subtree = close(*subtree, at + 1)
        open_subtrees.append(subtree)
    level, first, root = open_subtrees.pop()
    while level < height:
        if open_subtrees and open_subtrees[-1][0] == level:
            level, first, root = close(level, first, root, len(nodes))
        else:
            for w in witnesses[first:]:
                w.append(None)
            level, root = level + 1, joint_digest(root)
    return root, witnesses


def grow(nodes: DataFrame, block_levels: int) -> DataFrame:
    """Build all trees of ``nodes`` and return its rows with ``root`` and ``witness`` added.

    ``nodes`` has ``tree`` and ``place`` (from 0), ``size`` (nodes of the tree),
    ``node`` (binary) and ``row`` (carried along).
    """
    spark = nodes.sparkSession

    def build(block: pa.Table) -> pa.Table:
        block = block.sort_by("place")
        height = min(block_levels, (block["size"][0].as_py() - 1).bit_length())
        root, witnesses = append_nodes(block["node"].to_pylist(), height)
        block = block.append_column("root", pa.array([root] * len(block), pa.binary()))
        return block.append_column("witness", pa.array(witnesses, pa.list_(pa.binary())))

    ship_subpackage()
    built_fields = [StructField("root", BinaryType()), StructField("witness", ArrayType(BinaryType()))]
    block = F.shiftright("place", block_levels)
    path = scratch_path(spark, "witnesses")
    nodes.groupBy("tree", block.alias("block")).applyInArrow(build, StructType([*nodes.schema, *built_fields])).write.parquet(path)
    built = spark.read.parquet(path)
    if built.where(F.col("size") > 1 << block_levels).isEmpty():
        return built

    storey = built.groupBy("tree", block.alias("place")).agg(
        F.ceil(F.first("size") / (1 << block_levels)).cast("long").alias("size"),
        F.first("root").alias("node"),
        F.lit(0).alias("row"),
    )
    above = grow(storey, block_levels).select(
        F.col("tree").alias("t"), F.col("place").alias("block"), F.col("root").alias("whole"), F.col("witness").alias("rest")
    )
    joined = built.join(above, (F.col("tree") == F.col("t")) & (block == F.col("block")))
    return joined.withColumns({"root": F.col("whole"), "witness": F.concat("witness", "rest")}).select(*built.columns)


def prove_rows(
    rows: DataFrame,
    order: Sequence[str],
    group_col: str,
    digest_col: str,
    name: str = "proof",
    block_levels: int = BLOCK_LEVELS,
) -> DataFrame:
    """Build the manifest of ``rows`` and add each row's proof as the struct ``name``.

    Rows of a group are the leaves of one tree, in ``order`` (nulls first, ties
    by digest); the roots of all groups, nulls first and then by UTF-8 bytes,
    are the leaves of the last one. At every level two consecutive nodes become
    one, and a lone last node is hashed by itself.

    ``name`` holds ``place``, ``witness`` and ``subroot`` within the group, and
    ``group_place``, ``group_witness`` and ``root`` above it. Repeated rows are
    leaves each; rows of a null group are a group. An empty table gives no rows.
    """
    sources = rows.select(F.struct("*").alias("row"))
    in_order = [F.col(f"row.`{c}`").asc_nulls_first() for c in (group_col, *order, digest_col)]
    placed = with_positions(sources, in_order, "position").withColumn("key", F.col(f"row.`{group_col}`"))
    groups = placed.groupBy("key").agg(F.min("position").alias("tree"), F.count(F.lit(1)).alias("size"))
    groups = groups.withColumnRenamed("key", "k")
    leaves = placed.join(groups, F.col("key").eqNullSafe(F.col("k"))).select(
        "tree", (F.col("position") - F.col("tree")).alias("place"), "size", F.col(f"row.`{digest_col}`").alias("node"), "row"
    )
    grown = grow(leaves, block_levels)

    subroots = grown.where("place = 0").select("tree", F.col("root").alias("node"))
    subroots = with_positions(subroots, [F.col("tree")], "number")
    tops = subroots.select(
        F.lit(0).cast("long").alias("tree"),
        (F.col("number") - 1).alias("place"),
        F.lit(subroots.count()).cast("long").alias("size"),
        "node",
        F.col("tree").alias("row"),
    )
    tops = grow(tops, block_levels).select(
        F.col("row").alias("t"), F.col("place").alias("group_place"), F.col("root").alias("top"), F.col("witness").alias("group_witness")
    )
    proof = F.struct(
        "place", "witness", F.col("root").alias("subroot"), "group_place", "group_witness", F.col("top").alias("root")
    )
    return grown.join(tops, F.col("tree") == F.col("t")).select("row.*", proof.alias(name))


def fold_witness(node: Column, witness: Column, place: Column) -> Column:
    """The root that ``node`` leads to at ``place`` with its siblings; binary."""

    def up(state: Column, sibling: Column) -> Column:
        below = F.lower(F.hex(state["node"]))
        beside = F.coalesce(F.lower(F.hex(sibling)), F.lit(""))
        pair = F.when(state["place"] % 2 == 1, F.concat(beside, below)).otherwise(F.concat(below, beside))
        half = F.floor(state["place"] / 2).cast("long")
        return F.struct(F.unhex(F.sha2(pair, 256)).alias("node"), half.alias("place"))

    start = F.struct(node.alias("node"), place.cast("long").alias("place"))
    return F.aggregate(witness, start, up, lambda state: state["node"])


def folded_root(digest: Column, proof: Column) -> Column:
    """The manifest's root as it follows from a row's digest and its proof; binary."""
    subroot = fold_witness(digest, proof["witness"], proof["place"])
    return fold_witness(subroot, proof["group_witness"], proof["group_place"])


def proof_digest(proof: Column) -> Column:
    """SHA-256, in hexadecimal, of all siblings of a proof from the leaf to the root."""
    siblings = F.filter(F.concat(proof["witness"], proof["group_witness"]), lambda s: s.isNotNull())
    return F.sha2(F.array_join(F.transform(siblings, lambda s: F.lower(F.hex(s))), ""), 256)
