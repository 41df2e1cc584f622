"""A Merkle manifest of a dataset, with a version of the tree for every changed document.

Every row is a leaf: the digest of its columns. Per source, leaves in order of
document id are hashed sixteen at a time, level by level, to a subroot; the
subroots in order of source lead to the root in the same way.

The tree is persistent. A changed leaf does not touch it but starts a version:
new copies of the leaf's ancestors, one per level, that share all other nodes
with the tree they came from. A task holds an aligned block of 4096 leaves with
the three levels above them, and makes the versions of that block. The nodes on
top of blocks form blocks of their own, and so on. What a version needs from
above its block, the siblings along one path, is the same for all leaves of the
block, so it is worked out once per block and sent to the block's task. No task
ever holds more than one block, however large a source is.

Leaves are put in order by range partitions, whose sizes give every leaf its
position. Equal document ids are ordered by leaf digest; a missing one comes
first. Repeated rows are leaves of their own. Missing text differs from empty
text. An empty table gives no rows. Extra columns are ignored.
"""

from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from supplyrisk.llm.corpus import stored

FAN = 16
LEVELS = 3
BLOCK = FAN**LEVELS
COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: A path is the siblings before and after a node, level by level from the node up.
PATH = "array<struct<before:string,after:string>>"


# ---------------------------------------------------------------- inside a block


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


class Block:
    """The nodes above an aligned run of digests, up to ``levels`` levels."""

    def __init__(self, digests: list[str], levels: int) -> None:
        self.levels = [digests]
        for _ in range(levels):
            below = self.levels[-1]
            self.levels.append([digest("".join(below[i : i + FAN])) for i in range(0, len(below), FAN)])

    @property
    def top(self) -> str:
        (node,) = self.levels[-1]
        return node

    def path(self, place: int) -> list[tuple[str, str]]:
        """The siblings before and after the node at ``place`` and each of its ancestors."""
        siblings = []
        for nodes in self.levels[:-1]:
            first = place - place % FAN
            siblings.append(("".join(nodes[first:place]), "".join(nodes[place + 1 : first + FAN])))
            place //= FAN
        return siblings


def version_root(node: str, path: list[tuple[str, str]]) -> str:
    """The root of the version in which ``node`` stands at the foot of ``path``: copies its ancestors, shares the rest."""
    for before, after in path:
        node = digest(before + node + after)
    return node


# ---------------------------------------------------------------- Spark side


def leaf_digest(text: Column) -> Column:
    """The digest of a row's columns, each with its length in bytes, missing ones marked."""

    def part(column: Column) -> Column:
        value = column.cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))

    return F.sha2(F.concat(*[part(text if c == "text" else F.col(c)) for c in COLUMNS]), 256)


def placed(nodes: DataFrame, order: list[str], name: str) -> DataFrame:
    """Every node's ``place`` in its ``tree``, from 0, and the number of nodes ``size`` of that tree.

    Nodes are ordered by range partitions, so one large tree spreads over many
    tasks; only the sizes of partitions are added up.
    """
    ranged = nodes.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    kept = stored(ranged.withColumn("__row", F.monotonically_increasing_id()), name)
    part = F.shiftright("__row", 33)
    runs = kept.groupBy("tree", part.alias("__part")).agg(F.min("__row").alias("__first"), F.count(F.lit(1)).alias("__n"))
    # One row per partition of a tree.
    earlier = Window.partitionBy("tree").orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.select(
        "tree", "__part", (F.coalesce(F.sum("__n").over(earlier), F.lit(0)) - F.col("__first")).alias("__shift"),
        F.sum("__n").over(Window.partitionBy("tree")).alias("size"),
    )
    return kept.withColumn("__part", part).join(runs, ["tree", "__part"]).withColumn(
        "place", F.col("__row") + F.col("__shift")
    ).drop("__row", "__part", "__shift")


def _levels(size: int) -> int:
    """Levels from ``size`` nodes to one, but no more than a block has."""
    levels = 0
    while levels < LEVELS and size > 1:
        size, levels = -(-size // FAN), levels + 1
    return levels


def _block_of(table: pa.Table) -> tuple[pa.Table, Block]:
    ordered = table.sort_by("place")
    return ordered, Block(ordered["node"].to_pylist(), _levels(ordered["size"][0].as_py()))


def _tops(table: pa.Table) -> pa.Table:
    ordered, block = _block_of(table)
    size = -(-ordered["size"][0].as_py() // BLOCK)
    return pa.table({"tree": ordered["tree"][:1], "place": ordered["block"][:1], "size": pa.array([size], pa.int64()),
                     "node": [block.top]})


def _paths(nodes: pa.Table, above: pa.Table) -> pa.Table:
    ordered, block = _block_of(nodes)
    upper = [(s["before"], s["after"]) for s in above["path"][0].as_py()]
    steps = [[{"before": b, "after": a} for b, a in block.path(i) + upper] for i in range(len(ordered))]
    kind = pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())]))
    return pa.table({"tree": ordered["tree"], "place": ordered["place"], "top": pa.repeat(above["top"][0], len(ordered)),
                     "path": pa.array(steps, kind)})


def _in_blocks(nodes: DataFrame) -> DataFrame:
    return nodes.withColumn("block", F.floor(F.col("place") / BLOCK).cast("long"))


def block_tops(nodes: DataFrame, name: str) -> DataFrame:
    """The node on top of every block of ``nodes`` (``tree``, ``place``, ``size``, ``node``), in the same columns."""
    blocks = _in_blocks(nodes.select("tree", "place", "size", "node")).groupBy("tree", "block")
    return stored(blocks.applyInArrow(_tops, "tree string, place long, size long, node string"), name)


def paths_to_top(nodes: DataFrame, most: int, name: str) -> DataFrame:
    """For each node, the ``top`` of its tree and the ``path`` to it; ``most`` is the size of the largest tree."""
    if most <= 1:
        return nodes.select("tree", "place", F.col("node").alias("top"), F.expr(f"CAST(array() AS {PATH})").alias("path"))
    above = paths_to_top(block_tops(nodes, f"{name}_tops"), -(-most // BLOCK), f"{name}_above")
    above = above.withColumnRenamed("place", "block")
    grouped = _in_blocks(nodes.select("tree", "place", "size", "node")).groupBy("tree", "block")
    found = grouped.cogroup(above.groupBy("tree", "block")).applyInArrow(_paths, f"tree string, place long, top string, path {PATH}")
    return stored(found, f"{name}_paths")


def _proofs(leaves: pa.Table, above: pa.Table) -> pa.Table:
    ordered, block = _block_of(leaves)
    upper = [(s["before"], s["after"]) for s in above["path"][0].as_py()]
    root = above["root"][0].as_py()
    proofs, folded = [], []
    for place, (leaf, changed) in enumerate(zip(ordered["node"].to_pylist(), ordered["changed"].to_pylist(), strict=True)):
        path = block.path(place) + upper
        proofs.append(digest("".join(before + after for before, after in path)))
        folded.append(version_root(changed or leaf, path))
    same = lambda column: pa.repeat(above[column][0], len(ordered))
    return pa.table({
        "doc_id": ordered["doc_id"], "leaf": ordered["node"], "subroot": same("subroot"), "root": same("root"),
        "proof_sha256": proofs, "folded_root": folded, "verified": pa.array([f == root for f in folded]),
    })


def merkle_manifest(documents: DataFrame, tampered: Column) -> DataFrame:
    """Leaf, subroot, root and proof of every document, and the root that its version leads to.

    Where ``tampered`` holds, the version is that of the text with A-Z in lower
    case; elsewhere it is the document as it stands. ``verified`` tells whether
    the version's root is the manifest's.
    """
    id_type = dict(documents.dtypes)["doc_id"]
    changed = F.when(tampered & F.col("text").isNotNull(), leaf_digest(F.translate("text", UPPER, LOWER)))
    # A missing source sorts before all others, the empty one included.
    tree = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))
    leaves = stored(
        documents.select(tree.alias("tree"), "doc_id", leaf_digest(F.col("text")).alias("node"), changed.alias("changed")),
        "manifest/leaves",
    )
    leaves = placed(leaves, ["doc_id", "node"], "manifest/ordered")
    tops = block_tops(leaves, "manifest/tops")
    most = tops.agg(F.max("size")).first()[0] or 0
    within = paths_to_top(tops, most, "manifest/source")
    subroots = within.where("place = 0").select(F.col("tree").alias("source_tree"), F.lit("").alias("tree"), F.col("top").alias("node"))
    sources = placed(subroots, ["source_tree"], "manifest/subroots")
    count = sources.count()
    across = paths_to_top(sources, count, "manifest/root").withColumnRenamed("top", "root").withColumnRenamed("path", "outer")
    per_source = sources.join(across, ["tree", "place"]).select(
        F.col("source_tree").alias("tree"), F.col("node").alias("subroot"), "root", "outer"
    )
    above = within.join(per_source, "tree").select(
        "tree", F.col("place").alias("block"), "subroot", "root", F.concat("path", "outer").alias("path")
    )
    columns = ", ".join(f"{c} string" for c in ("leaf", "subroot", "root", "proof_sha256", "folded_root"))
    return _in_blocks(leaves).groupBy("tree", "block").cogroup(above.groupBy("tree", "block")).applyInArrow(
        _proofs, f"doc_id {id_type}, {columns}, verified boolean"
    )
