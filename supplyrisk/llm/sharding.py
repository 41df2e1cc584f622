"""Sharding by bytes: cuts of an ordered sequence of atomic groups into shards as even as they can be.

Equal texts form an atomic group and stay in one shard. Groups are ordered by a
hash of their text and gathered into a fixed number of cells of that order, so
the sequence to cut has a bounded length however many documents there are. The
smallest feasible shard capacity is found by binary search; whether a capacity
is feasible is checked by filling shards greedily. Among all cuts within that
capacity those with the least sum of squared shard sizes are used, so a group
that is larger than a shard should be leaves the other shards even.

Slots number the rows of a shard without gaps: each cell is split by document
id into parts that are numbered on their own and shifted by the rows before
them, so neither a shard nor a large group of copies is sorted in one task.

Null texts count as empty (size 1) and share the group of empty texts; an empty
table gives an empty result; columns other than ``doc_id`` and ``text`` are ignored.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from supplyrisk.llm.corpus import checkpointed, stored

SHARDS = 16
#: Cells of the text order that are cut as one; more cells give evener shards.
CELLS = 16_384
#: Parts per cell that are numbered apart.
PARTS = 32


def smallest_capacity(sizes: str, shards: int) -> str:
    """SQL for the least capacity with which greedy filling needs at most ``shards`` shards."""
    needed = (
        f"aggregate({sizes}, struct(1 AS used, 0L AS load), (g, x) -> IF(g.load + x <= (s.low + s.high) div 2, "
        "struct(g.used AS used, g.load + x AS load), struct(g.used + 1 AS used, x AS load)), g -> g.used)"
    )
    total = f"aggregate({sizes}, 0L, (a, x) -> a + x)"
    return (
        f"aggregate(sequence(1, 63), struct(greatest(array_max({sizes}), {total} div {shards}) AS low, {total} AS high), "
        f"(s, i) -> IF(s.low >= s.high, s, IF({needed} <= {shards}, struct(s.low AS low, (s.low + s.high) div 2 AS high), "
        "struct((s.low + s.high) div 2 + 1 AS low, s.high AS high))), s -> s.high)"
    )


def even_cuts(sizes: list[int], capacity: int, shards: int) -> list[int]:
    """The positions that open a new shard, with the least sum of squared shard sizes and no shard above ``capacity``.

    The best last cut moves right with the position that a shard ends at, so each
    position in the middle halves the search for those beside it.
    """
    ends = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])

    def squares(loads: np.ndarray) -> np.ndarray:
        return np.where(loads <= capacity, (loads / capacity) ** 2, np.inf)

    costs, last_cuts = squares(ends), []
    for _ in range(shards - 1):
        now, cut = np.full(len(ends), np.inf), np.zeros(len(ends), dtype=np.int64)
        open_ranges = [(0, len(sizes), 0, len(sizes))]
        while open_ranges:
            low, high, first, last = open_ranges.pop()
            if low > high:
                continue
            middle = (low + high) // 2
            until = min(middle, last) + 1
            found = costs[first:until] + squares(ends[middle] - ends[first:until])
            at = int(found.argmin())
            now[middle] = found[at]
            if found[at] == np.inf:  # then later positions are out of reach too
                open_ranges.append((low, middle - 1, first, last))
                continue
            cut[middle] = first + at
            open_ranges += [(low, middle - 1, first, first + at), (middle + 1, high, first + at, last)]
        costs = now
        last_cuts.append(cut)
    cuts, at = set(), len(sizes)
    for cut in reversed(last_cuts):
        at = int(cut[at])
        cuts.add(at)
    return sorted(cuts - {0, len(sizes)})


def shard_documents(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """One row per document: ``size``, ``text_crc32``, ``shard`` and its ``slot`` in the shard."""
    text = F.coalesce("text", F.lit(""))
    rows = stored(
        docs.select(
            "doc_id",
            (F.octet_length(text) + 1).cast("long").alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
            F.expr(f"CAST(pmod(xxhash64(coalesce(text, '')), {CELLS}) AS INT)").alias("cell"),
            F.expr(f"CAST(pmod(xxhash64(doc_id), {PARTS}) AS INT)").alias("part"),
        ),
        "shard_rows",
    )
    parts = checkpointed(rows.groupBy("cell", "part").agg(F.sum("size").alias("size"), F.count("*").alias("n")))
    cells = parts.groupBy("cell").agg(F.sum("size").alias("size"))
    order = cells.agg(F.expr("sort_array(collect_list(struct(cell, size)))").alias("cells")).where("size(cells) > 0")
    # One row each; stored, because the optimizer would else move the search into the loop that uses its result.
    sized = checkpointed(order.select("cells", F.expr("transform(cells, c -> c.size)").alias("sizes")))
    row = sized.select("cells.cell", "sizes", F.expr(smallest_capacity("sizes", shards)).alias("capacity")).first()
    opening = [row.cell[at] for at in even_cuts(row.sizes, row.capacity, shards)] if row else []
    placed = cells.select("cell", F.expr(" + ".join(["0", *(f"IF(cell >= {c}, 1, 0)" for c in opening)])).alias("shard"))
    in_order = Window.partitionBy("shard").orderBy("cell", "part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.join(placed, "cell").select(
        "cell", "part", "shard", F.coalesce(F.sum("n").over(in_order), F.lit(0)).alias("before")
    )
    within = Window.partitionBy("cell", "part").orderBy("doc_id", "text_crc32")
    return rows.join(offsets, ["cell", "part"]).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        F.col("shard").cast("int").alias("shard"),
        (F.col("before") + F.row_number().over(within) - 1).cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )
