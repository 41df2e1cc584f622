"""Connected components of a graph stored as edges, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplyrisk.plans.workspace import ensure_checkpoint_dir


def _checkpointed(edges: DataFrame) -> DataFrame:
    ensure_checkpoint_dir(edges.sparkSession)
    return edges.checkpoint(eager=True)


def _lowest(edges: DataFrame) -> DataFrame:
    """``v`` with every neighbour ``u`` and the lowest of its neighbours and itself."""
    lowest = edges.groupBy("v").agg(F.least(F.min("u"), F.col("v")).alias("low"))
    return edges.join(lowest, "v")


def component_labels(edges: DataFrame) -> DataFrame:
    """``id`` and ``component``, the lowest id reachable, for every id in ``edges`` (``u``, ``v``) but the lowest ones.

    A large star links the higher neighbours of a node to its lowest neighbour, a
    small star the lower ones; the edges end as one star per component after a
    logarithmic number of turns.
    """
    edges = _checkpointed(edges.select(F.greatest("u", "v").alias("v"), F.least("u", "v").alias("u")).where("u <> v").distinct())
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("u").alias("v"), F.col("v").alias("u")))
        large = _lowest(both).where("u > v").select(F.col("u").alias("v"), F.col("low").alias("u")).where("u <> v")
        small = _lowest(large)
        edges = _checkpointed(
            small.where("u <> low")
            .select(F.col("u").alias("v"), F.col("low").alias("u"))
            .unionByName(small.select("v", F.col("low").alias("u")))
            .distinct()
        )
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("v").alias("id"), F.col("u").alias("component"))
        state = now
