"""Nearest neighbours by cosine: inverted lists scanned with an adaptive number of dimensions.

Vectors are normalised, rotated at random and assigned to lists around centres
fitted on a bounded sample. A query probes the lists nearest to it. Within a
list, distances grow column block by column block; after each block a hypothesis
test on the partial distance abandons candidates that are unlikely to come
closer than the best found so far, so most are dropped after a few dimensions.
What remains is scored exactly on the original vectors in double precision.

How many lists are probed is measured on the sample: the fewest that find
``RECALL`` of the true neighbours there. Lists are cut into chunks of bounded
size, so a list that holds a third of all rows is scanned by many tasks.

Vectors that are null, zero, of another length than most, or hold a null or
non-finite component take no part. Ties go to the smaller id; repeated rows
count each; an empty table gives an empty result; other columns are ignored.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplyrisk.llm.corpus import stored

NEIGHBOURS = 5
QUERIES = "vec_id % 50 = 0"
#: Vectors the centres and the number of probes are fitted on.
SAMPLE = 20_000
#: Vectors per list aimed at, and vectors of one list that a task scans.
LIST_ROWS, CHUNK_ROWS = 4_096, 16_384
MOST_LISTS = 2_048
RECALL = 0.97
#: Columns per block, and how many deviations a partial distance must lie beyond the limit.
BLOCK = 16
DEVIATIONS = 2.1
#: Scores this close count as equal until they are computed exactly.
CLOSE = 1e-9


class Index:
    """Rotation, list centres and number of probed lists."""

    def __init__(self, sample: np.ndarray, rows: int) -> None:
        rng = np.random.default_rng(11)
        self.rotation = np.linalg.qr(rng.standard_normal((sample.shape[1],) * 2))[0]
        points = self.turned(sample)
        lists = int(min(max(1, rows // LIST_ROWS), MOST_LISTS, max(1, len(points) // 8)))
        self.centres = points[rng.choice(len(points), lists, replace=False)]
        for _ in range(10):
            nearest = (points @ self.centres.T).argmax(axis=1)
            sums = np.zeros_like(self.centres)
            np.add.at(sums, nearest, points)
            norms = np.linalg.norm(sums, axis=1, keepdims=True)
            self.centres = np.where(norms > 0, sums / np.maximum(norms, 1e-12), self.centres)
        nearest = (points @ self.centres.T).argmax(axis=1)
        asked = np.arange(0, len(points), max(1, len(points) // 200))
        scores = points[asked] @ points.T
        scores[np.arange(len(asked)), asked] = -np.inf
        true = np.argsort(-scores, axis=1)[:, :NEIGHBOURS]
        rank = np.argsort(np.argsort(-(points[asked] @ self.centres.T), axis=1), axis=1)
        needed = np.sort(np.take_along_axis(rank, nearest[true], axis=1).ravel())
        self.probes = int(needed[min(len(needed) - 1, int(RECALL * len(needed)))]) + 1

    def turned(self, vectors: np.ndarray) -> np.ndarray:
        return (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)) @ self.rotation

    def lists(self, vectors: np.ndarray, n: int) -> np.ndarray:
        """The ``n`` lists nearest to each vector."""
        return np.argsort(-(self.turned(vectors) @ self.centres.T), axis=1, kind="stable")[:, :n]


def _nearest(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    return np.lexsort((ids, -scores))[:k]


def scan(index: Index, ids: np.ndarray, vectors: np.ndarray, query_id: int, query: np.ndarray, turned: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and exact scores of the ``k`` nearest of one chunk; ``turned`` holds its rotated vectors."""
    target = index.turned(query[None])[0]
    others = np.flatnonzero(ids != query_id)
    first = others[:: max(1, len(others) // 64)]
    limit = np.inf
    if len(first) >= k:
        limit = np.partition(((turned[first] - target) ** 2).sum(axis=1), k - 1)[k - 1]
    dims, left, partial = len(target), others, np.zeros(len(others))
    for at in range(0, dims, BLOCK):
        partial = partial + ((turned[left, at : at + BLOCK] - target[at : at + BLOCK]) ** 2).sum(axis=1)
        seen = min(at + BLOCK, dims)
        slack = (1 + DEVIATIONS / np.sqrt(seen)) ** 2 if seen < dims else 1.0
        near = partial * dims / seen <= limit * slack + CLOSE
        left, partial = left[near], partial[near]
    if len(left) > k:
        left = left[partial <= np.partition(partial, k - 1)[k - 1] + CLOSE]
    found = vectors[left]
    scores = (found * query).sum(axis=1) / np.sqrt((found * found).sum(axis=1) * (query * query).sum())
    best = _nearest(ids[left], scores, k)
    return ids[left][best], scores[best]


def nearest_vectors(vectors: DataFrame, queries: str = QUERIES, k: int = NEIGHBOURS) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of the ``k`` nearest rows of each row that ``queries`` selects."""
    spark = vectors.sparkSession
    schema = "query_id bigint, rank int, vec_id bigint, score double"
    real = F.expr("forall(v, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('Infinity')) AND exists(v, x -> x <> 0)")
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("v")).where(real)
    sizes = rows.groupBy(F.size("v").alias("dims")).agg(F.count("*").alias("n"))
    usual = sizes.orderBy(F.desc("n"), "dims").first()
    if usual is None:
        return spark.createDataFrame([], schema)
    rows = rows.where(F.size("v") == usual.dims)
    sample = rows.orderBy(F.xxhash64("vec_id")).limit(SAMPLE).toPandas()
    index = spark.sparkContext.broadcast(Index(np.stack(sample["v"].to_numpy()), usual.n))

    @F.pandas_udf("int")
    def own_list(v: pd.Series) -> pd.Series:
        return pd.Series(index.value.lists(np.stack(v.to_numpy()), 1)[:, 0] if len(v) else [], dtype="int32")

    @F.pandas_udf("array<int>")
    def probed(v: pd.Series) -> pd.Series:
        return pd.Series(list(index.value.lists(np.stack(v.to_numpy()), index.value.probes).astype(np.int32)) if len(v) else [], dtype=object)

    listed = stored(rows.withColumn("list", own_list("v")), "vector_lists")
    # One row per list: at most MOST_LISTS.
    chunks = F.broadcast(
        listed.groupBy("list").agg(F.count("*").alias("n")).select("list", F.expr(f"CAST(1 + n div {CHUNK_ROWS} AS INT)").alias("chunks"))
    )
    held = listed.join(chunks, "list").select("list", F.expr("CAST(pmod(xxhash64(vec_id), chunks) AS INT)").alias("chunk"), "vec_id", "v")
    asked = (
        rows.where(queries)
        .select("vec_id", "v", F.explode(probed("v")).alias("list"))
        .join(chunks, "list")
        .select("list", F.explode(F.expr("sequence(0, chunks - 1)")).alias("chunk"), "vec_id", "v")
    )

    def scanned(held: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(held) and len(asked):
            ids, originals = held["vec_id"].to_numpy(), np.stack(held["v"].to_numpy())
            turned = index.value.turned(originals)
            for query_id, query in zip(asked["vec_id"], asked["v"], strict=True):
                near, scores = scan(index.value, ids, originals, query_id, np.asarray(query), turned, k)
                found.append(pd.DataFrame({"query_id": query_id, "vec_id": near, "score": scores}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    near = held.groupBy("list", "chunk").cogroup(asked.groupBy("list", "chunk")).applyInPandas(
        scanned, "query_id bigint, vec_id bigint, score double"
    )
    best = near.groupBy("query_id").agg(F.expr(f"slice(array_sort(collect_list(struct(-score AS far, vec_id))), 1, {k})").alias("best"))
    return best.select("query_id", F.posexplode("best").alias("at", "b")).select(
        "query_id", (F.col("at") + 1).cast("int").alias("rank"), "b.vec_id", (-F.col("b.far")).alias("score")
    )
