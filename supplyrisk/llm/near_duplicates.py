"""Near-duplicate documents by HyperMinHash registers, confirmed on full sets of five-word shingles.

Every text becomes its set of distinct shingles and ``REGISTERS`` minimum hashes,
each kept as a leading-zero count with ten mantissa bits. Documents with equal
sets are one class from the start. Bands of registers propose pairs, agreement
over all registers, corrected for chance collisions, drops pairs that are far
from similar, and the full sets decide the rest.

Groups of a band are not expanded into pairs: members are first compared with
the lowest of their group, which joins groups of copies at once. Groups whose
members are then still in different components are compared block by block: a
task counts the common shingles of all members of two blocks at once and reports
which of them hang together, so no row per pair is ever made.

Null texts and texts without words have no shingles and are linked with nothing;
texts of one to four words have one shingle; equal rows are linked like any equal
texts; an empty table gives an empty result; other columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplyrisk.llm.corpus import small_side, stored, text_chunks
from supplyrisk.llm.rolling import BASES, WordHasher, mixed
from supplyrisk.operators.components import component_labels

SHINGLE = 5
SIMILAR = 75  # per cent
BANDS, ROWS = 36, 4
REGISTERS = BANDS * ROWS
MANTISSA = 10
#: Bytes of text whose shingles a task holds at once; each takes it some forty bytes.
CHUNK = 1_000_000
#: Members and shingles of a block of a group.
MEMBERS, SHINGLES = 1 << 10, 1 << 20
#: Shingles that are counted at once when blocks are compared.
COLUMNS = 1 << 12
#: Register agreement below which a pair of similarity 0.75 is five standard deviations away.
LEAST_AGREEMENT = 0.57


class Shingler:
    """Distinct shingle hashes of many texts at once."""

    def __init__(self) -> None:
        self.hasher = WordHasher()

    def sets(self, texts: list[bytes]) -> list[np.ndarray]:
        words, counts = self.hasher.words(texts)
        joined = np.zeros(len(words), dtype=np.uint64)
        for k in range(SHINGLE):
            joined[: len(words) - k] += words[k:] * np.uint64(BASES[k % 2] + 2 * k)
        joined = mixed(joined)
        found, at = [], 0
        for n in counts.tolist():
            if n >= SHINGLE:
                found.append(np.unique(joined[at : at + n - SHINGLE + 1]))
            else:  # a short text is one shingle of its own length
                whole = np.frombuffer(hashlib.blake2b(words[at : at + n].tobytes(), digest_size=8).digest(), dtype=np.uint64)
                found.append(whole if n else whole[:0])
            at += n
        return found


def registers(sets: list[np.ndarray]) -> np.ndarray:
    """Compressed minimum hashes, one row of 16-bit registers per non-empty set."""
    values = np.concatenate(sets)
    starts = np.cumsum([0, *map(len, sets)])[:-1]
    rng = np.random.default_rng(7)
    out = np.empty((len(sets), REGISTERS), dtype="<u2")
    scratch = np.empty_like(values)
    for i, (times, plus) in enumerate(rng.integers(1, 1 << 63, (REGISTERS, 2), dtype=np.uint64)):
        np.multiply(values, times * np.uint64(2) + np.uint64(1), out=scratch)
        np.add(scratch, plus, out=scratch)
        fraction, exponent = np.frexp(np.minimum.reduceat(scratch, starts).astype(np.float64))
        mantissa = ((2 * fraction - 1) * (1 << MANTISSA)).astype(np.int64)
        out[:, i] = ((64 - np.minimum(exponent, 64)) << MANTISSA) + np.minimum(np.maximum(mantissa, 0), (1 << MANTISSA) - 1)
    return out


def similarity(a: np.ndarray, b: np.ndarray, n_a: np.ndarray, n_b: np.ndarray) -> np.ndarray:
    """Jaccard estimates from register agreement, less the agreement that unrelated minima have by chance."""
    chance = 0.72 / (1 << MANTISSA) * n_a * n_b / (n_a + n_b) ** 2
    return ((a == b).mean(axis=1) - chance) / (1 - chance)


def signatures(docs: DataFrame) -> DataFrame:
    """Per document: shingle count, a 128-bit fingerprint of the whole set, and its registers."""

    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler = Shingler()
        for ids, texts in text_chunks(batches, CHUNK):
            sets = shingler.sets(texts)
            full = [s for s in sets if len(s)]
            rows = iter(registers(full) if full else ())
            packed = [next(rows).tobytes() if len(s) else None for s in sets]
            prints = [hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets]
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array([len(s) for s in sets], pa.int64()), pa.array(prints, pa.binary()), pa.array(packed, pa.binary())],
                ["doc_id", "n_shingles", "fingerprint", "registers"],
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        signed, "doc_id bigint, n_shingles bigint, fingerprint binary, registers binary"
    )


def band_members(classes: DataFrame) -> DataFrame:
    """``key`` and ``id``: the bands of each class, without keys that only one class has."""

    def banded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                words = np.frombuffer(b"".join(batch.column(1).to_pylist()), dtype="<u8").reshape(-1, BANDS)
                keys = mixed(words + np.arange(1, BANDS + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
                ids = np.repeat(batch.column(0).to_numpy(), BANDS)
                yield pa.RecordBatch.from_arrays([pa.array(keys.ravel().view(np.int64)), pa.array(ids)], ["key", "id"])

    members = classes.select("id", "registers").mapInArrow(banded, "key bigint, id bigint")
    lowest = members.groupBy("key").agg(F.min("id").alias("lowest"), F.max("id").alias("highest")).where("lowest <> highest")
    return members.join(lowest.select("key", "lowest"), "key")


def _shingles(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``id`` and its distinct shingles as packed 64-bit hashes, for the documents in ``ids``."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler = Shingler()
        for ids, texts in text_chunks(batches, CHUNK):
            sets = [pa.array(s.view(np.int64)) for s in shingler.sets(texts)]
            offsets = np.cumsum([0, *map(len, sets)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.ListArray.from_arrays(pa.array(offsets), pa.concat_arrays(sets))], ["id", "shingles"]
            )

    wanted = small_side(ids.select(F.col("id").alias("doc_id")), "8")  # else all texts are shuffled for a few
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").join(wanted, "doc_id", "left_semi")
    return rows.mapInArrow(hashed, "id bigint, shingles array<bigint>")


def common_shingles(sets: DataFrame) -> DataFrame:
    """Per document of ``sets``: shingles ``n`` and how many of them another one of these documents has too."""
    rows = sets.select("id", F.explode("shingles").alias("shingle"))
    uses = rows.groupBy("shingle").agg(F.count("*").alias("uses"), F.min("id").alias("id"))
    own = uses.where("uses = 1").groupBy("id").agg(F.count("*").alias("own"))
    return sets.selectExpr("id", "size(shingles) AS n").join(own, "id", "left").selectExpr("id", "n", "n - coalesce(own, 0) AS common")


def connected(sizes: np.ndarray, shingles: np.ndarray) -> np.ndarray:
    """For each set the first one that it is connected with over similar sets; ``shingles`` holds all sets one after another."""
    n = len(sizes)
    order = np.argsort(shingles, kind="stable")
    values, owners = shingles[order], np.repeat(np.arange(n), sizes)[order]
    same = values[1:] == values[:-1]
    used = np.concatenate([same, [False]]) | np.concatenate([[False], same])  # by more than one set
    values, owners = values[used], owners[used]
    columns = np.cumsum(np.concatenate([[False], values[1:] != values[:-1]])) if len(values) else values
    shared = np.zeros((n, n), dtype=np.float32)
    for first in range(0, int(columns[-1]) + 1 if len(columns) else 0, COLUMNS):
        a, b = np.searchsorted(columns, [first, first + COLUMNS])
        has = np.zeros((n, int(columns[b - 1]) - first + 1), dtype=np.float32)
        has[owners[a:b], columns[a:b] - first] = 1
        shared += has @ has.T
    shared = shared.astype(np.int64)
    u, v = np.nonzero((100 + SIMILAR) * shared >= SIMILAR * (sizes[:, None] + sizes[None, :]))
    labels, before = np.arange(n), None
    while before is None or (labels != before).any():
        before = labels.copy()
        np.minimum.at(labels, u, before[v])
        labels = labels[labels]
    return labels


def links_in_groups(members: DataFrame, sets: DataFrame) -> DataFrame:
    """``u``, ``v``: links that join all members of a ``key`` which similar full sets connect.

    ``members``: ``key``, ``id``, its number ``n`` of shingles, and whether it is ``outside`` the main component of
    the group; members of that are not compared with each other.
    """

    def linked(rows: pa.Table) -> pa.Table:
        sets = rows.column("shingles").combine_chunks()
        ids = rows.column("id").to_numpy()
        first = connected(sets.value_lengths().to_numpy().astype(np.int64), sets.flatten().to_numpy())
        new = first != np.arange(len(ids))
        return pa.table({"u": ids[first[new]], "v": ids[new]})

    blocks = lambda who: F.expr(f"CAST(ceil(greatest(count_if({who}) / {MEMBERS}, coalesce(sum(n) FILTER (WHERE {who}), 0) / {SHINGLES})) AS INT)")
    groups = members.groupBy("key").agg(F.count("*").alias("size"), blocks("outside").alias("p"), blocks("NOT outside").alias("q"))
    placed = members.join(groups.where("size > 1 AND p > 0"), "key").selectExpr(
        "key", "id", "IF(outside, pmod(xxhash64(id), p), p + pmod(xxhash64(id), greatest(q, 1))) AS block",
        "explode(sequence(0, IF(outside, p + q, p) - 1)) AS other",
    )
    rows = placed.selectExpr("key", "least(block, other) AS low", "greatest(block, other) AS high", "id")
    rows = rows.join(small_side(sets, "8 * size(shingles) + 32"), "id").select("key", "low", "high", "id", "shingles")
    return rows.groupBy("key", "low", "high").applyInArrow(linked, "u bigint, v bigint")


def similar_pairs(pairs: DataFrame, classes: DataFrame, docs: DataFrame) -> DataFrame:
    """Those ``u``, ``v`` of ``pairs`` whose full sets are similar, after a look at their registers."""

    def near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                a, b = (np.frombuffer(b"".join(batch.column(c).to_pylist()), "<u2").reshape(-1, REGISTERS) for c in (2, 3))
                n_a, n_b = (batch.column(c).to_numpy().astype(np.float64) for c in (4, 5))
                good = similarity(a, b, n_a, n_b) >= LEAST_AGREEMENT
                good &= 100 * np.minimum(n_a, n_b) >= SIMILAR * np.maximum(n_a, n_b)
                yield batch.select([0, 1]).filter(pa.array(good))

    def confirmed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            good = []
            for a, b in zip(batch.column(2), batch.column(3), strict=True):
                both = np.concatenate([a.values.to_numpy(), b.values.to_numpy()])
                both.sort()
                shared = int((both[1:] == both[:-1]).sum())
                good.append(100 * shared >= SIMILAR * (len(both) - shared))
            yield batch.select([0, 1]).filter(pa.array(good, pa.bool_()))

    known = small_side(classes, f"{2 * REGISTERS + 32}")
    side = lambda c: known.select(F.col("id").alias(c), F.col("registers").alias(f"{c}_registers"), F.col("n_shingles").alias(f"{c}_n"))
    looked_up = pairs.join(side("u"), "u").join(side("v"), "v")
    candidates = stored(
        looked_up.select("u", "v", "u_registers", "v_registers", "u_n", "v_n").mapInArrow(near, "u bigint, v bigint"), "near_pairs"
    )
    sets = stored(_shingles(docs, candidates.select(F.col("u").alias("id")).union(candidates.select("v")).distinct()), "near_sets")
    sets = small_side(sets, "8 * size(shingles) + 32")
    first = candidates.join(sets.select(F.col("id").alias("u"), F.col("shingles").alias("u_set")), "u")
    second = first.join(sets.select(F.col("id").alias("v"), F.col("shingles").alias("v_set")), "v")
    return second.select("u", "v", "u_set", "v_set").mapInArrow(confirmed, "u bigint, v bigint")


def _with_components(rows: DataFrame, labels: DataFrame) -> DataFrame:
    return rows.join(labels, "id", "left").withColumn("component", F.coalesce("component", "id"))


def near_duplicate_components(docs: DataFrame) -> DataFrame:
    """One row per document: ``n_shingles``, ``component_id`` (lowest id reachable over links) and ``kept``."""
    signed = stored(signatures(docs), "signatures")
    ids = signed.where("n_shingles > 0").groupBy("fingerprint").agg(F.min("doc_id").alias("id"))
    placed = stored(signed.join(ids, "fingerprint", "left").select("doc_id", "n_shingles", "id", F.expr("IF(doc_id = id, registers, NULL)").alias("registers")), "classes")
    classes = placed.where("registers IS NOT NULL").select("id", "n_shingles", "registers").dropDuplicates(["id"])
    members = stored(band_members(classes), "bands")
    # Members meet the lowest of their groups first, which joins groups of copies.
    lowest = members.where("id <> lowest")
    pairs = lowest.select(F.col("lowest").alias("u"), F.col("id").alias("v")).distinct()
    links = stored(similar_pairs(pairs, classes, docs), "links")
    labels = component_labels(links)

    # Whoever is outside the main component of a group now meets all members of other components there.
    named = _with_components(lowest, labels)
    sizes = named.groupBy("key", "component").agg(F.count("*").alias("n"))
    open_keys = sizes.groupBy("key").agg(F.max_by("component", "n").alias("main"), F.count("*").alias("components")).where("components > 1")
    rest = stored(named.join(open_keys.select("key", "main"), "key"), "open_bands")
    sets = stored(_shingles(docs, rest.select("id").distinct()), "open_sets")
    common = stored(common_shingles(sets).where(f"100 * common >= {SIMILAR} * n"), "common_shingles")
    rest = rest.join(common, "id").selectExpr("key", "id", "n", "component <> main AS outside")
    labels = component_labels(links.unionByName(stored(links_in_groups(rest, sets), "links_in_groups")))
    return (
        placed.join(labels, "id", "left")
        .select("doc_id", "n_shingles", F.coalesce("component", "id", "doc_id").alias("component_id"))
        .withColumn("kept", F.expr("doc_id <=> component_id"))
    )
