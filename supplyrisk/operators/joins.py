"""Distributed building blocks: a skew-aware equi-join and a global row position.

A single supplier may hold a large share of all records, so joining record-
grain rows to supplier-grain rows on the supplier id would put that share in
one task. ``skew_safe_join`` finds such hot keys with one partial aggregation,
spreads each hot key's rows over several salts and copies the few matching
dimension rows once per salt. The hot-key table is small by construction: a
key is hot only when it holds more than ``rows_per_split`` rows, so there are
at most ``total_rows / rows_per_split`` of them, which bounds what is
broadcast. Cold keys join unsalted.

``dimension_join`` first measures the dimension. Up to ``DIMENSION_BYTES`` every
executor gets a copy of it, so the many rows on the other side are neither
shuffled nor sorted, and no key can crowd a task. A larger one is joined by
``skew_safe_join``.

``with_position`` numbers rows 0..n-1 in a total order without pulling the
data through one task: rows are range-partitioned on the order, numbered
within each partition, and offset by the row counts of earlier partitions,
a table with one row per partition. The numbered rows are checkpointed once,
so the partition sizes and the rows they offset come from the same
partitioning, whatever sampling or adaptive coalescing would pick on a
second evaluation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from supplyrisk.plans.workspace import ensure_checkpoint_dir

DEFAULT_ROWS_PER_SPLIT = 1_000_000
#: The largest dimension, in bytes of its rows in memory, that every executor gets a copy of.
DIMENSION_BYTES = 100 << 20

_SALT = "__salt"
_SPLITS = "__splits"
#: Rows without a key match nothing, so they may go to any of many salts.
_NULL_SPLITS = 4096


def hot_keys(big: DataFrame, key: str, rows_per_split: int, key_rows: DataFrame | None = None) -> DataFrame:
    """Keys of ``big`` holding more than ``rows_per_split`` rows, with a split count each.

    ``key_rows`` (``key``, ``__rows``) may supply known row counts per key, or
    upper bounds of them, instead of a pass over ``big``. At most
    ``rows / rows_per_split`` keys qualify.
    """
    counts = key_rows if key_rows is not None else big.groupBy(key).agg(F.count(F.lit(1)).alias("__rows"))
    return counts.filter(F.col("__rows") > rows_per_split).select(
        key, F.ceil(F.col("__rows") / rows_per_split).cast("int").alias(_SPLITS)
    )


def skew_safe_join(
    big: DataFrame,
    small: DataFrame,
    key: str,
    how: str = "inner",
    rows_per_split: int = DEFAULT_ROWS_PER_SPLIT,
    salt_columns: Sequence[str] | None = None,
    key_rows: DataFrame | None = None,
    spread_copies: bool = False,
) -> DataFrame:
    """Equi-join ``big`` to ``small`` on ``key``, splitting keys too big for one task.

    ``how`` is ``"inner"`` or ``"left"`` (rows of ``big`` without a match are
    kept). A hot key's rows are spread over its splits by a hash of
    ``salt_columns`` (all columns of ``big`` by default), so the assignment is
    deterministic and survives task retries; the matching rows of ``small`` are
    repeated once per split. ``key_rows`` is passed to ``hot_keys``.

    Identical rows hash alike, so copies of one row would share a salt. With
    ``spread_copies`` the row's position in its input split joins the hash;
    use it only when ``big`` is read straight from files, where that position
    is fixed by the split and the row order, so a recomputed task assigns the
    same salts.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"unsupported join type {how!r}")
    hot = F.broadcast(hot_keys(big, key, rows_per_split, key_rows))
    cols = list(salt_columns or big.columns)
    splits = F.coalesce(F.col(_SPLITS), F.lit(1))
    hashed = [F.col(c) for c in cols]
    if spread_copies:
        big = big.withColumn("__row", F.monotonically_increasing_id())
        hashed.append(F.col("__row"))
    spread = F.when(F.col(key).isNull(), F.lit(_NULL_SPLITS)).otherwise(splits)
    salted_big = big.join(hot, key, "left").withColumn(
        _SALT, F.pmod(F.xxhash64(*hashed), spread.cast("long")).cast("int")
    ).drop(_SPLITS, "__row")
    salted_small = small.join(hot, key, "left").withColumn(
        _SALT, F.explode(F.sequence(F.lit(0), splits - 1))
    ).drop(_SPLITS)
    return salted_big.join(salted_small, [key, _SALT], how).drop(_SALT)


def row_bytes(df: DataFrame) -> int:
    """Bytes that the rows of ``df`` take in memory: eight per column and row, and the text."""
    texts = [F.coalesce(F.octet_length(c) + 4, F.lit(0)) for c, kind in df.dtypes if kind == "string"]
    width = sum(texts, F.lit(8 * (len(df.columns) + 1)))
    return df.agg(F.sum(width.cast("long"))).first()[0] or 0


def dimension_join(
    big: DataFrame, small: DataFrame, key: str, how: str = "inner", rows_per_split: int = DEFAULT_ROWS_PER_SPLIT,
    most: int = DIMENSION_BYTES, **skew,
) -> DataFrame:
    """``skew_safe_join`` that leaves the rows of ``big`` where they are when ``small`` takes at most ``most`` bytes.

    ``small`` is computed twice, so it should be read from a stored table or
    follow from one. ``skew`` holds further arguments of ``skew_safe_join``.
    """
    if row_bytes(small) <= most:
        return big.join(F.broadcast(small), key, how)
    return skew_safe_join(big, small, key, how, rows_per_split, **skew)


def with_position(df: DataFrame, order: Sequence[Column], name: str = "position", partitions: int | None = None) -> DataFrame:
    """``df`` with a 0-based position column following the total order ``order``.

    ``order`` must be a total order (ties broken down to a unique key) so that
    positions are deterministic. The work is spread over ``partitions`` range
    partitions (the session's shuffle partition count by default).
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    rowid = F.monotonically_increasing_id()
    tagged = ranged.select("*", rowid.alias("__rowid"))
    tagged = tagged.select(
        "*",
        F.shiftright(F.col("__rowid"), 33).alias("__part"),
        (F.col("__rowid") - F.shiftleft(F.shiftright(F.col("__rowid"), 33), 33)).alias("__local"),
    )
    ensure_checkpoint_dir(spark)
    tagged = tagged.checkpoint(eager=True)
    sizes = tagged.groupBy("__part").agg(F.count(F.lit(1)).alias("__size"))
    # One row per partition: cumulating it in a single task is bounded by the partition count.
    offsets = sizes.withColumn(
        "__offset",
        F.coalesce(
            F.sum("__size").over(Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    ).select("__part", "__offset")
    return (
        tagged.join(F.broadcast(offsets), "__part")
        .withColumn(name, (F.col("__offset") + F.col("__local")).cast("int"))
        .drop("__rowid", "__part", "__local", "__offset")
    )
