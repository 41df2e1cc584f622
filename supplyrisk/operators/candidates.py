"""Which suppliers to qualify next for materials that depend on a single one.

Suppliers are compared by their ranges, the sets of materials they supply. What
two suppliers have in common depends only on materials that others supply too,
so suppliers with the same such materials and equally large ranges are alike to
all others. They are compared once, as one group, and only the best few of a
group can be among anybody's best few.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from supplyrisk.operators import analytics as A
from supplyrisk.operators.joins import DEFAULT_ROWS_PER_SPLIT, dimension_join, skew_safe_join, with_position
from supplyrisk.operators.sourcing import supplier_id_scores
from supplyrisk.plans.workspace import ensure_checkpoint_dir

#: Materials of present suppliers that every executor holds at once.
PRESENT_ROWS = 8_000_000


def best_first() -> list[Column]:
    """Order of equally similar candidates."""
    return [F.asc_nulls_last("candidate_score"), F.asc("candidate_supplier_id")]


def supplier_ranges(
    records: DataFrame, scores: DataFrame, rows_per_split: int = DEFAULT_ROWS_PER_SPLIT, per_supplier: DataFrame | None = None
) -> DataFrame:
    """Each scored supplier and distinct material it supplies, with the material's number of suppliers.

    Materials are compared without outer spaces and in lower case.
    """
    ensure_checkpoint_dir(records.sparkSession)
    pairs = records.where("material IS NOT NULL").select("supplier_id", F.expr("lower(trim(material)) AS material")).distinct()
    pairs = skew_safe_join(pairs, supplier_id_scores(scores), "supplier_id", rows_per_split=rows_per_split,
                           salt_columns=A.PAIR_GRAIN, key_rows=A.supplier_rows(per_supplier)).checkpoint()
    counts = pairs.groupBy("material").agg(F.count("*").alias("n_suppliers"))
    return skew_safe_join(pairs, counts, "material", rows_per_split=rows_per_split, salt_columns=["supplier_id"]).checkpoint()


def shared_counts(materials: DataFrame, present: DataFrame, most: int = PRESENT_ROWS) -> Iterator[DataFrame]:
    """How many materials each group in ``present`` shares with each other group, itself included.

    ``materials`` lists the materials per group ``number``, the rows of a group together. They stay
    where they are and are counted there, so only the counts are shuffled. The ranges in ``present``
    come to them, in parts of about ``most`` rows; each part gives all counts of its groups.
    """
    ours = materials.join(present, "number").selectExpr("material", "number AS present").checkpoint()
    for part in range(parts := max(1, -(-ours.count() // most))):
        users = ours.where(f"pmod(hash(present), {parts}) = {part}").groupBy("material").agg(F.collect_list("present").alias("users"))
        pairs = materials.join(F.broadcast(users), "material").select(F.explode("users").alias("present"), F.col("number").alias("other"))
        yield pairs.groupBy("present", "other").agg(F.count("*").alias("shared_materials"))


def candidate_suppliers(
    records: DataFrame, scores: DataFrame, k: int = 3, rows_per_split: int = DEFAULT_ROWS_PER_SPLIT, per_supplier: DataFrame | None = None
) -> DataFrame:
    """For every material with one supplier, the ``k`` others whose range is most like that supplier's.

    Ties go to the lower risk score, a missing one last, then to the smaller id.
    Suppliers that share no material with the present one are no candidates.
    """
    ranges = supplier_ranges(records, scores, rows_per_split, per_supplier)
    shared = "n_suppliers > 1"
    alike = ", ".join(f"'{name}', bit_xor(CASE WHEN {shared} THEN xxhash64({of}) ELSE 0L END)" for name, of in [("a", "material"), ("b", "material, 1")])
    suppliers = ranges.groupBy("supplier_id").agg(
        F.max("composite_score").alias("score"),
        F.expr(f"named_struct('size', count(*), 'shared', count_if({shared}), {alike})").alias("range"),
    ).checkpoint()
    best_of_each = suppliers.groupBy("range").agg(F.min(F.expr("struct(score IS NULL, score, supplier_id)")).alias("best"))
    # Groups are numbered in the order of their best members, so the number also settles ties.
    groups = with_position(
        best_of_each.select("range", "best.supplier_id", "best.score"), [F.asc_nulls_last("score"), F.asc("supplier_id")], "number"
    ).select("number", "range", "supplier_id").checkpoint()
    materials = ranges.where(shared).join(groups, "supplier_id").select("material", "number").repartition("number").checkpoint()
    nearest = Window.partitionBy("present").orderBy(F.desc("similarity"), "other")
    closest = []
    for counts in shared_counts(materials, groups.where("range.size > range.shared").select("number")):
        for side in ("present", "other"):
            counts = dimension_join(counts, groups.selectExpr(f"number AS {side}", f"range.size AS {side}_size"), side)
        similar = counts.withColumn("similarity", F.expr("shared_materials / (present_size + other_size - shared_materials)"))
        # The best k + 1 suppliers are in the best k + 1 groups, as each group has one.
        closest.append(similar.withColumn("place", F.row_number().over(nearest)).where(F.col("place") <= k + 1).checkpoint())
    common = reduce(DataFrame.unionByName, closest).join(groups.select(F.col("number").alias("present"), "range"), "present").join(
        groups.selectExpr("number AS other", "range AS other_range"), "other"
    ).select("range", F.col("other_range").alias("other"), "shared_materials", "similarity")
    members = suppliers.select(F.col("range").alias("other"), F.col("supplier_id").alias("candidate_supplier_id"), F.col("score").alias("candidate_score"))
    # One more than asked for, since the present supplier may be among them.
    best = members.withColumn("place", F.row_number().over(Window.partitionBy("other").orderBy(*best_first()))).where(F.col("place") <= k + 1)
    order = [F.desc("similarity"), *best_first()]
    found = (
        common.join(best.drop("place"), "other")
        .withColumn("place", F.row_number().over(Window.partitionBy("range").orderBy(*order)))
        .where(F.col("place") <= k + 1)
        .drop("place", "other")
    )
    ranked = (
        suppliers.where("range.size > range.shared")
        .select("range", F.col("supplier_id").alias("current_supplier_id"))
        .join(found, "range")
        .where("candidate_supplier_id <> current_supplier_id")
        .withColumn("candidate_rank", F.row_number().over(Window.partitionBy("current_supplier_id").orderBy(*order)))
        .where(F.col("candidate_rank") <= k)
    )
    single = ranges.where("n_suppliers = 1").select("material", F.col("supplier_id").alias("current_supplier_id"))
    return single.join(ranked, "current_supplier_id").select(
        "material", "current_supplier_id", "candidate_rank", "candidate_supplier_id", "shared_materials", "similarity", "candidate_score"
    )
