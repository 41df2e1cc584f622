"""Where each material could come from: backups for risky suppliers, and its spread over countries.

Records are reduced to one row per supplier id and material before they meet
the scores. Per-material figures are mergeable: counts, sums, and the lowest
two scores, of which every task keeps at most two rows before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from supplyrisk.model import DEFAULT_MODEL, RiskModel
from supplyrisk.operators import analytics as A
from supplyrisk.operators import partials as P
from supplyrisk.operators.joins import DEFAULT_ROWS_PER_SPLIT, dimension_join, skew_safe_join


def supplier_id_scores(scores: DataFrame) -> DataFrame:
    """One score per supplier id; all versions of an id score alike."""
    return scores.groupBy("supplier_id").agg(F.max("composite_score").alias("composite_score"))


def scored_pairs(
    records: DataFrame, scores: DataFrame, model: RiskModel = DEFAULT_MODEL, rows_per_split: int = DEFAULT_ROWS_PER_SPLIT,
    per_supplier: DataFrame | None = None,
) -> DataFrame:
    """Each scored supplier id and material it supplies, with the spend partials and the id's score."""
    pairs = P.record_partials(records.where(F.col("material").isNotNull()), A.PAIR_GRAIN, model)
    return skew_safe_join(pairs, supplier_id_scores(scores), "supplier_id", rows_per_split=rows_per_split,
                          salt_columns=A.PAIR_GRAIN, key_rows=A.supplier_rows(per_supplier))


def lowest_two(pairs: DataFrame) -> DataFrame:
    """Per material: its scored suppliers' number and the two with the lowest scores, ties to the smallest id."""
    scored = pairs.where(F.col("composite_score").isNotNull())
    order = Window.partitionBy("material").orderBy("composite_score", "supplier_id")
    best = scored.withColumn("__place", F.row_number().over(order)).where("__place <= 2")
    of = lambda place: F.max(F.when(F.col("__place") == place, F.struct("composite_score", "supplier_id")))
    two = best.groupBy("material").agg(of(1).alias("__first"), of(2).alias("__second"))
    counts = scored.groupBy("material").agg(F.count(F.lit(1)).alias("__suppliers"))
    return two.join(counts, "material")


def backup_suppliers(
    records: DataFrame, scores: DataFrame, min_score: float = 40, model: RiskModel = DEFAULT_MODEL,
    rows_per_split: int = DEFAULT_ROWS_PER_SPLIT, per_supplier: DataFrame | None = None,
) -> DataFrame:
    """For each material of a supplier scoring ``min_score`` or more, the least risky other supplier of it.

    A supplier that is itself its material's lowest gets the second lowest, so
    no supplier meets the others of its material.
    """
    pairs = scored_pairs(records, scores, model, rows_per_split, per_supplier)
    risky = pairs.where(F.col("composite_score") >= min_score)
    joined = skew_safe_join(risky, lowest_two(pairs), "material", rows_per_split=rows_per_split,
                            salt_columns=["supplier_id"])
    own = F.col("__first.supplier_id") == F.col("supplier_id")
    backup = F.when(own, F.col("__second")).otherwise(F.col("__first"))
    return joined.select(
        "supplier_id",
        "material",
        "composite_score",
        P.total_of(A.SPEND, model).alias("material_spend_usd"),
        (F.col("__suppliers") - 1).alias("backup_count"),
        backup["supplier_id"].alias("backup_supplier_id"),
        backup["composite_score"].alias("backup_score"),
    )


def material_exposure_by_country(
    records: DataFrame, scores: DataFrame, model: RiskModel = DEFAULT_MODEL,
    rows_per_split: int = DEFAULT_ROWS_PER_SPLIT, per_supplier: DataFrame | None = None,
) -> DataFrame:
    """Spend per material and country of scored suppliers, and whether one country supplies it all.

    Shares are of the material's own spend; a missing material or country is a
    value like any other, but never counts as a single country.
    """
    pairs = P.record_partials(records, A.PAIR_GRAIN, model)
    paired = dimension_join(pairs, A.marked_once(scores, "country"), "supplier_id", rows_per_split=rows_per_split, salt_columns=A.PAIR_GRAIN,
                            key_rows=A.supplier_rows(per_supplier))
    grouped = paired.groupBy("material", "country").agg(
        F.sum("__once").alias("supplier_count"), *A.spend_sums()
    ).withColumn("__spend", A.spend_total())
    within = Window.partitionBy("material")  # one row per country
    countries = F.count(F.lit(1)).over(within)
    return grouped.select(
        "material",
        "country",
        "supplier_count",
        F.col("__spend").cast("double").alias("total_spend_usd"),
        A.share_of(F.col("__spend"), F.sum("__spend").over(within)).alias("spend_share_pct"),
        countries.alias("country_count"),
        ((countries == 1) & F.col("country").isNotNull()).alias("single_country"),
    )
