"""The six analyst queries over stored records and a score snapshot.

Each query aggregates the records to partials at the finest grain it reports
(supplier, supplier and compliance status, supplier and material, ...) before
pairing them with the score rows, so the join moves aggregated rows rather
than raw records. Where that grain is still record-sized (supplier and
material), the pairing goes through ``skew_safe_join`` or ``dimension_join``. Shares of total spend
use a one-row total that is broadcast; scores are averaged and compared in
exact integer hundredths.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from supplyrisk import model as M
from supplyrisk.functions import labels
from supplyrisk.functions.numeric import rounded_mean_of_hundredths, score_hundredths
from supplyrisk.model import DEFAULT_MODEL, RiskModel
from supplyrisk.operators import partials as P
from supplyrisk.operators.joins import DEFAULT_ROWS_PER_SPLIT, dimension_join, skew_safe_join

KEY = ["supplier_id", "supplier_name", "country", "region"]
SPEND = "annual_spend_usd"
MONEY = DecimalType(26, 6)
SCORE = DecimalType(5, 2)


def scored_view(scores: DataFrame) -> DataFrame:
    """Score rows with the score in whole hundredths, for exact sums and comparisons."""
    return scores.withColumn("__score_h", score_hundredths(F.col("composite_score")))


def weighted_score_sums(rows: Column) -> list[Column]:
    """Sum of score hundredths and count of records over pairs with a score."""
    has = F.col("__score_h").isNotNull()
    return [
        F.sum(F.when(has, F.col("__score_h") * rows)).alias("__S"),
        F.sum(F.when(has, rows)).alias("__N"),
    ]


def spend_sums() -> list[Column]:
    """Aggregates merging the spend partials of a group."""
    return P.merge_aggregates(P.sum_columns(SPEND))


def spend_total() -> Column:
    """The merged spend of a group as an exact decimal."""
    return P.fixed_sum(SPEND).cast(MONEY)


def total_spend(partials: DataFrame) -> DataFrame:
    """One row: the spend of all records, orphans and unknown ids included."""
    return partials.agg(*spend_sums()).select(spend_total().alias("__T"))


def share_of(spend: Column, total: Column, decimals: int = 2) -> Column:
    """100 * spend / total rounded half away from zero; null for a zero or null total."""
    return F.round(F.try_divide(spend.cast(MONEY) * 100, total), decimals).cast("double")


def desc_last(name: str) -> Column:
    return F.col(name).desc_nulls_last()


def asc_last(name: str) -> Column:
    return F.col(name).asc_nulls_last()


def supplier_dashboard(records: DataFrame, scores: DataFrame, model: RiskModel = DEFAULT_MODEL) -> DataFrame:
    """Operating metrics of each scored supplier beside its score and tier, riskiest first."""
    return supplier_dashboard_from_partials(P.record_partials(records, ["supplier_id"], model), scores, model)


def supplier_dashboard_from_partials(per: DataFrame, scores: DataFrame, model: RiskModel = DEFAULT_MODEL) -> DataFrame:
    """The dashboard from record partials per supplier id."""
    joined = per.join(scores, "supplier_id")
    return joined.select(
        *KEY,
        F.col(P.ROWS).alias("total_materials_supplied"),
        P.total_of("annual_spend_usd").alias("total_annual_spend_usd"),
        P.mean_of("lead_time_days", model).alias("avg_lead_time_days"),
        P.mean_of("on_time_delivery_pct", model).alias("avg_on_time_delivery_pct"),
        P.mean_of("quality_reject_pct", model).alias("avg_quality_reject_pct"),
        F.col(P.SOLE_ROWS).alias("sole_source_count"),
        P.mean_of("geopolitical_risk_score", model).alias("avg_geo_risk_score"),
        P.total_of("disruption_incidents").alias("total_disruptions"),
        "composite_score",
        "risk_tier",
        "scored_on",
    ).orderBy(desc_last("composite_score"), *[asc_last(c) for c in KEY])


PAIR_GRAIN = ["supplier_id", "material"]
STATUS_GRAIN = ["supplier_id", "regulatory_compliance"]
COMPLIANCE_GRAIN = ["supplier_id", "regulatory_compliance", "last_audit_days_ago"]


def supplier_rows(per_supplier: DataFrame | None) -> DataFrame | None:
    """Record counts per supplier id from per-supplier partials, as hot-key counts."""
    if per_supplier is None:
        return None
    return per_supplier.select("supplier_id", F.col(P.ROWS).alias("__rows"))


def marked_once(scores: DataFrame, *by: str) -> DataFrame:
    """Score rows with ``__once``: 1 in one row of each supplier id (and value of ``by``), 0 in its further rows.

    Each supplier-material group meets one such row, so their sum is the number
    of suppliers, without dealing out the pairs once more to find distinct ones.
    """
    rows = Window.partitionBy("supplier_id", *by).orderBy(*KEY)
    return scores.withColumn("__once", (F.row_number().over(rows) == 1).cast("long"))


def _paired(
    pairs: DataFrame, scores: DataFrame, rows_per_split: int, per_supplier: DataFrame | None = None, join=skew_safe_join
) -> DataFrame:
    """Supplier-material partials paired with each score row of their supplier id.

    A supplier id's record count bounds its number of supplier-material
    groups, so per-supplier partials, when given, stand in for a counting
    pass over the pairs.
    """
    return join(pairs, scored_view(scores), "supplier_id", rows_per_split=rows_per_split,
                salt_columns=PAIR_GRAIN, key_rows=supplier_rows(per_supplier))


def country_dependency(
    records: DataFrame,
    scores: DataFrame,
    model: RiskModel = DEFAULT_MODEL,
    rows_per_split: int = DEFAULT_ROWS_PER_SPLIT,
    per_supplier: DataFrame | None = None,
) -> DataFrame:
    """Suppliers, materials, spend, spend share, record-weighted mean score and alert per country and region.

    ``per_supplier``, the records' partials per supplier id (all ids, orphans
    included), may be given to take the spend total and hot-key counts from
    it instead of from further passes over the records.
    """
    pairs = P.record_partials(records, PAIR_GRAIN, model)
    return country_dependency_from_pairs(pairs, scores, rows_per_split, per_supplier)


def country_dependency_from_pairs(
    pairs: DataFrame, scores: DataFrame, rows_per_split: int = DEFAULT_ROWS_PER_SPLIT, per_supplier: DataFrame | None = None
) -> DataFrame:
    """Country dependency from partials per supplier id and material (all ids, orphans included)."""
    joined = _paired(pairs, scores, rows_per_split, per_supplier)
    grouped = joined.groupBy("country", "region").agg(
        F.count_distinct("supplier_id").alias("supplier_count"),
        F.count_distinct("material").alias("unique_materials"),
        *spend_sums(),
        *weighted_score_sums(F.col(P.ROWS)),
    ).withColumn("__spend", spend_total())
    return _country_result(grouped, total_spend(pairs if per_supplier is None else per_supplier))


def _country_result(grouped: DataFrame, total: DataFrame) -> DataFrame:
    S, N = F.col("__S"), F.col("__N")
    alert = None
    for cut, label in M.DEPENDENCY_ALERTS:
        cond = S >= N * int(round(cut * 100))
        alert = F.when(cond, F.lit(label)) if alert is None else alert.when(cond, F.lit(label))
    alert = alert.otherwise(F.lit(M.LOW_DEPENDENCY))
    return (
        grouped.crossJoin(F.broadcast(total))
        .select(
            "country",
            "region",
            "supplier_count",
            "unique_materials",
            F.col("__spend").cast("double").alias("total_spend_usd"),
            rounded_mean_of_hundredths(S, N).alias("avg_risk_score"),
            share_of(F.col("__spend"), F.col("__T")).alias("spend_concentration_pct"),
            alert.alias("dependency_alert"),
        )
        .orderBy(desc_last("avg_risk_score"), asc_last("country"), asc_last("region"))
    )


def supplier_sketches(records: DataFrame, model: RiskModel = DEFAULT_MODEL, lg_config_k: int = 14) -> DataFrame:
    """Per supplier id: exact partials and an HLL sketch of its materials, in one pass over the records."""
    return records.groupBy("supplier_id").agg(
        *P.partial_aggregates(model),
        F.hll_sketch_agg(F.col("material"), lg_config_k).alias("__materials"),
    )


def approx_country_dependency(
    records: DataFrame,
    scores: DataFrame,
    model: RiskModel = DEFAULT_MODEL,
    lg_config_k: int = 14,
) -> DataFrame:
    """Country dependency with sketch-estimated distinct supplier and material counts.

    Records are reduced to one row per supplier id holding exact partial sums
    and an HLL sketch of its materials; sketches are unioned per country, so
    no supplier-material pairs are ever shuffled.
    """
    return approx_country_dependency_from_sketches(supplier_sketches(records, model, lg_config_k), scores)


def approx_country_dependency_from_sketches(per: DataFrame, scores: DataFrame) -> DataFrame:
    """Approximate country dependency from ``supplier_sketches`` rows (all ids, orphans included)."""
    joined = per.join(scored_view(scores), "supplier_id")
    grouped = joined.groupBy("country", "region").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(F.col("supplier_id"), 14)).alias("supplier_count"),
        F.hll_sketch_estimate(F.hll_union_agg(F.col("__materials"))).alias("unique_materials"),
        *spend_sums(),
        *weighted_score_sums(F.col(P.ROWS)),
    ).withColumn("__spend", spend_total())
    return _country_result(grouped, total_spend(per))


def sole_source_materials(
    records: DataFrame,
    scores: DataFrame,
    model: RiskModel = DEFAULT_MODEL,
    rows_per_split: int = DEFAULT_ROWS_PER_SPLIT,
    per_supplier: DataFrame | None = None,
) -> DataFrame:
    """Each material classified as single-source, partially sole-sourced or multi-sourced."""
    pairs = P.record_partials(records, PAIR_GRAIN, model)
    return sole_source_from_pairs(pairs, scores, model, rows_per_split, per_supplier)


def sole_source_from_pairs(
    pairs: DataFrame,
    scores: DataFrame,
    model: RiskModel = DEFAULT_MODEL,
    rows_per_split: int = DEFAULT_ROWS_PER_SPLIT,
    per_supplier: DataFrame | None = None,
) -> DataFrame:
    """Material sourcing classification from partials per supplier id and material."""
    joined = _paired(pairs, marked_once(scores), rows_per_split, per_supplier, dimension_join)
    grouped = joined.groupBy("material").agg(
        F.sum("__once").alias("supplier_count"),
        F.sum(P.SOLE_ROWS).alias("sole_source_suppliers"),
        *spend_sums(),
        *P.merge_aggregates(P.measure_columns("lead_time_days")),
        *weighted_score_sums(F.col(P.ROWS)),
    ).withColumn("__spend", spend_total())
    return grouped.select(
        "material",
        "supplier_count",
        "sole_source_suppliers",
        F.col("__spend").cast("double").alias("total_spend_usd"),
        P.mean_of("lead_time_days", model).alias("avg_lead_time"),
        rounded_mean_of_hundredths(F.col("__S"), F.col("__N")).alias("avg_risk_score"),
        labels.sourcing_flag(F.col("supplier_count"), F.col("sole_source_suppliers")).alias("sourcing_risk_flag"),
    ).orderBy(desc_last("sole_source_suppliers"), desc_last("avg_risk_score"), asc_last("material"))


def high_risk_watchlist(
    records: DataFrame, scores: DataFrame, min_score: float = 40, model: RiskModel = DEFAULT_MODEL
) -> DataFrame:
    """Exposure of suppliers scoring at least ``min_score``, once per compliance status."""
    per = P.record_partials(records, STATUS_GRAIN, model)
    return high_risk_from_partials(per, scores, min_score, model)


def high_risk_from_partials(
    per: DataFrame, scores: DataFrame, min_score: float = 40, model: RiskModel = DEFAULT_MODEL
) -> DataFrame:
    """The watchlist from record partials per supplier id and compliance status (or a finer grain)."""
    risky = scores.filter(F.col("composite_score") >= F.lit(min_score))
    group = ["supplier_id", "supplier_name", "country", "composite_score", "risk_tier", "regulatory_compliance"]
    merged = per.join(risky, "supplier_id").groupBy(*group).agg(*P.merge_aggregates(
        P.sum_columns(SPEND) + P.sum_columns("disruption_incidents")
        + P.measure_columns("on_time_delivery_pct") + P.measure_columns("quality_reject_pct")
    ))
    return merged.select(
        "supplier_id",
        "supplier_name",
        "country",
        "composite_score",
        "risk_tier",
        P.total_of("annual_spend_usd").alias("total_annual_spend"),
        P.total_of("disruption_incidents").alias("total_disruptions"),
        P.mean_of("on_time_delivery_pct", model).alias("avg_on_time"),
        P.mean_of("quality_reject_pct", model).alias("avg_reject_pct"),
        "regulatory_compliance",
    ).orderBy(
        desc_last("composite_score"),
        asc_last("supplier_id"),
        asc_last("regulatory_compliance"),
        asc_last("supplier_name"),
        asc_last("country"),
    )


def critical_threshold(model: RiskModel = DEFAULT_MODEL) -> float:
    return model.tiers[0][0]


def critical_watchlist(records: DataFrame, scores: DataFrame, model: RiskModel = DEFAULT_MODEL) -> DataFrame:
    """The watchlist of suppliers at the critical threshold."""
    return high_risk_watchlist(records, scores, min_score=critical_threshold(model), model=model)


def compliance_gaps(
    records: DataFrame,
    scores: DataFrame,
    overdue_days: int = 365,
    due_days: int = 180,
    model: RiskModel = DEFAULT_MODEL,
) -> DataFrame:
    """Spend per supplier, compliance status and audit age, flagged by compliance and audit recency."""
    per = P.record_partials(records, COMPLIANCE_GRAIN, model)
    return compliance_gaps_from_partials(per, scores, overdue_days, due_days)


def compliance_gaps_from_partials(per: DataFrame, scores: DataFrame, overdue_days: int = 365, due_days: int = 180) -> DataFrame:
    """Compliance gaps from partials per supplier id, compliance status and audit age."""
    group = ["supplier_name", "country", "regulatory_compliance", "last_audit_days_ago", "composite_score", "risk_tier"]
    merged = per.join(scores, "supplier_id").groupBy(*group).agg(
        F.sum(P.ROWS).alias("materials_supplied"), *spend_sums()
    ).withColumn("__spend", spend_total())
    return merged.select(
        "supplier_name",
        "country",
        "regulatory_compliance",
        "last_audit_days_ago",
        "materials_supplied",
        F.col("__spend").cast("double").alias("at_risk_spend_usd"),
        "composite_score",
        "risk_tier",
        labels.compliance_flag(
            F.col("regulatory_compliance"), F.col("last_audit_days_ago"), overdue_days, due_days
        ).alias("compliance_flag"),
    ).orderBy(
        desc_last("last_audit_days_ago"),
        desc_last("composite_score"),
        asc_last("supplier_name"),
        asc_last("country"),
        asc_last("regulatory_compliance"),
    )


def spend_risk_index(
    records: DataFrame,
    scores: DataFrame,
    min_score: float = 40,
    high_spend: float = 5_000_000,
    model: RiskModel = DEFAULT_MODEL,
) -> DataFrame:
    """Spend share, spend-times-risk index and spend-risk quadrant per supplier."""
    per = P.record_partials(records, ["supplier_id"], model)
    return spend_risk_from_partials(per, scores, min_score, high_spend)


def spend_risk_from_partials(
    per: DataFrame, scores: DataFrame, min_score: float = 40, high_spend: float = 5_000_000
) -> DataFrame:
    """The spend-risk index from record partials per supplier id (all ids, orphans included)."""
    group = ["supplier_name", "country", "composite_score", "risk_tier"]
    merged = per.join(scores, "supplier_id").groupBy(*group).agg(*spend_sums()).withColumn("__spend", spend_total())
    spend = F.col("__spend")
    index = F.round(spend * F.col("composite_score").cast(SCORE) / F.lit(100_000_000), 4).cast("double")
    return (
        merged.crossJoin(F.broadcast(total_spend(per)))
        .select(
            "supplier_name",
            "country",
            spend.cast("double").alias("total_spend_usd"),
            "composite_score",
            "risk_tier",
            share_of(spend, F.col("__T")).alias("spend_share_pct"),
            index.alias("spend_risk_index"),
            labels.strategic_flag(F.col("composite_score"), spend, min_score, high_spend).alias("strategic_flag"),
        )
        .orderBy(desc_last("spend_risk_index"), asc_last("supplier_name"), asc_last("country"), desc_last("composite_score"))
    )
