"""Report datasets: the scorecard, country summaries, chart series and BI views.

Supplier-grain reports read the wide score frame; record-grain views pair
records with score rows through ``dimension_join``. Means of scores are taken
in exact hundredths; text formatting uses Spark's ``format_number``, which
rounds the double's exact value half to even.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplyrisk import model as M
from supplyrisk.functions import labels
from supplyrisk.functions.numeric import mean_of_hundredths, score_hundredths
from supplyrisk.model import DEFAULT_MODEL, RiskModel
from supplyrisk.operators import partials as P
from supplyrisk.operators.analytics import (
    asc_last,
    desc_last,
    scored_view,
    spend_sums,
    spend_total,
    supplier_rows,
    weighted_score_sums,
)
from supplyrisk.operators.joins import DEFAULT_ROWS_PER_SPLIT, dimension_join, skew_safe_join, with_position

KEY = ["supplier_id", "supplier_name", "country", "region"]


def risk_order() -> list:
    """Riskiest first; ties broken by the supplier key, nulls last."""
    return [desc_last("composite_score"), *[asc_last(c) for c in KEY]]

RECORD_VIEW_COLUMNS = [
    "material",
    "annual_spend_usd",
    "lead_time_days",
    "on_time_delivery_pct",
    "quality_reject_pct",
    "sole_source",
    "geopolitical_risk_score",
    "regulatory_compliance",
    "last_audit_days_ago",
    "disruption_incidents",
]


def scorecard(wide: DataFrame) -> DataFrame:
    """All scored suppliers from riskiest down with a 0-based position and formatted spend."""
    spend = F.when(
        F.col("total_spend").isNotNull(), F.concat(F.lit("$"), F.format_number(F.col("total_spend"), 0))
    )
    positioned = with_position(wide.select(*KEY, "composite_score", "risk_tier", "total_materials", "total_spend"), risk_order())
    return positioned.select(
        "position",
        "supplier_name",
        "country",
        "composite_score",
        "risk_tier",
        "total_materials",
        spend.alias("total_spend"),
    ).orderBy("position")


def _country_means(wide: DataFrame) -> DataFrame:
    """Mean score per non-null country, each supplier row counting once."""
    return (
        wide.filter(F.col("country").isNotNull())
        .groupBy("country")
        .agg(
            F.sum(score_hundredths(F.col("composite_score"))).alias("__S"),
            F.count("composite_score").alias("__n"),
        )
        .withColumn("avg_risk_score", mean_of_hundredths(F.col("__S"), F.col("__n")))
    )


def country_summary(wide: DataFrame) -> DataFrame:
    """Mean supplier score per country with a one-decimal label, a bar and a band."""
    avg = F.col("avg_risk_score")
    return _country_means(wide).select(
        "country",
        "avg_risk_score",
        F.format_number(avg, 1).alias("score_label"),
        F.repeat(F.lit(M.BAR_CHAR), F.floor(avg / M.BAR_STEP).cast("int")).alias("bar"),
        labels.band(avg).alias("band"),
    ).orderBy(desc_last("avg_risk_score"), asc_last("country"))


def supplier_score_series(wide: DataFrame) -> DataFrame:
    """Every scored supplier's score, lowest first, coloured by tier."""
    return wide.select(
        "supplier_name", "composite_score", labels.tier_color(F.col("risk_tier")).alias("color"), *KEY[:1], "country", "region"
    ).orderBy(
        asc_last("composite_score"), asc_last("supplier_name"), asc_last("supplier_id"), asc_last("country"), asc_last("region")
    ).select("supplier_name", "composite_score", "color")


def country_score_series(wide: DataFrame, model: RiskModel = DEFAULT_MODEL) -> DataFrame:
    """Mean supplier score per country, coloured by the tier thresholds."""
    return _country_means(wide).select(
        "country", "avg_risk_score", labels.score_color(F.col("avg_risk_score"), model).alias("color")
    ).orderBy(desc_last("avg_risk_score"), asc_last("country"))


def tier_distribution(wide: DataFrame) -> DataFrame:
    """Number and share of scored suppliers per tier that occurs."""
    counts = wide.groupBy("risk_tier").agg(F.count(F.lit(1)).alias("supplier_count"))
    total = wide.agg(F.count(F.lit(1)).alias("__total"))
    return (
        counts.crossJoin(F.broadcast(total))
        .select(
            "risk_tier",
            "supplier_count",
            (F.col("supplier_count") * 100 / F.col("__total")).alias("share_pct"),
            labels.tier_color(F.col("risk_tier")).alias("color"),
        )
        .orderBy(F.col("supplier_count").desc(), asc_last("risk_tier"))
    )


def spend_vs_risk(wide: DataFrame) -> DataFrame:
    """Each scored supplier's spend in millions against its score."""
    return wide.select(
        "supplier_id",
        (F.col("total_spend") / 1_000_000).alias("spend_musd"),
        "composite_score",
        labels.tier_color(F.col("risk_tier")).alias("color"),
    )


def enriched_records(
    records: DataFrame,
    scores: DataFrame,
    with_key: bool = False,
    rows_per_split: int = DEFAULT_ROWS_PER_SPLIT,
    per_supplier: DataFrame | None = None,
    spread_copies: bool = True,
) -> DataFrame:
    """Every record paired with each score row of its supplier id.

    With ``with_key`` the record id and the supplier id lead the columns, so
    BI tools can relate the detail to the score table; ``records`` must then
    carry the ``id`` column. ``per_supplier`` partials, when given, supply the
    record counts per supplier id for hot-key detection. ``spread_copies``
    (for records read straight from files) lets identical copies inside a hot
    supplier land on different splits.
    """
    score_cols = scores.select(*KEY, "composite_score", "risk_tier")
    record_cols = (["id"] if with_key else []) + ["supplier_id"] + RECORD_VIEW_COLUMNS
    joined = dimension_join(records.select(*record_cols), score_cols, "supplier_id", rows_per_split=rows_per_split,
                            key_rows=supplier_rows(per_supplier), spread_copies=spread_copies)
    lead = ["id", "supplier_id"] if with_key else []
    return joined.select(*lead, "supplier_name", "country", "region", *RECORD_VIEW_COLUMNS, "composite_score", "risk_tier")


def risk_summary(scores: DataFrame) -> DataFrame:
    """The score snapshot from riskiest supplier down."""
    return scores.orderBy(*risk_order())


def country_rollup(wide: DataFrame) -> DataFrame:
    """Mean score, scored-supplier count and spend per country and region."""
    return (
        wide.filter(F.col("country").isNotNull() & F.col("region").isNotNull())
        .groupBy("country", "region")
        .agg(
            F.sum(score_hundredths(F.col("composite_score"))).alias("__S"),
            F.count("composite_score").alias("__n"),
            F.count(F.lit(1)).alias("supplier_count"),
            *P.fixed_sum_aggregates("total_spend", "total_spend"),
        )
        .withColumn("__spend", P.fixed_sum("total_spend"))
        .select(
            "country",
            "region",
            mean_of_hundredths(F.col("__S"), F.col("__n")).alias("avg_risk_score"),
            "supplier_count",
            F.coalesce(F.col("__spend").cast("double"), F.lit(0.0)).alias("total_spend"),
        )
        .orderBy(asc_last("country"), asc_last("region"))
    )


def material_risk(
    records: DataFrame,
    scores: DataFrame,
    model: RiskModel = DEFAULT_MODEL,
    approximate: bool = False,
    rows_per_split: int = DEFAULT_ROWS_PER_SPLIT,
    per_supplier: DataFrame | None = None,
) -> DataFrame:
    """Record-weighted mean score, distinct supplier names and spend per material.

    With ``approximate`` the name count is an HLL sketch estimate (exact for
    small counts), which saves the shuffle of distinct material-name pairs.
    """
    pairs = P.record_partials(records.filter(F.col("material").isNotNull()), ["supplier_id", "material"], model)
    joined = skew_safe_join(pairs, scored_view(scores), "supplier_id", rows_per_split=rows_per_split,
                            salt_columns=["supplier_id", "material"], key_rows=supplier_rows(per_supplier))
    names = (
        F.hll_sketch_estimate(F.hll_sketch_agg(F.col("supplier_name"), 14))
        if approximate
        else F.count_distinct("supplier_name")
    ).alias("supplier_count")
    grouped = joined.groupBy("material").agg(names, *spend_sums(), *weighted_score_sums(F.col(P.ROWS))).withColumn(
        "__spend", spend_total()
    )
    return grouped.select(
        "material",
        mean_of_hundredths(F.col("__S"), F.col("__N")).alias("avg_risk_score"),
        "supplier_count",
        F.coalesce(F.col("__spend").cast("double"), F.lit(0.0)).alias("total_spend"),
    ).orderBy(desc_last("avg_risk_score"), asc_last("material"))


def average_risk_score(scores: DataFrame) -> DataFrame:
    """One row: the mean composite score over scored suppliers with a score."""
    return scores.agg(
        mean_of_hundredths(
            F.sum(score_hundredths(F.col("composite_score"))), F.count("composite_score")
        ).alias("avg_risk_score")
    )
