"""First-match rule columns that turn scores and statuses into labels."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from supplyrisk import model as M
from supplyrisk.model import DEFAULT_MODEL, RiskModel


def threshold_label(value: Column, cuts: Sequence[tuple[float, str]], otherwise: str) -> Column:
    """The label of the first cut that ``value`` reaches; ``otherwise`` below all or for null."""
    expr = None
    for cut, label in cuts:
        cond = value >= F.lit(cut)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return F.lit(otherwise) if expr is None else expr.otherwise(F.lit(otherwise))


def sql_text(value: str) -> str:
    """A SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def risk_tier_sql(score: str, model: RiskModel = DEFAULT_MODEL) -> str:
    """SQL for the tier of a rounded composite score; a null score gets the model's null tier."""
    rules = " ".join(f"WHEN {score} >= {float(cut)!r}D THEN {sql_text(label)}" for cut, label in model.tiers)
    return f"CASE WHEN {score} IS NULL THEN {sql_text(model.null_tier)} {rules} ELSE {sql_text(model.low_tier)} END"


def risk_tier(score: Column, model: RiskModel = DEFAULT_MODEL) -> Column:
    """Tier of a rounded composite score; a null score gets the model's null tier."""
    return F.when(score.isNull(), F.lit(model.null_tier)).otherwise(
        threshold_label(score, model.tiers, model.low_tier)
    )


def tier_color(tier: Column) -> Column:
    """Chart colour of a tier label; any other value gets the fallback colour."""
    expr = None
    for label, color in M.TIER_COLORS:
        cond = tier == F.lit(label)
        expr = F.when(cond, F.lit(color)) if expr is None else expr.when(cond, F.lit(color))
    return expr.otherwise(F.lit(M.FALLBACK_COLOR))


def score_color(score: Column, model: RiskModel = DEFAULT_MODEL) -> Column:
    """Colour of a score by the tier thresholds; null gets the low-tier colour."""
    colors = dict(M.TIER_COLORS)
    cuts = [(cut, colors[label]) for cut, label in model.tiers]
    return threshold_label(score, cuts, colors[model.low_tier])


def band(score: Column) -> Column:
    """Three-level band of a mean score; null is green."""
    return threshold_label(score, M.BAND_CUTS, M.BAND_DEFAULT)


def sourcing_flag(supplier_count: Column, sole_source_rows: Column) -> Column:
    return (
        F.when(supplier_count == 1, F.lit(M.SINGLE_SOURCE))
        .when(sole_source_rows > 0, F.lit(M.PARTIAL_SOLE_SOURCE))
        .otherwise(F.lit(M.MULTI_SOURCED))
    )


def compliance_flag(status: Column, audit_days: Column, overdue_days: int = 365, due_days: int = 180) -> Column:
    return (
        F.when(status == F.lit(M.NON_COMPLIANT_STATUS), F.lit(M.NON_COMPLIANT))
        .when(audit_days > overdue_days, F.lit(M.AUDIT_OVERDUE))
        .when(audit_days > due_days, F.lit(M.AUDIT_DUE_SOON))
        .otherwise(F.lit(M.COMPLIANT))
    )


def strategic_flag(score: Column, spend: Column, min_score: float = 40, high_spend: float = 5_000_000) -> Column:
    risky = score >= F.lit(min_score)
    big = spend > F.lit(high_spend)
    return (
        F.when(risky & big, F.lit(M.STRATEGIC_PRIORITY))
        .when(risky, F.lit(M.HIGH_RISK_MODERATE_SPEND))
        .when(big, F.lit(M.HIGH_SPEND_MONITOR))
        .otherwise(F.lit(M.ACCEPTABLE))
    )
