"""The risk model: factors, weights, thresholds and the labels they produce."""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class Factor:
    """One risk factor: how it is aggregated from records and how it scores.

    ``source`` is the record column, ``factor`` the per-supplier aggregate,
    ``norm`` the 0-100 scaled value and ``points`` the weighted points.
    ``kind`` is ``"mean"`` or ``"sum"``; ``invert`` marks a factor for which a
    higher value means lower risk.
    """

    source: str
    factor: str
    norm: str
    points: str
    weight: int
    kind: str = "mean"
    invert: bool = False


# The seven factors in scoring order, with their weights (they sum to 100).
DEFAULT_FACTORS: tuple[Factor, ...] = (
    Factor("sole_source", "avg_sole_source", "norm_sole_source", "score_sole_source", 30),
    Factor("geopolitical_risk_score", "avg_geo_risk", "norm_geo", "score_geo", 20),
    Factor("lead_time_days", "avg_lead_time", "norm_lead_time", "score_lead_time", 15),
    Factor("on_time_delivery_pct", "avg_on_time", "norm_delivery", "score_delivery", 15, invert=True),
    Factor("quality_reject_pct", "avg_quality_reject", "norm_quality", "score_quality", 10),
    Factor("last_audit_days_ago", "avg_audit_days", "norm_audit", "score_audit", 5),
    Factor("disruption_incidents", "total_disruptions", "norm_disruptions", "score_disruptions", 5, kind="sum"),
)

# Risk tiers by rounded composite score, first match wins; below the last cut is LOW.
DEFAULT_TIERS: tuple[tuple[float, str], ...] = (
    (60.0, "🔴 CRITICAL"),
    (40.0, "🟠 HIGH"),
    (25.0, "🟡 MEDIUM"),
)
LOW_TIER = "🟢 LOW"

# Chart colours per tier, critical to low, and the colour of any other value.
TIER_COLORS: tuple[tuple[str, str], ...] = (
    ("🔴 CRITICAL", "#E74C3C"),
    ("🟠 HIGH", "#E67E22"),
    ("🟡 MEDIUM", "#F1C40F"),
    ("🟢 LOW", "#27AE60"),
)
FALLBACK_COLOR = "#95A5A6"

# Country dependency alert on the unrounded record-weighted mean score.
DEPENDENCY_ALERTS: tuple[tuple[float, str], ...] = (
    (60.0, "CRITICAL DEPENDENCY"),
    (40.0, "HIGH DEPENDENCY"),
    (25.0, "MODERATE DEPENDENCY"),
)
LOW_DEPENDENCY = "LOW DEPENDENCY"

# Material sourcing flags.
SINGLE_SOURCE = "🔴 SINGLE SOURCE — CRITICAL"
PARTIAL_SOLE_SOURCE = "🟠 PARTIAL SOLE SOURCE"
MULTI_SOURCED = "🟢 MULTI-SOURCED"

# Compliance flags; the status text 'None' means no certification.
NON_COMPLIANT_STATUS = "None"
NON_COMPLIANT = "🔴 NON-COMPLIANT — IMMEDIATE REVIEW"
AUDIT_OVERDUE = "🟠 AUDIT OVERDUE (>1 year)"
AUDIT_DUE_SOON = "🟡 AUDIT DUE SOON (>6 months)"
COMPLIANT = "🟢 COMPLIANT"

# Spend-risk quadrant flags; the first has two spaces after the warning sign.
STRATEGIC_PRIORITY = "⚠️  HIGH-SPEND HIGH-RISK — STRATEGIC PRIORITY"
HIGH_RISK_MODERATE_SPEND = "🟠 HIGH RISK — MODERATE SPEND"
HIGH_SPEND_MONITOR = "💰 HIGH SPEND — MONITOR RISK"
ACCEPTABLE = "✅ ACCEPTABLE"

# Country summary band: red from 60, yellow from 40, green below.
BAND_CUTS: tuple[tuple[float, str], ...] = ((60.0, "red"), (40.0, "yellow"))
BAND_DEFAULT = "green"
BAR_CHAR = "█"
BAR_STEP = 5


@dataclass(frozen=True)
class RiskModel:
    """Everything that parameterises scoring and labelling.

    ``decimal_scale`` is the number of decimals of a fixed-point unit when
    fractional measures are summed; digits beyond it are summed apart. Sums and
    means do not depend on row order or partitioning.
    """

    factors: tuple[Factor, ...] = DEFAULT_FACTORS
    tiers: tuple[tuple[float, str], ...] = DEFAULT_TIERS
    low_tier: str = LOW_TIER
    null_tier: str = LOW_TIER
    score_decimals: int = 2
    decimal_scale: int = 4
    extra: dict = field(default_factory=dict, compare=False, hash=False)

    @property
    def total_weight(self) -> int:
        return sum(f.weight for f in self.factors)


DEFAULT_MODEL = RiskModel()
