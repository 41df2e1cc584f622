"""Does the risk score foretell trouble? Scores of a past date against what suppliers did afterwards."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from supplyrisk.model import DEFAULT_MODEL, RiskModel
from supplyrisk.operators import partials as P
from supplyrisk.operators.history import score_history
from supplyrisk.operators.joins import with_position
from supplyrisk.plans.workspace import ensure_checkpoint_dir

OUTCOMES = ("disruption_incidents", "lead_time_days", "on_time_delivery_pct", "quality_reject_pct")


def later_outcomes(suppliers: DataFrame, records: DataFrame, cutoff: dt.date | str, model: RiskModel = DEFAULT_MODEL) -> DataFrame:
    """Per measure and supplier id scored as of ``cutoff``: its score and tier then, and the measure's mean since."""
    past = score_history(suppliers, records, [cutoff], model).where("composite_score IS NOT NULL")
    scored = past.select("supplier_id", "composite_score", "risk_tier").distinct()  # versions of an id score alike
    since = P.record_partials(records.where(F.col("record_date") > F.lit(str(cutoff)).cast("date")), ["supplier_id"], model)
    means = F.explode(F.array(*[F.struct(F.lit(m).alias("measure"), P.mean_of(m, model).alias("outcome")) for m in OUTCOMES]))
    return since.select("supplier_id", means.alias("m")).select("supplier_id", "m.*").where("outcome IS NOT NULL").join(scored, "supplier_id")


def _mean_ranks(judged: DataFrame, value: str) -> DataFrame:
    """Per measure and value the mean position of its suppliers; positions run on over the measures, which no correlation notices."""
    placed = with_position(judged.select("measure", value, "supplier_id"), [F.col("measure"), F.col(value), F.col("supplier_id")])
    return placed.groupBy("measure", value).agg(F.expr("(min(position) + max(position)) / 2D").alias(f"{value}_rank"))


def backtest(suppliers: DataFrame, records: DataFrame, cutoff: dt.date | str, model: RiskModel = DEFAULT_MODEL) -> DataFrame:
    """Per measure: Spearman's correlation of score and later outcome, and the mean outcome of each tier.

    Suppliers that share score and outcome count as one weighted row, and ranks
    come from range partitions, so no task sees all suppliers.
    """
    ensure_checkpoint_dir(records.sparkSession)
    judged = later_outcomes(suppliers, records, cutoff, model).checkpoint(eager=True)
    cells = judged.groupBy("measure", "composite_score", "outcome").agg(F.count(F.lit(1)).alias("n"))
    ranked = cells.join(_mean_ranks(judged, "outcome"), ["measure", "outcome"]).join(
        _mean_ranks(judged, "composite_score"), ["measure", "composite_score"]
    )
    centre = ranked.groupBy("measure").agg(*[F.expr(f"sum(n * {c}_rank) / sum(n) AS {c}_mean") for c in ("outcome", "composite_score")])
    x, y = "(outcome_rank - outcome_mean)", "(composite_score_rank - composite_score_mean)"
    correlation = f"sum(n * {x} * {y}) / sqrt(sum(n * {x} * {x}) * sum(n * {y} * {y}))"
    varied = "min(outcome) < max(outcome) AND min(composite_score) < max(composite_score)"
    correlations = ranked.join(F.broadcast(centre), "measure").groupBy("measure").agg(  # one row per measure
        F.expr(f"CASE WHEN {varied} THEN {correlation} END").alias("rank_correlation")
    )

    def mean_in(tier: str) -> Column:
        return F.avg(F.when(F.col("risk_tier") == tier, F.col("outcome")))

    labels = [*[label for _, label in model.tiers], model.low_tier]
    names = ["critical_mean", "high_mean", "medium_mean", "low_mean"]
    tiers = judged.groupBy("measure").agg(
        F.count(F.lit(1)).alias("supplier_count"), *[mean_in(t).alias(n) for t, n in zip(labels, names, strict=True)]
    )
    measures = records.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, OUTCOMES))).alias("measure"))
    return measures.join(tiers, "measure", "left").join(correlations, "measure", "left").select(
        "measure", F.coalesce("supplier_count", F.lit(0).cast("long")).alias("supplier_count"), "rank_correlation", *names
    )
