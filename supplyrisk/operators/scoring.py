"""The seven-factor supplier risk score.

Records are aggregated per supplier id first (partial aggregation absorbs a
supplier holding a large share of all rows), then paired with the supplier
dimension. The bounds of all seven factors come from a single one-row
aggregate that is broadcast to every supplier row. Scores are relative: they
depend on all scored suppliers, so filters belong after scoring.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from supplyrisk import schemas
from supplyrisk.functions import labels
from supplyrisk.model import DEFAULT_MODEL, RiskModel
from supplyrisk.operators import partials as P

KEY = list(schemas.SUPPLIER_KEY)

FACTOR_COLUMNS = [
    "avg_sole_source",
    "avg_geo_risk",
    "avg_lead_time",
    "avg_on_time",
    "avg_quality_reject",
    "avg_audit_days",
    "total_disruptions",
    "total_materials",
    "total_spend",
]


def supplier_dimension(suppliers: DataFrame) -> DataFrame:
    """Distinct supplier versions: exact repeats count once, differing versions stay apart."""
    return suppliers.select(*KEY).distinct()


def factors_from_partials(
    per_supplier: DataFrame, suppliers: DataFrame, model: RiskModel = DEFAULT_MODEL, also: Sequence[str] = ()
) -> DataFrame:
    """Supplier factors from partials already merged per supplier id.

    The result keeps the partial columns after the published columns, for
    queries that report further per-supplier figures, and the columns named in
    ``also``.
    """
    joined = per_supplier.join(supplier_dimension(suppliers), "supplier_id")
    factor_cols: list[Column] = []
    for f in model.factors:
        value = P.mean_of(f.source, model) if f.kind == "mean" else P.total_of(f.source)
        factor_cols.append(value.alias(f.factor))
    extras = [c for c in P.partial_columns() if c in per_supplier.columns]
    return joined.select(
        *KEY,
        *factor_cols,
        F.col(P.ROWS).alias("total_materials"),
        P.total_of("annual_spend_usd").alias("total_spend"),
        *extras,
        *also,
    )


def supplier_factors(suppliers: DataFrame, records: DataFrame, model: RiskModel = DEFAULT_MODEL) -> DataFrame:
    """Per supplier: six means, the disruption sum, the record count and the spend sum."""
    per_supplier = P.record_partials(records, ["supplier_id"], model)
    return factors_from_partials(per_supplier, suppliers, model).select(*KEY, *FACTOR_COLUMNS)


def _q(name: str) -> str:
    return f"`{name}`"


def _scaled_sql(value: str, lo: str, hi: str, invert: bool) -> str:
    """SQL scaling ``value`` to 0-100 between the bounds; 50 when they are equal."""
    scaled = f"({value} - {lo}) / ({hi} - {lo}) * 100"
    if invert:
        scaled = f"100 - {scaled}"
    return f"CASE WHEN {hi} = {lo} THEN 50.0D ELSE {scaled} END"


def minmax_normalize(
    df: DataFrame, columns: dict[str, str], invert: tuple[str, ...] = (), by: str | None = None
) -> DataFrame:
    """Scale each source column to 0-100 over all rows, into the named output column.

    With ``by``, a column with few distinct non-null values, rows are scaled
    among those of equal value.

    ``columns`` maps source to output names. Bounds come from one aggregate
    over all rows, broadcast as a single row. A column whose maximum equals its
    minimum gives 50 on every row, null values included; otherwise a null
    value stays null. Columns named in ``invert`` become ``100 - n``.
    """
    bounds = (df.groupBy(by) if by else df).agg(
        *[F.expr(f"min({_q(src)}) AS __min_{i}") for i, src in enumerate(columns)],
        *[F.expr(f"max({_q(src)}) AS __max_{i}") for i, src in enumerate(columns)],
    )
    scaled = [
        F.expr(f"{_scaled_sql(_q(src), f'__min_{i}', f'__max_{i}', src in invert)} AS {_q(name)}")
        for i, (src, name) in enumerate(columns.items())
    ]
    bounded = df.join(F.broadcast(bounds), by) if by else df.crossJoin(F.broadcast(bounds))
    return bounded.select(*[F.col(c) for c in df.columns], *scaled)


def normalize_factors(factors: DataFrame, model: RiskModel = DEFAULT_MODEL, by: str | None = None) -> DataFrame:
    """All supplier factors scaled to 0-100, inverted where higher is safer."""
    mapping = {f.factor: f.norm for f in model.factors}
    invert = tuple(f.factor for f in model.factors if f.invert)
    return minmax_normalize(factors, mapping, invert, by)


def _points_sql(f) -> str:
    """Weighted points of a factor: its scaled value times weight over 100, unrounded."""
    return f"{_q(f.norm)} * {f.weight} / 100"


def _composite_sql(model: RiskModel) -> str:
    """The points added in factor order, then rounded half to even."""
    total = " + ".join(f"({_points_sql(f)})" for f in model.factors)
    scale = float(10**model.score_decimals)
    return f"rint(({total}) * {scale!r}D) / {scale!r}D"


def add_tier(scored: DataFrame, model: RiskModel = DEFAULT_MODEL) -> DataFrame:
    return scored.withColumn("risk_tier", labels.risk_tier(F.col("composite_score"), model))


def as_of_column(as_of: _dt.date | str | None) -> Column:
    return F.current_date() if as_of is None else F.lit(str(as_of)).cast("date")


def scored_from_factors(
    factors: DataFrame, model: RiskModel = DEFAULT_MODEL, as_of=None, by: str | None = None
) -> DataFrame:
    """Factors through scaling, points, composite and tier, with the scoring date, in one projection.

    ``by`` names a column that holds each row's scoring date; suppliers are then
    scored among those of the same date.
    """
    normalized = normalize_factors(factors, model, by)
    composite = _composite_sql(model)
    keep = [F.col(c) for c in factors.columns if c != by]
    return normalized.select(
        *keep,
        *[F.expr(f"{_points_sql(f)} AS {_q(f.points)}") for f in model.factors],
        F.expr(f"{composite} AS composite_score"),
        F.expr(f"{labels.risk_tier_sql(f'({composite})', model)} AS risk_tier"),
        (F.col(by) if by else as_of_column(as_of)).alias("scored_on"),
    )


def scored_suppliers(suppliers: DataFrame, records: DataFrame, model: RiskModel = DEFAULT_MODEL, as_of=None) -> DataFrame:
    """The wide score frame plus the per-supplier partials other queries report from."""
    per_supplier = P.record_partials(records, ["supplier_id"], model)
    return scored_from_factors(factors_from_partials(per_supplier, suppliers, model), model, as_of)


def wide_columns(model: RiskModel = DEFAULT_MODEL) -> list[str]:
    return [*KEY, *FACTOR_COLUMNS, *[f.points for f in model.factors], "composite_score", "risk_tier", "scored_on"]


def score_suppliers(suppliers: DataFrame, records: DataFrame, model: RiskModel = DEFAULT_MODEL, as_of=None) -> DataFrame:
    """One wide row per scored supplier: factors, points, composite score, tier and date."""
    return scored_suppliers(suppliers, records, model, as_of).select(*wide_columns(model))


def normalized_factors(suppliers: DataFrame, records: DataFrame, model: RiskModel = DEFAULT_MODEL) -> DataFrame:
    """The seven factors of every scored supplier scaled to 0-100."""
    factors = supplier_factors(suppliers, records, model)
    return normalize_factors(factors, model).select(*KEY, *[f.norm for f in model.factors])


def weighted_factor_scores(suppliers: DataFrame, records: DataFrame, model: RiskModel = DEFAULT_MODEL) -> DataFrame:
    normalized = normalize_factors(supplier_factors(suppliers, records, model), model)
    return normalized.select(*KEY, *[F.expr(f"{_points_sql(f)} AS {_q(f.points)}") for f in model.factors])


def composite_scores(suppliers: DataFrame, records: DataFrame, model: RiskModel = DEFAULT_MODEL) -> DataFrame:
    normalized = normalize_factors(supplier_factors(suppliers, records, model), model)
    return normalized.select(*KEY, F.expr(f"{_composite_sql(model)} AS composite_score"))


def risk_tiers(suppliers: DataFrame, records: DataFrame, model: RiskModel = DEFAULT_MODEL) -> DataFrame:
    return add_tier(composite_scores(suppliers, records, model), model)


def risk_scores(wide: DataFrame) -> DataFrame:
    """The seven published score columns."""
    return wide.select(*schemas.RISK_SCORE_COLUMNS)


def null_score_suppliers(wide: DataFrame, model: RiskModel = DEFAULT_MODEL) -> DataFrame:
    """Scored suppliers whose composite is undefined, naming the points columns that are null."""
    missing = F.filter(
        F.array(*[F.when(F.col(f.points).isNull(), F.lit(f.points)) for f in model.factors]),
        lambda x: x.isNotNull(),
    )
    return wide.filter(F.col("composite_score").isNull()).select(
        *KEY, missing.alias("missing_factors"), "risk_tier"
    )
