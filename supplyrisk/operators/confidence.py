"""How far a supplier's risk tier can be trusted, given how many records it rests on.

Had chance delivered other records of the same kind, the score would differ. To
tell by how much, a supplier's records are drawn anew, as many as it has, with
replacement, and scored between the factor bounds of the real data. Suppliers of
up to ``DRAWN_ROWS`` records are drawn ``REDRAWS`` times, which leaves a standard
error below 0.008 in each probability. Above that, a score of redrawn records is
close to normally distributed around the real one; its spread follows from how
much each record moves the score, which needs one aggregation, however many
records there are. The normal form is less exact for a factor that only a few of
those many records report.
"""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplyrisk.functions.labels import sql_text
from supplyrisk.model import DEFAULT_MODEL, Factor, RiskModel
from supplyrisk.operators import partials as P
from supplyrisk.operators import scoring as S
from supplyrisk.operators.joins import DEFAULT_ROWS_PER_SPLIT, skew_safe_join

DRAWN_ROWS = 256
REDRAWS = 4000
TIER_COLUMNS = ["p_critical", "p_high", "p_medium", "p_low"]

Bounds = dict[str, tuple[float, float]]


def varying_factors(wide: DataFrame, model: RiskModel = DEFAULT_MODEL) -> tuple[Bounds, float]:
    """Bounds of every factor that differs between suppliers, and the points that the others give to all."""
    row = wide.agg(*[F.expr(f"{how}({f.factor}) AS {how}_{f.factor}") for f in model.factors for how in ("min", "max")]).first()
    bounds, fixed = {}, 0.0
    for f in model.factors:
        low, high = row[f"min_{f.factor}"], row[f"max_{f.factor}"]
        if low is None or low != high:
            bounds[f.factor] = (float("nan"), float("nan")) if low is None else (float(low), float(high))
        else:
            fixed += 50 * f.weight / 100
    return bounds, fixed


def redrawn_tiers(values: np.ndarray, factors: list[Factor], bounds: Bounds, fixed: float, seed: int, model: RiskModel) -> np.ndarray | None:
    """Share of redraws per tier of one supplier's ``values``, a row per record and a column per factor; None if all rows are equal."""
    known = np.isfinite(values)
    values = np.where(known, values, 0.0)
    if (values == values[0]).all() and (known == known[0]).all():
        return None
    n = len(values)
    drawn = np.random.default_rng(seed).integers(0, n, (REDRAWS, n)) + np.arange(REDRAWS)[:, None] * n
    times = np.bincount(drawn.ravel(), minlength=REDRAWS * n).reshape(REDRAWS, n).astype(float)
    sums, counts = times @ values, times @ known.astype(float)
    score = np.full(REDRAWS, fixed)
    for i, f in enumerate(factors):
        low, high = bounds[f.factor]
        with np.errstate(invalid="ignore", divide="ignore"):
            factor = sums[:, i] / counts[:, i] if f.kind == "mean" else np.where(counts[:, i] > 0, sums[:, i], np.nan)
            scaled = (factor - low) / (high - low) * 100
        score += (100 - scaled if f.invert else scaled) * f.weight / 100
    score = np.round(score, model.score_decimals)
    tier = np.full(REDRAWS, len(model.tiers))  # the lowest tier, also for scores that are not defined
    for i, (cut, _) in reversed(list(enumerate(model.tiers))):
        tier[score >= cut] = i
    return np.bincount(tier, minlength=len(model.tiers) + 1) / REDRAWS


def _below(distance: str) -> str:
    """SQL for the normal distribution function, to within 0.0002."""
    return f"1 / (1 + exp(-(1.5976D * ({distance}) + 0.070566D * power({distance}, 3))))"


def _moved_score(f: Factor, bounds: Bounds) -> str:
    """SQL for how much one record's value of a factor moves the score, times the number of records."""
    low, high = bounds[f.factor]
    slope = f"{(-1 if f.invert else 1) * f.weight / (high - low)!r}D"
    value = P.finite_sql(f"CAST({f.source} AS DOUBLE)")
    if f.kind == "mean":
        return f"coalesce({slope} * ({value} - {f.factor}) * total_materials / nullif({P.count_of(f.source)}, 0), 0D)"
    return f"coalesce({slope} * (coalesce({value}, 0D) * total_materials - {f.factor}), 0D)"


def tier_confidence(
    records: DataFrame, wide: DataFrame, model: RiskModel = DEFAULT_MODEL, drawn_rows: int = DRAWN_ROWS,
    rows_per_split: int = DEFAULT_ROWS_PER_SPLIT,
) -> DataFrame:
    """The score rows with the probability of each tier if the supplier's records were drawn anew.

    ``wide`` holds the scored suppliers with their partials. A redraw without
    any value of a factor has no score and counts as the lowest tier. A supplier
    whose records are all alike keeps its tier for certain.
    """
    bounds, fixed = varying_factors(wide, model)
    factors = [f for f in model.factors if f.factor in bounds]
    usable = [f for f in factors if bounds[f.factor][0] == bounds[f.factor][0]]
    sources = [f.source for f in factors]
    counts = [P.count_of(s) for s in sources]
    known = wide.select("supplier_id", "total_materials", "composite_score", *[f.factor for f in factors], *counts).dropDuplicates(["supplier_id"])
    few, many = f"total_materials <= {drawn_rows}", f"total_materials > {drawn_rows}"

    def drawn(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        values = rows[sources].to_numpy(dtype=float, na_value=np.nan)
        values = values[np.lexsort(values.T)] if sources else values  # so that a rerun draws the same
        shares = redrawn_tiers(values, factors, bounds, fixed, zlib.crc32(key[0].encode()), model) if sources else None
        return pd.DataFrame({"supplier_id": [key[0]], "shares": [shares]})

    measured = records.select("supplier_id", *sources)
    sizes = known.select("supplier_id", F.col("total_materials").alias("__rows"))
    join = lambda side: skew_safe_join(measured, side, "supplier_id", rows_per_split=rows_per_split, key_rows=sizes, spread_copies=True)
    of_few = join(known.where(few).select("supplier_id")).groupBy("supplier_id").applyInPandas(drawn, "supplier_id string, shares array<double>")

    moved = " + ".join([_moved_score(f, bounds) for f in usable] or ["0D"])
    spread = join(known.where(many)).groupBy("supplier_id").agg(F.expr(f"sqrt(avg(power({moved}, 2)) / count(*)) AS spread"))
    all_there = " * ".join([f"(1 - power(1 - {c} / total_materials, total_materials))" for c in counts] or ["1D"])
    half_step = 0.5 / 10**model.score_decimals
    reached = [_below(f"(composite_score - {cut - half_step!r}D) / spread") for cut, _ in model.tiers]
    above = ["0D", *[f"coalesce({r}, 0D) * {all_there}" for r in reached], "1D"]
    shares = ", ".join(f"{upper} - {lower}" for lower, upper in zip(above, above[1:]))
    of_many = known.where(many).join(spread, "supplier_id").selectExpr("supplier_id", f"CASE WHEN spread > 1e-9D THEN array({shares}) END AS shares")

    labels = [label for _, label in model.tiers] + [model.low_tier]
    own = "array(" + ", ".join(f"CAST(risk_tier = {sql_text(label)} AS DOUBLE)" for label in labels) + ")"
    found = of_few.unionByName(of_many)
    return wide.join(found, "supplier_id", "left").withColumn("shares", F.expr(f"coalesce(shares, {own})")).select(
        *S.KEY, "composite_score", "risk_tier", F.col("total_materials").alias("record_count"),
        *[F.col("shares")[i].alias(name) for i, name in enumerate(TIER_COLUMNS)],
    )
