"""Mergeable per-group partial aggregates of the record measures.

Every per-supplier figure the library reports is a sum or a count, or a mean
built from a sum and a count. Aggregating records to these partials at some
grain (supplier, supplier and material, ...) and merging partials to a coarser
grain gives exactly the figures an aggregation of the raw rows gives, because
integer sums are associative. Batch queries aggregate once at the grain they
need; streaming queries keep the same partials in Spark's state store and
finalize them after every trigger.

Whole-number measures are summed as longs. Fractional measures are summed in
fixed point as two long parts (see ``functions.numeric``), which keeps the
aggregation in whole-stage generated code instead of decimal objects; a third
long sums what lies beyond the decimals kept there, so no stored digit is lost.

Catalyst drops partial columns that a query never reads, together with the
record columns behind them, so building the full set costs nothing extra.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from supplyrisk.functions import numeric as N
from supplyrisk.model import DEFAULT_MODEL, RiskModel

# Whole-number measures, summed as longs.
INTEGER_MEASURES = (
    "sole_source",
    "geopolitical_risk_score",
    "lead_time_days",
    "last_audit_days_ago",
    "disruption_incidents",
)
# Fractional measures, summed in fixed point.
FRACTIONAL_MEASURES = ("annual_spend_usd", "on_time_delivery_pct", "quality_reject_pct")

# Digits beyond the fixed-point decimals are summed in units of 10^-12. Doubles
# of 2^38 and more have no such digits.
REST_DECIMALS = 12
REST_BELOW = float(1 << 38)

ROWS = "n_rows"
SOLE_ROWS = "n_sole"


def sum_of(measure: str) -> str:
    return f"sum_{measure}"


def high_of(measure: str) -> str:
    return f"hi_{measure}"


def low_of(measure: str) -> str:
    return f"lo_{measure}"


def rest_of(measure: str) -> str:
    return f"rest_{measure}"


def count_of(measure: str) -> str:
    return f"n_{measure}"


def sum_columns(measure: str) -> list[str]:
    """The partial columns holding a measure's sum."""
    if measure in FRACTIONAL_MEASURES:
        return [high_of(measure), low_of(measure), rest_of(measure)]
    return [sum_of(measure)]


def measure_columns(measure: str) -> list[str]:
    """The partial columns holding a measure's sum and non-null count."""
    return [*sum_columns(measure), count_of(measure)]


def partial_columns() -> list[str]:
    cols = [ROWS, SOLE_ROWS]
    for m in INTEGER_MEASURES + FRACTIONAL_MEASURES:
        cols += measure_columns(m)
    return cols


def _q(name: str) -> str:
    return f"`{name}`"


def finite_sql(value: str) -> str:
    """SQL for a double that is null where it is NaN or infinite."""
    return f"CASE WHEN abs({value}) < double('Infinity') THEN {value} END"


def fixed_sum_sql(value: str, name: str, model: RiskModel = DEFAULT_MODEL) -> list[str]:
    """SQL aggregates summing a double expression in fixed point into ``hi_``, ``lo_`` and ``rest_<name>``.

    Whole units are split as doubles, where dividing by a power of two is exact.
    A value with no more decimals than a unit equals its units divided back, so
    its rest is exactly 0.
    """
    scale = f"{float(10**model.decimal_scale)!r}D"
    units = f"rint({finite_sql(value)} * {scale})"
    rest = f"rint(({value} - {units} / {scale}) * {float(10**REST_DECIMALS)!r}D)"
    step = f"{float(1 << N.LOW_BITS)!r}D"
    high = f"floor({units} / {step})"
    return [
        f"sum(CAST({high} AS BIGINT)) AS {_q(high_of(name))}",
        f"sum(CAST({units} - {high} * {step} AS BIGINT)) AS {_q(low_of(name))}",
        f"sum(CASE WHEN abs({value}) < {REST_BELOW!r}D THEN CAST({rest} AS BIGINT) ELSE 0L END) AS {_q(rest_of(name))}",
    ]


def fixed_sum_aggregates(column: str, name: str, model: RiskModel = DEFAULT_MODEL) -> list[Column]:
    """Aggregates summing a double column in fixed point into ``hi_``, ``lo_`` and ``rest_<name>``."""
    return [F.expr(e) for e in fixed_sum_sql(_q(column), name, model)]


def units_total_sql(name: str) -> str:
    return (
        f"(CAST({_q(high_of(name))} AS DECIMAL(38,0)) * {1 << N.LOW_BITS}"
        f" + CAST({_q(low_of(name))} AS DECIMAL(38,0)))"
    )


def units_value_sql(name: str, model: RiskModel = DEFAULT_MODEL) -> str:
    """SQL for the decimal total of the whole units, without the digits beyond them."""
    return f"(CAST({units_total_sql(name)} AS DECIMAL(30,0)) / {10**model.decimal_scale})"


def fixed_sum(name: str, model: RiskModel = DEFAULT_MODEL) -> Column:
    """Decimal total of a fixed-point sum, to six decimals; null when all values were null."""
    rest = f"CAST(CAST({_q(rest_of(name))} AS DECIMAL(28,0)) / {10**REST_DECIMALS} AS DECIMAL(20,6))"
    return F.expr(f"({units_value_sql(name, model)} + {rest})")


def partial_aggregates(model: RiskModel = DEFAULT_MODEL) -> list[Column]:
    """Aggregate expressions that turn record rows into partials."""
    aggs = [f"count(1) AS {ROWS}", f"count_if(sole_source = 1) AS {SOLE_ROWS}"]
    for m in INTEGER_MEASURES:
        aggs += [f"sum(CAST({_q(m)} AS BIGINT)) AS {sum_of(m)}", f"count({_q(m)}) AS {count_of(m)}"]
    for m in FRACTIONAL_MEASURES:
        aggs += fixed_sum_sql(_q(m), m, model)
        aggs.append(f"count({finite_sql(_q(m))}) AS {count_of(m)}")
    return [F.expr(a) for a in aggs]


def merge_aggregates(columns: Sequence[str] | None = None) -> list[Column]:
    """Aggregate expressions that merge partials into coarser partials."""
    parts = {c for m in FRACTIONAL_MEASURES for c in sum_columns(m)}
    wide = lambda c: f"CAST({_q(c)} AS DECIMAL(28,0))" if c in parts else _q(c)
    return [F.expr(f"sum({wide(c)}) AS {_q(c)}") for c in (columns or partial_columns())]


def record_partials(records: DataFrame, by: Sequence[str], model: RiskModel = DEFAULT_MODEL) -> DataFrame:
    """Partials of ``records`` per group of ``by``; map-side partial aggregation absorbs hot keys."""
    return records.groupBy(*by).agg(*partial_aggregates(model))


def merge_partials(partials: DataFrame, by: Sequence[str]) -> DataFrame:
    """Partials merged to the coarser grain ``by``."""
    present = [c for c in partial_columns() if c in partials.columns]
    return partials.groupBy(*by).agg(*merge_aggregates(present))


def mean_sql(measure: str, model: RiskModel = DEFAULT_MODEL) -> str:
    """SQL for the exact mean of a measure over its non-null values, from partial columns."""
    count = _q(count_of(measure))
    if measure in FRACTIONAL_MEASURES:
        denominator = f"CAST({count} * {10**model.decimal_scale} AS DECIMAL(20,0))"
        rest = f"try_divide(CAST({_q(rest_of(measure))} AS DECIMAL(20,0)), CAST({count} AS DECIMAL(20,0)))"
        return (
            f"(CAST(try_divide(CAST({units_total_sql(measure)} AS DECIMAL(20,0)), {denominator}) AS DOUBLE)"
            f" + CAST({rest} AS DOUBLE) / {float(10**REST_DECIMALS)!r}D)"
        )
    return f"try_divide(CAST({_q(sum_of(measure))} AS DOUBLE), CAST({count} AS DOUBLE))"


def total_sql(measure: str, model: RiskModel = DEFAULT_MODEL) -> str:
    """SQL for the sum of a measure as double (fractional) or long; null when all values are null."""
    if measure in FRACTIONAL_MEASURES:
        rest = f"CAST({_q(rest_of(measure))} AS DOUBLE) / {float(10**REST_DECIMALS)!r}D"
        return f"(CAST({units_value_sql(measure, model)} AS DOUBLE) + {rest})"
    return f"CAST({_q(sum_of(measure))} AS BIGINT)"


def mean_of(measure: str, model: RiskModel = DEFAULT_MODEL) -> Column:
    """Exact mean of a measure over its non-null values, from partial columns."""
    return F.expr(mean_sql(measure, model))


def total_of(measure: str, model: RiskModel = DEFAULT_MODEL) -> Column:
    """Sum of a measure, null when all its values are null, as double or long."""
    return F.expr(total_sql(measure, model))
