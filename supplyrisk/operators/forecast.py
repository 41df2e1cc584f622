"""Lead-time forecasts per supplier from monthly sums and counts.

A forecast is a mean over the supplier's past months in which older months
count less, drawn towards the mean of all suppliers as if a few records of that
mean had been added. How fast months fade and how many records are added is
chosen once for all suppliers, by forecasting the last months before the cutoff
from what lay before them. "Repeat the latest month" is one of the choices.
Records after the cutoff are only ever compared with a finished forecast.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Weight of a month relative to the month after it; 0 keeps only the latest.
FADING = (0.0, 0.5, 0.8, 1.0)
#: Records of the overall mean added to each supplier's own.
ADDED = (0, 1, 3, 10)
CHOICES = [(fading, added) for fading in FADING for added in ADDED]
MONTHS = 3


def monthly_lead_times(records: DataFrame) -> DataFrame:
    """Sum and count of lead times per supplier id and month; rows without id, date or lead time are left out."""
    return records.where("supplier_id IS NOT NULL AND record_date IS NOT NULL AND lead_time_days IS NOT NULL").groupBy(
        "supplier_id", F.trunc("record_date", "month").alias("month")
    ).agg(F.sum(F.col("lead_time_days").cast("long")).alias("days"), F.count(F.lit(1)).alias("n"))


def _forecasts(history: DataFrame) -> DataFrame:
    """One forecast per supplier and choice, as an array in the order of ``CHOICES``."""
    latest = F.max("month").over(Window.partitionBy("supplier_id"))
    aged = history.withColumn("__age", F.months_between(latest, F.col("month")).cast("int"))
    faded = aged.groupBy("supplier_id").agg(
        *[F.sum(F.expr(f"{col} * power({fading}D, __age)")).alias(f"__{col}_{i}")
          for i, fading in enumerate(FADING) for col in ("days", "n")]
    )
    overall = history.agg((F.sum("days") / F.sum("n")).alias("__mean"))

    def blend(fading: float, added: int) -> Column:
        i = FADING.index(fading)
        return (F.col(f"__days_{i}") + F.col("__mean") * added) / (F.col(f"__n_{i}") + added)

    return faded.crossJoin(F.broadcast(overall)).select("supplier_id", F.array(*[blend(*c) for c in CHOICES]).alias("forecasts"))


def _best_choice(monthly: DataFrame, month: dt.date) -> int:
    """Index of the choice with the least mean absolute error over the ``MONTHS`` months up to ``month``.

    Only one row of errors reaches the driver. Without anything to compare,
    the latest month is repeated.
    """
    start = F.add_months(F.lit(month), 1 - MONTHS)
    held_out = monthly.where(F.col("month") >= start)
    trial = _forecasts(monthly.where(F.col("month") < start)).join(held_out, "supplier_id")
    errors = trial.agg(
        *[F.avg(F.abs(F.col("forecasts")[i] - F.col("days") / F.col("n"))).alias(str(i)) for i in range(len(CHOICES))]
    ).first()
    return min(range(len(CHOICES)), key=lambda i: (errors[i] is None, errors[i] or 0.0, i))


def lead_time_forecast(records: DataFrame, cutoff: dt.date | str) -> DataFrame:
    """Expected and later observed mean lead time of each supplier id for the three months after ``cutoff``'s.

    Every supplier id with a usable record up to the cutoff gets a forecast,
    also with a single record.
    """
    day = dt.date.fromisoformat(str(cutoff))
    month = day.replace(day=1)
    past = monthly_lead_times(records.where(F.col("record_date") <= F.lit(day)))
    chosen = _forecasts(past).select(
        "supplier_id", F.col("forecasts")[_best_choice(past, month)].alias("forecast_lead_time")
    )
    ahead = F.explode(F.array(*[F.add_months(F.lit(month), i + 1) for i in range(MONTHS)]))
    first, end = F.add_months(F.lit(month), 1), F.add_months(F.lit(month), MONTHS + 1)
    later = records.where((F.col("record_date") >= first) & (F.col("record_date") < end))
    actual = monthly_lead_times(later).select(
        "supplier_id", "month", (F.col("days") / F.col("n")).alias("actual_lead_time")
    )
    return chosen.withColumn("month", ahead).join(actual, ["supplier_id", "month"], "left").select(
        "supplier_id", "month", "forecast_lead_time", "actual_lead_time"
    )
