"""Score snapshots of past dates, rebuilt from the dated records in one pass.

Each record first counts on the earliest snapshot date on or after its own
date. Partials per supplier and such a date are small; running sums over a
supplier's dates, carried forward to dates without new records, give its
partials as of every date. Each date then has factor bounds of its own.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from supplyrisk import schemas
from supplyrisk.model import DEFAULT_MODEL, RiskModel
from supplyrisk.operators import partials as P
from supplyrisk.operators import scoring as S

HISTORY_COLUMNS = ["scored_on", *schemas.SUPPLIER_KEY, "composite_score", "risk_tier"]
HISTORY = StructType([schemas.RISK_SCORES[c] for c in HISTORY_COLUMNS])


def partials_as_of(records: DataFrame, dates: Sequence[dt.date | str], model: RiskModel = DEFAULT_MODEL) -> DataFrame:
    """Partials per supplier id and snapshot date over the records dated on or before that date.

    A supplier id has a row from the first date that it has a record for.
    Records without a date count on none.
    """
    ordered = sorted({str(d) for d in dates})
    listed = "array(" + ", ".join(f"DATE'{d}'" for d in ordered) + ")"
    first = F.expr(f"filter({listed}, d -> d >= record_date)[0]")
    dated = records.where(F.col("record_date") <= F.lit(ordered[-1]).cast("date"))
    per_period = P.record_partials(dated.withColumn("scored_on", first), ["supplier_id", "scored_on"], model)
    # At most one row per snapshot date in a window, however many records a supplier has.
    by_date = Window.partitionBy("supplier_id").orderBy("scored_on")
    so_far = by_date.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    columns = P.partial_columns()
    running = per_period.select(
        "supplier_id", "scored_on", F.lead("scored_on").over(by_date).alias("__next"),
        *[F.sum(c).over(so_far).alias(c) for c in columns],
    )
    until_next = F.expr(f"filter({listed}, d -> d >= scored_on AND (__next IS NULL OR d < __next))")
    return running.select("supplier_id", F.explode(until_next).alias("scored_on"), *columns)


def score_history(
    suppliers: DataFrame, records: DataFrame, dates: Sequence[dt.date | str], model: RiskModel = DEFAULT_MODEL
) -> DataFrame:
    """Every supplier's score and tier as of each date, relative to the suppliers scored on that date."""
    per_date = partials_as_of(records, dates, model)
    factors = S.factors_from_partials(per_date, suppliers, model, also=["scored_on"])
    return S.scored_from_factors(factors, model, by="scored_on").select(*HISTORY_COLUMNS)
