"""Changes between two score snapshots.

A supplier is the whole key (id, name, country, region), with null equal to
null. Both snapshots go through one aggregation on that key, which treats
nulls as equal and needs a single shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplyrisk import schemas
from supplyrisk.functions.numeric import score_hundredths

KEY = list(schemas.SUPPLIER_KEY)


def score_drift(previous: DataFrame, current: DataFrame) -> DataFrame:
    """Score and tier of every supplier of either snapshot, before and after, and the change of its score.

    The change is null where either score is missing. Swapping the snapshots
    swaps the columns and turns the sign.
    """
    nothing = {"score": F.lit(None).cast("double"), "tier": F.lit(None).cast("string")}
    values = {"score": F.col("composite_score"), "tier": F.col("risk_tier")}

    def side(df: DataFrame, name: str) -> DataFrame:
        filled = {"previous": nothing, "current": nothing} | {name: values}
        return df.select(*KEY, *[col.alias(f"{when}_{what}") for when, cols in filled.items() for what, col in cols.items()])

    # One row per key and snapshot, so each maximum is that row's value.
    both = side(previous, "previous").unionByName(side(current, "current")).groupBy(*KEY).agg(
        *[F.max(f"{when}_{what}").alias(f"{when}_{what}") for what in values for when in ("previous", "current")]
    )
    change = (score_hundredths(F.col("current_score")) - score_hundredths(F.col("previous_score"))).cast("double") / 100
    return both.select(*KEY, "previous_score", "current_score", change.alias("score_change"), "previous_tier", "current_tier")


def tier_changes(previous: DataFrame, current: DataFrame) -> DataFrame:
    """Suppliers of the current snapshot whose tier is new: changed, or without an earlier row."""
    drift = score_drift(previous, current)
    changed = F.col("current_tier").isNotNull() & ~F.col("current_tier").eqNullSafe(F.col("previous_tier"))
    return drift.where(changed).drop("score_change")
