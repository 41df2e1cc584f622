"""The present state of supply: of every supplier id and material, the latest record.

Which record is latest does not depend on the order of rows or loads, so feeds
can arrive late or twice. The choice is one maximum per pair, which every task
takes over its own rows before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplyrisk import schemas
from supplyrisk.model import DEFAULT_MODEL, RiskModel
from supplyrisk.operators import analytics as A
from supplyrisk.operators import partials as P
from supplyrisk.operators import scoring as S
from supplyrisk.operators.joins import DEFAULT_ROWS_PER_SPLIT, skew_safe_join
from supplyrisk.operators.sourcing import supplier_id_scores
from supplyrisk.sources.tables import conform_records

VALUES = [c for c in schemas.RECORD_COLUMNS if c not in (*A.PAIR_GRAIN, "record_date")]


def current_records(records: DataFrame, feed: DataFrame) -> DataFrame:
    """One whole record per supplier id and material: that of the latest date, a missing date being oldest.

    On one date a feed record beats a stored one, then the highest id or the
    latest arrival wins, then the greatest values, column by column.
    """
    stored = records.select(
        *schemas.RECORD_COLUMNS, F.lit(False).alias("__fed"), "id", F.lit(None).cast("timestamp").alias("ingested_at")
    )
    fed = conform_records(feed, also=["ingested_at"]).withColumns({"__fed": F.lit(True), "id": F.lit(None).cast("long")})
    order = F.struct("record_date", "__fed", "id", "ingested_at", *VALUES)
    usable = stored.unionByName(fed).where("supplier_id IS NOT NULL AND material IS NOT NULL")
    latest = usable.groupBy(*A.PAIR_GRAIN).agg(F.max(order).alias("__latest"))
    return latest.select(*A.PAIR_GRAIN, *[F.col(f"__latest.{c}") for c in (*VALUES, "record_date")])


def with_supplier_scores(
    current: DataFrame, suppliers: DataFrame, model: RiskModel = DEFAULT_MODEL, rows_per_split: int = DEFAULT_ROWS_PER_SPLIT
) -> DataFrame:
    """Rows of known suppliers with the score and tier that these rows themselves give each supplier."""
    per_supplier = P.record_partials(current, ["supplier_id"], model)
    scores = S.risk_scores(S.scored_from_factors(S.factors_from_partials(per_supplier, suppliers, model), model))
    joined = skew_safe_join(current, supplier_id_scores(scores), "supplier_id", rows_per_split=rows_per_split, salt_columns=A.PAIR_GRAIN)
    return S.add_tier(joined.select(*schemas.RECORD_COLUMNS, "composite_score"), model)
