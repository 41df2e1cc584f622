"""Which spend to move from high-risk suppliers to less risky ones of the same material.

Receivers take only a limited amount over all their materials, and the riskiest
suppliers' spend comes first. The plan is found in rounds of offers. In each,
the unplaced spend of a material, riskiest supplier first, is laid beside the
amounts that its receivers could take, those with room first; where the two lines
overlap lies an offer. Receivers stand in another order for every material, so
that offers spread over them and few rounds are needed. Every receiver then keeps the riskiest spend it was
offered so far, up to its limit, and what it gives back is offered elsewhere in
the next round. Only the ends of the lines are compared, never all suppliers of
a material with each other. A receiver that is full only ever exchanges spend
for riskier spend, so the rounds come to an end; they stop when no offer is left
that a receiver would prefer to what it holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from supplyrisk.model import DEFAULT_MODEL, RiskModel
from supplyrisk.operators import analytics as A
from supplyrisk.operators import partials as P
from supplyrisk.operators.joins import DEFAULT_ROWS_PER_SPLIT
from supplyrisk.operators.sourcing import scored_pairs
from supplyrisk.plans.workspace import ensure_checkpoint_dir

MOVE = ["material", "giver", "from_score", "receiver", "to_score", "limit"]


def _cents(amount: str) -> str:
    """SQL for an amount in whole cents, rounded down; missing and negative amounts are 0."""
    return f"CAST(floor(round(greatest(coalesce({amount}, 0D), 0D) * 100, 3)) AS BIGINT)"


def _offers(give: DataFrame, take: DataFrame, held: DataFrame) -> DataFrame:
    """Unplaced spend matched with receivers that have room or hold less risky spend."""
    placed = held.groupBy("material", "giver").agg(F.sum("amount").alias("placed"))
    unplaced = give.join(placed, ["material", "giver"], "left").withColumn("open", F.expr("cents - coalesce(placed, 0)")).where("open > 0")
    filled = held.groupBy("receiver").agg(F.sum("amount").alias("used"), F.min("from_score").alias("lowest"))
    # ``floor`` is the score to surpass at a full receiver.
    wanting = unplaced.groupBy("material").agg(F.max("from_score").alias("highest"))
    able = take.join(wanting, "material").join(filled, "receiver", "left").selectExpr(
        "*", "CASE WHEN used >= limit THEN lowest END AS floor", "CASE WHEN used < limit THEN limit - used ELSE limit END AS width"
    ).where("floor IS NULL OR floor < highest")
    riskiest = Window.partitionBy("material").orderBy(F.desc("from_score"), "giver")
    readiest = Window.partitionBy("material").orderBy(F.asc_nulls_first("floor"), F.xxhash64("material", "receiver"), "receiver")
    ends = unplaced.select("material", F.sum("open").over(riskiest).alias("end"), F.struct("giver", "from_score").alias("from")).unionByName(
        able.select("material", F.sum("width").over(readiest).alias("end"), F.struct("receiver", "to_score", "limit", "floor").alias("to")),
        allowMissingColumns=True,
    )
    backwards = Window.partitionBy("material").orderBy(F.desc("end"))
    so_far = backwards.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    pieces = ends.select(
        "material",
        F.last("from", ignorenulls=True).over(so_far).alias("from"),
        F.last("to", ignorenulls=True).over(so_far).alias("to"),
        (F.col("end") - F.lead("end", 1, 0).over(backwards)).alias("amount"),
    )
    wanted = "amount > 0 AND from IS NOT NULL AND to IS NOT NULL AND (to.floor IS NULL OR from.from_score > to.floor)"
    return pieces.where(wanted).select("material", "from.*", "to.*", "amount").select(*MOVE, "amount")


def _kept(moves: DataFrame) -> DataFrame:
    """The riskiest spend offered to each receiver, up to its limit."""
    order = Window.partitionBy("receiver").orderBy(F.desc("from_score"), "giver", "material")
    merged = moves.groupBy(*MOVE).agg(F.sum("amount").alias("amount")).withColumn("end", F.sum("amount").over(order))
    return merged.select(*MOVE, F.expr("least(amount, limit - (end - amount)) AS amount")).where("amount > 0")


def spend_shift_plan(
    records: DataFrame, scores: DataFrame, per_supplier: DataFrame, min_score: float = 40, growth: float = 0.2,
    model: RiskModel = DEFAULT_MODEL, rows_per_split: int = DEFAULT_ROWS_PER_SPLIT,
) -> DataFrame:
    """Amounts to move from suppliers scoring ``min_score`` or more to others of the same material.

    A receiver takes at most ``growth`` times its present total spend, over all
    materials together. Spend stays with a supplier only where every receiver of
    the material is full with spend of suppliers that score no less. Suppliers
    without a score take no part. ``per_supplier`` holds the partials of the records
    per supplier id.
    """
    ensure_checkpoint_dir(records.sparkSession)
    pairs = scored_pairs(records, scores, model, rows_per_split, per_supplier).where("composite_score IS NOT NULL").checkpoint()
    give = pairs.where(F.col("composite_score") >= min_score).selectExpr(
        "material", "supplier_id AS giver", "composite_score AS from_score", f"{_cents(P.total_sql(A.SPEND, model))} AS cents"
    ).where("cents > 0")
    limits = per_supplier.selectExpr("supplier_id", f"{_cents(f'{P.total_sql(A.SPEND, model)} * {growth}D')} AS limit").where("limit > 0")
    others = pairs.where(F.col("composite_score") < min_score).join(give, "material", "left_semi")
    take = others.select("material", "supplier_id", "composite_score").join(limits, "supplier_id").selectExpr(
        "material", "supplier_id AS receiver", "composite_score AS to_score", "limit"
    ).checkpoint()
    held = give.join(take, "material").withColumn("amount", F.col("cents")).select(*MOVE, "amount").limit(0)
    while not (offers := _offers(give, take, held).checkpoint()).isEmpty():
        held = _kept(held.unionByName(offers)).checkpoint()
    return held.select(
        F.col("giver").alias("from_supplier_id"), F.col("receiver").alias("to_supplier_id"), "material", "from_score", "to_score",
        (F.col("amount") / 100).alias("moved_usd"),
    )
