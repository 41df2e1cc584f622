"""One spelling per supplier id, material and compliance status, and one row per delivered record.

Two texts match when they are equal without outer spaces and in lower case.
Replacements are worked out on distinct spellings, of which there are far fewer
than records, so that the records themselves stay where they are when these are looked up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from supplyrisk import schemas
from supplyrisk.operators.joins import DEFAULT_ROWS_PER_SPLIT, dimension_join
from supplyrisk.plans.workspace import ensure_checkpoint_dir

STATUSES = ("FDA", "EMA", "Both", "None")


def folded(text: Column) -> Column:
    """What two matching spellings have in common."""
    return F.lower(F.trim(text))


def supplier_replacements(used: DataFrame, suppliers: DataFrame) -> DataFrame:
    """For each used id unknown to the dimension, the only known id that matches it (``supplier_id``, ``__id``)."""
    known = suppliers.select("supplier_id").where("supplier_id IS NOT NULL").distinct()
    unknown = used.where("supplier_id IS NOT NULL").select("supplier_id").distinct().join(known, "supplier_id", "left_anti")
    matches = known.groupBy(folded(F.col("supplier_id")).alias("__fold")).agg(
        F.count(F.lit(1)).alias("__n"), F.min("supplier_id").alias("__id")
    ).where("__n = 1")
    return unknown.withColumn("__fold", folded(F.col("supplier_id"))).join(matches, "__fold").select("supplier_id", "__id")


def material_replacements(used: DataFrame) -> DataFrame:
    """For each spelling of a material, the one that most rows have (``material``, ``__material``), where it differs.

    ``used`` holds a row count ``__rows`` per stored spelling. Outer spaces do
    not make a spelling of its own. Ties go to the smallest text.
    """
    trimmed = used.where("material IS NOT NULL").groupBy(F.trim("material").alias("__spelling")).agg(F.sum("__rows").alias("__rows"))
    best = Window.partitionBy(F.lower("__spelling")).orderBy(F.desc("__rows"), "__spelling")
    winners = trimmed.withColumn("__place", F.row_number().over(best)).where("__place = 1").select(
        F.lower("__spelling").alias("__fold"), F.col("__spelling").alias("__material")
    )
    stored = used.where("material IS NOT NULL").select("material").distinct().withColumn("__fold", folded(F.col("material")))
    return stored.join(winners, "__fold").where("material != __material").select("material", "__material")


def repaired_records(suppliers: DataFrame, records: DataFrame, rows_per_split: int = DEFAULT_ROWS_PER_SPLIT) -> DataFrame:
    """Each record id once, with unified supplier id, material and compliance status.

    Missing values stay missing; texts that match nothing stay as they are.
    Repairing the result again changes nothing.
    """
    ensure_checkpoint_dir(records.sparkSession)
    once = records.select(*schemas.STORED_RECORDS.fieldNames()).dropDuplicates(["id"])
    used = once.groupBy("supplier_id", "material").agg(F.count(F.lit(1)).alias("__rows")).checkpoint(eager=True)
    per = lambda key: used.groupBy(key).agg(F.sum("__rows").alias("__rows"))
    repaired = once
    for key, replacements in (("supplier_id", supplier_replacements(used, suppliers)), ("material", material_replacements(used))):
        repaired = dimension_join(repaired, replacements.checkpoint(), key, "left", rows_per_split, salt_columns=["id"], key_rows=per(key))
    status = folded(F.col("regulatory_compliance"))
    unified = F.coalesce(*[F.when(status == s.lower(), F.lit(s)) for s in STATUSES], F.col("regulatory_compliance"))
    return repaired.withColumns(
        {
            "supplier_id": F.coalesce("__id", "supplier_id"),
            "material": F.coalesce("__material", "material"),
            "regulatory_compliance": unified,
        }
    ).select(*schemas.STORED_RECORDS.fieldNames())
