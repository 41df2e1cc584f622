"""Dependence on companies: supplier ids of one company joined, and what only that company supplies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplyrisk.model import DEFAULT_MODEL, RiskModel
from supplyrisk.operators import analytics as A
from supplyrisk.operators import partials as P
from supplyrisk.operators.components import component_labels
from supplyrisk.operators.joins import DEFAULT_ROWS_PER_SPLIT, skew_safe_join
from supplyrisk.operators.repair import folded
from supplyrisk.operators.sourcing import supplier_id_scores


def company_ids(suppliers: DataFrame) -> DataFrame:
    """``supplier_id`` and ``company_id``, the lowest id linked to it by equal names and countries, directly or through others.

    Outer spaces and case do not matter; a missing name or country links nothing.
    """
    named = suppliers.select("supplier_id", folded(F.col("supplier_name")).alias("name"), folded(F.col("country")).alias("country"))
    named = named.where("name IS NOT NULL AND country IS NOT NULL").distinct()
    lowest = named.groupBy("name", "country").agg(F.min("supplier_id").alias("u"))
    links = component_labels(named.join(lowest, ["name", "country"]).select("u", F.col("supplier_id").alias("v")))
    ids = suppliers.select("supplier_id").distinct()
    found = ids.join(links, F.col("supplier_id") == F.col("id"), "left")
    return found.select("supplier_id", F.coalesce("component", "supplier_id").alias("company_id"))


def company_dependency(
    suppliers: DataFrame, records: DataFrame, scores: DataFrame, model: RiskModel = DEFAULT_MODEL,
    rows_per_split: int = DEFAULT_ROWS_PER_SPLIT, per_supplier: DataFrame | None = None,
) -> DataFrame:
    """Per company: its supplier ids, spend, highest score and materials.

    ``hidden_sole_materials`` have several supplier ids, all of one company.
    """
    companies = company_ids(suppliers)
    pairs = P.record_partials(records, A.PAIR_GRAIN, model).select(*A.PAIR_GRAIN, *P.sum_columns(A.SPEND))
    owned = skew_safe_join(pairs, companies, "supplier_id", rows_per_split=rows_per_split, salt_columns=A.PAIR_GRAIN,
                           key_rows=A.supplier_rows(per_supplier))
    supplied = owned.groupBy("company_id", "material").agg(F.count(F.lit(1)).alias("__ids"), *A.spend_sums())
    totals = supplied.groupBy("company_id").agg(F.count("material").alias("material_count"), *A.spend_sums())
    sole = (
        supplied.where("material IS NOT NULL")
        .groupBy("material")
        .agg(F.count(F.lit(1)).alias("__companies"), F.min("company_id").alias("company_id"), F.min("__ids").alias("__ids"))
        .where("__companies = 1")
        .groupBy("company_id")
        .agg(F.count(F.lit(1)).alias("sole_materials"), F.count_if(F.col("__ids") > 1).alias("hidden_sole_materials"))
    )
    members = companies.join(supplier_id_scores(scores), "supplier_id", "left").groupBy("company_id").agg(
        F.count(F.lit(1)).alias("supplier_count"), F.max("composite_score").alias("highest_score")
    )
    counts = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("material_count", "sole_materials", "hidden_sole_materials")]
    return members.join(totals, "company_id", "left").join(sole, "company_id", "left").select(
        "company_id", "supplier_count", P.total_of(A.SPEND, model).alias("total_spend_usd"), "highest_score", *counts
    )
