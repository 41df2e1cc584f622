"""Typed readers for the stored tables and the raw record feed.

Readers apply the declared schema on read, so Parquet returns only the listed
columns (column pruning reaches the scan) and ignores any other stored column.
Text is returned exactly as stored.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from supplyrisk import schemas


def read_suppliers(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The supplier dimension with its declared schema, one row per stored row."""
    return spark.read.schema(schemas.SUPPLIERS).format(fmt).load(path)


def read_records(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The stored records with the declared record schema, one row per stored row."""
    return spark.read.schema(schemas.RECORDS).format(fmt).load(path)


def read_stored_records(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The stored records with their load row id in front of the record columns."""
    return spark.read.schema(schemas.STORED_RECORDS).format(fmt).load(path)


def read_feed(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The raw record feed as it arrives, before conforming."""
    return spark.read.schema(schemas.FEED).format(fmt).load(path)


ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def parse_iso_date(text: Column) -> Column:
    """The date named by text of the exact form yyyy-mm-dd, null for anything else.

    Text such as '2025-7-9', '2025/03/04' or '2025-02-30' is not a date here.
    """
    return F.when(text.rlike(ISO_DATE), F.try_to_date(text, "yyyy-MM-dd"))


def without_nan(col: Column) -> Column:
    return F.when(~F.isnan(col), col)


def conform_records(feed: DataFrame, also: Sequence[str] = ()) -> DataFrame:
    """Cast raw feed rows to the stored record schema, followed by the feed columns ``also`` as they are.

    The boolean sole-source flag becomes 1/0 (null stays null), NaN measures
    become null, the record date is parsed strictly, and the incident count,
    which the feed lacks, takes its stored default 0. Nothing else changes.
    """
    cols = set(feed.columns)
    # An absent column takes the stored default; explicit nulls stay null.
    incidents = F.col("disruption_incidents") if "disruption_incidents" in cols else F.lit(0)
    sole_flag = F.col("sole_source").cast("int") if "sole_source" in cols else F.lit(0)
    record_date = F.col("record_date")
    date_col = parse_iso_date(record_date) if dict(feed.dtypes)["record_date"] == "string" else record_date.cast("date")
    return feed.select(
        F.col("supplier_id").cast("string").alias("supplier_id"),
        F.col("material").cast("string").alias("material"),
        without_nan(F.col("annual_spend_usd").cast("double")).alias("annual_spend_usd"),
        F.col("lead_time_days").cast("int").alias("lead_time_days"),
        without_nan(F.col("on_time_delivery_pct").cast("double")).alias("on_time_delivery_pct"),
        without_nan(F.col("quality_reject_pct").cast("double")).alias("quality_reject_pct"),
        sole_flag.alias("sole_source"),
        F.col("geopolitical_risk_score").cast("int").alias("geopolitical_risk_score"),
        F.col("regulatory_compliance").cast("string").alias("regulatory_compliance"),
        F.col("last_audit_days_ago").cast("int").alias("last_audit_days_ago"),
        incidents.cast("int").alias("disruption_incidents"),
        date_col.alias("record_date"),
        *also,
    )
