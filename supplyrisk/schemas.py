"""Declared schemas of the stored tables and of the raw record feed."""

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

SUPPLIER_KEY = ("supplier_id", "supplier_name", "country", "region")

SUPPLIERS = StructType(
    [
        StructField("supplier_id", StringType()),
        StructField("supplier_name", StringType()),
        StructField("country", StringType()),
        StructField("region", StringType()),
    ]
)

# The record schema: the stored load id and the copied supplier attributes
# are not part of it.
RECORDS = StructType(
    [
        StructField("supplier_id", StringType()),
        StructField("material", StringType()),
        StructField("annual_spend_usd", DoubleType()),
        StructField("lead_time_days", IntegerType()),
        StructField("on_time_delivery_pct", DoubleType()),
        StructField("quality_reject_pct", DoubleType()),
        StructField("sole_source", IntegerType()),
        StructField("geopolitical_risk_score", IntegerType()),
        StructField("regulatory_compliance", StringType()),
        StructField("last_audit_days_ago", IntegerType()),
        StructField("disruption_incidents", IntegerType()),
        StructField("record_date", DateType()),
    ]
)
RECORD_COLUMNS = tuple(f.name for f in RECORDS.fields)

# The stored fact as loaded: the record columns plus the load row id.
STORED_RECORDS = StructType([StructField("id", LongType())] + RECORDS.fields)

# The raw feed as it arrives from the source system.
FEED = StructType(
    [
        StructField("supplier_id", StringType()),
        StructField("supplier_name", StringType()),
        StructField("country", StringType()),
        StructField("region", StringType()),
        StructField("material", StringType()),
        StructField("annual_spend_usd", DoubleType()),
        StructField("lead_time_days", LongType()),
        StructField("on_time_delivery_pct", DoubleType()),
        StructField("quality_reject_pct", DoubleType()),
        StructField("sole_source", BooleanType()),
        StructField("geopolitical_risk_score", LongType()),
        StructField("regulatory_compliance", StringType()),
        StructField("last_audit_days_ago", LongType()),
        StructField("record_date", StringType()),
        StructField("ingested_at", TimestampType()),
    ]
)

RISK_SCORES = StructType(
    [
        StructField("supplier_id", StringType()),
        StructField("supplier_name", StringType()),
        StructField("country", StringType()),
        StructField("region", StringType()),
        StructField("composite_score", DoubleType()),
        StructField("risk_tier", StringType()),
        StructField("scored_on", DateType()),
    ]
)
RISK_SCORE_COLUMNS = tuple(f.name for f in RISK_SCORES.fields)
