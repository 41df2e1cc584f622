"""Small hand-made input tables.

All rows are invented for the tests; expected values are derived by hand from
the scoring rules.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from supplyrisk import schemas

DAY = dt.date(2025, 1, 1)

GOLDEN_SUPPLIERS = [
    ("S1", "Alder", "India", "Asia"),
    ("S2", "Birch", "India", "Asia"),
    ("S3", "Cedar", "Germany", "Europe"),
    ("S4", "Dogwood", "USA", "Americas"),
    ("S5", "Elm", "France", "Europe"),
    ("S6", "Fir", "Japan", "Asia"),
]

# supplier_id, material, spend, lead, on_time, reject, sole, geo, compliance, audit, incidents
GOLDEN_RECORDS = [
    ("S1", "M1", 4000000, 110, 60, 8, 1, 9, "None", 894, 5),
    ("S1", "M2", 3000000, 110, 60, 8, 1, 9, "FDA", 366, 5),
    ("S2", "M3", 5000000, 50, 84, 3.8, 1, 5, "Both", 180, 4),
    ("S3", "M1", 1000000, 50, 84, 3.2, 0, 3, "EMA", 181, 2),
    ("S3", "M3", 1000000, 50, 84, 3.2, 1, 3, "EMA", 359, 2),
    ("S4", "M1", 3000000, 30, 92, 4, 0, 5, "FDA", 365, 4),
    ("S4", "M4", 2500000, 30, 92, 4, 0, 5, "Both", 175, 0),
    ("S5", "M4", 250000, 10, 100, 0, 0, 1, "Both", 30, 0),
    ("S9", "M2", 250000, 500, 10, 50, 1, 10, "None", 999, 50),
]


def record_row(sid, material, spend, lead, on_time, reject, sole, geo, status, audit, incidents, day=DAY):
    as_float = (lambda v: None if v is None else float(v))
    return (sid, material, as_float(spend), lead, as_float(on_time), as_float(reject), sole, geo, status, audit,
            incidents, day)


def suppliers_df(spark: SparkSession, rows) -> DataFrame:
    return spark.createDataFrame(rows, schemas.SUPPLIERS)


def records_df(spark: SparkSession, rows) -> DataFrame:
    return spark.createDataFrame([record_row(*r) for r in rows], schemas.RECORDS)


def stored_records_df(spark: SparkSession, rows) -> DataFrame:
    return spark.createDataFrame([(i + 1,) + record_row(*r) for i, r in enumerate(rows)], schemas.STORED_RECORDS)


def golden(spark: SparkSession) -> tuple[DataFrame, DataFrame]:
    return suppliers_df(spark, GOLDEN_SUPPLIERS), records_df(spark, GOLDEN_RECORDS)
