"""Joins of records with a dimension that fits every executor leave the records where they are."""

import os

import pytest
from pyspark.sql import functions as F
from supplyrisk.operators import repair
from supplyrisk.operators import reports as R
from supplyrisk.operators import scoring as S
from supplyrisk.operators.joins import dimension_join, row_bytes
from supplyrisk.plans import runs
from tests.fixtures import GOLDEN_RECORDS, golden, stored_records_df


@pytest.fixture()
def no_automatic_broadcast(spark):
    """Spark takes every table for too large to copy, as it does with large stored dimensions."""
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, "-1")
    yield
    spark.conf.set(name, before)


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("how", ["inner", "left"])
def test_small_and_large_dimensions_give_the_same_rows(spark, how):
    big = spark.range(500).select(F.expr("CASE WHEN id % 7 > 0 THEN concat('k', id % 7) END AS k"), "id")
    small = spark.createDataFrame([("k1", "a"), ("k1", "b"), ("k2", None), (None, "c"), ("k9", "d")], "k string, attr string")
    copied, shuffled = (dimension_join(big, small, "k", how, most=most) for most in (10_000, 0))
    assert copied.columns == shuffled.columns == ["k", "id", "attr"]
    assert sorted(map(str, copied.collect())) == sorted(map(str, shuffled.collect()))


def test_row_bytes_count_text_and_columns(spark):
    df = spark.createDataFrame([("ä", 1), (None, 2)], "k string, v int")
    assert row_bytes(df) == 2 * 24 + 2 + 4
    assert row_bytes(df.limit(0)) == 0


def test_enriching_records_moves_none(spark, no_automatic_broadcast):
    suppliers, records = golden(spark)
    scores = S.risk_scores(runs.persist_wide(S.scored_suppliers(suppliers, records)))
    detail = R.enriched_records(records, scores)
    assert "SortMergeJoin" not in plan_text(detail)
    assert detail.count() == 8


def test_repairing_records_moves_them_once(spark, no_automatic_broadcast):
    suppliers, _ = golden(spark)
    rows = [*GOLDEN_RECORDS, ("s1 ", "m1", *GOLDEN_RECORDS[0][2:])]
    repaired = repair.repaired_records(suppliers, stored_records_df(spark, rows))
    assert "SortMergeJoin" not in plan_text(repaired)
    assert [tuple(r) for r in repaired.where("id = 10").select("supplier_id", "material").collect()] == [("S1", "M1")]


def test_quality_gate_keeps_no_third_copy_of_the_records(spark, scratch_dir):
    suppliers, _ = golden(spark)
    runs.ensure_checkpoint_dir(spark)
    kept = spark.sparkContext.getCheckpointDir().removeprefix("file:")
    before = set(os.listdir(kept))
    runs.data_quality_gate(suppliers, stored_records_df(spark, GOLDEN_RECORDS), scratch_dir)
    assert set(os.listdir(kept)) <= before
    assert spark.read.parquet(f"{scratch_dir}/accepted").count() == 8
    assert spark.read.parquet(f"{scratch_dir}/quarantine").count() == 1
