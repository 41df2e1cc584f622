"""Dataset writes replace their target, read back only when committed, and keep text intact."""

import os

import pytest

from supplyrisk.plans import runs
from supplyrisk.sources import sinks
from tests.fixtures import golden

ROWS = [("made-up text 🔴 — None", "None"), ("", None), (None, "")]


def test_overwrite_replaces_and_rerun_does_not_append(spark, scratch_dir):
    path = f"{scratch_dir}/ds"
    sinks.write_dataset(spark.range(10), path)
    sinks.write_dataset(spark.range(3), path)
    sinks.write_dataset(spark.range(3), path)
    assert sorted(r.id for r in sinks.read_dataset(spark, path).collect()) == [0, 1, 2]


@pytest.mark.parametrize("fmt", ["parquet", "csv"])
def test_text_and_nulls_survive_read_back(spark, scratch_dir, fmt):
    df = spark.createDataFrame(ROWS, "a string, b string")
    back = sinks.write_and_read(spark, df, f"{scratch_dir}/t-{fmt}", fmt)
    assert sorted(back.collect(), key=str) == sorted(df.collect(), key=str)


def test_uncommitted_dataset_is_refused(spark, scratch_dir):
    path = f"{scratch_dir}/partial"
    sinks.write_dataset(spark.range(3), path)
    os.remove(f"{path}/_SUCCESS")
    with pytest.raises(sinks.IncompleteDatasetError):
        sinks.read_dataset(spark, path)


def test_store_and_ingest_are_idempotent(spark, scratch_dir, data_dir):
    from supplyrisk.plans import jobs

    source = f"{data_dir}/odd"
    tables = f"{scratch_dir}/tables"
    counts = {r.table_name: r.row_count for r in runs.store_source_tables(jobs.suppliers_of(spark, source), jobs.records_of(spark, source), tables).collect()}
    again = {r.table_name: r.row_count for r in runs.store_source_tables(jobs.suppliers_of(spark, source), jobs.records_of(spark, source), tables).collect()}
    assert counts == again == {"supplier_master": jobs.suppliers_of(spark, source).count(),
                               "supply_chain_records": jobs.records_of(spark, source).count()}
    first = runs.ingest_record_feed(jobs.feed_of(spark, source), tables).count()
    second = runs.ingest_record_feed(jobs.feed_of(spark, source), tables).count()
    assert first == second == counts["supply_chain_records"] + jobs.feed_of(spark, source).count()


def test_refresh_rerun_replaces_every_dataset(spark, scratch_dir):
    suppliers, records = golden(spark)
    out = f"{scratch_dir}/refresh"
    first = [tuple(r) for r in runs.full_risk_refresh(suppliers, records, out, as_of="2025-01-01").collect()]
    second = [tuple(r) for r in runs.full_risk_refresh(suppliers, records, out, as_of="2025-01-01").collect()]
    assert first == second and len(first) == 5
    bi = sinks.read_dataset(spark, f"{out}/bi/Full_Supply_Chain_Data")
    assert bi.count() == 8
