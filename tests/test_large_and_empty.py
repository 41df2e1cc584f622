"""Very large amounts, tables stored as folders, empty inputs, and text that a CSV export must keep."""

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from supplyrisk.plans import jobs, runs
from supplyrisk.sources import sinks
from supplyrisk.streaming import jobs as stream_jobs


@pytest.fixture()
def large_spend(spark, data_dir, scratch_dir):
    """The smallest tables with one supplier's spend raised to 1.2e11 per record, stored as folders."""
    source = f"{data_dir}/sf0.001"
    records = jobs.stored_records_of(spark, source)
    top = records.where("supplier_id IS NOT NULL").groupBy("supplier_id").count().orderBy(F.desc("count"), "supplier_id").first()[0]
    spend = F.when(F.col("supplier_id") == top, F.lit(1.2e11)).otherwise(F.col("annual_spend_usd"))
    records.withColumn("annual_spend_usd", spend).repartition(3).write.parquet(f"{scratch_dir}/supply_chain_records.parquet")
    jobs.suppliers_of(spark, source).repartition(2).write.parquet(f"{scratch_dir}/supplier_master.parquet")
    return scratch_dir, top


def test_large_amounts_count_fully(spark, large_spend):
    source, top = large_spend
    rows = jobs.records_of(spark, source).where(F.col("supplier_id") == top).count()
    spend = {r.supplier_id: r.total_spend for r in jobs.supplier_factors(spark, source).collect()}
    assert spend[top] == pytest.approx(1.2e11 * rows)
    assert sum(r.total_spend for r in jobs.country_rollup(spark, source).collect()) >= 1.2e11 * rows
    country = jobs.country_dependency(spark, source).toPandas()
    assert country.filter(like="spend").max(numeric_only=True).max() >= 1.2e11 * rows * 0.99


@pytest.mark.parametrize("name, batch", [("stream_risk_scores", "score"), ("stream_supplier_factors", "supplier_factors")])
def test_streams_read_tables_stored_as_folders(spark, large_spend, name, batch):
    source, _ = large_spend
    got = getattr(stream_jobs, name)(spark, source)
    expected = jobs.scores_of(spark, source) if batch == "score" else jobs.supplier_factors(spark, source)
    assert got.count() > 0
    assert got.exceptAll(expected.select(got.columns)).count() == 0 and expected.select(got.columns).exceptAll(got).count() == 0


def test_missing_table_is_an_error(spark, scratch_dir):
    with pytest.raises(AnalysisException):
        stream_jobs.stream_conform_feed(spark, f"{scratch_dir}/nowhere")


def test_refresh_of_an_empty_record_table(spark, data_dir, scratch_dir):
    source = f"{data_dir}/sf0.001"
    none = jobs.records_of(spark, source).limit(0)
    assert runs.full_risk_refresh(jobs.suppliers_of(spark, source), none, scratch_dir, as_of=jobs.AS_OF).count() == 0


def test_storing_replaces_a_feed_load_in_any_session(spark, data_dir, scratch_dir):
    source = f"{data_dir}/sf0.001"
    suppliers, records = jobs.suppliers_of(spark, source), jobs.records_of(spark, source)
    runs.store_source_tables(suppliers, records, scratch_dir).collect()
    once = runs.ingest_record_feed(jobs.feed_of(spark, source), scratch_dir).count()
    assert runs.ingest_record_feed(jobs.feed_of(spark, source), scratch_dir).count() == once > records.count()
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        runs.store_source_tables(suppliers, records, scratch_dir).collect()
    finally:
        spark.conf.unset("spark.sql.sources.partitionOverwriteMode")
    assert runs.read_stored_tables(spark, scratch_dir)[1].count() == records.count()


def test_csv_keeps_text(spark, scratch_dir):
    # Text invented for the test: spaces, line breaks, quotes, empty and missing values.
    rows = [(1, " lead"), (2, "India "), (3, "two\nlines"), (4, 'a "quoted", part'), (5, ""), (6, None)]
    df = spark.createDataFrame(rows, "id int, text string")
    assert sorted(map(tuple, sinks.write_and_read(spark, df, f"{scratch_dir}/text", "csv").collect())) == rows
