"""Streaming jobs over several arrival files end with the batch results."""

import time

from pyspark.sql import functions as F

from supplyrisk import schemas
from supplyrisk.operators import analytics as A
from supplyrisk.operators import scoring as S
from supplyrisk.sources.tables import conform_records
from supplyrisk.streaming import jobs as SJ
from supplyrisk.streaming.incremental import run_until_caught_up
from tests.fixtures import golden, records_df, suppliers_df


def arrive(df, folder, pieces):
    """Write ``df`` as ``pieces`` arrival files, in order."""
    indexed = df.withColumn("__i", F.monotonically_increasing_id())
    for i in range(pieces):
        indexed.filter(F.col("__i") % pieces == i).drop("__i").coalesce(1).write.parquet(f"{folder}/arrival-{i}")


def same(a, b):
    return a.count() == b.count() and a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_maintained_scores_match_batch_scores(spark, scratch_dir):
    suppliers, records = golden(spark)
    arrive(records, f"{scratch_dir}/in", 3)

    def finalize(partials, sup):
        return SJ._scores_from(partials, sup, S.DEFAULT_MODEL, "2025-01-01")

    got = SJ.maintain_report(spark, f"{scratch_dir}/in/*", suppliers, ["supplier_id"], finalize,
                             f"{scratch_dir}/out", max_files_per_trigger=1)
    expected = S.risk_scores(S.scored_suppliers(suppliers, records, as_of="2025-01-01"))
    assert same(got, expected)


def test_material_becomes_multi_sourced_when_a_second_supplier_arrives(spark, scratch_dir):
    suppliers = suppliers_df(spark, [("A", "a", "X", "R"), ("B", "b", "Y", "R")])
    first = records_df(spark, [("A", "M", 10.0, 10, 90.0, 1.0, 0, 1, "FDA", 10, 0)])
    later = records_df(spark, [("B", "M", 20.0, 20, 80.0, 2.0, 0, 2, "EMA", 20, 1)])
    first.coalesce(1).write.parquet(f"{scratch_dir}/in/arrival-0")
    later.coalesce(1).write.parquet(f"{scratch_dir}/in/arrival-1")

    def finalize(pairs, sup):
        return A.sole_source_from_pairs(pairs, SJ._scores_from(pairs, sup, S.DEFAULT_MODEL, "2025-01-01"))

    got = SJ.maintain_report(spark, f"{scratch_dir}/in/*", suppliers, A.PAIR_GRAIN, finalize,
                             f"{scratch_dir}/out", max_files_per_trigger=1).collect()
    assert [(r.material, r.supplier_count, r.sourcing_risk_flag) for r in got] == [("M", 2, "🟢 MULTI-SOURCED")]


def test_feed_ingest_resumes_without_loss_or_repeats(spark, scratch_dir, data_dir):
    source = f"{data_dir}/odd"
    feed = spark.read.schema(schemas.FEED).parquet(f"{source}/record_feed.parquet")
    arrive(feed, f"{scratch_dir}/feed", 4)
    target, cp = f"{scratch_dir}/records", f"{scratch_dir}/cp"
    for _ in range(2):
        q = SJ.conform_feed_stream(spark, f"{scratch_dir}/feed/*", target, cp, max_files_per_trigger=1,
                                   available_now=False)
        deadline = time.time() + 60
        while q.lastProgress is None and time.time() < deadline:
            time.sleep(0.05)
        q.stop()
    q = SJ.conform_feed_stream(spark, f"{scratch_dir}/feed/*", target, cp, max_files_per_trigger=1)
    run_until_caught_up(q)
    assert same(SJ.read_appended(spark, target), conform_records(feed))
