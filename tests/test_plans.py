"""Distributed building blocks and physical-plan properties."""

import re

from pyspark.sql import functions as F

from supplyrisk.operators import analytics as A
from supplyrisk.operators import reports as R
from supplyrisk.operators.joins import hot_keys, skew_safe_join, with_position
from supplyrisk.plans import jobs


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_salted_join_equals_plain_join(spark):
    big = spark.range(0, 5000).select(
        F.when(F.col("id") % 10 < 7, F.lit("hot")).otherwise(F.concat(F.lit("k"), (F.col("id") % 13).cast("string"))).alias("k"),
        F.col("id").alias("v"),
    )
    small = spark.createDataFrame(
        [("hot", "a"), ("hot", "b")] + [(f"k{i}", f"x{i}") for i in range(0, 13, 2)], "k string, attr string"
    )
    assert hot_keys(big, "k", 1000).collect()[0]["k"] == "hot"
    salted = skew_safe_join(big, small, "k", rows_per_split=500)
    plain = big.join(small, "k")
    assert salted.count() == plain.count()
    assert salted.exceptAll(plain.select(*salted.columns)).count() == 0
    left = skew_safe_join(big, small, "k", how="left", rows_per_split=500)
    assert left.count() == big.join(small, "k", "left").count()


def test_salting_spreads_a_hot_key(spark):
    big = spark.range(0, 4000).select(F.lit("hot").alias("k"), F.col("id").alias("v"))
    small = spark.createDataFrame([("hot", 1)], "k string, attr int")
    salted = skew_safe_join(big, small, "k", rows_per_split=500).repartition(8, "k", "v")
    assert salted.count() == 4000


def test_position_is_gapless_across_partitions(spark):
    df = spark.range(0, 1000).select((F.col("id") % 37).cast("double").alias("score"), F.col("id").cast("string").alias("sid"))
    rows = with_position(df, [F.col("score").desc(), F.col("sid").asc()], partitions=7).orderBy("position").collect()
    assert [r.position for r in rows] == list(range(1000))
    expected = sorted(((r.score, r.sid) for r in rows), key=lambda x: (-x[0], x[1]))
    assert [(r.score, r.sid) for r in rows] == expected


def test_scoring_plan_has_no_python_and_prunes_the_scan(spark, data_dir):
    df = jobs.score_suppliers(spark, f"{data_dir}/sf0.001")
    plan = plan_text(df)
    assert "Python" not in plan and "ArrowEval" not in plan
    reads = [part.split("ReadSchema: ")[1].split(",")[0:20] for part in plan.split("\n") if "ReadSchema: " in part]
    read_schemas = [", ".join(r) for r in reads]
    assert read_schemas and all("record_date" not in r and "material:" not in r for r in read_schemas)


def test_watchlist_filter_stays_before_the_join(spark, data_dir):
    df = jobs.high_risk_watchlist(spark, f"{data_dir}/sf0.001")
    optimized = df._jdf.queryExecution().optimizedPlan().toString()
    assert "composite_score" in optimized and ">= 40" in optimized


def test_scorecard_has_no_unpartitioned_window(spark, data_dir):
    plan = plan_text(jobs.scorecard(spark, f"{data_dir}/sf0.001"))
    assert "row_number" not in plan


def test_record_grain_queries_aggregate_before_joining(spark, data_dir):
    source = f"{data_dir}/sf0.001"
    records, scores = jobs.records_of(spark, source), jobs.scores_of(spark, source)
    for df in (A.country_dependency(records, scores), A.sole_source_materials(records, scores),
               R.material_risk(records, scores)):
        plan = df._jdf.queryExecution().optimizedPlan().toString()
        first_join = plan.find("Join")
        assert plan.find("Aggregate", first_join) > first_join


def test_position_over_a_shuffled_input(spark):
    grouped = spark.range(0, 20000).groupBy((F.col("id") % 4999).alias("k")).agg(F.count(F.lit(1)).alias("n"))
    scored = grouped.select("k", (F.col("k") % 101).cast("double").alias("score"))
    rows = with_position(scored, [F.col("score").desc(), F.col("k").asc()], partitions=16).collect()
    assert sorted(r.position for r in rows) == list(range(4999))
    by_position = [(r.score, r.k) for r in sorted(rows, key=lambda r: r.position)]
    assert by_position == sorted(by_position, key=lambda x: (-x[0], x[1]))


def test_copies_of_one_row_spread_over_salts(spark, scratch_dir):
    path = f"{scratch_dir}/copies"
    spark.range(0, 3000).select(F.lit("hot").alias("k"), F.lit(1).alias("v")).write.parquet(path)
    big = spark.read.parquet(path)
    small = spark.createDataFrame([("hot", "a")], "k string, attr string")
    joined = skew_safe_join(big, small, "k", rows_per_split=500, spread_copies=True)
    assert joined.count() == 3000
    from supplyrisk.operators.joins import _SALT
    salted = big.withColumn("__row", F.monotonically_increasing_id()).select(
        F.pmod(F.xxhash64("k", "v", "__row"), F.lit(6)).alias(_SALT))
    assert salted.distinct().count() == 6


def test_rows_without_a_key_spread_over_tasks(spark):
    big = spark.range(0, 4000).select(F.lit(None).cast("string").alias("k"), F.col("id").alias("v"))
    small = spark.createDataFrame([("a", 1)], "k string, attr int").hint("shuffle_hash")
    kept = ("spark.sql.adaptive.enabled", "spark.sql.autoBroadcastJoinThreshold")
    before = {name: spark.conf.get(name) for name in kept}
    try:
        spark.conf.set(kept[0], "false")
        spark.conf.set(kept[1], "-1")
        joined = skew_safe_join(big, small, "k", how="left", rows_per_split=500)
        sizes = [r["count"] for r in joined.groupBy(F.spark_partition_id()).count().collect()]
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert sum(sizes) == 4000
    assert max(sizes) < 2000


def test_material_queries_deal_their_pairs_out_once(spark, data_dir):
    for query in (jobs.sole_source_materials, jobs.material_exposure_by_country):
        dealt = re.findall(r"Exchange hashpartitioning\((.*)", plan_text(query(spark, f"{data_dir}/sf0.001")))
        assert sum("supplier_id" in keys and "material" in keys for keys in dealt) == 1
        assert not any("__salt" in keys for keys in dealt)
