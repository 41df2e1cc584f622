"""Jobs that build on published snapshots, and the sourcing, forecast, history and repair operators."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from supplyrisk import schemas
from supplyrisk.operators import changes, forecast, repair, scoring, sourcing
from supplyrisk.plans import follow_up, jobs, runs
from supplyrisk.sources import published
from supplyrisk.sources.sinks import IncompleteDatasetError
from tests.fixtures import golden, record_row, records_df, suppliers_df

SCORES = schemas.RISK_SCORES
DAY = dt.date(2025, 1, 1)


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


# ---------------------------------------------------------------- published versions


def test_a_stop_while_publishing_leaves_the_old_version(spark, scratch_dir):
    place = f"{scratch_dir}/scores"
    with pytest.raises(IncompleteDatasetError):
        published.read_version(spark, place)
    first = published.publish(spark.range(3), place, "first")
    second = published.publish(spark.range(5), place, "second")
    assert published.read_version(spark, place).count() == 5
    os.remove(f"{place}/{second}/_SUCCESS")  # as if the write had been stopped before it committed
    assert published.versions(spark, place) == [first]
    assert published.read_version(spark, place).count() == 3
    third = published.publish(spark.range(7), place, "second")
    assert third > second and published.read_version(spark, place).count() == 7
    assert published.read_version(spark, place, first).count() == 3
    assert published.version_before(spark, place, "second") == first
    assert published.version_before(spark, place, "first") is None
    assert published.version_before(spark, place, "new") == third


def test_drift_treats_missing_values_as_equal(spark):
    a = spark.createDataFrame([("S1", "A", None, "Asia", 30.1, "m", DAY), ("S2", None, None, None, None, "l", DAY),
                               ("S3", "C", "x", "Asia", 10.0, "l", DAY)], SCORES)
    b = spark.createDataFrame([("S1", "A", None, "Asia", 41.3, "h", DAY), ("S2", None, None, None, 5.0, "l", DAY),
                               ("S3", "C", "X", "Asia", 10.0, "l", DAY)], SCORES)
    assert rows(changes.score_drift(a, b)) == [
        ("S1", "A", None, "Asia", 30.1, 41.3, 11.2, "m", "h"),
        ("S2", None, None, None, None, 5.0, None, "l", "l"),
        ("S3", "C", "X", "Asia", None, 10.0, None, None, "l"),
        ("S3", "C", "x", "Asia", 10.0, None, None, "l", None),
    ]
    swapped = changes.score_drift(b, a).select(
        *changes.KEY, F.col("current_score"), F.col("previous_score"), (-F.col("score_change")), "current_tier", "previous_tier")
    assert rows(swapped) == rows(changes.score_drift(a, b))
    assert [r.score_change for r in changes.score_drift(b, b).collect()] == [0.0] * 3
    assert [r.supplier_id for r in changes.tier_changes(a, b).orderBy("supplier_id").collect()] == ["S1", "S3"]


def test_reports_keep_published_scores(spark, scratch_dir):
    suppliers, records = golden(spark)
    place = f"{scratch_dir}/scores"
    scores = runs.publish_scores(scoring.scored_suppliers(suppliers, records, as_of=DAY), place)
    grown = records.unionByName(records_df(spark, [("S5", "M9", 100, 300, 1, 50, 1, 10, "None", 999, 90)]))
    board = follow_up.reports_on_published_scores(grown, place, f"{scratch_dir}/reports")
    got = board.select(SCORES.fieldNames())
    assert rows(got) == rows(scores)
    assert {r.supplier_id: r.total_materials_supplied for r in board.collect()}["S5"] == 2
    assert set(os.listdir(f"{scratch_dir}/reports")) == set(runs.ANALYST_QUERIES)


@pytest.mark.parametrize("stopped_before", ["", "tier_changes"])
def test_alerts_are_the_same_on_a_rerun(spark, data_dir, scratch_dir, stopped_before):
    source, tables, place = f"{data_dir}/odd", f"{scratch_dir}/tables", f"{scratch_dir}/scores"
    suppliers, feed = jobs.suppliers_of(spark, source), jobs.feed_of(spark, source)
    runs.store_source_tables(suppliers, jobs.records_of(spark, source), tables)
    runs.publish_scores(jobs.wide_of(spark, source), place)
    stored = lambda: runs.read_stored_tables(spark, tables)[1].count()
    before = stored()
    first = rows(follow_up.feed_risk_alerts(suppliers, feed, tables, place, as_of=DAY))
    after = stored()
    aside = spark.read.parquet(f"{tables}/set_aside_records")
    assert first and after - before + aside.count() == feed.count()
    assert {r for row in aside.select("reasons").collect() for r in row.reasons} == {"unknown_supplier", "null_material"}
    if stopped_before:  # the list was never finished: the whole run is repeated
        for version in os.listdir(f"{tables}/{stopped_before}"):
            os.remove(f"{tables}/{stopped_before}/{version}/_SUCCESS")
    assert rows(follow_up.feed_risk_alerts(suppliers, feed, tables, place, as_of=DAY)) == first
    assert stored() == after


# ---------------------------------------------------------------- history


def dated(spark, entries):
    return spark.createDataFrame([record_row(*r, day=day) for r, day in entries], schemas.RECORDS)


def test_history_scores_each_date_by_itself(spark, scratch_dir):
    suppliers = suppliers_df(spark, [("S1", "A", None, "Asia"), ("S2", "B", "x", "Asia"), ("S3", "C", "x", "Asia")])
    base = lambda sid, lead: (sid, "M1", 10, lead, 90, 1, 0, 5, "FDA", 100, 0)
    d = lambda m, day: dt.date(2025, m, day)
    early = [(base("S1", 10), dt.date(2024, 5, 1)), (base("S2", 20), d(1, 31)), (base("S3", 5), None), (base("S2", 30), d(3, 1))]
    dates = [d(1, 31), d(2, 28), d(3, 31)]
    path = f"{scratch_dir}/history"
    first = follow_up.store_score_history(suppliers, dated(spark, early), dates, path)
    # Only lead times differ: 15 points apart, all else constant and so half of its weight.
    assert {(r.scored_on, r.supplier_id): r.composite_score for r in first.collect()} == {
        (day, sid): score for day in dates for sid, score in (("S1", 42.5), ("S2", 57.5))}
    kept = rows(follow_up.stored_history(spark, path).where(F.col("scored_on") < d(3, 1)))
    late = early + [(base("S3", 100), d(3, 15))]
    again = follow_up.store_score_history(suppliers, dated(spark, late), dates[2:], path)
    assert {r.supplier_id for r in again.collect()} == {"S1", "S2", "S3"} and again.count() == 3
    assert rows(follow_up.stored_history(spark, path).where(F.col("scored_on") < d(3, 1))) == kept
    full = follow_up.H.score_history(suppliers, dated(spark, late), dates)
    assert rows(full.where(F.col("scored_on") < d(3, 1))) == kept


def test_history_of_each_date_equals_scoring_its_records(spark, data_dir):
    source = f"{data_dir}/odd"
    suppliers, records = jobs.suppliers_of(spark, source), jobs.records_of(spark, source)
    history = follow_up.H.score_history(suppliers, records, jobs.MONTH_ENDS)
    for day in jobs.MONTH_ENDS[::5]:
        alone = scoring.risk_scores(scoring.scored_suppliers(suppliers, records.where(F.col("record_date") <= day), as_of=day))
        assert rows(history.where(F.col("scored_on") == day).select(alone.columns)) == rows(alone)


# ---------------------------------------------------------------- forecasts


def test_forecast_beats_repeating_the_latest_month(spark, data_dir):
    records = jobs.records_of(spark, f"{data_dir}/sf0.01")
    result = forecast.lead_time_forecast(records, jobs.FORECAST_CUTOFF).toPandas()
    past = records.where(F.col("record_date") <= jobs.FORECAST_CUTOFF)
    monthly = forecast.monthly_lead_times(past).toPandas().sort_values("month")
    latest = monthly.groupby("supplier_id").last()
    known = result.dropna(subset=["actual_lead_time"])
    repeated = known.supplier_id.map(latest.days / latest.n)
    assert (known.forecast_lead_time - known.actual_lead_time).abs().mean() <= (repeated - known.actual_lead_time).abs().mean()
    assert result.forecast_lead_time.notna().all() and len(result) == 3 * len(latest)


def test_later_records_never_change_a_forecast(spark):
    base = lambda sid, lead: (sid, "M1", 10, lead, 90, 1, 0, 5, "FDA", 100, 0)
    past = [(base("S1", 40), dt.date(2025, 9, 30)), (base("S2", 10), dt.date(2024, 1, 5)), (base("S2", 20), dt.date(2025, 7, 5)),
            (base(None, 500), dt.date(2025, 7, 5)), (base("S3", None), dt.date(2025, 7, 5)), (base("S4", 9), None)]
    later = [(base("S1", 900), dt.date(2025, 10, 1)), (base("S1", 901), dt.date(2025, 10, 31)), (base("S5", 7), dt.date(2025, 11, 1))]
    alone = forecast.lead_time_forecast(dated(spark, past), "2025-09-30")
    both = forecast.lead_time_forecast(dated(spark, past + later), "2025-09-30")
    assert rows(alone.drop("actual_lead_time")) == rows(both.drop("actual_lead_time"))
    assert {r.supplier_id for r in both.collect()} == {"S1", "S2"}
    actual = {(r.supplier_id, r.month): r.actual_lead_time for r in both.collect()}
    assert actual[("S1", dt.date(2025, 10, 1))] == 900.5 and actual[("S1", dt.date(2025, 11, 1))] is None
    assert forecast.lead_time_forecast(dated(spark, later), "2025-09-30").count() == 0


# ---------------------------------------------------------------- sourcing


def test_backups_skip_the_supplier_itself(spark):
    scores = spark.createDataFrame(
        [("S1", "A", "x", "r", 70.0, "", DAY), ("S1", "B", "x", "r", 70.0, "", DAY), ("S2", "C", "x", "r", 45.0, "", DAY),
         ("S3", "D", "x", "r", 45.0, "", DAY), ("S4", "E", "x", "r", None, "", DAY)], SCORES)
    pair = lambda sid, material, spend=1: (sid, material, spend, 1, 1, 1, 0, 1, "FDA", 1, 0)
    records = records_df(spark, [
        pair("S1", "m", 5), pair("S1", "m", 7), pair("S2", "m"), pair("S3", "m"), pair("S4", "m"), pair("S9", "m"),
        pair("S1", "alone", None), pair("S4", "alone"), pair("S2", "M"), pair("S2", None)])
    for per_split in (1, 1000):
        assert rows(sourcing.backup_suppliers(records, scores, rows_per_split=per_split)) == [
            ("S1", "alone", 70.0, None, 0, None, None),
            ("S1", "m", 70.0, 12.0, 2, "S2", 45.0),
            ("S2", "M", 45.0, 1.0, 0, None, None),
            ("S2", "m", 45.0, 1.0, 2, "S3", 45.0),
            ("S3", "m", 45.0, 1.0, 2, "S2", 45.0),
        ]


def test_few_rows_per_material_are_shuffled_for_the_lowest_scores(spark, data_dir):
    source = f"{data_dir}/sf0.001"
    pairs = sourcing.scored_pairs(jobs.records_of(spark, source), jobs.scores_of(spark, source))
    plan = sourcing.lowest_two(pairs)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("WindowGroupLimit") >= 2  # before and after the shuffle


def test_exposure_of_a_material_to_one_country(spark):
    scores = spark.createDataFrame([("S1", "A", "x", "r", 70.0, "", DAY), ("S2", "C", "y", "r", 45.0, "", DAY),
                                    ("S3", "D", None, "r", 45.0, "", DAY)], SCORES)
    pair = lambda sid, material, spend: (sid, material, spend, 1, 1, 1, 0, 1, "FDA", 1, 0)
    records = records_df(spark, [pair("S1", "m", 1), pair("S2", "m", 2), pair("S1", "solo", 0), pair("S3", "none", 5),
                                 pair("S1", None, None), pair("S9", "solo", 4)])
    assert rows(sourcing.material_exposure_by_country(records, scores)) == sorted([
        ("m", "x", 1, 1.0, 33.33, 2, False), ("m", "y", 1, 2.0, 66.67, 2, False), ("solo", "x", 1, 0.0, None, 1, True),
        ("none", None, 1, 5.0, 100.0, 1, False), (None, "x", 1, None, None, 1, True)], key=str)


# ---------------------------------------------------------------- repair


def test_repair_unifies_spellings_once(spark):
    suppliers = suppliers_df(spark, [("SUP1", "A", "x", "r"), ("SUP1", "B", "x", "r"), ("Sup2", "C", "x", "r"), ("SUP2", "D", "x", "r")])
    entries = [(1, "sup1 ", "Zinc ", "fda"), (1, "sup1 ", "Zinc ", "fda"), (2, "SUP1", "ZINC", " none"), (3, "sup2", "zinc", "BOTH"),
               (4, "Sup2", "zinc ", "other "), (5, None, None, None), (6, "", "  ", ""), (7, "S9", "Iron", "EMA"), (8, "S9", "IRON", "EMA")]
    records = spark.createDataFrame([(i,) + record_row(s, m, 1, 1, 1, 1, 0, 1, c, 1, 0) for i, s, m, c in entries],
                                    schemas.STORED_RECORDS)
    once = repair.repaired_records(suppliers, records)
    assert rows(once.select("id", "supplier_id", "material", "regulatory_compliance")) == [
        (1, "SUP1", "zinc", "FDA"), (2, "SUP1", "zinc", "None"), (3, "sup2", "zinc", "Both"), (4, "Sup2", "zinc", "other "),
        (5, None, None, None), (6, "", "", ""), (7, "S9", "IRON", "EMA"), (8, "S9", "IRON", "EMA")]
    assert rows(repair.repaired_records(suppliers, once)) == rows(once)


# ---------------------------------------------------------------- sums and scans


def test_sums_keep_every_stored_digit(spark):
    suppliers = suppliers_df(spark, [("S1", "A", "x", "r"), ("S2", "B", "x", "r")])
    records = records_df(spark, [("S1", "m", 10.00004, 1, 99.9, 0.00004, 0, 1, "FDA", 1, 0)] * 3
                         + [("S2", "m", 4e6 + 0.00001, 1, 1e-9, 8.125, 0, 1, "FDA", 1, 0)])
    got = {r.supplier_id: r for r in scoring.supplier_factors(suppliers, records).collect()}
    assert got["S1"].avg_quality_reject == 0.00004 and got["S1"].avg_on_time == 99.9
    assert got["S1"].total_spend == pytest.approx(30.00012, abs=1e-12)
    assert got["S2"].avg_on_time == 1e-9 and got["S2"].total_spend == 4e6 + 0.00001


def test_scores_scan_the_records_once(spark, data_dir, monkeypatch):
    scans = []
    plain = jobs.records_of
    monkeypatch.setattr(jobs, "records_of", lambda *a: scans.append(1) or plain(*a))
    for job in (jobs.score_suppliers, jobs.scorecard, jobs.tier_distribution, jobs.spend_vs_risk, jobs.country_rollup):
        scans.clear()
        plan = job(spark, f"{data_dir}/sf0.001")._jdf.queryExecution().executedPlan().toString()
        # The partials were computed from the one scan; what is left reads them and the suppliers.
        assert len(scans) == 1 and "annual_spend_usd:" not in plan and "lead_time_days:" not in plan
    violations = jobs.constraint_violations(spark, f"{data_dir}/sf0.001")
    plan = violations._jdf.queryExecution().executedPlan().toString()
    assert plan.split("Initial Plan")[-1].count("supply_chain_records.parquet") == 1
