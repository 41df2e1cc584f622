"""Edge cases of scoring and the queries: constant factors, nulls, ties, zero totals, namesakes, empty input."""

import pytest
from pyspark.sql import functions as F

from supplyrisk import model as M
from supplyrisk.operators import analytics as A
from supplyrisk.operators import reports as R
from supplyrisk.operators import scoring as S
from tests.fixtures import records_df, suppliers_df

BASE = ("M1", 1000.0, 30, 90.0, 1.0, 0, 5, "FDA", 100, 1)


def rec(sid, **over):
    names = ["material", "spend", "lead", "on_time", "reject", "sole", "geo", "status", "audit", "incidents"]
    values = dict(zip(names, BASE))
    values.update(over)
    return (sid, *[values[n] for n in names])


def sup(*ids):
    return [(i, f"name-{i}", "India", "Asia") for i in ids]


def scores_of(spark, suppliers, records):
    return {r.supplier_id: r for r in S.scored_suppliers(suppliers_df(spark, suppliers), records_df(spark, records)).collect()}


def test_lone_supplier_scores_fifty(spark):
    got = scores_of(spark, sup("A"), [rec("A"), rec("A", lead=90)])
    assert got["A"].composite_score == 50.0 and got["A"].risk_tier == "🟠 HIGH"


def test_all_factors_equal_score_fifty(spark):
    rows = [rec("A", incidents=0), rec("B", incidents=0), rec("B", incidents=0), rec("C", incidents=0)]
    got = scores_of(spark, sup("A", "B", "C"), rows)
    assert {r.composite_score for r in got.values()} == {50.0}


def test_exact_means_keep_a_constant_factor_constant(spark):
    rows = [rec("A", reject=0.1), rec("B", reject=0.1), rec("B", reject=0.1), rec("B", reject=0.1),
            rec("A", lead=10), rec("B", lead=50)]
    rows[4] = rec("A", lead=10, reject=0.1)
    rows[5] = rec("B", lead=50, reject=0.1)
    got = scores_of(spark, sup("A", "B"), rows)
    assert got["A"].avg_quality_reject == 0.1 and got["B"].avg_quality_reject == 0.1
    assert got["A"].score_quality == 5.0 and got["B"].score_quality == 5.0


def test_supplier_without_lead_times_has_null_score_and_low_tier(spark):
    got = scores_of(spark, sup("A", "B", "C"), [rec("A", lead=None), rec("B", lead=10), rec("C", lead=50)])
    assert got["A"].composite_score is None and got["A"].risk_tier == M.LOW_TIER
    assert got["B"].composite_score is not None
    nulls = S.null_score_suppliers(
        S.scored_suppliers(suppliers_df(spark, sup("A", "B", "C")),
                           records_df(spark, [rec("A", lead=None), rec("B", lead=10), rec("C", lead=50)]))
    ).collect()
    assert [(r.supplier_id, r.missing_factors, r.risk_tier) for r in nulls] == [("A", ["score_lead_time"], M.LOW_TIER)]


def test_null_factor_with_constant_rest_gets_fifty(spark):
    got = scores_of(spark, sup("A", "B", "C"), [rec("A", lead=None), rec("B", lead=40), rec("C", lead=40)])
    assert {r.score_lead_time for r in got.values()} == {7.5}


def test_composite_rounds_half_to_even_and_tiers_on_rounded(spark):
    df = spark.createDataFrame([(59.996,), (39.995,), (24.994,)], "total double")
    out = df.select(F.rint(F.col("total") * 100) / 100).collect()
    assert [r[0] for r in out] == [60.0, 39.99, 24.99]
    from supplyrisk.functions.labels import risk_tier
    tiers = spark.createDataFrame([(60.0,), (None,), (24.99,)], "s double").select(risk_tier(F.col("s"))).collect()
    assert [r[0] for r in tiers] == ["🔴 CRITICAL", M.LOW_TIER, M.LOW_TIER]


def _scores(spark, rows):
    return spark.createDataFrame(rows, "supplier_id string, supplier_name string, country string, region string, "
                                       "composite_score double, risk_tier string, scored_on date")


def test_country_alert_uses_unrounded_mean(spark):
    scores = _scores(spark, [("A", "a", "X", "R", 60.0, "🔴 CRITICAL", None), ("B", "b", "X", "R", 59.99, "🟠 HIGH", None)])
    records = records_df(spark, [rec("A"), rec("A"), rec("B")])
    row = A.country_dependency(records, scores).first()
    assert row.avg_risk_score == 60.0 and row.dependency_alert == "HIGH DEPENDENCY"


def test_material_mean_rounds_half_away_from_zero(spark):
    scores = _scores(spark, [("A", "a", "X", "R", 40.0, "🟠 HIGH", None), ("B", "b", "X", "R", 40.01, "🟠 HIGH", None)])
    records = records_df(spark, [rec("A"), rec("B")])
    assert A.sole_source_materials(records, scores).first().avg_risk_score == 40.01


def test_zero_total_spend_gives_null_shares(spark):
    scores = _scores(spark, [("A", "a", "X", "R", 50.0, "🟠 HIGH", None)])
    records = records_df(spark, [rec("A", spend=0.0)])
    assert A.country_dependency(records, scores).first().spend_concentration_pct is None
    row = A.spend_risk_index(records, scores).first()
    assert row.spend_share_pct is None and row.spend_risk_index == 0.0


def test_null_status_and_age_read_as_compliant(spark):
    scores = _scores(spark, [("A", "a", "X", "R", 50.0, "🟠 HIGH", None)])
    records = records_df(spark, [rec("A", status=None, audit=None), rec("A", status="none", audit=10)])
    flags = {(r.regulatory_compliance, r.compliance_flag) for r in A.compliance_gaps(records, scores).collect()}
    assert flags == {(None, M.COMPLIANT), ("none", M.COMPLIANT)}


def test_namesakes_stay_apart_in_dashboard_and_merge_in_spend_index(spark):
    scores = _scores(spark, [("A", "same", "X", "R", 50.0, "🟠 HIGH", None), ("B", "same", "X", "R", 50.0, "🟠 HIGH", None)])
    records = records_df(spark, [rec("A"), rec("B")])
    assert A.supplier_dashboard(records, scores).count() == 2
    rows = A.spend_risk_index(records, scores).collect()
    assert len(rows) == 1 and rows[0].total_spend_usd == 2000.0


def test_equal_status_and_age_merge_in_compliance_gaps(spark):
    scores = _scores(spark, [("A", "a", "X", "R", 50.0, "🟠 HIGH", None)])
    records = records_df(spark, [rec("A", material="M1"), rec("A", material="M2")])
    rows = A.compliance_gaps(records, scores).collect()
    assert len(rows) == 1 and rows[0].materials_supplied == 2


def test_null_material_is_a_group_in_sourcing_but_not_in_material_view(spark):
    scores = _scores(spark, [("A", "a", "X", "R", 50.0, "🟠 HIGH", None)])
    records = records_df(spark, [rec("A", material=None), rec("A", material="M1")])
    assert {r.material for r in A.sole_source_materials(records, scores).collect()} == {None, "M1"}
    assert {r.material for r in R.material_risk(records, scores).collect()} == {"M1"}


def test_empty_records_give_empty_results_with_schemas(spark):
    suppliers = suppliers_df(spark, sup("A"))
    records = records_df(spark, [])
    wide = S.scored_suppliers(suppliers, records)
    scores = S.risk_scores(wide)
    assert wide.count() == 0 and scores.columns == ["supplier_id", "supplier_name", "country", "region",
                                                    "composite_score", "risk_tier", "scored_on"]
    for df in (A.supplier_dashboard(records, scores), A.country_dependency(records, scores),
               A.sole_source_materials(records, scores), R.scorecard(wide), R.tier_distribution(wide)):
        assert df.count() == 0
    avg = R.average_risk_score(scores).collect()
    assert len(avg) == 1 and avg[0].avg_risk_score is None


def test_scorecard_spend_formatting(spark):
    wide = spark.createDataFrame(
        [("A", "a", "X", "R", 50.0, "🟠 HIGH", 1, 1234567.5), ("B", "b", "X", "R", 40.0, "🟠 HIGH", 1, -1234.0),
         ("C", "c", "X", "R", None, M.LOW_TIER, 1, None), ("D", "d", "X", "R", 50.0, "🟠 HIGH", 1, 2.5)],
        "supplier_id string, supplier_name string, country string, region string, composite_score double, "
        "risk_tier string, total_materials long, total_spend double",
    )
    rows = R.scorecard(wide).collect()
    assert [(r.position, r.supplier_name, r.total_spend) for r in rows] == [
        (0, "a", "$1,234,568"), (1, "d", "$2"), (2, "b", "$-1,234"), (3, "c", None)
    ]
