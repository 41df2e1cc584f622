"""Hand-derived results on a six-supplier fixture whose scores sit on the tier thresholds."""

import pytest

from supplyrisk import model as M
from supplyrisk.operators import analytics as A
from supplyrisk.operators import reports as R
from supplyrisk.operators import scoring as S
from tests.fixtures import DAY, golden


@pytest.fixture(scope="module")
def tables(spark):
    suppliers, records = golden(spark)
    wide = S.scored_suppliers(suppliers, records, as_of=DAY).cache()
    return suppliers, records, wide, S.risk_scores(wide)


def test_scores_and_tiers_on_thresholds(tables):
    _, _, wide, _ = tables
    got = {r.supplier_id: (r.composite_score, r.risk_tier) for r in wide.collect()}
    assert got == {
        "S1": (100.0, "🔴 CRITICAL"),
        "S2": (60.0, "🔴 CRITICAL"),
        "S3": (40.0, "🟠 HIGH"),
        "S4": (25.0, "🟡 MEDIUM"),
        "S5": (0.0, "🟢 LOW"),
    }


def test_factor_points(tables):
    _, _, wide, _ = tables
    s2 = wide.filter("supplier_id = 'S2'").first()
    assert (s2.score_sole_source, s2.score_geo, s2.score_lead_time, s2.score_delivery) == pytest.approx((30, 10, 6, 6))
    assert (s2.score_quality, s2.score_audit, s2.score_disruptions) == pytest.approx((4.75, 1.25, 2))
    assert s2.scored_on == DAY


def test_risk_summary_order(tables):
    _, _, _, scores = tables
    assert [r.supplier_id for r in R.risk_summary(scores).collect()] == ["S1", "S2", "S3", "S4", "S5"]


def test_supplier_dashboard(tables):
    _, records, _, scores = tables
    rows = A.supplier_dashboard(records, scores).collect()
    assert [r.supplier_id for r in rows] == ["S1", "S2", "S3", "S4", "S5"]
    assert [r.total_materials_supplied for r in rows] == [2, 1, 2, 2, 1]
    assert [r.sole_source_count for r in rows] == [2, 1, 1, 0, 0]


def test_country_dependency(tables):
    _, records, _, scores = tables
    rows = A.country_dependency(records, scores).collect()
    got = [(r.country, r.supplier_count, r.unique_materials, r.total_spend_usd, r.avg_risk_score,
            r.spend_concentration_pct, r.dependency_alert) for r in rows]
    assert got == [
        ("India", 2, 3, 12000000.0, 86.67, 60.0, "CRITICAL DEPENDENCY"),
        ("Germany", 1, 2, 2000000.0, 40.0, 10.0, "HIGH DEPENDENCY"),
        ("USA", 1, 2, 5500000.0, 25.0, 27.5, "MODERATE DEPENDENCY"),
        ("France", 1, 1, 250000.0, 0.0, 1.25, "LOW DEPENDENCY"),
    ]


def test_sole_source_materials(tables):
    _, records, _, scores = tables
    rows = A.sole_source_materials(records, scores).collect()
    got = [(r.material, r.supplier_count, r.sole_source_suppliers, r.total_spend_usd, r.avg_risk_score,
            r.sourcing_risk_flag) for r in rows]
    assert got == [
        ("M3", 2, 2, 6000000.0, 50.0, M.PARTIAL_SOLE_SOURCE),
        ("M2", 1, 1, 3000000.0, 100.0, M.SINGLE_SOURCE),
        ("M1", 3, 1, 8000000.0, 55.0, M.PARTIAL_SOLE_SOURCE),
        ("M4", 2, 0, 2750000.0, 12.5, M.MULTI_SOURCED),
    ]


def test_high_risk_watchlist(tables):
    _, records, _, scores = tables
    rows = A.high_risk_watchlist(records, scores).collect()
    got = [(r.supplier_id, r.regulatory_compliance, r.total_annual_spend) for r in rows]
    assert got == [("S1", "FDA", 3000000.0), ("S1", "None", 4000000.0), ("S2", "Both", 5000000.0),
                   ("S3", "EMA", 2000000.0)]
    critical = A.critical_watchlist(records, scores).collect()
    assert [(r.supplier_id, r.regulatory_compliance) for r in critical] == [("S1", "FDA"), ("S1", "None"), ("S2", "Both")]


def test_compliance_gaps(tables):
    _, records, _, scores = tables
    rows = A.compliance_gaps(records, scores).collect()
    got = [(r.last_audit_days_ago, r.compliance_flag) for r in rows]
    assert got == [
        (894, M.NON_COMPLIANT), (366, M.AUDIT_OVERDUE), (365, M.AUDIT_DUE_SOON), (359, M.AUDIT_DUE_SOON),
        (181, M.AUDIT_DUE_SOON), (180, M.COMPLIANT), (175, M.COMPLIANT), (30, M.COMPLIANT),
    ]


def test_spend_risk_index(tables):
    _, records, _, scores = tables
    rows = A.spend_risk_index(records, scores).collect()
    got = [(r.supplier_name, r.total_spend_usd, r.spend_share_pct, r.spend_risk_index, r.strategic_flag) for r in rows]
    assert got == [
        ("Alder", 7000000.0, 35.0, 7.0, M.STRATEGIC_PRIORITY),
        ("Birch", 5000000.0, 25.0, 3.0, M.HIGH_RISK_MODERATE_SPEND),
        ("Dogwood", 5500000.0, 27.5, 1.375, M.HIGH_SPEND_MONITOR),
        ("Cedar", 2000000.0, 10.0, 0.8, M.HIGH_RISK_MODERATE_SPEND),
        ("Elm", 250000.0, 1.25, 0.0, M.ACCEPTABLE),
    ]


def test_country_summary_and_series(tables):
    _, _, wide, _ = tables
    rows = R.country_summary(wide).collect()
    assert [(r.country, r.avg_risk_score, r.score_label, len(r.bar), r.band) for r in rows] == [
        ("India", 80.0, "80.0", 16, "red"),
        ("Germany", 40.0, "40.0", 8, "yellow"),
        ("USA", 25.0, "25.0", 5, "green"),
        ("France", 0.0, "0.0", 0, "green"),
    ]
    colors = [r.color for r in R.country_score_series(wide).collect()]
    assert colors == ["#E74C3C", "#E67E22", "#F1C40F", "#27AE60"]


def test_tier_distribution(tables):
    _, _, wide, _ = tables
    rows = R.tier_distribution(wide).collect()
    assert [(r.risk_tier, r.supplier_count, r.share_pct) for r in rows] == [
        ("🔴 CRITICAL", 2, 40.0), ("🟠 HIGH", 1, 20.0), ("🟡 MEDIUM", 1, 20.0), ("🟢 LOW", 1, 20.0)
    ]


def test_scorecard(tables):
    _, _, wide, _ = tables
    rows = R.scorecard(wide).collect()
    assert [r.position for r in rows] == [0, 1, 2, 3, 4]
    assert rows[0].total_spend == "$7,000,000" and rows[0].supplier_name == "Alder"


def test_record_views(tables):
    _, records, wide, scores = tables
    assert R.enriched_records(records, scores).count() == 8
    assert R.average_risk_score(scores).first().avg_risk_score == pytest.approx(45.0)
    rollup = {(r.country, r.region): (r.avg_risk_score, r.supplier_count) for r in R.country_rollup(wide).collect()}
    assert rollup[("India", "Asia")] == (80.0, 2)
    materials = [r.material for r in R.material_risk(records, scores).collect()]
    assert materials == ["M2", "M1", "M3", "M4"]


def test_record_weighted_and_supplier_means_differ(tables):
    _, records, wide, scores = tables
    india_records = [r for r in A.country_dependency(records, scores).collect() if r.country == "India"][0]
    india_rollup = [r for r in R.country_rollup(wide).collect() if r.country == "India"][0]
    assert india_records.avg_risk_score == 86.67 and india_rollup.avg_risk_score == 80.0
