"""Sketch-estimated distinct counts stay within 5% of the exact counts; every other column is exact."""

import pytest

from supplyrisk.plans import jobs


def within(estimate, exact, tolerance=0.05):
    return abs(estimate - exact) <= tolerance * exact


@pytest.mark.parametrize("tables", ["odd", "sf0.01"])
def test_approx_country_dependency(spark, data_dir, tables):
    source = f"{data_dir}/{tables}"
    approx = {(r.country, r.region): r for r in jobs.approx_country_dependency(spark, source).collect()}
    exact = {(r.country, r.region): r for r in jobs.country_dependency(spark, source).collect()}
    assert approx.keys() == exact.keys()
    for key, e in exact.items():
        a = approx[key]
        assert within(a.supplier_count, e.supplier_count) and within(a.unique_materials, e.unique_materials)
        assert (a.total_spend_usd, a.avg_risk_score, a.spend_concentration_pct, a.dependency_alert) == (
            e.total_spend_usd, e.avg_risk_score, e.spend_concentration_pct, e.dependency_alert)


@pytest.mark.parametrize("tables", ["odd", "sf0.01"])
def test_approx_material_risk(spark, data_dir, tables):
    source = f"{data_dir}/{tables}"
    approx = {r.material: r for r in jobs.approx_material_risk(spark, source).collect()}
    exact = {r.material: r for r in jobs.material_risk(spark, source).collect()}
    assert approx.keys() == exact.keys()
    for key, e in exact.items():
        a = approx[key]
        assert within(a.supplier_count, e.supplier_count)
        assert (a.avg_risk_score, a.total_spend) == (e.avg_risk_score, e.total_spend)
