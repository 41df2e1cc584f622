"""The plan to shift spend keeps its limits and puts the riskiest spend first."""

import random
from collections import defaultdict

import pytest

from supplyrisk.operators import partials as P
from supplyrisk.operators import shift
from supplyrisk.plans import jobs
from tests.fixtures import records_df


def check_plan(plan, spend, scores, limits, min_score=40):
    """``plan`` moves no more than there is, and leaves nothing with a supplier that a receiver should take."""
    moved, taken, lowest = defaultdict(float), defaultdict(float), {}
    for r in plan:
        assert r.moved_usd > 0 and r.from_score == scores[r.from_supplier_id] >= min_score > r.to_score == scores[r.to_supplier_id]
        assert (r.to_supplier_id, r.material) in spend
        moved[r.from_supplier_id, r.material] += r.moved_usd
        taken[r.to_supplier_id] += r.moved_usd
        lowest[r.to_supplier_id] = min(r.from_score, lowest.get(r.to_supplier_id, 101))
    assert len({(r.from_supplier_id, r.to_supplier_id, r.material) for r in plan}) == len(plan)
    assert all(taken[s] <= limits[s] + 0.01 for s in taken)
    receivers = defaultdict(list)
    for s, material in spend:
        if scores[s] is not None and scores[s] < min_score:
            receivers[material].append(s)
    for (s, material), amount in spend.items():
        assert moved[s, material] <= max(amount, 0) + 0.01
        if scores[s] is not None and scores[s] >= min_score and amount - moved[s, material] >= 1:
            for r in receivers[material]:
                assert taken[r] > limits[r] - 1 and lowest.get(r, 101) >= scores[s]


@pytest.mark.parametrize("seed", [1, 2])
def test_riskiest_spend_moves_first(spark, seed):
    draw = random.Random(seed)
    scores = {f"S{i:02}": draw.choice([None, 10.0, 20.0, 35.5, 40.0, 55.0, 70.0, 90.0]) for i in range(40)}
    rows = [(s, f"M{draw.randrange(8)}", draw.choice([-50, 0, None, 10, 100, 1000.25])) for s in scores for _ in range(6)]
    records = records_df(spark, [(s, m, amount, 10, 90, 1, 0, 5, "FDA", 30, 0) for s, m, amount in rows])
    spend, total = defaultdict(float), defaultdict(float)
    for s, m, amount in rows:
        spend[s, m] += amount or 0
        total[s] += amount or 0
    given = spark.createDataFrame(list(scores.items()), "supplier_id string, composite_score double")
    plan = shift.spend_shift_plan(records, given, P.record_partials(records, ["supplier_id"]), growth=0.5).collect()
    assert len(plan) > 5
    check_plan(plan, spend, scores, {s: max(0.5 * t, 0) for s, t in total.items()})


def test_a_full_receiver_prefers_riskier_spend(spark):
    rows = [("R", "M1", 500), ("R", "M2", 500), ("A", "M1", 80), ("B", "M2", 150), ("C", "M3", 99)]
    records = records_df(spark, [(s, m, amount, 10, 90, 1, 0, 5, "FDA", 30, 0) for s, m, amount in rows])
    given = spark.createDataFrame([("R", 10.0), ("A", 50.0), ("B", 60.0), ("C", 99.0)], "supplier_id string, composite_score double")
    plan = shift.spend_shift_plan(records, given, P.record_partials(records, ["supplier_id"])).collect()
    assert sorted(map(tuple, plan)) == [("A", "R", "M1", 50.0, 10.0, 50.0), ("B", "R", "M2", 60.0, 10.0, 150.0)]


def test_materials_with_the_same_receivers_need_few_rounds(spark, monkeypatch):
    n, rounds, offers = 12, [], shift._offers
    monkeypatch.setattr(shift, "_offers", lambda *tables: rounds.append(1) or offers(*tables))
    rows = [(f"R{i}", f"M{k}", 50) for i in range(n) for k in range(n)] + [(f"G{k}", f"M{k}", 120) for k in range(n)]
    records = records_df(spark, [(s, m, amount, 10, 90, 1, 0, 5, "FDA", 30, 0) for s, m, amount in rows])
    scores = {f"R{i}": 10.0 for i in range(n)} | {f"G{k}": 50.0 + k for k in range(n)}
    given = spark.createDataFrame(list(scores.items()), "supplier_id string, composite_score double")
    plan = shift.spend_shift_plan(records, given, P.record_partials(records, ["supplier_id"])).collect()
    assert sum(r.moved_usd for r in plan) == 120 * n  # each receiver has room for one giver's spend
    assert len(rounds) <= 8


def test_stored_tables_get_a_sound_plan(spark, data_dir):
    source = f"{data_dir}/sf0.001"
    wide = jobs.score_suppliers(spark, source).collect()
    scores = defaultdict(lambda: None, {r.supplier_id: r.composite_score for r in wide})
    spend = {
        (r.supplier_id, r.material): r.spend or 0
        for r in jobs.records_of(spark, source).where("material IS NOT NULL").groupBy("supplier_id", "material").agg({"annual_spend_usd": "sum"})
        .withColumnRenamed("sum(annual_spend_usd)", "spend").collect()
    }
    plan = jobs.spend_shift_plan(spark, source).collect()
    assert plan
    check_plan(plan, spend, scores, {r.supplier_id: max(0.2 * (r.total_spend or 0), 0) for r in wide})


def test_nothing_to_shift(spark):
    records = records_df(spark, [])
    given = spark.createDataFrame([], "supplier_id string, composite_score double")
    assert shift.spend_shift_plan(records, given, P.record_partials(records, ["supplier_id"])).count() == 0
