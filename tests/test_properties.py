"""Properties over small random tables: bounds, order independence, monotone tiers, consistent spend."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from supplyrisk import schemas
from supplyrisk.functions.labels import risk_tier
from supplyrisk.operators import analytics as A
from supplyrisk.operators import scoring as S

IDS = ["A", "B", "C", "D"]
def maybe(s):
    return st.one_of(st.none(), s)


record = st.tuples(
    st.sampled_from(IDS + ["Z", None]),
    maybe(st.sampled_from(["M1", "M2", "m1 ", "M3"])),
    maybe(st.integers(-500, 900_000).map(lambda c: c / 100)),
    maybe(st.integers(1, 420)),
    maybe(st.integers(600, 990).map(lambda c: c / 10)),
    maybe(st.integers(10, 800).map(lambda c: c / 100)),
    maybe(st.integers(0, 1)),
    maybe(st.integers(1, 10)),
    maybe(st.sampled_from(["FDA", "EMA", "Both", "None", "fda"])),
    maybe(st.integers(30, 729)),
    maybe(st.integers(0, 5)),
)

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
SUPPLIERS = [("A", "a", "India", "Asia"), ("B", "b", "India", "Asia"), ("C", "c", "USA", None), ("D", "a", "USA", "Americas")]


def frames(spark, rows):
    suppliers = spark.createDataFrame(SUPPLIERS, schemas.SUPPLIERS)
    records = spark.createDataFrame([r + (dt.date(2025, 1, 1),) for r in rows], schemas.RECORDS)
    return suppliers, records


@SETTINGS
@given(st.lists(record, min_size=1, max_size=40))
def test_scores_are_bounded_and_order_independent(spark, rows):
    suppliers, records = frames(spark, rows)
    wide = S.score_suppliers(suppliers, records, as_of="2025-01-01")
    got = sorted(tuple(r) for r in wide.collect())
    for r in got:
        assert r[20] is None or 0 <= r[20] <= 100
    shuffled = spark.createDataFrame(list(reversed(records.collect())), schemas.RECORDS).repartition(5)
    again = sorted(tuple(r) for r in S.score_suppliers(suppliers, shuffled, as_of="2025-01-01").collect())
    assert got == again


@SETTINGS
@given(st.lists(record, min_size=1, max_size=40))
def test_spend_agrees_across_queries(spark, rows):
    suppliers, records = frames(spark, rows)
    scores = S.risk_scores(S.scored_suppliers(suppliers, records))
    totals = []
    for df, col in ((A.supplier_dashboard(records, scores), "total_annual_spend_usd"),
                    (A.country_dependency(records, scores), "total_spend_usd"),
                    (A.sole_source_materials(records, scores), "total_spend_usd"),
                    (A.spend_risk_index(records, scores), "total_spend_usd")):
        totals.append(round(df.agg(F.sum(col)).first()[0] or 0.0, 4))
    assert len(set(totals)) == 1


@SETTINGS
@given(st.lists(maybe(st.integers(0, 10000).map(lambda h: h / 100)), min_size=2, max_size=30))
def test_tier_never_decreases_with_score(spark, scores):
    df = spark.createDataFrame([(s,) for s in scores], "s double").select("s", risk_tier(F.col("s")).alias("t"))
    order = {"🟢 LOW": 0, "🟡 MEDIUM": 1, "🟠 HIGH": 2, "🔴 CRITICAL": 3}
    ranked = sorted((r.s, order[r.t]) for r in df.collect() if r.s is not None)
    assert all(a[1] <= b[1] for a, b in zip(ranked, ranked[1:]))
