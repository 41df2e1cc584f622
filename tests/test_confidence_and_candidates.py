"""Trust in risk tiers against all possible redraws, and candidates to qualify, on rows made up for the tests."""

from itertools import product

import pytest

from supplyrisk.operators import candidates, confidence
from supplyrisk.operators import scoring as S
from tests.fixtures import records_df, suppliers_df

NAMES = ["p_critical", "p_high", "p_medium", "p_low"]


def record(supplier, lead=10, sole=0, geo=5, material="M1", incidents=0):
    return (supplier, material, 1, lead, 90, 1, sole, geo, "FDA", 30, incidents)


def tier_shares(scores):
    """Shares of scores per tier; one that is not defined counts as the lowest."""
    tiers = [0 if s is not None and s >= 60 else 1 if s is not None and s >= 40 else 2 if s is not None and s >= 25 else 3 for s in scores]
    return [tiers.count(i) / len(tiers) for i in range(4)]


def test_tier_shares_match_all_redraws(spark):
    own = [record("S1", 100, 1, 9), record("S1", None, 0, 2), record("S1", 20, 0, 9, incidents=3)]
    others = [record("S2", 0, 0, 1), record("S3", 100, 1, 10, incidents=6), record("S4", 50, 1, 5), record("S4", 50, 1, 5)]
    suppliers = suppliers_df(spark, [(s, "n", "c", "r") for s in ("S1", "S2", "S3", "S4")] + [("S1", "other", "c", "r")])
    records = records_df(spark, own + others)
    found = {(r.supplier_id, r.supplier_name): r for r in confidence.tier_confidence(records, S.scored_suppliers(suppliers, records)).collect()}
    assert len(found) == 5

    def score(rows):
        """Lead time, sole source, region and incidents lie between 0 and 100, 0 and 1, 1 and 10, 0 and 6; the rest is constant."""
        leads = [r[3] for r in rows if r[3] is not None]
        if not leads:
            return None
        mean = lambda i: sum(r[i] for r in rows) / len(rows)
        return round(mean(6) * 30 + (mean(7) - 1) / 9 * 20 + sum(leads) / len(leads) * 0.15 + sum(r[10] for r in rows) / 6 * 5 + 15, 2)

    expected = tier_shares([score(rows) for rows in product(own, repeat=3)])
    for name in ("n", "other"):
        row = found["S1", name]
        assert [row[c] for c in NAMES] == pytest.approx(expected, abs=0.04) and row.record_count == 3
    for supplier in ("S2", "S3", "S4"):  # one record, or only identical ones
        row = found[supplier, "n"]
        assert [row[c] for c in NAMES] == tier_shares([row.composite_score])


def test_many_records_give_the_shares_of_redraws(spark):
    rows = [record("S1", 10 * (i % 9), int(i % 10 < 3), 1 + i % 7, incidents=i % 2) for i in range(120)]
    rows += [record("S2", None, i % 2) for i in range(100)] + [record("S3", 0, 0, 1), record("S4", 90, 1, 9, incidents=99)]
    suppliers, records = suppliers_df(spark, [(f"S{i}", "n", "c", "r") for i in range(1, 5)]), records_df(spark, rows)
    wide = S.scored_suppliers(suppliers, records)
    drawn = {r.supplier_id: r for r in confidence.tier_confidence(records, wide).collect()}
    estimated = {r.supplier_id: r for r in confidence.tier_confidence(records, wide, drawn_rows=1).collect()}
    assert 0.05 < drawn["S1"].p_high < 0.95
    assert [drawn["S2"][c] for c in NAMES] == [0, 0, 0, 1]  # never reports a lead time
    for supplier, row in drawn.items():
        assert [estimated[supplier][c] for c in NAMES] == pytest.approx([row[c] for c in NAMES], abs=0.04)
        assert sum(estimated[supplier][c] for c in NAMES) == pytest.approx(1)


def test_no_suppliers_no_confidence(spark):
    suppliers, records = suppliers_df(spark, []), records_df(spark, [])
    assert confidence.tier_confidence(records, S.scored_suppliers(suppliers, records)).count() == 0


def test_candidates_have_the_most_similar_range(spark):
    ranges = {"S1": ["Only", " a", "B"], "S2": ["A", "b "], "S3": ["a", "b"], "S4": ["a", "c"], "S5": ["b"], "S6": ["x"], "S7": ["c", None], "S8": ["a", "b"]}
    suppliers = suppliers_df(spark, [(s, "n", "c", "r") for s in ranges if s != "S8"])  # S8 is unknown
    rows = [record(s, lead=0 if s == "S3" else 50, material=m) for s, given in ranges.items() for m in given]
    records = records_df(spark, rows + rows[:2])
    found = candidates.candidate_suppliers(records, S.risk_scores(S.scored_suppliers(suppliers, records)), k=3)
    assert sorted(tuple(r)[:6] for r in found.collect()) == [
        ("only", "S1", 1, "S3", 2, 2 / 3),  # as similar as S2, less risky
        ("only", "S1", 2, "S2", 2, 2 / 3),
        ("only", "S1", 3, "S5", 1, 1 / 3),
    ]


def test_suppliers_of_equal_ranges_are_candidates_for_each_other(spark):
    names = [f"S{i}" for i in range(6)]
    rows = [record(s, material=m) for s in names for m in ("shared", f"own {s}")]
    suppliers, records = suppliers_df(spark, [(s, "n", "c", "r") for s in names]), records_df(spark, rows)
    found = candidates.candidate_suppliers(records, S.risk_scores(S.scored_suppliers(suppliers, records)), k=2).collect()
    expected = {(s, rank + 1, other) for s in names for rank, other in enumerate([o for o in names if o != s][:2])}
    assert {(r.current_supplier_id, r.candidate_rank, r.candidate_supplier_id) for r in found} == expected


def test_shared_materials_are_counted_where_they_are(spark):
    ranges = {n: {m for m in range(40) if (m * 7 + n) % (n + 2) < 2} for n in range(12)}
    materials = spark.createDataFrame([(f"m{m}", n) for n, of in ranges.items() for m in of], "material string, number int")
    present = spark.createDataFrame([(n,) for n in range(5)], "number int")
    candidates.ensure_checkpoint_dir(spark)
    expected = {(p, n, len(ranges[p] & ranges[n])) for p in range(5) for n in ranges if ranges[p] & ranges[n]}
    for most in (1000, 20):  # in one part and in several
        found = [tuple(r) for part in candidates.shared_counts(materials, present, most) for r in part.collect()]
        assert sorted(found) == sorted(expected)
