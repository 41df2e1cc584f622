"""Current supply, companies of several supplier ids, and scores against later outcomes, on rows worked out by hand."""

import datetime as dt

import pytest

from supplyrisk import schemas
from supplyrisk.operators import backtest, companies, current, scoring
from supplyrisk.plans import follow_up
from tests.fixtures import record_row, records_df, suppliers_df

MAY, JULY = dt.date(2025, 5, 1), dt.date(2025, 7, 1)
ARRIVED = dt.datetime(2025, 8, 1)


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def stored(spark, given):
    """Stored records of id, supplier, material, spend and date."""
    return spark.createDataFrame(
        [(i, *record_row(s, m, spend, 10, 90, 1, 0, 5, "FDA", 30, 0, day)) for i, s, m, spend, day in given], schemas.STORED_RECORDS
    )


def feed(spark, given):
    """Feed records of supplier, material, spend, date and arrival."""
    return spark.createDataFrame(
        [(s, "n", "c", "r", m, float(spend), 10, 90.0, 1.0, False, 5, "FDA", 30, day, at) for s, m, spend, day, at in given], schemas.FEED
    )


def test_the_latest_record_of_each_pair_is_current(spark, scratch_dir):
    suppliers = suppliers_df(spark, [("S1", "A", "x", "r"), ("S1", "B", "x", "r"), ("S2", "C", "y", "r")])
    records = stored(spark, [
        (1, "S1", "M1", 1, MAY), (2, "S1", "M1", 2, MAY), (3, "S1", "M1", 3, None), (4, "S1", "M2", 4, JULY), (4, "S1", "M2", 4, JULY),
        (5, "S2", "M1", 5, MAY), (6, "S9", "M1", 6, MAY), (7, "S2", None, 7, JULY), (8, "S2", "M3", 8, None),
    ])
    arrivals = [
        ("S1", "M2", 40, "2025-05-01", ARRIVED),  # late: the stored record is of a later date
        ("S2", "M1", 50, "2025-05-01", ARRIVED), ("S2", "M1", 51, "2025-05-01", ARRIVED),  # of one date and arrival
        ("S2", "M1", 59, "2025-05-01", ARRIVED - dt.timedelta(1)), ("S2", "M3", 80, "no date", ARRIVED), ("S8", "M1", 1, "2025-07-01", ARRIVED),
    ]
    once = follow_up.refresh_current_supply(suppliers, records, feed(spark, arrivals), f"{scratch_dir}/supply")
    expected = [("S1", "M1", 2.0, MAY), ("S1", "M2", 4.0, JULY), ("S2", "M1", 51.0, MAY), ("S2", "M3", 80.0, None)]
    assert rows(once.select("supplier_id", "material", "annual_spend_usd", "record_date")) == expected
    again = follow_up.refresh_current_supply(suppliers, records.orderBy("material"), feed(spark, arrivals[::-1] * 2), f"{scratch_dir}/supply")
    assert rows(again) == rows(once)
    # All suppliers are alike, so every factor scales to 50.
    assert {r.composite_score for r in once.collect()} == {50.0}


def test_current_supply_of_empty_tables(spark):
    assert current.current_records(stored(spark, []), feed(spark, [])).count() == 0


def test_companies_join_ids_through_shared_names(spark):
    suppliers = suppliers_df(spark, [
        ("S1", " Acme", "India", "r"), ("S2", "ACME", "india ", "r"), ("S2", "Beta", "x", "r"), ("S3", "beta", "X", "r"),
        ("S4", "Acme", None, "r"), ("S5", "Acme", "Peru", "r"), ("S6", None, None, "r"), ("S6", None, None, "r"),
    ])
    of = lambda s, m, spend: (s, m, spend, 10, 90, 1, 0, 5, "FDA", 30, 0)
    records = records_df(spark, [
        of("S1", "M1", 10), of("S3", "M1", 5), of("S2", "M2", 1), of("S5", "M2", 2), of("S1", None, 7), of("S9", "M4", 9),
        of(None, "M4", 9), of("S4", "M4", 3), of("S4", "M4", 3),
    ])
    scores = scoring.risk_scores(scoring.scored_suppliers(suppliers, records))
    for per_split in (1, 10**6):
        assert rows(companies.company_dependency(suppliers, records, scores, rows_per_split=per_split)) == [
            ("S1", 3, 23.0, 50.0, 2, 1, 1), ("S4", 1, 6.0, 50.0, 1, 1, 0), ("S5", 1, 2.0, 50.0, 1, 0, 0), ("S6", 1, None, None, 0, 0, 0),
        ]


def test_later_outcomes_follow_the_scores(spark):
    suppliers = suppliers_df(spark, [(f"S{i}", "n", "c", "r") for i in range(5)])
    # Lead times alone differ before the cutoff, so scores rise with the id: S0 below S1 below S2 and S3, which tie.
    before = [record_row(f"S{i}", "M", 1, lead, 90, 1, 0, 5, "FDA", 30, 0, MAY) for i, lead in enumerate((10, 20, 30, 30))]
    after = [record_row(f"S{i}", "M", 1, lead, 90, 1, 1, 9, "FDA", 99, n, JULY) for i, lead, n in ((0, 5, 3), (1, 6, 2), (2, 7, 1), (3, 9, 1), (4, 99, 99))]
    records = spark.createDataFrame(before + after, schemas.RECORDS)
    got = {r.measure: r for r in backtest.backtest(suppliers, records, "2025-06-30").collect()}
    assert {r.supplier_count for r in got.values()} == {4}
    assert got["disruption_incidents"].rank_correlation == pytest.approx(-1)
    # Ranks 1, 2, 3.5, 3.5 against 1, 2, 3, 4.
    assert got["lead_time_days"].rank_correlation == pytest.approx(4.5 / (4.5 * 5) ** 0.5)
    assert got["on_time_delivery_pct"].rank_correlation is None
    # Scores 42.5, 50, 57.5 and 57.5: all high.
    assert (got["lead_time_days"].high_mean, got["lead_time_days"].critical_mean, got["lead_time_days"].low_mean) == (6.75, None, None)
    none = backtest.backtest(suppliers, records.limit(0), "2025-06-30").collect()
    assert sorted(r.measure for r in none) == sorted(backtest.OUTCOMES) and {r.supplier_count for r in none} == {0}
