"""Jobs over a source folder holding ``supplier_master``, ``supply_chain_records`` and ``record_feed``.

Each job takes a SparkSession and the folder, reads the tables it needs with
their declared schemas and returns its result as a DataFrame. Jobs that write
keep their outputs in a fresh folder under the shared checkpoint directory and
return what they read back. Scores use the reporting period's pinned date
``AS_OF``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supplyrisk import schemas
from supplyrisk.operators import analytics as A
from supplyrisk.operators import quality as Q
from supplyrisk.operators import reports as R
from supplyrisk.operators import scoring as S
from supplyrisk.operators import changes as C
from supplyrisk.operators import backtest, candidates, companies, confidence, forecast, repair, shift, sourcing
from supplyrisk.operators import partials as P
from supplyrisk.plans import follow_up, runs
from supplyrisk.plans.workspace import ensure_checkpoint_dir, published_place, run_dir
from supplyrisk.sources import sinks
from supplyrisk.sources import tables as T

AS_OF = "2025-01-01"
#: The last days of the reporting year's months.
MONTH_ENDS = [str(dt.date(2025 + month // 12, month % 12 + 1, 1) - dt.timedelta(days=1)) for month in range(1, 13)]
FORECAST_CUTOFF = "2025-09-30"
BACKTEST_CUTOFF = "2025-06-30"


def suppliers_of(spark: SparkSession, source: str) -> DataFrame:
    return T.read_suppliers(spark, f"{source}/supplier_master.parquet")


def records_of(spark: SparkSession, source: str) -> DataFrame:
    return T.read_records(spark, f"{source}/supply_chain_records.parquet")


def stored_records_of(spark: SparkSession, source: str) -> DataFrame:
    return T.read_stored_records(spark, f"{source}/supply_chain_records.parquet")


def feed_of(spark: SparkSession, source: str) -> DataFrame:
    return T.read_feed(spark, f"{source}/record_feed.parquet")


def wide_of(spark: SparkSession, source: str) -> DataFrame:
    """The wide score frame from one scan of the records.

    The factor bounds and the score rows both read the per-supplier partials,
    so these are computed once and checkpointed.
    """
    ensure_checkpoint_dir(spark)
    per_supplier = P.record_partials(records_of(spark, source), ["supplier_id"]).checkpoint(eager=True)
    return S.scored_from_factors(S.factors_from_partials(per_supplier, suppliers_of(spark, source)), as_of=AS_OF)


def scores_of(spark: SparkSession, source: str) -> DataFrame:
    return S.risk_scores(wide_of(spark, source))


def grain_partials_and_scores(spark: SparkSession, source: str, grain: list[str]) -> tuple[DataFrame, DataFrame]:
    """Record partials at ``grain`` computed once (checkpointed) and the score rows merged from them.

    The grain includes the supplier id, so merging the partials to supplier
    grain gives the scoring aggregates; the records are scanned once.
    """
    ensure_checkpoint_dir(spark)
    per = P.record_partials(records_of(spark, source), grain).checkpoint(eager=True)
    per_supplier = per if grain == ["supplier_id"] else P.merge_partials(per, ["supplier_id"])
    factors = S.factors_from_partials(per_supplier, suppliers_of(spark, source))
    return per, S.risk_scores(S.scored_from_factors(factors, as_of=AS_OF))


def shared_scores(spark: SparkSession, source: str) -> tuple[DataFrame, DataFrame]:
    """Checkpointed per-supplier partials and the score rows derived from them."""
    return grain_partials_and_scores(spark, source, ["supplier_id"])


# ---------------------------------------------------------------- sources


def scan_suppliers(spark: SparkSession, source: str) -> DataFrame:
    return suppliers_of(spark, source)


def scan_records(spark: SparkSession, source: str) -> DataFrame:
    return records_of(spark, source)


def conform_records(spark: SparkSession, source: str) -> DataFrame:
    return T.conform_records(feed_of(spark, source))


# ---------------------------------------------------------------- scoring


def supplier_factors(spark: SparkSession, source: str) -> DataFrame:
    return S.supplier_factors(suppliers_of(spark, source), records_of(spark, source))


def minmax_normalize(spark: SparkSession, source: str) -> DataFrame:
    return S.normalized_factors(suppliers_of(spark, source), records_of(spark, source))


def weighted_factor_scores(spark: SparkSession, source: str) -> DataFrame:
    return S.weighted_factor_scores(suppliers_of(spark, source), records_of(spark, source))


def composite_score(spark: SparkSession, source: str) -> DataFrame:
    return S.composite_scores(suppliers_of(spark, source), records_of(spark, source))


def risk_tier(spark: SparkSession, source: str) -> DataFrame:
    return S.risk_tiers(suppliers_of(spark, source), records_of(spark, source))


def score_suppliers(spark: SparkSession, source: str) -> DataFrame:
    return wide_of(spark, source).select(*S.wide_columns())


def risk_scores_table(spark: SparkSession, source: str) -> DataFrame:
    """Publish the score snapshot at its fixed place and read it back."""
    return runs.publish_scores(wide_of(spark, source), published_place(spark, source, "risk_scores"))


def risk_summary(spark: SparkSession, source: str) -> DataFrame:
    return R.risk_summary(scores_of(spark, source))


def average_risk_score(spark: SparkSession, source: str) -> DataFrame:
    return R.average_risk_score(scores_of(spark, source))


def null_score_suppliers(spark: SparkSession, source: str) -> DataFrame:
    return S.null_score_suppliers(wide_of(spark, source))


# ---------------------------------------------------------------- analyst queries


def supplier_dashboard(spark: SparkSession, source: str) -> DataFrame:
    per, scores = grain_partials_and_scores(spark, source, ["supplier_id"])
    return A.supplier_dashboard_from_partials(per, scores)


def country_dependency(spark: SparkSession, source: str) -> DataFrame:
    per_supplier, scores = shared_scores(spark, source)
    return A.country_dependency(records_of(spark, source), scores, per_supplier=per_supplier)


def approx_country_dependency(spark: SparkSession, source: str) -> DataFrame:
    """One pass over the records: per-supplier partials and material sketches feed both scores and counts."""
    ensure_checkpoint_dir(spark)
    per = A.supplier_sketches(records_of(spark, source)).checkpoint(eager=True)
    factors = S.factors_from_partials(per.drop("__materials"), suppliers_of(spark, source))
    scores = S.risk_scores(S.scored_from_factors(factors, as_of=AS_OF))
    return A.approx_country_dependency_from_sketches(per, scores)


def sole_source_materials(spark: SparkSession, source: str) -> DataFrame:
    per_supplier, scores = shared_scores(spark, source)
    return A.sole_source_materials(records_of(spark, source), scores, per_supplier=per_supplier)


def high_risk_watchlist(spark: SparkSession, source: str) -> DataFrame:
    per, scores = grain_partials_and_scores(spark, source, A.STATUS_GRAIN)
    return A.high_risk_from_partials(per, scores)


def critical_watchlist(spark: SparkSession, source: str) -> DataFrame:
    per, scores = grain_partials_and_scores(spark, source, A.STATUS_GRAIN)
    return A.high_risk_from_partials(per, scores, min_score=A.critical_threshold())


def compliance_gaps(spark: SparkSession, source: str) -> DataFrame:
    """Scores from checkpointed supplier partials; the fine grain, nearly as large as the records, is never stored."""
    return A.compliance_gaps(records_of(spark, source), scores_of(spark, source))


def spend_risk_index(spark: SparkSession, source: str) -> DataFrame:
    per, scores = grain_partials_and_scores(spark, source, ["supplier_id"])
    return A.spend_risk_from_partials(per, scores)


# ---------------------------------------------------------------- reports


def scorecard(spark: SparkSession, source: str) -> DataFrame:
    return R.scorecard(wide_of(spark, source))


def country_summary(spark: SparkSession, source: str) -> DataFrame:
    return R.country_summary(wide_of(spark, source))


def supplier_score_series(spark: SparkSession, source: str) -> DataFrame:
    return R.supplier_score_series(wide_of(spark, source))


def country_score_series(spark: SparkSession, source: str) -> DataFrame:
    return R.country_score_series(wide_of(spark, source))


def tier_distribution(spark: SparkSession, source: str) -> DataFrame:
    return R.tier_distribution(wide_of(spark, source))


def spend_vs_risk(spark: SparkSession, source: str) -> DataFrame:
    return R.spend_vs_risk(wide_of(spark, source))


def enriched_records(spark: SparkSession, source: str) -> DataFrame:
    per_supplier, scores = shared_scores(spark, source)
    return R.enriched_records(records_of(spark, source), scores, per_supplier=per_supplier)


def enriched_records_keyed(spark: SparkSession, source: str) -> DataFrame:
    per_supplier, scores = shared_scores(spark, source)
    return R.enriched_records(stored_records_of(spark, source), scores, with_key=True, per_supplier=per_supplier)


def country_rollup(spark: SparkSession, source: str) -> DataFrame:
    return R.country_rollup(wide_of(spark, source))


def material_risk(spark: SparkSession, source: str) -> DataFrame:
    per_supplier, scores = shared_scores(spark, source)
    return R.material_risk(records_of(spark, source), scores, per_supplier=per_supplier)


def approx_material_risk(spark: SparkSession, source: str) -> DataFrame:
    per_supplier, scores = shared_scores(spark, source)
    return R.material_risk(records_of(spark, source), scores, approximate=True, per_supplier=per_supplier)


# ---------------------------------------------------------------- sourcing and outlook


def backup_suppliers(spark: SparkSession, source: str) -> DataFrame:
    per_supplier, scores = shared_scores(spark, source)
    return sourcing.backup_suppliers(records_of(spark, source), scores, per_supplier=per_supplier)


def candidate_suppliers(spark: SparkSession, source: str) -> DataFrame:
    per_supplier, scores = shared_scores(spark, source)
    return candidates.candidate_suppliers(records_of(spark, source), scores, per_supplier=per_supplier)


def spend_shift_plan(spark: SparkSession, source: str) -> DataFrame:
    per_supplier, scores = shared_scores(spark, source)
    return shift.spend_shift_plan(records_of(spark, source), scores, per_supplier)


def tier_confidence(spark: SparkSession, source: str) -> DataFrame:
    return confidence.tier_confidence(records_of(spark, source), wide_of(spark, source))


def material_exposure_by_country(spark: SparkSession, source: str) -> DataFrame:
    per_supplier, scores = shared_scores(spark, source)
    return sourcing.material_exposure_by_country(records_of(spark, source), scores, per_supplier=per_supplier)


def lead_time_forecast(spark: SparkSession, source: str) -> DataFrame:
    return forecast.lead_time_forecast(records_of(spark, source), FORECAST_CUTOFF)


# ---------------------------------------------------------------- published snapshots


def score_history(spark: SparkSession, source: str) -> DataFrame:
    """The year's month-end snapshots, kept in one history table."""
    path = published_place(spark, source, "score_history")
    return follow_up.store_score_history(suppliers_of(spark, source), records_of(spark, source), MONTH_ENDS, path)


def risk_model_backtest(spark: SparkSession, source: str) -> DataFrame:
    """Mid-year scores against the suppliers' second half of the year."""
    return backtest.backtest(suppliers_of(spark, source), records_of(spark, source), BACKTEST_CUTOFF)


def company_dependency(spark: SparkSession, source: str) -> DataFrame:
    per_supplier, scores = shared_scores(spark, source)
    return companies.company_dependency(suppliers_of(spark, source), records_of(spark, source), scores, per_supplier=per_supplier)


def current_supply(spark: SparkSession, source: str) -> DataFrame:
    """The stored records with the feed merged in, one row per supplier and material."""
    place = published_place(spark, source, "current_supply")
    return follow_up.refresh_current_supply(suppliers_of(spark, source), stored_records_of(spark, source), feed_of(spark, source), place)


def supplier_score_drift(spark: SparkSession, source: str) -> DataFrame:
    """Publish the scores before and after the feed, and compare the two snapshots as published."""
    place = f"{run_dir(spark, 'supplier_score_drift')}/risk_scores"
    earlier = runs.publish_scores(wide_of(spark, source), place)
    later = runs.rescore_with_feed(
        suppliers_of(spark, source), records_of(spark, source), feed_of(spark, source), place, as_of=AS_OF
    )
    return C.score_drift(earlier, later)


def reports_on_published_scores(spark: SparkSession, source: str) -> DataFrame:
    """Publish scores, let the feed arrive, and refresh the analyst reports with the scores as published."""
    out = run_dir(spark, "reports_on_published_scores")
    runs.publish_scores(wide_of(spark, source), f"{out}/risk_scores")
    grown = runs.with_feed(records_of(spark, source), feed_of(spark, source))
    return follow_up.reports_on_published_scores(grown, f"{out}/risk_scores", f"{out}/reports")


def feed_risk_alerts(spark: SparkSession, source: str) -> DataFrame:
    """Store the tables and publish their scores, then take in the feed and list changed tiers."""
    out = run_dir(spark, "feed_risk_alerts")
    suppliers = suppliers_of(spark, source)
    runs.store_source_tables(suppliers, records_of(spark, source), f"{out}/tables")
    runs.publish_scores(wide_of(spark, source), f"{out}/risk_scores")
    return follow_up.feed_risk_alerts(suppliers, feed_of(spark, source), f"{out}/tables", f"{out}/risk_scores", as_of=AS_OF)


# ---------------------------------------------------------------- data quality


def repaired_records(spark: SparkSession, source: str) -> DataFrame:
    """Store the repaired record table and read it back."""
    path = f"{run_dir(spark, 'repaired_records')}/records"
    return sinks.write_and_read(spark, repair.repaired_records(suppliers_of(spark, source), stored_records_of(spark, source)), path)



def constraint_violations(spark: SparkSession, source: str) -> DataFrame:
    return Q.constraint_violations(suppliers_of(spark, source), records_of(spark, source))


def quarantine_records(spark: SparkSession, source: str) -> DataFrame:
    return Q.quarantine_records(suppliers_of(spark, source), stored_records_of(spark, source))


def orphan_records(spark: SparkSession, source: str) -> DataFrame:
    return Q.orphan_records(suppliers_of(spark, source), records_of(spark, source))


def suppliers_without_records(spark: SparkSession, source: str) -> DataFrame:
    return Q.suppliers_without_records(suppliers_of(spark, source), records_of(spark, source))


def duplicate_supplier_ids(spark: SparkSession, source: str) -> DataFrame:
    return Q.duplicate_supplier_ids(suppliers_of(spark, source))


def repeated_record_rows(spark: SparkSession, source: str) -> DataFrame:
    return Q.repeated_record_rows(stored_records_of(spark, source))


def feed_conformance_report(spark: SparkSession, source: str) -> DataFrame:
    return Q.feed_conformance_report(feed_of(spark, source))


def data_quality_gate(spark: SparkSession, source: str) -> DataFrame:
    out = run_dir(spark, "data_quality_gate")
    return runs.data_quality_gate(suppliers_of(spark, source), stored_records_of(spark, source), out)


# ---------------------------------------------------------------- sinks and runs


def snapshot_overwrite(spark: SparkSession, source: str) -> DataFrame:
    """Store the score snapshot at a location that already holds other rows, twice over."""
    path = f"{run_dir(spark, 'snapshot_overwrite')}/risk_scores"
    wide = runs.persist_wide(wide_of(spark, source))
    stale = S.risk_scores(wide).withColumn("scored_on", F.date_sub("scored_on", 1))
    sinks.write_snapshot(stale, path)
    sinks.write_snapshot(S.risk_scores(wide), path)
    sinks.write_snapshot(S.risk_scores(wide), path)
    return sinks.read_dataset(spark, path, schema=schemas.RISK_SCORES)


def store_source_tables(spark: SparkSession, source: str) -> DataFrame:
    tables = f"{run_dir(spark, 'store_source_tables')}/tables"
    return runs.store_source_tables(suppliers_of(spark, source), records_of(spark, source), tables)


def ingest_record_feed(spark: SparkSession, source: str) -> DataFrame:
    """Store the records, then add the conformed feed."""
    tables = f"{run_dir(spark, 'ingest_record_feed')}/tables"
    runs.store_source_tables(suppliers_of(spark, source), records_of(spark, source), tables).collect()
    return runs.ingest_record_feed(feed_of(spark, source), tables)


def rescore_with_feed(spark: SparkSession, source: str) -> DataFrame:
    path = f"{run_dir(spark, 'rescore_with_feed')}/risk_scores"
    return runs.rescore_with_feed(
        suppliers_of(spark, source), records_of(spark, source), feed_of(spark, source), path, as_of=AS_OF
    )


def bi_export(spark: SparkSession, source: str) -> DataFrame:
    out = run_dir(spark, "bi_export")
    wide = runs.persist_wide(wide_of(spark, source))
    return runs.export_bi(records_of(spark, source), S.risk_scores(wide), wide, f"{out}/bi")


def full_risk_refresh(spark: SparkSession, source: str) -> DataFrame:
    out = run_dir(spark, "full_risk_refresh")
    return runs.full_risk_refresh(suppliers_of(spark, source), records_of(spark, source), out, as_of=AS_OF)


def analyst_report_pack(spark: SparkSession, source: str) -> DataFrame:
    """Publish one score snapshot, run the six analyst queries against it and store each result."""
    out = run_dir(spark, "analyst_report_pack")
    scores = runs.publish_scores(wide_of(spark, source), f"{out}/risk_scores")
    datasets = runs.analyst_datasets(records_of(spark, source), scores)
    return runs.write_datasets(datasets, f"{out}/queries", name_column="query_name")


def dashboard_datasets(spark: SparkSession, source: str) -> DataFrame:
    out = run_dir(spark, "dashboard_datasets")
    wide = runs.persist_wide(wide_of(spark, source))
    return runs.write_datasets(runs.chart_datasets(wide), f"{out}/charts")


def console_scorecard_report(spark: SparkSession, source: str) -> DataFrame:
    out = run_dir(spark, "console_scorecard_report")
    wide = runs.persist_wide(wide_of(spark, source))
    return runs.write_datasets(runs.console_datasets(wide), f"{out}/console")
