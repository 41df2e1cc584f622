"""Runs that build on score snapshots published earlier: reports, feed alerts and score history."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supplyrisk import schemas
from supplyrisk.model import DEFAULT_MODEL, RiskModel
from supplyrisk.operators import analytics as A
from supplyrisk.operators import changes as C
from supplyrisk.operators import current as N
from supplyrisk.operators import history as H
from supplyrisk.operators import partials as P
from supplyrisk.operators import quality as Q
from supplyrisk.operators import scoring as S
from supplyrisk.plans import runs
from supplyrisk.plans.workspace import ensure_checkpoint_dir
from supplyrisk.sources import published, sinks
from supplyrisk.sources.tables import conform_records


def reports_on_published_scores(
    records: DataFrame, place: str, out_dir: str, model: RiskModel = DEFAULT_MODEL
) -> DataFrame:
    """Write the six analyst reports over ``records`` with the scores published at ``place``; nothing is rescored.

    Returns the supplier dashboard read back. A supplier that the snapshot
    lacks has no row, however many records it has by now.
    """
    spark = records.sparkSession
    scores = runs.current_scores(spark, place)
    runs.write_datasets(runs.analyst_datasets(records, scores, model), out_dir)
    dashboard = sinks.read_dataset(spark, f"{out_dir}/supplier_dashboard")
    return dashboard.orderBy(A.desc_last("composite_score"), *[A.asc_last(c) for c in A.KEY])


def _write_load(rows: DataFrame, path: str, load: str) -> None:
    """Store the rows of one feed load at ``path``, in place of what an earlier try at it left."""
    (
        rows.withColumn(runs.LOAD_COLUMN, F.lit(load))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(runs.LOAD_COLUMN)
        .parquet(path)
    )


def feed_risk_alerts(
    suppliers: DataFrame, feed: DataFrame, tables_dir: str, place: str,
    model: RiskModel = DEFAULT_MODEL, as_of=None, load_id: str | None = None,
) -> DataFrame:
    """Take a feed into the stored tables, publish new scores and list the suppliers whose tier changed.

    Rows of an unknown supplier or without a material are set aside with their
    reasons; the others join the stored records as a load of their own. Each
    step replaces what an earlier try at the same load left, and the comparison
    is with the snapshot that was current before the load, so a run stopped
    anywhere can be repeated. Once the list is published, a rerun returns it.
    """
    spark = suppliers.sparkSession
    conformed = conform_records(feed)
    load = load_id or runs.feed_fingerprint(conformed)
    alerts = f"{tables_dir}/tier_changes"
    finished = [v for v in published.versions(spark, alerts) if published.label_of(v) == load]
    if finished:
        return published.read_version(spark, alerts, finished[-1])
    judged = Q.classify_records(suppliers, conformed)
    _write_load(judged.where(F.size("reasons") > 0), f"{tables_dir}/set_aside_records", load)
    _write_load(judged.where(F.size("reasons") == 0).drop("reasons"), runs.stored_records_path(tables_dir), load)

    ensure_checkpoint_dir(spark)
    _, records = runs.read_stored_tables(spark, tables_dir)
    per_supplier = P.record_partials(records, ["supplier_id"], model).checkpoint(eager=True)
    wide = S.scored_from_factors(S.factors_from_partials(per_supplier, suppliers, model), model, as_of)
    current = runs.publish_scores(wide, place, load)
    before = published.version_before(spark, place, load)
    previous = published.read_version(spark, place, before, schemas.RISK_SCORES) if before else current.limit(0)
    version = published.publish(C.tier_changes(previous, current), alerts, load)
    return published.read_version(spark, alerts, version)


def refresh_current_supply(
    suppliers: DataFrame, records: DataFrame, feed: DataFrame, place: str, model: RiskModel = DEFAULT_MODEL
) -> DataFrame:
    """Merge a feed into the stored records, publish the current row per supplier and material at ``place`` and read it back.

    The same feed gives the same table however often it is merged.
    """
    spark = suppliers.sparkSession
    ensure_checkpoint_dir(spark)
    current = N.current_records(records, feed).checkpoint(eager=True)
    version = published.publish(N.with_supplier_scores(current, suppliers, model), place, "supply")
    return published.read_version(spark, place, version)


def store_score_history(
    suppliers: DataFrame, records: DataFrame, dates: Sequence[dt.date | str], path: str, model: RiskModel = DEFAULT_MODEL
) -> DataFrame:
    """Rebuild the snapshots of ``dates`` in the history table at ``path``; return these dates read back.

    A date's rows replace its earlier ones; other dates stay as they are.
    """
    spark = suppliers.sparkSession
    (
        H.score_history(suppliers, records, dates, model)
        .repartition("scored_on")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("scored_on")
        .parquet(path)
    )
    wanted = F.col("scored_on").isin([dt.date.fromisoformat(str(d)) for d in dates])
    return stored_history(spark, path).where(wanted)


def stored_history(spark: SparkSession, path: str) -> DataFrame:
    """All dated score snapshots of the history table."""
    return spark.read.schema(H.HISTORY).parquet(path).select(*H.HISTORY_COLUMNS)
