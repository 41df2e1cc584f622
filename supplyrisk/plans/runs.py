"""Multi-step runs: storing inputs, ingesting the feed, publishing scores and writing report datasets.

Every write replaces its target, so rerunning a run on the same inputs leaves
the same outputs; datasets are read back only once their write has
committed. The wide score frame that several reports share is computed once
and cut from its lineage with a reliable checkpoint in the shared folder.
"""

from __future__ import annotations

import threading
from functools import reduce

from pyspark import InheritableThread

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supplyrisk import schemas
from supplyrisk.model import DEFAULT_MODEL, RiskModel
from supplyrisk.operators import analytics as A
from supplyrisk.operators import partials as P
from supplyrisk.operators import quality as Q
from supplyrisk.operators import reports as R
from supplyrisk.operators import scoring as S
from supplyrisk.plans.workspace import ensure_checkpoint_dir
from supplyrisk.sources import published, sinks
from supplyrisk.sources.tables import conform_records

LOAD_COLUMN = "load_id"
WRITE_PARALLELISM = 4
INITIAL_LOAD = "initial"

BI_DATASETS = {
    "Full_Supply_Chain_Data": "enriched_records",
    "Risk_Scores_Summary": "risk_summary",
    "Country_Risk_Rollup": "country_rollup",
    "Material_Risk_View": "material_risk",
}
CHART_DATASETS = ("supplier_score_series", "country_score_series", "tier_distribution", "spend_vs_risk")
CONSOLE_DATASETS = ("scorecard", "country_summary")
ANALYST_QUERIES = (
    "supplier_dashboard",
    "country_dependency",
    "sole_source_materials",
    "high_risk_watchlist",
    "compliance_gaps",
    "spend_risk_index",
)


def row_counts(
    spark: SparkSession, paths: dict[str, str], name_column: str, fmt: str = "parquet", schemas_of: dict | None = None
) -> DataFrame:
    """One row per dataset: its name and the rows read back from its committed write.

    ``schemas_of`` names schemas for datasets that may hold no file to take one from.
    """
    parts = [
        sinks.read_dataset(spark, path, fmt, schema=(schemas_of or {}).get(name)).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias(name_column), "row_count"
        )
        for name, path in paths.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def persist_wide(wide: DataFrame) -> DataFrame:
    """The wide score frame computed once, with its lineage cut in the shared checkpoint folder."""
    ensure_checkpoint_dir(wide.sparkSession)
    return wide.checkpoint(eager=True)


# ---------------------------------------------------------------- source tables


def stored_records_path(tables_dir: str) -> str:
    return f"{tables_dir}/supply_chain_records"


def stored_suppliers_path(tables_dir: str) -> str:
    return f"{tables_dir}/supplier_master"


def store_source_tables(suppliers: DataFrame, records: DataFrame, tables_dir: str) -> DataFrame:
    """Store both inputs in their declared schemas, replacing earlier contents; report rows read back.

    Records are stored partitioned by load, the initial load first; later feed
    loads add partitions of their own.
    """
    spark = suppliers.sparkSession
    sinks.write_dataset(suppliers.select(*schemas.SUPPLIER_KEY), stored_suppliers_path(tables_dir))
    loaded = records.select(*schemas.RECORD_COLUMNS).withColumn(LOAD_COLUMN, F.lit(INITIAL_LOAD))
    (
        loaded.write.mode("overwrite")
        .option("partitionOverwriteMode", "static")  # also where the session's default keeps other loads
        .partitionBy(LOAD_COLUMN)
        .parquet(stored_records_path(tables_dir))
    )
    return row_counts(
        spark,
        {"supplier_master": stored_suppliers_path(tables_dir), "supply_chain_records": stored_records_path(tables_dir)},
        "table_name",
        schemas_of={"supply_chain_records": schemas.RECORDS},
    )


def read_stored_tables(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """The stored supplier and record tables, in their declared schemas."""
    suppliers = sinks.read_dataset(spark, stored_suppliers_path(tables_dir), schema=schemas.SUPPLIERS)
    records = sinks.read_dataset(spark, stored_records_path(tables_dir), schema=schemas.RECORDS)
    return suppliers, records.select(*schemas.RECORD_COLUMNS)  # without the load that partitions the files


def feed_fingerprint(conformed: DataFrame) -> str:
    """A content key of a conformed feed: equal feeds give equal keys whatever their row order."""
    row_hash = F.xxhash64(*[F.col(c) for c in conformed.columns]).cast("decimal(38,0)")
    stats = conformed.agg(F.count(F.lit(1)).alias("n"), F.sum(row_hash).alias("h")).first()
    return f"feed-{stats['n']}-{stats['h'] or 0}".replace("-", "_")


def ingest_record_feed(feed: DataFrame, tables_dir: str, load_id: str | None = None) -> DataFrame:
    """Conform the raw feed and add it to the stored records exactly once.

    The feed lands in its own load partition, written with dynamic partition
    overwrite, so a rerun on the same feed replaces that partition instead of
    adding to it. Returns the stored records read back.
    """
    spark = feed.sparkSession
    conformed = conform_records(feed)
    load = load_id or feed_fingerprint(conformed)
    (
        conformed.withColumn(LOAD_COLUMN, F.lit(load))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(LOAD_COLUMN)
        .parquet(stored_records_path(tables_dir))
    )
    return read_stored_tables(spark, tables_dir)[1]


# ---------------------------------------------------------------- score snapshot


def publish_scores(wide: DataFrame, place: str, label: str = "scores") -> DataFrame:
    """Make this run's scores the current snapshot at ``place`` and return it read back.

    The snapshot before it stays current until the new one is whole, and readable afterwards.
    """
    version = published.publish(S.risk_scores(wide), place, label)
    return published.read_version(wide.sparkSession, place, version, schemas.RISK_SCORES)


def current_scores(spark: SparkSession, place: str) -> DataFrame:
    """The score snapshot that is current at ``place``."""
    return published.read_version(spark, place, schema=schemas.RISK_SCORES)


def rescore_with_feed(
    suppliers: DataFrame, records: DataFrame, feed: DataFrame, place: str,
    model: RiskModel = DEFAULT_MODEL, as_of=None,
) -> DataFrame:
    """Score all suppliers over the stored records plus the conformed feed and publish the snapshot."""
    return publish_scores(S.scored_suppliers(suppliers, with_feed(records, feed), model, as_of), place)


def with_feed(records: DataFrame, feed: DataFrame) -> DataFrame:
    """The stored records followed by the conformed feed, repeats kept."""
    return records.select(*schemas.RECORD_COLUMNS).unionByName(conform_records(feed))


# ---------------------------------------------------------------- report datasets


def console_datasets(wide: DataFrame) -> dict[str, DataFrame]:
    return {"scorecard": R.scorecard(wide), "country_summary": R.country_summary(wide)}


def chart_datasets(wide: DataFrame, model: RiskModel = DEFAULT_MODEL) -> dict[str, DataFrame]:
    return {
        "supplier_score_series": R.supplier_score_series(wide),
        "country_score_series": R.country_score_series(wide, model),
        "tier_distribution": R.tier_distribution(wide),
        "spend_vs_risk": R.spend_vs_risk(wide),
    }


def bi_datasets(records: DataFrame, scores: DataFrame, wide: DataFrame, model: RiskModel = DEFAULT_MODEL) -> dict[str, DataFrame]:
    # The wide frame carries each supplier id's record count, which stands in
    # for a counting pass over the records when finding hot keys.
    per_supplier = wide.select("supplier_id", P.ROWS).distinct()
    return {
        "Full_Supply_Chain_Data": R.enriched_records(records, scores, per_supplier=per_supplier),
        "Risk_Scores_Summary": R.risk_summary(scores),
        "Country_Risk_Rollup": R.country_rollup(wide),
        "Material_Risk_View": R.material_risk(records, scores, model, per_supplier=per_supplier),
    }


def analyst_datasets(records: DataFrame, scores: DataFrame, model: RiskModel = DEFAULT_MODEL) -> dict[str, DataFrame]:
    """The six analyst queries against one score snapshot.

    Partials per supplier and compliance status are computed once and
    checkpointed; the dashboard, watchlist and spend index merge them to their
    own grain. The material queries and the compliance gaps, whose grains are
    nearly as fine as the records, each take a pruned pass of their own, with
    the spend total and hot-key counts from the checkpoint.
    """
    ensure_checkpoint_dir(records.sparkSession)
    per_status = P.record_partials(records, A.STATUS_GRAIN, model).checkpoint(eager=True)
    per_supplier = P.merge_partials(per_status, ["supplier_id"])
    pairs = P.record_partials(records, A.PAIR_GRAIN, model)
    return {
        "supplier_dashboard": A.supplier_dashboard_from_partials(per_supplier, scores, model),
        "country_dependency": A.country_dependency_from_pairs(pairs, scores, per_supplier=per_supplier),
        "sole_source_materials": A.sole_source_from_pairs(pairs, scores, model, per_supplier=per_supplier),
        "high_risk_watchlist": A.high_risk_from_partials(per_status, scores, model=model),
        "compliance_gaps": A.compliance_gaps(records, scores, model=model),
        "spend_risk_index": A.spend_risk_from_partials(per_supplier, scores),
    }


def write_all(targets: list[tuple[DataFrame, str]], fmt: str = "parquet", parallel: int = WRITE_PARALLELISM) -> None:
    """Write independent datasets, submitting up to ``parallel`` Spark jobs at once.

    Each write replaces its own target. Small report datasets use few tasks
    each, so running their jobs side by side keeps the cluster busy. Worker
    threads inherit the caller's Spark job properties (job group, scheduler
    pool), so cancelling the caller's job group stops them too; the first
    failure is raised once all writes have ended.
    """
    pending = list(enumerate(targets))
    errors: list[tuple[int, BaseException]] = []
    lock = threading.Lock()

    def work() -> None:
        while True:
            with lock:
                if not pending or errors:
                    return
                i, (df, path) = pending.pop(0)
            try:
                sinks.write_dataset(df, path, fmt)
            except BaseException as exc:
                with lock:
                    errors.append((i, exc))

    workers = [InheritableThread(target=work) for _ in range(max(1, min(parallel, len(targets))))]
    for w in workers:
        w.start()
    for w in workers:
        w.join()
    if errors:
        raise min(errors, key=lambda e: e[0])[1]


def write_datasets(datasets: dict[str, DataFrame], out_dir: str, name_column: str = "dataset", fmt: str = "parquet") -> DataFrame:
    """Write each dataset to ``out_dir/<name>``, replacing earlier output; report rows read back."""
    paths = {name: f"{out_dir}/{name}" for name in datasets}
    write_all([(df, paths[name]) for name, df in datasets.items()], fmt)
    spark = next(iter(datasets.values())).sparkSession
    return row_counts(spark, paths, name_column, fmt)


def export_bi(records: DataFrame, scores: DataFrame, wide: DataFrame, out_dir: str, fmt: str = "parquet",
              model: RiskModel = DEFAULT_MODEL) -> DataFrame:
    """Write the four BI datasets to one folder, replacing any earlier export."""
    return write_datasets(bi_datasets(records, scores, wide, model), out_dir, "dataset", fmt)


# ---------------------------------------------------------------- whole runs


def full_risk_refresh(
    suppliers: DataFrame,
    records: DataFrame,
    out_dir: str,
    model: RiskModel = DEFAULT_MODEL,
    as_of=None,
    fmt: str = "parquet",
) -> DataFrame:
    """The periodic run: store inputs, score, publish the snapshot, write every report dataset.

    Returns the published snapshot read back, riskiest first.
    """
    spark = suppliers.sparkSession
    tables = f"{out_dir}/tables"
    store_source_tables(suppliers, records, tables)
    stored_suppliers, stored_records = read_stored_tables(spark, tables)
    wide = persist_wide(S.scored_suppliers(stored_suppliers, stored_records, model, as_of))
    scores = publish_scores(wide, f"{out_dir}/risk_scores")
    reports = [(df, f"{out_dir}/console/{name}") for name, df in console_datasets(wide).items()]
    reports += [(df, f"{out_dir}/charts/{name}") for name, df in chart_datasets(wide, model).items()]
    reports += [(df, f"{out_dir}/bi/{name}") for name, df in bi_datasets(stored_records, scores, wide, model).items()]
    write_all(reports, fmt)
    return R.risk_summary(scores)


def data_quality_gate(suppliers: DataFrame, records: DataFrame, out_dir: str) -> DataFrame:
    """Report constraint violations and split records into quarantined and accepted tables.

    Each table judges the records anew: that takes a lookup per record, while the judged records would be another copy of them.
    """
    classified = Q.classify_records(suppliers, records)
    write_all(
        [
            (classified.filter(F.size("reasons") > 0).select("id", "supplier_id", "material", "reasons"),
             f"{out_dir}/quarantine"),
            (classified.filter(F.size("reasons") == 0).select(*records.columns), f"{out_dir}/accepted"),
            (Q.constraint_violations(suppliers, records), f"{out_dir}/violations"),
        ]
    )
    return sinks.read_dataset(suppliers.sparkSession, f"{out_dir}/violations", schema=Q.VIOLATIONS)
