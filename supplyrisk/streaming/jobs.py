"""Streaming jobs over a source folder; each runs until it has caught up with its input.

The stored record table (or the raw feed) is read as a file stream, the
supplier dimension as a fixed table. Each job returns its published output
read back once the stream has consumed everything available.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supplyrisk import schemas
from supplyrisk.model import DEFAULT_MODEL, RiskModel
from supplyrisk.operators import analytics as A
from supplyrisk.operators import partials as P
from supplyrisk.operators import quality as Q
from supplyrisk.operators import scoring as S
from supplyrisk.plans import jobs as batch_jobs
from supplyrisk.plans.workspace import ensure_checkpoint_dir, run_dir
from supplyrisk.sources import sinks
from supplyrisk.sources.tables import conform_records
from supplyrisk.streaming.incremental import (
    publish_each_trigger,
    record_stream,
    run_until_caught_up,
    streaming_partials,
)

AS_OF = batch_jobs.AS_OF
RECORD_FILE = "supply_chain_records.parquet"
FEED_FILE = "record_feed.parquet"


def _scores_from(partials: DataFrame, suppliers: DataFrame, model: RiskModel, as_of) -> DataFrame:
    per_supplier = P.merge_partials(partials, ["supplier_id"])
    return S.risk_scores(S.scored_from_factors(S.factors_from_partials(per_supplier, suppliers, model), model, as_of))


# ---------------------------------------------------------------- feed ingest


def conform_feed_stream(
    spark: SparkSession,
    feed_path: str,
    target: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Conform the raw feed as it arrives and append it to ``target`` exactly once.

    The file sink records every committed batch in its metadata log, and the
    checkpoint records the input consumed, so a restart neither loses nor
    repeats rows. Readers of ``target`` see committed batches only.
    """
    stream = record_stream(spark, feed_path, schemas.FEED, max_files_per_trigger)
    writer = (
        conform_records(stream)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("path", target)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_appended(spark: SparkSession, target: str) -> DataFrame:
    """Rows a file-sink stream has committed to ``target``."""
    return spark.read.schema(schemas.RECORDS).parquet(target)


def stream_conform_feed(spark: SparkSession, source: str) -> DataFrame:
    out = run_dir(spark, "stream_conform_feed")
    query = conform_feed_stream(spark, f"{source}/{FEED_FILE}", f"{out}/records", f"{out}/_checkpoint")
    run_until_caught_up(query)
    return read_appended(spark, f"{out}/records")


# ---------------------------------------------------------------- maintained reports


def maintain_report(
    spark: SparkSession,
    records_path: str,
    suppliers: DataFrame,
    grain: list[str],
    finalize,
    out_dir: str,
    model: RiskModel = DEFAULT_MODEL,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream stored records into partials of ``grain`` and keep ``finalize``'s result published."""
    stream = record_stream(spark, records_path, schemas.RECORDS, max_files_per_trigger)
    snapshot = f"{out_dir}/snapshot"
    query = publish_each_trigger(
        streaming_partials(stream, grain, model), lambda partials: finalize(partials, suppliers), snapshot,
        f"{out_dir}/_checkpoint",
    )
    run_until_caught_up(query)
    return sinks.read_dataset(spark, snapshot)


def _maintain(spark: SparkSession, source: str, name: str, grain: list[str], finalize) -> DataFrame:
    suppliers = batch_jobs.suppliers_of(spark, source)
    return maintain_report(
        spark, f"{source}/{RECORD_FILE}", suppliers, grain, finalize, run_dir(spark, name)
    )


def stream_supplier_factors(spark: SparkSession, source: str) -> DataFrame:
    def finalize(partials, suppliers):
        return S.factors_from_partials(partials, suppliers).select(*S.KEY, *S.FACTOR_COLUMNS)

    return _maintain(spark, source, "stream_supplier_factors", ["supplier_id"], finalize)


def stream_risk_scores(spark: SparkSession, source: str) -> DataFrame:
    def finalize(partials, suppliers):
        return _scores_from(partials, suppliers, DEFAULT_MODEL, AS_OF)

    return _maintain(spark, source, "stream_risk_scores", ["supplier_id"], finalize)


def stream_country_dependency(spark: SparkSession, source: str) -> DataFrame:
    def finalize(pairs, suppliers):
        return A.country_dependency_from_pairs(pairs, _scores_from(pairs, suppliers, DEFAULT_MODEL, AS_OF))

    return _maintain(spark, source, "stream_country_dependency", A.PAIR_GRAIN, finalize)


def stream_sole_source_materials(spark: SparkSession, source: str) -> DataFrame:
    def finalize(pairs, suppliers):
        return A.sole_source_from_pairs(pairs, _scores_from(pairs, suppliers, DEFAULT_MODEL, AS_OF))

    return _maintain(spark, source, "stream_sole_source_materials", A.PAIR_GRAIN, finalize)


def stream_compliance_gaps(spark: SparkSession, source: str) -> DataFrame:
    def finalize(per, suppliers):
        return A.compliance_gaps_from_partials(per, _scores_from(per, suppliers, DEFAULT_MODEL, AS_OF))

    return _maintain(spark, source, "stream_compliance_gaps", A.COMPLIANCE_GRAIN, finalize)


def stream_constraint_violations(spark: SparkSession, source: str) -> DataFrame:
    suppliers = batch_jobs.suppliers_of(spark, source)
    out = run_dir(spark, "stream_constraint_violations")
    stream = record_stream(spark, f"{source}/{RECORD_FILE}", schemas.RECORDS)
    per_id = Q.record_id_counts(stream)

    def finalize(batch: DataFrame) -> DataFrame:
        return Q.constraint_violations_from_counts(suppliers, batch)

    query = publish_each_trigger(per_id, finalize, f"{out}/snapshot", f"{out}/_checkpoint")
    run_until_caught_up(query)
    return sinks.read_dataset(spark, f"{out}/snapshot")


def stream_feed_rescore(spark: SparkSession, source: str) -> DataFrame:
    """Scores over the fixed stored records plus the raw feed as it streams in."""
    suppliers = batch_jobs.suppliers_of(spark, source)
    ensure_checkpoint_dir(spark)  # aggregated once, not at every trigger
    stored = P.record_partials(batch_jobs.records_of(spark, source), ["supplier_id"]).checkpoint(eager=True)
    out = run_dir(spark, "stream_feed_rescore")
    feed = conform_records(record_stream(spark, f"{source}/{FEED_FILE}", schemas.FEED))

    def finalize(batch: DataFrame) -> DataFrame:
        return _scores_from(stored.unionByName(batch), suppliers, DEFAULT_MODEL, AS_OF)

    query = publish_each_trigger(streaming_partials(feed, ["supplier_id"]), finalize, f"{out}/snapshot", f"{out}/_checkpoint")
    run_until_caught_up(query)
    return sinks.read_dataset(spark, f"{out}/snapshot")


# ---------------------------------------------------------------- routing


BATCH_COLUMN = "batch_id"
QUARANTINE = "id bigint, supplier_id string, material string, reasons array<string>, batch_id bigint"


def route_records_stream(
    spark: SparkSession,
    records_path: str,
    suppliers: DataFrame,
    out_dir: str,
    max_files_per_trigger: int | None = None,
):
    """Judge each streamed record once and append it to the quarantine or the clean table.

    Each micro-batch writes its own batch partition of both tables with dynamic
    partition overwrite, so a batch replayed after a failure replaces its
    earlier partial output instead of adding to it.
    """
    stream = record_stream(spark, records_path, schemas.STORED_RECORDS, max_files_per_trigger)

    def route(batch: DataFrame, batch_id: int) -> None:
        classified = Q.classify_records(suppliers, batch).withColumn(BATCH_COLUMN, F.lit(batch_id))
        classified = classified.persist()
        for name, cond, cols in (
            ("quarantine", F.size("reasons") > 0, ["id", "supplier_id", "material", "reasons"]),
            ("accepted", F.size("reasons") == 0, list(schemas.STORED_RECORDS.fieldNames())),
        ):
            (
                classified.filter(cond)
                .select(*cols, BATCH_COLUMN)
                .write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy(BATCH_COLUMN)
                .parquet(f"{out_dir}/{name}")
            )
        classified.unpersist()

    return (
        stream.writeStream.foreachBatch(route)
        .option("checkpointLocation", f"{out_dir}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )


def stream_quarantine_records(spark: SparkSession, source: str) -> DataFrame:
    suppliers = batch_jobs.suppliers_of(spark, source)
    out = run_dir(spark, "stream_quarantine_records")
    query = route_records_stream(spark, f"{source}/{RECORD_FILE}", suppliers, out)
    run_until_caught_up(query)
    # With nothing to quarantine the folder has no file to take a schema from.
    return spark.read.schema(QUARANTINE).parquet(f"{out}/quarantine").select("id", "supplier_id", "material", "reasons")
