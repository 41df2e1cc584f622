"""Incremental maintenance of score-based reports with Structured Streaming.

Records stream in; a streaming aggregation keeps mergeable partials (sums and
counts, see ``operators.partials``) per group of a chosen grain in Spark's
fault-tolerant state store. Scores are relative to all suppliers, so after
each trigger the whole partial table is finalized into the report and the
published snapshot is replaced. The state grain always includes the supplier
id, so supplier scores can be re-derived from any report's partials. Late
records count fully: nothing is dropped for its record date, so no watermark
is set.

Progress lives in the checkpoint folder: a restarted query resumes from its
last committed batch, and because every trigger replaces the snapshot, a
replayed batch writes the same result again.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from supplyrisk.model import DEFAULT_MODEL, RiskModel
from supplyrisk.operators import partials as P
from supplyrisk.sources import sinks


def record_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """The Parquet files of a table, one file or a folder that more arrive in, as a stream of rows.

    A path that does not exist raises an error instead of giving an empty stream.
    """
    spark.read.schema(schema).parquet(path)
    folder, files = path, None
    try:
        spark.read.schema(schema).parquet(f"{path}/*")
    except AnalysisException:  # streams read folders only: a single file is picked from its folder by name
        folder, _, files = path.rpartition("/")
    reader = spark.readStream.schema(schema)
    if files:
        reader = reader.option("pathGlobFilter", files)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def streaming_partials(stream: DataFrame, grain: Sequence[str], model: RiskModel = DEFAULT_MODEL) -> DataFrame:
    """Partials per group of ``grain``, maintained across triggers in the state store."""
    return stream.groupBy(*grain).agg(*P.partial_aggregates(model))


def publish_each_trigger(
    aggregated: DataFrame,
    finalize: Callable[[DataFrame], DataFrame],
    snapshot_path: str,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start a query that replaces the snapshot with ``finalize(all partials)`` after every trigger."""

    def publish(batch: DataFrame, batch_id: int) -> None:
        # The report uses the batch several times; without this the stateful aggregation would run each time.
        batch = batch.persist()
        try:
            sinks.write_dataset(finalize(batch), snapshot_path)
        finally:
            batch.unpersist()

    writer = aggregated.writeStream.outputMode("complete").foreachBatch(publish).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time or "1 minute")
    return writer.start()


def run_until_caught_up(query: StreamingQuery, timeout_seconds: int | None = None) -> None:
    """Wait for an available-now query to process everything present when it started."""
    query.awaitTermination(timeout_seconds)
    if query.exception() is not None:
        raise query.exception()
