"""Dataset sinks that replace, never append, and read-backs that only trust complete writes.

A dataset is a folder written by one Spark job in overwrite mode. Spark's
commit protocol keeps task output out of sight until the job commits and marks
a committed folder with ``_SUCCESS``; ``read_dataset`` refuses a folder without
that marker, so a run stopped part-way never leaves a dataset that reads as
complete. Rerunning the job replaces the folder.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

SUCCESS_MARKER = "_SUCCESS"


class IncompleteDatasetError(RuntimeError):
    """A dataset folder exists without a committed write."""


def write_dataset(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Replace the dataset at ``path`` with the rows of ``df``."""
    writer = df.write.mode("overwrite").format(fmt)
    if fmt == "csv":
        # Empty text and null must stay apart when read back; quoting all
        # fields and an explicit null token keep them distinct.
        writer = (
            writer.option("header", True)
            .option("quoteAll", True)
            .option("nullValue", "\\N")
            .option("emptyValue", '""')
            .option("escape", '"')
            .option("encoding", "UTF-8")
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
        )
    writer.save(path)


def is_complete(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.text(f"{path.rstrip('/')}/{SUCCESS_MARKER}").limit(1).collect()
    except AnalysisException:
        return False
    return True


def read_dataset(spark: SparkSession, path: str, fmt: str = "parquet", schema: StructType | None = None) -> DataFrame:
    """Read a dataset written by ``write_dataset``; raise if its write never committed."""
    if not is_complete(spark, path):
        raise IncompleteDatasetError(f"no committed dataset at {path}")
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    if fmt == "csv":
        reader = (
            reader.option("header", True)
            .option("nullValue", "\\N")
            .option("emptyValue", "")
            .option("escape", '"')
            .option("encoding", "UTF-8")
            .option("multiLine", True)  # text may hold line breaks
        )
        if schema is None:
            reader = reader.option("inferSchema", False)
    return reader.load(path)


def write_snapshot(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Store a result at a table location, replacing whatever it held."""
    write_dataset(df, path, fmt)


def write_and_read(spark: SparkSession, df: DataFrame, path: str, fmt: str = "parquet") -> DataFrame:
    """Write ``df`` as a dataset and return what a reader sees there."""
    write_dataset(df, path, fmt)
    return read_dataset(spark, path, fmt, schema=df.schema)
