"""Published tables: every version stays readable, and a new one takes over in one step.

A place is a folder with one subfolder per version, numbered in publishing
order. A version counts from the moment its write has committed (``_SUCCESS``),
so readers see the old version until the new one is whole, and a stop while
publishing changes nothing. Each version carries a label that names what it was
made from; a rerun finds its own earlier version by it.

Folders are listed through Spark's own file system layer, so a place may be on
any store that Spark can write to.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from supplyrisk.sources.sinks import SUCCESS_MARKER, IncompleteDatasetError


def _folders(spark: SparkSession, place: str) -> tuple[list[str], list[str]]:
    """Names of all version folders and of the committed ones, oldest first."""
    path_of = spark._jvm.org.apache.hadoop.fs.Path
    root = path_of(place)
    files = root.getFileSystem(spark._jsc.hadoopConfiguration())
    if not files.exists(root):
        return [], []
    names = sorted(s.getPath().getName() for s in files.listStatus(root) if s.isDirectory())
    return names, [n for n in names if files.exists(path_of(f"{place}/{n}/{SUCCESS_MARKER}"))]


def versions(spark: SparkSession, place: str) -> list[str]:
    """The committed versions at ``place``, oldest first."""
    return _folders(spark, place)[1]


def label_of(version: str) -> str:
    return version.split("-")[1]


def publish(df: DataFrame, place: str, label: str = "scores") -> str:
    """Write ``df`` as the new current version at ``place`` and return the version's name."""
    if not re.fullmatch(r"\w+", label):
        raise ValueError(f"a label has letters, digits and underscores only: {label!r}")
    taken, _ = _folders(df.sparkSession, place)
    number = int(taken[-1].split("-")[0]) + 1 if taken else 1
    # The random part keeps two publishers that chose one number apart.
    version = f"{number:010d}-{label}-{uuid.uuid4().hex[:8]}"
    df.write.parquet(f"{place}/{version}")
    return version


def read_version(spark: SparkSession, place: str, version: str | None = None, schema: StructType | None = None) -> DataFrame:
    """The rows of one version, the current one unless named."""
    committed = versions(spark, place)
    if not committed or (version is not None and version not in committed):
        raise IncompleteDatasetError(f"no committed version {version or ''} at {place}")
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(f"{place}/{version or committed[-1]}")


def version_before(spark: SparkSession, place: str, label: str) -> str | None:
    """The version that was current before the first one with ``label``; the current one if there is none."""
    earlier: str | None = None
    for version in versions(spark, place):
        if label_of(version) == label:
            break
        earlier = version
    return earlier
