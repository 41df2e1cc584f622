"""Where jobs keep their outputs: a folder under the cluster's shared checkpoint directory."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or the context's checkpoint dir)."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/supplyrisk/{job}/{uuid.uuid4().hex}"


def published_place(spark: SparkSession, source: str, name: str) -> str:
    """The fixed place of a published table made from ``source``, where later jobs find it."""
    digest = hashlib.sha256(source.rstrip("/").encode()).hexdigest()[:16]
    return f"{shared_dir(spark)}/supplyrisk/published/{digest}/{name}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point ``DataFrame.checkpoint`` at the shared folder when the context has none yet."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{shared_dir(spark)}/supplyrisk/_checkpoints")
