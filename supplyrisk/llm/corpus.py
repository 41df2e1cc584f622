"""What the corpus operators share: reading tables, splitting words and storing intermediate tables.

Words are runs of characters other than space and the controls tab to carriage
return; letters A-Z are the only ones that are lower-cased. Both rules are
plain ASCII rules, so JVM expressions and Python tasks cut a text alike.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from supplyrisk.plans.workspace import ensure_checkpoint_dir, run_dir

WORD = r"[^\x20\x09-\x0D]+"
WORDS = re.compile(WORD)
#: Bytes of text that a task turns into arrays at once.
CHUNK = 4_000_000
OTHER_SPACES = "\t\n\x0b\x0c\r"


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source.rstrip('/')}/{name}.parquet")


def words_of(text: Column) -> Column:
    """The words of a text, in order, as an array."""
    return F.regexp_extract_all(text, F.lit(WORD), F.lit(0))


def split_words(text: str) -> list[str]:
    """The words of a text inside a Python task; the same cut as ``words_of``."""
    for space in OTHER_SPACES:  # much faster than str.translate for texts beyond ASCII
        text = text.replace(space, " ")
    return list(filter(None, text.split(" ")))


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh folder in the shared directory and read it back.

    Cuts the lineage: a lost executor costs a reread, not a recomputation, and
    every later use sees the same rows.
    """
    path = run_dir(df.sparkSession, f"corpus/{name}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small_side(df: DataFrame, width: str, most: int = 32 << 20) -> DataFrame:
    """``df`` marked for broadcast when its rows, ``width`` bytes each, add up to at most ``most`` bytes."""
    size = df.agg(F.sum(F.expr(width))).first()[0] or 0
    return F.broadcast(df) if size <= most else df


def checkpointed(df: DataFrame) -> DataFrame:
    """A reliable checkpoint for small tables that several later steps use."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def text_chunks(batches: Iterator[pa.RecordBatch], most: int = CHUNK) -> Iterator[tuple[list, list[bytes]]]:
    """Ids and texts of about ``most`` bytes each."""
    ids, texts, size = [], [], 0
    for batch in batches:
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            ids.append(doc_id)
            texts.append(text.as_buffer().to_pybytes() if text.is_valid else b"")
            size += len(texts[-1])
            if size > most:
                yield ids, texts
                ids, texts, size = [], [], 0
    if ids:
        yield ids, texts
