"""From raw documents to training ids: quality rules, near-duplicates, personal data, mixing, encoding.

Each stage takes (spark, docs, sf_dir) and works on all rows that the stage
before it kept. All but the last return the columns of ``documents``, whatever
further columns there are and whatever they are called. Null and empty texts fail
the quality rules; of repeated rows one stays; an empty table stays empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supplyrisk.llm import mixing, near_duplicates, personal_data, piece_codec, robust_outliers
from supplyrisk.llm.corpus import read_table, stored
from supplyrisk.llm.jobs import PIECE_MODEL, tokenizer_file


def _keyed(docs: DataFrame, name: str) -> DataFrame:
    """A stored copy of ``docs``: every row as one ``row``, under a ``key`` of its own, as ids may be missing or repeated."""
    return stored(docs.select(F.monotonically_increasing_id().alias("key"), F.struct("*").alias("row")), f"pipeline/{name}")


def keep_ordinary_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    keyed = _keyed(docs, "rows_to_judge")
    judged = robust_outliers.judge_texts(keyed.select(F.col("key").alias("doc_id"), "row.text", "row.lang", "row.source"))
    return keyed.join(judged.where("kept").select(F.col("doc_id").alias("key")), "key", "left_semi").select("row.*")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of every group of near-duplicates: that with the lowest document id, if any has one."""
    keyed = _keyed(docs, "rows_to_group")
    groups = near_duplicates.near_duplicate_components(keyed.select(F.col("key").alias("doc_id"), "row.text"))
    groups = groups.select(F.col("doc_id").alias("key"), "component_id")
    first = F.expr("min(struct(doc_id IS NULL AS without, doc_id, key))")
    kept = keyed.select("key", "row.doc_id").join(groups, "key").groupBy("component_id").agg(first.alias("first")).select("first.key")
    return keyed.join(kept, "key", "left_semi").select("row.*")


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by the name of its kind."""
    return personal_data.redact(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Select, and repeat where needed, documents by the weights of their sources."""
    return mixing.mix_documents(docs).select(docs.columns)


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the SentencePiece ids of every text."""
    return piece_codec.encode_documents(docs, tokenizer_file(PIECE_MODEL))


STAGES = [
    ("quality rules", keep_ordinary_texts),
    ("near-duplicates", keep_one_of_each_group),
    ("personal data", hide_personal_data),
    ("source mixture", mix_sources),
    ("piece encoding", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``, each stored before the next reads it."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"pipeline/{name.replace(' ', '_')}")
    return docs
