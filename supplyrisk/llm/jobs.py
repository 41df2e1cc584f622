"""Corpus jobs over a folder that holds ``documents`` and ``embeddings`` tables.

Each takes a SparkSession and the folder and returns its result as a DataFrame.
Tokenizer files are found in the folder that the environment variable
``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supplyrisk.llm import (
    collocations,
    manifest,
    mixing,
    near_duplicates,
    ngram_model,
    personal_data,
    piece_codec,
    repeated_passages,
    robust_outliers,
    sharding,
    token_store,
    vector_search,
)
from supplyrisk.llm import toxicity as toxicity_models
from supplyrisk.llm.corpus import read_table

WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def robust_quality(spark: SparkSession, source: str) -> DataFrame:
    """Text statistics and the verdict of the robust outlier rules for every document."""
    return robust_outliers.judge_texts(read_table(spark, source, "documents"))


def personal_spans(spark: SparkSession, source: str) -> DataFrame:
    """Personal data found in every document."""
    return personal_data.report_spans(read_table(spark, source, "documents"))


def token_offsets(spark: SparkSession, source: str) -> DataFrame:
    """Where each document's token ids lie in the written token store."""
    blocks = token_store.write_tokens(read_table(spark, source, "documents"), tokenizer_file(WORD_TOKENIZER))
    return token_store.document_spans(blocks)


def repeated_text(spark: SparkSession, source: str) -> DataFrame:
    """How much of each document repeats passages found elsewhere, and a digest of the rest."""
    return repeated_passages.remove_repeated_passages(read_table(spark, source, "documents")).drop("kept_text")


def language_scores(spark: SparkSession, source: str) -> DataFrame:
    """Log-probability of every document under an n-gram model of the corpus."""
    return ngram_model.score_documents(read_table(spark, source, "documents"))


def near_duplicate_groups(spark: SparkSession, source: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to."""
    return near_duplicates.near_duplicate_components(read_table(spark, source, "documents"))


def source_mixture(spark: SparkSession, source: str) -> DataFrame:
    """The documents of a mixture with set weights per domain, language and source, once per epoch."""
    mixed = mixing.mix_documents(read_table(spark, source, "documents"))
    return mixed.select("doc_id", "mix_domain", "lang", "source", "mix_tokens", "mix_epoch")


def piece_ids(spark: SparkSession, source: str) -> DataFrame:
    """SentencePiece ids of every document and the checksum of the text they decode to."""
    return piece_codec.coded_documents(read_table(spark, source, "documents"), tokenizer_file(PIECE_MODEL))


def even_shards(spark: SparkSession, source: str) -> DataFrame:
    """Shard and slot of every document, with the fullest shard as small as can be."""
    return sharding.shard_documents(read_table(spark, source, "documents"))


def nearest_embeddings(spark: SparkSession, source: str) -> DataFrame:
    """The five nearest vectors of every fiftieth embedding."""
    return vector_search.nearest_vectors(read_table(spark, source, "embeddings"))


def toxicity(spark: SparkSession, source: str) -> DataFrame:
    """The probability that each document is toxic, learnt from the labelled ones."""
    return toxicity_models.score_toxicity(read_table(spark, source, "documents"), read_table(spark, source, "labels"))


def dataset_manifest(spark: SparkSession, source: str) -> DataFrame:
    """The Merkle manifest of the documents, checked against changed copies of one document in five."""
    tampered = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    return manifest.merkle_manifest(read_table(spark, source, "documents"), tampered)


def phrase_collocations(spark: SparkSession, source: str) -> DataFrame:
    """The two thousand firmest phrases of every language."""
    return collocations.mine_collocations(read_table(spark, source, "documents"))
