"""Corpus jobs over a folder of Parquet tables, one `<name>.parquet` each.

Each job is a function of (spark, data_dir) that runs one operator of this package with its
production settings over the whole table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgeflow.llm.credential_scan import scan_credentials
from edgeflow.llm.language_model import score_documents
from edgeflow.llm.lexical_search import search_documents
from edgeflow.llm.near_duplicates import near_duplicates
from edgeflow.llm.packing import pack_texts
from edgeflow.llm.personal_data import find_personal_data
from edgeflow.llm.quality import apply_policy, quality_ledger
from edgeflow.llm.repeated_spans import without_repeated_spans
from edgeflow.llm.set_join import similar_sets
from edgeflow.llm.subwords import decode_documents, encode_documents
from edgeflow.llm.url_trust import judge_pages
from edgeflow.llm.vector_search import nearest_vectors
from edgeflow.session import checkpoint_root


def _read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    checkpoint_root(spark)
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def credentials_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials left in texts, so that they can be revoked."""
    return scan_credentials(_read(spark, data_dir, "documents"))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Texts with every repeated passage kept only in its first place."""
    return without_repeated_spans(_read(spark, data_dir, "documents"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measurements, failed rules and verdict of each document."""
    return apply_policy(quality_ledger(_read(spark, data_dir, "documents")))


def personal_data_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each text holds e-mail addresses, IP addresses, card and phone numbers."""
    return find_personal_data(_read(spark, data_dir, "documents"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every 20th vec_id."""
    vectors = _read(spark, data_dir, "embeddings")
    return nearest_vectors(vectors, vectors.where("vec_id % 20 = 0"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate component of each document, and whether the document is the one to keep."""
    return near_duplicates(_read(spark, data_dir, "documents"))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subword ids of each text, and xxhash64 of the text decoded from them; the folder of tokenizer files is named by TOKENIZER_DIR."""
    model_file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    decoded = decode_documents(encode_documents(_read(spark, data_dir, "documents"), model_file), model_file)
    return decoded.withColumn("text_hash", F.xxhash64("text")).drop("text")


def document_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """How probable each text is under models of the corpus."""
    return score_documents(_read(spark, data_dir, "documents"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which pages to keep, by URL rules and host trust."""
    return judge_pages(_read(spark, data_dir, "pages"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training sequence that each piece of each document goes to."""
    return pack_texts(_read(spark, data_dir, "documents"))


def benchmark_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents closest in words to each benchmark item, to find where benchmark texts leaked from."""
    return search_documents(_read(spark, data_dir, "documents"), _read(spark, data_dir, "benchmark"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The component of documents that share at least 85 percent of their four-word runs."""
    return similar_sets(_read(spark, data_dir, "documents"))
