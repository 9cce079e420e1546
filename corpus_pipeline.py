"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, data_dir) and returns the documents it keeps; the last one
returns the packing. Between stages, the documents are written as Parquet and read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgeflow.llm.near_duplicates import without_near_duplicates
from edgeflow.llm.packing import pack_texts
from edgeflow.llm.personal_data import redact_personal_data
from edgeflow.llm.quality import acceptable_documents
from edgeflow.llm.repeated_spans import without_repeated_spans
from edgeflow.session import checkpoint_root


def _recounted(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that fail the standard quality policy."""
    return acceptable_documents(docs)


def near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each component of texts that share at least 80 percent of their word runs."""
    checkpoint_root(spark)
    return without_near_duplicates(docs, percent=80)


def repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages that an earlier document holds too."""
    return _recounted(without_repeated_spans(docs))


def personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data by its kind."""
    return _recounted(redact_personal_data(docs))


def packing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Assign the documents to training sequences."""
    checkpoint_root(spark)
    return pack_texts(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("near copies", near_copies),
    ("repeated passages", repeated_passages),
    ("personal data", personal_data),
    ("packing", packing),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents table; intermediate tables go below spark.checkpoint.dir."""
    folder = f"{checkpoint_root(spark)}/corpus-{spark.sql('select uuid()').first()[0]}"
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES[:-1]):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return STAGES[-1][1](spark, docs, data_dir)
