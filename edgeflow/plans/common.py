"""Table access shared by the jobs: every job reads a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from edgeflow.sources.tables import read_table

# The most connected user in the sample data; the default subject of
# single-user lookups.
DEFAULT_USER = 41000017


def messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "edge_messages")


def connection_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "connection_log")


def profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "user_profiles")


def history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "history_edges")


def lookup_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "lookup_requests")


def seed_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "seed_sets")


def property_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "property_filters")
