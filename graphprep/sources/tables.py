"""Readers for a dataset folder of Parquet tables.

A dataset folder holds one Parquet table per name: ``edge_lines`` (raw lines
of every edge shard: file_name, line_no, line), ``person``, ``person_email``,
``person_language``, ``place``, ``tag`` and ``edge_catalog``. Column pruning
and filters reach the Parquet scan because every job reads through these.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from graphprep.catalog import EdgeCatalog, load_catalog


def table_path(dataset_dir: str, name: str) -> str:
    return os.path.join(dataset_dir, f"{name}.parquet")


def read_table(spark: SparkSession, dataset_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(dataset_dir, name))


def edge_lines(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Raw edge shard lines: file_name, line_no (0-based), line."""
    return read_table(spark, dataset_dir, "edge_lines").select("file_name", "line_no", "line")


def catalog(spark: SparkSession, dataset_dir: str) -> EdgeCatalog:
    return load_catalog(spark, table_path(dataset_dir, "edge_catalog"))


def persons(spark: SparkSession, dataset_dir: str) -> DataFrame:
    return read_table(spark, dataset_dir, "person")


def person_emails(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Email property rows as (id, value, file_name, line_no)."""
    return read_table(spark, dataset_dir, "person_email").selectExpr(
        "person_id AS id", "email AS value", "file_name", "line_no")


def person_languages(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Language property rows as (id, value, file_name, line_no)."""
    return read_table(spark, dataset_dir, "person_language").selectExpr(
        "person_id AS id", "language AS value", "file_name", "line_no")


def places(spark: SparkSession, dataset_dir: str) -> DataFrame:
    return read_table(spark, dataset_dir, "place")


def tags(spark: SparkSession, dataset_dir: str) -> DataFrame:
    return read_table(spark, dataset_dir, "tag")


def messages(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Post and comment rows: id, kind ('post' or 'comment'), creation_date, file_name, line_no."""
    return read_table(spark, dataset_dir, "message")
