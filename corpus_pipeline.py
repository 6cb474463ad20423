"""Prepare a text corpus for training: four stages, each over all that the one before kept.

Every stage takes (spark, docs, dataset folder). Its result is written as Parquet
and read again as the next stage's ``docs``, so a lost executor or a failed stage
costs that stage alone. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphprep.llm import lines, queries, simhash, toxicity
from graphprep.session import ensure_checkpoint_dir
from graphprep.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, dataset_dir: str) -> DataFrame:
    """Remove documents that the classifier scores as toxic."""
    model = queries.toxicity_model(docs, read_table(spark, dataset_dir, "labels"))
    return docs.where(toxicity.toxicity(F.col("text"), model) < queries.TOXIC_FROM)


def drop_common_lines(spark: SparkSession, docs: DataFrame, dataset_dir: str) -> DataFrame:
    """Remove lines that stand in 10 or more documents; ``n_chars`` follows the new text."""
    kept = lines.drop_common_lines(docs)
    if "n_chars" in docs.columns:
        kept = kept.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return kept.select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, dataset_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every near-duplicate group.

    Rows that share an id count as one document; rows without an id stay.
    """
    found = simhash.near_duplicates(docs)
    copies = found.where(F.col("id") != F.col("component_id")).select(F.col("id").alias("doc_id"))
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, dataset_dir: str) -> DataFrame:
    """Place the documents' tokens in training sequences."""
    return queries.pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("common lines", drop_common_lines),
    ("near duplicates", drop_near_duplicates),
    ("packing", pack),
]


def run(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; results between them go to the checkpoint folder."""
    folder = os.path.join(ensure_checkpoint_dir(spark), f"corpus-{uuid.uuid4().hex}")
    docs = read_table(spark, dataset_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = os.path.join(folder, str(number))
        stage(spark, docs, dataset_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
