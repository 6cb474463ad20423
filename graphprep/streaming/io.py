"""Stream source of shard lines and exactly-once per-batch outputs."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from graphprep.operators.sinks import HadoopFS
from graphprep.session import local_frame

LINE_SCHEMA = "line_no bigint, line string, file_name string"


def shard_line_stream(spark: SparkSession, landing_dir: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of (line_no, line, file_name) from shard files landing in ``landing_dir``."""
    reader = spark.readStream.schema(LINE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing_dir)


def write_batch_once(df: DataFrame, out_dir: str, batch_id: int, partition_by=None) -> bool:
    """Write one micro-batch's rows to ``out_dir/batch=<id>``; False if it is already there."""
    spark = df.sparkSession
    target = f"{out_dir.rstrip('/')}/batch={batch_id}"
    fs = HadoopFS(spark, target)
    if fs.exists(target):
        return False
    staging = f"{out_dir.rstrip('/')}/_staging/{batch_id}-{uuid.uuid4().hex}"
    writer = df.write
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(staging)
    fs.rename(staging, target)
    return True


def read_batches(spark: SparkSession, out_dir: str, schema: str) -> DataFrame:
    """All committed batches of ``out_dir`` with their ``batch`` number (empty if none yet)."""
    fs = HadoopFS(spark, out_dir)
    if not fs.exists(out_dir) or not any(n.startswith("batch=") for n in fs.list_names(out_dir)):
        return local_frame(spark, [], schema + ", batch int")
    return spark.read.option("basePath", out_dir).schema(schema + ", batch int").parquet(
        f"{out_dir.rstrip('/')}/batch=*")


def latest_per_key(batches: DataFrame, keys: list[str]) -> DataFrame:
    """The row of the newest batch for every key (updates emitted by an aggregation)."""
    newest = Window.partitionBy(*keys).orderBy(F.col("batch").desc())
    return batches.withColumn("_r", F.row_number().over(newest)).where("_r = 1").drop("_r", "batch")
