"""Spark session helpers: a sensible local session and the checkpoint folder.

Iterative graph jobs and the positional index cut their lineage with
``DataFrame.checkpoint()``. The checkpoint folder comes from the session
(``spark.checkpoint.dir`` or ``SparkContext.setCheckpointDir``); on a cluster it
must be a shared folder. Only a local-mode session without one gets a fresh
temporary folder.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession

# Settings every job here relies on: adaptive execution (coalescing and skew
# splitting of shuffles) and UTC so date texts never shift.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Streaming state (links and members seen so far) lives in RocksDB, off the JVM heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # Checkpoints of finished rounds are removed once nothing refers to them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "graphprep", **conf: str) -> SparkSession:
    """Create or return a session configured for the graph jobs."""
    builder = SparkSession.builder.master(master).appName(app_name)
    settings = dict(DEFAULT_CONF)
    settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf)
    for k, v in settings.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, setting one only in local mode."""
    sc = spark.sparkContext
    current = sc._jsc.sc().getCheckpointDir()
    if current.isDefined():
        return current.get()
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return configured
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a shared folder: iterative jobs checkpoint there")
    local_dir = tempfile.mkdtemp(prefix="graphprep-checkpoint-")
    sc.setCheckpointDir(local_dir)
    return local_dir


IMPOSSIBLE_BYTES = 2 ** 100


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the checkpoint folder and return a frame that reads it back.

    The result has a fixed partition layout and no lineage, so positions derived
    from partition order are reproducible and a lost executor only recomputes
    from the checkpoint.

    A checkpoint keeps the estimated size of its plan, and a join's estimate is the
    product of its sides. Over the rounds of a loop this number doubles its digits
    each time, until planning a round takes hours. Once it is beyond any real size,
    the rows are cached for a moment, which replaces the estimate by their true size.
    """
    ensure_checkpoint_dir(df.sparkSession)
    estimate = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    if estimate <= IMPOSSIBLE_BYTES:
        return df.checkpoint(eager=True)
    held = df.select("*").persist()
    try:
        held.count()
        return held.select("*").checkpoint(eager=True)
    finally:
        held.unpersist()


def local_frame(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """A small literal table as a JVM-side local relation (no Python at execution).

    Rows go through Arrow, so the plan reads them with LocalTableScan.
    """
    import pandas as pd
    from pyspark.sql.types import _parse_datatype_string

    struct = _parse_datatype_string(schema)
    pdf = pd.DataFrame([list(r) for r in rows], columns=struct.fieldNames(), dtype=object)
    previous = spark.conf.get("spark.sql.execution.arrow.pyspark.enabled", "false")
    spark.conf.set("spark.sql.execution.arrow.pyspark.enabled", "true")
    try:
        return spark.createDataFrame(pdf, schema=struct)
    finally:
        spark.conf.set("spark.sql.execution.arrow.pyspark.enabled", previous)
