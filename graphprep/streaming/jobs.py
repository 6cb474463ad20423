"""Streaming jobs: forward index, knows degrees, daily likes, forum members,
rejected-line monitor and the dual knows edge table.

Each ``start_*`` function starts the query (or queries) and returns them; the
matching ``*_result`` function reads the committed output as a DataFrame.
``trigger`` is passed to ``DataStreamWriter.trigger`` (for example
``{"availableNow": True}`` to process what has landed and stop).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from graphprep.catalog import EdgeCatalog, FORWARD_TYPES, KNOWS
from graphprep.functions.text import day_prefix
from graphprep.operators.edges import parse_edges, rejected_lines, with_positions
from graphprep.operators.sinks import HadoopFS
from graphprep.plans.indexes import write_all_indexes
from graphprep.streaming.io import latest_per_key, read_batches, shard_line_stream, write_batch_once

EDGE_SCHEMA = "edge_type string, src string, dst string, property string, file_name string, line_no bigint"
EDGE_SCHEMA_COLUMNS = ["edge_type", "src", "dst", "property", "file_name", "line_no"]
REJECT_SCHEMA = "file_name string, line_no bigint, edge_type string, reason string, line string"


def _start(df: DataFrame, name: str, checkpoint: str, trigger: dict | None, mode="append",
           batch_fn=None) -> StreamingQuery:
    w = df.writeStream.queryName(name).outputMode(mode).option("checkpointLocation", checkpoint)
    if trigger:
        w = w.trigger(**trigger)
    return w.foreachBatch(batch_fn).start()


# ---------------------------------------------------------------------------
# Forward index kept current as like shards arrive
# ---------------------------------------------------------------------------

def start_forward_index(spark: SparkSession, landing_dir: str, out_dir: str, catalog: EdgeCatalog,
                        trigger: dict | None = None, publish: bool = True,
                        max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Append well-formed like edges and rejected lines per batch; republish the index.

    After a batch commits, the index of every type touched by it is rebuilt
    from all edges received so far and published as ``index/batch=<id>/forward/<type>/``,
    whose files in name order are the index, header first. All these types are sorted
    together in one job. ``published_index`` names the current folder of every type.
    """
    cat = catalog.subset([t for t in FORWARD_TYPES if t in catalog])
    lines = shard_line_stream(spark, landing_dir, max_files_per_trigger).where(
        cat.file_filter(F.col("file_name")))
    root = out_dir.rstrip("/")

    def batch(df: DataFrame, batch_id: int) -> None:
        df = df.persist()
        edges = parse_edges(df, cat, keep_origin=True).select(*EDGE_SCHEMA_COLUMNS)
        write_batch_once(edges, f"{root}/edges", batch_id)
        write_batch_once(rejected_lines(df, cat), f"{root}/quarantine", batch_id)
        if publish:
            touched = [r[0] for r in edges.select("edge_type").distinct().collect()]
            everything = read_batches(spark, f"{root}/edges", EDGE_SCHEMA)
            write_all_indexes(spark, everything, cat, f"{root}/index/batch={batch_id}", {"forward": touched})
        df.unpersist()

    return _start(lines, "forward_index", f"{root}/_checkpoint", trigger, batch_fn=batch)


def published_index(spark: SparkSession, out_dir: str) -> dict[str, str]:
    """The folder of every type's current index: that of the newest batch which brought edges of the type."""
    root = f"{out_dir.rstrip('/')}/index"
    fs = HadoopFS(spark, root)
    if not fs.exists(root):
        return {}
    batches = sorted(int(name.removeprefix("batch=")) for name in fs.list_names(root) if name.startswith("batch="))
    # A type's folder appears by a rename when it is complete.
    folders = [f"{root}/batch={b}/forward" for b in batches]
    return {t: f"{folder}/{t}" for folder in folders if fs.exists(folder) for t in fs.list_names(folder)}


def forward_index_result(spark: SparkSession, out_dir: str) -> DataFrame:
    """The forward index over every line received so far, with positions."""
    edges = read_batches(spark, f"{out_dir.rstrip('/')}/edges", EDGE_SCHEMA)
    return with_positions(edges.select("edge_type", "src", "dst", "property"),
                          ["src", "dst", "property"], ["edge_type"])


# ---------------------------------------------------------------------------
# Running aggregates: updates per batch, newest row per key wins
# ---------------------------------------------------------------------------

def _upserts(root: str, name: str):
    def batch(df: DataFrame, batch_id: int) -> None:
        write_batch_once(df, f"{root}/{name}", batch_id)
    return batch


def start_knows_degree(spark: SparkSession, landing_dir: str, out_dir: str, catalog: EdgeCatalog,
                       trigger: dict | None = None,
                       max_files_per_trigger: int | None = None) -> list[StreamingQuery]:
    """Distinct acquaintances per person (state: links seen) and rows in the dual listing."""
    cat = catalog.subset([KNOWS])
    root = out_dir.rstrip("/")
    lines = shard_line_stream(spark, landing_dir, max_files_per_trigger).where(
        cat.file_filter(F.col("file_name")))
    knows = parse_edges(lines, cat, keep_origin=False)
    links = (knows.where(F.col("src") != F.col("dst"))
             .select(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b"))
             .dropDuplicates(["a", "b"]))
    degree = links.select(F.explode(F.array("a", "b")).alias("person_id")).groupBy("person_id").agg(
        F.count(F.lit(1)).alias("degree"))
    rows = knows.select(F.explode(F.array("src", "dst")).alias("person_id")).groupBy("person_id").agg(
        F.count(F.lit(1)).alias("dual_rows"))
    return [
        _start(degree, "knows_degree_links", f"{root}/_checkpoint_degree", trigger, "update",
               _upserts(root, "degree")),
        _start(rows, "knows_degree_rows", f"{root}/_checkpoint_rows", trigger, "update",
               _upserts(root, "dual_rows")),
    ]


def knows_degree_result(spark: SparkSession, out_dir: str) -> DataFrame:
    root = out_dir.rstrip("/")
    degree = latest_per_key(read_batches(spark, f"{root}/degree", "person_id string, degree bigint"),
                            ["person_id"])
    rows = latest_per_key(read_batches(spark, f"{root}/dual_rows", "person_id string, dual_rows bigint"),
                          ["person_id"])
    return rows.join(degree, "person_id", "left").select(
        "person_id", F.coalesce("degree", F.lit(0)).alias("degree"), "dual_rows")


def start_likes_per_post_daily(spark: SparkSession, landing_dir: str, out_dir: str, catalog: EdgeCatalog,
                               trigger: dict | None = None,
                               max_files_per_trigger: int | None = None) -> list[StreamingQuery]:
    """Likes and distinct likers per post and day of the like; late lines update their own day."""
    cat = catalog.subset(["person_likes_post"])
    root = out_dir.rstrip("/")
    lines = shard_line_stream(spark, landing_dir, max_files_per_trigger).where(
        cat.file_filter(F.col("file_name")))
    likes = parse_edges(lines, cat, keep_origin=False).select(
        F.col("dst").alias("post_id"), day_prefix("property").alias("day"), F.col("src").alias("person"))
    likes = likes.where(F.col("day").isNotNull())
    counts = likes.groupBy("post_id", "day").agg(F.count(F.lit(1)).alias("likes"))
    likers = (likes.dropDuplicates(["post_id", "day", "person"])
              .groupBy("post_id", "day").agg(F.count(F.lit(1)).alias("likers")))
    return [
        _start(counts, "likes_daily_lines", f"{root}/_checkpoint_likes", trigger, "update",
               _upserts(root, "likes")),
        _start(likers, "likes_daily_likers", f"{root}/_checkpoint_likers", trigger, "update",
               _upserts(root, "likers")),
    ]


def likes_per_post_daily_result(spark: SparkSession, out_dir: str) -> DataFrame:
    root = out_dir.rstrip("/")
    likes = latest_per_key(read_batches(spark, f"{root}/likes", "post_id string, day string, likes bigint"),
                           ["post_id", "day"])
    likers = latest_per_key(read_batches(spark, f"{root}/likers", "post_id string, day string, likers bigint"),
                            ["post_id", "day"])
    return likes.join(likers, ["post_id", "day"])


def start_forum_member_counts(spark: SparkSession, landing_dir: str, out_dir: str, catalog: EdgeCatalog,
                              trigger: dict | None = None,
                              max_files_per_trigger: int | None = None) -> list[StreamingQuery]:
    """Distinct members, membership lines and newest join date per forum."""
    cat = catalog.subset(["forum_hasMember_person"])
    root = out_dir.rstrip("/")
    lines = shard_line_stream(spark, landing_dir, max_files_per_trigger).where(
        cat.file_filter(F.col("file_name")))
    m = parse_edges(lines, cat, keep_origin=False).select(
        F.col("src").alias("forum_id"), F.col("dst").alias("person"), "property")
    per_forum = m.groupBy("forum_id").agg(
        F.count(F.lit(1)).alias("membership_lines"),
        F.max(F.when(F.col("property") != "", F.col("property"))).alias("last_join"))
    members = (m.dropDuplicates(["forum_id", "person"]).groupBy("forum_id")
               .agg(F.count(F.lit(1)).alias("members")))
    return [
        _start(per_forum, "forum_lines", f"{root}/_checkpoint_lines", trigger, "update",
               _upserts(root, "lines")),
        _start(members, "forum_members", f"{root}/_checkpoint_members", trigger, "update",
               _upserts(root, "members")),
    ]


def forum_member_counts_result(spark: SparkSession, out_dir: str) -> DataFrame:
    root = out_dir.rstrip("/")
    lines = latest_per_key(read_batches(
        spark, f"{root}/lines", "forum_id string, membership_lines bigint, last_join string"), ["forum_id"])
    members = latest_per_key(read_batches(spark, f"{root}/members", "forum_id string, members bigint"),
                             ["forum_id"])
    return members.join(lines, "forum_id").select("forum_id", "members", "membership_lines", "last_join")


def start_malformed_line_monitor(spark: SparkSession, landing_dir: str, out_dir: str, catalog: EdgeCatalog,
                                 trigger: dict | None = None,
                                 max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Append rejected lines to a quarantine table and per-batch counts per file and reason."""
    root = out_dir.rstrip("/")
    lines = shard_line_stream(spark, landing_dir, max_files_per_trigger)

    def batch(df: DataFrame, batch_id: int) -> None:
        bad = rejected_lines(df, catalog).persist()
        write_batch_once(bad, f"{root}/quarantine", batch_id)
        counts = bad.groupBy("file_name", "reason", "edge_type").agg(F.count(F.lit(1)).alias("lines"))
        write_batch_once(counts, f"{root}/counts", batch_id)
        bad.unpersist()

    return _start(lines, "malformed_line_monitor", f"{root}/_checkpoint", trigger, batch_fn=batch)


def malformed_line_monitor_result(spark: SparkSession, out_dir: str) -> DataFrame:
    counts = read_batches(spark, f"{out_dir.rstrip('/')}/counts",
                          "file_name string, reason string, edge_type string, lines bigint")
    return counts.groupBy("file_name", "reason").agg(
        F.first("edge_type", ignorenulls=True).alias("edge_type"), F.sum("lines").alias("lines"))


def start_knows_dual_append(spark: SparkSession, landing_dir: str, out_dir: str, catalog: EdgeCatalog,
                            trigger: dict | None = None,
                            max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Append both directions of every arriving knows line to a Parquet edge table.

    The file sink commits each batch in its metadata log, so readers of the
    folder see every committed line exactly once.
    """
    cat = catalog.subset([KNOWS])
    root = out_dir.rstrip("/")
    lines = shard_line_stream(spark, landing_dir, max_files_per_trigger).where(
        cat.file_filter(F.col("file_name")))
    k = parse_edges(lines, cat, keep_origin=True)
    dual = k.select(F.inline(F.array(
        F.struct(F.col("src").alias("src"), F.col("dst").alias("dst"),
                 F.col("property").alias("creation_date"), "file_name", "line_no"),
        F.struct(F.col("dst").alias("src"), F.col("src").alias("dst"),
                 F.col("property").alias("creation_date"), "file_name", "line_no"))))
    w = (dual.writeStream.queryName("knows_dual_append").outputMode("append").format("parquet")
         .option("checkpointLocation", f"{root}/_checkpoint").option("path", f"{root}/edges"))
    if trigger:
        w = w.trigger(**trigger)
    return w.start()


def knows_dual_append_result(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(f"{out_dir.rstrip('/')}/edges").select(
        "src", "dst", "creation_date", "file_name", "line_no")

