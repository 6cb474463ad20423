"""Reading order of discussions: every reply stands below the message that it answers.

A discussion is walked as one list: each comment is entered, then all its replies are
walked, then it is left. A comment's place is the number of comments entered up to it.
``walk_ranks`` counts these along all lists at once and doubles its reach each round, so
a chain of a million replies takes about twenty rounds, and no task holds a discussion.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphprep.operators.edges import with_positions
from graphprep.plans.common import edges_of, typed_edges_sql
from graphprep.plans.graph import comment_thread_roots
from graphprep.plans.messages import MESSAGE_DATES_SQL, REPLY_TYPES, message_dates
from graphprep.session import materialize


def walk_ranks(steps: DataFrame) -> DataFrame:
    """(step, rank): the sum of ``weight`` from the start of a step's list up to the step.

    ``steps`` has a row for each step of any number of lists: step, the step before it
    (``back``, null at the start), ``weight`` and the ``length`` of its list. A list
    leaves the rounds as soon as their reach covers it.
    """
    rows = materialize(steps.select("step", "back", F.col("weight").cast("bigint").alias("rank"), "length"))
    longest = rows.agg(F.max("length")).first()[0] or 0
    # A union has the partitions of both sides, which would add up over the rounds.
    tasks = int(steps.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranked = rows.where("length <= 1").select("step", "rank")
    reach = 1
    while reach < longest:
        rows = rows.where(F.col("length") > reach)
        before = rows.select(F.col("step").alias("back"), F.col("back").alias("further"), F.col("rank").alias("earlier"))
        moved = rows.where("back IS NOT NULL").join(before, "back").select(
            "step", F.col("further").alias("back"), (F.col("rank") + F.col("earlier")).alias("rank"), "length")
        rows = materialize(rows.where("back IS NULL").unionByName(moved).coalesce(tasks))
        reach *= 2
        ranked = ranked.unionByName(rows.where(F.col("length") <= reach).select("step", "rank"))
    return ranked.coalesce(tasks)


def thread_reading_order(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Every comment that belongs to a post's discussion, with its place in reading order.

    Replies to the same message are read by date, those without a date last, ties by id.
    """
    roots = comment_thread_roots(spark, dataset_dir).where(F.col("root_post_id").isNotNull())
    answers = edges_of(spark, dataset_dir, REPLY_TYPES).select(
        F.col("src").alias("comment_id"), F.col("dst").alias("parent"), (F.col("edge_type") == "comment_replyOf_post").alias("top")).distinct()
    dates = message_dates(spark, dataset_dir).where("kind = 'comment'").select(F.col("id").alias("comment_id"), "created_at")
    comments = roots.join(answers, "comment_id").join(dates, "comment_id", "left").withColumn("undated", F.col("created_at").isNull())
    # All replies to one message get consecutive numbers, in the order in which they are read.
    placed = materialize(with_positions(comments, ["top", "parent", "undated", "created_at", "comment_id"], name="n")
                         .select("n", "comment_id", "parent", "top", "root_post_id", "depth"))
    replies = placed.groupBy("top", "parent").agg(F.min("n").alias("first"), F.max("n").alias("last"))
    numbers = placed.select(F.col("comment_id").alias("parent"), F.lit(False).alias("top"), F.col("n").alias("above"))
    replies = materialize(replies.join(numbers, ["top", "parent"], "left").select("above", "first", "last"))
    sizes = placed.groupBy("root_post_id").agg((2 * F.count(F.lit(1))).alias("length"))

    # Comment n is entered at step 2n and left at step 2n + 1.
    enter, leave = F.col("n") * 2, F.col("n") * 2 + 1
    around = (placed.join(sizes, "root_post_id")
              .join(replies.select(F.col("first").alias("n"), "above", F.lit(True).alias("is_first")), "n", "left")
              .join(replies.where("above IS NOT NULL").select(F.col("above").alias("n"), F.col("last").alias("last_reply")), "n", "left"))
    before_enter = F.when(F.col("is_first"), F.col("above") * 2).otherwise(leave - 2)
    before_leave = F.coalesce(F.col("last_reply") * 2 + 1, enter)
    steps = around.select("length", F.inline(F.array(
        F.struct(enter.alias("step"), before_enter.alias("back"), F.lit(1).alias("weight")),
        F.struct(leave.alias("step"), before_leave.alias("back"), F.lit(0).alias("weight")))))
    entered = walk_ranks(steps).where(F.col("step") % 2 == 0).select((F.col("step") / 2).cast("bigint").alias("n"), "rank")
    return placed.join(entered, "n").select("root_post_id", F.col("rank").alias("position"), "comment_id", "depth")


# The same result stated as DuckDB SQL, for the tests.
THREAD_READING_ORDER_SQL = f"""
WITH RECURSIVE parent AS (
  SELECT src AS c, any_value(edge_type) AS t, any_value(dst) AS p
  FROM (SELECT DISTINCT edge_type, src, dst FROM ({typed_edges_sql(REPLY_TYPES)}) e) d GROUP BY src HAVING count(*) = 1),
dated AS (SELECT parent.*, [coalesce(created_at, '~'), c] AS place
          FROM parent LEFT JOIN ({MESSAGE_DATES_SQL}) m ON m.kind = 'comment' AND m.id = c),
thread(c, post, path, depth) AS (
  SELECT c, p, place, 1 FROM dated WHERE t = 'comment_replyOf_post'
  UNION ALL SELECT d.c, post, list_concat(path, place), depth + 1
  FROM dated d JOIN thread ON d.t = 'comment_replyOf_comment' AND d.p = thread.c)
SELECT post, row_number() OVER (PARTITION BY post ORDER BY path), c, depth FROM thread"""
