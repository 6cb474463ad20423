"""Jobs over posts and comments: complete message rows, friends' latest messages, interaction weights, forum timelines.

A message is (kind, id), as posts and comments may share ids. Its creators are the
distinct destinations of its ``hasCreator`` lines. Its date is the smallest date text
among its rows; texts that do not begin like a date don't count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from graphprep.functions.text import month_prefix
from graphprep.operators.edges import link_adjacency
from graphprep.operators.sinks import HadoopFS
from graphprep.plans.common import edges_of, knows_links, knows_links_sql, typed_edges_sql
from graphprep.plans.graph import comment_thread_roots
from graphprep.sources import tables

CREATOR_TYPES = ["comment_hasCreator_person", "post_hasCreator_person"]
REPLY_TYPES = ["comment_replyOf_comment", "comment_replyOf_post"]
LIKE_TYPES = ["person_likes_comment", "person_likes_post"]
PLACE_TYPES = ["comment_isLocatedIn_place", "post_isLocatedIn_place"]
TAG_TYPES = ["comment_hasTag_tag", "post_hasTag_tag"]
CONTAINER_TYPES = ["forum_containerOf_post"]


def message_dates(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """(kind, id, created_at) of every message that has a date."""
    dated = tables.messages(spark, dataset_dir).where(month_prefix("creation_date").isNotNull())
    return dated.groupBy("kind", "id").agg(F.min("creation_date").alias("created_at"))


def _first_part(edge_type: Column) -> Column:
    return F.substring_index(edge_type, "_", 1)


def _last_part(edge_type: Column) -> Column:
    return F.substring_index(edge_type, "_", -1)


def merged_message_table(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Every message row with its creator, place, forum, replied-to message and tags.

    A missing reference is null, and tags are an empty list. Where a message has several
    creators, places, forums or parents, the smallest counts and ``conflicting`` is true.
    All references are gathered in one aggregation, then joined to the message rows once.
    """
    edges = edges_of(spark, dataset_dir, CREATOR_TYPES + PLACE_TYPES + CONTAINER_TYPES + REPLY_TYPES + TAG_TYPES)
    kind_of_target = _last_part(F.col("edge_type"))
    held = F.col("edge_type").isin(CONTAINER_TYPES)

    def value(types: list[str], of: Column) -> Column:
        return F.when(F.col("edge_type").isin(types), of)

    said = edges.select(
        F.when(held, kind_of_target).otherwise(_first_part(F.col("edge_type"))).alias("kind"),
        F.when(held, F.col("dst")).otherwise(F.col("src")).alias("id"),
        value(CREATOR_TYPES, F.col("dst")).alias("creator"), value(PLACE_TYPES, F.col("dst")).alias("place"),
        value(CONTAINER_TYPES, F.col("src")).alias("forum"),
        value(REPLY_TYPES, F.struct(kind_of_target.alias("kind"), F.col("dst").alias("id"))).alias("parent"),
        value(TAG_TYPES, F.col("dst")).alias("tag"))
    single = ["creator", "place", "forum", "parent"]
    several = F.lit(False)
    for name in single:
        several = several | F.coalesce(F.min(name) != F.max(name), F.lit(False))
    merged = said.groupBy("kind", "id").agg(
        *[F.min(name).alias(name) for name in single], F.array_sort(F.collect_set("tag")).alias("tags"), several.alias("several"))
    return tables.messages(spark, dataset_dir).join(merged, ["kind", "id"], "left").select(
        "id", "kind", "creation_date", "file_name", "line_no", F.col("creator").alias("creator_id"), F.col("place").alias("place_id"),
        F.col("forum").alias("forum_id"), F.col("parent.kind").alias("parent_kind"), F.col("parent.id").alias("parent_id"),
        F.coalesce("tags", F.array().cast("array<string>")).alias("tag_ids"), F.coalesce("several", F.lit(False)).alias("conflicting"))


def write_merged_messages(spark: SparkSession, dataset_dir: str, out_dir: str) -> None:
    """Write the complete message rows to a new folder, by kind; it appears when complete."""
    with HadoopFS(spark, out_dir).new_folder(out_dir) as folder:
        merged_message_table(spark, dataset_dir).write.partitionBy("kind").parquet(f"{folder}/message")


def friend_message_feed(spark: SparkSession, dataset_dir: str, top: int = 20) -> DataFrame:
    """The ``top`` latest messages by acquaintances of every linked person.

    Only a creator's own latest ``top`` messages can be in any feed, so each creator is
    cut down to these before they are handed to its acquaintances. A person with very
    many acquaintances costs ``top`` rows for each, not all that they ever wrote.
    """
    created = edges_of(spark, dataset_dir, CREATOR_TYPES).select(
        _first_part(F.col("edge_type")).alias("kind"), F.col("src").alias("id"), F.col("dst").alias("creator")).distinct()
    latest_first = [F.desc("created_at"), "kind", "id"]
    own = Window.partitionBy("creator").orderBy(*latest_first)
    recent = (created.join(message_dates(spark, dataset_dir), ["kind", "id"])
              .withColumn("n", F.row_number().over(own)).where(F.col("n") <= top).drop("n"))
    around = link_adjacency(knows_links(spark, dataset_dir)).select(F.col("id").alias("person_id"), F.col("nbr").alias("creator"))
    feed = around.join(recent, "creator").groupBy("person_id", "kind", "id", "created_at").agg(F.min("creator").alias("creator_id"))
    rank = F.row_number().over(Window.partitionBy("person_id").orderBy(*latest_first))
    return feed.withColumn("rank", rank).where(F.col("rank") <= top).select(
        "person_id", "rank", "kind", F.col("id").alias("message_id"), "creator_id", "created_at")


def knows_interaction_counts(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Replies and likes between the two persons of every knows link, in both directions.

    Links and interactions are summed together by pair. Each task adds up a pair's
    rows before the shuffle, so two persons that write to each other all day cost one
    row a task, and no join has to match a busy person's interactions with its links.
    """
    edges = edges_of(spark, dataset_dir, CREATOR_TYPES + REPLY_TYPES + LIKE_TYPES).select("edge_type", "src", "dst").distinct()
    created = edges.where(F.col("edge_type").isin(CREATOR_TYPES)).select(
        _first_part(F.col("edge_type")).alias("kind"), F.col("src").alias("id"), F.col("dst").alias("author"))
    target = [_last_part(F.col("edge_type")).alias("kind"), F.col("dst").alias("id")]
    repliers = created.where(F.col("kind") == "comment").select(F.col("id").alias("src"), F.col("author").alias("actor"))
    replies = edges.where(F.col("edge_type").isin(REPLY_TYPES)).join(repliers, "src").select("actor", F.lit(0).alias("like"), *target)
    likes = edges.where(F.col("edge_type").isin(LIKE_TYPES)).select(F.col("src").alias("actor"), F.lit(1).alias("like"), *target)
    # Every (reply, message) and (person, liked message) is there once, so rows can be counted.
    acts = replies.unionByName(likes).join(created, ["kind", "id"]).where(F.col("actor") != F.col("author"))
    forward = F.col("actor") < F.col("author")

    def one(like: int, ahead: Column) -> Column:
        return ((F.col("like") == like) & ahead).cast("bigint")

    names = ["replies_a_to_b", "replies_b_to_a", "likes_a_to_b", "likes_b_to_a"]
    counted = acts.select(F.least("actor", "author").alias("person_a"), F.greatest("actor", "author").alias("person_b"),
                          F.lit(0).alias("linked"), *[one(like, ahead).alias(name) for name, (like, ahead) in zip(
                              names, [(0, forward), (0, ~forward), (1, forward), (1, ~forward)])])
    links = knows_links(spark, dataset_dir).select(F.col("a").alias("person_a"), F.col("b").alias("person_b"), F.lit(1).alias("linked"),
                                                   *[F.lit(0).cast("bigint").alias(name) for name in names])
    summed = links.unionByName(counted).groupBy("person_a", "person_b").agg(
        F.max("linked").alias("linked"), *[F.sum(name).alias(name) for name in names])
    return summed.where("linked = 1").drop("linked")


def forum_activity_timeline(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Posts and replies of every forum by the month in which they were written.

    A reply at any depth belongs to the forums of the post at the root of its thread.
    """
    held = edges_of(spark, dataset_dir, ["forum_containerOf_post"]).select(
        F.col("src").alias("forum_id"), F.col("dst").alias("post")).distinct()
    months = message_dates(spark, dataset_dir).select("kind", "id", month_prefix("created_at").alias("month"))
    roots = comment_thread_roots(spark, dataset_dir).where(F.col("root_post_id").isNotNull())
    replies = (roots.join(months.where("kind = 'comment'"), F.col("comment_id") == F.col("id"))
               # Counted by root post first: a busy thread then meets its forums with one row a month.
               .groupBy(F.col("root_post_id").alias("post"), "month").agg(F.count(F.lit(1)).alias("replies")))
    posts = months.where("kind = 'post'").select(F.col("id").alias("post"), "month", F.lit(1).cast("bigint").alias("posts"))
    written = posts.withColumn("replies", F.lit(0).cast("bigint")).unionByName(replies.withColumn("posts", F.lit(0).cast("bigint")))
    return written.join(held, "post").groupBy("forum_id", "month").agg(F.sum("posts").alias("posts"), F.sum("replies").alias("replies"))


# ---------------------------------------------------------------------------
# The same results stated as DuckDB SQL, for the tests
# ---------------------------------------------------------------------------

MESSAGE_DATES_SQL = """
SELECT kind, id, min(creation_date) AS created_at FROM message
WHERE regexp_matches(creation_date, '^[0-9]{4}-[0-9]{2}') GROUP BY kind, id"""

_CREATED_SQL = f"""
SELECT DISTINCT split_part(edge_type, '_', 1) AS kind, src AS id, dst AS creator FROM ({typed_edges_sql(CREATOR_TYPES)}) e"""

MERGED_MESSAGE_TABLE_SQL = f"""
WITH e AS ({typed_edges_sql(CREATOR_TYPES + PLACE_TYPES + CONTAINER_TYPES + REPLY_TYPES + TAG_TYPES)}),
ref AS (SELECT split_part(edge_type, '_', 1) AS kind, src AS id, split_part(edge_type, '_', 2) AS what,
               split_part(edge_type, '_', 3) AS target_kind, dst AS target FROM e WHERE edge_type <> 'forum_containerOf_post'
        UNION ALL SELECT 'post', dst, 'forum', 'forum', src FROM e WHERE edge_type = 'forum_containerOf_post'),
one AS (SELECT kind, id, what, min((target_kind, target)) AS t, count(DISTINCT (target_kind, target)) > 1 AS several
        FROM ref WHERE what <> 'hasTag' GROUP BY ALL),
tag AS (SELECT kind, id, list_sort(list(DISTINCT target)) AS tags FROM ref WHERE what = 'hasTag' GROUP BY ALL)
SELECT m.id, m.kind, creation_date, file_name, line_no, c.t[2], p.t[2], f.t[2], r.t[1], r.t[2], coalesce(tags, []),
       coalesce(c.several, false) OR coalesce(p.several, false) OR coalesce(f.several, false) OR coalesce(r.several, false)
FROM message m
LEFT JOIN one c ON c.kind = m.kind AND c.id = m.id AND c.what = 'hasCreator'
LEFT JOIN one p ON p.kind = m.kind AND p.id = m.id AND p.what = 'isLocatedIn'
LEFT JOIN one f ON f.kind = m.kind AND f.id = m.id AND f.what = 'forum'
LEFT JOIN one r ON r.kind = m.kind AND r.id = m.id AND r.what = 'replyOf'
LEFT JOIN tag ON tag.kind = m.kind AND tag.id = m.id"""

FRIEND_MESSAGE_FEED_SQL = f"""
WITH l AS ({knows_links_sql()}),
adj AS (SELECT a AS person, b AS creator FROM l UNION ALL SELECT b, a FROM l),
f AS (SELECT person, kind, id, created_at, min(creator) AS creator_id
      FROM adj JOIN ({_CREATED_SQL}) c USING (creator) JOIN ({MESSAGE_DATES_SQL}) d USING (kind, id) GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY person ORDER BY created_at DESC, kind, id) AS rank FROM f)
SELECT person, CAST(rank AS INTEGER), kind, id, creator_id, created_at FROM r WHERE rank <= 20"""

KNOWS_INTERACTION_COUNTS_SQL = f"""
WITH l AS ({knows_links_sql()}), c AS ({_CREATED_SQL}),
reply AS (SELECT DISTINCT p.creator AS p, q.creator AS q, e.src AS comment, q.kind, q.id
          FROM ({typed_edges_sql(REPLY_TYPES)}) e JOIN c p ON p.kind = 'comment' AND p.id = e.src
          JOIN c q ON q.kind = split_part(e.edge_type, '_', 3) AND q.id = e.dst),
likes AS (SELECT DISTINCT e.src AS p, q.creator AS q, q.kind, q.id
          FROM ({typed_edges_sql(LIKE_TYPES)}) e JOIN c q ON q.kind = split_part(e.edge_type, '_', 3) AND q.id = e.dst),
r AS (SELECT p, q, count(*) AS n FROM reply GROUP BY p, q), k AS (SELECT p, q, count(*) AS n FROM likes GROUP BY p, q)
SELECT a, b, coalesce(r1.n, 0), coalesce(r2.n, 0), coalesce(k1.n, 0), coalesce(k2.n, 0)
FROM l LEFT JOIN r r1 ON r1.p = a AND r1.q = b LEFT JOIN r r2 ON r2.p = b AND r2.q = a
LEFT JOIN k k1 ON k1.p = a AND k1.q = b LEFT JOIN k k2 ON k2.p = b AND k2.q = a"""

FORUM_ACTIVITY_TIMELINE_SQL = f"""
WITH RECURSIVE parent AS (
  SELECT src AS c, any_value(edge_type) AS t, any_value(dst) AS p
  FROM (SELECT DISTINCT edge_type, src, dst FROM ({typed_edges_sql(REPLY_TYPES)}) e) d GROUP BY src HAVING count(*) = 1),
root(c, post) AS (
  SELECT c, p FROM parent WHERE t = 'comment_replyOf_post'
  UNION ALL SELECT parent.c, root.post FROM parent JOIN root ON parent.t = 'comment_replyOf_comment' AND parent.p = root.c),
d AS (SELECT kind, id, substr(created_at, 1, 7) AS month FROM ({MESSAGE_DATES_SQL}) m),
written AS (SELECT id AS post, month, 'post' AS kind, id FROM d WHERE kind = 'post'
            UNION ALL SELECT root.post, d.month, 'comment', d.id FROM root JOIN d ON d.kind = 'comment' AND d.id = root.c)
SELECT f.src, month, count(DISTINCT id) FILTER (WHERE kind = 'post'), count(DISTINCT id) FILTER (WHERE kind = 'comment')
FROM written JOIN (SELECT DISTINCT src, dst FROM ({typed_edges_sql(['forum_containerOf_post'])}) e) f ON f.dst = written.post
GROUP BY f.src, month"""
