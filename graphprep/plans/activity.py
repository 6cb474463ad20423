"""Activity reports over likes, replies, tags, forums and organisations.

All are aggregations of parsed edges. Counts of distinct partners use Spark's
two-phase distinct aggregation, so a very popular post or very active person
is combined map-side instead of landing whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from graphprep.functions.text import month_prefix
from graphprep.operators.pairs import shared_group_pairs
from graphprep.plans.common import edges_of, typed_edges_sql
from graphprep.sources import tables

LIKES = ("person_likes_comment", "person_likes_post")


def _nonempty(c: str):
    return F.when(F.col(c) != "", F.col(c))


def likes_per_message(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Likes, distinct likers and first/last like date of every liked post and comment."""
    likes = edges_of(spark, dataset_dir, LIKES)
    return likes.groupBy("edge_type", F.col("dst").alias("message_id")).agg(
        F.count(F.lit(1)).alias("likes"),
        F.count_distinct("src").alias("likers"),
        F.min(_nonempty("property")).alias("first_like"),
        F.max(_nonempty("property")).alias("last_like"))


def top_liked_posts(spark: SparkSession, dataset_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` posts with the most distinct likers (ties by post id)."""
    likes = edges_of(spark, dataset_dir, ["person_likes_post"])
    per_post = likes.groupBy(F.col("dst").alias("post_id")).agg(
        F.count_distinct("src").alias("likers"), F.count(F.lit(1)).alias("likes"))
    # orderBy + limit plans a distributed top-k: each task keeps its best k rows.
    top = per_post.orderBy(F.col("likers").desc(), F.col("post_id").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("likers").desc(), F.col("post_id").asc()))
    return top.select(rank.cast("int").alias("rank"), "post_id", "likers", "likes")


def likes_received_per_creator(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Likes credited to the creators of the liked posts and comments."""
    kinds = {"person_likes_post": "post", "person_likes_comment": "comment",
             "post_hasCreator_person": "post", "comment_hasCreator_person": "comment"}
    e = edges_of(spark, dataset_dir, list(kinds))
    kind = F.create_map(*[F.lit(x) for kv in kinds.items() for x in kv])[F.col("edge_type")]
    e = e.withColumn("kind", kind)
    is_like = F.col("edge_type").startswith("person_likes_")
    # Repeated lines are collapsed to counts before the join.
    likes = e.where(is_like).groupBy("kind", F.col("dst").alias("message"), F.col("src").alias("liker")) \
             .agg(F.count(F.lit(1)).alias("like_lines"))
    creators = e.where(~is_like).groupBy("kind", F.col("src").alias("message"), F.col("dst").alias("creator")) \
                .agg(F.count(F.lit(1)).alias("creator_lines"))
    credited = likes.join(creators, ["kind", "message"]).withColumn(
        "credit", F.col("like_lines") * F.col("creator_lines"))
    stats = credited.groupBy("creator").agg(
        F.sum("credit").alias("likes_received"),
        F.count_distinct("liker").alias("distinct_likers"),
        F.sum(F.when(F.col("liker") == F.col("creator"), F.col("credit")).otherwise(0)).alias("self_likes"))
    made = creators.groupBy("creator").agg(F.count_distinct("kind", "message").alias("messages"))
    out = made.join(stats, "creator", "left")
    return out.select(F.col("creator").alias("creator_id"), "messages",
                      F.coalesce("likes_received", F.lit(0)).cast("bigint").alias("likes_received"),
                      F.coalesce("distinct_likers", F.lit(0)).cast("bigint").alias("distinct_likers"),
                      F.coalesce("self_likes", F.lit(0)).cast("bigint").alias("self_likes"))


def person_like_activity_monthly(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Likes given per person and month, split by posts and comments, with a running total."""
    likes = edges_of(spark, dataset_dir, LIKES).withColumn("month", month_prefix("property"))
    monthly = likes.where(F.col("month").isNotNull()).groupBy(
        F.col("src").alias("person_id"), "month").agg(
        F.count(F.when(F.col("edge_type") == "person_likes_post", 1)).alias("post_likes"),
        F.count(F.when(F.col("edge_type") == "person_likes_comment", 1)).alias("comment_likes"))
    # After aggregation a person has at most one row per month.
    upto = Window.partitionBy("person_id").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return monthly.withColumn(
        "running_likes", F.sum(F.col("post_likes") + F.col("comment_likes")).over(upto).cast("bigint"))


def forum_membership_monthly(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """New memberships per forum and month of joining, with the running member count."""
    m = edges_of(spark, dataset_dir, ["forum_hasMember_person"])
    dated = F.when(month_prefix("property").isNotNull(), F.col("property"))
    members = m.groupBy(F.col("src").alias("forum_id"), F.col("dst").alias("person")).agg(
        F.min(dated).alias("joined")).where(F.col("joined").isNotNull())
    monthly = members.groupBy("forum_id", F.substring("joined", 1, 7).alias("month")).agg(
        F.count(F.lit(1)).alias("new_members"))
    upto = Window.partitionBy("forum_id").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return monthly.withColumn("members", F.sum("new_members").over(upto).cast("bigint"))


def forum_summary(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """One row per forum: members, moderators, posts, tags and direct replies to its posts."""
    forum_types = ["forum_hasMember_person", "forum_hasModerator_person",
                   "forum_containerOf_post", "forum_hasTag_tag"]
    e = edges_of(spark, dataset_dir, forum_types + ["comment_replyOf_post"])
    f = e.where(F.col("edge_type") != "comment_replyOf_post")
    pairs = f.select("edge_type", F.col("src").alias("forum_id"), "dst").distinct()
    counts = pairs.groupBy("forum_id").agg(
        *[F.count(F.when(F.col("edge_type") == t, 1)).alias(a) for t, a in
          zip(forum_types, ["members", "moderators", "posts", "tags"])])
    replies = e.where(F.col("edge_type") == "comment_replyOf_post").groupBy(
        F.col("dst").alias("post")).agg(F.count(F.lit(1)).alias("n"))
    contained = pairs.where(F.col("edge_type") == "forum_containerOf_post").select(
        "forum_id", F.col("dst").alias("post"))
    direct = contained.join(replies, "post").groupBy("forum_id").agg(F.sum("n").alias("direct_replies"))
    return counts.join(direct, "forum_id", "left").select(
        "forum_id", "members", "moderators", "posts", "tags",
        F.coalesce("direct_replies", F.lit(0)).cast("bigint").alias("direct_replies"))


def tag_popularity(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Distinct posts, comments, forums and interested persons per tag, with its name and class."""
    kinds = [("post_hasTag_tag", "posts"), ("comment_hasTag_tag", "comments"),
             ("forum_hasTag_tag", "forums"), ("person_hasInterest_tag", "interested_persons")]
    e = edges_of(spark, dataset_dir, [k for k, _ in kinds])
    d = e.select("edge_type", F.col("dst").alias("tag_id"), "src").distinct()
    counts = d.groupBy("tag_id").agg(
        *[F.count(F.when(F.col("edge_type") == t, 1)).alias(a) for t, a in kinds])
    tag = tables.tags(spark, dataset_dir).select(F.col("id").alias("tag_id"), "name", "tagclass_id")
    total = sum((F.col(a) for _, a in kinds[1:]), F.col(kinds[0][1]))
    return counts.join(tag, "tag_id", "left").select(
        "tag_id", "name", "tagclass_id", *[a for _, a in kinds], total.alias("total"))


def tag_cooccurrence(spark: SparkSession, dataset_dir: str, theta: int | None = None) -> DataFrame:
    """Pairs of different tags that share posts, with the number of shared posts.

    Tags are members and posts are groups of ``shared_group_pairs``: posts with
    few tags are self-joined, and a post carrying very many tags is compared
    through tag signatures instead of pairing all its tags in one task.
    """
    pt = edges_of(spark, dataset_dir, ["post_hasTag_tag"]).select(
        F.col("dst").alias("member"), F.col("src").alias("grp"))
    return shared_group_pairs(pt, 1, theta).select(
        F.col("a").alias("tag_a"), F.col("b").alias("tag_b"), F.col("shared").cast("bigint").alias("posts"))


def message_reply_counts(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Distinct replying comments and reply lines per replied-to post or comment."""
    e = edges_of(spark, dataset_dir, ["comment_replyOf_post", "comment_replyOf_comment"])
    kind = F.when(F.col("edge_type") == "comment_replyOf_post", "post").otherwise("comment")
    return e.groupBy(F.col("dst").alias("message_id"), kind.alias("kind")).agg(
        F.count_distinct("src").alias("replies"), F.count(F.lit(1)).alias("reply_lines"))


def organisation_cohorts(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Students per organisation and class year, employees per organisation and start year."""
    e = edges_of(spark, dataset_dir, ["person_studyAt_organisation", "person_workAt_organisation"])
    relation = F.when(F.col("edge_type") == "person_studyAt_organisation", "study").otherwise("work")
    return e.groupBy(F.col("dst").alias("organisation_id"), relation.alias("relation"),
                     F.col("property").alias("year")).agg(
        F.count_distinct("src").alias("persons"), F.count(F.lit(1)).alias("lines"))


def approx_distinct_likers(spark: SparkSession, dataset_dir: str, lg_k: int = 14) -> DataFrame:
    """Estimated distinct likers per liked message from mergeable HLL sketches.

    Sketches keep exact coupon lists while small, so counts up to a few
    hundred come out exact; larger ones carry about 0.8% error at lg_k=14.
    """
    likes = edges_of(spark, dataset_dir, LIKES)
    return likes.groupBy("edge_type", F.col("dst").alias("message_id")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("src", lg_k)).cast("double").alias("likers_estimate"))


# ---------------------------------------------------------------------------
# The same results stated as DuckDB SQL, for the tests
# ---------------------------------------------------------------------------

def _e(types):
    return f"({typed_edges_sql(list(types))})"


LIKES_PER_MESSAGE_SQL = f"""
SELECT edge_type, dst AS message_id, count(*) AS likes, count(DISTINCT src) AS likers,
       min(nullif(property, '')) AS first_like, max(nullif(property, '')) AS last_like
FROM {_e(LIKES)} e GROUP BY edge_type, dst"""

TOP_LIKED_POSTS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY likers DESC, post_id) AS INTEGER) AS rank, post_id, likers, likes
FROM (SELECT dst AS post_id, count(DISTINCT src) AS likers, count(*) AS likes
      FROM {_e(['person_likes_post'])} e GROUP BY dst) p
ORDER BY likers DESC, post_id LIMIT 100"""

LIKES_RECEIVED_PER_CREATOR_SQL = f"""
WITH e AS (SELECT *, CASE WHEN edge_type LIKE '%post%' THEN 'post' ELSE 'comment' END AS kind
           FROM {_e(['person_likes_post', 'person_likes_comment', 'post_hasCreator_person', 'comment_hasCreator_person'])} x),
l AS (SELECT kind, dst AS message, src AS liker FROM e WHERE edge_type LIKE 'person_likes_%'),
c AS (SELECT kind, src AS message, dst AS creator FROM e WHERE edge_type LIKE '%_hasCreator_%'),
s AS (SELECT creator, count(*) AS likes_received, count(DISTINCT liker) AS distinct_likers,
             count(*) FILTER (WHERE liker = creator) AS self_likes FROM l JOIN c USING (kind, message) GROUP BY creator),
m AS (SELECT creator, count(DISTINCT (kind, message)) AS messages FROM c GROUP BY creator)
SELECT m.creator AS creator_id, messages, coalesce(likes_received, 0) AS likes_received,
       coalesce(distinct_likers, 0) AS distinct_likers, coalesce(self_likes, 0) AS self_likes
FROM m LEFT JOIN s USING (creator)"""

PERSON_LIKE_ACTIVITY_MONTHLY_SQL = f"""
WITH m AS (SELECT src AS person_id, substr(property, 1, 7) AS month,
                  count(*) FILTER (WHERE edge_type = 'person_likes_post') AS post_likes,
                  count(*) FILTER (WHERE edge_type = 'person_likes_comment') AS comment_likes
           FROM {_e(LIKES)} e WHERE regexp_matches(property, '^[0-9]{{4}}-[0-9]{{2}}') GROUP BY ALL)
SELECT *, sum(post_likes + comment_likes) OVER (PARTITION BY person_id ORDER BY month) AS running_likes FROM m"""

FORUM_MEMBERSHIP_MONTHLY_SQL = f"""
WITH ms AS (SELECT src AS forum_id, dst, min(property) AS joined FROM {_e(['forum_hasMember_person'])} e
            WHERE regexp_matches(property, '^[0-9]{{4}}-[0-9]{{2}}') GROUP BY ALL),
m AS (SELECT forum_id, substr(joined, 1, 7) AS month, count(*) AS new_members FROM ms GROUP BY ALL)
SELECT *, sum(new_members) OVER (PARTITION BY forum_id ORDER BY month) AS members FROM m"""

FORUM_SUMMARY_SQL = f"""
WITH e AS {_e(['forum_hasMember_person', 'forum_hasModerator_person', 'forum_containerOf_post', 'forum_hasTag_tag', 'comment_replyOf_post'])},
f AS (SELECT src AS forum_id,
        count(DISTINCT dst) FILTER (WHERE edge_type = 'forum_hasMember_person') AS members,
        count(DISTINCT dst) FILTER (WHERE edge_type = 'forum_hasModerator_person') AS moderators,
        count(DISTINCT dst) FILTER (WHERE edge_type = 'forum_containerOf_post') AS posts,
        count(DISTINCT dst) FILTER (WHERE edge_type = 'forum_hasTag_tag') AS tags
      FROM e WHERE edge_type LIKE 'forum_%' GROUP BY src),
cp AS (SELECT DISTINCT src AS forum_id, dst AS post FROM e WHERE edge_type = 'forum_containerOf_post'),
r AS (SELECT cp.forum_id, count(*) AS direct_replies FROM cp JOIN e ON e.edge_type = 'comment_replyOf_post' AND e.dst = cp.post GROUP BY cp.forum_id)
SELECT f.*, coalesce(r.direct_replies, 0) AS direct_replies FROM f LEFT JOIN r USING (forum_id)"""

TAG_POPULARITY_SQL = f"""
WITH c AS (SELECT dst AS tag_id,
        count(DISTINCT src) FILTER (WHERE edge_type = 'post_hasTag_tag') AS posts,
        count(DISTINCT src) FILTER (WHERE edge_type = 'comment_hasTag_tag') AS comments,
        count(DISTINCT src) FILTER (WHERE edge_type = 'forum_hasTag_tag') AS forums,
        count(DISTINCT src) FILTER (WHERE edge_type = 'person_hasInterest_tag') AS interested_persons
      FROM {_e(['post_hasTag_tag', 'comment_hasTag_tag', 'forum_hasTag_tag', 'person_hasInterest_tag'])} e GROUP BY dst)
SELECT c.tag_id, t.name, t.tagclass_id, posts, comments, forums, interested_persons,
       posts + comments + forums + interested_persons AS total
FROM c LEFT JOIN tag t ON t.id = c.tag_id"""

TAG_COOCCURRENCE_SQL = f"""
WITH pt AS (SELECT DISTINCT src AS post, dst AS tag FROM {_e(['post_hasTag_tag'])} e)
SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS posts FROM pt a JOIN pt b ON a.post = b.post AND a.tag < b.tag
GROUP BY ALL"""

MESSAGE_REPLY_COUNTS_SQL = f"""
SELECT dst AS message_id, CASE WHEN edge_type = 'comment_replyOf_post' THEN 'post' ELSE 'comment' END AS kind,
       count(DISTINCT src) AS replies, count(*) AS reply_lines
FROM {_e(['comment_replyOf_post', 'comment_replyOf_comment'])} e GROUP BY ALL"""

ORGANISATION_COHORTS_SQL = f"""
SELECT dst AS organisation_id, CASE WHEN edge_type = 'person_studyAt_organisation' THEN 'study' ELSE 'work' END AS relation,
       property AS year, count(DISTINCT src) AS persons, count(*) AS lines
FROM {_e(['person_studyAt_organisation', 'person_workAt_organisation'])} e GROUP BY ALL"""
