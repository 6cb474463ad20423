"""Per-person profile rows for loading into a graph store.

All relation counts come from one scan and parse of the edge lines: every
edge end that concerns a person becomes (person, measure, other end), repeats
are collapsed, and one aggregation per person turns the measures into
columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphprep.plans.common import edges_of, typed_edges_sql
from graphprep.sources import tables

# (edge type, end holding the person, measure name)
_MEASURES = (
    ("person_knows_person", "src", "friends"),
    ("person_knows_person", "dst", "friends"),
    ("person_likes_post", "src", "liked_posts"),
    ("person_likes_comment", "src", "liked_comments"),
    ("post_hasCreator_person", "dst", "posts"),
    ("comment_hasCreator_person", "dst", "comments"),
    ("forum_hasMember_person", "dst", "forums"),
    ("person_hasInterest_tag", "src", "interests"),
    ("person_isLocatedIn_place", "src", "city"),
)
_COUNTS = ["friends", "liked_posts", "liked_comments", "posts", "comments", "forums", "interests"]


def person_profile_summary(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """One row per distinct person id with its relation counts, property counts and city."""
    e = edges_of(spark, dataset_dir, sorted({t for t, _, _ in _MEASURES}))
    ends = []
    for t, side, measure in _MEASURES:
        other = "dst" if side == "src" else "src"
        cond = F.col("edge_type") == t
        if t == "person_knows_person":
            cond = cond & (F.col("src") != F.col("dst"))
        ends.append(F.when(cond, F.struct(F.col(side).alias("person_id"), F.lit(measure).alias("measure"),
                                          F.col(other).alias("other"))))
    facts = (e.select(F.explode(F.array(*ends)).alias("f")).where(F.col("f").isNotNull())
             .select("f.*").distinct())
    per = facts.groupBy("person_id").agg(
        *[F.count(F.when(F.col("measure") == m, 1)).alias(m) for m in _COUNTS],
        F.min(F.when(F.col("measure") == "city", F.col("other"))).alias("city_id"))
    emails = tables.person_emails(spark, dataset_dir).where(F.col("value").isNotNull()).groupBy(
        F.col("id").alias("person_id")).agg(F.count(F.lit(1)).alias("emails"))
    langs = tables.person_languages(spark, dataset_dir).where(F.col("value").isNotNull()).groupBy(
        F.col("id").alias("person_id")).agg(F.count(F.lit(1)).alias("languages"))
    ids = tables.persons(spark, dataset_dir).select(F.col("id").alias("person_id")).distinct()
    out = ids.join(per, "person_id", "left").join(emails, "person_id", "left").join(langs, "person_id", "left")
    zero = F.lit(0).cast("bigint")
    return out.select("person_id", *[F.coalesce(F.col(c), zero).alias(c) for c in _COUNTS],
                      F.coalesce("emails", zero).alias("emails"), F.coalesce("languages", zero).alias("languages"),
                      "city_id")


PERSON_PROFILE_SUMMARY_SQL = f"""
WITH e AS ({typed_edges_sql(sorted({t for t, _, _ in _MEASURES}))}),
f AS (
  SELECT DISTINCT src AS p, 'friends' AS m, dst AS o FROM e WHERE edge_type = 'person_knows_person' AND src <> dst
  UNION SELECT dst, 'friends', src FROM e WHERE edge_type = 'person_knows_person' AND src <> dst
  UNION SELECT src, 'liked_posts', dst FROM e WHERE edge_type = 'person_likes_post'
  UNION SELECT src, 'liked_comments', dst FROM e WHERE edge_type = 'person_likes_comment'
  UNION SELECT dst, 'posts', src FROM e WHERE edge_type = 'post_hasCreator_person'
  UNION SELECT dst, 'comments', src FROM e WHERE edge_type = 'comment_hasCreator_person'
  UNION SELECT dst, 'forums', src FROM e WHERE edge_type = 'forum_hasMember_person'
  UNION SELECT src, 'interests', dst FROM e WHERE edge_type = 'person_hasInterest_tag'
  UNION SELECT src, 'city', dst FROM e WHERE edge_type = 'person_isLocatedIn_place'),
c AS (SELECT p,
  count(*) FILTER (WHERE m = 'friends') AS friends, count(*) FILTER (WHERE m = 'liked_posts') AS liked_posts,
  count(*) FILTER (WHERE m = 'liked_comments') AS liked_comments, count(*) FILTER (WHERE m = 'posts') AS posts,
  count(*) FILTER (WHERE m = 'comments') AS comments, count(*) FILTER (WHERE m = 'forums') AS forums,
  count(*) FILTER (WHERE m = 'interests') AS interests, min(o) FILTER (WHERE m = 'city') AS city_id
  FROM f GROUP BY p),
em AS (SELECT person_id AS p, count(*) AS n FROM person_email WHERE email IS NOT NULL GROUP BY 1),
la AS (SELECT person_id AS p, count(*) AS n FROM person_language WHERE language IS NOT NULL GROUP BY 1)
SELECT i.id AS person_id, coalesce(friends, 0) AS friends, coalesce(liked_posts, 0) AS liked_posts,
  coalesce(liked_comments, 0) AS liked_comments, coalesce(posts, 0) AS posts, coalesce(comments, 0) AS comments,
  coalesce(forums, 0) AS forums, coalesce(interests, 0) AS interests, coalesce(em.n, 0) AS emails,
  coalesce(la.n, 0) AS languages, city_id
FROM (SELECT DISTINCT id FROM person) i LEFT JOIN c ON c.p = i.id LEFT JOIN em ON em.p = i.id
LEFT JOIN la ON la.p = i.id"""
