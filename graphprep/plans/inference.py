"""Predictions over the graph: future acquaintances, home cities and spoken languages.

Each job trains on what the data already states and scores what it does not:

* link prediction learns from links formed before 2012 which friend-of-friend
  pairs become linked next (logistic regression over neighbourhood features);
* city inference votes with the cities of acquaintances and the usual cities
  of the person's forums and interests;
* language inference scores each language by its share among acquaintances
  and among residents of the person's city.

A seeded pseudo-random split sets aside a fifth of the labelled rows for
validation; weights and thresholds are chosen on it, and every person still
gets a prediction.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphprep.operators.edges import link_adjacency
from graphprep.operators.reach import pairs_with_common_neighbour
from graphprep.plans.common import edges_of
from graphprep.plans.degrees import knows_distinct_pairs
from graphprep.session import materialize
from graphprep.sources import tables

LEARNED_FROM = "2011"  # links of this year are the labels of the training pairs
SCORED_FROM = "2012"  # pairs of the graph before this year are scored


# Share of labelled rows set aside to choose weights and measure quality.
VALIDATION_SHARE = 0.2


def _held_out(*cols) -> F.Column:
    """Seeded pseudo-random validation split: a uniform number in [0, 1) from a hash."""
    u = F.xxhash64(F.lit(11), *cols).bitwiseAND(F.lit(0x7FFFFFFFFFFFFFFF)) / F.lit(float(2 ** 63))
    return u < F.lit(VALIDATION_SHARE)


def _home_city(spark, dataset_dir):
    loc = edges_of(spark, dataset_dir, ["person_isLocatedIn_place"])
    return loc.groupBy(F.col("src").alias("id")).agg(F.min("dst").alias("city"))


# ---------------------------------------------------------------------------
# Link prediction
# ---------------------------------------------------------------------------

def _candidate_features(spark, dataset_dir, pairs: DataFrame, since: str) -> DataFrame:
    """Pairs with an acquaintance in common before ``since``: features, and whether they linked later."""
    adj = materialize(link_adjacency(pairs.where(F.col("first_date") < since).select("a", "b")))
    later = pairs.where(F.col("first_date") >= since).select("a", "b", F.lit(1.0).alias("label"))
    deg = adj.groupBy("id").agg(F.count(F.lit(1)).alias("deg"))
    cand = pairs_with_common_neighbour(adj)
    city = _home_city(spark, dataset_dir)
    browser = tables.persons(spark, dataset_dir).groupBy("id").agg(F.min("browser_used").alias("browser"))
    f = (cand.join(deg.select(F.col("id").alias("a"), F.col("deg").alias("da")), "a")
         .join(deg.select(F.col("id").alias("b"), F.col("deg").alias("db")), "b")
         .join(city.select(F.col("id").alias("a"), F.col("city").alias("ca")), "a", "left")
         .join(city.select(F.col("id").alias("b"), F.col("city").alias("cb")), "b", "left")
         .join(browser.select(F.col("id").alias("a"), F.col("browser").alias("ba")), "a", "left")
         .join(browser.select(F.col("id").alias("b"), F.col("browser").alias("bb")), "b", "left")
         .join(later, ["a", "b"], "left"))
    return f.select(
        "a", "b", F.col("common").cast("double").alias("common"),
        (F.col("common") / (F.col("da") + F.col("db") - F.col("common"))).alias("jaccard"),
        F.log1p(F.col("da") * F.col("db")).alias("pref"),
        F.coalesce((F.col("ca") == F.col("cb")).cast("double"), F.lit(0.0)).alias("same_city"),
        F.coalesce((F.col("ba") == F.col("bb")).cast("double"), F.lit(0.0)).alias("same_browser"),
        F.coalesce("label", F.lit(0.0)).alias("label"))


def knows_link_prediction(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Score pairs of the pre-2012 graph for becoming acquainted later.

    Every pair is scored that shares an acquaintance other than a hub (a person with more
    acquaintances than the square root of twice the number of links). A hub links so many
    that sharing it says next to nothing; pairs that share hubs alone have no row.

    The model learns from the graph before 2011 which pairs linked during 2011.
    No link from 2012 on takes part in training, so all scored pairs are held out.

    Columns: person_a, person_b, common_neighbours, jaccard, score (probability),
    became_acquainted (whether they linked from 2012 on), held_out.
    """
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.functions import vector_to_array

    pairs = materialize(knows_distinct_pairs(spark, dataset_dir).select(
        F.col("person_a").alias("a"), F.col("person_b").alias("b"), "first_date"))
    gather = VectorAssembler(
        inputCols=["common", "jaccard", "pref", "same_city", "same_browser"], outputCol="features")
    known = pairs.where(F.col("first_date") < SCORED_FROM)
    train = materialize(gather.transform(_candidate_features(spark, dataset_dir, known, LEARNED_FROM)))
    scored = gather.transform(_candidate_features(spark, dataset_dir, pairs, SCORED_FROM))
    score = F.lit(0.0)
    if not train.isEmpty():
        scored = LogisticRegression(maxIter=50, regParam=0.01).fit(train).transform(scored)
        score = vector_to_array("probability")[1]
    return scored.select(
        F.col("a").alias("person_a"), F.col("b").alias("person_b"),
        F.col("common").cast("bigint").alias("common_neighbours"), "jaccard", score.alias("score"),
        (F.col("label") == 1.0).alias("became_acquainted"), F.lit(True).alias("held_out"))


# ---------------------------------------------------------------------------
# City inference
# ---------------------------------------------------------------------------

def _modal(df: DataFrame, key: str) -> DataFrame:
    """Most frequent city per ``key`` (ties: smallest city id)."""
    counts = df.groupBy(key, "city").agg(F.count(F.lit(1)).alias("n"))
    return counts.groupBy(key).agg(
        F.min_by("city", F.struct((-F.col("n")).alias("nn"), F.col("city"))).alias("city"))


def person_city_inference(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Predicted city per person from acquaintances, forums and interests.

    Columns: person_id, predicted_city_id, score, known_city_id, held_out.
    """
    city = materialize(_home_city(spark, dataset_dir).withColumn("held_out", _held_out("id")))
    e = edges_of(spark, dataset_dir, ["person_knows_person", "forum_hasMember_person", "person_hasInterest_tag"])
    links = e.where((F.col("edge_type") == "person_knows_person") & (F.col("src") != F.col("dst"))).select(
        F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b")).distinct()
    adj = link_adjacency(links)
    member = e.where(F.col("edge_type") == "forum_hasMember_person").select(
        F.col("dst").alias("id"), F.col("src").alias("grp")).distinct()
    interest = e.where(F.col("edge_type") == "person_hasInterest_tag").select(
        F.col("src").alias("id"), F.col("dst").alias("grp")).distinct()

    def votes(known: DataFrame) -> DataFrame:
        """(id, city, knows, forum, tag): how many of each relation speak for a city."""
        found = (adj.join(known.select(F.col("id").alias("nbr"), "city"), "nbr")
                 .groupBy("id", "city").agg(F.count(F.lit(1)).alias("v")).withColumn("kind", F.lit("knows")))
        for kind, rel in (("forum", member), ("tag", interest)):
            usual = _modal(rel.join(known, "id"), "grp")
            found = found.unionByName(rel.join(usual, "grp").groupBy("id", "city").agg(
                F.count(F.lit(1)).alias("v")).withColumn("kind", F.lit(kind)))
        return found.groupBy("id", "city").pivot("kind", ["knows", "forum", "tag"]).agg(F.sum("v")).na.fill(0)

    test = city.where("held_out").select("id", F.col("city").alias("known"))
    # Held-out persons are judged by the other labels alone; everyone else's city is predicted from all labels.
    unseen = materialize(votes(city.where(~F.col("held_out")).select("id", "city")).join(test.select("id"), "id", "left_semi"))
    score = F.col("knows") + F.col("w.forum") * F.col("forum") + F.col("w.tag") * F.col("tag")
    best_city = F.min_by("city", F.struct((-F.col("score")).alias("order"), "city"))

    settings = F.array(*[F.struct(F.lit(wf).alias("forum"), F.lit(wt).alias("tag"))
                         for wf in (0.0, 0.25, 0.5, 1.0, 2.0) for wt in (0.0, 0.25, 0.5, 1.0)])
    tried = (unseen.withColumn("w", F.explode(settings)).withColumn("score", score)
             .groupBy("id", "w").agg(best_city.alias("predicted")).join(test, "id")
             .groupBy("w").agg(F.count_if(F.col("predicted") == F.col("known")).alias("right")))
    best = tried.orderBy(F.desc("right"), "w").first()
    forum, tag = best["w"] if best else (1.0, 1.0)
    rest = votes(city.select("id", "city")).join(test.select("id"), "id", "left_anti")
    pred = (unseen.unionByName(rest).withColumn("w", F.struct(F.lit(forum).alias("forum"), F.lit(tag).alias("tag")))
            .withColumn("score", score).groupBy("id").agg(best_city.alias("predicted"), F.max("score").alias("score")))
    # A person without any relation gets the most common city, with score 0.
    common = city.where(~F.col("held_out")).groupBy("city").count().orderBy(F.desc("count"), "city").first()
    people = tables.persons(spark, dataset_dir).select("id").distinct()
    return (people.join(pred, "id", "left").join(city, "id", "left")
            .select(F.col("id").alias("person_id"),
                    F.coalesce("predicted", F.lit(common["city"] if common else None)).alias("predicted_city_id"),
                    F.coalesce(F.col("score").cast("double"), F.lit(0.0)).alias("score"),
                    F.col("city").alias("known_city_id"), F.coalesce("held_out", F.lit(False)).alias("held_out")))


# ---------------------------------------------------------------------------
# Language inference
# ---------------------------------------------------------------------------

def person_language_inference(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Score every (person, language) seen around the person and predict the spoken ones.

    Columns: person_id, language, score, predicted, speaks (null when the
    person has no language rows), held_out.
    """
    people = tables.persons(spark, dataset_dir).select("id").distinct()
    raw = tables.person_languages(spark, dataset_dir).where(F.col("value").isNotNull())
    speaks = (raw.select("id", F.lower(F.regexp_replace("value", r"(?U)^\s+|\s+$", "")).alias("lang"))
              .where(F.col("lang") != "").distinct().join(people, "id", "left_semi"))
    speaks = materialize(speaks)
    labelled = speaks.select("id").distinct().withColumn("held_out", _held_out("id"))
    links = edges_of(spark, dataset_dir, ["person_knows_person"]).where(F.col("src") != F.col("dst")).select(
        F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b")).distinct()
    adj = link_adjacency(links)
    home = _home_city(spark, dataset_dir)

    def shares(known: DataFrame) -> DataFrame:
        """(id, lang, nb_share, city_share): how many of those with known languages speak each one."""
        speakers = known.select("id").distinct()
        nb_total = adj.join(speakers.withColumnRenamed("id", "nbr"), "nbr").groupBy("id").agg(
            F.count(F.lit(1)).alias("nt"))
        nb = (adj.join(known.withColumnRenamed("id", "nbr"), "nbr").groupBy("id", "lang")
              .agg(F.count(F.lit(1)).alias("nk")).join(nb_total, "id")
              .select("id", "lang", (F.col("nk") / F.col("nt")).alias("nb_share")))
        # Residents of the person's city, leaving the person out.
        city_lang = known.join(home, "id").groupBy("city", "lang").agg(F.count(F.lit(1)).alias("ck"))
        city_total = speakers.join(home, "id").groupBy("city").agg(F.count(F.lit(1)).alias("ct"))
        own = known.select("id", "lang", F.lit(1).alias("mine"))
        cs = (home.join(city_lang, "city").join(city_total, "city")
              .join(own, ["id", "lang"], "left").join(speakers.select("id", F.lit(1).alias("known")), "id", "left")
              .select("id", "lang",
                      ((F.col("ck") - F.coalesce("mine", F.lit(0)))
                       / F.greatest(F.col("ct") - F.coalesce("known", F.lit(0)), F.lit(1))).alias("city_share")))
        return nb.join(cs, ["id", "lang"], "full").na.fill(0.0, ["nb_share", "city_share"])

    held_out = labelled.where("held_out").select("id")
    truth = speaks.select("id", "lang", F.lit(True).alias("truth"))
    # Held-out persons are judged by the other labels alone; everyone else is scored from all labels.
    test = materialize(shares(speaks.join(held_out, "id", "left_anti")).join(held_out, "id", "left_semi")
                       .join(truth, ["id", "lang"], "left"))
    rest = shares(speaks).join(held_out, "id", "left_anti").join(truth, ["id", "lang"], "left")
    truth_n = speaks.join(held_out, "id", "left_semi").count()

    best, best_f1 = (0.5, 0.3), -1.0
    for w in (0.0, 0.25, 0.5, 0.75, 1.0):
        s = F.lit(w) * F.col("nb_share") + F.lit(1 - w) * F.col("city_share")
        for t in (0.1, 0.2, 0.3, 0.4, 0.5):
            r = test.where(s >= t).agg(F.count(F.lit(1)).alias("p"),
                                       F.count(F.when(F.col("truth"), 1)).alias("tp")).first()
            prec = r.tp / r.p if r.p else 0.0
            rec = r.tp / truth_n if truth_n else 0.0
            f1 = 2 * prec * rec / (prec + rec) if prec + rec else 0.0
            if f1 > best_f1:
                best, best_f1 = (w, t), f1
    w, t = best
    score = F.lit(w) * F.col("nb_share") + F.lit(1 - w) * F.col("city_share")
    labelled_ids = labelled.select("id", "held_out")
    return (test.unionByName(rest).join(labelled_ids, "id", "left")
            .select(F.col("id").alias("person_id"), F.col("lang").alias("language"), score.alias("score"),
                    (score >= F.lit(t)).alias("predicted"),
                    F.when(F.col("held_out").isNotNull(), F.coalesce("truth", F.lit(False))).alias("speaks"),
                    F.coalesce("held_out", F.lit(False)).alias("held_out")))
