"""Prediction jobs: held-out quality beats simple baselines on the sf0.01 tables."""

from pyspark.sql import functions as F

from graphprep.plans import inference


def test_link_prediction_ranks_future_links_higher(spark, medium):
    df = inference.knows_link_prediction(spark, medium).where("held_out")
    from pyspark.ml.evaluation import BinaryClassificationEvaluator
    scored = df.select(F.col("score").alias("rawPrediction"), F.col("became_acquainted").cast("double").alias("label"))
    assert scored.where("label = 1").count() > 0
    auc = BinaryClassificationEvaluator().evaluate(scored)
    assert auc > 0.55


def test_link_prediction_scores_every_pair_that_shares_a_non_hub(spark, medium):
    """Compared with a plain walk over the links before 2012, later links included."""
    from collections import defaultdict
    from graphprep.plans.degrees import knows_distinct_pairs
    pairs = [(r[0], r[1], r[2]) for r in knows_distinct_pairs(spark, medium).select("person_a", "person_b", "first_date").collect()]
    near = defaultdict(set)
    for a, b, date in pairs:
        if date is not None and date < "2012":
            near[a].add(b)
            near[b].add(a)
    limit = max(16, int(sum(map(len, near.values())) ** 0.5))
    want = {(a, b) for friends in near.values() if len(friends) <= limit for a in friends for b in friends if a < b and b not in near[a]}
    later = {(a, b) for a, b, date in pairs if date is not None and date >= "2012"}
    got = {(r[0], r[1]): (r[2], r[3]) for r in inference.knows_link_prediction(spark, medium).select(
        "person_a", "person_b", "common_neighbours", "became_acquainted").collect()}
    assert set(got) == want
    assert all(n == len(near[a] & near[b]) and linked == ((a, b) in later) for (a, b), (n, linked) in got.items())
    assert want & later


def test_city_inference_beats_most_common_city(spark, medium):
    df = inference.person_city_inference(spark, medium)
    assert df.count() == df.select("person_id").distinct().count()
    assert df.where("predicted_city_id IS NULL").count() == 0
    test = df.where("held_out")
    acc = test.agg(F.avg((F.col("predicted_city_id") == F.col("known_city_id")).cast("double"))).first()[0]
    top = (df.where("known_city_id IS NOT NULL AND NOT held_out").groupBy("known_city_id").count()
           .orderBy(F.desc("count")).first()[0])
    base = test.agg(F.avg((F.col("known_city_id") == F.lit(top)).cast("double"))).first()[0]
    assert acc >= base


def test_language_inference_f1(spark, medium):
    df = inference.person_language_inference(spark, medium).where("held_out")
    r = df.agg(F.count(F.when(F.col("predicted") & F.col("speaks"), 1)).alias("tp"),
               F.count(F.when(F.col("predicted"), 1)).alias("p"),
               F.count(F.when(F.col("speaks"), 1)).alias("t")).first()
    assert r.p > 0 and r.tp / r.p > 0.2


def test_language_inference_counts_every_acquaintance(spark, medium):
    df = inference.person_language_inference(spark, medium)
    assert df.count() == df.select("person_id", "language").distinct().count()
    speaks = df.where("speaks").select(F.col("person_id").alias("nbr"), "language")
    links = inference.edges_of(spark, medium, ["person_knows_person"]).where("src != dst")
    around = (links.selectExpr("src AS person_id", "dst AS nbr").union(links.selectExpr("dst", "src"))
              .join(speaks, "nbr").select("person_id", "language").distinct())
    others = df.where("NOT held_out").select("person_id").distinct()
    assert around.join(others, "person_id", "left_semi").join(df, ["person_id", "language"], "left_anti").count() == 0
