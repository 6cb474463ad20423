"""Every pipeline stage against a plain version of its decisions, on small documents made up for the tests."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from plain_versions import fingerprint, near_groups, without_common_lines

DOC = "doc_id bigint, text string, lang string, source string, n_chars int"


@pytest.fixture(scope="module")
def texts():
    """Clean texts, near copies, shared lines, nulls and, from 400 on, abuse in stems made up for the test."""
    rng = random.Random(12)
    word = lambda: "".join(rng.choices(["ba", "ne", "ti", "lo", "ru", "ka", "mi"], k=rng.randint(2, 4)))
    prose = lambda n: " ".join(word() for _ in range(n))
    clean = [prose(rng.randint(20, 80)) for _ in range(360)]
    clean = [f"{t}\n  Read MORE here\t\n{prose(5)}" if i % 9 == 0 else t for i, t in enumerate(clean)]
    long = prose(900)
    clean += [None, "", None, "\n", " ", long, long + " end", long, clean[7], clean[7], clean[7].upper()]
    clean += [prose(30) for _ in range(400 - len(clean))]
    toxic = [" ".join([prose(10), "grobbix" + word(), prose(10), "snarfle" + word(), "grobbix" + word()]) for _ in range(80)]
    return clean + toxic


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "en", "made up", None if t is None else len(t)) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOC).repartition(4).cache()


@pytest.fixture(scope="module")
def folder(spark, docs, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    docs.write.parquet(f"{path}/documents.parquet")
    labels = docs.where("doc_id % 2 = 0").select("doc_id", (F.col("doc_id") >= 400).cast("int").alias("toxic"))
    labels.write.parquet(f"{path}/labels.parquet")
    return path


def test_toxic_documents_go_and_clean_ones_stay(spark, docs, folder):
    kept = corpus_pipeline.drop_toxic(spark, docs, folder)
    assert kept.schema == docs.schema
    ids = {r["doc_id"] for r in kept.collect()}
    assert len(ids & set(range(400))) >= 399 and len(ids & set(range(400, 480))) <= 2
    assert {i for i in range(360, 365)} <= ids


def test_common_lines_go_and_lengths_follow(spark, docs, texts, folder):
    kept = corpus_pipeline.drop_common_lines(spark, docs, folder)
    assert kept.columns == docs.columns
    want = [(i, t, "en", "made up", len(t)) for i, (t, _, _) in enumerate(without_common_lines(texts))]
    assert sorted(map(tuple, kept.collect())) == want
    assert any(n for _, _, n in without_common_lines(texts))


def test_one_document_of_each_near_group_stays(spark, docs, texts, folder):
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, folder)
    assert kept.columns == docs.columns
    first = near_groups([fingerprint(t) for t in texts])
    want = [i for i, f in enumerate(first) if i == f]
    assert sorted(r["doc_id"] for r in kept.collect()) == want
    assert len(want) < len(texts) - 8


def test_documents_without_an_id_or_with_a_repeated_one(spark, folder):
    rows = [(None, "one two three four", "en", "s", 18), (None, "one two three four", "en", "s", 18),
            (1, "other words stand here", "en", "s", 22), (1, "five six seven eight nine", "en", "s", 25)]
    odd = spark.createDataFrame(rows, DOC)
    assert corpus_pipeline.drop_near_duplicates(spark, odd, folder).count() == 4
    assert corpus_pipeline.drop_common_lines(spark, odd, folder).count() == 4
    assert corpus_pipeline.drop_toxic(spark, odd, folder).count() == 4


def test_stages_in_a_row(spark, docs, texts, folder):
    found = [r.asDict() for r in corpus_pipeline.run(spark, folder).collect()]
    expect = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        expect = stage(spark, expect, folder)
    assert {r["doc_id"] for r in found} == {r["doc_id"] for r in expect.select("doc_id").collect()}
    ends = {}
    for r in sorted(found, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == ends.get(r["sequence_id"], 0)
        ends[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(ends.values()) <= 1024
