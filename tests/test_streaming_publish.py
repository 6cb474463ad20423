"""Streaming forward index: each batch publishes a headed, sorted index and quarantines bad lines."""

import glob
import os
import tempfile

from graphprep.catalog import default_catalog
from graphprep.streaming import jobs


def test_publish_after_batch(spark):
    root = tempfile.mkdtemp(prefix="stream-")
    landing, out = os.path.join(root, "landing"), os.path.join(root, "out")
    # Made-up shard lines, including a repeated header, a junk line and a short line.
    rows = [(0, "Person.id|Post.id|creationDate", "person_likes_post_0_0.csv"),
            (1, "2|30|2010-01-03", "person_likes_post_0_0.csv"),
            (2, "10|4|2010-01-01", "person_likes_post_0_0.csv"),
            (3, "Person.id|Post.id|creationDate", "person_likes_post_0_0.csv"),
            (4, "u12|5|2010-01-01", "person_likes_post_0_0.csv"),
            (5, "7|", "person_likes_post_0_0.csv"),
            (0, "Person.id|Post.id|creationDate", "person_likes_post_1_0.csv"),
            (1, "1|30|2010-01-02", "person_likes_post_1_0.csv")]
    df = spark.createDataFrame(rows, "line_no bigint, line string, file_name string")
    df.write.partitionBy("file_name").parquet(landing)
    q = jobs.start_forward_index(spark, landing, out, default_catalog(), trigger={"availableNow": True})
    q.awaitTermination()
    folder = jobs.published_index(spark, out)["person_likes_post"]
    text = ""
    for part in sorted(glob.glob(os.path.join(folder.removeprefix("file:"), "part-*"))):
        with open(part, encoding="utf-8") as f:
            text += f.read()
    assert text == "Person.id|Post.id|creationDate\n1|30|2010-01-02\n10|4|2010-01-01\n2|30|2010-01-03\n"
    bad = spark.read.parquet(os.path.join(out, "quarantine")).select("line_no", "reason").collect()
    assert sorted((r.line_no, r.reason) for r in bad) == [
        (0, "header"), (0, "header"), (3, "header"), (4, "not_data"), (5, "field_count")]
    result = jobs.forward_index_result(spark, out).orderBy("position").collect()
    assert [(r.src, r.position) for r in result] == [("1", 1), ("10", 2), ("2", 3)]


def test_a_type_without_new_edges_keeps_its_index(spark, tmp_path):
    """Two deliveries, made up for the test; the second has edges of one type only."""
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    assert jobs.published_index(spark, out) == {}
    deliveries = [[(1, "2|30|2010-01-03", "person_likes_post_0_0.csv"), (1, "2|7|2010-01-03", "person_likes_comment_0_0.csv")],
                  [(1, "1|30|2010-01-04", "person_likes_post_0_1.csv")]]
    for rows in deliveries:
        spark.createDataFrame(rows, "line_no bigint, line string, file_name string").write.mode("append").partitionBy("file_name").parquet(landing)
        jobs.start_forward_index(spark, landing, out, default_catalog(), trigger={"availableNow": True}).awaitTermination()
    current = jobs.published_index(spark, out)
    read = lambda t: [r["value"] for r in spark.read.text(current[t]).collect()][1:]
    assert read("person_likes_comment") == ["2|7|2010-01-03"]
    assert read("person_likes_post") == ["1|30|2010-01-04", "2|30|2010-01-03"]
