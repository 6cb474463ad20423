"""Complete messages, reading order, start persons, consistent graph and even parts against plain versions."""

import pytest
from graphprep.plans import messages, threads


def write_tables(spark, folder, lines, persons=("1", "2"), posts=(), comments=()):
    """A small data set, made up for the test: every edge is (type, src, dst), every comment (id, date)."""
    files = {}
    for edge_type, src, dst in lines:
        files.setdefault(edge_type, []).append(f"{src}|{dst}")
    edge_lines = [(f"{t}_0_0.csv", n, line) for t, found in files.items() for n, line in enumerate(found, 1)]
    rows = [(p, "post", None, "post_0_0.csv", n) for n, p in enumerate(posts)]
    rows += [(c, "comment", date, "comment_0_0.csv", n) for n, (c, date) in enumerate(comments)]
    spark.createDataFrame(edge_lines, "file_name string, line_no bigint, line string").write.parquet(f"{folder}/edge_lines.parquet")
    spark.createDataFrame(rows, "id string, kind string, creation_date string, file_name string, line_no bigint").write.parquet(
        f"{folder}/message.parquet")
    spark.createDataFrame([(p,) for p in persons], "id string").write.parquet(f"{folder}/person.parquet")
    for name in ("person_email", "person_language"):
        spark.createDataFrame([(p, "x") for p in persons], "person_id string, value string").write.parquet(f"{folder}/{name}.parquet")


@pytest.fixture
def threads_folder(spark, small, tmp_path):
    """A chain of 70 replies, and comments that reply in a circle, to two messages, or to one that is missing."""
    folder = str(tmp_path / "data")
    chain = [str(100 + n) for n in range(70)]
    replies = [("comment_replyOf_post", chain[0], "10")] + [("comment_replyOf_comment", b, a) for a, b in zip(chain, chain[1:])]
    replies += [("comment_replyOf_comment", "201", "202"), ("comment_replyOf_comment", "202", "201"),  # a circle
                ("comment_replyOf_comment", "203", "201"), ("comment_replyOf_comment", "203", chain[-1]),  # two parents
                ("comment_replyOf_comment", "204", "203"), ("comment_replyOf_comment", "204", "202"),  # two parents, one of them such
                ("comment_replyOf_comment", "205", "204"), ("comment_replyOf_comment", "206", "999"),  # 999 has no row
                ("comment_replyOf_post", "207", "11")]
    comments = chain + [str(n) for n in range(201, 208)]
    creators = [("comment_hasCreator_person", c, "1") for c in comments] + [("post_hasCreator_person", "10", "1"), ("post_hasCreator_person", "11", "2")]
    write_tables(spark, folder, replies + creators, posts=["10", "11"], comments=[(c, "2011-01-01") for c in comments])
    for name in ("edge_catalog", "place", "tag"):
        spark.read.parquet(f"{small}/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_reading_order_of_a_long_chain(spark, threads_folder):
    rows = {r["comment_id"]: (r["root_post_id"], r["position"], r["depth"]) for r in threads.thread_reading_order(spark, threads_folder).collect()}
    assert rows == {str(100 + n): ("10", n + 1, n + 1) for n in range(70)} | {"207": ("11", 1, 1)}
