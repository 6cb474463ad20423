"""The corpus operators applied to a dataset folder's ``documents``, ``embeddings`` and ``labels``.

Each function takes (spark, dataset folder) and returns its whole result, with
texts and token ids reduced to digests. Tokenizer files are read from the folder
that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from graphprep.llm import (
    bpe, cells, licenses, lines, neighbours, packing, phrases, resampling, sharding, simhash, toxicity, word_model,
)
from graphprep.sources.tables import read_table

TOXIC_FROM = 0.7


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def license_notices(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Licence wordings found in the documents, with matched share and character span."""
    return licenses.scan_licenses(read_table(spark, dataset_dir, "documents"))


def nearest_vectors(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """The 5 nearest other vectors of every fiftieth vector id, by cosine."""
    index = neighbours.build_index(read_table(spark, dataset_dir, "embeddings"))
    return neighbours.search(index, F.col("id") % 50 == 0, k=5).select(
        "query_id", "rank", F.col("id").alias("vec_id"), "score")


def common_line_removal(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Per document how many lines stood in 10 or more documents, and a digest of the text without them."""
    return lines.drop_common_lines(read_table(spark, dataset_dir, "documents").select("doc_id", "text")).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def similar_vectors(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Links of every vector at a cosine of 0.9 or more, its component and whether it is kept."""
    return cells.near_duplicates(read_table(spark, dataset_dir, "embeddings")).withColumnRenamed("id", "vec_id")


def packed_sequences(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Where every piece of every document lies in training sequences of 1,024 tokens."""
    return pack_documents(read_table(spark, dataset_dir, "documents"))


def pack_documents(docs: DataFrame) -> DataFrame:
    pieces = packing.token_pieces(docs, _tokenizer("byte_bpe_50k.json"))
    return packing.pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))


def near_duplicate_documents(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate component of every document."""
    found = simhash.near_duplicates(read_table(spark, dataset_dir, "documents"))
    return found.select(F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"),
                        "component_id")


def byte_bpe_round_trip(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Token count of every document and digests of its ids and of the text they decode to."""
    ranks = _tokenizer("byte_bpe_multi_50k.tiktoken")
    decoded = bpe.decode(bpe.encode(read_table(spark, dataset_dir, "documents"), ranks), ranks)
    return decoded.select("doc_id", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
                          F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def _held_out(doc_id: Column) -> Column:
    """A third of the documents, whose labels no model sees."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def toxicity_model(docs: DataFrame, labels: DataFrame) -> dict | None:
    return toxicity.learn(docs.where(~_held_out(F.col("doc_id"))), labels, TOXIC_FROM)


def toxic_documents(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Toxicity score of every document from a model that saw two thirds of the labels."""
    docs = read_table(spark, dataset_dir, "documents")
    model = toxicity_model(docs, read_table(spark, dataset_dir, "labels"))
    scored = docs.select("doc_id", _held_out(F.col("doc_id")).alias("held_out"),
                         toxicity.toxicity(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))


def balanced_shards(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Shard and place of every document when 16 shards share the bytes evenly."""
    placed = sharding.shard_by_bytes(read_table(spark, dataset_dir, "documents").select("doc_id", "text"), 16)
    return placed.select("doc_id", "size", F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
                         F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def common_phrases(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """The 2,000 best phrases of two or three words in every language."""
    return phrases.mine_phrases(read_table(spark, dataset_dir, "documents"))


def language_model_scores(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Log probability of every document under a word-pair model learned from six sevenths of them."""
    docs = read_table(spark, dataset_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2, F.lit(False))
    return word_model.score(docs, ~held_out).select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known",
                                                    "train_tokens", "base_score", "score")


def benchmark_like_documents(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """A tenth of the documents, drawn so that their words resemble those of ``benchmark``."""
    return resampling.resample(read_table(spark, dataset_dir, "documents"), read_table(spark, dataset_dir, "benchmark")).select(
        "doc_id", "n_features", "weight", "score", "rank")
