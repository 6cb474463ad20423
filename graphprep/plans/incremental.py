"""Incremental maintenance of the reverse index and of merged person rows.

Shard files arrive in rounds, whole files, possibly again. A store keeps one
folder per committed round; a round is built in a staging folder and renamed
into ``rounds/<n>`` at the end, so a stop mid-round leaves the previous state
readable. Every round records the file names it applied; a file already
applied is skipped, so repeated deliveries change nothing.

Round folder layout:

* ``files/``  - the shard file names applied in this round;
* ``edges/`` or ``person/``, ``email/``, ``language/`` - the new rows;
* ``merged/`` - upserted merged person rows (person store only);
* ``index/reverse/<type>/`` or ``shards/<file>`` - text files rewritten for the
  types or person shards the round touched. All touched types are sorted together
  in ranges; a type's files, read in name order, are its index, header first.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from graphprep.catalog import EdgeCatalog
from graphprep.functions.text import LIST_SEPARATOR
from graphprep.operators.edges import parse_edges, reverse_edges, with_positions
from graphprep.operators.properties import attach_property, collect_property_values
from graphprep.operators.sinks import HadoopFS
from graphprep.plans.indexes import write_all_indexes
from graphprep.plans.persons import PERSON_COLUMNS
from graphprep.session import local_frame

EDGE_SCHEMA = "edge_type string, src string, dst string, property string, file_name string, line_no bigint"


class RoundStore:
    """A folder of committed rounds."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.fs = HadoopFS(spark, self.root)

    def rounds(self) -> list[int]:
        path = f"{self.root}/rounds"
        if not self.fs.exists(path):
            return []
        return sorted(int(n) for n in self.fs.list_names(path) if n.isdigit())

    def begin(self) -> tuple[int, str]:
        done = self.rounds()
        number = (done[-1] + 1) if done else 0
        return number, f"{self.root}/_staging/{number}-{uuid.uuid4().hex}"

    def commit(self, number: int, staging: str) -> None:
        self.fs.rename(staging, f"{self.root}/rounds/{number}")

    def read(self, part: str, schema: str) -> DataFrame:
        """Rows of ``part`` over all committed rounds, with their ``round`` number."""
        paths = [f"{self.root}/rounds/{r}/{part}" for r in self.rounds()
                 if self.fs.exists(f"{self.root}/rounds/{r}/{part}")]
        if not paths:
            return local_frame(self.spark, [], schema + ", round int")
        return (self.spark.read.option("basePath", f"{self.root}/rounds").schema(schema)
                .parquet(*paths)
                .withColumn("round", F.regexp_extract(F.input_file_name(), r"/rounds/([0-9]+)/", 1)
                            .cast("int")))

    def applied_files(self) -> DataFrame:
        return self.read("files", "file_name string").select("file_name")


def _new_rows(store: RoundStore, rows: DataFrame) -> DataFrame:
    return rows.join(store.applied_files(), "file_name", "left_anti")


# ---------------------------------------------------------------------------
# Reverse index
# ---------------------------------------------------------------------------

def merge_edge_round(spark: SparkSession, lines: DataFrame, catalog: EdgeCatalog, store_dir: str) -> int | None:
    """Merge one delivery of edge shard lines into the stored reverse index.

    Returns the committed round number, or None when every file was applied before.
    """
    store = RoundStore(spark, store_dir)
    cat = catalog.subset(catalog.directed_types())
    fresh = _new_rows(store, lines.where(cat.file_filter(F.col("file_name")))).persist()
    files = fresh.select("file_name").distinct()
    if files.isEmpty():
        fresh.unpersist()
        return None
    number, staging = store.begin()
    files.write.parquet(f"{staging}/files")
    edges = reverse_edges(parse_edges(fresh, cat, keep_origin=True))
    edges.write.parquet(f"{staging}/edges")
    touched = [r[0] for r in spark.read.parquet(f"{staging}/edges").select("edge_type").distinct().collect()]
    previous = store.read("edges", EDGE_SCHEMA).drop("round")
    everything = previous.unionByName(spark.read.parquet(f"{staging}/edges"))
    # Rows are stored as the index has them; the writer turns them round itself.
    write_all_indexes(spark, reverse_edges(everything), cat, f"{staging}/index", {"reverse": sorted(touched)})
    fresh.unpersist()
    store.commit(number, staging)
    return number


def stored_reverse_index(spark: SparkSession, store_dir: str) -> DataFrame:
    """The stored reverse index rows with their positions per type."""
    edges = RoundStore(spark, store_dir).read("edges", EDGE_SCHEMA)
    return with_positions(edges.select("edge_type", "src", "dst", "property"),
                          ["src", "dst", "property"], ["edge_type"])


# ---------------------------------------------------------------------------
# Merged person rows
# ---------------------------------------------------------------------------

PERSON_SCHEMA = ", ".join(f"{c} string" for c in PERSON_COLUMNS) + ", file_name string, line_no bigint"
PROP_SCHEMA = "id string, value string, file_name string, line_no bigint"
MERGED_SCHEMA = PERSON_SCHEMA + ", email string, language string"


def merge_person_round(spark: SparkSession, person: DataFrame, emails: DataFrame, languages: DataFrame,
                       store_dir: str) -> int | None:
    """Apply one delivery of person, email and language shards.

    ``emails`` and ``languages`` have columns (id, value, file_name, line_no).
    Only persons whose id appears in the new rows are re-merged; their rows are
    upserted by (file_name, line_no) and their person shard files rewritten.
    """
    store = RoundStore(spark, store_dir)
    applied = store.applied_files()
    new_p = person.select(*PERSON_COLUMNS, "file_name", "line_no").join(applied, "file_name", "left_anti")
    new_e = emails.join(applied, "file_name", "left_anti")
    new_l = languages.join(applied, "file_name", "left_anti")
    files = (new_p.select("file_name").unionByName(new_e.select("file_name"))
             .unionByName(new_l.select("file_name")).distinct())
    if files.isEmpty():
        return None
    number, staging = store.begin()
    files.write.parquet(f"{staging}/files")
    new_p.write.parquet(f"{staging}/person")
    new_e.write.parquet(f"{staging}/email")
    new_l.write.parquet(f"{staging}/language")

    def all_rows(part, schema):
        return (store.read(part, schema).drop("round")
                .unionByName(spark.read.schema(schema).parquet(f"{staging}/{part}")))

    touched = (spark.read.parquet(f"{staging}/person").select("id")
               .unionByName(spark.read.parquet(f"{staging}/email").select("id"))
               .unionByName(spark.read.parquet(f"{staging}/language").select("id")).distinct())
    people = all_rows("person", PERSON_SCHEMA).join(touched, "id", "left_semi")
    em = collect_property_values(all_rows("email", PROP_SCHEMA).join(touched, "id", "left_semi"), "emails")
    la = collect_property_values(all_rows("language", PROP_SCHEMA).join(touched, "id", "left_semi"), "languages")
    merged = attach_property(attach_property(people, em, "emails"), la, "languages").select(
        *PERSON_COLUMNS, "file_name", "line_no",
        F.array_join("emails", LIST_SEPARATOR).alias("email"),
        F.array_join("languages", LIST_SEPARATOR).alias("language"))
    merged.write.parquet(f"{staging}/merged")

    # Rewrite the person shard files that hold a re-merged row.
    current = _latest_merged(store).unionByName(
        spark.read.schema(MERGED_SCHEMA).parquet(f"{staging}/merged").withColumn("round", F.lit(number)))
    newest = Window.partitionBy("file_name", "line_no").orderBy(F.col("round").desc())
    rows = current.withColumn("_r", F.row_number().over(newest)).where("_r = 1").drop("_r", "round")
    shards = spark.read.parquet(f"{staging}/merged").select("file_name").distinct()
    rows = rows.join(shards, "file_name", "left_semi")
    from graphprep.plans.persons import write_person_shards
    write_person_shards(spark, rows, f"{staging}/shards")
    store.commit(number, staging)
    return number


def _latest_merged(store: RoundStore) -> DataFrame:
    return store.read("merged", MERGED_SCHEMA)


def stored_merged_persons(spark: SparkSession, store_dir: str) -> DataFrame:
    """Current merged person rows: the newest upsert of every (file_name, line_no)."""
    rows = _latest_merged(RoundStore(spark, store_dir))
    newest = Window.partitionBy("file_name", "line_no").orderBy(F.col("round").desc())
    return rows.withColumn("_r", F.row_number().over(newest)).where("_r = 1").drop("_r", "round")
