"""Parameters for benchmark queries: start persons that cause about equal work."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from graphprep.operators.edges import link_adjacency, with_positions
from graphprep.operators.reach import two_hop_sums
from graphprep.plans.common import edges_of, knows_links, knows_links_sql, typed_edges_sql
from graphprep.plans.messages import CREATOR_TYPES
from graphprep.session import local_frame, materialize
from graphprep.sources import tables


def query_start_persons(spark: SparkSession, dataset_dir: str, number: int = 100) -> DataFrame:
    """The ``number`` persons whose acquaintances, and theirs, wrote most nearly the median number of messages.

    Run from these persons, queries over friends of friends read about equally many
    messages, so their times can be compared. Ties go to the smaller id.
    """
    own = (edges_of(spark, dataset_dir, CREATOR_TYPES).select("edge_type", "src", "dst").distinct()
           .groupBy(F.col("dst").alias("id")).agg(F.count(F.lit(1)).alias("weight")))
    around = materialize(link_adjacency(knows_links(spark, dataset_dir)))
    known = tables.persons(spark, dataset_dir).select("id").distinct()
    totals = two_hop_sums(around, materialize(own)).join(known, "id").select(F.col("id").alias("person_id"), F.col("total").alias("messages"))
    placed = materialize(with_positions(totals, ["messages", "person_id"], name="place"))
    middle = placed.where(F.col("place") == F.lit((placed.count() + 1) // 2)).first()
    if middle is None:
        return local_frame(spark, [], "rank int, person_id string, messages bigint")
    order = [F.abs(F.col("messages") - F.lit(middle["messages"])), F.col("person_id")]
    nearest = placed.orderBy(*order).limit(number)  # so few rows can be ranked in one task
    return nearest.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), "person_id", "messages")


# The same result stated as DuckDB SQL, for the tests.
QUERY_START_PERSONS_SQL = f"""
WITH l AS ({knows_links_sql()}),
adj AS (SELECT a AS id, b AS nbr FROM l UNION ALL SELECT b, a FROM l),
own AS (SELECT dst AS nbr, count(DISTINCT (edge_type, src)) AS n FROM ({typed_edges_sql(CREATOR_TYPES)}) e GROUP BY dst),
near AS (SELECT id, nbr FROM adj UNION SELECT x.id, y.nbr FROM adj x JOIN adj y ON y.id = x.nbr WHERE x.id <> y.nbr),
total AS (SELECT near.id, CAST(coalesce(sum(n), 0) AS BIGINT) AS messages FROM near LEFT JOIN own USING (nbr)
          WHERE near.id IN (SELECT id FROM person) GROUP BY near.id),
middle AS (SELECT quantile_disc(messages, 0.5) AS m FROM total)
SELECT CAST(row_number() OVER (ORDER BY abs(messages - m), id) AS INTEGER) AS rank, id, messages
FROM total, middle ORDER BY rank LIMIT 100"""
