"""Compare the rows of a key with each other without putting a hot key in one task.

``meeting_tasks`` splits every key's rows into blocks of bounded size and sends
each pair of blocks to a task of its own, so any two rows of a key meet once.
``whole_groups`` lets a Python task read sorted rows group by group, and
``roots`` joins the links found there, so a dense group leaves a star of links
and not all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def meeting_tasks(rows: DataFrame, key: str, item: str, limit: int, guest: str | None = None) -> DataFrame:
    """Repeat rows so that each pair of a key's rows shares one ``task``, then sort by task.

    A key with at most ``limit`` rows is one task. A larger one is cut into
    blocks of about ``limit`` rows by the hash of ``item``. Rows marked by the
    boolean column ``guest`` meet the key's other rows but not each other.
    ``_block`` is a row's block, and ``within`` marks tasks of one block only.
    """
    visits = F.col(guest) if guest else F.lit(False)
    home_n, guest_n = F.count_if(~visits), F.count_if(visits)
    large = (rows.groupBy(key).agg(home_n.alias("_h"), guest_n.alias("_g"))
             .where((F.col("_h") > limit) | (F.col("_g") > limit))
             .select(key, F.greatest(F.lit(1), F.ceil(F.col("_h") / limit)).cast("int").alias("_h"),
                     F.greatest(F.lit(1), F.ceil(F.col("_g") / limit)).cast("int").alias("_g")))
    h = F.coalesce("_h", F.lit(1))
    g = F.coalesce("_g", F.lit(1)) if guest else F.lit(0)
    spread = F.xxhash64(F.col(item), F.lit(1))
    block = F.when(visits, h + F.pmod(spread, g)).otherwise(F.pmod(spread, h)).cast("int") if guest \
        else F.pmod(spread, h).cast("int")
    partners = F.sequence(F.lit(0), F.when(visits, h - 1).otherwise(h + g - 1).cast("int"))
    placed = rows.join(large, key, "left").withColumn("_block", block).withColumn("_other", F.explode(partners))
    task = F.struct(F.col(key).alias("key"), F.least("_block", "_other").alias("i"),
                    F.greatest("_block", "_other").alias("j"))
    return (placed.withColumns({"task": F.xxhash64(task), "within": F.col("_block") == F.col("_other")})
            .drop("_h", "_g", "_other")
            .repartition("task").sortWithinPartitions("task", "_block"))


def whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Tables of complete groups from batches sorted by ``key``."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key)
        last = keys[-1]
        start = batch.num_rows - int(pc.sum(pc.equal(keys, last)).as_py())
        if start or (held and held[-1].column(key)[-1] != last):
            done = [*held, batch.slice(0, start)]
            yield pa.Table.from_batches(done)
            held = []
        held.append(batch.slice(start))
    if held:
        yield pa.Table.from_batches(held)


def roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``n`` nodes the smallest node connected to it by the links (a, b)."""
    label = np.arange(n)
    while True:
        la, lb = label[a], label[b]
        apart = la != lb
        if not apart.any():
            return label
        a, b, la, lb = a[apart], b[apart], la[apart], lb[apart]
        np.minimum.at(label, np.maximum(la, lb), np.minimum(la, lb))
        while True:
            jumped = label[label]
            if (jumped == label).all():
                break
            label = jumped
