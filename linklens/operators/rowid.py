"""Unique, repeatable row ids for the emitted links.

Identical link rows cannot be told apart, so an id must not depend on file
order or partitioning.  Rows are grouped by ``(tid1, tid2)``; the groups are
range-partitioned and sorted, which fixes one global order; each group's
first id is the number of link rows in all groups before it.  The offsets of
whole partitions are a list with one entry per partition, the only thing the
driver handles.  Groups with very many copies are cut into chunks before they
are expanded, so no single task expands a huge group alone.
"""

from __future__ import annotations

from itertools import accumulate

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linklens.session import ensure_checkpoint_dir

CHUNK_ROWS = 1_000_000

_OFFSET_SCHEMA = T.StructType(
    [
        T.StructField("tid1", T.StringType()),
        T.StructField("tid2", T.StringType()),
        T.StructField("n", T.LongType()),
        T.StructField("start", T.LongType()),
    ]
)


def edge_row_ids(edges: DataFrame, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """``(tid1, tid2, rno)``: one row per link row with a unique, repeatable ``rno``."""
    spark = edges.sparkSession
    ensure_checkpoint_dir(spark)
    groups = edges.groupBy("tid1", "tid2").agg(F.count(F.lit(1)).alias("n"))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = groups.repartitionByRange(parts, "tid1", "tid2").sortWithinPartitions("tid1", "tid2").checkpoint()
    totals = (
        ordered.select(F.spark_partition_id().alias("pid"), "n")
        .groupBy("pid")
        .agg(F.sum("n").alias("rows"))
        .collect()
    )
    per_part = dict((r["pid"], r["rows"]) for r in totals)
    count = max(per_part) + 1 if per_part else 0
    starts = [0, *accumulate(per_part.get(i, 0) for i in range(count))]

    def number(batches):
        from pyspark import TaskContext

        running = starts[TaskContext.get().partitionId()] if starts else 0
        for pdf in batches:
            n = pdf["n"].astype("int64")
            begin = running + n.cumsum() - n
            running += int(n.sum())
            yield pd.DataFrame({"tid1": pdf["tid1"], "tid2": pdf["tid2"], "n": n, "start": begin})

    numbered = ordered.mapInPandas(number, _OFFSET_SCHEMA)
    chunks = numbered.select(
        "tid1", "tid2", "n", "start",
        F.explode(F.sequence(F.lit(0), F.floor((F.col("n") - 1) / F.lit(chunk_rows)).cast("long"))).alias("chunk"),
    )
    lo = F.col("start") + F.col("chunk") * F.lit(chunk_rows)
    hi = F.least(F.col("start") + F.col("n"), lo + F.lit(chunk_rows)) - F.lit(1)
    spread = chunks.select("tid1", "tid2", lo.alias("lo"), hi.alias("hi")).repartition(parts)
    return spread.select("tid1", "tid2", F.explode(F.sequence("lo", "hi")).alias("rno"))
