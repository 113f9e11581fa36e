"""Hot-key salting for joins whose big side may concentrate on one key.

A placeholder record can be the source of a large share of all links, so a
join on the source id would send that share to one task.  A key is hot when
it holds more than ``HOT_FACTOR`` times the rows of an average shuffle
partition; there are therefore fewer hot keys than partitions, and the list
(key -> number of salts) is small and bounded.  Keys are found in a bounded
random sample of the key column, so finding them costs one narrow scan.

Rows of the big side with a hot key get a random salt in ``[0, salts)``;
rows of the small side with that key are repeated once per salt; the join
runs on (key, salt).  Other keys keep salt 0 and are joined as before.
Results are unchanged: each big row still meets every small row of its key
exactly once.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

SALT_SEED = 17
SAMPLE_SEED = 29
# A key is hot above this many average partitions' worth of rows.
HOT_FACTOR = 4
# Rows sampled to find hot keys.
SAMPLE_ROWS = 1_000_000


def hot_keys(df: DataFrame, key: str, partitions: int | None = None) -> dict:
    """Keys holding more than ``HOT_FACTOR`` average partitions of rows, with their salts."""
    spark = df.sparkSession
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    total = df.count()
    per_part = max(total // parts, 1)
    fraction = min(1.0, SAMPLE_ROWS / max(total, 1))
    keys = df.select(key).where(F.col(key).isNotNull())
    if fraction < 1.0:
        keys = keys.sample(False, fraction, SAMPLE_SEED)
    # Generous cut on the sample (half the threshold), exact cut on the estimate below.
    heavy = (
        keys.groupBy(key)
        .agg(F.count(F.lit(1)).alias("_rows"))
        .where(F.col("_rows") / F.lit(fraction) > F.lit(HOT_FACTOR * per_part / 2))
        .collect()
    )
    salts = {}
    for r in heavy:
        estimate = r["_rows"] / fraction
        if estimate > HOT_FACTOR * per_part:
            salts[r[key]] = max(2, min(parts, math.ceil(estimate / per_part)))
    return salts


def _salt_map(salts: dict, key_type: DataType) -> Column:
    """Salts by key, in the key column's own type: a small number alone would make an int map, which larger ids overflow."""
    return F.create_map(*[x for k, n in salts.items() for x in (F.lit(k).cast(key_type), F.lit(n))])


def salted_left_join(big: DataFrame, small: DataFrame, key: str, salts: dict) -> DataFrame:
    """``big.join(small, key, 'left')`` with hot keys spread over several salts."""
    if not salts:
        return big.join(small, key, "left")
    count = F.coalesce(_salt_map(salts, big.schema[key].dataType)[F.col(key)], F.lit(1))
    big_salted = big.withColumn("_salt", F.floor(F.rand(SALT_SEED) * count).cast("int"))
    small_salted = small.withColumn("_salt", F.explode(F.sequence(F.lit(0), (count - 1).cast("int"))))
    return big_salted.join(small_salted, [key, "_salt"], "left").drop("_salt")
