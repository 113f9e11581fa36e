"""Approximate and frequency summaries: distinct counts, heavy hitters, quantiles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linklens.functions.rules import FUZZY_RULES
from linklens.sources.tables import PROFILE_ATTRIBUTES

# Sketches of 2**14 counters err by about 0.8 %; small clusters take little room.
SKETCH_BITS = 14
HEAVY_SHARE = 0.001
QUANTILES = [round(0.1 * i, 1) for i in range(1, 10)]
QUANTILE_ACCURACY = 10000


def cluster_distinct_values(node_rows: DataFrame, sketch_bits: int = SKETCH_BITS) -> DataFrame:
    """HyperLogLog estimates of distinct names, phones and emails per cluster."""
    return node_rows.groupBy("cluster_id").agg(
        *[F.hll_sketch_estimate(F.hll_sketch_agg(c, sketch_bits)).cast("double").alias(f"{c}s") for c in ("name", "phone", "email")]
    )


def frequent_values(profiles: DataFrame, share: float = HEAVY_SHARE) -> DataFrame:
    """Values held by at least ``share`` of a field's non-empty rows.

    Counting is a partially aggregated group-by, so a placeholder value held by
    a large share of rows is reduced map-side; only values that clear the share
    leave the final aggregation.
    """
    long = profiles.select(
        F.inline(F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).alias("value")) for f in PROFILE_ATTRIBUTES]))
    ).where(F.col("value").isNotNull() & (F.col("value") != ""))
    counts = long.groupBy("field", "value").agg(F.count(F.lit(1)).alias("est_count"))
    totals = long.groupBy("field").agg(F.count(F.lit(1)).alias("_n"))
    return (
        counts.join(totals, "field")
        .where(F.col("est_count") >= F.col("_n") * F.lit(share))
        .select("field", "value", "est_count")
    )


def score_quantiles(scored_pairs: DataFrame, quantiles=QUANTILES, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate quantiles of each field's confidence score."""
    long = scored_pairs.select(
        F.inline(F.array(*[F.struct(F.lit(r.field).alias("field"), F.col(f"{r.field}_score").alias("score")) for r in FUZZY_RULES]))
    ).where(F.col("score").isNotNull())
    qs = F.array(*[F.lit(q) for q in quantiles])
    agg = long.groupBy("field").agg(F.percentile_approx("score", qs, accuracy).alias("_scores"))
    return agg.select("field", F.inline(F.arrays_zip(qs.alias("q"), F.col("_scores").alias("score"))))
