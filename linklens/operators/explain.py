"""Explain every pair field by field and attach the cluster of its source end."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from linklens.functions.normalize import conform
from linklens.functions.rules import DEFAULT_RULES, FUZZY_RULES, add_scores, add_verdicts
from linklens.operators.pairs import PAIR_COLUMNS, profile_side, source_hot_keys, spread_links
from linklens.operators.skew import salted_left_join

EXPLAINED_COLUMNS = [*PAIR_COLUMNS, "explanation"]

# Column order of the explanations table as stored in columnar files.
EXPLANATION_COLUMNS = [
    "cluster_id", "tid1", "name1", "phone1", "email1", "address1", "p2pe1",
    "tid2", "name2", "phone2", "email2", "address2", "p2pe2", "explanation",
]

# Column order of the explanations table in the SQL serving store.
PUBLISHED_COLUMNS = [
    "cluster_id", "tid1", "name1", "email1", "phone1", "address1", "p2pe1",
    "tid2", "name2", "email2", "phone2", "address2", "p2pe2", "explanation",
]

# Every column but the cluster is text, whatever types the source systems deliver.
EXPLANATION_TYPES = {c: "bigint" if c == "cluster_id" else "string" for c in EXPLANATION_COLUMNS}
PUBLISHED_SCHEMA = StructType([StructField(c, LongType() if c == "cluster_id" else StringType()) for c in PUBLISHED_COLUMNS])


def score_pairs(pairs: DataFrame, gate: str = "presence") -> DataFrame:
    """Pairs plus ``name_score``, ``email_score``, ``phone_score``, ``address_score``."""
    return add_scores(pairs, FUZZY_RULES, gate)


def judge_pairs(pairs: DataFrame) -> DataFrame:
    """Pairs plus the four scores, five verdicts and the explanation text."""
    return add_verdicts(score_pairs(pairs), DEFAULT_RULES)


def explain_pairs(pairs: DataFrame) -> DataFrame:
    """The twelve raw pair columns and the five-line explanation."""
    return judge_pairs(pairs).select(*EXPLAINED_COLUMNS)


def attach_cluster(explained: DataFrame, membership: DataFrame) -> DataFrame:
    """Attach the cluster(s) of ``tid1``: none gives NULL, ``k`` rows give ``k`` copies."""
    clusters = membership.select(F.col("source_system_id").alias("tid1"), "cluster_id")
    return conform(explained.join(clusters, "tid1", "left"), EXPLANATION_TYPES)


def cluster_rows(explanations: DataFrame) -> DataFrame:
    """Explanations that belong to a cluster (a link belongs to the cluster of tid1)."""
    return explanations.where(F.col("cluster_id").isNotNull())


def explain_links_with_clusters(profiles: DataFrame, edges: DataFrame, membership: DataFrame) -> DataFrame:
    """Explanations (cluster of tid1 attached) straight from profiles, links and membership.

    The cluster of the source end is attached together with its profile: the
    source side is profiles full-joined with membership on the record id (an
    id with ``m`` profile rows and ``k`` assignments gives ``max(m,1) *
    max(k,1)`` rows), so the links are shuffled once by source id and once by
    target id, and the wide explained rows are never shuffled again.  Copies
    of one pair that differ only in cluster are scored once: the scoring
    kernel reuses results for repeated value pairs within a batch.
    """
    source = profile_side(profiles, 1).join(
        membership.select(F.col("source_system_id").alias("tid1"), "cluster_id"), "tid1", "full"
    )
    links = edges.select("tid1", "tid2")
    salts = source_hot_keys(links)
    links = salted_left_join(spread_links(links), source, "tid1", salts)
    links = links.join(profile_side(profiles, 2), "tid2", "left")
    return conform(judge_pairs(links), EXPLANATION_TYPES)
