"""Attach source profiles to both ends of every emitted link.

An end matched by ``m`` profile rows contributes ``max(m, 1)`` variants, so a
link yields ``max(m, 1) * max(n, 1)`` pair rows; an end without a profile (or
a NULL end) keeps its id and gets NULL attributes.  Two chained left joins
express this directly -- no synthetic row id and no third join is needed.

Profiles grow with the data, so neither join is forced to broadcast.  A
placeholder record can be the source of a large share of all links, so source
ids holding more links than an average partition are salted (see
``linklens.operators.skew``); adaptive execution splits any remaining skew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linklens.functions.normalize import as_text
from linklens.operators.skew import hot_keys, salted_left_join

# Pair columns: profile attribute -> pair column stem.
SIDE_COLUMNS = [
    ("name", "name"),
    ("email_id", "email"),
    ("phone_number", "phone"),
    ("address", "address"),
    ("p2pe", "p2pe"),
]

PAIR_COLUMNS = [
    "tid1", "name1", "email1", "phone1", "address1", "p2pe1",
    "tid2", "name2", "email2", "phone2", "address2", "p2pe2",
]


def profile_side(profiles: DataFrame, side: int) -> DataFrame:
    """Profiles renamed for one end of a link: ``tid{side}``, ``name{side}`` ..."""
    return profiles.select(
        F.col("source_system_id").alias(f"tid{side}"),
        *[as_text(profiles, src).alias(f"{stem}{side}") for src, stem in SIDE_COLUMNS],
    )


_SHUFFLING_OPERATORS = ("Join", "Aggregate", "Window", "Repartition", "Sort", "Union", "Expand", "Generate")


def is_plain_scan(df: DataFrame) -> bool:
    """True for a batch scan with only projections and filters (inspecting it runs no stage)."""
    if df.isStreaming:
        return False
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    return not any(op in plan for op in _SHUFFLING_OPERATORS)


def spread_links(links: DataFrame, tasks_per_core: int = 2) -> DataFrame:
    """Spread a link table read as very few file splits over all cores.

    Scoring after the joins is CPU-bound and runs in the partitions of the
    link side.  A large input already has many splits and is left alone; a
    small one (a single file, joined by broadcast) would score in one task, so
    it is spread round-robin, a cheap shuffle at that size.  The split count
    is only inspected when the input is a plain scan, which costs no job.
    """
    if not is_plain_scan(links):
        return links
    cores = links.sparkSession.sparkContext.defaultParallelism
    if links.rdd.getNumPartitions() < cores:
        return links.repartition(cores * tasks_per_core)
    return links


def source_hot_keys(links: DataFrame) -> dict:
    """Hot source ids of a plain-scan link table (none are looked for otherwise)."""
    return hot_keys(links, "tid1") if is_plain_scan(links) else {}


def enrich_pairs(edges: DataFrame, profiles: DataFrame) -> DataFrame:
    """One row per link and per combination of the profile rows of its two ends."""
    links = edges.select("tid1", "tid2")
    salts = source_hot_keys(links)
    joined = salted_left_join(spread_links(links), profile_side(profiles, 1), "tid1", salts)
    joined = joined.join(profile_side(profiles, 2), "tid2", "left")
    return joined.select(*PAIR_COLUMNS)
