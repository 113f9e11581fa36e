"""Batch jobs that read inputs, run the operators and store their results.

The explanation pipeline is one lazy plan -- enrich, score, explain, attach
the cluster -- written once.  Cluster reports read that stored table, so no
report ever rescores a pair.

* :func:`store_pairs` and :func:`score_stored_pairs` are the two-step form
  (pairs table, then explanations table).
* :func:`explain_links` is the one-job form; its commit is atomic, so a rerun
  after a stop never duplicates or loses rows and readers never see a partial
  table.
* :func:`publish_explanations` appends to the SQL store and writes a copy in ranges of
  clusters, of which :func:`lookup_clusters` opens only the files it needs.
* :func:`export_cluster_reports` writes every cluster's display report as JSON Lines;
  :func:`cluster_report_from_sql` makes one cluster's report from the SQL store.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linklens.functions.rules import rules_version
from linklens.operators import clusters
from linklens.operators.explain import (
    EXPLAINED_COLUMNS,
    EXPLANATION_COLUMNS,
    PUBLISHED_COLUMNS,
    PUBLISHED_SCHEMA,
    attach_cluster,
    explain_links_with_clusters,
    explain_pairs,
)
from linklens.operators.pairs import PAIR_COLUMNS, enrich_pairs
from linklens.session import work_root
from linklens.sources import store
from linklens.sources.tables import read_inputs, require_columns

def link_explanations(profiles: DataFrame, edges: DataFrame, membership: DataFrame) -> DataFrame:
    """The explanations table as one lazy plan from the three raw inputs."""
    return explain_links_with_clusters(profiles, edges, membership)


def store_pairs(profiles: DataFrame, edges: DataFrame, target: str, mode: str = "errorifexists", fmt: str = "orc") -> None:
    """Write the pairs table; an existing target is kept unless a mode is given."""
    store.write_table(enrich_pairs(edges, profiles), target, fmt=fmt, mode=mode)


def score_stored_pairs(
    spark: SparkSession, pairs_path: str, membership: DataFrame, target: str, mode: str = "errorifexists", fmt: str = "orc"
) -> None:
    """Read stored pairs, explain them, attach clusters and write the explanations."""
    pairs = require_columns(store.read_stored(spark, pairs_path, fmt), PAIR_COLUMNS, "pairs")
    explained = explain_pairs(pairs.select(*PAIR_COLUMNS)).select(*EXPLAINED_COLUMNS)
    store.write_table(attach_cluster(explained, membership), target, fmt=fmt, mode=mode)


def explain_links(profiles: DataFrame, edges: DataFrame, membership: DataFrame, target: str, fmt: str = "orc") -> bool:
    """One-job explanation run with an atomic, idempotent commit of ``target``."""
    return store.write_committed(link_explanations(profiles, edges, membership), target, fmt=fmt)


def _input_fingerprint(spark: SparkSession, base: str, names: Iterable[str]) -> str:
    """Identity of the input files (paths, sizes, modification times)."""
    parts = []
    for name in names:
        fs, path = store._fs_path(spark, f"{base.rstrip('/')}/{name}.parquet")
        it = fs.listFiles(path, True)
        while it.hasNext():
            st = it.next()
            parts.append(f"{st.getPath().toString()}|{st.getLen()}|{st.getModificationTime()}")
    return hashlib.sha256("\n".join(sorted(parts)).encode()).hexdigest()[:20]


LINK_INPUTS = ("profiles", "edges", "membership")


def _shared_table(spark: SparkSession, base: str, name: str) -> str:
    return f"{work_root(spark)}/linklens/{name}-{_input_fingerprint(spark, base, LINK_INPUTS)}-{rules_version()}"


def stored_explanations(spark: SparkSession, base: str) -> DataFrame:
    """The explanations of the inputs under ``base``, computed once and reused.

    The table is keyed by the input files and the match rules, so reports over
    the same inputs share one scoring run; changed inputs or rules get a new one.
    """
    profiles, edges, membership = read_inputs(spark, base, *LINK_INPUTS)
    target = _shared_table(spark, base, "explanations")
    if not store.path_exists(spark, target):
        explain_links(profiles, edges, membership, target)
    return store.read_stored(spark, target).select(*EXPLANATION_COLUMNS)


def publish_explanations(
    explanations: DataFrame,
    ordered_path: str,
    jdbc_url: str | None = None,
    jdbc_table: str | None = None,
    jdbc_properties: dict | None = None,
    mode: str = "append",
    load: str | None = None,
) -> None:
    """Publish in SQL column order: a copy in ranges of clusters and, optionally, a SQL table.

    A cluster's rows are split further by target record, so the largest cluster fills several files.
    """
    rows = explanations.select(*PUBLISHED_COLUMNS)
    store.write_key_ranges(rows, ordered_path, "cluster_id", "tid2", mode=mode, load=load)
    if jdbc_url and jdbc_table:
        store.append_jdbc(rows, jdbc_url, jdbc_table, jdbc_properties, mode=mode)


def published_explanations(spark: SparkSession, base: str) -> str:
    """Where the explanations of the inputs under ``base`` are published; done once per inputs and rules."""
    target = _shared_table(spark, base, "published")
    publish_explanations(stored_explanations(spark, base), target, load="first")
    return target


def lookup_clusters(spark: SparkSession, ordered_path: str, cluster_ids: list[int]) -> DataFrame:
    """Published rows of some clusters; repeated or unknown ids are ignored, and so are NULLs."""
    wanted = sorted({int(c) for c in cluster_ids if c is not None})
    return store.read_key_ranges(spark, ordered_path, PUBLISHED_SCHEMA, "cluster_id", wanted)


def export_cluster_reports(explanations: DataFrame, target: str, mode: str = "errorifexists") -> None:
    """Write the display report of every cluster as JSON Lines, one report item per line, NULLs kept."""
    store.write_json_lines(clusters.report_items(explanations), target, mode)


def read_cluster_reports(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(", ".join(f"{c} {t}" for c, t in clusters.REPORT_TYPES.items())).json(path)


def cluster_report_from_sql(
    spark: SparkSession, cluster_id: int, jdbc_url: str, jdbc_table: str, jdbc_properties: dict | None = None
) -> DataFrame:
    """The display report of one cluster, whose rows the database picks out."""
    rows = store.read_jdbc(spark, jdbc_url, jdbc_table, jdbc_properties).where(F.col("cluster_id") == F.lit(cluster_id).cast("bigint"))
    return clusters.report_items(rows)
