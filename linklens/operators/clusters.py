"""Cluster reports computed for every cluster at once.

A cluster's rows are the explanations whose ``cluster_id`` is not NULL; a link
belongs to the cluster of its source end, so a target record from another
cluster is still one of this cluster's records.

Every report is a grouped aggregation keyed by ``cluster_id`` (plus record or
value), so the work is partially aggregated before each shuffle and one very
large cluster is spread over many tasks instead of landing in one.  "First row
per record" and "top values per cluster" are expressed as ``min(struct)``
aggregations and a row-number limit that Spark pushes below the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linklens.functions.rules import DEFAULT_RULES, agreeing_fields
from linklens.operators.explain import PUBLISHED_COLUMNS, cluster_rows

NODE_ATTRIBUTES = ["name", "address", "phone", "p2pe", "email"]
COUNTED_FIELDS = ["name", "phone", "email"]
TOP_K = 3
ALL_FIELDS = tuple(r.field for r in DEFAULT_RULES)


def edge_list(explanations: DataFrame) -> DataFrame:
    """Every cluster link with its verdict, direction and repeats kept."""
    return cluster_rows(explanations).select("cluster_id", "tid1", "tid2", "explanation")


def endpoints(explanations: DataFrame) -> DataFrame:
    """Both ends of every cluster link stacked, with ``side`` 1 or 2 (one scan)."""
    sides = F.array(
        F.struct(
            F.lit(1).alias("side"), F.col("tid1").alias("tid"), F.col("name1").alias("name"),
            F.col("address1").alias("address"), F.col("phone1").alias("phone"),
            F.col("p2pe1").alias("p2pe"), F.col("email1").alias("email"),
        ),
        F.struct(
            F.lit(2).alias("side"), F.col("tid2").alias("tid"), F.col("name2").alias("name"),
            F.col("address2").alias("address"), F.col("phone2").alias("phone"),
            F.col("p2pe2").alias("p2pe"), F.col("email2").alias("email"),
        ),
    )
    return cluster_rows(explanations).select("cluster_id", F.inline(sides))


def _nulls_last(c: str) -> list[Column]:
    return [F.col(c).isNull().alias(f"{c}_missing"), F.col(c).alias(c)]


def nodes(endpoint_rows: DataFrame) -> DataFrame:
    """One profile per (cluster, record): the first endpoint by side, then attributes.

    Attributes order ascending by code point with NULL last.  ``min`` over a
    struct is a partial aggregation, so a record at the end of very many links
    is reduced map-side.
    """
    ordering = F.struct(F.col("side"), *[x for c in NODE_ATTRIBUTES for x in _nulls_last(c)])
    first = (
        endpoint_rows.where(F.col("tid").isNotNull())
        .groupBy("cluster_id", "tid")
        .agg(F.min(ordering).alias("_first"))
    )
    return first.select("cluster_id", "tid", *[F.col(f"_first.{c}").alias(c) for c in NODE_ATTRIBUTES])


def value_counts(node_rows: DataFrame, fields=COUNTED_FIELDS) -> DataFrame:
    """Per cluster, field and raw value: how many records carry it ('' counts)."""
    long = node_rows.select(
        "cluster_id",
        F.inline(F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).alias("value")) for f in fields])),
    )
    return (
        long.where(F.col("value").isNotNull())
        .groupBy("cluster_id", "field", "value")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def top_values(counts: DataFrame, k: int = TOP_K) -> DataFrame:
    """Top ``k`` values per cluster and field: count descending, value ascending."""
    w = Window.partitionBy("cluster_id", "field").orderBy(F.col("count").desc(), F.col("value").asc())
    return (
        counts.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("cluster_id", "field", F.col("rank").cast("int").alias("rank"), "value", "count")
    )


def top_values_of(counts: DataFrame, field: str, k: int = TOP_K) -> DataFrame:
    top = top_values(counts.where(F.col("field") == field), k)
    return top.select("cluster_id", "rank", F.col("value").alias(field), "count")


def frequency_label(value: Column, count: Column) -> Column:
    """'value (count)', or '-' when there is no value or it is ''."""
    return F.when(
        F.coalesce(value != F.lit(""), F.lit(False)),
        F.concat(value, F.lit(" ("), count.cast("string"), F.lit(")")),
    ).otherwise(F.lit("-"))


def top_values_table(explanations: DataFrame, counts: DataFrame, k: int = TOP_K) -> DataFrame:
    """Three display rows per cluster with its top names, phones and emails side by side."""
    clusters = cluster_rows(explanations).select("cluster_id").distinct()
    grid = clusters.select("cluster_id", F.explode(F.sequence(F.lit(1), F.lit(k))).alias("rank"))
    top = top_values(counts, k)
    labels = top.groupBy("cluster_id", "rank").agg(
        *[
            F.max(F.when(F.col("field") == f, frequency_label(F.col("value"), F.col("count")))).alias(f"{f}_label")
            for f in COUNTED_FIELDS
        ]
    )
    out = grid.join(labels, ["cluster_id", "rank"], "left")
    return out.select(
        "cluster_id",
        F.col("rank").cast("int").alias("rank"),
        *[F.coalesce(F.col(f"{f}_label"), F.lit("-")).alias(f"{f}_label") for f in COUNTED_FIELDS],
    )


def vertices(explanations: DataFrame) -> DataFrame:
    """Distinct record ids at either end of each cluster's links."""
    ends = cluster_rows(explanations).select("cluster_id", F.explode(F.array("tid1", "tid2")).alias("tid"))
    return ends.where(F.col("tid").isNotNull()).distinct()


def undirected_edges(explanations: DataFrame) -> DataFrame:
    """Repeated and reversed links merged; ``links`` counts the merged rows."""
    rows = cluster_rows(explanations).where(F.col("tid1").isNotNull() & F.col("tid2").isNotNull())
    return (
        rows.select("cluster_id", F.least("tid1", "tid2").alias("u"), F.greatest("tid1", "tid2").alias("v"))
        .groupBy("cluster_id", "u", "v")
        .agg(F.count(F.lit(1)).alias("links"))
    )


def link_strengths(explanations: DataFrame) -> DataFrame:
    """The undirected edges with ``strength``: the most fields on which one explanation between the two ends agrees."""
    rows = cluster_rows(explanations).where(F.col("tid1").isNotNull() & F.col("tid2").isNotNull())
    return (
        rows.select("cluster_id", F.least("tid1", "tid2").alias("u"), F.greatest("tid1", "tid2").alias("v"), "explanation")
        .groupBy("cluster_id", "u", "v")
        .agg(F.count(F.lit(1)).alias("links"), F.max(agreeing_fields(F.col("explanation"), ALL_FIELDS)).alias("strength"))
    )


TOP_SECTIONS = {"name": "top_3_names", "phone": "top_3_phone", "email": "top_3_email"}
REPORT_TYPES = {"cluster_id": "bigint", "section": "string", "rank": "int", "item": "array<string>"}


def report_items(explanations: DataFrame) -> DataFrame:
    """Every cluster's whole display report as one long table, so that no row grows with its cluster.

    ``section`` names the part of the report and ``item`` holds one entry of it: the links' full rows (``data``), record ids
    (``nodes``), links with their explanation (``edges``), profiles (``node_Details``) and the most frequent names, phones and
    emails with their counts, which alone have a ``rank``.
    """

    def entry(section: str | Column, *values: str | Column) -> Column:
        section = F.lit(section) if isinstance(section, str) else section
        return F.struct(section.alias("section"), F.array(*values).alias("item"))

    no_rank = F.lit(None).cast("int").alias("rank")
    links = cluster_rows(explanations).select(
        "cluster_id", no_rank, F.inline(F.array(entry("data", *PUBLISHED_COLUMNS[1:]), entry("edges", "tid1", "tid2", "explanation")))
    )
    node_rows = nodes(endpoints(explanations))
    records = node_rows.select(
        "cluster_id", no_rank, F.inline(F.array(entry("nodes", "tid"), entry("node_Details", "tid", *NODE_ATTRIBUTES)))
    )
    section = F.create_map(*[F.lit(x) for pair in TOP_SECTIONS.items() for x in pair])[F.col("field")]
    top = top_values(value_counts(node_rows)).select(
        "cluster_id", "rank", section.alias("section"), F.array("value", F.col("count").cast("string")).alias("item")
    )
    return links.unionByName(records).unionByName(top).select(*REPORT_TYPES)


def node_summary(name: Column, address: Column, phone: Column, email: Column, p2pe: Column) -> Column:
    def shown(c: Column) -> Column:
        return F.when(F.coalesce(c != F.lit(""), F.lit(False)), c).otherwise(F.lit("N/A"))

    return F.concat(
        F.lit("Name: "), shown(name), F.lit("<br>Address: "), shown(address), F.lit("<br>Phone: "),
        shown(phone), F.lit("<br>Email: "), shown(email), F.lit("<br>P2PE: "), shown(p2pe),
    )


def node_summaries(vertex_rows: DataFrame, node_rows: DataFrame) -> DataFrame:
    """A labelled one-line summary per cluster record, for display."""
    joined = vertex_rows.join(node_rows.withColumn("_has", F.lit(True)), ["cluster_id", "tid"], "left")
    summary = F.when(
        F.col("_has"),
        node_summary(F.col("name"), F.col("address"), F.col("phone"), F.col("email"), F.col("p2pe")),
    ).otherwise(F.lit("No details available"))
    return joined.select("cluster_id", "tid", summary.alias("summary"))


def node_labels(vertex_rows: DataFrame) -> DataFrame:
    """Short display label: the last three characters of the record id."""
    return vertex_rows.select("cluster_id", "tid", F.right(F.col("tid"), F.lit(3)).alias("label"))


# Labels whose presence in the explanation text is counted per cluster.
VERDICT_COUNTS = [
    ("name_matching", "Name Matching"),
    ("email_matching", "Email Matching"),
    ("p2pe_matching", "P2PE Matching"),
    ("phone_matching", "Phone Matching"),
    ("address_matching", "Address Matching"),
    ("address_missing", "Address Not Provided"),
]


def _has_line(label: str) -> Column:
    return F.array_contains(F.split(F.col("explanation"), "\n"), label)


def verdict_summary(explanations: DataFrame) -> DataFrame:
    """Per cluster: links, and how many agree on each field."""
    all_match = (
        _has_line("Name Matching") & _has_line("Email Matching") & _has_line("P2PE Matching")
        & _has_line("Phone Matching") & _has_line("Address Matching")
    )
    return cluster_rows(explanations).groupBy("cluster_id").agg(
        F.count(F.lit(1)).alias("links"),
        *[F.count_if(_has_line(label)).alias(name) for name, label in VERDICT_COUNTS],
        F.count_if(all_match).alias("all_matching"),
    )


def size_profile(membership: DataFrame, explanations: DataFrame) -> DataFrame:
    """Per cluster: members assigned, links, records reached, distinct edges, outsiders."""
    assigned = membership.where(F.col("cluster_id").isNotNull()).select(
        "cluster_id", F.col("source_system_id").alias("tid")
    ).distinct()
    members = assigned.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("members"))
    links = cluster_rows(explanations).groupBy("cluster_id").agg(F.count(F.lit(1)).alias("links"))
    verts = vertices(explanations)
    vert_counts = (
        verts.join(assigned.withColumn("_assigned", F.lit(True)), ["cluster_id", "tid"], "left")
        .groupBy("cluster_id")
        .agg(F.count(F.lit(1)).alias("vertices"), F.count_if(F.col("_assigned").isNull()).alias("outsiders"))
    )
    edges = undirected_edges(explanations).groupBy("cluster_id").agg(F.count(F.lit(1)).alias("edges"))
    out = members.join(links, "cluster_id", "full").join(vert_counts, "cluster_id", "full").join(
        edges, "cluster_id", "full"
    )
    return out.select(
        "cluster_id",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("members", "links", "vertices", "edges", "outsiders")],
    )


def unlinked_members(membership: DataFrame, explanations: DataFrame, profiles: DataFrame) -> DataFrame:
    """Assigned records that no link of their cluster reaches."""
    assigned = membership.where(F.col("cluster_id").isNotNull()).select("cluster_id", "source_system_id").distinct()
    verts = vertices(explanations).select("cluster_id", F.col("tid").alias("source_system_id"))
    missing = assigned.join(verts, ["cluster_id", "source_system_id"], "left_anti")
    ids = profiles.select("source_system_id").distinct().withColumn("has_profile", F.lit(True))
    return missing.join(ids, "source_system_id", "left").select(
        "cluster_id", "source_system_id", F.coalesce(F.col("has_profile"), F.lit(False)).alias("has_profile")
    )


def multi_cluster_records(membership: DataFrame, explanations: DataFrame) -> DataFrame:
    """Records that are a vertex of, or assigned to, two or more clusters."""
    from_links = vertices(explanations).select("tid", "cluster_id", F.lit(0).alias("_assigned"))
    from_membership = membership.where(F.col("cluster_id").isNotNull()).select(
        F.col("source_system_id").alias("tid"), "cluster_id", F.lit(1).alias("_assigned")
    )
    per_cluster = (
        from_links.unionByName(from_membership)
        .groupBy("tid", "cluster_id")
        .agg(F.max("_assigned").alias("_assigned"))
    )
    out = per_cluster.groupBy("tid").agg(
        F.count(F.lit(1)).alias("clusters"),
        F.sort_array(F.collect_list("cluster_id")).alias("cluster_ids"),
        F.sum("_assigned").cast("bigint").alias("assigned"),
    )
    return out.where(F.col("clusters") >= 2)
