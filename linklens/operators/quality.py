"""Input quality reports: irregular links, odd profile values, membership gaps.

These explain why the explanation jobs see multiplied, dangling or
cross-cluster rows.  All are grouped aggregations and semi/anti joins; no
per-key list is collected except where the report itself is a list of
clusters per record.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linklens.sources.tables import PROFILE_ATTRIBUTES

HUB_LIMIT = 100
SHARED_VALUE_FIELDS = ["email_id", "phone_number", "p2pe"]
SHARED_VALUE_LIMIT = 50


def profile_ids(profiles: DataFrame) -> DataFrame:
    return profiles.select("source_system_id").distinct()


def cluster_sets(membership: DataFrame, id_col: str = "source_system_id") -> DataFrame:
    """Per record: ascending distinct non-NULL clusters it is assigned to."""
    return (
        membership.where(F.col("cluster_id").isNotNull())
        .select(F.col("source_system_id").alias(id_col), "cluster_id")
        .distinct()
        .groupBy(id_col)
        .agg(F.sort_array(F.collect_list("cluster_id")).alias("clusters"))
    )


def hub_records(edges: DataFrame, profiles: DataFrame, limit: int = HUB_LIMIT) -> DataFrame:
    """The records with most emitted links, ranked by degree then id."""
    ends = edges.select(
        F.inline(
            F.array(
                F.struct(F.col("tid1").alias("tid"), F.lit(1).alias("o"), F.lit(0).alias("i")),
                F.struct(F.col("tid2").alias("tid"), F.lit(0).alias("o"), F.lit(1).alias("i")),
            )
        )
    ).where(F.col("tid").isNotNull())
    degrees = ends.groupBy("tid").agg(
        F.sum("o").cast("bigint").alias("out_links"), F.sum("i").cast("bigint").alias("in_links")
    ).withColumn("degree", F.col("out_links") + F.col("in_links"))
    top = degrees.orderBy(F.col("degree").desc(), F.col("tid").asc()).limit(limit)
    # ``top`` holds at most ``limit`` rows, so broadcasting its ids is bounded.
    present = (
        profiles.select(F.col("source_system_id").alias("tid"))
        .join(F.broadcast(top.select("tid")), "tid", "left_semi")
        .distinct()
        .withColumn("has_profile", F.lit(True))
    )
    flagged = top.join(present, "tid", "left")
    w = Window.orderBy(F.col("degree").desc(), F.col("tid").asc())
    return flagged.select(
        F.row_number().over(w).cast("int").alias("rank"), "tid", "degree", "out_links", "in_links",
        F.coalesce(F.col("has_profile"), F.lit(False)).alias("has_profile"),
    )


def shared_value_hubs(profiles: DataFrame, membership: DataFrame, limit: int = SHARED_VALUE_LIMIT) -> DataFrame:
    """Values carried by records of several clusters (placeholders, over-linking)."""
    values = profiles.select(
        "source_system_id",
        F.inline(F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).alias("value")) for f in SHARED_VALUE_FIELDS])),
    ).where(F.col("value").isNotNull() & (F.col("value") != ""))
    carriers = values.select("field", "value", "source_system_id").distinct()
    records = carriers.groupBy("field", "value").agg(F.count(F.lit(1)).alias("records"))
    assigned = membership.where(F.col("cluster_id").isNotNull()).select("source_system_id", "cluster_id").distinct()
    clusters = (
        carriers.join(assigned, "source_system_id")
        .select("field", "value", "cluster_id")
        .distinct()
        .groupBy("field", "value")
        .agg(F.count(F.lit(1)).alias("clusters"))
        .where(F.col("clusters") >= 2)
    )
    ranked = clusters.join(records, ["field", "value"])
    w = Window.partitionBy("field").orderBy(F.col("clusters").desc(), F.col("records").desc(), F.col("value").asc())
    return (
        ranked.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= limit)
        .select("field", F.col("rank").cast("int").alias("rank"), "value", "clusters", "records")
    )


_WHITE_SPACE_ONLY = r"^\p{IsWhite_Space}+$"
_NON_ASCII = r"[^\x00-\x7F]"


def profile_field_quality(profiles: DataFrame) -> DataFrame:
    """Completeness and oddity counts per profile attribute."""
    long = profiles.select(
        F.inline(F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).alias("value")) for f in PROFILE_ATTRIBUTES]))
    )
    v = F.col("value")
    return long.groupBy("field").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(v.isNull()).alias("nulls"),
        F.count_if(v == "").alias("empties"),
        F.count_if((v != "") & v.rlike(_WHITE_SPACE_ONLY)).alias("blanks"),
        F.count_if(v.rlike(_NON_ASCII)).alias("non_ascii"),
        F.max(F.length(v)).cast("int").alias("max_length"),
        F.count_distinct(v).alias("distinct_values"),
    )


def duplicate_profile_keys(profiles: DataFrame, edges: DataFrame) -> DataFrame:
    """Ids with several profile rows, their distinct images and the links they multiply."""
    image = F.struct(*[F.col(c) for c in PROFILE_ATTRIBUTES])
    dupes = profiles.groupBy("source_system_id").agg(
        F.count(F.lit(1)).alias("copies"), F.count_distinct(image).alias("images")
    ).where(F.col("copies") >= 2)
    ends = edges.select(F.explode(F.array_distinct(F.array("tid1", "tid2"))).alias("source_system_id")).where(
        F.col("source_system_id").isNotNull()
    )
    links = ends.groupBy("source_system_id").agg(F.count(F.lit(1)).alias("links"))
    return dupes.join(links, "source_system_id", "left").select(
        "source_system_id", "copies", "images", F.coalesce(F.col("links"), F.lit(0)).cast("bigint").alias("links")
    )


def membership_conflicts(membership: DataFrame) -> DataFrame:
    """Records assigned to two or more distinct clusters."""
    out = membership.groupBy("source_system_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("cluster_id").alias("clusters"),
        F.sort_array(F.collect_set("cluster_id")).alias("cluster_ids"),
    )
    return out.where(F.col("clusters") >= 2)


def membership_coverage(profiles: DataFrame, membership: DataFrame) -> DataFrame:
    """Profiles with no cluster, and assignments whose record has no profile.

    Both tables are counted together per record, so each task keeps three numbers per id and no sorted copy of either table.
    A NULL id equals no other, so it is a gap in every table that has it.
    """
    seen = profiles.select("source_system_id", F.lit(1).alias("profile"), F.lit(0).alias("assigned"), F.lit(0).alias("clustered")).unionByName(
        membership.select(
            "source_system_id", F.lit(0).alias("profile"), F.lit(1).alias("assigned"), F.col("cluster_id").isNotNull().cast("int").alias("clustered")
        )
    )
    facts = seen.groupBy("source_system_id").agg(*[F.max(c).alias(c) for c in ("profile", "assigned", "clustered")])
    nobody = F.col("source_system_id").isNull()
    gaps = F.array(
        F.when((F.col("profile") == 1) & ((F.col("clustered") == 0) | nobody), F.lit("no_cluster")),
        F.when((F.col("assigned") == 1) & ((F.col("profile") == 0) | nobody), F.lit("no_profile")),
    )
    return facts.select("source_system_id", F.explode(gaps).alias("status")).where(F.col("status").isNotNull())


def _id_facts(profiles: DataFrame, membership: DataFrame) -> DataFrame:
    ids = profile_ids(profiles).withColumn("has_profile", F.lit(True))
    sets = cluster_sets(membership)
    return ids.join(sets, "source_system_id", "full")


def link_input_quality(edges: DataFrame, profiles: DataFrame, membership: DataFrame) -> DataFrame:
    """How many link rows are repeated, reversed, dangling or cross-cluster."""
    grouped = edges.groupBy("tid1", "tid2").agg(F.count(F.lit(1)).alias("n"))
    reverse = grouped.where(F.col("tid1").isNotNull() & F.col("tid2").isNotNull()).select(
        F.col("tid2").alias("tid1"), F.col("tid1").alias("tid2"), F.lit(True).alias("_reverse_seen")
    )
    facts = _id_facts(profiles, membership)
    f1 = facts.select(
        F.col("source_system_id").alias("tid1"), F.col("has_profile").alias("p1"), F.col("clusters").alias("c1")
    )
    f2 = facts.select(
        F.col("source_system_id").alias("tid2"), F.col("has_profile").alias("p2"), F.col("clusters").alias("c2")
    )
    g = grouped.join(reverse, ["tid1", "tid2"], "left").join(f1, "tid1", "left").join(f2, "tid2", "left")
    n = F.col("n")

    def rows_where(cond: Column) -> Column:
        return F.sum(F.when(cond, n).otherwise(F.lit(0))).cast("bigint")

    t1, t2 = F.col("tid1"), F.col("tid2")
    distinct_ends = F.coalesce(t1 != t2, F.lit(False))
    has_c1 = F.col("c1").isNotNull()
    has_c2 = F.col("c2").isNotNull()
    stats = g.agg(
        F.sum(n).cast("bigint").alias("edges"),
        F.sum(n - 1).cast("bigint").alias("repeated"),
        rows_where(distinct_ends & F.col("_reverse_seen").isNotNull()).alias("reversed"),
        rows_where(F.coalesce(t1 == t2, F.lit(False))).alias("self_loop"),
        rows_where(t1.isNull() | t2.isNull()).alias("null_end"),
        rows_where(t1.isNotNull() & F.col("p1").isNull()).alias("no_source_profile"),
        rows_where(t2.isNotNull() & F.col("p2").isNull()).alias("no_target_profile"),
        rows_where(t1.isNotNull() & ~has_c1).alias("no_cluster"),
        rows_where(has_c1 & has_c2 & ~F.arrays_overlap(F.col("c1"), F.col("c2"))).alias("cross_cluster"),
    )
    checks = ["edges", "repeated", "reversed", "self_loop", "null_end", "no_source_profile",
              "no_target_profile", "no_cluster", "cross_cluster"]
    return stats.select(
        F.inline(F.array(*[F.struct(F.lit(c).alias("check"), F.coalesce(F.col(c), F.lit(0)).alias("rows")) for c in checks]))
    )


def cross_cluster_links(edges: DataFrame, membership: DataFrame) -> DataFrame:
    """Links whose ends sit in different clusters, or whose target has none."""
    sets = cluster_sets(membership)
    s1 = sets.select(F.col("source_system_id").alias("tid1"), F.col("clusters").alias("cluster1"))
    s2 = sets.select(F.col("source_system_id").alias("tid2"), F.col("clusters").alias("cluster2"))
    rows = edges.where(F.col("tid1").isNotNull() & F.col("tid2").isNotNull() & (F.col("tid1") != F.col("tid2")))
    joined = rows.join(s1, "tid1").join(s2, "tid2", "left").withColumn(
        "cluster2", F.coalesce(F.col("cluster2"), F.array().cast("array<bigint>"))
    )
    kind = (
        F.when(F.size("cluster2") == 0, F.lit("no_target_cluster"))
        .when(~F.arrays_overlap("cluster1", "cluster2"), F.lit("disjoint"))
        .when(F.col("cluster1") != F.col("cluster2"), F.lit("overlap"))
    )
    return joined.select("tid1", "tid2", "cluster1", "cluster2", kind.alias("kind")).where(F.col("kind").isNotNull())
