"""Link-graph structure: connected components, repaired clusters and star shapes.

Rounds are joins and grouped minima of numbers, so a vertex with a huge number of links (a
placeholder record) is handled by partial aggregation and adaptive skew splitting
rather than by one task.  Each round is written as tables in the shared checkpoint
folder, which keeps the plan short and lets a lost executor recompute only one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linklens.session import new_run_dir
from linklens.sources import store


class _Rounds:
    """Materialises each round as Parquet tables in this run's own folder.

    Reading a written table gives the next round a plan with no history (no
    lineage, no inherited constraints).  The links of a round are removed once those of
    the round after it are written; the folder and everything in it were created by this run.
    """

    def __init__(self, spark):
        self.spark = spark
        self.root = new_run_dir(spark, "components")
        self.count = 0
        self.links: str | None = None

    def write(self, df: DataFrame, role: str) -> DataFrame:
        self.count += 1
        path = f"{self.root}/{role}-{self.count:05d}"
        df.write.mode("errorifexists").parquet(path)
        if role == "links":
            if self.links is not None:
                store.remove_own_path(self.spark, self.links)
            self.links = path
        return self.spark.read.schema(df.schema).parquet(path)


def _renamed(links: DataFrame, names: DataFrame) -> DataFrame:
    """Distinct links ``(a, b)`` between different ends after both were replaced by their names in ``(v, name)``."""
    for end in ("a", "b"):
        links = links.join(names.select(F.col("v").alias(end), F.col("name").alias(f"_{end}")), end).drop(end).withColumnRenamed(f"_{end}", end)
    return links.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every vertex with the smallest vertex of its component.

    ``vertices`` has one column ``v``; ``edges`` has ``src`` and ``dst`` of the
    same type (any orderable type, e.g. a string or a struct).  Returns
    ``(v, component)`` for every distinct vertex.

    Vertices are numbered, and every round shrinks the graph: each vertex is merged into the one of itself and its neighbours
    whose number has the smallest hash, and the hashes are the numbers of the next round.  The order is thus a new random one in
    each round, which about halves even a long chain, so all rounds together cost little more than the first.  (The 64-bit hash of
    one 64-bit number never collides, as it can be undone.)  At the end the merges are followed from the last round to the first.
    """
    rounds = _Rounds(vertices.sparkSession)
    links = edges.where(F.col("src") != F.col("dst")).select(F.col("src").alias("a"), F.col("dst").alias("b"))
    ends = links.select(F.explode(F.array("a", "b")).alias("v")).distinct()
    numbers = rounds.write(ends.select("v", F.monotonically_increasing_id().alias("name")), "numbers")
    links = rounds.write(_renamed(links, numbers), "links")
    merges = [numbers]
    while not links.isEmpty():
        near = links.select(F.inline(F.array(F.struct(F.col("a").alias("v"), F.col("b").alias("near")), F.struct(F.col("b").alias("v"), F.col("a").alias("near")))))
        smallest = near.groupBy("v").agg(F.min(F.xxhash64("near")).alias("near"))
        merges.append(rounds.write(smallest.select("v", F.least("near", F.xxhash64("v")).alias("name")), "labels"))
        links = rounds.write(_renamed(links, merges[-1]), "links")
    # a name is unique among those of its round only
    parts = merges[-1].withColumn("round", F.lit(len(merges)))
    for k in range(len(merges) - 1, 0, -1):
        later = parts.select(F.col("v").alias("name"), F.col("name").alias("last"), "round")
        parts = merges[k - 1].join(later, "name", "left").select("v", F.coalesce("last", "name").alias("name"), F.coalesce("round", F.lit(k)).alias("round"))
    parts = rounds.write(parts, "parts")
    smallest = parts.groupBy("name", "round").agg(F.min("v").alias("component"))
    linked = parts.join(smallest, ["name", "round"]).select("v", "component")
    alone = vertices.select("v").where(F.col("v").isNotNull()).distinct()
    return alone.join(linked, "v", "full").select("v", F.coalesce("component", "v").alias("component"))


def record_components(profiles: DataFrame, edges: DataFrame) -> DataFrame:
    """Components of the link graph over all profiled and linked record ids."""
    one_ended = edges.where(~F.coalesce(F.col("tid1") != F.col("tid2"), F.lit(False)))  # other links name their ends anyway
    verts = profiles.select(F.col("source_system_id").alias("v")).unionByName(one_ended.select(F.explode(F.array("tid1", "tid2")).alias("v")))
    comps = connected_components(verts, edges.select(F.col("tid1").alias("src"), F.col("tid2").alias("dst")))
    return with_sizes(comps)


def with_sizes(components: DataFrame) -> DataFrame:
    """``(source_system_id, component, size)`` from ``(v, component)``."""
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return components.join(sizes, "component").select(F.col("v").alias("source_system_id"), "component", "size")


def repaired_clusters(ids: DataFrame, supported: DataFrame, membership: DataFrame) -> DataFrame:
    """Components of the supported links, each with the existing cluster id that it keeps.

    A component and a cluster keep each other when each is the one that the other shares most records with; equal
    shares go to the smallest id.  So no cluster id is kept twice, and a component without such a partner gets NULL.
    ``ids`` holds all records (``source_system_id``), ``supported`` the links (``tid1, tid2``).
    """
    parts = with_sizes(connected_components(ids.select(F.col("source_system_id").alias("v")), supported.toDF("src", "dst")))
    members = membership.where(F.col("cluster_id").isNotNull()).select("source_system_id", "cluster_id").distinct()
    shared = parts.join(members, "source_system_id").groupBy("component", "cluster_id").agg((-F.count(F.lit(1))).alias("less"))
    of_component = shared.groupBy("component").agg(F.min(F.struct("less", "cluster_id"))["cluster_id"].alias("cluster_id"))
    of_cluster = shared.groupBy("cluster_id").agg(F.min(F.struct("less", "component"))["component"].alias("component"))
    kept = of_component.join(of_cluster, ["component", "cluster_id"])
    return parts.join(kept, "component", "left").select("source_system_id", "component", "size", "cluster_id")


def component_consistency(membership: DataFrame, components: DataFrame) -> DataFrame:
    """Per cluster: members, link-graph components they span, largest share."""
    members = membership.where(F.col("cluster_id").isNotNull()).select("cluster_id", "source_system_id").distinct()
    tagged = members.join(components.select("source_system_id", "component"), "source_system_id", "left").select(
        "cluster_id", F.coalesce(F.col("component"), F.col("source_system_id")).alias("component")
    )
    per_part = tagged.groupBy("cluster_id", "component").agg(F.count(F.lit(1)).alias("n"))
    return per_part.groupBy("cluster_id").agg(
        F.sum("n").cast("bigint").alias("members"),
        F.count(F.lit(1)).alias("components"),
        F.max("n").cast("bigint").alias("largest"),
    )


def star_centres(undirected: DataFrame, vertex_rows: DataFrame) -> DataFrame:
    """Per cluster: the most connected record, its degree and whether all edges touch it."""
    proper = undirected.where(F.col("u") != F.col("v")).select("cluster_id", "u", "v")
    ends = proper.select("cluster_id", F.explode(F.array("u", "v")).alias("tid"))
    degree = ends.groupBy("cluster_id", "tid").agg(F.count(F.lit(1)).alias("deg"))
    best = degree.groupBy("cluster_id").agg(
        F.min(F.struct((-F.col("deg")).alias("neg"), F.col("tid").alias("tid"))).alias("_best"),
        (F.sum("deg") / 2).cast("bigint").alias("_edges"),
    ).select("cluster_id", F.col("_best.tid").alias("centre"), (-F.col("_best.neg")).alias("centre_degree"), "_edges")
    counts = vertex_rows.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("vertices"))
    # edges are distinct, so all touch the centre exactly when it has as many as the cluster
    return best.join(counts, "cluster_id", "left").select(
        "cluster_id", "centre", F.col("centre_degree").cast("bigint").alias("centre_degree"),
        F.coalesce(F.col("vertices"), F.lit(0)).cast("bigint").alias("vertices"),
        (F.col("_edges") == F.col("centre_degree")).alias("is_star"),
    )
