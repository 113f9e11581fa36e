"""Paths inside the clusters' link graphs: strongest chains, bridges, separate parts and diameters.

Small clusters, nearly all of them as a rule, are dealt to tasks whole and searched there one after another.

In larger ones a search spreads through all clusters at once, one layer of records per Spark job, so
the number of jobs follows the longest shortest path and not the number of clusters.
In an undirected graph a layer can only touch the layer before it, itself and the next
one, so a step reads the last two layers and never everything reached so far.  Every
layer is a table in the shared checkpoint folder: a lost executor repeats one layer.

Graphs come as distinct edges ``(cluster_id, u, v, ...)`` with ``u <= v``; an edge from
a record to itself is on no path and is left out.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from linklens.operators.graph import connected_components
from linklens.session import new_run_dir

# Clusters of at most this many edges are small enough to be searched within one task.
TASK_EDGES = 2000
# Rows that a search within a task passes on at once.
RESULT_ROWS = 10_000
# Components of at most this many records are searched from every record in the first pass.
SMALL_COMPONENT = 64
# How many times more searches each further pass may start in a component.
PASS_GROWTH = 4


class _Layers:
    """One table whose parts, the layers, are written one after another and read alone or together."""

    def __init__(self, spark: SparkSession, label: str):
        self.spark = spark
        self.root = new_run_dir(spark, label)
        self.columns = StructType()

    def write(self, rows: DataFrame, hops: int) -> DataFrame:
        path = f"{self.root}/hops={hops}"
        rows.write.mode("errorifexists").parquet(path)
        self.columns = rows.schema
        return self.spark.read.schema(self.columns).parquet(path)

    def together(self) -> DataFrame:
        """All layers, with their number as ``hops``."""
        return self.spark.read.schema(StructType([*self.columns, StructField("hops", IntegerType())])).parquet(self.root)


def _written(df: DataFrame, label: str) -> DataFrame:
    return _Layers(df.sparkSession, label).write(df, 0)


def _neighbours(edges: DataFrame, *keys: str) -> DataFrame:
    """Every edge from both of its ends: ``(*keys, tid, near)``."""
    ends = F.array(
        F.struct(F.col("u").alias("tid"), F.col("v").alias("near")), F.struct(F.col("v").alias("tid"), F.col("u").alias("near"))
    )
    return _written(edges.select(*keys, F.inline(ends)), "neighbours")


def breadth_first(neighbours: DataFrame, start: DataFrame) -> DataFrame:
    """Fewest links from each search's start to every record that it reaches.

    ``start`` holds one row per search: ``tid`` and the columns that tell searches apart.  Those that ``neighbours`` has too
    name the graph to search.  Returns the columns of ``start``, ``via`` (the smallest record just before ``tid`` on a
    shortest path, NULL at the start) and ``hops``.
    """
    search = [c for c in start.columns if c != "tid"]
    graph = [c for c in neighbours.columns if c in start.columns]
    layers = _Layers(start.sparkSession, "layers")
    before, last = None, layers.write(start.select(*search, "tid", F.lit(None).cast(start.schema["tid"].dataType).alias("via")), 0)
    hops = 0
    while not last.isEmpty():
        hops += 1
        found = last.drop("via").join(neighbours, graph).groupBy(*search, "near").agg(F.min("tid").alias("via"))
        found = found.select(*search, F.col("near").alias("tid"), "via")
        for known in (last, before):
            if known is not None:
                found = found.join(known.drop("via"), [*search, "tid"], "left_anti")
        before, last = last, layers.write(found, hops)
    return layers.together()


def _components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """``(cluster_id, tid, root)``: each record's component within its cluster, named by its smallest record."""

    def inside(tid: str) -> Column:
        return F.concat(F.col("cluster_id").cast("string"), F.lit(":"), F.col(tid))

    def record(v: str) -> Column:
        return F.expr(f"substring({v}, locate(':', {v}) + 1)")

    parts = connected_components(vertices.select(inside("tid").alias("v")), edges.select(inside("u").alias("src"), inside("v").alias("dst")))
    return parts.select(F.substring_index("v", ":", 1).cast("bigint").alias("cluster_id"), record("v").alias("tid"), record("component").alias("root"))


def _large_clusters(edges: DataFrame) -> DataFrame:
    """``cluster_id`` of the clusters with more than ``TASK_EDGES`` edges."""
    return _written(edges.groupBy("cluster_id").count().where(F.col("count") > TASK_EDGES).select("cluster_id"), "large")


def _in_tasks(edges: DataFrame, search: Callable[[list[tuple]], Iterable[tuple]], columns: StructType) -> DataFrame:
    """What ``search`` finds in each cluster, given its edges; a task holds one cluster at a time.  ``cluster_id`` comes first."""

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        for _, cluster in groupby(rows, key=itemgetter(0)):
            yield from search(list(cluster))

    def search_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = found(batches)
        while some := list(islice(results, RESULT_ROWS)):
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*some), types)], columns.names)

    types = edges.sparkSession.createDataFrame([], columns).toArrow().schema.types
    # a join may leave the rows of one cluster in several tasks, so they are dealt again
    return edges.repartition("cluster_id").sortWithinPartitions("cluster_id").mapInArrow(search_all, columns)


def _chains(edges: list[tuple]) -> Iterator[tuple]:
    """:func:`strongest_chains` of one small cluster from ``(cluster_id, u, v, strength, centre)``: strongest links first."""
    cluster, *_, centre = edges[0]
    reached = {centre}
    for weakest in sorted({edge[3] for edge in edges}, reverse=True):
        near = defaultdict(list)
        for _, u, v, strength, _ in edges:
            if strength >= weakest:
                near[u].append(v)
                near[v].append(u)
        seen, layer, hops = {centre}, {centre: None}, 0
        while layer:
            hops += 1
            further = {}
            for via in sorted(layer, reverse=True):  # the smallest comes last and stays
                further.update((tid, via) for tid in near[via] if tid not in seen)
            seen.update(further)
            yield from ((cluster, tid, weakest, hops, via) for tid, via in further.items() if tid not in reached)
            layer = further
        reached |= seen


def strongest_chains(centres: DataFrame, vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """For every record, the chain of links from its cluster's centre whose weakest link is strongest, then shortest.

    ``centres`` has ``(cluster_id, centre)``, ``vertices`` ``(cluster_id, tid)`` and ``edges`` a ``strength``.  Records that no chain
    reaches get NULLs.
    """
    proper = _written(edges.where("u <> v AND strength IS NOT NULL").select("cluster_id", "u", "v", "strength"), "edges")
    centres = _written(centres.select("cluster_id", "centre"), "centres")
    large = _large_clusters(proper)
    key, tid = (proper.schema[c].dataType for c in ("cluster_id", "u"))
    columns = StructType().add("cluster_id", key).add("tid", tid).add("weakest", proper.schema["strength"].dataType).add("links", IntegerType()).add("via", tid)
    best = _in_tasks(proper.join(large, "cluster_id", "left_anti").join(centres, "cluster_id"), _chains, columns)
    if not large.isEmpty():
        best = best.unionByName(_large_chains(centres.join(large, "cluster_id", "left_semi"), proper.join(large, "cluster_id", "left_semi")))
    others = vertices.join(centres, "cluster_id").where("tid <> centre")
    return others.join(best, ["cluster_id", "tid"], "left").select("cluster_id", "tid", "centre", "weakest", "links", "via")


def _large_chains(centres: DataFrame, proper: DataFrame) -> DataFrame:
    """The best chains ``(cluster_id, tid, weakest, links, via)``, each search spread over all tasks.

    Each strength that occurs in a cluster gives a graph of the links at least that strong.  All of them are searched together,
    and the strongest one that reaches a record holds its best chains.
    """
    levels = _written(proper.select("cluster_id", F.col("strength").alias("weakest")).distinct(), "strengths")
    strong = proper.join(levels, "cluster_id").where("strength >= weakest")
    start = centres.join(levels, "cluster_id").select("cluster_id", "weakest", F.col("centre").alias("tid"))
    reached = breadth_first(_neighbours(strong, "cluster_id", "weakest"), start)
    best = reached.groupBy("cluster_id", "tid").agg(F.max(F.struct("weakest", "hops", "via")).alias("best"))
    return best.select("cluster_id", "tid", "best.weakest", F.col("best.hops").alias("links"), "best.via")


def _bridges(edges: list[tuple]) -> Iterator[tuple]:
    """:func:`bridge_links` of one small cluster, whose edges start with ``(cluster_id, u, v)``.

    Records are numbered in the order of a depth-first search.  An edge of its tree is a bridge if no other edge leads from
    below it to a record with a smaller number than its lower end.
    """
    near = defaultdict(list)
    for _, u, v, *_ in edges:
        near[u].append(v)
        near[v].append(u)
    number, above, sides = {}, {}, {}
    for root in near:
        if root in number:
            continue
        part, waiting = [], [(root, None)]
        while waiting:
            tid, via = waiting.pop()
            if tid not in number:
                number[tid], above[tid] = len(number), via
                part.append(tid)
                waiting += [(x, tid) for x in near[tid] if x not in number]
        lowest, size = {tid: number[tid] for tid in part}, dict.fromkeys(part, 1)
        for tid in reversed(part[1:]):
            via = above[tid]
            low = min([lowest[tid], *(number[x] for x in near[tid] if x != via)])
            if low == number[tid]:
                sides[via, tid] = len(part) - size[tid], size[tid]
                sides[tid, via] = sides[via, tid][::-1]
            lowest[via] = min(lowest[via], low)
            size[via] += size[tid]
    return ((*edge, *sides[edge[1:3]]) for edge in edges if edge[1:3] in sides)


def bridge_links(edges: DataFrame) -> DataFrame:
    """Edges without which no path joins their two ends, and how many records each end would keep."""
    proper = _written(edges.where("u <> v").select("cluster_id", "u", "v", *[c for c in edges.columns if c not in ("cluster_id", "u", "v")]), "edges")
    large = _large_clusters(proper)
    columns = StructType([*proper.schema, StructField("u_side", LongType()), StructField("v_side", LongType())])
    found = _in_tasks(proper.join(large, "cluster_id", "left_anti"), _bridges, columns)
    return found if large.isEmpty() else found.unionByName(_large_bridges(proper.join(large, "cluster_id", "left_semi")))


def _large_bridges(edges: DataFrame) -> DataFrame:
    """The rows of :func:`bridge_links`, each search spread over all tasks.

    A search tree is grown over every component.  An edge outside the tree closes a cycle; it leaves the same random-looking
    128-bit mark on both of its ends.  The marks in the subtree under a tree edge are combined by exclusive or, so those of
    cycles that stay inside cancel out, and only a bridge is left with nothing.  (Marks of different cycles cancel out by
    chance once in 2^128 edges.)  Subtrees are added up from the last layer to the first, each layer once.
    """
    proper = _written(edges, "edges")
    parts = _components(proper.select("cluster_id", F.explode(F.array("u", "v")).alias("tid")), proper)
    start = parts.where("tid = root").select("cluster_id", "root", "tid")
    tree = breadth_first(_neighbours(proper, "cluster_id"), start)
    in_tree = tree.where("via IS NOT NULL").select("cluster_id", F.least("tid", "via").alias("u"), F.greatest("tid", "via").alias("v"))
    marks = [F.xxhash64(F.lit(i), "cluster_id", "u", "v").alias(f"mark{i}") for i in (1, 2)]
    closing = proper.join(in_tree, ["cluster_id", "u", "v"], "left_anti").select("cluster_id", F.explode(F.array("u", "v")).alias("tid"), *marks)
    sums = [F.bit_xor("mark1").alias("mark1"), F.bit_xor("mark2").alias("mark2")]
    marked = tree.join(closing.groupBy("cluster_id", "tid").agg(*sums), ["cluster_id", "tid"], "left").select(
        "cluster_id", "root", "tid", "via", F.coalesce("mark1", F.lit(0)).alias("mark1"), F.coalesce("mark2", F.lit(0)).alias("mark2"),
        F.lit(1).cast("bigint").alias("size"), "hops",
    )
    own = f"{new_run_dir(edges.sparkSession, 'marks')}/marks"
    marked.write.partitionBy("hops").parquet(own)
    own = edges.sparkSession.read.schema(marked.schema).parquet(own)

    subtrees = _Layers(edges.sparkSession, "subtrees")
    below = None
    sums.append(F.sum("size").alias("size"))
    for hops in range(own.agg(F.coalesce(F.max("hops"), F.lit(0))).first()[0], -1, -1):
        layer = own.where(F.col("hops") == hops).drop("hops")
        if below is not None:
            children = below.groupBy("cluster_id", "root", "via").agg(*sums).withColumnRenamed("via", "tid")
            layer = layer.unionByName(children, allowMissingColumns=True).groupBy("cluster_id", "root", "tid").agg(F.max("via").alias("via"), *sums)
        below = subtrees.write(layer, hops)
    cut = subtrees.together()
    whole = cut.where("hops = 0").select("cluster_id", "root", F.col("size").alias("whole"))
    cut = cut.where("hops > 0 AND mark1 = 0 AND mark2 = 0").join(whole, ["cluster_id", "root"])
    sides = cut.select(
        "cluster_id", F.least("tid", "via").alias("u"), F.greatest("tid", "via").alias("v"),
        F.when(F.col("tid") < F.col("via"), F.col("size")).otherwise(F.col("whole") - F.col("size")).alias("u_side"),
        F.when(F.col("tid") < F.col("via"), F.col("whole") - F.col("size")).otherwise(F.col("size")).alias("v_side"),
    )
    return proper.join(sides, ["cluster_id", "u", "v"])


def _part_sizes(edges: list[tuple]) -> Iterator[tuple]:
    """Linked records, parts and the largest part's records of one small cluster from ``(cluster_id, u, v)``."""
    above = {}

    def top(tid: str) -> str:
        while above.setdefault(tid, tid) != tid:
            above[tid] = tid = above[above[tid]]
        return tid

    for _, u, v in edges:
        above[top(u)] = top(v)
    sizes = Counter(map(top, above))
    yield edges[0][0], len(above), len(sizes), max(sizes.values())


def split_clusters(membership: DataFrame, edges: DataFrame) -> DataFrame:
    """Clusters whose members fall apart into several parts using in-cluster links only."""
    members = membership.where(F.col("cluster_id").isNotNull()).select("cluster_id", "source_system_id").distinct()
    u, v = (members.select("cluster_id", F.col("source_system_id").alias(end)) for end in ("tid1", "tid2"))
    inside = edges.where("tid1 <> tid2").select("tid1", "tid2").join(u, "tid1").join(v, ["cluster_id", "tid2"])
    inside = _written(inside.select("cluster_id", F.col("tid1").alias("u"), F.col("tid2").alias("v")), "inside")
    large = _large_clusters(inside)
    columns = StructType([inside.schema["cluster_id"], *[StructField(c, LongType()) for c in ("linked", "parts", "largest_part")]])
    found = _in_tasks(inside.join(large, "cluster_id", "left_anti"), _part_sizes, columns)
    if not large.isEmpty():
        rest = inside.join(large, "cluster_id", "left_semi")
        parts = _components(rest.select("cluster_id", F.explode(F.array("u", "v")).alias("tid")), rest).groupBy("cluster_id", "root").count()
        found = found.unionByName(parts.groupBy("cluster_id").agg(
            F.sum("count").alias("linked"), F.count(F.lit(1)).alias("parts"), F.max("count").alias("largest_part")
        ))
    # members without a link inside the cluster are parts of their own
    sizes = members.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("members"))
    return sizes.join(found, "cluster_id", "left").select(
        F.col("cluster_id").cast("bigint").alias("cluster_id"), "members",
        (F.col("members") - F.coalesce("linked", F.lit(0)) + F.coalesce("parts", F.lit(0))).alias("parts"),
        F.coalesce("largest_part", F.lit(1)).cast("bigint").alias("largest_part"),
    ).where("parts >= 2")


def _spread(near: dict[str, set[str]]) -> tuple[int, int, int]:
    """Linked records, components and longest shortest path of a small graph.

    Every record starts with itself and takes over what its neighbours have reached; the last step that adds something is as
    long as the longest shortest path.
    """
    place = {tid: i for i, tid in enumerate(near)}
    around = [[place[t] for t in ends] for ends in near.values()]
    reached, steps = [1 << i for i in range(len(near))], -1
    wider = reached
    while steps < 0 or wider != reached:
        reached, steps = wider, steps + 1
        wider = []
        for i, ends in enumerate(around):
            whole = reached[i]
            for j in ends:
                whole |= reached[j]
            wider.append(whole)
    return len(near), len(set(reached)), steps


def _spread_clusters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """:func:`_spread` for edges that come cluster by cluster; only one cluster is held at a time."""
    names = ["cluster_id", "linked", "parts", "length"]
    cluster, near = None, {}
    for batch in batches:
        done = []
        for c, u, v in zip(*(column.to_pylist() for column in batch.columns)):
            if c != cluster:
                if near:
                    done.append((cluster, *_spread(near)))
                cluster, near = c, {}
            near.setdefault(u, set()).add(v)
            near.setdefault(v, set()).add(u)
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*done)], names)
    if near:
        yield pa.RecordBatch.from_arrays([pa.array([x], pa.int64()) for x in (cluster, *_spread(near))], names)


def diameters(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Per cluster with an edge: its records, whether one component holds them all, and the longest shortest path.

    Small clusters are searched one after another within tasks, larger ones by :func:`large_diameters`.
    """
    edges = _written(edges.select("cluster_id", "u", "v"), "edges")
    vertices = _written(vertices.select("cluster_id", "tid"), "vertices")
    large = _large_clusters(edges)
    small = edges.join(large, "cluster_id", "left_anti")
    # a join may leave the rows of one cluster in several tasks, so they are dealt again
    proper = small.where("u <> v").repartition("cluster_id").sortWithinPartitions("cluster_id")
    searched = proper.mapInArrow(_spread_clusters, "cluster_id bigint, linked bigint, parts bigint, length bigint")
    sizes = vertices.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("vertices"))
    # records without an edge to another one are components of their own
    alone = F.col("vertices") - F.coalesce("linked", F.lit(0))
    found = small.select("cluster_id").distinct().join(sizes, "cluster_id").join(searched, "cluster_id", "left").select(
        "cluster_id", "vertices", (alone + F.coalesce("parts", F.lit(0)) == 1).alias("connected"),
        F.coalesce("length", F.lit(0)).cast("int").alias("diameter"),
    )
    if large.isEmpty():
        return found
    return found.unionByName(large_diameters(vertices.join(large, "cluster_id", "left_semi"), edges.join(large, "cluster_id", "left_semi")))


def large_diameters(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """The rows of :func:`diameters`, each search spread over all tasks.

    A search from one record gives its own longest path, and bounds those of all others: by the triangle inequality no path
    from a record is longer than the way to the searched one plus the longest from there.  Records whose bound does not exceed
    the longest path found so far are never searched.  Small components are searched from every record at once; larger ones from
    their most connected record first, then from those with the highest bounds, more of them in each pass.  A star takes
    two passes.  A large ring is the worst case: its bounds exclude little, and nearly every record is searched.
    """
    spark = edges.sparkSession
    proper = edges.where("u <> v").select("cluster_id", "u", "v")
    parts = _written(_components(vertices, proper), "components")
    neighbours = _neighbours(proper, "cluster_id")
    sizes = parts.groupBy("cluster_id", "root").agg(F.count(F.lit(1)).alias("size"))
    degrees = neighbours.groupBy("cluster_id", "tid").agg(F.count(F.lit(1)).alias("degree"))
    open_ = parts.join(sizes.where("size > 1"), ["cluster_id", "root"]).join(degrees, ["cluster_id", "tid"]).select(
        "cluster_id", "root", "tid", "degree", "size", (F.col("size") - 1).cast("int").alias("bound")
    )
    open_ = _written(open_, "unsearched")
    longest = _Layers(spark, "longest")
    longest.write(sizes.select("cluster_id", "root", F.lit(0).alias("length")), 0)
    searches, passes = 1, 0
    while not open_.isEmpty():
        passes += 1
        order = "PARTITION BY cluster_id, root ORDER BY bound DESC, degree DESC, tid"
        small = open_.where(F.col("size") <= SMALL_COMPONENT)
        large = open_.where(F.col("size") > SMALL_COMPONENT).withColumn("place", F.expr(f"row_number() OVER ({order})")).where(F.col("place") <= searches)
        start = small.unionByName(large.drop("place")).select("cluster_id", "root", F.col("tid").alias("source"), "tid")
        reached = breadth_first(neighbours, start)
        lengths = _written(reached.groupBy("cluster_id", "root", "source").agg(F.max("hops").alias("length")), "lengths")
        longest.write(lengths.groupBy("cluster_id", "root").agg(F.max("length").alias("length")), passes)
        found = longest.together().groupBy("cluster_id", "root").agg(F.max("length").alias("length"))
        bounds = reached.join(lengths, ["cluster_id", "root", "source"]).groupBy("cluster_id", "root", "tid").agg(
            F.min(F.col("hops") + F.col("length")).alias("new_bound"), F.max((F.col("source") == F.col("tid")).cast("int")).alias("searched")
        )
        left = open_.join(bounds, ["cluster_id", "root", "tid"]).join(found, ["cluster_id", "root"])
        left = left.withColumn("bound", F.least("bound", "new_bound")).where("searched = 0 AND bound > length")
        open_ = _written(left.select(*open_.columns), "unsearched")
        searches *= PASS_GROWTH
    clusters = parts.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("vertices"), F.count_if(F.col("tid") == F.col("root")).alias("parts"))
    longest_paths = longest.together().groupBy("cluster_id").agg(F.max("length").alias("length"))
    return edges.select("cluster_id").distinct().join(clusters, "cluster_id").join(longest_paths, "cluster_id").select(
        "cluster_id", "vertices", (F.col("parts") == 1).alias("connected"), F.col("length").alias("diameter")
    )
