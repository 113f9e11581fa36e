"""Graph queries against union-find and plain Python over the same small tables."""

from collections import Counter, defaultdict

from pyspark.sql import functions as F

from linklens.operators import graph
from linklens.plans import catalog
from linklens.sources.tables import read_inputs


def union_find(vertices, edges):
    parent = {v: v for v in vertices}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for v in vertices:
        groups[find(v)].append(v)
    return {v: (min(g), len(g)) for g in groups.values() for v in g}


def test_connected_components_equal_union_find(spark, sf01):
    profiles, edges = read_inputs(spark, sf01, "profiles", "edges")
    e = [(r.tid1, r.tid2) for r in edges.collect()]
    verts = {r.source_system_id for r in profiles.collect()} | {x for pair in e for x in pair if x is not None}
    want = union_find(verts, [(a, b) for a, b in e if a is not None and b is not None])
    got = {r.source_system_id: (r.component, r.size) for r in catalog.connected_components(spark, sf01).collect()}
    assert got == want


def test_split_candidates_equal_union_find(spark, sf01):
    membership, edges = read_inputs(spark, sf01, "membership", "edges")
    members = defaultdict(set)
    for r in membership.where(F.col("cluster_id").isNotNull()).collect():
        members[r.cluster_id].add(r.source_system_id)
    inside = defaultdict(list)
    of = defaultdict(set)
    for c, ids in members.items():
        for i in ids:
            of[i].add(c)
    for r in edges.collect():
        if r.tid1 is None or r.tid2 is None or r.tid1 == r.tid2:
            continue
        for c in of[r.tid1] & of[r.tid2]:
            inside[c].append((r.tid1, r.tid2))
    want = {}
    for c, ids in members.items():
        comps = Counter(root for root, _ in union_find(ids, inside[c]).values())
        if len(comps) >= 2:
            want[c] = (len(ids), len(comps), max(comps.values()))
    got = {r.cluster_id: (r.members, r.parts, r.largest_part) for r in catalog.cluster_split_candidates(spark, sf01).collect()}
    assert got == want


def test_struct_vertices_and_chain(spark):
    # A made-up chain long enough to need several rounds, plus an isolated vertex.
    n = 40
    rows = [(f"v{i:03d}", f"v{i + 1:03d}") for i in range(n)]
    edges = spark.createDataFrame(rows, "src string, dst string")
    verts = spark.createDataFrame([(f"v{i:03d}",) for i in range(n + 1)] + [("zz",)], "v string")
    got = {r.v: r.component for r in graph.connected_components(verts, edges).collect()}
    assert set(got.values()) == {"v000", "zz"}
    assert sum(1 for c in got.values() if c == "v000") == n + 1


def test_star_centres(spark, sf01):
    ex = catalog.cluster_star_centres(spark, sf01).collect()
    und = catalog.cluster_undirected_edges(spark, sf01).where(F.col("u") != F.col("v")).collect()
    adj = defaultdict(lambda: defaultdict(set))
    for r in und:
        adj[r.cluster_id][r.u].add(r.v)
        adj[r.cluster_id][r.v].add(r.u)
    for r in ex:
        deg = {v: len(nb) for v, nb in adj[r.cluster_id].items()}
        best = min(deg.items(), key=lambda kv: (-kv[1], kv[0]))
        assert (r.centre, r.centre_degree) == best
        edges = [(x.u, x.v) for x in und if x.cluster_id == r.cluster_id]
        assert r.is_star == all(r.centre in e for e in edges)


def test_edge_row_ids_unique_and_repeatable(spark, odd):
    from linklens.operators.rowid import edge_row_ids

    edges = read_inputs(spark, odd, "edges")[0]
    first = edge_row_ids(edges).collect()
    again = edge_row_ids(edges.repartition(7).sortWithinPartitions(F.rand(3))).collect()
    assert len(first) == edges.count()
    assert len({r.rno for r in first}) == len(first)
    assert Counter(map(tuple, first)) == Counter(map(tuple, again))
    assert Counter((r.tid1, r.tid2) for r in first) == Counter((r.tid1, r.tid2) for r in edges.collect())


def test_edge_row_ids_split_large_copy_groups(spark):
    # Made-up links: one pair repeated many times is expanded in several chunks.
    from linklens.operators.rowid import edge_row_ids

    rows = [("a", "b")] * 2500 + [("c", None)] * 3 + [(None, None)]
    edges = spark.createDataFrame(rows, "tid1 string, tid2 string")
    out = edge_row_ids(edges, chunk_rows=1000).collect()
    assert sorted(r.rno for r in out) == list(range(len(rows)))


def test_long_chain_takes_few_rounds(spark, monkeypatch):
    from linklens.operators import graph

    written = []
    write = graph._Rounds.write
    monkeypatch.setattr(graph._Rounds, "write", lambda self, df, role: written.append(role) or write(self, df, role))
    chain = [0, *range(1000, 0, -1)]
    edges = spark.createDataFrame(list(zip(chain, chain[1:])), "src long, dst long")
    got = graph.connected_components(spark.range(1002).select(F.col("id").alias("v")), edges)
    assert {r.v: r.component for r in got.collect()} == {v: 0 if v <= 1000 else v for v in range(1002)}
    assert written.count("labels") < 20


def test_rounds_shrink_the_graph(spark, monkeypatch):
    rows = Counter()
    write = graph._Rounds.write

    def counted(self, df, role):
        out = write(self, df, role)
        rows[role] += out.count()
        return out

    monkeypatch.setattr(graph._Rounds, "write", counted)
    # made-up groups of ten records in a ring
    edges = spark.range(2000).selectExpr("id AS src", "id - id % 10 + (id + 1) % 10 AS dst")
    got = graph.connected_components(spark.range(2001).toDF("v"), edges)
    assert {r.v: r.component for r in got.collect()} == {v: v - v % 10 for v in range(2001)}
    assert rows["labels"] < 2 * 2000 + 1000
