"""Chains, bridges and diameters against plain searches over the same small graphs."""

from collections import defaultdict, deque

import pytest
from pyspark.sql import functions as F

from linklens.operators import paths
from linklens.plans import catalog


def hops_from(graph, start):
    """Fewest links from ``start`` to every record that it reaches."""
    found = {start: 0}
    queue = deque([start])
    while queue:
        x = queue.popleft()
        for y in graph[x]:
            if y not in found:
                found[y] = found[x] + 1
                queue.append(y)
    return found


def graph_of(edges):
    graph = defaultdict(set)
    for u, v in edges:
        if u != v:
            graph[u].add(v)
            graph[v].add(u)
    return graph


def diameter_by_search(edges):
    graph = graph_of(edges)
    return max((max(hops_from(graph, v).values()) for v in graph), default=0)


def bridges_by_removal(edges):
    out = {}
    for u, v in edges:
        rest = graph_of([e for e in edges if e != (u, v)])
        u_side, v_side = hops_from(rest, u), hops_from(rest, v)
        if u != v and v not in u_side:
            out[u, v] = (len(u_side), len(v_side))
    return out


def chains_by_strength(centre, edges):
    out = {}
    for weakest in sorted(set(edges.values())):
        graph = graph_of([e for e, s in edges.items() if s >= weakest])
        found = hops_from(graph, centre)
        for tid, hops in found.items():
            if tid != centre:
                out[tid] = (weakest, hops, min(x for x in graph[tid] if found[x] == hops - 1))
    return out


def name(i):
    return f"r:{i:03d}"


# Made-up clusters: a ring, a star, a chain, two parts, a loop alone, and cycles joined by a bridge.
SHAPES = {
    1: [(i, (i + 1) % 14) for i in range(14)],
    2: [(0, i) for i in range(1, 40)],
    3: [(i, i + 1) for i in range(9)] + [(4, 4)],
    4: [(0, 1), (2, 3), (3, 4), (2, 4)],
    5: [(7, 7)],
    -6: [(0, 1), (1, 2), (0, 2), (2, 3), (3, 4), (4, 5), (5, 3), (5, 6)],
    7: [(i, (i * i) % 83) for i in range(1, 83)] + [(i, i // 3) for i in range(1, 83)],
}


@pytest.fixture(scope="module")
def shapes():
    return {c: {tuple(sorted((name(a), name(b)))): (a * 7 + b) % 6 for a, b in edges} for c, edges in SHAPES.items()}


@pytest.fixture(scope="module")
def edge_rows(spark, shapes):
    rows = [(c, u, v, 1, s) for c, edges in shapes.items() for (u, v), s in edges.items()]
    return spark.createDataFrame(rows, "cluster_id long, u string, v string, links long, strength int")


@pytest.fixture(scope="module")
def vertex_rows(edge_rows):
    return edge_rows.select("cluster_id", F.explode(F.array("u", "v")).alias("tid")).distinct()


@pytest.mark.parametrize("searched_whole", [64, 3])
def test_diameters_equal_searches_from_every_record(edge_rows, vertex_rows, shapes, searched_whole, monkeypatch):
    monkeypatch.setattr(paths, "TASK_EDGES", 0)
    monkeypatch.setattr(paths, "SMALL_COMPONENT", searched_whole)
    got = {r.cluster_id: (r.vertices, r.connected, r.diameter) for r in paths.diameters(vertex_rows, edge_rows).collect()}
    assert {c: d for c, (_, _, d) in got.items()} == {c: diameter_by_search(edges) for c, edges in shapes.items()}
    assert {c: n for c, (n, _, _) in got.items()} == {c: len({x for e in edges for x in e}) for c, edges in shapes.items()}
    assert [c for c, (_, connected, _) in got.items() if not connected] == [4]


def test_diameters_of_small_clusters_need_no_search_across_tasks(edge_rows, vertex_rows, shapes, monkeypatch):
    monkeypatch.setattr(paths, "breadth_first", None)
    lone = vertex_rows.where("cluster_id = 3").select("cluster_id", F.lit("lone").alias("tid")).distinct()
    got = {r.cluster_id: r[1:] for r in paths.diameters(vertex_rows.unionByName(lone), edge_rows).collect()}
    assert {c: d for c, (_, _, d) in got.items()} == {c: diameter_by_search(edges) for c, edges in shapes.items()}
    assert {c: n for c, (n, _, _) in got.items()} == {c: len({x for e in edges for x in e}) + (c == 3) for c, edges in shapes.items()}
    assert sorted(c for c, (_, connected, _) in got.items() if not connected) == [3, 4]


def test_bridges_equal_removing_every_edge(edge_rows, shapes):
    got = {(r.cluster_id, r.u, r.v): (r.u_side, r.v_side, r.strength) for r in paths.bridge_links(edge_rows).collect()}
    want = {(c, *e): (*sides, edges[e]) for c, edges in shapes.items() for e, sides in bridges_by_removal(list(edges)).items()}
    assert got == want


def test_chains_equal_searches_at_every_strength(spark, edge_rows, vertex_rows, shapes):
    centres = {c: min(min(edges)) for c, edges in shapes.items() if c != 5}
    centre_rows = spark.createDataFrame(list(centres.items()), "cluster_id long, centre string")
    got = {(r.cluster_id, r.tid): (r.weakest, r.links, r.via) for r in paths.strongest_chains(centre_rows, vertex_rows, edge_rows).collect()}
    want = {}
    for c, centre in centres.items():
        chains = chains_by_strength(centre, {e: s for e, s in shapes[c].items() if e[0] != e[1]})
        want |= {(c, x): chains.get(x, (None, None, None)) for e in shapes[c] for x in e if x != centre}
    assert got == want
    assert got[4, name(3)] == (None, None, None)


def test_bridges_and_chains_of_small_clusters_need_no_search_across_tasks(spark, edge_rows, vertex_rows, shapes, monkeypatch):
    monkeypatch.setattr(paths, "breadth_first", None)
    monkeypatch.setattr(paths, "RESULT_ROWS", 7)
    test_bridges_equal_removing_every_edge(edge_rows, shapes)
    test_chains_equal_searches_at_every_strength(spark, edge_rows, vertex_rows, shapes)


def test_bridges_and_chains_of_small_and_large_clusters_together(spark, edge_rows, vertex_rows, shapes, monkeypatch):
    monkeypatch.setattr(paths, "TASK_EDGES", 8)
    test_bridges_equal_removing_every_edge(edge_rows, shapes)
    test_chains_equal_searches_at_every_strength(spark, edge_rows, vertex_rows, shapes)


@pytest.mark.parametrize("within_tasks", [True, False])
def test_split_clusters_of_every_size(spark, within_tasks, monkeypatch):
    monkeypatch.setattr(paths, *(("connected_components", None) if within_tasks else ("TASK_EDGES", 3)))
    # made up: two parts and a lone member, a ring, members without links, and a record of two clusters
    members = [(1, x) for x in "abcdefg"] + [(2, x) for x in "hijkl"] + [(3, "m"), (3, "n"), (3, "n"), (4, "a"), (4, "b"), (None, "o")]
    links = ["ab", "ba", "bc", "cd", "ef", "ee", "hi", "ij", "jk", "kl", "lh", "mh", "no"]
    rows = spark.createDataFrame([*map(tuple, links), ("a", None)], "tid1 string, tid2 string")
    got = paths.split_clusters(spark.createDataFrame(members, "cluster_id long, source_system_id string"), rows)
    assert sorted(map(tuple, got.collect())) == [(1, 7, 3, 4), (3, 2, 2, 1)]


def test_no_edges(spark, edge_rows, vertex_rows):
    none, nobody = edge_rows.limit(0), vertex_rows.limit(0)
    assert paths.diameters(nobody, none).isEmpty()
    assert paths.bridge_links(none).isEmpty()
    assert paths.strongest_chains(spark.createDataFrame([], "cluster_id long, centre string"), nobody, none).isEmpty()


def test_stored_clusters(spark, odd):
    edges = defaultdict(dict)
    for r in catalog.cluster_edge_list(spark, odd).where("tid1 IS NOT NULL AND tid2 IS NOT NULL").collect():
        pair = tuple(sorted((r.tid1, r.tid2)))
        agreeing = sum(line.endswith(" Matching") and not line.endswith("Not Matching") for line in r.explanation.split("\n"))
        edges[r.cluster_id][pair] = max(agreeing, edges[r.cluster_id].get(pair, 0))
    assert {r.cluster_id: r.diameter for r in catalog.cluster_diameters(spark, odd).collect()} == {
        c: diameter_by_search(e) for c, e in edges.items()
    }
    got = {(r.cluster_id, r.u, r.v): (r.u_side, r.v_side, r.strength) for r in catalog.cluster_bridge_links(spark, odd).collect()}
    assert got == {(c, *e): (*sides, edges[c][e]) for c in edges for e, sides in bridges_by_removal(list(edges[c])).items()}
    centres = {r.cluster_id: r.centre for r in catalog.cluster_star_centres(spark, odd).collect()}
    for r in catalog.cluster_link_chains(spark, odd).collect():
        chains = chains_by_strength(centres[r.cluster_id], {e: s for e, s in edges[r.cluster_id].items() if e[0] != e[1]})
        assert (r.weakest, r.links, r.via) == chains.get(r.tid, (None, None, None))
