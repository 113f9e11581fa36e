"""Reports on pairs and clusters compared with plain loops over their inputs."""

from collections import Counter, defaultdict
from functools import cache

import pytest
from pyspark.sql import functions as F

from linklens.functions.normalize import normalize_phone
from linklens.operators.explain import explain_pairs
from linklens.operators.pairs import enrich_pairs
from linklens.plans import catalog
from linklens.sources.tables import read_inputs

FIELDS = ("name", "email", "p2pe", "phone", "address")


@cache
def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def rows(df):
    return Counter(map(tuple, df.collect()))


@pytest.fixture(scope="module")
def pairs(spark, sf001):
    """Every pair with its explanation and normalised phones."""
    profiles, edges = read_inputs(spark, sf001, "profiles", "edges")
    digits = {f"digits{i}": normalize_phone(F.col(f"phone{i}")) for i in (1, 2)}
    return explain_pairs(enrich_pairs(edges, profiles)).withColumns(digits).collect()


@pytest.fixture(scope="module")
def links(spark, sf001):
    """The explanations of links that belong to a cluster."""
    return [r for r in catalog.link_explanations(spark, sf001).collect() if r.cluster_id is not None]


def compared(r):
    """The two values of each fuzzy field as they are compared; None if one is missing."""
    emails = [e and e.split("@")[0] for e in (r.email1, r.email2)]
    values = [(r.name1, r.name2), emails, (r.digits1, r.digits2), (r.address1, r.address2)]
    return [None if None in v else tuple(v) for v in values]


def test_edit_distances_and_similarities(spark, sf001, pairs):
    distances, similarities = Counter(), Counter()
    for r in pairs:
        found = [v and (edits(*v), max(map(len, v))) for v in compared(r)]
        distances[r.tid1, r.tid2, *(f and f[0] for f in found)] += 1
        similarities[r.tid1, r.tid2, *(f and ((1 - f[0] / f[1]) * 100 if f[1] else 0.0) for f in found)] += 1
    assert rows(catalog.pair_edit_distances(spark, sf001)) == distances
    assert rows(catalog.pair_edit_similarity(spark, sf001)) == similarities


def test_confidence_blends_the_three_similarities(spark, sf001):
    parts = [catalog.pair_token_set_similarity, catalog.pair_partial_similarity, catalog.pair_edit_similarity]
    # all repeats of a pair of ids are compared together, as nothing else tells them apart
    token_set, partial, edit, scores = (defaultdict(list) for _ in range(4))
    for out, query in zip((token_set, partial, edit), parts):
        for r in query(spark, sf001).collect():
            out[r.tid1, r.tid2].append(r[2])
    for r in catalog.name_verdicts(spark, sf001).collect():
        scores[r.tid1, r.tid2].append(r.name_score)
    single = [k for k, v in scores.items() if len(v) == 1]
    assert len(single) > 1000
    for k in single:
        (t,), (p,), (e,), (score,) = token_set[k], partial[k], edit[k], scores[k]
        assert score == (None if t is None else pytest.approx(0.4 * t + 0.4 * p + 0.2 * e))


def test_phone_confidence_covers_pairs_with_both_phones(spark, sf001, pairs):
    got = catalog.pair_phone_confidence(spark, sf001)
    want = Counter((r.tid1, r.tid2, r.phone1, r.phone2, r.digits1, r.digits2) for r in pairs if None not in (r.phone1, r.phone2))
    assert rows(got.drop("phone_score")) == want
    same = got.where("phone1_norm = phone2_norm AND phone1_norm != ''").select("phone_score").distinct().collect()
    assert [r[0] for r in same] == [pytest.approx(100)]


@pytest.mark.parametrize("field, limit", [("name", 60), ("email", 60), ("p2pe", None), ("phone", 80), ("address", 60)])
def test_verdicts_are_the_lines_of_the_explanation(spark, sf001, pairs, field, limit):
    got = getattr(catalog, f"{field}_verdicts")(spark, sf001)
    line = FIELDS.index(field)
    assert rows(got.select("tid1", "tid2", f"{field}_verdict")) == Counter((r.tid1, r.tid2, r.explanation.split("\n")[line]) for r in pairs)
    if limit:
        assert all((r[2] is not None and r[2] > limit) == r[3].endswith(" Matching") for r in got.collect())


def test_match_rates(spark, sf001, pairs):
    counts = Counter((f, label) for r in pairs for f, label in zip(FIELDS, r.explanation.split("\n")))
    assert rows(catalog.field_match_rates(spark, sf001)) == Counter((*k, n, n / len(pairs)) for k, n in counts.items())


def test_links_of_clusters(spark, sf001, links):
    edge_list = Counter((r.cluster_id, r.tid1, r.tid2, r.explanation) for r in links)
    assert rows(catalog.cluster_edge_list(spark, sf001)) == edge_list
    disagree = ["Name Do Not Match", "Email Do Not Match", "P2PE Not Matching", "Phone Do Not Match"]
    weak = Counter({k: n for k, n in edge_list.items() if k[3].split("\n")[:4] == disagree})
    assert weak and rows(catalog.weak_links(spark, sf001)) == weak


def test_verdicts_counted_per_cluster(spark, sf001, links):
    labels = ["Name Matching", "Email Matching", "P2PE Matching", "Phone Matching", "Address Matching", "Address Not Provided"]
    by_cluster = defaultdict(list)
    for r in links:
        by_cluster[r.cluster_id].append(r.explanation.split("\n"))
    want = Counter(
        (c, len(x), *(sum(label in lines for lines in x) for label in labels), sum(lines == labels[:5] for lines in x)) for c, x in by_cluster.items()
    )
    assert rows(catalog.cluster_verdict_summary(spark, sf001)) == want


def test_patterns_per_cluster_and_overall(spark, sf001):
    every = catalog.link_explanations(spark, sf001).select("cluster_id", "explanation").collect()
    want = Counter(("cluster", *k, n) for k, n in Counter(map(tuple, every)).items())
    want += Counter(("all", None, k, n) for k, n in Counter(r.explanation for r in every).items())
    assert rows(catalog.explanation_patterns(spark, sf001)) == want


def test_batch_lookup_returns_the_busiest_clusters(spark, sf001, links):
    sizes = Counter(r.cluster_id for r in links)
    busiest = sorted(sizes, key=lambda c: (-sizes[c], c))[:5]
    got = catalog.cluster_batch_lookup(spark, sf001)
    assert rows(got) == Counter(tuple(r[c] for c in got.columns) for r in links if r.cluster_id in busiest)


def test_components_within_clusters(spark, sf001):
    profiles, edges, membership = (df.collect() for df in read_inputs(spark, sf001, "profiles", "edges", "membership"))
    parent = {}

    def root(v):
        while parent.setdefault(v, v) != v:
            v = parent[v]
        return v

    for r in edges:
        if r.tid1 is not None and r.tid2 is not None:
            parent[root(r.tid1)] = root(r.tid2)
    members = defaultdict(set)
    for r in membership:
        if r.cluster_id is not None and r.source_system_id is not None:
            members[r.cluster_id].add(r.source_system_id)
    want = Counter()
    for cluster, ids in members.items():
        parts = Counter(map(root, ids))
        want[cluster, len(ids), len(parts), max(parts.values())] += 1
    assert rows(catalog.cluster_component_consistency(spark, sf001)) == want


def test_membership_gaps_without_joining_the_tables(spark):
    from linklens.operators.quality import membership_coverage

    profiles = spark.createDataFrame([("a",), ("a",), ("b",), ("c",), (None,)], "source_system_id string")
    membership = spark.createDataFrame([("a", 1), ("b", None), ("d", 2), ("d", None), ("e", None), (None, 3)], "source_system_id string, cluster_id long")
    gaps = membership_coverage(profiles, membership)
    assert Counter(map(tuple, gaps.collect())) == Counter(
        [("b", "no_cluster"), ("c", "no_cluster"), (None, "no_cluster"), ("d", "no_profile"), ("e", "no_profile"), (None, "no_profile")]
    )
    assert "Join" not in gaps._jdf.queryExecution().optimizedPlan().toString()
