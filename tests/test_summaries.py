"""Approximate summaries, review labels and the learned model against exact Python."""

import math
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from linklens.operators import reviews
from linklens.plans import catalog
from linklens.sources.tables import read_inputs, read_table


def test_approx_distinct_within_bounds(spark, sf01):
    nodes = catalog.cluster_nodes(spark, sf01).collect()
    exact = defaultdict(lambda: {"name": set(), "phone": set(), "email": set()})
    for r in nodes:
        for f in ("name", "phone", "email"):
            if r[f] is not None:
                exact[r.cluster_id][f].add(r[f])
    for r in catalog.approx_cluster_distinct_values(spark, sf01).collect():
        for f, col in (("name", "names"), ("phone", "phones"), ("email", "emails")):
            n = len(exact[r.cluster_id][f])
            tol = 1 if n < 20 else 0.05 * n
            assert abs(r[col] - n) <= tol, (r.cluster_id, f, r[col], n)


def test_frequent_values_cover_heavy_hitters(spark, sf01):
    profiles = read_table(spark, sf01, "profiles").collect()
    got = {(r.field, r.value): r.est_count for r in catalog.approx_frequent_values(spark, sf01).collect()}
    for field in ("name", "email_id", "phone_number", "address", "p2pe"):
        values = Counter(r[field] for r in profiles if r[field] not in (None, ""))
        n = sum(values.values())
        for v, c in values.items():
            if c >= 0.001 * n:
                assert abs(got[(field, v)] - c) <= 0.0005 * n
            if c < 0.0005 * n:
                assert (field, v) not in got


def test_score_quantiles_rank_within_tolerance(spark, sf01):
    scores = catalog.pair_confidence_scores(spark, sf01).collect()
    for r in catalog.approx_score_quantiles(spark, sf01).collect():
        values = sorted(x[f"{r.field}_score"] for x in scores if x[f"{r.field}_score"] is not None)
        n = len(values)
        target = math.ceil(r.q * n)
        positions = [i + 1 for i, v in enumerate(values) if v == r.score]
        assert positions and min(abs(p - target) for p in positions) <= 0.01 * n


def test_threshold_calibration_equals_brute_force(spark, sf01):
    r, profiles = read_inputs(spark, sf01, "pair_reviews", "profiles")
    judged = reviews.judged_labelled_pairs(r, profiles).collect()
    got = {x.field: x for x in catalog.threshold_calibration(spark, sf01).collect()}
    for field, ref in (("name", 60), ("email", 60), ("phone", 80), ("address", 60)):
        rows = [(x[f"{field}_score"], x.label) for x in judged if x[f"{field}_score"] is not None]
        acc = [sum((s > t) == (lab == 1) for s, lab in rows) / len(rows) for t in range(101)]
        best = max(range(101), key=lambda t: (acc[t], -t))
        assert got[field].rows == len(rows)
        assert got[field].threshold == best
        assert abs(got[field].accuracy - acc[best]) < 1e-12
        assert abs(got[field].reference_accuracy - acc[ref]) < 1e-12


def test_learned_classifier_beats_single_rules(spark, sf01):
    r, profiles = read_inputs(spark, sf01, "pair_reviews", "profiles")
    out = catalog.learned_match_classifier(spark, sf01).collect()
    assert all(0.0 <= x.probability <= 1.0 for x in out)
    model_acc = sum(x.predicted == x.label for x in out) / len(out)
    rows = reviews.training_rows(r, profiles).collect()
    best_rule = max(
        sum((x[f"f_{f}_match"] == 1.0) == (x.label == 1) for x in rows) / len(rows)
        for f in ("name", "email", "p2pe", "phone", "address")
    )
    assert model_acc >= best_rule


def test_rule_vs_review_counts_add_up(spark, sf01):
    out = catalog.rule_vs_review_agreement(spark, sf01)
    per_field = {r.field: r.total for r in out.groupBy("field").agg(F.sum("pairs").alias("total")).collect()}
    assert len(set(per_field.values())) == 1


def test_rule_field_agreement_counts_every_current_link(spark, sf01):
    out = catalog.rule_field_agreement(spark, sf01)
    current = catalog.link_log_current_links(spark, sf01)
    per_rule = {r.rule: r.n for r in current.groupBy("rule").agg(F.count(F.lit(1)).alias("n")).collect()}
    totals = {(r.rule, r.field): r.links for r in out.groupBy("rule", "field").agg(F.sum("links").alias("links")).collect()}
    for (rule, field), n in totals.items():
        assert n >= per_rule[rule]
    assert {f for _, f in totals} == {"name", "email", "p2pe", "phone", "address"}


# Unicode White_Space characters, for checking blank values.
WHITE_SPACE = set("\t\n\x0b\x0c\r \x85\xa0\u1680\u2028\u2029\u202f\u205f\u3000") | {
    chr(c) for c in range(0x2000, 0x200B)
}


def test_profile_field_quality_equals_python(spark, odd):
    rows = read_table(spark, odd, "profiles").collect()
    got = {r.field: r for r in catalog.profile_field_quality(spark, odd).collect()}
    for f in ("name", "email_id", "phone_number", "address", "p2pe"):
        vals = [r[f] for r in rows]
        nn = [v for v in vals if v is not None]
        want = (
            len(vals), len(vals) - len(nn), sum(v == "" for v in nn),
            sum(v != "" and all(c in WHITE_SPACE for c in v) for v in nn),
            sum(any(ord(c) > 127 for c in v) for v in nn), max((len(v) for v in nn), default=None), len(set(nn)),
        )
        g = got[f]
        assert (g.rows, g.nulls, g.empties, g.blanks, g.non_ascii, g.max_length, g.distinct_values) == want, f


def test_review_queue_is_ordered_and_unreviewed(spark, sf01):
    out = catalog.review_priority_ranking(spark, sf01).collect()
    reviewed = {
        (min(r.tid1, r.tid2), max(r.tid1, r.tid2)) for r in read_table(spark, sf01, "pair_reviews").collect()
    }
    assert [r["rank"] for r in out] == list(range(1, len(out) + 1))
    assert all(0.0 <= r.probability <= 1.0 for r in out)
    assert all(a.uncertainty >= b.uncertainty for a, b in zip(out, out[1:]))
    assert not any((r.tid_a, r.tid_b) in reviewed for r in out)
    assert all(r.tid_a < r.tid_b for r in out)


def test_near_duplicates_are_unlinked_unclustered_and_agree(spark, sf01):
    edges, membership = read_inputs(spark, sf01, "edges", "membership")
    linked = {
        (min(r.tid1, r.tid2), max(r.tid1, r.tid2)) for r in edges.collect() if r.tid1 is not None and r.tid2 is not None
    }
    clusters_of = defaultdict(set)
    for r in membership.where(F.col("cluster_id").isNotNull()).collect():
        clusters_of[r.source_system_id].add(r.cluster_id)
    rows = catalog.near_duplicate_profiles(spark, sf01).collect()
    equal_to = defaultdict(list)
    for r in rows:
        if r.unmerged is None:
            equal_to[r.tid_a].append(r.tid_b)
    out = [r for r in rows if r.unmerged is not None]
    assert out
    others = ("Email Matching", "P2PE Matching", "Phone Matching", "Address Matching")
    for r in out:
        assert r.tid_a <= r.tid_b
        ends = [(a, b) for a in (r.tid_a, *equal_to[r.tid_a]) for b in (r.tid_b, *equal_to[r.tid_b])]
        pairs = {(min(p), max(p)) for p in ends if p[0] != p[1]}
        assert r.unmerged == sum(p not in linked and not (clusters_of[p[0]] & clusters_of[p[1]]) for p in pairs) > 0
        lines = r.explanation.split("\n")
        assert lines[0] == "Name Matching" and any(x in lines for x in others)
        assert set(r.blocks) <= {"p2pe", "phone", "email"} and r.blocks
