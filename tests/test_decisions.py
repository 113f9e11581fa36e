"""Evidence at the time of a decision, repaired clusters, golden records and match probabilities against brute force."""

import datetime as dt
from collections import Counter, defaultdict
from itertools import product

from pyspark.sql import functions as F

from linklens.functions import fuzzy
from linklens.functions.rules import agreeing_fields
from linklens.operators import graph
from linklens.operators.evidence import last_change_before, link_evidence
from linklens.operators.golden import golden_records
from linklens.operators.unsupervised import fit_patterns, match_probabilities
from linklens.plans import catalog
from linklens.sources.tables import PROFILE_ATTRIBUTES, read_inputs


def values_at(changes, profiles, record, time):
    """The profiles of a record at a time, found by looking at all its changes."""
    events = sorted({(e.changed_at, e.change_id): e for e in changes[record]}.items())
    before = [e for (at, _), e in events if at <= time]
    if not before:
        return profiles[record] or [(None,) * 5]
    return [(None,) * 5 if before[-1].op == "D" else tuple(before[-1][c] for c in PROFILE_ATTRIBUTES)]


def by_record(rows, value=lambda r: r):
    out = defaultdict(list)
    for r in rows:
        out[r.source_system_id].append(value(r))
    return out


def test_evidence_equals_looking_up_every_end(spark, odd):
    from linklens.operators.explain import judge_pairs

    log, profiles, changes = read_inputs(spark, odd, "link_log", "profiles", "profile_changes")
    # made up: some decisions fall on the very moment of a change
    moments = changes.select("source_system_id", "changed_at").distinct().limit(200)
    log = log.join(moments.withColumnRenamed("source_system_id", "tid1"), "tid1", "left").withColumn("logged_at", F.coalesce("changed_at", "logged_at"))
    log = log.dropDuplicates(["log_id"]).drop("changed_at")
    log = spark.createDataFrame(log.collect(), log.schema)
    history = by_record(changes.collect())
    base = by_record(profiles.collect(), lambda r: tuple(r[c] for c in PROFILE_ATTRIBUTES))
    pairs = [
        (r.log_id, r.logged_at, r.action, r.rule, r.tid1, r.tid2, *a, *b)
        for r in log.collect() for a, b in product(values_at(history, base, r.tid1, r.logged_at), values_at(history, base, r.tid2, r.logged_at))
    ]
    names = [f"{c}{i} string" for i in (1, 2) for c in ("name", "email", "phone", "address", "p2pe")]
    pairs = spark.createDataFrame(pairs, "log_id long, logged_at timestamp, action string, rule string, tid1 string, tid2 string, " + ", ".join(names))
    got = link_evidence(log, profiles, changes)
    assert Counter(map(tuple, got.collect())) == Counter(map(tuple, judge_pairs(pairs).select(got.columns).collect()))


def test_last_change_with_equal_times_and_quiet_days(spark):
    day = lambda n, hour=0: dt.datetime(2026, 3, n, hour)
    # made-up changes: two at one moment, one days before the question, one after it
    events = [(3, "r", "U", day(1), "b"), (2, "r", "U", day(1), "a"), (9, "r", "D", day(5, 12), None), (9, "r", "D", day(5, 12), None), (1, "s", "I", day(9), "x")]
    events = spark.createDataFrame([(*e, None, None, None, None) for e in events], "change_id long, source_system_id string, op string, changed_at timestamp, "
                                   + ", ".join(f"{c} string" for c in PROFILE_ATTRIBUTES))
    times = [("r", day(1), "b"), ("r", day(4), "b"), ("r", day(5, 11), "b"), ("r", day(5, 12), "D"), ("r", day(20), "D"), ("s", day(8), None), ("t", day(8), None)]
    asked = spark.createDataFrame([(r, t, i) for i, (r, t, _) in enumerate(times)], "source_system_id string, at timestamp, n int")
    got = {r.n: r.state and (r.state["name"] or r.state.op) for r in last_change_before(asked, events).collect()}
    assert got == {i: want for i, (*_, want) in enumerate(times)}


def test_repaired_clusters_equal_brute_force(spark, odd):
    profiles, edges, membership = read_inputs(spark, odd, "profiles", "edges", "membership")
    links = [(r.tid1, r.tid2) for r in catalog.explain_pairs(spark, odd).where(agreeing_fields(F.col("explanation")) >= 2).collect() if r.tid1 and r.tid2]
    ids = {r.source_system_id for t in (profiles, membership) for r in t.collect()} | {x for r in edges.collect() for x in r if x is not None}
    check_repair(catalog.cluster_repair(spark, odd).collect(), ids, links, [tuple(r) for r in membership.collect()])


def check_repair(got, ids, links, members):
    part = {i: i for i in ids if i is not None}

    def find(x):
        while part[x] != x:
            x = part[x]
        return x

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        part[b] = a
    sizes = Counter(find(i) for i in part)
    shared = Counter((find(r), c) for r, c in set(members) if c is not None)
    of_part, of_cluster = {}, {}
    for (p, c), n in sorted(shared.items(), key=lambda x: (-x[1], x[0][1])):
        of_part.setdefault(p, c)
    for (p, c), n in sorted(shared.items(), key=lambda x: (-x[1], x[0][0])):
        of_cluster.setdefault(c, p)
    kept = {p: c for p, c in of_part.items() if of_cluster[c] == p}
    assert {tuple(r) for r in got} == {(i, find(i), sizes[find(i)], kept.get(find(i))) for i in part} and len(got) == len(part)
    assert len(set(kept.values())) == len(kept)


def test_repair_with_ties(spark):
    # made up: both components hold half of both clusters
    ids, links = list("abcdefgh"), [("a", "b"), ("b", "c"), ("c", "d"), ("f", "e"), ("g", "f"), ("h", "g")]
    members = [("a", -1), ("b", -1), ("c", -2), ("d", -2), ("e", -1), ("f", -1), ("g", -2), ("h", -2), ("a", -1), ("h", None)]
    got = graph.repaired_clusters(
        spark.createDataFrame([(i,) for i in ids], "source_system_id string"), spark.createDataFrame(links, "tid1 string, tid2 string"),
        spark.createDataFrame(members, "source_system_id string, cluster_id long"),
    ).collect()
    check_repair(got, ids, links, members)


def voted(rows, form):
    """The winning value of (member, value) rows."""
    rows = {(m, v) for m, v in rows if v is not None and v.strip()}
    groups = defaultdict(set)
    for m, v in rows:
        groups[form(v)].add(m)
    carriers = Counter(v for _, v in rows)
    shown = {g: min((-n, v) for v, n in carriers.items() if form(v) == g)[1] for g in groups}
    return min(((-len(members), shown[g]) for g, members in groups.items()), default=(0, None))[1]


def test_golden_records_equal_counting_votes(spark, odd):
    # made up: equal votes, blanks, two spellings of one name, a member without a profile
    columns = "source_system_id string, " + ", ".join(f"{c} string" for c in PROFILE_ATTRIBUTES)
    few = [("a", "Li, Mo", "x@a", "1", " ", "t2"), ("b", "mo LI", "x@b", "+11", None, "t1"), ("c", "mo LI", "", "(2)", "Y", None), ("c", "---", "Z", "2", "y!", "")]
    small = spark.createDataFrame(few, columns), spark.createDataFrame([(m, -9) for m in "abcd"] + [("e", None), ("f", -8)], "source_system_id string, cluster_id long")
    words = lambda v: tuple(sorted(set(fuzzy._token_process(v).split())))
    normal = {r.phone_number: r.phone_norm for r in catalog.phone_normalization(spark, odd).collect()} | {"1": "11", "+11": "11", "(2)": "12", "2": "12"}
    forms = [words, lambda v: v.split("@")[0], normal.get, words, str]
    for profiles, membership in (small, read_inputs(spark, odd, "profiles", "membership")):
        base = by_record(profiles.collect())
        members = defaultdict(set)
        for r in membership.where("cluster_id IS NOT NULL").collect():
            members[r.cluster_id].add(r.source_system_id)
        want = {
            (c, len(of), *(voted([(m, p[f]) for m in of for p in base[m]], form) for f, form in zip(PROFILE_ATTRIBUTES, forms))) for c, of in members.items()
        }
        got = golden_records(membership, profiles).collect()
        assert len(got) == len(want) and {tuple(r) for r in got} == want


def test_probabilities_equal_a_plain_loop_over_rows(spark, odd):
    explained = catalog.explain_pairs(spark, odd).select("tid1", "tid2", "explanation")
    rows = [tuple(r.explanation.split("\n")) for r in explained.collect()]
    labels = [("Name Matching", "Name Do Not Match"), ("Email Matching", "Email Do Not Match"), ("P2PE Matching", "P2PE Not Matching"),
              ("Phone Matching", "Phone Do Not Match"), ("Address Matching", "Address Do Not Match", "Address Not Provided")]
    m = [dict(zip(x, (0.9, 0.1) if len(x) == 2 else (0.8, 0.1, 0.1))) for x in labels]
    u = [dict(zip(x, (0.1, 0.9) if len(x) == 2 else (0.1, 0.8, 0.1))) for x in labels]
    p = 0.5

    def weight(row):
        match, other = p, 1 - p
        for f, label in enumerate(row):
            match, other = match * m[f][label], other * u[f][label]
        return match / (match + other)

    for _ in range(20):
        w = [weight(r) for r in rows]
        p = sum(w) / len(w)
        for f, of in enumerate(labels):
            m[f] = {x: sum(a for a, r in zip(w, rows) if r[f] == x) / sum(w) for x in of}
            u[f] = {x: sum(1 - a for a, r in zip(w, rows) if r[f] == x) / (len(w) - sum(w)) for x in of}
    got = match_probabilities(explained, rounds=20).collect()
    assert len(got) == len(rows)
    assert all(abs(r.match_probability - weight(tuple(r.explanation.split("\n")))) < 1e-9 for r in got)
    assert match_probabilities(explained.limit(0)).count() == 0 and fit_patterns({}) == {}
