"""Placement of new records against comparing every new record with every clustered one."""

import re
from collections import defaultdict

from pyspark.sql import functions as F

from linklens.functions.normalize import normalize_phone
from linklens.operators.placement import compared_values
from linklens.plans import catalog
from linklens.sources.tables import read_table


def compared(row, phone_norm):
    """The values on which two profile rows may agree, None where they never do."""
    name = re.sub(r"[\x80-\xff]", "", row.name or "")
    values = [
        frozenset(re.sub(r"\W", " ", name).lower().split()), (row.email_id or "").split("@")[0],
        "" if phone_norm == "1" else phone_norm, row.p2pe,
    ]
    raw = [row.name, row.email_id, row.phone_number, row.p2pe]
    return [v if v and r and r.strip() else None for v, r in zip(values, raw)]


def place_by_pairs(profiles, norms, membership):
    clusters = defaultdict(set)
    for r in membership:
        if r.cluster_id is not None:
            clusters[r.source_system_id].add(r.cluster_id)
    rows = [(r.source_system_id, compared(r, norms.get(r.phone_number))) for r in profiles]
    known = [(clusters[i], v) for i, v in rows if i in clusters]
    best = {}
    for i, new in rows:
        if i in clusters:
            continue
        count, where = best.get(i, (0, set()))
        for of, old in known:
            agreed = sum(a is not None and a == b for a, b in zip(new, old))
            if agreed > count:
                count, where = agreed, set(of)
            elif agreed == count:
                where = where | of
        best[i] = count, where
    return {
        i: ("none", n, None) if n < 2 else ("placed", n, *where) if len(where) == 1 else ("ambiguous", n, None) for i, (n, where) in best.items()
    }


def test_placement_equals_comparing_all_pairs(spark, sf001, odd):
    for base in (sf001, odd):
        merged = catalog.profile_change_merge(spark, base)
        norms = {r[0]: r[1] for r in merged.select("phone_number", normalize_phone(F.col("phone_number"))).distinct().collect()}
        want = place_by_pairs(merged.collect(), norms, read_table(spark, base, "membership").collect())
        got = {r.source_system_id: (r.status, r.agreed_fields, r.cluster_id) for r in catalog.new_record_placement(spark, base).collect()}
        assert got == want and want


def test_compared_values_are_plain_columns(spark):
    # made-up profiles
    rows = [("a", "LEE,  Ann", "ann@x", "(2)", "t"), ("b", " -", "@x", "--", "")]
    profiles = spark.createDataFrame(rows, "source_system_id string, name string, email_id string, phone_number string, p2pe string")
    got = [tuple(r) for r in compared_values(profiles).orderBy("source_system_id").collect()]
    assert got == [("a", "ann lee", "ann", "12", "t"), ("b", None, None, None, None)]
