"""Quality votes, lexical search and the filter audit against held-out labels and brute force."""

import math
import re
import zlib
from collections import Counter, defaultdict
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from linklens.llm import filter_audit, lexical_search, quality_votes, queries


def test_quality_scores_on_held_out_documents(spark, sf01):
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{sf01}/labels.parquet").collect()}
    rows = queries.quality_scores(spark, sf01).collect()
    assert len(rows) == spark.read.parquet(f"{sf01}/documents.parquet").count()
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 4 == 2) and 0 <= r.score <= 1 and r.predicted == (r.score >= 0.7) for r in rows)
    held = [(r.score, labels[r.doc_id]) for r in rows if r.held_out and labels.get(r.doc_id) is not None]
    good, bad = [s for s, q in held if q == 1], [s for s, q in held if q == 0]
    assert sum((g > b) + (g == b) / 2 for g in good for b in bad) / len(good) / len(bad) > 0.95
    assert sum(s >= 0.7 for s in good) / len(good) > 0.9


def test_quality_scores_of_odd_texts(spark, odd_rows):
    labels = odd_rows.select("doc_id", (F.col("doc_id") % 2).alias("label"), "keys")
    for known in (labels, labels.unionByName(labels), labels.limit(0)):
        model = quality_votes.fit(odd_rows, known)
        scores = {r.doc_id: r.s for r in odd_rows.select("doc_id", quality_votes.quality_score(F.col("text"), model).alias("s")).collect()}
        assert len(scores) == odd_rows.count() and scores[0] == scores[1] == 0.5
        assert all(0 <= s <= 1 for s in scores.values())


def ranking(docs, items):
    """All documents scored one by one."""
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    counts = [(d, Counter(split(t))) for d, t in docs]
    counts = [(d, c) for d, c in counts if c]
    n, total = len(counts), sum(sum(c.values()) for _, c in counts)
    df = Counter(t for _, c in counts for t in c)
    weight = lambda t: math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1)))
    out = []
    for item, text in items:
        scores = []
        for d, c in counts:
            m = 10 + 90 * sum(c.values()) * n // total
            score = sum(weight(t) * (1_000_000_000 * c[t] // (1000 * c[t] + 8 * m)) for t in set(split(text)) if t in c)
            if score > 0:
                scores.append((-score, d is None, d))
        out += [(item, rank, d, -s) for rank, (s, _, d) in enumerate(sorted(scores, key=lambda x: (x[0], x[1], x[2] or 0))[:10], 1)]
    return Counter(out)


@pytest.mark.parametrize("block_terms", [lexical_search.BLOCK_TERMS, 300])
def test_search_equals_scoring_everything(spark, sf001, odd_documents, odd_rows, block_terms):
    items = spark.read.parquet(f"{sf001}/benchmark.parquet").select("item_id", "text")
    # made up: missing, empty, repeated and unmatched queries
    more = spark.createDataFrame([(None, "text a COPY"), (5, None), (5, "..."), (7, "zzzzqq"), (8, "of a text"), (8, "of a text")], "item_id long, text string")
    items = items.limit(20).unionByName(more)
    for docs in (odd_documents, odd_rows):
        got = lexical_search.rank_documents(docs, items, block_terms=block_terms).collect()
        assert Counter(map(tuple, got)) == ranking([(r.doc_id, r.text) for r in docs.collect()], [tuple(r) for r in items.collect()])
    assert lexical_search.rank_documents(odd_rows.limit(0), items).count() == 0
    assert lexical_search.rank_documents(odd_rows, items.limit(0)).count() == 0


def test_search_skips_most_pairs():
    # made-up documents and items: each item shares its rare terms with one group of documents
    items = [{i: 5000, 900: 10} for i in range(64)]
    state = lexical_search.Search(lexical_search.ItemTree(items), 901)
    docs = [(d, lexical_search.np.array([d % 64, 900]), lexical_search.np.array([90_000, 1000])) for d in range(6400)]
    for first in range(0, 6400, 640):
        state.add(sorted(docs[first : first + 640], key=lambda d: int(d[1][0])))
    assert state.scored < 6400 * 64 / 10
    assert {i: sorted(d for j, d, _ in state.results() if j == i) for i in range(64)} == {i: [i + 64 * k for k in range(10)] for i in range(64)}


def report(docs, labels):
    """Every filter order applied step by step."""
    first = {}
    for d, t, _ in docs:
        if d is not None:
            first[t or ""] = min(d, first.get(t or "", d))
    by_part = defaultdict(list)
    for d, t, source in docs:
        t = t or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", t)
        fails = {
            "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words), "C": 100 * len(re.findall("[A-Z]", t)) > 2 * len(t),
            "D": bool(re.search(r"[#$%&*|]", t)), "E": d is not None and first[t] < d,
        }
        by_part[source or ""].append(({f for f in fails if fails[f]}, *labels.get(d, (0, 0))))
    out = {}
    for part, rows in by_part.items():
        removals = Counter()
        for order in permutations("ABCDE"):
            left = rows
            for step, f in enumerate(order, 1):
                gone = [r for r in left if f in r[0]]
                left = [r for r in left if f not in r[0]]
                removals[f] += len(gone)
                out[part, "".join(order), step] = [
                    len(left), len(gone), sum(f in r[0] for r in rows) - len(gone), sum(r[0] == {f} for r in rows),
                    sum(r[1] == 1 for r in gone), sum(r[2] == 1 for r in gone),
                ]
        for (p, order, step), row in out.items():
            if p == part:
                row.append(removals[order[step - 1]])
    return {k: tuple(v) for k, v in out.items()}


def test_filter_audit_equals_applying_every_order(spark, odd, odd_documents, odd_rows):
    labels = spark.read.parquet(f"{odd}/labels.parquet")
    known = {r.doc_id: (r.quality, r.toxic) for r in labels.collect()}
    for docs in (odd_documents, odd_rows):
        rows = [(r.doc_id, r.text, r.source) for r in docs.collect()]
        got = filter_audit.audit_filters(filter_audit.filter_masks(docs.repartition(3)), labels).collect()
        assert {tuple(r)[:3]: tuple(r)[3:] for r in got} == report(rows, known)
    assert filter_audit.audit_filters(filter_audit.filter_masks(odd_rows.limit(0)), labels).count() == 0


def test_crowded_prefixes_are_told_apart(spark):
    # made-up texts: a long common header, then copies in both orders of id
    texts = [(i, "licensed to everyone " * 300 + str(i % 40)) for i in range(400)] + [(1000 - i, "x" * i) for i in range(40)] + [(2000, "x" * 7)]
    docs = spark.createDataFrame(texts, "doc_id long, text string").withColumn("source", F.lit(None).cast("string")).repartition(4)
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0]
    assert filter_audit.with_cells(docs, 8, total).select("cell").distinct().count() > 40
    got = {r.doc_id for r in filter_audit.filter_masks(docs).collect() if r.mask & filter_audit.REPEATED}
    assert got == {*range(40, 400), 2000}


def test_trie_finds_the_first_of_equal_texts():
    trie = filter_audit.RadixTrie()
    texts = [b"abc", b"", b"abd", b"ab", b"abc", b"", b"abcdef", b"ab", b"abc"]
    repeats = [x for key, t in zip([5, 3, 4, 9, 2, 8, 1, 7, 2], texts) for x in trie.insert(t, key, t)]
    assert sorted(repeats) == [(5, b"abc"), (8, b""), (9, b"ab")]
    assert sorted(trie.firsts()) == [(1, b"abcdef"), (2, b"abc"), (2, b"abc"), (3, b""), (4, b"abd"), (7, b"ab")]
