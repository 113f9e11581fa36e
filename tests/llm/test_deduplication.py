"""Repeated passages, repeated bytes and near-duplicates against brute force."""

import random
import re
from collections import Counter

import numpy as np

from linklens.llm import chunked, near_duplicates
from linklens.llm.near_duplicates import near_duplicate_classes
from linklens.llm.passages import remove_repeated_passages
from linklens.llm.suffixes import COVER, PERIOD, remove_repeated_bytes


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def brute_passages(rows, window):
    seen, out = set(), {}
    for doc, text in sorted(rows, key=lambda r: r[0]):
        words, gone = words_of(text), set()
        for k in range(len(words) - window + 1):
            part = tuple(words[k : k + window])
            if part in seen:
                gone.update(range(k, k + window))
            seen.add(part)
        out[doc] = (len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone))
    return out


def brute_bytes(rows, length):
    first, out = {}, {}
    for doc, text in sorted(rows, key=lambda r: r[0]):
        data = (text or "").encode()
        for k in range(len(data) - length + 1):
            first.setdefault(data[k : k + length], doc)
    for doc, text in rows:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for k in range(len(data) - length + 1):
            if first[data[k : k + length]] < doc:
                gone[k : k + length] = b"\x01" * length
        spans = len(re.findall(b"\x01+", bytes(gone)))
        out[doc] = (len(data), sum(gone), spans, bytes(b for b, g in zip(data, gone) if not g))
    return out


def brute_classes(rows, words, percent):
    sets, parent = {}, {}
    for doc, text in rows:
        w = words_of(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[doc] = {tuple(w[i : i + words]) for i in range(len(w) - words + 1)} if len(w) >= words else ({tuple(w)} if w else set())
        parent[doc] = doc

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    docs = sorted(sets)
    for i, a in enumerate(docs):
        for b in docs[:i]:
            both = len(sets[a] & sets[b])
            if both and 100 * both >= percent * (len(sets[a]) + len(sets[b]) - both):
                x, y = root(a), root(b)
                parent[max(x, y)] = min(x, y)
    return {doc: (len(sets[doc]), root(doc)) for doc in docs}


def test_passages(spark, monkeypatch):
    monkeypatch.setattr(chunked, "CHUNK_BYTES", 2000)
    rng = random.Random(3)
    rows = [(i, "".join(rng.choice(["a ", "b ", "c\n", "\xa0 ", "é  "]) for _ in range(rng.randint(0, 80)))) for i in range(200)]
    got = remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string"), window=6).collect()
    assert {r.doc_id: tuple(r)[1:] for r in got} == brute_passages(rows, 6)


def test_bytes(spark):
    assert {(a - b) % PERIOD for a in COVER for b in COVER} == set(range(PERIOD))
    rng = random.Random(4)
    rows = [(i, "".join(rng.choice(["abcabcab", "abc", "bcé", "0123456789"]) for _ in range(rng.randint(0, 30)))) for i in range(200)]
    got = remove_repeated_bytes(spark.createDataFrame(rows, "doc_id long, text string"), length=30, chunk_bytes=2000).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in got} == brute_bytes(rows, 30)


def test_texts_without_an_id_still_link_their_near_copies(spark):
    text = lambda start, name: " ".join(f"{name}{i}" for i in range(start, start + 100))
    # made up: one text has copies with and without an id, the other links two documents and has no id at all
    rows = [(None, text(0, "a")), (1, text(0, "a")), (2, text(4, "a")), (3, text(0, "b")), (None, text(8, "b")), (4, text(16, "b"))]
    got = near_duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in got if r.doc_id} == {1: 1, 2: 1, 3: 3, 4: 3}


def test_near_duplicates_with_frequent_shingles_and_large_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_DOCS", 40)
    monkeypatch.setattr(near_duplicates, "SKETCH_DOCS", 60)
    rng = random.Random(5)

    def near_copy():
        words = [f"w{i}" for i in range(60)]
        for _ in range(rng.randint(0, 4)):
            words[rng.randrange(60)] = f"x{rng.randrange(5000)}"
        return " ".join(words + [f"u{rng.randrange(9)}"] * rng.randint(0, 2))

    rows = [(i, near_copy()) for i in range(300)] + [(300, "Two words"), (301, "two WORDS"), (302, None), (303, "")]
    got = near_duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string"), words=3, percent=90, frequent=5).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == brute_classes(rows, 3, 90)


def test_sketches_rule_out_no_link():
    rng = np.random.default_rng(6)
    base = rng.integers(0, 1 << 63, 300, np.uint64)
    sets = [np.unique(np.r_[base[: 300 - int(k)], rng.integers(0, 1 << 63, int(k) // 2, np.uint64)]) for k in rng.integers(0, 120, 80)]
    sets += [np.unique(rng.integers(0, 1 << 63, int(n), np.uint64)) for n in rng.integers(1, 900, 80)]
    possible = near_duplicates.possible_parts(np.array([len(s) for s in sets]), [near_duplicates.sketch(s) for s in sets], 80)
    linked = near_duplicates.linked_parts(sets, 80)
    assert (possible[linked] == possible).all()
    assert len(np.unique(possible[80:])) == 80


def test_odd_rows_and_empty_tables(spark, odd_rows):
    for operator in (remove_repeated_passages, remove_repeated_bytes, near_duplicate_classes):
        got = operator(odd_rows).collect()
        assert Counter(r.doc_id for r in got) == Counter([*range(9), None])
        assert operator(odd_rows.limit(0)).count() == 0
