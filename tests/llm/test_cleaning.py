"""Quality counts, benchmark leaks, identifiers and page languages."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from linklens.llm.decontaminate import find_items, find_leaks, index_items, remove_leaks
from linklens.llm.identifiers import _luhn, identifiers, mask_identifiers, plain_identifiers
from linklens.llm.language import identify_pages, train_text_model
from linklens.llm.quality import NOISE, _core_spread, group_estimates, judge_quality


def test_quality_counts_and_verdicts(spark, odd, odd_documents):
    texts = {r.doc_id: r.text or "" for r in odd_documents.collect()}
    good = {r.doc_id for r in spark.read.parquet(f"{odd}/labels.parquet").where("quality = 1").collect()}
    for r in judge_quality(odd_documents).collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", texts[r.doc_id])
        windows = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
        repeated = {i + k for i in range(len(words) - 4) if windows[tuple(words[i : i + 5])] > 1 for k in range(5)}
        lines = [x for x in texts[r.doc_id].split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        want = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", texts[r.doc_id])), len(lines) - len(set(lines)), len(repeated))
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want
        assert r.base_failed == (len(words) < 10 or 100 * len(repeated) > 20 * len(words))
        assert r.kept or r.base_failed or r.doc_id not in good


def test_table_debris_is_an_outlier_among_prose(spark):
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdefghijklmnop") for _ in range(rng.randint(2, 8)))
    # made-up prose, and cells of tables whose borders were left in the text
    prose = [(i, " ".join(word() for _ in range(rng.randint(60, 400))).capitalize() + ".", "en", "web") for i in range(400)]
    debris = [(1000 + i, " ".join(word() + ("" if k % 3 else " |") for k in range(70 + 10 * i)), "en", "web") for i in range(20)]
    rows = judge_quality(spark.createDataFrame(prose + debris, "doc_id long, text string, lang string, source string")).collect()
    assert not any(r.base_failed for r in rows)
    assert {r.doc_id for r in rows if r.kept} == set(range(400))


def test_estimates_have_the_smallest_determinant(spark):
    # made-up clouds: stretched ones with a dense clump of junk far off, one without a source, and one group of equal rows
    rng = np.random.default_rng(3)
    mix = np.array([[1.0, 0, 0, 0], [0.9, 0.4, 0, 0], [0, 0.5, 1, 0], [-0.8, 0, 0.2, 0.5]])
    clouds = {}
    for source, junk in (("web", 0.2), ("news", 0.1), (None, 0.0)):
        x = rng.normal(size=(600, 4)) @ mix.T
        x[: int(600 * junk)] = rng.normal(size=(int(600 * junk), 4)) * 0.1 + [3, -3, 3, 3]
        clouds[source] = x
    clouds["same"] = np.ones((5, 4))
    rows = [("en", source, *map(float, x)) for source, cloud in clouds.items() for x in cloud]
    got = group_estimates(spark.createDataFrame(rows, "lang string, source string, x0 double, x1 double, x2 double, x3 double"))
    got = {r.source: r for r in got.where("level = 0").collect()}
    assert got.keys() == clouds.keys()

    def spread(core):
        return np.cov(core.T, bias=True) / _core_spread() + np.diag(np.square(NOISE))

    for source in ("web", "news", None):
        x, best = clouds[source], np.inf
        for _ in range(40):
            core = x[rng.choice(600, 6, replace=False)]
            for _ in range(40):
                away = x - core.mean(0)
                core = x[np.argsort(np.einsum("ij,jk,ik->i", away, np.linalg.inv(spread(core)), away))[:450]]
            best = min(best, np.linalg.slogdet(spread(core))[1] / 2)
        assert got[source].size < best + 0.03
    assert abs(got["web"].m0) < 0.2 and [got["same"][f"m{i}"] for i in range(4)] == [1.0] * 4


def test_edited_benchmark_items_are_found(spark):
    rng = random.Random(7)
    word = lambda: "".join(rng.choice("abcdefghij") for _ in range(6))
    items = [(i, " ".join(word() for _ in range(rng.randint(12, 50)))) for i in range(60)] + [(60, None), (61, "too short")]
    docs = []
    for i, text in items[:60]:
        words = text.upper().split()
        for _ in range(len(words) // 6):
            words[rng.randrange(len(words))] = word()
        docs.append((i, " ".join([*(word() for _ in range(40)), *words, *(word() for _ in range(40))])))
    docs += [(100 + i, " ".join(word() for _ in range(100))) for i in range(20)] + [(200, None), (201, "")]
    docs, items = spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in find_leaks(docs, items).collect()}
    assert found <= {(i, i) for i in range(60)} and len(found) >= 57
    assert {r.doc_id for r in remove_leaks(docs, items).collect()} >= {*range(100, 120), 200, 201}
    assert find_leaks(docs.limit(0), items).count() == 0 and find_leaks(docs, items.limit(0)).count() == 0


@pytest.mark.parametrize("size", [50, 200, 400])
def test_recall_does_not_fall_with_length(size):
    rng = random.Random(size)
    word = lambda: "".join(rng.choice("abcdefghij") for _ in range(6))
    # made-up items, and documents that hold them with every allowed edit
    items, docs = [], []
    for _ in range(60):
        words = [word() for _ in range(size)]
        items.append(" ".join(words))
        for at in rng.sample(range(size), size // 5):
            words[at] = word()
        docs.append(" ".join([word(), *words, word()]))
    found = find_items(pa.array(docs), index_items(list(range(60)), items))
    assert {k for k in found if k[0] != k[1]} == set() and len(found) >= 57


def test_short_items_match_exactly_in_blocks(spark, odd_rows):
    # made up: items of one to four words, one repeated, searched a few at a time
    items = [(1, "Copy of"), (2, "copy on"), (3, "eleven one"), (4, "a"), (5, "a"), (6, None), (7, ""), (8, "seven eight nine ten")]
    items = spark.createDataFrame(items, "item_id long, text string")
    want = {(3, 4), (3, 5), (4, 1), (5, 1), (4, 4), (4, 5), (5, 4), (5, 5), (6, 3), (7, 3), (6, 8), (7, 8)}
    for block in (3, 100):
        assert {(r.doc_id, r.item_id) for r in find_leaks(odd_rows, items, block=block).collect()} == want
        assert remove_leaks(odd_rows, items, min_words=2, block=block).count() == odd_rows.count() - 4
        assert remove_leaks(odd_rows, items, block=block).count() == odd_rows.count()


def base_rules(text):
    digits = lambda v: re.sub(r"\D", "", v)
    rules = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda v: all(int(p) <= 255 for p in v.split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda v: 16 <= len(digits(v)) <= 19 and _luhn(digits(v))),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda v: 8 <= len(digits(v)) <= 15),
    ]
    return [(kind, m.start(), m.end()) for kind, rule, holds in rules for m in re.finditer(rule, text) if holds(m[0])]


def test_plain_identifiers_equal_the_patterns():
    rng = random.Random(1)
    for _ in range(20_000):
        text = "".join(rng.choice("ab1234@@..+- ()9%") for _ in range(rng.randint(0, 60)))
        assert plain_identifiers(text) == base_rules(text)


# made-up addresses and numbers
@pytest.mark.parametrize("text, kind, part", [
    ("write to joe.b (at) mail [dot] example.com now", "email", "joe.b (at) mail [dot] example.com"),
    ("write to joe at mail dot example dot com", "email", "joe at mail dot example dot com"),
    ("jоe@exаmple.com", "email", "jоe@exаmple.com"),
    ("call plus one five five five, one two three four", "phone", "plus one five five five, one two three four"),
])
def test_disguised_identifiers_map_back_to_the_source(text, kind, part):
    assert [(k, text[a:b], d) for k, a, b, d in identifiers(text)] == [(kind, part, True)]


def test_mask_keeps_everything_else(spark, odd_rows):
    rows = spark.createDataFrame([(1, "a b@c.de f", "k"), (2, None, None)], "doc_id long, text string, spans string")
    assert [tuple(r) for r in mask_identifiers(rows).orderBy("doc_id").collect()] == [(1, "a [EMAIL] f", "k"), (2, None, None)]
    assert sorted(map(str, mask_identifiers(odd_rows).collect())) == sorted(map(str, odd_rows.collect()))


def test_page_languages_on_held_out_texts(spark, sf01, odd):
    docs = spark.read.parquet(f"{sf01}/documents.parquet")
    model = train_text_model(docs.where("doc_id % 2 = 0"))
    pages = docs.where("doc_id % 2 = 1").selectExpr("doc_id page_id", "'' url", "text html", "lang want")
    got = identify_pages(pages, model).join(pages, "page_id").selectExpr("avg(int(lang = want))").first()[0]
    assert got > 0.97
    odd_pages = spark.read.parquet(f"{odd}/pages.parquet")
    assert identify_pages(odd_pages, model).count() == odd_pages.count()
    assert identify_pages(odd_pages.where("url IS NULL"), model).count() == odd_pages.where("url IS NULL").count()


def test_markup_and_host_decide_where_the_text_does_not(spark, sf01, odd_rows):
    docs = spark.read.parquet(f"{sf01}/documents.parquet")
    model = train_text_model(docs)
    # made-up hosts: each holds pages in one language, with a declaration, and one page without readable text
    pages = docs.where("lang IS NOT NULL").selectExpr("doc_id page_id", "concat('http://www.', lang, '-site.test/', doc_id) url", "concat('<html lang=\"', lang, '\">', text) html", "lang want")
    for extra in (["concat('http://www.', lang, '-site.test/x') url", "'<p>1 2 3</p>' html"], ["'' url", "concat('<html lang=\"', lang, '\">1 2 3') html"]):
        silent = docs.where("lang IS NOT NULL").select("lang").distinct().selectExpr("-1 - length(lang) page_id", *extra, "lang want")
        got = identify_pages(pages.unionByName(silent), model).where("page_id < 0").select("lang").collect()
        assert sorted(r.lang for r in got) == sorted(r.want for r in silent.collect())
    nothing = identify_pages(pages.drop("want"), train_text_model(docs.limit(0)))
    assert nothing.count() == pages.count() and nothing.where("lang IS NOT NULL").count() == 0
