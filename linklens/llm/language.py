"""Tell the language of web pages by weighing four kinds of evidence.

1. **Text**: likelihood of the visible text under each language's letter-triple frequencies,
   counted over all labelled documents.
2. **Markup**: what ``<html lang>`` declares.  How far a declaration can be trusted is
   learned: how often pages that declare X read like language Y.
3. **Address suffix** and 4. **host**: what the other pages of the same host read like, smoothed
   towards the host's parent domain, that towards the suffix, and that towards all pages.

All counts are grouped sums of per-page text probabilities.  A page's own share is taken out
before its host speaks for it.

Pages without text, markup or address are judged by the evidence that is left, in the end by the overall
shares.  Every page gives one row.  Repeated rows count as often as they occur.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linklens.llm.tables import stored

BINS = 1 << 16
# Neighbouring triples share letters: three of them tell as much as one.
OVERLAP = 3.0
# Text probabilities never count as fully certain, so other evidence can still speak.
LEAST = 1e-4
# How many pages the next broader level is worth.
SMOOTHING = {"host": 3.0, "domain": 5.0, "suffix": 10.0}


def _triples(text: str | None) -> np.ndarray:
    """Bins of the letter triples of a text, words padded by one space."""
    data = np.frombuffer(f" {text or ''} ".lower().encode(), np.uint8).astype(np.uint32)
    letters = (data >= 97) & (data <= 122) | (data >= 128)
    data = np.where(letters, data, 32)
    data = data[np.r_[True, (data[1:] != 32) | (data[:-1] != 32)]]
    return ((data[:-2] * 961 + data[1:-1] * 31 + data[2:]) * np.uint32(2654435761) >> np.uint32(16)) if len(data) > 2 else data[:0]


def train_text_model(labelled: DataFrame, text: str = "text", lang: str = "lang") -> tuple[list[str], np.ndarray]:
    """Languages and the log frequency of every triple bin in each; the table has a fixed size per language."""

    def count(batches):
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for value, label in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if label not in totals:
                    totals[label] = np.zeros(BINS, np.int64)
                totals[label] += np.bincount(_triples(value), minlength=BINS)
        for label, n in totals.items():
            bins = np.flatnonzero(n)
            yield pa.record_batch([pa.array([label] * len(bins), pa.string()), pa.array(bins, pa.int64()), pa.array(n[bins])], ["lang", "bin", "n"])

    rows = labelled.select(text, lang).where(F.col(text).isNotNull() & F.col(lang).isNotNull())
    counts = rows.mapInArrow(count, "lang string, bin long, n long").groupBy("lang", "bin").agg(F.sum("n").alias("n")).toArrow()
    names = sorted(set(counts["lang"].to_pylist()))
    table = np.full((len(names), BINS), 0.5)
    np.add.at(table, (np.array([names.index(x) for x in counts["lang"].to_pylist()], int), counts["bin"].to_numpy()), counts["n"].to_numpy())
    return names, np.log(table / table.sum(axis=1, keepdims=True)).astype(np.float32)


def text_probabilities(text: Column, model: tuple[list[str], np.ndarray]) -> Column:
    """Probability of each language of the model given the text alone."""
    names, table = model

    @F.arrow_udf("array<double>")
    def score(texts: pa.Array) -> pa.Array:
        out = []
        for value in texts.to_pylist():
            logs = table[:, _triples(value)].sum(axis=1, dtype=np.float64) / OVERLAP
            p = np.exp(logs - logs.max())
            p = p / p.sum() + LEAST
            out.append(p / p.sum())
        return pa.array(out, pa.list_(pa.float64()))

    return score(text)


def visible_text(html: Column) -> Column:
    """Page text without scripts, styles, comments, tags and character references."""
    hidden = r"(?is)<script\b.*?</script\s*>|<style\b.*?</style\s*>|<!--.*?-->|<[^>]*>|&#?\w{1,31};"
    return F.regexp_replace(html, hidden, " ")


def _sums(rows: DataFrame, keys: list[str], n: int, name: str) -> DataFrame:
    sums = rows.groupBy(*keys).agg(*[F.sum(F.col("p")[i]).alias(f"s{i}") for i in range(n)])
    return sums.select(*[F.col(k).alias(f"_{k}") for k in keys], F.array(*[f"s{i}" for i in range(n)]).alias(name))


def _attach(rows: DataFrame, sums: DataFrame, keys: list[str]) -> DataFrame:
    on = F.lit(True)
    for k in keys:
        on = on & F.col(k).eqNullSafe(F.col(f"_{k}"))
    return rows.join(sums, on).drop(*[f"_{k}" for k in keys])


def identify_pages(pages: DataFrame, model: tuple[list[str], np.ndarray], page_id: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """``(page_id, host, declared, text_lang, lang, probability)``, one row per page.

    Without any labelled text there is no language to choose from: the last three are NULL.
    """
    names, n = model[0], len(model[0])
    address = F.lower(F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))
    declared = F.lower(F.regexp_extract(F.coalesce(F.col(html), F.lit("")), r"""(?i)<html\b[^>]*?\slang\s*=\s*["']?([A-Za-z]{2,3})""", 1))
    if not names:
        unknown = [F.lit(None).cast(t).alias(c) for c, t in (("text_lang", "string"), ("lang", "string"), ("probability", "double"))]
        return pages.select(F.col(page_id).alias("page_id"), address.alias("host"), declared.alias("declared"), *unknown)
    rows = pages.select(
        F.col(page_id).alias("page_id"), address.alias("host"), declared.alias("declared"),
        text_probabilities(visible_text(F.col(html)), model).alias("p"),
    )
    rows = stored(
        rows.withColumn("suffix", F.substring_index("host", ".", -1)).withColumn("domain", F.substring_index("host", ".", -2)), "page-texts"
    )
    overall = rows.agg(*[F.avg(F.col("p")[i]).alias(str(i)) for i in range(n)]).first()
    shares = [F.lit(x if x else 1.0 / n) for x in overall]
    levels = {"suffix": ["suffix"], "domain": ["domain"], "host": ["host"]}
    joined = _attach(rows, _sums(rows, ["declared"], n, "by_declared"), ["declared"])
    for name, keys in levels.items():
        joined = _attach(joined, _sums(rows, keys, n, f"by_{name}"), keys)
    prior = shares
    for name in levels:  # from broad to narrow, without the page itself
        others = [F.greatest(F.col(f"by_{name}")[i] - F.col("p")[i], F.lit(0.0)) for i in range(n)]
        total = sum(others[1:], others[0])
        joined = joined.withColumn(f"prior_{name}", F.array(*[(others[i] + prior[i] * SMOOTHING[name]) / (total + SMOOTHING[name]) for i in range(n)]))
        prior = [F.col(f"prior_{name}")[i] for i in range(n)]
    # likelihood of this declaration in each language, up to a factor that all languages share
    said = [F.when(F.col("declared") == "", 1.0).otherwise((F.greatest(F.col("by_declared")[i] - F.col("p")[i], F.lit(0.0)) + shares[i]) / shares[i]) for i in range(n)]
    weights = F.array(*[F.col("p")[i] * prior[i] * said[i] for i in range(n)])
    joined = joined.withColumn("w", weights).withColumn("total", F.aggregate("w", F.lit(0.0), lambda a, b: a + b))
    labels = F.array(*[F.lit(x) for x in names])
    best = lambda column: labels[(F.array_position(column, F.array_max(column)) - 1).cast("int")]
    return joined.select(
        "page_id", "host", "declared", best(F.col("p")).alias("text_lang"), best(F.col("w")).alias("lang"),
        (F.array_max("w") / F.col("total")).alias("probability"),
    )
