"""Reject documents whose text statistics are outliers for their language and source.

Every document gets a vector of four transformed statistics.  For each
(language, source) group, and for each language as a fallback for small groups,
the minimum-covariance-determinant estimate of centre and spread is searched by
concentration steps: take the three quarters of the documents nearest to the
current centre, re-estimate from them, and repeat until the determinant no longer
falls.  Of several starts the one with the smallest determinant wins.  Junk
therefore cannot pull the estimate towards itself.  Documents further from their
group's centre in Mahalanobis distance than all but one in 100,000 of a normal
cloud are rejected.  Short texts measure their own statistics inexactly, so the
squared distance of a text of n words counts n / (n + 40) times.

Everything is grouped aggregation over narrow rows, so a source that holds a large
share of all documents is summed up where its rows lie and never gathered.

NULL language or source forms a group of its own.  NULL and empty texts have no
words and fail the base rule.  Repeated rows are judged alike.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linklens.llm.tables import stored

SPACE = "\\x20\\x09-\\x0D"
WINDOW = 5
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20

FEATURES = ["word_length", "symbols", "capitals", "variety"]
# Standard deviations below these are measurement noise (many groups have, say, no symbols at all).
NOISE = [0.04, 0.05, 0.04, 0.04]
CORE = 0.75
# A step that lowers the logarithm of the determinant's root by no more than this ends a search.
SETTLED = 0.005
GROUP = ["level", "lang", "source"]
MIN_GROUP = 100
# A text this short measures its own statistics only half as exactly as a long one.
SHORT_WORDS = 40
# Share of the documents of a normal cloud that are near enough to its centre to be kept.
ORDINARY = 0.99999


def text_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the counts the rules need: words, characters, symbols, repeated lines and repeated word windows."""
    value = F.coalesce(F.col(text), F.lit(""))
    counted = docs.withColumn("_words", F.regexp_extract_all(value, F.lit(f"([^{SPACE}]+)"), F.lit(1)))
    lines = F.filter(F.split(value, "\n", -1), lambda x: x.rlike(f"[^{SPACE}]"))
    counted = (
        counted.withColumn("n_words", F.size("_words").cast("long"))
        .withColumn("_lines", lines)
        .withColumn("_codes", F.transform("_words", lambda w: F.xxhash64(w)))
        .withColumn("word_chars", F.length(F.regexp_replace(value, f"[{SPACE}]+", "")).cast("long"))
        .withColumn("n_symbols", F.regexp_count(value, F.lit("[#*$%&|<>]")).cast("long"))
        .withColumn("_capitals", F.regexp_count(value, F.lit("\\p{Lu}")).cast("long"))
        .withColumn("n_distinct_words", F.size(F.array_distinct("_codes")).cast("long"))
        .withColumn("n_dup_lines", (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"))
    )
    window = lambda i: F.xxhash64(*[F.get("_codes", i + k) for k in range(WINDOW)])
    windows = F.when(
        F.size("_codes") >= WINDOW, F.transform(F.sequence(F.lit(0), F.size("_codes") - WINDOW), window)
    ).otherwise(F.array().cast("array<long>"))
    counted = counted.withColumn("_windows", windows).withColumn(
        # sorted by fingerprint only where some window repeats
        "_sorted",
        F.when(
            F.size(F.array_distinct("_windows")) < F.size("_windows"),
            F.sort_array(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))),
        ),
    )
    twice = F.filter(
        "_sorted",
        lambda x, i: (x["h"] == F.get("_sorted", i + 1)["h"])
        | ((i > 0) & (x["h"] == F.get("_sorted", F.greatest(i - 1, F.lit(0)))["h"])),
    )
    counted = counted.withColumn("_at", F.sort_array(F.transform(twice, lambda x: x["i"])))
    covered = F.aggregate(
        F.transform("_at", lambda p, i: F.least(F.lit(WINDOW), F.coalesce(F.get("_at", i + 1) - p, F.lit(WINDOW)))),
        F.lit(0), lambda a, b: a + b,
    )
    return counted.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long"))


def _features() -> list[Column]:
    words, chars = F.greatest("n_words", F.lit(1)), F.greatest("word_chars", F.lit(1))
    return [
        F.log(chars / words),
        F.sqrt(F.col("n_symbols") / chars),
        F.sqrt(F.col("_capitals") / chars),
        # distinct words fall with length by a power; the exponent is the same for any length
        F.log(F.greatest("n_distinct_words", F.lit(1))) / F.log(words + 1),
    ]


def distance_quantile(share: float) -> float:
    """Squared distance within which a ``share`` of a normal cloud lies: the chi-square quantile for 4 degrees of freedom."""
    lo, hi = 0.0, 100.0
    for _ in range(80):
        mid = (lo + hi) / 2
        lo, hi = (mid, hi) if 1 - math.exp(-mid / 2) * (1 + mid / 2) < share else (lo, mid)
    return lo


def _core_spread() -> float:
    """How much smaller the variance of the nearest ``CORE`` share of a normal cloud is than the whole's (4 dimensions)."""
    limit = distance_quantile(CORE)
    return (1 - math.exp(-limit / 2) * (1 + limit / 2 + limit * limit / 8)) / CORE


def _estimate(rows: DataFrame, scale: float, keys: list[str] = GROUP) -> DataFrame:
    """Centre ``m0..`` and lower Cholesky factor ``l00..`` of the covariance, per group."""
    d = range(len(FEATURES))
    sums = [F.avg(f"x{i}").alias(f"m{i}") for i in d]
    sums += [F.covar_pop(f"x{i}", f"x{j}").alias(f"c{i}{j}") for i in d for j in d if j <= i]
    out = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), *sums)
    for i in d:
        for j in range(i + 1):
            cov = F.col(f"c{i}{j}") / scale + (NOISE[i] ** 2 if i == j else 0.0)
            for k in range(j):
                cov = cov - F.col(f"l{i}{k}") * F.col(f"l{j}{k}")
            out = out.withColumn(f"l{i}{j}", F.sqrt(F.greatest(cov, F.lit(NOISE[i] ** 2 / 4))) if i == j else cov / F.col(f"l{j}{j}"))
    return out.drop(*[f"c{i}{j}" for i in d for j in d if j <= i])


def _distance() -> Column:
    """Squared Mahalanobis distance of ``x0..`` by forward substitution."""
    z: list[Column] = []
    for i in range(len(FEATURES)):
        rest = F.col(f"x{i}") - F.col(f"m{i}")
        for k in range(i):
            rest = rest - F.col(f"l{i}{k}") * z[k]
        z.append(rest / F.col(f"l{i}{i}"))
    return sum((x * x for x in z[1:]), z[0] * z[0])


def _same_group(estimates: DataFrame, rows: DataFrame) -> DataFrame:
    e = estimates.select(*[F.col(c).alias(f"_{c}") if c in ("level", "lang", "source", "n") else F.col(c) for c in estimates.columns])
    on = rows["level"].eqNullSafe(F.col("_level")) & rows["lang"].eqNullSafe(F.col("_lang")) & rows["source"].eqNullSafe(F.col("_source"))
    return rows.join(e, on)


def _first_guesses(rows: DataFrame) -> DataFrame:
    """Three estimates per group to start from, told apart by ``start``, each over all of its rows.

    They are the quartiles of each statistic alone; the plain mean and covariance; and those of the rows' directions from the
    median, in which a far row weighs no more than a near one.
    """
    d = range(len(FEATURES))
    quartiles = rows.groupBy(*GROUP).agg(
        F.count(F.lit(1)).alias("n"), *[F.percentile_approx(f"x{i}", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)), F.lit(1000)).alias(f"q{i}") for i in d]
    )
    alone = quartiles.select(
        *GROUP, "n", *[F.col(f"q{i}")[1].alias(f"m{i}") for i in d],
        *[
            (F.greatest((F.col(f"q{i}")[2] - F.col(f"q{i}")[0]) / 1.349, F.lit(NOISE[i])) if i == j else F.lit(0.0)).alias(f"l{i}{j}")
            for i in d for j in range(i + 1)
        ],
    )
    alone = stored(alone, "estimates")
    nearer = F.greatest(F.sqrt(_distance()), F.lit(1e-9))
    directions = _same_group(alone, rows).select(*GROUP, *[(F.col(f"m{i}") + (F.col(f"x{i}") - F.col(f"m{i}")) / nearer).alias(f"x{i}") for i in d])
    guesses = [alone, _estimate(rows, 1.0), _estimate(directions, 1 / len(FEATURES))]
    out = guesses[0].withColumn("start", F.lit(0))
    for i, guess in enumerate(guesses[1:], 1):
        out = out.unionByName(guess.withColumn("start", F.lit(i)))
    return out


def group_estimates(vectors: DataFrame) -> DataFrame:
    """Robust centre and spread for every (language, source) and every language.

    Each start of a group takes concentration steps until one no longer lowers the determinant of the covariance; the start
    that ends at the smallest determinant gives the estimate.  ``size`` is the logarithm of that determinant's root.
    """
    levels = F.explode(F.array(F.lit(0), F.lit(1))).alias("level")
    rows = vectors.select("*", levels).withColumn("source", F.when(F.col("level") == 0, F.col("source")))
    d, scale, search = range(len(FEATURES)), _core_spread(), [*GROUP, "start"]
    size = sum((F.log(f"l{i}{i}") for i in d[1:]), F.log("l00"))
    found = stored(_first_guesses(rows).withColumns({"size": F.lit(math.inf), "moving": F.lit(True)}), "estimates")
    numbers = [c for c in found.columns if c not in search]
    while not found.where("moving").isEmpty():
        near = _same_group(found.where("moving").drop("size", "moving"), rows).withColumn("dist", _distance())
        near = near.select(*search, "dist", *[f"x{i}" for i in d])
        limits = near.groupBy(*search).agg(F.percentile_approx("dist", F.lit(CORE), F.lit(10000)).alias("limit"))
        limits = stored(limits, "limits").select(*[F.col(k).alias(f"k_{k}") for k in search], "limit")
        same = F.lit(True)
        for k in search:
            same = same & F.col(k).eqNullSafe(F.col(f"k_{k}"))
        core = near.join(limits, same).where(F.col("dist") <= F.col("limit"))
        moved = _estimate(core, scale, search).withColumns({"size": size, "moving": F.lit(True)})
        both = found.withColumns({"moving": F.lit(False), "rank": F.col("size")}).unionByName(moved.withColumn("rank", F.col("size") + SETTLED))
        found = stored(both.groupBy(*search).agg(F.min_by(F.struct(*numbers), "rank").alias("best")).select(*search, "best.*"), "estimates")
    numbers.remove("moving")
    best = found.groupBy(*GROUP).agg(F.min_by(F.struct(*numbers), F.struct("size", "start")).alias("best"))
    return stored(best.select(*GROUP, "best.*"), "estimates")


def judge_quality(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", lang: str = "lang", source: str = "source") -> DataFrame:
    """One row per document: its counts, ``base_failed``, ``distance`` and the verdict ``kept``."""
    value = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), F.col(lang).alias("lang"), F.col(source).alias("source"))
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    vectors = text_statistics(value).select(
        "doc_id", "lang", "source", *counts, *[f.cast("double").alias(f"x{i}") for i, f in enumerate(_features())]
    )
    vectors = stored(vectors, "statistics").withColumn(
        "base_failed", (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    )
    estimates = group_estimates(vectors.where(~F.col("base_failed")).select("lang", "source", *[f"x{i}" for i in range(len(FEATURES))]))
    own = estimates.where((F.col("level") == 0) & (F.col("n") >= MIN_GROUP * CORE)).withColumn("use", F.lit(0))
    broad = estimates.where(F.col("level") == 1)
    numbers = [c for c in estimates.columns if c[0] in "ml" and c[1:].isdigit()]
    own = own.select(F.col("lang").alias("o_lang"), F.col("source").alias("o_source"), F.struct(*numbers).alias("own"))
    broad = broad.select(F.col("lang").alias("b_lang"), F.struct(*numbers).alias("broad"))
    joined = vectors.join(
        own, F.col("lang").eqNullSafe(F.col("o_lang")) & F.col("source").eqNullSafe(F.col("o_source")), "left"
    ).join(broad, F.col("lang").eqNullSafe(F.col("b_lang")), "left")
    judged = joined.withColumn("e", F.coalesce("own", "broad")).select(*vectors.columns, "e.*")
    trust = F.col("n_words") / (F.col("n_words") + SHORT_WORDS)
    judged = judged.withColumn("distance", _distance() * trust)
    kept = ~F.col("base_failed") & F.coalesce(F.col("distance") <= distance_quantile(ORDINARY), F.lit(True))
    return judged.select("doc_id", *counts, "base_failed", kept.alias("kept"), "distance")
