"""Human review labels: consolidation, agreement, calibration and a learned model.

Votes: a verdict trimmed of white space and lower-cased is a match vote when
it reads 'match', a no-match vote when it reads 'no_match', and no vote
otherwise.  A pair is unordered (``tid_a`` <= ``tid_b``); its label is the
majority of votes, NULL on a tie.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linklens.functions.rules import DEFAULT_RULES, FUZZY_RULES
from linklens.session import ensure_checkpoint_dir
from linklens.operators.explain import judge_pairs
from linklens.operators.pairs import enrich_pairs

FOLDS = 5
_EDGE_SPACE = r"^\p{IsWhite_Space}+|\p{IsWhite_Space}+$"


def vote(verdict: Column) -> Column:
    """1 for a match vote, 0 for a no-match vote, NULL for no vote."""
    v = F.lower(F.regexp_replace(verdict, _EDGE_SPACE, ""))
    return F.when(v == "match", F.lit(1)).when(v == "no_match", F.lit(0))


def unordered(df: DataFrame) -> DataFrame:
    return df.withColumn("tid_a", F.least("tid1", "tid2")).withColumn("tid_b", F.greatest("tid1", "tid2"))


def consolidate(reviews: DataFrame) -> DataFrame:
    """One majority label per unordered pair."""
    votes = unordered(reviews).withColumn("_vote", vote(F.col("verdict")))
    out = votes.groupBy("tid_a", "tid_b").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count_if(F.col("_vote") == 1).alias("match_votes"),
        F.count_if(F.col("_vote") == 0).alias("no_match_votes"),
    )
    label = (
        F.when(F.col("match_votes") > F.col("no_match_votes"), F.lit(1))
        .when(F.col("match_votes") < F.col("no_match_votes"), F.lit(0))
        .cast("int")
    )
    return out.withColumn("label", label)


def clustering_accuracy(reviews: DataFrame, groupings: dict[str, DataFrame]) -> DataFrame:
    """How well each way to group records agrees with the majority labels, one row per grouping.

    A grouping has ``(source_system_id, together)``; two records are together when they share a value other than NULL.  A record
    may have several, and one that has none is apart from all others.  Precision and recall are NULL when nothing counts for them.
    """
    labelled = consolidate(reviews).where(F.col("label").isNotNull()).select("tid_a", "tid_b", "label")
    judged = labelled.select("*", F.explode(F.array(*[F.lit(name) for name in groupings])).alias("clustering"))
    groups = None
    for name, grouping in groupings.items():
        rows = grouping.select(F.lit(name).alias("clustering"), F.col("source_system_id").alias("tid"), F.col("together").cast("string").alias("together"))
        groups = rows if groups is None else groups.unionByName(rows)
    groups = groups.where(F.col("together").isNotNull()).distinct()
    joined = (
        judged.join(groups.withColumnRenamed("tid", "tid_a"), ["clustering", "tid_a"])
        .join(groups.withColumnRenamed("tid", "tid_b"), ["clustering", "tid_b", "together"])
        .select("clustering", "tid_a", "tid_b").distinct().withColumn("joined", F.lit(True))
    )
    same = F.coalesce("joined", F.col("tid_a") == F.col("tid_b"))
    counts = judged.join(joined, ["clustering", "tid_a", "tid_b"], "left").groupBy("clustering").agg(
        F.count_if(same & (F.col("label") == 1)).alias("match_together"),
        F.count_if(~same & (F.col("label") == 1)).alias("match_apart"),
        F.count_if(same & (F.col("label") == 0)).alias("no_match_together"),
        F.count_if(~same & (F.col("label") == 0)).alias("no_match_apart"),
    )
    names = reviews.sparkSession.createDataFrame([(name,) for name in groupings], "clustering string")
    counts = names.join(counts, "clustering", "left").fillna(0)
    share = lambda other: F.try_divide(F.col("match_together").cast("double"), (F.col("match_together") + F.col(other)).cast("double"))
    return counts.select("*", share("no_match_together").alias("precision"), share("match_apart").alias("recall"))


def reviewer_agreement(reviews: DataFrame) -> DataFrame:
    """Per reviewer: votes, votes on decided pairs, and how many agree with the majority."""
    labels = consolidate(reviews).select("tid_a", "tid_b", "label")
    votes = unordered(reviews).withColumn("_vote", vote(F.col("verdict"))).where(F.col("_vote").isNotNull())
    joined = votes.join(labels, ["tid_a", "tid_b"], "left")
    out = joined.groupBy("reviewer").agg(
        F.count(F.lit(1)).alias("votes"),
        F.count_if(F.col("label").isNotNull()).alias("judged"),
        F.count_if(F.col("label") == F.col("_vote")).alias("agreed"),
    )
    return out.withColumn(
        "agreement",
        F.when(F.col("judged") > 0, F.col("agreed").cast("double") / F.col("judged").cast("double")),
    )


def labelled_pairs(reviews: DataFrame) -> DataFrame:
    return consolidate(reviews).where(F.col("label").isNotNull()).select("tid_a", "tid_b", "label")


def judged_labelled_pairs(reviews: DataFrame, profiles: DataFrame) -> DataFrame:
    """Each labelled pair scored as the link (tid_a, tid_b), one row per profile combination."""
    labels = labelled_pairs(reviews)
    links = labels.select(F.col("tid_a").alias("tid1"), F.col("tid_b").alias("tid2"))
    judged = judge_pairs(enrich_pairs(links, profiles))
    return judged.join(
        labels.select(F.col("tid_a").alias("tid1"), F.col("tid_b").alias("tid2"), "label"), ["tid1", "tid2"]
    )


def rule_vs_review(reviews: DataFrame, profiles: DataFrame) -> DataFrame:
    """Confusion counts of every field verdict against the review labels."""
    judged = judged_labelled_pairs(reviews, profiles)
    long = judged.select(
        "label",
        F.inline(
            F.array(*[F.struct(F.lit(r.field).alias("field"), F.col(f"{r.field}_verdict").alias("verdict")) for r in DEFAULT_RULES])
        ),
    )
    return long.groupBy("field", "label", "verdict").agg(F.count(F.lit(1)).alias("pairs"))


def threshold_calibration(reviews: DataFrame, profiles: DataFrame) -> DataFrame:
    """Best integer threshold per field against the labels, beside the fixed one.

    Each scored row only matters through ``k`` = the number of thresholds
    0..100 it exceeds, so rows are first reduced to a histogram of
    (field, label, k); the 101 candidate thresholds are then evaluated on
    that bounded histogram.
    """
    judged = judged_labelled_pairs(reviews, profiles)
    long = judged.select(
        "label",
        F.inline(F.array(*[F.struct(F.lit(r.field).alias("field"), F.col(f"{r.field}_score").alias("score")) for r in FUZZY_RULES])),
    ).where(F.col("score").isNotNull())
    k = F.least(F.greatest(F.ceil("score"), F.lit(0)), F.lit(101))
    hist = long.groupBy("field", "label", k.alias("k")).agg(F.count(F.lit(1)).alias("n"))
    per_t = hist.select("field", "label", "k", "n", F.explode(F.sequence(F.lit(0), F.lit(100))).alias("t"))
    right = F.when(F.col("label") == 1, F.col("t") < F.col("k")).otherwise(F.col("t") >= F.col("k"))
    acc = per_t.groupBy("field", "t").agg(
        F.sum("n").alias("rows"), F.sum(F.when(right, F.col("n")).otherwise(F.lit(0))).alias("ok")
    ).withColumn("accuracy", F.col("ok").cast("double") / F.col("rows").cast("double"))
    fixed = {r.field: int(r.threshold) for r in FUZZY_RULES}
    ref_t = F.create_map(*[x for f, t in fixed.items() for x in (F.lit(f), F.lit(t))])
    best = acc.groupBy("field").agg(
        F.max("rows").cast("bigint").alias("rows"),
        F.max(F.struct(F.col("accuracy"), (-F.col("t")).alias("neg_t"))).alias("_best"),
        F.max(F.when(F.col("t") == ref_t[F.col("field")], F.col("accuracy"))).alias("reference_accuracy"),
    )
    return best.select(
        "field", "rows",
        (-F.col("_best.neg_t")).cast("int").alias("threshold"),
        F.col("_best.accuracy").alias("accuracy"),
        ref_t[F.col("field")].cast("int").alias("reference_threshold"),
        "reference_accuracy",
    )


def pair_features(judged: DataFrame) -> DataFrame:
    """Numeric features of a judged pair: scaled scores, missing flags, verdict flags."""
    cols = []
    for r in FUZZY_RULES:
        s = F.col(f"{r.field}_score")
        cols.append(F.coalesce(s / F.lit(100.0), F.lit(0.0)).alias(f"f_{r.field}_score"))
        cols.append(s.isNull().cast("double").alias(f"f_{r.field}_missing"))
    for r in DEFAULT_RULES:
        cols.append((F.col(f"{r.field}_verdict") == F.lit(r.matching)).cast("double").alias(f"f_{r.field}_match"))
    return judged.select("*", *cols)


FEATURE_COLUMNS = (
    [f"f_{r.field}_{k}" for r in FUZZY_RULES for k in ("score", "missing")]
    + [f"f_{r.field}_match" for r in DEFAULT_RULES]
)


def _one_combination(judged: DataFrame, keys: list[str]) -> DataFrame:
    """Keep one deterministic profile combination per pair."""
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).asc_nulls_last() for c in FEATURE_COLUMNS])
    return judged.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def _model() -> Pipeline:
    return Pipeline(
        stages=[
            VectorAssembler(inputCols=FEATURE_COLUMNS, outputCol="features"),
            LogisticRegression(featuresCol="features", labelCol="label_d", maxIter=100, regParam=0.001),
        ]
    )


def training_rows(reviews: DataFrame, profiles: DataFrame) -> DataFrame:
    judged = pair_features(judged_labelled_pairs(reviews, profiles))
    rows = _one_combination(judged, ["tid1", "tid2"]).select(
        F.col("tid1").alias("tid_a"), F.col("tid2").alias("tid_b"), F.col("label").cast("int").alias("label"),
        *FEATURE_COLUMNS,
    )
    return rows.withColumn("label_d", F.col("label").cast("double"))


def learned_match_classifier(reviews: DataFrame, profiles: DataFrame, folds: int = FOLDS) -> DataFrame:
    """Out-of-fold match probabilities from k-fold cross-validation over pairs."""
    rows = training_rows(reviews, profiles).withColumn(
        "_fold", F.pmod(F.xxhash64("tid_a", "tid_b"), F.lit(folds))
    ).checkpoint()
    parts = []
    for k in range(folds):
        train = rows.where(F.col("_fold") != k)
        test = rows.where(F.col("_fold") == k)
        model = _model().fit(train)
        parts.append(model.transform(test).select("tid_a", "tid_b", "label", "probability"))
    scored = parts[0]
    for p in parts[1:]:
        scored = scored.unionByName(p)
    prob = vector_to_array(F.col("probability"))[1]
    return scored.select(
        "tid_a", "tid_b", "label", prob.alias("probability"), (prob >= 0.5).cast("int").alias("predicted")
    )


def review_priority(
    reviews: DataFrame, profiles: DataFrame, edges: DataFrame
) -> DataFrame:
    """All unreviewed links, ranked by how unsure a model trained on all labels is about them.

    Links are sorted in ranges; a link's rank is its place in its range plus the size of the ranges before.
    """
    model = _model().fit(training_rows(reviews, profiles))
    reviewed = unordered(reviews).select("tid_a", "tid_b").distinct()
    links = (
        unordered(edges.where(F.col("tid1").isNotNull() & F.col("tid2").isNotNull() & (F.col("tid1") != F.col("tid2"))))
        .select("tid_a", "tid_b")
        .distinct()
        .join(reviewed, ["tid_a", "tid_b"], "left_anti")
    )
    judged = pair_features(judge_pairs(enrich_pairs(links.select(F.col("tid_a").alias("tid1"), F.col("tid_b").alias("tid2")), profiles)))
    one = _one_combination(judged, ["tid1", "tid2"]).select(
        F.col("tid1").alias("tid_a"), F.col("tid2").alias("tid_b"), *FEATURE_COLUMNS
    )
    prob = vector_to_array(F.col("probability"))[1]
    scored = model.transform(one).select("tid_a", "tid_b", prob.alias("probability")).withColumn(
        "uncertainty", F.lit(1.0) - F.abs(F.col("probability") - F.lit(0.5)) * F.lit(2.0)
    )
    order = [F.col("uncertainty").desc(), F.col("tid_a"), F.col("tid_b")]
    ensure_checkpoint_dir(edges.sparkSession)
    ranges = scored.repartitionByRange(*order).sortWithinPartitions(*order).checkpoint()
    ranges = ranges.select("*", F.monotonically_increasing_id().alias("_id"))
    part, place = F.shiftright("_id", 33), F.col("_id").bitwiseAND((1 << 33) - 1)
    sizes = dict(ranges.groupBy(part.alias("part")).count().collect())  # one number per range
    before = list(accumulate((sizes.get(p, 0) for p in range(max(sizes, default=0))), initial=0))
    rank = F.get(F.array(*[F.lit(n).cast("long") for n in before]), part.cast("int")) + place + 1
    return ranges.select(rank.alias("rank"), "tid_a", "tid_b", "probability", "uncertainty")
