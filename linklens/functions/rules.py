"""Field match rules and the five-line link explanation.

A rule says which pair columns it compares, how values are prepared, which
threshold the blended confidence must exceed (strictly), whether both raw
values must be present, and which labels it writes.  The default rule list
compares name, email, payment token, phone and address, in explanation order.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass
from typing import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linklens.functions.normalize import both_present, email_local_part, normalize_phone
from linklens.functions.similarity import (
    EDIT_WEIGHT,
    PARTIAL_WEIGHT,
    TOKEN_SET_WEIGHT,
    confidence,
    edit_similarity,
    fuzzy_ratios,
)


def _identity(c: Column) -> Column:
    return c


@dataclass(frozen=True)
class FuzzyRule:
    """A field compared by blended similarity against a threshold."""

    field: str
    left: str
    right: str
    matching: str
    not_matching: str
    threshold: float = 60.0
    prepare: Callable[[Column], Column] = _identity
    requires_presence: bool = False
    not_provided: str | None = None


@dataclass(frozen=True)
class TokenRule:
    """A field compared for exact equality; both values must be present."""

    field: str
    left: str
    right: str
    matching: str
    not_matching: str


# The default rules, in explanation order, with their exact labels and thresholds.
NAME_RULE = FuzzyRule("name", "name1", "name2", "Name Matching", "Name Do Not Match", 60.0)
EMAIL_RULE = FuzzyRule(
    "email", "email1", "email2", "Email Matching", "Email Do Not Match", 60.0, prepare=email_local_part
)
P2PE_RULE = TokenRule("p2pe", "p2pe1", "p2pe2", "P2PE Matching", "P2PE Not Matching")
PHONE_RULE = FuzzyRule(
    "phone", "phone1", "phone2", "Phone Matching", "Phone Do Not Match", 80.0,
    prepare=normalize_phone, requires_presence=True,
)
ADDRESS_RULE = FuzzyRule(
    "address", "address1", "address2", "Address Matching", "Address Do Not Match", 60.0,
    requires_presence=True, not_provided="Address Not Provided",
)
DEFAULT_RULES = (NAME_RULE, EMAIL_RULE, P2PE_RULE, PHONE_RULE, ADDRESS_RULE)
FUZZY_RULES = tuple(r for r in DEFAULT_RULES if isinstance(r, FuzzyRule))


def prepared_inputs(rule: FuzzyRule, gate: str) -> tuple[Column, Column]:
    a, b = F.col(rule.left), F.col(rule.right)
    pa, pb = rule.prepare(a), rule.prepare(b)
    if gate == "presence" and rule.requires_presence:
        ok = both_present(a, b)
    else:
        ok = a.isNotNull() & b.isNotNull()
    null = F.lit(None).cast("string")
    return F.when(ok, pa).otherwise(null), F.when(ok, pb).otherwise(null)


def add_similarity_components(
    df: DataFrame, rules=FUZZY_RULES, gate: str = "presence", keep_inputs: bool = False
) -> DataFrame:
    """Add ``{field}_token_set``, ``_partial``, ``_distance`` and ``_edit`` per rule.

    ``gate='presence'`` leaves a field unscored unless its rule's presence test
    passes; ``gate='null'`` only requires both raw values to be non-NULL.
    """
    prepared = {}
    for r in rules:
        pa, pb = prepared_inputs(r, gate)
        prepared[f"_{r.field}_a"] = pa
        prepared[f"_{r.field}_b"] = pb
    df = df.withColumns(prepared)
    ratios = {f"_{r.field}_r": fuzzy_ratios(F.col(f"_{r.field}_a"), F.col(f"_{r.field}_b")) for r in rules}
    df = df.withColumns(ratios)
    out = {}
    for r in rules:
        a, b, rr = F.col(f"_{r.field}_a"), F.col(f"_{r.field}_b"), F.col(f"_{r.field}_r")
        out[f"{r.field}_token_set"] = rr["token_set"]
        out[f"{r.field}_partial"] = rr["partial"]
        out[f"{r.field}_distance"] = rr["distance"]
        out[f"{r.field}_edit"] = edit_similarity(a, b, rr["distance"])
    df = df.withColumns(out)
    drop = list(ratios)
    if not keep_inputs:
        drop += list(prepared)
    return df.drop(*drop)


def add_scores(df: DataFrame, rules=FUZZY_RULES, gate: str = "presence") -> DataFrame:
    """Add ``{field}_score``: the blended confidence of each fuzzy rule."""
    df = add_similarity_components(df, rules, gate)
    scores = {
        f"{r.field}_score": confidence(
            F.col(f"{r.field}_token_set"), F.col(f"{r.field}_partial"), F.col(f"{r.field}_edit")
        )
        for r in rules
    }
    parts = [f"{r.field}_{k}" for r in rules for k in ("token_set", "partial", "distance", "edit")]
    return df.withColumns(scores).drop(*parts)


def fuzzy_verdict(rule: FuzzyRule) -> Column:
    score = F.col(f"{rule.field}_score")
    passed = F.coalesce(score > F.lit(rule.threshold), F.lit(False))
    if rule.requires_presence:
        passed = passed & both_present(F.col(rule.left), F.col(rule.right))
    verdict = F.when(passed, F.lit(rule.matching)).otherwise(F.lit(rule.not_matching))
    if rule.not_provided is not None:
        verdict = F.when(~both_present(F.col(rule.left), F.col(rule.right)), F.lit(rule.not_provided)).otherwise(
            verdict
        )
    return verdict


def token_verdict(rule: TokenRule) -> Column:
    a, b = F.col(rule.left), F.col(rule.right)
    same = both_present(a, b) & F.coalesce(a == b, F.lit(False))
    return F.when(same, F.lit(rule.matching)).otherwise(F.lit(rule.not_matching))


def verdict_column(rule) -> Column:
    return fuzzy_verdict(rule) if isinstance(rule, FuzzyRule) else token_verdict(rule)


def add_verdicts(df: DataFrame, rules=DEFAULT_RULES, explanation: bool = True) -> DataFrame:
    """Add ``{field}_verdict`` per rule (scores must be present) and the explanation."""
    df = df.withColumns({f"{r.field}_verdict": verdict_column(r) for r in rules})
    if explanation:
        df = df.withColumn("explanation", F.concat_ws("\n", *[F.col(f"{r.field}_verdict") for r in rules]))
    return df


def rules_version(rules=DEFAULT_RULES) -> str:
    """Identifies what the rules decide: it changes with their fields, labels, thresholds and weights."""
    parts = [[getattr(v, "__name__", v) for v in vars(r).values()] for r in rules]
    return hashlib.sha256(repr([parts, TOKEN_SET_WEIGHT, PARTIAL_WEIGHT, EDIT_WEIGHT]).encode()).hexdigest()[:12]


def agreeing_fields(explanation: Column, fields: tuple = ("name", "email", "p2pe", "phone"), rules=DEFAULT_RULES) -> Column:
    """On how many of the given fields an explanation says that the two records match."""
    matching = F.array(*[F.lit(r.matching) for r in rules if r.field in fields])
    return F.size(F.array_intersect(F.split(explanation, "\n"), matching))
