"""Value normalisers of the match rules, as native Spark column expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Telephone keypad: letters A-Z and the digit each maps to.
KEYPAD_LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
KEYPAD_DIGITS = "22233344455566677778889999"

# Country code put in front of numbers that do not start with '+'.
DEFAULT_COUNTRY_CODE = "1"


def keypad_digits(phone: Column) -> Column:
    """Upper-case, then replace each letter A-Z by its keypad digit."""
    return F.translate(F.upper(phone), KEYPAD_LETTERS, KEYPAD_DIGITS)


def normalize_phone(phone: Column, country_code: str = DEFAULT_COUNTRY_CODE) -> Column:
    """Keypad letters to digits, keep only '+' and decimal digits, fix the country code.

    A leading '+' is dropped; any other value gets ``country_code`` in front.
    Digits of every script count (``\\p{Nd}``), as they do in the rule.
    """
    kept = F.regexp_replace(keypad_digits(phone), r"[^+\p{Nd}]", "")
    return F.when(kept.startswith("+"), F.substring(kept, 2, 2147483647)).otherwise(
        F.concat(F.lit(country_code), kept)
    )


def email_local_part(email: Column) -> Column:
    """Text before the first '@', or the whole value when it has none."""
    return F.substring_index(email, "@", 1)


def is_present(value: Column) -> Column:
    """True when the value is neither NULL nor ''; white space counts as present."""
    return F.coalesce(value != F.lit(""), F.lit(False))


def both_present(a: Column, b: Column) -> Column:
    return is_present(a) & is_present(b)


def as_text(df: DataFrame, column: str) -> Column:
    """A column as text; numbers in plain digits, without exponent or trailing zeros after the point."""
    kind, value = dict(df.dtypes)[column], F.col(column)
    if kind in ("float", "double") or kind.startswith("decimal"):
        exact = value.cast("decimal(38,9)" if kind in ("float", "double") else kind).cast("string")
        value = F.coalesce(F.regexp_replace(F.regexp_replace(exact, r"(\.\d*?)0+$", "$1"), r"\.$", ""), value.cast("string"))
    return value if kind == "string" else value.cast("string")


def conform(df: DataFrame, types: dict[str, str]) -> DataFrame:
    """Exactly the declared columns, in their order and types."""
    return df.select(*[(as_text(df, c) if t == "string" else F.col(c).cast(t)).alias(c) for c, t in types.items()])
