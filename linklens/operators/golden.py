"""One best customer record per cluster, voted field by field.

The members' values of a field are grouped as the match rules compare them: names and addresses by their words in any order,
emails by the part before the '@', phones in normal form, payment tokens as they are.  The group that most members carry wins and is
shown by its most common spelling; ties go to the smallest value.  Votes are counted by grouped sums, so a very
large cluster or a value that very many records share is added up before it is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linklens.functions.normalize import email_local_part, normalize_phone


def word_set(value: Column) -> Column:
    """The distinct words that the token-set similarity compares, in order: Latin-1 letters dropped, other signs as spaces."""
    plain = F.lower(F.regexp_replace(F.regexp_replace(value, r"[\u0080-ÿ]", ""), r"[^\p{L}\p{N}_]", " "))
    return F.array_join(F.array_sort(F.array_distinct(F.array_remove(F.split(plain, " +"), ""))), " ")


COMPARED = {
    "name": word_set, "email_id": email_local_part, "phone_number": normalize_phone, "address": word_set, "p2pe": lambda value: value,
}


def golden_records(membership: DataFrame, profiles: DataFrame) -> DataFrame:
    """``cluster_id``, its ``members`` and the winning value of every profile field, or NULL where no member has one.

    NULL, empty and blank values don't vote.  A member with several profile rows votes once for each group that it carries.
    """
    members = membership.where("cluster_id IS NOT NULL").select("cluster_id", "source_system_id").distinct()
    fields = F.array(*[F.struct(F.lit(f).alias("field"), form(F.col(f)).alias("form"), F.col(f).alias("value")) for f, form in COMPARED.items()])
    values = profiles.select("source_system_id", F.inline(fields)).where(F.col("value").rlike(r"(?U)\S"))
    carried = members.join(values, "source_system_id").distinct()
    group = ["cluster_id", "field", "form"]
    spellings = carried.groupBy(*group, "value").agg((-F.count(F.lit(1))).alias("less"))
    shown = spellings.groupBy(*group).agg(F.min(F.struct("less", "value"))["value"].alias("value"))
    votes = carried.select(*group, "source_system_id").distinct().groupBy(*group).agg((-F.count(F.lit(1))).alias("less"))
    best = votes.join(shown, group).groupBy("cluster_id").agg(*[
        F.min(F.when(F.col("field") == f, F.struct("less", "value")))["value"].alias(f) for f in COMPARED
    ])
    sizes = members.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("members"))
    return sizes.join(best, "cluster_id", "left").select("cluster_id", "members", "name", "email_id", "phone_number", "address", "p2pe")
