"""Place records that have no cluster yet into the existing cluster they match.

A new record goes where its profile agrees on most of name, email, phone and payment token.
Every set of fields that a profile fills gives one key.  A clustered record's values that no new record has are
blanked first, as no key with them can meet another.  The clustered side is then reduced to
the lowest and highest cluster under each key, so a placeholder shared by very many records is
one row in the join, and new and clustered records are never listed pair by pair.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linklens.functions.normalize import email_local_part, normalize_phone
from linklens.session import new_run_dir
from linklens.sources import store
from linklens.sources.buckets import BucketTable

# On how many fields a record must agree to be placed.
MIN_AGREED = 2
COMPARED = ["name", "email_id", "phone_number", "p2pe"]


def _filled(raw: str, value: Column, *empty: str) -> Column:
    """``value``, or NULL when the raw one is blank or nothing is left to compare."""
    return F.when(F.col(raw).rlike(r"[^\p{IsWhite_Space}]") & ~value.isin("", *empty), value)


def compared_values(profiles: DataFrame) -> DataFrame:
    """``source_system_id`` and the four fields as they are compared, NULL where a profile does not fill them."""
    # the words of a name as the token-set similarity takes them: each once, in any order and case
    plain = F.lower(F.regexp_replace(F.regexp_replace("name", r"[\x{80}-\x{FF}]", ""), r"[^\p{L}\p{N}_]+", " "))
    words = F.array_join(F.array_sort(F.array_distinct(F.split(F.trim(plain), " +"))), " ")
    values = [
        _filled("name", words),
        _filled("email_id", email_local_part(F.col("email_id"))),
        # a phone without digits is left with the country code alone
        _filled("phone_number", normalize_phone(F.col("phone_number")), "1"),
        _filled("p2pe", F.col("p2pe")),
    ]
    return profiles.select("source_system_id", *[v.alias(c) for c, v in zip(COMPARED, values)])


def _keys() -> Column:
    """Every non-empty set of filled fields with its values: an array of ``(fields, values, agreed)``."""
    values = [F.col(c) for c in COMPARED]
    sets = []
    for fields in range(1, 1 << len(values)):
        chosen = [v for i, v in enumerate(values) if fields >> i & 1]
        key = F.struct(F.lit(fields).alias("fields"), F.array(*chosen).alias("values"), F.lit(len(chosen)).alias("agreed"))
        full = chosen[0].isNotNull()
        for v in chosen[1:]:
            full = full & v.isNotNull()
        sets.append(F.when(full, key))
    return F.array_compact(F.array(*sets))


def place_records(profiles: DataFrame, membership: DataFrame) -> DataFrame:
    """One row per profiled record without a cluster: ``source_system_id, status, agreed_fields, cluster_id``.

    ``agreed_fields`` is the most fields on which one of its profile rows agrees with one row of a clustered record.  The
    record is 'placed' when all clustered records that agree on so many share one cluster, and 'ambiguous' when they don't;
    below two fields it is 'none'.
    """
    assigned = membership.where(F.col("cluster_id").isNotNull()).select("source_system_id", "cluster_id").distinct()
    values = compared_values(profiles)
    path = f"{new_run_dir(profiles.sparkSession, 'placement')}/unplaced"
    store.write_table(values.join(assigned, "source_system_id", "left_anti"), path, "parquet")
    unplaced = store.read_stored(profiles.sparkSession, path, "parquet")
    known = values.join(assigned, "source_system_id").drop("source_system_id")
    for c in COMPARED:
        wanted = unplaced.select(F.col(c).alias("wanted")).where("wanted IS NOT NULL").distinct()
        known = known.join(wanted, F.col(c) == F.col("wanted"), "left").withColumn(c, F.col("wanted")).drop("wanted")
    known = known.select("cluster_id", F.inline(_keys())).groupBy("fields", "values").agg(
        F.min("cluster_id").alias("low"), F.max("cluster_id").alias("high")
    )
    reached = unplaced.select("source_system_id", F.inline(_keys())).join(known, ["fields", "values"])
    per_count = reached.groupBy("source_system_id", "agreed").agg(F.min("low").alias("low"), F.max("high").alias("high"))
    best = per_count.groupBy("source_system_id").agg(F.max(F.struct("agreed", "low", "high")).alias("best"))
    new = unplaced.select("source_system_id").distinct()
    agreed = F.coalesce("best.agreed", F.lit(0))
    status = F.when(agreed < MIN_AGREED, "none").when(F.col("best.low") == F.col("best.high"), "placed").otherwise("ambiguous")
    return new.join(best, "source_system_id", "left").select(
        "source_system_id", status.alias("status"), agreed.alias("agreed_fields"), F.when(status == "placed", F.col("best.low")).alias("cluster_id")
    )


def add_placed(table: BucketTable, placements: DataFrame) -> None:
    """Add the placed records to the stored membership table; those that have a cluster by now are left alone."""
    placed = placements.where("status = 'placed'").select("source_system_id", "cluster_id")
    touched = table.buckets_of(placed)
    if touched:
        stored = table.read(touched)
        missing = placed.join(stored.where("cluster_id IS NOT NULL").select("source_system_id"), "source_system_id", "left_anti")
        table.replace(stored.unionByName(missing, allowMissingColumns=True), touched)
