"""The matcher's decision log: compaction to the links currently in force."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def distinct_decisions(link_log: DataFrame) -> DataFrame:
    """One row per log_id (redelivered copies are equal)."""
    return link_log.dropDuplicates(["log_id"])


def current_links(link_log: DataFrame) -> DataFrame:
    """Ordered pairs whose latest decision (by logged_at, then log_id) is 'link'."""
    events = distinct_decisions(link_log)
    latest = F.max(F.struct("logged_at", "log_id", "action", "rule", "score")).alias("_last")
    per_pair = events.groupBy("tid1", "tid2").agg(latest, F.count(F.lit(1)).alias("events"))
    return per_pair.where(F.col("_last.action") == "link").select(
        "tid1", "tid2",
        F.col("_last.logged_at").alias("linked_at"),
        F.col("_last.rule").alias("rule"),
        F.col("_last.score").alias("score"),
        "events",
    )


def rule_field_agreement(current: DataFrame, judged: DataFrame) -> DataFrame:
    """Per matcher rule, field and verdict: how many current links get that verdict.

    ``current`` holds the links in force with their deciding ``rule``;
    ``judged`` holds the same links scored by the field rules (one row per
    profile combination, with ``{field}_verdict`` columns).
    """
    fields = ["name", "email", "p2pe", "phone", "address"]
    rows = judged.join(current.select("tid1", "tid2", "rule"), ["tid1", "tid2"])
    long = rows.select(
        "rule",
        F.inline(F.array(*[F.struct(F.lit(f).alias("field"), F.col(f"{f}_verdict").alias("verdict")) for f in fields])),
    )
    return long.groupBy("rule", "field", "verdict").agg(F.count(F.lit(1)).alias("links"))
