"""Explain link decisions with the profile values that held when they were made.

An as-of join: for each end of a decision, the last profile change up to that moment decides.  Work on a record is cut into
days.  Within a day, changes and decisions are merged in order of time; what held at the day's start is carried over from
the last change of an earlier day.  So neither a record with very many decisions nor one with very many
changes is compared all with all, and no task sees more of it than one day (and one row per day).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linklens.operators.changes import distinct_events
from linklens.operators.explain import judge_pairs
from linklens.operators.linklog import distinct_decisions
from linklens.operators.pairs import SIDE_COLUMNS
from linklens.sources.tables import PROFILE_ATTRIBUTES

STATE = ["op", *PROFILE_ATTRIBUTES]


def last_change_before(asked: DataFrame, changes: DataFrame) -> DataFrame:
    """``asked`` (``source_system_id, at`` and more) with ``state``: the record's last change up to ``at``, or NULL.

    Changes at the same time follow each other by ``change_id``; one at exactly ``at`` counts.
    """
    day = lambda time: F.to_date(time).alias("_day")
    state = F.struct(*STATE)
    events = distinct_events(changes).join(asked.select("source_system_id").distinct(), "source_system_id", "left_semi")
    events = events.select("source_system_id", day("changed_at"), F.col("changed_at").alias("at"), "change_id", state.alias("state"))
    kept = F.struct(*[c for c in asked.columns if c not in ("source_system_id", "at")])
    questions = asked.select("source_system_id", day("at"), "at", kept.alias("kept"))

    by_day = ["source_system_id", "_day"]
    closing = events.groupBy(*by_day).agg(F.max(F.struct("at", "change_id", "state"))["state"].alias("closing"))
    days = closing.join(questions.select(*by_day).distinct(), by_day, "full")
    earlier = Window.partitionBy("source_system_id").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select(*by_day, F.last("closing", ignorenulls=True).over(earlier).alias("opening"))

    # a change sorts before a decision of the same time, which has no change_id
    merged = events.withColumn("kept", F.lit(None).cast(questions.schema["kept"].dataType)).unionByName(
        questions.withColumns({"change_id": F.lit(None).cast("bigint"), "state": F.lit(None).cast(events.schema["state"].dataType)})
    )
    so_far = Window.partitionBy(*by_day).orderBy("at", F.asc_nulls_last("change_id")).rowsBetween(Window.unboundedPreceding, 0)
    answered = merged.withColumn("state", F.last("state", ignorenulls=True).over(so_far)).where(F.col("kept").isNotNull())
    return answered.join(days, by_day).select("source_system_id", "at", "kept.*", F.coalesce("state", "opening").alias("state"))


def link_evidence(link_log: DataFrame, profiles: DataFrame, changes: DataFrame) -> DataFrame:
    """Every logged decision explained with the profiles of its two ends at that time.

    Before its first change a record has all its ``profiles`` rows; each combination gives one row.  A deleted or
    unknown record has no values.
    """
    decisions = distinct_decisions(link_log).select("log_id", "logged_at", "action", "rule", "tid1", "tid2")
    ends = F.array(*[F.struct(F.lit(i).alias("side"), F.col(f"tid{i}").alias("source_system_id")) for i in (1, 2)])
    held = last_change_before(decisions.select("log_id", F.col("logged_at").alias("at"), F.inline(ends)), changes)
    unchanged = held.where(F.col("state").isNull()).select("log_id", "side", "source_system_id").join(
        profiles.select("source_system_id", *PROFILE_ATTRIBUTES), "source_system_id", "left"
    )
    # a deletion has no values of its own
    changed = held.where(F.col("state").isNotNull()).select(
        "log_id", "side", "source_system_id", *[F.when(F.col("state.op") != "D", F.col(f"state.{c}")).alias(c) for c in PROFILE_ATTRIBUTES]
    )
    found = unchanged.select(changed.columns).unionByName(changed)
    for i in (1, 2):
        end = found.where(F.col("side") == i).select("log_id", *[F.col(c).alias(f"{stem}{i}") for c, stem in SIDE_COLUMNS])
        decisions = decisions.join(end, "log_id")
    return judge_pairs(decisions).select("log_id", "logged_at", "action", "rule", "tid1", "tid2", "explanation")
