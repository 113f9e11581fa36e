"""Structured Streaming jobs over the change feed and the link decision log.

Each job reads its feed as an unbounded file stream, keeps its progress in a
checkpoint folder and writes through an exactly-once sink: the file sink's
own commit log, or ``foreachBatch`` writes committed atomically under the
micro-batch id, so a replayed batch is a no-op.  A restart with the same
checkpoint resumes after the last committed batch without loss or duplicates.

Redelivered events repeat the whole row, arrival time included.  A batch therefore
drops the ids that earlier batches stored for the same arrival days, and only those days are
read.  Nothing is dropped for being late, in whatever order files land.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from linklens.operators.changes import merge_stored, with_last_change
from linklens.operators.explain import judge_pairs
from linklens.operators.pairs import profile_side
from linklens.sources import store
from linklens.sources.buckets import BucketTable
from linklens.sources.tables import REQUIRED_COLUMNS, require_columns, table_path

# Events that reach the log more than this after the decision count as late.
LATE_AFTER_HOURS = 24


def read_feed(spark: SparkSession, base: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of one feed from ``base`` (schema from the batch footers)."""
    schema = require_columns(spark.read.parquet(table_path(base, name)), REQUIRED_COLUMNS[name], name).schema
    # a pattern, because a stream can't read a single file by its plain path
    return read_feed_folder(spark, table_path(base, name)[:-1] + "[t]", schema, max_files_per_trigger)


def read_feed_folder(spark: SparkSession, folder: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream every Parquet file dropped into ``folder``."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def _batch_path(root: str, batch_id: int) -> str:
    return f"{root}/batch={batch_id:012d}"


def read_batches(spark: SparkSession, root: str) -> DataFrame:
    """Everything that a stream stored under ``root``, without its bookkeeping columns."""
    return spark.read.option("basePath", root).parquet(f"{root}/batch=*").drop("batch", "_day")


def _new_events(batch: DataFrame, batch_id: int, stored: str, key: str, arrival: str) -> DataFrame:
    """The batch's distinct events that no earlier batch stored, with their arrival day."""
    spark = batch.sparkSession
    day = F.floor(F.unix_seconds(F.col(arrival).cast("timestamp")) / 86400)
    events = batch.dropDuplicates([key]).withColumn("_day", day)
    if not store.path_exists(spark, stored):
        return events
    days = [r[0] for r in events.select("_day").distinct().collect()]
    seen = spark.read.option("basePath", stored).parquet(f"{stored}/batch=*")
    seen = seen.where((F.col("batch") != batch_id) & F.col("_day").isin(days)).select(key)
    return events.join(seen, key, "left_anti").select(events.columns)


def _start(stream: DataFrame, write, checkpoint: str) -> StreamingQuery:
    return stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def start_change_dedup(stream: DataFrame, target: str, checkpoint: str) -> StreamingQuery:
    """Store each change_id once; read the result with :func:`read_batches`."""

    def write(batch: DataFrame, batch_id: int) -> None:
        store.write_committed(_new_events(batch, batch_id, target, "change_id", "loaded_at"), _batch_path(target, batch_id), fmt="parquet")

    return _start(stream, write, checkpoint)


def explained_decisions(links: DataFrame, profiles: DataFrame, membership: DataFrame) -> DataFrame:
    """Link decisions explained against the profiles and clusters, as the batch explanation job does."""
    enriched = links.join(profile_side(profiles, 1), "tid1", "left").join(profile_side(profiles, 2), "tid2", "left")
    judged = judge_pairs(enriched)
    clusters = membership.select(F.col("source_system_id").alias("tid1"), "cluster_id")
    return judged.join(clusters, "tid1", "left").select("log_id", "logged_at", "cluster_id", "tid1", "tid2", "explanation", "_day")


def start_link_explanations(
    decisions: DataFrame, profiles: DataFrame, membership: DataFrame, target: str, checkpoint: str
) -> StreamingQuery:
    """Explain each distinct 'link' decision once.

    Every micro-batch is joined like any table, so adaptive execution splits a record that is the
    source of a large share of the decisions.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        links = _new_events(batch.where(F.col("action") == "link"), batch_id, target, "log_id", "received_at")
        explained = explained_decisions(links.select("log_id", "logged_at", "tid1", "tid2", "_day"), profiles, membership)
        store.write_committed(explained, _batch_path(target, batch_id), fmt="parquet")

    return _start(decisions, write, checkpoint)


def profile_table(profiles: DataFrame, changes: DataFrame, root: str) -> BucketTable:
    """The profiles as a stored table that changes can be merged into; an existing table under ``root`` is kept."""
    rows = with_last_change(profiles, changes)
    table = BucketTable(profiles.sparkSession, root, rows.schema, "source_system_id")
    if not store.path_exists(table.spark, f"{table.root}/commits"):
        table.replace(rows)
    return table


def upsert_profiles(table: BucketTable, changes: DataFrame) -> None:
    """Merge changes into the stored table, rewriting only the buckets of changed records."""
    touched = table.buckets_of(changes)
    if touched:
        table.replace(merge_stored(table.read(touched), changes), touched)


def start_profile_upserts(changes_stream: DataFrame, table: BucketTable, checkpoint: str) -> StreamingQuery:
    """Merge every micro-batch into the stored table.

    The latest commit of a record wins whatever the arrival order, so a late event never overwrites a
    later commit, and a redelivered event or a repeated batch changes nothing.
    """
    return _start(changes_stream, lambda batch, _: upsert_profiles(table, batch), checkpoint)


def start_rate_windows(decisions: DataFrame, partials_root: str, late_root: str, checkpoint: str) -> StreamingQuery:
    """Hourly per-rule, per-action partial counts of on-time decisions; late ones quarantined.

    Each micro-batch adds partial sums per (hour, rule, action); the report
    sums the partials, so windows stay open for late-but-on-time events and no
    window is lost at the end of the input.
    """
    counted_root = f"{partials_root}-ids"

    def write(batch: DataFrame, batch_id: int) -> None:
        events = _new_events(batch, batch_id, counted_root, "log_id", "received_at").persist()
        late = F.col("received_at") > F.col("logged_at") + F.expr(f"INTERVAL {LATE_AFTER_HOURS} HOURS")
        store.write_committed(events.where(late), _batch_path(late_root, batch_id), fmt="parquet")
        partial = (
            events.where(~late)
            .groupBy(F.window("logged_at", "1 hour")["start"].alias("window_start"), "rule", "action")
            .agg(
                F.count(F.lit(1)).alias("events"),
                F.sum("score").alias("score_sum"),
                F.count("score").alias("scored"),
            )
        )
        store.write_committed(partial, _batch_path(partials_root, batch_id), fmt="parquet")
        store.write_committed(events.select("log_id", "_day"), _batch_path(counted_root, batch_id), fmt="parquet")
        events.unpersist()

    return _start(decisions, write, checkpoint)


def rate_windows(spark: SparkSession, partials_root: str) -> DataFrame:
    parts = read_batches(spark, partials_root)
    agg = parts.groupBy("window_start", "rule", "action").agg(
        F.sum("events").cast("bigint").alias("events"),
        F.sum("score_sum").alias("_sum"),
        F.sum("scored").alias("_n"),
    )
    return agg.select(
        "window_start", "rule", "action", "events",
        F.when(F.col("_n") > 0, F.col("_sum") / F.col("_n")).alias("mean_score"),
    )
