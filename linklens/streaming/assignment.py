"""Record clusters kept current while link and unlink decisions arrive.

Two stored tables hold the state: the last decision on every ordered pair, and every record's component.  A batch changes which
links are in force; only the components that such a link touches are worked out again, from the links inside
them.  A withdrawn link can therefore split a component and a restored one join it again.

The last decision on a pair is found by decision time, so late and redelivered events change nothing, and neither do
the order of arrival and the cut into batches.  Components are stored before decisions: a batch that is
repeated after a stop finds the same changes again and ends at the same state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType

from linklens.operators.graph import connected_components, with_sizes
from linklens.session import new_run_dir
from linklens.sources.buckets import BucketTable

PAIR = ["tid1", "tid2"]


class ClusterAssignment:
    def __init__(self, spark: SparkSession, root: str, log_schema: StructType):
        """State under ``root``; ``log_schema`` is the decision log's."""
        decision = [log_schema["tid1"], log_schema["tid2"], log_schema["logged_at"], StructField("log_id", LongType()), StructField("action", StringType())]
        record = [StructField("source_system_id", log_schema["tid1"].dataType), StructField("component", log_schema["tid1"].dataType)]
        self.spark = spark
        self.decisions = BucketTable(spark, f"{root}/decisions", StructType(decision), "tid1")
        self.components = BucketTable(spark, f"{root}/components", StructType(record), "source_system_id")

    def current(self) -> DataFrame:
        """``(source_system_id, component, size)`` for every record that the log has named."""
        return with_sizes(self.components.read().withColumnRenamed("source_system_id", "v"))

    def _last(self, *decisions: DataFrame) -> DataFrame:
        rows = decisions[0]
        for more in decisions[1:]:
            rows = rows.unionByName(more)
        last = rows.groupBy(*PAIR).agg(F.max(F.struct("logged_at", "log_id", "action")).alias("last"))
        return last.select(*PAIR, "last.*")

    def _stored(self, df: DataFrame) -> DataFrame:
        path = new_run_dir(self.spark, "assignment")
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def update(self, batch: DataFrame) -> None:
        """Take in some events of the log."""
        events = self._stored(self._last(batch.select(*self.decisions.schema.names)))
        touched = self.decisions.buckets_of(events)
        if not touched:
            return
        before = self.decisions.read(touched)
        after = self._stored(self._last(before, events))
        was = before.select(*PAIR, F.col("action").alias("was"))
        changed = after.join(was, PAIR, "left").where(F.col("was").isNull() | ((F.col("was") == "link") != (F.col("action") == "link")))
        ends = changed.select(F.explode(F.array(*PAIR)).alias("source_system_id")).distinct()
        members = self.components.read()
        hit = members.join(ends, "source_system_id").select("component").distinct()
        affected = self._stored(members.join(hit, "component").select("source_system_id").unionByName(ends).distinct())
        homes = self.components.buckets_of(affected)
        if homes:
            others = self.decisions.read([b for b in homes if b not in touched])  # both tables deal records alike
            links = others.unionByName(after).where(F.col("action") == "link")
            links = links.join(affected.withColumnRenamed("source_system_id", "tid1"), "tid1", "left_semi")
            parts = connected_components(affected.toDF("v"), links.select(F.col("tid1").alias("src"), F.col("tid2").alias("dst")))
            rest = self.components.read(homes).join(affected, "source_system_id", "left_anti")
            self.components.replace(rest.unionByName(parts.toDF("source_system_id", "component")), homes)
        self.decisions.replace(after, touched)


def start_cluster_assignment(decisions: DataFrame, state: ClusterAssignment, checkpoint: str) -> StreamingQuery:
    """Feed the decision log to the stored clusters; a restart with the same checkpoint resumes."""
    return (
        decisions.writeStream.foreachBatch(lambda batch, _: state.update(batch))
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    )
