"""Streaming jobs: a restart resumes without loss or duplicates and ends at the batch result."""

import tempfile
from collections import Counter

from pyspark.sql import Window
from pyspark.sql import functions as F
from linklens.plans import catalog
from linklens.sources.tables import read_table
from linklens.streaming import feeds
from linklens.streaming.assignment import ClusterAssignment, start_cluster_assignment


def _split_into_files(spark, df, order_col, folder, parts=4):
    """Write ``df`` as several files in arrival order, as a feed would deliver them."""
    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(order_col)))
    for k in range(1, parts + 1):
        ranked.where(F.col("_part") == k).drop("_part").coalesce(1).write.parquet(f"{folder}/part-{k}")


def _deliver(spark, staged, src, k):
    spark.read.parquet(f"{staged}/part-{k}").coalesce(1).write.mode("append").parquet(src)


def test_change_dedup_resumes_after_restart(spark, sf01):
    feed = read_table(spark, sf01, "profile_changes")
    work = tempfile.mkdtemp(prefix="stream-")
    _split_into_files(spark, feed, "loaded_at", f"{work}/staged")
    src, out, ck = f"{work}/src", f"{work}/out", f"{work}/ck"
    # first run sees half the files, the restart sees all of them
    for k in (1, 2):
        _deliver(spark, f"{work}/staged", src, k)
    feeds.start_change_dedup(feeds.read_feed_folder(spark, src, feed.schema, 1), out, ck).awaitTermination()
    first = spark.read.parquet(out).count()
    for k in (3, 4):
        _deliver(spark, f"{work}/staged", src, k)
    feeds.start_change_dedup(feeds.read_feed_folder(spark, src, feed.schema, 1), out, ck).awaitTermination()
    got = spark.read.parquet(out)
    assert 0 < first < got.count()
    assert got.count() == feed.select("change_id").distinct().count()
    assert got.groupBy("change_id").count().where("count > 1").count() == 0


def test_stream_link_explanations_match_batch_rules(spark, sf001):
    got = catalog.stream_link_explanations(spark, sf001)
    assert got.where(F.col("explanation").isNull()).count() == 0
    log = read_table(spark, sf001, "link_log").where(F.col("action") == "link")
    ids = log.select("log_id").distinct().count()
    assert got.select("log_id").distinct().count() == ids


def test_stream_link_explanations_equal_batch(spark, sf01):
    from linklens.operators.explain import judge_pairs
    from linklens.operators.pairs import profile_side
    from linklens.sources.tables import read_inputs

    profiles, membership, log = read_inputs(spark, sf01, "profiles", "membership", "link_log")
    links = log.dropDuplicates(["log_id"]).where(F.col("action") == "link").select("log_id", "logged_at", "tid1", "tid2")
    enriched = links.join(profile_side(profiles, 1), "tid1", "left").join(profile_side(profiles, 2), "tid2", "left")
    batch = judge_pairs(enriched).join(
        membership.select(F.col("source_system_id").alias("tid1"), "cluster_id"), "tid1", "left"
    ).select("log_id", "logged_at", "cluster_id", "tid1", "tid2", "explanation")
    got = catalog.stream_link_explanations(spark, sf01)
    assert Counter(map(tuple, got.collect())) == Counter(map(tuple, batch.collect()))


def test_feed_stored_as_folder_with_files_out_of_order(spark, sf01):
    feed = read_table(spark, sf01, "profile_changes")
    work = tempfile.mkdtemp(prefix="late-")
    _split_into_files(spark, feed, F.col("loaded_at").desc(), f"{work}/staged")
    for k in (1, 2, 3, 4):  # the newest arrivals land first
        _deliver(spark, f"{work}/staged", f"{work}/profile_changes.parquet", k)
        feeds.start_change_dedup(feeds.read_feed(spark, work, "profile_changes", 1), f"{work}/out", f"{work}/ck").awaitTermination()
    got = feeds.read_batches(spark, f"{work}/out")
    assert Counter(map(tuple, got.select(feed.columns).collect())) == Counter(map(tuple, feed.distinct().collect()))


def check_assignment(rows, log):
    """Components by union-find over the pairs whose last decision is 'link'."""
    last = {}
    for e in sorted(log, key=lambda e: (e.logged_at, e.log_id)):
        last[e.tid1, e.tid2] = e.action
    part = {x: x for pair in last for x in pair}

    def find(x):
        while part[x] != x:
            x = part[x]
        return x

    for pair, action in last.items():
        if action == "link":
            a, b = sorted(map(find, pair))
            part[b] = a
    sizes = Counter(map(find, part))
    assert sorted(map(tuple, rows)) == sorted((x, find(x), sizes[find(x)]) for x in part)


def test_clusters_follow_the_log_in_any_order_and_cut(spark, odd, tmp_path):
    log = read_table(spark, odd, "link_log")
    # made up: few records, so that links are often withdrawn and restored and components split and join
    some = log.select(*[F.concat(F.lit("r"), F.pmod(F.xxhash64(c), F.lit(40))).alias(c) if c in ("tid1", "tid2") else c for c in log.columns])
    events = some.limit(150).collect()
    for name, order, parts in (("late", F.col("logged_at").desc(), 3), ("mixed", F.xxhash64("log_id"), 2)):
        feed = spark.createDataFrame(events + events[:20], log.schema)
        _split_into_files(spark, feed, order, f"{tmp_path}/{name}/staged", parts)
        state = ClusterAssignment(spark, f"{tmp_path}/{name}/state", log.schema)
        for k in range(1, parts + 1):  # a restart per delivery
            _deliver(spark, f"{tmp_path}/{name}/staged", f"{tmp_path}/{name}/src", k)
            source = feeds.read_feed_folder(spark, f"{tmp_path}/{name}/src", log.schema, 1)
            start_cluster_assignment(source, state, f"{tmp_path}/{name}/ck").awaitTermination()
        check_assignment(state.current().collect(), events)


def test_clusters_of_the_whole_log(spark, odd):
    check_assignment(catalog.stream_cluster_assignment(spark, odd).collect(), read_table(spark, odd, "link_log").collect())
