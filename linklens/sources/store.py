"""Sinks and stores: columnar tables, the cluster-ordered serving copy, JDBC.

* :func:`write_table` writes a columnar table and, like Spark's default, refuses
  to overwrite an existing target unless a save mode is given.
* :func:`write_committed` makes a job restartable: output goes to a private
  staging folder and becomes visible only through one directory rename, so a
  reader sees either nothing or the whole result, and a rerun after a stop
  never doubles rows.
* :func:`write_key_ranges` writes ORC folders of ascending key ranges and a small
  table of their bounds, so that :func:`read_key_ranges` opens only the files that
  can hold a key.  A key with very many rows spans several folders.
* :func:`append_jdbc` / :func:`read_jdbc` are the SQL serving store.
"""

from __future__ import annotations

import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

DEFAULT_FORMAT = "orc"
# By default ORC sorts a file's distinct strings in a tree, which took a third of the JVM's time when scored links were stored.
FORMAT_OPTIONS = {"orc": {"orc.dictionary.key.threshold": "0"}}


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def remove_own_path(spark: SparkSession, path: str) -> None:
    """Delete a folder that the calling job created itself earlier in the same run."""
    fs, hpath = _fs_path(spark, path)
    fs.delete(hpath, True)


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_path(spark, path)
    return bool(fs.exists(hpath))


def write_table(df: DataFrame, path: str, fmt: str = DEFAULT_FORMAT, mode: str = "errorifexists", **options) -> None:
    """Write a columnar table; the default mode fails if ``path`` exists."""
    df.write.format(fmt).mode(mode).options(**FORMAT_OPTIONS.get(fmt, {}) | options).save(path)


def read_stored(spark: SparkSession, path: str, fmt: str = DEFAULT_FORMAT) -> DataFrame:
    return spark.read.format(fmt).load(path)


def write_committed(df: DataFrame, path: str, fmt: str = DEFAULT_FORMAT, **options) -> bool:
    """Write ``df`` to ``path`` exactly once, visible all at once.

    Returns False when a previous run already committed ``path`` (the job is
    then a no-op), True when this call committed it.  Partial output of an
    interrupted run stays in its own staging folder, which readers of
    ``path`` never see.
    """
    spark = df.sparkSession
    if path_exists(spark, path):
        return False
    staging = f"{path.rstrip('/')}._staging-{uuid.uuid4().hex[:12]}"
    df.write.format(fmt).mode("errorifexists").options(**FORMAT_OPTIONS.get(fmt, {}) | options).save(staging)
    fs, src = _fs_path(spark, staging)
    _, dst = _fs_path(spark, path)
    parent = dst.getParent()
    if parent is not None and not fs.exists(parent):
        fs.mkdirs(parent)
    context = spark.sparkContext._jvm.org.apache.hadoop.fs.FileContext.getFileContext(dst.toUri(), spark.sparkContext._jsc.hadoopConfiguration())
    options = spark.sparkContext._gateway.new_array(spark.sparkContext._jvm.org.apache.hadoop.fs.Options.Rename, 0)
    try:
        context.rename(fs.makeQualified(src), fs.makeQualified(dst), options)  # fails if another writer was first
    except Py4JJavaError:
        if fs.exists(dst):
            return False
        raise
    return True


def _subfolders(spark: SparkSession, path: str, prefix: str) -> list[str]:
    fs, root = _fs_path(spark, path)
    names = [x.getPath().getName() for x in fs.listStatus(root)] if fs.exists(root) else []
    return sorted(n for n in names if n.startswith(prefix))


def write_key_ranges(
    df: DataFrame, path: str, key: str, then_by: str, mode: str = "append", ranges: int | None = None, load: str | None = None
) -> None:
    """Publish rows for lookups by ``key``.

    Rows are cut into ``ranges`` folders by ``key`` and ``then_by``; the second column lets one key fill
    several of them.  The load becomes visible when its bounds are committed.  ``load`` names it: a load that was
    committed under this name is not repeated.  Modes are ``append``, ``errorifexists`` and ``overwrite``, which starts a
    new edition and leaves the files of the old one.
    """
    spark = df.sparkSession
    editions = _subfolders(spark, f"{path}/bounds", "edition=")
    if mode not in ("append", "errorifexists", "overwrite") or (mode == "errorifexists" and editions):
        raise ValueError(f"cannot write to {path} in mode {mode!r}" + (": it exists" if editions else ""))
    edition = editions[-1] if editions and mode == "append" else f"edition={len(editions):05d}"
    load = load or uuid.uuid4().hex[:12]
    if path_exists(spark, f"{path}/bounds/{edition}/load={load}"):
        return
    folder = f"{load}-{uuid.uuid4().hex[:12]}"
    n = ranges or int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = df.repartitionByRange(n, key, then_by).withColumn("range", F.spark_partition_id()).sortWithinPartitions("range", key, then_by)
    rows.write.partitionBy("range").option("orc.bloom.filter.columns", key).options(**FORMAT_OPTIONS["orc"]).orc(f"{path}/rows/{folder}")
    written = spark.read.schema(rows.schema).orc(f"{path}/rows/{folder}")
    bounds = written.groupBy("range").agg(F.min(key).alias("low"), F.max(key).alias("high"), F.count(F.lit(1)).alias("rows"))
    bounds = bounds.select(F.concat(F.lit(f"{folder}/range="), F.col("range")).alias("folder"), "low", "high", "rows")
    write_committed(bounds.coalesce(1), f"{path}/bounds/{edition}/load={load}", fmt="parquet")


def read_key_ranges(spark: SparkSession, path: str, schema: StructType, key: str, values: list | None = None) -> DataFrame:
    """Published rows, of the given key values only if there are any; ``values`` is a caller's list and goes into the plan."""
    edition = _subfolders(spark, f"{path}/bounds", "edition=")[-1]
    bounds = spark.read.parquet(f"{path}/bounds/{edition}")
    if values is not None:
        wanted = F.array(*[F.lit(v).cast(schema[key].dataType) for v in values])
        bounds = bounds.where(F.exists(wanted, lambda v: v.between(F.col("low"), F.col("high"))))
    folders = [f"{path}/rows/{r.folder}" for r in bounds.select("folder").collect()]  # one per file at most
    rows = spark.read.schema(schema).orc(folders) if folders else spark.createDataFrame([], schema)
    return rows if values is None else rows.where(F.col(key).isin(values))


def append_jdbc(
    df: DataFrame,
    url: str,
    table: str,
    properties: dict | None = None,
    mode: str = "append",
    max_connections: int = 8,
    batch_size: int = 10000,
) -> None:
    """Append to a SQL table; connections are capped by ``max_connections``."""
    props = dict(properties or {})
    props.setdefault("batchsize", str(batch_size))
    props.setdefault("numPartitions", str(max_connections))
    df.write.jdbc(url=url, table=table, mode=mode, properties=props)


def read_jdbc(
    spark: SparkSession, url: str, table: str, properties: dict | None = None, split_by: str | None = None, connections: int = 8
) -> DataFrame:
    """A SQL table; filters on the result run in the database.

    With ``split_by``, a numeric column, its range is read over several connections; NULLs come with the first.
    """
    props = dict(properties or {})
    if split_by is None:
        return spark.read.jdbc(url=url, table=table, properties=props)
    column = spark.sparkContext._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(url).quoteIdentifier(split_by)
    ends = spark.read.jdbc(url=url, table=f"(SELECT MIN({column}) AS A, MAX({column}) AS B FROM {table}) ENDS", properties=props).first()
    if ends[0] is None:
        return spark.read.jdbc(url=url, table=table, properties=props)
    return spark.read.jdbc(
        url=url, table=table, column=split_by, lowerBound=ends[0], upperBound=ends[1] + 1, numPartitions=connections, properties=props
    )


def write_json_lines(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """JSON Lines export that keeps NULL fields as explicit nulls."""
    df.write.mode(mode).option("ignoreNullFields", "false").json(path)
