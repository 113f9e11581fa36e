"""Input tables: names, required columns and validated readers.

Every job declares the columns it needs.  They are checked against the file
footers (schema only) before any row is read, so a wrong input fails fast with
a clear message instead of deep inside a stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

PROFILE_ATTRIBUTES = ["name", "email_id", "phone_number", "address", "p2pe"]

REQUIRED_COLUMNS: dict[str, list[str]] = {
    "profiles": ["source_system_id", *PROFILE_ATTRIBUTES],
    "edges": ["tid1", "tid2"],
    "membership": ["source_system_id", "cluster_id"],
    "profile_changes": [
        "change_id", "source_system_id", "op", "changed_at", "loaded_at", *PROFILE_ATTRIBUTES,
    ],
    "link_log": ["log_id", "tid1", "tid2", "action", "rule", "score", "logged_at", "received_at"],
    "pair_reviews": ["review_id", "tid1", "tid2", "reviewer", "verdict", "reviewed_at"],
}


class MissingColumnsError(ValueError):
    """An input table lacks columns a job needs."""


def require_columns(df: DataFrame, columns: list[str], table: str) -> DataFrame:
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise MissingColumnsError(f"table {table!r} lacks required columns {missing}; has {df.columns}")
    return df


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one named input table from ``base`` and validate its columns."""
    if fmt == "parquet":
        df = spark.read.parquet(table_path(base, name))
    else:
        df = spark.read.format(fmt).load(f"{base.rstrip('/')}/{name}")
    required = REQUIRED_COLUMNS.get(name)
    if required:
        require_columns(df, required, name)
        df = df.select(*required)
    return df


def read_complete(spark: SparkSession, base: str, name: str) -> DataFrame:
    """One named input table with all its columns, for jobs that store it again."""
    return require_columns(spark.read.parquet(table_path(base, name)), REQUIRED_COLUMNS[name], name)


def read_inputs(spark: SparkSession, base: str, *names: str) -> list[DataFrame]:
    """Validate all named inputs first, then return their DataFrames."""
    return [read_table(spark, base, n) for n in names]
