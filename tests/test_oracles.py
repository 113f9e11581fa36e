"""Queries compared with their reference SQL run by DuckDB on the same tables."""

import datetime as dt
import math
import os
from collections import Counter

import duckdb
import pytest

from linklens.operators import sql
from linklens.plans import catalog

TABLES = ["profiles", "edges", "membership", "profile_changes", "link_log", "pair_reviews"]


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _rows(rows):
    return Counter(tuple(_norm(x) for x in r) for r in rows)


def _duck(folder):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sql.names())
def test_query_matches_reference_sql(spark, name, scale):
    folder = f"{os.environ['TEST_DATA_DIR'].rstrip('/')}/{scale}"
    query = getattr(catalog, f"{name}_query", None) or getattr(catalog, name)
    df = query(spark, folder)
    got = _rows(tuple(r) for r in df.collect())
    cur = _duck(folder).execute(sql.load(name))
    cols = [d[0] for d in cur.description]
    assert cols == df.columns
    want = _rows(cur.fetchall())
    assert sum(got.values()) == sum(want.values())
    assert got == want
