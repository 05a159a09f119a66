"""Row comparison helpers shared by the tests."""

from __future__ import annotations

import collections
import datetime
import os

import duckdb


def _norm(value):
    if isinstance(value, float):
        return round(value, 9)
    if isinstance(value, datetime.datetime) and value.tzinfo is not None:
        return value.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    return value


def rows_of(df) -> collections.Counter:
    """The rows of a Spark DataFrame as a multiset of tuples."""
    return collections.Counter(tuple(_norm(v) for v in r) for r in df.collect())


def duckdb_rows(tables_dir: str, sql: str) -> collections.Counter:
    """The rows of a DuckDB statement over the Parquet tables of ``tables_dir``."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in os.listdir(tables_dir):
        if name.endswith(".parquet"):
            con.execute(
                f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{os.path.join(tables_dir, name)}')"
            )
    return collections.Counter(tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall())


def assert_same_rows(actual: collections.Counter, expected: collections.Counter) -> None:
    missing = expected - actual
    extra = actual - expected
    assert not missing and not extra, (
        f"missing {sum(missing.values())} e.g. {list(missing)[:3]}; "
        f"extra {sum(extra.values())} e.g. {list(extra)[:3]}"
    )
