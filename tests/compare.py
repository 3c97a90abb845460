"""Row comparison between a Spark DataFrame and DuckDB SQL over the raw tables."""

from __future__ import annotations

import datetime
import math

import duckdb

from reelstats.sources.raw import TABLE_SCHEMAS, table_path


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in (n for n in TABLE_SCHEMAS if n in sql):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(data_dir, name)}')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(value, digits: int):
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        if value == 0:
            return 0.0
        return float(f"{value:.{digits}g}")
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v, digits) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, _norm(v, digits)) for k, v in value.items()))
    if isinstance(value, datetime.datetime) and value.tzinfo is not None:
        return value.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if hasattr(value, "asDict"):
        return tuple(_norm(v, digits) for v in value)
    return value


def normalized(rows, digits: int = 10) -> list[tuple]:
    out = [tuple(_norm(v, digits) for v in row) for row in rows]
    return sorted(out, key=lambda r: tuple((v is None, str(type(v)), str(v)) for v in r))


def assert_same_rows(df, data_dir: str, sql: str, digits: int = 10) -> None:
    columns, expected = duckdb_rows(data_dir, sql)
    assert df.columns == list(columns), (df.columns, columns)
    got = normalized(df.collect(), digits)
    want = normalized(expected, digits)
    assert len(got) == len(want), (len(got), len(want))
    mismatches = [(g, w) for g, w in zip(got, want) if g != w]
    assert not mismatches, mismatches[:5]
