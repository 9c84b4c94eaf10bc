"""Comparing a Spark result with rows from DuckDB or Python, ignoring order."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.compute as pc

SQL_DIR = Path(__file__).resolve().parents[1] / "brook" / "plans" / "sql"


def _normalise_table(table: pa.Table) -> list[tuple]:
    cols = []
    for col in table.columns:
        t = col.type
        if pa.types.is_timestamp(t):
            col = pc.cast(col, pa.timestamp("us", tz=t.tz)).cast(pa.int64())
        elif pa.types.is_date(t):
            col = pc.cast(col, pa.date32()).cast(pa.int32())
        elif pa.types.is_large_string(t):
            col = col.cast(pa.string())
        cols.append(col.to_pylist())
    rows = []
    for row in zip(*cols):
        rows.append(tuple(_scalar(v) for v in row))
    return rows


def _scalar(v):
    if isinstance(v, float):
        return None if math.isnan(v) else float(f"{v:.9g}")
    if isinstance(v, bytes | bytearray | memoryview):
        return bytes(v)
    if isinstance(v, int) and not isinstance(v, bool):
        return v
    return v


def _key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def sorted_rows(table: pa.Table) -> list[tuple]:
    return sorted(_normalise_table(table), key=_key)


def duckdb_rows(sql: str, data_dir: str, tables: list[str]) -> pa.Table:
    con = duckdb.connect()
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.sql(sql).to_arrow_table()


def oracle_sql(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


TABLES = ["event_records", "sentence_records", "socket_lines", "landed_files", "stop_words", "events", "source_event_records"]


def assert_matches_oracle(df, name: str, data_dir: str) -> None:
    """The Spark frame equals the query's reference SQL run by DuckDB, as a multiset."""
    got = df.toArrow()
    want = duckdb_rows(oracle_sql(name), data_dir, TABLES)
    assert got.column_names == want.column_names, (got.column_names, want.column_names)
    g, w = sorted_rows(got), sorted_rows(want)
    assert len(g) == len(w), f"{name}: {len(g)} rows, expected {len(w)}"
    for a, b in zip(g, w):
        assert a == b, f"{name}: {a} != {b}"
