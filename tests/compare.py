"""Helpers to compare a Spark result with a DuckDB statement over the same files."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

SOURCE_TABLES = ("card_transactions", "card_transaction_feed", "user_dim_prior")


def duckdb_rows(source_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in SOURCE_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _parts(row: tuple) -> tuple[tuple, tuple[float, ...]]:
    """The values of a row that must be equal, and those that may differ by rounding."""
    exact, floats = [], []
    for v in row:
        if isinstance(v, float) and not math.isnan(v):
            floats.append(v)
            exact.append("float")
        elif isinstance(v, decimal.Decimal):
            exact.append(str(round(v, 2)))
        else:
            exact.append(v.isoformat() if isinstance(v, dt.date) else v)
    return tuple(exact), tuple(floats)


def _alike(one: tuple, two: tuple) -> bool:
    return one[0] == two[0] and all(math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-6) for x, y in zip(one[1], two[1]))


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def diff(spark_result: tuple[list[str], list[tuple]], duck_result: tuple[list[str], list[tuple]]) -> str:
    """Empty when both results hold the same rows (any order); else a short report."""
    s_cols, s_rows = spark_result
    d_cols, d_rows = duck_result
    if list(s_cols) != list(d_cols):
        return f"columns differ: {s_cols} vs {d_cols}"
    if len(s_rows) != len(d_rows):
        return f"{len(s_rows)} rows in Spark, {len(d_rows)} in DuckDB"
    ours, theirs = (sorted(map(_parts, rows), key=lambda parts: (repr(parts[0]), parts[1])) for rows in (s_rows, d_rows))
    different = [(one, two) for one, two in zip(ours, theirs) if not _alike(one, two)]
    return f"{len(different)} rows differ, e.g. {different[:3]}" if different else ""
