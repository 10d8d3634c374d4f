"""Version handling: a record arrives in several versions; keep or compare them.

"Latest" is decided by the event time compared as text and then a fixed
tiebreak, so the choice never depends on row order or partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.operators.partitions import gather


def version_order(time: str, tiebreak: Sequence[str], null_time_wins: bool = False) -> list[Column]:
    """Sort columns putting the latest version first.

    NULL is the lowest value of every column, so it sorts last; with
    ``null_time_wins`` a NULL time sorts first instead.
    """
    t = F.col(time)
    first = t.desc_nulls_first() if null_time_wins else t.desc_nulls_last()
    return [first, *[F.col(c).desc_nulls_last() for c in tiebreak]]


def per_key(df: DataFrame, keys: Sequence[str], *results: Column, within: Sequence[str] = (), n_rows: int | None = None) -> DataFrame:
    """``df`` grouped by ``keys`` and ``within``, for keys that have few rows each and results that hold text.

    Such results are found by sorting. Partial results in each task would sort whole input files and
    still send nearly every row, so rows are gathered by key first and sorted once, in small parts.
    Rows that lack a key may be many under one key: only these are reduced before they move.
    ``within`` may be NULL or hold few values; ``n_rows`` is explained in ``gather``.
    """
    named = F.lit(True)
    for key in keys:
        named = named & F.coalesce(F.col(key).cast("string") != "", F.lit(False))
    n_rows = df.count() if n_rows is None else n_rows
    gathered = gather(df.where(named), *keys, n_rows=n_rows).groupBy(*keys, *within).agg(*results)
    return gathered.unionByName(df.where(~named).groupBy(*keys, *within).agg(*results))


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    time: str,
    tiebreak: Sequence[str],
    null_time_wins: bool = False,
    n_rows: int | None = None,
) -> DataFrame:
    """Keep the first row per key under ``version_order``.

    Computed as the maximum of an ordering struct (time, then tiebreak, then
    the row), see ``per_key``. NULL is the lowest value in a struct comparison,
    which is the descending, NULLs-last order; with ``null_time_wins`` a flag
    put first makes a NULL time the greatest instead.
    """
    ordered = [time, *tiebreak]
    flag = [F.col(time).isNull().alias("__time_missing")] if null_time_wins else []
    rest = [c for c in df.columns if c not in keys and c not in ordered]
    latest = F.struct(*flag, *[F.col(c) for c in ordered], *[F.col(c) for c in rest])
    best = per_key(df, keys, F.max(latest).alias("__latest"), n_rows=n_rows)
    return best.select(*[F.col(c) if c in keys else F.col(f"__latest.{c}").alias(c) for c in df.columns])


def _ordering_struct(time: str, tiebreak: Sequence[str], payload: Sequence[Column]) -> Column:
    """A struct that compares like the version order (NULL lowest field by field)."""
    fields = [F.col(time).alias("t"), *[F.col(c).alias(f"k{i}") for i, c in enumerate(tiebreak)]]
    return F.struct(*fields, *payload)


def first_and_last(
    df: DataFrame,
    keys: Sequence[str],
    time: str,
    tiebreak: Sequence[str],
    payload: dict[str, Column],
    extra: dict[str, Column] | None = None,
) -> DataFrame:
    """Per key: row count and the payload of the earliest and the latest version.

    Computed as min and max of an ordering struct, which aggregate map-side,
    so the shuffle carries at most one partial row per key and task.
    """
    pay = [expr.alias(name) for name, expr in payload.items()]
    s = _ordering_struct(time, tiebreak, pay)
    agg = df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_versions"),
        F.min(s).alias("__first"),
        F.max(s).alias("__last"),
        *[agg.alias(name) for name, agg in (extra or {}).items()],
    )
    cols = [F.col(k) for k in keys] + [F.col("n_versions")] + [F.col(n) for n in (extra or {})]
    for name in payload:
        cols.append(F.col(f"__first.{name}").alias(f"first_{name}"))
        cols.append(F.col(f"__last.{name}").alias(f"last_{name}"))
    return agg.select(*cols)
