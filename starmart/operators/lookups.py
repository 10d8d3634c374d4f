"""Dimension key lookups for fact rows.

A lookup is a left equi-join from a computed probe key to a dimension's
surrogate key, so no fact row is ever lost; misses can fall back to the
unknown member. Two physical concerns are handled here rather than left to
chance:

* Broadcast only behind a size check: callers pass ``broadcast=True`` only
  after ``fits_broadcast`` has counted the (stored) dimension.
* Hot keys: when one key holds a large share of the fact rows (a corporate
  account), a shuffle join would send all of them to one task. Such keys are
  found by an aggregate whose result is bounded by 1 / share, their few
  dimension rows are broadcast, and their fact rows are spread over the
  shuffle by a deterministic salt that matches nothing.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Salted probe keys start with a control character, which no hex key contains.
_SALT_PREFIX = "\u0001hot-"
_SALT_BUCKETS = 1024


def fits_broadcast(dim: DataFrame, max_rows: int) -> bool:
    """True when the dimension has at most ``max_rows`` rows (counted, not estimated)."""
    return dim.limit(max_rows + 1).count() <= max_rows


def hot_keys(df: DataFrame, probe: Column, share: float) -> list[str]:
    """Probe-key values held by at least ``share`` of df's rows.

    The answer has at most 1 / share values, so collecting it is bounded.
    Aggregated map-side, so the hot key itself moves one row per task.
    """
    total = df.count()
    if total == 0 or share <= 0:
        return []
    threshold = max(2, math.ceil(share * total))
    rows = (
        df.select(probe.alias("k"))
        .where(F.col("k").isNotNull())
        .groupBy("k")
        .count()
        .where(F.col("count") >= threshold)
        .collect()
    )
    return sorted(r["k"] for r in rows)


def lookup_key(
    df: DataFrame,
    dim: DataFrame,
    probe: Column,
    out: str,
    dim_key: str = "sk",
    unknown: str | None = None,
    broadcast: bool = False,
    hot: Sequence[str] = (),
    salt_cols: Sequence[str] = (),
) -> DataFrame:
    """Add ``out`` = the dimension key equal to ``probe``, or ``unknown`` on a miss.

    ``hot`` lists probe values to resolve through a broadcast of their own
    dimension rows; ``salt_cols`` (deterministic columns of df) spread those
    rows across the shuffle of the remaining join.
    """
    k = f"__probe_{out}"
    keys = dim.select(F.col(dim_key).alias(out))
    staged = df.withColumn(k, probe)
    if broadcast or not hot:
        right = F.broadcast(keys) if broadcast else keys
        joined = staged.join(right, F.col(k) == F.col(out), "left").drop(k)
    else:
        hot_list = list(hot)
        hot_out, cold_key = f"__hot_{out}", f"__cold_{out}"
        hot_dim = F.broadcast(keys.where(F.col(out).isin(hot_list)).select(F.col(out).alias(hot_out)))
        is_hot = F.col(k).isin(hot_list)
        salt = F.pmod(F.xxhash64(*[F.col(c) for c in salt_cols] or [F.col(k)]), F.lit(_SALT_BUCKETS))
        salted = F.concat(F.lit(_SALT_PREFIX), salt.cast("string"))
        joined = (
            staged.join(hot_dim, F.col(k) == F.col(hot_out), "left")
            .withColumn(cold_key, F.when(is_hot, salted).otherwise(F.col(k)))
            .join(keys, F.col(cold_key) == F.col(out), "left")
            .withColumn(out, F.coalesce(F.col(hot_out), F.col(out)))
            .drop(k, hot_out, cold_key)
        )
    if unknown is not None:
        joined = joined.withColumn(out, F.coalesce(F.col(out), F.lit(unknown)))
    return joined
