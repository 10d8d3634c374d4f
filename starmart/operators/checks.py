"""Data checks. Each returns its violations; an empty result is a pass.

A check is a lazy DataFrame, so ``isEmpty()`` brings only the verdict to the
driver. Nearly every combination that should be unique is, so these are gathered
before they are counted; other counts happen map-side first, so hot values cost no skew.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.config import UNKNOWN_KEY
from starmart.operators.versions import per_key


class CheckFailed(RuntimeError):
    """A data check returned violations."""


def check_grain(df: DataFrame, cols: Sequence[str], count_col: str = "n_rows") -> DataFrame:
    """Combinations of ``cols`` (NULL a value of its own) found in more than one row."""
    return per_key(df.select(*cols), cols, F.count(F.lit(1)).alias(count_col)).where(F.col(count_col) > 1)


def check_unique(df: DataFrame, col: str, count_col: str = "n_rows") -> DataFrame:
    """Non-NULL values of ``col`` found in more than one row."""
    return check_grain(df.where(F.col(col).isNotNull()), [col], count_col)


def check_not_null(df: DataFrame, col: str) -> DataFrame:
    """Rows whose ``col`` is NULL ('' is a value)."""
    return df.where(F.col(col).isNull())


def check_foreign_keys(fact: DataFrame, dims: Mapping[str, DataFrame], dim_key: str = "sk") -> DataFrame:
    """Per fact key column: number of fact rows whose key is absent from its dimension.

    Fact keys are reduced to distinct values with their row counts before the
    anti-join, so the join sees one row per key value, whatever its skew.
    """
    parts = []
    for fk, dim in dims.items():
        counts = fact.groupBy(F.col(fk).alias("k")).agg(F.count(F.lit(1)).alias("n"))
        missing = counts.join(dim.select(F.col(dim_key).alias("k")).distinct(), "k", "left_anti")
        parts.append(missing.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("n_orphans")).select(
            F.lit(fk).alias("fk_column"), "n_orphans"
        ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_dimension_keys(dims: Mapping[str, DataFrame], dim_key: str = "sk") -> DataFrame:
    """Repeated surrogate keys per dimension, and unknown members not present exactly once."""
    parts = []
    for name, dim in dims.items():
        counts = dim.groupBy(F.col(dim_key).alias("sk")).agg(F.count(F.lit(1)).alias("n_rows"))
        repeated = counts.where(F.col("n_rows") > 1)
        unknown = counts.where(F.col("sk") == F.lit(UNKNOWN_KEY)).select("n_rows")
        unknown_count = unknown.agg(F.coalesce(F.sum("n_rows"), F.lit(0)).cast("bigint").alias("n_rows"))
        missing_unknown = unknown_count.where(F.col("n_rows") == 0).select(F.lit(UNKNOWN_KEY).alias("sk"), "n_rows")
        parts.append(
            repeated.unionByName(missing_unknown).select(F.lit(name).alias("dimension"), "sk", "n_rows")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def assert_passes(violations: DataFrame, what: str) -> None:
    """Raise CheckFailed naming ``what`` when the check has any violation."""
    if not violations.isEmpty():
        sample = violations.limit(5).collect()
        raise CheckFailed(f"{what} failed, e.g. {[r.asDict() for r in sample]}")
