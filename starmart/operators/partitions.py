"""Dealing rows by key over enough tasks for each to sort or group its part in memory."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame

# Rows of a part: sorted with all their text they take a few hundred MB of a task.
ROWS_PER_TASK = 500_000


def gather(df: DataFrame, *keys: str, n_rows: int | None = None, rows_per_task: int | None = None) -> DataFrame:
    """``df`` with the rows of one key in one part, in as many parts as its size asks for.

    The session's number of shuffle partitions does not grow with the input, so the parts of a
    large table would no longer fit in memory and be spilled. ``n_rows`` is the number of rows or
    a bound of it; without it the rows are counted, which is cheap for tables read from files only.
    """
    n_rows = df.count() if n_rows is None else n_rows
    parts = math.ceil(n_rows / (rows_per_task or ROWS_PER_TASK))
    if parts <= 1:
        return df.repartition(*keys)
    return df.repartition(max(parts, df.sparkSession.sparkContext.defaultParallelism), *keys)
