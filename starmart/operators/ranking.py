"""Exact rank questions answered without a global sort or a one-task window.

``count_to_reach`` finds how many of the largest values are needed to reach a
share of their total. Equal values are counted together and spread over tasks by
range. One total per range tells in which of them the running total crosses the
target, and only that range is summed value by value.
"""

from __future__ import annotations

import math
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.session import checkpoint_root

EXACT = "decimal(24,6)"


def count_to_reach(values: DataFrame, col: str, share: float) -> tuple[int, int]:
    """(number of rows, smallest k whose k largest positive values sum to >= share * total).

    total is the sum of the positive values; k is 0 when total is 0. Values
    are compared and summed as decimals with six places, so ties are exact.
    """
    checkpoint_root(values.sparkSession)
    counted = values.groupBy(F.col(col).cast(EXACT).alias("value")).agg(F.count(F.lit(1)).alias("n"))
    ranges = counted.repartitionByRange("value").withColumn("part", F.spark_partition_id()).checkpoint(eager=True)
    n_rows = int(ranges.agg(F.sum("n")).first()[0] or 0)
    positive = ranges.where("value > 0").withColumn("amount", F.col("value") * F.col("n"))
    parts = positive.groupBy("part").agg(F.sum("n").alias("n"), F.sum("amount").alias("amount"), F.max("value").alias("top"))
    totals = sorted(parts.collect(), key=lambda row: row["top"], reverse=True)
    target = Decimal(str(share)) * sum(row["amount"] for row in totals)
    if target <= 0:
        return n_rows, 0
    taken, reached = 0, Decimal(0)
    for row in totals:
        if reached + row["amount"] >= target:
            break
        taken, reached = taken + row["n"], reached + row["amount"]
    earlier = Window.partitionBy("part").orderBy(F.col("value").desc()).rowsBetween(Window.unboundedPreceding, -1)
    crossing = (
        positive.where(F.col("part") == row["part"])
        .withColumn("n_before", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
        .withColumn("amount_before", F.coalesce(F.sum("amount").over(earlier), F.lit(0)))
        .where(F.col("amount_before") + F.col("amount") >= F.lit(target - reached))
        .orderBy(F.col("value").desc())
        .first()
    )
    missing = target - reached - crossing["amount_before"]
    return n_rows, taken + crossing["n_before"] + math.ceil(missing / crossing["value"])
