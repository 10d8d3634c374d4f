"""How many of the largest values reach a share of the total."""

from decimal import Decimal

from pyspark.sql import functions as F

from starmart.operators.ranking import count_to_reach


def test_equal_values_reach_the_share_exactly(spark):
    assert count_to_reach(spark.createDataFrame([(0.01,)] * 5, "v double"), "v", 0.8) == (5, 4)
    assert count_to_reach(spark.createDataFrame([(None,), (-1.0,), (0.0,)], "v double"), "v", 0.8) == (3, 0)
    assert count_to_reach(spark.createDataFrame([], "v double"), "v", 0.8) == (0, 0)


def test_many_values_with_ties_match_a_sorted_sum(spark):
    table = spark.range(60_000).select((F.pmod(F.xxhash64("id"), F.lit(30_000)) / 100 - 20).alias("v"))
    values = sorted((Decimal(str(row["v"])).quantize(Decimal("0.01")) for row in table.collect()), reverse=True)
    for share in ("0.1", "0.8", "1"):
        target, reached, k = Decimal(share) * sum(v for v in values if v > 0), 0, 0
        while reached < target:
            reached, k = reached + values[k], k + 1
        assert count_to_reach(table, "v", float(share)) == (60_000, k)
