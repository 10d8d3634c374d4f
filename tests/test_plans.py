"""Physical plans: the mart stays in the JVM, scans are pruned and filters pushed."""

from __future__ import annotations

import re

from starmart.config import JOB_CONFIG
from starmart.plans import jobs
from starmart.plans import payments as P


def _explain(df, capsys) -> str:
    capsys.readouterr()
    df.explain("formatted")
    return capsys.readouterr().out


def test_dimension_scan_reads_only_its_column_and_pushes_the_blank_filter(spark, small_dir, capsys):
    dim = P.dim_capture_method(jobs.staged(spark, small_dir), JOB_CONFIG)
    text = _explain(dim, capsys)
    assert "ReadSchema: struct<mtd_captura:string>" in text
    assert "IsNotNull(mtd_captura)" in text and "Not(EqualTo(mtd_captura,))" in text


def test_monthly_report_needs_no_single_partition_step(spark, small_dir, capsys):
    text = _explain(jobs.monthly_year_over_year(spark, small_dir), capsys)
    assert "SinglePartition" not in text


def test_computed_user_keys_equal_the_join_and_drop_a_shuffle(spark, odd_dir, capsys):
    staged = jobs.staged(spark, odd_dir)
    dims = P.build_dimensions(spark, staged, JOB_CONFIG)
    shuffled = {t: t == P.USER for t in P.DIMENSION_TABLES}
    no_broadcast = {t: not big for t, big in shuffled.items()}
    joined = P.fact_transactions(staged, dims, JOB_CONFIG, broadcast=no_broadcast)
    computed = P.fact_transactions(staged, dims, JOB_CONFIG, broadcast=no_broadcast, users_complete=True)
    # Planned as for a user dimension too large to broadcast, before adaptive execution sees its size.
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        computed_plan, joined_plan = _explain(computed, capsys), _explain(joined, capsys)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert sorted(map(tuple, computed.collect()), key=repr) == sorted(map(tuple, joined.collect()), key=repr)
    # The user join, the only one not broadcast, disappears with its shuffle.
    assert "SortMergeJoin" in joined_plan or "ShuffledHashJoin" in joined_plan
    assert "SortMergeJoin" not in computed_plan and "ShuffledHashJoin" not in computed_plan
    assert computed_plan.count("hashpartitioning(") < joined_plan.count("hashpartitioning(")
