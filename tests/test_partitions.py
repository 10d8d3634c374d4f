"""Large tables are dealt over parts that fit in memory, whatever the session's number of partitions."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from starmart.config import JOB_CONFIG, SOURCE_COLUMNS
from starmart.operators import checks, partitions
from starmart.operators.versions import latest_per_key
from starmart.plans import jobs, reports
from starmart.plans import maintenance as M
from starmart.plans import payments as P
from starmart.sources.tables import TableStore

BY_SIZE = "REPARTITION_BY_NUM"


@pytest.fixture()
def plan_of(capsys):
    def plan(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return plan


def test_parts_grow_with_the_rows(spark, plan_of, monkeypatch):
    monkeypatch.setattr(partitions, "ROWS_PER_TASK", 10)
    rows = spark.range(1000).select(F.col("id").cast("string").alias("u"), F.lit("2020").alias("t"), F.lit("x").alias("v"))
    assert partitions.gather(rows, "u").rdd.getNumPartitions() == 100
    latest = latest_per_key(rows, ["u"], "t", ["v"])
    assert BY_SIZE in plan_of(latest)
    assert latest.count() == 1000


def test_unique_rows_are_gathered_before_they_are_counted(spark, plan_of):
    rows = spark.createDataFrame([("a", "b"), ("a", "b"), ("a", None), ("a", None), ("c", "")], "k string, v string")
    found = checks.check_grain(rows, ["k", "v"])
    assert "REPARTITION" in plan_of(found)
    assert set(map(tuple, found.collect())) == {("a", "b", 2), ("a", None, 2)}


def test_cube_cells_are_counted_in_parts_by_size(spark, small_dir, plan_of, monkeypatch):
    monkeypatch.setattr(reports, "ROWS_PER_TASK", 400)
    assert BY_SIZE in plan_of(jobs.amount_cube(spark, small_dir))


def test_clean_and_quarantined_rows_are_written_without_sorting_them_apart(spark, odd_dir, monkeypatch):
    split = []
    replace = TableStore.replace

    def noted(self, df, name, partition_by=()):
        split.extend(partition_by)
        return replace(self, df, name, partition_by)

    monkeypatch.setattr(TableStore, "replace", noted)
    quarantine = jobs.validate_raw_transactions(spark, odd_dir)
    assert split == []
    stored = spark.table("transactions_clean").select(*SOURCE_COLUMNS).unionByName(quarantine.select(*SOURCE_COLUMNS))
    history = jobs.staged(spark, odd_dir).select(*SOURCE_COLUMNS)
    assert stored.exceptAll(history).isEmpty() and history.exceptAll(stored).isEmpty()


def test_a_large_delivery_meets_the_stored_versions_once(spark, small_dir, monkeypatch):
    cfg = P.MartConfig(load_date=JOB_CONFIG.load_date, broadcast_max_rows=0)
    store = jobs.job_store(spark, "large_delivery")
    M.initial_mart(spark, jobs.staged(spark, small_dir), store, cfg)
    before = sorted(map(tuple, store.read(P.FACT).collect()), key=repr)
    # Joins that look for the touched keys in both tables would shuffle each of them several times.
    monkeypatch.setattr(M, "merge_latest", None)
    delivered = store.read(M.LATEST)
    assert sorted(map(tuple, M.merge_rows_into_mart(spark, store, delivered, cfg).collect()), key=repr) == before
