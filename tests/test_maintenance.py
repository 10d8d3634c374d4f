"""Incremental upkeep takes the same result whether its inputs are broadcast or shuffled."""

from __future__ import annotations

import datetime as dt
import glob
from dataclasses import replace

import compare
import pyarrow.parquet as pq
import pytest
from starmart.config import JOB_CONFIG, SOURCE_COLUMNS
from starmart.plans import jobs
from starmart.plans import maintenance as M
from starmart.plans import payments as P
from starmart.sources import tables
from starmart.sources.tables import TableStore


def test_user_merge_same_with_and_without_broadcast(spark):
    prior = spark.createDataFrame(
        [
            ("-1", "-1", "1900-01-01", "1900-01-01", dt.date(2025, 1, 1), "prod"),
            ("k1", "u1", "2024-01-10", "2024-01-01", dt.date(2025, 1, 1), "prod"),
            ("k2", "u2", "2024-02-10", "2024-02-01", dt.date(2025, 1, 1), "prod"),
        ],
        "sk string, bk string, dt_ultima_transacao string, dt_primeira_transacao string, dt_incl_reg date, usr_incl_reg string",
    )
    rows = spark.createDataFrame(
        [
            ("1", "u1", "2024-03-01 10:00:00.000"),  # widens u1
            ("2", "u2", "2024-02-05 10:00:00.000"),  # inside u2's span: unchanged
            ("3", "u3", "2024-04-01 10:00:00.000"),  # new user
            ("4", "", "2024-04-01 10:00:00.000"),  # blank user: ignored
            ("5", "u3", None),  # no time: ignored
        ],
        "cd_transacao string, cd_usuario string, dt_hr_transacao string",
    )
    load = dt.date(2025, 1, 20)
    a = sorted(map(tuple, M.merge_user_activity(prior, rows, load, "prod").collect()), key=repr)
    b = sorted(map(tuple, M.merge_user_activity(prior, rows, load, "prod", broadcast_max_rows=0).collect()), key=repr)
    assert a == b
    by_bk = {r[1]: r for r in a}
    assert by_bk["u1"][2:5] == ("2024-03-01", "2024-01-01", load)
    assert by_bk["u2"][2:5] == ("2024-02-10", "2024-02-01", dt.date(2025, 1, 1))
    assert by_bk["u3"][2:4] == ("2024-04-01", "2024-04-01")
    assert len(a) == 4


def test_a_merge_without_broadcast_ranks_only_transactions_that_may_be_touched(spark, small_dir, monkeypatch):
    cfg = replace(JOB_CONFIG, broadcast_max_rows=0)
    store = jobs.job_store(spark, "few_touched")
    M.initial_mart(spark, jobs.staged(spark, small_dir), store, cfg)
    before = {tuple(row) for row in store.read(P.FACT).collect()}
    stored = store.read(M.LATEST).where("cd_transacao <> '' AND cd_usuario <> ''").orderBy("cd_transacao").limit(3)
    # Made up for the test: three stored transactions get a later version with another amount.
    rows = spark.createDataFrame(
        [row.asDict() | {"dt_hr_transacao": "2029-01-01 10:00:00.000", "vlr_transacao": "7.25"} for row in stored.collect()], stored.schema
    )
    ranked = []
    latest_versions = P.latest_versions

    def noted(staged, *args, **kwargs):
        ranked.append(staged.count())
        return latest_versions(staged, *args, **kwargs)

    monkeypatch.setattr(P, "latest_versions", noted)
    after = {tuple(row) for row in M.merge_rows_into_mart(spark, store, rows, cfg).collect()}
    assert len(ranked) == 1 and ranked[0] < 20
    assert len(after) == len(before) and len(after - before) == 3
    assert {row[8] for row in after - before} == {7.25}


@pytest.mark.parametrize("broadcast_max_rows", [0, 200_000])
def test_merges_into_a_large_table_write_only_what_they_may_touch(spark, small_dir, monkeypatch, broadcast_max_rows):
    monkeypatch.setattr(tables, "SMALL_TABLE", 0)
    cfg = replace(JOB_CONFIG, broadcast_max_rows=broadcast_max_rows)
    store = jobs.job_store(spark, "touched_only")
    history = jobs.staged(spark, small_dir)
    M.initial_mart(spark, history, store, cfg)
    delivered = M.feed_as_history_text(jobs.feed(spark, small_dir)).limit(90).collect()
    written = {}
    write_files = TableStore.write_files

    def noted(self, df, name, partition_by=()):
        path = write_files(self, df, name, partition_by)
        written.setdefault(name, []).append(spark.read.parquet(path).count())
        return path

    monkeypatch.setattr(TableStore, "write_files", noted)
    schema = history.select(*SOURCE_COLUMNS).schema
    for part in (delivered[:40], delivered[30:]):
        M.merge_rows_into_mart(spark, store, spark.createDataFrame(part, schema), cfg)
    n_facts = store.read(P.FACT).count()
    assert max(written[P.FACT]) < n_facts / 4 and max(written[M.LATEST]) < n_facts / 4
    everything = history.select(*SOURCE_COLUMNS).unionByName(spark.createDataFrame(delivered, schema))
    rebuilt = P.fact_transactions(everything, P.build_dimensions(spark, everything, cfg), cfg)
    merged = TableStore(spark, store.schema).read(P.FACT)
    assert sorted(map(tuple, merged.collect()), key=repr) == sorted(map(tuple, rebuilt.collect()), key=repr)


def test_merging_the_same_delivery_twice_changes_nothing(spark, small_dir):
    store = jobs.job_store(spark, "twice")
    M.initial_mart(spark, jobs.staged(spark, small_dir), store, replace(JOB_CONFIG, load_date=dt.date(2025, 1, 1)))
    rows = M.feed_as_history_text(jobs.feed(spark, small_dir))
    once = sorted(map(tuple, M.merge_rows_into_mart(spark, store, rows, JOB_CONFIG).collect()), key=repr)
    twice = sorted(map(tuple, M.merge_rows_into_mart(spark, store, rows, JOB_CONFIG).collect()), key=repr)
    assert once == twice


def test_backfill_resumes_without_redoing_finished_months(spark, small_dir):
    store = jobs.job_store(spark, "backfill")
    target = f"{store.root}/fact_by_month"
    history = jobs.staged(spark, small_dir)
    first = M.backfill_fact_by_month(spark, history, store, target, JOB_CONFIG, months_per_step=5)
    rows = sorted(map(tuple, first.collect()), key=repr)
    logged = M._finished_months(spark, f"{target}_progress")
    # A rerun finds every month done and the staging recorded: it writes nothing and reads the same rows.
    again = M.backfill_fact_by_month(spark, history, store, target, JOB_CONFIG, months_per_step=5)
    assert sorted(map(tuple, again.collect()), key=repr) == rows
    assert M._finished_months(spark, f"{target}_progress") == logged
    assert {r[-1] for r in rows} <= logged
    for folder in (target, f"{target}_staging"):
        # Keys of hex digits take twice the space with the default codec.
        codecs = {pq.ParquetFile(file).metadata.row_group(0).column(0).compression for file in glob.glob(f"{folder}/mes=*/*.parquet")}
        assert codecs == {"ZSTD"}


def test_refreshing_twice_gives_the_same_tables(spark, small_dir):
    store = jobs.job_store(spark, "refresh_twice")
    history = jobs.staged(spark, small_dir)
    first = {r["table_name"]: r["row_count"] for r in P.refresh_mart(spark, history, store, JOB_CONFIG).collect()}
    fact = sorted(map(tuple, store.read(P.FACT).collect()), key=repr)
    second = {r["table_name"]: r["row_count"] for r in P.refresh_mart(spark, history, store, JOB_CONFIG).collect()}
    assert first == second
    assert sorted(map(tuple, store.read(P.FACT).collect()), key=repr) == fact
