"""Properties of the mart over generated transactions (small alphabets, so keys collide)."""

from __future__ import annotations

import datetime as dt
import uuid

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from starmart.config import MartConfig
from starmart.plans import maintenance as M
from starmart.plans import payments as P
from starmart.sources.tables import TableStore

CFG = MartConfig(load_date=dt.date(2024, 2, 1), audit_user="test")
COLUMNS = "cd_transacao string, cd_usuario string, dt_hr_transacao string, vlr_transacao string, bd_cartao string, est_transacao string, mtd_captura string, mtd_pagamento string, mun_usuario string, uf_usuario string"

texts = st.sampled_from([None, "", "a", "A", "b", "<null>", " "])
times = st.sampled_from([None, "2021-03-01 09:00:00.000", "2021-03-01 10:00:00.000", "2009-01-01 00:00:00.000", "2022-12-31 23:59:59.999"])
amounts = st.sampled_from([None, "1.00", "2.50", "-3"])
row = st.tuples(st.sampled_from(["t1", "t2", None]), st.sampled_from(["u1", "u2", "", None]), times, amounts, texts, texts, texts, texts, texts, texts)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(row, min_size=0, max_size=30), seed=st.integers(0, 3))
def test_fact_properties(spark, rows, seed):
    staged = P.stage_transactions(spark.createDataFrame(rows, COLUMNS))
    dims = P.build_dimensions(spark, staged, CFG)
    fact = P.fact_transactions(staged, dims, CFG)
    got = sorted(map(tuple, fact.collect()), key=repr)
    # One fact row per distinct (user, transaction) of the input.
    assert len(got) == len({(r[1], r[0]) for r in rows})
    # Every key is a member of its dimension (the unknown member included).
    for table, column in P.FACT_KEYS.items():
        members = {r["sk"] for r in dims[table].select("sk").collect()}
        assert {r[P.FACT_COLUMNS.index(column)] for r in got} <= members, table
    # Exactly one unknown member per dimension.
    for table, d in dims.items():
        assert d.where("sk = '-1'").count() == 1, table
    # Row order and partitioning do not change the result.
    shuffled = P.stage_transactions(spark.createDataFrame(rows[::-1], COLUMNS).repartition(3 + seed))
    again = P.fact_transactions(shuffled, P.build_dimensions(spark, shuffled, CFG), CFG)
    assert sorted(map(tuple, again.collect()), key=repr) == got


@settings(max_examples=2, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(row, min_size=4, max_size=16), cut=st.integers(1, 3))
def test_merged_deliveries_equal_a_rebuild(spark, rows, cut):
    # The last row always brings a user who has no event time.
    rows = [*rows, ("t9", "late", None, "1.00", *["a"] * 6)]
    name = f"merged_{uuid.uuid4().hex[:8]}"
    store = TableStore(spark, name)
    M.initial_mart(spark, spark.createDataFrame(rows[:cut], COLUMNS), store, CFG)
    for part in (rows[cut : cut + 2], rows[cut + 2 :]):
        M.merge_rows_into_mart(spark, store, spark.createDataFrame(part, COLUMNS), CFG)
    # A process with an empty catalog finds the same tables from their logs.
    for table in (*P.DIMENSION_TABLES, P.FACT, M.LATEST):
        spark.sql(f"DROP TABLE {name}.{table}")
    merged = TableStore(spark, name).read(P.FACT)
    everything = P.stage_transactions(spark.createDataFrame(rows, COLUMNS))
    rebuilt = P.fact_transactions(everything, P.build_dimensions(spark, everything, CFG), CFG)
    kept = [c for c in rebuilt.columns if c not in ("dt_incl_reg", "usr_incl_reg")]
    in_order = lambda fact: sorted(map(tuple, fact.select(kept).collect()), key=repr)
    assert in_order(merged) == in_order(rebuilt)
