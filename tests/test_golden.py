"""The mart on hand-worked transactions, where every expected value was worked out by hand.

The rows are made up for the test; they cover superseded versions, case
variants, placeholders, blanks, NULLs and dates outside the calendar.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from starmart.config import MartConfig
from starmart.operators import checks
from starmart.plans import jobs
from starmart.plans import payments as P
from starmart.sources.tables import MissingColumnsError

CFG = MartConfig(load_date=dt.date(2024, 2, 1), audit_user="test")
COLUMNS = "cd_transacao string, cd_usuario string, dt_hr_transacao string, vlr_transacao string, bd_cartao string, est_transacao string, mtd_captura string, mtd_pagamento string, mun_usuario string, uf_usuario string"
GOLDEN = [
    ("t1", "1", "2021-03-01 09:00:00.000", "10.50", "amex", "PENDING", "chip", "credit_card", "Recife", "PE"),
    ("t1", "1", "2021-03-02 10:15:30.250", "10.50", "visa", "PAID", "chip", "credit_card", "Recife", "PE"),
    ("t1", "2", "2021-03-01 12:00:00.000", "20", "visa", "paid", "ecommerce", "debit_card", "São Paulo", "SP"),
    ("t2", "2", "2021-07-03 23:59:59.999", "0.01", "<null>", "REFUSED", "<null>", "voucher", "São Paulo", "SP"),
    ("t3", "3", "2009-12-31 08:00:00.000", "-5.25", "", "", "", "", "", "RJ"),
    ("t4", None, "2029-12-26 00:00:00.000", None, None, None, None, None, "Niterói", None),
    ("t5", "3", "2029-12-27T07:30:00.500", "1e3", "Visa", "Paid", "chip", "credit_card", "Bom Jesus", "PI"),
    ("t6", "", "2012-02-29 18:45:00.100", "99.99", "elo", "PAID", "chip", "debit_card", "Bom Jesus", "RS"),
]


def h(x: str) -> str:
    return hashlib.md5(x.encode("utf-8")).hexdigest()


def _staged(spark, rows=GOLDEN):
    return P.stage_transactions(spark.createDataFrame(rows, COLUMNS))


def _fact(spark, rows=GOLDEN, cfg=CFG):
    staged = _staged(spark, rows)
    return P.fact_transactions(staged, P.build_dimensions(spark, staged, cfg), cfg)


def test_dimensions(spark):
    dims = P.build_dimensions(spark, _staged(spark), CFG)
    members = {t: {r[0] for r in d.select(d.columns[1]).collect()} - {"-1", "NÃO INFORMADO"} for t, d in dims.items()}
    assert members[P.BRAND] == {"amex", "visa", "Visa", "elo"}
    assert members[P.STATUS] == {"PENDING", "PAID", "REFUSED"}
    assert members[P.CAPTURE] == {"chip", "ecommerce", "<null>"}
    locations = {(r["ds_municipio"], r["ds_uf"]) for r in dims[P.LOCATION].where("sk <> '-1'").collect()}
    assert locations == {("Recife", "PE"), ("São Paulo", "SP"), ("Bom Jesus", "PI"), ("Bom Jesus", "RS")}
    payment = {r["sk"]: r["ds_mtd_pagamento"] for r in dims[P.PAYMENT].where("sk <> '-1'").collect()}
    assert payment == {h("credit_card"): "Cartão Crédito", h("debit_card"): "Cartão Débito", h("voucher"): "Cartão Débito"}
    users = {r["bk"]: (r["dt_primeira_transacao"], r["dt_ultima_transacao"]) for r in dims[P.USER].where("sk <> '-1'").collect()}
    assert users == {"1": ("2021-03-01", "2021-03-02"), "2": ("2021-03-01", "2021-07-03"), "3": ("2009-12-31", "2029-12-27")}
    for t, d in dims.items():
        assert d.where("sk = '-1'").count() == 1, t
        assert d.where("dt_incl_reg = DATE'2024-02-01' AND usr_incl_reg = 'test'").count() == d.count(), t


EXPECTED_FACT = {
    ("t1", h("1")): ("20210302", h("visa"), h("PAID"), h("RecifePE"), h("chip"), h("credit_card"), "10:15:30.250", 10.5),
    ("t1", h("2")): ("20210301", h("visa"), h("PAID"), h("São PauloSP"), h("ecommerce"), h("debit_card"), "12:00:00.000", 20.0),
    ("t2", h("2")): ("20210703", "-1", h("REFUSED"), h("São PauloSP"), h("<null>"), h("voucher"), "23:59:59.999", 0.01),
    ("t3", h("3")): ("-1", "-1", "-1", "-1", "-1", "-1", "08:00:00.000", -5.25),
    ("t4", "-1"): ("20291226", "-1", "-1", "-1", "-1", "-1", "00:00:00.000", None),
    ("t5", h("3")): ("-1", h("Visa"), h("PAID"), h("Bom JesusPI"), h("chip"), h("credit_card"), "07:30:00.500", 1000.0),
    ("t6", "-1"): ("20120229", h("elo"), h("PAID"), h("Bom JesusRS"), h("chip"), h("debit_card"), "18:45:00.100", 99.99),
}


def _by_key(fact):
    return {(r["cd_transacao"], r["dm_usuario_sk"]): tuple(r)[1:9] for r in fact.collect()}


def test_fact(spark):
    assert _by_key(_fact(spark)) == EXPECTED_FACT


def test_fact_as_written_misses_folded_statuses(spark):
    got = _by_key(_fact(spark, cfg=replace(CFG, as_written=True)))
    expected = dict(EXPECTED_FACT)
    for key in (("t1", h("2")), ("t5", h("3"))):
        row = list(expected[key])
        row[2] = "-1"
        expected[key] = tuple(row)
    assert got == expected


def _copies(**changes):
    base = dict(zip([c.split()[0] for c in COLUMNS.split(", ")], GOLDEN[1]))
    return [tuple({**base, **change}.values()) for change in changes["rows"]]


def test_amount_tie_goes_to_the_larger_value_in_any_order(spark):
    rows = _copies(rows=[{"vlr_transacao": "10.50"}, {"vlr_transacao": "20.00"}])
    for ordered in (rows, rows[::-1]):
        assert [r["vl_transacao"] for r in _fact(spark, ordered).collect()] == [20.0]


def test_null_time_loses_unless_as_written(spark):
    rows = _copies(rows=[{}, {"dt_hr_transacao": None}])
    assert [r["dm_tempo_sk"] for r in _fact(spark, rows).collect()] == ["20210302"]
    assert [r["dm_tempo_sk"] for r in _fact(spark, rows, replace(CFG, as_written=True)).collect()] == ["-1"]


def test_location_key_collision_stops_the_refresh(spark):
    rows = _copies(rows=[{"cd_transacao": "x1", "mun_usuario": "AB", "uf_usuario": "C"}, {"cd_transacao": "x2", "mun_usuario": "A", "uf_usuario": "BC"}])
    staged = _staged(spark, rows)
    dims = P.build_dimensions(spark, staged, CFG)
    found = checks.check_dimension_keys({P.LOCATION: dims[P.LOCATION]}).collect()
    assert [(r["sk"], r["n_rows"]) for r in found] == [(h("ABC"), 2)]
    with pytest.raises(checks.CheckFailed, match=P.LOCATION):
        P.refresh_mart(spark, staged, jobs.job_store(spark, "collision"), CFG)
    assert P.fact_transactions(staged, dims, CFG).count() == 4


def test_null_and_blank_users_both_fall_back(spark):
    rows = _copies(rows=[{"cd_usuario": None}, {"cd_usuario": ""}])
    fact = _fact(spark, rows)
    assert [r["dm_usuario_sk"] for r in fact.collect()] == ["-1", "-1"]
    assert [r["n_rows"] for r in checks.check_grain(fact, ["cd_transacao", "dm_usuario_sk"]).collect()] == [2]


def test_malformed_amount_fails_the_build(spark):
    for bad in ("", "1,5"):
        with pytest.raises(Exception, match="CAST_INVALID_INPUT"):
            _fact(spark, _copies(rows=[{"vlr_transacao": bad}])).collect()


def test_space_is_a_capture_member(spark):
    dims = P.build_dimensions(spark, _staged(spark, _copies(rows=[{"mtd_captura": " "}])), CFG)
    assert dims[P.CAPTURE].where("sk = md5(' ')").count() == 1


def test_typed_time_is_staged_as_text(spark):
    df = spark.createDataFrame(GOLDEN[1:2], COLUMNS).withColumn("dt_hr_transacao", F.lit("2021-03-02 10:00:00.5").cast("timestamp_ntz"))
    fact = _fact_from(spark, df)
    assert [r["hr_transacao"] for r in fact.collect()] == ["10:00:00.500"]


def _fact_from(spark, raw):
    staged = P.stage_transactions(raw)
    return P.fact_transactions(staged, P.build_dimensions(spark, staged, CFG), CFG)


def test_missing_column_is_named(spark):
    with pytest.raises(MissingColumnsError, match="uf_usuario"):
        P.stage_transactions(spark.createDataFrame(GOLDEN, COLUMNS).drop("uf_usuario"))


def test_no_rows(spark):
    staged = _staged(spark, [])
    dims = P.build_dimensions(spark, staged, CFG)
    for t, d in dims.items():
        assert d.count() == (7301 if t == P.CALENDAR else 1), t
    assert P.fact_transactions(staged, dims, CFG).count() == 0


CALENDAR_ROWS = {
    "2010-01-01": ("Sex", "2009-01-01", "2009-01-01", "2011-01-01", "2011-01-01", 53),
    "2012-02-29": ("Qua", "2011-02-28", "2011-03-02", "2013-02-28", "2013-02-27", 9),
    "2021-03-01": ("Seg", "2020-03-01", "2020-03-02", "2022-03-01", "2022-02-28", 9),
    "2021-07-03": ("Sab", "2020-07-03", "2020-07-04", "2022-07-03", "2022-07-02", 26),
    "2021-07-04": ("Dom", "2020-07-04", "2020-07-05", "2022-07-04", "2022-07-03", 26),
    "2021-12-25": ("Sab", "2020-12-25", "2020-12-25", "2022-12-25", "2022-12-25", 51),
    "2024-12-30": ("Seg", "2023-12-30", "2024-01-01", "2025-12-30", "2025-12-29", 1),
    "2029-12-26": ("Qua", "2028-12-26", "2028-12-27", "2030-12-26", "2030-12-25", 52),
}


def test_calendar(spark):
    cal = P.dim_calendar(spark, CFG)
    assert cal.count() == 7301
    days = cal.where("sk <> '-1'")
    assert days.agg(F.min("dt_data"), F.max("dt_data")).first() == (dt.date(2010, 1, 1), dt.date(2029, 12, 26))
    fixed = days.where("(month(dt_data) = 12 AND day(dt_data) IN (24, 25, 31)) OR (month(dt_data) = 1 AND day(dt_data) = 1)")
    assert fixed.count() == 79
    assert days.where("fl_fim_semana").count() == 2086
    assert P.dim_calendar(spark, replace(CFG, as_written=True)).where("sk <> '-1' AND fl_fim_semana").count() == 1043
    cols = ["ds_dia_semana_abreviado", "dt_data_mdm_aa", "dt_data_mds_aa", "dt_data_mdm_ap", "dt_data_mds_ap", "nr_semana"]
    got = {
        r["dt_data"].isoformat(): tuple(v.isoformat() if isinstance(v, dt.date) else v for v in (r[c] for c in cols))
        for r in days.where(F.col("dt_data").cast("string").isin(*CALENDAR_ROWS)).collect()
    }
    assert got == CALENDAR_ROWS
    assert cal.select("sk").distinct().count() == 7301
