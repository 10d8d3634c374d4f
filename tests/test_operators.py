"""Column functions and DataFrame operators on small rows built here, odd rows included."""

from __future__ import annotations

import datetime as dt
import hashlib
import random

import pytest
from pyspark.sql import functions as F

from starmart.functions import dates, text
from starmart.functions.keys import surrogate_key
from starmart.operators import checks
from starmart.operators.lookups import hot_keys, lookup_key
from starmart.operators.versions import first_and_last, latest_per_key


def md5(s: str) -> str:
    return hashlib.md5(s.encode("utf-8")).hexdigest()


def test_surrogate_keys_are_md5_of_the_text(spark):
    df = spark.createDataFrame([("42", "São Paulo", "SP"), (None, "Recife", None), ("", "", "")], "u string, c string, s string")
    rows = df.select(surrogate_key("u").alias("k1"), surrogate_key("c", "s").alias("k2")).collect()
    assert rows[0]["k1"] == md5("42") and rows[0]["k2"] == md5("São PauloSP")
    assert rows[1]["k1"] is None and rows[1]["k2"] is None
    assert rows[2]["k1"] == md5("") and rows[2]["k2"] == md5("")


def test_text_cleaning_rules(spark):
    df = spark.createDataFrame([("<null>", "aprovada", "credit_card"), (None, "Recusada", "debit_card"), ("visa", "", None)], "b string, s string, p string")
    rows = df.select(
        text.null_if_sentinel("b").alias("b"),
        text.fold_case("s").alias("s"),
        text.recode("p", {"credit_card": "Cartão Crédito"}, "Cartão Débito").alias("p"),
        text.is_present("s").alias("present"),
    ).collect()
    assert [r["b"] for r in rows] == [None, None, "visa"]
    assert [r["s"] for r in rows] == ["APROVADA", "RECUSADA", ""]
    assert [r["p"] for r in rows] == ["Cartão Crédito", "Cartão Débito", "Cartão Débito"]
    assert [r["present"] for r in rows] == [True, True, False]


def test_event_time_text_parts(spark):
    df = spark.createDataFrame([("2024-02-29 23:59:59.123",), ("2024-13-01 00:00:00.000",), (None,), ("",)], "t string")
    rows = df.select(
        text.event_date_text("t").alias("d"),
        text.event_time_text("t").alias("h"),
        text.event_date_key("t").alias("k"),
        dates.parse_date_text("t").alias("p"),
    ).collect()
    assert (rows[0]["d"], rows[0]["h"], rows[0]["k"], rows[0]["p"]) == ("2024-02-29", "23:59:59.123", "20240229", dt.date(2024, 2, 29))
    assert rows[1]["p"] is None and rows[1]["k"] == "20241301"
    assert rows[2]["d"] is None and rows[3]["k"] == ""


def test_typed_values_to_history_text(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2024, 1, 2, 3, 4, 5, 678901), "50.4"), (dt.datetime(2024, 1, 2, 3, 4, 5), "-5"), (None, None)],
        "t timestamp_ntz, v string",
    ).withColumn("v", F.col("v").cast("decimal(12,2)"))
    rows = df.select(text.timestamp_ntz_text("t").alias("t"), text.decimal_text("v").alias("v")).collect()
    assert [(r["t"], r["v"]) for r in rows] == [("2024-01-02 03:04:05.678", "50.40"), ("2024-01-02 03:04:05.000", "-5.00"), (None, None)]


def test_comparison_dates(spark):
    days = [dt.date(2024, 3, 15), dt.date(2024, 12, 25), dt.date(2025, 1, 1), dt.date(2024, 2, 29)]
    df = spark.createDataFrame([(d,) for d in days], "d date")
    rows = df.select(dates.comparison_last_year("d").alias("a"), dates.same_date_last_year("d").alias("s")).collect()
    # Ordinary day: 52 weeks back, same weekday.
    assert rows[0]["a"] == dt.date(2023, 3, 17) and rows[0]["a"].weekday() == days[0].weekday()
    # Fixed days compare with the same date.
    assert rows[1]["a"] == dt.date(2023, 12, 25) and rows[2]["a"] == dt.date(2024, 1, 1)
    assert rows[3]["s"] == dt.date(2023, 2, 28)


def _brute_latest(rows, null_time_wins=False):
    best = {}
    for r in rows:
        k = (r[0], r[1])
        t = r[2]
        key = ((t is None) if null_time_wins else False, t is not None, t or "", *[(v is not None, v or "") for v in r[3:]])
        if k not in best or key > best[k][0]:
            best[k] = (key, r)
    return sorted((v[1] for v in best.values()), key=repr)


@pytest.mark.parametrize("null_time_wins", [False, True])
def test_latest_per_key_matches_brute_force(spark, null_time_wins):
    rng = random.Random(3)
    users = ["u1", "u2", None, ""]
    rows = []
    for _ in range(400):
        t = rng.choice([None, "2024-01-01 10:00:00.000", "2024-01-01 11:00:00.000", "2024-01-02 09:00:00.000"])
        rows.append((rng.choice(users), rng.choice(["t1", "t2", None]), t, rng.choice(["1.00", "2.00", None]), rng.choice(["a", "b", None])))
    # A hot key: one (user, transaction) holding a third of all rows.
    rows += [("hot", "t", "2024-01-01 10:00:00.000", str(i % 7) + ".00", "a") for i in range(200)]
    df = spark.createDataFrame(rows, "u string, tx string, t string, v string, b string").repartition(8)
    got = sorted((tuple(r) for r in latest_per_key(df, ["u", "tx"], "t", ["v", "b"], null_time_wins).collect()), key=repr)
    assert got == _brute_latest(rows, null_time_wins)


def test_first_and_last_versions(spark):
    rows = [("u", "t", "2024-01-01", "A"), ("u", "t", "2024-01-03", "C"), ("u", "t", "2024-01-02", "B"), ("v", "t", None, "X")]
    df = spark.createDataFrame(rows, "u string, tx string, t string, s string")
    out = {r["u"]: r for r in first_and_last(df, ["u", "tx"], "t", ["s"], {"s": F.col("s")}).collect()}
    assert (out["u"]["n_versions"], out["u"]["first_s"], out["u"]["last_s"]) == (3, "A", "C")
    assert out["v"]["first_s"] == "X" == out["v"]["last_s"]


def test_lookup_with_hot_keys_equals_plain_join(spark):
    rng = random.Random(5)
    probe_rows = [(f"tx{i}", "hot" if i % 3 == 0 else rng.choice(["a", "b", "c", "missing", None])) for i in range(3000)]
    df = spark.createDataFrame(probe_rows, "cd_transacao string, user string")
    dim = spark.createDataFrame([("hot",), ("a",), ("b",), ("c",)], "sk string")
    hot = hot_keys(df, F.col("user"), 0.2)
    assert hot == ["hot"]
    salted = lookup_key(df, dim, F.col("user"), "key", unknown="-1", hot=hot, salt_cols=("cd_transacao",))
    plain = lookup_key(df, dim, F.col("user"), "key", unknown="-1")
    assert sorted(map(tuple, salted.collect()), key=repr) == sorted(map(tuple, plain.collect()), key=repr)
    assert salted.where("user IS NULL OR user = 'missing'").where("key <> '-1'").count() == 0


def test_versions_are_gathered_by_key_before_they_are_sorted(spark, capsys):
    rows = [("1", "a", "2020", "x"), ("1", "a", "2021", "y"), (None, "a", "2020", "x"), (None, "a", "2019", "z"), ("", "", None, "x")]
    latest = latest_per_key(spark.createDataFrame(rows, "u string, tx string, t string, v string"), ["u", "tx"], "t", ["v"])
    latest.explain()
    assert "REPARTITION_BY_COL" in capsys.readouterr().out
    assert set(map(tuple, latest.collect())) == {rows[1], rows[2], rows[4]}


def test_checks(spark):
    df = spark.createDataFrame([("a", 1), ("a", 1), ("b", None), (None, 2), (None, 3)], "k string, v int")
    assert {(r["k"], r["n_rows"]) for r in checks.check_grain(df, ["k"]).collect()} == {("a", 2), (None, 2)}
    assert [(r["k"], r["n_rows"]) for r in checks.check_unique(df, "k").collect()] == [("a", 2)]
    assert checks.check_not_null(df, "v").count() == 1
    dims = {
        "dm_ok": spark.createDataFrame([("-1",), ("x",)], "sk string"),
        "dm_dup": spark.createDataFrame([("-1",), ("x",), ("x",)], "sk string"),
        "dm_no_unknown": spark.createDataFrame([("x",)], "sk string"),
        "dm_two_unknown": spark.createDataFrame([("-1",), ("-1",)], "sk string"),
    }
    found = {(r["dimension"], r["sk"], r["n_rows"]) for r in checks.check_dimension_keys(dims).collect()}
    assert found == {("dm_dup", "x", 2), ("dm_no_unknown", "-1", 0), ("dm_two_unknown", "-1", 2)}
    with pytest.raises(checks.CheckFailed):
        checks.assert_passes(checks.check_dimension_keys(dims), "dimension keys")
