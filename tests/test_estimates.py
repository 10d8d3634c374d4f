"""Jobs whose answer is an estimate or a random sample, checked against exact
brute-force results within the error each job promises."""

from __future__ import annotations

import math
import unicodedata
from collections import Counter

import duckdb
import pytest

import compare
from starmart.plans import jobs
from starmart.plans.reference_sql import reference_sql

STATEMENTS = reference_sql()


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_distinct_users_by_month_within_five_percent(spark, request, folder):
    source = request.getfixturevalue(folder)
    got = {r["month"]: r["users_estimate"] for r in jobs.approx_distinct_users_by_month(spark, source).collect()}
    _, exact_rows = compare.duckdb_rows(source, STATEMENTS["exact_distinct_users_by_month"])
    exact = dict(exact_rows)
    assert set(got) == set(exact)
    for month, n in exact.items():
        assert abs(got[month] - n) <= 0.05 * n, (month, got[month], n)


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_amount_quantiles_rank_within_one_percent(spark, request, folder):
    source = request.getfixturevalue(folder)
    got = {r["ds_bnd_cartao"]: r for r in jobs.approx_amount_quantiles_by_brand(spark, source).collect()}
    _, exact_rows = compare.duckdb_rows(source, STATEMENTS["exact_amount_quantile_ranks_by_brand"])
    exact = {brand: sorted(float(a) for a in amounts) for brand, amounts in exact_rows}
    assert set(got) == set(exact)
    for brand, amounts in exact.items():
        row = got[brand]
        assert row["n_amounts"] == len(amounts)
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = row[col]
            # Some rank r (1-based) holding value v must satisfy |r/n - q| <= 0.01.
            ranks = [i + 1 for i, a in enumerate(amounts) if a == v]
            assert ranks, (brand, col, v)
            assert min(abs(r / len(amounts) - q) for r in ranks) <= 0.01 + 1 / len(amounts), (brand, col)


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_heavy_hitters_against_exact_counts(spark, request, folder):
    source = request.getfixturevalue(folder)
    rows = duckdb.sql(f"SELECT cd_usuario FROM '{source}/card_transactions.parquet'").fetchall()
    n = len(rows)
    exact = Counter(r[0] for r in rows if r[0] is not None and r[0] != "")
    got = {r["cd_usuario"]: r["est_rows"] for r in jobs.approx_heavy_hitter_users(spark, source).collect()}
    for user, c in exact.items():
        if c >= 0.01 * n:
            assert user in got, user
    for user, est in got.items():
        assert exact[user] >= 0.005 * n, user
        assert abs(est - exact[user]) <= 0.001 * n, (user, est, exact[user])


def test_stratified_sample_bounds(spark, small_dir):
    sample = jobs.sample_transactions_by_brand(spark, small_dir)
    kept = Counter(r["bd_cartao"] for r in sample.select("bd_cartao").collect())
    sizes = Counter(r[0] for r in duckdb.sql(f"SELECT bd_cartao FROM '{small_dir}/card_transactions.parquet'").fetchall())
    assert set(kept) <= set(sizes)
    for brand, n in sizes.items():
        if n <= 1000:
            assert kept[brand] == n, brand
        else:
            assert abs(kept[brand] - 1000) <= 4 * math.sqrt(1000), brand
    stratum = {r["bd_cartao"]: r["stratum_rows"] for r in sample.select("bd_cartao", "stratum_rows").distinct().collect()}
    assert all(stratum[b] == sizes[b] for b in stratum)


def _fold(s: str) -> str:
    decomposed = unicodedata.normalize("NFD", s)
    return "".join(ch for ch in decomposed if not unicodedata.combining(ch)).upper().strip(" ")


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_location_spelling_variants_brute_force(spark, request, folder):
    source = request.getfixturevalue(folder)
    members = [(r["ds_municipio"], r["ds_uf"]) for r in jobs.dim_location(spark, source).where("sk <> '-1'").collect()]
    groups = Counter((_fold(c), _fold(u)) for c, u in members)
    expected = {k: v for k, v in groups.items() if v >= 2}
    got = {(r["city_key"], r["uf_key"]): r["n_members"] for r in jobs.location_spelling_variants(spark, source).collect()}
    assert got == expected


def test_dimension_keys_pass_on_the_refresh(spark, small_dir):
    assert jobs.check_dimension_keys(spark, small_dir).count() == 0


def test_mart_refresh_reports_stored_rows(spark, small_dir):
    report = {r["table_name"]: r["row_count"] for r in jobs.mart_refresh(spark, small_dir).collect()}
    assert report["ft_transacoes_usuarios"] == jobs.fact_transactions(spark, small_dir).count()
    assert report["dm_usuario"] == jobs.dim_user(spark, small_dir).count()
    assert report["dm_tempo"] == 7301
    assert len(report) == 8


def test_atomic_publish_sees_one_version(spark, small_dir):
    rows = jobs.atomic_mart_publish(spark, small_dir).collect()
    assert len(rows) == 8
    assert len({r["versao"] for r in rows}) == 1
