"""Streaming jobs over delivery files built here, landed in two waves.

Each result after the last wave must equal the same rule applied to all
delivered rows at once, however the rows were cut into files and batches.
"""

from __future__ import annotations

import datetime as dt
import decimal
import os

import pytest

from starmart.sources.tables import MissingColumnsError
from starmart.streaming.deliveries import read_batches, write_batch
from starmart.streaming import (
    DELIVERY_SCHEMA,
    batch_lag,
    brand_daily_totals,
    delivery_stream,
    first_arrivals,
    quarantine,
    run_keyed,
    user_activity,
)

T0 = dt.datetime(2024, 11, 2, 8, 0, 0)


def _row(tx, user, event, amount, brand, received, lot):
    # Made-up deliveries; only the shape follows the real feed.
    return (
        tx,
        user,
        event,
        None if amount is None else decimal.Decimal(amount),
        brand,
        "aprovada",
        "chip",
        "credit_card",
        "Recife",
        "PE",
        received,
        lot,
    )


WAVES = [
    [
        _row(1, 10, T0, "10.00", "visa", T0 + dt.timedelta(hours=1), 1),
        _row(1, 10, T0, "10.00", "visa", T0 + dt.timedelta(hours=2), 2),  # re-sent copy
        _row(2, None, T0, "5.00", "master", T0 + dt.timedelta(hours=1), 1),
        _row(3, 11, None, "7.00", None, T0 + dt.timedelta(hours=1), 1),
    ],
    [
        _row(4, 11, T0 - dt.timedelta(days=5), "1.50", "visa", T0 + dt.timedelta(days=1), 3),  # late
        _row(5, 12, T0 + dt.timedelta(days=1), None, None, T0 + dt.timedelta(days=1, hours=1), 3),
        _row(1, 10, T0, "10.00", "visa", T0 + dt.timedelta(hours=3), 3),  # copy in a later wave
        _row(6, 12, T0 + dt.timedelta(days=1, seconds=1), "2.25", "visa", T0 + dt.timedelta(days=2, seconds=2, microseconds=999), 4),
    ],
]


def _land(spark, landing, wave):
    spark.createDataFrame(WAVES[wave], DELIVERY_SCHEMA).repartition(2).write.parquet(f"{landing}/wave-{wave}")


def _all_rows(spark):
    return spark.createDataFrame([r for rnd in WAVES for r in rnd], DELIVERY_SCHEMA)


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def _run_waves(spark, scratch, transform, keys, name):
    landing, root = os.path.join(scratch, "landing"), os.path.join(scratch, name)
    result = None
    for wave in (0, 1):
        _land(spark, landing, wave)
        stream = delivery_stream(spark, f"{landing}/*", files_per_batch=1, schema=DELIVERY_SCHEMA)
        result = run_keyed(spark, transform(stream), keys, root, name)
    return result, landing, root


@pytest.mark.parametrize(
    "transform,keys",
    [
        (brand_daily_totals, ["event_date", "bd_cartao"]),
        (user_activity, ["cd_usuario"]),
        (batch_lag, ["nr_lote"]),
        (first_arrivals, list(DELIVERY_SCHEMA.fieldNames()[:10])),
    ],
)
def test_keyed_stream_equals_batch_rule(spark, scratch, transform, keys):
    result, _, _ = _run_waves(spark, scratch, transform, keys, transform.__name__)
    assert _rows(result) == _rows(transform(_all_rows(spark)))


def test_brand_totals_rules(spark, scratch):
    result, _, _ = _run_waves(spark, scratch, brand_daily_totals, ["event_date", "bd_cartao"], "totals")
    got = {(r["event_date"], r["bd_cartao"]): (r["n_rows"], r["amount"]) for r in result.collect()}
    # The late row (received five days after) and the row without a time are left out.
    assert got == {
        (T0.date(), "visa"): (3, decimal.Decimal("30.00")),
        (T0.date(), "master"): (1, decimal.Decimal("5.00")),
        ((T0 + dt.timedelta(days=1)).date(), None): (1, None),
        ((T0 + dt.timedelta(days=1)).date(), "visa"): (1, decimal.Decimal("2.25")),
    }


def test_batch_lag_rules(spark, scratch):
    result, _, _ = _run_waves(spark, scratch, batch_lag, ["nr_lote"], "lag")
    got = {r["nr_lote"]: (r["n_rows"], r["n_late"], r["max_lag_seconds"]) for r in result.collect()}
    assert got[1] == (3, 0, 3600)
    assert got[3] == (3, 1, 6 * 86400)
    assert got[4] == (1, 1, 86401)


def test_dedup_keeps_earliest_receipt(spark, scratch):
    result, _, _ = _run_waves(spark, scratch, first_arrivals, list(DELIVERY_SCHEMA.fieldNames()[:10]), "dedup")
    kept = [r for r in result.collect() if r["cd_transacao"] == 1]
    assert len(kept) == 1 and kept[0]["nr_lote"] == 1
    assert result.count() == 6


def test_rerun_without_new_files_changes_nothing(spark, scratch):
    first, landing, root = _run_waves(spark, scratch, user_activity, ["cd_usuario"], "activity")
    before = _rows(first)
    stream = delivery_stream(spark, f"{landing}/*", files_per_batch=1, schema=DELIVERY_SCHEMA)
    again = run_keyed(spark, user_activity(stream), ["cd_usuario"], root, "activity")
    assert _rows(again) == before


def test_quarantine_routes_every_row_once(spark, scratch):
    landing = os.path.join(scratch, "landing")
    clean = bad = None
    for wave in (0, 1):
        _land(spark, landing, wave)
        stream = delivery_stream(spark, f"{landing}/*", files_per_batch=1, schema=DELIVERY_SCHEMA)
        clean, bad = quarantine(spark, stream, os.path.join(scratch, "q"))
    reasons = sorted((r["cd_transacao"], r["reason"]) for r in bad.collect())
    assert reasons == [(2, "missing_user"), (3, "missing_time"), (5, "missing_amount")]
    assert clean.count() == sum(len(r) for r in WAVES) - 3


def test_delivery_without_required_column_is_rejected(spark, scratch):
    landing = os.path.join(scratch, "landing")
    _all_rows(spark).drop("vlr_transacao").write.parquet(landing)
    with pytest.raises(MissingColumnsError):
        delivery_stream(spark, landing)


def test_replayed_batch_overwrites_its_own_folder(spark, scratch):
    rows = _all_rows(spark)
    root = os.path.join(scratch, "log")
    write_batch(rows, root, 0)
    write_batch(rows, root, 0)  # the same micro-batch, replayed after a failure
    write_batch(rows.limit(2), root, 1)
    stored = read_batches(spark, root, DELIVERY_SCHEMA)
    assert stored.count() == rows.count() + 2
    assert sorted(r["batch_id"] for r in stored.select("batch_id").distinct().collect()) == [0, 1]
