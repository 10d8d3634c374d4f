"""Builds of a mart in a named schema, and stored tables that other processes find and go on with."""

import os
import subprocess
import sys
import uuid

import pytest

from starmart.config import JOB_CONFIG, SOURCE_COLUMNS
from starmart.operators.checks import CheckFailed
from starmart.plans import builds, jobs
from starmart.plans import payments as P
from starmart.session import checkpoint_root
from starmart.sources.tables import TableStore

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
GOOD = ("1", "7", "2024-05-01 10:00:00.000", "5.00", "visa", "PAID", "chip", "credit_card", "Recife", "PE")


def history(spark, *users):
    return spark.createDataFrame([(GOOD[0], user, *GOOD[2:]) for user in users], ", ".join(f"{c} string" for c in SOURCE_COLUMNS))


def in_new_process(spark, code, *arguments):
    """Run code in a Python process of its own with the same shared folder; it prints its answer last."""
    start = (
        "import sys; from starmart.session import local_session; from starmart.sources.tables import TableStore; "
        f"spark = local_session(cores=2, checkpoint_dir={checkpoint_root(spark)!r})\n"
    )
    run = subprocess.run([sys.executable, "-c", start + code, *arguments], cwd=ROOT, capture_output=True, text=True, timeout=600)
    assert run.returncode == 0, run.stderr[-2000:]
    return run.stdout.strip().splitlines()[-1]


def test_a_repeated_pair_fails_the_run_and_still_delivers_the_report(spark):
    store = TableStore(spark, f"mart_{uuid.uuid4().hex[:8]}")
    # A missing and an empty user are two users of the source and one unknown member of the fact.
    build = builds.build_and_test(spark, history(spark, None, ""), store, JOB_CONFIG)
    failing = [tuple(row) for row in build.report.where("NOT passed").collect()]
    assert failing == [(P.FACT, "grain", 1, False)] and build.report.count() == 15
    with pytest.raises(CheckFailed, match="ft_transacoes_usuarios.grain"):
        build.raise_if_failed()

    again = builds.build_and_test(spark, history(spark, "7"), store, JOB_CONFIG)
    again.raise_if_failed()
    runs = {(row["status"], *row["failed_tests"]) for row in store.read(builds.RUNS).collect()}
    assert runs == {("failed", "ft_transacoes_usuarios.grain"), ("succeeded",)}
    answer = in_new_process(
        spark,
        f"store = TableStore(spark, {store.schema!r})\n"
        "print(store.read('ft_transacoes_usuarios').count(), store.read('dm_usuario').count(), store.read('mart_runs').count())",
    )
    assert answer == "1 2 2"


def test_a_failing_dimension_keeps_the_fact_from_being_built(spark, monkeypatch):
    store = TableStore(spark, f"mart_{uuid.uuid4().hex[:8]}")
    plain = P.dim_user
    monkeypatch.setattr(P, "dim_user", lambda staged, cfg: plain(staged, cfg).unionByName(plain(staged, cfg)))
    build = builds.build_and_test(spark, history(spark, "7"), store, JOB_CONFIG)
    assert build.failed == ("dm_usuario.unique", "ft_transacoes_usuarios.grain")
    assert build.report.where("n_violations IS NULL").count() == 1 and not store.exists(P.FACT)


def test_superseded_versions_are_removed(spark):
    store = TableStore(spark, f"versions_{uuid.uuid4().hex[:8]}")
    for n in range(5):
        store.replace(spark.range(n), "numbers")
    folders = [name for name in os.listdir(f"{store.root}/numbers") if name.startswith("v-")]
    assert store.read("numbers").count() == 4 and len(folders) == 2


def test_a_stream_goes_on_in_a_new_process(spark, small_dir, scratch):
    feed = spark.read.parquet(jobs.table_path(small_dir, jobs.FEED))
    middle = feed.selectExpr("percentile_approx(nr_lote, 0.5) AS lot").first()["lot"]
    schema = f"stream_{uuid.uuid4().hex[:8]}"
    code = f"""
from starmart.config import JOB_CONFIG
from starmart.plans import jobs
from starmart.streaming import DELIVERY_SCHEMA, delivery_stream, fact_upsert
stream = delivery_stream(spark, {scratch!r} + "/landing/*", schema=DELIVERY_SCHEMA)
fact = fact_upsert(spark, jobs.staged(spark, {small_dir!r}), stream, TableStore(spark, {schema!r}), {scratch!r}, JOB_CONFIG)
print(fact.count())
"""
    for wave, rows in enumerate((feed.where(feed["nr_lote"] <= middle), feed.where(feed["nr_lote"] > middle))):
        rows.write.parquet(f"{scratch}/landing/wave-{wave}")
        in_new_process(spark, code)
    stored = TableStore(spark, schema).read(P.FACT)
    rebuilt = P.StoredMart(TableStore(spark, f"rebuilt_{uuid.uuid4().hex[:8]}"))
    combined = jobs.ingest_transaction_files(spark, small_dir).drop("origem")
    P.refresh_mart(spark, combined, rebuilt.store, JOB_CONFIG).collect()
    assert stored.exceptAll(rebuilt.fact).isEmpty() and rebuilt.fact.exceptAll(stored).isEmpty()
