"""A delivery taken in again changes nothing, and untouched rows keep their audit columns."""

from dataclasses import replace

from pyspark.sql import functions as F

from starmart.config import FIRST_LOAD_DATE, JOB_CONFIG
from starmart.plans import jobs
from starmart.plans import maintenance as M
from starmart.plans import payments as P
from starmart.plans.deliveries import QUARANTINE, take_in_delivery


def test_taking_in_a_delivery_again_changes_no_table(spark, odd_dir):
    store = jobs.job_store(spark, "again")
    M.initial_mart(spark, jobs.staged(spark, odd_dir), store, replace(JOB_CONFIG, load_date=FIRST_LOAD_DATE))
    rows = jobs.feed(spark, odd_dir)
    first = {row["table_name"]: row for row in take_in_delivery(spark, store, rows, JOB_CONFIG).collect()}
    assert first[QUARANTINE]["n_added"] > 0 and first[P.FACT]["n_added"] > 0
    assert store.read(QUARANTINE).where("reason IS NULL").isEmpty()
    stamped = store.read(P.USER).where(F.col("dt_incl_reg") == F.lit(JOB_CONFIG.load_date)).count()
    assert stamped == first[P.USER]["n_added"] + first[P.USER]["n_changed"]

    for table, *counts in take_in_delivery(spark, store, rows, JOB_CONFIG).collect():
        n_after = first[table]["n_after"]
        assert counts == [n_after, 0, 0, n_after], table


def test_the_report_is_the_same_with_and_without_broadcast(spark, odd_dir):
    reports = [jobs.mart_incremental_refresh(spark, odd_dir, cfg) for cfg in (JOB_CONFIG, replace(JOB_CONFIG, broadcast_max_rows=0))]
    one, two = (sorted(map(tuple, report.collect())) for report in reports)
    assert one == two
