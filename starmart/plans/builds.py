"""Build the payments mart in a named schema and test the stored tables.

A failed test fails the run, yet the report is stored and returned first, so whoever is
called can see which test found how much. Run it from a scheduler with

    python -m starmart.plans.builds SOURCE_FOLDER --schema payments_mart

which prints the report and exits with status 1 when a test fails.
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys
import uuid
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.config import MartConfig
from starmart.operators.checks import CheckFailed, check_grain
from starmart.plans import payments as P
from starmart.sources.tables import TableStore

REPORT = "mart_test_report"
RUNS = "mart_runs"
REPORT_SCHEMA = "table_name string, test_name string, n_violations long, passed boolean"
RUN_SCHEMA = "run_id string, load_date date, audit_user string, status string, failed_tests array<string>"


@dataclass(frozen=True)
class Build:
    """The stored test report of a run and the tests that failed, as table.test."""

    report: DataFrame
    failed: tuple[str, ...]

    def raise_if_failed(self) -> None:
        if self.failed:
            raise CheckFailed(f"mart tests failed: {', '.join(self.failed)}")


def dimension_tests(dims: Mapping[str, DataFrame]) -> list[tuple[str, str, int]]:
    """Violations of 'unique' and 'not_null' on every dimension's sk, counted in one job.

    'unique' counts the values that occur in more than one row, 'not_null' the rows without one.
    """
    keys = None
    for table, dim in dims.items():
        part = dim.select(F.lit(table).alias("table_name"), "sk")
        keys = part if keys is None else keys.unionByName(part)
    per_key = keys.groupBy("table_name", "sk").agg(F.count(F.lit(1)).alias("n"))
    found = per_key.groupBy("table_name").agg(
        F.count(F.when(F.col("sk").isNotNull() & (F.col("n") > 1), 1)).alias("repeated"),
        F.coalesce(F.sum(F.when(F.col("sk").isNull(), F.col("n"))), F.lit(0)).alias("missing"),
    )
    counts = {row["table_name"]: row for row in found.collect()}
    rows = []
    for table in dims:
        row = counts.get(table)
        rows.append((table, "unique", row["repeated"] if row else 0))
        rows.append((table, "not_null", row["missing"] if row else 0))
    return rows


def build_and_test(spark: SparkSession, staged: DataFrame, store: TableStore, cfg: MartConfig) -> Build:
    """Rebuild the eight tables, test them as stored, and log the run.

    The fact is only rebuilt from dimensions that pass; else its grain is not tested (NULL) and
    counts as failed. The report of the last run is table ``mart_test_report``; ``mart_runs``
    holds one row per run.
    """
    cfg = cfg.resolved()
    try:
        dims, counts = P.store_dimensions(spark, staged, store, cfg)
    except CheckFailed:
        dims, counts = {table: store.read(table) for table in P.DIMENSION_TABLES}, None
    tests: list[tuple[str, str, int | None]] = list(dimension_tests(dims))
    if counts is None or any(n for _, _, n in tests):
        tests.append((P.FACT, "grain", None))
    else:
        broadcast = {table: counts[table] <= cfg.broadcast_max_rows for table in P.DIMENSION_TABLES}
        fact = store.replace(P.fact_transactions(staged, dims, cfg, broadcast=broadcast, users_complete=True), P.FACT)
        tests.append((P.FACT, "grain", check_grain(fact, ["cd_transacao", P.FACT_KEYS[P.USER]]).count()))
    rows = [(table, test, n, n == 0) for table, test, n in tests]
    report = store.replace(spark.createDataFrame(rows, REPORT_SCHEMA).coalesce(1), REPORT)
    failed = tuple(f"{table}.{test}" for table, test, _, passed in rows if not passed)
    status = "failed" if failed else "succeeded"
    run = spark.createDataFrame([(uuid.uuid4().hex, cfg.load_date, cfg.audit_user, status, list(failed))], RUN_SCHEMA)
    runs = store.read(RUNS).unionByName(run) if store.exists(RUNS) else run
    store.replace(runs.coalesce(1), RUNS)
    return Build(report, failed)


def main(arguments: list[str]) -> int:
    parser = argparse.ArgumentParser(description="Build the payments mart and test it.")
    parser.add_argument("source", help="folder that holds card_transactions.parquet")
    parser.add_argument("--schema", default="payments_mart")
    parser.add_argument("--load-date", type=dt.date.fromisoformat, help="default: today")
    parser.add_argument("--audit-user", default="prod")
    chosen = parser.parse_args(arguments)
    spark = SparkSession.builder.appName("payments mart").getOrCreate()
    staged = P.stage_transactions(P.read_transactions(spark, f"{chosen.source.rstrip('/')}/card_transactions.parquet"))
    cfg = MartConfig(load_date=chosen.load_date, audit_user=chosen.audit_user)
    build = build_and_test(spark, staged, TableStore(spark, chosen.schema), cfg)
    build.report.show(20, truncate=False)
    return 1 if build.failed else 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
