"""Structured Streaming jobs over the delivery feed.

Each job is a transformation of the delivery stream plus a sink that
survives restarts: the checkpoint remembers which files are done and every
sink write is idempotent per micro-batch. Results are exact whatever the
batching or file order, because every kept value is an associative merge
(count, sum, least, greatest, latest version) rather than a first-seen row.

State kept by the aggregations grows only with the number of keys: days x
brands, lots, users, distinct rows. Nothing is buffered per row.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.config import FIRST_LOAD_DATE, SOURCE_COLUMNS, MartConfig
from starmart.plans import maintenance as M
from starmart.plans import payments as P
from starmart.sources.tables import TableStore
from starmart.streaming.deliveries import (
    BATCH_COLUMN,
    ChangeLog,
    read_batches,
    run_until_caught_up,
    write_batch,
)

LATE_AFTER = "3 days"
LAG_LIMIT = "24 hours"


# --- transformations (streaming DataFrame -> streaming DataFrame) --------------------------


def brand_daily_totals(deliveries: DataFrame, late_after: str = LATE_AFTER) -> DataFrame:
    """Running rows and amount per (event date, raw brand), late rows excluded.

    A row is late when it is received more than ``late_after`` after its
    event time; rows without an event time have no day and are left out.
    """
    on_time = deliveries.where(
        F.col("dt_hr_transacao").isNotNull() & (F.col("dt_recebimento") <= F.col("dt_hr_transacao") + F.expr(f"INTERVAL {late_after}"))
    )
    return on_time.groupBy(F.to_date("dt_hr_transacao").alias("event_date"), "bd_cartao").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum("vlr_transacao").cast("decimal(38,2)").alias("amount"),
    )


def user_activity(deliveries: DataFrame) -> DataFrame:
    """Running first and last event time and row count per known user."""
    return (
        deliveries.where(F.col("cd_usuario").isNotNull())
        .groupBy("cd_usuario")
        .agg(
            F.min("dt_hr_transacao").alias("first_event"),
            F.max("dt_hr_transacao").alias("last_event"),
            F.count(F.lit(1)).alias("n_rows"),
        )
    )


def _lag_micros() -> Column:
    return F.timestamp_diff("MICROSECOND", F.col("dt_hr_transacao"), F.col("dt_recebimento"))


def batch_lag(deliveries: DataFrame, lag_limit: str = LAG_LIMIT) -> DataFrame:
    """Per lot: rows received, rows received more than ``lag_limit`` after their
    event, and the greatest lag in whole seconds (rounded down)."""
    late = F.col("dt_recebimento") > F.col("dt_hr_transacao") + F.expr(f"INTERVAL {lag_limit}")
    micros = _lag_micros()
    seconds = (micros - F.pmod(micros, F.lit(1_000_000))) / F.lit(1_000_000)
    return deliveries.groupBy("nr_lote").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum(F.when(late, 1).otherwise(0)).cast("bigint").alias("n_late"),
        F.max(seconds.cast("bigint")).alias("max_lag_seconds"),
    )


def first_arrivals(deliveries: DataFrame) -> DataFrame:
    """One row per distinct ten-column value, from its earliest receipt.

    Copies are grouped on the ten source columns (NULL equal to NULL); the
    kept copy is the least (receipt time, lot), so the result does not
    depend on how deliveries are cut into micro-batches.
    """
    first = F.min(F.struct("dt_recebimento", "nr_lote")).alias("first")
    return deliveries.groupBy(*SOURCE_COLUMNS).agg(first).select(
        *SOURCE_COLUMNS, F.col("first.dt_recebimento").alias("dt_recebimento"), F.col("first.nr_lote").alias("nr_lote")
    )


def daily_distinct_transactions(deliveries: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct transaction codes per event day (HyperLogLog++, ``rsd`` error)."""
    return (
        deliveries.where(F.col("dt_hr_transacao").isNotNull())
        .groupBy(F.to_date("dt_hr_transacao").alias("event_date"))
        .agg(F.approx_count_distinct("cd_transacao", rsd=rsd).cast("double").alias("codes_estimate"))
    )


def quarantine_reason() -> Column:
    """The first reason a delivered row is quarantined, NULL when it passes."""
    return (
        F.when(F.col("cd_usuario").isNull(), F.lit("missing_user"))
        .when(F.col("dt_hr_transacao").isNull(), F.lit("missing_time"))
        .when(F.col("vlr_transacao").isNull(), F.lit("missing_amount"))
    )


# --- running keyed results -----------------------------------------------------------------


def run_keyed(spark: SparkSession, updates: DataFrame, keys: list[str], root: str, name: str) -> DataFrame:
    """Run a keyed streaming aggregation to the end of the landed files; return its result."""
    log = ChangeLog(spark, f"{root}/result", keys)
    run_until_caught_up(log.writer(updates), f"{root}/checkpoint", name)
    return log.read()


# --- sinks with side tables ----------------------------------------------------------------


def quarantine(spark: SparkSession, deliveries: DataFrame, root: str) -> tuple[DataFrame, DataFrame]:
    """Route each micro-batch: passing rows to ``root/clean``, failing rows with
    their reason to ``root/quarantine``. Returns (clean, quarantine) as stored."""
    clean_root, bad_root = f"{root}/clean", f"{root}/quarantine"

    def route(batch: DataFrame, batch_id: int) -> None:
        tagged = batch.withColumn("reason", quarantine_reason()).persist()
        write_batch(tagged.where(F.col("reason").isNull()).drop("reason"), clean_root, batch_id)
        write_batch(tagged.where(F.col("reason").isNotNull()), bad_root, batch_id)
        tagged.unpersist()

    run_until_caught_up(deliveries.writeStream.foreachBatch(route), f"{root}/checkpoint", "quarantine")
    clean = read_batches(spark, clean_root, deliveries.schema).drop(BATCH_COLUMN)
    bad = read_batches(spark, bad_root, deliveries.withColumn("reason", quarantine_reason()).schema).drop(BATCH_COLUMN)
    return clean, bad


class SourceTableFeed:
    """The all-text source table: the history once, then every delivered row appended.

    The history part is written once; deliveries are appended by Spark's
    file sink, whose commit log makes each micro-batch land exactly once.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.history_path = f"{self.root}/history"
        self.feed_path = f"{self.root}/feed"
        self.complete_path = f"{self.root}/history-complete"

    def _history_written(self) -> bool:
        try:
            self.spark.read.parquet(self.complete_path).schema
            return True
        except Exception as exc:  # not written yet
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
                return False
            raise

    def start_from(self, history: DataFrame) -> None:
        """Write the history rows, tagged 'history', unless a previous run finished doing so.

        A marker written after them tells a whole history from an interrupted write.
        """
        if not self._history_written():
            history.select(*SOURCE_COLUMNS).withColumn("origem", F.lit("history")).write.mode("overwrite").parquet(self.history_path)
            self.spark.range(1).write.mode("overwrite").parquet(self.complete_path)

    def append(self, deliveries: DataFrame, checkpoint: str) -> None:
        rows = M.feed_as_history_text(deliveries).withColumn("origem", F.lit("feed"))
        writer = rows.writeStream.format("parquet").option("path", self.feed_path).outputMode("append")
        run_until_caught_up(writer, checkpoint, "ingest_feed")

    def read(self) -> DataFrame:
        history = self.spark.read.parquet(self.history_path)
        try:
            fed = self.spark.read.schema(history.schema).parquet(self.feed_path)
        except Exception as exc:  # no delivery appended yet
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                return history
            raise
        return history.unionByName(fed)


def ingest_feed(spark: SparkSession, history: DataFrame, deliveries: DataFrame, root: str) -> DataFrame:
    """Append delivered rows, as text, to a source table that starts with the history."""
    table = SourceTableFeed(spark, f"{root}/table")
    table.start_from(history)
    table.append(deliveries, f"{root}/checkpoint")
    return table.read()


class FactUpsert:
    """Keeps a stored mart's fact current from the delivery stream.

    The mart starts as a full refresh of the history (once; again if a stop left
    some of its tables unwritten). Each micro-batch
    is merged like a delivery file: new dimension members are appended
    before the fact is rebuilt from the latest-version table, and a version
    wins by event time and tiebreak, never by arrival. Merging a batch twice
    changes nothing, so a replayed batch is harmless.
    """

    def __init__(self, spark: SparkSession, store: TableStore, cfg: MartConfig):
        self.spark = spark
        self.store = store
        self.cfg = cfg.resolved()

    def start_from(self, history: DataFrame) -> None:
        if not all(self.store.exists(table) for table in (*P.DIMENSION_TABLES, M.LATEST, P.FACT)):
            M.initial_mart(self.spark, history, self.store, replace(self.cfg, load_date=FIRST_LOAD_DATE))

    def merge(self, batch: DataFrame, batch_id: int) -> None:
        rows = M.feed_as_history_text(batch).persist()
        if rows.take(1):
            M.merge_rows_into_mart(self.spark, self.store, rows, self.cfg)
        rows.unpersist()

    def run(self, deliveries: DataFrame, checkpoint: str) -> DataFrame:
        run_until_caught_up(deliveries.writeStream.foreachBatch(self.merge), checkpoint, "fact_upsert")
        return self.store.read(P.FACT)


def fact_upsert(spark: SparkSession, history: DataFrame, deliveries: DataFrame, store: TableStore, root: str, cfg: MartConfig) -> DataFrame:
    """The stored fact after every landed delivery has been merged into it."""
    job = FactUpsert(spark, store, cfg)
    job.start_from(history)
    return job.run(deliveries, f"{root}/checkpoint")
