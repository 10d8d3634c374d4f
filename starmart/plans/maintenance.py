"""Keeping the mart current between full refreshes.

* Delivered feed rows are first brought to the history's all-text layout.
* New dimension members are appended, existing rows stay as they are.
* The fact is kept through a stored table of the latest raw version per
  (user, transaction). A merge only competes the delivered rows with the
  stored latest rows of the same keys, so it never re-sorts the history;
  the fact is then derived from the latest table with lookups alone.
* A merge writes only the versions and facts that the delivery may touch; the
  stored tables keep all others as they are.
* Merging the same rows twice changes nothing, and every step publishes a whole
  table version, so a merge stopped part-way can simply be run again.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.config import SOURCE_COLUMNS, UNKNOWN_KEY, MartConfig
from starmart.functions import text
from starmart.functions.keys import surrogate_key
from starmart.operators.cleaning import drop_blank
from starmart.operators.dimensions import DimensionSpec, build_dimension
from starmart.operators.lookups import fits_broadcast
from starmart.operators.slots import split_by_slots, touched_slots
from starmart.plans import payments as P
from starmart.session import checkpoint_root
from starmart.sources.tables import CODEC, TableStore, require_columns

TRANSACTION = "cd_transacao"
GROUP_KEYS = ("cd_usuario", TRANSACTION)
LATEST = "ft_versoes_recentes"
SMALL_DIMENSIONS = (P.BRAND, P.STATUS, P.LOCATION, P.CAPTURE, P.PAYMENT)

# Columns a delivery carries besides the ten source columns.
FEED_EXTRA_COLUMNS = ("dt_recebimento", "nr_lote")


def feed_as_history_text(feed: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Typed delivery rows in the history's all-text layout (ten string columns).

    Codes become plain digits, the event time ``yyyy-MM-dd HH:mm:ss.SSS`` of
    its wall-clock value (no zone shift, digits after the milliseconds
    dropped), the amount plain text with two decimals. NULL stays NULL.
    ``keep`` names delivery columns passed through unchanged after the ten.
    """
    require_columns(feed, SOURCE_COLUMNS, what="delivery")
    return feed.select(
        F.col("cd_transacao").cast("string").alias("cd_transacao"),
        F.col("cd_usuario").cast("string").alias("cd_usuario"),
        text.timestamp_ntz_text("dt_hr_transacao").alias("dt_hr_transacao"),
        text.decimal_text("vlr_transacao", 2).alias("vlr_transacao"),
        *[F.col(c).cast("string").alias(c) for c in SOURCE_COLUMNS[4:]],
        *[F.col(c) for c in keep],
    )


def combine_sources(history: DataFrame, feed: DataFrame) -> DataFrame:
    """History rows unchanged plus feed rows as text, tagged with their origin."""
    require_columns(history, SOURCE_COLUMNS, what="history")
    h = history.select(*SOURCE_COLUMNS).withColumn("origem", F.lit("history"))
    f = feed_as_history_text(feed).withColumn("origem", F.lit("feed"))
    return h.unionByName(f)


# --- dimensions ---------------------------------------------------------------------------


def append_members(store: TableStore, table: str, candidates: DataFrame) -> DataFrame:
    """Add candidate rows whose sk is not stored yet; stored rows stay unchanged.

    The anti-join makes the step idempotent: appending the same candidates
    again finds nothing new. New members are kept once (checkpointed) so the
    table is rewritten only when there are some.
    """
    stored = store.read(table)
    checkpoint_root(store.spark)
    new = candidates.join(stored.select("sk"), "sk", "left_anti").select(*stored.columns).checkpoint(eager=True)
    if new.isEmpty():
        return stored
    return store.replace(stored.unionByName(new), table)


def append_feed_members(store: TableStore, rows: DataFrame, cfg: MartConfig, tables: Sequence[str] = SMALL_DIMENSIONS) -> dict[str, DataFrame]:
    """Append members first seen in ``rows`` (text layout) to the small dimensions.

    The dimensions are independent, so their appends run as concurrent Spark jobs.
    """
    cfg = cfg.resolved()
    with ThreadPoolExecutor(max_workers=max(1, len(tables))) as pool:
        appended = list(pool.map(lambda t: append_members(store, t, P.dimension(rows, t, cfg)), tables))
    return dict(zip(tables, appended))


def merge_user_activity(
    prior: DataFrame, rows: DataFrame, load_date: dt.date, user: str, broadcast_max_rows: int = 200_000, untimed: bool = False
) -> DataFrame:
    """Widen stored users' date spans with new activity and add new users.

    ``rows`` are text-layout transactions; rows with a blank user are ignored,
    and so are those with a NULL time. With ``untimed`` the latter still add
    their users, with NULL dates, as a rebuild of the dimension does. Rows whose dates change, and new users, are stamped
    with the load date and user; every other row, the unknown member
    included, stays exactly as stored.

    The activity of a delivery is usually far smaller than the stored
    dimension; when its counted size allows it is broadcast, so the stored
    users are joined map-side and never shuffled.
    """
    day = text.event_date_text("dt_hr_transacao")
    activity = (
        rows.where(text.is_present("cd_usuario") & (F.lit(untimed) | F.col("dt_hr_transacao").isNotNull()))
        .groupBy(F.col("cd_usuario").alias("bk"))
        .agg(F.min(day).alias("new_first"), F.max(day).alias("new_last"))
    )
    if fits_broadcast(activity, broadcast_max_rows):
        known = prior.join(F.broadcast(activity), "bk", "left")
        seen = F.broadcast(prior.join(F.broadcast(activity.select("bk")), "bk", "left_semi").select("bk"))
        new = activity.join(seen, "bk", "left_anti")
        j = known.unionByName(new, allowMissingColumns=True)
    else:
        j = prior.join(activity, "bk", "full_outer")
    first = F.least("dt_primeira_transacao", "new_first")
    last = F.greatest("dt_ultima_transacao", "new_last")
    is_new = F.col("sk").isNull()
    changed = is_new | ~first.eqNullSafe(F.col("dt_primeira_transacao")) | ~last.eqNullSafe(F.col("dt_ultima_transacao"))
    return j.select(
        F.when(is_new, surrogate_key("bk")).otherwise(F.col("sk")).alias("sk"),
        "bk",
        F.when(F.col("new_last").isNull(), F.col("dt_ultima_transacao")).otherwise(last).alias("dt_ultima_transacao"),
        F.when(F.col("new_first").isNull(), F.col("dt_primeira_transacao")).otherwise(first).alias("dt_primeira_transacao"),
        F.when(changed, F.lit(load_date)).otherwise(F.col("dt_incl_reg")).cast("date").alias("dt_incl_reg"),
        F.when(changed, F.lit(user)).otherwise(F.col("usr_incl_reg")).alias("usr_incl_reg"),
    )


def new_members_by_lot(stored: dict[str, DataFrame], deliveries: DataFrame, broadcast_max_rows: int, tables: Sequence[str] = SMALL_DIMENSIONS) -> DataFrame:
    """Per small dimension and delivery lot, the members that lot brings first.

    A delivered row's member is what the dimension would build from it (same
    blank and placeholder rules, same key). Each member not yet stored is
    credited to the lot of its earliest receipt (then lowest lot number).
    Reduced per member on the map side before the shuffle; the stored
    dimension is broadcast when its counted size allows.
    """
    rows = feed_as_history_text(deliveries, keep=FEED_EXTRA_COLUMNS)
    parts = []
    for table in tables:
        spec = P.DIMENSIONS[table]
        members = drop_blank(rows, spec.natural)
        for sentinel in spec.sentinels:
            for c in spec.natural:
                members = members.where(F.col(c) != F.lit(sentinel))
        first = members.groupBy(spec.probe_key().alias("sk")).agg(F.min(F.struct("dt_recebimento", "nr_lote")).alias("first"))
        known = stored[table].select("sk")
        if fits_broadcast(known, broadcast_max_rows):
            known = F.broadcast(known)
        new = first.join(known, "sk", "left_anti")
        parts.append(
            new.groupBy(F.col("first.nr_lote").alias("nr_lote"))
            .agg(F.count(F.lit(1)).alias("n_new_members"))
            .select(F.lit(table).alias("dimension"), "nr_lote", "n_new_members")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def feed_brand_dimension(feed: DataFrame, cfg: MartConfig) -> DataFrame:
    """Brand dimension of a delivery: every present brand text is a member ('<null>' too)."""
    cfg = cfg.resolved()
    spec = DimensionSpec(table=P.BRAND, natural=("bd_cartao",), attributes={"ds_bnd_cartao": lambda: F.col("bd_cartao")})
    return build_dimension(feed.select(F.col("bd_cartao").cast("string").alias("bd_cartao")), spec, cfg.load_date, cfg.audit_user)


# --- the fact through its latest-version table --------------------------------------------


def _null_safe_match(left: DataFrame, right: DataFrame, cols: Sequence[str]) -> F.Column:
    cond = None
    for k in cols:
        term = left[k].eqNullSafe(right[k])
        cond = term if cond is None else cond & term
    return cond


def merge_latest(latest: DataFrame, rows: DataFrame, keys: DataFrame, cfg: MartConfig) -> DataFrame:
    """Latest version per key over (stored latest rows, new rows).

    The maximum is associative, so competing the new rows with the stored
    winners of their keys gives the same row as re-ranking all history.
    Keys the new rows do not touch are passed through untouched; ``keys``
    are the distinct keys of ``rows``, few enough to broadcast, so the
    stored table is filtered map-side, without a shuffle.
    """
    match = _null_safe_match(latest, keys, GROUP_KEYS)
    touched = latest.join(keys, match, "left_semi")
    untouched = latest.join(keys, match, "left_anti")
    # Counting the touched rows would join twice; each delivered row touches one of them at most.
    winners = P.latest_versions(touched.unionByName(rows.select(*SOURCE_COLUMNS)), cfg, n_rows=2 * rows.count())
    return untouched.unionByName(winners.select(*SOURCE_COLUMNS))


def initial_mart(spark: SparkSession, history: DataFrame, store: TableStore, cfg: MartConfig) -> dict[str, int]:
    """Full refresh plus the stored latest-version table the merges start from."""
    return {r["table_name"]: r["row_count"] for r in P.refresh_mart(spark, history, store, cfg, latest_table=LATEST).collect()}


def merge_rows_into_mart(spark: SparkSession, store: TableStore, rows: DataFrame, cfg: MartConfig) -> DataFrame:
    """Merge text-layout rows into a stored mart: members first, then the fact.

    The transactions of the rows are summarised as hashed slots, which are few enough to broadcast.
    Only stored versions and facts in these slots are ranked, rebuilt and written, also where they
    only share a slot; all others stay where they are. What a merge writes therefore grows with the
    merged rows, not with the history. Returns the stored fact. Re-running with the same rows
    changes nothing.
    """
    cfg = cfg.resolved()
    append_feed_members(store, rows, cfg)
    users = merge_user_activity(store.read(P.USER), rows, cfg.load_date, cfg.audit_user, cfg.broadcast_max_rows, untimed=True)
    store.replace(users, P.USER)
    dims = {t: store.read(t) for t in P.DIMENSION_TABLES}
    broadcast = {t: d.count() <= cfg.broadcast_max_rows for t, d in dims.items()}
    checkpoint_root(spark)
    slots = touched_slots(rows, TRANSACTION).checkpoint(eager=True)
    touched = split_by_slots(store.read(LATEST), slots, TRANSACTION)[0]
    keys = rows.select(*GROUP_KEYS).distinct()
    if fits_broadcast(keys, cfg.broadcast_max_rows):
        winners = merge_latest(touched, rows, F.broadcast(keys), cfg)
    else:
        winners = P.latest_versions(touched.unionByName(rows.select(*SOURCE_COLUMNS)), cfg)
    latest = store.replace_slots(winners, LATEST, slots, TRANSACTION)
    # The users of the rows were just added, so every present user is a member.
    rebuilt = P.fact_transactions(
        split_by_slots(latest, slots, TRANSACTION)[0], dims, cfg, broadcast=broadcast, ranked=True, users_complete=True
    )
    return store.replace_slots(rebuilt, P.FACT, slots, TRANSACTION)


# --- backfill by month --------------------------------------------------------------------


def _finished_months(spark: SparkSession, progress_path: str) -> set[str]:
    try:
        return {r["mes"] for r in spark.read.parquet(progress_path).select("mes").collect()}
    except Exception as exc:  # no progress recorded yet
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return set()
        raise


# Progress-log entry that marks the ranked fact as staged.
_STAGED_MARK = "staged"
# Stored layout of the fact by month; the month is read as text, never inferred as a number.
FACT_BY_MONTH_SCHEMA = (
    "cd_transacao string, dm_tempo_sk string, dm_bnd_cartao_sk string, dm_est_transacao_sk string, "
    "dm_loc_geografica_sk string, dm_mtd_captura_sk string, dm_mtd_pagamento_sk string, "
    "hr_transacao string, vl_transacao double, dm_usuario_sk string, mes string"
)


def _log_progress(spark: SparkSession, progress: str, entries: Sequence[str]) -> None:
    spark.createDataFrame([(m,) for m in entries], "mes string").write.mode("append").parquet(progress)


def backfill_fact_by_month(
    spark: SparkSession,
    history: DataFrame,
    store: TableStore,
    target: str,
    cfg: MartConfig,
    months_per_step: int = 12,
) -> DataFrame:
    """Write the fact as one part per event month (``mes``), a few months per job.

    The latest versions are ranked once over the whole history (a group's
    kept row decides its month) and staged partitioned by month, so each
    step reads only its own months. The progress log records the staging
    and every finished month: a rerun after a stop reuses the staging,
    skips finished months and starts at the first unfinished one. Each step
    overwrites only the month partitions it writes.
    """
    cfg = cfg.resolved()
    progress, staging = f"{target}_progress", f"{target}_staging"
    done = _finished_months(spark, progress)
    if _STAGED_MARK not in done:
        stored, counts = P.store_dimensions(spark, history, store, cfg)
        broadcast = {t: counts[t] <= cfg.broadcast_max_rows for t in P.DIMENSION_TABLES}
        fact = P.fact_transactions(history, stored, cfg, broadcast=broadcast, users_complete=True)
        month = F.when(F.col("dm_tempo_sk") == F.lit(UNKNOWN_KEY), F.lit(UNKNOWN_KEY)).otherwise(F.substring("dm_tempo_sk", 1, 6))
        fact.withColumn("mes", month).write.mode("overwrite").partitionBy("mes").parquet(staging, compression=CODEC)
        _log_progress(spark, progress, [_STAGED_MARK])
    by_month = spark.read.schema(FACT_BY_MONTH_SCHEMA).parquet(staging)
    # Months are bounded by the calendar (years * 12) plus the unknown month.
    months = sorted(r["mes"] for r in by_month.select("mes").distinct().collect())
    todo = [m for m in months if m not in done]
    for i in range(0, len(todo), months_per_step):
        chunk = todo[i : i + months_per_step]
        (
            by_month.where(F.col("mes").isin(chunk))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("mes")
            .parquet(target, compression=CODEC)
        )
        _log_progress(spark, progress, chunk)
    return spark.read.schema(FACT_BY_MONTH_SCHEMA).parquet(target).select(*P.FACT_COLUMNS, "mes")


# --- atomic publication -------------------------------------------------------------------


class MartPublisher:
    """Publishes whole mart versions behind one pointer.

    Each refresh writes all eight tables into a fresh schema; only when every
    table is written and checked is the stored pointer replaced, in a single
    step. Readers of any session resolve the pointer once and read every table from
    that version, so they see all old tables or all new ones, never a mix.
    """

    POINTER = "publicado"

    def __init__(self, spark: SparkSession, name: str = "refined_dw"):
        self.spark = spark
        self.name = name
        self.pointer = TableStore(spark, name)

    def publish(self, history: DataFrame, cfg: MartConfig, version: str) -> str:
        schema = f"{self.name}_{version}"
        P.refresh_mart(self.spark, history, TableStore(self.spark, schema), cfg).collect()
        self.pointer.replace(self.spark.createDataFrame([(schema,)], "versao string").coalesce(1), self.POINTER)
        return schema

    def current(self) -> str:
        return self.pointer.read(self.POINTER).first()["versao"]

    def read(self, table: str, version: str | None = None) -> DataFrame:
        return TableStore(self.spark, version or self.current()).read(table)
