"""Packaged batch jobs: each takes a SparkSession and the folder holding the
source tables, and returns its result as a DataFrame.

Source tables are Parquet files named after the table inside that folder:
``card_transactions`` (history, all text), ``card_transaction_feed`` (later
typed deliveries) and ``user_dim_prior`` (a user dimension kept earlier).

Jobs that store tables do so under the session's checkpoint folder, one
fresh schema per job, so jobs never overwrite each other's tables. Reports
read a mart refreshed once per source and session (``stored_mart``).
"""

from __future__ import annotations

import threading
import uuid
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.config import FIRST_LOAD_DATE, JOB_CONFIG, SOURCE_COLUMNS, UNKNOWN_KEY, VERSION_TIEBREAK, MartConfig
from starmart.functions import dates, text
from starmart.functions.keys import surrogate_key
from starmart.operators import calendar as cal
from starmart.operators import checks, cleaning, sketches
from starmart.operators.dimensions import activity_span as span_op
from starmart.operators.dimensions import distinct_members as distinct_op
from starmart.operators.lookups import hot_keys, lookup_key
from starmart.operators.ranking import EXACT, count_to_reach
from starmart.operators.versions import first_and_last
from starmart.plans import builds, deliveries
from starmart.plans import histories as H
from starmart.plans import maintenance as M
from starmart.plans import payments as P
from starmart.plans import reports as R
from starmart.sources.tables import TableStore, require_columns, write_view

HISTORY = "card_transactions"
FEED = "card_transaction_feed"
PRIOR_USERS = "user_dim_prior"
STAGING_VIEW = "stg_tbl_transacoes"
SOURCE_VIEW = "tbl_transacoes"


def table_path(source_dir: str, table: str) -> str:
    return f"{source_dir.rstrip('/')}/{table}.parquet"


def staged(spark: SparkSession, source_dir: str) -> DataFrame:
    """The staged transaction history of a source folder, published and read as the staging view."""
    write_view(P.stage_transactions(P.read_transactions(spark, table_path(source_dir, HISTORY))), STAGING_VIEW)
    return spark.table(STAGING_VIEW)


def job_store(spark: SparkSession, name: str) -> TableStore:
    """A fresh schema for one job's stored tables."""
    return TableStore(spark, f"{name}_{uuid.uuid4().hex[:8]}")


class MartHandle:
    """A refreshed mart plus what its refresh learned about table sizes."""

    def __init__(self, spark: SparkSession, source_dir: str, cfg: MartConfig, store: TableStore):
        self.spark = spark
        self.source_dir = source_dir
        self.cfg = cfg.resolved()
        self.store = store
        self.mart = P.StoredMart(store)
        refreshed = P.refresh_mart(spark, staged(spark, source_dir), store, self.cfg, keep=["vlr_transacao"])
        counts = {r["table_name"]: r["row_count"] for r in refreshed.collect()}
        self.counts = counts
        self.broadcast = {t: counts[t] <= self.cfg.broadcast_max_rows for t in P.DIMENSION_TABLES}

    def table(self, name: str) -> DataFrame:
        return self.mart.table(name)

    @property
    def fact(self) -> DataFrame:
        return self.mart.fact.select(*P.FACT_COLUMNS)

    @property
    def fact_with_amount_text(self) -> DataFrame:
        """The fact plus the amount text of each kept row, for sums exact to the cent."""
        return self.mart.fact


def source_version(spark: SparkSession, path: str) -> tuple:
    """Changes whenever a file below ``path`` is added, removed or rewritten; works for any path Spark reads."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    mark = F.xxhash64("path", "modificationTime", "length").cast("decimal(20,0)")
    return tuple(files.agg(F.count("path"), F.sum(mark)).first())


_MARTS: dict[tuple, MartHandle] = {}
_MARTS_LOCK = threading.Lock()


def stored_mart(spark: SparkSession, source_dir: str, cfg: MartConfig = JOB_CONFIG) -> MartHandle:
    """The mart refreshed from ``source_dir``, built once per session, source version and config."""
    path = table_path(source_dir, HISTORY)
    key = (spark.sparkContext.applicationId, path, source_version(spark, path), cfg.resolved())
    with _MARTS_LOCK:
        handle = _MARTS.get(key)
        if handle is None:
            handle = MartHandle(spark, source_dir, cfg, job_store(spark, "mart"))
            _MARTS[key] = handle
        return handle


def _ten(df: DataFrame) -> DataFrame:
    return df.select(*SOURCE_COLUMNS)


# --- staging, cleaning and keys over the raw history ------------------------------------


def stage_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every history row unchanged, as every job of the mart reads it."""
    return staged(spark, source_dir)


def audit_columns(spark: SparkSession, source_dir: str, cfg: MartConfig = JOB_CONFIG) -> DataFrame:
    cfg = cfg.resolved()
    return cleaning.with_audit(_ten(staged(spark, source_dir)), cfg.load_date, cfg.audit_user)


def split_event_time(spark: SparkSession, source_dir: str) -> DataFrame:
    df = cleaning.split_event_time(staged(spark, source_dir))
    return df.select("cd_transacao", "dt_hr_transacao", "dt", "hr", "date_key")


def cast_measure(spark: SparkSession, source_dir: str) -> DataFrame:
    df = cleaning.cast_measure(staged(spark, source_dir))
    return df.select("cd_transacao", "vlr_transacao", "vl_transacao")


def clean_null_sentinel(spark: SparkSession, source_dir: str) -> DataFrame:
    return _ten(cleaning.null_sentinels(staged(spark, source_dir), ["bd_cartao"]))


def filter_non_blank(spark: SparkSession, source_dir: str) -> DataFrame:
    return _ten(cleaning.drop_blank(staged(spark, source_dir), ["mun_usuario", "uf_usuario"]))


def clean_fold_case(spark: SparkSession, source_dir: str) -> DataFrame:
    return _ten(cleaning.fold_case(staged(spark, source_dir), ["est_transacao"]))


def recode_with_default(spark: SparkSession, source_dir: str) -> DataFrame:
    df = cleaning.recode(
        staged(spark, source_dir), "mtd_pagamento", P.PAYMENT_LABELS, P.PAYMENT_DEFAULT_LABEL, "ds_mtd_pagamento"
    )
    return df.select("cd_transacao", "cd_usuario", "mtd_pagamento", "ds_mtd_pagamento")


def key_single(spark: SparkSession, source_dir: str) -> DataFrame:
    df = staged(spark, source_dir)
    return df.select("cd_transacao", "cd_usuario", surrogate_key("cd_usuario").alias("sk"))


def key_composite(spark: SparkSession, source_dir: str) -> DataFrame:
    df = staged(spark, source_dir)
    return df.select("mun_usuario", "uf_usuario", surrogate_key("mun_usuario", "uf_usuario").alias("sk"))


def distinct_members(spark: SparkSession, source_dir: str) -> DataFrame:
    return distinct_op(staged(spark, source_dir), ["mtd_captura", "mtd_pagamento"])


def activity_span(spark: SparkSession, source_dir: str) -> DataFrame:
    return span_op(staged(spark, source_dir), "cd_usuario", "dt_hr_transacao")


def latest_per_key(spark: SparkSession, source_dir: str, cfg: MartConfig = JOB_CONFIG) -> DataFrame:
    return _ten(P.latest_versions(staged(spark, source_dir), cfg))


# --- lookups of raw rows against the stored dimensions ----------------------------------


def _lookup(spark: SparkSession, source_dir: str, table: str, probe, unknown: str | None, cols: list[str], out: str) -> DataFrame:
    handle = stored_mart(spark, source_dir)
    df = staged(spark, source_dir)
    hot: list[str] = []
    if not handle.broadcast[table]:
        hot = hot_keys(df, probe, handle.cfg.hot_key_share)
    looked = lookup_key(
        df, handle.table(table), probe, out, unknown=unknown, broadcast=handle.broadcast[table], hot=hot,
        salt_cols=("cd_transacao", "cd_usuario", "dt_hr_transacao"),
    )
    return looked.select(*cols, out)


def lookup_hashed_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Brand key by hash of the raw brand; NULL when no member matches."""
    probe = P.DIMENSIONS[P.BRAND].probe_key()
    return _lookup(spark, source_dir, P.BRAND, probe, None, ["cd_transacao", "cd_usuario", "bd_cartao"], "dm_bnd_cartao_sk")


def lookup_composite_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Location key by hash of city followed by state; NULL when no member matches."""
    probe = P.DIMENSIONS[P.LOCATION].probe_key()
    return _lookup(spark, source_dir, P.LOCATION, probe, None, ["cd_transacao", "mun_usuario", "uf_usuario"], "dm_loc_geografica_sk")


def lookup_date_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Calendar key from the digits of the date text; NULL outside the calendar."""
    probe = text.event_date_key("dt_hr_transacao")
    return _lookup(spark, source_dir, P.CALENDAR, probe, None, ["cd_transacao", "dt_hr_transacao"], "dm_tempo_sk")


def lookup_unknown_fallback(spark: SparkSession, source_dir: str) -> DataFrame:
    """User key for every row, '-1' when the user is not a member."""
    probe = surrogate_key("cd_usuario")
    return _lookup(spark, source_dir, P.USER, probe, UNKNOWN_KEY, ["cd_transacao", "cd_usuario"], "dm_usuario_sk")


# --- calendar attributes of the transaction dates ---------------------------------------


def _event_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    return cal.event_dates(staged(spark, source_dir))


def calendar_same_date(spark: SparkSession, source_dir: str) -> DataFrame:
    return cal.with_same_date(_event_dates(spark, source_dir)).select("dt_data", "dt_data_mdm_aa", "dt_data_mdm_ap")


def calendar_same_weekday(spark: SparkSession, source_dir: str) -> DataFrame:
    d = cal.with_same_weekday(_event_dates(spark, source_dir), fixed_days=False)
    return d.select("dt_data", "dt_data_mds_aa", "dt_data_mds_ap")


def calendar_fixed_days(spark: SparkSession, source_dir: str) -> DataFrame:
    d = cal.with_same_weekday(_event_dates(spark, source_dir), fixed_days=True)
    return d.select("dt_data", "dt_data_mds_aa", "dt_data_mds_ap")


def calendar_month_bounds(spark: SparkSession, source_dir: str) -> DataFrame:
    return cal.with_month_bounds(_event_dates(spark, source_dir)).select("dt_data", "dt_prim_dia_mes", "dt_ult_dia_mes")


def calendar_date_parts(spark: SparkSession, source_dir: str) -> DataFrame:
    d = cal.with_date_parts(_event_dates(spark, source_dir))
    return d.select("dt_data", "sk", "ds_ano_mes", "nr_ano", "nr_mes", "nr_dia", "nr_semana")


def calendar_weekday_names(spark: SparkSession, source_dir: str) -> DataFrame:
    d = cal.with_weekday_names(_event_dates(spark, source_dir))
    return d.select("dt_data", "ds_dia_semana", "ds_dia_semana_abreviado")


def calendar_month_names(spark: SparkSession, source_dir: str) -> DataFrame:
    return cal.with_month_names(_event_dates(spark, source_dir)).select("dt_data", "ds_mes", "ds_mes_abreviado")


def calendar_period_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    return cal.with_period_labels(_event_dates(spark, source_dir)).select("dt_data", "ds_trimestre", "ds_semestre")


def calendar_weekend(spark: SparkSession, source_dir: str) -> DataFrame:
    d = cal.with_weekend_flag(_event_dates(spark, source_dir))
    d = cal.with_weekend_flag(d, as_written=True, out="fl_fim_semana_as_written")
    return d.select("dt_data", "fl_fim_semana", "fl_fim_semana_as_written")


# --- checks over the raw history --------------------------------------------------------


def check_grain(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.check_grain(staged(spark, source_dir), ["cd_usuario", "cd_transacao"])


def check_unique(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.check_unique(staged(spark, source_dir), "cd_transacao")


def check_not_null(spark: SparkSession, source_dir: str) -> DataFrame:
    return _ten(checks.check_not_null(staged(spark, source_dir), "cd_usuario"))


def duplicate_raw_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.check_grain(_ten(staged(spark, source_dir)), list(SOURCE_COLUMNS), count_col="n_copies")


# Reasons a raw row is quarantined, in the order they are tested.
REASON_ORDER = ("missing_transaction", "missing_user", "bad_time", "bad_amount")


def validation_reason() -> F.Column:
    """The first reason a raw history row fails validation, NULL when it passes."""
    t = F.col("dt_hr_transacao")
    well_formed = t.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}$")
    readable = F.try_to_timestamp(t, F.lit("yyyy-MM-dd HH:mm:ss.SSS")).isNotNull()
    good_time = F.coalesce(well_formed & readable, F.lit(False))
    return (
        F.when(~text.is_present("cd_transacao"), F.lit("missing_transaction"))
        .when(~text.is_present("cd_usuario"), F.lit("missing_user"))
        .when(~good_time, F.lit("bad_time"))
        .when(~text.is_decimal_text("vlr_transacao"), F.lit("bad_amount"))
    )


def validate_raw_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Split the history into a clean table and a quarantine with reasons.

    A row has a reason or none, so it lands in exactly one of the two. Each is
    written as it is read: one write that splits its rows by outcome would first
    sort whole input files. Returns the quarantine.
    """
    store = job_store(spark, "validation")
    tagged = _ten(staged(spark, source_dir)).withColumn("reason", validation_reason())
    write_view(store.replace(tagged.where("reason IS NULL").drop("reason"), "transactions_clean"), "transactions_clean")
    quarantine = store.replace(tagged.where("reason IS NOT NULL"), "transactions_quarantine")
    write_view(quarantine, "transactions_quarantine")
    return quarantine.select(*SOURCE_COLUMNS, "reason")


# --- profiles of the raw history --------------------------------------------------------


def version_history_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    groups = staged(spark, source_dir).groupBy("cd_usuario", "cd_transacao").agg(F.count(F.lit(1)).alias("n"))
    return groups.groupBy(F.col("n").cast("int").alias("n_versions")).agg(F.count(F.lit(1)).alias("n_groups"))


def _first_last(spark: SparkSession, source_dir: str, payload: dict, extra: dict | None = None) -> DataFrame:
    return first_and_last(
        staged(spark, source_dir), ["cd_usuario", "cd_transacao"], "dt_hr_transacao", VERSION_TIEBREAK, payload, extra
    )


def status_transitions(spark: SparkSession, source_dir: str) -> DataFrame:
    """First-to-latest status pairs of transactions with two or more rows."""
    fl = _first_last(spark, source_dir, {"status": F.upper("est_transacao")})
    fl = fl.where(F.col("n_versions") >= 2)
    return fl.groupBy(F.col("first_status"), F.col("last_status")).agg(F.count(F.lit(1)).alias("n_groups"))


def superseded_amount_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Transactions whose versions hold two or more different amounts."""
    amount = F.col("vlr_transacao").cast("double")
    fl = _first_last(
        spark, source_dir, {"amount": amount}, {"lo": F.min(amount), "hi": F.max(amount)}
    )
    fl = fl.where(F.col("lo") != F.col("hi"))
    return fl.select(
        "cd_usuario",
        "cd_transacao",
        F.col("first_amount"),
        F.col("last_amount"),
        F.col("n_versions").cast("bigint"),
    )


def top_users_by_count(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    """The k busiest user codes (the top-k is the report); ties by code."""
    users = cleaning.drop_blank(staged(spark, source_dir), ["cd_usuario"])
    counts = users.groupBy("cd_usuario").agg(F.count(F.lit(1)).alias("n_rows"))
    top = counts.orderBy(F.col("n_rows").desc(), F.col("cd_usuario").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("n_rows").desc(), F.col("cd_usuario").asc()))
    return top.select(rank.cast("int").alias("rank"), "cd_usuario", "n_rows")


def user_location_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    rows = cleaning.drop_blank(staged(spark, source_dir), ["cd_usuario", "mun_usuario", "uf_usuario"])
    pairs = rows.select("cd_usuario", "mun_usuario", "uf_usuario").distinct()
    return pairs.groupBy("cd_usuario").agg(F.count(F.lit(1)).alias("n_locations")).where(F.col("n_locations") >= 2)


def location_spelling_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Location members that fold to the same city and state."""
    members = stored_mart(spark, source_dir).table(P.LOCATION).where(F.col("sk") != F.lit(UNKNOWN_KEY))
    folded = members.select(
        text.fold_for_matching("ds_municipio").alias("city_key"), text.fold_for_matching("ds_uf").alias("uf_key")
    )
    return folded.groupBy("city_key", "uf_key").agg(F.count(F.lit(1)).alias("n_members")).where(F.col("n_members") >= 2)


def approx_distinct_users_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    df = staged(spark, source_dir)
    month = F.when(dates.parse_date_text("dt_hr_transacao").isNotNull(), F.substring("dt_hr_transacao", 1, 7))
    rows = df.where(text.is_present("cd_usuario")).select(month.alias("month"), "cd_usuario").where(F.col("month").isNotNull())
    return rows.groupBy("month").agg(sketches.approx_distinct("cd_usuario").alias("users_estimate"))


def approx_heavy_hitter_users(spark: SparkSession, source_dir: str) -> DataFrame:
    return sketches.heavy_hitters(staged(spark, source_dir), "cd_usuario", share=0.01, error=0.001)


def sample_transactions_by_brand(spark: SparkSession, source_dir: str, per_stratum: int = 1000, seed: int = 7) -> DataFrame:
    sample = sketches.stratified_sample(_ten(staged(spark, source_dir)), "bd_cartao", per_stratum, seed=seed)
    return sample.select(*SOURCE_COLUMNS, "stratum_rows")


# --- the mart's tables ------------------------------------------------------------------


def _stored_dimension(spark: SparkSession, source_dir: str, table: str, cfg: MartConfig) -> DataFrame:
    st = staged(spark, source_dir)
    built = P.build_dimensions(spark, st, cfg)[table] if table in (P.USER, P.CALENDAR) else P.dimension(st, table, cfg)
    return job_store(spark, table).replace(built, table)


def dim_card_brand(spark: SparkSession, source_dir: str, cfg: MartConfig = JOB_CONFIG) -> DataFrame:
    return _stored_dimension(spark, source_dir, P.BRAND, cfg)


def dim_status(spark: SparkSession, source_dir: str, cfg: MartConfig = JOB_CONFIG) -> DataFrame:
    return _stored_dimension(spark, source_dir, P.STATUS, cfg)


def dim_location(spark: SparkSession, source_dir: str, cfg: MartConfig = JOB_CONFIG) -> DataFrame:
    return _stored_dimension(spark, source_dir, P.LOCATION, cfg)


def dim_capture_method(spark: SparkSession, source_dir: str, cfg: MartConfig = JOB_CONFIG) -> DataFrame:
    return _stored_dimension(spark, source_dir, P.CAPTURE, cfg)


def dim_payment_method(spark: SparkSession, source_dir: str, cfg: MartConfig = JOB_CONFIG) -> DataFrame:
    return _stored_dimension(spark, source_dir, P.PAYMENT, cfg)


def dim_user(spark: SparkSession, source_dir: str, cfg: MartConfig = JOB_CONFIG) -> DataFrame:
    return _stored_dimension(spark, source_dir, P.USER, cfg)


def _refreshed_fact(spark: SparkSession, source_dir: str, cfg: MartConfig) -> DataFrame:
    store = job_store(spark, "mart")
    P.refresh_mart(spark, staged(spark, source_dir), store, cfg).collect()
    return store.read(P.FACT)


def fact_transactions(spark: SparkSession, source_dir: str, cfg: MartConfig = JOB_CONFIG) -> DataFrame:
    """Refresh the dimensions, then store and return the fact built from them."""
    return _refreshed_fact(spark, source_dir, cfg)


def fact_transactions_as_written(spark: SparkSession, source_dir: str, cfg: MartConfig = JOB_CONFIG) -> DataFrame:
    """The fact under the original model's literal rules (NULL time wins, raw status keys)."""
    return _refreshed_fact(spark, source_dir, replace(cfg, as_written=True))


def mart_refresh(spark: SparkSession, source_dir: str, cfg: MartConfig = JOB_CONFIG, schema: str | None = None) -> DataFrame:
    """Full refresh of the schema (a fresh one if none is named); rows stored per table."""
    store = TableStore(spark, schema) if schema else job_store(spark, "mart")
    return P.refresh_mart(spark, staged(spark, source_dir), store, cfg)


def mart_build_and_test(
    spark: SparkSession, source_dir: str, cfg: MartConfig = JOB_CONFIG, schema: str = "payments_mart"
) -> DataFrame:
    """Rebuild the mart in a named schema and test it; the report, and a logged run that says what failed."""
    return builds.build_and_test(spark, staged(spark, source_dir), TableStore(spark, schema), cfg).report


# --- checks and reports over the stored mart ---------------------------------------------


def check_fact_grain(spark: SparkSession, source_dir: str) -> DataFrame:
    fact = stored_mart(spark, source_dir).fact
    return checks.check_grain(fact, ["cd_transacao", "dm_usuario_sk"])


def check_dimension_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    handle = stored_mart(spark, source_dir)
    return checks.check_dimension_keys({t: handle.table(t) for t in P.DIMENSION_TABLES})


def fact_foreign_key_check(spark: SparkSession, source_dir: str) -> DataFrame:
    handle = stored_mart(spark, source_dir)
    dims = {P.FACT_KEYS[t]: handle.table(t) for t in (P.CALENDAR, P.BRAND, P.STATUS, P.LOCATION, P.CAPTURE, P.PAYMENT, P.USER)}
    return checks.check_foreign_keys(handle.fact, dims)


def unknown_member_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.unknown_member_rates(stored_mart(spark, source_dir).fact)


def brand_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Transactions and exact amount per card brand (the amount text of each kept row)."""
    h = stored_mart(spark, source_dir)
    return R.brand_summary(h.fact_with_amount_text, h.table(P.BRAND), h.broadcast[P.BRAND])


def amount_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    """Transactions, users and amount for every combination of year, state, brand and payment method."""
    h = stored_mart(spark, source_dir)
    return R.amount_cube(h.fact_with_amount_text, h.mart.dims(), h.broadcast)


def conform_locations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Map spelling variants of a place to one member; stores the mapping and the re-pointed fact."""
    h = stored_mart(spark, source_dir)
    store = job_store(spark, "locations")
    mapping = store.replace(R.location_masters(h.fact, h.table(P.LOCATION)), "dm_loc_geografica_mestre")
    store.replace(R.repointed_fact(h.fact, mapping, h.cfg.broadcast_max_rows), P.FACT)
    return mapping


def amount_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    h = stored_mart(spark, source_dir)
    return R.amount_by_state(h.fact, h.table(P.LOCATION), h.broadcast[P.LOCATION])


def approx_amount_quantiles_by_brand(spark: SparkSession, source_dir: str) -> DataFrame:
    h = stored_mart(spark, source_dir)
    return R.approx_amount_quantiles_by_brand(h.fact, h.table(P.BRAND), h.broadcast[P.BRAND])


def daily_amount_by_status(spark: SparkSession, source_dir: str) -> DataFrame:
    h = stored_mart(spark, source_dir)
    return R.daily_amount_by_status(h.fact, h.table(P.CALENDAR), h.table(P.STATUS), h.broadcast)


def monthly_amount_by_payment_method(spark: SparkSession, source_dir: str) -> DataFrame:
    h = stored_mart(spark, source_dir)
    return R.monthly_amount_by_payment_method(h.fact, h.table(P.CALENDAR), h.table(P.PAYMENT), h.broadcast)


def same_weekday_year_over_year(spark: SparkSession, source_dir: str) -> DataFrame:
    h = stored_mart(spark, source_dir)
    return R.same_weekday_year_over_year(h.fact, h.table(P.CALENDAR), h.broadcast)


def monthly_year_over_year(spark: SparkSession, source_dir: str) -> DataFrame:
    h = stored_mart(spark, source_dir)
    return R.monthly_year_over_year(h.fact, h.table(P.CALENDAR), h.broadcast)


def hourly_amount_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """When transactions happen: count and amount per weekday and hour of day."""
    h = stored_mart(spark, source_dir)
    return R.hourly_amount_profile(h.fact, h.table(P.CALENDAR), h.broadcast)


def top_cities_per_state(spark: SparkSession, source_dir: str) -> DataFrame:
    h = stored_mart(spark, source_dir)
    return R.top_cities_per_state(h.fact, h.table(P.LOCATION), h.broadcast[P.LOCATION])


def user_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    h = stored_mart(spark, source_dir)
    return R.user_cohort_retention(h.fact, h.table(P.CALENDAR), h.table(P.USER), h.broadcast)


def weekend_share_by_brand(spark: SparkSession, source_dir: str) -> DataFrame:
    h = stored_mart(spark, source_dir)
    return R.weekend_share_by_brand(h.fact, h.table(P.CALENDAR), h.table(P.BRAND), h.broadcast)


def refusal_rate_by_brand(spark: SparkSession, source_dir: str) -> DataFrame:
    h = stored_mart(spark, source_dir)
    return R.refusal_rate_by_brand(h.fact, h.table(P.BRAND), h.table(P.STATUS), h.broadcast)


def monthly_distinct_users(spark: SparkSession, source_dir: str) -> DataFrame:
    h = stored_mart(spark, source_dir)
    return R.monthly_distinct_users(h.fact, h.table(P.CALENDAR), h.broadcast)


def capture_mix_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    h = stored_mart(spark, source_dir)
    return R.capture_mix_by_month(h.fact, h.table(P.CALENDAR), h.table(P.CAPTURE), h.broadcast)


def user_activity_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    h = stored_mart(spark, source_dir)
    return R.user_activity_summary(h.fact, h.table(P.USER))


def pareto_users_by_amount(spark: SparkSession, source_dir: str, share: float = 0.8) -> DataFrame:
    """How few known users make up ``share`` of the positive transacted amount."""
    h = stored_mart(spark, source_dir)
    per_user = (
        h.fact.where(F.col("dm_usuario_sk") != F.lit(UNKNOWN_KEY))
        .groupBy("dm_usuario_sk")
        .agg(F.coalesce(F.sum(F.col("vl_transacao").cast(EXACT)), F.lit(0)).alias("amount"))
    )
    n_users, k = count_to_reach(per_user, "amount", share)
    result = spark.createDataFrame([(n_users, k)], "n_users bigint, n_users_80 bigint")
    ratio = F.when(F.col("n_users") > 0, F.col("n_users_80") / F.col("n_users")).otherwise(F.lit(0.0))
    return result.withColumn("share_users_80", ratio.cast("double"))


# --- histories of users and transactions --------------------------------------------------


def peak_24h_by_user(spark: SparkSession, source_dir: str, cfg: MartConfig = JOB_CONFIG) -> DataFrame:
    """Each user's busiest 24 hours: the basis for card limits and misuse alerts."""
    return H.peak_24h_by_user(staged(spark, source_dir), cfg)


def user_location_history(spark: SparkSession, source_dir: str, cfg: MartConfig = JOB_CONFIG) -> DataFrame:
    """Where each user lived, as periods without gaps."""
    return H.user_location_history(staged(spark, source_dir), cfg)


def transaction_location_at_time(spark: SparkSession, source_dir: str, cfg: MartConfig = JOB_CONFIG) -> DataFrame:
    """Every transaction under the place where its user lived at that moment."""
    return H.transaction_location_at_time(staged(spark, source_dir), cfg)


def conform_users(spark: SparkSession, source_dir: str, cfg: MartConfig = JOB_CONFIG) -> DataFrame:
    """Each transaction once, under one spelling of its user, also when some versions name none."""
    return H.conform_users(staged(spark, source_dir), cfg)


def double_charges(spark: SparkSession, source_dir: str, cfg: MartConfig = JOB_CONFIG) -> DataFrame:
    """Possible double charges, for review and refund."""
    return H.double_charges(staged(spark, source_dir), cfg)


def month_end_status_balance(spark: SparkSession, source_dir: str, cfg: MartConfig = JOB_CONFIG) -> DataFrame:
    """Pending, refunded and charged-back balances at every month's end, from history and deliveries together."""
    return H.month_end_status_balance(M.combine_sources(staged(spark, source_dir), feed(spark, source_dir)), cfg)


def transaction_lifecycle(spark: SparkSession, source_dir: str) -> DataFrame:
    """When each transaction first reached each status, from history and deliveries together."""
    return H.transaction_lifecycle(M.combine_sources(staged(spark, source_dir), feed(spark, source_dir)))


def fact_change_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact rows that each delivery lot adds, replaces and leaves unchanged."""
    return H.fact_change_audit(staged(spark, source_dir), feed(spark, source_dir))


def monthly_restatement(spark: SparkSession, source_dir: str, cfg: MartConfig = JOB_CONFIG) -> DataFrame:
    """How the deliveries change monthly figures that were already reported."""
    return H.monthly_restatement(staged(spark, source_dir), feed(spark, source_dir), P.dim_calendar(spark, cfg))


# --- sources, sinks and incremental upkeep -----------------------------------------------


def feed(spark: SparkSession, source_dir: str) -> DataFrame:
    """The typed delivery file, checked for the ten source columns."""
    return require_columns(spark.read.parquet(table_path(source_dir, FEED)), SOURCE_COLUMNS, what=FEED)


def ingest_transaction_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """History and deliveries as one all-text source table, published as a view."""
    combined = M.combine_sources(staged(spark, source_dir), feed(spark, source_dir))
    write_view(combined, SOURCE_VIEW)
    return spark.table(SOURCE_VIEW)


PRIOR_USER_COLUMNS = ("sk", "bk", "dt_ultima_transacao", "dt_primeira_transacao", "dt_incl_reg", "usr_incl_reg")


def _register_prior_users(spark: SparkSession, source_dir: str) -> TableStore:
    """Register the stored user dimension file as a catalog table (no copy)."""
    store = job_store(spark, "stored")
    store.point(PRIOR_USERS, table_path(source_dir, PRIOR_USERS))
    return store


def source_table_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every row of the stored user dimension, read by name after the column check."""
    store = _register_prior_users(spark, source_dir)
    return store.read(PRIOR_USERS, required=PRIOR_USER_COLUMNS).select(*PRIOR_USER_COLUMNS)


def sink_table_overwrite(spark: SparkSession, source_dir: str, cfg: MartConfig = JOB_CONFIG) -> DataFrame:
    """Replace a stored user dimension (the prior one) with a fresh build, then read it back."""
    store = job_store(spark, "sink")
    prior = spark.read.parquet(table_path(source_dir, PRIOR_USERS)).select(*PRIOR_USER_COLUMNS)
    store.replace(prior, P.USER)
    return store.replace(P.dim_user(staged(spark, source_dir), cfg), P.USER)


def sink_view(spark: SparkSession, source_dir: str, cfg: MartConfig = JOB_CONFIG) -> DataFrame:
    """Store the fact, publish a view over the stored table and read through it."""
    store = job_store(spark, "mart")
    P.refresh_mart(spark, staged(spark, source_dir), store, cfg).collect()
    view = store.publish_view("vw_" + P.FACT, P.FACT)
    return spark.table(view)


def unknown_member(spark: SparkSession, source_dir: str, cfg: MartConfig = JOB_CONFIG) -> DataFrame:
    """Brand dimension of the delivery file, always with its unknown member."""
    return M.feed_brand_dimension(feed(spark, source_dir), cfg)


def append_dimension_members(spark: SparkSession, source_dir: str, cfg: MartConfig = JOB_CONFIG) -> DataFrame:
    """Build the five small dimensions from the history, then append the delivery's new members."""
    store = job_store(spark, "mart")
    history = staged(spark, source_dir)
    first = replace(cfg, load_date=FIRST_LOAD_DATE)
    for t in M.SMALL_DIMENSIONS:
        store.replace(P.dimension(history, t, first), t)
    rows = M.feed_as_history_text(feed(spark, source_dir))
    appended = M.append_feed_members(store, rows, cfg)
    parts = [d.select(F.lit(t).alias("dimension"), "sk", "dt_incl_reg") for t, d in appended.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def dimension_member_growth(spark: SparkSession, source_dir: str, cfg: MartConfig = JOB_CONFIG) -> DataFrame:
    """How many members each delivery lot adds to the five small dimensions of the history."""
    history = staged(spark, source_dir)
    stored = {t: P.dimension(history, t, cfg) for t in M.SMALL_DIMENSIONS}
    return M.new_members_by_lot(stored, feed(spark, source_dir), cfg.broadcast_max_rows)


def merge_feed_into_user_dim(spark: SparkSession, source_dir: str, cfg: MartConfig = JOB_CONFIG) -> DataFrame:
    """Widen the stored user dimension with the delivery's activity and add its new users."""
    cfg = cfg.resolved()
    store = job_store(spark, "users")
    prior = spark.read.parquet(table_path(source_dir, PRIOR_USERS)).select(*PRIOR_USER_COLUMNS)
    stored = store.replace(prior, P.USER)
    rows = M.feed_as_history_text(feed(spark, source_dir))
    return store.replace(M.merge_user_activity(stored, rows, cfg.load_date, cfg.audit_user, cfg.broadcast_max_rows), P.USER)


def merge_feed_into_fact(spark: SparkSession, source_dir: str, cfg: MartConfig = JOB_CONFIG) -> DataFrame:
    """Refresh the mart from the history, then merge the delivery file into it."""
    store = job_store(spark, "mart")
    M.initial_mart(spark, staged(spark, source_dir), store, replace(cfg, load_date=FIRST_LOAD_DATE))
    rows = M.feed_as_history_text(feed(spark, source_dir))
    return M.merge_rows_into_mart(spark, store, rows, cfg)


def mart_incremental_refresh(spark: SparkSession, source_dir: str, cfg: MartConfig = JOB_CONFIG) -> DataFrame:
    """Refresh the mart from the history, take in the delivery, and report what changed in each table."""
    store = job_store(spark, "mart")
    M.initial_mart(spark, staged(spark, source_dir), store, replace(cfg, load_date=FIRST_LOAD_DATE))
    return deliveries.take_in_delivery(spark, store, feed(spark, source_dir), cfg)


def backfill_fact_by_month(spark: SparkSession, source_dir: str, cfg: MartConfig = JOB_CONFIG) -> DataFrame:
    """The fact written month by month into a fresh folder, with a progress log."""
    store = job_store(spark, "backfill")
    target = f"{store.root}/{P.FACT}_por_mes"
    return M.backfill_fact_by_month(spark, staged(spark, source_dir), store, target, cfg)


def atomic_mart_publish(spark: SparkSession, source_dir: str, cfg: MartConfig = JOB_CONFIG) -> DataFrame:
    """Publish a refreshed mart version behind one pointer; rows per table as readers see them."""
    publisher = M.MartPublisher(spark, name=f"refined_dw_{uuid.uuid4().hex[:8]}")
    version = publisher.publish(staged(spark, source_dir), cfg, version=uuid.uuid4().hex[:8])
    current = publisher.current()
    parts = [
        publisher.read(t, current).select(F.lit(t).alias("table_name"), F.lit(current).alias("versao"))
        for t in (*P.DIMENSION_TABLES, P.FACT)
    ]
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    assert current == version
    return rows.groupBy("table_name", "versao").agg(F.count(F.lit(1)).alias("row_count"))
