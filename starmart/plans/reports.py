"""Reports over the stored mart.

Every report aggregates the fact on its surrogate keys first and joins the
dimensions afterwards, so a join sees one row per key combination instead of
one per transaction, and a hot key (a dominant brand or account) is reduced
map-side before any row moves. Labels are re-aggregated after the join, since
several keys may share one label.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.config import UNKNOWN_KEY
from starmart.functions import dates, text
from starmart.operators.lookups import fits_broadcast
from starmart.operators.partitions import ROWS_PER_TASK, gather
from starmart.plans import payments as P


def _dim(dim: DataFrame, broadcast: bool, *cols: str) -> DataFrame:
    d = dim.select("sk", *cols)
    return F.broadcast(d) if broadcast else d


def _join_dim(df: DataFrame, fk: str, dim: DataFrame, broadcast: bool, *cols: str) -> DataFrame:
    d = _dim(dim, broadcast, *cols).withColumnRenamed("sk", fk)
    return df.join(d, fk, "left")


def _amount(c: str = "vl_transacao") -> F.Column:
    return F.coalesce(F.sum(c), F.lit(0.0))


def known_dates(fact: DataFrame) -> DataFrame:
    return fact.where(F.col("dm_tempo_sk") != F.lit(UNKNOWN_KEY))


def brand_summary(fact_with_amount_text: DataFrame, brand: DataFrame, broadcast: bool = True) -> DataFrame:
    """Transactions and exact decimal amount per brand label.

    The amount is summed from the kept row's amount text as decimal(38,2),
    so no cent is lost to floating point.
    """
    per_key = fact_with_amount_text.groupBy("dm_bnd_cartao_sk").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.col("vlr_transacao").cast("decimal(38,2)")).alias("a"),
    )
    joined = _join_dim(per_key, "dm_bnd_cartao_sk", brand, broadcast, "ds_bnd_cartao")
    return joined.groupBy("ds_bnd_cartao").agg(
        F.sum("n").cast("bigint").alias("n_transactions"),
        F.sum("a").cast("decimal(38,2)").alias("amount"),
    )


def amount_by_state(fact: DataFrame, location: DataFrame, broadcast: bool = True) -> DataFrame:
    """Transactions, amount and distinct known users per state text."""
    per_key = fact.groupBy("dm_loc_geografica_sk", "dm_usuario_sk").agg(
        F.count(F.lit(1)).alias("n"), F.sum("vl_transacao").alias("a")
    )
    joined = _join_dim(per_key, "dm_loc_geografica_sk", location, broadcast, "ds_uf")
    return joined.groupBy("ds_uf").agg(
        F.sum("n").cast("bigint").alias("n_transactions"),
        F.coalesce(F.sum("a"), F.lit(0.0)).alias("amount"),
        F.countDistinct(F.when(F.col("dm_usuario_sk") != F.lit(UNKNOWN_KEY), F.col("dm_usuario_sk"))).alias("n_users"),
    )


def approx_amount_quantiles_by_brand(
    fact: DataFrame, brand: DataFrame, broadcast: bool = True, accuracy: int = 10_000
) -> DataFrame:
    """Median, 90th and 99th percentile of amount per brand label (rank error 1/accuracy).

    The quantile sketches merge map-side, so the dominant brand costs no skew.
    """
    rows = fact.where(F.col("vl_transacao").isNotNull()).select("dm_bnd_cartao_sk", "vl_transacao")
    joined = _join_dim(rows, "dm_bnd_cartao_sk", brand, broadcast, "ds_bnd_cartao")
    q = F.percentile_approx("vl_transacao", [0.5, 0.9, 0.99], accuracy)
    agg = joined.groupBy("ds_bnd_cartao").agg(F.count(F.lit(1)).alias("n_amounts"), q.alias("q"))
    return agg.select(
        "ds_bnd_cartao",
        "n_amounts",
        F.col("q")[0].alias("p50"),
        F.col("q")[1].alias("p90"),
        F.col("q")[2].alias("p99"),
    )


def daily_amount_by_status(fact: DataFrame, calendar: DataFrame, status: DataFrame, broadcast: dict) -> DataFrame:
    per_key = known_dates(fact).groupBy("dm_tempo_sk", "dm_est_transacao_sk").agg(
        F.count(F.lit(1)).alias("n"), F.sum("vl_transacao").alias("a")
    )
    j = _join_dim(per_key, "dm_tempo_sk", calendar, broadcast[P.CALENDAR], "dt_data")
    j = _join_dim(j, "dm_est_transacao_sk", status, broadcast[P.STATUS], "ds_est_transacao")
    return j.groupBy("dt_data", "ds_est_transacao").agg(
        F.sum("n").cast("bigint").alias("n_transactions"), _amount("a").alias("amount")
    )


def monthly_amount_by_payment_method(fact: DataFrame, calendar: DataFrame, payment: DataFrame, broadcast: dict) -> DataFrame:
    per_key = known_dates(fact).groupBy("dm_tempo_sk", "dm_mtd_pagamento_sk").agg(
        F.count(F.lit(1)).alias("n"), F.sum("vl_transacao").alias("a")
    )
    j = _join_dim(per_key, "dm_tempo_sk", calendar, broadcast[P.CALENDAR], "ds_ano_mes")
    j = _join_dim(j, "dm_mtd_pagamento_sk", payment, broadcast[P.PAYMENT], "ds_mtd_pagamento")
    return j.groupBy("ds_ano_mes", "ds_mtd_pagamento").agg(
        F.sum("n").cast("bigint").alias("n_transactions"), _amount("a").alias("amount")
    )


def _daily(fact: DataFrame) -> DataFrame:
    return known_dates(fact).groupBy("dm_tempo_sk").agg(_amount().alias("amount"))


def same_weekday_year_over_year(fact: DataFrame, calendar: DataFrame, broadcast: dict) -> DataFrame:
    """Daily amount next to the amount of the calendar's same-weekday date last year."""
    daily = _daily(fact)
    cal = calendar.select("sk", "dt_data", "dt_data_mds_aa")
    cal = F.broadcast(cal) if broadcast[P.CALENDAR] else cal
    days = daily.join(cal.withColumnRenamed("sk", "dm_tempo_sk"), "dm_tempo_sk")
    prev = days.select(F.col("dt_data").alias("dt_data_mds_aa"), F.col("amount").alias("amount_prev"))
    return days.join(prev, "dt_data_mds_aa", "left").select(
        "dt_data", "dt_data_mds_aa", "amount", F.coalesce("amount_prev", F.lit(0.0)).alias("amount_prev")
    )


def monthly_year_over_year(fact: DataFrame, calendar: DataFrame, broadcast: dict) -> DataFrame:
    """Monthly amount against the same month a year earlier, with growth."""
    daily = _daily(fact)
    j = _join_dim(daily, "dm_tempo_sk", calendar, broadcast[P.CALENDAR], "ds_ano_mes")
    months = j.groupBy("ds_ano_mes").agg(F.sum("amount").alias("amount"))
    ym = F.col("ds_ano_mes")
    prev_label = F.date_format(F.add_months(F.to_date(ym, "yyyyMM"), 12), "yyyyMM")
    prev = months.select(prev_label.alias("ds_ano_mes"), F.col("amount").alias("amount_prev"))
    out = months.join(prev, "ds_ano_mes", "left").withColumn("amount_prev", F.coalesce("amount_prev", F.lit(0.0)))
    growth = F.when(F.col("amount_prev") != 0, (F.col("amount") - F.col("amount_prev")) / F.col("amount_prev"))
    return out.select("ds_ano_mes", "amount", "amount_prev", growth.cast("double").alias("growth"))


def top_cities_per_state(fact: DataFrame, location: DataFrame, broadcast: bool, k: int = 5) -> DataFrame:
    """The k locations with most transactions per state text (the top-k is the report)."""
    per_key = (
        fact.where(F.col("dm_loc_geografica_sk") != F.lit(UNKNOWN_KEY))
        .groupBy("dm_loc_geografica_sk")
        .agg(F.count(F.lit(1)).alias("n_transactions"))
    )
    j = _join_dim(per_key, "dm_loc_geografica_sk", location, broadcast, "ds_municipio", "ds_uf")
    w = Window.partitionBy("ds_uf").orderBy(F.col("n_transactions").desc(), F.col("ds_municipio").asc())
    ranked = j.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("ds_uf", F.col("rank").cast("int"), "ds_municipio", "n_transactions")


def user_cohort_retention(fact: DataFrame, calendar: DataFrame, users: DataFrame, broadcast: dict) -> DataFrame:
    """Distinct active users by first-activity month and whole months since."""
    activity = (
        known_dates(fact)
        .where(F.col("dm_usuario_sk") != F.lit(UNKNOWN_KEY))
        .groupBy("dm_usuario_sk", "dm_tempo_sk")
        .agg(F.lit(1).alias("x"))
    )
    activity = _join_dim(activity, "dm_tempo_sk", calendar, broadcast[P.CALENDAR], "ds_ano_mes")
    activity = activity.select("dm_usuario_sk", "ds_ano_mes").distinct()
    cohorts = users.where(
        (F.col("sk") != F.lit(UNKNOWN_KEY)) & F.col("dt_primeira_transacao").rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")
    ).select(F.col("sk").alias("dm_usuario_sk"), F.substring("dt_primeira_transacao", 1, 7).alias("cohort"))
    if broadcast[P.USER]:
        cohorts = F.broadcast(cohorts)
    j = activity.join(cohorts, "dm_usuario_sk")
    months = dates.months_between_labels(F.col("ds_ano_mes"), F.col("cohort")).cast("int")
    j = j.withColumn("months_since", months).where(F.col("months_since") >= 0)
    return j.groupBy("cohort", "months_since").agg(F.countDistinct("dm_usuario_sk").alias("n_users"))


def weekend_share_by_brand(fact: DataFrame, calendar: DataFrame, brand: DataFrame, broadcast: dict) -> DataFrame:
    per_key = known_dates(fact).groupBy("dm_tempo_sk", "dm_bnd_cartao_sk").agg(F.count(F.lit(1)).alias("n"))
    j = _join_dim(per_key, "dm_tempo_sk", calendar, broadcast[P.CALENDAR], "fl_fim_semana")
    j = _join_dim(j, "dm_bnd_cartao_sk", brand, broadcast[P.BRAND], "ds_bnd_cartao")
    agg = j.groupBy("ds_bnd_cartao").agg(
        F.sum("n").cast("bigint").alias("n_transactions"),
        F.coalesce(F.sum(F.when(F.col("fl_fim_semana"), F.col("n"))), F.lit(0)).cast("bigint").alias("n_weekend"),
    )
    return agg.withColumn("share", (F.col("n_weekend") / F.col("n_transactions")).cast("double"))


def refusal_rate_by_brand(fact: DataFrame, brand: DataFrame, status: DataFrame, broadcast: dict) -> DataFrame:
    per_key = fact.groupBy("dm_bnd_cartao_sk", "dm_est_transacao_sk").agg(F.count(F.lit(1)).alias("n"))
    j = _join_dim(per_key, "dm_bnd_cartao_sk", brand, broadcast[P.BRAND], "ds_bnd_cartao")
    j = _join_dim(j, "dm_est_transacao_sk", status, broadcast[P.STATUS], "ds_est_transacao")
    refused = F.upper(F.col("ds_est_transacao")) == F.lit("REFUSED")
    agg = j.groupBy("ds_bnd_cartao").agg(
        F.sum("n").cast("bigint").alias("n_transactions"),
        F.coalesce(F.sum(F.when(refused, F.col("n"))), F.lit(0)).cast("bigint").alias("n_refused"),
    )
    return agg.withColumn("refusal_rate", (F.col("n_refused") / F.col("n_transactions")).cast("double"))


def monthly_distinct_users(fact: DataFrame, calendar: DataFrame, broadcast: dict) -> DataFrame:
    per_key = (
        known_dates(fact)
        .where(F.col("dm_usuario_sk") != F.lit(UNKNOWN_KEY))
        .groupBy("dm_tempo_sk", "dm_usuario_sk")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    j = _join_dim(per_key, "dm_tempo_sk", calendar, broadcast[P.CALENDAR], "ds_ano_mes")
    return j.groupBy("ds_ano_mes").agg(
        F.countDistinct("dm_usuario_sk").alias("n_users"), F.sum("n").cast("bigint").alias("n_transactions")
    )


def capture_mix_by_month(fact: DataFrame, calendar: DataFrame, capture: DataFrame, broadcast: dict) -> DataFrame:
    per_key = known_dates(fact).groupBy("dm_tempo_sk", "dm_mtd_captura_sk").agg(F.count(F.lit(1)).alias("n"))
    j = _join_dim(per_key, "dm_tempo_sk", calendar, broadcast[P.CALENDAR], "ds_ano_mes")
    j = _join_dim(j, "dm_mtd_captura_sk", capture, broadcast[P.CAPTURE], "ds_mtd_captura")
    agg = j.groupBy("ds_ano_mes", "ds_mtd_captura").agg(F.sum("n").cast("bigint").alias("n_transactions"))
    month_total = F.sum("n_transactions").over(Window.partitionBy("ds_ano_mes"))
    return agg.withColumn("share", (F.col("n_transactions") / month_total).cast("double"))


def user_activity_summary(fact: DataFrame, users: DataFrame) -> DataFrame:
    """Per user member: transactions and amount from the fact, dates from the dimension."""
    per_user = fact.groupBy("dm_usuario_sk").agg(F.count(F.lit(1)).alias("n"), F.sum("vl_transacao").alias("a"))
    members = users.where(F.col("sk") != F.lit(UNKNOWN_KEY)).select(
        F.col("sk").alias("dm_usuario_sk"), "bk", "dt_primeira_transacao", "dt_ultima_transacao"
    )
    j = members.join(per_user, "dm_usuario_sk", "left")
    return j.select(
        "bk",
        "dt_primeira_transacao",
        "dt_ultima_transacao",
        F.coalesce("n", F.lit(0)).cast("bigint").alias("n_transactions"),
        F.coalesce("a", F.lit(0.0)).alias("amount"),
    )


def unknown_member_rates(fact: DataFrame) -> DataFrame:
    """Per fact key column: rows falling back to the unknown member, in one pass."""
    keys = list(P.FACT_KEYS.values())
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    aggs += [F.count(F.when(F.col(k) == F.lit(UNKNOWN_KEY), 1)).alias(k) for k in keys]
    wide = fact.agg(*aggs)
    stacked = wide.select(
        "n_rows",
        F.explode(F.array(*[F.struct(F.lit(k).alias("fk_column"), F.col(k).alias("n_unknown")) for k in keys])).alias("s"),
    )
    share = F.when(F.col("n_rows") > 0, F.col("n_unknown") / F.col("n_rows")).otherwise(F.lit(0.0))
    return stacked.select(
        "s.fk_column",
        F.col("s.n_unknown").cast("bigint").alias("n_unknown"),
        F.col("n_rows").cast("bigint").alias("n_rows"),
        share.cast("double").alias("share_unknown"),
    )


def hourly_amount_profile(fact: DataFrame, calendar: DataFrame, broadcast: dict[str, bool]) -> DataFrame:
    """Transactions and amount by weekday (0 = Sunday) and hour of day of the event.

    Reduced to (day key, hour) on the fact first, so the calendar join sees
    at most 24 rows per day; rows without a known day are left out, and an
    unreadable hour is a group of its own (NULL).
    """
    # Times without milliseconds leave part of the date in front, so the hour is found by its place before :MM:SS.
    hour = F.regexp_extract("hr_transacao", r"([0-9]{2}):[0-9]{2}:[0-9]{2}", 1).try_cast("int")
    per_day = known_dates(fact).groupBy("dm_tempo_sk", hour.alias("nr_hora")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("vl_transacao").alias("a")
    )
    joined = _join_dim(per_day, "dm_tempo_sk", calendar, broadcast[P.CALENDAR], "dt_data")
    return joined.groupBy((F.dayofweek("dt_data") - 1).alias("nr_dia_semana"), "nr_hora").agg(
        F.sum("n").cast("bigint").alias("n_transactions"),
        F.coalesce(F.sum("a"), F.lit(0.0)).alias("amount"),
    )


# Label of each dimension in the cube, in column order.
CUBE_LABELS = {P.CALENDAR: "nr_ano", P.LOCATION: "ds_uf", P.BRAND: "ds_bnd_cartao", P.PAYMENT: "ds_mtd_pagamento"}


def amount_cube(fact_with_amount_text: DataFrame, dims: Mapping[str, DataFrame], broadcast: Mapping[str, bool]) -> DataFrame:
    """Transactions, distinct known users and exact amount for all 16 subsets of the four labels.

    A label outside the subset is NULL, meaning all. Rows are first reduced to one per user and
    label combination and then gathered by user, so that users are counted once in every subset
    without sending each row sixteen times: only the totals of a task leave it.
    """
    per_key = fact_with_amount_text.groupBy(*[P.FACT_KEYS[t] for t in CUBE_LABELS], P.FACT_KEYS[P.USER]).agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("vlr_transacao").cast("decimal(38,2)")).alias("a")
    )
    for table, label in CUBE_LABELS.items():
        per_key = _join_dim(per_key, P.FACT_KEYS[table], dims[table], broadcast[table], label)
    labels = list(CUBE_LABELS.values())
    user = F.when(F.col(P.FACT_KEYS[P.USER]) != UNKNOWN_KEY, F.col(P.FACT_KEYS[P.USER])).alias("user")
    per_user = per_key.groupBy(user, *labels).agg(F.sum("n").alias("n"), F.sum("a").alias("a"))
    subset = F.explode(F.sequence(F.lit(0), F.lit(2 ** len(labels) - 1))).alias("subset")
    # A user has at most one row per label combination, the unknown user too. Each row becomes sixteen in its part.
    n_rows = fact_with_amount_text.count()
    cells = gather(per_user, "user", n_rows=n_rows, rows_per_task=ROWS_PER_TASK // 4).select(subset, "*")
    for place, label in enumerate(labels):
        cells = cells.withColumn(label, F.when(F.col("subset").bitwiseAND(2**place) != 0, F.col(label)))
    users = cells.groupBy("subset", *labels, "user").agg(F.sum("n").alias("n"), F.sum("a").alias("a"))
    return users.groupBy("subset", *labels).agg(
        F.sum("n").cast("long").alias("n_transactions"),
        F.count("user").alias("n_users"),
        F.coalesce(F.sum("a"), F.lit(0)).cast("decimal(38,2)").alias("amount"),
    ).drop("subset")


def location_masters(fact: DataFrame, location: DataFrame) -> DataFrame:
    """Per location member: its number of fact rows and the master of its place.

    Members that differ only in case, accents and outer spaces are one place; the one with most
    fact rows is its master, then the first in code-point order.
    """
    used = fact.groupBy(F.col("dm_loc_geografica_sk").alias("sk")).agg(F.count(F.lit(1)).alias("n_transactions"))
    members = location.where(F.col("sk") != UNKNOWN_KEY).select("sk", "ds_municipio", "ds_uf").join(used, "sk", "left")
    members = members.withColumns(
        {
            "n_transactions": F.coalesce("n_transactions", F.lit(0).cast("long")),
            "city": text.fold_for_matching("ds_municipio"),
            "state": text.fold_for_matching("ds_uf"),
        }
    )
    first = F.min(F.struct((-F.col("n_transactions")).alias("order"), "ds_municipio", "ds_uf", "sk"))
    masters = members.groupBy("city", "state").agg(first["sk"].alias("master_sk"))
    return members.join(masters, ["city", "state"]).select("sk", "ds_municipio", "ds_uf", "master_sk", "n_transactions")


def repointed_fact(fact: DataFrame, mapping: DataFrame, broadcast_max_rows: int) -> DataFrame:
    """The fact with every location key replaced by its master; the unknown member stays."""
    key = "dm_loc_geografica_sk"
    variants = mapping.where("sk <> master_sk").select(F.col("sk").alias(key), "master_sk")
    if fits_broadcast(variants, broadcast_max_rows):
        variants = F.broadcast(variants)
    found = fact.join(variants, key, "left").withColumn(key, F.coalesce("master_sk", key))
    return found.select(*fact.columns)
