"""The card-payments mart: staging, seven dimensions, the fact, and its refresh.

Each dimension is described once (``DIMENSIONS``); its surrogate key and the
fact's lookup key both derive from that description, so the two cannot drift
apart. Table and column names are the mart's published interface and stay in
its original (Portuguese) naming.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.config import SOURCE_COLUMNS, UNKNOWN_KEY, VERSION_TIEBREAK, MartConfig
from starmart.functions import text
from starmart.functions.keys import surrogate_key
from starmart.operators import calendar as cal
from starmart.operators.checks import CheckFailed
from starmart.operators.cleaning import drop_blank, with_audit
from starmart.operators.dimensions import DimensionSpec, activity_span, build_dimension, with_unknown_member
from starmart.operators.lookups import lookup_key
from starmart.operators.versions import latest_per_key
from starmart.sources.tables import TableStore, require_columns

# Payment-method labels: credit card is credit, every other code debit.
PAYMENT_LABELS = {"credit_card": "Cartão Crédito"}
PAYMENT_DEFAULT_LABEL = "Cartão Débito"

BRAND = "dm_bnd_cartao"
STATUS = "dm_est_transacao"
LOCATION = "dm_loc_geografica"
CAPTURE = "dm_mtd_captura"
PAYMENT = "dm_mtd_pagamento"
USER = "dm_usuario"
CALENDAR = "dm_tempo"
FACT = "ft_transacoes_usuarios"

DIMENSIONS: dict[str, DimensionSpec] = {
    BRAND: DimensionSpec(
        table=BRAND,
        natural=("bd_cartao",),
        attributes={"ds_bnd_cartao": lambda: F.col("bd_cartao")},
        sentinels=("<null>",),
    ),
    STATUS: DimensionSpec(
        table=STATUS,
        natural=("est_transacao",),
        member={"est_transacao": text.fold_case},
        attributes={"ds_est_transacao": lambda: F.col("est_transacao")},
    ),
    LOCATION: DimensionSpec(
        table=LOCATION,
        natural=("mun_usuario", "uf_usuario"),
        attributes={"ds_municipio": lambda: F.col("mun_usuario"), "ds_uf": lambda: F.col("uf_usuario")},
    ),
    CAPTURE: DimensionSpec(
        table=CAPTURE,
        natural=("mtd_captura",),
        attributes={"ds_mtd_captura": lambda: F.col("mtd_captura")},
    ),
    PAYMENT: DimensionSpec(
        table=PAYMENT,
        natural=("mtd_pagamento",),
        attributes={"ds_mtd_pagamento": lambda: text.recode("mtd_pagamento", PAYMENT_LABELS, PAYMENT_DEFAULT_LABEL)},
    ),
}

# Fact key column of each dimension, in the fact's column order.
FACT_KEYS = {
    CALENDAR: "dm_tempo_sk",
    BRAND: "dm_bnd_cartao_sk",
    STATUS: "dm_est_transacao_sk",
    LOCATION: "dm_loc_geografica_sk",
    CAPTURE: "dm_mtd_captura_sk",
    PAYMENT: "dm_mtd_pagamento_sk",
    USER: "dm_usuario_sk",
}

FACT_COLUMNS = (
    "cd_transacao",
    "dm_tempo_sk",
    "dm_bnd_cartao_sk",
    "dm_est_transacao_sk",
    "dm_loc_geografica_sk",
    "dm_mtd_captura_sk",
    "dm_mtd_pagamento_sk",
    "hr_transacao",
    "vl_transacao",
    "dm_usuario_sk",
)

CALENDAR_COLUMNS = (
    "sk", "dt_data", "dt_data_mdm_aa", "dt_data_mds_aa", "dt_data_mdm_ap", "dt_data_mds_ap",
    "dt_prim_dia_mes", "dt_ult_dia_mes", "ds_ano_mes", "nr_ano", "nr_mes", "nr_dia", "nr",
    "nr_semana", "ds_dia_semana", "ds_dia_semana_abreviado", "ds_mes", "ds_mes_abreviado",
    "ds_trimestre", "ds_semestre", "fl_fim_semana", "dt_incl_reg", "usr_incl_reg",
)

# Stored table of each packaged dimension job, in refresh order.
DIMENSION_TABLES = (BRAND, STATUS, LOCATION, CAPTURE, PAYMENT, USER, CALENDAR)


def read_transactions(spark: SparkSession, path: str) -> DataFrame:
    """The transaction history file(s), checked for the ten source columns."""
    return require_columns(spark.read.parquet(path), SOURCE_COLUMNS, what=path)


def stage_transactions(raw: DataFrame) -> DataFrame:
    """Staging: every row and column unchanged, after the required-column check.

    The mart slices and orders the source columns as text. A source that
    types them (integer codes, a real timestamp, a numeric amount) is
    brought to that text first: the time as ``yyyy-MM-dd HH:mm:ss.SSS`` (a
    plain cast would drop trailing zeros of the fraction), the rest by cast.
    """
    require_columns(raw, SOURCE_COLUMNS, what="transaction source")
    types = dict(raw.dtypes)
    as_text = {}
    for c in SOURCE_COLUMNS:
        if types[c] == "string":
            continue
        if types[c] == "timestamp_ntz":
            as_text[c] = text.timestamp_ntz_text(c)
        elif types[c] == "timestamp":
            as_text[c] = F.date_format(F.col(c), "yyyy-MM-dd HH:mm:ss.SSS")
        else:
            as_text[c] = F.col(c).cast("string")
    return raw.withColumns(as_text) if as_text else raw.select("*")


def dimension(staged: DataFrame, table: str, cfg: MartConfig) -> DataFrame:
    """One of the five small dimensions, by stored table name."""
    cfg = cfg.resolved()
    return build_dimension(staged, DIMENSIONS[table], cfg.load_date, cfg.audit_user)


def dim_card_brand(staged: DataFrame, cfg: MartConfig) -> DataFrame:
    """Brands as written (case-sensitive); '<null>' and blanks are not members."""
    return dimension(staged, BRAND, cfg)


def dim_status(staged: DataFrame, cfg: MartConfig) -> DataFrame:
    """Statuses folded to upper case, so 'paid' and 'Paid' are the member 'PAID'."""
    return dimension(staged, STATUS, cfg)


def dim_location(staged: DataFrame, cfg: MartConfig) -> DataFrame:
    """(city, state) pairs with both present; keyed by city followed by state."""
    return dimension(staged, LOCATION, cfg)


def dim_capture_method(staged: DataFrame, cfg: MartConfig) -> DataFrame:
    """Capture methods; '<null>' and a single space are members."""
    return dimension(staged, CAPTURE, cfg)


def dim_payment_method(staged: DataFrame, cfg: MartConfig) -> DataFrame:
    """One row per raw payment code with its credit or debit label."""
    return dimension(staged, PAYMENT, cfg)


def dim_user(staged: DataFrame, cfg: MartConfig) -> DataFrame:
    """Users with business key and first and last transaction date as text.

    Built from every version (superseded ones included), like the other
    dimensions. The per-user aggregate combines map-side, so the hot
    corporate account moves one row per task.
    """
    cfg = cfg.resolved()
    users = drop_blank(staged, ["cd_usuario"])
    span = activity_span(users, "cd_usuario", "dt_hr_transacao")
    dim = span.select(
        surrogate_key("cd_usuario").alias("sk"),
        F.col("cd_usuario").alias("bk"),
        "dt_ultima_transacao",
        "dt_primeira_transacao",
    )
    dim = with_audit(dim, cfg.load_date, cfg.audit_user)
    return with_unknown_member(
        dim,
        {
            "sk": UNKNOWN_KEY,
            "bk": UNKNOWN_KEY,
            "dt_ultima_transacao": "1900-01-01",
            "dt_primeira_transacao": "1900-01-01",
            "dt_incl_reg": cfg.load_date,
            "usr_incl_reg": cfg.audit_user,
        },
    )


def dim_calendar(spark: SparkSession, cfg: MartConfig) -> DataFrame:
    """One row per day of the configured range plus the unknown member.

    Generated by spark.range, so the days are produced in parallel with no
    global row numbering.
    """
    cfg = cfg.resolved()
    d = cal.date_spine(spark, cfg.calendar_start, cfg.calendar_days)
    d = cal.with_same_date(d)
    d = cal.with_same_weekday(d, fixed_days=True)
    d = cal.with_month_bounds(d)
    d = cal.with_date_parts(d)
    d = d.withColumn("nr", F.col("nr_semana"))
    d = cal.with_weekday_names(d)
    d = cal.with_month_names(d)
    d = cal.with_period_labels(d)
    d = cal.with_weekend_flag(d, as_written=cfg.as_written)
    d = with_audit(d, cfg.load_date, cfg.audit_user)
    d = d.select(*CALENDAR_COLUMNS)
    unknown_date = "1900-01-01"
    values: dict[str, object] = {c: unknown_date for c in CALENDAR_COLUMNS if c.startswith("dt_")}
    values.update({c: 0 for c in ("nr_ano", "nr_mes", "nr_dia", "nr", "nr_semana")})
    values.update({c: UNKNOWN_KEY for c in CALENDAR_COLUMNS if c.startswith("ds_") or c == "sk"})
    values.update({"fl_fim_semana": False, "dt_incl_reg": cfg.load_date, "usr_incl_reg": cfg.audit_user})
    return with_unknown_member(d, values)


def build_dimensions(spark: SparkSession, staged: DataFrame, cfg: MartConfig) -> dict[str, DataFrame]:
    """The seven dimensions as lazy DataFrames, by stored table name."""
    cfg = cfg.resolved()
    dims = {t: dimension(staged, t, cfg) for t in DIMENSIONS}
    dims[USER] = dim_user(staged, cfg)
    dims[CALENDAR] = dim_calendar(spark, cfg)
    return dims


def probe_keys(cfg: MartConfig) -> dict[str, object]:
    """The expression each fact row looks up in each dimension."""
    keys: dict[str, object] = {
        table: spec.probe_key(as_written=cfg.as_written and table == STATUS) for table, spec in DIMENSIONS.items()
    }
    keys[USER] = surrogate_key("cd_usuario")
    keys[CALENDAR] = text.event_date_key("dt_hr_transacao")
    return keys


def latest_versions(staged: DataFrame, cfg: MartConfig, n_rows: int | None = None) -> DataFrame:
    """The latest version of each (user, transaction): one shuffle on both keys.

    ``n_rows`` bounds the number of staged rows where counting them would repeat work.
    """
    return latest_per_key(
        staged,
        ["cd_usuario", "cd_transacao"],
        "dt_hr_transacao",
        VERSION_TIEBREAK,
        null_time_wins=cfg.as_written,
        n_rows=n_rows,
    )


def fact_transactions(
    staged: DataFrame,
    dims: Mapping[str, DataFrame],
    cfg: MartConfig,
    broadcast: Mapping[str, bool] | None = None,
    hot_users: Sequence[str] = (),
    keep: Sequence[str] = (),
    ranked: bool = False,
    users_complete: bool = False,
) -> DataFrame:
    """The transaction fact: latest version, seven keys with unknown fallback.

    ``broadcast`` says per dimension whether its counted size allows a
    broadcast join; ``hot_users`` are user keys to resolve outside the
    shuffle (see ``lookup_key``). ``keep`` passes extra source columns of the
    kept row through, after the fact columns. With ``ranked`` the input
    already holds one latest row per key and is not ranked again.

    ``users_complete`` states that the user dimension was built from these
    rows (or more): every present user is a member and nothing else is. The
    user key is then computed (the key of a present user, else the unknown
    member) instead of joined, which gives the same keys without a second
    shuffle of the fact against a dimension that grows with the data.
    """
    cfg = cfg.resolved()
    broadcast = dict(broadcast or {})
    latest = staged if ranked else latest_versions(staged, cfg)
    probes = probe_keys(cfg)
    f = latest
    # Bounded dimensions first; the user dimension, which grows with the data, last.
    for table in (CALENDAR, BRAND, STATUS, LOCATION, CAPTURE, PAYMENT, USER):
        if table == USER and users_complete:
            user_key = F.when(text.is_present("cd_usuario"), probes[USER]).otherwise(F.lit(UNKNOWN_KEY))
            f = f.withColumn(FACT_KEYS[USER], user_key)
            continue
        f = lookup_key(
            f,
            dims[table],
            probes[table],
            FACT_KEYS[table],
            unknown=UNKNOWN_KEY,
            broadcast=broadcast.get(table, False),
            hot=hot_users if table == USER else (),
            salt_cols=("cd_transacao",),
        )
    f = f.withColumns(
        {
            "hr_transacao": text.event_time_text("dt_hr_transacao"),
            "vl_transacao": text.to_measure("vlr_transacao", "double"),
        }
    )
    return f.select(*FACT_COLUMNS, *keep)


class StoredMart:
    """The eight mart tables as stored in one TableStore."""

    def __init__(self, store: TableStore):
        self.store = store

    def table(self, name: str) -> DataFrame:
        return self.store.read(name)

    @property
    def fact(self) -> DataFrame:
        return self.table(FACT)

    def dims(self) -> dict[str, DataFrame]:
        return {t: self.table(t) for t in DIMENSION_TABLES}


def store_dimensions(
    spark: SparkSession, staged: DataFrame, store: TableStore, cfg: MartConfig
) -> tuple[dict[str, DataFrame], dict[str, int]]:
    """Replace the seven dimension tables, check their keys and count their rows.

    The seven builds are independent, so they are submitted as concurrent
    Spark jobs and share the cluster. Fails, naming the dimensions, before
    any fact work when a surrogate key repeats or the unknown member is not
    there exactly once.
    """
    cfg = cfg.resolved()
    built = build_dimensions(spark, staged, cfg)

    def store_one(table: str) -> tuple[str, DataFrame, int, bool]:
        stored = store.replace(built[table], table)
        # One pass gives the row count and both key checks: no sk twice, one unknown member.
        per_key = stored.groupBy("sk").agg(F.count(F.lit(1)).alias("n"))
        summary = per_key.agg(
            F.coalesce(F.sum("n"), F.lit(0)).alias("rows"),
            F.coalesce(F.max("n"), F.lit(0)).alias("most"),
            F.coalesce(F.sum(F.when(F.col("sk") == F.lit(UNKNOWN_KEY), F.col("n"))), F.lit(0)).alias("unknown"),
        ).first()
        failed = summary["most"] > 1 or summary["unknown"] != 1
        return table, stored, int(summary["rows"]), failed

    with ThreadPoolExecutor(max_workers=len(DIMENSION_TABLES)) as pool:
        results = list(pool.map(store_one, DIMENSION_TABLES))
    bad = sorted(t for t, _, _, failed in results if failed)
    if bad:
        raise CheckFailed(f"key check failed in {', '.join(bad)} (an sk repeats or the unknown member is not there exactly once); the fact was not written")
    return {t: d for t, d, _, _ in results}, {t: n for t, _, n, _ in results}


def refresh_mart(
    spark: SparkSession,
    staged: DataFrame,
    store: TableStore,
    cfg: MartConfig,
    latest_table: str | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Full refresh: seven dimensions, key checks, then the fact from the stored dimensions.

    Every table is replaced whole through a new version folder, so a rerun
    after a stop part-way leaves the same eight tables. With ``latest_table``
    the latest version of each (user, transaction) is also stored under that
    name and the fact is derived from it, so incremental merges start from
    it without ranking the history a second time. ``keep`` names source columns
    of the kept rows to store after the fact's own. Returns the rows now stored
    per table.
    """
    cfg = cfg.resolved()
    stored, counts = store_dimensions(spark, staged, store, cfg)
    # The user dimension was just built from these rows, so user keys need no join (and no hot keys).
    broadcast = {t: counts[t] <= cfg.broadcast_max_rows for t in DIMENSION_TABLES}
    if latest_table:
        latest = store.replace(latest_versions(staged, cfg).select(*SOURCE_COLUMNS), latest_table)
        fact = fact_transactions(latest, stored, cfg, broadcast=broadcast, keep=keep, ranked=True, users_complete=True)
    else:
        fact = fact_transactions(staged, stored, cfg, broadcast=broadcast, keep=keep, users_complete=True)
    counts[FACT] = store.replace(fact, FACT).count()
    rows = [(t, counts[t]) for t in (*DIMENSION_TABLES, FACT)]
    return spark.createDataFrame(rows, "table_name string, row_count bigint")
