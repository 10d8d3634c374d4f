"""Take a delivery into the whole stored mart and report what changed in each table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.config import MartConfig
from starmart.operators.lookups import fits_broadcast
from starmart.operators.slots import split_by_slots, touched_slots
from starmart.plans import maintenance as M
from starmart.plans import payments as P
from starmart.sources.tables import TableStore
from starmart.streaming.jobs import quarantine_reason

QUARANTINE = "quarantine"
AUDIT_COLUMNS = ("dt_incl_reg", "usr_incl_reg")
REPORT_SCHEMA = "table_name string, n_before bigint, n_added bigint, n_changed bigint, n_after bigint"


def count_changes(before: DataFrame, after: DataFrame, key: Sequence[str]) -> tuple[int, int]:
    """How many rows of ``after`` have a new key, and how many differ from the row that had theirs.

    NULL is a value of a key like any other; audit columns are not compared.
    """
    row = F.struct(*[c for c in before.columns if c not in AUDIT_COLUMNS])
    sides = before.select(*key, row.alias("was"), F.lit(None).cast(row_type(before)).alias("now")).unionByName(
        after.select(*key, F.lit(None).cast(row_type(before)).alias("was"), row.alias("now"))
    )
    pairs = sides.groupBy(*key).agg(F.max("was").alias("was"), F.max("now").alias("now"))
    added, changed = F.col("was").isNull(), F.col("was").isNotNull() & ~F.col("was").eqNullSafe(F.col("now"))
    return tuple(pairs.agg(F.count(F.when(added, 1)), F.count(F.when(changed, 1))).first())


def row_type(df: DataFrame) -> str:
    return df.drop(*AUDIT_COLUMNS).schema.simpleString()


def set_aside(store: TableStore, deliveries: DataFrame) -> DataFrame:
    """Store the unusable rows with their reason; those kept from the same lots are replaced.

    A lot that is taken in again therefore leaves the table as it was.
    """
    unusable = deliveries.withColumn("reason", quarantine_reason()).where("reason IS NOT NULL")
    if store.exists(QUARANTINE):
        lots = deliveries.select("nr_lote").distinct()
        unusable = store.read(QUARANTINE).join(lots, "nr_lote", "left_anti").unionByName(unusable)
    return store.replace(unusable, QUARANTINE)


def take_in_delivery(spark: SparkSession, store: TableStore, deliveries: DataFrame, cfg: MartConfig) -> DataFrame:
    """Merge the usable rows of a delivery into the eight stored tables; one report row per table.

    Unusable rows (no user, time or amount) go to the quarantine table first. New dimension
    members are stored before the facts that use them. Every step replaces a whole table by a
    result that does not depend on earlier attempts, so a run stopped part-way can be repeated.
    Only facts that the delivery may touch are compared for the report.
    """
    tables = (*P.DIMENSION_TABLES, P.FACT)
    before = {table: store.read(table) for table in tables}
    n_before = {table: df.count() for table, df in before.items()}
    n_aside = store.read(QUARANTINE).count() if store.exists(QUARANTINE) else 0
    n_aside_after = set_aside(store, deliveries).count()

    rows = M.feed_as_history_text(deliveries.where(quarantine_reason().isNull()))
    M.merge_rows_into_mart(spark, store, rows, cfg)

    # Usable rows name a user, so a touched fact row is known by its user key and transaction.
    user_key = P.FACT_KEYS[P.USER]
    touched = rows.select(P.probe_keys(cfg)[P.USER].alias(user_key), "cd_transacao").distinct()
    small = fits_broadcast(touched, cfg.broadcast_max_rows)
    # Rows that only share a slot with a touched transaction are the same before and after.
    touched = F.broadcast(touched) if small else touched_slots(rows, M.TRANSACTION).checkpoint(eager=True)

    def compared(df: DataFrame, table: str) -> DataFrame:
        if not small:
            return split_by_slots(df, touched, M.TRANSACTION)[0] if table == P.FACT else df
        if table == P.FACT:
            same = (df[user_key] == touched[user_key]) & df["cd_transacao"].eqNullSafe(touched["cd_transacao"])
            return df.join(touched, same, "left_semi")
        if table == P.USER:
            return df.join(touched, df["sk"] == touched[user_key], "left_semi")
        return df

    report = [(QUARANTINE, n_aside, n_aside_after - n_aside, 0, n_aside_after)]
    for table in tables:
        after = store.read(table)
        key = [user_key, "cd_transacao"] if table == P.FACT else ["sk"]
        added, changed = count_changes(compared(before[table], table), compared(after, table), key)
        report.append((table, n_before[table], added, changed, after.count()))
    return spark.createDataFrame(report, REPORT_SCHEMA)
