"""Calendar operators: a date spine, event dates, and calendar attributes.

Each ``with_*`` operator adds columns derived from a DATE column ``d`` of any
table; the calendar dimension is the spine with all of them applied.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions import dates


def date_spine(spark: SparkSession, start: dt.date, days: int, out: str = "dt_data") -> DataFrame:
    """``days`` consecutive dates from ``start``, generated in parallel by spark.range."""
    return spark.range(days).select(F.date_add(F.lit(start), F.col("id").cast("int")).alias(out))


def event_dates(df: DataFrame, time: str = "dt_hr_transacao", out: str = "dt_data") -> DataFrame:
    """Distinct real dates written at the start of an event-time text."""
    d = dates.parse_date_text(time)
    return df.select(d.alias(out)).where(F.col(out).isNotNull()).distinct()


def with_same_date(df: DataFrame, d: str = "dt_data") -> DataFrame:
    return df.withColumns(
        {
            "dt_data_mdm_aa": dates.same_date_last_year(d),
            "dt_data_mdm_ap": dates.same_date_next_year(d),
        }
    )


def with_same_weekday(df: DataFrame, d: str = "dt_data", fixed_days: bool = False) -> DataFrame:
    """Same weekday one year back and ahead; with ``fixed_days`` the holidays
    around the turn of the year compare with the same date instead."""
    if fixed_days:
        back, ahead = dates.comparison_last_year(d), dates.comparison_next_year(d)
    else:
        back, ahead = dates.same_weekday_last_year(d), dates.same_weekday_next_year(d)
    return df.withColumns({"dt_data_mds_aa": back, "dt_data_mds_ap": ahead})


def with_month_bounds(df: DataFrame, d: str = "dt_data") -> DataFrame:
    return df.withColumns({"dt_prim_dia_mes": dates.month_start(d), "dt_ult_dia_mes": dates.month_end(d)})


def with_date_parts(df: DataFrame, d: str = "dt_data") -> DataFrame:
    return df.withColumns(
        {
            "sk": dates.day_key(d),
            "ds_ano_mes": dates.year_month_label(d),
            "nr_ano": F.year(d),
            "nr_mes": F.month(d),
            "nr_dia": F.dayofmonth(d),
            "nr_semana": dates.iso_week(d),
        }
    )


def with_weekday_names(df: DataFrame, d: str = "dt_data") -> DataFrame:
    return df.withColumns(
        {"ds_dia_semana": dates.weekday_name(d), "ds_dia_semana_abreviado": dates.weekday_short_name(d)}
    )


def with_month_names(df: DataFrame, d: str = "dt_data") -> DataFrame:
    return df.withColumns({"ds_mes": dates.month_name(d), "ds_mes_abreviado": dates.month_short_name(d)})


def with_period_labels(df: DataFrame, d: str = "dt_data") -> DataFrame:
    return df.withColumns({"ds_trimestre": dates.quarter_label(d), "ds_semestre": dates.half_year_label(d)})


def with_weekend_flag(df: DataFrame, d: str = "dt_data", as_written: bool = False, out: str = "fl_fim_semana") -> DataFrame:
    days = dates.WEEKEND_DAYS_AS_WRITTEN if as_written else dates.WEEKEND_DAYS
    return df.withColumn(out, dates.is_weekend(d, days))
