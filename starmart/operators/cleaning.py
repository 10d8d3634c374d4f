"""Row-wise cleaning operators: each keeps the row count and changes named columns."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions import text


def null_sentinels(df: DataFrame, cols: Sequence[str], sentinels: Iterable[str] = ("<null>",)) -> DataFrame:
    """Placeholder texts such as '<null>' become real NULLs in the named columns."""
    values = list(sentinels)
    return df.withColumns({c: text.null_if_sentinel(c, values) for c in cols})


def drop_blank(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Keep rows where every named column is neither NULL nor ''. Nothing is trimmed."""
    cond = None
    for c in cols:
        term = text.is_present(c)
        cond = term if cond is None else cond & term
    return df if cond is None else df.where(cond)


def fold_case(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Upper-case the named columns so spelling variants become one value."""
    return df.withColumns({c: text.fold_case(c) for c in cols})


def recode(df: DataFrame, col: str, mapping: Mapping[str, str], default: str | None, out: str) -> DataFrame:
    """Label codes through a mapping with a catch-all default."""
    return df.withColumn(out, text.recode(col, mapping, default))


def split_event_time(
    df: DataFrame,
    col: str = "dt_hr_transacao",
    date_out: str = "dt",
    time_out: str = "hr",
    key_out: str = "date_key",
) -> DataFrame:
    """Slice event-time text into date text, time-of-day text and date key.

    The text is sliced, never parsed, so rows of any shape keep their values.
    """
    return df.withColumns(
        {
            date_out: text.event_date_text(col),
            time_out: text.event_time_text(col),
            key_out: text.event_date_key(col),
        }
    )


def cast_measure(df: DataFrame, col: str = "vlr_transacao", out: str = "vl_transacao", dtype: str = "double") -> DataFrame:
    """Read the amount text as a number; a malformed amount fails the job."""
    return df.withColumn(out, text.to_measure(col, dtype))


def with_audit(df: DataFrame, load_date: dt.date, user: str) -> DataFrame:
    """Stamp every row with the load date and the loader's name."""
    return df.withColumns(
        {
            "dt_incl_reg": F.lit(load_date).cast("date"),
            "usr_incl_reg": F.lit(user).cast("string"),
        }
    )
