"""Column expressions for cleaning raw text values.

Nothing here trims: a value of spaces is a value, as the mart defines it.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterable, Mapping

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

ColumnLike = Column | str


def _col(c: ColumnLike) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_present(c: ColumnLike) -> Column:
    """True when the value is neither NULL nor ''; NULL-safe (never NULL).

    Written as a plain comparison so that Spark pushes it into the Parquet
    scan, unlike a ``nullif(...) is not null`` form.
    """
    x = _col(c).cast("string")
    return x.isNotNull() & (x != F.lit(""))


def null_if_sentinel(c: ColumnLike, sentinels: Iterable[str] = ("<null>",)) -> Column:
    """NULL where the value is exactly one of the placeholder texts."""
    x = _col(c)
    return F.when(~x.isin(*list(sentinels)) | x.isNull(), x)


def fold_case(c: ColumnLike) -> Column:
    """Full Unicode upper case; NULL stays NULL."""
    return F.upper(_col(c))


def recode(c: ColumnLike, mapping: Mapping[str, str], default: str | None) -> Column:
    """Map exact codes to labels; every other value, NULL included, gets default."""
    x = _col(c)
    out: Column | None = None
    for code, label in mapping.items():
        out = F.when(x == F.lit(code), F.lit(label)) if out is None else out.when(x == F.lit(code), F.lit(label))
    if out is None:
        return F.lit(default)
    return out.otherwise(F.lit(default))


def left_text(c: ColumnLike, n: int) -> Column:
    """First n characters (the whole text when shorter); NULL stays NULL."""
    return F.substring(_col(c), 1, n)


def right_text(c: ColumnLike, n: int) -> Column:
    """Last n characters (the whole text when shorter); NULL stays NULL."""
    return F.right(_col(c), F.lit(n))


def digits_only(c: ColumnLike) -> Column:
    """The text with every non-digit character removed."""
    return F.regexp_replace(_col(c), r"[^0-9]", "")


def event_date_text(c: ColumnLike) -> Column:
    """Date part of an event-time text: its first 10 characters."""
    return left_text(c, 10)


def event_time_text(c: ColumnLike) -> Column:
    """Time-of-day part of an event-time text: its last 12 characters."""
    return right_text(c, 12)


def event_date_key(c: ColumnLike) -> Column:
    """Calendar key of an event-time text: the digits of its date part."""
    return digits_only(event_date_text(c))


def to_measure(c: ColumnLike, dtype: str = "double") -> Column:
    """Amount text read as a number. A malformed amount fails the job (ANSI cast)."""
    return _col(c).cast(dtype)


@F.pandas_udf(T.StringType())
def _fold_for_matching(values: pd.Series) -> pd.Series:
    def fold(v: object) -> object:
        if v is None or (isinstance(v, float) and v != v):
            return None
        decomposed = unicodedata.normalize("NFD", str(v))
        unmarked = "".join(ch for ch in decomposed if not unicodedata.combining(ch))
        return unmarked.upper().strip(" ")

    return values.map(fold)


def fold_for_matching(c: ColumnLike) -> Column:
    """Accent-, case- and space-insensitive form of a text.

    Canonical decomposition, combining marks dropped, upper case, outer
    spaces stripped. Spark has no Unicode normalization built in, so this is
    an Arrow-batched pandas function; apply it to distinct values, not rows.
    """
    return _fold_for_matching(_col(c))


def is_decimal_text(c: ColumnLike) -> Column:
    """True when the text is an optional '-', digits and optional '.' digits."""
    return F.coalesce(_col(c).rlike(r"^-?[0-9]+(\.[0-9]+)?\z"), F.lit(False))


def timestamp_ntz_text(c: ColumnLike) -> Column:
    """``yyyy-MM-dd HH:mm:ss.SSS`` of a timestamp_ntz wall-clock value.

    Built from the zone-free string cast so no session time zone can shift
    the value; digits after the milliseconds are dropped, missing ones are 0.
    """
    s = _col(c).cast("timestamp_ntz").cast("string")
    millis = F.substring(F.concat(F.substring(s, 21, 3), F.lit("000")), 1, 3)
    return F.when(s.isNotNull(), F.concat(F.substring(s, 1, 19), F.lit("."), millis))


def decimal_text(c: ColumnLike, scale: int = 2) -> Column:
    """Plain decimal text with exactly ``scale`` decimals; NULL stays NULL."""
    return _col(c).cast(f"decimal(38,{scale})").cast("string")
