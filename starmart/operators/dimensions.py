"""Dimension building blocks: members, activity spans, unknown members.

A dimension is its distinct members, a surrogate key hashed from each member,
descriptive columns, one unknown member keyed '-1', and two audit columns.
Distinct values are taken before hashing, so the hash runs once per member
rather than once per input row.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.config import UNKNOWN_KEY, UNKNOWN_LABEL
from starmart.functions import text
from starmart.functions.keys import surrogate_key
from starmart.operators.cleaning import drop_blank, with_audit


def distinct_members(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Distinct combinations of the named columns; NULL counts as a value."""
    return df.select(*cols).distinct()


def activity_span(
    df: DataFrame,
    key: str,
    time: str,
    last_out: str = "dt_ultima_transacao",
    first_out: str = "dt_primeira_transacao",
) -> DataFrame:
    """Greatest and least date text (first 10 characters of ``time``) per key.

    NULL times are ignored; a group with only NULL times gets NULL for both.
    Aggregated map-side first, so a key holding a large share of the rows
    still moves one row per task across the shuffle.
    """
    d = text.event_date_text(time)
    return df.groupBy(F.col(key).cast("string").alias(key)).agg(
        F.max(d).alias(last_out), F.min(d).alias(first_out)
    )


def unknown_row(dim: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """One row in dim's layout holding the given literal values."""
    spark = dim.sparkSession
    cols = []
    for f in dim.schema.fields:
        if f.name not in values:
            raise ValueError(f"unknown member lacks a value for column {f.name}")
        cols.append(F.lit(values[f.name]).cast(f.dataType).alias(f.name))
    return spark.range(1).select(*cols)


def with_unknown_member(dim: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """Append the unknown member. A hash is never '-1', so no second distinct is needed."""
    return dim.unionByName(unknown_row(dim, values))


@dataclass(frozen=True)
class DimensionSpec:
    """How a dimension derives from the staged transactions.

    natural: source columns whose distinct non-blank values are the members.
    member: optional transform of each natural column (e.g. upper case),
        applied after the blank test on the raw value.
    sentinels: placeholder texts that count as missing for this dimension.
    attributes: output descriptive column -> expression over the members.
    key_sep: separator between natural columns inside the hashed text.
    """

    table: str
    natural: tuple[str, ...]
    attributes: Mapping[str, Callable[[], Column]]
    member: Mapping[str, Callable[[Column], Column]] = field(default_factory=dict)
    sentinels: tuple[str, ...] = ()
    key_sep: str = ""
    unknown: Mapping[str, object] = field(default_factory=dict)

    def member_expr(self, c: str) -> Column:
        fn = self.member.get(c)
        return fn(F.col(c)) if fn else F.col(c)

    def probe_key(self, as_written: bool = False) -> Column:
        """The key a fact row looks up: the same hash over the same member form."""
        parts = [F.col(c) if as_written else self.member_expr(c) for c in self.natural]
        return surrogate_key(*parts, sep=self.key_sep)


def build_dimension(staged: DataFrame, spec: DimensionSpec, load_date: dt.date, user: str) -> DataFrame:
    """Members -> key -> attributes -> unknown member -> audit columns."""
    rows = drop_blank(staged, spec.natural)
    for s in spec.sentinels:
        for c in spec.natural:
            rows = rows.where(F.col(c) != F.lit(s))
    members = rows.select(*[spec.member_expr(c).alias(c) for c in spec.natural]).distinct()
    dim = members.select(
        surrogate_key(*spec.natural, sep=spec.key_sep).alias("sk"),
        *[expr().alias(name) for name, expr in spec.attributes.items()],
    )
    dim = with_audit(dim, load_date, user)
    unknown = {"sk": UNKNOWN_KEY, **{n: UNKNOWN_LABEL for n in spec.attributes}, **spec.unknown}
    unknown.update({"dt_incl_reg": load_date, "usr_incl_reg": user})
    return with_unknown_member(dim, unknown)


def empty_like(df: DataFrame) -> DataFrame:
    return df.sparkSession.createDataFrame([], df.schema)


def string_schema(cols: Sequence[str]) -> T.StructType:
    return T.StructType([T.StructField(c, T.StringType(), True) for c in cols])
