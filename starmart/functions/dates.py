"""Calendar column expressions over a DATE column.

They work on any table with a date, so a fact can be enriched as easily as
the calendar dimension itself. Weekdays follow Spark's ``dayofweek``
(Sunday = 1 ... Saturday = 7).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnLike = Column | str

# Portuguese weekday names, Sunday first, and their three-letter forms
# (the short Saturday form carries no accent).
WEEKDAY_NAMES = ("Domingo", "Segunda", "Terça", "Quarta", "Quinta", "Sexta", "Sábado")
WEEKDAY_SHORT_NAMES = ("Dom", "Seg", "Ter", "Qua", "Qui", "Sex", "Sab")
# Portuguese month names, January first, and their three-letter forms.
MONTH_NAMES = (
    "Janeiro", "Fevereiro", "Março", "Abril", "Maio", "Junho",
    "Julho", "Agosto", "Setembro", "Outubro", "Novembro", "Dezembro",
)
MONTH_SHORT_NAMES = ("Jan", "Fev", "Mar", "Abr", "Mai", "Jun", "Jul", "Ago", "Set", "Out", "Nov", "Dez")
# Days compared with the same date, not the same weekday: 24, 25 and 31
# December and 1 January, written as month * 100 + day.
FIXED_COMPARISON_DAYS = (1224, 1225, 1231, 101)
# Weekend days on the dayofweek scale: Sunday and Saturday.
WEEKEND_DAYS = (1, 7)
# The original model's weekend test lands on Monday only.
WEEKEND_DAYS_AS_WRITTEN = (2,)


def _col(c: ColumnLike) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _pick(names: tuple[str, ...], index: Column) -> Column:
    return F.element_at(F.array(*[F.lit(n) for n in names]), index)


def parse_date_text(c: ColumnLike) -> Column:
    """The date named by the first 10 characters when they read yyyy-MM-dd and
    name a real day; NULL for NULL, '' and every other text."""
    head = F.substring(_col(c), 1, 10)
    shaped = head.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")
    return F.when(shaped, F.try_to_date(head, "yyyy-MM-dd"))


def parse_time_text(c: ColumnLike) -> Column:
    """The instant a text names as ``yyyy-MM-dd HH:mm:ss``, with a blank or T between and perhaps
    milliseconds; NULL for every other text and for times that do not exist."""
    x = _col(c)
    shaped = x.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{3})?\z")
    return F.when(shaped, x.try_cast("timestamp_ntz"))


def same_date_last_year(d: ColumnLike) -> Column:
    """Same day of month 12 months back; 29 February gives 28 February."""
    return F.add_months(_col(d), -12)


def same_date_next_year(d: ColumnLike) -> Column:
    """Same day of month 12 months ahead; 29 February gives 28 February."""
    return F.add_months(_col(d), 12)


def same_weekday_last_year(d: ColumnLike) -> Column:
    """First day strictly after the same date last year on d's weekday.

    That rule always lands 52 weeks back, so it is a constant shift.
    """
    return F.date_sub(_col(d), 364)


def same_weekday_next_year(d: ColumnLike) -> Column:
    """Last day strictly before the same date next year on d's weekday: 52 weeks on."""
    return F.date_add(_col(d), 364)


def is_fixed_comparison_day(d: ColumnLike) -> Column:
    x = _col(d)
    return (F.month(x) * 100 + F.dayofmonth(x)).isin(*FIXED_COMPARISON_DAYS)


def comparison_last_year(d: ColumnLike) -> Column:
    """Same weekday last year, except the fixed days, which keep the same date."""
    return F.when(is_fixed_comparison_day(d), same_date_last_year(d)).otherwise(same_weekday_last_year(d))


def comparison_next_year(d: ColumnLike) -> Column:
    """Same weekday next year, except the fixed days, which keep the same date."""
    return F.when(is_fixed_comparison_day(d), same_date_next_year(d)).otherwise(same_weekday_next_year(d))


def month_start(d: ColumnLike) -> Column:
    return F.trunc(_col(d), "month")


def month_end(d: ColumnLike) -> Column:
    return F.last_day(_col(d))


def day_key(d: ColumnLike) -> Column:
    """yyyyMMdd text: the calendar's surrogate key."""
    return F.date_format(_col(d), "yyyyMMdd")


def year_month_label(d: ColumnLike) -> Column:
    return F.date_format(_col(d), "yyyyMM")


def iso_week(d: ColumnLike) -> Column:
    return F.weekofyear(_col(d))


def weekday_name(d: ColumnLike) -> Column:
    return _pick(WEEKDAY_NAMES, F.dayofweek(_col(d)))


def weekday_short_name(d: ColumnLike) -> Column:
    return _pick(WEEKDAY_SHORT_NAMES, F.dayofweek(_col(d)))


def month_name(d: ColumnLike) -> Column:
    return _pick(MONTH_NAMES, F.month(_col(d)))


def month_short_name(d: ColumnLike) -> Column:
    return _pick(MONTH_SHORT_NAMES, F.month(_col(d)))


def quarter_label(d: ColumnLike) -> Column:
    return F.concat(F.lit("Q"), F.quarter(_col(d)).cast("string"))


def half_year_label(d: ColumnLike) -> Column:
    return F.when(F.month(_col(d)) <= 6, F.lit("S1")).otherwise(F.lit("S2"))


def is_weekend(d: ColumnLike, days: tuple[int, ...] = WEEKEND_DAYS) -> Column:
    return F.dayofweek(_col(d)).isin(*days)


def months_between_labels(later: ColumnLike, earlier: ColumnLike) -> Column:
    """Whole months from one yyyy-MM (or yyyyMM) label to another."""
    def ym(c: ColumnLike) -> Column:
        digits = F.regexp_replace(_col(c), "[^0-9]", "")
        return F.substring(digits, 1, 4).cast("int") * 12 + F.substring(digits, 5, 2).cast("int")

    return ym(later) - ym(earlier)
