"""Surrogate keys: the lowercase MD5 hex of a value's text, UTF-8 encoded."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnLike = Column | str


def _col(c: ColumnLike) -> Column:
    return F.col(c) if isinstance(c, str) else c


def surrogate_key(*parts: ColumnLike, sep: str = "") -> Column:
    """MD5 hex of the parts' text joined by ``sep``; NULL when any part is NULL.

    ``concat`` (not ``concat_ws``) keeps the NULL semantics: a key exists only
    when every part does. Integers are cast to their decimal text first.
    """
    if not parts:
        raise ValueError("surrogate_key needs at least one column")
    texts = [_col(p).cast("string") for p in parts]
    if len(texts) == 1:
        joined = texts[0]
    elif sep:
        pieces: list[Column] = []
        for i, t in enumerate(texts):
            if i:
                pieces.append(F.lit(sep))
            pieces.append(t)
        joined = F.concat(*pieces)
    else:
        joined = F.concat(*texts)
    return F.md5(joined)
