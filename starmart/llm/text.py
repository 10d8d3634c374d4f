"""Column helpers shared by the corpus operators. Everything here stays on the JVM side."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.session import fresh_dir

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
SPACE = r"[\x20\x09-\x0D]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row and hand it to ``body``, which may use it many times."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def whole_text(column: str = "text") -> Column:
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def lower_ascii(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def split_words(text: Column, separator: str = SPACE) -> Column:
    return F.filter(F.split(text, separator), lambda word: word != "")


def row_key(*columns: str) -> Column:
    """A key of a row's content: equal rows share it, NULLs included."""
    return F.xxhash64(*[part for name in columns for part in (F.col(name).isNull(), F.col(name))])


def total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0).cast("long"), lambda left, right: left + right.cast("long"))


def stored(table: DataFrame, name: str) -> DataFrame:
    """Write a table to the shared work folder and read it back.

    It survives lost executors, and Spark then knows its size: joins broadcast it only when it is small.
    The written files stand for the work that led to them, so its shuffle files are removed with the query.
    """
    session = table.sparkSession
    path, before = fresh_dir(session, name), session.conf.get(SHUFFLE_CLEANUP, None)
    session.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        table.write.mode("overwrite").parquet(path)
    finally:
        if before is None:
            session.conf.unset(SHUFFLE_CLEANUP)
        else:
            session.conf.set(SHUFFLE_CLEANUP, before)
    return session.read.schema(table.schema).parquet(path)
