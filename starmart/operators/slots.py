"""Telling which rows of a large table a change may touch, without a shuffle.

The keys of a change are hashed into slots, and the slots are kept as bits: however many keys a
change has, they make a summary that is small enough to broadcast. All rows of a key are in one
slot; a slot may also hold rows of keys that the change does not touch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A row of the summary holds 64 slots, so at most two million rows are broadcast.
SLOTS = 2**27


def slot_word(key: str) -> str:
    """SQL of the summary row that a key's slot is in; NULL has a slot like any other value."""
    return f"pmod(xxhash64({key}), {SLOTS}) div 64"


def slot_bit(key: str) -> str:
    """SQL of the bit of a key's slot in its summary row."""
    return f"shiftleft(1L, cast(pmod(xxhash64({key}), {SLOTS}) % 64 AS int))"


def touched_slots(rows: DataFrame, key: str) -> DataFrame:
    """The slots that the keys of ``rows`` fall into."""
    return rows.groupBy(F.expr(slot_word(key)).alias("__word")).agg(F.bit_or(F.expr(slot_bit(key))).alias("__bits"))


def all_slots(slots: DataFrame, more: DataFrame) -> DataFrame:
    """The slots that are in one of two summaries or in both."""
    return slots.unionByName(more).groupBy("__word").agg(F.bit_or("__bits").alias("__bits"))


def split_by_slots(df: DataFrame, slots: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Rows of ``df`` in one of the ``slots`` and all others."""
    marked = df.join(F.broadcast(slots), F.expr(slot_word(key)) == F.col("__word"), "left")
    touched = F.coalesce(F.col("__bits").bitwiseAND(F.expr(slot_bit(key))) != 0, F.lit(False))
    return marked.where(touched).select(*df.columns), marked.where(~touched).select(*df.columns)
