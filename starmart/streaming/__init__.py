"""Structured Streaming over the delivery feed: ingestion, upkeep of the fact,
deduplication, validation and running totals, each restartable from its checkpoint."""

from starmart.streaming.deliveries import DELIVERY_SCHEMA, ChangeLog, delivery_stream, run_until_caught_up
from starmart.streaming.jobs import (
    FactUpsert,
    SourceTableFeed,
    batch_lag,
    brand_daily_totals,
    daily_distinct_transactions,
    fact_upsert,
    first_arrivals,
    ingest_feed,
    quarantine,
    quarantine_reason,
    run_keyed,
    user_activity,
)

__all__ = [
    "DELIVERY_SCHEMA",
    "ChangeLog",
    "FactUpsert",
    "SourceTableFeed",
    "batch_lag",
    "brand_daily_totals",
    "daily_distinct_transactions",
    "delivery_stream",
    "fact_upsert",
    "first_arrivals",
    "ingest_feed",
    "quarantine",
    "quarantine_reason",
    "run_keyed",
    "run_until_caught_up",
    "user_activity",
]
