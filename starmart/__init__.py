"""starmart: dimensional modelling on Spark, and a card-payments mart built with it.

Subpackages:
    functions  Column expressions: surrogate keys, text cleaning, calendar fields.
    operators  DataFrame -> DataFrame building blocks: dimensions, latest
               versions, key lookups, data checks, sketches and samples.
    sources    Reading and validating inputs, storing and publishing tables.
    plans      The payments mart (seven dimensions and a fact), its refresh,
               incremental maintenance and the reports over it.
    streaming  Structured Streaming jobs over the delivery feed.
"""

from starmart.config import JOB_CONFIG, MartConfig

__all__ = ["JOB_CONFIG", "MartConfig"]
