"""Reading the delivery feed as a stream and storing streaming results.

Deliveries land as Parquet files in a folder; each file is one delivery (or
a slice of deliveries) and files are taken oldest first. Every job keeps its
progress in a checkpoint folder, so a stopped job restarts where it stopped.

Results are written so that replaying a micro-batch after a failure leaves
the same rows: each batch goes to its own folder ``batch_id=N`` and a replay
overwrites that folder. Keyed results are stored as a change log (the
updated rows of each batch) and read back as the newest row per key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import DecimalType, LongType, StringType, StructField, StructType, TimestampNTZType

from starmart.config import SOURCE_COLUMNS
from starmart.sources.tables import MissingColumnsError

# Layout of a delivery: the ten source columns, typed, plus receipt time and lot number.
DELIVERY_SCHEMA = StructType(
    [
        StructField("cd_transacao", LongType()),
        StructField("cd_usuario", LongType()),
        StructField("dt_hr_transacao", TimestampNTZType()),
        StructField("vlr_transacao", DecimalType(12, 2)),
        StructField("bd_cartao", StringType()),
        StructField("est_transacao", StringType()),
        StructField("mtd_captura", StringType()),
        StructField("mtd_pagamento", StringType()),
        StructField("mun_usuario", StringType()),
        StructField("uf_usuario", StringType()),
        StructField("dt_recebimento", TimestampNTZType()),
        StructField("nr_lote", LongType()),
    ]
)

BATCH_COLUMN = "batch_id"


def delivery_stream(
    spark: SparkSession,
    landing_dir: str,
    files_per_batch: int | None = None,
    schema: StructType | None = None,
    required: Sequence[str] = SOURCE_COLUMNS,
) -> DataFrame:
    """The delivery files of ``landing_dir`` as a stream, oldest file first.

    Without a schema the layout is taken from the files already landed; a
    layout lacking a required column is rejected before any row is read.
    """
    if schema is None:
        schema = spark.read.parquet(landing_dir).schema
    missing = [c for c in required if c not in schema.fieldNames()]
    if missing:
        raise MissingColumnsError(f"delivery folder {landing_dir} lacks required column(s): {', '.join(missing)}")
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    return reader.parquet(landing_dir)


def run_until_caught_up(writer: DataStreamWriter, checkpoint: str, name: str | None = None) -> StreamingQuery:
    """Process every file landed so far, in micro-batches, then stop.

    The checkpoint records which files are done, so the next run takes up
    only files landed since; a run stopped part-way redoes its open batch.
    """
    if name:
        writer = writer.queryName(name)
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query {name or query.id} failed: {error}")
    return query


def write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    """Store one micro-batch under ``root/batch_id=N``; a replay overwrites it."""
    df.write.mode("overwrite").parquet(f"{root}/{BATCH_COLUMN}={batch_id}")


def read_batches(spark: SparkSession, root: str, schema: StructType) -> DataFrame:
    """Every stored micro-batch of ``root`` as one table (empty before the first)."""
    full = StructType([*schema.fields, StructField(BATCH_COLUMN, LongType())])
    try:
        return spark.read.schema(full).option("basePath", root).parquet(f"{root}/{BATCH_COLUMN}=*")
    except Exception as exc:  # nothing stored yet
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return spark.createDataFrame([], full)
        raise


class ChangeLog:
    """A keyed streaming result kept as the updated rows of each micro-batch.

    A streaming aggregation in update mode emits, per batch, only the keys
    whose rows changed; those rows are stored per batch and the current
    result is the row of each key from its newest batch. Reading reduces
    the log with one aggregation, partial on the map side.
    """

    def __init__(self, spark: SparkSession, root: str, keys: Sequence[str]):
        self.spark = spark
        self.root = root.rstrip("/")
        self.keys = list(keys)
        self.schema: StructType | None = None

    def writer(self, updates: DataFrame) -> DataStreamWriter:
        self.schema = updates.schema
        return updates.writeStream.outputMode("update").foreachBatch(lambda df, batch_id: write_batch(df, self.root, batch_id))

    def read(self, schema: StructType | None = None) -> DataFrame:
        schema = schema or self.schema
        if schema is None:
            raise ValueError("ChangeLog.read needs the schema of the stored rows")
        log = read_batches(self.spark, self.root, schema)
        values = [c for c in schema.fieldNames() if c not in self.keys]
        newest = log.groupBy(*self.keys).agg(F.max_by(F.struct(*values), F.col(BATCH_COLUMN)).alias("v"))
        return newest.select(*self.keys, *[F.col(f"v.{c}").alias(c) for c in values]).select(*schema.fieldNames())

