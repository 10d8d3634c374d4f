"""Session helpers: a local session for development and the shared work folder.

Jobs that store tables or cut lineage write below ``spark.checkpoint.dir``, the
shared folder a cluster names for this purpose. It is read from the session;
only when a single-machine session has none (a laptop, a unit test) is a fresh
local folder set, and that folder is used for nothing else. On a cluster the
setting is required, since executors cannot see such a folder.
"""

from __future__ import annotations

import os
import re
import tempfile
import uuid

from pyspark.sql import SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"
# Streaming state kept in RocksDB on local disk, checkpointed to the shared folder:
# state larger than memory (one entry per user or per distinct row) stays off the heap.
ROCKSDB_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def local_session(cores: int = 8, app_name: str = "starmart", checkpoint_dir: str | None = None) -> SparkSession:
    """A single-machine session with the settings the jobs are tuned for."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.streaming.stateStore.providerClass", ROCKSDB_STATE_STORE)
    )
    if checkpoint_dir:
        builder = builder.config(_CHECKPOINT_KEY, checkpoint_dir)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set locally only if unset."""
    root = spark.conf.get(_CHECKPOINT_KEY, None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
            raise ValueError(f"set {_CHECKPOINT_KEY} to a folder that all machines of the cluster share")
        root = tempfile.mkdtemp(prefix="starmart-checkpoints-")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


class FileSystem:
    """Small files on whatever storage holds a path, without a Spark job."""

    def __init__(self, spark: SparkSession, path: str):
        self._hadoop = spark._jvm.org.apache.hadoop.fs
        self._text = spark._jvm.org.apache.commons.io.IOUtils
        self._files = self._path(path).getFileSystem(spark._jsc.hadoopConfiguration())

    def _path(self, path: str):
        return self._hadoop.Path(path)

    def names(self, folder: str) -> list[str]:
        """Names of the files in a folder; none if it does not exist."""
        if not self._files.exists(self._path(folder)):
            return []
        return [status.getPath().getName() for status in self._files.listStatus(self._path(folder))]

    def read(self, path: str) -> str:
        stream = self._files.open(self._path(path))
        try:
            return self._text.toString(stream, "UTF-8")
        finally:
            stream.close()

    def create(self, path: str, text: str) -> None:
        """Write a new file; fails if it exists, so two writers cannot log the same version."""
        stream = self._files.create(self._path(path), False)
        try:
            stream.write(text.encode("utf-8"))
        finally:
            stream.close()

    def size(self, folder: str) -> int:
        """Bytes of all files in a folder."""
        return self._files.getContentSummary(self._path(folder)).getLength()

    def remove(self, path: str) -> None:
        self._files.delete(self._path(path), True)


def shared_dir(spark: SparkSession, *parts: str) -> str:
    """A folder below the checkpoint root that every session with these settings finds again."""
    path = "/".join([checkpoint_root(spark), "starmart", *parts])
    if "://" not in path:
        os.makedirs(path, exist_ok=True)
    return path


_RUN_ID = uuid.uuid4().hex[:12]


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A folder of this process's run below the checkpoint root."""
    path = "/".join([checkpoint_root(spark), f"starmart-{_RUN_ID}", *parts])
    if "://" not in path:
        os.makedirs(path, exist_ok=True)
    return path


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, empty folder name for one job of this run."""
    return work_dir(spark, f"{name}-{uuid.uuid4().hex[:8]}")
