"""Reading inputs and storing tables.

Stored tables are versioned: every write goes to a new folder and the catalog
entry is then pointed at it in one metadata step. A reader therefore sees the
old rows or the new ones, never a half-written folder, and a plan that reads
a table can safely replace that same table. Each table also logs its versions
beside its data, in a folder named after the schema alone, so another session
or a new process finds the current one.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession

from starmart.operators.slots import all_slots, slot_bit, slot_word, split_by_slots
from starmart.session import FileSystem, shared_dir

# Versions of a table that stay readable: the current one and the one that running queries may still read.
VERSIONS_KEPT = 2
# Most of a fact is keys of hex digits, which Spark's default codec hardly shortens.
CODEC = "zstd"
# Tables of up to this many bytes are written as a whole when some of their rows are replaced.
SMALL_TABLE = 32 * 2**20


@dataclass(frozen=True)
class Version:
    """One logged version of a stored table.

    Rows of ``path`` whose ``key`` falls into the slots stored at ``slots`` are out of date;
    those stored at ``newer`` stand for them.
    """

    number: int
    path: str
    partitioned: bool
    newer: str = ""
    slots: str = ""
    key: str = ""

    def select(self) -> str:
        """SQL of the version's rows."""
        if not self.newer:
            return f"SELECT * FROM parquet.`{self.path}`"
        return (
            f"SELECT /*+ BROADCAST(s) */ t.* FROM parquet.`{self.path}` AS t "
            f"LEFT JOIN parquet.`{self.slots}` AS s ON {slot_word(f't.{self.key}')} = s.__word "
            f"WHERE coalesce(s.__bits & {slot_bit(f't.{self.key}')}, 0L) = 0 "
            f"UNION ALL SELECT * FROM parquet.`{self.newer}`"
        )


class MissingColumnsError(ValueError):
    """A source or stored table lacks columns its readers require."""


def require_columns(df: DataFrame, required: Iterable[str], what: str = "input") -> DataFrame:
    """Return df unchanged, or fail naming every required column it lacks."""
    present = set(df.columns)
    missing = [c for c in required if c not in present]
    if missing:
        raise MissingColumnsError(f"{what} lacks required column(s): {', '.join(missing)}")
    return df


def read_files(spark: SparkSession, *paths: str, required: Sequence[str] = ()) -> DataFrame:
    """Several Parquet files or folders of one layout, read as one table."""
    if not paths:
        raise ValueError("read_files needs at least one path")
    df = spark.read.parquet(*paths)
    return require_columns(df, required, what=", ".join(paths))


def read_table(spark: SparkSession, name: str, required: Sequence[str] = ()) -> DataFrame:
    """Scan a catalog table or view by name, checking its required columns."""
    return require_columns(spark.table(name), required, what=f"table {name}")


def _quote(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


class TableStore:
    """Versioned Parquet tables registered in the session catalog under one schema."""

    def __init__(self, spark: SparkSession, schema: str, root: str | None = None):
        self.spark = spark
        self.schema = schema
        self.root = root or shared_dir(spark, "warehouse", schema)
        self.files = FileSystem(spark, self.root)
        self._registered: dict[str, int] = {}  # version number that this session's catalog shows
        self._written: dict[str, list[str]] = {}  # version folders that this object wrote, oldest first
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote(schema)} LOCATION '{self.root}'")

    def qualified(self, name: str) -> str:
        return f"{self.schema}.{name}"

    def exists(self, name: str) -> bool:
        """True if the table has a version; the catalog then shows the last one that any session logged."""
        version = self._last_version(name)
        if version is None:
            return self._in_catalog(name)
        if self._registered.get(name) != version.number:
            self._register(name, version)
        return True

    def _in_catalog(self, name: str) -> bool:
        return self.spark.catalog.tableExists(self.qualified(name))

    def _log_folder(self, name: str) -> str:
        return f"{self.root}/{name}/versions"

    def _last_version(self, name: str) -> Version | None:
        logged = self.files.names(self._log_folder(name))
        return Version(**json.loads(self.files.read(f"{self._log_folder(name)}/{max(logged)}"))) if logged else None

    def version_path(self, name: str) -> str:
        return f"{self.root}/{name}/v-{uuid.uuid4().hex}"

    def write_files(self, df: DataFrame, name: str, partition_by: Sequence[str] = ()) -> str:
        """Write df to a fresh version folder of table ``name``; no reader sees it yet."""
        path = self.version_path(name)
        writer = df.write.mode("errorifexists").format("parquet").option("compression", CODEC)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.save(path)
        return path

    def point(self, name: str, path: str, partitioned: bool = False) -> None:
        """Make ``path`` the current version of ``name`` in one catalog step.

        A partitioned version is published as a view over its folder, so its
        partitions are discovered from the folder itself on every read.
        """
        self._log(name, path, partitioned)

    def _log(self, name: str, *fields) -> None:
        last = self._last_version(name)
        version = Version(last.number + 1 if last else 1, *fields)
        self.files.create(f"{self._log_folder(name)}/{version.number:012d}.json", json.dumps(asdict(version)))
        self._register(name, version)

    def _register(self, name: str, version: Version) -> None:
        q = _quote(self.qualified(name))
        known = self._in_catalog(name)
        is_view = known and self.spark.catalog.getTable(self.qualified(name)).tableType == "VIEW"
        if version.partitioned or version.newer or is_view:
            if known and not is_view:
                self.spark.sql(f"DROP TABLE {q}")  # only the catalog entry: the files are the table's versions
            self.spark.sql(f"CREATE OR REPLACE VIEW {q} AS {version.select()}")
        elif known:
            self.spark.sql(f"ALTER TABLE {q} SET LOCATION '{version.path}'")
            self.spark.sql(f"REFRESH TABLE {q}")
        else:
            self.spark.sql(f"CREATE TABLE {q} USING parquet LOCATION '{version.path}'")
        self._registered[name] = version.number

    def replace(self, df: DataFrame, name: str, partition_by: Sequence[str] = ()) -> DataFrame:
        """Replace table ``name`` with df's rows and return the stored table.

        Versions that this object wrote are removed once two newer ones exist, so a table that is
        merged into again and again does not fill the disk.
        """
        path = self.write_files(df, name, partition_by)
        self.point(name, path, partitioned=bool(partition_by))
        self._remove_old(name, path)
        return self.read(name)

    def _remove_old(self, part: str, path: str) -> None:
        written = self._written.setdefault(part, [])
        written.append(path)
        while len(written) > VERSIONS_KEPT:
            self.files.remove(written.pop(0))

    def replace_slots(self, df: DataFrame, name: str, slots: DataFrame, key: str) -> DataFrame:
        """Replace the stored rows whose ``key`` falls into ``slots`` by df's rows; return the stored table.

        In a large table all other rows stay where they are and are not written again. Rows replaced so
        far are kept beside the table's main files, and the catalog shows both as one view. Once they take
        half as much space as the main files, the table is written as a whole, so reading it stays cheap.
        """
        table = self.read(name)
        last, read = self._last_version(name), self.spark.read.parquet
        df = df.select(*table.columns)
        if self.files.size(last.path) <= SMALL_TABLE:
            return self.replace(split_by_slots(table, slots, key)[1].unionByName(df), name)
        if last.newer:
            df = split_by_slots(read(last.newer), slots, key)[1].unionByName(df)
            slots = all_slots(read(last.slots), slots)
        newer = self.write_files(df, name)
        if 2 * self.files.size(newer) > self.files.size(last.path):
            kept = split_by_slots(read(last.path), slots, key)[1]
            table = self.replace(kept.unionByName(read(newer)), name)
            self.files.remove(newer)
            return table
        stored_slots = self.write_files(slots.coalesce(1), name)
        self._log(name, last.path, last.partitioned, newer, stored_slots, key)
        self._remove_old(f"{name}, newer rows", newer)
        self._remove_old(f"{name}, slots", stored_slots)
        return self.read(name)

    def read(self, name: str, required: Sequence[str] = ()) -> DataFrame:
        self.exists(name)
        return read_table(self.spark, self.qualified(name), required)

    def publish_view(self, view: str, table: str) -> str:
        """A view that reads the stored table itself, so it follows each replacement."""
        qv = _quote(self.qualified(view))
        self.spark.sql(f"CREATE OR REPLACE VIEW {qv} AS SELECT * FROM {_quote(self.qualified(table))}")
        return self.qualified(view)


def write_view(df: DataFrame, name: str) -> str:
    """Publish a DataFrame as a session view under ``name``."""
    df.createOrReplaceTempView(name)
    return name
