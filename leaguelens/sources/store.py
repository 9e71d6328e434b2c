"""Where outputs live: a folder of versioned Parquet tables.

No transactional table format is assumed, so each write of a table goes to a
new folder ``<root>/<name>/version-<n>`` and a table's current contents are
its newest version that Spark's output committer finished (the folder holds
``_SUCCESS``). A job that dies mid-write leaves an uncommitted folder that no
reader ever sees, and a merge can read the current version while it writes
the next one, so no write ever overwrites a path it is reading.

A table that grows by gameweek can be written by gameweek: the rows of the
gameweeks that change go to ``rows-<n>/part=<G>``, and the new version is a small
file that says where the rows of every gameweek lie. The others are neither read
nor written again.
"""

from __future__ import annotations

import json
import tempfile
import uuid
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

VERSION_PREFIX = "version-"
# Where a version written by gameweek says what its rows are.
PARTS_FILE = "parts.json"
NO_GAMEWEEK = "none"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def mounted_path(spark: SparkSession, path: str) -> str | None:
    """The path by which any task can open files under ``path``, if that lies in a
    mounted file system; None for other stores."""
    fs, p = _fs(spark, path)
    return str(fs.makeQualified(p).toUri().getPath()) if fs.getScheme() == "file" else None


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries of a folder (empty when it does not exist)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Writes a small new text file (a ledger entry or a watermark). The text
    goes to a temporary name first and is renamed into place, so a reader
    sees the whole file or none. An existing file is never replaced: every
    entry gets a path of its own."""
    fs, p = _fs(spark, path)
    jvm = spark.sparkContext._jvm
    if fs.exists(p):
        raise FileExistsError(path)
    tmp = jvm.org.apache.hadoop.fs.Path(f"{path}.{uuid.uuid4().hex}.tmp")
    out = fs.create(tmp, False)
    out.write(bytearray(text.encode("utf-8")))
    out.close()
    if not fs.rename(tmp, p):
        raise FileExistsError(path)


def read_text(spark: SparkSession, path: str) -> str | None:
    """The text of a small file written by ``write_text``, or None."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return None
    jvm = spark.sparkContext._jvm
    stream = fs.open(p)
    try:
        return str(jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


def shared_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for one job's outputs under the cluster's shared
    checkpoint folder (``spark.checkpoint.dir``). Only a local-mode session
    without that setting gets a folder of its own, in the system temp space."""
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        base = tempfile.mkdtemp(prefix="leaguelens-")
        spark.sparkContext.setCheckpointDir(base)
        base = spark.sparkContext.getCheckpointDir() or base
    return f"{base.rstrip('/')}/{purpose}-{uuid.uuid4().hex[:12]}"


def materialize(spark: SparkSession, df: DataFrame, purpose: str) -> DataFrame:
    """Writes ``df`` once as Parquet to a fresh folder under the shared
    checkpoint folder and returns it read back: later jobs read the written
    rows instead of recomputing them, and the lineage is cut there."""
    path = shared_work_dir(spark, purpose)
    df.write.parquet(path)
    return spark.read.parquet(path)


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Makes ``DataFrame.checkpoint`` usable: keeps the session's shared
    checkpoint folder, or (local mode only) creates one when none is set."""
    if spark.sparkContext.getCheckpointDir():
        return
    base = spark.conf.get("spark.checkpoint.dir", None)
    if base:
        spark.sparkContext.setCheckpointDir(base)
    else:
        shared_work_dir(spark, "checkpoint")


def _part(gameweek: int | None) -> str:
    return NO_GAMEWEEK if gameweek is None else str(gameweek)


def _of_gameweeks(column: str, gameweeks: Collection[int | None]):
    """Whether a row belongs to one of ``gameweeks``; never null."""
    known = F.coalesce(F.col(column).isin([g for g in gameweeks if g is not None]), F.lit(False))
    return known | F.col(column).isNull() if None in gameweeks else known


class TableStore:
    """Versioned Parquet tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _versions(self, name: str, committed: bool) -> list[int]:
        out = []
        for entry in list_names(self.spark, f"{self.root}/{name}"):
            if not entry.startswith(VERSION_PREFIX):
                continue
            n = int(entry[len(VERSION_PREFIX):])
            if not committed or path_exists(self.spark, f"{self.version_path(name, n)}/_SUCCESS"):
                out.append(n)
        return sorted(out)

    def version_path(self, name: str, version: int) -> str:
        return f"{self.root}/{name}/{VERSION_PREFIX}{version:09d}"

    def current_version(self, name: str) -> int | None:
        done = self._versions(name, committed=True)
        return done[-1] if done else None

    def exists(self, name: str) -> bool:
        return self.current_version(name) is not None

    def read(self, name: str, version: int | None = None) -> DataFrame:
        """The newest committed version of a table, or the given version."""
        v = self.current_version(name) if version is None else version
        if v is None:
            raise FileNotFoundError(f"table {name} has no committed version under {self.root}")
        parts = self._parts(name, v)
        if parts is None:
            return self.spark.read.parquet(self.version_path(name, v))
        return self._read_parts(name, parts, parts["rows"])

    def count(self, name: str, version: int | None = None) -> int:
        """Rows of a committed version; Parquet answers from its footers."""
        return self.read(name, version).count()

    def next_path(self, name: str) -> str:
        """Where the next version of ``name`` goes. It becomes current once a
        Spark write to that path is committed."""
        existing = self._versions(name, committed=False)
        return self.version_path(name, existing[-1] + 1 if existing else 1)

    def current_path(self, name: str) -> str | None:
        """The folder of the newest committed version."""
        version = self.current_version(name)
        return None if version is None else self.version_path(name, version)

    def write(self, name: str, df: DataFrame, partition_by: list[str] | None = None) -> int:
        """Writes ``df`` as the next version of ``name`` and returns it. The
        new version becomes current only once Spark has committed it."""
        existing = self._versions(name, committed=False)
        version = (existing[-1] + 1) if existing else 1
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.version_path(name, version))
        return version

    def _parts(self, name: str, version: int | None) -> dict | None:
        """What a version written by gameweek says: its schema, and the folder of
        each gameweek's rows. None for a version written whole."""
        text = None if version is None else read_text(self.spark, f"{self.version_path(name, version)}/{PARTS_FILE}")
        return None if text is None else json.loads(text)

    def _read_parts(self, name: str, parts: dict, keys: Collection[str]) -> DataFrame:
        schema = StructType.fromJson(parts["schema"])
        paths = [f"{self.root}/{name}/{parts['rows'][k]}" for k in keys if k in parts["rows"]]
        return (self.spark.read.schema(schema).parquet(*paths) if paths
                else self.spark.createDataFrame([], schema))

    def read_gameweeks(self, name: str, gameweeks: Collection[int | None], column: str = "gw") -> DataFrame:
        """The current rows of some gameweeks; only their files are read if the
        table is written by gameweek."""
        parts = self._parts(name, self.current_version(name))
        if parts is not None:
            return self._read_parts(name, parts, [_part(g) for g in gameweeks])
        return self.read(name).where(_of_gameweeks(column, gameweeks))

    def write_gameweeks(self, name: str, df: DataFrame, gameweeks: Collection[int | None], column: str = "gw") -> int:
        """Makes the rows of ``df`` all that the table holds of these gameweeks,
        and returns the new version. A season bounds their number. The files of
        other gameweeks stay in place, unless the table was written whole."""
        current = self.current_version(name)
        parts = self._parts(name, current)
        fresh, kept = df.where(_of_gameweeks(column, gameweeks)), {}
        if parts is not None:
            kept = {k: path for k, path in parts["rows"].items() if k not in {_part(g) for g in gameweeks}}
        elif current is not None:
            fresh = self.read(name).where(~_of_gameweeks(column, gameweeks)).unionByName(fresh)
        existing = self._versions(name, committed=False)
        version = existing[-1] + 1 if existing else 1
        folder = f"rows-{version:09d}-{uuid.uuid4().hex[:8]}"  # a write that failed may have left its own
        part = F.coalesce(F.col(column).cast("string"), F.lit(NO_GAMEWEEK))
        (fresh.withColumn("part", part).hint("rebalance", "part")
         .write.partitionBy("part").parquet(f"{self.root}/{name}/{folder}"))
        written = {entry.removeprefix("part="): f"{folder}/{entry}"
                   for entry in list_names(self.spark, f"{self.root}/{name}/{folder}") if entry.startswith("part=")}
        path = self.version_path(name, version)
        write_text(self.spark, f"{path}/{PARTS_FILE}", json.dumps({"schema": df.schema.jsonValue(), "rows": kept | written}))
        write_text(self.spark, f"{path}/_SUCCESS", "")
        return version

    def write_if_absent(self, name: str, df: DataFrame) -> bool:
        """Writes ``df`` as ``name`` only when the table has no committed
        version yet; returns whether it wrote."""
        if self.exists(name):
            return False
        self.write(name, df)
        return True
