"""A landed snapshot of all leagues and its canonical tables.

``Snapshot`` holds the eight landed tables as DataFrames and derives the
canonical tables from them lazily. Each canonical table is built once per
snapshot object, so analyses that share a table share one plan fragment and
Spark can reuse its shuffle output within a query.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leaguelens import schemas
from leaguelens.sources import loads


def landed_files(spark: SparkSession, root: str, table: str) -> dict[str, str]:
    """The files of a landed table, each with its version: time of change and
    size. Their contents are not read."""
    files = spark.read.format("binaryFile").load(f"{root}/{table}.parquet").select(
        "path", F.concat_ws("-", F.unix_micros("modificationTime"), "length").alias("version"))
    return {r["path"]: r["version"] for r in files.collect()}


def read_landed(spark: SparkSession, root: str, table: str,
                consumed: dict[str, str] | None = None) -> DataFrame:
    """Reads one landed table, ``<root>/<table>.parquet``, with its declared
    schema; given the ``consumed`` versions of files, only the other files."""
    reader = spark.read.schema(schemas.RAW_TABLES[table])
    if not consumed:
        return reader.parquet(f"{root}/{table}.parquet")
    new = [path for path, version in landed_files(spark, root, table).items()
           if consumed.get(path) != version]
    return reader.parquet(*new) if new else spark.createDataFrame([], schemas.RAW_TABLES[table])


# Canonical tables by the names that they are stored under.
STORED = {
    "load_leagues": "leagues", "load_league_entries": "entries", "load_event_status": "event_status",
    "load_players": "players", "load_team_history": "team_history", "load_player_points": "player_points",
    "load_lineups": "picks", "load_swap_requests": "transactions",
}


class Snapshot:
    """The landed tables of one snapshot and the canonical tables built from them."""

    def __init__(self, spark: SparkSession, raw: dict[str, DataFrame]):
        self.spark = spark
        self.raw = dict(raw)

    @classmethod
    def open(cls, spark: SparkSession, root: str) -> Snapshot:
        """The snapshot landed as ``<root>/<table>.parquet`` files."""
        return cls(spark, {t: read_landed(spark, root, t) for t in schemas.RAW_TABLES})

    def restrict(self, **frames: DataFrame) -> Snapshot:
        """A copy with some landed tables replaced."""
        return Snapshot(self.spark, {**self.raw, **frames})

    def table(self, name: str) -> DataFrame:
        """The canonical table with the name that it is stored under."""
        return getattr(self, STORED[name])

    @cached_property
    def leagues(self) -> DataFrame:
        return loads.load_leagues(self.raw["leagues"])

    @cached_property
    def entries(self) -> DataFrame:
        return loads.load_league_entries(self.raw["league_entries"])

    @cached_property
    def event_status(self) -> DataFrame:
        return loads.load_event_status(self.raw["event_status"])

    @cached_property
    def players(self) -> DataFrame:
        return loads.load_players(self.raw["player_pool"])

    @cached_property
    def team_history(self) -> DataFrame:
        return loads.load_team_history(self.raw["entry_history"])

    @cached_property
    def player_points(self) -> DataFrame:
        return loads.load_player_points(self.raw["live_stats"])

    @cached_property
    def picks(self) -> DataFrame:
        return loads.load_lineups(self.raw["lineup_docs"], self.entries)

    @cached_property
    def transactions(self) -> DataFrame:
        return loads.load_swap_requests(self.raw["swap_requests"])

    @cached_property
    def rejected(self) -> DataFrame:
        return loads.rejected(self.raw)
