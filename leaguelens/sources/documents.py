"""The league service's own JSON documents as landed tables.

A download is a set of documents, each with the path it was saved under and the
time it was fetched. The path says what a document holds and, where the document
itself doesn't, of which league, team or gameweek:

* ``league_<L>/details.json``: the league and its teams
* ``league_<L>/transactions.json``: its swap requests
* ``league_<L>/team_<T>/history.json``: a team's gameweeks
* ``league_<L>/team_<T>/<G>_event.json``: a team's lineup
* ``gw/<G>_live.json``: the scores of a gameweek, keyed by footballer
* ``bootstrap-static.json``: the footballers
* ``event_status.json``: the state of the gameweeks

Other files are ignored. Documents are parsed with declared schemas, never with
inferred ones. A part may come in several documents, whole or in pieces.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StringType, StructField, StructType

from leaguelens import schemas
from leaguelens.sources.snapshot import STORED, Snapshot
from leaguelens.sources.store import TableStore, materialize

# Columns of a set of documents.
DOCUMENT = "path string, fetched_at timestamp, body string"

# What a document's path ends in.
DETAILS = r"(^|/)details\.json\z"
TRANSACTIONS = r"(^|/)transactions\.json\z"
HISTORY = r"(^|/)history\.json\z"
LINEUP = r"(^|/)[0-9]+_event\.json\z"
LIVE = r"(^|/)[^/]*_live\.json\z"
STATIC = r"(^|/)bootstrap-static\.json\z"
STATUS = r"(^|/)event_status\.json\z"

_CORRUPT = "_unreadable"


def _without(table: str, *names: str) -> StructType:
    """The fields of a landed table that stand in the document itself."""
    return StructType([f for f in schemas.RAW_TABLES[table].fields if f.name not in names])


def _document(**parts) -> StructType:
    return StructType([StructField(name, kind, True) for name, kind in parts.items()])


# For each kind of document, by the end of its path, the declared schema.
SCHEMAS: dict[str, StructType] = {
    DETAILS: _document(league=_without("leagues", "fetched_at"),
                       league_entries=ArrayType(_without("league_entries", "league_id", "fetched_at"))),
    TRANSACTIONS: _document(transactions=ArrayType(_without("swap_requests", "league_id", "fetched_at"))),
    HISTORY: _document(history=ArrayType(_without("entry_history", "fetched_at"))),
    LINEUP: _document(picks=ArrayType(schemas.PICK)),
    LIVE: _document(elements=MapType(StringType(), _document(stats=schemas.LIVE_STATS_STATS))),
    STATIC: _document(elements=ArrayType(schemas.PLAYER_POOL)),
    STATUS: _document(status=ArrayType(_without("event_status", "fetched_at"))),
}

# The column of parsed documents that holds each kind.
PARSED = {DETAILS: "details", TRANSACTIONS: "transactions", HISTORY: "history", LINEUP: "lineup",
          LIVE: "live", STATIC: "static", STATUS: "event_status"}


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every JSON file under ``folder`` as one document. The time at which a file
    was saved stands for the time it was fetched."""
    files = spark.read.text(folder, wholetext=True, recursiveFileLookup=True, pathGlobFilter="*.json")
    return files.select(F.col("_metadata.file_path").alias("path"),
                        F.col("_metadata.file_modification_time").alias("fetched_at"),
                        F.col("value").alias("body"))


def parsed_documents(documents: DataFrame) -> DataFrame:
    """Every document of a known kind with its contents in the column of that kind
    (``PARSED``). Stored as columns, each table reads only its own part of them."""
    def contents(kind: str) -> Column:
        schema = StructType([*SCHEMAS[kind].fields, StructField(_CORRUPT, StringType(), True)])
        return F.from_json("body", schema, {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": _CORRUPT})

    return documents.select("path", "fetched_at", *[F.when(F.col("path").rlike(kind), contents(kind)).alias(name)
                                                    for kind, name in PARSED.items()])


def _parsed(documents: DataFrame, kind: str) -> DataFrame:
    """The documents of a kind, parsed here unless they come parsed."""
    parsed = documents if PARSED[kind] in documents.columns else parsed_documents(documents)
    return parsed.where(F.col("path").rlike(kind)).select("path", "fetched_at", F.col(PARSED[kind]).alias("body"))


def _league_of(path: Column) -> Column:
    """The league in a path, or null."""
    return F.regexp_extract(path, r"(^|/)league_([0-9]+)/", 2).try_cast("long")


def landed_tables(documents: DataFrame) -> dict[str, DataFrame]:
    """The eight landed tables that ``documents``, parsed or not, hold, with their
    declared schemas. A part that a document lacks gives no rows."""
    def items(table: str, kind: str, part: str) -> DataFrame:
        item = _parsed(documents, kind).select("path", "fetched_at", F.explode(f"body.{part}").alias("item"))
        beside = {"fetched_at": F.col("fetched_at"), "league_id": _league_of(F.col("path"))}
        held = item.schema["item"].dataType.fieldNames()
        return item.select(*[(F.col(f"item.{f}") if f in held else beside[f]).alias(f)
                             for f in schemas.RAW_TABLES[table].fieldNames()])

    leagues = _parsed(documents, DETAILS).where("body.league is not null")
    lineups = _parsed(documents, LINEUP).where("body.picks is not null")
    live = _parsed(documents, LIVE).select("path", "fetched_at", F.explode("body.elements").alias("key", "item"))
    return {
        "leagues": leagues.select("body.league.*", "fetched_at"),
        "league_entries": items("league_entries", DETAILS, "league_entries"),
        "event_status": items("event_status", STATUS, "status"),
        "player_pool": items("player_pool", STATIC, "elements"),
        "entry_history": items("entry_history", HISTORY, "history"),
        "live_stats": live.select(F.col("path").alias("source_file"), F.col("key").alias("element_key"),
                                  F.col("item.stats").alias("stats"), "fetched_at"),
        "lineup_docs": lineups.select(F.col("path").alias("source_file"), "fetched_at", "body.picks"),
        "swap_requests": items("swap_requests", TRANSACTIONS, "transactions"),
    }


def unreadable_documents(documents: DataFrame) -> DataFrame:
    """Documents of a known kind, parsed or not, whose text does not parse with its
    schema."""
    parsed = documents if PARSED[DETAILS] in documents.columns else parsed_documents(documents)
    text = F.coalesce(*[F.col(f"{name}.{_CORRUPT}") for name in PARSED.values()])
    nothing = F.col("path").rlike("|".join(PARSED)) & ~F.greatest(*[F.col(name).isNotNull() for name in PARSED.values()])
    return parsed.where(text.isNotNull() | nothing).select("path", "fetched_at", text.alias("body"))


def ingest_documents(spark: SparkSession, documents: DataFrame, store_root: str) -> DataFrame:
    """Writes the eight canonical tables that ``documents`` hold, each as a new
    version that replaces the old one, and returns their row counts. Documents
    that can't be read go to the table ``quarantine_documents``. Each document is
    read and parsed once."""
    documents = materialize(spark, parsed_documents(documents), "parsed-documents")
    snap, store = Snapshot(spark, landed_tables(documents)), TableStore(spark, store_root)
    store.write("load_league_entries", snap.entries)
    snap.entries = store.read("load_league_entries")  # the lineups need them too
    for name in STORED:
        if name != "load_league_entries":
            store.write(name, snap.table(name))
    store.write("quarantine_documents", unreadable_documents(documents))
    counts = [(name, store.count(name)) for name in STORED]
    return spark.createDataFrame(counts, "output string, row_count long")
