"""Structured Streaming jobs that keep the canonical tables and reports current.

Landed files of table ``T`` arrive in a landing folder as ``T*.parquet``.
Each job reads them as a file stream with the table's declared schema and
handles every micro-batch in ``foreachBatch``:

1. the batch is merged into the canonical state tables (``MergeTarget``):
   latest landed version per key, so late, reordered and repeated rows give
   the same state as one load of everything;
2. reports are rebuilt only for the gameweeks the batch touches and swapped
   into the report table, whose other gameweeks stay as they are.

A merge is idempotent, so the at-least-once delivery of ``foreachBatch``
after a restart changes nothing, and the stream's checkpoint makes a
restarted job continue with the files it has not yet seen. Jobs started with
``available_now`` process what has landed and stop; pass ``False`` for a
long-running query.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leaguelens import schemas
from leaguelens.plans import lineups, standings, transfers
from leaguelens.sources import loads
from leaguelens.sources.merge import MergeTarget
from leaguelens.sources.snapshot import read_landed
from leaguelens.sources.state import MERGED_TABLES, STATE_TABLES
from leaguelens.sources.store import TableStore, ensure_checkpoint_dir, shared_work_dir


def landed_stream(spark: SparkSession, landing: str, table: str,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """What lands of ``table`` in ``landing`` as a stream: single files as well
    as folders of part files, as Spark writes them."""
    reader = spark.readStream.schema(schemas.RAW_TABLES[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{landing}/{table}*.parquet")


def tagged_streams(spark: SparkSession, landing: str, tables: tuple[str, ...],
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Several landed tables as one stream: one struct column per table,
    set on that table's rows and null on the others. One query then has one
    checkpoint and one writer for everything the tables feed."""
    parts = [landed_stream(spark, landing, t, max_files_per_trigger)
             .select(F.struct("*").alias(t)) for t in tables]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p, allowMissingColumns=True)
    return out


def untag(batch: DataFrame, table: str) -> DataFrame:
    return batch.where(F.col(table).isNotNull()).select(f"{table}.*")


def run_stream(stream: DataFrame, handle: Callable[[DataFrame, int], None], checkpoint: str,
               available_now: bool = True):
    """Starts ``stream`` into ``handle`` with its checkpoint; with
    ``available_now`` waits until all landed files are processed."""
    writer = (stream.writeStream.foreachBatch(handle)
              .option("checkpointLocation", checkpoint))
    if available_now:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
    return writer.start()


def _out(spark: SparkSession, out: str | None, purpose: str) -> str:
    ensure_checkpoint_dir(spark)
    return (out or shared_work_dir(spark, purpose)).rstrip("/")


def _empty_state(spark: SparkSession, state_name: str) -> DataFrame:
    state = MERGED_TABLES[state_name]
    return state.candidates(spark.createDataFrame([], schemas.RAW_TABLES[state.source]))


def _read_or_empty(target: MergeTarget) -> DataFrame:
    """The table as merged so far; empty before its first row has landed."""
    if target.store.exists(target.state.name):
        return target.read()
    empty = _empty_state(target.spark, target.state.name)
    cols = target.read_columns()
    return empty.select(*cols) if cols else empty


def replace_gameweeks(store: TableStore, name: str, fresh: DataFrame,
                      touched: DataFrame, gw_column: str = "gw") -> None:
    """Writes a new version of report ``name``: its rows of the ``touched``
    gameweeks replaced by ``fresh``. The files of all others stay in place."""
    gameweeks = [r.gw for r in touched.select("gw").distinct().collect()]  # a season at most
    store.write_gameweeks(name, fresh, gameweeks, gw_column)


def _gws(batch: DataFrame, state_name: str, shift: int = 0) -> DataFrame:
    rows = STATE_TABLES[state_name].candidates(batch)
    return rows.select((F.col("gw") + F.lit(shift)).alias("gw")).distinct()


def reported_gameweeks(store: TableStore, report: str, swap_rows: DataFrame) -> DataFrame | None:
    """Gameweeks under which a report lists the landed requests so far, since a
    request may move to another one; None before the first report. The report is
    written last, so a batch that is repeated after a failure finds them again."""
    if not store.exists(report):
        return None
    ids = STATE_TABLES["swap_state"].candidates(swap_rows).select("txn_id")
    return store.read(report).join(ids, "txn_id", "left_semi").select(F.col("waiver_gw").alias("gw"))


# --- canonical tables ----------------------------------------------------------

def _stream_state(spark: SparkSession, landing: str, out: str | None, state_name: str,
                  purpose: str, available_now: bool) -> DataFrame:
    out = _out(spark, out, purpose)
    target = MergeTarget(spark, f"{out}/tables", state_name)
    source = STATE_TABLES[state_name].source

    def handle(batch: DataFrame, _batch_id: int) -> None:
        target.merge(batch)

    run_stream(landed_stream(spark, landing, source), handle, f"{out}/checkpoints/{purpose}",
               available_now)
    return _read_or_empty(target)


def stream_player_points(spark: SparkSession, landing: str, out: str | None = None,
                         available_now: bool = True) -> DataFrame:
    """Keeps the player points table current as live score files land; a
    later landed score (a bonus revision) replaces the earlier one. Rows whose
    keys do not parse are kept in the table's quarantine."""
    return _stream_state(spark, landing, out, "load_player_points", "player-points",
                         available_now)


def stream_swap_requests(spark: SparkSession, landing: str, out: str | None = None,
                         available_now: bool = True) -> DataFrame:
    """Keeps the swap request table current as transactions documents land,
    each request once however often it is landed."""
    return _stream_state(spark, landing, out, "swap_state", "swap-requests", available_now)


# --- reports -------------------------------------------------------------------

def _null_safe(left: DataFrame, right: DataFrame, keys: tuple[str, ...]):
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return cond


def stream_team_points(spark: SparkSession, landing: str, out: str | None = None,
                       available_now: bool = True) -> DataFrame:
    """Keeps the weekly team series current as team history lands: a later
    version of a team's gameweek replaces the earlier one in every league that
    lists the team. Each batch rewrites the gameweeks it touches."""
    out = _out(spark, out, "team-points")
    entries = loads.load_league_entries(read_landed(spark, landing, "league_entries"))
    history = MergeTarget(spark, f"{out}/tables", "load_team_history")
    name = "team_points"

    def handle(batch: DataFrame, _batch_id: int) -> None:
        batch = batch.persist()
        history.merge(batch)
        touched = _gws(batch, "load_team_history")
        weeks = _read_or_empty(history).join(F.broadcast(touched), "gw", "left_semi")
        replace_gameweeks(history.store, name, standings.team_points(weeks, entries), touched)
        batch.unpersist()

    run_stream(landed_stream(spark, landing, "entry_history"), handle,
               f"{out}/checkpoints/team-points", available_now)
    if history.store.exists(name):
        return history.store.read(name)
    return standings.team_points(_empty_state(spark, "load_team_history"), entries)


def stream_running_standings(spark: SparkSession, landing: str, out: str | None = None,
                             available_now: bool = True) -> DataFrame:
    """Keeps league positions per gameweek current as team history lands.
    A revised score can move every team of its league in that gameweek, so
    each batch re-ranks exactly the (league, gameweek) pairs of the teams it
    touches; a league's other gameweeks and other leagues stay as they are."""
    out = _out(spark, out, "running-standings")
    entries = loads.load_league_entries(read_landed(spark, landing, "league_entries"))
    history = MergeTarget(spark, f"{out}/tables", "load_team_history")
    store = history.store
    name = "running_standings"

    def handle(batch: DataFrame, _batch_id: int) -> None:
        batch = batch.persist()
        history.merge(batch)
        rows = STATE_TABLES["load_team_history"].candidates(batch)
        pairs = (standings.team_points(rows, entries).select("league_id", "gw").distinct()
                 .persist())
        touched = pairs.select("gw").distinct()
        weeks = standings.team_points(
            _read_or_empty(history).join(F.broadcast(touched), "gw", "left_semi"), entries)
        weeks = weeks.join(pairs, _null_safe(weeks, pairs, ("league_id", "gw")), "left_semi")
        fresh = standings.running_standings(weeks, entries, ordered=False)
        if store.exists(name):
            old = store.read(name)
            fresh = old.join(pairs, _null_safe(old, pairs, ("league_id", "gw")),
                             "left_anti").unionByName(fresh)
        store.write(name, fresh)
        pairs.unpersist()
        batch.unpersist()

    run_stream(landed_stream(spark, landing, "entry_history"), handle,
               f"{out}/checkpoints/running-standings", available_now)
    if store.exists(name):
        return store.read(name)
    return standings.running_standings(standings.team_points(
        _empty_state(spark, "load_team_history"), entries), entries, ordered=False)


def stream_transfer_impact(spark: SparkSession, landing: str, out: str | None = None,
                           available_now: bool = True) -> DataFrame:
    """Keeps the swap impact report current as transactions and live scores
    land. A swap of gameweek G is scored with gameweek G+1, so a batch of
    swaps touches their own gameweeks and a batch of scores of gameweek G
    touches the swaps of G-1; a swap whose score lands later is first
    unscored and then filled in."""
    out = _out(spark, out, "transfer-impact")
    players = loads.load_players(read_landed(spark, landing, "player_pool"))
    entries = loads.load_league_entries(read_landed(spark, landing, "league_entries"))
    swaps = MergeTarget(spark, f"{out}/tables", "swap_state")
    points = MergeTarget(spark, f"{out}/tables", "load_player_points")
    store = swaps.store

    def handle(batch: DataFrame, _batch_id: int) -> None:
        batch = batch.persist()
        swap_rows = untag(batch, "swap_requests")
        live_rows = untag(batch, "live_stats")
        replaced = reported_gameweeks(store, "transfer_impact", swap_rows)
        swaps.merge(swap_rows)
        points.merge(live_rows)
        touched = _gws(swap_rows, "swap_state").unionByName(_gws(live_rows, "load_player_points", -1))
        touched = (touched if replaced is None else touched.unionByName(replaced)).distinct()
        week_swaps = _read_or_empty(swaps).join(F.broadcast(touched), "gw", "left_semi")
        fresh = transfers.transfer_impact(week_swaps, _read_or_empty(points), players, entries)
        replace_gameweeks(store, "transfer_impact", fresh, touched, "waiver_gw")
        batch.unpersist()

    run_stream(tagged_streams(spark, landing, ("swap_requests", "live_stats")), handle,
               f"{out}/checkpoints/transfer-impact", available_now)
    if store.exists("transfer_impact"):
        return store.read("transfer_impact")
    return transfers.transfer_impact(_read_or_empty(swaps), _read_or_empty(points), players,
                                     entries)


def stream_bench_loss(spark: SparkSession, landing: str, out: str | None = None,
                      available_now: bool = True) -> DataFrame:
    """Keeps bench points lost per team and position current as lineup
    documents and live scores land. The per-gameweek gaps are kept as a table;
    a batch recomputes the gaps of the gameweeks it touches, and the season
    loss is re-summed from the gaps table (one small row per team, gameweek
    and position)."""
    out = _out(spark, out, "bench-loss")
    players = loads.load_players(read_landed(spark, landing, "player_pool"))
    entries = loads.load_league_entries(read_landed(spark, landing, "league_entries"))
    docs = MergeTarget(spark, f"{out}/tables", "lineup_docs_state")
    points = MergeTarget(spark, f"{out}/tables", "load_player_points")
    store = docs.store

    def gaps_of(doc_state: DataFrame, point_state: DataFrame) -> DataFrame:
        picks = loads.lineup_picks(doc_state, entries)
        return lineups.bench_gaps(lineups.scored_picks(picks, point_state, players))

    def handle(batch: DataFrame, _batch_id: int) -> None:
        # Not cached: a task would hold a whole file split, many times its size on disk.
        doc_rows = untag(batch, "lineup_docs")
        live_rows = untag(batch, "live_stats")
        docs.merge(doc_rows)
        points.merge(live_rows)
        touched = (_gws(doc_rows, "lineup_docs_state")
                   .unionByName(_gws(live_rows, "load_player_points")).distinct())
        week_docs = _read_or_empty(docs).join(F.broadcast(touched), "gw", "left_semi")
        replace_gameweeks(store, "bench_gaps", gaps_of(week_docs, _read_or_empty(points)), touched)
        store.write("bench_loss_by_position", lineups.bench_loss_by_position(
            store.read("bench_gaps"), entries, ordered=False))

    run_stream(tagged_streams(spark, landing, ("lineup_docs", "live_stats")), handle,
               f"{out}/checkpoints/bench-loss", available_now)
    if store.exists("bench_loss_by_position"):
        return store.read("bench_loss_by_position")
    return lineups.bench_loss_by_position(
        gaps_of(_empty_state(spark, "lineup_docs_state"), _empty_state(spark, "load_player_points")),
        entries, ordered=False)
