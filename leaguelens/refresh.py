"""Batch refresh: landed snapshot to canonical tables and reports.

A refresh reads the eight landed tables with their declared schemas, merges
them into the canonical state tables, and rebuilds the reports from those
written tables (never from the raw rows again), so each canonical table is
deduplicated once per run and every report reuses it.

All outputs live in one folder:

* ``tables/<output>/version-<n>``: versioned Parquet tables (``TableStore``);
  a version is current only once Spark has committed it.
* ``csv/<output>``: the reports as CSV with a header, null as an empty field.
* ``runs/<run id>/done/<output>.json``: the ledger of a run. An output is
  complete once its ledger entry exists; the entry names the table version
  the run wrote. A stopped run is resumed by skipping the outputs in its
  ledger and reading their recorded versions.
* ``runs/<run id>/files.json``: the landed files there were when the run
  started.
* ``state/files-<n>.json``: the landed files that all outputs hold after each
  completed run (the largest ``n`` is current). An incremental refresh reads
  every other file, however old the rows in it are.

Merging is "latest landed version per key wins" over the union of the current
state and the new rows, so it does not depend on batch order and applying the
same rows twice changes nothing.

An incremental run knows which gameweeks the new rows touch (at most one per
gameweek of a season) and rebuilds only those gameweeks of the outputs keyed
by gameweek, keeping the other rows of their current versions; outputs that
depend on a changed dimension (team names, the player pool) are rebuilt whole.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from leaguelens import schemas
from leaguelens.plans import lineups, standings, transfers
from leaguelens.sources import loads
from leaguelens.sources.state import STATE_TABLES, SWAP_COLUMNS, merge_rows
from leaguelens.sources.reports_io import write_csv
from leaguelens.sources.snapshot import landed_files, read_landed
from leaguelens.sources.store import (
    TableStore,
    list_names,
    path_exists,
    read_text,
    shared_work_dir,
    write_text,
)

MANIFEST = StructType([StructField("output", StringType(), False),
                       StructField("row_count", LongType(), False)])

# Landed tables that carry ``fetched_at``; the player pool is a dimension that
# is read whole on every run.
TIMED_TABLES = ("leagues", "league_entries", "event_status", "entry_history",
                "live_stats", "lineup_docs", "swap_requests")


# --- outputs ---------------------------------------------------------------

CANONICAL_OUTPUTS = ("load_leagues", "load_league_entries", "load_event_status", "load_players",
                     "load_team_history", "load_player_points", "load_lineups",
                     "load_swap_requests")
REPORT_OUTPUTS = ("team_points", "bracket_points", "running_standings", "cumulative_points",
                  "transfer_impact", "best_transfers", "worst_transfers",
                  "bench_loss_by_position", "bench_loss_total")
OUTPUTS = CANONICAL_OUTPUTS + REPORT_OUTPUTS

# The table of landed rows set aside by the loads.
QUARANTINE = "quarantine"


@dataclass(frozen=True)
class Consumed:
    """The landed files (path and version, per table) that all outputs hold,
    and whether a refresh of one league has since brought some outputs further
    than the other leagues' reports."""
    files: dict[str, dict[str, str]]
    leagues_differ: bool


@dataclass(frozen=True)
class Output:
    """How one output is built from the tables written before it.

    ``build`` makes the whole output. An output with ``partial`` can instead
    be brought up to date for a set of touched gameweeks: ``gw_inputs`` maps
    each input to the shift from its touched gameweeks to the output's (a
    swap of week G is scored with week G + 1, so new scores of week G touch
    the swaps of G - 1), and ``partial(tables, gws)`` returns the fresh rows
    of those gameweeks and the test that keeps every other old row. A change
    in one of ``full_inputs`` (the dimensions) rebuilds the whole output."""
    reads: tuple[str, ...]
    build: Callable[[dict[str, DataFrame]], DataFrame]
    gw_inputs: tuple[tuple[str, int], ...] = ()
    full_inputs: tuple[str, ...] = ()
    partial: Callable[[dict[str, DataFrame], list[int]], tuple[DataFrame, Column]] | None = None


def _picks(t: dict[str, DataFrame]) -> DataFrame:
    return loads.lineup_picks(t["lineup_docs_state"], t["load_league_entries"])


def _in(column: str, gws: list[int]) -> Column:
    return F.col(column).isin(gws)


def _brackets_of(gws: list[int]) -> list[tuple[str, int, int]]:
    return [b for b in standings.DEFAULT_BRACKETS if any(b[1] <= g <= b[2] for g in gws)]


def _bracket_partial(t: dict[str, DataFrame], gws: list[int]) -> tuple[DataFrame, Column]:
    hit = _brackets_of(gws)
    fresh = standings.bracket_points(t["team_points"], t["load_league_entries"],
                                     brackets=hit or standings.DEFAULT_BRACKETS)
    if not hit:
        fresh = fresh.where(F.lit(False))
    return fresh, ~F.col("bracket").isin([b[0] for b in hit])


def _scored_gaps(picks: DataFrame, points: DataFrame, players: DataFrame) -> DataFrame:
    return lineups.bench_gaps(lineups.scored_picks(picks, points, players))


BUILDERS: dict[str, Output] = {
    "load_event_status": Output(("event_status_state",), lambda t: t["event_status_state"].select(
        "gw", "status_date", "bonus_added", "points")),
    "load_players": Output(("player_pool",), lambda t: loads.load_players(t["player_pool"])),
    "load_lineups": Output(
        ("lineup_docs_state", "load_league_entries"), _picks,
        gw_inputs=(("lineup_docs_state", 0),), full_inputs=("load_league_entries",),
        partial=lambda t, g: (loads.lineup_picks(t["lineup_docs_state"].where(_in("gw", g)),
                                                 t["load_league_entries"]), ~_in("gw", g))),
    "load_swap_requests": Output(
        ("swap_state",), lambda t: t["swap_state"].select(*SWAP_COLUMNS),
        gw_inputs=(("swap_state", 0),),
        partial=lambda t, g: (t["swap_state"].where(_in("gw", g)).select(*SWAP_COLUMNS),
                              ~_in("gw", g))),
    "team_points": Output(
        ("load_team_history", "load_league_entries"),
        lambda t: standings.team_points(t["load_team_history"], t["load_league_entries"]),
        gw_inputs=(("load_team_history", 0),), full_inputs=("load_league_entries",),
        partial=lambda t, g: (standings.team_points(t["load_team_history"].where(_in("gw", g)),
                                                    t["load_league_entries"]), ~_in("gw", g))),
    "bracket_points": Output(
        ("team_points", "load_league_entries"),
        lambda t: standings.bracket_points(t["team_points"], t["load_league_entries"]),
        gw_inputs=(("team_points", 0),), full_inputs=("load_league_entries",),
        partial=_bracket_partial),
    "running_standings": Output(
        ("team_points", "load_league_entries"),
        lambda t: standings.running_standings(t["team_points"], t["load_league_entries"],
                                              ordered=False),
        gw_inputs=(("team_points", 0),), full_inputs=("load_league_entries",),
        partial=lambda t, g: (standings.running_standings(
            t["team_points"].where(_in("gw", g)), t["load_league_entries"], ordered=False),
            ~_in("gw", g))),
    "cumulative_points": Output(
        ("team_points", "load_league_entries"),
        lambda t: standings.cumulative_points(t["team_points"], t["load_league_entries"],
                                              ordered=False),
        gw_inputs=(("team_points", 0),), full_inputs=("load_league_entries",),
        partial=lambda t, g: (standings.cumulative_points(
            t["team_points"].where(_in("gw", g)), t["load_league_entries"], ordered=False),
            ~_in("gw", g))),
    "transfer_impact": Output(
        ("load_swap_requests", "load_player_points", "load_players", "load_league_entries"),
        lambda t: transfers.transfer_impact(t["load_swap_requests"], t["load_player_points"],
                                            t["load_players"], t["load_league_entries"]),
        gw_inputs=(("load_swap_requests", 0), ("load_player_points", -1)),
        full_inputs=("load_players", "load_league_entries"),
        partial=lambda t, g: (transfers.transfer_impact(
            t["load_swap_requests"].where(_in("gw", g)), t["load_player_points"],
            t["load_players"], t["load_league_entries"]), ~_in("waiver_gw", g))),
    "best_transfers": Output(("transfer_impact",), lambda t: transfers.best_transfers(
        t["transfer_impact"])),
    "worst_transfers": Output(("transfer_impact",), lambda t: transfers.worst_transfers(
        t["transfer_impact"])),
    # Worst starter against best substitute per team, gameweek and position:
    # kept so that new lineups or scores re-score only their gameweeks.
    "bench_gaps_state": Output(
        ("load_lineups", "load_player_points", "load_players"),
        lambda t: _scored_gaps(t["load_lineups"], t["load_player_points"], t["load_players"]),
        gw_inputs=(("load_lineups", 0), ("load_player_points", 0)), full_inputs=("load_players",),
        partial=lambda t, g: (_scored_gaps(t["load_lineups"].where(_in("gw", g)),
                                           t["load_player_points"].where(_in("gw", g)),
                                           t["load_players"]), ~_in("gw", g))),
    "bench_loss_by_position": Output(("bench_gaps_state", "load_league_entries"),
                                     lambda t: lineups.bench_loss_by_position(
                                         t["bench_gaps_state"], t["load_league_entries"],
                                         ordered=False)),
    "bench_loss_total": Output(("bench_loss_by_position",), lambda t: lineups.bench_loss_total(
        t["bench_loss_by_position"], ordered=False)),
}

# Build order: every output after the tables it reads.
BUILD_ORDER = tuple(n for n in OUTPUTS if n not in STATE_TABLES and n != "bench_loss_by_position"
                    and n != "bench_loss_total") + ("bench_gaps_state", "bench_loss_by_position",
                                                    "bench_loss_total")


def _same_names(old: DataFrame, new: DataFrame) -> bool:
    """Whether two versions of the team dimension list the same teams under
    the same names."""
    cols = ["league_id", "team_id", "team_name", "first_name", "last_name", "short_name"]
    old, new = old.select(*cols), new.select(*cols)
    return old.exceptAll(new).isEmpty() and new.exceptAll(old).isEmpty()


def _touched(spec: Output, tt: dict[str, list[int] | None]) -> tuple[bool, list[int] | None]:
    """Whether an output's inputs changed, and if only in some gameweeks,
    which of the output's gameweeks (None: rebuild it whole)."""
    if not any(r in tt for r in spec.reads):
        return False, None
    if spec.partial is None or any(r in tt for r in spec.full_inputs):
        return True, None
    gws: set[int] = set()
    for name, shift in spec.gw_inputs:
        if name in tt:
            if tt[name] is None:
                return True, None
            gws |= {g + shift for g in tt[name]}
    others = [r for r in spec.reads if r in tt and r not in dict(spec.gw_inputs)]
    if others:
        return True, None
    return True, sorted(gws)


# --- the job ---------------------------------------------------------------

class Refresh:
    """One output folder and the runs that fill it."""

    def __init__(self, spark: SparkSession, out: str):
        self.spark = spark
        self.out = out.rstrip("/")
        self.store = TableStore(spark, f"{self.out}/tables")

    # ledger ------------------------------------------------------------
    def _run_dir(self, run_id: str) -> str:
        return f"{self.out}/runs/{run_id}"

    def _done(self, run_id: str) -> dict[str, dict]:
        done = {}
        folder = f"{self._run_dir(run_id)}/done"
        for name in list_names(self.spark, folder):
            if name.endswith(".json"):
                done[name[:-5]] = json.loads(read_text(self.spark, f"{folder}/{name}"))
        return done

    def _record(self, run_id: str, output: str, entry: dict) -> None:
        write_text(self.spark, f"{self._run_dir(run_id)}/done/{output}.json", json.dumps(entry))

    def unfinished_run(self) -> str | None:
        """The newest run, if it did not finish. Runs stopped before a later
        one completed are left alone: they would bring old tables back."""
        newest = max(list_names(self.spark, f"{self.out}/runs"), default=None)
        if newest is None or path_exists(self.spark, f"{self._run_dir(newest)}/complete"):
            return None
        return newest

    def _states(self) -> list[str]:
        return sorted(n for n in list_names(self.spark, f"{self.out}/state")
                      if n.startswith("files-") and n.endswith(".json"))

    def consumed(self) -> Consumed:
        """What the last completed run left (nothing before any)."""
        states = self._states()
        if not states:
            return Consumed({}, False)
        return Consumed(**json.loads(read_text(self.spark, f"{self.out}/state/{states[-1]}")))

    def _save_consumed(self, consumed: Consumed) -> None:
        states = self._states()
        n = int(states[-1][len("files-"):-len(".json")]) + 1 if states else 1
        write_text(self.spark, f"{self.out}/state/files-{n:09d}.json",
                   json.dumps(asdict(consumed)))

    # run ---------------------------------------------------------------
    def run(self, root: str, *, run_id: str | None = None, upto: str | None = None,
            incremental: bool = False, league_id: int | None = None) -> DataFrame:
        """Refreshes the outputs from the landed tables under ``root``.

        ``run_id`` continues a stopped run; ``upto`` reads only rows with
        ``fetched_at <= upto``, and counts no file as consumed;
        ``incremental`` merges only files landed since the last completed run
        into the current state instead of rebuilding it;
        ``league_id`` restricts every league-keyed output to one league,
        keeping other leagues' rows of existing tables.
        Returns the manifest: one row per output and its row count in this run.
        """
        spark = self.spark
        if run_id is None:
            runs = list_names(spark, f"{self.out}/runs")  # ids sort by start
            run_id = f"{len(runs) + 1:09d}-{uuid.uuid4().hex[:8]}"
            write_text(spark, f"{self._run_dir(run_id)}/started",
                       json.dumps({"root": root, "upto": upto, "incremental": incremental,
                                   "league_id": league_id}))
            write_text(spark, f"{self._run_dir(run_id)}/files.json", json.dumps(
                {t: landed_files(spark, root, t) for t in TIMED_TABLES}))
        done = self._done(run_id)
        last = self.consumed()
        raw = self._landed(root, upto, last.files if incremental else {}, league_id)
        tables: dict[str, DataFrame] = {"player_pool": raw["player_pool"]}
        # Changed inputs and outputs of this run: name -> the gameweeks that
        # changed, or None when it changed as a whole. A resumed run cannot
        # tell what its finished steps changed, so they count as whole.
        tt: dict[str, list[int] | None] = {"player_pool": None}
        tt.update({n: None for n in done})
        manifest: dict[str, int] = {}

        def finish(name: str, df: DataFrame | None, csv: bool = False) -> None:
            entry = done.get(name)
            if entry is None:
                if df is None:
                    version = self.store.current_version(name)
                else:
                    if (league_id is not None and "league_id" in df.columns
                            and self.store.exists(name)):
                        others = self.store.read(name).where(
                            ~F.col("league_id").eqNullSafe(F.lit(league_id)))
                        df = others.unionByName(df)
                    version = self.store.write(name, df)
                if csv and df is not None:
                    write_csv(self.store.read(name, version), f"{self.out}/csv/{name}")
                entry = {"version": version,
                         "row_count": self._rows_of_run(name, version, league_id)}
                self._record(run_id, name, entry)
                done[name] = entry
            stored = self.store.read(name, entry["version"])
            if league_id is not None and "league_id" in stored.columns:
                stored = stored.where(F.col("league_id") == league_id)
            tables[name] = stored
            if name in OUTPUTS:
                manifest[name] = entry["row_count"]

        # 1. state tables: merge the landed rows into the current state.
        for state in STATE_TABLES.values():
            if state.name in done:
                finish(state.name, None)
                continue
            new_rows = state.candidates(raw[state.source])
            if league_id is not None and "league_id" in new_rows.columns:
                new_rows = new_rows.where(F.col("league_id") == league_id)
            current = None
            if incremental and self.store.exists(state.name):
                if new_rows.isEmpty():
                    finish(state.name, None)
                    continue
                current = self.store.read(state.name)
                tt[state.name] = self._touched_gameweeks(state.name, current, new_rows)
            else:
                tt[state.name] = None
            finish(state.name, merge_rows(current, new_rows, state))
            if (state.name == "load_league_entries" and current is not None
                    and not last.leagues_differ
                    and _same_names(current, tables[state.name])):
                # Only fetch times moved: no report sees a difference.
                del tt[state.name]

        # Landed rows whose keys do not parse, kept once each with the table
        # and the reason, so that bad input stays visible.
        if QUARANTINE not in done:
            set_aside = loads.rejected(raw)
            if (incremental or league_id is not None) and self.store.exists(QUARANTINE):
                set_aside = self.store.read(QUARANTINE).unionByName(set_aside)
            finish(QUARANTINE, set_aside.distinct())

        # 2. outputs built from written tables, in dependency order.
        for name in BUILD_ORDER:
            if name in done:
                finish(name, None)
                continue
            spec = BUILDERS[name]
            exists = self.store.exists(name)
            changed, gws = _touched(spec, tt)
            if incremental and exists and not changed:
                finish(name, None)
                continue
            if incremental and exists and gws is not None:
                fresh, keep = spec.partial(tables, gws)
                df = self.store.read(name).where(keep).unionByName(fresh)
            else:
                gws = None
                df = spec.build(tables)
            if (name == "load_players" and incremental and exists and not last.leagues_differ
                    and self._same_rows(name, df)):
                finish(name, None)
                continue
            if league_id is not None and "league_id" in df.columns:
                df = df.where(F.col("league_id") == league_id)
            tt[name] = gws
            finish(name, df, csv=name in REPORT_OUTPUTS)

        if all(n in done for n in BUILD_ORDER + (QUARANTINE,)):
            if league_id is not None:
                self._save_consumed(Consumed(last.files, True))
            elif upto is not None:
                self._save_consumed(Consumed(last.files if incremental else {}, False))
            else:
                # Files that landed after a stopped run had started may be in
                # some outputs only; the next run merges them again.
                started = read_text(spark, f"{self._run_dir(run_id)}/files.json")
                self._save_consumed(Consumed(json.loads(started or "{}"), False))
            write_text(spark, f"{self._run_dir(run_id)}/complete", "{}")
        rows = [(n, int(manifest[n])) for n in OUTPUTS if n in manifest]
        return spark.createDataFrame(rows, MANIFEST)

    def _touched_gameweeks(self, name: str, current: DataFrame,
                           new_rows: DataFrame) -> list[int] | None:
        """Gameweeks whose rows a merge of ``new_rows`` can change: those of
        the new rows and, where the gameweek is not part of the key, those
        the replaced rows had. At most one per gameweek of a season."""
        state = STATE_TABLES[name]
        if state.keys is None or "gw" not in new_rows.columns:
            return None
        gws = new_rows.select("gw")
        if "gw" not in state.keys:
            gws = gws.unionByName(current.join(new_rows.select(*state.keys).distinct(),
                                               list(state.keys), "left_semi").select("gw"))
        return sorted(r["gw"] for r in gws.distinct().collect() if r["gw"] is not None)

    def _same_rows(self, name: str, df: DataFrame) -> bool:
        old = self.store.read(name)
        return old.exceptAll(df).isEmpty() and df.exceptAll(old).isEmpty()

    def _rows_of_run(self, name: str, version: int | None, league_id: int | None) -> int | None:
        if version is None:
            return None
        df = self.store.read(name, version)
        if league_id is not None and "league_id" in df.columns:
            df = df.where(F.col("league_id") == league_id)
        return df.count()

    def _landed(self, root: str, upto: str | None, consumed: dict[str, dict[str, str]],
                league_id: int | None) -> dict[str, DataFrame]:
        raw = {t: read_landed(self.spark, root, t, consumed.get(t)) for t in schemas.RAW_TABLES}
        if upto is not None:
            for t in TIMED_TABLES:
                raw[t] = raw[t].where(F.col("fetched_at") <= F.lit(upto).cast("timestamp"))
        if league_id is not None:
            raw["leagues"] = raw["leagues"].where(F.col("id") == league_id)
            raw["league_entries"] = raw["league_entries"].where(F.col("league_id") == league_id)
            raw["swap_requests"] = raw["swap_requests"].where(F.col("league_id") == league_id)
            # The league is only in the path; the substring test reaches the
            # Parquet reader, the exact parse is applied after it.
            raw["lineup_docs"] = raw["lineup_docs"].where(
                F.col("source_file").contains(f"league_{league_id}/"))
        return raw


def _out(spark: SparkSession, out: str | None) -> str:
    return out if out is not None else shared_work_dir(spark, "refresh")


def refresh_reports(spark: SparkSession, root: str, out: str | None = None,
                    upto: str | None = None) -> DataFrame:
    """Rebuilds every canonical table and report from the snapshot under
    ``root`` into ``out``; a rerun replaces every output."""
    return Refresh(spark, _out(spark, out)).run(root, upto=upto)


def resume_refresh(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Completes the newest stopped refresh in ``out`` (outputs already in its
    ledger are not redone), or runs a new one when none was stopped."""
    job = Refresh(spark, out)
    run_id = job.unfinished_run()
    started = read_text(spark, f"{job._run_dir(run_id)}/started") if run_id else None
    opts = json.loads(started) if started else {}
    return job.run(root, run_id=run_id, upto=opts.get("upto"),
                   incremental=bool(opts.get("incremental")), league_id=opts.get("league_id"))


def refresh_one_league(spark: SparkSession, root: str, league_id: int,
                       out: str | None = None) -> DataFrame:
    """Refreshes the outputs of one league: league-keyed outputs get exactly
    that league's rows of a full refresh, other leagues' rows already in
    ``out`` stay; outputs without a league are refreshed whole."""
    return Refresh(spark, _out(spark, out)).run(root, league_id=league_id)


def incremental_refresh(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Merges the rows landed since the last refresh into the state tables of
    ``out`` and rebuilds only the outputs whose inputs changed."""
    return Refresh(spark, out).run(root, incremental=True)
