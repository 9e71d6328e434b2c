"""Merging batches of landed rows into the canonical tables.

A ``MergeTarget`` is one canonical table in a ``TableStore``. Each call to
``merge`` folds one batch of landed rows into it: a new key is inserted, a
key's row is replaced by a later landed version, and an older or equal one
changes nothing (the table's own tie rule decides between equal times, as the
full load does). Rows whose keys do not parse go to the table's quarantine,
which keeps each set-aside row once. Batches may come in any size and order
and may be repeated; after all of them the table equals the full load of all
rows.

Each merge writes a new committed version of the table, so a merge that dies
part-way leaves the previous version current and can simply be run again. Where
the gameweek is part of the key, only the gameweeks that a batch touches are read
and written; the files of the others stay in place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leaguelens.sources import loads
from leaguelens.sources.state import MERGED_TABLES, SWAP_COLUMNS, merge_rows
from leaguelens.sources.store import TableStore

# Public columns of the state tables that keep more than they show.
_PUBLIC = {"swap_state": SWAP_COLUMNS}


class MergeTarget:
    """One canonical state table and its quarantine in a table store."""

    def __init__(self, spark: SparkSession, store_root: str, state_name: str):
        self.spark = spark
        self.state = MERGED_TABLES[state_name]
        self.store = TableStore(spark, store_root)
        self.quarantine_name = f"quarantine_{self.state.source}"

    def merge(self, batch: DataFrame) -> int | None:
        """Merges one batch of landed rows; returns the version written (the
        current one when the batch is empty)."""
        if batch.isEmpty():
            return self.store.current_version(self.state.name)
        set_aside = loads.rejected_of(self.state.source, batch)
        if set_aside is not None and not set_aside.isEmpty():
            current = (self.store.read(self.quarantine_name)
                       if self.store.exists(self.quarantine_name) else None)
            both = set_aside if current is None else current.unionByName(set_aside)
            self.store.write(self.quarantine_name, both.distinct())
        exists, fresh = self.store.exists(self.state.name), self.state.candidates(batch)
        if "gw" not in (self.state.keys or ()):
            current = self.store.read(self.state.name) if exists else None
            return self.store.write(self.state.name, merge_rows(current, fresh, self.state))
        touched = [r.gw for r in fresh.select("gw").distinct().collect()]  # a season at most
        current = self.store.read_gameweeks(self.state.name, touched) if exists else None
        return self.store.write_gameweeks(self.state.name, merge_rows(current, fresh, self.state), touched)

    def state_table(self) -> DataFrame:
        """The merged state, with every column it keeps."""
        return self.store.read(self.state.name)

    def read_columns(self) -> tuple[str, ...] | None:
        return _PUBLIC.get(self.state.name)

    def read(self) -> DataFrame:
        """The canonical table: the merged state with its public columns."""
        df = self.state_table()
        cols = self.read_columns()
        return df.select(*cols) if cols else df

    def quarantine(self) -> DataFrame | None:
        if not self.store.exists(self.quarantine_name):
            return None
        return self.store.read(self.quarantine_name)
