"""Removes passages that an earlier document holds already.

Equal passages are found by recompression. Words are symbols; in each round,
every pair of neighbours whose names fall on different sides becomes one symbol.
A run of equal symbols never merges within itself, so it looks the same wherever
a passage cuts it, and is named once. What merges depends on the names alone, so
two equal passages come out as equal symbols but for a few words at their ends. A name is a hash of what it stands for: all tasks agree on the
names without a dictionary. Only around symbols that several documents share are
all windows of the wanted length compared, which decides what is a repeat.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leaguelens.llm.text import TABLE_BITS, Words, at_places, bit_table, is_marked, joined, mixed, schema_with, slices, windows, words_of
from leaguelens.sources.store import materialize

#: Rounds in which pairs merge. After three, a symbol has 8 words at most, and
#: equal passages of 50 words agree on all but 7 words at each end: on 36 words,
#: and so on five whole symbols or more.
ROUNDS = 3
#: The parts of a name that each set a bit in the table of shared symbols. A
#: symbol whose bits others have set only costs time.
PARTS = (0, 18, 36)


def symbols(names: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Names for some groups of three neighbouring symbols, with their first
    words and the words behind them. Of any three such groups that follow each
    other, the one of smallest name is among them."""
    start = np.arange(len(names))
    for step in range(ROUNDS):
        side = (mixed(names + np.uint64(step + 1)) & np.uint64(1)).astype(bool)
        merge = np.flatnonzero(~side[:-1] & side[1:] & (row[start[:-1]] == row[start[1:]]))
        names = names.copy()
        names[merge] = joined(names[merge], names[merge + 1])
        left = np.ones(len(names), bool)
        left[merge + 1] = False
        names, start = names[left], start[left]
    end = np.append(start[1:], len(row))[:len(start)]
    names, first = windows(names, row[start], 3)
    start, end = start[first], end[first + 2]
    chosen = np.zeros(len(names), bool)
    if len(names) >= 3:
        inside = np.flatnonzero(row[start[:-2]] == row[start[2:]])
        chosen[inside + np.stack([names[:-2], names[1:-1], names[2:]])[:, inside].argmin(0)] = True
    return names[chosen], start[chosen], end[chosen]


def _shared_symbols(docs: DataFrame, size: int) -> np.ndarray:
    """A Bloom filter of the names of symbols in several documents, of the same
    size for any number of documents."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words = words_of(batch.column("text"))
            words = words.only(words.counts() >= size)
            names, start, _ = symbols(words.names(), words.row)
            ids = batch.column("id").to_numpy()[words.row[start]]
            order = np.lexsort((ids, names))
            names, ids = names[order], ids[order]
            first = np.flatnonzero(np.append(True, names[1:] != names[:-1])[:len(names)])
            last = np.append(first[1:], len(names)) - 1
            yield pa.RecordBatch.from_arrays([pa.array(names[first].view(np.int64)), pa.array(ids[first]), pa.array(ids[last[:len(first)]])], ["name", "low", "high"])

    found = docs.select("id", "text").mapInArrow(find, "name long, low long, high long")
    shared = found.groupBy("name").agg(F.min("low").alias("low"), F.max("high").alias("high")).where("low < high")
    place = F.explode(F.array(*(F.shiftright("name", part) for part in PARTS)))
    return bit_table(shared.select(place))


def _near(start: np.ndarray, end: np.ndarray, size: int, words: int) -> np.ndarray:
    """Marks the first words of all windows that hold one of the ranges."""
    change = np.zeros(words + 1, np.int64)
    np.add.at(change, np.maximum(end - size, 0), 1)
    np.add.at(change, start + 1, -1)
    return np.cumsum(change[:-1]) > 0


def _runs(row: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Windows of one document that start at consecutive words, as ranges."""
    first = np.flatnonzero(np.append(True, (np.diff(at) != 1) | (np.diff(row) != 0))[:len(at)])
    last = np.append(first[1:], len(at))[:len(first)] - 1
    return row[first], at[first], at[last]


def _kept(words: Words, covered: np.ndarray) -> pa.Array:
    """The texts without the covered words; each goes with the white space before it."""
    gone = np.flatnonzero(covered)
    same = (gone > 0) & (words.row[gone - 1] == words.row[gone])
    change = np.zeros(len(words.data) + 1, np.int64)
    np.add.at(change, np.where(same, words.end[gone - 1], words.start[gone]), 1)
    np.add.at(change, words.end[gone], -1)
    left = np.cumsum(change[:-1]) == 0
    ends = np.concatenate([[0], np.cumsum(left)])[words.edges]
    return pa.LargeStringArray.from_buffers(len(ends) - 1, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(words.data[left])).cast(pa.string())


def remove_repeats(docs: DataFrame, size: int = 50, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Takes out of every text the words in a window of ``size`` words that a
    document of smaller ``doc_id`` holds too, and adds ``n_words`` and
    ``n_removed``. Windows are compared as the texts came in.

    A null id counts as larger than all others. A null text stays null and has
    no words; texts of fewer than ``size`` words stay as they are. Existing
    columns with the names of new ones are replaced.
    """
    spark = docs.sparkSession
    docs = docs.drop("n_words", "n_removed")
    own_id = F.coalesce(F.col(doc_id).cast("long"), F.lit(2**63 - 1))
    form = F.pmod(F.xxhash64(text), F.lit(1 << 20)).cast("int")  # parts rows of equal id and other text
    keyed = docs.select(own_id.alias("id"), form.alias("form"), F.col(text).alias("text"))
    shared = spark.sparkContext.broadcast(_shared_symbols(keyed, size))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Windows near shared symbols. If a slice holds a window several times,
        all but that of the smallest id are repeats for certain."""
        for batch in slices(batches, "text"):
            words = words_of(batch.column("text"))
            words = words.only(words.counts() >= size)
            names = words.names()
            found, start, end = symbols(names, words.row)
            hit = np.ones(len(found), bool)
            for part in PARTS:
                hit &= is_marked(shared.value, (found.view(np.int64) >> part) % TABLE_BITS)
            names, at = windows(names, words.row, size)
            near = _near(start[hit], end[hit], size, len(words.row))[at]
            names, at = names[near], at[near]
            row = words.row[at]
            id_of, form_of = batch.column("id").to_numpy(), batch.column("form").to_numpy()
            ids = id_of[row]
            at = at - np.searchsorted(words.row, row)
            order = np.lexsort((ids, names))
            name, one = names[order], ids[order]
            group = np.flatnonzero(np.append(True, name[1:] != name[:-1])[:len(name)])
            least = np.repeat(one[group], np.diff(np.append(group, len(name))))
            certain = np.zeros(len(names), bool)
            certain[order] = one > least
            known, low, high = _runs(row[certain], at[certain])
            opened = ~certain
            of = np.concatenate([known, row[opened]])
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(len(of)) < len(known)), pa.array(np.concatenate([id_of[known], names[opened].view(np.int64)])), pa.array(id_of[of]),
                 pa.array(form_of[of]), pa.array(np.concatenate([low, at[opened]]).astype(np.int32)), pa.array(np.concatenate([high - low, 0 * at[opened]]).astype(np.int32))],
                ["certain", "window", "id", "form", "low", "more"])

    found = keyed.mapInArrow(compare, "certain boolean, window long, id long, form int, low int, more int")
    # A window comes once from each slice at most, however many documents hold it.
    least = F.min("id").over(Window.partitionBy("certain", "window"))
    covers = found.withColumn("least", least).where("certain or least < id").select("id", "form", "low", "more")
    covers = covers.groupBy("id", "form").agg(F.collect_set(F.struct("low", "more")).alias("_covers"))  # by document
    covers = materialize(spark, covers.toDF("_id", "_form", "_covers"), "covers")

    columns = docs.columns

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text):
            words = words_of(batch.column(text))
            change = np.zeros(len(words.row) + 1, np.int64)
            covers = batch.column("_covers")
            which = np.repeat(np.arange(len(batch)), np.nan_to_num(pc.list_value_length(covers).to_numpy(zero_copy_only=False)).astype(int))
            ranges = covers.flatten()
            begin = np.searchsorted(words.row, np.arange(len(batch)))[which]
            np.add.at(change, begin + ranges.field("low").to_numpy(), 1)
            np.add.at(change, begin + ranges.field("low").to_numpy() + ranges.field("more").to_numpy() + size, -1)
            covered = np.cumsum(change[:-1]) > 0
            kept = _kept(words, covered)
            kept = pc.if_else(batch.column(text).is_null(), pa.scalar(None, pa.string()), kept)
            counts = [pa.array(words.counts(), pa.int64()), pa.array(np.bincount(words.row[covered], minlength=len(batch)), pa.int64())]
            yield pa.RecordBatch.from_arrays([*(kept if c == text else batch.column(c) for c in columns), *counts], [*columns, "n_words", "n_removed"])

    # Only texts that have covers are joined with them.
    place = F.xxhash64("_id", "_form")
    table = spark.sparkContext.broadcast(bit_table(covers.select(place)))
    keyed = docs.withColumn("_id", own_id).withColumn("_form", form)
    covered = at_places(keyed, place, table).join(covers, ["_id", "_form"], "left").select(*columns, "_covers")
    others = at_places(keyed, place, table, marked=False).select(*columns, F.lit(None).cast(covers.schema["_covers"].dataType).alias("_covers"))
    marked = covered.union(others)
    return marked.mapInArrow(cut, schema_with(docs, "n_words long, n_removed long"))


def documents_without_repeats(spark, sf_dir: str) -> DataFrame:
    """Word counts of all documents and a digest of the words that are kept,
    joined by single blanks."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    kept = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[ \t-\r]+", " "))
    return remove_repeats(docs).select("doc_id", "n_words", "n_removed", F.sha2(kept.cast("binary"), 256).alias("kept_sha256"))
