"""Words of whole text columns, as byte positions and 64-bit names.

A word is a run of bytes other than blank, tab, line feed, vertical tab, form
feed and carriage return. Texts are handled as slices of Arrow batches with a
bounded number of bytes, so memory stays bounded however long a batch is; a
text is never cut. A name is a 64-bit hash of the word's bytes that is the same
in every task, so names can be compared across a cluster without a dictionary.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: Bytes of text that one slice holds, unless a single text is longer.
SLICE_BYTES = 4 << 20
#: Bytes that Spark hands to Python at once where memory is short.
BATCH_BYTES = 4 << 20
#: Bits of a table of places.
TABLE_BITS = 1 << 27

IS_WORD_BYTE = np.ones(256, bool)
IS_WORD_BYTE[[0x20, *range(0x09, 0x0E)]] = False
LOWER_ASCII = np.arange(256, dtype=np.uint8)
LOWER_ASCII[ord("A"):ord("Z") + 1] += 32

_LOW_BYTES = np.array([(1 << 8 * n) - 1 for n in range(8)] + [2**64 - 1], np.uint64)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spreads every bit of 64-bit values over all bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15)
    return x ^ (x >> np.uint64(32))


def joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The name of ``left`` followed by ``right``."""
    return mixed(left * np.uint64(0xC2B2AE3D27D4EB4F) + right)


def range_names(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A name for each byte range, read eight bytes at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eight = np.ndarray((len(data) + 1,), "<u8", padded, strides=(1,))
    length = end - start
    names = length.astype(np.uint64)
    names = joined(names, eight[start] & _LOW_BYTES[np.minimum(length, 8)])
    rest, offset = np.flatnonzero(length > 8), 8
    while len(rest):
        left = length[rest] - offset
        names[rest] = joined(names[rest], eight[start[rest] + offset] & _LOW_BYTES[np.minimum(left, 8)])
        rest, offset = rest[left > 8], offset + 8
    return names


@dataclass(frozen=True)
class Words:
    """The words of some texts: ``start`` and ``end`` are byte positions in
    ``data``, ``row`` the text of each word, and ``edges`` the byte positions
    at which the texts begin, with the end of the last."""

    data: np.ndarray
    edges: np.ndarray
    start: np.ndarray
    end: np.ndarray
    row: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.edges) - 1

    def counts(self) -> np.ndarray:
        return np.bincount(self.row, minlength=self.rows)

    def names(self) -> np.ndarray:
        return range_names(self.data, self.start, self.end)

    def only(self, kept: np.ndarray) -> Words:
        """The words of the texts for which ``kept`` is true; rows keep their numbers."""
        those = kept[self.row]
        return replace(self, start=self.start[those], end=self.end[those], row=self.row[those])


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column and the edges of its texts; null is empty."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    if len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    edges = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    if data is None or edges[0] == edges[-1]:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[edges[0]:edges[-1]], edges - edges[0]


def words_of(column: pa.Array, lower: bool = False, is_word_byte: np.ndarray = IS_WORD_BYTE) -> Words:
    """The words of every text of a column; ``lower`` folds A-Z only, and the
    table ``is_word_byte`` says of every byte whether it belongs to a word."""
    data, edges = text_bytes(column)
    if lower:
        data = LOWER_ASCII[data]
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = is_word_byte[data]
    cut = np.zeros(len(data) + 1, bool)
    cut[edges] = True
    start = np.flatnonzero(inside[1:] & (~inside[:-1] | cut))
    end = np.flatnonzero(inside[:-1] & (~inside[1:] | cut))
    row = np.repeat(np.arange(len(edges) - 1), np.diff(np.searchsorted(start, edges)))
    return Words(data, edges, start, end, row)


def windows(names: np.ndarray, row: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """A name for each window of ``size`` consecutive words within one text,
    and the number of its first word."""
    if len(names) < size:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    whole, width, part = None, 0, names
    step = 1
    while step <= size:  # windows of 1, 2, 4 ... words are joined to the size wanted
        if size & step:
            whole = part if whole is None else joined(whole[:len(names) - width - step + 1], part[width:])
            width += step
        step *= 2
        if step <= size:
            part = joined(part[:len(part) - step // 2], part[step // 2:])
    first = np.flatnonzero(row[:len(names) - size + 1] == row[size - 1:])
    return whole[first], first


def slices(batches: Iterator[pa.RecordBatch], text: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cuts batches so that a slice has about ``limit`` bytes of text at most."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
        total = np.cumsum(sizes, dtype=np.int64)
        at = 0
        while at < len(batch):
            before = total[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(total, before + limit, "right")))
            yield batch.slice(at, to - at)
            at = to


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Jobs run within this context pass rows to Python in batches of about
    ``BATCH_BYTES``. A batch is held by Spark and by Python at the same time, and
    long texts would make it many times as large."""
    name = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, str(BATCH_BYTES))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def bit_table(places: DataFrame) -> np.ndarray:
    """A table in which the bit at every place, a column of numbers, is set. It
    has the same size for any number of rows, so some rows share a place."""
    places = places.toDF("place").select(F.pmod("place", F.lit(TABLE_BITS)).alias("place"))
    cells = places.select(F.expr("place div 32").alias("cell"), F.expr("shiftleft(1L, cast(place % 32 as int))").alias("bit"))
    rows = cells.groupBy("cell").agg(F.bit_or("bit").alias("bits")).toArrow()
    table = np.zeros(TABLE_BITS // 32, np.uint32)
    table[rows.column("cell").to_numpy()] = rows.column("bits").to_numpy().astype(np.uint32)
    return table


def is_marked(table: np.ndarray, place: np.ndarray) -> np.ndarray:
    return (table[place >> 5] >> (place & 31).astype(np.uint32)) & 1 > 0


def at_places(rows: DataFrame, place: Column, table: Broadcast, marked: bool = True) -> DataFrame:
    """The rows whose place is marked in a broadcast table, or all others. Taken
    before a join, this spares the shuffle of texts that have no partner."""
    names = rows.columns

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hit = is_marked(table.value, batch.column("_place").to_numpy())
            yield batch.filter(pa.array(hit == marked)).select(names)

    return rows.withColumn("_place", F.pmod(place, F.lit(TABLE_BITS))).mapInArrow(pick, rows.schema)


def schema_with(docs: DataFrame, added: str) -> StructType:
    """The schema of ``docs`` with more fields, given as ``name type, ...``."""
    return StructType([*docs.schema.fields, *StructType.fromDDL(added).fields])
