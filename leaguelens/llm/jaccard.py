"""Documents that share most of their word shingles.

A set's shingles have one order for all sets: those that many sets hold come
last. Two sets as alike as asked for must share one of their first shingles, so
only these go into the index lists, and lists that begin with the same set make
a group. A group is first compared by parity sketches, which show for most pairs
that they differ in too many shingles; whole sets travel only where a sketch
leaves a pair open. They are compared by index lists in order of set size, each
read from the first set on that is large enough to match. A set's overlaps with all
others follow from those of the set before it: only the shingles in which the
two differ are looked up. Groups are found, cut into blocks and compared by
Spark; nothing but links that connect new sets leaves a task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leaguelens.llm.graph import components
from leaguelens.llm.text import at_places, bit_table, mixed, slices, small_batches, windows, words_of
from leaguelens.sources.store import materialize

#: Slots that the levels of shingles have at most, and how many a range has.
MOST_SLOTS = 1 << 24
RANGE_SLOTS = 1 << 16
#: Ranges that a task adds up at the same time.
RANGES_TOGETHER = 16
#: Shingles that a task counts together before it passes their counts on.
COUNTED_TOGETHER = 1 << 21
#: Bytes of text that are cut into shingles together.
SHINGLED_BYTES = 1 << 20
#: Sets in a block of a group at most; two blocks are compared in one task.
BLOCK_SETS = 10_000
#: Shingles of a block's sets, where it holds them whole and where it holds sketches.
BLOCK_SHINGLES = 1 << 21
SKETCHED_SHINGLES = 1 << 27


def shingles(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each text, and the text of each, in order of
    text. Fewer words than ``size`` are one shingle."""
    words = words_of(column, lower=True)
    names = words.names()
    found, first = windows(names, words.row, size)
    parts, rows = [found], [words.row[first]]
    count = words.counts()
    for n in range(1, size):
        whole, start = windows(names, words.row, n)
        short = count[words.row[start]] == n
        parts.append(mixed(whole[short] + np.uint64(n)))
        rows.append(words.row[start[short]])
    names, row = np.concatenate(parts), np.concatenate(rows)
    order = np.lexsort((names, row))
    names, row = names[order], row[order]
    new = np.ones(len(names), bool)
    new[1:] = (names[1:] != names[:-1]) | (row[1:] != row[:-1])
    return names[new], row[new]


def _set_names(names: np.ndarray, row: np.ndarray, rows: int) -> tuple[np.ndarray, np.ndarray]:
    """A name for each text's whole set, and its size; equal sets have one name."""
    size = np.bincount(row, minlength=rows)
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed(names), dtype=np.uint64)])
    ends = np.cumsum(size)
    return mixed(total[ends] - total[ends - size] + size.astype(np.uint64)).view(np.int64), size


def shingle_slots(docs: DataFrame) -> int:
    """Slots for the levels of shingles, a power of two: one for each 64 bytes of
    text, within the bounds of a table that every task can hold."""
    text_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return min(max(1 << (text_bytes // 64).bit_length(), RANGE_SLOTS), MOST_SLOTS)


def shingle_levels(docs: DataFrame, size: int, slots: int) -> np.ndarray:
    """A level for each slot: the binary logarithm of how often texts hold its shingles.

    Levels only order the shingles: they decide how long index lists get, never
    which sets match, so shingles may share a slot. Tasks count into slots and
    pass on ranges of them, which are added up as they arrive.
    """
    ranges = slots // RANGE_SLOTS

    def packed(parts: list[np.ndarray]) -> pa.RecordBatch:
        found, n = np.unique(np.concatenate(parts), return_counts=True)
        cut = np.searchsorted(found, np.arange(ranges + 1) * RANGE_SLOTS)
        place, n = (found % RANGE_SLOTS).astype(np.uint16), n.astype(np.uint32)
        cells = [pa.array([v[a:b].tobytes() for a, b in zip(cut[:-1], cut[1:])], pa.binary()) for v in (place, n)]
        return pa.RecordBatch.from_arrays([pa.array(np.arange(ranges, dtype=np.int32)), *cells], ["range", "place", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts: list[np.ndarray] = []
        for batch in slices(batches, "text", SHINGLED_BYTES):
            parts.append((shingles(batch.column("text"), size)[0] % np.uint64(slots)).astype(np.uint32))
            if sum(map(len, parts)) >= COUNTED_TOGETHER:
                yield packed(parts)
                parts = []
        if parts:
            yield packed(parts)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for number, place, n in zip(*[column.to_pylist() for column in batch.columns]):
                total = totals.setdefault(number, np.zeros(RANGE_SLOTS, np.int64))
                total[np.frombuffer(place, np.uint16)] += np.frombuffer(n, np.uint32)
        levels = [np.log2(np.maximum(total, 1)).astype(np.uint8).tobytes() for total in totals.values()]
        yield pa.RecordBatch.from_arrays([pa.array(list(totals), pa.int32()), pa.array(levels, pa.binary())], ["range", "levels"])

    counted = docs.select("text").mapInArrow(count, "range int, place binary, n binary")
    added = counted.repartition(-(-ranges // RANGES_TOGETHER), "range").mapInArrow(add, "range int, levels binary").toArrow()
    levels = np.zeros((ranges, RANGE_SLOTS), np.uint8)
    for number, level in zip(added.column("range").to_pylist(), added.column("levels")):
        levels[number] = np.frombuffer(level.as_buffer(), np.uint8)
    return levels.reshape(-1)


def sketches(names: np.ndarray, size: np.ndarray) -> list[bytes]:
    """For each set a row of bits, a power of two of them and no fewer than it
    has shingles; a shingle flips the bit at its name. The bits in which two
    sets differ are never more than the shingles in which they do."""
    width = 1 << np.maximum(6, np.ceil(np.log2(np.maximum(size, 1))).astype(np.int64))
    ends = np.cumsum(width)
    place = np.repeat(ends - width, size) + (names & np.repeat(width - 1, size).astype(np.uint64)).astype(np.int64)
    flips = np.bincount(place, minlength=int(width.sum())) & 1
    data = np.packbits(flips.astype(np.uint8), bitorder="little").tobytes()
    return [data[(e - w) // 8:e // 8] for e, w in zip(ends.tolist(), width.tolist())]


def _folded(sketch: bytes, width: int) -> np.ndarray:
    """The sketch that the same set has with fewer bits."""
    bits = np.frombuffer(sketch, np.uint64)
    return np.bitwise_xor.reduce(bits.reshape(-1, width // 64), axis=0)


def _unite(component: np.ndarray, k: int, found: np.ndarray) -> None:
    """Joins the components of ``k`` and all it was found to match."""
    joined_ones = np.unique(np.append(component[found], component[k]))
    if len(joined_ones) > 1:
        component[np.isin(component, joined_ones)] = joined_ones[0]


def open_pairs(size: np.ndarray, sketched: list[bytes], least: int) -> np.ndarray:
    """For sets in order of size, the first set that each reaches by pairs whose
    sketches do not rule out a match."""
    component = np.arange(len(size))
    width = np.array([8 * len(s) for s in sketched])
    for bits in np.unique(width).tolist():
        begin, end = np.searchsorted(width, [bits, bits + 1])
        reach = np.searchsorted(size, 100 * size[end - 1] // least, "right")  # larger sets can't match
        table = np.stack([_folded(s, bits) for s in sketched[begin:reach]])
        for k in range(begin + 1, reach):
            first, last = max(begin, np.searchsorted(size, -(-least * size[k] // 100))), min(k, end)
            if first < last:
                differ = np.bitwise_count(table[first - begin:last - begin] ^ table[k - begin]).sum(1, dtype=np.int64)
                _unite(component, k, first + np.flatnonzero(differ * (100 + least) <= (size[first:last] + size[k]) * (100 - least)))
    return component


class IndexLists:
    """For each shingle the sets that hold it, in order of size. A list's place for
    a set is looked up, so that no set before it is read."""

    def __init__(self, of: np.ndarray, owner: np.ndarray, sets: int):
        self.sets = sets
        self.entries = np.sort(of * sets + owner)  # by list, then by set
        self.held = self.entries % sets

    def read(self, which: np.ndarray, first: int, end: int) -> np.ndarray:
        """The sets from ``first`` up to ``end`` in these lists."""
        start, stop = np.searchsorted(self.entries, [which * self.sets + first, which * self.sets + end])
        length = stop - start
        at = np.arange(int(length.sum())) + np.repeat(start - (np.cumsum(length) - length), length)
        return self.held[at]

    def counted(self, which: np.ndarray, first: int, end: int) -> np.ndarray:
        """How many of these lists hold each set from ``first`` up to ``end``."""
        return np.bincount(self.read(which, first, end) - first, minlength=end - first)


def overlaps(sets: list[np.ndarray], least: int) -> tuple[np.ndarray, np.ndarray]:
    """Links between sets whose shared part is ``least`` percent of their union
    or more, in which a set links with the first of those that it reaches."""
    order = np.array(sorted(range(len(sets)), key=lambda k: len(sets[k])))
    size = np.array([len(sets[k]) for k in order])
    names = np.concatenate([sets[k] for k in order])
    owner = np.repeat(np.arange(len(order)), size)
    _, of, length = np.unique(names, return_inverse=True, return_counts=True)
    lists = IndexLists(of, owner, len(order))
    ends = np.cumsum(size)
    own = [np.sort(of[e - n:e][length[of[e - n:e]] > 1]) for n, e in zip(size, ends)]

    component = np.arange(len(order))
    shared, before, known = np.zeros(len(order), np.int64), np.zeros(0, np.int64), 0
    # Sets that begin alike follow each other, so that answers carry over.
    for k in sorted(range(len(order)), key=lambda k: own[k][:2].tolist()):
        first = int(np.searchsorted(size, -(-least * size[k] // 100)))  # smaller sets can't match
        gone, come = np.setdiff1d(before, own[k], True), np.setdiff1d(own[k], before, True)
        if len(gone) + len(come) < len(own[k]):
            known = max(first, known)  # the set before was compared from there on
            shared[known:] += lists.counted(come, known, len(order)) - lists.counted(gone, known, len(order))
            if first < known:
                shared[first:known] = lists.counted(own[k], first, known)
        else:
            shared[first:] = lists.counted(own[k], first, len(order))
        before, known = own[k], first
        both = shared[first:k]
        _unite(component, k, first + np.flatnonzero(100 * both >= least * (size[first:k] + size[k] - both)))
    linked = np.flatnonzero(component != np.arange(len(order)))
    return order[linked], order[component[linked]]


def _paired_blocks(groups: DataFrame, shingles_each: int) -> DataFrame:
    """Cuts groups (``hub``, ``set``, ``n_shingles``) into blocks and names for
    each set the pairs of blocks, ``low`` and ``high``, that it is compared in."""
    needed = F.greatest(F.count("*") / BLOCK_SETS, F.sum("n_shingles") / shingles_each)
    blocks = groups.groupBy("hub").agg(F.count("*").alias("sets"), F.ceil(needed).cast("int").alias("blocks")).where("sets > 1")
    return (groups.join(blocks, "hub").withColumn("block", F.pmod(F.xxhash64("set"), F.col("blocks")).cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .select("set", "hub", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")))


def text_name(text: str = "text") -> F.Column:
    """A number that tells texts with the same id apart."""
    return F.xxhash64(text)


def similar_documents(docs: DataFrame, size: int = 5, least: int = 80, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Columns ``doc_id``, ``n_shingles`` and ``component_id`` for every row.

    Documents link when the shingles of ``size`` words that both have are
    ``least`` percent of those that either has, or more; a component's id is the
    smallest doc_id that links reach. Fewer words than ``size`` are one shingle.
    A null or wordless text has no shingles and links with nothing, nor does a
    document without an id. Rows that repeat are linked with each other.
    """
    return _components(docs, size, least, doc_id, text).select("doc_id", "n_shingles", "component_id")


def first_of_similar(docs: DataFrame, size: int = 5, least: int = 80) -> DataFrame:
    """The ``doc_id`` and ``text_name`` of one document for each component: the
    smallest id, and of several texts with that id the one of smallest name. A
    text that links with nothing is one of its own."""
    rows = _components(docs, size, least, "doc_id", "text").where("doc_id is not null")
    alone = [F.when(F.col("component").isNull(), F.col(c)).alias(f"_{c}") for c in ("doc_id", "text_name")]
    return rows.groupBy("component", *alone).agg(F.min(F.struct("doc_id", "text_name")).alias("first")).select("first.*")


def _components(docs: DataFrame, size: int, least: int, doc_id: str, text: str) -> DataFrame:
    """What ``similar_documents`` returns, with the name of each row's text and of
    its component; ids may repeat with other texts, these names don't. All work on
    texts is done before this returns."""
    with small_batches(docs.sparkSession):
        return _linked(docs, size, least, doc_id, text)


def _linked(docs: DataFrame, size: int, least: int, doc_id: str, text: str) -> DataFrame:
    spark = docs.sparkSession
    docs = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"), text_name(text).alias("text_name"))
    slots = shingle_slots(docs)
    levels = spark.sparkContext.broadcast(shingle_levels(docs, size, slots))

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """For each text its set, and the first shingles of the set."""
        for batch in slices(batches, "text", SHINGLED_BYTES):
            names, row = shingles(batch.column("text"), size)
            sets, count = _set_names(names, row, len(batch))
            level = levels.value[(names % np.uint64(slots)).astype(np.int64)]
            order = np.lexsort((names, level, row))
            ends = np.cumsum(count)
            place = np.arange(len(names)) - np.repeat(ends - count, count)
            first = place < (count + (-least * count // 100) + 1)[row]
            lists = np.split(names[order][first].view(np.int64), np.cumsum(np.bincount(row[first], minlength=len(batch)))[:-1])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_name"), pa.array(sets), pa.array(count), pa.array(lists, pa.list_(pa.int64())), pa.array(sketches(names, count), pa.binary())],
                ["doc_id", "text_name", "set", "n_shingles", "first", "sketch"])

    indexed = materialize(spark, docs.mapInArrow(index, "doc_id long, text_name long, set long, n_shingles long, first array<long>, sketch binary"), "shingle-index")
    sets = indexed.where("n_shingles > 0 and doc_id is not null")
    lists = sets.select("set", F.explode("first").alias("name"))
    shared = lists.groupBy("name").agg(F.min("set").alias("hub"), F.max("set").alias("last")).where("hub < last").select("name", "hub")
    # Lists whose smallest set is the same are one group.
    groups = lists.join(shared, "name").select("set", "hub").distinct()
    distinct_sets = sets.groupBy("set").agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"), F.first("sketch").alias("sketch"))
    distinct_sets = materialize(spark, distinct_sets, "shingle-sets")
    sizes = distinct_sets.select("set", "n_shingles")
    groups = materialize(spark, groups.join(sizes, "set"), "shingle-groups")

    def sift(table: pa.Table) -> pa.Table:
        """Sets with open pairs, under the first set that they reach by them."""
        table = table.sort_by([("n_shingles", "ascending"), ("set", "ascending")])
        first = open_pairs(table.column("n_shingles").to_numpy(), table.column("sketch").to_pylist(), least)
        ids = table.column("set").to_numpy()
        several = np.bincount(first, minlength=len(first))[first] > 1
        return pa.table([pa.array(ids[several]), pa.array(ids[first[several]])], ["set", "hub"])

    sketched = _paired_blocks(groups, SKETCHED_SHINGLES).join(distinct_sets.select("set", "n_shingles", "sketch"), "set")
    opened = sketched.groupBy("hub", "low", "high").applyInArrow(sift, "set long, hub long").distinct()
    opened = materialize(spark, opened.join(sizes, "set"), "shingle-candidates")
    tasks = _paired_blocks(opened, BLOCK_SHINGLES).groupBy("set").agg(F.collect_list(F.struct("hub", "low", "high")).alias("tasks"))
    chosen = materialize(spark, distinct_sets.select("set", "doc_id").join(tasks, "set"), "shingle-members")

    def load(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", SHINGLED_BYTES):
            names, row = shingles(batch.column("text"), size)
            found, count = _set_names(names, row, len(batch))
            ends = np.cumsum(count)
            data = names.tobytes()
            same = found == batch.column("set").to_numpy()  # ids may repeat with other texts
            values = [data[8 * (e - n):8 * e] for e, n in zip(ends.tolist(), count.tolist())]
            yield pa.RecordBatch.from_arrays([batch.column("tasks"), batch.column("set"), pa.array(values, pa.binary())],
                                             ["tasks", "set", "names"]).filter(pa.array(same))

    # Most texts have no open pair, so they are left out before the join shuffles them.
    place = F.xxhash64("doc_id")
    texts = at_places(docs.drop("text_name"), place, spark.sparkContext.broadcast(bit_table(chosen.select(place))))
    # The join shuffles, so that no stage runs two Python workers for each core.
    members = texts.join(chosen.hint("merge"), "doc_id").mapInArrow(load, "tasks array<struct<hub: long, low: int, high: int>>, set long, names binary")
    members = members.select("set", "names", F.inline("tasks"))

    def compare(table: pa.Table) -> pa.Table:
        ids = table.column("set").to_numpy()
        ids, first = np.unique(ids, return_index=True)
        names = table.column("names").take(pa.array(first)).to_pylist()
        a, b = overlaps([np.frombuffer(n, np.uint64) for n in names], least)
        return pa.table([pa.array(ids[a]), pa.array(ids[b])], ["a", "b"])

    links = members.groupBy("hub", "low", "high").applyInArrow(compare, "a long, b long")
    united = components(links)
    ids = distinct_sets.select("set", "doc_id").join(united, F.col("set") == F.col("node"), "left")
    ids = materialize(spark, ids.select("set", "doc_id", F.coalesce("component", "set").alias("component")), "shingle-components")
    smallest = ids.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    ids = ids.join(smallest, "component").select(F.col("set").alias("_set"), "component", "component_id")
    own = F.when((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull(), F.col("set"))
    return (indexed.select("doc_id", "text_name", "n_shingles", own.alias("set")).join(ids, F.col("set") == F.col("_set"), "left")
            .select("doc_id", "text_name", "n_shingles", "component", F.coalesce("component_id", "doc_id").alias("component_id")))


def near_duplicate_documents(spark, sf_dir: str) -> DataFrame:
    """Components of all documents that share 90 percent of their three-word shingles."""
    return similar_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"), 3, 90)
