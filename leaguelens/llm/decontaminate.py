"""Passages of test items in training texts.

The items make a generalised suffix automaton: its states are the word sequences
that occur in them, and a text read word by word is always in the state of the
longest sequence that ends there. Where that sequence is as long as a window, the
text repeats a window of some items. The automaton is small and the texts are
many, so each task reads its texts against a copy; items that are too many for
one automaton make several, which the texts meet one after another.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leaguelens.llm.text import Words, schema_with, slices, words_of
from leaguelens.sources.store import materialize

#: Consecutive words of an item that a text must repeat.
WINDOW = 10
#: Bytes of item texts that make one automaton.
ITEM_BYTES = 4 << 20
#: What the compared words consist of: letters, digits and all that isn't ASCII.
IS_ITEM_BYTE = np.zeros(256, bool)
IS_ITEM_BYTE[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True


def suffix_automaton(texts: list[list[int]]) -> tuple[list[dict[int, int]], list[int], list[int]]:
    """Leads, suffix links and lengths of the states for some word sequences."""
    leads: list[dict[int, int]] = [{}]
    link, length = [-1], [0]

    def add(after: dict[int, int], to: int, size: int) -> int:
        leads.append(after)
        link.append(to)
        length.append(size)
        return len(leads) - 1

    def suffix_for(p: int, word: int) -> int:
        """The state for the longest suffix that ``word`` ends, split off where
        its state holds longer sequences too."""
        q = leads[p][word]
        if length[q] == length[p] + 1:
            return q
        split = add(dict(leads[q]), link[q], length[p] + 1)
        link[q] = split
        while p >= 0 and leads[p].get(word) == q:
            leads[p][word] = split
            p = link[p]
        return split

    for text in texts:
        last = 0
        for word in text:
            if word in leads[last]:  # an earlier text went on like this
                last = suffix_for(last, word)
                continue
            new, p = add({}, 0, length[last] + 1), last
            while p >= 0 and word not in leads[p]:
                leads[p][word] = new
                p = link[p]
            if p >= 0:
                link[new] = suffix_for(p, word)
            last = new
    return leads, link, length


@dataclass(frozen=True)
class ItemAutomaton:
    """The automaton as arrays. ``words`` are the names of all item words in
    order, ``steps`` the numbers ``state * len(words) + word`` in order, each
    with its ``target``. For each length of a window, ``ends`` gives the
    sequence of that length at a state's end, numbered or -1 if it is no window,
    and ``holders`` the rows of the items with each numbered window."""

    words: np.ndarray
    steps: np.ndarray
    target: np.ndarray
    link: np.ndarray
    length: np.ndarray
    ends: dict[int, np.ndarray]
    holders: list[np.ndarray]
    item_ids: list[str]

    @classmethod
    def of(cls, items: pa.Table, window: int = WINDOW) -> ItemAutomaton:
        """``items`` has columns ``item_id`` and ``text``. An item of fewer words
        than ``window`` is one window; one without words has none."""
        items = items.combine_chunks()
        found = words_of(items.column("text").combine_chunks(), lower=True, is_word_byte=IS_ITEM_BYTE)
        words, number = np.unique(found.names(), return_inverse=True)
        texts = [t.tolist() for t in np.split(number, np.cumsum(found.counts())[:-1])] if len(items) else []
        leads, link, length = suffix_automaton(texts)
        steps = np.array([s * len(words) + w for s, after in enumerate(leads) for w in after], np.int64)
        target = np.array([t for after in leads for t in after.values()], np.int64)
        order = np.argsort(steps)
        held: dict[tuple[int, int], set[int]] = {}
        for row, text in enumerate(texts):
            size, state, matched = min(window, len(text)), 0, 0
            for word in text:  # every step exists, since the automaton holds the item
                state, matched = leads[state][word], matched + 1
                while length[link[state]] >= size > 0:
                    state, matched = link[state], length[link[state]]
                if matched >= size:
                    held.setdefault((size, state), set()).add(row)
        by_length = np.argsort(length, kind="stable")
        ends = {}
        for size in sorted({size for size, _ in held}):
            end = np.full(len(length), -1)
            for s in by_length[np.array(length)[by_length] >= size].tolist():
                end[s] = end[link[s]] if length[link[s]] >= size else s
            ends[size] = end
        place = {key: i for i, key in enumerate(held)}
        for size, end in ends.items():
            numbers = np.full(len(length) + 1, -1)
            for (n, state), i in place.items():
                if n == size:
                    numbers[state] = i
            ends[size] = numbers[end]
        ids = ["" if i is None else str(i) for i in items.column("item_id").to_pylist()]
        return cls(words, steps[order], target[order], np.array(link), np.array(length), ends,
                   [np.array(sorted(rows)) for rows in held.values()], ids)

    def step(self, state: np.ndarray, word: np.ndarray) -> np.ndarray:
        """Where each state leads with a word, or -1."""
        key = state * len(self.words) + word
        at = np.minimum(np.searchsorted(self.steps, key), len(self.steps) - 1)
        return np.where(self.steps[at] == key, self.target[at], -1)

    def read(self, names: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The places in a stream of words at which a match may end, with the
        state and length of the longest match there. Words that aren't in any item,
        or whose neighbour they never follow there, end a stretch; stretches
        shorter than the shortest window aren't read."""
        number = np.minimum(np.searchsorted(self.words, names), len(self.words) - 1)
        known = self.words[number] == names
        first = self.step(np.zeros(1, np.int64), np.arange(len(self.words)))
        follows = np.zeros(len(names), bool)
        pair = np.flatnonzero(known[1:] & known[:-1] & (row[1:] == row[:-1])) + 1
        follows[pair] = self.step(first[number[pair - 1]], number[pair]) >= 0
        begin = np.flatnonzero(known & ~follows)
        stop = np.flatnonzero(known & ~np.append(follows[1:], False)) + 1
        long = stop - begin >= min(self.ends)
        begin, size = begin[long], (stop - begin)[long]
        order = np.argsort(-size)
        begin, size = begin[order], size[order]
        state, matched = np.zeros(len(begin), np.int64), np.zeros(len(begin), np.int64)
        places, states, lengths = [], [], []
        for t in range(int(size[0]) if len(size) else 0):
            n = int(np.searchsorted(-size, -t))  # the stretches that reach so far
            word = number[begin[:n] + t]
            to = self.step(state[:n], word)
            lost = np.flatnonzero(to < 0)
            while len(lost):  # drop words from the front until the rest goes on
                state[lost] = self.link[state[lost]]
                matched[lost] = self.length[state[lost]]
                to[lost] = self.step(state[lost], word[lost])
                lost = lost[to[lost] < 0]
            state[:n], matched[:n] = to, matched[:n] + 1
            places.append(begin[:n] + t)
            states.append(to)
            lengths.append(matched[:n].copy())
        return tuple(np.concatenate(x) if x else np.zeros(0, np.int64) for x in (places, states, lengths))

    def hits(self, words: Words) -> tuple[np.ndarray, list[list[str]]]:
        """Whether each word lies in a window of an item, and the items met by each text."""
        edge = np.zeros(len(words.row) + 1, np.int64)
        met: list[list[str]] = [[] for _ in range(words.rows)]
        if self.ends and len(words.row):
            place, state, matched = self.read(words.names(), words.row)
            rows, windows = [], []
            for size, ends in self.ends.items():
                window = np.where(matched >= size, ends[state], -1)
                here = np.flatnonzero(window >= 0)
                np.add.at(edge, place[here] - size + 1, 1)
                np.add.at(edge, place[here] + 1, -1)
                rows.append(words.row[place[here]])
                windows.append(window[here])
            found = np.unique(np.stack([np.concatenate(rows), np.concatenate(windows)]), axis=1)
            for row in np.unique(found[0]).tolist():
                holders = np.unique(np.concatenate([self.holders[w] for w in found[1][found[0] == row]]))
                met[row] = [self.item_ids[i] for i in holders.tolist()]
        return np.cumsum(edge[:-1]) > 0, met


def _automata(items: DataFrame, window: int, item_id: str, text: str) -> Iterator[Broadcast]:
    """One automaton for each block of items. A block's texts have a bounded size,
    and only one block at a time is on the driver."""
    spark = items.sparkSession
    items = items.select(F.col(item_id).cast("string").alias("item_id"), F.col(text).cast("string").alias("text"))
    blocks = items.agg(F.ceil(F.sum(F.octet_length("text")) / ITEM_BYTES)).first()[0] or 1
    for block in range(blocks):
        of_block = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        yield spark.sparkContext.broadcast(ItemAutomaton.of(of_block.toArrow(), window))


def find_items(docs: DataFrame, items: DataFrame, window: int = WINDOW, text: str = "text",
               item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """``docs`` with ``_n_words``, ``_hits`` and ``_items``.

    A document word is hit if it lies in ``window`` consecutive words that also
    follow each other in an item; an item of fewer words counts as a whole. A-Z
    match a-z. ``_hits`` lists the runs of hit words as ``first`` and ``end``,
    ``_items`` the ids, as text, of all items of which a window occurs. A null or
    wordless text has no hits, and no items give none. Items with the same id
    count as one; a null id is an empty text. Columns with these three names are replaced.
    """
    added = "_n_words long, _hits array<struct<first: long, end: long>>, _items array<string>"
    names = ("_n_words", "_hits", "_items")
    found = docs.drop(*names).select("*", F.lit(0).cast("long").alias("_n_words"), F.expr("cast(array() as array<struct<first: long, end: long>>)").alias("_hits"),
                                     F.expr("cast(array() as array<string>)").alias("_items"))
    schema = schema_with(docs.drop(*names), added)
    span = pa.list_(pa.struct([("first", pa.int64()), ("end", pa.int64())]))
    for block, automaton in enumerate(_automata(items, window, item_id, item_text)):
        def read(batches: Iterator[pa.RecordBatch], automaton: Broadcast = automaton) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches, text):
                words = words_of(batch.column(text), lower=True, is_word_byte=IS_ITEM_BYTE)
                hit, met = automaton.value.hits(words)
                begins = np.append(0, np.cumsum(words.counts()))
                earlier = batch.column("_hits").to_pylist()
                for row, spans in enumerate(earlier):
                    for s in spans:
                        hit[begins[row] + s["first"]:begins[row] + s["end"]] = True
                new = words.row[1:] != words.row[:-1]
                first = np.flatnonzero(hit & np.append(True, ~hit[:-1] | new)[:len(hit)])
                end = np.flatnonzero(hit & np.append(~hit[1:] | new, True)[:len(hit)]) + 1
                row = words.row[first]
                runs = pa.StructArray.from_arrays([pa.array(first - begins[row]), pa.array(end - begins[row])], ["first", "end"])
                offsets = pa.array(np.append(0, np.cumsum(np.bincount(row, minlength=len(batch)))).astype(np.int32))
                items_met = [sorted({*old, *ids}) for old, ids in zip(batch.column("_items").to_pylist(), met)]
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns[:-3], pa.array(words.counts().astype(np.int64)), pa.ListArray.from_arrays(offsets, runs).cast(span), pa.array(items_met, pa.list_(pa.string()))],
                    batch.schema.names)

        if block:
            found = materialize(docs.sparkSession, found, "item-hits")
        found = found.mapInArrow(read, schema)
    return found


def remove_items(docs: DataFrame, items: DataFrame, window: int = WINDOW, longest: int = 0, share: float = 1.0, text: str = "text") -> DataFrame:
    """``docs`` without the passages of test items, and ``n_removed``, the words cut.

    Runs of hit words (see ``find_items``) longer than ``longest`` are cut, and
    all runs of a document in which more than ``share`` of the words are hit. What
    lies between the words of a run goes with them. Other texts stay as they are.
    A column ``n_removed`` is replaced.
    """
    docs = docs.drop("n_removed")
    found, names = find_items(docs, items, window, text), docs.columns

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text):
            texts, removed = batch.column(text).to_pylist(), [0] * len(batch)
            runs, counts = batch.column("_hits").to_pylist(), batch.column("_n_words").to_pylist()
            for row in (r for r, spans in enumerate(runs) if spans):
                words = words_of(pa.array([texts[row]]), is_word_byte=IS_ITEM_BYTE)
                covered = sum(s["end"] - s["first"] for s in runs[row]) > share * counts[row]
                data, parts, at = texts[row].encode(), [], 0
                for s in runs[row]:
                    if covered or s["end"] - s["first"] > longest:
                        parts.append(data[at:words.start[s["first"]]])
                        at = words.end[s["end"] - 1]
                        removed[row] += s["end"] - s["first"]
                texts[row] = b"".join([*parts, data[at:]]).decode()
            columns = [pa.array(texts, batch.schema.field(text).type) if name == text else batch.column(name) for name in names]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(removed, pa.int64())], [*names, "n_removed"])

    return found.mapInArrow(cut, schema_with(docs, "n_removed long"))


def contaminated_documents(spark, sf_dir: str) -> DataFrame:
    """How many words of each document lie in passages of benchmark items, and in which."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    found = find_items(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    n_hit = F.aggregate("_hits", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["first"])
    return found.select("doc_id", F.col("_n_words").alias("n_words"), n_hit.alias("n_hit"), F.size("_items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("_items", ","), 256).alias("items_sha256"), (F.size("_hits") > 0).alias("contaminated"))
