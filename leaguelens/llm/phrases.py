"""Phrases whose words keep company more than chance has it.

Phrases are counted by length. Each task gathers stripes: for a prefix, which is
a phrase of one word less, the counts of all that follow it. A follower is named
by the phrase without its first word, so a stripe's entry says both parts of a
longer phrase. Stripes of one prefix are added entry by entry. The counts of a
phrase's parts, and the most frequent phrase that holds it, are then entries of
the same stripes.

Both parts of a frequent phrase are frequent, so of longer phrases only those are
counted whose parts are. A table of bits tells tasks which parts may be; where it
errs, a few more phrases are counted, but none is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leaguelens.llm.text import TABLE_BITS, bit_table, is_marked, joined, range_names, slices, text_bytes, words_of
from leaguelens.sources.store import materialize

#: Marks that end a piece of text; no phrase goes across them.
PIECE_ENDS = b".,;:!?\n\v\f\r"
IS_PIECE_END = np.isin(np.arange(256), list(PIECE_ENDS))
IS_WORD_BYTE = ~np.isin(np.arange(256), list(PIECE_ENDS + b" \t"))
#: Different entries that a task adds up before it passes them on.
COUNTED_TOGETHER = 1 << 21
#: Words of text for each share of the stripes; one share is added up in one task.
SHARE_WORDS = 1 << 21
NO_LANGUAGE = "und"


def _summed(names: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each different name the place where it comes first, and the sum of its ``n``."""
    if not len(names):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    order = np.argsort(names, kind="stable")
    first = np.flatnonzero(np.append(True, names[order[1:]] != names[order[:-1]]))
    return order[first], np.add.reduceat(n[order], first)


def _named_words(batch: pa.RecordBatch) -> tuple:
    """The words of a batch, a name for each that depends on the language, and
    the number of its piece of text."""
    words = words_of(batch.column("text"), lower=True, is_word_byte=IS_WORD_BYTE)
    data, edges = text_bytes(batch.column("lang"))
    language = range_names(data, edges[:-1], edges[1:])
    ends = np.append(0, np.cumsum(IS_PIECE_END[words.data]))[words.start]
    piece = np.cumsum(np.append(0, (np.diff(ends) > 0) | (np.diff(words.row) > 0)))[:len(ends)]
    return words, joined(language[words.row], words.names()), piece


def _frequent_words(docs: DataFrame, least: int) -> DataFrame:
    """Words found ``least`` times or more in a language, with ``name``, ``lang``,
    ``phrase`` and ``a``, their number. The row without a phrase counts all words."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []

        def together() -> tuple:
            names, lang, word, n = zip(*held)
            names, lang, word = np.concatenate(names), pa.concat_arrays(lang), pa.concat_arrays(word)
            first, n = _summed(names, np.concatenate(n))
            return names[first], lang.take(pa.array(first)), word.take(pa.array(first)), n

        def sent(rows: tuple) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(rows[0].view(np.int64)), rows[1], rows[2], pa.array(rows[3])], ["name", "lang", "phrase", "a"])

        for batch in slices(batches, "text"):
            words, names, _ = _named_words(batch)
            first, n = _summed(names, np.ones(len(names), np.int64))
            data = words.data.tobytes()
            texts = [data[s:e] for s, e in zip(words.start[first].tolist(), words.end[first].tolist())]
            lang = batch.column("lang").cast(pa.string())
            held.append((names[first], lang.take(pa.array(words.row[first])), pa.array(texts, pa.binary()).cast(pa.string()), n))
            data, edges = text_bytes(lang)  # and the totals
            held.append((range_names(data, edges[:-1], edges[1:]), lang, pa.nulls(len(batch), pa.string()), words.counts().astype(np.int64)))
            if sum(len(h[0]) for h in held) > COUNTED_TOGETHER:
                held = [together()]
                if len(held[0][0]) > COUNTED_TOGETHER // 2:
                    yield sent(held.pop())
        if held:
            yield sent(together())

    counts = docs.mapInArrow(count, "name long, lang string, phrase string, a long")
    totals = counts.groupBy("name").agg(F.first("lang").alias("lang"), F.first("phrase").alias("phrase"), F.sum("a").alias("a"))
    return totals.where((F.col("a") >= least) | F.col("phrase").isNull())


def _stripes(docs: DataFrame, size: int, least: int, parts: DataFrame, shares: int, broad: np.ndarray) -> DataFrame:
    """Phrases of ``size`` words found ``least`` times or more: ``name``, the names
    of its parts ``prefix`` and ``suffix``, and ``a``.

    A share gets whole stripes. Only those of a ``broad`` prefix, which alone
    could fill a share, are spread over all shares by entry.
    """
    context = docs.sparkSession.sparkContext
    marked, broad = context.broadcast(bit_table(parts.select("name"))), context.broadcast(np.sort(broad))

    def may_be_frequent(names: np.ndarray) -> np.ndarray:
        return is_marked(marked.value, (names.view(np.int64) % TABLE_BITS).astype(np.int64))

    def packed(prefix: np.ndarray, suffix: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
        """Entries as stripes, one row for each share."""
        spread = np.isin(prefix, broad.value)
        share = (np.where(spread, joined(prefix, suffix), prefix) % np.uint64(shares)).astype(np.int64)
        order = np.lexsort((prefix, share))
        prefix, suffix, n, share = prefix[order], suffix[order], n[order], share[order]
        stripe = np.flatnonzero(np.append(True, (prefix[1:] != prefix[:-1]) | (share[1:] != share[:-1])))
        length = np.diff(np.append(stripe, len(prefix))).astype(np.int32)
        rows, first = np.unique(share, return_index=True)
        cut = np.append(first, len(share))
        cut_stripes = np.searchsorted(stripe, cut)

        def cells(values: np.ndarray, edges: np.ndarray) -> pa.Array:
            return pa.array([values[a:b].tobytes() for a, b in zip(edges[:-1], edges[1:])], pa.binary())

        return pa.RecordBatch.from_arrays([pa.array(rows.astype(np.int32)), cells(prefix[stripe], cut_stripes), cells(length, cut_stripes),
                                           cells(suffix, cut), cells(n, cut)], ["share", "prefix", "length", "suffix", "n"])

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []

        def together() -> tuple:
            prefix, suffix, n = (np.concatenate(c) for c in zip(*held))
            first, n = _summed(joined(prefix, suffix), n)
            return prefix[first], suffix[first], n

        for batch in slices(batches, "text"):
            _, names, piece = _named_words(batch)
            for _ in range(size - 2):  # names of phrases one word shorter than wanted
                names = joined(names[:-1], names[1:])
            inside = piece[:max(len(piece) - size + 1, 0)] == piece[size - 1:]
            frequent = may_be_frequent(names)
            here = np.flatnonzero(inside & frequent[:-1] & frequent[1:]) if len(inside) else np.zeros(0, np.int64)
            held.append((names[here], names[here + 1], np.ones(len(here), np.int64)))
            if sum(len(h[0]) for h in held) > COUNTED_TOGETHER:
                held = [together()]
                if len(held[0][0]) > COUNTED_TOGETHER // 2:
                    yield packed(*held.pop())
        if held and any(len(h[0]) for h in held):
            yield packed(*together())

    def add(table: pa.Table) -> pa.Table:
        """Adds the stripes of a share entry by entry."""
        def values(name: str, kind: type) -> np.ndarray:
            return np.frombuffer(b"".join(table.column(name).to_pylist()), kind)

        prefix = np.repeat(values("prefix", np.uint64), values("length", np.int32))
        suffix = values("suffix", np.uint64)
        names = joined(prefix, suffix)
        first, n = _summed(names, values("n", np.int64))
        first, n = first[n >= least], n[n >= least]
        return pa.table([pa.array(v[first].view(np.int64)) for v in (names, prefix, suffix)] + [pa.array(n)], ["name", "prefix", "suffix", "a"])

    stripes = docs.mapInArrow(gather, "share int, prefix binary, length binary, suffix binary, n binary")
    return stripes.groupBy("share").applyInArrow(add, "name long, prefix long, suffix long, a long")


def frequent_phrases(docs: DataFrame, longest: int = 5, least: int = 100, lang: str = "lang", text: str = "text") -> DataFrame:
    """Phrases of two to ``longest`` words found ``least`` times or more in a language.

    Columns: ``lang`` (null counts as ``und``), ``phrase``, ``size``, ``a`` for how
    often it occurs, ``n`` for all words of the language, ``held`` for the count of
    the most frequent phrase one word longer that holds it (0 if none is frequent),
    and ``lefts`` and ``rights``, the counts of both parts for each cut, from the
    first word on. A-Z count as a-z; phrases don't go across ``PIECE_ENDS``; a null
    text has no words. Other columns are not read.
    """
    spark = docs.sparkSession
    docs = docs.select(F.coalesce(F.col(lang).cast("string"), F.lit(NO_LANGUAGE)).alias("lang"), F.col(text).cast("string").alias("text"))
    counted = materialize(spark, _frequent_words(docs, least), "phrase-words")
    totals = counted.where("phrase is null").select("lang", F.col("a").alias("n"))
    none = F.expr("cast(array() as array<bigint>)")
    parts = counted.where("phrase is not null").withColumns({"lefts": none, "rights": none})
    words = totals.agg(F.sum("n")).first()[0] or 0
    shares = words // SHARE_WORDS + 1
    found = []
    for size in range(2, longest + 1):
        # No more than ``shares`` phrases can be as frequent as this.
        broad = parts.where(F.col("a") > words // shares).select("name").toArrow().column("name").to_numpy().view(np.uint64)
        entries = materialize(spark, _stripes(docs, size, least, parts, shares, broad), "phrase-stripes")
        ends = [entries.select(F.col(end).alias("name"), "a") for end in ("prefix", "suffix")]
        held = ends[0].unionAll(ends[1]).groupBy("name").agg(F.max("a").alias("held"))
        found.append(parts.join(held, "name", "left").withColumn("size", F.lit(size - 1)))
        prefix = parts.select(F.col("name").alias("prefix"), "lang", F.col("phrase").alias("start"), F.array_append("lefts", F.col("a")).alias("lefts"))
        suffix = parts.select(F.col("name").alias("suffix"), F.substring_index("phrase", " ", -1).alias("end"), F.array_prepend("rights", F.col("a")).alias("rights"))
        longer = entries.join(prefix, "prefix").join(suffix, "suffix").select("name", "lang", F.concat_ws(" ", "start", "end").alias("phrase"), "a", "lefts", "rights")
        parts = materialize(spark, longer, "phrases")
    found.append(parts.withColumns({"held": F.lit(0).cast("long"), "size": F.lit(longest)}))
    phrases = found[1]
    for more in found[2:]:
        phrases = phrases.unionByName(more)
    return phrases.join(F.broadcast(totals), "lang").select("lang", "phrase", "size", "a", "n", F.coalesce("held", F.lit(0)).alias("held"), "lefts", "rights")


def best_phrases(phrases: DataFrame, count: int = 2000, subsumed: int = 100) -> DataFrame:
    """Each language's first ``count`` phrases by score, then frequency, then text.

    A cut into parts found ``l`` and ``r`` times scores ``1000 * a * n / (l * r)``,
    rounded down; a phrase has the score of its lowest cut. Phrases are left out if
    a longer one holds them and is ``subsumed`` percent as frequent or more.
    """
    long = "cast({} as decimal(19, 0))".format
    score = f"({long('1000 * a')} * {long('n')}) div ({long('lefts[i]')} * {long('rights[i]')})"
    cuts = F.expr(f"array_min(transform(sequence(0, size - 2), i -> struct({score} as score, i as cut, lefts[i] as l, rights[i] as r)))")
    scored = phrases.where(100 * F.col("held") < subsumed * F.col("a")).withColumn("cut", cuts)
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", F.col("cut.score").alias("score"))


def document_phrases(spark, sf_dir: str) -> DataFrame:
    """The best 2,000 phrases of two to five words of each language of the documents."""
    return best_phrases(frequent_phrases(spark.read.parquet(f"{sf_dir}/documents.parquet")))
