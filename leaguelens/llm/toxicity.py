"""Toxicity by the nearest labelled examples.

Examples and texts are TF-IDF vectors over terms that toxic and other examples
use at different rates. The neighbours are exact: an inverted index keeps, for
each term and block of examples, the largest weight, which bounds the cosine
that any example of a block can reach; blocks that cannot hold one of the
nearest are skipped. The neighbours vote with their cosines, and their ids are
the evidence for the score.

Texts and examples without any of those terms are compared as whole texts, over
all their words. There only near copies vote: unlike texts share common words,
which say nothing about toxicity.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leaguelens.llm.sampling import about, held_out
from leaguelens.llm.text import schema_with, slices, words_of
from leaguelens.sources.store import materialize

#: Letters of the word starts that stand for all words with that start.
STEMS = (4, 5)
AGAIN = 3
NEIGHBOURS = 15
BLOCK = 64
#: Least cosine of whole texts at which an example votes.
COPY = 0.6
#: Weight of the examples' overall share of toxic ones among the votes.
PRIOR_WEIGHT = 0.25
#: Words that a task remembers the terms of.
REMEMBERED = 500_000


def terms_of_word(raw: str) -> tuple[str, ...]:
    """The word in lower case without signs at its ends, and its starts."""
    word = raw.lower()
    if not word.isalpha():
        word = word.strip("".join({c for c in word if not c.isalpha()}))
    return (word, *(word[:n] + "*" for n in STEMS if len(word) > n)) if word else ()


class TermMemory(dict):
    """The terms of each word, worked out once for each word. A term that a text
    has ``AGAIN`` times or more stands for another one too, with a plus: some
    words are harmless once, but not when a text keeps coming back to them."""

    def __init__(self, known: Mapping[str, int] | None = None):
        super().__init__()
        self.known = known
        self.wanted = None if known is None else {t.removesuffix("+") for t in known}

    def __missing__(self, raw: str) -> tuple:
        found = terms_of_word(raw)
        if self.wanted is not None:
            found = tuple(t for t in found if t in self.wanted)
        if len(self) >= REMEMBERED:
            self.clear()
        self[raw] = found
        return found

    def counts(self, text: str | None) -> dict:
        """How often a text has each term; known terms go by their numbers."""
        counts: Counter = Counter()
        for found in filter(None, map(self.__getitem__, (text or "").split())):
            counts.update(found)
        counts.update({t + "+": n for t, n in counts.items() if n >= AGAIN})
        return counts if self.known is None else {self.known[t]: n for t, n in counts.items() if t in self.known}


def telling_terms(examples: DataFrame, most: int) -> list[str]:
    """Terms whose share of toxic examples is higher than chance explains,
    after allowing for the number of terms tried; ``most`` of them at most."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memory, found = TermMemory(), (Counter(), Counter())
        for batch in slices(batches, "text"):
            for text, toxic in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist()):
                found[toxic].update(set(memory.counts(text)))
        names = [*found[1], *(t for t in found[0] if t not in found[1])]
        for at in range(0, len(names), 50_000):
            part = names[at:at + 50_000]
            yield pa.RecordBatch.from_pydict({"term": pa.array(part, pa.string()), "toxic": pa.array([found[1][t] for t in part], pa.int64()),
                                              "clean": pa.array([found[0][t] for t in part], pa.int64())})

    sizes = {r.toxic: r.n for r in examples.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    toxic, clean = float(sizes.get(1, 0)), float(sizes.get(0, 0))
    if not toxic or not clean:
        return []
    counted = examples.mapInArrow(count, "term string, toxic long, clean long").groupBy("term").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    counted = materialize(examples.sparkSession, counted.where("toxic + clean >= 3"), "terms")
    seen = F.col("toxic") + F.col("clean")

    def part(of: str, size: float) -> F.Column:  # of the likelihood ratio between own and common rate
        return F.when(F.col(of) > 0, F.col(of) * F.log(F.col(of) / (seen * size / (toxic + clean)))).otherwise(0.0)

    ratio = 2 * (part("toxic", toxic) + part("clean", clean))
    least = 2 * math.log(counted.count() + 2)
    rows = (counted.withColumn("ratio", ratio).where((F.col("ratio") > least) & (F.col("toxic") / toxic > 2 * F.col("clean") / clean))
            .orderBy(F.desc("ratio"), "term").limit(most).select("term").collect())
    return [r.term for r in rows]


def word_counts(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The names of each text's distinct words, and how often it has them."""
    words = words_of(column, lower=True)
    names, edges = words.names(), np.searchsorted(words.row, np.arange(words.rows + 1))
    for start, end in zip(edges[:-1], edges[1:]):
        yield np.unique(names[start:end], return_counts=True)


class WholeTexts:
    """Examples as TF-IDF vectors over all their words."""

    def __init__(self, ids: np.ndarray, toxic: np.ndarray, size: np.ndarray, names: np.ndarray, times: np.ndarray):
        """``names`` and ``times`` hold the words of all examples one after another,
        ``size`` of them for each. They are put in order of words once, and every
        other array is made in that order, so that few are held at a time."""
        self.ids, self.toxic = ids, toxic
        order = np.argsort(names, kind="stable")
        names = names[order]
        starts = np.flatnonzero(np.append(True, names[1:] != names[:-1])[:len(names)])
        self.words = names[starts]
        del names
        self.first = np.append(starts, len(order))
        self.idf = np.log(1 + len(ids) / np.diff(self.first))
        self.unknown = np.log(1 + len(ids))
        self.of = np.repeat(np.arange(len(ids), dtype=np.int32), size)[order]
        weight = 1 + np.log(times[order])
        del order
        weight *= np.repeat(self.idf, np.diff(self.first))
        weight /= np.sqrt(np.bincount(self.of, weight**2, len(ids)))[self.of]
        self.weight = weight.astype(np.float32)

    def copies(self, names: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest examples with a cosine of ``COPY`` or more, and the cosines.

        Words are taken from the rarest on. Once the rest of the text's vector is
        shorter than ``COPY``, an example that shared no word so far can't reach
        it; most texts end there, without a look at the lists of common words.
        """
        none = np.zeros(0, np.int64), np.zeros(0)
        if not len(names) or not len(self.words):
            return none
        term = np.minimum(np.searchsorted(self.words, names), len(self.words) - 1)
        known = self.words[term] == names
        weight = (1 + np.log(times)) * np.where(known, self.idf[term], self.unknown)
        weight, term = (weight / np.sqrt((weight**2).sum()))[known], term[known]
        order = np.argsort(-self.idf[term], kind="stable")
        weight, term = weight[order], term[order]
        rest = np.sqrt(np.cumsum(weight[::-1]**2)[::-1])
        rare = np.count_nonzero(rest >= COPY - 1e-6)
        start, end = self.first[term], self.first[term + 1]
        if not rare:
            return none
        cosine = np.zeros(len(self.ids))
        for k, (a, b) in enumerate(zip(start.tolist(), end.tolist())):  # an example has a word once
            cosine[self.of[a:b]] += weight[k] * self.weight[a:b]
            if k == rare - 1 and not cosine.any():
                return none
        near = np.flatnonzero(cosine >= COPY)
        best = near[np.lexsort((self.ids[near], -cosine[near]))[:NEIGHBOURS]]
        return best, cosine[best]


@dataclass
class ExampleIndex:
    """Examples in blocks, with the postings of each term."""

    terms: dict[str, int]
    idf: np.ndarray
    ids: np.ndarray
    toxic: np.ndarray
    postings: list[tuple[np.ndarray, np.ndarray]]  # for each term: examples, and their weights
    block_max: np.ndarray = field(repr=False)
    share: float  # of toxic among all examples
    share_without: float  # among examples without any of the terms
    whole: WholeTexts  # those examples

    def nearest(self, counts: Mapping[int, int]) -> tuple[np.ndarray, np.ndarray]:
        """The examples of highest cosine with a text, and the cosines."""
        terms = np.fromiter(counts, np.int64, len(counts))
        query = (1 + np.log(np.fromiter(counts.values(), np.float64, len(counts)))) * self.idf[terms]
        query /= np.sqrt((query**2).sum())
        bound = query @ self.block_max[terms]
        order = np.argsort(-bound, kind="stable")
        cosine, scored = np.zeros(len(self.ids)), np.zeros(len(bound), bool)
        at, floor = 0, 0.0
        while at < len(order) and bound[order[at]] > 0 and bound[order[at]] >= floor:
            now = np.zeros(len(bound), bool)
            now[order[at:at + max(4, at)]] = True  # twice as many blocks each time
            for term, weight in zip(terms, query):
                where, value = self.postings[term]
                those = now[where // BLOCK]
                cosine[where[those]] += weight * value[those]
            scored |= now
            at += max(4, at)
            if len(cosine) > NEIGHBOURS:
                floor = np.partition(cosine, -NEIGHBOURS)[-NEIGHBOURS]
        found = np.flatnonzero(cosine > 0)
        best = found[np.lexsort((self.ids[found], -cosine[found]))[:NEIGHBOURS]]
        return best, cosine[best]

    def score(self, counts: Mapping[int, int]) -> tuple[float, list[int]]:
        """The score of a text with some of the terms, and the ids that voted."""
        best, cosine = self.nearest(counts)
        return _vote(cosine, self.toxic[best], self.share), self.ids[best].tolist()

    def score_whole(self, names: np.ndarray, times: np.ndarray) -> tuple[float, list[int]]:
        """The same for a text with none of the terms, from all its words."""
        best, cosine = self.whole.copies(names, times)
        return _vote(cosine, self.whole.toxic[best], self.share_without), self.whole.ids[best].tolist()


def _vote(cosine: np.ndarray, toxic: np.ndarray, share: float) -> float:
    votes = cosine**2
    return float((votes @ toxic + PRIOR_WEIGHT * share) / (votes.sum() + PRIOR_WEIGHT))


def build_index(examples: DataFrame, most_terms: int = 4096) -> ExampleIndex:
    """Indexes rows of doc_id, text and toxic (0 or 1), a bounded number."""
    names = telling_terms(examples, most_terms)
    terms = {t: k for k, t in enumerate(names)}

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memory = TermMemory(terms)
        for batch in slices(batches, "text"):
            found = [memory.counts(t) for t in batch.column("text").to_pylist()]
            whole = [(n.view(np.int64), k) if not c else (None, None) for c, (n, k) in zip(found, word_counts(batch.column("text")))]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("toxic").cast(pa.int64()), pa.array([list(c) for c in found], pa.list_(pa.int64())),
                 pa.array([list(c.values()) for c in found], pa.list_(pa.int64())),
                 *(pa.array([w[k] for w in whole], pa.list_(kind)) for k, kind in enumerate((pa.int64(), pa.int32())))], ["doc_id", "toxic", "terms", "counts", "names", "times"])

    form = "doc_id long, toxic long, terms array<long>, counts array<long>, names array<long>, times array<int>"
    table = examples.mapInArrow(vectors, form).toArrow()
    plain = table.filter(pc.is_valid(table.column("names"))).sort_by("doc_id")
    table = table.drop_columns(["names", "times"])
    sizes = pc.list_value_length(plain.column("names")).to_numpy()
    names_of, times_of = (pc.list_flatten(plain.column(c)).to_numpy() for c in ("names", "times"))
    ids, toxic = plain.column("doc_id").fill_null(0).to_numpy(), plain.column("toxic").to_numpy().astype(np.float64)
    del plain
    whole = WholeTexts(ids, toxic, sizes, names_of.view(np.uint64), times_of)
    del names_of, times_of
    toxic_ones = pc.sum(table.column("toxic")).as_py() or 0
    # Examples with the same terms stand together, so that blocks differ and their bounds are tight.
    told = table.filter(pc.greater(pc.list_value_length(table.column("terms")), 0)).to_pylist()
    used = sorted(told, key=lambda r: (sorted(r["terms"]), r["doc_id"] or 0))
    term = np.concatenate([np.zeros(0, np.int64), *(np.array(r["terms"], np.int64) for r in used)])
    idf = np.log(1 + max(len(table), 1) / np.maximum(np.bincount(term, minlength=len(names)), 1))
    value = [np.zeros(0)]
    for r in used:
        weight = (1 + np.log(r["counts"])) * idf[r["terms"]]
        value.append(weight / np.sqrt((weight**2).sum()))
    order = np.argsort(term, kind="stable")
    term, value = term[order], np.concatenate(value)[order]
    where = np.repeat(np.arange(len(used)), [len(r["terms"]) for r in used])[order]
    block_max = np.zeros((len(names), -(-len(used) // BLOCK)))
    np.maximum.at(block_max, (term, where // BLOCK), value)
    edges = np.searchsorted(term, np.arange(len(names) + 1))
    postings = [(where[a:b], value[a:b]) for a, b in zip(edges[:-1], edges[1:])]
    share = (toxic_ones + 0.5) / (len(table) + 1) if len(table) else 0.0
    others, toxic_others = len(table) - len(used), toxic_ones - sum(r["toxic"] for r in used)
    return ExampleIndex(terms, idf, np.array([r["doc_id"] or 0 for r in used], np.int64), np.array([r["toxic"] for r in used], np.float64),
                        postings, block_max, min(share, 0.49), min((toxic_others + 0.5) / (others + 1), 0.49) if len(table) else 0.0, whole)


def score_toxicity(docs: DataFrame, index: ExampleIndex, text: str = "text") -> DataFrame:
    """Adds ``score`` (0 to 1), ``predicted`` (1 from 0.5 on) and ``evidence``,
    the ids of the neighbours that voted.

    A text with none of the terms that is no near copy of an example, an empty and
    a null one among them, has the share of toxic examples among those without any.
    Existing columns with
    these names are replaced.
    """
    docs = docs.drop("score", "predicted", "evidence")
    shared = docs.sparkSession.sparkContext.broadcast(index)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memory = TermMemory(shared.value.terms)
        for batch in slices(batches, text):
            counts = [memory.counts(t) for t in batch.column(text).to_pylist()]
            others = word_counts(batch.column(text).filter(pa.array([not c for c in counts], pa.bool_())))
            found = [shared.value.score(c) if c else shared.value.score_whole(*next(others)) for c in counts]
            scores = np.array([s for s, _ in found])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(scores), pa.array((scores >= 0.5).astype(np.int32)), pa.array([e for _, e in found], pa.list_(pa.int64()))],
                [*batch.schema.names, "score", "predicted", "evidence"])

    return docs.mapInArrow(score, schema_with(docs, "score double, predicted int, evidence array<long>"))


def document_toxicity(spark, sf_dir: str, examples: int = 20_000) -> DataFrame:
    """The toxicity of every document, by about ``examples`` labelled ones that
    are not held out."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").where(~held_out() & F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull())
    labels = about(labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic")), examples)
    known = materialize(spark, docs.join(F.broadcast(labels), "doc_id"), "examples")  # bounded by ``examples``
    scored = score_toxicity(docs.withColumn("held_out", held_out()), build_index(known))
    return scored.drop("text")
