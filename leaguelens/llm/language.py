"""Language identification with error-correcting output codes.

Every language has a codeword of plus and minus ones. For each bit, a binary
classifier over three-byte grams tells the languages with plus from those with
minus. A text gets the language whose codeword fits the bits' margins with the
least logistic loss, so some wrong bits are outvoted by the others; a text for
which two codewords fit about equally well is flagged as ambiguous.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leaguelens.llm.sampling import about, held_out
from leaguelens.llm.text import IS_WORD_BYTE, LOWER_ASCII, schema_with, slices, text_bytes

#: Counters for three-byte grams; grams that meet in one share it.
GRAM_SLOTS = 1 << 15
#: Grams that are handled at a time, whatever the length of a text.
BLOCK = 1 << 19
#: Grams whose evidence a margin sums at most; grams of one text are not independent.
EVIDENCE = 40.0

_FOLDED = np.where(IS_WORD_BYTE, LOWER_ASCII, ord(" ")).astype(np.uint8)


def gram_blocks(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Slots of all grams in the texts of a column, and the text of each, in
    blocks. Texts count as between blanks."""
    data, edges = text_bytes(column)
    for row in range(0, len(edges) - 1):
        if edges[row + 1] - edges[row] > BLOCK:  # a very long text goes by itself, in parts
            for at in range(int(edges[row]), int(edges[row + 1]), BLOCK):
                yield _slots(data[at:min(at + BLOCK + 2, int(edges[row + 1]))]), np.array([row])
    short = np.flatnonzero((np.diff(edges) <= BLOCK) & (np.diff(edges) > 0))
    at = 0
    while at < len(short):
        to = max(at + 1, int(np.searchsorted(edges[short + 1], edges[short[at]] + BLOCK, "right")))
        part = short[at:to]
        sizes = edges[part + 1] - edges[part]
        spaced = np.full(int(sizes.sum()) + len(part) + 2, ord(" "), np.uint8)
        within = np.arange(int(sizes.sum()))
        spaced[within + np.repeat(np.arange(len(part)), sizes) + 1] = np.concatenate([data[edges[r]:edges[r + 1]] for r in part])
        yield _slots(spaced)[:int(sizes.sum()) + len(part)], np.repeat(part, sizes + 1)
        at = to


def _slots(data: np.ndarray) -> np.ndarray:
    x = _FOLDED[data].astype(np.uint32)
    return ((x[:-2] * np.uint32(0x9E3779B1) ^ x[1:-1] * np.uint32(0x85EBCA77) ^ x[2:] * np.uint32(0xC2B2AE3D)) >> np.uint32(17)
            if len(x) > 2 else np.zeros(0, np.uint32)) % GRAM_SLOTS


def codewords(n: int, seed: int = 5) -> np.ndarray:
    """A row of plus and minus ones for each of ``n`` languages: every way to
    part them in two while there are few, else a random code of good distance."""
    if n <= 6:
        splits = np.arange(1, 1 << max(n - 1, 0))
        return np.where((splits[None, :] >> np.arange(n)[:, None]) & 1, 1.0, -1.0)
    random = np.random.default_rng(seed)
    bits = int(np.ceil(10 * np.log2(n)))
    tries = [random.choice([-1.0, 1.0], (n, bits)) for _ in range(50)]
    tries = [t for t in tries if (np.abs(t.sum(0)) < n).all()] or tries
    return max(tries, key=lambda t: -(t @ t.T - bits * np.eye(n)).max())


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    code: np.ndarray
    weights: np.ndarray  # log-odds of each gram slot for each bit

    def losses(self, column: pa.Array) -> np.ndarray:
        """For each text and language, how badly the codeword fits."""
        sums, grams = np.zeros((len(column), self.code.shape[1])), np.zeros(len(column))
        for slots, row in gram_blocks(column):
            if not len(slots):
                continue
            first = np.flatnonzero(np.diff(row, prepend=-1))
            sums[row[first]] += np.add.reduceat(self.weights[slots], first, axis=0)
            grams[row[first]] += np.diff(np.append(first, len(slots)))
        margins = sums / np.maximum(grams, 1)[:, None] * np.minimum(grams, EVIDENCE)[:, None]
        return np.logaddexp(0, -margins[:, None, :] * self.code[None]).sum(2)


def fit(examples: DataFrame, lang: str = "lang", text: str = "text") -> LanguageModel:
    """Learns from rows with a language; what a null language says is unknown."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in slices(batches, text):
            langs = np.array(batch.column(lang).to_pylist(), object)
            for slots, row in gram_blocks(batch.column(text)):
                of = langs[np.broadcast_to(row, len(slots))]
                for name in set(of.tolist()):
                    totals[name] = totals.get(name, 0) + np.bincount(slots[of == name], minlength=GRAM_SLOTS)
        for name, counts in totals.items():
            used = np.flatnonzero(counts)
            yield pa.RecordBatch.from_pydict({"lang": pa.array([name] * len(used)), "slot": used, "n": counts[used]})

    known = examples.where(F.col(lang).isNotNull()).select(F.col(lang), F.col(text))
    counted = known.mapInArrow(count, "lang string, slot long, n long").groupBy("lang", "slot").agg(F.sum("n").alias("n"))
    rows = counted.toArrow()
    names = rows.column("lang").to_pylist()
    languages = sorted(set(names))
    counts = np.zeros((len(languages), GRAM_SLOTS))
    counts[[languages.index(x) for x in names], rows.column("slot").to_numpy()] = rows.column("n").to_numpy()
    share = (counts + 0.5) / (counts + 0.5).sum(1, keepdims=True)
    code = codewords(len(languages))
    weights = [np.log(share[bit > 0].mean(0)) - np.log(share[bit < 0].mean(0)) for bit in code.T]
    return LanguageModel(languages, code, np.array(weights, np.float32).reshape(-1, GRAM_SLOTS).T.copy())


def identify(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Adds ``lang_pred``, its ``score`` (0 to 1) and ``ambiguous``.

    A text that is null or has no letter is ``und`` with score 0, as is every
    text if the model knows no language. Existing columns with these names are
    replaced.
    """
    docs = docs.drop("lang_pred", "score", "ambiguous")
    columns = docs.columns
    docs = docs.withColumn("_has_letter", F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False)))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in slices(batches, text, 1 << 20):
            known = batch.column("_has_letter").to_numpy(zero_copy_only=False) & bool(model.languages)
            best, score, ambiguous = np.full(len(batch), -1), np.zeros(len(batch)), np.zeros(len(batch), bool)
            if known.any():
                loss = model.losses(batch.column(text))
                fit = np.exp(loss.min(1, keepdims=True) - loss)
                ranked = np.sort(fit, axis=1)
                best, score = np.where(known, loss.argmin(1), -1), np.where(known, 1 / fit.sum(1), 0)
                ambiguous = known & (ranked[:, -2] > 0.5 if fit.shape[1] > 1 else False)
            names = pa.array([*model.languages, "und"], pa.string()).take(pa.array(best % (len(model.languages) + 1)))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in columns), names, pa.array(score), pa.array(ambiguous)],
                                             [*columns, "lang_pred", "score", "ambiguous"])

    return docs.mapInArrow(predict, schema_with(docs.drop("_has_letter"), "lang_pred string, score double, ambiguous boolean"))


def document_languages(spark, sf_dir: str, examples: int = 10_000) -> DataFrame:
    """The language of every document, learned from about ``examples`` of those
    with a language that are not held out."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    known = about(docs.where(~held_out() & F.col("lang").isNotNull()).select("doc_id", "lang", "text"), examples)
    return identify(docs.select("doc_id", held_out().alias("held_out"), "text"), fit(known)).drop("text")
