"""Quality rules as a short-circuit cascade.

Each rule measures something of a text and rejects some texts. What a rule
costs and how much it rejects is measured on a sample; the cascade then runs
the rules in the order of texts rejected per second of work, and a text that
one rule rejects is not measured by the later ones. The order changes the cost
only: a text is kept exactly if no rule rejects it.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leaguelens.llm.text import LOWER_ASCII, Words, range_names, schema_with, slices, windows, words_of

SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
CONTINUES = (np.arange(256) & 0xC0) == 0x80
CAPITAL = LOWER_ASCII != np.arange(256)
LETTER = CAPITAL | np.isin(np.arange(256), range(ord("a"), ord("z") + 1))


def _per_text(words: Words, counted: np.ndarray) -> np.ndarray:
    """How many bytes of each text a table of 256 flags marks."""
    total = np.concatenate([[0], np.cumsum(counted[words.data], dtype=np.int64)])
    return np.diff(total[words.edges])


def _seen_before(row: np.ndarray, names: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Marks entries that equal another of the same text, and those that do
    and are not the first."""
    order = np.lexsort((names, row))
    same = np.zeros(len(order) + 1, bool)
    same[1:-1] = (names[order][1:] == names[order][:-1]) & (row[order][1:] == row[order][:-1])
    repeated, later = np.zeros(len(order), bool), np.zeros(len(order), bool)
    repeated[order] = same[1:] | same[:-1]
    later[order] = same[:-1]
    return repeated, later


def n_words(words: Words) -> np.ndarray:
    return words.counts()


def word_chars(words: Words) -> np.ndarray:
    """Code points in words."""
    total = np.concatenate([[0], np.cumsum(~CONTINUES[words.data], dtype=np.int64)])
    return np.bincount(words.row, total[words.end] - total[words.start], words.rows).astype(np.int64)


def n_symbols(words: Words) -> np.ndarray:
    """Characters of ``#*$%&|<>``."""
    return _per_text(words, SYMBOLS)


def n_capitals(words: Words) -> np.ndarray:
    return _per_text(words, CAPITAL)


def n_letters(words: Words) -> np.ndarray:
    """Letters from A to Z in either case."""
    return _per_text(words, LETTER)


def _lines(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and text of the lines that hold a word, in order."""
    breaks = np.flatnonzero(words.data == ord("\n"))
    start = np.unique(np.concatenate([words.edges[:-1], breaks + 1]))
    end = np.append(start[1:], len(words.data))
    of_word = np.unique(np.searchsorted(start, words.start, "right") - 1)
    start, end = start[of_word], end[of_word]
    ended = (end > start) & (words.data[np.maximum(end, 1) - 1] == ord("\n"))
    return start, end - ended, np.searchsorted(words.edges, start, "right") - 1


def n_lines(words: Words) -> np.ndarray:
    """Lines that hold a word."""
    return np.bincount(_lines(words)[2], minlength=words.rows)


def n_dup_lines(words: Words) -> np.ndarray:
    """Lines with a word that equal an earlier line of the text."""
    start, end, row = _lines(words)
    later = _seen_before(row, range_names(words.data, start, end))[1]
    return np.bincount(row[later], minlength=words.rows)


def n_repeat_words(words: Words) -> np.ndarray:
    """Words in three-word windows that the text holds twice or more."""
    names, first = windows(words.names(), words.row, 3)
    first = first[_seen_before(words.row[first], names)[0]]
    covered = np.zeros(len(words.row) + 2, bool)
    for k in range(3):
        covered[first + k] = True
    return np.bincount(words.row[covered[:len(words.row)]], minlength=words.rows)


@dataclass(frozen=True)
class Rule:
    """Rejects a text by some measures: ``rejects`` gets them in the order named."""

    name: str
    measures: tuple[Callable[[Words], np.ndarray], ...]
    rejects: Callable[..., np.ndarray]


#: Texts too short to judge, or mostly repetition.
BASE_RULES = (
    Rule("too_short", (n_words,), lambda n: n < 50),
    Rule("repetitive", (n_repeat_words, n_words), lambda r, n: 100 * r > 50 * n),
)
#: Texts of symbols, tables, capitals, repeated lines or no real words.
STYLE_RULES = (
    Rule("symbols", (n_symbols, n_words), lambda s, n: 10 * s > 3 * n),
    Rule("repeated_lines", (n_dup_lines, n_lines), lambda d, n: 10 * d > 5 * n),
    Rule("word_length", (word_chars, n_words), lambda c, n: (c < 2 * n) | (c > 20 * n)),
    Rule("capitals", (n_capitals, n_letters), lambda c, n: 10 * c > 5 * n),
)


def _spent(rules: Sequence[Rule], text: str) -> Callable:
    """Measures every rule on every text that it gets."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text):
            words = words_of(batch.column(text))
            for k, rule in enumerate(rules):
                began = time.thread_time()
                rejected = rule.rejects(*(m(words) for m in rule.measures))
                yield pa.RecordBatch.from_pydict(
                    {"rule": [k], "seconds": [time.thread_time() - began], "rejected": [int(rejected.sum())]})
    return measure


def cheapest_order(docs: DataFrame, rules: Sequence[Rule], text: str = "text",
                   fraction: float = 0.01, seed: int = 7) -> list[Rule]:
    """The rules by texts rejected per second, highest first, as measured on a
    sample of ``fraction`` of the texts. An empty sample keeps the given order."""
    sample = docs.select(F.col(text)).sample(fraction, seed)
    rows = (sample.mapInArrow(_spent(rules, text), "rule long, seconds double, rejected long")
            .groupBy("rule").agg(F.sum("rejected").alias("rejected"), F.sum("seconds").alias("seconds")).collect())
    gain = {r.rule: r.rejected / max(r.seconds, 1e-9) for r in rows}
    return [rules[k] for k in sorted(range(len(rules)), key=lambda k: -gain.get(k, 0.0))]


def judge(docs: DataFrame, rules: Sequence[Rule] = BASE_RULES + STYLE_RULES, text: str = "text",
          report: Sequence[Callable[[Words], np.ndarray]] = (), fraction: float = 0.01) -> DataFrame:
    """Adds ``rejected_by`` to ``docs``: the name of a rule that rejects the
    text, or null if it is kept. The other columns pass through.

    ``report`` names measures that every row gets as columns as well, rejected
    or not; they are computed once and the rules reuse them. A null or empty
    text has no words. Existing columns with the names of new ones are replaced.
    """
    added = ["rejected_by", *(m.__name__ for m in report)]
    docs = docs.drop(*added)
    ordered = cheapest_order(docs, rules, text, fraction)

    def cascade(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text):
            words = words_of(batch.column(text))
            reported = {m: m(words) for m in report}
            verdict = np.full(len(batch), -1)
            for k, rule in enumerate(ordered):
                left = verdict < 0
                if not left.any():
                    break
                rest = words if left.all() else words.only(left)
                values = (reported[m] if m in reported else m(rest) for m in rule.measures)
                verdict[left & rule.rejects(*values)] = k
            names = pa.array([r.name for r in ordered] + [None], pa.string())
            columns = [names.take(pa.array(verdict % (len(ordered) + 1))), *(pa.array(v, pa.int64()) for v in reported.values())]
            yield pa.RecordBatch.from_arrays([*batch.columns, *columns], [*batch.schema.names, *added])

    fields = ", ".join(["rejected_by string", *(f"{m.__name__} long" for m in report)])
    return docs.mapInArrow(cascade, schema_with(docs, fields))


def quality_report(spark, sf_dir: str) -> DataFrame:
    """Every document with its measures and whether it is kept.

    A document fails the base rules with under 50 words, or when over half of
    its words stand in repeated three-word windows.
    """
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    measures = (n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words)
    judged = judge(docs, report=measures)
    base_failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return judged.select("doc_id", *(m.__name__ for m in measures), base_failed.alias("base_failed"),
                         F.col("rejected_by").isNull().alias("kept"), "rejected_by")
