"""BPE encoding with a lexicon of frequent words.

Spark counts the words of all texts; the frequent ones go, with their token
ids, into a minimal acyclic automaton that shares the ends of words as well as
their starts. Each transition carries how many words sort before those behind
it, so that a path through the automaton sums to the word's number and thereby
to its ids. Executors map the automaton from a file. A word that it lacks is
merged by the tokenizer's own merge ranks, so the ids are exact either way.
"""

from __future__ import annotations

import io
import json
import os
import re
import unicodedata
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from functools import cached_property
from itertools import accumulate

import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from leaguelens.llm.text import schema_with, slices
from leaguelens.sources.store import materialize, shared_work_dir

#: Sorts behind every pair and every rank.
NEVER = 1 << 62
#: Pieces of text that a task remembers the ids of.
REMEMBERED = 250_000
#: Signs that Python takes for white space and the tokenizer does not.
ODD_SPACE = re.compile("[\x1c-\x1f]")
WHITE = "\t-\r \x85\xa0  -     　"
WHITE_RUN = re.compile(f"[{WHITE}]+")


def split_white(text: str | None) -> list[str]:
    """The parts of a text between white space."""
    if not text:
        return []
    return [p for p in WHITE_RUN.split(text) if p] if ODD_SPACE.search(text) else text.split()


def byte_signs() -> list[str]:
    """The sign that stands for each byte in byte-level vocabularies: itself if
    it prints, else the next free one from 256 on."""
    prints = {*range(33, 127), *range(161, 173), *range(174, 256)}
    free = iter(range(256, 512))
    return [chr(b if b in prints else next(free)) for b in range(256)]


def unassigned_signs() -> re.Pattern:
    """Any sign that Python's Unicode tables lack. A newer table may have it as a
    letter with a small form, so parts with such a sign are left to the library."""
    lacks = np.array([unicodedata.category(chr(c)) == "Cn" for c in range(0x110000)])
    edges = np.flatnonzero(np.diff(np.concatenate([[False], lacks, [False]]).astype(np.int8))).tolist()
    return re.compile("[" + "".join(f"{re.escape(chr(a))}-{re.escape(chr(b - 1))}" for a, b in zip(edges[::2], edges[1::2])) + "]")


class WordTokenizer:
    """What a tokenizer file says about words: lower case, words cut by a
    pattern, byte-level merges, and a mark at the end of a word."""

    def __init__(self, definition: str):
        parsed = json.loads(definition)
        model = parsed["model"]
        self.vocab: dict[str, int] = model["vocab"]
        self.special: dict[str, int] = {t["content"]: t["id"] for t in parsed["added_tokens"]}
        self.token = {k: t for t, k in [*self.vocab.items(), *self.special.items()]}
        self.suffix = model["end_of_word_suffix"] or ""
        self.inner = np.array([self.vocab[s] for s in byte_signs()], np.int64)
        self.final = np.array([self.vocab[s + self.suffix] for s in byte_signs()], np.int64)
        pairs = np.array([[self.vocab[a], self.vocab[b], self.vocab[a + b]] for a, b in model["merges"]], np.int64).reshape(-1, 3)
        keys = pairs[:, 0] << 16 | pairs[:, 1]
        order = np.argsort(keys)
        self.pairs = np.append(keys[order], NEVER)
        # A pair's rank and what it becomes, in one number that sorts by rank.
        self.becomes = np.append((np.arange(len(pairs)) << 16 | pairs[:, 2])[order], NEVER)
        pattern = next(p["pattern"]["Regex"] for p in parsed["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.definition = definition
        self.unassigned = unassigned_signs()
        self.pattern = regex.compile(pattern.replace(r"\s", WHITE))
        self.between = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None

    @cached_property
    def library(self) -> Tokenizer:
        whole = Tokenizer.from_str(self.definition)
        whole.no_truncation()
        whole.no_padding()
        return whole

    def words(self, part: str) -> list[str | int]:
        """The words of a part without white space; a special token is its id."""
        if self.between and self.between.search(part):
            return [w for p in self.between.split(part) if p for w in ([self.special[p]] if p in self.special else self.words(p))]
        if not part.isascii():
            part = unicodedata.normalize("NFC", part).replace("Σ", "σ")  # sigma has one small form here
        return self.pattern.findall(part.lower())

    def merge(self, words: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of words by their merges, and the number of ids of each.

        In every round, each word merges all places of its pair of lowest rank,
        from the left; words without a pair to merge are done.
        """
        encoded = [w.encode() for w in words]
        length = np.array([len(w) for w in encoded], np.int64)
        data = np.frombuffer(b"".join(encoded), np.uint8)
        ids = self.inner[data]
        ends = np.cumsum(length) - 1
        ids[ends] = self.final[data[ends]]
        word = np.repeat(np.arange(len(words)), length)
        done_ids, done_words = [], []
        while len(ids):
            key = np.append(ids[:-1] << 16 | ids[1:], NEVER)
            key[np.flatnonzero(np.append(word[1:] != word[:-1], True))] = NEVER
            at = np.searchsorted(self.pairs, key)
            found = np.where(self.pairs[at] == key, self.becomes[at], NEVER)
            first = np.flatnonzero(np.diff(word, prepend=-1))
            best = np.repeat(np.minimum.reduceat(found, first), np.diff(np.append(first, len(word))))
            open_words = best != NEVER
            done_ids.append(ids[~open_words])
            done_words.append(word[~open_words])
            merges = np.flatnonzero(open_words & (found == best))
            run = np.flatnonzero(np.diff(merges, prepend=-2) != 1)  # "aaa" merges its first two only
            within = np.arange(len(merges)) - np.repeat(run, np.diff(np.append(run, len(merges))))
            merges = merges[within % 2 == 0]
            ids[merges] = best[merges] & 0xFFFF
            open_words[merges + 1] = False
            ids, word = ids[open_words], word[open_words]
        ids, word = np.concatenate([*done_ids, ids]), np.concatenate([*done_words, word])
        return ids[np.argsort(word, kind="stable")], np.bincount(word, minlength=len(words))


class Lexicon:
    """A minimal acyclic automaton over words, with token ids as outputs."""

    def __init__(self, packed: np.ndarray):
        ends = np.cumsum(packed[1:1 + packed[0]]) + 1 + packed[0]
        self.keys, self.target, self.before, self.accepts, self.offsets, self.ids = (
            packed[b - n:b] for n, b in zip(packed[1:1 + packed[0]], ends))

    @staticmethod
    def compile(outputs: dict[str, Sequence[int]]) -> np.ndarray:
        """One array of integers that holds the whole automaton. Words go in by
        their bytes in order, and a state is settled once no later word passes
        it; states with the same words behind them become one."""
        words = sorted((w.encode(), ids) for w, ids in outputs.items() if w)
        settled: dict[tuple, int] = {}
        states: list[tuple] = []
        size: list[int] = []

        def settle(accepts: bool, edges: list[tuple[int, int]]) -> int:
            form = (accepts, *edges)
            if form not in settled:
                settled[form] = len(states)
                states.append(form)
                size.append(accepts + sum(size[t] for _, t in edges))
            return settled[form]

        path: list[list] = [[False, []]]  # open states along the last word
        last = b""
        for word, _ in [*words, (b"", ())]:
            shared = len(os.path.commonprefix([last, word]))
            while len(path) > shared + 1:
                accepts, edges = path.pop()
                path[-1][1].append((last[len(path) - 1], settle(accepts, edges)))
            path.extend([False, []] for _ in word[shared:])
            if word:
                path[-1][0] = True
            last = word
        root = settle(*path[0])
        keys, target, before = [], [], []
        for state, (accepts, *edges) in enumerate(states):
            passed = int(accepts)
            for byte, to in edges:
                keys.append((state + 1 if state != root else 0) << 8 | byte)
                target.append(to + 1)
                before.append(passed)
                passed += size[to]
        order = np.argsort(keys, kind="stable")
        parts = [np.array(x, np.int64)[order] for x in (keys, target, before)]
        parts.append(np.array([states[root][0], *(s[0] for s in states)], np.int64))
        parts.append(np.cumsum([0, *(len(ids) for _, ids in words)]))
        parts.append(np.array([i for _, ids in words for i in ids], np.int64))
        return np.concatenate([[len(parts)], [len(p) for p in parts], *parts]).astype(np.int64)

    def numbers(self, words: Sequence[str]) -> np.ndarray:
        """The number of each word, or -1; all words take each step together."""
        encoded = [w.encode() for w in words]
        length = np.array([len(w) for w in encoded], np.int64)
        start = np.cumsum(length) - length
        data = np.frombuffer(b"".join(encoded), np.uint8)
        state, number = np.zeros(len(words), np.int64), np.zeros(len(words), np.int64)
        alive, at = np.flatnonzero(length > 0) if len(self.keys) else np.zeros(0, np.int64), 0
        found = np.full(len(words), -1)
        while len(alive):
            key = state[alive] << 8 | data[start[alive] + at]
            edge = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            hit = self.keys[edge] == key
            alive, edge, at = alive[hit], edge[hit], at + 1
            state[alive] = self.target[edge]
            number[alive] += self.before[edge]
            ended = length[alive] == at
            done = alive[ended & (self.accepts[state[alive]] > 0)]
            found[done] = number[done]
            alive = alive[~ended]
        return found


def frequent_words(docs: DataFrame, tokenizer: WordTokenizer, most: int, text: str = "text") -> list[str]:
    """The frequent words of all texts, ``most`` at the most. A word counts in
    those tasks in which it occurs twice or more; one that is frequent overall
    does. Words about as frequent as each other are taken together or not at all,
    so that only words that are taken leave their tasks."""
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts: Counter = Counter()
        words: Counter = Counter()

        def fold() -> None:
            for part, n in parts.items():
                if n > 1:
                    for word in shared.value.words(part):
                        if isinstance(word, str) and len(word) < 64:
                            words[word] += n
            parts.clear()

        for batch in slices(batches, text):
            for one in batch.column(text).to_pylist():
                parts.update(split_white(one))
            if len(parts) > 4 * REMEMBERED:
                fold()
        fold()
        names = list(words)
        for at in range(0, len(names), 50_000):
            part = names[at:at + 50_000]
            yield pa.RecordBatch.from_pydict({"word": pa.array(part, pa.string()), "n": pa.array([words[w] for w in part], pa.int64())})

    counted = docs.select(text).mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    counted = materialize(docs.sparkSession, counted.withColumn("level", F.floor(8 * F.log2("n"))), "word-counts")
    levels = sorted(((r.level, r.words) for r in counted.groupBy("level").agg(F.count("*").alias("words")).collect()), reverse=True)
    fits = [level for (level, _), total in zip(levels, accumulate(words for _, words in levels)) if total <= most]
    return sorted(r.word for r in counted.where(F.col("level") >= min(fits)).select("word").collect()) if fits else []


def publish(spark, lexicon: np.ndarray) -> str:
    """Puts the automaton where every executor gets a file of its own to map;
    returns the file's name there."""
    name = "lexicon.npy"
    folder = shared_work_dir(spark, "lexicon")
    file = io.BytesIO()
    np.save(file, lexicon)
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder}/{os.path.basename(folder)}-{name}")
    out = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(path)
    try:
        out.write(file.getvalue())
    finally:
        out.close()
    spark.sparkContext.addFile(path.toString())
    return path.getName()


class WordEncoder:
    """Ids and decoded text of whole texts, each distinct part worked out once."""

    def __init__(self, tokenizer: WordTokenizer, lexicon: Lexicon):
        self.tokenizer, self.lexicon = tokenizer, lexicon
        self.known: dict[str, tuple[bytes, str]] = {}

    def _word_ids(self, words: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words one after the other, and the number of ids of each."""
        number = self.lexicon.numbers(words)
        seen, unseen = np.flatnonzero(number >= 0), np.flatnonzero(number < 0)
        merged, count = self.tokenizer.merge([words[k] for k in unseen])
        source = np.concatenate([self.lexicon.ids, merged])
        start, length = np.zeros(len(words), np.int64), np.zeros(len(words), np.int64)
        start[seen], length[seen] = self.lexicon.offsets[number[seen]], np.diff(self.lexicon.offsets)[number[seen]]
        start[unseen], length[unseen] = len(self.lexicon.ids) + np.cumsum(count) - count, count
        into = np.cumsum(length) - length
        return source[np.arange(int(length.sum())) + np.repeat(start - into, length)], length

    def _learn(self, parts: Iterable[str]) -> None:
        token = self.tokenizer.token
        plain, words, ends = [], [], []
        for part in parts:
            if not part.isascii() and self.tokenizer.unassigned.search(part):
                ids = self.tokenizer.library.encode(part, add_special_tokens=False).ids
                self.known[part] = np.array(ids, "<u4").tobytes(), " ".join([token[i] for i in ids])
                continue
            found = self.tokenizer.words(part)
            if any(isinstance(w, int) for w in found):  # special tokens are rare
                ids = [i for w in found for i in ([w] if isinstance(w, int) else self._word_ids([w])[0].tolist())]
                self.known[part] = np.array(ids, "<u4").tobytes(), " ".join([token[i] for i in ids])
            else:
                plain.append(part)
                words.extend(found)
                ends.append(len(words))
        ids, length = self._word_ids(words)
        cuts = np.concatenate([[0], np.cumsum(length)])[[0, *ends]].tolist()
        data, tokens = ids.astype("<u4").tobytes(), [token[i] for i in ids.tolist()]
        for part, a, b in zip(plain, cuts, cuts[1:]):
            self.known[part] = data[4 * a:4 * b], " ".join(tokens[a:b])

    def encode(self, texts: Sequence[str | None]) -> tuple[list[bytes], list[str]]:
        """The ids as little-endian 32-bit integers, and their tokens joined by blanks."""
        parts = [split_white(t) for t in texts]
        if len(self.known) > REMEMBERED:
            self.known = {}
        self._learn(set().union(*parts) - self.known.keys())
        found = [list(map(self.known.__getitem__, p)) for p in parts]
        return [b"".join([i for i, _ in f]) for f in found], [" ".join([t for _, t in f]) for f in found]


def encode(docs: DataFrame, definition: str, text: str = "text", lexicon_words: int = 50_000) -> DataFrame:
    """Adds ``ids``, little-endian 32-bit integers, and ``decoded``, the text
    that the tokenizer decodes them to.

    A null or empty text has no ids and decodes to the empty text. Existing
    columns with these names are replaced.
    """
    docs = docs.drop("ids", "decoded")
    spark = docs.sparkSession
    tokenizer = WordTokenizer(definition)
    words = frequent_words(docs, tokenizer, lexicon_words, text)
    ids, length = tokenizer.merge(words)
    name = publish(spark, Lexicon.compile(dict(zip(words, np.split(ids, np.cumsum(length)[:-1])))))
    shared = spark.sparkContext.broadcast(tokenizer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(shared.value, Lexicon(np.load(SparkFiles.get(name), mmap_mode="r")))
        for batch in slices(batches, text, 1 << 20):
            ids, decoded = encoder.encode(batch.column(text).to_pylist())
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(ids, pa.binary()), pa.array(decoded, pa.string())],
                                             [*batch.schema.names, "ids", "decoded"])

    return docs.mapInArrow(run, schema_with(docs, "ids binary, decoded string"))


def definition_of(tokenizer: str) -> str:
    """A tokenizer file from the folder that TOKENIZER_DIR names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], tokenizer), encoding="utf-8") as file:
        return file.read()


def encoded_documents(spark, sf_dir: str, tokenizer: str = "word_bpe_49k.json") -> DataFrame:
    """Digests of the ids of every document and of the text that they decode to."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return encode(docs, definition_of(tokenizer)).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
