"""Token ids in directly addressable files.

An id is split into chunks of eight bits. The first level holds the lowest
chunk of every id with one bit that says whether the id goes on; the next level
holds the second chunk of those that do, and so on. A directory counts the set
bits before each 512th, so the place of any token's further chunks is known
without decoding what stands before it. Files are Parquet: a row is a segment
of whole documents with its levels, so Spark writes, commits and reads them in
any store.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leaguelens.llm.text import slices
from leaguelens.sources.store import materialize, shared_work_dir

#: Tokens after which a segment ends with the current document.
SEGMENT_TOKENS = 1 << 18
#: Bits between two entries of a rank directory.
RANK_BITS = 512
#: Pieces of text that a task remembers the ids of.
REMEMBERED = 300_000

SEGMENT = "part long, segment long, start long, doc_ids array<long>, ends array<long>, chunks array<binary>, goes_on array<binary>, ranks array<binary>"

#: A plain word with the blank before it, or white space and what follows up to
#: the next. No token crosses the end of such a piece.
PIECE = re.compile(r" ?[^\W\d_]+(?![^\s.,!?|])|\s*\S+|\s+")
#: How the vocabulary writes a blank.
BLANK = "\u0120"
#: Signs that Python takes for white space and the tokenizer does not.
ODD_SPACE = re.compile("[\x1c-\x1f]")


def pack(ids: np.ndarray) -> tuple[list[bytes], list[bytes], list[bytes]]:
    """The levels of some ids: chunks, continuation bits and rank directories."""
    chunks, goes_on, ranks = [], [], []
    rest = ids.astype(np.uint32)
    while True:
        chunks.append((rest & 0xFF).astype(np.uint8).tobytes())
        rest = rest >> 8
        more = rest > 0
        goes_on.append(np.packbits(more, bitorder="little").tobytes())
        before = np.concatenate([[0], np.cumsum(more, dtype=np.uint32)])[:-1] if len(more) else np.zeros(0, np.uint32)
        ranks.append(before[::RANK_BITS].astype("<u4").tobytes())
        rest = rest[more]
        if not len(rest):
            return chunks, goes_on, ranks


def token_at(chunks: Sequence[bytes], goes_on: Sequence[bytes], ranks: Sequence[bytes], at: int) -> int:
    """The id at one place of a segment, from a few bytes of each level."""
    token = 0
    for level in range(len(chunks)):
        token |= chunks[level][at] << 8 * level
        bits = goes_on[level]
        if not bits[at >> 3] >> (at & 7) & 1:
            break
        block = at // RANK_BITS
        before = int.from_bytes(bits[block * RANK_BITS // 8:(at >> 3) + 1], "little") & ((1 << at - block * RANK_BITS) - 1)
        at = int.from_bytes(ranks[level][4 * block:4 * block + 4], "little") + before.bit_count()
    return token


def unpack(chunks: Sequence[bytes], goes_on: Sequence[bytes]) -> np.ndarray:
    """All ids of a segment."""
    ids = np.frombuffer(chunks[0], np.uint8).astype(np.uint32)
    where = np.arange(len(ids))
    for level in range(1, len(chunks)):
        bits = np.unpackbits(np.frombuffer(goes_on[level - 1], np.uint8), count=len(where), bitorder="little")
        where = where[bits.astype(bool)]
        ids[where] |= np.frombuffer(chunks[level], np.uint8).astype(np.uint32) << np.uint32(8 * level)
    return ids


class PieceEncoder:
    """Ids of whole texts, with each distinct piece of text encoded once."""

    def __init__(self, tokenizer_json: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs the tasks side by side
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.known: dict[str, bytes] = {}
        self.opens_word = np.zeros(self.tokenizer.get_vocab_size(), bool)
        self.opens_word[[k for token, k in self.tokenizer.get_vocab().items() if token[0] == BLANK]] = True

    def _ids(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(x.ids, "<u4").tobytes() for x in found]

    def _learn(self, pieces: set[str]) -> None:
        """Encodes new pieces; plain words go many at a time, and their ids are
        parted where a token opens with the blank."""
        words = [p for p in pieces if p[0] == " " and p[1:].isalpha()]
        others = list(pieces.difference(words))
        self.known.update(zip(others, self._ids(others)))
        ids = self._ids(["".join(words[at:at + 128]) for at in range(0, len(words), 128)])
        ids = np.frombuffer(b"".join(ids), "<u4")
        cuts = (4 * np.flatnonzero(self.opens_word[ids])).tolist() + [4 * len(ids)]
        data = ids.tobytes()
        self.known.update(zip(words, (data[a:b] for a, b in zip(cuts, cuts[1:]))))

    def encode(self, texts: Sequence[str | None]) -> list[bytes]:
        """For each text its ids as little-endian 32-bit integers; null is empty."""
        pieces = [[] if not t or ODD_SPACE.search(t) else PIECE.findall(t) for t in texts]
        if len(self.known) > REMEMBERED:
            self.known = {}
        self._learn(set().union(*pieces) - self.known.keys())
        out = [b"".join(map(self.known.__getitem__, p)) for p in pieces]
        for k, text in enumerate(texts):
            if text and not pieces[k]:
                out[k] = self._ids([text])[0]
        return out


@lru_cache(maxsize=1)
def encoder_of(tokenizer_json: str) -> PieceEncoder:
    """One encoder for all tasks that a Python worker runs after each other: the
    tokenizer is read once, and pieces known from one task serve the next."""
    return PieceEncoder(tokenizer_json)


def write_tokens(docs: DataFrame, tokenizer_json: str, path: str, end_id: int, doc_id: str = "doc_id", text: str = "text") -> None:
    """Encodes every text, appends ``end_id`` and writes the ids in order of ``doc_id``.

    Null and empty texts have the end id alone. Null ids come first; documents
    with equal ids follow each other by text.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)
    end = np.array([end_id], "<u4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = encoder_of(shared.value), TaskContext.get().partitionId()
        segment, start = 0, 0
        ids: list[int | None] = []
        parts: list[bytes] = []

        def finished() -> pa.RecordBatch:
            ends = np.cumsum([len(p) // 4 for p in parts])
            levels = pack(np.frombuffer(b"".join(parts), "<u4"))
            values = [[part], [segment], [start], [ids], [ends], *([x] for x in levels)]
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), *[pa.list_(pa.binary())] * 3]
            names = ["part", "segment", "start", "doc_ids", "ends", "chunks", "goes_on", "ranks"]
            return pa.RecordBatch.from_arrays([pa.array(v, k) for v, k in zip(values, kinds)], names)

        held = 0
        for batch in slices(batches, "text", 1 << 20):
            for one, found in zip(batch.column("doc_id").to_pylist(), encoder.encode(batch.column("text").to_pylist())):
                ids.append(one)
                parts.append(found + end)
                held += len(found) // 4 + 1
                if held >= SEGMENT_TOKENS:
                    yield finished()
                    segment, start, held, ids, parts = segment + 1, start + held, 0, [], []
        if ids:
            yield finished()

    ordered = (docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text"))
    ordered.mapInArrow(encode, SEGMENT).write.parquet(path)


def read_documents(spark, path: str) -> DataFrame:
    """One row for each written document: doc_id, its ``start`` among all
    tokens, ``n_tokens``, and ``ids``, little-endian 32-bit integers."""
    segments = spark.read.parquet(path)
    parts = segments.groupBy("part").agg(F.sum(F.element_at("ends", -1)).alias("tokens"))  # a row for each written partition
    before = F.coalesce(F.sum("tokens").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = materialize(spark, parts.select("part", before.alias("before")), "token-parts")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(len(batch)):
                row = {name: batch.column(name)[k].as_py() for name in batch.schema.names}
                ids = unpack(row["chunks"], row["goes_on"])
                starts = [0, *row["ends"][:-1]]
                yield pa.RecordBatch.from_pydict({
                    "doc_id": pa.array(row["doc_ids"], pa.int64()), "start": np.array(starts) + row["start"] + row["before"],
                    "n_tokens": np.diff([0, *row["ends"]]), "ids": pa.array([ids[a:b].astype("<u4").tobytes() for a, b in zip(starts, row["ends"])], pa.binary())})

    return segments.join(parts, "part").drop("ranks").mapInArrow(decode, "doc_id long, start long, n_tokens long, ids binary")


def tokenized_documents(spark, sf_dir: str, tokenizer: str = "byte_bpe_50k.json", end_id: int = 2) -> DataFrame:
    """Writes the tokens of all documents and reads them back, with a checksum of each document's ids."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], tokenizer), encoding="utf-8") as file:
        definition = file.read()
    path = shared_work_dir(spark, "tokens")
    write_tokens(spark.read.parquet(f"{sf_dir}/documents.parquet"), definition, path, end_id)
    return read_documents(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
