"""What text operators hold in memory."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from leaguelens.llm.text import BATCH_BYTES, small_batches
from leaguelens.llm.token_files import encoder_of
from leaguelens.llm.toxicity import WholeTexts


def test_examples_are_indexed_in_little_memory():
    random = np.random.default_rng(1)
    examples, words = 2_000, 200
    names = random.integers(0, 50_000, examples * words).astype(np.uint64)  # made up
    times = np.ones(len(names), np.int32)
    tracemalloc.start()
    whole = WholeTexts(np.arange(examples), np.zeros(examples), np.full(examples, words), names, times)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(whole.of) == len(names) and peak < 48 * len(names)


def test_long_texts_reach_python_in_small_batches(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"bytes": [batch.nbytes]})

    texts = spark.range(0, 4_000, 1, 1).selectExpr("repeat('long text ', 1000) as text")
    with small_batches(spark):
        largest = max(r.bytes for r in texts.mapInArrow(sizes, "bytes long").collect())
    assert largest < 2 * BATCH_BYTES
    assert max(r.bytes for r in texts.mapInArrow(sizes, "bytes long").collect()) > largest


def test_tasks_of_a_worker_share_an_encoder():
    tokenizers = pytest.importorskip("tokenizers")
    definition = tokenizers.Tokenizer(tokenizers.models.BPE({"a": 0}, [])).to_str()
    assert encoder_of(definition) is encoder_of(definition)
