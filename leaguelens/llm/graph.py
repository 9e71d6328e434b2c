"""Connected components of links between numbers, as Spark joins."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leaguelens.sources.store import materialize

#: Links that a task contracts at a time.
FOREST_LINKS = 1 << 20


def roots(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The numbers in some links, and the smallest number that each reaches."""
    nodes, ends = np.unique(np.concatenate([left, right]), return_inverse=True)
    a, b = ends[:len(left)], ends[len(left):]
    root = np.arange(len(nodes))
    while True:
        low = np.minimum(root[a], root[b])
        np.minimum.at(root, root[a], low)
        np.minimum.at(root, root[b], low)
        while (root != root[root]).any():
            root = root[root]
        if (root[a] == root[b]).all():
            return nodes, nodes[root]


def _forest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replaces the links of a task by fewer that connect the same numbers."""
    held: list[np.ndarray] = []

    def contracted() -> np.ndarray:
        links = np.concatenate(held, axis=1) if held else np.zeros((2, 0), np.int64)
        nodes, root = roots(*links)
        return np.array([nodes[nodes != root], root[nodes != root]])

    for batch in batches:
        held.append(np.array([batch.column(0).to_numpy(), batch.column(1).to_numpy()]))
        if sum(h.shape[1] for h in held) > FOREST_LINKS:
            held = [contracted()]
            if held[0].shape[1] > FOREST_LINKS // 2:
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in held.pop()], ["high", "low"])
    yield pa.RecordBatch.from_arrays([pa.array(x) for x in contracted()], ["high", "low"])


def components(links: DataFrame) -> DataFrame:
    """Columns ``node`` and ``component``, the smallest number that the node
    reaches, for every node that reaches a smaller one.

    ``links`` has two columns of numbers without nulls. Each round hangs the
    larger neighbours of every node, then its smaller ones, under the smallest
    (alternating star contraction), until nothing changes; a node with very
    many links is met by aggregation and by joins that Spark can split.
    """
    spark = links.sparkSession
    left, right = links.columns
    links = links.select(F.col(left).cast("long").alias("high"), F.col(right).cast("long").alias("low"))
    form = "high long, low long"
    links = materialize(spark, links.mapInArrow(_forest, form), "links")
    state = None
    while True:
        both = links.union(links.select("low", "high")).toDF("node", "other")
        least = both.groupBy("node").agg(F.min("other").alias("least")).select("node", F.least("node", "least").alias("least"))
        large = both.where("other > node").join(least, "node").select(F.col("other").alias("high"), F.col("least").alias("low")).distinct()
        least = large.groupBy("high").agg(F.min("low").alias("least"))
        small = large.join(least, "high").where("low != least").select("low", "least").union(least).toDF("high", "low").distinct()
        links = materialize(spark, small, "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if now == state:
            return links.toDF("node", "component")
        state = now
