"""Mixes sources to target weights, to the word where the texts allow it.

Every source gets a budget of words. Whole passes over the source use up most
of it; the rest is filled by a subset of its documents whose sizes sum to the
remaining budget. Documents are dealt to that subset in a seeded random order,
and the last of them, a pool of about a thousand, are chosen by a bounded
knapsack over the number of documents of each exact length.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leaguelens.llm.text import schema_with, slices, words_of
from leaguelens.sources.store import materialize

#: Documents of a source among which the knapsack chooses.
POOL_DOCS = 1000
#: Budget in words, up to which the knapsack is solved exactly.
EXACT_WORDS = 1 << 16


def with_size(docs: DataFrame, text: str = "text") -> DataFrame:
    """Adds ``size``, the number of words of the text (null: 0)."""
    docs = docs.drop("size")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text):
            sizes = pa.array(words_of(batch.column(text)).counts(), pa.int64())
            yield pa.RecordBatch.from_arrays([*batch.columns, sizes], [*batch.schema.names, "size"])

    return docs.mapInArrow(count, schema_with(docs, "size long"))


def budgets(totals: DataFrame, weights: Sequence[float], limit: float) -> DataFrame:
    """Adds ``target`` to one row for each source with its ``source_size``.

    Sources by code point, null last, have the weights in turn. All budgets sum
    to the words of all sources; none is over ``limit`` times its source, and
    what it would have above that goes to the others by weight. The budget is
    thus the smaller of the limit and one common level times the weight.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), (place % len(weights) + 1).cast("int"))
    most = limit * F.col("source_size")
    rows = totals.withColumn("_weight", weight).withColumn("_fills", most / F.col("_weight"))
    # With the sources in the order in which they reach their limits, the level
    # is the highest of those found with all sources before at their limits.
    before = Window.orderBy("_fills", F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    every = Window.orderBy(F.lit(1)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left = F.sum("source_size").over(every) - F.coalesce(F.sum(most).over(before), F.lit(0.0))
    open_weight = F.sum("_weight").over(every) - F.coalesce(F.sum("_weight").over(before), F.lit(0.0))
    rows = rows.withColumn("_level", left / open_weight)
    level = F.max("_level").over(every)
    return (rows.withColumn("target", F.least(most.cast("double"), level * F.col("_weight")))
            .select("source", "source_size", "source_docs", "target"))


def fill(sizes: np.ndarray, budget: int) -> np.ndarray:
    """Marks items whose sizes sum as near to ``budget`` as can be.

    Items are taken in the order given while over ``EXACT_WORDS`` of the budget
    would remain. The rest is a knapsack over the number of items of each size:
    items of one size are interchangeable, so the first of them are taken.
    """
    taken = np.zeros(len(sizes), bool)
    for k, size in enumerate(sizes):
        if size and budget - size >= EXACT_WORDS:
            taken[k], budget = True, budget - size
    open_items = np.flatnonzero(~taken & (sizes > 0) & (sizes <= 2 * budget))
    if budget <= 0 or not len(open_items):
        return taken
    lengths, counts = np.unique(sizes[open_items], return_counts=True)
    parts = []  # 1, 2, 4 ... items of one length, and what is left of their number
    for length, count in zip(lengths.tolist(), counts.tolist()):
        step = 1
        while count:
            step = min(step, count)
            parts.append((length, step))
            count, step = count - step, 2 * step
    reached = np.zeros(2 * budget + 1, bool)
    reached[0] = True
    last_part = np.full(len(reached), -1)
    for k, (length, step) in enumerate(parts):
        size = length * step
        if size < len(reached):
            new = np.flatnonzero(reached[:len(reached) - size] & ~reached[size:]) + size
            last_part[new] = k
            reached[new] = True
    sums = np.flatnonzero(reached)
    total = int(sums[np.argmin(np.abs(sums - budget))])
    wanted: dict[int, int] = {}
    while total:
        length, step = parts[last_part[total]]
        wanted[length] = wanted.get(length, 0) + step
        total -= length * step
    for length, count in wanted.items():
        taken[open_items[sizes[open_items] == length][:count]] = True
    return taken


def _pick(items: pa.Table) -> pa.Table:
    """Chooses from the pool of one source; its rows are in no given order."""
    items = items.sort_by("draw")
    chosen = fill(items.column("size").to_numpy(), int(items.column("budget")[0].as_py()))
    return items.select(["source", "draw"]).filter(pa.array(chosen))


def mix(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), limit: int = 3, doc_id: str = "doc_id",
        source: str = "source", text: str = "text", seed: int = 17) -> DataFrame:
    """Adds to every document ``size``, its source's ``source_size`` and
    ``target``, and ``copies``, how often the mix takes it (0 to ``limit``).

    The choice depends on ids, sizes and the seed only, so that reruns agree.
    Rows alike in source, id and size are taken together. A null source is a
    source of its own; empty texts add no words. Existing columns with the
    names of new ones are replaced.
    """
    docs = with_size(docs.drop("source_size", "target", "copies"), text)
    draw = F.xxhash64(F.col(doc_id), F.col("size"), F.lit(seed))
    sized = materialize(docs.sparkSession, docs.select(F.col(source).alias("source"), "size", draw.alias("draw")), "sizes")
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("source_docs"))
    plan = budgets(totals, weights, limit)
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size") + 1e-9)).otherwise(0)
    plan = (plan.withColumn("passes", passes.cast("int"))
            .withColumn("rest", F.greatest(F.lit(0), F.round(F.col("target") - F.col("passes") * F.col("source_size")).cast("long")))
            .withColumn("slots", F.greatest(F.lit(1), (F.col("source_docs") / POOL_DOCS).cast("long"))))
    plan = materialize(docs.sparkSession, plan, "budgets")

    def slot(drawn: Column, slots: str = "slots") -> Column:  # documents of a source fall evenly into its slots
        return F.floor((drawn / F.lit(2.0**64) + 0.5) * F.col(slots))

    own = F.col("s.source").eqNullSafe(F.col("p.source"))
    slots = (sized.alias("s").join(plan.alias("p"), own).groupBy("p.source", slot(F.col("draw")).alias("slot"))
             .agg(F.sum("size").alias("words"), F.first("rest").alias("rest")))
    so_far = F.sum("words").over(Window.partitionBy("source").orderBy("slot"))
    pools = (slots.withColumn("so_far", so_far).where("so_far - words < rest and so_far >= rest")
             .select("source", F.col("slot").alias("pool"), (F.col("rest") - F.col("so_far") + F.col("words")).alias("budget")))
    plan = (plan.alias("p").join(pools.alias("s"), own, "left")
            .select("p.*", F.coalesce("pool", F.lit(0)).alias("pool"), F.coalesce("budget", F.lit(0)).alias("budget")))
    plan = materialize(docs.sparkSession, plan, "pools")
    pool = (sized.alias("s").join(plan.alias("p"), own).where((slot(F.col("draw")) == F.col("pool")) & (F.col("budget") > 0))
            .groupBy("p.source", "draw").agg(F.sum("size").alias("size"), F.first("budget").alias("budget")))
    picked = pool.groupBy("source").applyInArrow(_pick, "source string, draw long")
    picked = materialize(docs.sparkSession, picked, "picked")

    share = plan.select(F.col("source").alias("_source"), "source_size", "target",
                        *[F.col(name).alias(f"_{name}") for name in ("passes", "slots", "pool")])
    picked = picked.select(F.col("source").alias("_picked_source"), F.col("draw").alias("_picked"))
    drawn = docs.withColumn("_draw", draw)
    extra = F.when(F.col("_picked").isNotNull() | (slot(F.col("_draw"), "_slots") < F.col("_pool")), 1).otherwise(0)
    return (drawn.join(share, drawn[source].eqNullSafe(F.col("_source")))
            .join(picked, (F.col("_draw") == F.col("_picked")) & F.col("_source").eqNullSafe(F.col("_picked_source")), "left")
            .select(*(drawn[c] for c in docs.columns), "source_size", "target",
                    F.when(F.col("size") > 0, F.col("_passes") + extra).otherwise(1).alias("copies")))


def mixed_documents(spark, sf_dir: str) -> DataFrame:
    """What the mix of all documents takes of each, with weights 5, 2 and 1."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "source", "text")
    return mix(docs).select("doc_id", "size", "source_size", "target",
                            (F.col("size") * F.col("copies")).alias("taken"), "source", "copies")
