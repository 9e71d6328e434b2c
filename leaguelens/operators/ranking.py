"""Ranks, group maxima and top-k lists that survive a hot group.

A league can hold a large share of all teams, so no operator here puts every
row of one league (or one league and gameweek) into a single task:

* ``competition_rank`` counts rows per distinct score first (a map-side
  combined aggregation), ranks the distinct scores, and joins the rank back.
  The window runs over distinct scores only, which are few per group.
* ``rows_at_group_max`` finds the maximum with an aggregation and joins back.
* ``top_k_per_group`` filters on ``row_number() <= k``; Spark plans that as a
  partial ``WindowGroupLimit`` before the shuffle, so each task sends at most
  k rows per group onward.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def null_safe_join_condition(left: DataFrame, right: DataFrame,
                             keys: Sequence[str]) -> Column:
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return cond


def competition_rank(df: DataFrame, groups: Sequence[str], score: str,
                     name: str = "pos") -> DataFrame:
    """Adds ``name`` = 1 + the number of rows of the same group (null group
    keys form one group) with a strictly greater ``score``. Ties share a rank
    and leave a gap (1, 2, 2, 4). A null score is greater than nothing and
    smaller than nothing, so its rank is 1."""
    groups = list(groups)
    # Counted without a filter on the score, so this branch shares its input
    # plan (and its shuffle) with ``df``; null scores sort last and never
    # count as greater than a score.
    counts = df.groupBy(*groups, score).agg(F.count(F.lit(1)).alias("_n"))
    above = (Window.partitionBy(*groups).orderBy(F.desc_nulls_last(score))
             .rowsBetween(Window.unboundedPreceding, -1))
    ranks = counts.select(
        *groups, score,
        F.when(F.col(score).isNull(), F.lit(1)).otherwise(
            F.lit(1) + F.coalesce(F.sum("_n").over(above), F.lit(0))).cast("long").alias(name))
    ranks = ranks.select(*[F.col(c).alias(f"_r_{c}") for c in groups + [score]], name)
    cond = None
    for c in groups + [score]:
        piece = F.col(c).eqNullSafe(F.col(f"_r_{c}"))
        cond = piece if cond is None else cond & piece
    joined = df.join(ranks, cond, "left")
    return (joined.withColumn(name, F.coalesce(F.col(name), F.lit(1).cast("long")))
            .drop(*[f"_r_{c}" for c in groups + [score]]))


def rows_at_group_max(df: DataFrame, groups: Sequence[str], value: str) -> DataFrame:
    """Rows whose ``value`` equals the largest ``value`` of their group (null
    group keys form one group); ties keep every row, null values never win."""
    groups = list(groups)
    best = (df.groupBy(*groups).agg(F.max(value).alias("_best"))
            .select(*[F.col(c).alias(f"_g_{c}") for c in groups], "_best"))
    cond = F.col(value) == F.col("_best")
    for c in groups:
        cond = cond & F.col(c).eqNullSafe(F.col(f"_g_{c}"))
    return df.join(best, cond, "inner").drop("_best", *[f"_g_{c}" for c in groups])


def top_k_per_group(df: DataFrame, groups: Sequence[str], order: Sequence[Column],
                    k: int, name: str = "place") -> DataFrame:
    """The first ``k`` rows of each group in ``order``, numbered 1..n in
    ``name``. ``order`` must be a total order for the result to be fixed."""
    w = Window.partitionBy(*groups).orderBy(*order)
    return (df.withColumn(name, F.row_number().over(w))
            .where(F.col(name) <= k)
            .withColumn(name, F.col(name).cast("long")))
