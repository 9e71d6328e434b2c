"""Keeping the latest landed version of each key.

Snapshots are landed again and again, so every canonical table keeps one row
per key: the one fetched last. A window numbers the rows of a key and only the
first stays. Spark applies that limit before the shuffle too, so each task sends
one row per key and a key that holds a large share of the rows never reaches
one task whole.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                   values: Sequence[str] | None = None) -> DataFrame:
    """One row per distinct ``keys``: the values of the row that is largest in
    ``order`` (compared left to right). Rows with equal ``order`` are expected
    to be equal; if not, any one of them is kept.

    ``values`` defaults to every column outside ``keys``.
    """
    keys = list(keys)
    if values is None:
        values = [c for c in df.columns if c not in keys]
    newest_first = Window.partitionBy(*keys).orderBy(*[F.desc_nulls_last(c) for c in order])
    return (df.withColumn("_age", F.row_number().over(newest_first))
            .where(F.col("_age") == 1)
            .select(*keys, *values))
