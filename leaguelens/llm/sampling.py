"""Bounded samples of labelled rows, for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: str = "doc_id") -> F.Column:
    """A fifth of the documents, by the checksum of the id's digits, that no
    classifier learns from. A null id is not held out."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(False))


def about(rows: DataFrame, most: int, key: str = "doc_id") -> DataFrame:
    """All rows if there are ``most`` at most, else about so many, chosen by a
    hash of the key so that reruns agree."""
    total = rows.count()
    if total <= most:
        return rows
    return rows.where(F.xxhash64(F.col(key), F.lit(23)) / F.lit(2.0**64) + 0.5 < most / total)
