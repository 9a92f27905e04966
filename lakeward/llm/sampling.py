"""Choose the labelled documents that a classifier is fitted on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FOLDS, HELD_OUT_FOLD, PARTS = 4, 2, 1_000_000


def held_out() -> Column:
    """Whether a document is kept for testing: one in four, by the checksum of its doc_id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % FOLDS == HELD_OUT_FOLD, F.lit(False))


def about(rows: DataFrame, most: int) -> DataFrame:
    """All ``rows``, or an even share of about ``most`` of them chosen by the hash of doc_id."""
    share = most / max(1, rows.count())
    return rows if share >= 1 else rows.where(F.pmod(F.xxhash64("doc_id"), F.lit(PARTS)) < int(share * PARTS))
