"""Bounded, repeatable samples of labelled rows for fitting models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPREAD = 1 << 30


def sample_per_label(rows: DataFrame, label: str, most: int) -> DataFrame:
    """About ``most`` rows of each non-null ``label`` (all if it has fewer), by doc_id hash.

    The same rows are chosen on every run and in any partitioning.
    """
    counts = {r[0]: r[1] for r in rows.where(F.col(label).isNotNull()).groupBy(label).count().collect()}
    if not counts:
        return rows.limit(0)
    share = F.create_map(*[F.lit(x) for k, n in sorted(counts.items()) for x in (k, min(SPREAD, SPREAD * most // n))])
    drawn = F.pmod(F.xxhash64(F.col("doc_id"), F.lit("sample")), F.lit(SPREAD))
    return rows.where(F.col(label).isNotNull() & (drawn < F.try_element_at(share, F.col(label))))
