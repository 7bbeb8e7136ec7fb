"""Row selection: top-k, previews and the rows holding a maximum."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _cols(cols: Sequence) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def top_k(df: DataFrame, column: str, k: int, tie_breakers: Sequence = ()) -> DataFrame:
    """The ``k`` rows with the largest ``column``; ties cut by ``tie_breakers``.

    Planned as a per-task top-k with a final merge of at most ``k`` rows per task.
    """
    if k < 0:
        raise ValueError(f"k must not be negative, got {k}")
    return df.orderBy(F.desc(column), *_cols(tie_breakers)).limit(k)


def preview_rows(df: DataFrame, order: Sequence, n: int = 5) -> DataFrame:
    """The first ``n`` rows in ``order``."""
    return df.orderBy(*_cols(order)).limit(n)


def argmax_all(df: DataFrame, column: str) -> DataFrame:
    """Every row whose ``column`` equals its maximum (NULL never does).

    The maximum is a scalar subquery, evaluated once and compared in the scan.
    """
    return df.where(F.col(column) == df.select(F.max(column)).scalar())


def argmax_first(df: DataFrame, column: str, order: Sequence) -> DataFrame:
    """The first row in ``order`` among those holding the maximum; NULL is skipped."""
    return df.where(F.col(column).isNotNull()).orderBy(F.desc(column), *_cols(order)).limit(1)
