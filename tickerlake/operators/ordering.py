"""Sorted outputs of marts and snapshots."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def ordered_series(df: DataFrame, columns: Sequence[str], group: str = "ticker",
                   date_col: str = "trading_date") -> DataFrame:
    """Chosen columns ordered by group, then date (a global range sort)."""
    return df.select(*columns).orderBy(F.col(group).asc(), F.col(date_col).asc())


def sort_by_metric(df: DataFrame, metric: str, ascending: bool = True,
                   tie: str | None = "ticker") -> DataFrame:
    """Full sort by one metric, up or down; missing values last either way."""
    key = F.col(metric).asc_nulls_last() if ascending else F.col(metric).desc_nulls_last()
    keys = [key] + ([F.col(tie).asc()] if tie and tie in df.columns else [])
    return df.orderBy(*keys)
