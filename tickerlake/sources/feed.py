"""Reshaping of quote-feed downloads into long bars.

A download is a wide panel: one row per session ``Date`` and one struct
column per requested ticker with the fields Open, High, Low, Close,
Adj Close and Volume. A ticker that was not requested is a NULL struct.
"""

from __future__ import annotations

import warnings
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickerlake.functions.bars import nan_to_null

# Feed field names and the long-schema names they become, in output order.
FEED_FIELDS = (
    ("Open", "open"),
    ("High", "high"),
    ("Low", "low"),
    ("Close", "close"),
    ("Adj Close", "adjusted_close"),
    ("Volume", "volume"),
)
LONG_COLUMNS = ["ticker", "date"] + [name for _, name in FEED_FIELDS]


def ticker_columns(panel: DataFrame) -> list[str]:
    """Names of the per-ticker struct columns of a panel."""
    return [f.name for f in panel.schema.fields if isinstance(f.dataType, T.StructType)]


def _id_columns(panel: DataFrame, ids: Sequence[str]) -> list[str]:
    return [c for c in ids if c in panel.columns]


def bar_fields(bar: str) -> list[Column]:
    """The feed fields of a bar struct under their long names."""
    return [nan_to_null(F.col(f"{bar}.`{src}`")).alias(dst) for src, dst in FEED_FIELDS]


def flat_fields() -> list[Column]:
    """The feed fields of a flat single-ticker panel under their long names."""
    return [nan_to_null(F.col(f"`{src}`")).alias(dst) for src, dst in FEED_FIELDS]


def conform_columns(panel: DataFrame, ticker: str, ids: Sequence[str] = ("request_id",)) -> DataFrame:
    """One ticker's bars in the long schema.

    Keeps rows whose struct is non-NULL, adds the ticker exactly as the
    column name, renames the feed fields (``Adj Close`` to
    ``adjusted_close``), turns NaN into NULL and fixes the column order.
    A flat single-ticker panel (the six fields as top-level columns) is
    accepted too.
    """
    keep = _id_columns(panel, ids)
    if ticker in panel.columns:
        rows = panel.where(F.col(f"`{ticker}`").isNotNull())
        fields = [nan_to_null(F.col(f"`{ticker}`").getField(src)).alias(dst)
                  for src, dst in FEED_FIELDS]
    elif all(src in panel.columns for src, _ in FEED_FIELDS):
        rows = panel
        fields = flat_fields()
    else:
        raise ValueError(f"panel has no column for ticker {ticker!r}")
    return rows.select(*keep, F.lit(ticker).alias("ticker"), F.col("Date").alias("date"), *fields)


def wide_to_long(panel: DataFrame, tickers: Sequence[str] | None = None,
                 ids: Sequence[str] = ("request_id",)) -> DataFrame:
    """All requested tickers of a panel as long rows, in one scan.

    One row per panel row and ticker whose struct is non-NULL, including
    rows whose fields are all NaN (now NULL). Nothing is dropped or
    deduplicated. A flat panel (the fields as top-level columns) is taken as
    the bars of the one requested ticker. A requested ticker absent from the panel is skipped with a
    warning; if none is present this raises.
    """
    available = ticker_columns(panel)
    if not available and all(src in panel.columns for src, _ in FEED_FIELDS):
        if tickers is None or len(tickers) != 1:
            raise ValueError("a flat panel holds one ticker, which must be named")
        return conform_columns(panel, tickers[0], ids)
    requested = list(tickers) if tickers is not None else available
    present = [t for t in requested if t in available]
    for t in requested:
        if t not in available:
            warnings.warn(f"ticker {t!r} is not in the panel; skipped", stacklevel=2)
    if not present:
        raise ValueError("none of the requested tickers is in the panel")
    keep = _id_columns(panel, ids)
    entries = F.array(*[F.struct(F.lit(t).alias("ticker"), F.col(f"`{t}`").alias("bar"))
                        for t in present])
    exploded = panel.select(*keep, F.col("Date").alias("date"), F.inline(entries))
    return (exploded.where(F.col("bar").isNotNull())
            .select(*keep, "ticker", "date", *bar_fields("bar")))


def union_feeds(frames: Sequence[DataFrame]) -> DataFrame:
    """Bag union of long frames by column name; duplicates kept.

    An empty list is an error, not an empty result.
    """
    if not frames:
        raise ValueError("no feeds to union")
    return reduce(lambda a, b: a.unionByName(b), frames)
