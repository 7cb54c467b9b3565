"""Small builders of made-up bars for hand-worked cases."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from tickerlake.schemas import BARS


def weekdays(start: dt.date, n: int) -> list[dt.date]:
    out, d = [], start
    while len(out) < n:
        if d.weekday() < 5:
            out.append(d)
        d += dt.timedelta(days=1)
    return out


def bars_frame(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Bars from (ticker, date, close) tuples; other prices equal the close."""
    data = []
    for ticker, day, close in rows:
        c = None if close is None else Decimal(str(close)).quantize(Decimal("0.0001"))
        data.append((ticker, day, c, c, c, c, c, 1000))
    return spark.createDataFrame(data, BARS)


def series(spark: SparkSession, closes: list, ticker: str = "AAA",
           start: dt.date = dt.date(2024, 1, 2)) -> DataFrame:
    days = weekdays(start, len(closes))
    return bars_frame(spark, [(ticker, d, c) for d, c in zip(days, closes)])


def close_to(a, b, tol: float = 1e-6) -> bool:
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(float(a), float(b), rel_tol=tol, abs_tol=tol)
