"""Data-quality checks: each finds violating rows; an empty result passes."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerlake.functions.dates import month_key


def check_not_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per column, the number of rows where it is NULL, in one pass.

    Columns: ``column``, ``failures``, ``passed``.
    """
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    stacked = counts.unpivot([], list(columns), "column", "failures")
    return stacked.select("column", F.col("failures").cast("bigint").alias("failures"),
                          (F.col("failures") == 0).alias("passed"))


def not_null_violations(df: DataFrame, column: str) -> DataFrame:
    """The rows where ``column`` is NULL."""
    return df.where(F.col(column).isNull())


def check_unique_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Key combinations held by two or more rows, with their count ``n``."""
    return (df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
            .where(F.col("n") > 1))


def beyond_bounds(limit: float) -> Column:
    """Whether a return with a previous close is strictly above ``limit`` in absolute value."""
    return F.col("prev_close").isNotNull() & (F.abs(F.col("daily_return_pct")) > F.lit(limit))


def check_return_bounds(returns: DataFrame, limit: float = 0.5) -> DataFrame:
    """Returns with a previous close whose absolute value is strictly above ``limit``."""
    return (returns.where(beyond_bounds(limit))
            .select("ticker", "trading_date", "close_price", "prev_close", "daily_return_pct"))


# Required columns and keys of each checked table.
NOT_NULL_COLUMNS = {
    "bars": ["ticker", "trading_date", "open_price", "high_price", "low_price",
             "close_price", "volume"],
    "returns": ["ticker", "trading_date", "close_price"],
    "averages": ["ticker", "trading_date", "close_price"],
    "volatility": ["ticker", "trading_date"],
    "sector_perf": ["sector", "trading_date"],
}
UNIQUE_KEYS = {
    "bars": ["ticker", "trading_date"],
    "returns": ["ticker", "trading_date"],
    "averages": ["ticker", "trading_date"],
    "volatility": ["ticker", "trading_date"],
    "sector_perf": ["sector", "trading_date"],
}


def check_names(table: str) -> list[str]:
    """The checks of a table, in the order of the report."""
    return ["unique", *[f"not_null:{c}" for c in NOT_NULL_COLUMNS[table]], *["return_bounds"] * (table == "returns")]


def _failures(table: str, df: DataFrame, return_limit: float, *month: Column) -> DataFrame:
    """Failures of each check of a table, in all or for each ``month``, in one pass."""
    failing = {f"not_null:{c}": F.col(c).isNull() for c in NOT_NULL_COLUMNS[table]}
    if table == "returns":
        failing["return_bounds"] = beyond_bounds(return_limit)
    # What fails is counted per key, beside the rows that share the key.
    keys = df.groupBy(*UNIQUE_KEYS[table]).agg(
        F.count("*").alias("unique"), *[F.count_if(x).alias(check) for check, x in failing.items()])
    counts = keys.groupBy(*month).agg(F.count_if(F.col("unique") > 1).alias("unique"),
                                      *[F.coalesce(F.sum(f"`{check}`"), F.lit(0)).alias(check) for check in failing])
    ids = counts.columns[:len(month)]
    return (counts.unpivot(ids, [f"`{x}`" for x in counts.columns[len(month):]], "check", "failures")
            .select(F.lit(table).alias("table"), *ids, "check", "failures"))


def monthly_failures(tables: Mapping[str, DataFrame], return_limit: float = 0.5) -> DataFrame:
    """Failures per table, ``month`` and check; they add up to those of :func:`quality_report`.

    Every key has a date, so no key is in two months.
    """
    month = F.coalesce(month_key("trading_date"), F.lit("undated")).alias("month")
    return reduce(DataFrame.unionByName, [_failures(name, df, return_limit, month) for name, df in tables.items()])


def quality_report(tables: Mapping[str, DataFrame], return_limit: float = 0.5) -> DataFrame:
    """All checks over the given tables, one row per check.

    ``tables`` maps ``bars``, ``returns``, ``averages``, ``volatility`` and
    ``sector_perf`` to their frames; 23 checks in all. A failing check is a
    row with ``passed = false``; it never stops the others. Columns:
    ``table``, ``check``, ``failures``, ``passed``.
    """
    parts = [_failures(name, tables[name], return_limit) for name in NOT_NULL_COLUMNS if name in tables]
    return reduce(DataFrame.unionByName, parts).withColumn("passed", F.col("failures") == 0)
