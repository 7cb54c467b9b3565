"""Helpers that several corpus operators use."""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.session import scratch_path

#: Characters of text that a Python worker handles at once.
SLICE_CHARS = 2_000_000
#: Column with a key for each row.
ROW_KEY = "_row_key"


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z and nothing else.

    ``lower`` does that at full speed on texts that are all ASCII; the others
    go through ``translate``.
    """
    plain = F.octet_length(text) == F.char_length(text)
    return F.when(plain, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def stored(spark: SparkSession, rows: DataFrame, purpose: str) -> DataFrame:
    """Write rows to the shared scratch folder and read them back.

    Cuts lineage: what comes after never repeats the work before, also when
    executors are lost.
    """
    path = scratch_path(spark, purpose)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def keyed(rows: DataFrame, row_col: str | None) -> tuple[DataFrame, str]:
    """Rows with a key of their own, and the name of its column.

    Ids may be null or repeat, so decisions about rows are joined by this key.
    It must not change when rows are read again: without a stored key, the rows
    are written once with one.
    """
    if row_col:
        return rows, row_col
    return stored(rows.sparkSession, rows.withColumn(ROW_KEY, F.monotonically_increasing_id()), "keyed"), ROW_KEY


def slices(texts: Iterable[str | None]) -> Iterator[list[str]]:
    """Whole texts in lists of about ``SLICE_CHARS`` characters; null is empty."""
    held: list[str] = []
    size = 0
    for text in texts:
        held.append(text or "")
        size += len(held[-1])
        if size >= SLICE_CHARS:
            yield held
            held, size = [], 0
    if held:
        yield held
