"""A stopped change leaves the old table; a finished one shows the new table whole."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tickerlake.session import remove_own_path, scratch_path
from tickerlake.sources import tables

SCHEMA = "ticker string, day date, n long"
OLD = [("A", dt.date(2024, 1, 2), 1), ("B", dt.date(2024, 2, 2), 2), ("C", dt.date(2024, 3, 2), 3), ("D", None, 4)]
UPDATES = [("A", dt.date(2024, 1, 2), 10), ("B", dt.date(2024, 2, 3), 20)]


@pytest.fixture
def path(spark):
    path = scratch_path(spark, "switch")
    tables.write_table(spark.createDataFrame(OLD, SCHEMA), path, "day")
    return path


def _rows(spark, path):
    return sorted(map(tuple, tables.read_table(spark, path).collect()))


def _merge(spark, path):
    tables.merge_upsert(spark, path, spark.createDataFrame(UPDATES, SCHEMA), ["ticker", "day"], "day")


def test_stop_while_rows_are_written(spark, path):
    failing = spark.createDataFrame(UPDATES, SCHEMA)
    with pytest.raises(Exception, match="stopped half-way"):
        tables.replace_where(spark, path, failing, [], lambda old, new: old.withColumn(
            "n", F.when(F.col("n") == 2, F.raise_error(F.lit("stopped half-way"))).otherwise(F.col("n"))), "day")
    assert _rows(spark, path) == sorted(OLD)
    _merge(spark, path)
    assert _rows(spark, path) == sorted([*UPDATES, *OLD[1:]])


def test_stop_right_before_and_after_the_switch(spark, path, monkeypatch):
    switch = tables._publish

    def stop(*_):
        raise KeyboardInterrupt

    monkeypatch.setattr(tables, "_publish", stop)
    with pytest.raises(KeyboardInterrupt):
        _merge(spark, path)
    assert _rows(spark, path) == sorted(OLD)

    def switch_and_stop(*args):
        switch(*args)
        raise KeyboardInterrupt

    monkeypatch.setattr(tables, "_publish", switch_and_stop)
    with pytest.raises(KeyboardInterrupt):
        _merge(spark, path)
    assert _rows(spark, path) == sorted([*UPDATES, *OLD[1:]])


def test_a_frame_read_earlier_keeps_its_rows(spark, path):
    before = tables.read_table(spark, path)
    _merge(spark, path)
    assert sorted(map(tuple, before.collect())) == sorted(OLD)
    live = {f.split("/")[-3] for f in tables.read_table(spark, path).inputFiles()}
    unused = tables.unused_folders(spark, path)
    assert not live & {f.rsplit("/", 1)[1] for f in unused}


def test_appends_add_to_a_month(spark, path):
    more = [("E", dt.date(2024, 3, 9), 5)]
    tables.append_rows(spark.createDataFrame(more, SCHEMA), path, "day")
    assert _rows(spark, path) == sorted([*OLD, *more])


def test_only_own_folders_are_removed(spark, path):
    with pytest.raises(ValueError, match="refusing"):
        remove_own_path(spark, path.rsplit("/", 1)[0])
