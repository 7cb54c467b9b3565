"""Downloads with different tickers land in one scan. All bars are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json
import pathlib

import pytest

from tickerlake.sources import landing


def _download(folder: pathlib.Path, day: str, sessions: list[dict]) -> None:
    part = folder / f"snapshot_date={day}"
    part.mkdir(parents=True)
    (part / "download.json").write_text("\n".join(json.dumps(x) for x in sessions))


def _bar(close: float | str) -> dict:
    return {"Open": 1.5, "High": "NaN", "Low": 1.25, "Close": close, "Adj Close": 182.00999450683594, "Volume": 7.0}


def _land(spark, folder, root):
    landing.land_mixed_downloads(landing.read_mixed_downloads(spark, str(folder)), str(root))


def _landed(spark, root):
    return sorted(map(tuple, landing.read_snapshots(spark, str(root), landing.MIXED_SNAPSHOT_SCHEMA).collect()), key=str)


def test_each_download_has_tickers_of_its_own(spark, tmp_path):
    _download(tmp_path / "a", "2024-01-03", [{"Date": "2024-01-02", "bars": {"AAA": _bar(2.0), "aaa ": _bar(3.0)}},
                                             {"Date": "2024-01-03", "bars": {"AAA": _bar("NaN"), "GONE": _bar("NaN")}}])
    _download(tmp_path / "a", "2024-01-04", [{"Date": "2024-01-02", "bars": {"Date": _bar(4.0)}}])
    day, rest = dt.date(2024, 1, 2), (182.00999450683594, 7.0)
    want = [(dt.date(2024, 1, 3), "AAA", day, 1.5, None, 1.25, 2.0, *rest),
            (dt.date(2024, 1, 3), "aaa ", day, 1.5, None, 1.25, 3.0, *rest),
            (dt.date(2024, 1, 4), "Date", day, 1.5, None, 1.25, 4.0, *rest)]
    with pytest.warns(UserWarning, match="'GONE' returned no bars"):
        _land(spark, tmp_path / "a", tmp_path / "out")
    assert _landed(spark, tmp_path / "out") == want

    _download(tmp_path / "b", "2024-01-03", [{"Date": "2024-01-02", "bars": {"NEW": _bar(5.0)}}])
    _download(tmp_path / "b", "2024-01-05", [{"Date": "2024-01-02", "bars": {}}])
    with pytest.raises(ValueError, match="2024-01-05"):
        _land(spark, tmp_path / "b", tmp_path / "out")
    assert [r[1] for r in _landed(spark, tmp_path / "out")] == ["NEW", "Date"]


def test_the_plan_does_not_grow_with_tickers(spark, tmp_path):
    def plan_size(name: str, n: int) -> int:
        for day in range(1, 9):
            _download(tmp_path / name, f"2024-01-0{day}",
                      [{"Date": "2024-01-02", "bars": {f"T{day * n + i}": _bar(1.0) for i in range(n)}}])
        df = landing.read_mixed_downloads(spark, str(tmp_path / name))
        assert df.selectExpr("explode(bars)").count() == 8 * n
        return len(df._jdf.queryExecution().executedPlan().toString())

    assert plan_size("1", 1) == plan_size("2", 500)
