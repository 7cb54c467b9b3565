"""Hand-worked drawdowns, backtests, period bars and bronze repairs, on made-up prices."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from helpers import bars_frame, series
from tickerlake.plans import studies, upkeep
from tickerlake.schemas import RAW

DAY = dt.date(2024, 1, 1)


def _day(n: int) -> dt.date:
    return DAY + dt.timedelta(days=n - 1)


def test_drawdown_has_first_trough_peak_and_recovery(spark):
    prices = {"AAA": [10, 8, 12, 6, 12], "BBB": [1, 2, 2, 3], "CCC": [5, None, 4, 0, 5, 4], "DDD": [None, 0]}
    bars = bars_frame(spark, [(t, _day(n), p) for t, ps in prices.items() for n, p in enumerate(ps, 1)])
    found = {r[0]: tuple(r)[1:] for r in studies.worst_drawdowns(bars).collect()}
    assert found.keys() == {"AAA", "BBB", "CCC"}
    assert found["AAA"] == (-50.0, _day(3), _day(4), _day(5))
    assert found["BBB"] == (0.0, None, None, None)
    assert abs(found["CCC"][0] + 20) < 1e-9 and found["CCC"][1:] == (_day(1), _day(3), _day(5))


def test_backtest_holds_only_after_the_signal(spark):
    closes = [10] * 10 + [20, 40, 10]
    row = studies.backtest_cross_signal(series(spark, closes)).first()
    # The signal is on from the 11th bar, so the last two are held: 20 -> 40 -> 10.
    assert (row["bars"], row["held_bars"], row["entries"]) == (13, 2, 1)
    assert abs(row["strategy_return_pct"] + 50) < 1e-9 and abs(row["holding_return_pct"]) < 1e-9


def test_period_bars_skip_unknown_prices(spark):
    # 1 January 2024 is a Monday; the first close of its week is not known.
    bars = bars_frame(spark, [("AAA", _day(1), None), ("AAA", _day(2), 4), ("AAA", _day(5), 2), ("AAA", _day(22), 3)])
    weeks = studies.period_bars(bars).where("period = 'week'").orderBy("period_start").collect()
    assert [(r["period_start"], float(r["open_price"]), float(r["close_price"]), r["bar_count"], r["period_return_pct"])
            for r in weeks] == [(_day(1), 4, 2, 3, None), (_day(22), 3, 3, 1, 0.5)]


def _raw(spark, rows):
    at = [dt.datetime(2024, 2, 1, hour) for hour in range(5)]
    price = {x: None if x is None else Decimal(x) for x in (None, 1, 2, 3)}
    return spark.createDataFrame([(t, d, price[o], price[c], price[c], price[c], price[a], 5, at[h])
                                  for t, d, o, c, a, h in rows], RAW)


def test_repair_keeps_one_complete_bar_and_loses_no_row(spark):
    raw = _raw(spark, [
        ("aaa", DAY, 1, 1, None, 1), ("AAA ", DAY, 1, 2, None, 2), ("AAA ", DAY, 1, 2, None, 2),
        ("AAA", DAY, None, 3, 3, 3),  # later, but incomplete
        ("BBB", DAY, 1, 1, 1, 1), ("BBB", DAY, 1, 1, 2, 1), (None, DAY, 1, 1, 1, 1), ("CCC", None, 1, 1, 1, 1)])
    repaired, quarantine = upkeep.split_repaired(raw)
    assert sorted((r["ticker"], int(r["close"]), r["adjusted_close"]) for r in repaired.collect()) == [
        ("AAA", 2, None), ("BBB", 1, Decimal(2))]
    out = sorted((r["reason"], r["ticker"] or "") for r in quarantine.collect())
    assert out == [("incomplete", ""), ("incomplete", "AAA"), ("incomplete", "CCC"),
                   ("superseded", "AAA "), ("superseded", "BBB"), ("superseded", "aaa")]
    again, nothing = upkeep.split_repaired(repaired)
    assert again.exceptAll(repaired).count() == 0 and nothing.count() == 0


def test_reconcile_takes_the_newest_snapshot(spark):
    landed = spark.createDataFrame(
        [(_day(9), "aaa", DAY, 1.0), (_day(10), "AAA", DAY, 2.0), (_day(10), "AAA", _day(2), 1.0),
         (_day(10), "AAA", _day(3), 1.0)], "snapshot_date date, ticker string, date date, close double")
    raw = _raw(spark, [("AAA", DAY, 1, 2, 1, 1), ("AAA", _day(2), 1, None, 1, 1), ("BBB", DAY, 1, 1, 1, 1)])
    assert sorted(map(tuple, upkeep.reconcile(landed, raw).collect())) == [("AAA", 1, 1, 1, 0), ("BBB", 0, 0, 0, 1)]
