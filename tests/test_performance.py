import datetime

import pytest
from tidemark.sources import panel
from tidemark.operators.strategy import backtest
from tidemark.streaming.bars import RAW_SCHEMA


def day(n):
    return datetime.date(2024, 1, n)


def table(spark, closes, positions, growth, symbol="A"):
    rows = [(symbol, day(i + 1), float(c), p, g) for i, (c, p, g) in enumerate(zip(closes, positions, growth))]
    return spark.createDataFrame(rows, "symbol string, bar_date date, close double, position int, "
                                       "cumulative_strategy_return double")


def test_files_are_series_of_their_own(spark):
    lines = [(f, n + 1, line) for f in (1, 2) for n, line in enumerate(
        ["Date,Close_T,Volume_T", *[f"2024-01-0{d},{f * d}.5,1" for d in range(1, 5)]])]
    bars = panel.panel_ingest(spark.createDataFrame(lines, "file_id bigint, line_no int, line string"))
    got = backtest(bars, keys=["file_id", "symbol"])
    assert got.columns[:3] == ["file_id", "symbol", "bar_date"] and got.count() == 8
    assert got.filter("daily_return IS NULL").count() == 2
