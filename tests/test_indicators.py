import math

import pytest
from pyspark.sql import functions as F

from helpers import bars_frame, column
from tidemark.functions.ema import with_emas
from tidemark.operators import indicators as ind

CLOSES = [10, 12, 11, 14, 14, 10]


def approx(values, expected):
    assert len(values) == len(expected)
    for v, e in zip(values, expected):
        if e is None:
            assert v is None
        else:
            assert v == pytest.approx(e, rel=1e-12, abs=1e-12)


@pytest.mark.parametrize("block", [2, 4, 128])
def test_ema_matches_recurrence_across_block_edges(spark, block):
    df = bars_frame(spark, CLOSES)
    out = with_emas(df, {"ema": (F.col("close"), 0.5)}, ["symbol"], block=block)
    approx(column(out, "ema"), [10, 11, 11, 12.5, 13.25, 11.625])


def test_ema_long_series_against_loop(spark):
    closes = [100 + 7 * math.sin(i / 3.0) + (i % 5) for i in range(700)]
    df = bars_frame(spark, closes)
    out = with_emas(df, {"e": (F.col("close"), 2.0 / 27)}, ["symbol"], block=64)
    y, expected = None, []
    for c in closes:
        y = c if y is None else (1 - 2.0 / 27) * y + (2.0 / 27) * c
        expected.append(y)
    for v, e in zip(column(out, "e"), expected):
        assert v == pytest.approx(e, rel=1e-12)


def test_sma_rsi_macd_label_small_fixture(spark):
    df = bars_frame(spark, CLOSES)
    out = ind.with_sma(df, 3, "sma_3")
    out = ind.with_rsi(out, window=2)
    out = ind.with_macd(out, fast=2, slow=3)
    out = ind.with_next_bar_label(out)
    approx(column(out, "sma_3"), [None, None, 11, 37 / 3, 13, 38 / 3])
    approx(column(out, "rsi"), [None, 100, 50, 87.5, 87.5, 17.5])
    approx(column(out, "macd"), [None, None, 1 / 9, 29 / 54, 139 / 324, -775 / 1944])
    assert column(out, "target") == [1, 0, 1, 0, 0, 0]


def test_flat_prices(spark):
    df = bars_frame(spark, [100.1] * 60)
    out = ind.with_indicators(df, macd=True)
    rows = out.orderBy("bar_date").collect()
    assert all(r.rsi == 100.0 for r in rows[13:])
    assert all(r.rsi is None for r in rows[:13])
    assert all(r.macd == pytest.approx(0.0, abs=1e-9) for r in rows[25:])
    assert all(r.sma_20 == r.sma_50 for r in rows[49:])


def test_short_history_has_no_long_average(spark):
    df = bars_frame(spark, [float(i) for i in range(1, 50)])
    out = ind.with_sma(df, 50, "sma_50")
    assert set(column(out, "sma_50")) == {None}


def test_daily_return_after_zero_close(spark):
    out = ind.with_daily_return(bars_frame(spark, [1, 0, 2]))
    assert column(out, "daily_return") == [None, -1.0, None]


def test_bullish_crossover_never_null(spark):
    closes = [10.0] * 5 + [9.0, 8.0, 12.0, 13.0]
    df = ind.with_sma(ind.with_sma(bars_frame(spark, closes), 2, "s"), 4, "l")
    out = ind.with_bullish_crossover(df, short="s", long="l")
    flags = column(out, "bullish_crossover")
    assert None not in flags
    assert flags[7] is True and sum(flags) == 1


def test_series_are_independent(spark):
    a = bars_frame(spark, CLOSES, "AAA")
    b = bars_frame(spark, [5, 6, 7, 8, 9, 10], "BBB")
    out = ind.with_rsi(a.unionByName(b), window=2)
    only_a = ind.with_rsi(a, window=2)
    assert column(out.filter("symbol = 'AAA'"), "rsi") == column(only_a, "rsi")
