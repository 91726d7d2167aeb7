import pytest
from pyspark.sql import functions as F

from helpers import bars_frame, column, days
from tidemark.operators import alerts as al
from tidemark.operators import ledger as led
from tidemark.operators import strategy as strat

LEDGER_CLOSES = [10, 20, 10, 8, 12, 15, 18]
LEDGER_SIGNALS = ["none", "sell", "buy", "buy", "none", "sell", "sell"]


def supplied(spark, symbol="AAA", signals=LEDGER_SIGNALS):
    rows = [(symbol, d, float(c), s == "buy", s == "sell")
            for d, c, s in zip(days(len(LEDGER_CLOSES)), LEDGER_CLOSES, signals)]
    return spark.createDataFrame(
        rows, "symbol string, bar_date date, close double, buy_signal boolean, "
              "sell_signal boolean")


def ledger_of(df, mode="auto"):
    bt = strat.with_position(df).withColumns(
        {"rsi": F.lit(None).cast("double"), "sma_20": F.lit(None).cast("double"),
         "sma_50": F.lit(None).cast("double")})
    return led.trade_ledger(bt.select(*strat.BACKTEST_COLUMNS), mode)


def test_position_returns_and_pnl_with_supplied_signals(spark):
    ledger = ledger_of(supplied(spark))
    assert column(ledger, "position") == [0, 0, 1, 1, 1, 0, 0]
    dr = column(ledger, "daily_return")
    assert dr[0] is None and dr[1:] == pytest.approx([1, -0.5, -0.2, 0.5, 0.25, 0.2])
    sr = column(ledger, "strategy_return")
    assert sr[0] is None and sr[1:] == pytest.approx([0, 0, -0.2, 0.5, 0.25, 0])
    growth = column(ledger, "cumulative_strategy_return")
    assert growth[0] is None and growth[1:] == pytest.approx([1, 1, 0.8, 1.2, 1.5, 1.5])
    assert column(ledger, "last_buy_price") == [None, None, 10, 8, 8, 8, 8]
    assert column(ledger, "pnl") == pytest.approx([0, 20, 10, -2, 0, 7, 10])
    summary = led.strategy_summary(ledger).first()
    assert summary.total_pnl == pytest.approx(45)
    assert summary.total_strategy_return == pytest.approx(0.55)
    assert summary.trades == 2
    assert led.win_ratio(ledger).first().win_ratio == pytest.approx(4 / 7)
    assert al.signal_alerts(ledger).count() == 5


def test_buy_price_never_leaks_across_symbols(spark):
    both = supplied(spark, "AAA").unionByName(supplied(spark, "BBB"))
    ledger = ledger_of(both)
    assert column(ledger.filter("symbol = 'BBB'"), "pnl") == pytest.approx(
        [0, 20, 10, -2, 0, 7, 10])


def test_return_mode_without_sells(spark):
    signals = ["none", "none", "buy", "buy", "none", "none", "none"]
    ledger = ledger_of(supplied(spark, signals=signals))
    pnl = column(ledger, "pnl")
    assert pnl[0] is None and pnl[1:] == pytest.approx([0, 0, -20, 50, 25, 20])
    assert set(r.pnl_mode for r in led.return_pnl_fallback(
        strat.with_position(supplied(spark, signals=signals)).withColumns(
            {"rsi": F.lit(None).cast("double"), "sma_20": F.lit(None).cast("double"),
             "sma_50": F.lit(None).cast("double")})).collect()) == {"return"}


def test_buy_on_first_bar_is_ignored(spark):
    ledger = ledger_of(supplied(spark, signals=["buy"] + ["none"] * 6))
    assert column(ledger, "position")[0] == 0
    assert column(ledger, "buy_price")[0] is None


def ramp():
    up = [100 + i for i in range(60)]
    down = [159 - 3 * i for i in range(1, 31)]
    again = [69 + 5 * i for i in range(1, 21)]
    return up + down + again


def test_ramp_backtest(spark):
    bt = strat.backtest(bars_frame(spark, ramp()))
    rows = bt.orderBy("bar_date").collect()
    assert len(rows) == 110
    buys = [i + 1 for i, r in enumerate(rows) if r.buy_signal]
    sells = [i + 1 for i, r in enumerate(rows) if r.sell_signal]
    assert buys == list(range(64, 76))
    assert sells == list(range(97, 109))
    assert [i + 1 for i, r in enumerate(rows) if r.position == 1] == list(range(64, 97))
    assert rows[-1].cumulative_strategy_return == pytest.approx(104 / 147)
    ledger = led.trade_ledger(bt)
    summary = led.strategy_summary(ledger).first()
    assert summary.total_strategy_return == pytest.approx(-0.322191, abs=1e-6)
    assert summary.total_pnl == pytest.approx(324)
    assert summary.trades == 12
    assert led.win_ratio(ledger).first().win_ratio == pytest.approx(10 / 110)


def test_empty_input_keeps_schema(spark):
    empty = spark.createDataFrame([], "symbol string, bar_date date, close double")
    bt = strat.backtest(empty)
    assert bt.columns == strat.BACKTEST_COLUMNS and bt.count() == 0
    assert led.trade_ledger(bt).count() == 0


def test_parameter_sweep_grid(spark):
    out = strat.strategy_parameter_sweep(bars_frame(spark, ramp()))
    assert out.count() == 27
    std = out.filter("buy_below = 50 and sell_above = 55 and sma_short = 20").first()
    assert std.buy_bars == 12 and std.sell_bars == 12
    assert std.final_growth == pytest.approx(104 / 147)


def test_trade_log_tail_keeps_last_rows(spark):
    frames = [bars_frame(spark, [100.0 + i for i in range(200)], s) for s in ("A", "B", "C")]
    df = frames[0].unionByName(frames[1]).unionByName(frames[2])
    tail = led.trade_log_tail(led.trade_ledger(strat.backtest(df)))
    counts = {r.symbol: r.n for r in tail.groupBy("symbol").agg(F.count("*").alias("n")).collect()}
    assert counts == {"A": 100, "B": 200, "C": 200}


def test_parameter_sweep_matches_single_backtests(spark):
    # Made-up closes for the test: a saw-tooth and a ramp with a flat stretch.
    saw = [100.0 + ((i * 7) % 23) - (i % 5) * 0.5 for i in range(260)]
    flat = [50.0] * 40 + [50.0 + 0.3 * i for i in range(220)]
    df = bars_frame(spark, saw, "A").unionByName(bars_frame(spark, flat, "B"))
    lengths = [(10, 30), (20, 50)]
    out = strat.strategy_parameter_sweep(df, [45, 50], [55, 60], lengths)
    got = {(r.symbol, r.buy_below, r.sell_above, r.sma_short, r.sma_long):
           (r.buy_bars, r.sell_bars, r.total_strategy_return, r.final_growth)
           for r in out.collect()}
    assert len(got) == 2 * 2 * 2 * 2
    for short, long in lengths:
        for b in (45, 50):
            for s in (55, 60):
                params = strat.RuleParams(buy_below=b, sell_above=s, sma_short=short,
                                          sma_long=long)
                bt = strat.backtest(df, params)
                rows = bt.groupBy("symbol").agg(
                    F.count_if("buy_signal").alias("buys"),
                    F.count_if("sell_signal").alias("sells"),
                    F.coalesce(F.sum("strategy_return"), F.lit(0.0)).alias("total"),
                    F.max_by("cumulative_strategy_return", "bar_date").alias("growth"),
                ).collect()
                for r in rows:
                    buys, sells, total, growth = got[(r.symbol, b, s, short, long)]
                    assert (buys, sells) == (r.buys, r.sells)
                    assert total == pytest.approx(r.total)
                    assert growth == pytest.approx(r.growth)
