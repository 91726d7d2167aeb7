"""Jobs on accounts, wrong prices and advised rules, against plain Python over the same bars."""

import datetime
import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tidemark.operators import account, downloads, quality as qual
from tidemark.operators.strategy import RuleParams, backtest, strategy_parameter_sweep
from tidemark.sources import bars as src
from tidemark.streaming.bars import RAW_SCHEMA

INSTRUMENTS = "instrument_id bigint, symbol string, listed_on date, delisted_on date, currency string"


def day(n):
    return datetime.date(2024, 1, n)


@pytest.fixture(scope="module")
def root(data_root):
    return f"{data_root}/sf0.001"


def series(rows):
    found = defaultdict(list)
    for r in sorted(rows, key=lambda r: (r.symbol, r.bar_date)):
        found[r.symbol].append(r)
    return found


def simulate(bars, slots, cash):
    """Every account walked day by day over all of its bars."""
    moves, by_day = {}, defaultdict(list)
    for symbol, rows in series(bars).items():
        for before, r in zip([None, *rows], rows):
            moves[symbol, r.bar_date] = (before.position if before else 0, r)
            by_day[r.currency, r.bar_date].append(r)
    out, accounts = {}, {}
    for (currency, date), rows in sorted(by_day.items(), key=lambda kv: kv[0]):
        state = accounts.setdefault(currency, {"cash": cash, "held": {}, "last": {}})
        bought = sold = 0
        for r in rows:
            state["last"][r.symbol] = r.close
            if r.position == 0 and r.symbol in state["held"]:
                state["cash"] += state["held"].pop(r.symbol) * r.close
                sold += 1
        for r in sorted((r for r in rows if r.position == 1 and moves[r.symbol, date][0] == 0),
                        key=lambda r: (r.rsi, r.symbol)):
            if free := slots - len(state["held"]):
                spent = state["cash"] / free
                state["cash"] -= spent
                state["held"][r.symbol] = spent / r.close
                bought += 1
        worth = sum(n * state["last"][s] for s, n in state["held"].items())
        out[currency, date] = (bought, sold, len(state["held"]), state["cash"], state["cash"] + worth)
    return out


def test_a_delisted_symbol_is_sold_on_its_last_bar(spark):
    rows = [(s, day(n), 10.0 * n, 40.0, int(n > 1)) for s in ("GONE", "HERE", "UNKNOWN") for n in (1, 2, 3)]
    bt = spark.createDataFrame(rows, "symbol string, bar_date date, adj_close double, rsi double, position int")
    master = spark.createDataFrame([(1, "GONE", day(1), day(9), "AAA"), (2, "GONE", day(1), None, "BBB"),
                                    (3, "HERE", day(1), None, "AAA")], INSTRUMENTS)
    bars = account.account_bars(bt, master)
    made = account.trades(bars, cash=100.0, slots=2)
    got = [tuple(r) for r in account.account_values(bars, made, cash=100.0).orderBy("bar_date").collect()]
    assert got == [("AAA", day(1), 0, 0, 0, 100.0, 100.0), ("AAA", day(2), 2, 0, 2, 0.0, 100.0),
                   ("AAA", day(3), 0, 1, 1, 75.0, 150.0)]
    assert account.trades(bars.limit(0)).count() == 0


def test_implausible_prices_explain_changed_signals(spark, root):
    bars = src.ingest_bars(src.read_table(spark, root, "bar_fetches"))
    # Made up for the test: one symbol closes far above its high on some days.
    hit = (bars.symbol == bars.agg({"symbol": "max"}).first()[0]) & (bars.bar_date.cast("string").endswith("-15"))
    bars = bars.withColumn("close", F.when(hit, F.col("high") * 3).otherwise(F.col("close"))).checkpoint()
    wrong = {(r.symbol, r.bar_date) for r in bars.collect()
             if r.close <= 0 or (r.high is not None and r.close > r.high) or (r.low is not None and r.close < r.low)}
    marked = qual.implausible_bars(bars)
    assert {(r.symbol, r.bar_date) for r in marked.collect()} == wrong
    signals = []
    for part in (bars, bars.join(marked, src.BAR_KEY, "left_anti")):
        signals.append({(r.symbol, r.bar_date, "BUY" if r.buy_signal else "SELL")
                        for r in backtest(part).filter("buy_signal OR sell_signal").collect()})
    got = {(r.symbol, r.bar_date, r.side): (r.change, r.implausible)
           for r in qual.implausible_price_audit(bars, marked).collect()}
    assert got == {k: ("false" if k in signals[0] else "missed", k[:2] in wrong) for k in signals[0] ^ signals[1]}
    assert {c for c, _ in got.values()} == {"false", "missed"}
    assert qual.implausible_price_audit(bars, marked.limit(0)).count() == 0


def test_unknown_limits_make_no_price_implausible(spark):
    nan = math.nan
    rows = [("A", day(1), 5.0, None, None), ("A", day(2), 5.0, nan, nan), ("A", day(3), 0.0, nan, None),
            ("A", day(4), 5.0, 4.0, nan), ("A", day(5), 5.0, None, 6.0), ("A", day(6), 5.0, 5.0, 5.0)]
    bars = spark.createDataFrame(rows, "symbol string, bar_date date, close double, high double, low double")
    assert sorted(r.bar_date.day for r in qual.implausible_bars(bars).collect()) == [3, 4, 5]


def test_versions_skip_unchanged_downloads(spark):
    def fetch(n, close, volume=1, at=None):  # made-up downloads of one bar
        return n, " a", day(1), 1.0, math.nan, None, close, 1.0, volume, datetime.datetime(2024, 2, at or n)
    raw = spark.createDataFrame([fetch(1, "5"), fetch(1, "5"), fetch(2, "5.0"), fetch(3, "abc"), fetch(4, "6"),
                                 fetch(5, "5"), fetch(6, "7", at=5), fetch(7, "7", volume=None)], RAW_SCHEMA)
    got = src.bar_versions(raw).orderBy("valid_from").collect()
    assert [(r.close, r.volume, r.valid_from.day, r.valid_to and r.valid_to.day) for r in got] == [
        (5.0, 1, 1, 4), (6.0, 1, 4, 5), (7.0, 1, 5, 7), (7.0, None, 7, None)]


def test_plan_asks_only_for_open_days(spark):
    def rows(n, symbol, closes):  # made-up downloads, starting on any day
        return [(n, symbol, day(d), 1.0, 1.0, 1.0, c, 1.0, 1, datetime.datetime(2024, 2, 1)) for d, c in closes.items()]
    raw = spark.createDataFrame(
        rows(1, "ALL", {d: "1" for d in (1, 2, 3, 4, 5, 8, 9)})
        + rows(2, " part", {2: "1", 4: "abc", 5: "1"}) + rows(3, "PART", {8: None}), RAW_SCHEMA)
    master = spark.createDataFrame([(1, "ALL", day(1), None, "A"), (2, "PART", day(1), day(9), "A"),
                                    (3, "NONE", day(5), None, "A"), (4, "PAST", day(9), day(2), "A")], INSTRUMENTS)
    got = sorted(map(tuple, downloads.download_plan(master, raw).collect()))
    # PART has no trade on the 3rd, an invalid close on the 4th and on the 8th.
    assert got == [(2, "PART", day(1), day(2), 1, 0), (2, "PART", day(4), day(5), 1, 1),
                   (2, "PART", day(8), day(9), 1, 1), (3, "NONE", day(5), day(10), 3, 0)]


def test_the_sweep_still_covers_the_grid(spark, root):
    bars = src.ingest_bars(src.read_table(spark, root, "bar_fetches"))
    sweep = strategy_parameter_sweep(bars).filter("buy_below = 50 AND sell_above = 55 AND sma_short = 20").collect()
    buys = backtest(bars).filter("buy_signal").groupBy("symbol").count().collect()
    assert {r.symbol: r.buy_bars for r in sweep if r.buy_bars} == {r[0]: r[1] for r in buys}
