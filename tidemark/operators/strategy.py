"""The RSI and moving-average long/flat rule and its backtest.

A buy signal fires on every bar with RSI below ``buy_below`` while the short
average is above the long one; a sell signal on every bar with RSI above
``sell_above`` while the short average is below the long one. Signals are
levels, not crossings. A buy opens a long position, a sell closes it,
otherwise the position carries; bar 1's signals are ignored. The strategy
earns the daily return times the previous bar's position.

Each series key is computed independently: one exchange on the key, then
window operators that share its partitioning and ordering.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.ema import BLOCK, date_order, with_day_block, with_emas
from tidemark.operators.indicators import (
    RSI_MACD_SQL, running_window, series_window, with_daily_return, with_indicators, with_rsi, with_smas,
)

BACKTEST_COLUMNS = [
    "symbol", "bar_date", "close", "rsi", "sma_20", "sma_50", "buy_signal", "sell_signal",
    "position", "buy_price", "sell_price", "daily_return", "strategy_return",
    "cumulative_strategy_return",
]

BACKTEST_SCHEMA = (
    "symbol string, bar_date date, close double, rsi double, sma_20 double, "
    "sma_50 double, buy_signal boolean, sell_signal boolean, position int, "
    "buy_price double, sell_price double, daily_return double, "
    "strategy_return double, cumulative_strategy_return double"
)


# What a stored backtest keeps of each bar besides, so that later bars can follow on it.
STATE_COLUMNS = ["bar_no", "smoothed_gain", "smoothed_loss", "growth", "ema_12", "ema_26", "macd"]

STATE_SCHEMA = ("bar_no int, smoothed_gain double, smoothed_loss double, growth double, "
                "ema_12 double, ema_26 double, macd double")


@dataclass(frozen=True)
class RuleParams:
    """Thresholds and lengths of the rule; the defaults are the standard rule."""
    buy_below: float = 50.0
    sell_above: float = 55.0
    sma_short: int = 20
    sma_long: int = 50
    rsi_window: int = 14


def with_signals(df: DataFrame, params: RuleParams = RuleParams(), short: str = "sma_20",
                 long: str = "sma_50") -> DataFrame:
    """Boolean buy and sell levels; a null input gives false, never null."""
    buy = (F.col("rsi") < params.buy_below) & (F.col(short) > F.col(long))
    sell = (F.col("rsi") > params.sell_above) & (F.col(short) < F.col(long))
    return df.withColumns({
        "buy_signal": F.coalesce(buy, F.lit(False)),
        "sell_signal": F.coalesce(sell, F.lit(False)),
    })


def with_position(df: DataFrame, keys: list[str] | None = None, held: str | None = None,
                  grown: str | None = None) -> DataFrame:
    """Signal prices, position, returns and growth for bars with signals.

    Position starts at 0 on bar 1; a buy sets 1, else a sell sets 0, else it
    carries: the last non-null event in a running frame. A series that continues an
    earlier one starts with that one's last bar, whose position and growth are in the
    columns ``held`` and ``grown``.
    """
    order = date_order(df)
    w = series_window(keys, order)
    wc = running_window(keys, order)
    rn = F.row_number().over(w)
    out = df.withColumn("__rn", rn)
    event = (F.when(F.col("__rn") == 1, F.coalesce(F.col(held), F.lit(0)) if held else F.lit(0))
             .when(F.col("buy_signal"), F.lit(1))
             .when(F.col("sell_signal"), F.lit(0)))
    out = out.withColumns({
        "position": F.last(event, ignorenulls=True).over(wc).cast("int"),
        "buy_price": F.when((F.col("__rn") > 1) & F.col("buy_signal"), F.col("close")),
        "sell_price": F.when((F.col("__rn") > 1) & ~F.col("buy_signal") & F.col("sell_signal"),
                             F.col("close")),
    })
    out = with_daily_return(out, keys)
    out = out.withColumn("strategy_return",
                         F.col("daily_return") * F.lag("position").over(w))
    factor = F.lit(1.0) + F.col("strategy_return")
    if grown:
        factor = F.when(F.col("__rn") == 1, F.col(grown)).otherwise(factor)
    out = out.withColumn("growth", F.product(factor).over(wc))
    out = out.withColumn("cumulative_strategy_return",
                         F.when(F.col("strategy_return").isNotNull(), F.col("growth")))
    return out.drop("__rn")


def backtest(bars: DataFrame, params: RuleParams = RuleParams(),
             keys: list[str] | None = None) -> DataFrame:
    """The full backtest table for every series key over its bars.

    Extra key columns (for example a run id) are kept in front of the standard
    columns.
    """
    keys = keys or ["symbol"]
    base = with_day_block(bars.select(*keys, "bar_date", "close"))
    out = with_indicators(base, keys=keys, rsi_window=params.rsi_window,
                          sma_short=params.sma_short, sma_long=params.sma_long)
    out = with_signals(out, params)
    out = with_position(out, keys)
    extra = [k for k in keys if k != "symbol"]
    return out.select(*extra, *BACKTEST_COLUMNS)


def continue_backtest(bars: DataFrame, stored: DataFrame, params: RuleParams = RuleParams()
                      ) -> DataFrame:
    """Backtest rows of ``bars`` that follow on stored rows, with the state to go on from.

    ``stored`` holds rows of this function: of each symbol the last ``params.sma_long``
    before its ``bars``, or all if it has fewer. The smoothed values, the position and the
    growth of the last one carry on, so earlier history is not needed. MACD comes along for
    indicator tables.
    """
    w, a = series_window(order=[BLOCK, "bar_date"]), 1.0 / params.rsi_window
    rows = stored.select("symbol", "bar_date", "close", "position", *STATE_COLUMNS, F.lit(True).alias("old"))
    rows = rows.unionByName(bars.select("symbol", "bar_date", "close", F.lit(False).alias("old")),
                            allowMissingColumns=True)
    rows = with_smas(with_day_block(rows), {"sma_20": params.sma_short, "sma_50": params.sma_long})
    change = F.when(F.col("old"), 0.0).otherwise(
        F.coalesce(F.col("close") - F.lag("close").over(w), F.lit(0.0)))
    # Of the stored rows only the last one stays, as the start of the series.
    rows = rows.withColumns({"change": change, "next_old": F.lead("old").over(w)}).filter(
        "NOT old OR NOT next_old")
    # An average of closes starts with the stored average in place of the stored close.
    rows = with_emas(rows, {"gain": (F.greatest("change", F.lit(0.0)), a),
                            "loss": (F.greatest(-F.col("change"), F.lit(0.0)), a),
                            **{name: (F.coalesce(name, "close"), 2.0 / (length + 1))
                               for name, length in (("ema_12", 12), ("ema_26", 26))}}, ["symbol"])
    later = F.row_number().over(w) - 1
    rows = rows.withColumns({"held": F.col("position"), "grown": F.col("growth"), "later": later})
    faded = F.pow(F.lit(1 - a), F.col("later"))
    rows = rows.withColumns({
        "bar_no": F.coalesce(F.first("bar_no").over(w), F.lit(1)) + F.col("later"),
        "smoothed_gain": F.col("gain") + faded * F.coalesce(F.first("smoothed_gain").over(w), F.lit(0.0)),
        "smoothed_loss": F.col("loss") + faded * F.coalesce(F.first("smoothed_loss").over(w), F.lit(0.0)),
    })
    rows = rows.withColumn("macd", F.when(F.col("bar_no") >= 26, F.col("ema_12") - F.col("ema_26")))
    rsi = F.when(F.col("smoothed_loss") == 0, 100.0).otherwise(
        100.0 - 100.0 / (1.0 + F.col("smoothed_gain") / F.col("smoothed_loss")))
    rows = with_signals(rows.withColumn("rsi", F.when(F.col("bar_no") >= params.rsi_window, rsi)), params)
    return (with_position(rows, held="held", grown="grown").filter("NOT old")
            .select(*BACKTEST_COLUMNS, *STATE_COLUMNS))


def buy_signal(bt: DataFrame) -> DataFrame:
    return bt.select("symbol", "bar_date", "buy_signal")


def sell_signal(bt: DataFrame) -> DataFrame:
    return bt.select("symbol", "bar_date", "sell_signal")


def signal_prices(bt: DataFrame) -> DataFrame:
    return bt.select("symbol", "bar_date", "buy_price", "sell_price")


def position(bt: DataFrame) -> DataFrame:
    return bt.select("symbol", "bar_date", "position")


def strategy_return(bt: DataFrame) -> DataFrame:
    return bt.select("symbol", "bar_date", "strategy_return")


def cumulative_return(bt: DataFrame) -> DataFrame:
    return bt.select("symbol", "bar_date", "cumulative_strategy_return")


def latest_signal_screen(bt: DataFrame) -> DataFrame:
    """Symbols whose most recent bar carries a signal, with that bar's values.

    One aggregate row per symbol (partial aggregation map-side), not a sort.
    """
    last = bt.groupBy("symbol").agg(F.max_by(
        F.struct("bar_date", "buy_signal", "sell_signal", "close", "rsi", "sma_20", "sma_50"),
        "bar_date").alias("b"))
    return (
        last.filter(F.col("b.buy_signal") | F.col("b.sell_signal"))
        .select("symbol", F.col("b.bar_date").alias("bar_date"),
                F.when(F.col("b.buy_signal"), "BUY").otherwise("SELL").alias("side"),
                *[F.col(f"b.{c}").alias(c) for c in ("close", "rsi", "sma_20", "sma_50")])
    )


def signal_breadth(bt: DataFrame) -> DataFrame:
    """Per day: symbols with a bar, buying, selling and held long."""
    return bt.groupBy("bar_date").agg(
        F.count("*").alias("symbols"),
        F.count_if("buy_signal").alias("buy_symbols"),
        F.count_if("sell_signal").alias("sell_symbols"),
        F.count_if(F.col("position") == 1).alias("long_symbols"),
    )


def portfolio_daily_return(bt: DataFrame) -> DataFrame:
    """Equal-weight daily strategy return across symbols and its growth.

    The daily table has one row per trading day, so the running product over
    dates is a window over a calendar-bounded table, not over the bars.
    """
    w = series_window(["symbol"])
    daily = (
        bt.withColumn("__prev_pos", F.lag("position").over(w))
        .groupBy("bar_date").agg(
            F.count("*").alias("symbols"),
            F.count_if(F.col("__prev_pos") == 1).alias("invested"),
            F.avg("strategy_return").alias("mean_strategy_return"),
        )
    )
    wd = Window.orderBy("bar_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    growth = F.product(F.lit(1.0) + F.col("mean_strategy_return")).over(wd)
    return daily.withColumn(
        "growth", F.when(F.col("mean_strategy_return").isNotNull(), growth))


PARAMETER_GRID_BUY = [40, 45, 50]
PARAMETER_GRID_SELL = [55, 60, 65]
PARAMETER_GRID_LENGTHS = [(10, 30), (20, 50), (50, 200)]


def parameter_grid(buy_levels=None, sell_levels=None, lengths=None) -> list[tuple[int, int, int, int]]:
    """All combinations of ``buy_below``, ``sell_above``, ``sma_short`` and ``sma_long``."""
    return [(int(b), int(s), int(short), int(long))
            for short, long in lengths or PARAMETER_GRID_LENGTHS
            for b in buy_levels or PARAMETER_GRID_BUY for s in sell_levels or PARAMETER_GRID_SELL]


def _levels(combo: tuple[int, int, int, int]) -> tuple[str, str]:
    """The names of a combination's buy and sell levels, which it shares with others."""
    buy, sell, short, long = combo
    return f"__buy_{buy}_{short}_{long}", f"__sell_{sell}_{short}_{long}"


def with_grid_returns(bars: DataFrame, combos: list[tuple[int, int, int, int]],
                      margin: float = 0.0) -> DataFrame:
    """Buy and sell levels (see ``_levels``) and, numbered by its place, every combination's returns.

    Every combination is a set of columns on the same per-symbol rows, which are shuffled
    once and sorted once, however large the grid. A level is looked up once for all
    combinations that have it: a combination is invested in a bar if, of the bars before,
    the last one at its buy level comes after the last one at its sell level. Averages
    that are relatively closer than ``margin`` fire no signal.
    """
    out = with_rsi(with_day_block(bars.select("symbol", "bar_date", "close")))
    out = with_smas(out, {f"__sma_{n}": n for combo in combos for n in combo[2:]})
    w = series_window(order=date_order(out))
    out = with_daily_return(out).withColumn("__rn", F.row_number().over(w))
    levels = {}
    for combo in combos:
        (b, s, short, long), (buy, sell) = combo, _levels(combo)
        sma_s, sma_l = F.col(f"__sma_{short}"), F.col(f"__sma_{long}")
        apart = F.abs(sma_s - sma_l) >= margin * F.abs(sma_l) if margin else F.lit(True)
        levels[buy] = F.coalesce((F.col("rsi") < b) & (sma_s > sma_l) & apart, F.lit(False))
        levels[sell] = F.coalesce((F.col("rsi") > s) & (sma_s < sma_l) & apart, F.lit(False))
    before, later = w.rowsBetween(Window.unboundedPreceding, -1), F.col("__rn") > 1
    out = out.withColumns(levels)
    out = out.withColumns({f"{level}_at": F.coalesce(F.max(F.when(F.col(level) & later, F.col("__rn"))).over(before),
                                                     F.lit(0)) for level in levels})
    return out.withColumns({
        f"__ret{i}": F.col("daily_return") * F.when(F.col(f"{buy}_at") > F.col(f"{sell}_at"), 1.0).otherwise(0.0)
        for i, (buy, sell) in enumerate(map(_levels, combos))})


def _combination(combo: tuple[int, int, int, int]) -> list:
    return [F.lit(v).alias(n) for v, n in zip(combo, ("buy_below", "sell_above", "sma_short", "sma_long"))]


def strategy_parameter_sweep(bars: DataFrame, buy_levels=None, sell_levels=None,
                             lengths=None) -> DataFrame:
    """Backtest a grid of thresholds and average lengths; one row per symbol and combination.

    The per-symbol totals are one aggregate that the partitioning of the returns already
    satisfies, unpivoted into one row per combination. The rows are never multiplied
    by the grid size.

    The final growth is the product of ``1 + strategy_return`` over the
    symbol's bars, taken in date order, and is null when the last bar has no
    strategy return, as in the backtest's last cumulative value.
    """
    combos = parameter_grid(buy_levels, sell_levels, lengths)
    aggs = [F.count_if(level).alias(level) for level in dict.fromkeys(n for combo in combos for n in _levels(combo))]
    for i in range(len(combos)):
        ret = F.col(f"__ret{i}")
        aggs += [F.coalesce(F.sum(ret), F.lit(0.0)).alias(f"__total{i}"),
                 F.product(F.lit(1.0) + ret).alias(f"__growth{i}")]
    last = F.max_by("daily_return", "bar_date").alias("__last")
    summary = with_grid_returns(bars, combos).groupBy("symbol").agg(*aggs, last)
    rows = F.array(*[
        F.struct(*_combination(combo),
                 F.col(buy).alias("buy_bars"),
                 F.col(sell).alias("sell_bars"),
                 F.col(f"__total{i}").alias("total_strategy_return"),
                 F.when(F.col("__last").isNotNull(), F.col(f"__growth{i}")).alias("final_growth"))
        for i, (combo, (buy, sell)) in enumerate(zip(combos, map(_levels, combos)))])
    return summary.select("symbol", F.inline(rows))


def yearly_grid_returns(bars: DataFrame, margin: float = 0.0) -> DataFrame:
    """Per calendar year and combination the sum (``total``) and number (``n``) of strategy returns."""
    combos = parameter_grid()
    sums = with_grid_returns(bars, combos, margin).groupBy(F.year("bar_date").alias("year")).agg(
        *[f(f"__ret{i}").alias(f"__{name}{i}") for i in range(len(combos))
          for name, f in (("total", F.sum), ("n", F.count))])
    rows = F.array(*[F.struct(*_combination(combo), F.col(f"__total{i}").alias("total"), F.col(f"__n{i}").alias("n"))
                     for i, combo in enumerate(combos)])
    return sums.select("year", F.inline(rows)).filter("n > 0")


# Reference SQL for the full backtest of the standard rule, over a view of
# clean bars named bars. RSI comes from the recursive walk, so this checks the
# blocked EMA as well as the rule.
BACKTEST_SQL = f"""
WITH ind AS ({RSI_MACD_SQL}),
s AS (
  SELECT b.symbol, b.bar_date, b.close, i.rsi,
    CASE WHEN count(b.close) OVER w20 = 20 THEN
      CASE WHEN min(b.close) OVER w20 = max(b.close) OVER w20 THEN min(b.close) OVER w20
           ELSE avg(b.close) OVER w20 END END AS sma_20,
    CASE WHEN count(b.close) OVER w50 = 50 THEN
      CASE WHEN min(b.close) OVER w50 = max(b.close) OVER w50 THEN min(b.close) OVER w50
           ELSE avg(b.close) OVER w50 END END AS sma_50,
    row_number() OVER w AS rn,
    CASE WHEN lag(b.close) OVER w = 0 THEN NULL
         ELSE b.close / lag(b.close) OVER w - 1 END AS daily_return
  FROM bars b JOIN ind i ON b.symbol = i.symbol AND b.bar_date = i.bar_date
  WINDOW w AS (PARTITION BY b.symbol ORDER BY b.bar_date),
         w20 AS (PARTITION BY b.symbol ORDER BY b.bar_date
                 ROWS BETWEEN 19 PRECEDING AND CURRENT ROW),
         w50 AS (PARTITION BY b.symbol ORDER BY b.bar_date
                 ROWS BETWEEN 49 PRECEDING AND CURRENT ROW)
), sig AS (
  SELECT *, coalesce(rsi < 50 AND sma_20 > sma_50, false) AS buy_signal,
            coalesce(rsi > 55 AND sma_20 < sma_50, false) AS sell_signal
  FROM s
), pos AS (
  SELECT *, CAST(last_value(CASE WHEN rn = 1 THEN 0 WHEN buy_signal THEN 1
                                 WHEN sell_signal THEN 0 END IGNORE NULLS) OVER (
                   PARTITION BY symbol ORDER BY bar_date
                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS INTEGER) AS position
  FROM sig
), ret AS (
  SELECT *, CASE WHEN rn > 1 AND buy_signal THEN close END AS buy_price,
            CASE WHEN rn > 1 AND NOT buy_signal AND sell_signal THEN close END AS sell_price,
            daily_return * lag(position) OVER (PARTITION BY symbol ORDER BY bar_date)
              AS strategy_return
  FROM pos
)
SELECT symbol, bar_date, close, rsi, sma_20, sma_50, buy_signal, sell_signal, position,
       buy_price, sell_price, daily_return, strategy_return,
       CASE WHEN strategy_return IS NOT NULL THEN product(1 + strategy_return) OVER (
         PARTITION BY symbol ORDER BY bar_date
         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) END AS cumulative_strategy_return
FROM ret
"""

# Reference SQL for the daily breadth of the standard rule, over clean bars.
SIGNAL_BREADTH_SQL = f"""
SELECT bar_date, count(*) AS symbols,
       count(*) FILTER (WHERE buy_signal) AS buy_symbols,
       count(*) FILTER (WHERE sell_signal) AS sell_symbols,
       count(*) FILTER (WHERE position = 1) AS long_symbols
FROM ({BACKTEST_SQL}) GROUP BY bar_date
"""

# Reference SQL for the equal-weight portfolio of the standard rule, over clean bars.
PORTFOLIO_DAILY_RETURN_SQL = f"""
WITH d AS (
  SELECT bar_date, count(*) AS symbols, count(*) FILTER (WHERE prev_pos = 1) AS invested,
         avg(strategy_return) AS mean_strategy_return
  FROM (SELECT *, lag(position) OVER (PARTITION BY symbol ORDER BY bar_date) AS prev_pos
        FROM ({BACKTEST_SQL}))
  GROUP BY bar_date
)
SELECT *, CASE WHEN mean_strategy_return IS NOT NULL THEN product(1 + mean_strategy_return)
            OVER (ORDER BY bar_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
          END AS growth
FROM d
"""

# Reference SQL for the latest-bar signal screen, over clean bars.
LATEST_SIGNAL_SCREEN_SQL = f"""
SELECT symbol, bar_date, CASE WHEN buy_signal THEN 'BUY' ELSE 'SELL' END AS side,
       close, rsi, sma_20, sma_50
FROM (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY bar_date DESC) AS k
      FROM ({BACKTEST_SQL}))
WHERE k = 1 AND (buy_signal OR sell_signal)
"""
