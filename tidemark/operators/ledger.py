"""The trade ledger and the per-symbol reports built on it.

Quantity is 1 unless a ``quantity`` column is present. P&L is booked per
signal bar and is not realised profit: a buy books its price minus the
previous last buy price (a missing one counting as 0), so a symbol's buy legs
sum to its last buy price, and every sell books its price minus the last buy
price, even when the position is already flat.

The P&L formula is chosen for the whole table: price-based when the table has
at least one buy and one sell bar, otherwise 100 times the strategy return.
The choice is one scalar subquery, computed once and broadcast as a literal.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.operators.indicators import running_window, series_window
from tidemark.operators.strategy import BACKTEST_COLUMNS, BACKTEST_SQL

LEDGER_COLUMNS = [*BACKTEST_COLUMNS, "last_buy_price", "pnl", "win"]


def _quantity(df: DataFrame) -> Column:
    return F.col("quantity") if "quantity" in df.columns else F.lit(1.0)


def with_last_buy_price(bt: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Forward-fill the buy price within each series; a sell does not clear it."""
    return bt.withColumn(
        "last_buy_price", F.last("buy_price", ignorenulls=True).over(running_window(keys)))


def with_leg_pnl(df: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Add ``buy_pnl`` and ``sell_pnl``, 0 on bars without that signal."""
    w = series_window(keys)
    qty = _quantity(df)
    prev_last = F.coalesce(F.lag("last_buy_price").over(w), F.lit(0.0))
    buy_leg = F.when(F.col("buy_signal"),
                     F.coalesce((F.col("buy_price") - prev_last) * qty, F.lit(0.0)))
    sell_leg = F.when(F.col("sell_signal"),
                      F.coalesce((F.col("sell_price")
                                  - F.coalesce(F.col("last_buy_price"), F.lit(0.0))) * qty,
                                 F.lit(0.0)))
    return df.withColumns({
        "buy_pnl": F.coalesce(buy_leg, F.lit(0.0)),
        "sell_pnl": F.coalesce(sell_leg, F.lit(0.0)),
    })


def pnl_mode(bt: DataFrame, mode: str = "auto") -> Column:
    """'price' or 'return' for the whole table, as a column.

    ``auto`` decides from the data; ``price`` and ``return`` force a formula.
    """
    if mode in ("price", "return"):
        return F.lit(mode)
    if mode != "auto":
        raise ValueError(f"unknown P&L mode {mode!r}")
    flag = bt.select((F.coalesce(F.bool_or("buy_signal"), F.lit(False))
                      & F.coalesce(F.bool_or("sell_signal"), F.lit(False))).alias("f")).scalar()
    return F.when(flag, F.lit("price")).otherwise(F.lit("return"))


def with_pnl(df: DataFrame, mode: Column) -> DataFrame:
    price_pnl = (F.when(F.col("buy_signal"), F.col("buy_pnl"))
                 .when(F.col("sell_signal"), F.col("sell_pnl"))
                 .otherwise(F.lit(0.0)))
    return df.withColumns({
        "pnl_mode": mode,
    }).withColumn(
        "pnl", F.when(F.col("pnl_mode") == "price", price_pnl)
        .otherwise(F.col("strategy_return") * 100.0))


def trade_ledger(bt: DataFrame, mode: str = "auto", keys: list[str] | None = None,
                 keep_legs: bool = False) -> DataFrame:
    """Backtest plus last buy price, per-bar P&L and a win flag."""
    out = with_last_buy_price(bt, keys)
    out = with_leg_pnl(out, keys)
    out = with_pnl(out, pnl_mode(bt, mode))
    out = out.withColumn("win", F.coalesce(F.col("pnl") > 0, F.lit(False)))
    if keep_legs:
        return out
    extra = [c for c in (keys or []) if c != "symbol"]
    return out.select(*extra, *LEDGER_COLUMNS)


def last_buy_price(bt: DataFrame) -> DataFrame:
    return with_last_buy_price(bt).select("symbol", "bar_date", "last_buy_price")


def sell_pnl(bt: DataFrame) -> DataFrame:
    return with_leg_pnl(with_last_buy_price(bt)).select("symbol", "bar_date", "sell_pnl")


def buy_pnl(bt: DataFrame) -> DataFrame:
    return with_leg_pnl(with_last_buy_price(bt)).select("symbol", "bar_date", "buy_pnl")


def return_pnl_fallback(bt: DataFrame, mode: str = "auto") -> DataFrame:
    out = with_leg_pnl(with_last_buy_price(bt))
    return with_pnl(out, pnl_mode(bt, mode)).select("symbol", "bar_date", "pnl_mode", "pnl")


def strategy_summary(ledger: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Per symbol: total P&L, plain sum of strategy returns, number of buy bars."""
    keys = keys or ["symbol"]
    return ledger.groupBy(*keys).agg(
        F.coalesce(F.sum("pnl"), F.lit(0.0)).alias("total_pnl"),
        F.coalesce(F.sum("strategy_return"), F.lit(0.0)).alias("total_strategy_return"),
        F.count_if("buy_signal").alias("trades"),
    )


def win_ratio(ledger: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Share of all the symbol's bars whose P&L is positive."""
    keys = keys or ["symbol"]
    return ledger.groupBy(*keys).agg(
        F.avg(F.col("win").cast("int")).cast("double").alias("win_ratio"))


def trade_log_tail(ledger: DataFrame, n: int = 500) -> DataFrame:
    """The last ``n`` ledger rows in (symbol, bar_date) order.

    A top-k on the reversed order (each task keeps only its own ``n`` rows),
    then sorted ascending.
    """
    tail = ledger.orderBy(F.col("symbol").desc(), F.col("bar_date").desc()).limit(n)
    return tail.orderBy("symbol", "bar_date")


def sector_summary(summary: DataFrame, ratios: DataFrame, instruments: DataFrame) -> DataFrame:
    """Roll per-symbol results up to (sector, exchange) of the symbol master.

    The symbol master joins on its key; Spark broadcasts it only when its
    measured size is under the broadcast threshold and shuffles otherwise.
    """
    per_symbol = summary.join(ratios, "symbol", "left")
    ref = instruments.select("symbol", "sector", "exchange")
    joined = per_symbol.join(ref, "symbol", "left")
    known = F.col("exchange").isNotNull()
    sector = F.when(known, F.coalesce(F.col("sector"), F.lit("Unknown"))).otherwise("Unknown")
    exchange = F.when(known, F.col("exchange")).otherwise("Unknown")
    return (
        joined.select(sector.alias("sector"), exchange.alias("exchange"), "trades",
                      "total_pnl", "total_strategy_return", "win_ratio")
        .groupBy("sector", "exchange").agg(
            F.count("*").alias("symbols"),
            F.sum("trades").cast("long").alias("trades"),
            F.sum("total_pnl").alias("total_pnl"),
            F.avg("total_strategy_return").alias("mean_strategy_return"),
            F.avg("win_ratio").alias("mean_win_ratio"),
        )
    )


def signal_forward_hit_rate(bt: DataFrame) -> DataFrame:
    """Per symbol, how often buys precede a higher close and sells a close not higher."""
    w = series_window(["symbol"])
    target = F.when(F.lead("close").over(w) > F.col("close"), 1).otherwise(0)
    lab = bt.withColumn("__target", target)
    agg = lab.groupBy("symbol").agg(
        F.count_if("buy_signal").alias("buy_bars"),
        F.count_if(F.col("buy_signal") & (F.col("__target") == 1)).alias("buy_hits"),
        F.count_if("sell_signal").alias("sell_bars"),
        F.count_if(F.col("sell_signal") & (F.col("__target") == 0)).alias("sell_hits"),
    )
    return agg.select(
        "symbol", "buy_bars", "buy_hits",
        F.try_divide(F.col("buy_hits").cast("double"), F.col("buy_bars")).alias("buy_hit_rate"),
        "sell_bars", "sell_hits",
        F.try_divide(F.col("sell_hits").cast("double"), F.col("sell_bars")).alias("sell_hit_rate"),
    )


# Reference SQL for the trade ledger of the standard rule, over a view of
# clean bars named bars.
TRADE_LEDGER_SQL = f"""
WITH bt AS ({BACKTEST_SQL}),
l AS (
  SELECT *, last_value(buy_price IGNORE NULLS) OVER (
              PARTITION BY symbol ORDER BY bar_date
              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS last_buy_price
  FROM bt
), legs AS (
  SELECT *,
    CASE WHEN buy_signal THEN coalesce(buy_price - coalesce(lag(last_buy_price) OVER (
           PARTITION BY symbol ORDER BY bar_date), 0), 0) ELSE 0 END AS buy_pnl,
    CASE WHEN sell_signal THEN coalesce(sell_price - coalesce(last_buy_price, 0), 0)
         ELSE 0 END AS sell_pnl
  FROM l
), mode AS (
  SELECT coalesce(bool_or(buy_signal), false) AND coalesce(bool_or(sell_signal), false)
           AS by_price
  FROM bt
), p AS (
  SELECT legs.*, CASE WHEN (SELECT by_price FROM mode) THEN
                   CASE WHEN buy_signal THEN buy_pnl WHEN sell_signal THEN sell_pnl ELSE 0 END
                 ELSE strategy_return * 100 END AS pnl,
         CASE WHEN (SELECT by_price FROM mode) THEN 'price' ELSE 'return' END AS pnl_mode
  FROM legs
)
SELECT *, coalesce(pnl > 0, false) AS win FROM p
"""

# Reference SQL for the per-symbol summary, over the ledger SQL above.
STRATEGY_SUMMARY_SQL = f"""
SELECT symbol, coalesce(sum(pnl), 0) AS total_pnl,
       coalesce(sum(strategy_return), 0) AS total_strategy_return,
       count(*) FILTER (WHERE buy_signal) AS trades
FROM ({TRADE_LEDGER_SQL}) GROUP BY symbol
"""

# Reference SQL for the win ratio, over the ledger SQL above.
WIN_RATIO_SQL = f"""
SELECT symbol, avg(CAST(win AS INTEGER)) AS win_ratio
FROM ({TRADE_LEDGER_SQL}) GROUP BY symbol
"""

# Reference SQL for the signal hit rates, over clean bars.
SIGNAL_FORWARD_HIT_RATE_SQL = f"""
WITH t AS (
  SELECT *, CASE WHEN lead(close) OVER (PARTITION BY symbol ORDER BY bar_date) > close
                 THEN 1 ELSE 0 END AS target
  FROM ({BACKTEST_SQL})
), c AS (
  SELECT symbol, count(*) FILTER (WHERE buy_signal) AS buy_bars,
         count(*) FILTER (WHERE buy_signal AND target = 1) AS buy_hits,
         count(*) FILTER (WHERE sell_signal) AS sell_bars,
         count(*) FILTER (WHERE sell_signal AND target = 0) AS sell_hits
  FROM t GROUP BY symbol
)
SELECT symbol, buy_bars, buy_hits, buy_hits / nullif(buy_bars, 0) AS buy_hit_rate,
       sell_bars, sell_hits, sell_hits / nullif(sell_bars, 0) AS sell_hit_rate
FROM c
"""

# Reference SQL for the last 500 ledger rows, over clean bars.
TRADE_LOG_TAIL_SQL = f"""
SELECT * FROM ({TRADE_LEDGER_SQL}) ORDER BY symbol DESC, bar_date DESC LIMIT 500
"""

# Reference SQL for the sector roll-up, over clean bars and a view named instruments.
SECTOR_SUMMARY_SQL = f"""
WITH s AS ({STRATEGY_SUMMARY_SQL}), r AS ({WIN_RATIO_SQL}),
p AS (
  SELECT s.symbol, s.trades, s.total_pnl, s.total_strategy_return, r.win_ratio,
         CASE WHEN i.exchange IS NULL THEN 'Unknown' ELSE coalesce(i.sector, 'Unknown') END
           AS sector,
         coalesce(i.exchange, 'Unknown') AS exchange
  FROM s LEFT JOIN r ON s.symbol = r.symbol LEFT JOIN instruments i ON s.symbol = i.symbol
)
SELECT sector, exchange, count(*) AS symbols, CAST(sum(trades) AS BIGINT) AS trades,
       sum(total_pnl) AS total_pnl, avg(total_strategy_return) AS mean_strategy_return,
       avg(win_ratio) AS mean_win_ratio
FROM p GROUP BY sector, exchange
"""
