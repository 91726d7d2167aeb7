"""The rule traded with real cash accounts, in which money and holdings are limited.

What a purchase is sold for does not depend on the account, so each position of the
backtest is one offer with its end known. An account can take no more offers on a day than
it has slots, so only the first of each day are kept. That leaves a number of offers that the
calendar bounds, however many symbols there are; an account's trades are decided on them in
order. What the holdings are worth day by day is again worked out over all bars by joins.
"""

from __future__ import annotations

import datetime
import heapq

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.performance import round_trips
from tidemark.session import ship_package

CASH = 1_000_000.0  # of each account at the start
SLOTS = 20  # symbols that an account can hold

TRADES_SCHEMA = ("currency string, nth int, bar_date date, side string, symbol string, price double, "
                 "shares double, cash double, sell_date date")


def account_bars(adjusted_bt: DataFrame, instruments: DataFrame) -> DataFrame:
    """The bars of listed symbols with their currency; a delisted symbol's last bar has no position."""
    master = instruments.groupBy("symbol").agg(
        F.min_by(F.struct("currency", "delisted_on"), "instrument_id").alias("listing"))
    last = F.lead("bar_date").over(Window.partitionBy("symbol").orderBy("bar_date")).isNull()
    return adjusted_bt.join(master, "symbol").select(
        F.col("listing.currency").alias("currency"), "symbol", "bar_date", F.col("adj_close").alias("close"), "rsi",
        F.when(last & F.col("listing.delisted_on").isNotNull(), 0).otherwise(F.col("position")).alias("position"))


def trades(bars: DataFrame, cash: float = CASH, slots: int = SLOTS) -> DataFrame:
    """All purchases and sales of each account in order (``nth``), with the ``cash`` after each.

    Sales come first on a day. The offers with the lowest RSI are bought while slots are
    free, each with an equal part of the cash for the free slots.
    """
    ship_package(bars.sparkSession)
    by_rank = Window.partitionBy("currency", "buy_date").orderBy("rsi", "symbol")
    offers = (round_trips(bars, "currency", "rsi").withColumn("rank", F.row_number().over(by_rank))
              .filter(F.col("rank") <= slots)
              .select("currency", "symbol", "buy_date", "buy_price", "sell_date", "sell_price", "rank"))

    def trade(offers: pd.DataFrame) -> pd.DataFrame:
        money, held, done, currency = cash, [], [], offers["currency"].iloc[0]

        def sell_until(day: datetime.date) -> None:
            nonlocal money
            while held and held[0][0] <= day:
                date, symbol, shares, price = heapq.heappop(held)
                money += shares * price
                done.append((currency, len(done), date, "SELL", symbol, price, shares, money, None))

        for offer in offers.sort_values(["buy_date", "rank"]).itertuples():
            sell_until(offer.buy_date)
            if len(held) == slots:
                continue
            spent = money / (slots - len(held))
            money -= spent
            shares, end = spent / offer.buy_price, None if pd.isna(offer.sell_date) else offer.sell_date
            heapq.heappush(held, (end or datetime.date.max, offer.symbol, shares, offer.sell_price))
            done.append((currency, len(done), offer.buy_date, "BUY", offer.symbol, offer.buy_price, shares, money, end))
        sell_until(datetime.date.max - datetime.timedelta(1))
        return pd.DataFrame(done, columns=[c.split()[0] for c in TRADES_SCHEMA.split(", ")])

    return offers.groupBy("currency").applyInPandas(trade, TRADES_SCHEMA)


def account_values(bars: DataFrame, made: DataFrame, cash: float = CASH) -> DataFrame:
    """Each account on every day with a bar: trades, holdings, cash and value after trading.

    A holding counts at its latest close. The value of all is the running sum of how each
    holding's worth changed from bar to bar.
    """
    holdings = made.filter("side = 'BUY'").select("symbol", F.col("bar_date").alias("bought_on"), "sell_date", "shares")
    held = F.col("sell_date").isNull() | (F.col("bar_date") < F.col("sell_date"))
    worth = F.when(held, F.col("shares") * F.col("close")).otherwise(0.0)
    in_holding = Window.partitionBy("symbol", "bought_on").orderBy("bar_date")
    changes = (bars.join(holdings, "symbol")
               .filter((F.col("bar_date") >= F.col("bought_on")) & (held | (F.col("bar_date") == F.col("sell_date"))))
               .select("currency", "bar_date", (worth - F.lag(worth, 1, 0.0).over(in_holding)).alias("change"))
               .groupBy("currency", "bar_date").agg(F.sum("change").alias("change")))
    traded = made.groupBy("currency", "bar_date").agg(
        F.count_if(F.col("side") == "BUY").alias("bought"), F.count_if(F.col("side") == "SELL").alias("sold"),
        F.max_by("cash", "nth").alias("cash"))
    so_far = Window.partitionBy("currency").orderBy("bar_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    days = (bars.select("currency", "bar_date").distinct().join(traded, ["currency", "bar_date"], "left")
            .join(changes, ["currency", "bar_date"], "left").fillna(0, ["bought", "sold", "change"]))
    days = days.withColumns({
        "held": F.sum(F.col("bought") - F.col("sold")).over(so_far),
        "cash": F.coalesce(F.last("cash", ignorenulls=True).over(so_far), F.lit(cash)),
        "worth": F.sum("change").over(so_far)})
    return days.select("currency", "bar_date", "bought", "sold", "held", "cash",
                       (F.col("cash") + F.when(F.col("held") > 0, F.col("worth")).otherwise(0.0)).alias("value"))
