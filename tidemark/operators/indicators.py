"""Technical indicators over clean bars, one series per key.

Frames count bars, not calendar days: a missing trading day is simply absent
and the previous bar is the previous row. All windows partition by the series
key and order by ``bar_date``, so any combination of these operators costs a
single exchange.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.ema import BLOCK, date_order, with_day_block, with_emas

KEYS = ["symbol"]


def series_window(keys: list[str] | None = None, order: str | list[str] = "bar_date"):
    return Window.partitionBy(*(keys or KEYS)).orderBy(order)


def running_window(keys: list[str] | None = None, order: str | list[str] = "bar_date"):
    return series_window(keys, order).rowsBetween(Window.unboundedPreceding, Window.currentRow)


def with_smas(df: DataFrame, lengths: dict[str, int], keys: list[str] | None = None,
              value: str = "close") -> DataFrame:
    """Trailing means of ``value`` over numbers of bars; null until the frame is full.

    A frame whose values are all equal returns that value exactly, so flat
    prices give equal short and long averages. Only the sums run over the frames: whether a
    frame is full and flat follows from the last missing value and the last change.
    """
    order, v = date_order(df), F.col(value)
    w, wc = series_window(keys, order), running_window(keys, order)
    out = df.withColumns({"__avg_rn": F.row_number().over(w), "__avg_before": F.lag(value).over(w)})
    rn = F.col("__avg_rn")
    out = out.withColumns({
        "__avg_missing": F.max(F.when(v.isNull(), rn)).over(wc),
        "__avg_changed": F.max(F.when(v != F.col("__avg_before"), rn)).over(wc),
        **{f"__avg_sum{n}": F.sum(value).over(w.rowsBetween(1 - n, Window.currentRow))
           for n in set(lengths.values())}})
    since = rn - F.coalesce("__avg_missing", F.lit(0))
    steady = rn - F.coalesce("__avg_changed", F.lit(1)) + 1
    out = out.withColumns({name: F.when(since >= n, F.when(steady >= n, v).otherwise(F.col(f"__avg_sum{n}") / n))
                           for name, n in lengths.items()})
    return out.drop(*[c for c in out.columns if c.startswith("__avg_")])


def with_sma(df: DataFrame, length: int, name: str, keys: list[str] | None = None,
             value: str = "close") -> DataFrame:
    """Trailing mean of ``value`` over ``length`` bars; null until the frame is full."""
    return with_smas(df, {name: length}, keys, value)


def with_rsi(df: DataFrame, window: int = 14, name: str = "rsi",
             keys: list[str] | None = None, value: str = "close") -> DataFrame:
    """Relative strength index with exponential smoothing started on bar 1.

    Gains and losses are 0 on bar 1, both are smoothed with ``a = 1/window``,
    the index is 100 when the smoothed loss is 0, and it is null on the first
    ``window - 1`` bars.
    """
    keys = keys or KEYS
    w = series_window(keys, date_order(df))
    change = F.coalesce(F.col(value) - F.lag(value).over(w), F.lit(0.0))
    out = df.withColumns({
        "__gain": F.greatest(change, F.lit(0.0)),
        "__loss": F.greatest(-change, F.lit(0.0)),
        "__rsi_rn": F.row_number().over(w),
    })
    a = 1.0 / window
    out = with_emas(out, {"__g": (F.col("__gain"), a), "__l": (F.col("__loss"), a)}, keys)
    rsi = F.when(F.col("__l") == 0, F.lit(100.0)).otherwise(
        100.0 - 100.0 / (1.0 + F.col("__g") / F.col("__l")))
    out = out.withColumn(name, F.when(F.col("__rsi_rn") >= window, rsi))
    return out.drop("__gain", "__loss", "__g", "__l", "__rsi_rn")


def with_macd(df: DataFrame, fast: int = 12, slow: int = 26, name: str = "macd",
              keys: list[str] | None = None, value: str = "close") -> DataFrame:
    """MACD line: EMA(fast) minus EMA(slow), null on the first ``slow - 1`` bars."""
    keys = keys or KEYS
    w = series_window(keys, date_order(df))
    out = df.withColumn("__macd_rn", F.row_number().over(w))
    out = with_emas(out, {"__fast": (F.col(value), 2.0 / (fast + 1)),
                          "__slow": (F.col(value), 2.0 / (slow + 1))}, keys)
    out = out.withColumn(name, F.when(F.col("__macd_rn") >= slow,
                                      F.col("__fast") - F.col("__slow")))
    return out.drop("__fast", "__slow", "__macd_rn")


def with_indicators(df: DataFrame, keys: list[str] | None = None, rsi_window: int = 14,
                    sma_short: int = 20, sma_long: int = 50, fast: int = 12,
                    slow: int = 26, macd: bool = False,
                    short_name: str = "sma_20", long_name: str = "sma_50") -> DataFrame:
    """RSI, two SMAs and optionally MACD in one pass, sharing every window."""
    keys, given = keys or KEYS, BLOCK in df.columns
    df = df if given else with_day_block(df)
    w = series_window(keys, date_order(df))
    change = F.coalesce(F.col("close") - F.lag("close").over(w), F.lit(0.0))
    out = df.withColumns({
        "__gain": F.greatest(change, F.lit(0.0)),
        "__loss": F.greatest(-change, F.lit(0.0)),
        "__ind_rn": F.row_number().over(w),
    })
    specs = {"__g": (F.col("__gain"), 1.0 / rsi_window),
             "__l": (F.col("__loss"), 1.0 / rsi_window)}
    if macd:
        specs["__fast"] = (F.col("close"), 2.0 / (fast + 1))
        specs["__slow"] = (F.col("close"), 2.0 / (slow + 1))
    out = with_emas(out, specs, keys)
    rsi = F.when(F.col("__l") == 0, F.lit(100.0)).otherwise(
        100.0 - 100.0 / (1.0 + F.col("__g") / F.col("__l")))
    out = out.withColumn("rsi", F.when(F.col("__ind_rn") >= rsi_window, rsi))
    if macd:
        out = out.withColumn("macd", F.when(F.col("__ind_rn") >= slow,
                                            F.col("__fast") - F.col("__slow")))
    out = with_smas(out, {short_name: sma_short, long_name: sma_long}, keys)
    return out.drop("__gain", "__loss", "__g", "__l", "__fast", "__slow", "__ind_rn", *([] if given else [BLOCK]))


def with_bullish_crossover(df: DataFrame, short: str = "sma_20", long: str = "sma_50",
                           keys: list[str] | None = None,
                           name: str = "bullish_crossover") -> DataFrame:
    """True where ``short`` moves above ``long``; false when any value is null."""
    w = series_window(keys, date_order(df))
    cross = ((F.col(short) > F.col(long))
             & (F.lag(short).over(w) <= F.lag(long).over(w)))
    return df.withColumn(name, F.coalesce(cross, F.lit(False)))


def with_daily_return(df: DataFrame, keys: list[str] | None = None,
                      name: str = "daily_return") -> DataFrame:
    """close / previous close - 1; null on bar 1 and after a zero close."""
    w = series_window(keys, date_order(df))
    return df.withColumn(name, F.try_divide(F.col("close"), F.lag("close").over(w)) - 1.0)


def with_next_bar_label(df: DataFrame, keys: list[str] | None = None,
                        name: str = "target") -> DataFrame:
    """1 when the next bar closes strictly higher, else 0 (also on the last bar)."""
    w = series_window(keys, date_order(df))
    return df.withColumn(
        name, F.when(F.lead("close").over(w) > F.col("close"), 1).otherwise(0).cast("int"))


def sma(bars: DataFrame) -> DataFrame:
    out = with_smas(bars.select("symbol", "bar_date", "close"), {"sma_20": 20, "sma_50": 50})
    return out.select("symbol", "bar_date", "close", "sma_20", "sma_50")


def rsi(bars: DataFrame) -> DataFrame:
    return with_rsi(bars.select("symbol", "bar_date", "close")).select(
        "symbol", "bar_date", "rsi")


def macd(bars: DataFrame) -> DataFrame:
    return with_macd(bars.select("symbol", "bar_date", "close")).select(
        "symbol", "bar_date", "macd")


def bullish_crossover(bars: DataFrame) -> DataFrame:
    out = with_smas(bars.select("symbol", "bar_date", "close"), {"sma_20": 20, "sma_50": 50})
    return with_bullish_crossover(out).select("symbol", "bar_date", "bullish_crossover")


def daily_return(bars: DataFrame) -> DataFrame:
    return with_daily_return(bars.select("symbol", "bar_date", "close")).select(
        "symbol", "bar_date", "daily_return")


def next_bar_label(bars: DataFrame) -> DataFrame:
    return with_next_bar_label(bars.select("symbol", "bar_date", "close")).select(
        "symbol", "bar_date", "target")


# Reference SQL for the moving averages, over a view of clean bars named bars.
SMA_SQL = """
SELECT symbol, bar_date, close,
  CASE WHEN count(close) OVER w20 = 20 THEN
    CASE WHEN min(close) OVER w20 = max(close) OVER w20 THEN min(close) OVER w20
         ELSE avg(close) OVER w20 END END AS sma_20,
  CASE WHEN count(close) OVER w50 = 50 THEN
    CASE WHEN min(close) OVER w50 = max(close) OVER w50 THEN min(close) OVER w50
         ELSE avg(close) OVER w50 END END AS sma_50
FROM bars
WINDOW w20 AS (PARTITION BY symbol ORDER BY bar_date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW),
       w50 AS (PARTITION BY symbol ORDER BY bar_date ROWS BETWEEN 49 PRECEDING AND CURRENT ROW)
"""

# Reference SQL for simple returns, over a view of clean bars named bars.
DAILY_RETURN_SQL = """
SELECT symbol, bar_date,
  CASE WHEN lag(close) OVER w = 0 THEN NULL ELSE close / lag(close) OVER w - 1 END AS daily_return
FROM bars WINDOW w AS (PARTITION BY symbol ORDER BY bar_date)
"""

# Reference SQL for next-bar labels, over a view of clean bars named bars.
NEXT_BAR_LABEL_SQL = """
SELECT symbol, bar_date,
  CAST(CASE WHEN lead(close) OVER w > close THEN 1 ELSE 0 END AS INTEGER) AS target
FROM bars WINDOW w AS (PARTITION BY symbol ORDER BY bar_date)
"""

# Reference SQL for RSI(14) and MACD(12, 26) by a recursive walk over bar
# numbers, independent of the blocked window form; over a view named bars.
RSI_MACD_SQL = """
WITH RECURSIVE b AS (
  SELECT symbol, bar_date, close,
         row_number() OVER (PARTITION BY symbol ORDER BY bar_date) AS rn,
         coalesce(close - lag(close) OVER (PARTITION BY symbol ORDER BY bar_date), 0) AS chg
  FROM bars
), r AS (
  SELECT symbol, rn, bar_date, close, greatest(chg, 0) AS g, greatest(-chg, 0) AS l,
         close AS e12, close AS e26
  FROM b WHERE rn = 1
  UNION ALL
  SELECT b.symbol, b.rn, b.bar_date, b.close,
         (1 - 1/14) * r.g + (1/14) * greatest(b.chg, 0),
         (1 - 1/14) * r.l + (1/14) * greatest(-b.chg, 0),
         (1 - 2/13) * r.e12 + (2/13) * b.close,
         (1 - 2/27) * r.e26 + (2/27) * b.close
  FROM r JOIN b ON b.symbol = r.symbol AND b.rn = r.rn + 1
)
SELECT symbol, bar_date,
  CASE WHEN rn < 14 THEN NULL WHEN l = 0 THEN 100.0 ELSE 100 - 100 / (1 + g / l) END AS rsi,
  CASE WHEN rn < 26 THEN NULL ELSE e12 - e26 END AS macd
FROM r
"""

# Reference SQL for bullish crossovers, over a view of clean bars named bars.
BULLISH_CROSSOVER_SQL = f"""
SELECT symbol, bar_date,
  coalesce(sma_20 > sma_50 AND lag(sma_20) OVER w <= lag(sma_50) OVER w, false)
    AS bullish_crossover
FROM ({SMA_SQL}) WINDOW w AS (PARTITION BY symbol ORDER BY bar_date)
"""

# Reference SQL for RSI(14) alone, from the recursive walk above.
RSI_SQL = f"SELECT symbol, bar_date, rsi FROM ({RSI_MACD_SQL})"
