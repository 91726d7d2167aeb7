"""Strategy run requests: validation, lookback windows and per-run backtests.

A request row asks for one symbol's bars in ``[as_of - L days, as_of)``. The
window join is a range join; it runs as an equi-join on ``(symbol, month)``
after each request window is expanded into the months it touches, then a
filter on the exact dates. A symbol requested by many runs therefore spreads
over one task per month instead of one task for all its requests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.text import normalize_symbol
from tidemark.operators.strategy import RuleParams, backtest

DEFAULT_LOOKBACK_DAYS = 180

BAR_OUTPUT = ["open", "high", "low", "close", "adj_close", "volume"]


def _month(c) -> F.Column:
    return F.year(c) * 12 + F.month(c) - 1


def normalized_requests(requests: DataFrame, default_days: int = DEFAULT_LOOKBACK_DAYS
                        ) -> DataFrame:
    """Request rows with the symbol normalised, the effective lookback and the window."""
    days = F.coalesce(F.col("lookback_days"), F.lit(default_days)).cast("int")
    return requests.select(
        "run_id", normalize_symbol("symbol").alias("symbol"), "as_of",
        days.alias("lookback_days"), "requested_at",
    ).withColumns({
        "window_start": F.date_sub(F.col("as_of"), F.col("lookback_days")),
        "window_end": F.col("as_of"),
    })


def _window_months(windows: DataFrame) -> DataFrame:
    """Expand each window into the (symbol, month) buckets it touches."""
    last_day = F.date_sub(F.col("window_end"), 1)
    months = F.when(F.col("window_end") > F.col("window_start"),
                    F.sequence(_month(F.col("window_start")), _month(last_day)))
    return windows.withColumn("__month", F.explode(months))


def bars_in_windows(windows: DataFrame, bars: DataFrame, keys: list[str]) -> DataFrame:
    """Join every window row (with ``keys``, symbol, window_start, window_end) to its bars.

    A bar that falls in several windows of one key appears once per window;
    callers deduplicate where the contract asks for it.
    """
    expanded = _window_months(windows.select(*keys, "window_start", "window_end"))
    b = bars.withColumn("__month", _month(F.col("bar_date")))
    joined = expanded.join(b, ["symbol", "__month"]).filter(
        (F.col("bar_date") >= F.col("window_start")) & (F.col("bar_date") < F.col("window_end")))
    return joined.drop("__month")


def bars_lookback_scan(requests: DataFrame, bars: DataFrame) -> DataFrame:
    """Per run and requested symbol, its clean bars inside any of the run's windows."""
    windows = normalized_requests(requests).select(
        "run_id", "symbol", "window_start", "window_end").distinct()
    joined = bars_in_windows(windows, bars, ["run_id", "symbol"])
    return (joined.select("run_id", "symbol", "bar_date", *BAR_OUTPUT)
            .dropDuplicates(["run_id", "symbol", "bar_date"]))


def skipped_symbols(requests: DataFrame, bars: DataFrame) -> DataFrame:
    """Requested symbols with no bar in the run's window, and why."""
    wanted = normalized_requests(requests).select("run_id", "symbol").distinct()
    found = bars_lookback_scan(requests, bars).select("run_id", "symbol").distinct()
    known = bars.select("symbol").distinct().withColumn("has_bars", F.lit(True))
    missing = wanted.join(found, ["run_id", "symbol"], "left_anti")
    return missing.join(known, "symbol", "left").select(
        "run_id", "symbol",
        F.when(F.col("has_bars"), F.lit("no_bars_in_window")).otherwise(F.lit("unknown"))
        .alias("reason"))


def run_request_validation(requests: DataFrame, instruments: DataFrame, bars: DataFrame
                           ) -> DataFrame:
    """One row per distinct normalised request with its window, status and bar count."""
    req = normalized_requests(requests)
    keys = ["run_id", "symbol", "as_of", "lookback_days"]
    grouped = req.groupBy(*keys).agg(F.count("*").alias("rows")).withColumns({
        "window_start": F.date_sub(F.col("as_of"), F.col("lookback_days")),
        "window_end": F.col("as_of"),
    })
    counts = (bars_in_windows(grouped, bars.select("symbol", "bar_date"), keys)
              .groupBy(*keys).agg(F.count("*").alias("__bars")))
    known = instruments.select("symbol", F.lit(True).alias("__known")).dropDuplicates(["symbol"])
    out = grouped.join(known, "symbol", "left").join(counts, keys, "left")
    status = (F.when(F.col("__known").isNull(), F.lit("unknown_symbol"))
              .when(F.coalesce(F.col("__bars"), F.lit(0)) == 0, F.lit("no_bars"))
              .otherwise(F.lit("ok")))
    return out.select(
        "run_id", "symbol", "as_of", F.col("lookback_days").cast("int"),
        F.col("rows").cast("long"), "window_start", "window_end", status.alias("status"),
        F.when(status == "ok", F.col("__bars")).otherwise(F.lit(0)).cast("long").alias("bars"),
    )


def run_window_backtest(window_bars: DataFrame, params: RuleParams = RuleParams()
                        ) -> DataFrame:
    """Backtest each (run, symbol) over its window's bars alone and summarise."""
    bt = backtest(window_bars, params, keys=["run_id", "symbol"])
    return bt.groupBy("run_id", "symbol").agg(
        F.count("*").alias("bars"),
        F.count_if("buy_signal").alias("buy_bars"),
        F.count_if("sell_signal").alias("sell_bars"),
        F.coalesce(F.sum("strategy_return"), F.lit(0.0)).alias("total_strategy_return"),
        F.max_by("cumulative_strategy_return", "bar_date").alias("final_growth"),
    )


def close_versions(rows: DataFrame) -> DataFrame:
    """The closes each bar has had, each with the time span in which it was the latest.

    ``rows`` are valid download rows. ``until`` is null for the close that still holds. Most
    bars have one version, however often they were downloaded.
    """
    order = F.struct("fetched_at", "fetch_id", *BAR_OUTPUT)
    w = Window.partitionBy("symbol", "bar_date").orderBy(order)
    changes = rows.withColumn("__before", F.lag("close").over(w)).filter(
        F.col("__before").isNull() | (F.col("close") != F.col("__before")))
    return changes.select("symbol", "bar_date", "close", F.col("fetched_at").alias("since"),
                          F.lead("fetched_at").over(w).alias("until"))


def run_replay_audit(requests: DataFrame, rows: DataFrame) -> DataFrame:
    """Signals that a run saw and that are gone now, or that it could not see yet.

    Each run is backtested on the bars known when it was first requested and on those known
    now; ``rows`` are valid download rows. Only series with a bar that differs are
    backtested. Runs without a request time are left out.
    """
    asked = requests.groupBy("run_id").agg(F.min("requested_at").alias("asked_at")).dropna()
    windows = (normalized_requests(requests).join(asked, "run_id")
               .select("run_id", "symbol", "asked_at", "window_start", "window_end").distinct())
    seen = bars_in_windows(windows, close_versions(rows), ["run_id", "symbol", "asked_at"])
    then = ((F.col("since") <= F.col("asked_at"))
            & (F.col("until").isNull() | (F.col("until") > F.col("asked_at"))))
    bars = seen.groupBy("run_id", "symbol", "bar_date").agg(
        F.max(F.when(then, F.col("close"))).alias("then"),
        F.max(F.when(F.col("until").isNull(), F.col("close"))).alias("now"))
    differs = F.max(~F.col("then").eqNullSafe(F.col("now"))).over(Window.partitionBy("run_id", "symbol"))
    both = bars.withColumn("differs", differs).filter("differs").select(
        "run_id", "symbol", "bar_date",
        F.explode(F.create_map(F.lit("then"), "then", F.lit("now"), "now")).alias("known", "close"))
    bt = backtest(both.filter("close IS NOT NULL"), keys=["run_id", "known", "symbol"])
    side = F.when(F.col("buy_signal"), "BUY").when(F.col("sell_signal"), "SELL")

    def at(known: str, value) -> F.Column:
        return F.max(F.when(F.col("known") == known, value))

    compared = bt.groupBy("run_id", "symbol", "bar_date").agg(
        at("then", side).alias("side_then"), at("now", side).alias("side_now"),
        at("then", F.col("close")).alias("close_then"), at("now", F.col("close")).alias("close_now"))
    return (compared.filter(~F.col("side_then").eqNullSafe(F.col("side_now")))
            .select("run_id", "symbol", "bar_date", F.explode(F.array(
                F.struct(F.col("side_then").alias("side"), F.lit("vanished").alias("change")),
                F.struct(F.col("side_now").alias("side"), F.lit("appeared").alias("change")))).alias("signal"),
                "close_then", "close_now")
            .filter("signal.side IS NOT NULL")
            .select("run_id", "symbol", "bar_date", "signal.side", "signal.change",
                    "close_then", "close_now"))


# Reference SQL for the lookback scan, over views run_requests and bars (clean).
BARS_LOOKBACK_SCAN_SQL = r"""
WITH r AS (
  SELECT DISTINCT run_id, upper(regexp_replace(symbol, '^\s+|\s+$', '', 'g')) AS symbol,
         as_of - coalesce(lookback_days, 180) * INTERVAL 1 DAY AS ws, as_of AS we
  FROM run_requests
)
SELECT DISTINCT r.run_id, b.symbol, b.bar_date, b.open, b.high, b.low, b.close,
       b.adj_close, b.volume
FROM r JOIN bars b ON b.symbol = r.symbol AND b.bar_date >= r.ws AND b.bar_date < r.we
"""

# Reference SQL for request validation, over views run_requests, instruments
# and bars (the clean bars).
RUN_REQUEST_VALIDATION_SQL = r"""
WITH r AS (
  SELECT run_id, upper(regexp_replace(symbol, '^\s+|\s+$', '', 'g')) AS symbol, as_of,
         coalesce(lookback_days, 180)::INTEGER AS lookback_days
  FROM run_requests
), g AS (
  SELECT run_id, symbol, as_of, lookback_days, count(*)::BIGINT AS rows,
         (as_of - lookback_days * INTERVAL 1 DAY)::DATE AS window_start, as_of AS window_end
  FROM r GROUP BY ALL
), c AS (
  SELECT g.run_id, g.symbol, g.as_of, g.lookback_days, count(b.bar_date) AS n
  FROM g LEFT JOIN bars b
    ON b.symbol = g.symbol AND b.bar_date >= g.window_start AND b.bar_date < g.window_end
  GROUP BY ALL
)
SELECT g.run_id, g.symbol, g.as_of, g.lookback_days, g.rows, g.window_start, g.window_end,
       CASE WHEN i.symbol IS NULL THEN 'unknown_symbol' WHEN c.n = 0 THEN 'no_bars'
            ELSE 'ok' END AS status,
       (CASE WHEN i.symbol IS NOT NULL AND c.n > 0 THEN c.n ELSE 0 END)::BIGINT AS bars
FROM g JOIN c USING (run_id, symbol, as_of, lookback_days)
LEFT JOIN (SELECT DISTINCT symbol FROM instruments) i ON i.symbol = g.symbol
"""

# Reference SQL for requested symbols without bars in their window, over views
# run_requests and bars (the clean bars).
SKIPPED_SYMBOLS_SQL = r"""
WITH r AS (
  SELECT DISTINCT run_id, upper(regexp_replace(symbol, '^\s+|\s+$', '', 'g')) AS symbol,
         as_of - coalesce(lookback_days, 180) * INTERVAL 1 DAY AS ws, as_of AS we
  FROM run_requests
), hit AS (
  SELECT DISTINCT r.run_id, r.symbol
  FROM r JOIN bars b ON b.symbol = r.symbol AND b.bar_date >= r.ws AND b.bar_date < r.we
)
SELECT DISTINCT r.run_id, r.symbol,
       CASE WHEN r.symbol IN (SELECT symbol FROM bars) THEN 'no_bars_in_window'
            ELSE 'unknown' END AS reason
FROM r WHERE NOT EXISTS (SELECT 1 FROM hit WHERE hit.run_id = r.run_id AND hit.symbol = r.symbol)
"""
