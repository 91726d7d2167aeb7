"""Data-quality reports over the download log and the clean bars."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.text import normalize_symbol, parse_number
from tidemark.operators.strategy import backtest
from tidemark.sources.bars import BAR_KEY


def bar_restatements(raw: DataFrame) -> DataFrame:
    """Bars whose valid downloads disagree on the close: first, final and range.

    One aggregate on (symbol, bar_date). The distinct values it gathers are those of
    one bar's downloads; copies of a row do not change any value.
    """
    valid = raw.select(
        normalize_symbol("symbol").alias("symbol"), "bar_date", "fetch_id", "fetched_at",
        parse_number("close").alias("close"),
    ).filter(F.col("close").isNotNull())
    agg = valid.groupBy("symbol", "bar_date").agg(
        F.size(F.collect_set("fetch_id")).cast("long").alias("fetches"),
        F.size(F.collect_set("close")).cast("long").alias("close_versions"),
        F.min(F.struct("fetched_at", "fetch_id", "close")).alias("first"),
        F.max(F.struct("fetched_at", "fetch_id", "close")).alias("final"),
        F.min("close").alias("min_close"),
        F.max("close").alias("max_close"),
    )
    return agg.filter(F.col("close_versions") > 1).select(
        "symbol", "bar_date", "fetches", "close_versions",
        F.col("first.close").alias("first_close"), F.col("final.close").alias("final_close"),
        "min_close", "max_close",
    )


def implausible_bars(bars: DataFrame) -> DataFrame:
    """Bars whose close is not positive, or outside the day's range where that is known."""
    high, low = (F.when(~F.isnan(c), F.col(c)) for c in ("high", "low"))
    return bars.filter((F.col("close") <= 0) | (F.col("close") > high) | (F.col("close") < low))


def implausible_price_audit(bars: DataFrame, implausible: DataFrame) -> DataFrame:
    """Signals that exist, or are missing, only because of the ``implausible`` ones of ``bars``.

    The symbols concerned are backtested twice, with and without those bars; all others
    cannot differ and are left out. ``change`` is 'false' for a signal that only all bars
    give, and 'missed' for one that only the plausible bars give.
    """
    marked = bars.select(*BAR_KEY, "close").join(implausible.select("symbol").distinct(), "symbol", "left_semi").join(
        implausible.select(*BAR_KEY, F.lit(True).alias("implausible")), BAR_KEY, "left").fillna(False, ["implausible"])
    versions = F.when(F.col("implausible"), F.array(F.lit("all"))).otherwise(F.array(F.lit("all"), F.lit("plausible")))
    both = backtest(marked.withColumn("version", F.explode(versions)), keys=["version", "symbol"])
    side = F.when(F.col("buy_signal"), "BUY").when(F.col("sell_signal"), "SELL")
    signals = both.select("version", *BAR_KEY, "close", side.alias("side")).filter("side IS NOT NULL")
    changed = signals.groupBy(*BAR_KEY, "side").agg(
        F.count("*").alias("n"), F.min("version").alias("version"), F.min("close").alias("close")).filter("n = 1")
    return changed.join(marked.select(*BAR_KEY, "implausible"), BAR_KEY).select(
        *BAR_KEY, "side", F.when(F.col("version") == "all", "false").otherwise("missed").alias("change"),
        "close", "implausible")


def symbol_data_quality(raw: DataFrame, bars: DataFrame) -> DataFrame:
    """Per normalised symbol: log volume, copies, invalid closes, variants and bar coverage.

    Copies are counted by grouping on every column first, then the rows of each
    download are totalled, so that a symbol's downloads are counted without a list of them.
    """
    cols = raw.columns
    distinct_rows = raw.groupBy(*cols).agg(F.count("*").alias("copies"))
    per_row = distinct_rows.select(
        normalize_symbol("symbol").alias("symbol"),
        F.col("symbol").alias("symbol_raw"), "fetch_id", "copies",
        parse_number("close").isNull().alias("invalid"),
    )
    totals = ["raw_rows", "repeated_rows", "invalid_close_rows", "variant_rows"]
    per_download = per_row.groupBy("symbol", "fetch_id").agg(
        F.sum("copies").alias("raw_rows"),
        F.sum(F.col("copies") - 1).alias("repeated_rows"),
        F.sum(F.when(F.col("invalid"), F.col("copies")).otherwise(0)).alias("invalid_close_rows"),
        F.sum(F.when(F.col("symbol_raw") != F.col("symbol"), F.col("copies")).otherwise(0))
        .alias("variant_rows"),
    )
    log = per_download.groupBy("symbol").agg(
        F.count("fetch_id").alias("fetches"), *[F.sum(c).alias(c) for c in totals])
    cover = bars.groupBy("symbol").agg(
        F.count("*").alias("bars"),
        F.min("bar_date").alias("first_date"),
        F.max("bar_date").alias("last_date"),
        F.count_if(F.col("volume") == 0).alias("zero_volume_bars"),
        F.count_if(F.col("volume").isNull()).alias("null_volume_bars"),
    )
    out = log.join(cover, "symbol", "left")
    return out.select(
        "symbol", *[F.col(c).cast("long").alias(c) for c in
                    ("raw_rows", "repeated_rows", "fetches", "invalid_close_rows",
                     "variant_rows")],
        F.coalesce("bars", F.lit(0)).cast("long").alias("bars"), "first_date", "last_date",
        F.coalesce("zero_volume_bars", F.lit(0)).cast("long").alias("zero_volume_bars"),
        F.coalesce("null_volume_bars", F.lit(0)).cast("long").alias("null_volume_bars"),
    )


def trading_days(bars: DataFrame) -> DataFrame:
    """Every date with a clean bar of any symbol, numbered from 1 in date order.

    The calendar has one row per trading day, so numbering it with a global
    window touches a small, calendar-bounded table only.
    """
    days = bars.select("bar_date").distinct()
    return days.withColumn("day_no", F.row_number().over(Window.orderBy("bar_date")))


def bar_gap_report(bars: DataFrame) -> DataFrame:
    """Runs of trading days missing inside each symbol's history.

    Each bar gets its trading-day number; a jump of more than one between
    consecutive bars of a symbol is one gap run, whose ends are looked up in
    the calendar.
    """
    days = trading_days(bars)
    numbered = bars.select("symbol", "bar_date").join(days, "bar_date")
    w = Window.partitionBy("symbol").orderBy("day_no")
    gaps = (numbered.withColumn("prev_no", F.lag("day_no").over(w))
            .filter(F.col("day_no") - F.col("prev_no") > 1)
            .select("symbol", (F.col("prev_no") + 1).alias("start_no"),
                    (F.col("day_no") - 1).alias("end_no")))
    start = days.select(F.col("day_no").alias("start_no"), F.col("bar_date").alias("gap_start"))
    end = days.select(F.col("day_no").alias("end_no"), F.col("bar_date").alias("gap_end"))
    return (gaps.join(start, "start_no").join(end, "end_no")
            .select("symbol", "gap_start", "gap_end",
                    (F.col("end_no") - F.col("start_no") + 1).cast("long").alias("missing_days")))


def bar_reference_check(bars: DataFrame, instruments: DataFrame) -> DataFrame:
    """Bars of unknown symbols or outside the listing period of their instrument."""
    ref = instruments.select("symbol", "listed_on", "delisted_on", F.lit(True).alias("known"))
    joined = bars.select("symbol", "bar_date").join(ref, "symbol", "left")
    issue = (F.when(F.col("known").isNull(), F.lit("unknown_symbol"))
             .when(F.col("bar_date") < F.col("listed_on"), F.lit("before_listing"))
             .when(F.col("delisted_on").isNotNull()
                   & (F.col("bar_date") >= F.col("delisted_on")), F.lit("after_delisting")))
    return joined.select("symbol", "bar_date", issue.alias("issue")).filter(
        F.col("issue").isNotNull())


def data_freshness(bars: DataFrame) -> DataFrame:
    """How many universe trading days each symbol's last bar is behind."""
    days = trading_days(bars)
    newest = days.select(F.max("day_no")).scalar()
    last = bars.groupBy("symbol").agg(
        F.max("bar_date").alias("last_bar_date"),
        F.max("fetched_at").alias("last_fetched_at"),
    )
    return (last.join(days, last.last_bar_date == days.bar_date)
            .select("symbol", "last_bar_date", "last_fetched_at",
                    (newest - F.col("day_no")).cast("long").alias("days_behind")))


# Reference SQL for restated bars, over a view of the raw log named bar_fetches.
BAR_RESTATEMENTS_SQL = r"""
WITH v AS (
  SELECT upper(regexp_replace(symbol, '^\s+|\s+$', '', 'g')) AS symbol, bar_date, fetch_id,
         fetched_at, try_cast(regexp_replace(close, '^\s+|\s+$', '', 'g') AS DOUBLE) AS close
  FROM bar_fetches
  WHERE regexp_full_match(regexp_replace(close, '^\s+|\s+$', '', 'g'),
                          '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
), f AS (SELECT * FROM v WHERE isfinite(close))
SELECT symbol, bar_date, count(DISTINCT fetch_id)::BIGINT AS fetches,
       count(DISTINCT close)::BIGINT AS close_versions,
       arg_min(close, (fetched_at, fetch_id)) AS first_close,
       arg_max(close, (fetched_at, fetch_id)) AS final_close,
       min(close) AS min_close, max(close) AS max_close
FROM f GROUP BY symbol, bar_date HAVING count(DISTINCT close) > 1
"""

# Reference SQL for listing checks, over views bars (clean) and instruments.
BAR_REFERENCE_CHECK_SQL = """
SELECT b.symbol, b.bar_date,
  CASE WHEN i.symbol IS NULL THEN 'unknown_symbol'
       WHEN b.bar_date < i.listed_on THEN 'before_listing'
       WHEN i.delisted_on IS NOT NULL AND b.bar_date >= i.delisted_on THEN 'after_delisting'
  END AS issue
FROM bars b LEFT JOIN instruments i ON b.symbol = i.symbol
WHERE i.symbol IS NULL OR b.bar_date < i.listed_on
   OR (i.delisted_on IS NOT NULL AND b.bar_date >= i.delisted_on)
"""

# Reference SQL for gap runs, over a view of clean bars named bars.
BAR_GAP_REPORT_SQL = """
WITH d AS (SELECT bar_date, row_number() OVER (ORDER BY bar_date) AS no
           FROM (SELECT DISTINCT bar_date FROM bars)),
n AS (SELECT b.symbol, d.no, lag(d.no) OVER (PARTITION BY b.symbol ORDER BY d.no) AS prev
      FROM bars b JOIN d USING (bar_date))
SELECT n.symbol, s.bar_date AS gap_start, e.bar_date AS gap_end,
       (n.no - n.prev - 1)::BIGINT AS missing_days
FROM n JOIN d s ON s.no = n.prev + 1 JOIN d e ON e.no = n.no - 1
WHERE n.no - n.prev > 1
"""

# Reference SQL for freshness, over a view of clean bars named bars.
DATA_FRESHNESS_SQL = """
WITH d AS (SELECT bar_date, row_number() OVER (ORDER BY bar_date) AS no
           FROM (SELECT DISTINCT bar_date FROM bars)),
l AS (SELECT symbol, max(bar_date) AS last_bar_date, max(fetched_at) AS last_fetched_at
      FROM bars GROUP BY symbol)
SELECT l.symbol, l.last_bar_date, l.last_fetched_at,
       ((SELECT max(no) FROM d) - d.no)::BIGINT AS days_behind
FROM l JOIN d ON d.bar_date = l.last_bar_date
"""

# Reference SQL for the per-symbol quality report, over views bar_fetches and
# bars (the clean bars).
SYMBOL_DATA_QUALITY_SQL = r"""
WITH raw AS (
  SELECT *, upper(regexp_replace(symbol, '^\s+|\s+$', '', 'g')) AS nsym,
         coalesce(regexp_full_match(regexp_replace(close, '^\s+|\s+$', '', 'g'),
                                    '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                  AND isfinite(try_cast(regexp_replace(close, '^\s+|\s+$', '', 'g') AS DOUBLE)),
                  false) AS valid
  FROM bar_fetches
), per_raw AS (
  SELECT nsym AS symbol, count(*) AS raw_rows, count(DISTINCT fetch_id) AS fetches,
         count(*) FILTER (WHERE NOT valid) AS invalid_close_rows,
         count(*) FILTER (WHERE symbol <> nsym) AS variant_rows
  FROM raw GROUP BY nsym
), per_distinct AS (
  SELECT upper(regexp_replace(symbol, '^\s+|\s+$', '', 'g')) AS symbol, count(*) AS n
  FROM (SELECT DISTINCT * FROM bar_fetches) GROUP BY 1
), cover AS (
  SELECT symbol, count(*) AS bars, min(bar_date) AS first_date, max(bar_date) AS last_date,
         count(*) FILTER (WHERE volume = 0) AS zero_volume_bars,
         count(*) FILTER (WHERE volume IS NULL) AS null_volume_bars
  FROM bars GROUP BY symbol
)
SELECT p.symbol, p.raw_rows::BIGINT AS raw_rows, (p.raw_rows - d.n)::BIGINT AS repeated_rows,
       p.fetches::BIGINT AS fetches, p.invalid_close_rows::BIGINT AS invalid_close_rows,
       p.variant_rows::BIGINT AS variant_rows, coalesce(c.bars, 0)::BIGINT AS bars,
       c.first_date, c.last_date, coalesce(c.zero_volume_bars, 0)::BIGINT AS zero_volume_bars,
       coalesce(c.null_volume_bars, 0)::BIGINT AS null_volume_bars
FROM per_raw p JOIN per_distinct d USING (symbol) LEFT JOIN cover c USING (symbol)
"""
