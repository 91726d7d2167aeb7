"""The bar download log and the clean daily bars derived from it.

The download log holds one row per bar per download. Downloads overlap, get
delivered twice and restate closes, and the close arrives as raw text. The
clean bars table keeps, per normalised ``(symbol, bar_date)``, the valid row of
the latest download.

Deduplication is an aggregate keyed on ``(symbol, bar_date)`` taking the
maximum of a struct led by ``(fetched_at, fetch_id)``. Partial aggregation
collapses overlapping downloads map-side, and the shuffle key includes the
date, so a symbol that holds a large share of the log still spreads over many
tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.text import is_valid_number, normalize_symbol, parse_number, strip_space

BAR_FIELDS = ["open", "high", "low", "close", "adj_close", "volume"]

BAR_KEY = ["symbol", "bar_date"]

CLEAN_BAR_COLUMNS = [*BAR_KEY, *BAR_FIELDS, "fetch_id", "fetched_at"]

CLEAN_BARS_SCHEMA = (
    "symbol string, bar_date date, open double, high double, low double, "
    "close double, adj_close double, volume bigint, fetch_id bigint, "
    "fetched_at timestamp"
)


def table_path(root: str, name: str) -> str:
    """Where a stored table lies: one Parquet file or a folder of them."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def ohlcv_project(raw: DataFrame) -> DataFrame:
    """Every raw row as the six bar fields, with a typed close (null if invalid)."""
    return raw.select(
        normalize_symbol("symbol").alias("symbol"),
        "bar_date", "open", "high", "low",
        parse_number("close").alias("close"),
        "adj_close", "volume",
    )


def clean_close(raw: DataFrame) -> DataFrame:
    """Raw rows whose close is a valid number, with the parsed close."""
    return (
        raw.select("fetch_id", normalize_symbol("symbol").alias("symbol"), "bar_date",
                   parse_number("close").alias("close"))
        .filter(F.col("close").isNotNull())
    )


def quarantine(raw: DataFrame) -> DataFrame:
    """Raw rows rejected for their close, with the reason."""
    trimmed = strip_space("close")
    reason = (F.when(F.col("close").isNull() | (trimmed == ""), F.lit("missing"))
              .otherwise(F.lit("not_numeric")))
    return (
        raw.filter(parse_number("close").isNull())
        .select("fetch_id", normalize_symbol("symbol").alias("symbol"), "bar_date",
                "fetched_at", F.col("close").alias("close_text"), reason.alias("reason"))
    )


def latest_bars(rows: DataFrame, keys: list[str] = BAR_KEY) -> DataFrame:
    """Per key, the clean bar with the greatest ``(fetched_at, fetch_id)``.

    Exact copies share all values, so any tie left after the two ordering
    fields is between identical rows. Bar fields that ``rows`` lacks are left out, so a
    caller who needs few of them sorts and shuffles no others.
    """
    fields = [c for c in BAR_FIELDS if c in rows.columns]
    payload = F.struct("fetched_at", "fetch_id", *fields).alias("best")
    best = rows.groupBy(*keys).agg(F.max(payload).alias("best"))
    return best.select(*keys, *[F.col(f"best.{c}").alias(c) for c in fields],
                       F.col("best.fetch_id").alias("fetch_id"),
                       F.col("best.fetched_at").alias("fetched_at"))


def valid_rows(raw: DataFrame) -> DataFrame:
    """Raw rows with a valid close, symbol normalised and close parsed."""
    return raw.filter(is_valid_number("close")).select(
        normalize_symbol("symbol").alias("symbol"), "bar_date",
        "open", "high", "low", F.col("close").try_cast("double").alias("close"),
        "adj_close", "volume", "fetch_id", "fetched_at",
    )


def ingest_bars(raw: DataFrame) -> DataFrame:
    """One clean bar per normalised (symbol, bar_date): the latest valid download."""
    return latest_bars(valid_rows(raw))


def bars_as_of(raw: DataFrame, cutoff) -> DataFrame:
    """The clean bars as they were known at ``cutoff`` (a timestamp).

    The filter on ``fetched_at`` reaches the Parquet scan, so later downloads
    are never read.
    """
    cutoff_col = cutoff if isinstance(cutoff, Column) else F.lit(cutoff).cast("timestamp")
    return ingest_bars(raw.filter(F.col("fetched_at") <= cutoff_col))


def bar_versions(raw: DataFrame) -> DataFrame:
    """Every set of values that each bar has had, and from when to when it was the known one.

    A download that repeats the values before it adds no version; a return to earlier
    values does. Nulls equal each other, and so do NaNs. The current version has no
    ``valid_to``. One exchange and one sort serve all steps.
    """
    w = Window.partitionBy(*BAR_KEY).orderBy("fetched_at", "fetch_id")
    rows = valid_rows(raw).withColumn("next_fetch", F.lead("fetched_at").over(w))
    # Of downloads at the same moment the one with the greatest id counts.
    rows = rows.filter(~F.col("fetched_at").eqNullSafe(F.col("next_fetch"))).withColumn("bar", F.struct(*BAR_FIELDS))
    rows = rows.withColumn("before", F.lag("bar").over(w)).filter(~F.col("bar").eqNullSafe(F.col("before")))
    return rows.select(*BAR_KEY, *BAR_FIELDS, F.col("fetched_at").alias("valid_from"),
                       F.lead("fetched_at").over(w).alias("valid_to"))


# The start of a query over the valid rows (v) of a view named bar_fetches.
_WITH_VALID_ROWS = r"""
WITH v AS (
  SELECT upper(regexp_replace(symbol, '^\s+|\s+$', '', 'g')) AS symbol, bar_date,
         open, high, low, try_cast(regexp_replace(close, '^\s+|\s+$', '', 'g') AS DOUBLE) AS close,
         adj_close, volume, fetch_id, fetched_at
  FROM bar_fetches
  WHERE regexp_full_match(regexp_replace(close, '^\s+|\s+$', '', 'g'),
                          '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
)
"""

# Reference SQL for the versions of bars, over a view named bar_fetches.
BAR_VERSIONS_SQL = _WITH_VALID_ROWS + """, ranked AS (
  SELECT *, row_number() OVER (PARTITION BY symbol, bar_date, fetched_at ORDER BY fetch_id DESC) AS rn
  FROM v WHERE isfinite(close)
), compared AS (
  SELECT *, {'o': open, 'h': high, 'l': low, 'c': close, 'a': adj_close, 'v': volume} AS bar,
         lag({'o': open, 'h': high, 'l': low, 'c': close, 'a': adj_close, 'v': volume})
           OVER (PARTITION BY symbol, bar_date ORDER BY fetched_at) AS before
  FROM ranked WHERE rn = 1
)
SELECT symbol, bar_date, open, high, low, close, adj_close, volume, fetched_at AS valid_from,
       lead(fetched_at) OVER (PARTITION BY symbol, bar_date ORDER BY fetched_at) AS valid_to
FROM compared WHERE bar IS DISTINCT FROM before
"""

# Reference SQL for the clean bars, over a view named bar_fetches.
CLEAN_BARS_SQL = _WITH_VALID_ROWS + """
SELECT symbol, bar_date, open, high, low, close, adj_close, volume, fetch_id, fetched_at
FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol, bar_date
                               ORDER BY fetched_at DESC, fetch_id DESC) AS rn
  FROM v WHERE isfinite(close)
) WHERE rn = 1
"""

# Reference SQL for the rejected rows, over a view named bar_fetches.
QUARANTINE_SQL = r"""
SELECT fetch_id, upper(regexp_replace(symbol, '^\s+|\s+$', '', 'g')) AS symbol, bar_date,
       fetched_at, close AS close_text,
       CASE WHEN close IS NULL OR regexp_replace(close, '^\s+|\s+$', '', 'g') = ''
            THEN 'missing' ELSE 'not_numeric' END AS reason
FROM bar_fetches
WHERE close IS NULL
   OR NOT regexp_full_match(regexp_replace(close, '^\s+|\s+$', '', 'g'),
                            '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
   OR NOT isfinite(try_cast(regexp_replace(close, '^\s+|\s+$', '', 'g') AS DOUBLE))
"""

# Reference SQL for the rows with a valid close, over a view named bar_fetches.
CLEAN_CLOSE_SQL = r"""
SELECT fetch_id, upper(regexp_replace(symbol, '^\s+|\s+$', '', 'g')) AS symbol, bar_date,
       try_cast(regexp_replace(close, '^\s+|\s+$', '', 'g') AS DOUBLE) AS close
FROM bar_fetches
WHERE regexp_full_match(regexp_replace(close, '^\s+|\s+$', '', 'g'),
                        '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
  AND isfinite(try_cast(regexp_replace(close, '^\s+|\s+$', '', 'g') AS DOUBLE))
"""

# Reference SQL for the projected raw rows, over a view named bar_fetches.
OHLCV_PROJECT_SQL = r"""
SELECT upper(regexp_replace(symbol, '^\s+|\s+$', '', 'g')) AS symbol, bar_date, open, high, low,
       CASE WHEN regexp_full_match(regexp_replace(close, '^\s+|\s+$', '', 'g'),
                                   '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
             AND isfinite(try_cast(regexp_replace(close, '^\s+|\s+$', '', 'g') AS DOUBLE))
            THEN try_cast(regexp_replace(close, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS close,
       adj_close, volume
FROM bar_fetches
"""
