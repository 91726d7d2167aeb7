"""Which bars are still to be downloaded."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.text import normalize_symbol, parse_number


def download_plan(instruments: DataFrame, raw: DataFrame) -> DataFrame:
    """The spans of trading days that each listed instrument still lacks.

    A trading day is one on which any symbol has a valid close. A day of an instrument's
    listing is open if no download covers it, or if all that delivered it had an invalid
    close. A day that all covering downloads left out had no trade, and is not requested
    again. One row per unbroken run of open days; ``end_date`` is the day after the last.

    The log shrinks to one row per symbol and day before anything is joined, so the windows
    are bounded by the calendar.
    """
    rows = raw.select(normalize_symbol("symbol").alias("symbol"), "fetch_id", "bar_date",
                      parse_number("close").isNotNull().alias("valid"))
    delivered = rows.groupBy("symbol", "bar_date").agg(F.bool_or("valid").alias("valid"))
    # A download covers the days from its first bar, which is a delivered day, to its last.
    covered = (rows.groupBy("symbol", "fetch_id").agg(F.min("bar_date").alias("bar_date"), F.max("bar_date").alias("until"))
               .groupBy("symbol", "bar_date").agg(F.max("until").alias("until")))
    known = delivered.join(covered, ["symbol", "bar_date"], "left")
    trading_days = delivered.filter("valid").agg(F.collect_set("bar_date")).scalar()

    listed = instruments.select("instrument_id", "symbol", "listed_on", "delisted_on")
    needed = listed.withColumn("days", trading_days).select("instrument_id", "symbol", F.explode(F.filter(
        "days", lambda d: (d >= F.col("listed_on")) & F.coalesce(d < F.col("delisted_on"), F.lit(True)))).alias("bar_date"))
    days = (needed.withColumn("needed", F.lit(True)).unionByName(
        listed.select("instrument_id", "symbol").join(known, "symbol"), allowMissingColumns=True)
        .groupBy("instrument_id", "symbol", "bar_date").agg(
            F.count("needed").alias("needed"), F.bool_or("valid").alias("valid"), F.max("until").alias("until")))

    w = Window.partitionBy("instrument_id", "symbol").orderBy("bar_date")
    so_far = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    days = days.withColumns({"nth": F.sum("needed").over(so_far), "until": F.max("until").over(so_far)})
    uncovered = F.col("until").isNull() | (F.col("until") < F.col("bar_date"))
    lacking = days.filter((F.col("needed") > 0) & (~F.col("valid") | F.col("valid").isNull() & uncovered))
    return (lacking.withColumn("run", F.col("nth") - F.row_number().over(w)).groupBy("instrument_id", "symbol", "run").agg(
        F.min("bar_date").alias("start_date"), F.date_add(F.max("bar_date"), 1).alias("end_date"),
        F.count("*").alias("days"), F.count("valid").alias("rejected_days")).drop("run"))


# Reference SQL for the plan, over views of the clean bars (bars) and the stored tables.
DOWNLOAD_PLAN_SQL = r"""
WITH log AS (
  SELECT upper(regexp_replace(symbol, '^\s+|\s+$', '', 'g')) AS symbol, fetch_id, bar_date FROM bar_fetches
), spans AS (
  SELECT symbol, fetch_id, min(bar_date) AS low, max(bar_date) AS high FROM log GROUP BY ALL
), needed AS (
  SELECT i.instrument_id, i.symbol, d.bar_date,
         row_number() OVER (PARTITION BY i.instrument_id ORDER BY d.bar_date) AS nth
  FROM instruments i JOIN (SELECT DISTINCT bar_date FROM bars) d
    ON d.bar_date >= i.listed_on AND (i.delisted_on IS NULL OR d.bar_date < i.delisted_on)
), lacking AS (
  SELECT *, (symbol, bar_date) IN (SELECT (symbol, bar_date) FROM log) AS rejected
  FROM needed n WHERE (symbol, bar_date) NOT IN (SELECT (symbol, bar_date) FROM bars)
), open AS (
  SELECT *, nth - row_number() OVER (PARTITION BY instrument_id ORDER BY nth) AS run FROM lacking l
  WHERE rejected OR NOT EXISTS (
    SELECT 1 FROM spans s WHERE s.symbol = l.symbol AND l.bar_date BETWEEN s.low AND s.high)
)
SELECT instrument_id, symbol, min(bar_date) AS start_date, CAST(max(bar_date) + 1 AS DATE) AS end_date,
       count(*) AS days, count(*) FILTER (WHERE rejected) AS rejected_days
FROM open GROUP BY instrument_id, symbol, run
"""
