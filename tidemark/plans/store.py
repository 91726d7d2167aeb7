"""Stored bars and results that grow by plain Parquet partitions.

Downloaded bars lie in one partition per month of their download, so a long log makes neither
thousands of folders nor many small files; of several downloads of a bar, the latest is chosen
when the table is read. Results, such as a backtest, lie in one partition per batch that
changed them; the latest batch that has a row for a bar wins.

A partition of bars only ever gains rows, and a row that it has already is not stored again,
so a batch may be repeated. A batch of results is written whole, and while one is made only
those before it are read, so a job that stopped in the middle simply makes its batch again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.sources.bars import BAR_KEY, CLEAN_BARS_SCHEMA, latest_bars, valid_rows


def stored_table(spark: SparkSession, path: str, schema: str, partition: str) -> DataFrame:
    """The rows below ``path``, with the ``partition`` column last; none if nothing is stored yet."""
    spark.createDataFrame([], schema).write.mode("ignore").partitionBy(partition).parquet(path)
    return spark.read.schema(schema).parquet(path)


def downloaded_bars(spark: SparkSession, path: str) -> DataFrame:
    """Every stored download of every bar; ``fetched_on`` is the first day of its month."""
    return stored_table(spark, path, f"{CLEAN_BARS_SCHEMA}, fetched_on date", "fetched_on")


def add_downloads(spark: SparkSession, path: str, raw: DataFrame) -> list:
    """Store the valid bars of ``raw`` downloads in the partitions of their months; return the months.

    A bar that was downloaded several times on one day is stored once, unless a later
    download of that day arrives in a later batch. Only the partitions of the months in
    ``raw`` are read, to leave out what they have.
    """
    day, month = F.to_date("fetched_at"), F.trunc("fetched_at", "month")
    months = [r["month"] for r in raw.select(month.alias("month")).distinct().collect()]  # bounded by the calendar
    keys = ["day", *BAR_KEY]
    new = latest_bars(valid_rows(raw).withColumn("day", day), keys).alias("new")
    known = downloaded_bars(spark, path).filter(F.col("fetched_on").isin(months)).withColumn("day", day).alias("known")
    same = [F.col(f"new.{k}") == F.col(f"known.{k}") for k in keys]
    as_late = F.struct("known.fetched_at", "known.fetch_id") >= F.struct("new.fetched_at", "new.fetch_id")
    # The hint spreads a month with many rows over several files and gathers small ones.
    (new.join(known, [*same, as_late], "left_anti").withColumn("fetched_on", month).drop("day")
     .hint("rebalance", "fetched_on")
     .write.mode("append").partitionBy("fetched_on").parquet(path))
    return months


def results_before(spark: SparkSession, path: str, schema: str, batch: int | None = None) -> DataFrame:
    """All stored result rows, or those of the batches before ``batch``."""
    rows = stored_table(spark, path, f"{schema}, batch bigint", "batch")
    return rows if batch is None else rows.filter(F.col("batch") < batch)


def latest_results(rows: DataFrame, keys: list[str] = BAR_KEY) -> DataFrame:
    """Of each key the row of the latest batch."""
    values = [c for c in rows.columns if c not in keys and c != "batch"]
    best = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch").alias("best"))
    return best.select(*keys, *[F.col(f"best.{c}").alias(c) for c in values])


def latest_series(rows: DataFrame) -> DataFrame:
    """Of each bar the row of the latest batch, for results that follow on one another.

    A batch has every bar of its symbols from the first changed one on. So a row holds until the
    first bar of a later batch, and the rows need not be grouped by bar.
    """
    later = Window.partitionBy("symbol").orderBy(F.desc("batch")).rowsBetween(Window.unboundedPreceding, -1)
    spans = rows.groupBy("symbol", "batch").agg(F.min("bar_date").alias("first")).select(
        "symbol", "batch", F.min("first").over(later).alias("until"))
    return (rows.join(spans, ["symbol", "batch"]).filter("until IS NULL OR bar_date < until")
            .select(*[c for c in rows.columns if c != "batch"]))


def write_results(rows: DataFrame, path: str, batch: int) -> None:
    """Store ``rows`` as the whole content of ``batch``."""
    rows.write.mode("overwrite").parquet(f"{path}/batch={batch}")
