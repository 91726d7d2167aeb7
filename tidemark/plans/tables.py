"""Loading the stored input tables of a data folder and the shared clean bars."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.sources.bars import BAR_KEY, ingest_bars, latest_bars, read_table, valid_rows


def raw_bars(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "bar_fetches")


def clean_bars(spark: SparkSession, root: str) -> DataFrame:
    """The clean daily bars of the download log under ``root``."""
    return ingest_bars(raw_bars(spark, root))


ROWS_PER_TASK = 250_000  # downloads whose bars one task takes, on average


def _tasks(spark: SparkSession, rows: int) -> int:
    return max(spark.sparkContext.defaultParallelism, 1 + rows // ROWS_PER_TASK)


def bars_by_symbol(spark: SparkSession, root: str, *fields: str) -> DataFrame:
    """The clean bars with each symbol's in one partition, for jobs that sort them in many ways.

    With ``fields``, the bars have those fields alone besides their key, and only those are read.
    The number of partitions follows the size of the log, so a task's share of the bars, and
    the memory that it sorts them in, stays the same however long the log is.
    """
    raw = raw_bars(spark, root)
    rows = valid_rows(raw)
    if fields:
        rows = rows.select(*BAR_KEY, *fields, "fetch_id", "fetched_at")
    return latest_bars(rows).repartition(_tasks(spark, raw.count()), "symbol")


def sized_session(spark: SparkSession, rows: int) -> SparkSession:
    """A session like ``spark`` whose shuffles have enough tasks for ``rows`` rows.

    For jobs with many shuffles, each of which should follow the size of the input. The settings of
    ``spark`` itself do not change.
    """
    width, sized = "spark.sql.shuffle.partitions", spark.newSession()
    for key, value in spark.conf.getAll.items():
        if key.startswith("spark.sql.") and spark.conf.isModifiable(key):
            sized.conf.set(key, value)
    sized.conf.set(width, max(int(spark.conf.get(width)), _tasks(spark, rows)))
    return sized


def instruments(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "instruments")


def run_requests(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "run_requests")


def alert_outbox(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "alert_outbox")


def panel_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "panel_lines")
