"""Maintenance of the clean bars, the backtest and the alerts as downloads arrive.

A batch of downloads is added to the stored bars. The bars in it whose close is new or
differs from the one in the stored backtest tell from which day on each symbol's rows have
to be computed again; a bar that is downloaded once more with the same close changes
nothing. The rows from that day on follow on the state that is stored with the row before,
without the history before it.

``merge_new_days`` takes a download log by calendar day of ``fetched_at``. A table of
finished days keeps the number and a hash sum of each day's rows, so a rerun takes the days
that are new or have gained rows. A job that stops before a batch is recorded there takes
that batch again, which gives the same tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.operators.alerts import ALERT_KEY, ALERTS_SCHEMA, signal_alerts
from tidemark.operators.strategy import BACKTEST_SCHEMA, STATE_SCHEMA, RuleParams, continue_backtest
from tidemark.plans import store
from tidemark.sources.bars import BAR_KEY, latest_bars

DAYS_PER_BATCH = 366  # fetch days that one batch takes when there is a backlog

FINISHED_SCHEMA = "day date, n bigint, hash_sum decimal(38,0), batch bigint"
RESULTS_SCHEMA = f"{BACKTEST_SCHEMA}, {STATE_SCHEMA}"
STORED_ALERTS_SCHEMA = f"{ALERTS_SCHEMA}, standing boolean"


def stored_bars(spark: SparkSession, folder: str) -> DataFrame:
    """The clean bars of all downloads merged so far."""
    return latest_bars(store.downloaded_bars(spark, f"{folder}/bars"))


def stored_results(spark: SparkSession, folder: str) -> DataFrame:
    """The backtest of the stored bars, with MACD and the state that later bars follow on."""
    return store.latest_series(store.results_before(spark, f"{folder}/results", RESULTS_SCHEMA))


def stored_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """The alerts that the signals of the stored backtest call for."""
    rows = store.results_before(spark, f"{folder}/alerts", STORED_ALERTS_SCHEMA)
    return store.latest_results(rows, ALERT_KEY).filter("standing").drop("standing")


def _closes(spark: SparkSession, folder: str) -> DataFrame:
    """The stored downloads with the close alone, which is all that results are computed from."""
    return store.downloaded_bars(spark, f"{folder}/bars").select(
        *BAR_KEY, "close", "fetched_at", "fetch_id", "fetched_on")


def changed_from(spark: SparkSession, folder: str, months: list, batch: int) -> DataFrame:
    """Per symbol, the first bar fetched in ``months`` whose stored close is not the one in the results.

    The bars to compare come from the stored partitions of these months, so the download log is
    not read and cleaned again. Parquet statistics keep the scan to partitions with bars as
    late as the first of them. As long as there are no results, every bar is new.
    """
    stored = _closes(spark, folder)
    fetched = stored.filter(F.col("fetched_on").isin(months))
    results = store.results_before(spark, f"{folder}/results", RESULTS_SCHEMA, batch)
    if results.isEmpty():
        return fetched.groupBy("symbol").agg(F.min("bar_date").alias("from_date"))
    keys = fetched.select(*BAR_KEY).distinct()
    first = fetched.agg(F.min("bar_date")).first()[0]

    def touched(rows: DataFrame) -> DataFrame:
        return rows.filter(F.col("bar_date") >= F.lit(first)).join(keys, BAR_KEY, "left_semi")
    now = latest_bars(touched(stored))
    known = store.latest_series(touched(results.select(*BAR_KEY, F.col("close").alias("known_close"), "batch")))
    return (now.join(known, BAR_KEY, "left").filter(~F.col("close").eqNullSafe(F.col("known_close")))
            .groupBy("symbol").agg(F.min("bar_date").alias("from_date")))


def refresh_results(spark: SparkSession, folder: str, changed: DataFrame, batch: int,
                    params: RuleParams = RuleParams()) -> None:
    """Compute the rows of the ``changed`` symbols from their ``from_date`` on."""
    bars = _closes(spark, folder).join(changed, "symbol")
    results = store.results_before(spark, f"{folder}/results", RESULTS_SCHEMA, batch).join(changed, "symbol")
    kept = store.latest_series(results.filter("bar_date < from_date").drop("from_date"))
    latest = Window.partitionBy("symbol").orderBy(F.desc("bar_date"))
    recent = kept.withColumn("nth", F.row_number().over(latest)).filter(F.col("nth") <= params.sma_long)
    store.write_results(continue_backtest(latest_bars(bars.filter("bar_date >= from_date")), recent, params),
                        f"{folder}/results", batch)


def refresh_alerts(spark: SparkSession, folder: str, changed: DataFrame, batch: int) -> None:
    """Store the alerts of the results of ``batch``, and which earlier ones no longer stand."""
    results = store.results_before(spark, f"{folder}/results", RESULTS_SCHEMA).filter(F.col("batch") == batch)
    new = signal_alerts(results).withColumn("standing", F.lit(True))
    earlier = store.latest_results(
        store.results_before(spark, f"{folder}/alerts", STORED_ALERTS_SCHEMA, batch)
        .join(changed, "symbol").filter("bar_date >= from_date").drop("from_date"), ALERT_KEY)
    gone = earlier.filter("standing").join(new, ALERT_KEY, "left_anti").withColumn("standing", F.lit(False))
    store.write_results(new.unionByName(gone), f"{folder}/alerts", batch)


def merge_batch(spark: SparkSession, folder: str, raw: DataFrame, batch: int, results: bool = True,
                alerts: bool = False, params: RuleParams = RuleParams()) -> None:
    """Merge raw downloads into the tables below ``folder``.

    ``batch`` must exceed the numbers of all finished batches; a batch that did not
    finish is repeated under its number.
    """
    months = store.add_downloads(spark, f"{folder}/bars", raw)
    if not (results or alerts):
        return
    changed = changed_from(spark, folder, months, batch).checkpoint()
    if changed.isEmpty():
        return
    refresh_results(spark, folder, changed, batch, params)
    if alerts:
        refresh_alerts(spark, folder, changed, batch)


def _finished(spark: SparkSession, folder: str) -> DataFrame:
    path = f"{folder}/finished"
    spark.createDataFrame([], FINISHED_SCHEMA).write.mode("ignore").parquet(path)
    return spark.read.schema(FINISHED_SCHEMA).parquet(path)


def new_days(raw: DataFrame, finished: DataFrame) -> DataFrame:
    """The days of ``fetched_at`` in ``raw`` that are new or whose rows have changed since."""
    hashed = F.xxhash64(*raw.columns).cast("decimal(38,0)")
    days = raw.groupBy(F.to_date("fetched_at").alias("day")).agg(
        F.count("*").alias("n"), F.sum(hashed).cast("decimal(38,0)").alias("hash_sum"))
    return days.join(finished, ["day", "n", "hash_sum"], "left_anti")


def merge_new_days(spark: SparkSession, raw: DataFrame, folder: str, results: bool = True,
                   days_per_batch: int = DAYS_PER_BATCH, params: RuleParams = RuleParams()) -> None:
    """Merge every day of the log that is new or has gained rows, in batches of days."""
    finished = _finished(spark, folder)
    batch = finished.agg(F.coalesce(F.max("batch") + 1, F.lit(0))).first()[0]
    days = new_days(raw, finished).orderBy("day").collect()  # bounded by the calendar
    for start in range(0, len(days), days_per_batch):
        part = days[start:start + days_per_batch]
        rows = raw.filter(F.to_date("fetched_at").isin([d["day"] for d in part]))
        merge_batch(spark, folder, rows, batch, results, params=params)
        spark.createDataFrame([(*d, batch) for d in part], FINISHED_SCHEMA).coalesce(1) \
            .write.mode("append").parquet(f"{folder}/finished")
        batch += 1
