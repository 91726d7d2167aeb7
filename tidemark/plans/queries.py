"""Named jobs over a data folder: each takes ``(spark, root)`` and returns a DataFrame.

``root`` holds the stored input tables as ``<root>/<name>.parquet``. Jobs
that must persist a table write it below the session's checkpoint folder
(``spark.checkpoint.dir``), in a folder that depends on ``root`` and the job alone,
and return what they wrote. A rerun replaces or continues the earlier output.
"""

from __future__ import annotations

import warnings

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import account
from tidemark.operators import alerts as al
from tidemark.operators import distribution as dist
from tidemark.operators import downloads
from tidemark.operators import indicators as ind
from tidemark.operators import ledger as led
from tidemark.operators import quality as qual
from tidemark.operators import runs
from tidemark.operators import strategy as strat
from tidemark.functions.text import normalize_symbol
from tidemark.plans import daily_run, dispatch, incremental
from tidemark.plans import tables as tb
from tidemark.session import job_folder, shared_folder
from tidemark.sources import bars as src
from tidemark.sources import panel, sinks
from tidemark.streaming import bars as streams


def _publish(spark: SparkSession, root: str, df: DataFrame, table: str) -> DataFrame:
    """Write ``df`` as a job's table, in place of what an earlier run wrote, and read it back."""
    path = job_folder(spark, root, table)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).select(*df.columns)


def _keep(spark: SparkSession, df: DataFrame) -> DataFrame:
    """``df`` stored for the rest of this run, for results that use it more than once."""
    path = shared_folder(spark, "kept")
    df.write.parquet(path)
    return spark.read.parquet(path).select(*df.columns)


# Bars: ingest, cleaning and quality.

def bar_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Write the clean bars table and the quarantine of rejected rows; return the bars."""
    raw = tb.raw_bars(spark, root)
    _publish(spark, root, src.quarantine(raw), "bar_ingest/bar_quarantine")
    return _publish(spark, root, src.ingest_bars(raw), "bar_ingest/clean_bars")


def clean_close(spark: SparkSession, root: str) -> DataFrame:
    return src.clean_close(tb.raw_bars(spark, root))


def ohlcv_project(spark: SparkSession, root: str) -> DataFrame:
    return src.ohlcv_project(tb.raw_bars(spark, root))


def bar_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Write the rejected raw rows to the quarantine table and return them."""
    return _publish(spark, root, src.quarantine(tb.raw_bars(spark, root)), "bar_quarantine/bar_quarantine")


def bar_restatements(spark: SparkSession, root: str) -> DataFrame:
    return qual.bar_restatements(tb.raw_bars(spark, root))


def symbol_data_quality(spark: SparkSession, root: str) -> DataFrame:
    raw = tb.raw_bars(spark, root)
    return qual.symbol_data_quality(raw, src.ingest_bars(raw))


def bar_gap_report(spark: SparkSession, root: str) -> DataFrame:
    return qual.bar_gap_report(tb.clean_bars(spark, root))


def bar_reference_check(spark: SparkSession, root: str) -> DataFrame:
    """Write and return the bars that contradict the symbol master; warn if there are any."""
    issues = _publish(spark, root, qual.bar_reference_check(
        tb.clean_bars(spark, root), tb.instruments(spark, root)), "bar_reference_check/issues")
    if found := issues.count():
        warnings.warn(f"{found} bars contradict the symbol master", stacklevel=2)
    return issues


def data_freshness(spark: SparkSession, root: str) -> DataFrame:
    return qual.data_freshness(tb.clean_bars(spark, root))


def latest_cutoff(spark: SparkSession, root: str):
    """A default audit moment: the midpoint of the log's download times."""
    raw = tb.raw_bars(spark, root)
    return raw.select(F.from_unixtime(
        (F.unix_timestamp(F.min("fetched_at")) + F.unix_timestamp(F.max("fetched_at"))) / 2
    ).cast("timestamp")).scalar()


def bars_as_of(spark: SparkSession, root: str, cutoff=None) -> DataFrame:
    """Clean bars as known at ``cutoff`` (default: midway through the download log)."""
    raw = tb.raw_bars(spark, root)
    return src.bars_as_of(raw, cutoff if cutoff is not None else latest_cutoff(spark, root))


def bar_version_history(spark: SparkSession, root: str) -> DataFrame:
    """Write and return every set of values that each bar has had."""
    return _publish(spark, root, src.bar_versions(tb.raw_bars(spark, root)), "bar_version_history/versions")


def download_plan(spark: SparkSession, root: str) -> DataFrame:
    """Write and return the requests for the days that listed instruments still lack."""
    plan = downloads.download_plan(tb.instruments(spark, root), tb.raw_bars(spark, root))
    return _publish(spark, root, plan, "download_plan/requests")


def implausible_price_audit(spark: SparkSession, root: str) -> DataFrame:
    """Write the bars whose price cannot be right; return the signals that they change."""
    bars = _keep(spark, tb.clean_bars(spark, root))
    wrong = _publish(spark, root, qual.implausible_bars(bars), "implausible_price_audit/implausible_bars")
    return qual.implausible_price_audit(bars, wrong)


# Indicators.

def sma(spark: SparkSession, root: str) -> DataFrame:
    return ind.sma(tb.clean_bars(spark, root))


def rsi(spark: SparkSession, root: str) -> DataFrame:
    return ind.rsi(tb.clean_bars(spark, root))


def macd(spark: SparkSession, root: str) -> DataFrame:
    return ind.macd(tb.clean_bars(spark, root))


def bullish_crossover(spark: SparkSession, root: str) -> DataFrame:
    return ind.bullish_crossover(tb.clean_bars(spark, root))


def daily_return(spark: SparkSession, root: str) -> DataFrame:
    return ind.daily_return(tb.clean_bars(spark, root))


def next_bar_label(spark: SparkSession, root: str) -> DataFrame:
    return ind.next_bar_label(tb.clean_bars(spark, root))


# Strategy.

def _backtest(spark: SparkSession, root: str) -> DataFrame:
    return strat.backtest(tb.clean_bars(spark, root))


def backtest(spark: SparkSession, root: str) -> DataFrame:
    """Write the backtest table of every symbol and return it."""
    return _publish(spark, root, _backtest(spark, root), "backtest/backtest")


def buy_signal(spark: SparkSession, root: str) -> DataFrame:
    return strat.buy_signal(_backtest(spark, root))


def sell_signal(spark: SparkSession, root: str) -> DataFrame:
    return strat.sell_signal(_backtest(spark, root))


def signal_prices(spark: SparkSession, root: str) -> DataFrame:
    return strat.signal_prices(_backtest(spark, root))


def position(spark: SparkSession, root: str) -> DataFrame:
    return strat.position(_backtest(spark, root))


def strategy_return(spark: SparkSession, root: str) -> DataFrame:
    return strat.strategy_return(_backtest(spark, root))


def cumulative_return(spark: SparkSession, root: str) -> DataFrame:
    return strat.cumulative_return(_backtest(spark, root))


def latest_signal_screen(spark: SparkSession, root: str) -> DataFrame:
    return strat.latest_signal_screen(_backtest(spark, root))


def signal_breadth(spark: SparkSession, root: str) -> DataFrame:
    return strat.signal_breadth(_backtest(spark, root))


def portfolio_daily_return(spark: SparkSession, root: str) -> DataFrame:
    return strat.portfolio_daily_return(_backtest(spark, root))


def strategy_parameter_sweep(spark: SparkSession, root: str) -> DataFrame:
    return strat.strategy_parameter_sweep(tb.clean_bars(spark, root))


def signal_forward_hit_rate(spark: SparkSession, root: str) -> DataFrame:
    return led.signal_forward_hit_rate(_backtest(spark, root))


# Ledger and reports.

def _stored_backtest(spark: SparkSession, root: str) -> DataFrame:
    """The backtest written once, so the P&L mode and the rows read the same table."""
    return _keep(spark, _backtest(spark, root))


def _ledger(spark: SparkSession, root: str) -> DataFrame:
    return led.trade_ledger(_stored_backtest(spark, root))


def trade_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Write the ledger table and return it."""
    return _publish(spark, root, _ledger(spark, root), "trade_ledger/ledger")


def last_buy_price(spark: SparkSession, root: str) -> DataFrame:
    return led.last_buy_price(_backtest(spark, root))


def sell_pnl(spark: SparkSession, root: str) -> DataFrame:
    return led.sell_pnl(_backtest(spark, root))


def buy_pnl(spark: SparkSession, root: str) -> DataFrame:
    return led.buy_pnl(_backtest(spark, root))


def return_pnl_fallback(spark: SparkSession, root: str) -> DataFrame:
    return led.return_pnl_fallback(_stored_backtest(spark, root))


def strategy_summary(spark: SparkSession, root: str) -> DataFrame:
    return led.strategy_summary(_ledger(spark, root))


def win_ratio(spark: SparkSession, root: str) -> DataFrame:
    return led.win_ratio(_ledger(spark, root))


def trade_log_tail(spark: SparkSession, root: str) -> DataFrame:
    return led.trade_log_tail(_ledger(spark, root))


def sector_summary(spark: SparkSession, root: str) -> DataFrame:
    ledger = _keep(spark, _ledger(spark, root))
    return led.sector_summary(led.strategy_summary(ledger), led.win_ratio(ledger),
                              tb.instruments(spark, root))


def return_distribution_approx(spark: SparkSession, root: str) -> DataFrame:
    return dist.return_distribution_approx(ind.daily_return(tb.clean_bars(spark, root)))


def cross_section_return_quantiles_approx(spark: SparkSession, root: str) -> DataFrame:
    return dist.cross_section_return_quantiles_approx(
        ind.daily_return(tb.clean_bars(spark, root)))


# Runs.

def bars_lookback_scan(spark: SparkSession, root: str) -> DataFrame:
    return runs.bars_lookback_scan(tb.run_requests(spark, root), tb.clean_bars(spark, root))


def skipped_symbols(spark: SparkSession, root: str) -> DataFrame:
    return runs.skipped_symbols(tb.run_requests(spark, root), tb.clean_bars(spark, root))


def run_request_validation(spark: SparkSession, root: str) -> DataFrame:
    """Write the validated requests and return them."""
    out = runs.run_request_validation(tb.run_requests(spark, root), tb.instruments(spark, root),
                                      tb.clean_bars(spark, root))
    return _publish(spark, root, out, "run_request_validation/validated_requests")


def run_window_backtest(spark: SparkSession, root: str) -> DataFrame:
    scan = runs.bars_lookback_scan(tb.run_requests(spark, root), tb.clean_bars(spark, root))
    return runs.run_window_backtest(scan)


def run_replay_audit(spark: SparkSession, root: str) -> DataFrame:
    """Signals that past runs saw and that are gone now, or that they could not see yet."""
    replayed = tb.run_requests(spark, root).count() * runs.DEFAULT_LOOKBACK_DAYS
    spark = tb.sized_session(spark, tb.raw_bars(spark, root).count() + replayed)
    return runs.run_replay_audit(tb.run_requests(spark, root), src.valid_rows(tb.raw_bars(spark, root)))


# Alerts.

def signal_alerts(spark: SparkSession, root: str) -> DataFrame:
    return al.signal_alerts(_backtest(spark, root))


def alert_delivery_status(spark: SparkSession, root: str) -> DataFrame:
    return al.alert_delivery_status(tb.alert_outbox(spark, root))


def alert_retry_queue(spark: SparkSession, root: str) -> DataFrame:
    return al.alert_retry_queue(tb.alert_outbox(spark, root))


def alert_signal_reconcile(spark: SparkSession, root: str) -> DataFrame:
    return al.alert_signal_reconcile(al.signal_alerts(_backtest(spark, root)),
                                     tb.alert_outbox(spark, root))


def run_alert_summary(spark: SparkSession, root: str) -> DataFrame:
    return al.run_alert_summary(tb.run_requests(spark, root), tb.alert_outbox(spark, root))


# Wide files, alignment and sinks.

def _lines(spark: SparkSession, root: str) -> DataFrame:
    return tb.panel_lines(spark, root)


def wide_csv_scan(spark: SparkSession, root: str) -> DataFrame:
    return panel.wide_csv_scan(_lines(spark, root))


def wide_to_long(spark: SparkSession, root: str) -> DataFrame:
    return panel.wide_to_long(_lines(spark, root))


def panel_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Write the long bars of the wide files and their rejected closes; return the bars."""
    lines = _lines(spark, root)
    _publish(spark, root, panel.panel_rejects(lines), "panel_ingest/panel_rejects")
    return _publish(spark, root, panel.panel_ingest(lines), "panel_ingest/panel_bars")


def panel_skipped_columns(spark: SparkSession, root: str) -> DataFrame:
    return panel.panel_skipped_columns(_lines(spark, root))


def panel_download_reconcile(spark: SparkSession, root: str) -> DataFrame:
    return panel.panel_download_reconcile(panel.panel_ingest(_lines(spark, root)),
                                          tb.clean_bars(spark, root))


def union_results(spark: SparkSession, root: str) -> DataFrame:
    return panel.union_results(tb.clean_bars(spark, root), panel.panel_ingest(_lines(spark, root)))


def align_wide(spark: SparkSession, root: str) -> DataFrame:
    """All clean bars as wide CSV lines, a bounded number of symbols to a file."""
    return panel.wide_lines(tb.clean_bars(spark, root))


def wide_csv_sink(spark: SparkSession, root: str) -> DataFrame:
    """Write the wide files of all clean bars (replacing earlier output); return their lines."""
    path = job_folder(spark, root, "wide_csv_sink")
    sinks.write_wide_files(align_wide(spark, root), path)
    return sinks.read_wide_files(spark, path)


def backtest_csv_sink(spark: SparkSession, root: str) -> DataFrame:
    """Write the backtest as CSV per symbol and return it read back with its schema."""
    path = job_folder(spark, root, "backtest_csv_sink")
    sinks.write_backtest_csv(_backtest(spark, root), path)
    return sinks.read_backtest_csv(spark, path)


def report_stringify(spark: SparkSession, root: str) -> DataFrame:
    return sinks.stringify(_ledger(spark, root))


def report_publish(spark: SparkSession, root: str) -> DataFrame:
    """Publish trade log, summary and win ratio as text tables below a report root."""
    ledger = _keep(spark, _ledger(spark, root))
    report_root = job_folder(spark, root, "report_publish")
    return sinks.publish_reports(spark, {
        "trade_log": led.trade_log_tail(ledger),
        "summary": led.strategy_summary(ledger),
        "win_ratio": led.win_ratio(ledger),
    }, report_root)


# What the rule earned and risked.


def panel_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Write and return a backtest of every ticker of every wide file, each on its own.

    Tickers without a usable close are written to a table of their own.
    """
    lines = _lines(spark, root)
    bars = _keep(spark, panel.panel_ingest(lines))
    named = panel.ticker_columns(lines).select("file_id", F.explode("tickers.symbol").alias("symbol"))
    _publish(spark, root, named.join(bars, ["file_id", "symbol"], "left_anti"), "panel_backtest/skipped")
    return _publish(spark, root, strat.backtest(bars, keys=["file_id", "symbol"]), "panel_backtest/backtest")


# The classifier.


# Alerts and runs that send.

def alert_dispatch(spark: SparkSession, root: str, sender: dispatch.Sender = dispatch.hand_over
                   ) -> DataFrame:
    """Send every signal alert not delivered yet; return those that were sent."""
    earlier = tb.alert_outbox(spark, root)
    run_id = earlier.agg(F.coalesce(F.max("run_id"), F.lit(0))).first()[0] + 1
    return dispatch.dispatch_alerts(
        spark, al.signal_alerts(_backtest(spark, root)), job_folder(spark, root, "alert_dispatch"),
        sender, run_id, earlier=earlier)


def daily_strategy_run(spark: SparkSession, root: str, run_id: int | None = None,
                       sender: dispatch.Sender = dispatch.hand_over) -> DataFrame:
    """One run request end to end, by default the first one.

    Only the downloads of the run's symbols are cleaned.
    """
    requests = tb.run_requests(spark, root)
    if run_id is None:
        run_id = requests.agg(F.min("run_id")).first()[0]
    wanted = runs.normalized_requests(requests.filter(F.col("run_id") == run_id)).select(
        F.col("symbol").alias("wanted")).distinct()
    raw = tb.raw_bars(spark, root).join(wanted, normalize_symbol("symbol") == F.col("wanted"), "left_semi")
    folder = job_folder(spark, root, f"daily_strategy_run/{run_id}")
    return daily_run.daily_strategy_run(
        spark, requests, src.ingest_bars(raw), run_id, folder, f"{folder}/outbox", sender,
        earlier=tb.alert_outbox(spark, root))


# Incremental and streaming maintenance.

def bar_upsert_merge(spark: SparkSession, root: str) -> DataFrame:
    """Merge the new days of the download log into the stored bars; return the clean bars."""
    folder = job_folder(spark, root, "bar_upsert_merge")
    incremental.merge_new_days(spark, tb.raw_bars(spark, root), folder, results=False)
    return incremental.stored_bars(spark, folder)


def backtest_incremental(spark: SparkSession, root: str) -> DataFrame:
    """Bring a stored backtest up to date with the new days of the download log; return it."""
    folder = job_folder(spark, root, "backtest_incremental")
    incremental.merge_new_days(spark, tb.raw_bars(spark, root), folder)
    return incremental.stored_results(spark, folder).select(*strat.BACKTEST_COLUMNS)


def bar_stream_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Stream what is new in the download log into the stored bars; return the clean bars."""
    return streams.bar_stream_ingest(spark, src.table_path(root, "bar_fetches"),
                                     job_folder(spark, root, "bar_stream_ingest"))


def indicator_stream_update(spark: SparkSession, root: str) -> DataFrame:
    """Stream what is new in the download log into the stored indicators; return them."""
    return streams.indicator_stream_update(spark, src.table_path(root, "bar_fetches"),
                                           job_folder(spark, root, "indicator_stream_update"))


def streaming_signal_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Stream what is new in the download log into the stored alerts; return those that stand."""
    return streams.streaming_signal_alerts(spark, src.table_path(root, "bar_fetches"),
                                           job_folder(spark, root, "streaming_signal_alerts"))
