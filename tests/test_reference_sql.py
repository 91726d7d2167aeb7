"""Queries against their reference SQL, run by DuckDB over the same stored tables."""

import datetime
import math

import duckdb
import pytest

from tidemark.operators import alerts as al
from tidemark.operators import downloads
from tidemark.operators import indicators as ind
from tidemark.operators import quality as qual
from tidemark.operators import runs
from tidemark.plans import queries as q
from tidemark.sources import bars as src
from tidemark.sources import panel

TABLES = ["bar_fetches", "instruments", "run_requests", "alert_outbox", "panel_lines"]


def over_clean_bars(sql):
    return f"WITH bars AS ({src.CLEAN_BARS_SQL}) SELECT * FROM ({sql})"


CASES = {
    "bar_ingest": (q.bar_ingest, src.CLEAN_BARS_SQL),
    "bar_quarantine": (q.bar_quarantine, src.QUARANTINE_SQL),
    "bar_version_history": (q.bar_version_history, src.BAR_VERSIONS_SQL),
    "download_plan": (q.download_plan, over_clean_bars(downloads.DOWNLOAD_PLAN_SQL)),
    "bar_restatements": (q.bar_restatements, qual.BAR_RESTATEMENTS_SQL),
    "bar_reference_check": (q.bar_reference_check, over_clean_bars(qual.BAR_REFERENCE_CHECK_SQL)),
    "bar_gap_report": (q.bar_gap_report, over_clean_bars(qual.BAR_GAP_REPORT_SQL)),
    "data_freshness": (q.data_freshness, over_clean_bars(qual.DATA_FRESHNESS_SQL)),
    "symbol_data_quality": (q.symbol_data_quality, over_clean_bars(qual.SYMBOL_DATA_QUALITY_SQL)),
    "sma": (q.sma, over_clean_bars(ind.SMA_SQL)),
    "rsi": (q.rsi, over_clean_bars(ind.RSI_SQL)),
    "daily_return": (q.daily_return, over_clean_bars(ind.DAILY_RETURN_SQL)),
    "next_bar_label": (q.next_bar_label, over_clean_bars(ind.NEXT_BAR_LABEL_SQL)),
    "bars_lookback_scan": (q.bars_lookback_scan, over_clean_bars(runs.BARS_LOOKBACK_SCAN_SQL)),
    "run_request_validation": (q.run_request_validation,
                               over_clean_bars(runs.RUN_REQUEST_VALIDATION_SQL)),
    "alert_delivery_status": (q.alert_delivery_status, al.ALERT_DELIVERY_STATUS_SQL),
    "alert_retry_queue": (q.alert_retry_queue, al.ALERT_RETRY_QUEUE_SQL),
    "run_alert_summary": (q.run_alert_summary, al.RUN_ALERT_SUMMARY_SQL),
    "wide_csv_scan": (q.wide_csv_scan, panel.WIDE_CSV_SCAN_SQL),
    "clean_close": (q.clean_close, src.CLEAN_CLOSE_SQL),
    "ohlcv_project": (q.ohlcv_project, src.OHLCV_PROJECT_SQL),
    "bullish_crossover": (q.bullish_crossover, over_clean_bars(ind.BULLISH_CROSSOVER_SQL)),
    "skipped_symbols": (q.skipped_symbols, over_clean_bars(runs.SKIPPED_SYMBOLS_SQL)),
}


def normalise(value):
    if isinstance(value, datetime.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return ("t", value.isoformat())
    if isinstance(value, datetime.date):
        return ("t", value.isoformat())
    if isinstance(value, float):
        if math.isnan(value):
            return ("n", "nan")
        return ("f", float(f"{value:.9g}"))
    if value is None:
        return ("0", "")
    return ("v", value)


def rows_of(records):
    return sorted(tuple(normalise(v) for v in r) for r in records)


@pytest.fixture(scope="module")
def duck(data_root):
    folder = f"{data_root}/sf0.01"
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return folder, con


@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_reference_sql(spark, duck, name):
    folder, con = duck
    query, sql = CASES[name]
    df = query(spark, folder)
    expected = con.sql(f"SELECT {', '.join(df.columns)} FROM ({sql})").fetchall()
    assert rows_of(df.collect()) == rows_of(expected)


def test_rsi_and_macd_match_recursive_walk(spark, duck):
    folder, con = duck
    expected = {(r[0], r[1]): (r[2], r[3]) for r in
                con.sql(over_clean_bars(ind.RSI_MACD_SQL)).fetchall()}
    bars = q.rsi(spark, folder).join(q.macd(spark, folder), ["symbol", "bar_date"])
    got = {(r.symbol, r.bar_date): (r.rsi, r.macd) for r in bars.collect()}
    assert got.keys() == expected.keys()
    for key, (r, m) in got.items():
        er, em = expected[key]
        assert (r is None) == (er is None) and (m is None) == (em is None)
        if r is not None:
            assert r == pytest.approx(er, rel=1e-10, abs=1e-10)
        if m is not None:
            assert m == pytest.approx(em, rel=1e-9, abs=1e-9)


def same_value(a, b):
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return a == pytest.approx(b, rel=1e-9, abs=1e-9)
    return normalise(a) == normalise(b)
