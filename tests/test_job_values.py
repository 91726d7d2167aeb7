"""Values of named jobs against plain SQL over the same tables, run by DuckDB."""

import math

import duckdb
import pytest

from tidemark.operators import ledger as led
from tidemark.operators import strategy as strat
from tidemark.plans import queries as q
from tidemark.sources import bars as src

RETURNS = """SELECT symbol, bar_date, close / lag(close) OVER (PARTITION BY symbol ORDER BY bar_date) - 1 AS r
             FROM bars"""


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="module")
def duck(spark, folder):
    """The stored tables, the clean bars (``bars``) and those of the wide files (``file_bars``)."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in ("bar_fetches", "run_requests"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{folder}/{name}.parquet'")
    con.execute(f"CREATE TABLE bars AS {src.CLEAN_BARS_SQL}")
    con.register("file_frame", q.panel_ingest(spark, folder).toPandas())
    con.execute("CREATE TABLE file_bars AS SELECT * REPLACE (bar_date::DATE AS bar_date) FROM file_frame")
    return con


def assert_rows(df, expected):
    def order(rows):
        return sorted((tuple(None if isinstance(v, float) and math.isnan(v) else v for v in r) for r in rows),
                      key=lambda r: [(v is not None and not isinstance(v, float), str(v)) for v in r
                                     if not isinstance(v, float)])
    got, expected = order(df.collect()), order(expected)
    assert len(got) == len(expected) > 0
    for a, b in zip(got, expected):
        assert a == tuple(pytest.approx(x, rel=1e-9, abs=1e-12) if isinstance(x, float) else x for x in b)


def test_union_results_keeps_every_row_of_both_sources(spark, folder, duck):
    got = q.union_results(spark, folder)
    by_source = {r["source"]: r["count"] for r in got.groupBy("source").count().collect()}
    assert by_source == {"download": duck.sql("SELECT count(*) FROM bars").fetchall()[0][0],
                         "file": duck.sql("SELECT count(*) FROM file_bars").fetchall()[0][0]}
    assert_rows(got.drop("fetched_at"), duck.sql(
        f"""SELECT 'download' AS source, symbol, bar_date, open, high, low, close, adj_close, volume,
                   fetch_id, NULL::BIGINT AS file_id FROM bars
            UNION ALL
            SELECT 'file', symbol, bar_date, open, high, low, close, adj_close, volume::BIGINT,
                   NULL, file_id FROM file_bars""").fetchall())
    assert got.filter("(source = 'file') != (fetched_at IS NULL)").count() == 0


def test_return_quantiles_of_symbols_and_days(spark, folder, duck):
    """The sketch is exact for groups of fewer values than its accuracy."""
    def quantiles(key, places):
        cells = ", ".join(f"quantile_disc(r, {p})" for p in places)
        return duck.sql(f"SELECT {key}, count(r), avg(r), {cells} FROM ({RETURNS}) "
                        f"WHERE r IS NOT NULL GROUP BY {key}").fetchall()
    assert_rows(q.return_distribution_approx(spark, folder), quantiles("symbol", [.01, .05, .5, .95, .99]))
    assert_rows(q.cross_section_return_quantiles_approx(spark, folder), quantiles("bar_date", [.1, .5, .9]))


def test_panel_download_reconcile_lists_disagreements(spark, folder, duck):
    assert_rows(q.panel_download_reconcile(spark, folder), duck.sql(
        """SELECT file_id, symbol, bar_date,
                  CASE WHEN b.close IS NULL THEN 'missing_in_download' ELSE 'close_differs' END,
                  f.close, b.close
           FROM file_bars f LEFT JOIN bars b USING (symbol, bar_date)
           WHERE b.close IS NULL OR abs(f.close - b.close) > 1e-9 * greatest(abs(f.close), abs(b.close))
        """).fetchall())


def window_of(run_id, symbol=None):
    """A run's clean bars, of all its symbols or of one."""
    only = f"AND b.symbol = '{symbol}'" if symbol else ""
    return f"""SELECT DISTINCT b.* FROM bars b JOIN run_requests r
               ON b.symbol = upper(trim(r.symbol)) AND b.bar_date < r.as_of
               AND b.bar_date >= r.as_of - coalesce(r.lookback_days, 180) * INTERVAL 1 DAY
               WHERE r.run_id = {run_id} {only}"""


def test_run_window_backtest_starts_each_window_anew(spark, folder, duck):
    got = q.run_window_backtest(spark, folder)
    expected = []
    for run_id, in duck.sql("SELECT DISTINCT run_id FROM run_requests").fetchall():
        expected += [(run_id, *r) for r in duck.sql(
            f"""WITH bars AS ({window_of(run_id)})
                SELECT symbol, count(*), count(*) FILTER (buy_signal), count(*) FILTER (sell_signal),
                       coalesce(sum(strategy_return), 0.0), arg_max_null(cumulative_strategy_return, bar_date)
                FROM ({strat.BACKTEST_SQL}) GROUP BY symbol""").fetchall()]
    assert_rows(got, expected)


def test_daily_run_reports_the_ledger_of_its_window(spark, folder, duck):
    run_id = duck.sql("SELECT min(run_id) FROM run_requests").fetchall()[0][0]
    got = {r["symbol"]: r for r in q.daily_strategy_run(spark, folder, run_id).collect()}
    wanted = {r[0] for r in duck.sql(
        f"SELECT DISTINCT upper(trim(symbol)) FROM run_requests WHERE run_id = {run_id}").fetchall()}
    assert set(got) == wanted
    ledger = duck.sql(f"WITH bars AS ({window_of(run_id)}) SELECT * FROM ({led.STRATEGY_SUMMARY_SQL})")
    rows = [dict(zip(ledger.columns, r)) for r in ledger.fetchall()]
    assert {s for s, r in got.items() if r["status"] == "ok"} == {r["symbol"] for r in rows}
    for row in rows:
        for column in ("trades", "total_pnl", "total_strategy_return"):
            assert got[row["symbol"]][column] == pytest.approx(row[column], rel=1e-9, abs=1e-9)
