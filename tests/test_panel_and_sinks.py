import datetime
import os

import pytest
from pyspark.sql import functions as F

from tidemark.operators import strategy as strat
from tidemark.sources import panel, sinks

HEADER = ("Date,Open_AAA.X,High_AAA.X,Low_AAA.X,Close_AAA.X,Adj_Close_AAA.X,Volume_AAA.X,"
          "Open_BBB.X,High_BBB.X,Low_BBB.X,Close_BBB.X,Adj_Close_BBB.X,Volume_BBB.X,Adj_Close_ZZ")
LINES = [
    HEADER,
    "2024-01-01,1,2,0.5,1.5,1.4,1714.0,,,,,,,9",
    "2024-01-02,1,2,0.5,abc,1.4,100,3,4,2,3.5,3.4,200.0,9",
    "2024-01-03,,,,,,,3,4,2,3.6,3.4,300,9",
]


def lines_frame(spark, lines=LINES, file_id=1):
    return spark.createDataFrame([(file_id, i + 1, t) for i, t in enumerate(lines)],
                                 "file_id bigint, line_no int, line string")


def test_scan_cells(spark):
    cells = panel.wide_csv_scan(lines_frame(spark))
    assert cells.count() == 3 * 13
    row = cells.filter("line_no = 4 and column_name = 'Close_AAA.X'").first()
    assert row.cell is None and row.bar_date == datetime.date(2024, 1, 3)


def test_unpivot_and_ingest(spark):
    long = panel.wide_to_long(lines_frame(spark))
    assert long.count() == 6
    assert set(long.select("symbol").distinct().toPandas().symbol) == {"AAA.X", "BBB.X"}
    first = long.filter("symbol = 'AAA.X' and bar_date = '2024-01-01'").first()
    assert first.volume == 1714 and first.close_text == "1.5"
    bars = panel.panel_ingest(lines_frame(spark)).orderBy("symbol", "bar_date").collect()
    assert [(b.symbol, b.bar_date.day, b.close) for b in bars] == [
        ("AAA.X", 1, 1.5), ("BBB.X", 2, 3.5), ("BBB.X", 3, 3.6)]
    rejects = panel.panel_rejects(lines_frame(spark)).collect()
    assert [(r.symbol, r.close_text) for r in rejects] == [("AAA.X", "abc")]


def test_lone_adjusted_close_is_reported(spark):
    skipped = panel.panel_skipped_columns(lines_frame(spark)).collect()
    assert [(r.symbol, r.missing) for r in skipped] == [("ZZ", "Open,High,Low,Close,Volume")]


def test_wide_lines_leave_cells_of_missing_bars_empty(spark):
    rows = [("AAA.X", datetime.date(2024, 1, 1), 1.0, 1.0, 1.0, 1.0, 1.0, 10),
            ("BBB.X", datetime.date(2024, 1, 2), 3.0, 3.0, 3.0, 3.5, 3.0, None)]
    bars = spark.createDataFrame(rows, "symbol string, bar_date date, open double, high double, "
                                       "low double, close double, adj_close double, volume bigint")
    lines = panel.wide_lines(bars).orderBy("line_no").collect()
    assert [r.line for r in lines] == [
        HEADER.removesuffix(",Adj_Close_ZZ"),
        "2024-01-01,1.0,1.0,1.0,1.0,1.0,10,,,,,,", "2024-01-02,,,,,,,3.0,3.0,3.0,3.5,3.0,"]


def test_backtest_csv_round_trip(spark, scratch_dir):
    from helpers import bars_frame
    bt = strat.backtest(bars_frame(spark, [100.0 + (i % 9) for i in range(80)], "A.X")
                        .unionByName(bars_frame(spark, [50.0] * 10, "B")))
    path = os.path.join(scratch_dir, "bt")
    sinks.write_backtest_csv(bt, path)
    sinks.write_backtest_csv(bt, path)
    back = sinks.read_backtest_csv(spark, path)
    assert back.columns == bt.columns
    assert sorted(back.collect()) == sorted(bt.collect())


def test_stringify_rules(spark):
    df = spark.createDataFrame([(True, None, 1.5e-7, 3, datetime.date(2024, 1, 2))],
                               "b boolean, x double, y double, n int, d date")
    row = sinks.stringify(df).first()
    assert (row.b, row.x, row.n, row.d) == ("True", "nan", "3", "2024-01-02")
    assert float(row.y) == 1.5e-7


def test_publish_replaces_only_named_tables(spark, scratch_dir):
    a1 = spark.createDataFrame([(1,), (2,)], "v int")
    b1 = spark.createDataFrame([(9,)], "v int")
    sinks.publish_reports(spark, {"A": a1, "B": b1}, scratch_dir)
    a2 = spark.createDataFrame([(5,)], "v int")
    out = sinks.publish_reports(spark, {"A": a2}, scratch_dir).collect()
    assert [(r.table_name, r.rows) for r in out] == [("A", 1)]
    assert [r.v for r in spark.read.parquet(f"{scratch_dir}/A").collect()] == ["5"]
    assert [r.v for r in spark.read.parquet(f"{scratch_dir}/B").collect()] == ["9"]
