import datetime

import pytest

from tidemark.sources import bars as src
from tidemark.operators import quality as qual

RAW_SCHEMA = ("fetch_id bigint, symbol string, bar_date date, open double, high double, "
              "low double, close string, adj_close double, volume bigint, fetched_at timestamp")

D1, D2 = datetime.date(2024, 1, 2), datetime.date(2024, 1, 3)
T1, T2 = datetime.datetime(2024, 1, 4, 8), datetime.datetime(2024, 2, 4, 8)


def raw(spark, rows):
    return spark.createDataFrame(rows, RAW_SCHEMA)


def test_close_validity(spark):
    texts = ["10", " 12.5 ", "abc", "", None, "NaN", "nan", "inf", "-", "#N/A", "1,234.50",
             "0.0", "-3e2", "1e400"]
    rows = [(1, "aaa", D1, None, None, None, t, None, None, T1) for t in texts]
    df = raw(spark, rows)
    valid = sorted(r.close for r in src.clean_close(df).collect())
    assert valid == [-300.0, 0.0, 10.0, 12.5]
    reasons = sorted(("<null>" if r.close_text is None else r.close_text, r.reason) for r in src.quarantine(df).collect())
    assert ("", "missing") in reasons and ("<null>", "missing") in reasons
    assert ("1,234.50", "not_numeric") in reasons and ("1e400", "not_numeric") in reasons
    assert len(reasons) == len(texts) - 4


def test_latest_valid_download_wins(spark):
    rows = [
        (1, "aaa ", D1, 1.0, 1.0, 1.0, "10", 9.5, 100, T1),
        (2, "AAA", D1, 1.0, 1.0, 1.0, "11", 10.5, 100, T2),
        (3, "AAA", D1, 1.0, 1.0, 1.0, "abc", 10.5, 100, T2),
        (2, "AAA", D1, 1.0, 1.0, 1.0, "11", 10.5, 100, T2),
        (1, "aaa ", D2, 1.0, 1.0, 1.0, "20", 19.0, None, T1),
    ]
    bars = {(r.symbol, r.bar_date): r for r in src.ingest_bars(raw(spark, rows)).collect()}
    assert set(bars) == {("AAA", D1), ("AAA", D2)}
    assert bars[("AAA", D1)].close == 11.0 and bars[("AAA", D1)].fetch_id == 2
    assert bars[("AAA", D2)].volume is None
    restated = qual.bar_restatements(raw(spark, rows)).first()
    assert (restated.first_close, restated.final_close, restated.fetches) == (10.0, 11.0, 2)


def test_ingest_ignores_order_and_copies(spark):
    rows = [(i % 3, "A", D1, 1.0, 1.0, 1.0, str(10 + i % 3), 1.0, 1, T1) for i in range(9)]
    a = src.ingest_bars(raw(spark, rows)).collect()
    b = src.ingest_bars(raw(spark, list(reversed(rows)) + rows)).collect()
    assert a == b and len(a) == 1 and a[0].fetch_id == 2


def test_bars_as_of_cutoff(spark):
    rows = [(1, "A", D1, 1.0, 1.0, 1.0, "10", 1.0, 1, T1),
            (2, "A", D1, 1.0, 1.0, 1.0, "11", 1.0, 1, T2)]
    df = raw(spark, rows)
    assert src.bars_as_of(df, datetime.datetime(2024, 1, 10)).first().close == 10.0
    assert src.bars_as_of(df, datetime.datetime(2024, 1, 1)).count() == 0
    assert src.bars_as_of(df, T2).first().close == 11.0


def test_gap_runs(spark):
    days = [datetime.date(2024, 1, d) for d in (1, 2, 3, 4, 5, 8)]
    rows = [(1, "A", d, 1.0, 1.0, 1.0, "1", 1.0, 1, T1) for d in days]
    rows += [(2, "B", d, 1.0, 1.0, 1.0, "1", 1.0, 1, T1) for d in days if d.day not in (3, 4)]
    gaps = qual.bar_gap_report(src.ingest_bars(raw(spark, rows))).collect()
    assert [(g.symbol, g.gap_start.day, g.gap_end.day, g.missing_days) for g in gaps] == [
        ("B", 3, 4, 2)]


@pytest.mark.parametrize("name", ["odd", "sf0.001"])
def test_clean_bars_match_reference_sql(spark, data_root, name):
    import duckdb
    folder = f"{data_root}/{name}"
    con = duckdb.connect()
    con.execute(f"create view bar_fetches as select * from '{folder}/bar_fetches.parquet'")
    expected = {(r[0], r[1]): (r[5], r[8]) for r in con.sql(src.CLEAN_BARS_SQL).fetchall()}
    got = {(r.symbol, r.bar_date): (r.close, r.fetch_id)
           for r in src.ingest_bars(src.read_table(spark, folder, "bar_fetches")).collect()}
    assert got == expected
