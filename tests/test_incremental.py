import datetime
import os

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from helpers import bars_frame

from tidemark.operators import strategy as strat
from tidemark.operators.alerts import signal_alerts
from tidemark.operators.indicators import with_indicators
from tidemark.plans import incremental, store
from tidemark.sources import bars as src
from tidemark.streaming import bars as streams


def _sorted(df):
    return sorted(tuple(r) for r in df.collect())


def assert_same_rows(got, expected):
    """Equal but for the rounding of smoothed values."""
    got, expected = _sorted(got), _sorted(expected)
    assert len(got) == len(expected)
    for a, b in zip(got, expected):
        assert a == tuple(pytest.approx(x, rel=1e-11, abs=1e-11) if isinstance(x, float) else x for x in b)


def assert_equals_rebuild(spark, folder, raw):
    """The stored bars and results are those of the whole log."""
    full = src.ingest_bars(raw)
    assert _sorted(incremental.stored_bars(spark, folder)) == _sorted(full)
    assert_same_rows(incremental.stored_results(spark, folder).select(*strat.BACKTEST_COLUMNS),
                     strat.backtest(full))


def download(fetch, closes, symbol="AAA", day=None):
    """Made-up bars of one download, on the ``fetch``-th of June unless a day is given."""
    return [(fetch, symbol, datetime.date(2024, 1, 1) + datetime.timedelta(days=i), 1.0, 1.0, 1.0, str(c),
             1.0, 1, datetime.datetime(2024, 6, day or fetch, 0, fetch)) for i, c in enumerate(closes)]


def log(spark, rows):
    return spark.createDataFrame(rows, streams.RAW_SCHEMA)


def files_below(folder):
    return {os.path.join(at, f) for at, _, names in os.walk(folder) for f in names if f.endswith(".parquet")}


def test_batches_equal_full_rebuild(spark, data_root, scratch_dir):
    raw = src.read_table(spark, f"{data_root}/sf0.001", "bar_fetches")
    incremental.merge_new_days(spark, raw, scratch_dir, days_per_batch=40)
    assert_equals_rebuild(spark, scratch_dir, raw)
    stored = files_below(scratch_dir)
    incremental.merge_new_days(spark, raw, scratch_dir, days_per_batch=7)
    assert files_below(scratch_dir) == stored


@pytest.mark.parametrize("order", [(0, 1, 2, 1), (2, 1, 0, 0)])
def test_order_and_repetition_of_batches_do_not_matter(spark, scratch_dir, order):
    parts = [download(1, range(10, 16)), download(2, range(20, 28)), download(3, [5, 7], "BBB")]
    for number, part in enumerate(order):
        incremental.merge_batch(spark, scratch_dir, log(spark, parts[part]), number)
    assert_equals_rebuild(spark, scratch_dir, log(spark, sum(parts, [])))


def test_only_the_partition_of_a_late_row_grows(spark, scratch_dir):
    rows = download(1, range(10, 16)) + download(2, range(10, 17))
    incremental.merge_new_days(spark, log(spark, rows), scratch_dir)
    before = files_below(f"{scratch_dir}/bars")
    rows += download(3, [99] * 3, day=1)
    incremental.merge_new_days(spark, log(spark, rows), scratch_dir)
    new = files_below(f"{scratch_dir}/bars") - before
    assert before <= files_below(f"{scratch_dir}/bars")
    assert {f.split("fetched_on=")[1][:10] for f in new} == {"2024-06-01"}
    assert_equals_rebuild(spark, scratch_dir, log(spark, rows))


def test_downloads_of_many_days_lie_in_one_partition_per_month(spark, scratch_dir):
    rows = sum((download(fetch, range(fetch, fetch + 4)) for fetch in range(1, 20)), [])
    incremental.merge_new_days(spark, log(spark, rows), scratch_dir)
    assert {f.split("fetched_on=")[1][:10] for f in files_below(f"{scratch_dir}/bars")} == {"2024-06-01"}
    assert_equals_rebuild(spark, scratch_dir, log(spark, rows))


def test_results_hold_until_the_first_bar_of_a_later_batch(spark):
    day = datetime.date(2024, 1, 1)
    rows = spark.createDataFrame(
        [(s, day + datetime.timedelta(days=i), batch, batch)
         for s, first, batch in (("A", 0, 0), ("A", 4, 1), ("A", 2, 2), ("B", 0, 1), ("B", 5, 2))
         for i in range(first, 6)], "symbol string, bar_date date, value int, batch bigint")
    assert _sorted(store.latest_series(rows)) == _sorted(store.latest_results(rows))


def test_bars_downloaded_again_with_the_same_close_are_not_computed_again(spark, scratch_dir):
    rows = download(1, range(10, 70))
    incremental.merge_new_days(spark, log(spark, rows), scratch_dir)
    for again, computed in ((download(2, range(10, 70)), 0), (download(3, range(10, 71)), 1),
                            (download(4, [*range(10, 60), 5, *range(61, 71)]), 11)):
        before = incremental.store.results_before(
            spark, f"{scratch_dir}/results", incremental.RESULTS_SCHEMA).count()
        rows += again
        incremental.merge_new_days(spark, log(spark, rows), scratch_dir)
        after = store.results_before(spark, f"{scratch_dir}/results", incremental.RESULTS_SCHEMA).count()
        assert after - before == computed
        assert_equals_rebuild(spark, scratch_dir, log(spark, rows))


class Stop(Exception):
    """Stands for a job that is killed."""


@pytest.mark.parametrize("kept_writes", [2, 5, 8])
def test_job_stopped_after_any_write_catches_up(spark, scratch_dir, monkeypatch, kept_writes):
    raw = log(spark, download(1, range(10, 16)) + download(2, range(20, 28)))
    write, left = DataFrameWriter.parquet, [kept_writes]

    def stopping(*args, **kwargs):
        write(*args, **kwargs)
        left[0] -= 1
        if not left[0]:
            raise Stop
    monkeypatch.setattr(DataFrameWriter, "parquet", stopping)
    with pytest.raises(Stop):
        incremental.merge_new_days(spark, raw, scratch_dir, days_per_batch=1)
    monkeypatch.setattr(DataFrameWriter, "parquet", write)
    incremental.merge_new_days(spark, raw, scratch_dir, days_per_batch=1)
    assert_equals_rebuild(spark, scratch_dir, raw)


def assert_streams_equal_rebuild(spark, table, folder):
    """All three streams give what the whole table gives."""
    full = src.ingest_bars(spark.read.parquet(table))
    assert _sorted(streams.bar_stream_ingest(spark, table, f"{folder}/bars")) == _sorted(full)
    wanted = with_indicators(full.select("symbol", "bar_date", "close"), macd=True)
    got = streams.indicator_stream_update(spark, table, f"{folder}/indicators")
    assert_same_rows(got, wanted.select(*got.columns))
    alerts = streams.streaming_signal_alerts(spark, table, f"{folder}/alerts")
    assert _sorted(alerts) == _sorted(signal_alerts(strat.backtest(full)))


def test_streams_follow_a_table_folder_that_grows(spark, data_root, scratch_dir):
    table = f"{scratch_dir}/downloads.parquet"
    raw = src.read_table(spark, f"{data_root}/sf0.001", "bar_fetches")
    for part in raw.randomSplit([2.0, 1.0], seed=3):
        part.write.mode("append").parquet(table)
        assert_streams_equal_rebuild(spark, table, scratch_dir)


def test_streams_read_a_file_again_that_has_grown(spark, scratch_dir):
    import pandas as pd
    closes = [100 + (i * 37 % 11) for i in range(90)]
    table, kind = f"{scratch_dir}/downloads.parquet", log(spark, []).toPandas()
    for rows in (download(1, closes), download(1, closes) + download(2, [c + i % 7 for i, c in enumerate(closes)])):
        frame = pd.DataFrame(rows, columns=kind.columns)
        frame.to_parquet(table, index=False, coerce_timestamps="us")
        assert_streams_equal_rebuild(spark, table, scratch_dir)


def test_stopped_stream_repeats_its_batch(spark, scratch_dir, monkeypatch):
    table = f"{scratch_dir}/downloads"
    log(spark, download(1, range(1, 9))).write.parquet(table)
    refresh = incremental.refresh_results

    def stopping(*_):
        raise Stop
    monkeypatch.setattr(incremental, "refresh_results", stopping)
    with pytest.raises(Exception):
        streams.indicator_stream_update(spark, table, f"{scratch_dir}/out")
    monkeypatch.setattr(incremental, "refresh_results", refresh)
    assert streams.indicator_stream_update(spark, table, f"{scratch_dir}/out").count() == 8


def test_new_bars_follow_on_stored_state_without_earlier_bars(spark):
    closes = [100 + (i * 37 % 11) for i in range(90)] + [50.0] * 60 + [0.0, 3.0, 4.0, 2.0]
    bars = bars_frame(spark, closes).unionByName(bars_frame(spark, closes[:30], "NEW"))
    days = [r.bar_date for r in bars.filter("symbol = 'AAA'").orderBy("bar_date").collect()]
    whole = strat.continue_backtest(bars, _no_rows(spark)).cache()
    assert_same_rows(whole.select(*strat.BACKTEST_COLUMNS), strat.backtest(bars))
    for cut in (1, 60, 152):
        old = whole.filter((F.col("symbol") == "AAA") & (F.col("bar_date") < days[cut])
                           & (F.col("bar_date") >= days[max(0, cut - 50)]))
        new = bars.filter((F.col("symbol") == "NEW") | (F.col("bar_date") >= days[cut]))
        wanted = whole.filter((F.col("symbol") == "NEW") | (F.col("bar_date") >= days[cut]))
        assert_same_rows(strat.continue_backtest(new, old), wanted)


def _no_rows(spark):
    return spark.createDataFrame([], f"{strat.BACKTEST_SCHEMA}, {strat.STATE_SCHEMA}")
