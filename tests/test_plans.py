"""Physical plan shape of the main jobs."""

import pytest
from pyspark.sql import functions as F

from helpers import bars_frame
from tidemark.operators import ledger as led
from tidemark.operators import strategy as strat
from tidemark.plans import queries, tables
from tidemark.sources.bars import valid_rows
from tidemark.streaming.bars import RAW_SCHEMA


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_backtest_over_stored_bars_has_one_exchange_and_no_python(spark, scratch_dir):
    from helpers import bars_frame
    path = f"{scratch_dir}/bars"
    bars_frame(spark, [100.0 + (i % 11) for i in range(300)]).write.parquet(path)
    bars = spark.read.parquet(path)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = plan_text(strat.backtest(bars))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert plan.count("Exchange hashpartitioning") == 1
    assert "Python" not in plan and "ArrowEval" not in plan
    assert "ReadSchema: struct<symbol:string,bar_date:date,close:double>" in plan


def test_parameter_sweep_has_one_exchange(spark, scratch_dir):
    from helpers import bars_frame
    path = f"{scratch_dir}/sweep_bars"
    bars_frame(spark, [100.0 + (i % 13) for i in range(300)]).write.parquet(path)
    bars = spark.read.parquet(path)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = plan_text(strat.strategy_parameter_sweep(bars))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert plan.count("Exchange") == 1
    assert "Python" not in plan and "ArrowEval" not in plan


def stored_bars(spark, folder):
    rows = bars_frame(spark, [100.0 + (i % 13) for i in range(300)])
    rows.write.parquet(f"{folder}/bars")
    return spark.read.parquet(f"{folder}/bars")


@pytest.mark.parametrize("job", [strat.backtest, strat.strategy_parameter_sweep])
def test_all_windows_of_a_series_share_one_sort(spark, scratch_dir, job):
    bars = stored_bars(spark, scratch_dir)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = plan_text(job(bars))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert plan.count("Sort [") == 1 and plan.count("Exchange") == 1


def test_close_text_is_matched_once(spark):
    raw = spark.createDataFrame([], RAW_SCHEMA)
    plan = plan_text(valid_rows(raw))
    assert plan.count("RLIKE") == 1 and "trim(close" not in plan


def test_scan_prunes_columns(spark, scratch_dir):
    from helpers import bars_frame
    path = f"{scratch_dir}/bars"
    bars_frame(spark, [1.0, 2.0, 3.0]).write.parquet(path)
    bars = spark.read.parquet(path)
    plan = plan_text(led.trade_ledger(strat.backtest(bars)))
    assert "volume" not in plan.split("FileScan")[1].split("\n")[0]


def test_tasks_follow_the_length_of_the_log(spark, scratch_dir, monkeypatch):
    log = spark.range(100).selectExpr(
        "id AS fetch_id", "concat('S', id % 7) AS symbol", "date_add(DATE '2024-01-01', int(id)) AS bar_date",
        "1D AS open", "1D AS high", "1D AS low", "'1.5' AS close", "1D AS adj_close", "1L AS volume",
        "TIMESTAMP '2024-06-01 00:00:00' AS fetched_at")
    log.write.parquet(f"{scratch_dir}/bar_fetches.parquet")
    monkeypatch.setattr(tables, "ROWS_PER_TASK", 5)
    bars = tables.bars_by_symbol(spark, scratch_dir)
    assert bars.rdd.getNumPartitions() == 21 and bars.count() == 100
    parts = bars.select("symbol", F.spark_partition_id().alias("part")).distinct()
    assert parts.count() == 7


def test_all_shuffles_of_long_jobs_follow_the_length_of_the_log(spark, scratch_dir, monkeypatch):
    width = "spark.sql.shuffle.partitions"
    before = int(spark.conf.get(width))
    spark.createDataFrame([], RAW_SCHEMA).write.parquet(f"{scratch_dir}/bar_fetches.parquet")
    spark.range(3).selectExpr("id AS run_id", "'A' AS symbol", "DATE '2024-01-01' AS as_of", "5 AS lookback_days",
                              "TIMESTAMP '2024-06-01 00:00:00' AS requested_at") \
        .write.parquet(f"{scratch_dir}/run_requests.parquet")
    monkeypatch.setattr(tables, "ROWS_PER_TASK", 1)
    audit = queries.run_replay_audit(spark, scratch_dir)
    assert int(audit.sparkSession.conf.get(width)) > 3 * 180 and int(spark.conf.get(width)) == before
    assert audit.sparkSession.conf.get("spark.sql.session.timeZone") == spark.conf.get("spark.sql.session.timeZone")
