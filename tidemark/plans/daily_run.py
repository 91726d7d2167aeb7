"""One strategy run end to end: window scan, backtest, P&L, models, reports, alerts, digest.

Every computation sees only the bars inside the run's lookback window. The
run writes its tables below ``out_root``: skipped symbols, backtest, ledger,
model evaluation and stored trees, and the published report tables. Alerts
go through the outbox, so a rerun of the same run sends no alert that was
already delivered, and the digest is sent once per run.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import alerts as al
from tidemark.operators import ledger as led
from tidemark.operators import model
from tidemark.operators import runs
from tidemark.operators.strategy import backtest
from tidemark.plans.dispatch import Sender, dispatch_alerts, send_digest
from tidemark.sources.sinks import publish_reports

RESULT_COLUMNS = ["symbol", "status", "bars", "trades", "total_pnl", "total_strategy_return",
                  "win_ratio", "model_status", "accuracy"]

def _save(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def daily_strategy_run(spark: SparkSession, requests: DataFrame, bars: DataFrame,
                       run_id: int, out_root: str, outbox_path: str, sender: Sender,
                       earlier: DataFrame | None = None) -> DataFrame:
    """Run one request end to end and return one status row per requested symbol."""
    req = requests.filter(F.col("run_id") == run_id)
    window_bars = _save(spark, runs.bars_lookback_scan(req, bars),
                        os.path.join(out_root, "window_bars"))
    skipped = _save(spark, runs.skipped_symbols(req, bars), os.path.join(out_root, "skipped"))

    bt = _save(spark, backtest(window_bars.drop("run_id")), os.path.join(out_root, "backtest"))
    ledger = _save(spark, led.trade_ledger(bt), os.path.join(out_root, "ledger"))
    summary = led.strategy_summary(ledger)
    ratios = led.win_ratio(ledger)

    evaluation = model.evaluate(window_bars.drop("run_id"),
                                os.path.join(out_root, "models"))["evaluation"]
    evaluation = _save(spark, evaluation, os.path.join(out_root, "evaluation"))

    publish_reports(spark, {"trade_log": led.trade_log_tail(ledger), "summary": summary,
                            "win_ratio": ratios}, os.path.join(out_root, "reports"))
    dispatch_alerts(spark, al.signal_alerts(bt), outbox_path, sender, run_id,
                    earlier=earlier)
    send_digest(spark, al.run_digest(evaluation), os.path.join(out_root, "digests"), run_id, sender)

    counts = window_bars.groupBy("symbol").agg(F.count("*").alias("bars"))
    ok = (counts.join(summary, "symbol").join(ratios, "symbol")
          .join(evaluation.select("symbol", F.col("status").alias("model_status"), "accuracy"),
                "symbol", "left")
          .select("symbol", F.lit("ok").alias("status"), "bars", "trades", "total_pnl",
                  "total_strategy_return", "win_ratio", "model_status", "accuracy"))
    nulls = [F.lit(None).cast(t).alias(c) for c, t in
             [("bars", "long"), ("trades", "long"), ("total_pnl", "double"),
              ("total_strategy_return", "double"), ("win_ratio", "double"),
              ("model_status", "string"), ("accuracy", "double")]]
    skipped_rows = skipped.select("symbol", F.lit("skipped").alias("status"), *nulls)
    return ok.unionByName(skipped_rows).select(*RESULT_COLUMNS)
