import datetime
import math

from pyspark.sql import functions as F
from tidemark.operators import runs, strategy
from tidemark.sources import bars as src


def wave(n):
    return [100 + 5 * math.sin(i / 2.0) + (i % 7) for i in range(n)]


def test_replay_equals_two_backtests_of_each_run(spark, data_root):
    root = f"{data_root}/sf0.01"
    raw, requests = (src.read_table(spark, root, n) for n in ("bar_fetches", "run_requests"))
    got = runs.run_replay_audit(requests, src.valid_rows(raw)).cache()
    assert got.filter("close_now IS NULL OR change = 'vanished' AND close_then IS NULL").count() == 0
    found = [r.run_id for r in got.select("run_id").distinct().orderBy("run_id").collect()]
    others = [r.run_id for r in requests.select("run_id").distinct().orderBy(F.desc("run_id")).limit(1).collect()]
    assert found
    for run in found[:2] + others:
        mine = requests.filter(F.col("run_id") == run)
        signals = {}
        for name, bars in (("then", src.bars_as_of(raw, mine.agg(F.min("requested_at")).first()[0])),
                           ("now", src.ingest_bars(raw))):
            bt = strategy.backtest(runs.bars_lookback_scan(mine, bars))
            signals[name] = {(r.symbol, r.bar_date, "BUY" if r.buy_signal else "SELL")
                             for r in bt.filter("buy_signal OR sell_signal").collect()}
        expected = {(*k, "vanished") for k in signals["then"] - signals["now"]} \
            | {(*k, "appeared") for k in signals["now"] - signals["then"]}
        rows = got.filter(F.col("run_id") == run).collect()
        assert {(r.symbol, r.bar_date, r.side, r.change) for r in rows} == expected
        assert len(rows) == len(expected)
