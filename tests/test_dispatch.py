import datetime
import time

import pytest
from pyspark.sql import functions as F

from tidemark.operators.alerts import ALERTS_SCHEMA, signal_alerts
from tidemark.plans import dispatch


def failing_on(text_part):
    """A sender made up for the test: raises for one message, delivers the rest."""
    def send(payload):
        if text_part in payload["text"]:
            raise ConnectionError("made-up failure")
        return True
    return send


def test_failed_send_is_retried_alone(spark, scratch_dir):
    alerts = spark.createDataFrame(
        [(f"S{i}", datetime.date(2024, 1, 1), "BUY", 10.0 + i, f"msg S{i}") for i in range(5)],
        ALERTS_SCHEMA)
    outbox = f"{scratch_dir}/outbox"
    spark.createDataFrame([], dispatch.OUTBOX_SCHEMA).write.parquet(outbox)
    sent = dispatch.dispatch_alerts(spark, alerts, outbox, failing_on("S3"), run_id=1)
    assert sent.count() == 5
    box = dispatch.read_outbox(spark, outbox)
    assert box.filter(F.col("delivered")).count() == 4
    assert box.filter(~F.col("delivered")).first().error.startswith("ConnectionError")
    again = dispatch.dispatch_alerts(spark, alerts, outbox, failing_on("nothing"), run_id=2)
    assert [r.symbol for r in again.collect()] == ["S3"]
    box = dispatch.read_outbox(spark, outbox)
    assert box.count() == 6 and box.select("alert_id").distinct().count() == 6
    third = dispatch.dispatch_alerts(spark, alerts, outbox, failing_on("nothing"), run_id=3)
    assert third.count() == 0


def test_stopped_run_repeats_no_recorded_delivery(spark, scratch_dir, monkeypatch):
    alerts = spark.createDataFrame(
        [(f"S{i}", datetime.date(2024, 1, 1), "BUY", 10.0, f"msg S{i}") for i in range(40)], ALERTS_SCHEMA)
    outbox, reads = f"{scratch_dir}/outbox", []
    read = dispatch.read_outbox

    def stopping(*args):
        reads.append(1)
        if len(reads) == 4:  # before the third group is sent
            raise KeyboardInterrupt
        return read(*args)
    monkeypatch.setattr(dispatch, "read_outbox", stopping)
    with pytest.raises(KeyboardInterrupt):
        dispatch.dispatch_alerts(spark, alerts, outbox, dispatch.hand_over, 1, group_size=10)
    monkeypatch.setattr(dispatch, "read_outbox", read)
    recorded = {r.symbol for r in read(spark, outbox).collect()}
    assert 0 < len(recorded) < 40
    sent = dispatch.dispatch_alerts(spark, alerts, outbox, dispatch.hand_over, 2, group_size=10)
    assert {r.symbol for r in sent.collect()} == {f"S{i}" for i in range(40)} - recorded
    assert read(spark, outbox).select("alert_id").distinct().count() == 40


def test_many_groups_take_few_rounds(spark, scratch_dir, monkeypatch):
    alerts = spark.range(300).select(F.concat(F.lit("S"), "id").alias("symbol"), F.lit("2024-01-01").cast("date")
                                     .alias("bar_date"), F.lit("BUY").alias("side"), F.lit(1.0).alias("price"),
                                     F.lit("made up").alias("message"))
    reads, read = [], dispatch.read_outbox
    monkeypatch.setattr(dispatch, "read_outbox", lambda *args: reads.append(1) or read(*args))
    dispatch.dispatch_alerts(spark, alerts, f"{scratch_dir}/outbox", dispatch.hand_over, 1, group_size=10)
    box = read(spark, f"{scratch_dir}/outbox")
    assert box.count() == box.select("symbol").distinct().count() == box.select("alert_id").distinct().count() == 300
    assert len(reads) < 10


def test_finished_tasks_are_recorded_when_the_job_fails(spark, scratch_dir):
    class Stop(BaseException):
        """Ends a task, made up for the test."""

    def send(payload):
        if payload["text"] == "msg S7":
            time.sleep(3)  # the other tasks end meanwhile
            raise Stop
        return True
    alerts = spark.createDataFrame(
        [(f"S{i}", datetime.date(2024, 1, 1), "BUY", 10.0, f"msg S{i}") for i in range(40)], ALERTS_SCHEMA)
    outbox = f"{scratch_dir}/outbox"
    with pytest.raises(Exception, match="Stop"):
        dispatch.dispatch_alerts(spark, alerts, outbox, send, 1)
    recorded = {r.symbol for r in dispatch.read_outbox(spark, outbox).collect()}
    assert recorded and "S7" not in recorded
    sent = dispatch.dispatch_alerts(spark, alerts, outbox, dispatch.hand_over, 2)
    assert {r.symbol for r in sent.collect()} == {f"S{i}" for i in range(40)} - recorded


def test_digest_is_sent_once_per_run(spark, scratch_dir):
    digest, sent = spark.createDataFrame([("done\n",)], "message string"), []

    def send(payload):
        sent.append(payload["text"])
        return len(sent) > 1  # the first attempt fails
    for run_id in (1, 1, 1, 2):
        dispatch.send_digest(spark, digest, f"{scratch_dir}/digests", run_id, send)
    assert sent == ["done\n"] * 3


def test_alert_text(spark):
    day = datetime.date(2024, 1, 2)
    rows = [("A", day, True, False, 1.5, None, None), ("B", day, False, True, None, 2.0, 3.456),
            ("C", day, False, True, None, 2.0, None), ("D", day, False, False, None, None, 1.0)]
    ledger = spark.createDataFrame(rows, "symbol string, bar_date date, buy_signal boolean, sell_signal boolean, "
                                         "buy_price double, sell_price double, pnl double")
    assert {r.symbol: r.message for r in signal_alerts(ledger).collect()} == {
        "A": "📈 BUY Signal\nTicker: A\nDate: 2024-01-02 00:00:00\nPrice: 1.5",
        "B": "📉 SELL Signal\nTicker: B\nDate: 2024-01-02 00:00:00\nPrice: 2.0\nP&L: 3.46",
        "C": "📉 SELL Signal\nTicker: C\nDate: 2024-01-02 00:00:00\nPrice: 2.0\nP&L: nan"}
