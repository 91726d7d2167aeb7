"""Sending alerts through an outbox table.

Pending alerts are those whose key has no delivered attempt in the outbox.
They are fixed once (a reliable checkpoint) and sent from the executors by a
caller-supplied sender, in groups. A task sends one group and adds its attempts to the
outbox as soon as it is done, whatever becomes of the others. A later run reads the outbox
back, so it only sends keys that are still undelivered. Sending is at least once: if a run
stops, the groups that its tasks were sending go out again.

The groups go out in rounds, each with twice as many as the one before. So many alerts
take few more rounds than few.
"""

from __future__ import annotations

import concurrent.futures
import logging
from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.alerts import ALERT_COLUMNS, ALERT_KEY, pending_alerts
from tidemark.session import ship_package

OUTBOX_SCHEMA = (
    "alert_id bigint, run_id bigint, symbol string, bar_date date, side string, "
    "price double, message string, attempted_at timestamp, delivered boolean, error string"
)

SEND_TIMEOUT_SECONDS = 10.0

Sender = Callable[[dict], bool]


def _attempts(sender: Sender, chat_id: str, timeout: float):
    def send_all(batches):
        pool = concurrent.futures.ThreadPoolExecutor(max_workers=1)
        try:
            for pdf in batches:
                delivered, errors, times = [], [], []
                for text in pdf["message"]:
                    times.append(pd.Timestamp.now(tz="UTC"))
                    future = pool.submit(sender, {"chat_id": chat_id, "text": text})
                    try:
                        ok = bool(future.result(timeout=timeout))
                        delivered.append(ok)
                        errors.append(None if ok else "send returned false")
                    except concurrent.futures.TimeoutError:
                        delivered.append(False)
                        errors.append(f"timeout after {int(timeout)}s")
                        pool.shutdown(wait=False)
                        pool = concurrent.futures.ThreadPoolExecutor(max_workers=1)
                    except Exception as exc:
                        delivered.append(False)
                        errors.append(f"{type(exc).__name__}: {exc}")
                out = pdf.copy()
                out["attempted_at"] = times
                out["delivered"] = delivered
                out["error"] = errors
                yield out
        finally:
            pool.shutdown(wait=False)
    return send_all


GROUP_SIZE = 10_000  # alerts that a task sends before their attempts are recorded

# With this setting Spark's writers put each task's file in place when the task ends, not the job.
RECORD_BY_TASK = {"mapreduce.fileoutputcommitter.algorithm.version": "2"}

DIGESTS_SCHEMA = "run_id bigint, message string, attempted_at timestamp, delivered boolean"


def hand_over(payload: dict) -> bool:
    """The sender used when none is given: the recorded attempt itself is the delivery.

    A chat gateway can read the messages from the outbox.
    """
    return bool(payload.get("text"))


def _read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    if target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(target):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


def read_outbox(spark: SparkSession, outbox_path: str) -> DataFrame:
    """The attempts recorded at ``outbox_path``; none if nothing was sent yet."""
    return _read_or_empty(spark, outbox_path, OUTBOX_SCHEMA)


def dispatch_alerts(spark: SparkSession, alerts: DataFrame, outbox_path: str, sender: Sender,
                    run_id: int, chat_id: str = "", timeout: float = SEND_TIMEOUT_SECONDS,
                    earlier: DataFrame | None = None, group_size: int = GROUP_SIZE) -> DataFrame:
    """Send each pending alert once and append one outbox row per attempt.

    ``earlier`` has attempts that were recorded elsewhere. Returns the pending alerts of
    this run (the rows that were sent).
    """
    ship_package(spark)

    def attempts() -> DataFrame:
        own = read_outbox(spark, outbox_path)
        return own if earlier is None else own.unionByName(earlier.select(*own.columns))

    pending = pending_alerts(alerts, attempts()).checkpoint()
    groups = 1 + pending.count() // group_size
    schema = ("symbol string, bar_date date, side string, price double, message string, "
              "attempted_at timestamp, delivered boolean, error string")
    group, done, size = F.pmod(F.xxhash64(*ALERT_KEY), F.lit(groups)), 0, 1
    while done < groups:
        last = attempts().select(F.coalesce(F.max("alert_id"), F.lit(0))).first()[0]
        sent = (pending.filter((group >= done) & (group < done + size))
                .repartition(max(size, spark.sparkContext.defaultParallelism), *ALERT_KEY)
                .mapInPandas(_attempts(sender, chat_id, timeout), schema))
        sent.select((F.lit(last) + 1 + F.monotonically_increasing_id()).alias("alert_id"),
                    F.lit(run_id).cast("long").alias("run_id"), *ALERT_COLUMNS,
                    "attempted_at", "delivered", "error") \
            .write.mode("append").options(**RECORD_BY_TASK).parquet(outbox_path)
        done, size = done + size, 2 * size
    return pending


def send_digest(spark: SparkSession, digest: DataFrame, path: str, run_id: int,
                sender: Sender) -> None:
    """Send a run's digest unless a delivered digest of this run is recorded at ``path``."""
    sent = _read_or_empty(spark, path, DIGESTS_SCHEMA)
    if not sent.filter((F.col("run_id") == run_id) & F.col("delivered")).isEmpty():
        return
    message = digest.first()["message"]
    try:
        delivered = bool(sender({"chat_id": "", "text": message}))
    except Exception:
        logging.getLogger(__name__).exception("digest of run %s not sent", run_id)
        delivered = False
    row = spark.createDataFrame([(run_id, message, delivered)],
                                "run_id bigint, message string, delivered boolean")
    (row.withColumn("attempted_at", F.current_timestamp())
     .select("run_id", "message", "attempted_at", "delivered").write.mode("append").parquet(path))
