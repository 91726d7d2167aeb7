"""Structured Streaming maintenance of the clean bars, indicators and alerts.

A download log is a Parquet table that grows: new part files appear in its folder, or a
file is written anew with more rows. Spark's file streams remember names only and would
miss the second case. So the stream reads notices instead: before it starts, every file of
the table that is new or has another size or time gets one. A micro-batch takes the files
that its notices name and merges their rows into the stored tables.

The checkpoint records which notices are done. Rows that were merged before change
nothing, so a grown file may be read whole and a stopped micro-batch repeated. There is no
watermark: late and restated rows are never dropped, and a row wins only with a greater
``(fetched_at, fetch_id)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.plans.incremental import merge_batch, stored_alerts, stored_bars, stored_results

RAW_SCHEMA = (
    "fetch_id bigint, symbol string, bar_date date, open double, high double, low double, "
    "close string, adj_close double, volume bigint, fetched_at timestamp"
)

NOTICE_SCHEMA = "file string, modified timestamp, size bigint"
FILES_PER_NOTICE = 500  # files of one notice, which a micro-batch reads together


def post_notices(spark: SparkSession, table: str, notices: str,
                 files_per_notice: int = FILES_PER_NOTICE) -> None:
    """Add a notice of each file of ``table`` (a file or a folder) that has none in its present state."""
    files = spark.read.format("binaryFile").load(table).select(
        F.col("_metadata.file_path").alias("file"), F.col("modificationTime").alias("modified"),
        F.col("length").alias("size"))
    spark.createDataFrame([], NOTICE_SCHEMA).write.mode("ignore").parquet(notices)
    known = spark.read.schema(NOTICE_SCHEMA).parquet(notices)
    new = files.join(known, files.columns, "left_anti").checkpoint()
    if not new.isEmpty():
        new.coalesce(1).write.mode("append").option("maxRecordsPerFile", files_per_notice).parquet(notices)


def run_bar_stream(spark: SparkSession, table: str, folder: str, results: bool = False,
                   alerts: bool = False, files_per_notice: int = FILES_PER_NOTICE) -> StreamingQuery:
    """Start a stream that brings the tables below ``folder`` up to date with ``table`` and stops.

    The checkpoint lies in ``folder`` as well; one does not work without the other.
    """
    notices = f"{folder}/notices"
    post_notices(spark, table, notices, files_per_notice)

    def merge(batch: DataFrame, batch_id: int) -> None:
        files = [r["file"] for r in batch.select("file").distinct().collect()]
        rows = spark.read.schema(RAW_SCHEMA).parquet(table).filter(F.col("_metadata.file_path").isin(files))
        merge_batch(spark, folder, rows, batch_id, results, alerts)

    return (spark.readStream.schema(NOTICE_SCHEMA).option("maxFilesPerTrigger", 1).parquet(notices)
            .writeStream.foreachBatch(merge).option("checkpointLocation", f"{folder}/checkpoint")
            .trigger(availableNow=True).start())


def bar_stream_ingest(spark: SparkSession, table: str, folder: str) -> DataFrame:
    """Merge what is new in ``table``; return the clean bars."""
    run_bar_stream(spark, table, folder).awaitTermination()
    return stored_bars(spark, folder)


def indicator_stream_update(spark: SparkSession, table: str, folder: str) -> DataFrame:
    """Merge what is new in ``table``; return the indicators of every clean bar."""
    run_bar_stream(spark, table, folder, results=True).awaitTermination()
    return stored_results(spark, folder).select(
        "symbol", "bar_date", "close", "sma_20", "sma_50", "rsi", "macd")


def streaming_signal_alerts(spark: SparkSession, table: str, folder: str) -> DataFrame:
    """Merge what is new in ``table``; return the alerts that stand now."""
    run_bar_stream(spark, table, folder, alerts=True).awaitTermination()
    return stored_alerts(spark, folder)
