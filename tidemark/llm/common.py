"""Helpers that the text operators share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.session import shared_folder, ship_package


def pick(df: DataFrame, *names: str) -> DataFrame:
    """Only the named columns, matched exactly and by position.

    Further columns do not matter, even if their names repeat one of these or
    differ from it in case alone.
    """
    tags = [f"_c{i}" for i in range(len(df.columns))]
    at = [df.columns.index(n) for n in names]
    return df.toDF(*tags).select(*[F.col(tags[i]).alias(n) for i, n in zip(at, names)])


def python_stage(spark: SparkSession, rows_per_batch: int = 128) -> None:
    """Prepare the session for Python stages over whole texts.

    A batch holds few rows, so that a worker's memory depends on the length of
    its texts and not on the size of its partition.
    """
    ship_package(spark)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(rows_per_batch))


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared folder and read back, which takes less room than a checkpoint."""
    path = shared_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
