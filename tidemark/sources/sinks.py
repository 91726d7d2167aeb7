"""CSV and report sinks.

Every sink replaces its own output and nothing else: CSV folders are written
with ``mode("overwrite")``, and each published report table lives in its own
folder below the report root, so publishing one table never touches another.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.operators.strategy import BACKTEST_SCHEMA


def write_wide_files(lines: DataFrame, path: str) -> None:
    """Write the lines of wide CSV files, each in its own folder, replacing earlier output."""
    (lines.repartition("file_id").sortWithinPartitions("file_id", "line_no")
     .select("file_id", "line").write.mode("overwrite")
     .option("partitionOverwriteMode", "static").partitionBy("file_id").text(path))


def read_wide_files(spark: SparkSession, path: str) -> DataFrame:
    """The lines of written wide CSV files: ``file_id``, ``line_no`` from 1 (the header), ``line``."""
    lines = spark.read.schema("line string, file_id bigint").text(path)
    order = Window.partitionBy("file_id").orderBy(~F.col("line").startswith("Date,"), "line")
    return lines.select("file_id", F.row_number().over(order).alias("line_no"), "line")


def write_backtest_csv(bt: DataFrame, path: str) -> None:
    """Write the backtest as CSV with a header, one folder per symbol.

    All earlier output goes, also that of symbols which no longer occur,
    whatever overwrite mode the session has.
    """
    bt.write.mode("overwrite").option("partitionOverwriteMode", "static") \
        .partitionBy("symbol").option("header", True) \
        .option("dateFormat", "yyyy-MM-dd").csv(path)


def read_backtest_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a backtest CSV folder back with the backtest schema; empty cells are nulls."""
    schema = T._parse_datatype_string(BACKTEST_SCHEMA)
    data_fields = [f for f in schema.fields if f.name != "symbol"]
    file_schema = T.StructType(data_fields + [T.StructField("symbol", T.StringType())])
    df = (spark.read.schema(file_schema).option("header", True)
          .option("dateFormat", "yyyy-MM-dd").csv(path))
    return df.select(*[f.name for f in schema.fields])


def stringify(df: DataFrame) -> DataFrame:
    """Every cell as text: True/False, 'nan' for missing numbers, yyyy-MM-dd dates.

    Doubles use the shortest text that reads back to the same value.
    """
    cols = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, T.BooleanType):
            text = F.when(c, F.lit("True")).when(~c, F.lit("False")).otherwise(F.lit("nan"))
        elif isinstance(f.dataType, T.DateType):
            text = F.coalesce(F.date_format(c, "yyyy-MM-dd"), F.lit("nan"))
        elif isinstance(f.dataType, (T.DoubleType, T.FloatType, T.IntegerType, T.LongType,
                                     T.ShortType, T.DecimalType)):
            text = F.coalesce(c.cast("string"), F.lit("nan"))
        else:
            text = F.coalesce(c.cast("string"), F.lit(""))
        cols.append(text.alias(f.name))
    return df.select(*cols)


def publish_reports(spark: SparkSession, tables: dict[str, DataFrame], report_root: str
                    ) -> DataFrame:
    """Create or replace each named table below ``report_root``; others stay as they are.

    Each table is rendered as text and written to ``<report_root>/<name>``.
    Returns one row per published table with the number of rows written.
    """
    counts = []
    for name, df in tables.items():
        path = f"{report_root.rstrip('/')}/{name}"
        stringify(df).write.mode("overwrite").parquet(path)
        counts.append((name, spark.read.parquet(path).count()))
    return spark.createDataFrame(counts, "table_name string, rows bigint")
