import datetime

START = datetime.date(2024, 1, 1)


def days(n, start=START):
    """n consecutive dates from ``start``."""
    return [start + datetime.timedelta(days=i) for i in range(n)]


def bars_frame(spark, closes, symbol="AAA", volume=1000):
    rows = [(symbol, d, float(c), volume) for d, c in zip(days(len(closes)), closes)]
    return spark.createDataFrame(rows, "symbol string, bar_date date, close double, volume bigint")


def column(df, name, order=("symbol", "bar_date")):
    return [r[name] for r in df.orderBy(*order).collect()]
