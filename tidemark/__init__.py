"""tidemark: daily market-data analytics on Spark.

One long table of price bars keyed by ``(symbol, bar_date)`` feeds composable
``DataFrame -> DataFrame`` operators: bar ingest and quality checks, technical
indicators, a long/flat RSI and moving-average backtest, P&L reports, a
per-symbol next-bar classifier, alerts and their outbox, and streaming and
incremental maintenance of the same tables.
"""

__all__ = ["session"]
