"""Approximate return distributions, per symbol and across the universe per day.

Quantiles use Spark's mergeable quantile sketch (``percentile_approx``): each
task summarises its rows and the sketches merge, so no group's values are
gathered in one place. Counts and means are exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Sketch accuracy: the rank error is at most n / ACCURACY.
ACCURACY = 10_000


def _quantiles(returns: DataFrame, key: str, qs: list[float], names: list[str]) -> DataFrame:
    agg = returns.groupBy(key).agg(
        F.count("daily_return").alias("n"),
        F.avg("daily_return").alias("mean_return"),
        F.percentile_approx("daily_return", qs, ACCURACY).alias("__q"),
    )
    return agg.select(key, "n", "mean_return",
                      *[F.col("__q")[i].alias(n) for i, n in enumerate(names)])


def return_distribution_approx(returns: DataFrame) -> DataFrame:
    """Per symbol: count, mean and the 1/5/50/95/99th percentiles of daily returns."""
    nonnull = returns.filter(F.col("daily_return").isNotNull())
    return _quantiles(nonnull, "symbol", [0.01, 0.05, 0.5, 0.95, 0.99],
                      ["p01", "p05", "p50", "p95", "p99"])


def cross_section_return_quantiles_approx(returns: DataFrame) -> DataFrame:
    """Per day: count, mean and the 10/50/90th percentiles across all symbols' returns."""
    nonnull = returns.filter(F.col("daily_return").isNotNull())
    return _quantiles(nonnull, "bar_date", [0.1, 0.5, 0.9], ["p10", "p50", "p90"])
