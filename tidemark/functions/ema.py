"""Exponential moving averages as ordinary window aggregates.

The recurrence ``y[1] = x[1]``, ``y[t] = d * y[t-1] + a * x[t]`` with
``d = 1 - a`` has no recursive window in Spark SQL, but it is linear. Write
``z[t] = x[t] - x[1]`` so the seed is 0; then

    y[t] = x[1] + a * sum_{i<=t} d^(t-i) z[i].

Rows are cut into blocks of ``block`` days. Inside a block with position
``j`` (from 1) a running sum of ``z * d^-j`` gives the block-local part
``local[j] = a * d^j * sum``. The value carried into a block is the fold
``c = c * d^n + e`` over the last ``local`` value ``e`` and the length ``n`` of
each earlier block, taken with a range frame over the block number. Then

    y[t] = x[1] + local[j] + d^j * carry.

Nothing is truncated. Blocks keep ``d^-j`` far from overflow, as a series has one
row a day. Every step is a built-in aggregate, so the whole computation stays in the
JVM and reuses the partitioning by the series key.

The block number rises with the date, so rows sorted by both lie in the order of their
dates. A frame that has the column of ``with_day_block`` is sorted once for all windows of
its series and their blocks.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BLOCK = 2048  # days


BLOCK = "__day_block"


def with_day_block(df: DataFrame, order: str = "bar_date", days: int = DEFAULT_BLOCK) -> DataFrame:
    """Add the number of the block of days that each date lies in."""
    return df.withColumn(BLOCK, F.floor(F.unix_date(order) / days))


def date_order(df: DataFrame, order: str = "bar_date") -> list[str]:
    """Sort columns for windows over the dates of a series: with the block, if ``df`` has it."""
    return [BLOCK, order] if BLOCK in df.columns else [order]


def _checked_block(alphas: list[float], block: int | None) -> int:
    """The days of a block: ``block``, or else as many as the smoothing factors allow."""
    for alpha in alphas:
        if not 0.0 < alpha <= 1.0:
            raise ValueError(f"smoothing factor must be in (0, 1], got {alpha}")
    most = min([600 / -math.log(1.0 - alpha) for alpha in alphas if alpha < 1.0], default=DEFAULT_BLOCK)
    if block and block > most:
        raise ValueError("block too long for this smoothing factor; use a smaller block")
    return block or max(1, min(DEFAULT_BLOCK, int(most)))


def with_emas(df: DataFrame, specs: dict[str, tuple[Column, float]], keys: list[str],
              order: str = "bar_date", block: int | None = None) -> DataFrame:
    """Add one EMA column per entry of ``specs`` (name -> (value, alpha)).

    Every series is the rows of one ``keys`` group ordered by the dates in ``order``. All
    EMAs share the same windows, so together they cost one exchange on ``keys`` and one
    sort. Values must not be null.
    """
    days, given = _checked_block([alpha for _, alpha in specs.values()], block), BLOCK in df.columns
    if not given or days != DEFAULT_BLOCK:
        df = with_day_block(df, order, days)
    w = Window.partitionBy(*keys).orderBy(BLOCK, order)
    w_block = Window.partitionBy(*keys, BLOCK).orderBy(order)
    w_carry = Window.partitionBy(*keys).orderBy(BLOCK).rangeBetween(Window.unboundedPreceding, -1)
    tmp = {name: f"__ema_{i}" for i, name in enumerate(specs)}
    smoothed = [name for name, (_, alpha) in specs.items() if alpha < 1.0]

    out = df.withColumns({f"{tmp[name]}_x": value for name, (value, _) in specs.items()})
    out = out.withColumns({
        "__j": F.row_number().over(w_block).cast("double"),
        "__more": F.lead(F.lit(True), 1, False).over(w_block),
        **{f"{tmp[name]}_x1": F.first(f"{tmp[name]}_x").over(w) for name in smoothed}})

    def faded(name: str, n: Column) -> Column:
        return F.pow(F.lit(1.0 - specs[name][1]), n)

    j, local = F.col("__j"), {}
    for name in smoothed:
        z = F.col(f"{tmp[name]}_x") - F.col(f"{tmp[name]}_x1")
        total = F.sum(z / faded(name, j)).over(w_block.rowsBetween(Window.unboundedPreceding, 0))
        local[f"{tmp[name]}_local"] = F.lit(specs[name][1]) * faded(name, j) * total
    out = out.withColumns(local)
    ends = F.struct(j.alias("n"), *local)
    out = out.withColumn("__ends", F.collect_list(F.when(~F.col("__more"), ends)).over(w_carry))

    def carried(name: str) -> Column:
        return F.aggregate("__ends", F.lit(0.0), lambda c, e: c * faded(name, e["n"]) + e[f"{tmp[name]}_local"])

    results = {name: F.col(f"{tmp[name]}_x") for name in specs}
    for name in smoothed:
        results[name] = (F.col(f"{tmp[name]}_x1") + F.col(f"{tmp[name]}_local")
                         + F.when(F.size("__ends") > 0, faded(name, j) * carried(name)).otherwise(0.0))
    out = out.withColumns(results)
    return out.drop(*[c for c in out.columns if c.startswith("__ema_") or c in ("__j", "__more", "__ends")],
                    *([] if given else [BLOCK]))
