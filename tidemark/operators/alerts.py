"""Signal alerts, the alert outbox and the run digest.

An alert key is ``(symbol, bar_date, side)``. The outbox holds one row per
send attempt; a key counts as delivered once any attempt has ``delivered``
true, while false and unknown (null) outcomes leave it pending.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.text import normalize_symbol
from tidemark.operators.strategy import BACKTEST_SQL

ALERT_KEY = ["symbol", "bar_date", "side"]

ALERT_COLUMNS = ["symbol", "bar_date", "side", "price", "message"]

ALERTS_SCHEMA = "symbol string, bar_date date, side string, price double, message string"

# Message texts: the two headings, and the opening line of the run digest.
BUY_HEADING = "📈 BUY Signal"
SELL_HEADING = "📉 SELL Signal"
DIGEST_HEADING = "✅ Algo run complete."


def _two_decimals(c) -> F.Column:
    return F.when(c.isNull() | F.isnan(c), F.lit("nan")).otherwise(
        F.format_string("%.2f", F.round(c, 2)))


def signal_alerts(table: DataFrame) -> DataFrame:
    """One message per buy or sell bar of a backtest or ledger.

    With a ``pnl`` column (a ledger), sell messages add a P&L line.
    """
    side = F.when(F.col("buy_signal"), F.lit("BUY")).otherwise(F.lit("SELL"))
    price = F.when(F.col("buy_signal"), F.col("buy_price")).otherwise(F.col("sell_price"))
    sig = table.filter(F.col("buy_signal") | F.col("sell_signal")).withColumns({
        "side": side, "price": price})
    lines = [
        F.when(F.col("side") == "BUY", F.lit(BUY_HEADING)).otherwise(F.lit(SELL_HEADING)),
        F.concat(F.lit("Ticker: "), F.col("symbol")),
        F.concat(F.lit("Date: "), F.date_format("bar_date", "yyyy-MM-dd"), F.lit(" 00:00:00")),
        F.concat(F.lit("Price: "), F.coalesce(F.col("price").cast("string"), F.lit("nan"))),
    ]
    message = F.concat_ws("\n", *lines)
    if "pnl" in table.columns:
        message = F.when(F.col("side") == "SELL",
                         F.concat(message, F.lit("\nP&L: "), _two_decimals(F.col("pnl"))))\
            .otherwise(message)
    return sig.select(*ALERT_KEY, "price", message.alias("message"))


def delivered_keys(outbox: DataFrame) -> DataFrame:
    return outbox.filter(F.col("delivered") == F.lit(True)).select(*ALERT_KEY).distinct()


def pending_alerts(alerts: DataFrame, outbox: DataFrame) -> DataFrame:
    """Alerts whose key has no delivered attempt in the outbox."""
    return alerts.join(delivered_keys(outbox), ALERT_KEY, "left_anti").select(*ALERT_COLUMNS)


def _latest(c: str = "a"):
    return F.max(F.struct("attempted_at", "alert_id", "delivered", "error", "price",
                          "message")).alias(c)


def alert_delivery_status(outbox: DataFrame) -> DataFrame:
    """Per key: attempts, whether any succeeded, first and last attempt and last outcome."""
    agg = outbox.groupBy(*ALERT_KEY).agg(
        F.count("*").alias("attempts"),
        F.coalesce(F.bool_or(F.col("delivered") == F.lit(True)), F.lit(False)).alias("delivered"),
        F.min("attempted_at").alias("first_attempt_at"),
        F.max("attempted_at").alias("last_attempt_at"),
        _latest(),
    )
    outcome = (F.when(F.col("a.delivered").isNull(), F.lit("unknown"))
               .when(F.col("a.delivered"), F.lit("delivered")).otherwise(F.lit("failed")))
    return agg.select(*ALERT_KEY, "attempts", "delivered", "first_attempt_at",
                      "last_attempt_at", outcome.alias("last_outcome"),
                      F.col("a.error").alias("last_error"))


def alert_retry_queue(outbox: DataFrame) -> DataFrame:
    """Keys never delivered, with the latest attempt's price and message."""
    agg = outbox.groupBy(*ALERT_KEY).agg(
        F.count("*").alias("attempts"),
        F.count_if(F.col("delivered").isNull()).alias("unknown_attempts"),
        F.max("attempted_at").alias("last_attempt_at"),
        F.coalesce(F.bool_or(F.col("delivered") == F.lit(True)), F.lit(False)).alias("ok"),
        _latest(),
    )
    return agg.filter(~F.col("ok")).select(
        *ALERT_KEY, "attempts", "unknown_attempts", "last_attempt_at",
        F.col("a.price").alias("price"), F.col("a.message").alias("message"))


def alert_signal_reconcile(alerts: DataFrame, outbox: DataFrame) -> DataFrame:
    """Signals never attempted or never delivered, and outbox keys no longer signalled."""
    sig = alerts.select(*ALERT_KEY).distinct().withColumn("is_signal", F.lit(True))
    box = outbox.groupBy(*ALERT_KEY).agg(
        F.count("*").alias("attempts"),
        F.coalesce(F.bool_or(F.col("delivered") == F.lit(True)), F.lit(False)).alias("delivered"))
    joined = sig.join(box, ALERT_KEY, "full")
    is_signal = F.coalesce(F.col("is_signal"), F.lit(False))
    state = (F.when(~is_signal, F.lit("stale"))
             .when(F.col("attempts").isNull(), F.lit("never_attempted"))
             .when(~F.col("delivered"), F.lit("undelivered")))
    return joined.select(
        *ALERT_KEY, state.alias("state"),
        F.coalesce(F.col("attempts"), F.lit(0)).cast("long").alias("attempts"),
        F.coalesce(F.col("delivered"), F.lit(False)).alias("delivered"),
    ).filter(F.col("state").isNotNull())


def run_alert_summary(requests: DataFrame, outbox: DataFrame) -> DataFrame:
    """Per run: symbols requested and how its alert attempts fared."""
    req = requests.groupBy("run_id").agg(
        F.countDistinct(normalize_symbol("symbol")).alias("requested_symbols"),
        F.min("requested_at").alias("requested_at"),
    )
    per_key = outbox.groupBy("run_id", *ALERT_KEY).agg(
        F.count("*").alias("n"),
        F.coalesce(F.bool_or(F.col("delivered") == F.lit(True)), F.lit(False)).alias("ok"),
        F.count_if(F.col("delivered") == F.lit(False)).alias("failed"),
        F.count_if(F.col("delivered").isNull()).alias("unknown"),
    )
    box = per_key.groupBy("run_id").agg(
        F.sum("n").alias("attempts"),
        F.count("*").alias("alert_keys"),
        F.count_if("ok").alias("delivered_keys"),
        F.sum("failed").alias("failed_attempts"),
        F.sum("unknown").alias("unknown_attempts"),
    )
    out = req.join(box, "run_id", "full")
    zero = F.lit(0)
    return out.select(
        "run_id",
        F.coalesce("requested_symbols", zero).cast("long").alias("requested_symbols"),
        "requested_at",
        *[F.coalesce(c, zero).cast("long").alias(c) for c in
          ("attempts", "alert_keys", "delivered_keys", "failed_attempts", "unknown_attempts")],
    )


def run_digest(evaluation: DataFrame) -> DataFrame:
    """One closing message: the heading, then one accuracy line per scored symbol.

    The message is one row by definition; lines are built per symbol and only
    the short text lines are gathered for the final sort and join.
    """
    lines = evaluation.filter(F.col("status") == "scored").select(
        F.struct("symbol", F.concat(F.col("symbol"), F.lit(": ML acc "),
                                    _two_decimals(F.col("accuracy")), F.lit("\n")).alias("line"))
        .alias("l"))
    gathered = lines.agg(F.array_sort(F.collect_list("l")).alias("ls"))
    body = F.array_join(F.transform(F.col("ls"), lambda x: x["line"]), "")
    return gathered.select(F.concat(F.lit(DIGEST_HEADING + "\n"),
                                    F.coalesce(body, F.lit(""))).alias("message"))


# Reference SQL for delivery status, over a view named alert_outbox.
ALERT_DELIVERY_STATUS_SQL = """
SELECT symbol, bar_date, side, count(*)::BIGINT AS attempts,
       coalesce(bool_or(delivered), false) AS delivered,
       min(attempted_at) AS first_attempt_at, max(attempted_at) AS last_attempt_at,
       CASE WHEN arg_max_null(delivered, (attempted_at, alert_id)) IS NULL THEN 'unknown'
            WHEN arg_max_null(delivered, (attempted_at, alert_id)) THEN 'delivered'
            ELSE 'failed' END AS last_outcome,
       arg_max_null(error, (attempted_at, alert_id)) AS last_error
FROM alert_outbox GROUP BY symbol, bar_date, side
"""

# Reference SQL for the retry queue, over a view named alert_outbox.
ALERT_RETRY_QUEUE_SQL = """
SELECT symbol, bar_date, side, count(*)::BIGINT AS attempts,
       count(*) FILTER (WHERE delivered IS NULL)::BIGINT AS unknown_attempts,
       max(attempted_at) AS last_attempt_at,
       arg_max_null(price, (attempted_at, alert_id)) AS price,
       arg_max_null(message, (attempted_at, alert_id)) AS message
FROM alert_outbox GROUP BY symbol, bar_date, side
HAVING NOT coalesce(bool_or(delivered), false)
"""

# Reference SQL for the per-run alert summary, over views run_requests and alert_outbox.
RUN_ALERT_SUMMARY_SQL = r"""
WITH r AS (
  SELECT run_id, count(DISTINCT upper(regexp_replace(symbol, '^\s+|\s+$', '', 'g'))) AS n,
         min(requested_at) AS requested_at
  FROM run_requests GROUP BY run_id
), k AS (
  SELECT run_id, symbol, bar_date, side, count(*) AS n,
         coalesce(bool_or(delivered), false) AS ok,
         count(*) FILTER (WHERE delivered = false) AS failed,
         count(*) FILTER (WHERE delivered IS NULL) AS unknown
  FROM alert_outbox GROUP BY ALL
), b AS (
  SELECT run_id, sum(n) AS attempts, count(*) AS alert_keys,
         count(*) FILTER (WHERE ok) AS delivered_keys,
         sum(failed) AS failed_attempts, sum(unknown) AS unknown_attempts
  FROM k GROUP BY run_id
)
SELECT coalesce(r.run_id, b.run_id) AS run_id, coalesce(r.n, 0)::BIGINT AS requested_symbols,
       r.requested_at, coalesce(b.attempts, 0)::BIGINT AS attempts,
       coalesce(b.alert_keys, 0)::BIGINT AS alert_keys,
       coalesce(b.delivered_keys, 0)::BIGINT AS delivered_keys,
       coalesce(b.failed_attempts, 0)::BIGINT AS failed_attempts,
       coalesce(b.unknown_attempts, 0)::BIGINT AS unknown_attempts
FROM r FULL JOIN b ON r.run_id = b.run_id
"""


# Reference SQL for the outbox reconciliation with the standard rule's signals,
# over clean bars and a view named alert_outbox.
ALERT_SIGNAL_RECONCILE_SQL = f"""
WITH sig AS (
  SELECT DISTINCT symbol, bar_date, CASE WHEN buy_signal THEN 'BUY' ELSE 'SELL' END AS side
  FROM ({BACKTEST_SQL}) WHERE buy_signal OR sell_signal
), box AS (
  SELECT symbol, bar_date, side, count(*) AS attempts,
         coalesce(bool_or(delivered IS TRUE), false) AS delivered
  FROM alert_outbox GROUP BY symbol, bar_date, side
), j AS (
  SELECT coalesce(sig.symbol, box.symbol) AS symbol,
         coalesce(sig.bar_date, box.bar_date) AS bar_date,
         coalesce(sig.side, box.side) AS side,
         sig.symbol IS NOT NULL AS is_signal, box.attempts, box.delivered
  FROM sig FULL OUTER JOIN box
    ON sig.symbol = box.symbol AND sig.bar_date = box.bar_date AND sig.side = box.side
)
SELECT symbol, bar_date, side,
       CASE WHEN NOT is_signal THEN 'stale' WHEN attempts IS NULL THEN 'never_attempted'
            ELSE 'undelivered' END AS state,
       coalesce(attempts, 0) AS attempts, coalesce(delivered, false) AS delivered
FROM j WHERE NOT is_signal OR attempts IS NULL OR NOT delivered
"""
