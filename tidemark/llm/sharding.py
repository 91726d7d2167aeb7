"""Sharding by jump consistent hashing.

The shard of a row follows from its key and the number of shards alone; there
is no table of shards. When a shard is appended, the only rows that move are
those that go into it (Lamping and Veach, "A Fast, Minimal Memory, Consistent
Hash Algorithm", 2014).
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rows of a shard are numbered within this many hashed parts, so that no task
# ever sorts a whole shard.
PARTS_PER_SHARD = 256


def jump_hash(keys: np.ndarray, shards: int) -> np.ndarray:
    """The shard (0 to ``shards`` - 1) of each 64-bit key."""
    key = keys.astype(np.uint64)
    shard = np.full(len(key), -1, dtype=np.int64)
    jump = np.zeros(len(key), dtype=np.int64)
    moving = np.arange(len(key))
    with np.errstate(over="ignore"):
        while len(moving):
            shard[moving] = jump[moving]
            key[moving] = key[moving] * np.uint64(2862933555777941757) + np.uint64(1)
            scale = float(1 << 31) / ((key[moving] >> np.uint64(33)).astype(np.float64) + 1.0)
            jump[moving] = ((shard[moving] + 1) * scale).astype(np.int64)
            moving = moving[jump[moving] < shards]
    return shard


def shard_of(key: Column, shards: int) -> Column:
    """Column form of ``jump_hash`` over the hash of any key column."""
    @F.pandas_udf("int")
    def assign(hashed: pd.Series) -> pd.Series:
        return pd.Series(jump_hash(hashed.to_numpy(np.int64).view(np.uint64), shards).astype(np.int32))

    return assign(F.xxhash64(key))


def slot_part(rows: DataFrame) -> Column:
    """The part in which a row is numbered, by all its columns: rows with one key spread."""
    return F.pmod(F.xxhash64(*rows.columns, F.lit("slot")), F.lit(PARTS_PER_SHARD)).cast("int")


def assign_shards(rows: DataFrame, key: str, shards: int) -> DataFrame:
    """``rows`` with ``shard``, ``slot`` and ``grown_shard``.

    ``slot`` numbers the rows of a shard from 0 without gaps. ``grown_shard``
    is the shard if there were one more. A null key is a key like any other;
    rows with equal keys share a shard and get slots of their own. An empty
    table gives an empty result. ``rows`` must not have columns of these names.
    """
    placed = (rows
              .withColumn("shard", shard_of(F.col(key), shards))
              .withColumn("grown_shard", shard_of(F.col(key), shards + 1))
              .withColumn("_part", slot_part(rows)))
    before = Window.partitionBy("shard").orderBy("_part").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = (placed.groupBy("shard", "_part").agg(F.count(F.lit(1)).alias("_n"))
               .select("shard", "_part",
                       F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset")))
    within = Window.partitionBy("shard", "_part").orderBy(
        key, *[c for c in rows.columns if c != key])
    return (placed.withColumn("_row", F.row_number().over(within))
            .join(offsets, ["shard", "_part"])
            .withColumn("slot", F.col("_offset") + F.col("_row") - 1)
            .drop("_part", "_offset", "_row"))


def document_sizes(docs: DataFrame) -> DataFrame:
    """``doc_id``, stored ``size`` (UTF-8 bytes plus 16 of header) and CRC-32 of each text.

    A null text counts as no bytes.
    """
    text = F.coalesce("text", F.lit(""))
    return docs.select("doc_id", (F.octet_length(text) + 16).cast("long").alias("size"),
                       F.crc32(text).alias("text_crc32"))
