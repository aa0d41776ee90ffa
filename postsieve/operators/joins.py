"""Skew-aware joins between a large DataFrame and a key frequency table, such as a vocabulary."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    md5,
    octet_length,
    pmod,
    sequence,
)

BROADCAST_THRESHOLD_BYTES = 64 * 2**20
ROW_OVERHEAD_BYTES = 64
# Limit each salted join key to about 1 / KEY_SHARES of all rows, or LEAST_SHARE_ROWS if larger.
KEY_SHARES, LEAST_SHARE_ROWS = 10_000, 32


def join_counted_keys(
    df: DataFrame,
    key_counts: DataFrame,
    on: str,
    spread_by: Column,
    *,
    broadcast_bytes: int = BROADCAST_THRESHOLD_BYTES,
) -> DataFrame:
    """Inner join ``df`` to ``key_counts``, a materialized table of unique strings and counts ``n``.

    Broadcast ``key_counts`` if it fits in ``broadcast_bytes``; otherwise use :func:`join_salted`.
    """
    size_bytes = (
        key_counts.agg(F.sum(octet_length(on) + ROW_OVERHEAD_BYTES)).first()[0] or 0
    )
    if size_bytes <= broadcast_bytes:
        return df.join(broadcast(key_counts), on)
    return join_salted(df, key_counts, on, spread_by)


def join_salted(
    df: DataFrame, key_counts: DataFrame, on: str, spread_by: Column, how: str = "inner"
) -> DataFrame:
    """Inner or left join ``df`` to ``key_counts``, a materialized table of unique keys and counts.

    Both sides are shuffled. Hot keys are identified by their count ``n`` and salted with
    ``spread_by`` to distribute their rows across several tasks.
    """
    total = key_counts.agg(F.sum("n")).first()[0] or 0
    n_salts = ceil(col("n") / max(total / KEY_SHARES, LEAST_SHARE_ROWS))
    # Safe to broadcast: there are fewer than KEY_SHARES hot keys, each hashed to a fixed size.
    digest = md5(col(on).cast("string"))
    hot_keys = key_counts.select(
        digest.alias("_digest"), n_salts.alias("_parts")
    ).filter("_parts > 1")
    salted_df = df.join(
        broadcast(hot_keys), digest == col("_digest"), "left"
    ).withColumn("_salt", pmod(spread_by, coalesce("_parts", lit(1))))
    salted_keys = key_counts.withColumn("_salt", explode(sequence(lit(0), n_salts - 1)))
    return (
        salted_df.drop("_digest", "_parts")
        .join(salted_keys, [on, "_salt"], how)
        .drop("_salt")
    )
