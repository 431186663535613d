"""Join strategies with explicit size checks and skew handling.

The big table in this domain is the line table; one object (a full export, say) may hold
a large share of all lines. Joins against it therefore never rely on size estimates:

* ``bounded_broadcast``: broadcast a side only after measuring that it holds at most
  ``limit`` bytes; callers fall back to a shuffle join beyond it.
* ``salted_join``: a shuffle join on a key where a bounded list of hot keys is spread
  over ``buckets`` salt values on the big side and replicated on the small side, so no
  single task receives a hot key's rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dropwise.session import settled

DEFAULT_BROADCAST_BYTES = 64 << 20
DEFAULT_SALT_BUCKETS = 32


def broadcast_byte_limit(spark: SparkSession) -> int:
    return int(spark.conf.get("dropwise.broadcastBytes", str(DEFAULT_BROADCAST_BYTES)))


def salt_buckets(spark: SparkSession) -> int:
    return int(spark.conf.get("dropwise.saltBuckets", str(DEFAULT_SALT_BUCKETS)))


def text_bytes(df: DataFrame) -> int:
    """The size of all rows written as JSON text."""
    return df.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0


def bounded_broadcast(df: DataFrame, limit: int | None = None, written: bool = False) -> DataFrame | None:
    """``broadcast(df)`` when the size of its rows is within the limit, else None.

    The side is written to the shared work folder first, so the join reuses the work of
    measuring it and no cache has to be released. ``written`` says that ``df`` is such a table.
    """
    spark = df.sparkSession
    limit = broadcast_byte_limit(spark) if limit is None else limit
    if limit <= 0:
        return None
    kept = df if written else settled(df, "join-side")
    return F.broadcast(kept) if text_bytes(kept) <= limit else None


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan that arrives in fewer partitions than the cluster has cores (a single
    large row group, say) with a round-robin repartition; a no-op for inputs that are
    already split finely, as large tables are."""
    target = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(target) if df.rdd.getNumPartitions() < target else df


def hot_keys(counts: DataFrame, key: str, rows_col: str, min_rows: int | None = None) -> DataFrame:
    """Keys holding more than max(min_rows, total / (2 * shuffle partitions)) rows.

    The share-based part bounds the list: at most 2 * partitions keys can qualify, so the
    result is safe to broadcast.
    """
    spark = counts.sparkSession
    try:
        parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    except ValueError:
        parts = spark.sparkContext.defaultParallelism
    total = counts.agg(F.sum(rows_col)).first()[0] or 0
    floor_rows = int(spark.conf.get("dropwise.hotKeyMinRows", "0")) if min_rows is None else min_rows
    threshold = max(floor_rows, total // (2 * parts), 1)
    return counts.filter(F.col(rows_col) > threshold).select(key)


def salted_join(big: DataFrame, small: DataFrame, key: str, hot: DataFrame, spread_col: str,
                buckets: int | None = None, how: str = "inner") -> DataFrame:
    """Join ``big`` and ``small`` on ``key``, salting the keys listed in ``hot``.

    Rows of a hot key on the big side get a salt from a hash of ``spread_col``; the small
    side's rows for that key are replicated once per salt value. Other keys use salt 0.
    """
    n = salt_buckets(big.sparkSession) if buckets is None else buckets
    flags = F.broadcast(hot.select(key).distinct().withColumn("_hot", F.lit(True)))
    b = (big.join(flags, key, "left")
         .withColumn("_salt", F.when(F.col("_hot"), F.pmod(F.xxhash64(spread_col), F.lit(n))).otherwise(F.lit(0)))
         .drop("_hot"))
    s = (small.join(flags, key, "left")
         .withColumn("_salt", F.explode(F.when(F.col("_hot"), F.sequence(F.lit(0), F.lit(n - 1)))
                                        .otherwise(F.array(F.lit(0)))))
         .withColumn("_salt", F.col("_salt").cast("bigint"))
         .drop("_hot"))
    b = b.withColumn("_salt", F.col("_salt").cast("bigint"))
    return b.join(s, [key, "_salt"], how).drop("_salt")
