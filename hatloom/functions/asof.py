"""As-of lookup: attach to each row the latest matching row of another table at or
before its time.

Spark has no public as-of join and a range join is quadratic, so the lookup is
split in two equi-partitioned passes that stay balanced when one key holds a large
share of the rows:

1. Within a time bucket (an hour by default): both sides are unioned and a running
   ``last(ignorenulls)`` over ``(key, bucket)`` ordered by time picks the latest
   right row at or before each left row. Only right rows in buckets that have left
   rows are shuffled, and a hot key is split into one task per bucket (an hour
   keeps even a key with a third of a very large ledger to task-sized groups).
2. Across buckets: the right side is pre-aggregated to one row per
   ``(key, bucket)`` (its latest row, a map-side partial aggregate), and the left
   side to its distinct ``(key, bucket)``; a running ``last`` over the key then
   gives the latest right row of any earlier bucket. Both inputs hold at most one
   row per key and bucket, so their size is bounded by keys times buckets.

The answer is the bucket-local match if any, else the earlier-bucket match. Before any
of this, right rows of keys that are not asked for, or later than their last request, are
dropped where they are read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hatloom.functions.scratch import materialize

BROADCAST_KEYS = 500_000  # keys with their last request that every executor may hold


def _askable(right: DataFrame, left: DataFrame, keys: list[str]) -> DataFrame:
    """Right rows that can answer a left row: of one of its keys, no later than its last time.

    The keys are sent to the scan if they are few enough to be; else both sides are shuffled.
    """
    last = materialize(left.where("_time is not null").groupBy(*keys).agg(F.max("_time").alias("_until")))
    last = last.select(*[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)], "_until")
    if last.count() <= BROADCAST_KEYS:
        last = F.broadcast(last)
    asked = F.col("_time") <= F.col("_until")
    for i, k in enumerate(keys):
        asked &= F.col(k) == F.col(f"_k{i}")
    return right.join(last, asked, "left_semi")


def _bucket(c: Column, unit: str) -> Column:
    return F.date_trunc(unit, c)


def asof_lookup(
    left: DataFrame,
    right: DataFrame,
    keys: list[str],
    left_time: str,
    right_time: str,
    value_cols: list[str],
    tie_cols: list[str] | None = None,
    prefix: str = "asof_",
    bucket_unit: str = "hour",
) -> DataFrame:
    """Every ``left`` row plus ``<prefix><value>`` columns of the latest ``right`` row
    with equal ``keys`` and ``right_time <= left_time``.

    Right rows are ordered by ``(right_time, *tie_cols)``. Left rows without a
    match, or with a NULL key or time, get NULL values. Left keys are matched
    exactly (NULL never equals NULL).
    """
    tie_cols = tie_cols or []
    order_fields = [F.col(right_time).alias("_t")] + [
        F.col(c).alias(f"_o{i}") for i, c in enumerate(tie_cols)
    ]
    right_rows = right.where(F.col(right_time).isNotNull())
    for k in keys:
        right_rows = right_rows.where(F.col(k).isNotNull())
    right_rows = right_rows.select(
        *[F.col(k) for k in keys],
        _bucket(F.col(right_time), bucket_unit).alias("_b"),
        F.col(right_time).alias("_time"),
        F.struct(*order_fields, *[F.col(v) for v in value_cols]).alias("_v"),
    )

    payload = F.struct(*[F.col(c) for c in left.columns])
    left_rows = left.select(
        *[F.col(k) for k in keys],
        _bucket(F.col(left_time), bucket_unit).alias("_b"),
        F.col(left_time).alias("_time"),
        payload.alias("_l"),
    )

    right_rows = _askable(right_rows, left_rows, keys)

    # Pass 1: latest right row within the same bucket, at or before the left time.
    wanted = left_rows.select(*keys, "_b").where(F.col("_b").isNotNull()).distinct()
    right_in_wanted = right_rows.join(wanted, keys + ["_b"], "left_semi")
    side_left, side_right = F.lit(1), F.lit(0)
    unioned = right_in_wanted.select(
        *keys, "_b", "_time", side_right.alias("_side"), "_v", F.lit(None).cast(
            left_rows.schema["_l"].dataType
        ).alias("_l")
    ).unionByName(
        left_rows.select(
            *keys, "_b", "_time", side_left.alias("_side"),
            F.lit(None).cast(right_rows.schema["_v"].dataType).alias("_v"), "_l",
        )
    )
    w_in = (
        Window.partitionBy(*keys, "_b")
        .orderBy(F.col("_time"), F.col("_side"), F.col("_v"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    in_bucket = (
        unioned.withColumn("_hit", F.last("_v", ignorenulls=True).over(w_in))
        .where(F.col("_side") == 1)
        .select(*keys, "_b", "_l", "_hit")
    )

    # Pass 2: latest right row of any earlier bucket of the same key.
    per_bucket = right_rows.groupBy(*keys, "_b").agg(F.max("_v").alias("_v"))
    prior_in = wanted.select(*keys, "_b", F.lit(0).alias("_side"),
                             F.lit(None).cast(per_bucket.schema["_v"].dataType).alias("_v"))
    prior_in = prior_in.unionByName(per_bucket.select(*keys, "_b", F.lit(1).alias("_side"), "_v"))
    w_prior = (
        Window.partitionBy(*keys)
        .orderBy(F.col("_b"), F.col("_side"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    prior = (
        prior_in.withColumn("_prior", F.last("_v", ignorenulls=True).over(w_prior))
        .where(F.col("_side") == 0)
        .select(*keys, "_b", "_prior")
    )

    joined = in_bucket.join(prior, keys + ["_b"], "left")
    best = F.coalesce(F.col("_hit"), F.col("_prior"))
    return joined.select(
        "_l.*", *[best.getField(v).alias(f"{prefix}{v}") for v in value_cols]
    )
