"""Previous-row lookups in a per-key order that stay balanced under key skew.

A plain ``lag`` over ``Window.partitionBy(key)`` sends every row of a key to one
task. Here the order is cut into time buckets (hours by default): ``lag`` runs within
``(key, bucket)``, and the first row of each bucket takes the last row of the
nearest earlier bucket, which the first rows of all buckets of a key bring along.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hatloom.functions.scratch import materialize


def with_previous(
    df: DataFrame,
    keys: list[str],
    time_col: str,
    tie_cols: list[str],
    value_cols: list[str],
    prefix: str = "prev_",
    bucket_unit: str = "hour",
    bucket_col: str | None = None,
) -> DataFrame:
    """``df`` plus ``<prefix><value>`` columns from the previous row of the same keys
    in ``(time_col, *tie_cols)`` order (NULL on the first row of a key).

    Rows with a NULL time sort first within their key. Rows with a NULL key see only those
    of their own bucket. If ``df`` has the buckets as a column, name it in ``bucket_col``:
    rows that lie together by keys and bucket are then not shuffled for the first step.
    """
    data = df.withColumn("_b", F.col(bucket_col) if bucket_col else F.date_trunc(bucket_unit, F.col(time_col)))
    w = Window.partitionBy(*keys, "_b").orderBy(time_col, *tie_cols)
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    data = data.select(
        "*", (F.row_number().over(w) == 1).alias("_first"),
        *[F.lag(v).over(w).alias(f"_prev_{v}") for v in value_cols],
        *[F.last(v).over(whole).alias(f"_last_{v}") for v in value_cols],
    )
    # First rows meet those of the key's other buckets; all others stay with their bucket.
    across = Window.partitionBy(*keys, "_first", F.when(~F.col("_first"), F.col("_b"))).orderBy("_b")
    carried = F.col("_first")
    for k in keys:
        carried &= F.col(k).isNotNull()
    return data.select(
        *[F.col(c) for c in df.columns],
        *[F.when(carried, F.lag(f"_last_{v}").over(across)).when(~F.col("_first"), F.col(f"_prev_{v}")).alias(f"{prefix}{v}")
          for v in value_cols],
    )


def sequence_numbers(df: DataFrame, group_cols: list[str], order_cols: list[str], name: str = "seq") -> DataFrame:
    """``df`` plus ``name``: 1, 2, 3, ... within each group in ``order_cols`` order
    (ties broken by the order columns only, so give a unique last column).

    A ``row_number`` over ``partitionBy(group)`` would put a whole group (say, every
    invoice of a year) in one task. Instead the rows are sorted globally (a range
    shuffle, which splits a large group over many tasks), tagged with
    ``monotonically_increasing_id`` (consecutive within a task) and written to the
    checkpoint directory, so a recomputation after a lost executor cannot change
    the tags. A summary of one row per (group, task) gives each block its offset;
    a row's number is its position in its block plus the rows of its group in
    earlier blocks.
    """
    tagged = materialize(df.orderBy(*group_cols, *order_cols).withColumn("_id", F.monotonically_increasing_id()))
    tagged = tagged.withColumn("_task", F.shiftright("_id", 33))
    blocks = tagged.groupBy(*group_cols, "_task").agg(
        F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_n")
    )
    earlier = Window.partitionBy(*group_cols).orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.select(*group_cols, "_task", "_first", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    renamed = offsets.select(*[F.col(c).alias(f"_g_{c}") for c in group_cols], F.col("_task").alias("_g_task"),
                             "_first", "_before")
    cond = [F.col(c).eqNullSafe(F.col(f"_g_{c}")) for c in group_cols] + [F.col("_task") == F.col("_g_task")]
    out = tagged.join(renamed, cond)
    return out.select(*df.columns, (F.col("_id") - F.col("_first") + F.col("_before") + 1).alias(name))
