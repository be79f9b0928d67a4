"""Current stock on hand per item and warehouse, kept up to date from a stream of
stock ledger rows.

The ledger arrives roughly in creation order as Parquet files. Rows may come late by
any time and more than once; copies are identical, so they share the day they were
created on. Each micro-batch merges its rows into the stored entries of their days,
where every name is kept once, and sums up these days again per item and warehouse. The
balances are then the totals of all daily sums. Nothing depends on how often a batch
runs, so a restart or a replay neither loses nor double counts rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hatloom.functions.scratch import materialize
from hatloom.sources.day_tables import days_of, distinct_by_day, replace_days
from hatloom.sources.tables import SCHEMAS, read_or_empty

ENTRY_SCHEMA = (
    "name string, item_code string, warehouse string, posting_ts timestamp_ntz, actual_qty decimal(18,6), "
    "stock_value_difference decimal(24,6), is_cancelled boolean, day date"
)
SUM_SCHEMA = (
    "item_code string, warehouse string, qty decimal(38,6), value decimal(38,6), rows bigint, "
    "last_posting_ts timestamp_ntz, day date"
)

UNDATED = "1970-01-01"  # day of rows without a creation time


def _amount(total: Column, name: str) -> Column:
    return F.coalesce(total, F.lit(0)).cast("decimal(38,6)").alias(name)


def daily_sums(entries: DataFrame) -> DataFrame:
    """Quantity and value that the entries of each day move, without cancelled ones."""
    live = ~F.col("is_cancelled")
    return entries.groupBy("item_code", "warehouse", "day").agg(
        _amount(F.sum(F.when(live, F.col("actual_qty"))), "qty"),
        _amount(F.sum(F.when(live, F.col("stock_value_difference"))), "value"),
        F.count(F.when(live, F.lit(1))).alias("rows"),
        F.max(F.when(live, F.col("posting_ts"))).alias("last_posting_ts"),
    ).select("item_code", "warehouse", "qty", "value", "rows", "last_posting_ts", "day")


def process_entries(spark: SparkSession, rows: DataFrame, batch_id: int, table_path: str) -> None:
    """One micro-batch of ledger rows, into the tables under ``table_path``.

    The balances are written beside those of the batch before, which stay readable until
    the next batch: two folders take turns.
    """
    fresh = materialize(rows.select(
        "name", "item_code", "warehouse", "posting_ts", "actual_qty", "stock_value_difference", "is_cancelled",
        F.coalesce(F.to_date("creation"), F.lit(UNDATED).cast("date")).alias("day")))
    entries, sums, days = f"{table_path}/entries", f"{table_path}/daily", days_of(fresh)
    touched = F.col("day").isin(days)
    stored = read_or_empty(spark, entries, ENTRY_SCHEMA)
    once = distinct_by_day(stored.where(touched).unionByName(fresh), "name")
    merged = replace_days(once, days, stored, entries, gathered=True)
    totals = replace_days(daily_sums(merged.where(touched)), days, read_or_empty(spark, sums, SUM_SCHEMA), sums)
    balances = totals.groupBy("item_code", "warehouse").agg(
        _amount(F.sum("qty"), "qty"), _amount(F.sum("value"), "value"), F.sum("rows").alias("rows"),
        F.max("last_posting_ts").alias("last_posting_ts"))
    balances.withColumn("batch", F.lit(batch_id)).write.mode("overwrite").parquet(f"{table_path}/balances/turn={batch_id % 2}")


def read_balances(spark: SparkSession, table_path: str) -> DataFrame:
    """The balances as of the last finished batch."""
    stored = spark.read.parquet(f"{table_path}/balances")
    last = stored.agg(F.max("batch")).first()[0]
    return stored.where(F.col("batch") == last).drop("batch", "turn")


def start_stock_balance_stream(
    spark: SparkSession,
    source_dir: str,
    table_path: str,
    checkpoint_location: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the stream from ledger files under ``source_dir`` into ``table_path``.

    With ``available_now`` the query processes what has landed and stops; otherwise
    it keeps running on a processing-time trigger.
    """
    reader = spark.readStream.schema(SCHEMAS["stock_ledger"]).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    rows = reader.parquet(source_dir)

    def handle(batch: DataFrame, batch_id: int) -> None:
        process_entries(spark, batch, batch_id, table_path)

    writer = rows.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint_location)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
