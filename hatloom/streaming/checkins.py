"""Keep the check-in table current while clock-device pages arrive as a stream.

A late punch can change the check-ins of its own day and of the days ``lag``
before and after it (night shifts close two days later), and can remove a row as
well as add one. Each micro-batch therefore:

1. turns its pages into punches and merges them into the stored punches of their
   days, where every punch is kept once, so a replayed batch adds nothing;
2. collects the affected (employee, day) pairs: every punch's day and the days
   ``lag`` before and after;
3. recomputes the check-ins of those pairs from the stored punches of the days
   they depend on, and replaces exactly those employee-days in the check-in table.

Both tables are partitioned by day, and only the days that a batch touches are
rewritten. The stream's checkpoint records which landed files were processed, so a
restart neither loses nor repeats pages; the final table equals the batch job over
all pages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hatloom.functions.scratch import materialize
from hatloom.operators import attendance
from hatloom.sources.checkins import by_day, read_checkins
from hatloom.sources.day_tables import days_of, replace_days
from hatloom.sources.tables import SCHEMAS, read_or_empty

PUNCH_SCHEMA = "employee string, punch_time timestamp_ntz, device_sn string, day date"


def _spread(days: DataFrame, lag: int) -> DataFrame:
    return days.select("employee", F.explode(F.array(
        F.date_sub("day", lag), F.col("day"), F.date_add("day", lag)
    )).alias("day")).distinct()


def replace_employee_days(spark: SparkSession, table_path: str, keys: DataFrame, rows: DataFrame) -> None:
    """Replace every check-in row of the ``(employee, day)`` pairs in ``keys`` by ``rows``."""
    days, stored = days_of(keys), read_checkins(spark, table_path)
    kept = stored.where(F.col("day").isin(days)).join(keys, ["employee", "day"], "left_anti")
    replace_days(kept.unionByName(by_day(rows)), days, stored, table_path)


def process_pages(
    spark: SparkSession,
    pages: DataFrame,
    employees: DataFrame,
    store_path: str,
    table_path: str,
    night_lag_days: int = 2,
) -> None:
    """One micro-batch: store its punches, then recompute the affected employee-days."""
    fresh = materialize(attendance.punch_ingest(pages, employees).select(
        "employee", "punch_time", "device_sn", F.to_date("punch_time").alias("day")))
    days, stored = days_of(fresh), read_or_empty(spark, store_path, PUNCH_SCHEMA)
    punches = replace_days(stored.where(F.col("day").isin(days)).unionByName(fresh).distinct(), days, stored, store_path)

    affected = materialize(_spread(fresh.select("employee", "day").distinct(), night_lag_days))
    needed = _spread(affected, night_lag_days)
    inputs = punches.where(F.col("day").isin(days_of(needed))).join(needed, ["employee", "day"], "left_semi")
    recomputed = attendance.overnight_checkins(attendance.distinct_punches(inputs), night_lag_days)
    rows = attendance.checkin_rows(recomputed, employees).withColumn("day", F.to_date("time")).join(
        affected, ["employee", "day"], "left_semi"
    )
    replace_employee_days(spark, table_path, affected, rows)


def start_checkin_stream(
    spark: SparkSession,
    landing_dir: str,
    employees: DataFrame,
    table_path: str,
    store_path: str,
    checkpoint_location: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    night_lag_days: int = 2,
    max_bytes_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start the stream of landed device pages (Parquet) into the check-in table.

    Every batch rewrites the days it touches, however few its rows. A limit in bytes lets a
    batch take many small files at once; one in files does not. Give one of them.
    """
    reader = spark.readStream.schema(SCHEMAS["punch_pages"]).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_trigger)
    pages = reader.parquet(landing_dir)

    def handle(batch: DataFrame, batch_id: int) -> None:
        process_pages(spark, batch, employees, store_path, table_path, night_lag_days)

    writer = pages.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint_location)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
