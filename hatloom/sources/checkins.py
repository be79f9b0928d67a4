"""Landed clock-device pages and the check-in table.

Pages land as JSON files (one device response per line) and are read with a
declared schema. The check-in table is partitioned by the day of the check-in; an
upsert rewrites only the days that incoming rows fall on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hatloom.functions.scratch import materialize
from hatloom.operators.attendance import merge_checkins
from hatloom.sources.day_tables import days_of, replace_days, write_days
from hatloom.sources.tables import SCHEMAS, read_or_empty

PAGES_SCHEMA = SCHEMAS["punch_pages"]
CHECKIN_SCHEMA = (
    "employee string, employee_name string, log_type string, time timestamp_ntz, "
    "device_id string, offshift boolean, skip_auto_attendance boolean, day date"
)
CHECKIN_COLUMNS = [
    "employee", "employee_name", "log_type", "time", "device_id", "offshift", "skip_auto_attendance",
]


def read_landed_pages(spark: SparkSession, path: str) -> DataFrame:
    """Device pages landed as JSON lines under ``path``."""
    return spark.read.schema(PAGES_SCHEMA).option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]").json(path)


def read_checkins(spark: SparkSession, table_path: str) -> DataFrame:
    return read_or_empty(spark, table_path, CHECKIN_SCHEMA)


def by_day(rows: DataFrame) -> DataFrame:
    """Check-in rows with the day they are stored under."""
    return rows.select(*CHECKIN_COLUMNS, F.to_date("time").alias("day"))


def write_checkins(rows: DataFrame, table_path: str) -> None:
    """Store the check-ins of all days that ``rows`` hold."""
    write_days(materialize(by_day(rows)), table_path)


def upsert_checkins(spark: SparkSession, table_path: str, incoming: DataFrame) -> DataFrame:
    """Merge ``incoming`` check-in rows into the table on
    ``(employee, log_type, date(time))``, rewriting only the touched days; returns the table."""
    incoming = materialize(by_day(incoming))
    days = days_of(incoming)
    stored = read_checkins(spark, table_path)
    existing = stored.where(F.col("day").isin(days))
    merged = merge_checkins(existing.select(*CHECKIN_COLUMNS), incoming.select(*CHECKIN_COLUMNS))
    return replace_days(by_day(merged), days, stored, table_path)
