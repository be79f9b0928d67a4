"""Attendance jobs over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hatloom.functions.scratch import scratch_path
from hatloom.operators import attendance, people
from hatloom.sources import checkins
from hatloom.sources.tables import Tables


def _punches(t: Tables) -> DataFrame:
    return attendance.distinct_punches(attendance.punch_ingest(t.punch_pages, t.employees))


def punch_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return attendance.punch_ingest(t.punch_pages, t.employees).select("employee", "emp_code", "punch_time", "page_id")


def daily_checkins(spark: SparkSession, tables_dir: str) -> DataFrame:
    return attendance.daily_checkins(_punches(Tables(spark, tables_dir))).select("employee", "day", "log_type", "time")


def overnight_checkins(spark: SparkSession, tables_dir: str) -> DataFrame:
    return attendance.overnight_checkins(_punches(Tables(spark, tables_dir))).select("employee", "log_type", "time")


def attendance_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    return attendance.attendance_hours(attendance.daily_checkins(_punches(Tables(spark, tables_dir))))


def checkin_upsert(spark: SparkSession, tables_dir: str, table_path: str | None = None) -> DataFrame:
    """Build a check-in table from the daily check-ins, then upsert the overnight
    check-ins into it, rewriting only the touched days; return the table."""
    t = Tables(spark, tables_dir)
    punches = _punches(t)
    table = table_path or scratch_path(spark, "checkins")
    existing = attendance.checkin_rows(attendance.daily_checkins(punches).drop("day"), t.employees)
    checkins.write_checkins(existing, table)
    incoming = attendance.checkin_rows(attendance.overnight_checkins(punches), t.employees)
    return checkins.upsert_checkins(spark, table, incoming).select(
        "employee", "employee_name", "log_type", "time", "offshift", "skip_auto_attendance"
    )


def punch_checkin_job(spark: SparkSession, pages_path: str, employees: DataFrame, table_path: str) -> DataFrame:
    """Landed device pages (JSON) to check-ins upserted into the table at
    ``table_path``; rerunning on the same pages changes nothing."""
    pages = checkins.read_landed_pages(spark, pages_path)
    punches = attendance.distinct_punches(attendance.punch_ingest(pages, employees))
    incoming = attendance.checkin_rows(attendance.overnight_checkins(punches), employees)
    return checkins.upsert_checkins(spark, table_path, incoming).select(*checkins.CHECKIN_COLUMNS)


def employee_departments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return people.employee_departments(Tables(spark, tables_dir).employees)


