"""Attendance from clock-device pages: punches, daily and overnight check-ins.

Every step partitions by employee and day, so a group is one person's punches of
one day; punches are ranked with windows and picked with conditional aggregates
rather than collected into lists.

Overnight rule (``night_lag_days`` = 2 reproduces the device job; 1 is the
natural reading). For employee and day D take day punches t1..tn (05:30:00 to
21:00:00) and night punches p1..pm of day D - lag (21:30:00 to 23:59:59), both in
time order, and k = min(m, ceil(n / 2)):

- k = 0: IN t1, and OUT tn if n > 1;
- k > 0 and n <= 2k: IN pk (on its own date), OUT t(2k-1);
- k > 0 and n > 2k: IN pk, IN t2, OUT tn.

A night IN replaces the day IN of its own date.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DAY_WINDOW = ("05:30:00", "21:00:00")
NIGHT_WINDOW = ("21:30:00", "23:59:59")
PUNCH_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"


def _strip(c: Column) -> Column:
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def parse_punch_time(c: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text to timestamp_ntz; NULL when unreadable."""
    return F.when(c.rlike(PUNCH_PATTERN), c.try_cast("timestamp_ntz"))


def device_codes(employees: DataFrame) -> DataFrame:
    """Active employees by device code; the lowest name wins a shared code."""
    return (
        employees.where((F.col("status") == "Active") & F.col("attendance_device_id").isNotNull())
        .groupBy(F.col("attendance_device_id").alias("emp_code"))
        .agg(F.min("name").alias("employee"))
    )


def punch_ingest(pages: DataFrame, employees: DataFrame) -> DataFrame:
    """One row per punch of the landed device pages, mapped to an active employee.

    Pages fetched twice (identical rows) count once; punches repeated inside a
    page stay. Codes are trimmed; blank or unknown codes and unreadable times are
    dropped. Columns: ``employee, emp_code, punch_time, page_id, device_sn``.
    """
    elements = pages.dropDuplicates(["page_id"]).select(
        "page_id", "device_sn", F.explode("data").alias("_p")
    )
    punches = elements.select(
        "page_id", "device_sn",
        _strip(F.col("_p.emp_code")).alias("emp_code"),
        parse_punch_time(F.col("_p.punch_time")).alias("punch_time"),
    ).where((F.col("emp_code") != "") & F.col("punch_time").isNotNull())
    return punches.join(device_codes(employees), "emp_code").select(
        "employee", "emp_code", "punch_time", "page_id", "device_sn"
    )


def distinct_punches(punches: DataFrame) -> DataFrame:
    """One row per ``(employee, time)`` with the lowest device that reported it."""
    return punches.groupBy("employee", F.col("punch_time").alias("time")).agg(
        F.min("device_sn").alias("device_id")
    )


def _time_of_day(c: str) -> Column:
    return F.date_format(F.col(c), "HH:mm:ss")


def _in_window(c: str, window: tuple[str, str]) -> Column:
    return _time_of_day(c).between(window[0], window[1])


def daily_checkins(punches: DataFrame) -> DataFrame:
    """Per employee and day, the first day-window punch as IN and, if there are
    several, the last as OUT. ``punches`` as from ``distinct_punches``.
    Columns: ``employee, day, log_type, time, device_id``.
    """
    day = punches.where(_in_window("time", DAY_WINDOW)).withColumn("day", F.to_date("time"))
    agg = day.groupBy("employee", "day").agg(
        F.min(F.struct("time", "device_id")).alias("_first"),
        F.max(F.struct("time", "device_id")).alias("_last"),
        F.count(F.lit(1)).alias("_n"),
    )
    rows = F.array(
        F.struct(F.lit("IN").alias("log_type"), F.col("_first").alias("_p")),
        F.struct(F.lit("OUT").alias("log_type"), F.when(F.col("_n") > 1, F.col("_last")).alias("_p")),
    )
    return (
        agg.select("employee", "day", F.inline(rows))
        .where(F.col("_p").isNotNull())
        .select("employee", "day", "log_type", F.col("_p.time").alias("time"), F.col("_p.device_id").alias("device_id"))
    )


def overnight_checkins(punches: DataFrame, night_lag_days: int = 2) -> DataFrame:
    """Daily check-ins plus night shifts closed by a later day punch (module rule).

    One row per ``(employee, log_type, date(time))``. ``punches`` as from
    ``distinct_punches``. Columns: ``employee, log_type, time, device_id``.

    Day punches of day D and night punches of day D - lag share the group
    ``(employee, D)``. One ranking window over the group (day punches first, then
    night punches, each in time order) gives t1..tn and p1..pm, and the picks are
    conditional aggregates over the same partitioning, so the group needs one
    shuffle; a second one picks the row per ``(employee, log_type, date)``.
    """
    day = punches.where(_in_window("time", DAY_WINDOW)).select(
        "employee", F.to_date("time").alias("d"), F.lit(0).alias("kind"), "time", "device_id"
    )
    night = punches.where(_in_window("time", NIGHT_WINDOW)).select(
        "employee", F.date_add(F.to_date("time"), night_lag_days).alias("d"), F.lit(1).alias("kind"),
        "time", "device_id",
    )
    group = Window.partitionBy("employee", "d")
    ranked = day.unionByName(night).select(
        "*",
        F.row_number().over(group.orderBy("kind", "time")).alias("rn"),
        F.sum(1 - F.col("kind")).over(group).alias("n"),
        F.sum("kind").over(group).alias("m"),
    ).where(F.col("n") > 0)
    ranked = ranked.withColumn("k", F.least(F.col("m"), F.ceil(F.col("n") / 2)))

    is_day = F.col("kind") == 0

    def pick(cond: Column) -> Column:
        return F.max(F.when(cond, F.struct("time", "device_id")))

    cases = ranked.groupBy("employee", "d").agg(
        F.max("n").alias("n"),
        F.max("k").alias("k"),
        pick(is_day & (F.col("rn") == 1)).alias("t1"),
        pick(is_day & (F.col("rn") == 2)).alias("t2"),
        pick(is_day & (F.col("rn") == 2 * F.col("k") - 1)).alias("t_close"),
        pick(is_day & (F.col("rn") == F.col("n"))).alias("tn"),
        pick(~is_day & (F.col("rn") - F.col("n") == F.col("k"))).alias("pk"),
    )

    k0 = F.col("k") == 0
    short = (F.col("k") > 0) & (F.col("n") <= 2 * F.col("k"))
    long_ = (F.col("k") > 0) & (F.col("n") > 2 * F.col("k"))
    rows = F.array(
        F.struct(F.lit("IN").alias("log_type"), F.lit(1).alias("_night"),
                 F.when(~k0, F.col("pk")).alias("_p")),
        F.struct(F.lit("IN").alias("log_type"), F.lit(0).alias("_night"),
                 F.when(k0, F.col("t1")).when(long_, F.col("t2")).alias("_p")),
        F.struct(F.lit("OUT").alias("log_type"), F.lit(0).alias("_night"),
                 F.when(k0 & (F.col("n") > 1), F.col("tn")).when(short, F.col("t_close"))
                 .when(long_, F.col("tn")).alias("_p")),
    )
    out = cases.select("employee", F.inline(rows)).where(F.col("_p").isNotNull()).select(
        "employee", "log_type", "_night", F.col("_p.time").alias("time"), F.col("_p.device_id").alias("device_id")
    )
    w_key = Window.partitionBy("employee", "log_type", F.to_date("time")).orderBy(
        F.col("_night").desc(), F.col("time").desc()
    )
    return out.withColumn("_r", F.row_number().over(w_key)).where(F.col("_r") == 1).select(
        "employee", "log_type", "time", "device_id"
    )


def checkin_rows(checkins: DataFrame, employees: DataFrame) -> DataFrame:
    """Check-in table rows: names from employees, offshift false, auto attendance skipped."""
    names = employees.select(F.col("name").alias("employee"), "employee_name")
    return checkins.join(names, "employee", "left").select(
        "employee", "employee_name", "log_type", "time", "device_id",
        F.lit(False).alias("offshift"), F.lit(True).alias("skip_auto_attendance"),
    )


def merge_checkins(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert on ``(employee, log_type, date(time))``: existing rows without an
    incoming row stay as they are; otherwise the incoming row wins (the latest
    time if several). Both sides have the check-in table columns."""
    key = ["employee", "log_type", "_day"]
    inc = incoming.withColumn("_day", F.to_date("time"))
    w = Window.partitionBy(*key).orderBy(F.col("time").desc())
    winners = inc.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).drop("_r")
    kept = existing.withColumn("_day", F.to_date("time")).join(winners.select(*key), key, "left_anti")
    return kept.unionByName(winners.select(*kept.columns)).drop("_day")


def attendance_hours(checkins: DataFrame) -> DataFrame:
    """Worked hours per employee and day from its IN and OUT check-ins, rounded
    half-up to 2 places; NULL when the day has no OUT.
    ``checkins``: ``employee, day, log_type, time``. Columns: ``employee, day, hours``.
    """
    per_day = checkins.groupBy("employee", "day").agg(
        F.min(F.when(F.col("log_type") == "IN", F.col("time"))).alias("_in"),
        F.max(F.when(F.col("log_type") == "OUT", F.col("time"))).alias("_out"),
    ).where(F.col("_in").isNotNull())
    seconds = F.timestamp_diff("SECOND", F.col("_in"), F.col("_out")).cast("decimal(20,0)")
    return per_day.select(
        "employee", "day", F.round(seconds / F.lit(3600), 2).cast("decimal(10,2)").alias("hours")
    )
