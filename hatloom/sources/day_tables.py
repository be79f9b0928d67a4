"""Parquet tables partitioned by ``day``, of which single days are replaced.

An update rewrites the partitions of the days it touches and leaves the files of all
other days alone. The new rows are written aside first, so no plan reads what it
overwrites, and a job that runs again after a failure replaces the same days again.
Touched days are held as a list (one value a day, never a row of data), so that reads
are pruned to their folders when they are planned.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hatloom.functions.scratch import materialize

ROWS_PER_TASK = 5_000_000  # of a written table, and so of a file at most


def days_of(rows: DataFrame) -> list[dt.date]:
    """The days that ``rows`` hold."""
    return [day for (day,) in rows.select("day").where("day is not null").distinct().collect()]


def write_days(rows: DataFrame, path: str, gathered: bool = False) -> list[dt.date]:
    """Replace the days that ``rows`` hold, and no others; returns these days.

    Rows are dealt out by ranges of days, so that small days share a task and a very large
    one is divided among several. If they lie like that already, say that they are
    ``gathered``. They are read more than once, so they should be stored.
    """
    sizes = dict(rows.groupBy("day").count().collect())
    days = [day for day in sizes if day is not None]
    if not gathered:
        tasks = max(1, min(len(days), rows.sparkSession.sparkContext.defaultParallelism), sum(sizes.values()) // ROWS_PER_TASK)
        rows = rows.repartitionByRange(tasks, "day", F.xxhash64(*[c for c in rows.columns if c != "day"]))
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").option("maxRecordsPerFile", ROWS_PER_TASK)
     .partitionBy("day").parquet(path))
    return days


def distinct_by_day(rows: DataFrame, key: str) -> DataFrame:
    """One row per day and ``key``, gathered for ``write_days``.

    Rows are dealt out by ranges of days, and within a day by ``key``, before copies are
    dropped, so the same shuffle serves the removal of copies and the write.
    """
    dealt = rows.withColumn("_part", F.xxhash64(key)).repartitionByRange("day", "_part")
    return dealt.dropDuplicates(["day", "_part", key]).drop("_part")


def replace_days(rows: DataFrame, days: list[dt.date], stored: DataFrame, path: str, gathered: bool = False) -> DataFrame:
    """Let ``rows`` be all that the table at ``path`` holds of ``days``.

    ``stored`` is the table as read before, which ``rows`` may be computed from; ``gathered``
    is as in ``write_days``. Of days left without rows, only an empty file remains. Returns
    the table as it is then, without listing its files again.
    """
    rows = materialize(rows)
    written = write_days(rows, path, gathered)
    emptied = days_of(stored.where(F.col("day").isin(sorted(set(days) - set(written)))))
    for day in emptied:
        rows.where("false").drop("day").write.mode("overwrite").parquet(f"{path.rstrip('/')}/day={day}")
    return stored.where(~F.col("day").isin(days)).unionByName(rows)
