"""Stock jobs over a folder of tables."""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from hatloom.functions.scratch import scratch_path
from hatloom.operators import hierarchy, stock
from hatloom.plans.common import BOOKS_DAY, FIRST_DAY, LAST_DAY
from hatloom.sources.tables import Tables


def stock_ledger_fg_report(
    spark: SparkSession, tables_dir: str, from_date: dt.date = FIRST_DAY, to_date: dt.date = LAST_DAY
) -> DataFrame:
    """Stock movements of the whole period with the finished good each costs to."""
    t = Tables(spark, tables_dir)
    subjects = hierarchy.bom_cost_subjects(t.bom_lines, t.item_master)
    return stock.stock_ledger_fg(
        t.stock_entry_lines, t.stock_ledger, t.work_orders, subjects, from_date, to_date
    )


def stock_availability_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stock on hand at each stand-alone material issue."""
    t = Tables(spark, tables_dir)
    return stock.stock_availability(stock.issue_requests(t.stock_entry_lines), t.stock_ledger)


def stock_balance_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stock.stock_balance_audit(Tables(spark, tables_dir).stock_ledger)


def stock_value_by_warehouse_month(spark: SparkSession, tables_dir: str, day: dt.date = BOOKS_DAY) -> DataFrame:
    return stock.stock_value_by_month(Tables(spark, tables_dir).stock_ledger, day)


def backdated_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return stock.backdated_postings(t.stock_ledger, t.invoices, days=1)


def stock_ledger_dedup(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the ledger once per entry plus a quarantine of repeated rows; return
    the de-duplicated table. ``out_dir`` defaults to a new folder under the
    session's checkpoint directory."""
    out = out_dir or scratch_path(spark, "stock-ledger-dedup")
    counted = stock.ledger_copies(Tables(spark, tables_dir).stock_ledger).persist(StorageLevel.MEMORY_AND_DISK)
    entries, quarantine = stock.ledger_dedup(counted)
    entries.write.mode("overwrite").parquet(f"{out}/stock_ledger")
    quarantine.write.mode("overwrite").parquet(f"{out}/stock_ledger_quarantine")
    counted.unpersist()
    first = ["name", "item_code", "warehouse", "posting_ts", "actual_qty", "is_cancelled"]
    table = spark.read.parquet(f"{out}/stock_ledger")
    return table.select(*first, *[c for c in table.columns if c not in first])
