"""Settings shared by the ready-made jobs.

Reports take a period; unless one is given they run over all dates.
"""

from __future__ import annotations

import datetime as _dt
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from hatloom.functions.constants import values_frame

# Companies of the group: name, abbreviation used in account and series names,
# and company (home) currency.
COMPANIES = [
    ("Harbourline Headwear Pty Ltd", "HHW", "AUD"),
    ("Harbourline Knitworks Co", "HKW", "CNY"),
]

MAIN_COMPANY = COMPANIES[0][0]

# Naming series each document type is created with: invoices by posting year,
# work orders by company abbreviation, two-digit year and month.
SERIES_TEMPLATES = [
    ("Sales Invoice", "ACC-SINV-.YYYY.-"),
    ("Purchase Invoice", "ACC-PINV-.YYYY.-"),
    ("Work Order", ".{custom_abbr}.-WO-.{custom_id_year}.-.{custom_id_month}.-.####"),
]
# Bounds of a report's period unless others are given: every date there is.
FIRST_DAY = _dt.date(1000, 1, 1)
LAST_DAY = _dt.date(9999, 12, 31)

# Day on which the books are read: what is overdue, and the last month-end of stock values.
BOOKS_DAY = _dt.date(2026, 6, 30)

SQL_DIR = Path(__file__).parent


def companies_frame(spark: SparkSession) -> DataFrame:
    return values_frame(spark, COMPANIES, "company string, abbr string, default_currency string")


def store_settings(spark: SparkSession) -> DataFrame:
    """Stores of each company used by completion jobs: main store, semi-finished
    store and work in progress, named "<store> - <abbr>"."""
    rows = [(name, f"Stores - {abbr}", f"Semi-finished Store - {abbr}", f"Work In Progress - {abbr}")
            for name, abbr, _ in COMPANIES]
    return values_frame(spark, rows, "company string, main_store string, semi_store string, wip_store string")


def read_sql(name: str) -> str:
    """Reference SQL (DuckDB dialect) stored beside the jobs, by query name."""
    return (SQL_DIR / f"{name}.sql").read_text()


def sql_names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))
