"""Cost-of-goods jobs over a folder of tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from hatloom.operators import costing, hierarchy
from hatloom.plans.common import FIRST_DAY, LAST_DAY, MAIN_COMPANY, companies_frame
from hatloom.sources.tables import Tables


def account_closure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cost categories of both companies expanded to all their accounts."""
    t = Tables(spark, tables_dir)
    return hierarchy.account_closure(t.gl_accounts, companies_frame(spark)).select("category", "account")


def cost_pools(
    spark: SparkSession, tables_dir: str, from_date: dt.date = FIRST_DAY, to_date: dt.date = LAST_DAY
) -> DataFrame:
    """Nine cost pools of the main company over the whole period."""
    t = Tables(spark, tables_dir)
    companies = companies_frame(spark)
    closure = hierarchy.account_closure(t.gl_accounts, companies)
    return costing.cost_pools(t.gl_lines, closure, companies, MAIN_COMPANY, from_date, to_date)


def sales_qty_by_item(
    spark: SparkSession, tables_dir: str, from_date: dt.date = FIRST_DAY, to_date: dt.date = LAST_DAY
) -> DataFrame:
    """Sales quantity per item of the main company over the whole period."""
    t = Tables(spark, tables_dir)
    return costing.sales_qty_by_item(t.invoices, t.invoice_lines, MAIN_COMPANY, from_date, to_date)


def cogs_report(
    spark: SparkSession, tables_dir: str, from_date: dt.date = FIRST_DAY, to_date: dt.date = LAST_DAY
) -> DataFrame:
    """Unit cost of goods per sold item of the main company over the whole period."""
    t = Tables(spark, tables_dir)
    companies = companies_frame(spark)
    closure = hierarchy.account_closure(t.gl_accounts, companies)
    return costing.cogs_report(
        t.gl_lines, closure, companies, t.invoices, t.invoice_lines,
        MAIN_COMPANY, from_date, to_date,
    )
