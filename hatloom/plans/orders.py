"""Jobs on sales orders over a folder of tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from hatloom.operators import orders
from hatloom.plans.common import COMPANIES, FIRST_DAY, LAST_DAY
from hatloom.sources.tables import Tables

FINISHED_GOODS_STORE = f"Finished Goods - {COMPANIES[0][1]}"


def first_field_change(
    spark: SparkSession, tables_dir: str, ref_doctype: str = "Sales Order", field: str = "base_grand_total"
) -> DataFrame:
    """First recorded change of the total of every sales order, or of another field."""
    return orders.first_field_change(Tables(spark, tables_dir).kind("order_records", "versions"), ref_doctype, field)


def sales_price_audit_report(
    spark: SparkSession, tables_dir: str, customer: str | None = None, from_date: dt.date = FIRST_DAY, to_date: dt.date = LAST_DAY
) -> DataFrame:
    t = Tables(spark, tables_dir)
    return orders.sales_price_audit(
        t.kind("order_records", "sales_orders"), t.kind("order_records", "sales_order_lines"), t.kind("order_records", "versions"),
        customer, from_date, to_date)


def order_rate_adjustment(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return orders.order_rate_adjustment(t.kind("order_records", "sales_order_lines"), t.kind("order_records", "versions"))


def order_backlog_cover(spark: SparkSession, tables_dir: str, warehouse: str = FINISHED_GOODS_STORE) -> DataFrame:
    t = Tables(spark, tables_dir)
    return orders.order_backlog_cover(
        t.kind("order_records", "sales_orders"), t.kind("order_records", "sales_order_lines"), t.stock_ledger, t.work_orders, warehouse)


def overbilling(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return orders.overbilling(
        t.invoices, t.invoice_lines, t.kind("accounting_records", "invoice_line_links"), t.kind("order_records", "sales_order_lines"),
        t.kind("accounting_records", "billing_allowances"))


def order_amendments(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return orders.order_amendments(t.kind("order_records", "sales_order_lines"), t.kind("order_records", "order_changes"))
