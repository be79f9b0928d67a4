"""Declared schemas of the factory tables and a typed reader.

Reading with a declared schema keeps column types stable across files and lets
Parquet prune columns and push filters into the scan.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Column layout of each table, as Spark DDL.
SCHEMAS: dict[str, str] = {
    "item_master": (
        "name string, item_name string, item_group string, stock_uom string, "
        "is_stock_item boolean, disabled boolean, image string, description string, "
        "creation timestamp_ntz"
    ),
    "bom_lines": (
        "bom string, item string, quantity decimal(18,6), is_active boolean, "
        "is_default boolean, docstatus int, idx int, item_code string, bom_no string, "
        "stock_qty decimal(18,6), stock_uom string, rate decimal(24,6), creation timestamp_ntz"
    ),
    "gl_accounts": (
        "name string, account_name string, parent_account string, company string, "
        "root_type string, account_type string, account_currency string, is_group boolean, "
        "tax_rate decimal(18,6)"
    ),
    "employees": (
        "name string, employee_name string, user_id string, attendance_device_id string, "
        "department string, parent_department string, designation string, company string, "
        "status string"
    ),
    "punch_pages": (
        "page_id string, fetched_at timestamp_ntz, device_sn string, "
        "data array<struct<emp_code:string,punch_time:string>>"
    ),
    "work_orders": (
        "name string, production_item string, bom_no string, qty decimal(18,6), "
        "produced_qty decimal(18,6), status string, docstatus int, "
        "planned_start_date timestamp_ntz, actual_start_date timestamp_ntz, "
        "production_plan string, production_plan_item string, company string, "
        "creation timestamp_ntz"
    ),
    "work_order_lines": (
        "name string, parent string, idx int, item_code string, item_name string, "
        "stock_uom string, required_qty decimal(18,6), transferred_qty decimal(18,6), "
        "consumed_qty decimal(18,6), source_warehouse string"
    ),
    "stock_entry_lines": (
        "name string, stock_entry string, stock_entry_type string, purpose string, "
        "work_order string, docstatus int, posting_date date, posting_ts timestamp_ntz, "
        "idx int, item_code string, item_name string, uom string, qty decimal(18,6), "
        "s_warehouse string, t_warehouse string, basic_rate decimal(24,6), "
        "valuation_rate decimal(24,6)"
    ),
    "stock_ledger": (
        "name string, item_code string, warehouse string, posting_ts timestamp_ntz, "
        "posting_date date, voucher_type string, voucher_no string, voucher_detail_no string, "
        "actual_qty decimal(18,6), qty_after_transaction decimal(18,6), "
        "valuation_rate decimal(24,6), stock_value decimal(24,6), "
        "stock_value_difference decimal(24,6), is_cancelled boolean, creation timestamp_ntz"
    ),
    "invoices": (
        "name string, doctype string, company string, party_type string, party string, "
        "party_account string, party_account_currency string, docstatus int, status string, "
        "posting_date date, bill_date date, due_date date, currency string, "
        "conversion_rate decimal(18,9), is_return boolean, return_against string, "
        "is_debit_note boolean, is_pos boolean, disable_rounded_total boolean, "
        "payment_terms_template string, net_total decimal(24,6), base_net_total decimal(24,6), "
        "grand_total decimal(24,6), base_grand_total decimal(24,6), rounded_total decimal(24,6), "
        "base_rounded_total decimal(24,6), discount_amount decimal(24,6), "
        "write_off_amount decimal(24,6), total_advance decimal(24,6), "
        "outstanding_amount decimal(24,6), creation timestamp_ntz"
    ),
    "invoice_lines": (
        "name string, parent string, idx int, item_code string, item_name string, uom string, "
        "qty decimal(18,6), price_list_rate decimal(24,6), discount_amount decimal(24,6), "
        "rate decimal(24,6), amount decimal(24,6), net_amount decimal(24,6), "
        "sales_order string, income_account string, cost_center string"
    ),
    "gl_lines": (
        "name string, posting_date date, account string, company string, cost_center string, "
        "voucher_type string, voucher_no string, debit decimal(24,6), credit decimal(24,6), "
        "debit_in_account_currency decimal(24,6), credit_in_account_currency decimal(24,6), "
        "is_cancelled boolean, creation timestamp_ntz"
    ),
}


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table ``<tables_dir>/<name>.parquet`` with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def read_or_empty(spark: SparkSession, path: str, schema: str | StructType) -> DataFrame:
    """The Parquet table at ``path``; empty if there is none yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


class Tables:
    """Lazy, typed access to a folder of tables: ``Tables(spark, d).work_orders``."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.tables_dir, name)

    def kind(self, table: str, kind: str) -> DataFrame:
        """The rows of one kind from a table that holds records of several kinds."""
        return getattr(self, table).where(F.col("kind") == kind)
