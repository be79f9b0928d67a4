"""Bill-of-materials and production jobs over a folder of tables.

Period-bound reports run over the whole span of the books.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hatloom.operators import completion, hierarchy, production
from hatloom.plans.common import FIRST_DAY, LAST_DAY, store_settings
from hatloom.sources.documents import document_lines as _document_lines
from hatloom.sources.tables import Tables


def bom_closure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every path from each active default BOM through its sub-assembly BOMs."""
    return hierarchy.bom_closure(Tables(spark, tables_dir).bom_lines)


def bom_cost_subjects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The finished goods above each BOM."""
    t = Tables(spark, tables_dir)
    return hierarchy.bom_cost_subjects(t.bom_lines, t.item_master)


def bom_unit_requirements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Leaf components per unit of every BOM."""
    return hierarchy.bom_unit_requirements(Tables(spark, tables_dir).bom_lines)


def bom_where_used(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Finished goods whose default BOM tree uses each component."""
    t = Tables(spark, tables_dir)
    return hierarchy.bom_where_used(t.bom_lines, t.item_master)


def bom_tree_consumption(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Consumption per default BOM tree and item, all dates."""
    t = Tables(spark, tables_dir)
    return production.bom_tree_consumption(t.bom_lines, t.work_orders, t.stock_entry_lines, t.item_master)


def bom_variance_root_report(
    spark: SparkSession, tables_dir: str, from_date: dt.date = FIRST_DAY, to_date: dt.date = LAST_DAY
) -> DataFrame:
    """BOM variance per finished-goods order and item, whole period."""
    t = Tables(spark, tables_dir)
    return production.bom_variance_root(
        t.work_orders, t.item_master, t.bom_lines, t.stock_entry_lines, from_date, to_date
    )


def bom_variance_detail_report(
    spark: SparkSession, tables_dir: str, from_date: dt.date = FIRST_DAY, to_date: dt.date = LAST_DAY
) -> DataFrame:
    """BOM variance per work order line, whole period."""
    t = Tables(spark, tables_dir)
    return production.bom_variance_detail(
        t.work_orders, t.work_order_lines, t.stock_entry_lines, from_date, to_date
    )


def paired_order_exclusion(
    spark: SparkSession, tables_dir: str, from_date: dt.date = FIRST_DAY, to_date: dt.date = LAST_DAY
) -> DataFrame:
    """Paired duplicate finished-goods orders to hide, whole period."""
    t = Tables(spark, tables_dir)
    return production.paired_order_exclusion(t.work_orders, t.item_master, from_date, to_date)


def theoretical_bom_report(
    spark: SparkSession, tables_dir: str, from_date: dt.date = FIRST_DAY, to_date: dt.date = LAST_DAY
) -> DataFrame:
    """Standard components of finished-goods orders, whole period."""
    t = Tables(spark, tables_dir)
    return production.theoretical_bom(t.work_orders, t.item_master, t.bom_lines, from_date, to_date)


def work_order_material_cost(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return production.work_order_material_cost(t.work_orders, t.stock_entry_lines)


def wip_balance_by_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    return production.wip_balance_by_order(Tables(spark, tables_dir).stock_entry_lines)


def order_yield(spark: SparkSession, tables_dir: str) -> DataFrame:
    return production.order_yield(Tables(spark, tables_dir).work_orders)


def consumption_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return production.consumption_quantiles(t.work_orders, t.work_order_lines, t.item_master)


def cutting_fabric_demand(
    spark: SparkSession, tables_dir: str, from_date: dt.date = FIRST_DAY, to_date: dt.date = LAST_DAY
) -> DataFrame:
    """Fabric to cut for not-started orders planned in the whole period."""
    t = Tables(spark, tables_dir)
    return production.cutting_fabric_demand(
        t.work_orders, t.work_order_lines, t.item_master, from_date=from_date, to_date=to_date
    )


def work_order_priority(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return production.work_order_priority(t.work_orders, t.work_order_lines, t.item_master)


def document_lines(
    spark: SparkSession,
    tables_dir: str,
    docstatus: int | None = None,
    from_date: dt.date | None = None,
    to_date: dt.date | None = None,
    equals: dict[str, object] | None = None,
) -> DataFrame:
    """Lines of the work orders that pass the given filters; without any, of all orders."""
    t = Tables(spark, tables_dir)
    rows = _document_lines(t.work_orders, t.work_order_lines, "wo_", docstatus, "planned_start_date",
                           from_date, to_date, equals)
    return rows.select(
        "wo_name", "wo_production_item", "wo_status", "wo_docstatus", "wo_planned_start_date",
        "name", "parent", "idx", "item_code", "required_qty", "consumed_qty",
    )


def report_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Work orders with a grand-total row of ordered and produced quantity."""
    wo = Tables(spark, tables_dir).work_orders.select(
        "name", "production_item",
        F.col("qty").cast("decimal(38,6)").alias("qty"),
        F.col("produced_qty").cast("decimal(38,6)").alias("produced_qty"),
    )
    return production.report_totals(wo, "production_item", ["qty", "produced_qty"])


def run_completion_job(
    spark: SparkSession, jobs: DataFrame, t: Tables, out_dir: str, substitutions: DataFrame | None = None
) -> DataFrame:
    """Complete the open orders a job table names: match its product codes to
    orders, build the transfer lines and the ordered postings, and write both
    under ``out_dir`` (``transfer_lines``, ``postings``); return the postings.
    ``substitutions`` (``item_code, substitute``) replace items that are transferred.

    The matches are written first and read back, so the transfer lines and the
    postings come from one snapshot even if an executor is lost.
    """
    matched = completion.work_order_match(jobs, t.work_orders, t.item_master)
    matched.write.mode("overwrite").parquet(f"{out_dir}/matches")
    matches = spark.read.parquet(f"{out_dir}/matches")
    transfers = completion.transfer_lines(
        matches, t.work_orders, t.work_order_lines, t.item_master, t.stock_ledger,
        store_settings(spark), substitutions,
    )
    transfers.write.mode("overwrite").parquet(f"{out_dir}/transfer_lines")
    transfers = spark.read.parquet(f"{out_dir}/transfer_lines")
    priorities = production.work_order_priority(t.work_orders, t.work_order_lines, t.item_master)
    completion.completion_postings(matches, priorities, transfers, t.work_orders).write.mode("overwrite").parquet(
        f"{out_dir}/postings"
    )
    return spark.read.parquet(f"{out_dir}/postings")


def plan_items_from_orders(work_orders: DataFrame) -> DataFrame:
    """Production plan lines as the work orders made from them record them: plan,
    item and planned quantity."""
    return work_orders.where(F.col("production_plan").isNotNull()).select(
        F.col("production_plan").alias("parent"), F.col("production_item").alias("item_code"),
        F.col("qty").alias("planned_qty"),
    ).distinct()


def run_plan_completion_job(spark: SparkSession, sheet: DataFrame, t: Tables, out_dir: str) -> DataFrame:
    """Post the completed quantities of a completion sheet: clean the rows, pick
    one open order per row and listed plan, and write the accepted postings and
    every row's outcome under ``out_dir`` (``postings``, ``outcomes``); return the
    postings. The checked picks are written first so both outputs see one
    snapshot. Posting columns: ``name, plan, work_order, posting_date, kind, qty``.
    """
    clean = completion.completion_sheet_ingest(sheet)
    clean.write.mode("overwrite").parquet(f"{out_dir}/sheet")
    clean = spark.read.parquet(f"{out_dir}/sheet")
    picks = completion.plan_completion_match(clean, plan_items_from_orders(t.work_orders), t.work_orders)
    completion.check_picks(picks, t.work_orders).write.mode("overwrite").parquet(f"{out_dir}/picks")
    checked = spark.read.parquet(f"{out_dir}/picks")
    completion.plan_completion_outcomes(clean, checked).write.mode("overwrite").parquet(f"{out_dir}/outcomes")
    checked.where(F.col("reject").isNull()).select(
        "name", "plan", "work_order", "posting_date", F.lit("Manufacture").alias("kind"),
        F.col("completed_qty").cast("decimal(18,6)").alias("qty"),
    ).write.mode("overwrite").parquet(f"{out_dir}/postings")
    return spark.read.parquet(f"{out_dir}/postings")
