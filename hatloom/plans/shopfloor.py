"""Jobs on planned work and the material of job cards, over a folder of tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from hatloom.operators import shopfloor
from hatloom.plans.common import FIRST_DAY, LAST_DAY, MAIN_COMPANY, store_settings
from hatloom.sources.tables import Tables


def _requested_cards(t: Tables) -> DataFrame:
    """Job cards for which someone asked for material."""
    return t.kind("order_records", "job_cards").where("requested_by is not null")


def subassembly_workstations(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return shopfloor.subassembly_workstations(
        t.kind("factory_records", "plan_items"), t.kind("factory_records", "plan_sub_assemblies"), t.bom_lines)


def operation_workstations(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return shopfloor.operation_workstations(
        t.work_orders, t.kind("factory_records", "work_order_operations"), t.kind("factory_records", "plan_items"),
        t.kind("factory_records", "plan_sub_assemblies"))


def jobcard_materials(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return shopfloor.jobcard_materials(_requested_cards(t), t.kind("factory_records", "job_card_items"))


def jobcard_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return shopfloor.jobcard_requests(
        _requested_cards(t), t.kind("factory_records", "job_card_items"), t.work_orders, t.employees, store_settings(spark))


def jobcard_extra_requests(spark: SparkSession, tables_dir: str, default_company: str = MAIN_COMPANY) -> DataFrame:
    t = Tables(spark, tables_dir)
    return shopfloor.jobcard_extra_requests(
        t.kind("factory_records", "extra_demand"), t.employees, store_settings(spark), default_company)


def jobcard_material_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All requests for job cards: what they require and what was asked beyond it."""
    return jobcard_requests(spark, tables_dir).unionByName(jobcard_extra_requests(spark, tables_dir))


def jobcard_scrap(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return shopfloor.jobcard_scrap(t.kind("order_records", "scrap_lines"), t.item_master)


def request_to_stock_entry(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return shopfloor.request_to_stock_entry(t.kind("factory_records", "material_request_lines"), t.kind("order_records", "job_cards"))


def material_requirement_summary(
    spark: SparkSession, tables_dir: str, from_date: dt.date = FIRST_DAY, to_date: dt.date = LAST_DAY
) -> DataFrame:
    t = Tables(spark, tables_dir)
    return shopfloor.material_requirement_summary(t.kind("factory_records", "bom_creator_lines"), from_date, to_date)
