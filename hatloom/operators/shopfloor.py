"""Workstations of planned work and the material that job cards ask for."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hatloom.operators.hierarchy import bom_reach


def _filled(c: str) -> Column:
    """The text of ``c``, NULL if it is empty."""
    return F.when(F.col(c) != "", F.col(c))


def subassembly_workstations(plan_items: DataFrame, sub_assemblies: DataFrame, bom_lines: DataFrame) -> DataFrame:
    """Sub-assemblies of each plan with the workstation of the plan line they are made for.

    A plan line hands its workstation to every BOM and item below its own BOM; if
    several lines reach the same one, the last line wins. A match on the BOM beats one
    on the item, and a sub-assembly that no line reaches keeps its workstation.
    """
    sources = plan_items.where(F.col("bom_no").isNotNull() & _filled("workstation").isNotNull()).select(
        "plan", "idx", "name", "workstation", F.col("bom_no").alias("root_bom"))
    links = bom_lines.where(F.col("bom_no").isNotNull()).select("bom", "bom_no", "item_code").distinct()
    below = (bom_reach(bom_lines, sources.select(F.col("root_bom").alias("bom"))).join(links, "bom")
             .where("bom_no != root_bom").select("root_bom", F.col("bom_no").alias("bom"), "item_code").distinct())
    pushed = sources.join(below, "root_bom")
    last = F.max_by("workstation", F.struct("idx", "name"))
    by_bom = pushed.groupBy("plan", F.col("bom").alias("bom_no")).agg(last.alias("_by_bom"))
    by_item = pushed.groupBy("plan", "item_code").agg(last.alias("_by_item"))
    return (sub_assemblies.join(by_bom, ["plan", "bom_no"], "left").join(by_item, ["plan", "item_code"], "left")
            .select("name", "plan", "item_code", "bom_no",
                    F.coalesce("_by_bom", "_by_item", "workstation").alias("workstation")))


def operation_workstations(
    work_orders: DataFrame, operations: DataFrame, plan_items: DataFrame, sub_assemblies: DataFrame,
    operation: str = "Assembly Line",
) -> DataFrame:
    """Operations of work orders; those named ``operation`` take the workstation of the
    order's plan line, else of its sub-assembly line, else keep their own."""
    planned = plan_items.groupBy(F.col("plan").alias("production_plan"), F.col("plan_item").alias("production_plan_item")).agg(
        F.max_by(_filled("workstation"), F.struct("idx", "name")).alias("_planned"))
    orders = work_orders.select(F.col("name").alias("parent"), "production_plan", "production_plan_item").join(
        planned, ["production_plan", "production_plan_item"]).select("parent", "_planned")
    parts = sub_assemblies.select(F.col("name").alias("plan_sub_assembly"), _filled("workstation").alias("_part"))
    joined = operations.join(orders, "parent", "left").join(parts, "plan_sub_assembly", "left")
    return joined.select(
        "name", F.col("parent").alias("work_order"), "idx", "operation",
        F.when(F.col("operation") == operation, F.coalesce("_planned", "_part", "workstation"))
        .otherwise(F.col("workstation")).alias("workstation"))


def jobcard_materials(job_cards: DataFrame, job_card_items: DataFrame) -> DataFrame:
    """Raw materials of the given job cards, one row per line of a card."""
    cards = job_cards.select(F.col("name").alias("parent"), "work_order", "production_item", "for_quantity")
    return job_card_items.select(
        "parent", "idx", "item_code", "item_name", "uom", "source_warehouse", "required_qty", "transferred_qty",
    ).join(cards, "parent").withColumnRenamed("parent", "job_card")


def _requesters(employees: DataFrame) -> DataFrame:
    """One employee per user: the active one if there is one, else the first by name."""
    rank = F.struct((F.col("status") != "Active").alias("left"), "name")
    return employees.where(F.col("user_id").isNotNull()).groupBy(F.col("user_id").alias("requested_by")).agg(
        F.min_by(F.struct("employee_name", "department", "company"), rank).alias("_who"))


REQUEST = ["job_card", "company", "requester", "department", "required_at", "is_extra", "reason", "items", "reject"]


def jobcard_requests(
    job_cards: DataFrame, job_card_items: DataFrame, work_orders: DataFrame, employees: DataFrame, stores: DataFrame
) -> DataFrame:
    """One material request per given job card, from the main store to work in progress.

    ``stores``: company, main_store, wip_store. ``items`` lists what the card requires;
    a card without materials has no items and says so in ``reject``.
    """
    lines = (job_card_items.select("parent", "idx", "item_code", "uom", F.col("required_qty").alias("qty"))
             .groupBy(F.col("parent").alias("name")).agg(
                 F.sort_array(F.collect_list(F.struct("idx", "item_code", "uom", "qty"))).alias("_lines")))
    orders = work_orders.select(F.col("name").alias("work_order"), F.col("company").alias("_company"))
    docs = (job_cards.select("name", "work_order", "requested_by", "required_at").join(lines, "name", "left")
            .join(orders, "work_order", "left").join(_requesters(employees), "requested_by", "left")
            .join(F.broadcast(stores.withColumnRenamed("company", "_company")), "_company", "left"))
    items = F.transform("_lines", lambda x: F.struct(
        x["item_code"].alias("item_code"), x["uom"].alias("uom"), x["qty"].alias("qty"),
        F.col("main_store").alias("from_warehouse"), F.col("wip_store").alias("warehouse")))
    return docs.select(
        F.col("name").alias("job_card"), F.col("_company").alias("company"),
        F.col("_who.employee_name").alias("requester"), F.col("_who.department").alias("department"), "required_at",
        F.lit(False).alias("is_extra"), F.lit(None).cast("string").alias("reason"), items.alias("items"),
        F.when(F.col("_lines").isNull(), "no materials").alias("reject")).select(*REQUEST)


def jobcard_extra_requests(
    extra_demand: DataFrame, employees: DataFrame, stores: DataFrame, default_company: str
) -> DataFrame:
    """Demand beyond the job cards as one request per card, lines in the order entered.

    Lines without a card or a positive quantity are left out, and so are requests without
    lines. The reason is the last one given for the card, on a line left out too. Material
    comes from a line's own warehouse, else the main store; the company is the requester's,
    else ``default_company``.
    """
    asked = extra_demand.where(F.col("job_card").isNotNull() & (F.col("job_card") != ""))
    line = F.struct("name", "item_code", "uom", F.col("additional_qty").alias("qty"), _filled("other_warehouse").alias("other"))
    cards = asked.groupBy("job_card").agg(
        F.max_by("reason", F.when(_filled("reason").isNotNull(), F.col("name"))).alias("reason"),
        F.max_by(F.struct("requested_by", "required_at"), "name").alias("_last"),
        F.sort_array(F.collect_list(F.when(F.col("additional_qty") > 0, line))).alias("_lines"),
    ).where(F.size("_lines") > 0)
    docs = (cards.withColumn("requested_by", F.col("_last.requested_by")).join(_requesters(employees), "requested_by", "left")
            .withColumn("company", F.coalesce("_who.company", F.lit(default_company))).join(F.broadcast(stores), "company", "left"))
    items = F.transform("_lines", lambda x: F.struct(
        x["item_code"].alias("item_code"), x["uom"].alias("uom"), x["qty"].alias("qty"),
        F.coalesce(x["other"], F.col("main_store")).alias("from_warehouse"), F.col("wip_store").alias("warehouse")))
    return docs.select(
        "job_card", "company", F.col("_who.employee_name").alias("requester"), F.col("_who.department").alias("department"),
        F.col("_last.required_at").alias("required_at"), F.lit(True).alias("is_extra"), "reason", items.alias("items"),
        F.lit(None).cast("string").alias("reject")).select(*REQUEST)


def jobcard_scrap(scrap_lines: DataFrame, items: DataFrame) -> DataFrame:
    """Scrap of each job card after new lines were handed in.

    Lines handed in replace all that a card had before. Of these, those with an item and a
    positive quantity count, in the item's stock unit; if none does, the card is cleared.
    """
    columns = ["job_card", "name", "scrap_item", "item_name", "qty", "stock_uom"]
    units = items.select(F.col("name").alias("scrap_item"), "item_name", F.col("stock_uom").alias("_unit"))
    rows = scrap_lines.select("job_card", "name", "submitted", "scrap_item", "qty", "stock_uom").join(units, "scrap_item", "left")
    new = rows.where("submitted")
    kept = rows.where("not submitted").join(new.select("job_card").distinct(), "job_card", "left_anti")
    valid = new.where(F.col("scrap_item").isNotNull() & (F.col("qty") > 0)).withColumn("stock_uom", F.col("_unit"))
    return kept.select(*columns).unionByName(valid.select(*columns))


def request_to_stock_entry(request_lines: DataFrame, job_cards: DataFrame) -> DataFrame:
    """Stock entry lines for what submitted material requests still wait for.

    Transfers move between both warehouses, issues only have a source and material the
    customer provides only a target, at a valuation of zero. Purchases move no stock here.
    A job card adds its BOM and quantity.
    """
    kind = F.col("material_request_type")
    cards = job_cards.select(F.col("name").alias("job_card"), "bom_no", F.col("for_quantity").alias("fg_completed_qty"))
    provided = kind == "Customer Provided"
    return request_lines.drop("bom_no").where(
        (F.col("docstatus") == 1) & (F.col("ordered_qty") < F.col("stock_qty"))
        & kind.isin("Material Transfer", "Material Issue", "Customer Provided")
    ).join(cards, "job_card", "left").select(
        "request", F.col("name").alias("request_line"), "idx", "item_code", "uom",
        F.when(provided, "Material Receipt").otherwise("Material Transfer for Manufacture").alias("purpose"),
        F.try_divide(F.col("stock_qty") - F.col("ordered_qty"), F.col("conversion_factor")).cast("decimal(18,6)").alias("qty"),
        F.when(~provided, F.col("from_warehouse")).alias("s_warehouse"),
        F.when(kind != "Material Issue", F.col("warehouse")).alias("t_warehouse"),
        provided.alias("allow_zero_valuation_rate"), "job_card", "bom_no", "fg_completed_qty")


def material_requirement_summary(bom_creator_lines: DataFrame, from_date, to_date) -> DataFrame:
    """Planned fabric of each line of the BOM drafts created in a period, newest first."""
    return bom_creator_lines.where(F.to_date("creation").between(F.lit(from_date), F.lit(to_date))).select(
        "bom_creator", "creation", "idx", "item_code", "item_name", "uom", "planned_fabric_needed",
    ).orderBy(F.desc("creation"), "bom_creator", "idx")
