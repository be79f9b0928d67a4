"""Sales orders: how they were changed, what they are still owed and what was billed on them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def first_field_change(versions: DataFrame, ref_doctype: str, field: str) -> DataFrame:
    """Per document, its earliest version that changed ``field``: docname, creation, old, new.

    Any version with changes that names the field counts; if the field is named elsewhere
    than as what changed, old and new are NULL. Versions of one time go by name.
    """
    log = versions.where((F.col("ref_doctype") == ref_doctype) & F.col("data").contains(f'"{field}"')).select(
        "docname", "creation", "name", F.from_json("data", "changed array<array<string>>")["changed"].alias("changed"))
    first = log.where("changed is not null").groupBy("docname").agg(
        F.min_by(F.struct("creation", "changed"), F.struct("creation", "name")).alias("v"))
    change = F.get(F.filter("v.changed", lambda c: F.get(c, F.lit(0)) == field), F.lit(0))
    return first.select("docname", F.col("v.creation").alias("creation"),
                        F.get(change, F.lit(1)).alias("old_value"), F.get(change, F.lit(2)).alias("new_value"))


def read_amount(c: str | Column) -> Column:
    """A number from text that may hold thousands commas and a currency sign; else NULL."""
    return F.regexp_replace(c, r"[^0-9.\-]", "").try_cast("decimal(24,6)")


def sales_price_audit(
    orders: DataFrame, order_lines: DataFrame, versions: DataFrame, customer: str | None, from_date, to_date
) -> DataFrame:
    """First recorded against current total of orders that were quoted and then changed.

    ``customer`` None takes all customers. The total is in company currency.
    """
    quoted = order_lines.where(F.col("quotation") != "").groupBy(F.col("parent").alias("name")).agg(
        F.min("quotation").alias("quotation"))
    changed = first_field_change(versions, "Sales Order", "base_grand_total").select(
        F.col("docname").alias("name"), read_amount("old_value").alias("initial_total"))
    chosen = orders.where(F.col("transaction_date").between(F.lit(from_date), F.lit(to_date)))
    if customer is not None:
        chosen = chosen.where(F.col("customer") == customer)
    return chosen.select("name", "customer", "transaction_date", "base_grand_total").join(quoted, "name").join(changed, "name").select(
        F.col("name").alias("sales_order"), "customer", "transaction_date", "quotation", "initial_total",
        F.col("base_grand_total").alias("current_total"),
        (F.col("base_grand_total") - F.col("initial_total")).cast("decimal(24,6)").alias("difference"))


def order_rate_adjustment(order_lines: DataFrame, versions: DataFrame) -> DataFrame:
    """Value of the rate changes of each sales order since the first rate on record.

    Columns: sales_order, quotation (the first given), amount_update, remark (each changed
    line with its old and new rate, in the order's sequence).
    """
    changes = first_field_change(versions, "Sales Order Item", "rate").select(
        F.col("docname").alias("name"), "old_value", "new_value", read_amount("old_value").alias("old_rate"))
    note = F.concat(F.coalesce("item_code", F.lit("")), F.lit(" change from "), "old_value", F.lit(" to "), "new_value")
    orders = order_lines.join(changes, "name", "left").groupBy(F.col("parent").alias("sales_order")).agg(
        F.min_by("quotation", F.when(F.col("quotation") != "", F.struct("idx", "name"))).alias("quotation"),
        F.sum((F.col("rate") - F.col("old_rate")) * F.col("qty")).cast("decimal(24,6)").alias("amount_update"),
        F.sort_array(F.collect_list(F.when(note.isNotNull(), F.struct("idx", "name", note.alias("note"))))).alias("_notes"))
    return orders.where("amount_update is not null").select(
        "sales_order", "quotation", "amount_update", F.array_join("_notes.note", ", ").alias("remark"))


def order_backlog_cover(
    orders: DataFrame, order_lines: DataFrame, stock_ledger: DataFrame, work_orders: DataFrame, warehouse: str
) -> DataFrame:
    """What customers still wait for, per item, against stock and open production.

    Stock is the latest balance of the item in ``warehouse``; production is what submitted
    orders that are not finished or stopped still have to make. ``shortage`` is what
    remains to be planned, never below 0.
    """
    amount = "decimal(38,6)"
    zero = F.lit(0).cast(amount)
    owed = F.col("qty") - F.col("delivered_qty")
    backlog = order_lines.join(orders.where("docstatus = 1").select(F.col("name").alias("parent")), "parent", "left_semi").where(
        owed > 0).groupBy("item_code").agg(F.sum(owed).cast(amount).alias("undelivered"))
    stock = stock_ledger.where((F.col("warehouse") == warehouse) & ~F.col("is_cancelled")).groupBy("item_code").agg(
        F.max_by("qty_after_transaction", F.struct("posting_ts", "creation", "name")).cast(amount).alias("on_hand"))
    due = F.col("qty") - F.col("produced_qty")
    making = work_orders.where(
        (F.col("docstatus") == 1) & F.col("status").isin("Not Started", "In Process") & (due > 0)
    ).groupBy(F.col("production_item").alias("item_code")).agg(F.sum(due).cast(amount).alias("in_production"))
    return backlog.join(stock, "item_code", "left").join(making, "item_code", "left").select(
        "item_code", "undelivered", F.coalesce("on_hand", zero).alias("on_hand"),
        F.coalesce("in_production", zero).alias("in_production"),
    ).withColumn("shortage", F.greatest(F.col("undelivered") - F.col("on_hand") - F.col("in_production"), zero).cast(amount))


def overbilling(
    invoices: DataFrame, invoice_lines: DataFrame, line_links: DataFrame, order_lines: DataFrame, allowances: DataFrame
) -> DataFrame:
    """Invoices that bill an order line above its amount plus the item's allowance.

    Billed is what the invoice and all other submitted ones bill on the line. An excess of
    up to 0.01 passes, and so do order lines without an amount.
    """
    own = (invoice_lines.select("name", "parent", "amount").join(line_links.where("order_line is not null").select("name", "order_line"), "name")
           .join(invoices.where("docstatus < 2").select(F.col("name").alias("parent"), "docstatus"), "parent")
           .groupBy("order_line", "parent", "docstatus").agg(F.sum("amount").alias("own")))
    submitted = own.where("docstatus = 1").groupBy("order_line").agg(F.sum("own").alias("booked"))
    limits = order_lines.where("amount <> 0").join(
        F.broadcast(allowances.select(F.col("name").alias("item_code"), "allowance")), "item_code", "left"
    ).select(F.col("name").alias("order_line"), F.col("parent").alias("sales_order"), "item_code", F.col("amount").alias("ordered"),
             (F.col("amount") * (100 + F.coalesce("allowance", F.lit(0))) / 100).cast("decimal(24,6)").alias("limit_amount"))
    billed = F.coalesce("booked", F.lit(0)) + F.when(F.col("docstatus") == 1, 0).otherwise(F.col("own"))
    rows = own.join(submitted, "order_line", "left").join(limits, "order_line").withColumn("billed", billed.cast("decimal(24,6)"))
    negative = (F.col("billed") < 0) & (F.col("limit_amount") < 0)
    excess = F.when(negative, F.abs("billed") - F.abs("limit_amount")).otherwise(F.col("billed") - F.col("limit_amount"))
    return rows.withColumn("excess", excess.cast("decimal(24,6)")).where("excess > 0.01").select(
        F.col("parent").alias("invoice"), "sales_order", "order_line", "item_code", "ordered", "limit_amount", "billed", "excess")


def order_amendments(order_lines: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply a full new list of lines to each sales order that has one.

    Every line ends as insert, update, unchanged or delete. If one of them breaks a rule
    (``problem``), the whole order is rejected. Lines of accepted orders are renumbered and
    show a margin if sold above the list price, else a discount.
    """
    old = order_lines.join(changes.select("parent").distinct(), "parent", "left_semi").select(
        F.col("parent").alias("old_order"), F.col("name").alias("old_line"), "item_code", F.col("qty").alias("old_qty"),
        F.col("rate").alias("old_rate"), "price_list_rate", "delivered_qty", "billed_amount")
    new = changes.select("parent", F.col("name").alias("change"), "idx", "order_line", "new_item", "qty", "rate")
    rows = old.join(new, (F.col("old_line") == F.col("order_line")) & (F.col("old_order") == F.col("parent")), "full")
    same = F.col("qty").eqNullSafe(F.col("old_qty")) & F.col("rate").eqNullSafe(F.col("old_rate"))
    rows = rows.select(
        F.coalesce("parent", "old_order").alias("sales_order"), F.coalesce("old_line", "order_line").alias("order_line"),
        F.coalesce("item_code", "new_item").alias("item_code"), "change", "idx", "qty", "rate", "price_list_rate",
        F.when(F.col("change").isNull(), "delete").when(F.col("order_line").isNull(), "insert")
        .when(same, "unchanged").otherwise("update").alias("action"),
        F.when(F.col("change").isNull(), F.when((F.col("delivered_qty") > 0) | (F.col("billed_amount") > 0), "deletes a used line"))
        .when(F.col("order_line").isNotNull() & F.col("old_line").isNull(), "unknown line")
        .when(F.col("order_line").isNull() & F.col("new_item").isNull(), "no item")
        .when(F.coalesce("qty", F.lit(0)) == 0, "no quantity")
        .when(F.col("qty") < F.col("delivered_qty"), "below the delivered quantity")
        .when(F.col("qty") * F.col("rate") < F.col("billed_amount"), "below the billed amount").alias("problem"))
    order = Window.partitionBy("sales_order")
    rows = rows.withColumn("rejected", F.max(F.col("problem").isNotNull()).over(order))
    kept = ~F.col("rejected") & (F.col("action") != "delete")
    place = F.row_number().over(Window.partitionBy("sales_order", kept).orderBy("idx", "change"))
    above = F.col("rate") - F.col("price_list_rate")
    return rows.select(
        "sales_order", "order_line", "action", "rejected", "problem", F.when(kept, place).alias("idx"), "item_code", "qty", "rate",
        F.when(kept & (F.col("price_list_rate") > 0), F.greatest(above, F.lit(0))).cast("decimal(24,6)").alias("margin"),
        F.when(kept & (F.col("price_list_rate") > 0), F.greatest(F.try_divide(-above * 100, F.col("price_list_rate")), F.lit(0)))
        .cast("decimal(18,6)").alias("discount_percentage"))
