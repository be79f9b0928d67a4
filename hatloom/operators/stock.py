"""Stock: the stock ledger, point-in-time balances and movement reports.

The stock ledger is the largest table and one item can hold a large share of its
rows, so nothing here partitions the ledger by item and warehouse alone: ordered
lookups split each item and warehouse by day (see ``hatloom.functions.asof`` and
``hatloom.functions.ordering``), and month-end values come from a one-row-per-
month pre-aggregate.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hatloom.functions.asof import asof_lookup
from hatloom.functions.ordering import with_previous

# Stock entry types shown in the stock movement report (exact case).
REPORT_ENTRY_TYPES = [
    "Material Receipt",
    "Material Issue",
    "Material Transfer",
    "Material Transfer for Manufacture",
    "Manufacture",
    "Repack",
]


def distinct_entries(ledger: DataFrame, lying_by: tuple[str, ...] = ()) -> DataFrame:
    """One row per ledger entry name (repeated rows are identical copies).

    Copies also agree in the columns ``lying_by``: a ledger that was dealt out by these is
    not shuffled again, but sorted, which takes less memory than a table of all names.
    """
    if not lying_by:
        return ledger.dropDuplicates(["name"])
    copy_no = F.row_number().over(Window.partitionBy(*lying_by, "name").orderBy("name"))
    return ledger.withColumn("_copy", copy_no).where("_copy = 1").drop("_copy")


def ledger_copies(ledger: DataFrame) -> DataFrame:
    """One row per ledger entry name with its values and ``copies``, the number of
    rows that carried the name (one shuffle on ``name``)."""
    cols = ledger.columns
    return ledger.groupBy("name").agg(
        F.first(F.struct(*[F.col(c) for c in cols])).alias("_row"), F.count(F.lit(1)).alias("copies")
    ).select("_row.*", "copies")


def ledger_dedup(ledger: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the ledger into one row per entry and a quarantine of the extra copies.

    Returns ``(entries, quarantine)``; the quarantine has one row per copy beyond the
    first, with ``copies`` (the number of rows that name had) and ``copy_no``
    (2, 3, ...). Both come from ``ledger_copies``; persist it first when writing both.
    """
    counted = ledger if "copies" in ledger.columns else ledger_copies(ledger)
    entries = counted.drop("copies")
    quarantine = counted.where(F.col("copies") > 1).withColumn(
        "copy_no", F.explode(F.sequence(F.lit(2), F.col("copies").cast("int")))
    )
    return entries, quarantine


def backdated_postings(stock_ledger: DataFrame, invoices: DataFrame, days: int = 1) -> DataFrame:
    """Ledger entries and invoices entered more than ``days`` after their posting date.

    Columns: ``source, name, posting_date, lag_days``.
    """
    def late(df: DataFrame, source: str) -> DataFrame:
        lag = F.datediff(F.to_date("creation"), F.col("posting_date"))
        return df.select(
            F.lit(source).alias("source"), "name", "posting_date", lag.cast("int").alias("lag_days")
        ).where(F.col("lag_days") > days)

    return late(distinct_entries(stock_ledger.select("name", "posting_date", "creation")), "stock_ledger").unionByName(
        late(invoices, "invoices")
    )


def stock_ledger_fg(
    stock_entry_lines: DataFrame,
    ledger: DataFrame,
    work_orders: DataFrame,
    cost_subjects: DataFrame,
    from_date,
    to_date,
    warehouse: str | None = None,
) -> DataFrame:
    """Stock movement report: each line of submitted stock entries of the six
    reported types with its ledger in/out quantities and values, stored balances,
    and the finished good it costs to.

    Ledger rows join on ``voucher_detail_no = line name`` and equal item; every row
    is kept, so repeated and cancelled rows fan out. Out columns are absolute values
    where the ledger warehouse is the source, in columns are signed values where it
    is the target. ``top_item`` is the finished good above the work order's BOM,
    else the line's item if it is itself a finished good.
    """
    lines = stock_entry_lines.where(
        (F.col("docstatus") == 1)
        & F.col("stock_entry_type").isin(REPORT_ENTRY_TYPES)
        & F.col("posting_date").between(F.lit(from_date).cast("date"), F.lit(to_date).cast("date"))
    ).select("name", "stock_entry", "posting_date", "stock_entry_type", "work_order", "item_code",
             "s_warehouse", "t_warehouse")
    led = ledger.select(
        F.col("voucher_detail_no").alias("_detail"), F.col("item_code").alias("_item"), "warehouse",
        "actual_qty", "stock_value_difference", "qty_after_transaction", "stock_value",
    )
    rows = lines.join(led, (lines["name"] == led["_detail"]) & (lines["item_code"] == led["_item"]), "left")
    if warehouse is not None:
        rows = rows.where(F.col("warehouse") == warehouse)

    wo_top = work_orders.select(F.col("name").alias("work_order"), "bom_no").join(
        cost_subjects, F.col("bom_no") == F.col("bom_name")
    ).select("work_order", F.col("top_item").alias("_wo_top"))
    roots = cost_subjects.select(F.col("top_item").alias("_self_top")).distinct()
    rows = rows.join(wo_top, "work_order", "left").join(roots, F.col("item_code") == F.col("_self_top"), "left")

    is_out = F.coalesce(F.col("warehouse") == F.col("s_warehouse"), F.lit(False))
    is_in = F.coalesce(F.col("warehouse") == F.col("t_warehouse"), F.lit(False))
    zero = F.lit(0)

    def q(c):
        return F.round(c, 3).cast("decimal(38,3)")

    def m(c):
        return F.round(c, 2).cast("decimal(38,2)")

    return rows.select(
        "stock_entry",
        F.col("name").alias("detail"),
        "posting_date",
        "stock_entry_type",
        "work_order",
        "item_code",
        "warehouse",
        q(F.when(is_in, F.col("actual_qty")).otherwise(zero)).alias("in_qty"),
        q(F.when(is_out, F.abs("actual_qty")).otherwise(zero)).alias("out_qty"),
        m(F.when(is_in, F.col("stock_value_difference")).otherwise(zero)).alias("in_value"),
        m(F.when(is_out, F.abs("stock_value_difference")).otherwise(zero)).alias("out_value"),
        q(F.col("qty_after_transaction")).alias("balance_qty"),
        m(F.col("stock_value")).alias("balance_value"),
        F.coalesce(F.col("_wo_top"), F.col("_self_top")).alias("top_item"),
    )


def issue_requests(stock_entry_lines: DataFrame) -> DataFrame:
    """Stand-alone submitted material issues as stock requests:
    ``request, item_code, warehouse, required, at``."""
    return stock_entry_lines.where(
        (F.col("docstatus") == 1)
        & (F.col("stock_entry_type") == "Material Issue")
        & F.col("work_order").isNull()
    ).select(
        F.col("name").alias("request"), "item_code", F.col("s_warehouse").alias("warehouse"),
        F.col("qty").alias("required"), F.col("posting_ts").alias("at"),
    )


def stock_availability(requests: DataFrame, ledger: DataFrame) -> DataFrame:
    """Stock on hand of each request's item and warehouse at its time, and whether it
    covers the requirement.

    ``requests``: ``request, item_code, warehouse, required, at``. The balance is the
    stored ``qty_after_transaction`` of the latest uncancelled ledger row at or
    before ``at`` (ties by creation, then name), 0 if none. Requests do not deplete
    each other. Status ``ERROR`` when item, warehouse or time is missing,
    ``INSUFFICIENT`` with the shortage when required exceeds available, else ``OK``.
    """
    live = ledger.where(~F.col("is_cancelled")).select(
        "item_code", "warehouse", "posting_ts", "creation", "name", "qty_after_transaction"
    )
    found = asof_lookup(
        requests, live, ["item_code", "warehouse"], "at", "posting_ts",
        ["qty_after_transaction"], tie_cols=["creation", "name"],
    )
    error = F.col("item_code").isNull() | F.col("warehouse").isNull() | F.col("at").isNull()
    available = F.coalesce(F.col("asof_qty_after_transaction"), F.lit(0).cast("decimal(18,6)"))
    short = F.col("required") > available
    return found.select(
        "request", "item_code", "warehouse", "at",
        F.col("required").cast("decimal(18,6)").alias("required"),
        F.when(error, F.lit(None)).otherwise(available).cast("decimal(18,6)").alias("available"),
        F.when(error, F.lit(None))
        .when(short, F.col("required") - available)
        .otherwise(F.lit(0))
        .cast("decimal(19,6)")
        .alias("shortage"),
        F.when(error, F.lit("ERROR")).when(short, F.lit("INSUFFICIENT")).otherwise(F.lit("OK")).alias("status"),
    )


def stock_balance_audit(ledger: DataFrame) -> DataFrame:
    """Ledger rows whose stored running balance disagrees with the previous row's
    stored balance plus this row's quantity.

    Per item and warehouse, rows (one per name, cancelled included) are ordered by
    ``(posting_ts, creation, name)``. Columns: ``name, item_code, warehouse,
    posting_ts, stored_qty, expected_qty``.

    The ledger is dealt out by item, warehouse and hour once, to drop copies and to look up
    previous rows within the hour.
    """
    place = ("item_code", "warehouse", "hour")
    rows = ledger.select(
        "name", "item_code", "warehouse", "posting_ts", "creation", "actual_qty", "qty_after_transaction",
        F.date_trunc("hour", "posting_ts").alias("hour"),
    ).repartition(*place)
    prev = with_previous(
        distinct_entries(rows, place), ["item_code", "warehouse"], "posting_ts", ["creation", "name"],
        ["qty_after_transaction"], bucket_col="hour",
    )
    expected = (F.col("prev_qty_after_transaction") + F.col("actual_qty")).cast("decimal(38,6)")
    return prev.where(
        F.col("prev_qty_after_transaction").isNotNull() & (F.col("qty_after_transaction") != expected)
    ).select(
        "name", "item_code", "warehouse", "posting_ts",
        F.col("qty_after_transaction").alias("stored_qty"), expected.alias("expected_qty"),
    )


def stock_value_by_month(ledger: DataFrame, through_month: _dt.date | str) -> DataFrame:
    """Month-end stored quantity and value per warehouse and item, for every month
    from the item's first ledger month in that warehouse to ``through_month``.

    Cancelled rows are ignored; the latest row by ``(posting_ts, creation, name)`` at
    or before each month's end gives the values. Columns: ``warehouse, item_code,
    month, qty, value``.
    """
    rows = distinct_entries(ledger).where(~F.col("is_cancelled"))
    last = rows.groupBy(
        "item_code", "warehouse", F.trunc(F.to_date("posting_ts"), "month").alias("month")
    ).agg(
        F.max(F.struct("posting_ts", "creation", "name", "qty_after_transaction", "stock_value")).alias("_last")
    )
    end = F.trunc(F.lit(through_month).cast("date"), "month")
    firsts = last.groupBy("item_code", "warehouse").agg(F.min("month").alias("_first")).where(F.col("_first") <= end)
    months = firsts.select(
        "item_code", "warehouse", F.explode(F.sequence(F.col("_first"), end, F.expr("INTERVAL 1 MONTH"))).alias("month")
    )
    w = Window.partitionBy("item_code", "warehouse").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    filled = months.join(last, ["item_code", "warehouse", "month"], "left").withColumn(
        "_v", F.last("_last", ignorenulls=True).over(w)
    )
    return filled.select(
        "warehouse", "item_code", "month",
        F.col("_v.qty_after_transaction").cast("decimal(18,6)").alias("qty"),
        F.col("_v.stock_value").cast("decimal(24,6)").alias("value"),
    )


def stock_balances(ledger: DataFrame) -> DataFrame:
    """Current on-hand quantity and value per item and warehouse from the ledger.

    Rows count once per name; cancelled rows add nothing. Columns: ``item_code,
    warehouse, qty, value, rows, last_posting_ts``.
    """
    rows = distinct_entries(ledger)
    live = ~F.col("is_cancelled")
    return rows.groupBy("item_code", "warehouse").agg(
        F.coalesce(F.sum(F.when(live, F.col("actual_qty"))), F.lit(0)).cast("decimal(38,6)").alias("qty"),
        F.coalesce(F.sum(F.when(live, F.col("stock_value_difference"))), F.lit(0)).cast("decimal(38,6)").alias("value"),
        F.count(F.when(live, F.lit(1))).alias("rows"),
        F.max(F.when(live, F.col("posting_ts"))).alias("last_posting_ts"),
    )
