"""Cost of goods: factory cost pools allocated to sold items by quantity share.

The general ledger is the large input. It is filtered in the scan (company,
period, cost centre), reduced to one row per account by a partial aggregate, and
only then joined to the account closure, which is master data. The allocation
joins the per-item sales to a one-row table of pools and totals, so no shuffle
grows with the number of items beyond the sales aggregate itself.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hatloom.functions.constants import values_frame
from hatloom.operators.hierarchy import COST_CATEGORIES

CATEGORY_NAMES = [c for c, _ in COST_CATEGORIES]


def _company_abbr(companies: DataFrame, company: str) -> DataFrame:
    return companies.where(F.col("company") == company).select("abbr")


def cost_pools(
    gl_lines: DataFrame,
    closure: DataFrame,
    companies: DataFrame,
    company: str,
    from_date: _dt.date | str,
    to_date: _dt.date | str,
    cost_center: str | None = None,
) -> DataFrame:
    """Per cost category, the debit booked in the company and period to its accounts.

    Sums ``debit_in_account_currency`` of the company's ledger lines dated within
    ``[from_date, to_date]`` (and on ``cost_center`` if given) over each category's
    account closure. Cancelled lines and credits are not excluded. An account is
    counted once per category and may count in several. Every category gets a row
    (0 when nothing was booked). Columns: ``category, pool``.
    """
    lines = gl_lines.where(
        (F.col("company") == company)
        & F.col("posting_date").between(F.lit(from_date).cast("date"), F.lit(to_date).cast("date"))
    )
    if cost_center is not None:
        lines = lines.where(F.col("cost_center") == cost_center)
    per_account = lines.groupBy("account").agg(F.sum("debit_in_account_currency").alias("debit"))
    cats = closure.join(_company_abbr(companies, company), "abbr", "left_semi").select("category", "account")
    per_category = (
        cats.join(per_account, "account").groupBy("category").agg(F.sum("debit").alias("pool"))
    )
    all_cats = values_frame(gl_lines.sparkSession, [(c,) for c in CATEGORY_NAMES], "category string")
    return all_cats.join(per_category, "category", "left").select(
        "category", F.coalesce(F.col("pool"), F.lit(0)).cast("decimal(38,6)").alias("pool")
    )


def sales_qty_by_item(
    invoices: DataFrame,
    invoice_lines: DataFrame,
    company: str,
    from_date: _dt.date | str,
    to_date: _dt.date | str,
    submitted_only: bool = False,
) -> DataFrame:
    """Invoiced sales quantity per item for a company and period.

    Lines of Sales Invoices of ``company`` posted in ``[from_date, to_date]``, any
    docstatus unless ``submitted_only``; returns count with their negative qty.
    A NULL item code is its own row. Columns: ``item_code, qty``.
    """
    heads = invoices.where(
        (F.col("doctype") == "Sales Invoice")
        & (F.col("company") == company)
        & F.col("posting_date").between(F.lit(from_date).cast("date"), F.lit(to_date).cast("date"))
    )
    if submitted_only:
        heads = heads.where(F.col("docstatus") == 1)
    lines = invoice_lines.join(heads.select(F.col("name").alias("parent")), "parent", "left_semi")
    return lines.groupBy("item_code").agg(F.sum("qty").cast("decimal(38,6)").alias("qty"))


def cogs_allocation(sales_qty: DataFrame, pools: DataFrame) -> DataFrame:
    """Allocate each pool to items by quantity share, plus a ``Total`` row.

    ``category = qty / total_qty * pool`` (a total of 0 counts as 1); ``total`` sums
    the categories; ``cost_of_goods = total / qty`` (0 when qty is 0). The Total row
    sums every column and divides its total by the total quantity.
    Columns: ``item_code, <nine categories>, total, total_qty, cost_of_goods``.
    """
    pool_row = pools.groupBy().pivot("category", CATEGORY_NAMES).agg(
        F.first(F.col("pool").cast("double"))
    )
    pool_row = pool_row.select(*[F.coalesce(F.col(c), F.lit(0.0)).alias(f"_pool_{c}") for c in CATEGORY_NAMES])
    qty_total = sales_qty.agg(F.sum("qty").alias("_all_qty"))
    factors = pool_row.crossJoin(qty_total)  # one row by construction

    rows = sales_qty.crossJoin(F.broadcast(factors))
    share = F.col("qty").cast("double") / F.when(
        F.coalesce(F.col("_all_qty"), F.lit(0)) == 0, F.lit(1.0)
    ).otherwise(F.col("_all_qty").cast("double"))
    cat_cols = [(share * F.col(f"_pool_{c}")).alias(c) for c in CATEGORY_NAMES]
    items = rows.select("item_code", "qty", *cat_cols)
    total = sum((F.col(c) for c in CATEGORY_NAMES[1:]), F.col(CATEGORY_NAMES[0]))
    items = items.select(
        "item_code", *CATEGORY_NAMES, total.alias("total"), F.col("qty").alias("total_qty")
    )
    items = items.withColumn(
        "cost_of_goods",
        F.when(F.col("total_qty") == 0, F.lit(0.0)).otherwise(F.col("total") / F.col("total_qty").cast("double")),
    )
    summary = items.agg(
        *[F.coalesce(F.sum(c), F.lit(0.0)).alias(c) for c in CATEGORY_NAMES],
        F.coalesce(F.sum("total"), F.lit(0.0)).alias("total"),
        F.coalesce(F.sum("total_qty"), F.lit(0)).cast("decimal(38,6)").alias("total_qty"),
    ).select(
        F.lit("Total").alias("item_code"),
        *CATEGORY_NAMES,
        "total",
        "total_qty",
        F.when(F.col("total_qty") == 0, F.lit(0.0))
        .otherwise(F.col("total") / F.col("total_qty").cast("double"))
        .alias("cost_of_goods"),
    )
    return items.select(
        "item_code", *CATEGORY_NAMES, "total",
        F.col("total_qty").cast("decimal(38,6)").alias("total_qty"), "cost_of_goods",
    ).unionByName(summary)


def cogs_report(
    gl_lines: DataFrame,
    closure: DataFrame,
    companies: DataFrame,
    invoices: DataFrame,
    invoice_lines: DataFrame,
    company: str | None,
    from_date: _dt.date | str | None,
    to_date: _dt.date | str | None,
    cost_center: str | None = None,
) -> DataFrame:
    """What each sold item cost to make in a period: pools allocated by quantity share.

    Company and both dates are required.
    """
    if not company or not from_date or not to_date:
        raise ValueError("cogs_report needs a company, a from_date and a to_date")
    pools = cost_pools(gl_lines, closure, companies, company, from_date, to_date, cost_center)
    sales = sales_qty_by_item(invoices, invoice_lines, company, from_date, to_date)
    return cogs_allocation(sales, pools)
