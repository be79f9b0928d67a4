"""Fields fetched through links: a row takes values from the row its link names.

Each link is a left join to a lookup keyed by a unique column, so rows are never
multiplied; a fetched value fills an empty field (or always overwrites it, for
fields the document only mirrors). Lookups that are master data (items,
accounts, companies) are small and are broadcast by adaptive execution when their
measured size allows; document lookups (invoice headers) are shuffle joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fill_links(
    rows: DataFrame,
    lookup: DataFrame,
    link: str,
    key: str,
    fields: dict[str, str],
    overwrite: bool = False,
) -> DataFrame:
    """Fill ``fields`` (target column -> lookup column) of ``rows`` from the
    ``lookup`` row whose ``key`` equals the row's ``link``.

    A target missing from ``rows`` is added. Without ``overwrite`` an existing
    non-NULL value is kept (fetch if empty); with it the fetched value wins when the
    link resolves. Keys of ``lookup`` must be unique.
    """
    aliases = {src: f"_link_{i}" for i, src in enumerate(dict.fromkeys(fields.values()))}
    right = lookup.select(F.col(key).alias("_link_key"), *[F.col(s).alias(a) for s, a in aliases.items()])
    joined = rows.join(right, F.col(link) == F.col("_link_key"), "left")
    found = F.col("_link_key").isNotNull()
    for target, src in fields.items():
        fetched = F.col(aliases[src])
        if target not in rows.columns:
            value = fetched
        elif overwrite:
            value = F.when(found, fetched).otherwise(F.col(target))
        else:
            value = F.coalesce(F.col(target), fetched)
        joined = joined.withColumn(target, value)
    return joined.drop("_link_key", *aliases.values())


def invoice_line_links(
    invoice_lines: DataFrame, invoices: DataFrame, items: DataFrame, accounts: DataFrame, companies: DataFrame
) -> DataFrame:
    """Invoice lines with the fields their forms fetch: the item's image, the
    invoice's date, terms and company, the company's abbreviation and the tax rate
    of the line's account. Columns: the line's, then ``image, posting_date,
    payment_terms_template, company, company_abbr, account_tax_rate``.
    """
    out = fill_links(invoice_lines, items, "item_code", "name", {"image": "image"})
    out = fill_links(out, invoices, "parent", "name", {
        "posting_date": "posting_date", "payment_terms_template": "payment_terms_template", "company": "company",
    })
    out = fill_links(out, companies, "company", "company", {"company_abbr": "abbr"})
    return fill_links(out, accounts, "income_account", "name", {"account_tax_rate": "tax_rate"})


def line_defaults(
    invoice_lines: DataFrame,
    invoices: DataFrame,
    items: DataFrame,
    company_defaults: DataFrame,
    uom_factors: DataFrame | None = None,
) -> DataFrame:
    """Invoice lines with missing fields filled from item and company defaults.

    Lines with an item: ``item_name`` and ``uom`` fill from the item (its stock
    unit) when NULL; ``stock_uom`` and ``item_group`` always come from the item;
    ``conversion_factor`` is 1 for the stock unit, else the ``uom_factors`` row
    (``item_code, uom, conversion_factor``, NULL when unknown); the income or
    expense account fills from the company default of the invoice type. Lines
    without an item mirror their one unit into the other and take factor 1. Every
    line without a cost centre takes the company default. ``company_defaults``:
    ``company, income_account, expense_account, cost_center``.
    Columns: the line's plus ``stock_uom, conversion_factor, item_group``.
    """
    heads = invoices.select(F.col("name").alias("parent"), "doctype", "company")
    item_cols = items.select(
        F.col("name").alias("item_code"), F.col("item_name").alias("_item_name"),
        F.col("stock_uom").alias("_stock_uom"), F.col("item_group").alias("_item_group"),
    )
    defaults = company_defaults.select(
        "company", F.col("income_account").alias("_income"), F.col("expense_account").alias("_expense"),
        F.col("cost_center").alias("_cc"),
    )
    rows = (
        invoice_lines.join(heads, "parent", "left")
        .join(item_cols, "item_code", "left")
        .join(F.broadcast(defaults), "company", "left")
    )
    has_item = F.col("item_code").isNotNull()
    uom = F.when(has_item, F.coalesce(F.col("uom"), F.col("_stock_uom"))).otherwise(F.col("uom"))
    stock_uom = F.when(has_item, F.col("_stock_uom")).otherwise(F.col("uom"))
    rows = rows.withColumn("uom", uom).withColumn("stock_uom", stock_uom)
    if uom_factors is not None:
        rows = rows.join(uom_factors.select("item_code", "uom", F.col("conversion_factor").alias("_factor")),
                         ["item_code", "uom"], "left")
    else:
        rows = rows.withColumn("_factor", F.lit(None).cast("decimal(18,9)"))
    factor = F.when(F.col("uom") == F.col("stock_uom"), F.lit(1)).when(has_item, F.col("_factor")).otherwise(
        F.coalesce(F.col("_factor"), F.lit(1))
    )
    account = F.when(F.col("doctype") == "Purchase Invoice", F.col("_expense")).otherwise(F.col("_income"))
    out = (
        rows.withColumn("item_name", F.when(has_item, F.coalesce(F.col("item_name"), F.col("_item_name")))
                        .otherwise(F.col("item_name")))
        .withColumn("income_account", F.coalesce(F.col("income_account"), account))
        .withColumn("cost_center", F.coalesce(F.col("cost_center"), F.col("_cc")))
        .withColumn("conversion_factor", factor.cast("decimal(18,9)"))
        .withColumn("item_group", F.col("_item_group"))
    )
    return out.select(*invoice_lines.columns, "stock_uom", "conversion_factor", "item_group")
