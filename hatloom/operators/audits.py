"""Data-quality audits: every violation of a rule as a row, table-wide.

Each audit evaluates all of its rules in one pass and emits one row per failed
rule (an array of optional rule names, exploded), instead of stopping at the first
bad field of one document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _failed(rules: list[tuple[str, Column]]) -> Column:
    return F.filter(
        F.array(*[F.when(cond, F.lit(name)) for name, cond in rules]), lambda r: r.isNotNull()
    )


def currency_audit(invoices: DataFrame, accounts: DataFrame, companies: DataFrame) -> DataFrame:
    """Invoices whose exchange rate or party account currency is inconsistent.

    Rules: ``rate_missing`` (NULL or 0), ``rate_one_foreign`` (foreign currency at
    rate 1), ``rate_not_one_home`` (company currency at a rate other than 1),
    ``third_currency`` (party account in neither the invoice nor the company
    currency), ``party_currency_mismatch`` (stored party currency differs from the
    account's). Unknown accounts fail neither account rule.
    Columns: ``doctype, name, rule``.
    """
    acc = accounts.select(F.col("name").alias("party_account"), F.col("account_currency").alias("_acc_cur"))
    home = companies.select("company", F.col("default_currency").alias("_home"))
    docs = invoices.join(F.broadcast(home), "company", "left").join(acc, "party_account", "left")
    rate = F.col("conversion_rate")
    rules = [
        ("rate_missing", rate.isNull() | (rate == 0)),
        ("rate_one_foreign", (F.col("currency") != F.col("_home")) & (rate == 1)),
        ("rate_not_one_home", (F.col("currency") == F.col("_home")) & (rate != 1)),
        ("third_currency", (F.col("_acc_cur") != F.col("currency")) & (F.col("_acc_cur") != F.col("_home"))),
        ("party_currency_mismatch", F.col("party_account_currency") != F.col("_acc_cur")),
    ]
    rules = [(n, F.coalesce(c, F.lit(False))) for n, c in rules]
    return docs.select("doctype", "name", F.explode(_failed(rules)).alias("rule"))


def line_audit(invoices: DataFrame, invoice_lines: DataFrame) -> DataFrame:
    """Invoice lines and invoices that break quantity and total rules.

    ``zero_qty``: qty 0 or NULL except on debit notes; ``missing_item``: NULL item
    code; ``orphan_line``: the parent is no invoice; ``negative_total``: a
    non-return with a negative grand total. Columns: ``doctype, name, idx, rule``.
    """
    heads = invoices.select(
        F.col("name").alias("parent"), "doctype", F.col("is_debit_note").alias("_debit_note"), F.lit(True).alias("_found")
    )
    lines = invoice_lines.join(heads, "parent", "left")
    line_rules = [
        ("zero_qty", (F.coalesce(F.col("qty"), F.lit(0)) == 0) & ~F.coalesce(F.col("_debit_note"), F.lit(False))),
        ("missing_item", F.col("item_code").isNull()),
        ("orphan_line", F.col("_found").isNull()),
    ]
    per_line = lines.select(
        "doctype", F.col("parent").alias("name"), "idx", F.explode(_failed(line_rules)).alias("rule")
    )
    per_doc = invoices.where(~F.col("is_return") & (F.col("grand_total") < 0)).select(
        "doctype", "name", F.lit(None).cast("int").alias("idx"), F.lit("negative_total").alias("rule")
    )
    return per_line.unionByName(per_doc)


def party_audit(
    invoices: DataFrame, invoice_lines: DataFrame, suppliers: DataFrame | None = None, as_of=None
) -> DataFrame:
    """Party rules of invoices: blocked suppliers, return accounts, line accounts.

    ``supplier_on_hold``: a purchase invoice of a supplier on hold for ``All`` or
    ``Invoices`` with no release date or one on or after ``as_of`` (checked only
    when ``suppliers``: ``name, on_hold, hold_type, release_date`` is given);
    ``return_account_mismatch``: a return whose party account differs from that of
    the invoice it returns; ``line_posts_to_party_account``: a line whose income or
    expense account is the invoice's party account.
    Columns: ``doctype, name, idx, rule``.
    """
    heads = invoices.select("name", "doctype", "party", "party_account", "is_return", "return_against", "posting_date")
    originals = invoices.select(
        F.col("name").alias("return_against"), F.col("doctype").alias("_orig_type"),
        F.col("party_account").alias("_orig_account"),
    )
    returns = heads.where(F.col("is_return") & F.col("return_against").isNotNull()).join(
        originals, "return_against"
    ).where((F.col("_orig_type") == F.col("doctype")) & (F.col("_orig_account") != F.col("party_account"))).select(
        "doctype", "name", F.lit(None).cast("int").alias("idx"), F.lit("return_account_mismatch").alias("rule")
    )
    lines = invoice_lines.select("parent", "idx", "income_account").join(
        heads.select(F.col("name").alias("parent"), "doctype", "party_account"), "parent"
    ).where(F.col("income_account") == F.col("party_account")).select(
        "doctype", F.col("parent").alias("name"), "idx", F.lit("line_posts_to_party_account").alias("rule")
    )
    out = returns.unionByName(lines)
    if suppliers is not None:
        day = F.lit(as_of).cast("date") if as_of is not None else F.current_date()
        blocked = suppliers.where(
            F.col("on_hold") & F.col("hold_type").isin("All", "Invoices")
            & (F.col("release_date").isNull() | (day <= F.col("release_date")))
        ).select(F.col("name").alias("party"))
        held = heads.where(F.col("doctype") == "Purchase Invoice").join(blocked, "party", "left_semi").select(
            "doctype", "name", F.lit(None).cast("int").alias("idx"), F.lit("supplier_on_hold").alias("rule")
        )
        out = out.unionByName(held)
    return out


def schedule_audit(invoices: DataFrame, schedules: DataFrame, order_dates: DataFrame | None = None) -> DataFrame:
    """Payment schedule rules of invoices (point-of-sale sales invoices exempt).

    ``duplicate_due_date``: a schedule row whose due date an earlier row of the same
    invoice already has; ``missing_due_date``: a sales invoice without a due date;
    ``schedule_above_payable``: schedule total more than 0.1 above the payable in
    either currency (a shortfall passes); ``due_before_order``: a schedule row that is due
    before the invoice's latest order was placed (``order_dates``: ``invoice,
    order_date``). ``invoices`` carry ``payable,
    base_payable`` (``receivables.payable_amounts``); ``schedules``: ``invoice, idx,
    due_date, payment_amount, base_payment_amount``.
    Columns: ``doctype, name, idx, rule``.
    """
    docs = invoices.where(~((F.col("doctype") == "Sales Invoice") & F.col("is_pos")))
    keys = docs.select(F.col("name").alias("invoice"), "doctype", "payable", "base_payable")
    rows = schedules.join(keys, "invoice")
    # The join leaves rows clustered by invoice, which the window and the totals
    # below both reuse; an invoice has only a handful of schedule rows.
    earlier = Window.partitionBy("invoice", "due_date").orderBy("idx")
    duplicates = rows.withColumn("_n", F.row_number().over(earlier)).where(
        F.col("_n") > 1
    ).select(
        "doctype", F.col("invoice").alias("name"), "idx", F.lit("duplicate_due_date").alias("rule")
    )
    totals = rows.groupBy("invoice", "doctype", "payable", "base_payable").agg(
        F.sum(F.round("payment_amount", 2)).alias("_total"), F.sum(F.round("base_payment_amount", 2)).alias("_base")
    )
    above = totals.where(
        (F.round("_total", 2) - F.round("payable", 2) > 0.1) | (F.round("_base", 2) - F.round("base_payable", 2) > 0.1)
    ).select("doctype", F.col("invoice").alias("name"), F.lit(None).cast("int").alias("idx"),
             F.lit("schedule_above_payable").alias("rule"))
    missing = docs.where((F.col("doctype") == "Sales Invoice") & F.col("due_date").isNull()).select(
        "doctype", "name", F.lit(None).cast("int").alias("idx"), F.lit("missing_due_date").alias("rule")
    )
    found = duplicates.unionByName(above).unionByName(missing)
    if order_dates is None:
        return found
    latest = order_dates.groupBy("invoice").agg(F.max("order_date").alias("_ordered"))
    early = rows.join(latest, "invoice").where(F.col("due_date") < F.col("_ordered"))
    return found.unionByName(early.select("doctype", F.col("invoice").alias("name"), "idx", F.lit("due_before_order").alias("rule")))
