"""Invoice, ledger and audit jobs over a folder of tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hatloom.functions.scratch import scratch_path
from hatloom.functions.constants import values_frame
from hatloom.operators import audits, ledger, links, numbering, orders, receivables
from hatloom.plans.common import BOOKS_DAY, COMPANIES, FIRST_DAY, LAST_DAY, SERIES_TEMPLATES, companies_frame
from hatloom.sources.numbers import reserve_numbers
from hatloom.sources.tables import Tables


def payment_term_instalments(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return receivables.payment_term_instalments(t.invoices, receivables.payment_terms_frame(spark))


def invoice_status_refresh(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, day: dt.date = BOOKS_DAY
) -> DataFrame:
    """Statuses as of ``day``; the changed ones are written back to
    ``out_dir`` (default: a new folder under the checkpoint directory)."""
    t = Tables(spark, tables_dir)
    result = receivables.invoice_status_refresh(t.invoices, receivables.payment_terms_frame(spark), day)
    out = out_dir or scratch_path(spark, "invoice-status")
    result.write.mode("overwrite").parquet(f"{out}/all")
    refreshed = spark.read.parquet(f"{out}/all")
    refreshed.where(F.col("new_status") != F.col("status")).select(
        F.col("invoice").alias("name"), F.col("new_status").alias("status")
    ).write.mode("overwrite").parquet(f"{out}/status_updates")
    return refreshed


def customer_sales_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return receivables.customer_sales_monthly(Tables(spark, tables_dir).invoices)


def distinct_buyers_per_item(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return receivables.distinct_buyers_per_item(t.invoices, t.invoice_lines)


def debit_credit_note_report(
    spark: SparkSession, tables_dir: str, from_date: dt.date = FIRST_DAY, to_date: dt.date = LAST_DAY
) -> DataFrame:
    """Return and debit notes of every customer over the whole period."""
    t = Tables(spark, tables_dir)
    return receivables.debit_credit_notes(t.invoices, t.invoice_lines, None, from_date, to_date)


def debit_credit_summary(
    spark: SparkSession, tables_dir: str, from_date: dt.date = FIRST_DAY, to_date: dt.date = LAST_DAY
) -> DataFrame:
    """Notes per order over the whole period, with the value of its rate changes."""
    t = Tables(spark, tables_dir)
    notes = receivables.debit_credit_notes(t.invoices, t.invoice_lines, None, from_date, to_date)
    changes = orders.order_rate_adjustment(t.kind("order_records", "sales_order_lines"), t.kind("order_records", "versions"))
    return receivables.debit_credit_summary(notes, changes)


def gl_trial_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return ledger.gl_trial_balance(t.gl_lines, t.gl_accounts)


def voucher_balance_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ledger.voucher_balance_audit(Tables(spark, tables_dir).gl_lines)


def precision_loss_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ledger.precision_loss_entries(Tables(spark, tables_dir).invoices, companies_frame(spark))


def group_similar_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ledger.group_similar_items(Tables(spark, tables_dir).invoice_lines)


def currency_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return audits.currency_audit(t.invoices, t.gl_accounts, companies_frame(spark))


def line_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return audits.line_audit(t.invoices, t.invoice_lines)


def document_period_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stamp work orders and invoices with their period; documents without a
    readable date are written to a reject table under ``out_dir``."""
    t = Tables(spark, tables_dir)
    docs = numbering.work_order_and_invoice_dates(t.work_orders, t.invoices)
    stamped, rejects = numbering.document_periods(docs)
    out = out_dir or scratch_path(spark, "document-periods")
    rejects.write.mode("overwrite").parquet(f"{out}/rejects")
    return stamped


def paid_amounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return receivables.paid_amounts(t.invoices, t.gl_accounts)


def payment_schedules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Schedules from each invoice's template, or one 100% row without one."""
    t = Tables(spark, tables_dir)
    return receivables.payment_schedules(t.invoices, receivables.payment_terms_frame(spark), companies_frame(spark))


def schedule_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audit the instalments each invoice's template gives on its grand total
    against what the invoice leaves payable."""
    t = Tables(spark, tables_dir)
    terms = receivables.payment_terms_frame(spark)
    invoices = receivables.payable_amounts(t.invoices.where(F.col("docstatus") < 2), companies_frame(spark))
    schedules = receivables.payment_term_instalments(t.invoices, terms).select(
        "invoice", F.col("term").alias("idx"), "due_date", "payment_amount", "base_payment_amount"
    )
    orders = t.kind("order_records", "sales_orders").select(F.col("name").alias("sales_order"), F.col("transaction_date").alias("order_date"))
    ordered = t.invoice_lines.select(F.col("parent").alias("invoice"), "sales_order").join(orders, "sales_order").drop("sales_order")
    return audits.schedule_audit(invoices, schedules, ordered)


def party_audit(spark: SparkSession, tables_dir: str, day: dt.date = BOOKS_DAY) -> DataFrame:
    """Party rules of all invoices; suppliers count as on hold if they are on ``day``."""
    t = Tables(spark, tables_dir)
    return audits.party_audit(t.invoices, t.invoice_lines, t.kind("payment_records", "supplier_holds"), day)


def default_cost_centers(spark: SparkSession) -> DataFrame:
    """Each company's main cost centre, named by the chart's "<label> - <abbr>" convention."""
    return values_frame(spark, [(name, f"Main - {abbr}") for name, abbr, _ in COMPANIES], "company string, cost_center string")


# Month in which each company's fiscal year starts.
FISCAL_YEAR_START = [("Harbourline Headwear Pty Ltd", 7), ("Harbourline Knitworks Co", 1)]


def gl_enrichment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ledger lines with fiscal year, subtype, cost centre and currency amounts;
    fiscal years come from each company's start month over the ledger's span."""
    t = Tables(spark, tables_dir)
    starts = values_frame(spark, FISCAL_YEAR_START, "company string, start_month int")
    years = ledger.fiscal_years(t.gl_lines, starts)
    centres = default_cost_centers(spark)
    return ledger.gl_enrichment(t.gl_lines, t.invoices, t.gl_accounts, companies_frame(spark), years, centres)


def discount_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Discounts of invoices that name a discount account, for their lines and as a whole."""
    t = Tables(spark, tables_dir)
    accounts = t.kind("accounting_records", "invoice_settings").select(
        "name", "discount_account", F.col("discount_account").alias("additional_discount_account"))
    return ledger.discount_entries(t.invoices, t.invoice_lines, accounts, default_cost_centers(spark))


def company_defaults(spark: SparkSession) -> DataFrame:
    """Default income and expense accounts and cost centre of each company, named
    by the chart's "<label> - <abbr>" convention."""
    rows = [(name, f"Sales - {abbr}", f"Cost of Goods Sold - {abbr}", f"Main - {abbr}") for name, abbr, _ in COMPANIES]
    return values_frame(spark, rows, "company string, income_account string, expense_account string, cost_center string")


def line_defaults(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return links.line_defaults(t.invoice_lines, t.invoices, t.item_master, company_defaults(spark))


def linked_field_fill(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return links.invoice_line_links(t.invoice_lines, t.invoices, t.item_master, t.gl_accounts, companies_frame(spark))


def _series_documents(spark: SparkSession, t: Tables) -> DataFrame:
    """Work orders and invoices with company, period date, creation and the series
    template of their type."""
    wo = t.work_orders.select(
        F.lit("Work Order").alias("doctype"), "name", "company",
        numbering.read_document_date(F.col("planned_start_date"), "timestamp").alias("period_date"), "creation",
    )
    inv = t.invoices.select(
        "doctype", "name", "company", numbering.read_document_date(F.col("posting_date"), "date").alias("period_date"),
        "creation",
    )
    templates = values_frame(spark, SERIES_TEMPLATES, "doctype string, naming_series string")
    return wo.unionByName(inv).join(F.broadcast(templates), "doctype", "left")


def naming_series(spark: SparkSession, tables_dir: str, local_company: str | None = None) -> DataFrame:
    """The series of every work order and invoice after the naming hooks."""
    t = Tables(spark, tables_dir)
    return numbering.naming_series(_series_documents(spark, t), local_company).select(
        "doctype", "name", "naming_series", "custom_id_year", "custom_id_month"
    )


def document_numbering(
    spark: SparkSession, tables_dir: str, local_company: str | None = None, store: str | None = None
) -> DataFrame:
    """Number every work order and invoice within its series prefix; names that
    already follow the prefix keep their number and set the counter. Numbers and counters
    are kept in ``store`` (by default a new folder under the checkpoint directory), where the
    next run goes on after them."""
    t = Tables(spark, tables_dir)
    docs = numbering.naming_series(_series_documents(spark, t), local_company)
    return reserve_numbers(docs, companies_frame(spark), store or scratch_path(spark, "numbers"))


def conversion_rates(spark: SparkSession, tables_dir: str, force_purchase_rate: bool = True) -> DataFrame:
    """Exchange rates of every invoice; purchase invoices take the day's dated
    rate, which is built from the rates the submitted invoices used."""
    t = Tables(spark, tables_dir)
    companies = companies_frame(spark)
    rates = receivables.dated_rates(t.invoices, companies)
    return receivables.conversion_rates(t.invoices, companies, rates, force_purchase_rate)
