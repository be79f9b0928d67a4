"""Jobs on taxes, advances, exchange differences and voucher changes over a folder of tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hatloom.functions.constants import values_frame
from hatloom.functions.graph import union_all
from hatloom.functions.scratch import materialize, scratch_path
from hatloom.operators import advances, exchange_journals, taxes, vouchers
from hatloom.plans.common import BOOKS_DAY, COMPANIES, companies_frame
from hatloom.sources.day_tables import write_days
from hatloom.sources.tables import Tables, read_or_empty


def gain_accounts(spark: SparkSession) -> DataFrame:
    """Accounts on which each company books exchange gains and losses."""
    rows = [(name, f"Exchange Gain - {abbr}", f"Exchange Loss - {abbr}") for name, abbr, _ in COMPANIES]
    return values_frame(spark, rows, "company string, gain_account string, loss_account string")


class Books(Tables):
    """The tables with the kinds of accounting and payment records as attributes."""

    KINDS = {
        "accounting_records": ("invoice_settings", "invoice_line_links", "tax_rows", "tax_template_rows", "pricing_matches",
                               "line_snapshots", "journal_lines"),
        "payment_records": ("payments", "payment_references", "invoice_advances", "reconciliation_rows", "deleted_vouchers",
                            "exchange_rates", "party_links"),
    }

    def __getattr__(self, name: str) -> DataFrame:
        table = next((table for table, kinds in self.KINDS.items() if name in kinds), None)
        return self.kind(table, name) if table else super().__getattr__(name)


def posting_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Books(spark, tables_dir)
    return taxes.posting_totals(t.invoices, t.invoice_lines, t.invoice_settings, t.tax_rows)


def default_tax_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Books(spark, tables_dir)
    return taxes.default_tax_rows(t.invoices, t.invoice_settings, t.tax_rows, t.tax_template_rows)


def item_tax_rows(spark: SparkSession, tables_dir: str, carry_rate: bool = False) -> DataFrame:
    t = Books(spark, tables_dir)
    return taxes.item_tax_rows(t.invoice_lines, t.invoice_line_links, t.tax_rows, carry_rate)


def merge_taxes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Taxes of returned invoices after their submitted returns."""
    t = Books(spark, tables_dir)
    returns = t.invoices.where("is_return and docstatus = 1 and return_against is not null").select(
        F.col("name").alias("_return"), F.col("return_against").alias("_target"))
    source = t.tax_rows.join(returns, F.col("parent") == F.col("_return")).withColumn("parent", F.col("_target"))
    target = t.tax_rows.join(returns.select(F.col("_target").alias("parent")), "parent", "left_semi")
    return taxes.merge_taxes(source, target)


def tax_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Books(spark, tables_dir)
    return taxes.tax_audit(t.invoices, t.invoice_settings, t.tax_rows, t.gl_accounts, t.tax_template_rows, companies_frame(spark))


def apply_pricing_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Books(spark, tables_dir)
    return taxes.apply_pricing_rules(t.invoice_lines, t.invoice_settings, t.pricing_matches)


def _candidates(t: Books, invoices: DataFrame, include_unallocated: bool = True, **options) -> DataFrame:
    return advances.advance_candidates(
        invoices, t.invoice_lines, t.journal_lines, t.payments, t.payment_references, include_unallocated, **options)


def _drafts(t: Books) -> DataFrame:
    """Invoices that may still take advances."""
    return t.invoices.where("docstatus = 0 and not is_return")


def advance_candidates(
    spark: SparkSession, tables_dir: str, payment_filter: Column | str | None = None, limit: int | None = 50
) -> DataFrame:
    """Advances to offer for draft invoices: of each group the first ``limit``."""
    t = Books(spark, tables_dir)
    return _candidates(t, _drafts(t), payment_filter=payment_filter, limit=limit)


def advance_allocation(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Books(spark, tables_dir)
    return advances.advance_allocation(_drafts(t), _candidates(t, _drafts(t)), companies_frame(spark))


def advance_allocation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allocate advances to draft invoices, with the exchange difference of each."""
    return advances.advance_fx_difference(Tables(spark, tables_dir).invoices, advance_allocation(spark, tables_dir))


def advance_fx_difference(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exchange differences of the advances that invoices have pulled in."""
    t = Books(spark, tables_dir)
    return advances.advance_fx_difference(t.invoices, t.invoice_advances.select(
        F.col("parent").alias("invoice"), "idx", "reference_type", "reference_name", "reference_row", "allocated_amount",
        F.col("ref_exchange_rate").alias("exchange_rate")))


def unclaimed_advances(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Books(spark, tables_dir)
    return advances.unclaimed_advances(_candidates(t, t.invoices.where("docstatus < 2 and not is_return"), False), t.invoice_advances)


def advance_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Books(spark, tables_dir)
    return advances.advance_reconciliation(t.invoices, t.invoice_advances, companies_frame(spark), gain_accounts(spark))


def advance_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Books(spark, tables_dir)
    return advances.advance_ledger(t.journal_lines, t.payments, t.payment_references, t.gl_accounts)


def order_advance_paid(spark: SparkSession, tables_dir: str) -> DataFrame:
    orders = Tables(spark, tables_dir).kind("order_records", "sales_orders")
    return advances.order_advance_paid(orders, advance_ledger(spark, tables_dir), companies_frame(spark))


def advance_delink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Advances of invoices after vouchers were deleted."""
    t = Books(spark, tables_dir)
    return advances.advance_delink(t.invoices, t.invoice_advances, t.deleted_vouchers)


def fx_payment_journals(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Books(spark, tables_dir)
    return exchange_journals.fx_payment_journals(t.payments, t.payment_references, t.gl_accounts, gain_accounts(spark))


def fx_reconciliation_journals(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Books(spark, tables_dir)
    return exchange_journals.fx_reconciliation_journals(t.reconciliation_rows, t.journal_lines, gain_accounts(spark))


def fx_unbooked(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exchange differences of payments and reconciliations that no journal books yet."""
    found = fx_payment_journals(spark, tables_dir).unionByName(fx_reconciliation_journals(spark, tables_dir))
    return exchange_journals.fx_unbooked(found, Books(spark, tables_dir).journal_lines)


def fx_gain_loss_booking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Journal lines for all exchange differences that are not booked yet."""
    return exchange_journals.journal_entry_lines(fx_unbooked(spark, tables_dir))


def common_party_journals(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Books(spark, tables_dir)
    return exchange_journals.common_party_journals(t.invoices, t.party_links, companies_frame(spark), t.exchange_rates)


def receivables_ageing(spark: SparkSession, tables_dir: str, as_of: dt.date = BOOKS_DAY) -> DataFrame:
    return vouchers.receivables_ageing(Tables(spark, tables_dir).invoices, as_of)


def internal_transfers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unrealised profit goes to the exchange gain account unless an invoice names another."""
    t = Books(spark, tables_dir)
    profit = gain_accounts(spark).select("company", F.col("gain_account").alias("profit_account"))
    return vouchers.internal_transfers(t.invoices, t.invoice_settings, profit)


def repost_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Books(spark, tables_dir)
    return vouchers.repost_candidates(t.line_snapshots, t.invoice_lines, ["income_account", "cost_center"])


OWN = ("voucher_type", "voucher_no")
AGAINST = ("against_type", "against_no")
ORDER = ("order_type", "order_name")


def voucher_ledgers(spark: SparkSession, tables_dir: str) -> dict[str, tuple[DataFrame, list[tuple[str, str]]]]:
    """Tables that deleted vouchers leave rows in, with the columns by which a row names one.

    Each has a ``day`` that it is stored under: the first of the posting month, so that years
    of postings make few partitions.
    """
    t = Books(spark, tables_dir)

    def month(date: str) -> Column:
        return F.trunc(date, "month").alias("day")

    paid = t.payments.select(F.col("name").alias("voucher_no"), "company", "party_type", "party", "posting_date")
    payments = t.payment_references.select(
        F.lit("Payment Entry").alias("voucher_type"), F.col("parent").alias("voucher_no"), F.col("reference_doctype").alias("against_type"),
        F.col("reference_name").alias("against_no"), "allocated_amount").join(paid, "voucher_no")
    dated = t.journal_lines.select(F.col("journal").alias("voucher_no"), "posting_date").unionByName(
        paid.select("voucher_no", "posting_date")).groupBy("voucher_no").agg(F.min("posting_date").alias("posting_date"))
    return {
        "general": (t.gl_lines.select("*", month("posting_date")), [OWN]),
        "stock": (t.stock_ledger.select("*", month("posting_ts")), [OWN]),
        "payment": (payments.select("*", month("posting_date")), [OWN, AGAINST]),
        "advance": (advance_ledger(spark, tables_dir).join(dated, "voucher_no", "left").select("*", month("posting_date")), [OWN, ORDER]),
    }


def voucher_purge(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store the general, stock, payment and advance ledgers under ``out_dir`` (by default a new
    folder under the checkpoint directory) and remove deleted vouchers from them.

    Returns rows per ledger and voucher type before and after.
    """
    out, deleted = out_dir or scratch_path(spark, "ledgers"), Books(spark, tables_dir).deleted_vouchers
    found = []
    for name, (rows, references) in voucher_ledgers(spark, tables_dir).items():
        path, rows = f"{out}/{name}", materialize(rows)
        write_days(rows, path)
        left = vouchers.purge_stored(read_or_empty(spark, path, rows.schema), path, deleted, references)
        sides = rows.select("voucher_type", F.lit(1).alias("before"), F.lit(0).alias("after")).unionByName(
            left.select("voucher_type", F.lit(0).alias("before"), F.lit(1).alias("after")))
        found.append(sides.groupBy(F.lit(name).alias("ledger"), "voucher_type").agg(
            F.sum("before").alias("rows_before"), F.sum("after").alias("rows_after")))
    return union_all(found)


def cancellation_cascade(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Books(spark, tables_dir)
    return vouchers.cancellation_cascade(
        t.invoices, t.journal_lines, t.kind("order_records", "sales_orders"), t.kind("order_records", "purchase_order_lines"))
