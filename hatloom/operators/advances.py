"""Advances of customers and suppliers: found, allocated to invoices, reconciled and summed up."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MONEY = "decimal(24,6)"
ORDER_TYPES = ("Sales Order", "Purchase Order")


def _total(base: Column) -> Column:
    """An invoice's total, rounded if it has a rounded one, in base currency where ``base``."""
    def one(rounded: str, grand: str) -> Column:
        return F.when(F.coalesce(F.col(rounded), F.lit(0)) != 0, F.col(rounded)).otherwise(F.col(grand))

    return F.when(base, one("base_rounded_total", "base_grand_total")).otherwise(one("rounded_total", "grand_total"))


def _home(companies: DataFrame) -> DataFrame:
    return F.broadcast(companies.select("company", F.col("default_currency").alias("_home")))


def _first(advances: DataFrame, keys: list[str], limit: int | None) -> DataFrame:
    """The first ``limit`` advances of each group of each key; Spark drops the others before it
    shuffles, so a party with very many advances is no burden."""
    if limit is None:
        return advances
    order = Window.partitionBy(*keys, "source").orderBy("posting_date", "reference_name", "reference_row")
    return advances.withColumn("_place", F.row_number().over(order)).where(F.col("_place") <= limit).drop("_place")


def advance_candidates(
    invoices: DataFrame, invoice_lines: DataFrame, journal_lines: DataFrame, payments: DataFrame, references: DataFrame,
    include_unallocated: bool = True, payment_filter: Column | str | None = None, limit: int | None = None,
) -> DataFrame:
    """Submitted advances that the given invoices could use, from their party and account.

    Group 1 are journal lines that refer to nothing or to an order of the invoice, group 2
    payments allocated to its orders, group 3 what payments have left unallocated
    (``include_unallocated`` False leaves out all that name no order). ``payment_filter`` is a
    condition on ``payments`` (company, name, dates, cost centre, amounts). With a ``limit``, an
    invoice gets the first so many advances of each group, by date, then name and row. Those
    that name no order are the same for all invoices of a party, so they are cut down to the
    limit before they meet the invoices.
    Columns: invoice, source (1-3), posting_date, reference_type, reference_name,
    reference_row, against_order, amount, exchange_rate.
    """
    docs = invoices.select(F.col("name").alias("invoice"), "company", "party_type", "party", F.col("party_account").alias("account"))
    orders = docs.join(invoice_lines.where("sales_order is not null").select(F.col("parent").alias("invoice"), F.col("sales_order").alias("against_order")).distinct(), "invoice")
    party = ["company", "party_type", "party", "account"]
    booked = F.when(F.col("party_type") == "Customer", F.col("credit_in_account_currency")).otherwise(F.col("debit_in_account_currency"))
    journals = journal_lines.where("docstatus = 1 and is_advance").select(
        *party, F.lit(1).alias("source"), "posting_date", F.lit("Journal Entry").alias("reference_type"), F.col("journal").alias("reference_name"),
        F.col("name").alias("reference_row"), F.col("reference_name").alias("against_order"), booked.alias("amount"), "exchange_rate")
    own = F.when(F.col("payment_type") == "Receive", F.col("paid_from")).otherwise(F.col("paid_to"))
    if payment_filter is not None:
        payments = payments.where(payment_filter)
    paid = payments.where("docstatus = 1").select(
        *party[:3], own.alias("account"), "posting_date", F.lit("Payment Entry").alias("reference_type"), F.col("name").alias("reference_name"),
        "exchange_rate", "unallocated_amount")
    on_orders = paid.join(references.where(F.col("reference_doctype").isin(*ORDER_TYPES)).select(
        F.col("parent").alias("reference_name"), F.col("name").alias("reference_row"), F.col("reference_name").alias("against_order"),
        F.col("allocated_amount").alias("amount")), "reference_name").withColumn("source", F.lit(2)).drop("unallocated_amount")
    found = orders.join(journals.where("against_order is not null").unionByName(on_orders), [*party, "against_order"])
    if include_unallocated:
        free = paid.withColumnRenamed("unallocated_amount", "amount").withColumns(
            {"source": F.lit(3), "reference_row": F.lit(None).cast("string"), "against_order": F.lit(None).cast("string")})
        free = _first(journals.where("against_order is null").unionByName(free).where("amount > 0"), party, limit)
        found = found.unionByName(docs.join(free, party))
    return _first(found.where("amount > 0"), ["invoice"], limit).select(
        "invoice", "source", "posting_date", "reference_type", "reference_name", "reference_row", "against_order", "amount", "exchange_rate")


def advance_allocation(invoices: DataFrame, candidates: DataFrame, companies: DataFrame) -> DataFrame:
    """Fill each invoice's total from its advances, in order of group and date.

    An advance gives what the invoice still lacks, 0 once it is covered. The total is in
    company currency if the party's account is. Invoices don't compete for an advance.
    """
    totals = invoices.join(_home(companies), "company", "left").select(
        F.col("name").alias("invoice"), _total(F.col("party_account_currency") == F.col("_home")).alias("_total"))
    order = Window.partitionBy("invoice").orderBy("source", "posting_date", "reference_name", "reference_row")
    rows = candidates.join(totals, "invoice").withColumn("_sum", F.sum("amount").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    covered = F.greatest(F.least("_total", "_sum"), F.lit(0))
    before = F.greatest(F.least(F.col("_total"), F.col("_sum") - F.col("amount")), F.lit(0))
    return rows.withColumn("allocated_amount", (covered - before).cast(MONEY)).drop("_total", "_sum")


def advance_fx_difference(invoices: DataFrame, advances: DataFrame) -> DataFrame:
    """``advances`` (invoice, allocated_amount, exchange_rate, ...) with exchange_gain_loss.

    The difference between the advance's and the invoice's rate counts if the invoice has a
    rate other than 1 and the party's account is in its currency; else it is 0.
    """
    docs = invoices.select(F.col("name").alias("invoice"), F.col("conversion_rate").alias("_rate"),
                           (F.col("party_account_currency") == F.col("currency")).alias("_same"))
    gain = F.when((F.col("_rate") != 1) & F.col("_same"), F.round(F.col("allocated_amount") * (F.col("exchange_rate") - F.col("_rate")), 2))
    return advances.join(docs, "invoice").withColumn("exchange_gain_loss", F.coalesce(gain, F.lit(0)).cast(MONEY)).drop("_rate", "_same")


def unclaimed_advances(candidates: DataFrame, invoice_advances: DataFrame) -> DataFrame:
    """Advances on an invoice's orders that the invoice did not pull in."""
    used = invoice_advances.select(F.col("parent").alias("invoice"), "reference_type", "reference_name").distinct()
    return candidates.where("against_order is not null").join(used, ["invoice", "reference_type", "reference_name"], "left_anti")


def advance_reconciliation(invoices: DataFrame, invoice_advances: DataFrame, companies: DataFrame, gain_accounts: DataFrame) -> DataFrame:
    """A reconciliation row for each advance that a submitted invoice uses.

    In company currency the rate is 1 and the total the base total. ``gain_accounts``:
    company, gain_account, loss_account; differences go to the account of their sign.
    """
    used = advance_fx_difference(invoices.where("docstatus = 1"), invoice_advances.where("allocated_amount > 0").select(
        F.col("parent").alias("invoice"), "reference_type", "reference_name", "reference_row", "advance_amount", "allocated_amount",
        F.col("ref_exchange_rate").alias("exchange_rate"))).drop("exchange_rate")
    local = F.col("party_account_currency") == F.col("_home")
    docs = invoices.join(_home(companies), "company", "left").join(F.broadcast(gain_accounts), "company", "left").select(
        F.col("name").alias("invoice"), "doctype", "company", "party_type", "party", F.col("party_account").alias("account"),
        F.when(local, 1).otherwise(F.col("conversion_rate")).cast("decimal(18,9)").alias("exchange_rate"), _total(local).alias("grand_total"),
        "outstanding_amount", "gain_account", "loss_account")
    gains = (F.col("exchange_gain_loss") > 0) == (F.col("party_type") == "Customer")
    return used.join(docs, "invoice").withColumns({
        "side": F.when(F.col("party_type") == "Customer", "credit").otherwise("debit"),
        "difference_account": F.when(gains, F.col("gain_account")).otherwise(F.col("loss_account")),
    }).drop("gain_account", "loss_account")


def advance_ledger(journal_lines: DataFrame, payments: DataFrame, references: DataFrame, accounts: DataFrame) -> DataFrame:
    """Signed ledger of advances on orders: company, voucher_type, voucher_no, order_type, order_name, event, amount.

    A submitted voucher adds its amount; a cancelled one adds it and takes it back.
    """
    receivable = accounts.where("account_type = 'Receivable'").select(F.col("name").alias("account"), F.lit(True).alias("_receivable"))
    journals = journal_lines.where(F.col("reference_type").isin(*ORDER_TYPES)).join(receivable, "account", "left").select(
        "company", "docstatus", F.lit("Journal Entry").alias("voucher_type"), F.col("journal").alias("voucher_no"),
        F.col("reference_type").alias("order_type"), F.col("reference_name").alias("order_name"),
        F.when(F.col("_receivable"), F.col("credit_in_account_currency")).otherwise(F.col("debit_in_account_currency")).alias("amount")).where("amount > 0")
    paid = references.where(F.col("reference_doctype").isin(*ORDER_TYPES)).select(
        F.col("parent").alias("voucher_no"), F.col("reference_doctype").alias("order_type"), F.col("reference_name").alias("order_name"),
        F.col("allocated_amount").alias("amount"),
    ).join(payments.select(F.col("name").alias("voucher_no"), "company", "docstatus"), "voucher_no").withColumn("voucher_type", F.lit("Payment Entry"))
    events = F.when(F.col("docstatus") == 2, F.array(F.lit("Submit"), F.lit("Cancel"))).otherwise(F.array(F.lit("Submit")))
    return journals.unionByName(paid).where("docstatus > 0").withColumn("event", F.explode(events)).select(
        "company", "voucher_type", "voucher_no", "order_type", "order_name", "event",
        F.when(F.col("event") == "Cancel", -F.col("amount")).otherwise(F.col("amount")).cast(MONEY).alias("amount"))


def order_advance_paid(orders: DataFrame, ledger: DataFrame, companies: DataFrame) -> DataFrame:
    """Advance paid per order and company; ``exceeds_order`` flags more than the order's
    total, for orders in company currency only."""
    paid = ledger.groupBy("company", F.col("order_name").alias("name")).agg(F.abs(F.sum("amount")).cast(MONEY).alias("advance_paid"))
    totals = orders.join(_home(companies), "company", "left").select("name", "grand_total", (F.col("currency") == F.col("_home")).alias("_local"))
    return paid.join(totals, "name", "left").select(
        F.col("name").alias("sales_order"), "company", "advance_paid", "grand_total",
        F.coalesce(F.col("_local") & (F.col("advance_paid") > F.col("grand_total")), F.lit(False)).alias("exceeds_order"))


def advance_delink(invoices: DataFrame, invoice_advances: DataFrame, unlinked: DataFrame) -> DataFrame:
    """Total advance of each invoice with advances, once those that allocate nothing or come
    from ``unlinked`` vouchers (voucher_type, voucher_no) are removed."""
    gone = unlinked.select(F.col("voucher_type").alias("reference_type"), F.col("voucher_no").alias("reference_name"), F.lit(True).alias("_gone")).distinct()
    kept = (F.col("allocated_amount") != 0) & F.col("_gone").isNull()
    sums = invoice_advances.join(gone, ["reference_type", "reference_name"], "left").groupBy(F.col("parent").alias("name")).agg(
        F.count_if(kept).alias("kept"), F.count_if(~kept).alias("removed"),
        F.coalesce(F.sum(F.when(kept, F.col("allocated_amount"))), F.lit(0)).cast(MONEY).alias("total_advance"))
    return sums.join(invoices.select("name", F.col("total_advance").alias("old_total_advance")), "name")
