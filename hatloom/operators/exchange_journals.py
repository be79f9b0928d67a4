"""Journals that book exchange differences, and those that move balances between linked parties."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hatloom.functions.asof import asof_lookup

MONEY = "decimal(24,6)"
BOOKING = "exchange gain or loss"  # journal type of booked differences, in lower case


def _difference(gain_accounts: DataFrame, rows: DataFrame, flipped: Column) -> DataFrame:
    """Add the account of the difference and the side on which the party is booked."""
    gain = (F.col("amount") > 0) == (F.col("party_type") == "Customer")
    return rows.join(F.broadcast(gain_accounts), "company", "left").select(
        "company", "posting_date", "voucher_type", "voucher_no", "voucher_detail", "party_type", "party", "party_account",
        F.when(gain, F.col("gain_account")).otherwise(F.col("loss_account")).alias("difference_account"),
        "reference_type", "reference_name", "reference_detail", F.col("amount").cast(MONEY).alias("amount"),
        F.when((F.col("amount") > 0) != flipped, "debit").otherwise("credit").alias("party_side"))


def fx_payment_journals(payments: DataFrame, references: DataFrame, accounts: DataFrame, gain_accounts: DataFrame) -> DataFrame:
    """One journal per reference of a submitted payment that has an exchange difference.

    The party is debited for a positive difference and credited for a negative one, the
    other way round for purchase invoices and for journals on payable accounts.
    ``gain_accounts``: company, gain_account, loss_account.
    """
    own = F.when(F.col("separate_advance_account"), F.col("advance_account")).when(
        F.col("payment_type") == "Receive", F.col("paid_from")).otherwise(F.col("paid_to"))
    refs = references.where("exchange_gain_loss <> 0").select(
        F.col("parent").alias("voucher_no"), F.col("idx").cast("string").alias("voucher_detail"), "advance_account",
        F.col("reference_doctype").alias("reference_type"), "reference_name", F.col("idx").cast("string").alias("reference_detail"),
        F.col("exchange_gain_loss").alias("amount"))
    rows = payments.where("docstatus = 1").select(
        F.col("name").alias("voucher_no"), "company", "posting_date", "payment_type", "party_type", "party", "paid_from", "paid_to", "separate_advance_account",
    ).join(refs, "voucher_no").withColumns({"party_account": own, "voucher_type": F.lit("Payment Entry")})
    payable = accounts.where("account_type = 'Payable'").select(F.col("name").alias("party_account"), F.lit(True).alias("_payable"))
    flipped = (F.col("reference_type") == "Purchase Invoice") | (
        (F.col("reference_type") == "Journal Entry") & F.coalesce("_payable", F.lit(False)))
    return _difference(gain_accounts, rows.join(payable, "party_account", "left"), flipped)


def fx_reconciliation_journals(reconciliations: DataFrame, journal_lines: DataFrame, gain_accounts: DataFrame) -> DataFrame:
    """One journal per difference found when a submitted journal was set against invoices.

    The difference given counts, else the exchange gain or loss; rows where both round to 0
    or without a difference account book nothing. Undated rows take the journal's date.
    """
    heads = journal_lines.where("docstatus = 1").groupBy("journal").agg(F.min("company").alias("company"), F.min("posting_date").alias("_date"))
    given = F.round("difference_amount", 2)
    rows = reconciliations.where("difference_account is not null").drop("company", "posting_date", "voucher_type", "voucher_no").withColumn(
        "amount", F.coalesce(F.when(given != 0, given), F.round("exchange_gain_loss", 2))
    ).where("amount <> 0").join(heads, "journal").select(
        "company", F.coalesce("difference_posting_date", "_date").alias("posting_date"), F.lit("Journal Entry").alias("voucher_type"),
        F.col("journal").alias("voucher_no"), F.col("referenced_row").alias("voucher_detail"), "party_type", "party",
        F.col("account").alias("party_account"), F.col("against_voucher_type").alias("reference_type"),
        F.col("against_voucher").alias("reference_name"), F.col("idx").cast("string").alias("reference_detail"), "amount")
    return _difference(gain_accounts, rows, F.lit(False))


def fx_unbooked(journals: DataFrame, journal_lines: DataFrame) -> DataFrame:
    """``journals`` without differences that a submitted journal books already.

    Differences of payments are known by payment, reference and its place; those of journals
    by difference account, journal row and amount.
    """
    booked = journal_lines.where((F.col("docstatus") == 1) & (F.lower("voucher_type") == BOOKING))
    sources = booked.where(F.col("reference_type").isin("Payment Entry", "Journal Entry")).select(
        "journal", "name", F.col("reference_type").alias("voucher_type"), F.col("reference_name").alias("voucher_no"),
        F.col("reference_detail").alias("voucher_detail"), F.col("account").alias("difference_account"),
        (F.col("debit") + F.col("credit")).cast(MONEY).alias("_amount"))
    parties = booked.select("journal", F.col("name").alias("_other"), "reference_type", "reference_name")
    payments = sources.where("voucher_type = 'Payment Entry'").join(parties, "journal").where("name <> _other")
    left = journals.join(payments, ["voucher_type", "voucher_no", "voucher_detail", "reference_type", "reference_name"], "left_anti")
    rows = sources.where("voucher_type = 'Journal Entry'").select("voucher_type", "voucher_no", "voucher_detail", "difference_account", "_amount")
    keys = ["voucher_type", "voucher_no", "voucher_detail", "difference_account", "_amount"]
    return left.withColumn("_amount", F.abs("amount").cast(MONEY)).join(rows, keys, "left_anti").select(*journals.columns)


def journal_entry_lines(journals: DataFrame) -> DataFrame:
    """Both lines of each journal: the party's and the opposite one on the difference account."""
    size, zero = F.abs("amount"), F.lit(0).cast(MONEY)
    debits = F.col("party_side") == "debit"

    def line(idx: int, account: str, debit: Column, kind: str, name: str, detail: str) -> Column:
        return F.struct(F.lit(idx).alias("idx"), F.col(account).alias("account"), F.when(debit, size).otherwise(zero).alias("debit"),
                        F.when(debit, zero).otherwise(size).alias("credit"), F.col(kind).alias("line_reference_type"),
                        F.col(name).alias("line_reference_name"), F.col(detail).alias("line_reference_detail"))

    return journals.select(
        "company", "posting_date", "voucher_type", "voucher_no", "voucher_detail", "party_type", "party",
        F.inline(F.array(line(1, "party_account", debits, "reference_type", "reference_name", "reference_detail"),
                         line(2, "difference_account", ~debits, "voucher_type", "voucher_no", "voucher_detail"))))


def common_party_journals(invoices: DataFrame, party_links: DataFrame, companies: DataFrame, rates: DataFrame) -> DataFrame:
    """Journals that move what is outstanding on an invoice to the party's other role.

    Where one business is customer and supplier, the secondary party's balance goes to the
    primary one: credited there for sales, debited for purchases. The primary party's account
    is the one its role uses in the company's currency. Amounts are converted at the latest
    rate up to the posting date (``rates``: from_currency, to_currency, date, rate); without
    one they are NULL. Two lines per invoice.
    """
    home = companies.select("company", F.col("default_currency").alias("to_currency"))
    docs = invoices.join(F.broadcast(home), "company")
    usual = docs.where(F.col("party_account_currency") == F.col("to_currency")).groupBy(
        "company", F.col("party_type").alias("primary_role")).agg(F.min("party_account").alias("primary_account"))
    links = party_links.groupBy(F.col("secondary_role").alias("party_type"), F.col("secondary_party").alias("party")).agg(
        F.min(F.struct("primary_role", "primary_party")).alias("_p")).select("party_type", "party", "_p.*")
    moved = docs.where("docstatus = 1 and outstanding_amount <> 0").join(links, ["party_type", "party"]).join(
        F.broadcast(usual), ["company", "primary_role"], "left"
    ).select("name", "company", "posting_date", "party_type", "party", "party_account", "primary_role", "primary_party", "primary_account",
             "outstanding_amount", F.col("party_account_currency").alias("from_currency"), "to_currency",
             F.col("posting_date").cast("timestamp_ntz").alias("_at"))
    dated = rates.select("from_currency", "to_currency", F.col("date").cast("timestamp_ntz").alias("_on"), "rate")
    found = asof_lookup(moved, dated, ["from_currency", "to_currency"], "_at", "_on", ["rate"], bucket_unit="month")
    rate = F.when(F.col("from_currency") == F.col("to_currency"), 1).otherwise(F.col("asof_rate"))
    amount = F.round(F.col("outstanding_amount") * rate, 2).cast(MONEY)
    sales, zero = F.col("party_type") == "Customer", F.lit(0).cast(MONEY)

    def line(idx: int, role: str, party: str, account: str, credit: Column) -> Column:
        return F.struct(F.lit(idx).alias("idx"), F.col(role).alias("line_party_type"), F.col(party).alias("line_party"), F.col(account).alias("account"),
                        F.when(credit, zero).otherwise(amount).alias("debit"), F.when(credit, amount).otherwise(zero).alias("credit"))

    return found.select(F.col("name").alias("invoice"), "company", "posting_date", F.inline(F.array(
        line(1, "party_type", "party", "party_account", sales), line(2, "primary_role", "primary_party", "primary_account", ~sales))))
