"""Receivables: payment terms, overdue status, sales summaries and credit notes.

Payment-term templates are a handful of settings rows joined by broadcast; every
other step is a filter, projection or aggregate over the invoice tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hatloom.functions.asof import asof_lookup
from hatloom.functions.constants import values_frame

# Payment terms templates: (template, term, portion %, due rule, n).
# Due rules: "days" = base date + n days; "month_end" = last day of base's month
# + n days; "months_end" = last day of the month n months after base's month.
PAYMENT_TERMS = [
    ("Net 30", 1, 100.0, "days", 30),
    ("Net 60", 1, 100.0, "days", 60),
    ("30% Deposit 70% EOM", 1, 30.0, "days", 0),
    ("30% Deposit 70% EOM", 2, 70.0, "month_end", 0),
    ("End of Next Month", 1, 100.0, "months_end", 1),
]
TERMS_DDL = "template string, term int, portion decimal(9,6), rule string, n int"


def payment_terms_frame(spark) -> DataFrame:
    return values_frame(spark, PAYMENT_TERMS, TERMS_DDL)


def due_date(base: Column, rule: Column, n: Column) -> Column:
    return (
        F.when(rule == "days", F.date_add(base, n))
        .when(rule == "month_end", F.date_add(F.last_day(base), n))
        .when(rule == "months_end", F.last_day(F.add_months(base, n)))
    )


def payment_term_instalments(invoices: DataFrame, terms: DataFrame) -> DataFrame:
    """One instalment per submitted invoice and term of its template.

    Base date is the bill date, else the posting date; a due date is never before
    the posting date. Amounts are ``portion * total / 100`` rounded half-up to 2
    places in both currencies. Unknown templates give no rows.
    Columns: ``invoice, term, portion, due_date, payment_amount, base_payment_amount``.
    """
    docs = invoices.where((F.col("docstatus") == 1) & F.col("payment_terms_template").isNotNull())
    base = F.coalesce(F.col("bill_date"), F.col("posting_date"))
    rows = docs.join(F.broadcast(terms), docs["payment_terms_template"] == terms["template"])
    return rows.select(
        F.col("name").alias("invoice"),
        "term",
        F.col("portion").cast("decimal(9,6)").alias("portion"),
        F.greatest(due_date(base, F.col("rule"), F.col("n")), F.col("posting_date")).alias("due_date"),
        F.round(F.col("portion") * F.col("grand_total") / 100, 2).cast("decimal(24,2)").alias("payment_amount"),
        F.round(F.col("portion") * F.col("base_grand_total") / 100, 2).cast("decimal(24,2)").alias("base_payment_amount"),
    )


def invoice_total(use_base: Column) -> Column:
    """The payable total: rounded total unless rounding is off or it is 0; base
    currency when ``use_base``."""
    grand = F.when(use_base, F.col("base_grand_total")).otherwise(F.col("grand_total"))
    rounded = F.when(use_base, F.col("base_rounded_total")).otherwise(F.col("rounded_total"))
    return F.when(F.col("disable_rounded_total") | (F.coalesce(rounded, F.lit(0)) == 0), grand).otherwise(rounded)


def invoice_status_refresh(invoices: DataFrame, terms: DataFrame, as_of) -> DataFrame:
    """Mark submitted unpaid or partly paid invoices Overdue when the part paid
    (total - outstanding) is below what fell due before ``as_of``.

    Instalments come from the template (or 100% at the due date without one); the
    total is in base currency when the party account currency differs. A status
    ending in `` and Discounted`` keeps it. Columns: ``invoice, status, new_status,
    due_before_as_of``.
    """
    docs = invoices.where(F.col("docstatus") == 1)
    use_base = F.coalesce(F.col("party_account_currency") != F.col("currency"), F.lit(False))
    docs = docs.select(
        "name", "status", "posting_date", "bill_date", "due_date", "payment_terms_template", "outstanding_amount",
        invoice_total(use_base).alias("_total"),
    )
    base = F.coalesce(F.col("bill_date"), F.col("posting_date"))
    with_terms = docs.join(F.broadcast(terms), docs["payment_terms_template"] == terms["template"], "left")
    known = F.col("template").isNotNull()
    due = F.when(known, due_date(base, F.col("rule"), F.col("n"))).otherwise(F.col("due_date"))
    portion = F.when(known, F.col("portion")).otherwise(F.lit(100))
    inst = with_terms.select(
        "name", "status", "outstanding_amount", "_total",
        F.greatest(due, F.col("posting_date")).alias("_due"),
        F.round(portion * F.col("_total") / 100, 2).alias("_amount"),
    )
    as_of_date = F.lit(as_of).cast("date")
    per_doc = inst.groupBy("name", "status", "outstanding_amount", "_total").agg(
        F.coalesce(F.sum(F.when(F.col("_due") < as_of_date, F.col("_amount"))), F.lit(0)).alias("_due_before")
    )
    open_status = F.col("status").startswith("Unpaid") | F.col("status").startswith("Partly Paid")
    overdue = open_status & (F.col("outstanding_amount") > 0) & (
        (F.col("_total") - F.col("outstanding_amount")) < F.col("_due_before")
    )
    discounted = F.col("status").endswith(" and Discounted")
    return per_doc.select(
        F.col("name").alias("invoice"),
        "status",
        F.when(overdue, F.when(discounted, F.lit("Overdue and Discounted")).otherwise(F.lit("Overdue")))
        .otherwise(F.col("status"))
        .alias("new_status"),
        F.round(F.col("_due_before"), 2).cast("decimal(24,2)").alias("due_before_as_of"),
    )


def customer_sales_monthly(invoices: DataFrame) -> DataFrame:
    """Monthly revenue and returns per company and customer in company currency,
    over submitted sales invoices. Columns: ``company, party, month, sales,
    returns, invoices``.
    """
    docs = invoices.where((F.col("doctype") == "Sales Invoice") & (F.col("docstatus") == 1))
    zero = F.lit(0).cast("decimal(24,6)")
    return docs.groupBy("company", "party", F.trunc("posting_date", "month").alias("month")).agg(
        F.sum(F.when(~F.col("is_return"), F.col("base_grand_total")).otherwise(zero)).cast("decimal(38,6)").alias("sales"),
        F.sum(F.when(F.col("is_return"), F.col("base_grand_total")).otherwise(zero)).cast("decimal(38,6)").alias("returns"),
        F.count(F.lit(1)).alias("invoices"),
    )


def distinct_buyers_per_item(invoices: DataFrame, invoice_lines: DataFrame) -> DataFrame:
    """Number of distinct customers per item and month: ``item_code, month, buyers``.

    Counted exactly: a sketch's error can't be held under 5% for items with few buyers.
    """
    docs = invoices.where((F.col("doctype") == "Sales Invoice") & (F.col("docstatus") == 1)).select(
        F.col("name").alias("parent"), "party", F.trunc("posting_date", "month").alias("month")
    )
    lines = invoice_lines.where(F.col("item_code").isNotNull()).select("parent", "item_code")
    pairs = lines.join(docs, "parent").select("item_code", "month", "party").distinct()
    return pairs.groupBy("item_code", "month").agg(F.count("party").alias("buyers"))


def debit_credit_notes(
    invoices: DataFrame, invoice_lines: DataFrame, customer: str | None, from_date, to_date
) -> DataFrame:
    """A customer's submitted return and debit-note sales invoices in a period, with
    the highest sales order of their lines; the grand total (sign kept) goes to
    debit for debit notes, else to credit. ``customer=None`` lists every customer.
    Columns: ``invoice, posting_date, customer, sales_order, is_return,
    is_debit_note, debit, credit``.
    """
    notes = invoices.where(
        (F.col("doctype") == "Sales Invoice")
        & (F.col("docstatus") == 1)
        & (F.col("is_return") | F.col("is_debit_note"))
        & F.col("posting_date").between(F.lit(from_date).cast("date"), F.lit(to_date).cast("date"))
    )
    if customer is not None:
        notes = notes.where(F.col("party") == customer)
    orders = invoice_lines.join(notes.select(F.col("name").alias("parent")), "parent", "left_semi").groupBy(
        "parent"
    ).agg(F.max("sales_order").alias("sales_order"))
    zero = F.lit(0).cast("decimal(24,6)")
    return notes.join(orders, notes["name"] == orders["parent"], "left").select(
        F.col("name").alias("invoice"),
        "posting_date",
        F.col("party").alias("customer"),
        "sales_order",
        "is_return",
        "is_debit_note",
        F.when(F.col("is_debit_note"), F.col("grand_total")).otherwise(zero).cast("decimal(24,6)").alias("debit"),
        F.when(~F.col("is_debit_note"), F.col("grand_total")).otherwise(zero).cast("decimal(24,6)").alias("credit"),
    )


def paid_amounts(invoices: DataFrame, accounts: DataFrame) -> DataFrame:
    """Paid amount of paid or point-of-sale invoices, in both currencies.

    An invoice counts as paid when it is a point-of-sale invoice or its status is
    ``Paid``. The amount already settled is ``total - outstanding - write-off``
    (``total`` as in ``invoice_total``). A return whose grand total exceeds it takes
    the grand total; otherwise an empty (zero) settled amount takes a positive
    outstanding amount. The base amount is ``paid * conversion_rate`` rounded to 2
    places. The company's cash account (account type ``Cash``, lowest name) is the
    paying account; a company without one gives a reject reason instead.
    Columns: ``doctype, name, company, is_return, paid_amount, base_paid_amount,
    cash_account, reject``.
    """
    cash = accounts.where((F.col("account_type") == "Cash") & ~F.col("is_group")).groupBy("company").agg(
        F.min("name").alias("cash_account")
    )
    docs = invoices.where((F.col("docstatus") < 2) & (F.col("is_pos") | (F.col("status") == "Paid")))
    settled = (
        invoice_total(F.lit(False)) - F.col("outstanding_amount") - F.coalesce(F.col("write_off_amount"), F.lit(0))
    )
    paid = (
        F.when(F.col("is_return") & (F.col("grand_total") > F.col("_settled")), F.col("grand_total"))
        .when((F.col("_settled") == 0) & (F.col("outstanding_amount") > 0), F.col("outstanding_amount"))
        .otherwise(F.col("_settled"))
    )
    out = docs.withColumn("_settled", settled).join(F.broadcast(cash), "company", "left")
    return out.select(
        "doctype", "name", "company", "is_return",
        F.round(paid, 2).cast("decimal(24,2)").alias("paid_amount"),
        F.round(paid * F.col("conversion_rate"), 2).cast("decimal(24,2)").alias("base_paid_amount"),
        "cash_account",
        F.when(F.col("cash_account").isNull(), F.lit("no cash or bank account")).alias("reject"),
    )


def payable_amounts(invoices: DataFrame, companies: DataFrame) -> DataFrame:
    """What an invoice's payment schedule must cover, in both currencies.

    ``total - write-off`` (rounded total unless it is 0, base write-off at the
    document rate), less the allocated advance: in base currency when the party
    account is in company currency (the document amount is then converted back),
    else in document currency (the base amount is converted forward).
    Adds ``payable, base_payable`` to the invoice columns.
    """
    home = companies.select("company", F.col("default_currency").alias("_home"))
    rate = F.col("conversion_rate")
    grand = F.when(F.coalesce(F.col("rounded_total"), F.lit(0)) != 0, F.col("rounded_total")).otherwise(
        F.col("grand_total")
    ) - F.coalesce(F.col("write_off_amount"), F.lit(0))
    base = F.when(F.coalesce(F.col("base_rounded_total"), F.lit(0)) != 0, F.col("base_rounded_total")).otherwise(
        F.col("base_grand_total")
    ) - F.round(F.coalesce(F.col("write_off_amount"), F.lit(0)) * rate, 2)
    adv = F.coalesce(F.col("total_advance"), F.lit(0))
    home_account = F.coalesce(F.col("party_account_currency") == F.col("_home"), F.lit(False))
    docs = invoices.join(F.broadcast(home), "company", "left").withColumn("_g", grand).withColumn("_b", base)
    payable = (
        F.when(adv == 0, F.col("_g"))
        .when(home_account, F.round(F.try_divide(F.col("_b") - adv, rate), 2))
        .otherwise(F.col("_g") - adv)
    )
    base_payable = (
        F.when(adv == 0, F.col("_b"))
        .when(home_account, F.col("_b") - adv)
        .otherwise(F.round((F.col("_g") - adv) * rate, 2))
    )
    return docs.withColumn("payable", payable.cast("decimal(24,6)")).withColumn(
        "base_payable", base_payable.cast("decimal(24,6)")
    ).drop("_g", "_b", "_home")


def payment_schedules(
    invoices: DataFrame, terms: DataFrame, companies: DataFrame, existing: DataFrame | None = None
) -> DataFrame:
    """Payment schedule rows of every uncancelled, non-return, non-POS invoice.

    The schedule is the invoice's existing one when given (``existing``: ``invoice,
    idx, due_date, invoice_portion, payment_amount``), else one row per term of its
    payment terms template, else one 100% row due on the invoice's due date (or its
    base date: bill date, else posting date). Amounts are re-split from the payable
    (``payable_amounts``) by portion, rounded to 2 places; an existing row without a
    portion keeps its amount and converts it at the document rate. Template rows
    are built from a per-template array of terms joined by broadcast, so an
    invoice's rows are produced in place without a shuffle.
    Columns: ``invoice, idx, payment_term, due_date, invoice_portion,
    payment_amount, base_payment_amount, outstanding, source, invoice_due_date``.
    """
    docs = payable_amounts(
        invoices.where((F.col("docstatus") < 2) & ~F.col("is_return") & ~F.col("is_pos")), companies
    )
    base_date = F.coalesce(F.col("bill_date"), F.col("posting_date"))
    per_template = terms.groupBy("template").agg(
        F.sort_array(F.collect_list(F.struct("term", "portion", "rule", "n"))).alias("_terms")
    )
    with_terms = docs.join(F.broadcast(per_template), docs["payment_terms_template"] == F.col("template"), "left")
    if existing is not None:
        with_terms = with_terms.join(
            existing.select(F.col("invoice").alias("name")).distinct().withColumn("_has_existing", F.lit(True)),
            "name", "left",
        )
    else:
        with_terms = with_terms.withColumn("_has_existing", F.lit(None).cast("boolean"))
    fresh = with_terms.where(F.col("_has_existing").isNull())

    instalment = F.struct(
        F.lit(None).cast("string").alias("payment_term"),
        F.lit(None).cast("date").alias("due_date"),
        F.lit(None).cast("decimal(9,6)").alias("invoice_portion"),
    )
    from_template = F.transform(
        F.col("_terms"),
        lambda t: instalment.withField("payment_term", F.col("template"))
        .withField("due_date", F.greatest(due_date(base_date, t["rule"], t["n"]), F.col("posting_date")))
        .withField("invoice_portion", t["portion"].cast("decimal(9,6)")),
    )
    single = F.array(
        instalment.withField("due_date", F.coalesce(F.col("due_date"), base_date)).withField(
            "invoice_portion", F.lit(100).cast("decimal(9,6)")
        )
    )
    schedule = F.when(F.col("_terms").isNotNull(), from_template).otherwise(single)
    rows = fresh.select(
        F.col("name").alias("invoice"), "payable", "base_payable", "conversion_rate",
        F.when(F.col("_terms").isNotNull(), F.lit("template")).otherwise(F.lit("single")).alias("source"),
        F.array_max(F.transform(schedule, lambda i: i["due_date"])).alias("invoice_due_date"),
        F.posexplode(schedule).alias("_pos", "_i"),
    ).select(
        "invoice", (F.col("_pos") + 1).alias("idx"), "_i.payment_term", "_i.due_date", "_i.invoice_portion",
        F.lit(None).cast("decimal(24,6)").alias("_amount"), "payable", "base_payable", "conversion_rate", "source",
        "invoice_due_date",
    )
    if existing is not None:
        latest = existing.groupBy("invoice").agg(F.max("due_date").alias("invoice_due_date"))
        kept = existing.join(latest, "invoice").join(
            docs.select(F.col("name").alias("invoice"), "payable", "base_payable", "conversion_rate"), "invoice"
        ).select(
            "invoice", "idx", F.lit(None).cast("string").alias("payment_term"), "due_date",
            F.col("invoice_portion").cast("decimal(9,6)").alias("invoice_portion"),
            F.col("payment_amount").cast("decimal(24,6)").alias("_amount"),
            "payable", "base_payable", "conversion_rate", F.lit("existing").alias("source"), "invoice_due_date",
        )
        rows = rows.unionByName(kept)
    by_portion = F.coalesce(F.col("invoice_portion"), F.lit(0)) != 0
    amount = F.when(by_portion, F.round(F.col("payable") * F.col("invoice_portion") / 100, 2)).otherwise(
        F.col("_amount")
    )
    base_amount = F.when(by_portion, F.round(F.col("base_payable") * F.col("invoice_portion") / 100, 2)).otherwise(
        F.round(F.col("_amount") * F.col("conversion_rate"), 2)
    )
    return rows.select(
        "invoice", "idx", "payment_term", "due_date", "invoice_portion",
        amount.cast("decimal(24,2)").alias("payment_amount"),
        base_amount.cast("decimal(24,2)").alias("base_payment_amount"),
        amount.cast("decimal(24,2)").alias("outstanding"),
        "source", "invoice_due_date",
    )


def dated_rates(invoices: DataFrame, companies: DataFrame) -> DataFrame:
    """Dated exchange rates as the books used them: per foreign currency, company
    currency, purpose (``selling`` for sales, ``buying`` for purchases) and day,
    the rate of the latest-created submitted invoice of that day.
    Columns: ``from_currency, to_currency, purpose, date, rate``.
    """
    home = companies.select("company", F.col("default_currency").alias("to_currency"))
    docs = invoices.where((F.col("docstatus") == 1) & (F.coalesce(F.col("conversion_rate"), F.lit(0)) != 0)).join(
        F.broadcast(home), "company"
    ).where(F.col("currency") != F.col("to_currency"))
    purpose = F.when(F.col("doctype") == "Purchase Invoice", F.lit("buying")).otherwise(F.lit("selling"))
    return docs.groupBy(
        F.col("currency").alias("from_currency"), "to_currency", purpose.alias("purpose"),
        F.col("posting_date").alias("date"),
    ).agg(F.max_by("conversion_rate", F.struct("creation", "name")).alias("rate"))


def conversion_rates(
    invoices: DataFrame, companies: DataFrame, rates: DataFrame, force_purchase_rate: bool = False
) -> DataFrame:
    """Document and price-list exchange rates of every invoice.

    1 when the document is in company currency; otherwise the given rate, or when
    it is missing (NULL or 0) — and for purchase invoices always if
    ``force_purchase_rate`` — the latest dated rate (``rates`` as from
    ``dated_rates``) of its currency and purpose on or before its posting date,
    found with the skew-safe as-of lookup. The price list is in the document
    currency, so its rate is the document rate. ``source`` says which applied;
    NULL rate when no dated rate exists.
    Columns: ``doctype, name, currency, conversion_rate, plc_conversion_rate,
    source``.
    """
    home = companies.select("company", F.col("default_currency").alias("_home"))
    docs = invoices.join(F.broadcast(home), "company", "left").select(
        "doctype", "name", "company", "currency", "posting_date", "_home",
        F.col("conversion_rate").alias("_given"),
        F.when(F.col("doctype") == "Purchase Invoice", F.lit("buying")).otherwise(F.lit("selling")).alias("purpose"),
    )
    # A document without a currency is in company currency; every flag is
    # non-NULL so each document lands in exactly one branch.
    domestic = F.coalesce(F.coalesce(F.col("currency"), F.col("_home")) == F.col("_home"), F.lit(False))
    given_ok = F.coalesce(F.col("_given"), F.lit(0)) != 0
    forced = F.lit(force_purchase_rate) & F.coalesce(F.col("doctype") == "Purchase Invoice", F.lit(False))
    needs_dated = ~domestic & (forced | ~given_ok)
    dated_in = docs.where(needs_dated).select(
        "*", F.col("currency").alias("from_currency"), F.col("_home").alias("to_currency"),
        F.col("posting_date").cast("timestamp_ntz").alias("_at"),
    )
    right = rates.select("from_currency", "to_currency", "purpose", F.col("date").cast("timestamp_ntz").alias("_d"),
                         "rate")
    dated = asof_lookup(dated_in, right, ["from_currency", "to_currency", "purpose"], "_at", "_d", ["rate"]).select(
        "doctype", "name", "currency", F.col("asof_rate").alias("_rate"), F.lit("dated").alias("source")
    )
    plain = docs.where(~needs_dated).select(
        "doctype", "name", "currency",
        F.when(domestic, F.lit(1)).otherwise(F.col("_given")).alias("_rate"),
        F.when(domestic, F.lit("company currency")).otherwise(F.lit("given")).alias("source"),
    )
    out = dated.unionByName(plain)
    rate = F.col("_rate").cast("decimal(18,9)")
    return out.select("doctype", "name", "currency", rate.alias("conversion_rate"),
                      rate.alias("plc_conversion_rate"), "source")


def debit_credit_summary(notes: DataFrame, adjustments: DataFrame | None = None) -> DataFrame:
    """Debit and credit notes per sales order, newest first, with one adjustment row
    right after the newest note of each order that has a non-zero adjustment.

    ``notes`` as from ``debit_credit_notes``; ``adjustments``: ``sales_order,
    amount_update, remark`` (the value of rate changes on the order, which needs
    the order's change history; without it no adjustment rows are added). Rows
    sort by ``sort_date`` and ``sort_invoice`` descending, then ``sort_kind``
    (0 note, 1 adjustment). Columns: ``sales_order, row_type, invoice,
    posting_date, debit, credit, amount_update, remark, sort_date, sort_invoice,
    sort_kind``.
    """
    zero = F.lit(0).cast("decimal(24,6)")
    rows = notes.select(
        "sales_order",
        F.when(F.col("is_debit_note"), F.lit("Debit Note")).otherwise(F.lit("Credit Note")).alias("row_type"),
        "invoice", "posting_date", "debit", "credit", zero.alias("amount_update"),
        F.lit(None).cast("string").alias("remark"),
        F.col("posting_date").alias("sort_date"), F.col("invoice").alias("sort_invoice"), F.lit(0).alias("sort_kind"),
    )
    if adjustments is None:
        return rows
    newest = notes.where(F.col("sales_order").isNotNull()).groupBy("sales_order").agg(
        F.max(F.struct("posting_date", "invoice")).alias("_n")
    )
    extra = newest.join(adjustments.where(F.col("amount_update") != 0), "sales_order").select(
        "sales_order", F.lit(None).cast("string").alias("row_type"), F.lit(None).cast("string").alias("invoice"),
        F.col("_n.posting_date").alias("posting_date"), zero.alias("debit"), zero.alias("credit"),
        F.col("amount_update").cast("decimal(24,6)").alias("amount_update"), "remark",
        F.col("_n.posting_date").alias("sort_date"), F.col("_n.invoice").alias("sort_invoice"),
        F.lit(1).alias("sort_kind"),
    )
    return rows.unionByName(extra)
