"""Hand-worked cases of the invoice posting jobs: paid amounts, payment
schedules, schedule and party audits, discount entries and link fills."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from pyspark.sql import functions as F

from hatloom.functions.constants import values_frame
from hatloom.operators import audits, links, receivables
from helpers import frame

DAY = dt.date
HOME = "company string, abbr string, default_currency string"


def _invoice(**kw):
    base = {
        "doctype": "Sales Invoice", "company": "C", "party_type": "Customer", "party": "P",
        "party_account": "Debtors - C", "party_account_currency": "AUD", "docstatus": 1, "status": "Unpaid",
        "posting_date": DAY(2025, 3, 10), "currency": "AUD", "conversion_rate": D("1"), "is_return": False,
        "is_debit_note": False, "is_pos": False, "disable_rounded_total": False, "net_total": D("100"),
        "base_net_total": D("100"), "grand_total": D("100"), "base_grand_total": D("100"),
        "rounded_total": D("100"), "base_rounded_total": D("100"), "discount_amount": D("0"),
        "write_off_amount": D("0"), "total_advance": D("0"), "outstanding_amount": D("100"),
        "creation": dt.datetime(2025, 3, 10),
    }
    return {**base, **kw}


def test_paid_amounts_rules_and_reject(spark):
    invoices = frame(spark, "invoices", [
        # settled part of a paid invoice: 100 - 0 outstanding
        _invoice(name="paid", status="Paid", outstanding_amount=D("0")),
        # a return whose grand total exceeds the settled amount takes the grand total
        _invoice(name="ret", status="Return", is_pos=True, is_return=True, grand_total=D("-10"),
                 rounded_total=D("-50"), outstanding_amount=D("0")),
        # nothing settled yet, positive outstanding: the outstanding amount
        _invoice(name="pos", is_pos=True, rounded_total=D("0"), grand_total=D("80"), outstanding_amount=D("80"),
                 conversion_rate=D("1.5")),
        # unpaid, not point of sale: not listed
        _invoice(name="open"),
        # a company without a cash account is a reject
        _invoice(name="nocash", company="Z", status="Paid", outstanding_amount=D("0")),
    ])
    accounts = frame(spark, "gl_accounts", [
        {"name": "Cash - C", "company": "C", "account_type": "Cash", "is_group": False},
        {"name": "Bank - C", "company": "C", "account_type": "Bank", "is_group": False},
    ])
    out = {r.name: r for r in receivables.paid_amounts(invoices, accounts).collect()}
    assert set(out) == {"paid", "ret", "pos", "nocash"}
    assert out["paid"].paid_amount == 100 and out["paid"].cash_account == "Cash - C" and out["paid"].reject is None
    assert out["ret"].paid_amount == -10
    assert out["pos"].paid_amount == 80 and out["pos"].base_paid_amount == 120
    assert out["nocash"].reject is not None


def test_payment_schedule_template_advance_and_single_row(spark):
    companies = values_frame(spark, [("C", "C", "AUD")], HOME)
    terms = receivables.payment_terms_frame(spark)
    invoices = frame(spark, "invoices", [
        # 30/70 split of 1000 less a 100 advance in company currency
        _invoice(name="split", payment_terms_template="30% Deposit 70% EOM", grand_total=D("1000"),
                 rounded_total=D("1000"), base_grand_total=D("1000"), base_rounded_total=D("1000"),
                 total_advance=D("100")),
        # no template: one 100% row on the due date
        _invoice(name="plain", due_date=DAY(2025, 4, 1)),
        # point-of-sale and returns get none
        _invoice(name="pos", is_pos=True, payment_terms_template="Net 30"),
        _invoice(name="ret", is_return=True, payment_terms_template="Net 30"),
    ])
    rows = receivables.payment_schedules(invoices, terms, companies).orderBy("invoice", "idx").collect()
    split = [r for r in rows if r.invoice == "split"]
    assert [(r.due_date, r.payment_amount) for r in split] == [(DAY(2025, 3, 10), 270), (DAY(2025, 3, 31), 630)]
    assert all(r.invoice_due_date == DAY(2025, 3, 31) for r in split)
    plain = [r for r in rows if r.invoice == "plain"]
    assert [(r.idx, r.due_date, r.payment_amount, r.source) for r in plain] == [(1, DAY(2025, 4, 1), 100, "single")]
    assert {r.invoice for r in rows} == {"split", "plain"}


def test_schedule_audit_flags_duplicates_excess_and_missing_due_date(spark):
    companies = values_frame(spark, [("C", "C", "AUD")], HOME)
    invoices = receivables.payable_amounts(frame(spark, "invoices", [
        _invoice(name="a", due_date=DAY(2025, 4, 1)),
        _invoice(name="b", write_off_amount=D("5"), due_date=DAY(2025, 4, 1)),
        _invoice(name="c"),
        _invoice(name="pos", is_pos=True),
    ]), companies)
    schedules = spark.createDataFrame([
        ("a", 1, DAY(2025, 3, 31), D("30"), D("30")),
        ("a", 2, DAY(2025, 3, 31), D("70"), D("70")),
        ("b", 1, DAY(2025, 4, 1), D("100"), D("100")),
    ], "invoice string, idx int, due_date date, payment_amount decimal(24,2), base_payment_amount decimal(24,2)")
    got = sorted((r.name, r.idx or 0, r.rule) for r in audits.schedule_audit(invoices, schedules).collect())
    assert got == [("a", 2, "duplicate_due_date"), ("b", 0, "schedule_above_payable"), ("c", 0, "missing_due_date")]
    orders = spark.createDataFrame(
        [("a", DAY(2025, 3, 1)), ("a", DAY(2025, 3, 31)), ("b", DAY(2025, 3, 1)), ("b", DAY(2025, 4, 2)), ("b", None)],
        "invoice string, order_date date")
    rows = audits.schedule_audit(invoices, schedules, orders).where("rule = 'due_before_order'").collect()
    assert [(r.name, r.idx) for r in rows] == [("b", 1)]


def test_party_audit(spark):
    invoices = frame(spark, "invoices", [
        _invoice(name="orig", party_account="Debtors - C"),
        _invoice(name="ret", is_return=True, return_against="orig", party_account="Debtors USD - C"),
        _invoice(name="ok_ret", is_return=True, return_against="orig"),
        # returns a document that does not exist: nothing to compare with
        _invoice(name="lost", is_return=True, return_against="missing", party_account="X"),
    ])
    lines = frame(spark, "invoice_lines", [
        {"name": "l1", "parent": "orig", "idx": 1, "income_account": "Sales - C"},
        {"name": "l2", "parent": "orig", "idx": 2, "income_account": "Debtors - C"},
    ])
    suppliers = spark.createDataFrame(
        [("P", True, "Invoices", None)], "name string, on_hold boolean, hold_type string, release_date date"
    )
    got = sorted((r.name, r.idx or 0, r.rule) for r in audits.party_audit(invoices, lines).collect())
    assert got == [("orig", 2, "line_posts_to_party_account"), ("ret", 0, "return_account_mismatch")]
    purchases = frame(spark, "invoices", [_invoice(name="pi", doctype="Purchase Invoice", party="P")])
    held = audits.party_audit(purchases, lines.limit(0), suppliers, DAY(2025, 5, 1)).collect()
    assert [(r.name, r.rule) for r in held] == [("pi", "supplier_on_hold")]


def test_fill_links_fetch_if_empty_or_overwrite(spark):
    rows = spark.createDataFrame([("a", "k1", None), ("b", "k2", "kept"), ("c", None, "own")],
                                 "id string, link string, v string")
    lookup = spark.createDataFrame([("k1", "one"), ("k2", "two")], "key string, val string")
    filled = {r.id: r.v for r in links.fill_links(rows, lookup, "link", "key", {"v": "val"}).collect()}
    assert filled == {"a": "one", "b": "kept", "c": "own"}
    over = {r.id: r.v for r in links.fill_links(rows, lookup, "link", "key", {"v": "val"}, overwrite=True).collect()}
    assert over == {"a": "one", "b": "two", "c": "own"}


def test_line_defaults(spark):
    invoices = frame(spark, "invoices", [_invoice(name="s"), _invoice(name="p", doctype="Purchase Invoice")])
    items = frame(spark, "item_master", [{"name": "F", "item_name": "Fabric", "stock_uom": "Meter", "item_group": "Fabric"}])
    lines = frame(spark, "invoice_lines", [
        {"name": "1", "parent": "s", "idx": 1, "item_code": "F", "uom": None, "item_name": None},
        {"name": "2", "parent": "p", "idx": 1, "item_code": "F", "uom": "Roll", "cost_center": "Cut"},
        # no item: the one unit given is mirrored, factor 1
        {"name": "3", "parent": "s", "idx": 2, "item_code": None, "uom": "Nos", "item_name": "Freight"},
    ])
    defaults = spark.createDataFrame([("C", "Sales", "COGS", "Main")],
                                     "company string, income_account string, expense_account string, cost_center string")
    factors = spark.createDataFrame([("F", "Roll", D("50"))], "item_code string, uom string, conversion_factor decimal(18,9)")
    out = {r.name: r for r in links.line_defaults(lines, invoices, items, defaults, factors).collect()}
    assert (out["1"].item_name, out["1"].uom, out["1"].stock_uom, out["1"].conversion_factor) == ("Fabric", "Meter", "Meter", 1)
    assert out["1"].income_account == "Sales" and out["1"].cost_center == "Main" and out["1"].item_group == "Fabric"
    assert out["2"].conversion_factor == 50 and out["2"].income_account == "COGS" and out["2"].cost_center == "Cut"
    assert (out["3"].uom, out["3"].stock_uom, out["3"].conversion_factor, out["3"].item_name) == ("Nos", "Nos", 1, "Freight")


def test_conversion_rates_given_dated_and_domestic(spark):
    companies = values_frame(spark, [("C", "C", "AUD")], HOME)
    invoices = frame(spark, "invoices", [
        # submitted rates that make the dated table
        _invoice(name="s1", currency="USD", conversion_rate=D("1.5"), posting_date=DAY(2025, 3, 1)),
        _invoice(name="p1", doctype="Purchase Invoice", currency="USD", conversion_rate=D("1.4"),
                 posting_date=DAY(2025, 3, 1)),
        # sales invoice without a rate: the latest selling rate before its date
        _invoice(name="s2", currency="USD", conversion_rate=D("0"), posting_date=DAY(2025, 3, 9), docstatus=0),
        # purchase invoice: always the dated buying rate
        _invoice(name="p2", doctype="Purchase Invoice", currency="USD", conversion_rate=D("9"),
                 posting_date=DAY(2025, 3, 5), docstatus=0),
        # no buying rate on or before its date
        _invoice(name="p3", doctype="Purchase Invoice", currency="USD", conversion_rate=D("9"),
                 posting_date=DAY(2025, 2, 1), docstatus=0),
        _invoice(name="home", currency="AUD", conversion_rate=D("1")),
    ])
    rates = receivables.dated_rates(invoices, companies)
    out = {r.name: (r.conversion_rate, r.source) for r in receivables.conversion_rates(
        invoices, companies, rates, force_purchase_rate=True).collect()}
    assert out["s1"] == (D("1.5"), "given") and out["s2"] == (D("1.5"), "dated")
    assert out["p1"] == (D("1.4"), "dated") and out["p2"] == (D("1.4"), "dated")
    assert out["p3"] == (None, "dated") and out["home"] == (D("1"), "company currency")


def test_payment_schedule_keeps_existing_rows(spark):
    companies = values_frame(spark, [("C", "C", "AUD")], HOME)
    invoices = frame(spark, "invoices", [
        _invoice(name="e", payment_terms_template="Net 30", grand_total=D("200"), rounded_total=D("200"),
                 base_grand_total=D("300"), base_rounded_total=D("300"), conversion_rate=D("1.5"), currency="USD"),
    ])
    existing = spark.createDataFrame([
        ("e", 1, DAY(2025, 4, 1), D("25"), D("999")),
        # no portion: the amount stays and converts at the document rate
        ("e", 2, DAY(2025, 5, 1), None, D("10")),
    ], "invoice string, idx int, due_date date, invoice_portion decimal(9,6), payment_amount decimal(24,6)")
    rows = receivables.payment_schedules(invoices, receivables.payment_terms_frame(spark), companies, existing)
    got = sorted((r.idx, float(r.payment_amount), float(r.base_payment_amount), r.source, r.invoice_due_date)
                 for r in rows.collect())
    assert got == [(1, 50.0, 75.0, "existing", DAY(2025, 5, 1)), (2, 10.0, 15.0, "existing", DAY(2025, 5, 1))]


def test_debit_credit_summary_adjustment_after_newest_note(spark):
    notes = spark.createDataFrame([
        ("n1", DAY(2025, 1, 5), "SO-1", False, True, D("10"), D("0")),
        ("n2", DAY(2025, 2, 5), "SO-1", True, False, D("0"), D("-20")),
        ("n3", DAY(2025, 3, 5), None, True, False, D("0"), D("-5")),
    ], "invoice string, posting_date date, sales_order string, is_return boolean, is_debit_note boolean, "
       "debit decimal(24,6), credit decimal(24,6)")
    adjustments = spark.createDataFrame([("SO-1", D("7"), "CAP-1 change from 5 to 6"), ("SO-2", D("0"), "")],
                                        "sales_order string, amount_update decimal(24,6), remark string")
    rows = receivables.debit_credit_summary(notes, adjustments).orderBy(
        F.col("sort_date").desc(), F.col("sort_invoice").desc(), "sort_kind").collect()
    got = [(r.row_type, r.invoice, float(r.debit), float(r.credit), float(r.amount_update)) for r in rows]
    assert got == [
        ("Credit Note", "n3", 0.0, -5.0, 0.0),
        ("Credit Note", "n2", 0.0, -20.0, 0.0), (None, None, 0.0, 0.0, 7.0),
        ("Debit Note", "n1", 10.0, 0.0, 0.0),
    ]
    assert len(receivables.debit_credit_summary(notes).collect()) == 3
