"""Hand-worked cases: small inputs built here whose answers were worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from hatloom.functions.constants import values_frame
from hatloom.operators import attendance, costing, hierarchy, receivables, stock
from helpers import frame

TS = dt.datetime


def test_cogs_allocation_by_quantity_share(spark):
    sales = spark.createDataFrame([("A", D("30")), ("B", D("10"))], "item_code string, qty decimal(38,6)")
    pools = values_frame(spark, [(c, 0.0) for c in costing.CATEGORY_NAMES], "category string, pool double")
    pools = pools.selectExpr(
        "category",
        "CAST(CASE category WHEN 'direct_material' THEN 400 WHEN 'labour_cost' THEN 200 ELSE 0 END AS decimal(38,6)) AS pool",
    )
    rows = {r.item_code: r for r in costing.cogs_allocation(sales, pools).collect()}
    assert rows["A"].direct_material == 300 and rows["A"].labour_cost == 150
    assert rows["A"].total == 450 and rows["A"].cost_of_goods == 15
    assert rows["B"].total == 150 and rows["B"].cost_of_goods == 15
    assert rows["Total"].total == 600 and rows["Total"].total_qty == 40 and rows["Total"].cost_of_goods == 15


def test_cogs_without_sales_keeps_total_row(spark):
    sales = spark.createDataFrame([], "item_code string, qty decimal(38,6)")
    pools = values_frame(spark, [(c, 10) for c in costing.CATEGORY_NAMES], "category string, pool decimal(38,6)")
    rows = costing.cogs_allocation(sales, pools).collect()
    assert len(rows) == 1 and rows[0].item_code == "Total" and rows[0].total == 0


def test_cost_pool_counts_child_debit_not_credit(spark):
    accounts = frame(spark, "gl_accounts", [
        {"name": "Raw Material Costs - HHW", "company": "C"},
        {"name": "Child - HHW", "parent_account": "Raw Material Costs - HHW", "company": "C"},
    ])
    companies = values_frame(spark, [("C", "HHW", "AUD")], "company string, abbr string, default_currency string")
    closure = hierarchy.account_closure(accounts, companies)
    lines = frame(spark, "gl_lines", [
        {"name": "g1", "account": "Child - HHW", "company": "C", "posting_date": dt.date(2025, 3, 1),
         "debit_in_account_currency": D("100"), "credit_in_account_currency": D("40")},
    ])
    pools = {r.category: r.pool for r in costing.cost_pools(lines, closure, companies, "C", "2025-01-01", "2025-12-31").collect()}
    assert pools["direct_material"] == 100 and pools["labour_cost"] == 0


def _bom(spark, rows):
    base = {"quantity": D("1"), "is_active": True, "is_default": True, "docstatus": 1, "stock_uom": "Nos",
            "rate": D("1"), "creation": TS(2025, 1, 1)}
    return frame(spark, "bom_lines", [{**base, **r} for r in rows])


def test_bom_closure_diamond_gives_one_row_per_path(spark):
    lines = _bom(spark, [
        {"bom": "A", "item": "a", "idx": 1, "item_code": "b", "bom_no": "B", "stock_qty": D("1")},
        {"bom": "A", "item": "a", "idx": 2, "item_code": "c", "bom_no": "C", "stock_qty": D("1")},
        {"bom": "B", "item": "b", "idx": 1, "item_code": "d", "bom_no": "D", "stock_qty": D("1"), "is_default": False},
        {"bom": "C", "item": "c", "idx": 1, "item_code": "d", "bom_no": "D", "stock_qty": D("1"), "is_default": False},
        {"bom": "D", "item": "d", "idx": 1, "item_code": "x", "stock_qty": D("2"), "is_default": False},
    ])
    roots = spark.createDataFrame([("A",)], "bom string")
    rows = hierarchy.bom_closure(lines, roots).collect()
    assert sorted(r.bom for r in rows) == ["A", "B", "C", "D", "D"]
    req = {r.item_code: r.qty for r in hierarchy.bom_unit_requirements(lines, roots).collect()}
    assert req == {"x": 4.0}


def test_bom_cycle_stops(spark):
    lines = _bom(spark, [
        {"bom": "A", "item": "a", "idx": 1, "item_code": "b", "bom_no": "B", "stock_qty": D("1")},
        {"bom": "B", "item": "b", "idx": 1, "item_code": "a", "bom_no": "A", "stock_qty": D("1"), "docstatus": 0},
    ])
    rows = hierarchy.bom_closure(lines, spark.createDataFrame([("A",)], "bom string")).collect()
    assert sorted(r.bom for r in rows) == ["A", "B"]


def test_stock_availability_as_of(spark):
    ledger_rows = frame(spark, "stock_ledger", [
        {"name": "L1", "item_code": "I", "warehouse": "W", "posting_ts": TS(2025, 1, 1, 8), "qty_after_transaction": D("10"),
         "is_cancelled": False, "creation": TS(2025, 1, 1, 8)},
        {"name": "L2", "item_code": "I", "warehouse": "W", "posting_ts": TS(2025, 1, 1, 12), "qty_after_transaction": D("4"),
         "is_cancelled": False, "creation": TS(2025, 1, 1, 12)},
        {"name": "L3", "item_code": "I", "warehouse": "W", "posting_ts": TS(2025, 1, 1, 9), "qty_after_transaction": D("99"),
         "is_cancelled": True, "creation": TS(2025, 1, 1, 9)},
    ])
    reqs = spark.createDataFrame([
        ("r7", "I", "W", D("5"), TS(2025, 1, 1, 7)), ("r9", "I", "W", D("5"), TS(2025, 1, 1, 9)),
        ("r12", "I", "W", D("5"), TS(2025, 1, 1, 12)), ("next", "I", "W", D("5"), TS(2025, 1, 3, 1)),
        ("bad", None, "W", D("1"), TS(2025, 1, 1, 9)),
    ], "request string, item_code string, warehouse string, required decimal(18,6), at timestamp_ntz")
    out = {r.request: r for r in stock.stock_availability(reqs, ledger_rows).collect()}
    assert out["r7"].status == "INSUFFICIENT" and out["r7"].shortage == 5
    assert out["r9"].status == "OK" and out["r9"].available == 10
    assert out["r12"].status == "INSUFFICIENT" and out["r12"].shortage == 1
    assert out["next"].available == 4
    assert out["bad"].status == "ERROR" and out["bad"].available is None


def test_stock_balance_audit_compares_with_the_row_before(spark):
    """Within an hour, across hours and months; repeated and cancelled rows count once."""
    def row(name, at, qty, balance, item="A", cancelled=False):
        return {"name": name, "item_code": item, "warehouse": "W", "posting_ts": at, "creation": at, "is_cancelled": cancelled,
                "actual_qty": D(qty), "qty_after_transaction": D(balance)}

    rows = [
        row("1", TS(2025, 1, 1, 8), 5, 7), row("2", TS(2025, 1, 1, 8, 30), 1, 8), row("3", TS(2025, 1, 1, 8, 40), 1, 10),
        row("4", TS(2025, 1, 1, 12), 2, 12, cancelled=True), row("5", TS(2025, 4, 1, 9), -2, 11), row("6", TS(2025, 4, 1, 9), 1, 12),
        row("7", TS(2025, 1, 1, 8, 35), 1, 1, item="B"),
    ]
    found = stock.stock_balance_audit(frame(spark, "stock_ledger", rows + rows[1:5])).collect()
    assert {(r.name, r.stored_qty, r.expected_qty) for r in found} == {("3", D(10), D(9)), ("5", D(11), D(10))} and len(found) == 2


def _punches(spark, times):
    return spark.createDataFrame([("E", t, "D1") for t in times], "employee string, time timestamp_ntz, device_id string")


def test_daily_checkins_window(spark):
    p = _punches(spark, [TS(2025, 1, 1, 5), TS(2025, 1, 1, 8), TS(2025, 1, 1, 12), TS(2025, 1, 1, 17), TS(2025, 1, 1, 21, 15)])
    out = {r.log_type: r.time for r in attendance.daily_checkins(p).collect()}
    assert out == {"IN": TS(2025, 1, 1, 8), "OUT": TS(2025, 1, 1, 17)}


def test_overnight_checkins(spark):
    p = _punches(spark, [TS(2025, 1, 1, 22), TS(2025, 1, 3, 6), TS(2025, 1, 3, 14)])
    out = sorted((r.log_type, r.time) for r in attendance.overnight_checkins(p).collect())
    assert out == [("IN", TS(2025, 1, 1, 22)), ("OUT", TS(2025, 1, 3, 6))]
    p = _punches(spark, [TS(2025, 1, 1, 22), TS(2025, 1, 3, 6), TS(2025, 1, 3, 14), TS(2025, 1, 3, 18)])
    out = sorted((r.log_type, r.time) for r in attendance.overnight_checkins(p).collect())
    assert out == [("IN", TS(2025, 1, 1, 22)), ("IN", TS(2025, 1, 3, 14)), ("OUT", TS(2025, 1, 3, 18))]


def test_night_in_replaces_day_in_of_its_date(spark):
    p = _punches(spark, [TS(2025, 1, 1, 8), TS(2025, 1, 1, 22), TS(2025, 1, 3, 6)])
    out = sorted((r.log_type, r.time) for r in attendance.overnight_checkins(p).collect())
    assert out == [("IN", TS(2025, 1, 1, 22)), ("OUT", TS(2025, 1, 3, 6))]


def test_payment_term_due_dates(spark):
    inv = frame(spark, "invoices", [
        {"name": n, "docstatus": 1, "posting_date": dt.date(2024, 1, 20), "payment_terms_template": t,
         "grand_total": D("100"), "base_grand_total": D("100")}
        for n, t in [("a", "Net 30"), ("b", "30% Deposit 70% EOM"), ("c", "End of Next Month"), ("d", "Unknown")]
    ])
    out = sorted((r.invoice, r.term, r.due_date, r.payment_amount)
                 for r in receivables.payment_term_instalments(inv, receivables.payment_terms_frame(spark)).collect())
    assert out == [
        ("a", 1, dt.date(2024, 2, 19), D("100.00")),
        ("b", 1, dt.date(2024, 1, 20), D("30.00")), ("b", 2, dt.date(2024, 1, 31), D("70.00")),
        ("c", 1, dt.date(2024, 2, 29), D("100.00")),
    ]


def test_overdue_status(spark):
    base = {"docstatus": 1, "status": "Unpaid", "posting_date": dt.date(2025, 1, 1), "currency": "AUD",
            "party_account_currency": "AUD", "grand_total": D("100"), "rounded_total": D("100"),
            "disable_rounded_total": False, "outstanding_amount": D("60")}
    inv = frame(spark, "invoices", [
        {**base, "name": "due_yesterday", "due_date": dt.date(2025, 2, 9)},
        {**base, "name": "due_today", "due_date": dt.date(2025, 2, 10)},
        {**base, "name": "discounted", "status": "Unpaid and Discounted", "due_date": dt.date(2025, 2, 1)},
    ])
    out = {r.invoice: r.new_status for r in receivables.invoice_status_refresh(
        inv, receivables.payment_terms_frame(spark), dt.date(2025, 2, 10)).collect()}
    assert out == {"due_yesterday": "Overdue", "due_today": "Unpaid", "discounted": "Overdue and Discounted"}
