"""Completion sheets: cleaning odd text rows, picking one open order per row and
listed plan, and the outcome of every row."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from hatloom.operators import completion
from helpers import frame

SHEET = "name string, date string, item_code string, plan string, production_plans string, qty string, completed_qty string"


def test_completion_sheet_ingest_odd_rows(spark):
    sheet = spark.createDataFrame([
        ("r1", "21/05/2025", "  CAP-1 ", " PP-1 ", "PP-1,\nPP-2, ,", "12.0", "5"),
        ("r2", "2025-05-21 08:30:00", "CAP-1", "PP-1", None, "", None),
        ("r3", "May 21", "CAP-1", "PP-1", "PP-1", "7.9", "x"),
    ], SHEET)
    out = {r.name: r for r in completion.completion_sheet_ingest(sheet).collect()}
    r1 = out["r1"]
    assert (r1.date, r1.item_code, r1.plan, r1.production_plans, r1.qty, r1.completed_qty, r1.error) == (
        dt.date(2025, 5, 21), "CAP-1", "PP-1", ["PP-1", "PP-2"], 12, 5, None)
    assert (out["r2"].date, out["r2"].production_plans, out["r2"].qty, out["r2"].completed_qty) == (
        dt.date(2025, 5, 21), [], 0, 0)
    assert out["r3"].error == "unreadable date" and out["r3"].qty == 7 and out["r3"].completed_qty is None


def test_plan_completion_picks_and_outcomes(spark):
    orders = frame(spark, "work_orders", [
        {"name": "w1", "production_plan": "PP-1", "production_item": "CAP-1", "qty": D("12"), "produced_qty": D("0"),
         "docstatus": 1, "status": "In Process"},
        {"name": "w0", "production_plan": "PP-1", "production_item": "CAP-1", "qty": D("12"), "produced_qty": D("10"),
         "docstatus": 1, "status": "In Process"},
        {"name": "w2", "production_plan": "PP-2", "production_item": "CAP-1", "qty": D("12"), "produced_qty": D("0"),
         "docstatus": 1, "status": "Completed"},
    ])
    plan_items = spark.createDataFrame([("PP-1", "CAP-1", D("12")), ("PP-2", "CAP-1", D("12"))],
                                       "parent string, item_code string, planned_qty decimal(18,6)")
    sheet = completion.completion_sheet_ingest(spark.createDataFrame([
        ("ok", "2025-05-21", "CAP-1", "PP-1", "PP-1", "12", "2"),
        # only a completed order on PP-2, and no plan line of qty 5: nothing to post
        ("none", "2025-05-21", "CAP-1", "PP-2", "PP-2, PP-1", "5", "2"),
        ("bad", "??", "CAP-1", "PP-1", "PP-1", "12", "2"),
    ], SHEET))
    picks = completion.plan_completion_match(sheet, plan_items, orders)
    got = sorted((r.name, r.plan, r.work_order, r.shared_order) for r in picks.collect())
    # the lowest-named open order: w0 has only 2 left to produce
    assert got == [("ok", "PP-1", "w0", False)]
    checked = completion.check_picks(picks, orders)
    outcomes = {r.name: (r.outcome, r.message, r.postings)
                for r in completion.plan_completion_outcomes(sheet, checked).collect()}
    assert outcomes == {"ok": ("created", None, 1), "none": ("skipped", None, 0),
                        "bad": ("rejected", "unreadable date", 0)}
    twice = completion.completion_sheet_ingest(spark.createDataFrame([
        ("a", "2025-05-21", "CAP-1", "PP-1", "PP-1", "12", "3"),
        ("b", "2025-05-22", "CAP-1", "PP-1", "PP-1", "12", "1"),
    ], SHEET))
    rows = completion.plan_completion_outcomes(
        twice, completion.check_picks(completion.plan_completion_match(twice, plan_items, orders), orders)
    ).collect()
    assert {r.name: (r.outcome, r.message) for r in rows} == {
        "a": ("rejected", "completes more than the order has left"), "b": ("rejected", "order picked more than once")}
