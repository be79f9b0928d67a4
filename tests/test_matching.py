"""Matching product codes to work orders: the substring equi-join equals a
brute-force containment check, and the two passes follow their rules."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal as D

from pyspark.sql import functions as F

from hatloom.operators import completion
from helpers import frame


def test_code_matches_equal_brute_force(spark):
    rnd = random.Random(7)
    alphabet = "AB-1"
    texts = ["".join(rnd.choice(alphabet) for _ in range(rnd.randint(0, 12))) for _ in range(300)]
    codes = sorted({"".join(rnd.choice(alphabet) for _ in range(rnd.randint(1, 5))) for _ in range(40)})
    codes += ["LONGER-THAN-ANY-TEXT", "AAAAAAAA", "AB-1AB-1"]
    texts += ["xAB-1AB-1AB-1", "AAAAAAAAAA", "AB-1AB-", "B-1AB-1"]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id int, text string")
    code_df = spark.createDataFrame([(c,) for c in codes], "code string")
    got = {(r.id, r.code, r._pos) for r in completion.code_matches(rows, "text", code_df, "code").collect()}
    want = {(i, c, t.find(c) + 1) for i, t in enumerate(texts) for c in codes if c in t}
    assert got == want


def test_work_order_match_passes(spark):
    ts = dt.datetime
    orders = frame(spark, "work_orders", [
        {"name": "w1", "production_item": "SF-CAP-1-BRM", "docstatus": 1, "status": "In Process"},
        {"name": "w2", "production_item": "CAP-1-PNL", "docstatus": 1, "status": "Not Started"},
        {"name": "w3", "production_item": "CAP-1", "docstatus": 1, "status": "Completed"},
        {"name": "w4", "production_item": "CAP-1", "docstatus": 1, "status": "In Process"},
        # open and matching, but named in no job row
        {"name": "w5", "production_item": "CAP-1-PNL", "docstatus": 1, "status": "In Process"},
    ])
    items = frame(spark, "item_master", [
        {"name": "SF-CAP-1-BRM", "item_group": "Semi-finished"},
        {"name": "CAP-1-PNL", "item_group": "Semi-finished"},
        {"name": "CAP-1", "item_group": "CAP"},
    ])
    jobs = spark.createDataFrame([
        ("j1", "CAP-1", "w1", ts(2025, 1, 1), ts(2025, 1, 1)),
        ("j2", "CAP-1", "w2", ts(2025, 1, 2), ts(2025, 1, 1)),
        ("j3", "CAP-1", "w2", ts(2025, 1, 3), ts(2025, 1, 2)),
        ("j4", "CAP-1", "w3", ts(2025, 1, 1), ts(2025, 1, 1)),
        ("j5", "CAP-1", "w4", ts(2025, 1, 1), ts(2025, 1, 1)),
        ("j6", "  ", "w4", ts(2025, 1, 1), ts(2025, 1, 1)),
    ], "name string, product_code string, wo string, posting_ts timestamp_ntz, creation timestamp_ntz")
    out = completion.work_order_match(jobs, orders, items)
    got = sorted((r["pass"], r.work_order) for r in out.collect())
    assert got == [(1, "w1"), (1, "w2"), (2, "w2"), (2, "w4")]
    w2 = out.where(F.col("work_order") == "w2").select("posting_ts").distinct().collect()
    assert [r.posting_ts for r in w2] == [ts(2025, 1, 3)]


def test_transfer_lines_stores_substitution_and_asof_rate(spark):
    ts = dt.datetime
    orders = frame(spark, "work_orders", [{"name": "w1", "company": "C", "qty": D("10")}])
    lines = frame(spark, "work_order_lines", [
        {"name": "a", "parent": "w1", "idx": 1, "item_code": "P-OLD", "required_qty": D("5"), "transferred_qty": D("2")},
        {"name": "b", "parent": "w1", "idx": 2, "item_code": "SF-1", "required_qty": D("4"), "transferred_qty": D("0")},
        # fully transferred: nothing pending
        {"name": "c", "parent": "w1", "idx": 3, "item_code": "T", "required_qty": D("4"), "transferred_qty": D("4")},
    ])
    items = frame(spark, "item_master", [
        {"name": "P-OLD", "item_group": "Trim"}, {"name": "SF-1", "item_group": "Semi-finished"},
        {"name": "T", "item_group": "Trim"},
    ])
    ledger = frame(spark, "stock_ledger", [
        {"name": "l1", "item_code": "SF-1", "warehouse": "Semi", "posting_ts": ts(2025, 1, 1), "is_cancelled": False,
         "creation": ts(2025, 1, 1), "valuation_rate": D("3")},
        {"name": "l2", "item_code": "SF-1", "warehouse": "Semi", "posting_ts": ts(2025, 1, 5), "is_cancelled": False,
         "creation": ts(2025, 1, 5), "valuation_rate": D("4")},
        # cancelled and later rows do not count
        {"name": "l3", "item_code": "SF-1", "warehouse": "Semi", "posting_ts": ts(2025, 1, 6), "is_cancelled": True,
         "creation": ts(2025, 1, 6), "valuation_rate": D("9")},
        {"name": "l4", "item_code": "SF-1", "warehouse": "Semi", "posting_ts": ts(2025, 2, 1), "is_cancelled": False,
         "creation": ts(2025, 2, 1), "valuation_rate": D("7")},
        {"name": "l5", "item_code": "P-NEW", "warehouse": "Main", "posting_ts": ts(2025, 1, 2), "is_cancelled": False,
         "creation": ts(2025, 1, 2), "valuation_rate": D("2.5")},
    ])
    stores = spark.createDataFrame([("C", "Main", "Semi", "WIP")],
                                   "company string, main_store string, semi_store string, wip_store string")
    subs = spark.createDataFrame([("P-OLD", "P-NEW")], "item_code string, substitute string")
    matches = spark.createDataFrame([("w1", ts(2025, 1, 10))], "work_order string, posting_ts timestamp_ntz")
    out = {r.idx: r for r in completion.transfer_lines(matches, orders, lines, items, ledger, stores, subs).collect()}
    assert set(out) == {1, 2}
    assert (out[1].item_code, out[1].original_item_code, out[1].qty, out[1].s_warehouse) == ("P-NEW", "P-OLD", 3, "Main")
    assert (out[1].basic_rate, out[1].t_warehouse) == (D("2.5"), "WIP")
    assert (out[2].s_warehouse, out[2].basic_rate) == ("Semi", 4)


def test_completion_postings_order_and_single_posting(spark):
    ts = dt.datetime
    t0 = ts(2025, 1, 1)
    matches = spark.createDataFrame([
        ("A", 1, "w_pri", t0), ("A", 1, "w_norm", t0), ("A", 2, "w_pri", t0), ("A", 2, "w_fg", t0),
        # matched again under a later code: posted only under A
        ("B", 2, "w_fg", t0), ("B", 2, "w_b", t0),
        # the first pass comes before the first code
        ("A", 2, "w_late", t0), ("B", 1, "w_late", t0),
    ], "product_code string, pass int, work_order string, posting_ts timestamp_ntz")
    priorities = spark.createDataFrame([("w_pri", "priority"), ("w_norm", "normal")], "work_order string, priority string")
    transfers = spark.createDataFrame([("w_pri", 2.0), ("w_pri", 1.0), ("w_fg", 5.0), ("w_norm", 1.0)],
                                      "work_order string, qty double")
    orders = frame(spark, "work_orders", [
        {"name": n, "qty": D(q)} for n, q in [("w_pri", "10"), ("w_norm", "20"), ("w_fg", "30"), ("w_b", "40"), ("w_late", "50")]
    ])
    rows = completion.completion_postings(matches, priorities, transfers, orders).orderBy("product_code", "step").collect()
    got = [(r.product_code, r.step, r.work_order, r.kind[:4], float(r.qty), r.lines) for r in rows]
    assert got == [
        ("A", 1, "w_pri", "Mate", 3.0, 2), ("A", 2, "w_pri", "Manu", 10.0, 0),
        ("A", 3, "w_norm", "Mate", 1.0, 1), ("A", 4, "w_norm", "Manu", 20.0, 0),
        ("A", 5, "w_fg", "Mate", 5.0, 1), ("A", 6, "w_fg", "Manu", 30.0, 0),
        # w_b has no pending lines: its transfer is left out
        ("B", 1, "w_late", "Manu", 50.0, 0), ("B", 2, "w_b", "Manu", 40.0, 0),
    ]


def test_code_matches_without_codes_is_empty(spark):
    rows = spark.createDataFrame([(1, "CAP-1")], "id int, text string")
    codes = spark.createDataFrame([("",), (None,)], "code string")
    out = completion.code_matches(rows, "text", codes, "code")
    assert out.columns == ["id", "text", "code", "_pos"] and out.count() == 0
