"""Values at the edge: totals and rates of zero, clock changes, deep trees, closed orders."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from hatloom.operators import attendance, completion, costing, hierarchy, receivables


def test_sales_that_cancel_out_share_by_quantity(spark):
    qty = spark.createDataFrame(
        [("a", Decimal("0.1")), ("b", Decimal("0.2")), ("c", Decimal("-0.3"))], "item_code string, qty decimal(38,6)")
    pools = spark.createDataFrame([(costing.CATEGORY_NAMES[0], Decimal(100))], "category string, pool decimal(38,6)")
    rows = {r.item_code: r[costing.CATEGORY_NAMES[0]] for r in costing.cogs_allocation(qty, pools).collect()}
    assert rows["a"] == pytest.approx(10) and rows["c"] == pytest.approx(-30)


def test_punch_time_does_not_depend_on_the_session_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Australia/Sydney")
    try:  # an hour that the clock skips there
        df = spark.createDataFrame([("2025-10-05 02:30:00",), ("2025-13-01 00:00:00",), ("5 Oct",)], "t string")
        out = df.select(attendance.parse_punch_time(F.col("t")).cast("string").alias("t")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert [r.t for r in out] == ["2025-10-05 02:30:00", None, None]


def test_zero_rate_gives_no_amount(spark):
    row = ("c", Decimal(0), "AUD", *[Decimal(v) for v in (10, 10, 10, 10, 0, 4)])
    docs = spark.createDataFrame([row], (
        "company string, conversion_rate decimal(18,9), party_account_currency string, rounded_total decimal(24,6), "
        "grand_total decimal(24,6), base_rounded_total decimal(24,6), base_grand_total decimal(24,6), "
        "write_off_amount decimal(24,6), total_advance decimal(24,6)"))
    home = spark.createDataFrame([("c", "AUD")], "company string, default_currency string")
    out = receivables.payable_amounts(docs, home).first()
    assert out.payable is None and out.base_payable == 6


def test_account_chains_of_any_depth(spark):
    rows = [("Raw Material Costs - X", None)] + [(f"a{i}", f"a{i - 1}" if i else "Raw Material Costs - X") for i in range(110)]
    accounts = spark.createDataFrame(rows, "name string, parent_account string")
    found = hierarchy.account_closure(accounts, spark.createDataFrame([("X",)], "abbr string"))
    assert found.where("account = 'a109'").count() == 1


def test_only_open_orders_take_postings(spark):
    orders = spark.createDataFrame(
        [("a", 1, "Not Started"), ("b", 1, "In Process"), ("c", 1, "Stopped"), ("d", 0, "Draft"), ("e", 2, "Cancelled"),
         ("f", 1, "Completed")], "name string, docstatus int, status string")
    assert {r.name for r in completion.open_orders(orders).collect()} == {"a", "b"}
