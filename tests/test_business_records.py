"""Rules of orders, taxes, advances and job cards on rows made up for each test."""

from __future__ import annotations

from decimal import Decimal

from hatloom.operators import advances, exchange_journals, orders, shopfloor, taxes, vouchers


def test_first_change_is_the_earliest_that_names_the_field(spark):
    versions = spark.createDataFrame([
        ("v2", "Order", "A", "2025-01-02", '{"changed": [["total", "$1,200.50", 9]]}'),
        ("v1", "Order", "A", "2025-01-03", '{"changed": [["total", 5, 6]]}'),
        ("v3", "Order", "B", "2025-01-01", '{"changed": [["note", null, "total"]]}'),
        ("v4", "Order", "C", "2025-01-01", '{"added": ["total"]}'),
        ("v5", "Line", "D", "2025-01-01", '{"changed": [["total", 1, 2]]}'),
    ], "name string, ref_doctype string, docname string, creation string, data string")
    found = orders.first_field_change(versions, "Order", "total")
    rows = {r.docname: r for r in found.withColumn("old", orders.read_amount("old_value")).collect()}
    assert set(rows) == {"A", "B"}
    assert rows["A"].old == Decimal("1200.5") and rows["A"].new_value == "9"
    assert rows["B"].old_value is None


def test_one_bad_line_rejects_the_whole_amendment(spark):
    lines = spark.createDataFrame(
        [("a1", "A", "X", 10.0, 2.0, 4.0, 5.0, 0.0), ("a2", "A", "Y", 1.0, 2.0, 4.0, 0.0, 0.0), ("b1", "B", "X", 1.0, 2.0, 4.0, 0.0, 0.0),
         ("b2", "B", "Y", 1.0, 2.0, 4.0, 0.0, 0.0)],
        "name string, parent string, item_code string, qty double, rate double, price_list_rate double, delivered_qty double, billed_amount double")
    changes = spark.createDataFrame(
        [("c1", "A", 1, "a1", None, 4.0, 2.0), ("c2", "B", 1, None, "Z", 3.0, 2.0), ("c3", "B", 2, "b1", None, 1.0, 5.0)],
        "name string, parent string, idx int, order_line string, new_item string, qty double, rate double")
    rows = {(r.sales_order, r.item_code): r for r in orders.order_amendments(lines, changes).collect()}
    assert rows["A", "X"].problem == "below the delivered quantity"
    assert rows["A", "Y"].rejected and rows["A", "Y"].action == "delete" and rows["A", "Y"].problem is None
    assert [rows["B", i].action for i in "ZXY"] == ["insert", "update", "delete"]
    assert [rows["B", i].idx for i in "ZXY"] == [1, 2, None]
    assert rows["B", "X"].margin == 1 and rows["B", "X"].discount_percentage == 0


def test_advances_fill_an_invoice_in_order(spark):
    invoices = spark.createDataFrame(
        [("I", "Co", "AUD", 100.0, 0.0, 100.0, 0.0)],
        "name string, company string, party_account_currency string, grand_total double, rounded_total double, "
        "base_grand_total double, base_rounded_total double")
    companies = spark.createDataFrame([("Co", "AUD")], "company string, default_currency string")
    found = spark.createDataFrame(
        [("I", 1, "2025-01-05", "J", "r", 30.0), ("I", 2, "2025-01-01", "P", "r", 60.0), ("I", 2, "2025-01-02", "Q", "r", 50.0), ("I", 3, "2025-01-01", "R", None, 5.0)],
        "invoice string, source int, posting_date string, reference_name string, reference_row string, amount double")
    rows = advances.advance_allocation(invoices, found, companies).collect()
    assert {r.reference_name: int(r.allocated_amount) for r in rows} == {"J": 30, "P": 60, "Q": 10, "R": 0}


def test_cancelled_advances_are_taken_back(spark):
    lines = spark.createDataFrame(
        [("Co", 2, "J", "Debtors", "Sales Order", "S", 7.0, 0.0), ("Co", 0, "K", "Debtors", "Sales Order", "S", 9.0, 0.0)],
        "company string, docstatus int, journal string, account string, reference_type string, reference_name string, "
        "credit_in_account_currency double, debit_in_account_currency double")
    payments = spark.createDataFrame([("P", "Co", 1)], "name string, company string, docstatus int")
    references = spark.createDataFrame(
        [("P", "Sales Order", "S", 4.0)], "parent string, reference_doctype string, reference_name string, allocated_amount double")
    accounts = spark.createDataFrame([("Debtors", "Receivable")], "name string, account_type string")
    rows = advances.advance_ledger(lines, payments, references, accounts).collect()
    assert sorted((r.voucher_no, r.event, int(r.amount)) for r in rows) == [("J", "Cancel", -7), ("J", "Submit", 7), ("P", "Submit", 4)]


def test_tax_rows_that_break_rules(spark):
    columns = ("parent string, idx int, charge_type string, row_id int, account_head string, cost_center string, "
               "included_in_print_rate boolean, category string")
    rows = spark.createDataFrame([
        ("I", 1, "On Net Total", None, "Tax", "Main - C", False, "Total"),
        ("I", 2, "On Previous Row Amount", 1, "Tax", None, True, "Total"),
        ("I", 3, "On Previous Row Total", 3, "Tax", None, False, "Total"),
        ("I", 4, "Actual", 1, "Group", "Main - D", True, "Total"),
    ], columns)
    invoices = spark.createDataFrame([("I", "Co")], "name string, company string")
    settings = spark.createDataFrame([("I", "Old")], "name string, tax_template string")
    accounts = spark.createDataFrame([("Tax", "Co", False), ("Group", "Other", True)], "name string, company string, is_group boolean")
    templates = spark.createDataFrame([("Old", True)], "template string, disabled boolean")
    companies = spark.createDataFrame([("Co", "C")], "company string, abbr string")
    found = taxes.tax_audit(invoices, settings, rows, accounts, templates, companies).collect()
    assert {(r.idx, r.rule) for r in found} == {
        (None, "disabled_template"), (2, "inclusive_on_exclusive_row"), (3, "reference_forward"), (4, "reference_not_allowed"),
        (4, "inclusive_actual"), (4, "account_of_other_company"), (4, "group_account"), (4, "cost_center_of_other_company")}


def test_taxes_merge_by_account_and_cost_centre(spark):
    columns = ("parent string, name string, idx int, account_head string, cost_center string, charge_type string, "
               "tax_amount_after_discount double, base_tax_amount_after_discount double, included_in_print_rate boolean")
    source = spark.createDataFrame([("T", "s1", 1, "GST", None, "Actual", 2.0, 2.0, True), ("T", "s2", 2, "GST", "M", "Actual", 3.0, 3.0, True)], columns)
    target = spark.createDataFrame([("T", "t1", 1, "GST", None, "On Net Total", 10.0, 10.0, True), ("T", "t2", 2, "GST", None, "On Net Total", 1.0, 1.0, True)], columns)
    rows = taxes.merge_taxes(source, target).collect()
    assert sorted((r.cost_center or "", int(r.tax_amount), r.charge_type, r.is_new) for r in rows) == [
        ("", 1, "On Net Total", False), ("", 12, "On Net Total", False), ("M", 3, "Actual", True)]


def test_booked_differences_are_not_booked_again(spark):
    journals = spark.createDataFrame(
        [("Payment Entry", "P", "1", "Gain", "Sales Invoice", "I", 5.0), ("Payment Entry", "P", "2", "Gain", "Sales Invoice", "I", 5.0),
         ("Journal Entry", "J", "r1", "Gain", "Sales Invoice", "I", -3.0), ("Journal Entry", "J", "r2", "Gain", "Sales Invoice", "I", 3.0)],
        "voucher_type string, voucher_no string, voucher_detail string, difference_account string, reference_type string, reference_name string, amount double")
    lines = spark.createDataFrame(
        [("X", "x1", 1, "Exchange Gain or Loss", "Debtors", "Sales Invoice", "I", "1", 5.0, 0.0),
         ("X", "x2", 1, "Exchange Gain or Loss", "Gain", "Payment Entry", "P", "1", 0.0, 5.0),
         ("Y", "y2", 1, "Exchange Gain Or Loss", "Gain", "Journal Entry", "J", "r1", 3.0, 0.0),
         ("Z", "z2", 2, "Exchange Gain Or Loss", "Gain", "Journal Entry", "J", "r2", 3.0, 0.0)],
        "journal string, name string, docstatus int, voucher_type string, account string, reference_type string, reference_name string, "
        "reference_detail string, debit double, credit double")
    left = exchange_journals.fx_unbooked(journals, lines).collect()
    assert {(r.voucher_no, r.voucher_detail) for r in left} == {("P", "2"), ("J", "r2")}


def test_scrap_handed_in_replaces_what_a_card_had(spark):
    scrap = spark.createDataFrame(
        [("1", "A", False, "X", 1.0, "Kg"), ("2", "A", True, "X", 2.0, None), ("3", "A", True, None, 2.0, None),
         ("4", "B", False, "X", 1.0, "Kg"), ("5", "B", True, "X", 0.0, None), ("6", "C", False, "X", 4.0, "Kg")],
        "name string, job_card string, submitted boolean, scrap_item string, qty double, stock_uom string")
    items = spark.createDataFrame([("X", "Felt", "Nos")], "name string, item_name string, stock_uom string")
    rows = shopfloor.jobcard_scrap(scrap, items).collect()
    assert {(r.job_card, r.qty, r.stock_uom) for r in rows} == {("A", 2.0, "Nos"), ("C", 4.0, "Kg")}


def test_extra_demand_takes_the_last_reason_given(spark):
    demand = spark.createDataFrame(
        [("1", "A", "X", "Nos", 2.0, None, "torn", "u"), ("2", "A", "Y", "Nos", -1.0, None, "lost", "u"), ("3", "A", "Z", "Nos", 1.0, "W2", "", "u"),
         ("4", "B", "X", "Nos", 0.0, None, "torn", "u"), ("5", None, "X", "Nos", 5.0, None, "torn", "u")],
        "name string, job_card string, item_code string, uom string, additional_qty double, other_warehouse string, reason string, requested_by string"
    ).selectExpr("*", "timestamp_ntz'2025-01-01 00:00:00' as required_at")
    staff = spark.createDataFrame([], "name string, user_id string, employee_name string, department string, company string, status string")
    stores = spark.createDataFrame([("Co", "Main", "Wip")], "company string, main_store string, wip_store string")
    row, = shopfloor.jobcard_extra_requests(demand, staff, stores, "Co").collect()
    assert (row.job_card, row.reason, row.company) == ("A", "lost", "Co")
    assert [(i.item_code, i.from_warehouse) for i in row["items"]] == [("X", "Main"), ("Z", "W2")]


def test_purge_drops_rows_on_either_side_of_a_deleted_voucher(spark):
    rows = spark.createDataFrame([("P", "1", "O", "9"), ("P", "2", "O", "8"), ("P", "3", None, None)], "a string, b string, c string, d string")
    deleted = spark.createDataFrame([("P", "1"), ("O", "8")], "voucher_type string, voucher_no string")
    assert [r.b for r in vouchers.voucher_purge(rows, deleted, [("a", "b"), ("c", "d")]).collect()] == ["3"]
