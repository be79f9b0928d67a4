"""Advances offered for invoices, changed and deleted vouchers, and numbers that are kept
between runs. All rows are made up for the tests."""

import datetime as dt
import os

from hatloom.operators import advances, vouchers
from hatloom.sources import day_tables, numbers, tables

DAY, TS = dt.date, dt.datetime

PAYMENTS = ("name string, company string, party_type string, party string, payment_type string, paid_from string, paid_to string, "
            "posting_date date, docstatus int, exchange_rate double, unallocated_amount double, cost_center string")


def test_advances_are_filtered_and_limited_by_group(spark):
    invoices = spark.createDataFrame(
        [(n, "C", "Customer", "P", "Debtors") for n in ("i1", "i2")], "name string, company string, party_type string, party string, party_account string")
    lines = spark.createDataFrame([("i1", "S1"), ("i1", "S1"), ("i2", None)], "parent string, sales_order string")
    journals = spark.createDataFrame([
        ("j1", "r", DAY(2025, 1, 9), None, 5.0), ("j2", "r", DAY(2025, 1, 1), "S1", 6.0), ("j3", "r", DAY(2025, 1, 2), None, 7.0),
        ("j4", "r", DAY(2025, 1, 1), "S2", 8.0), ("j5", "r", DAY(2025, 1, 3), None, 9.0),
    ], "journal string, name string, posting_date date, reference_name string, credit_in_account_currency double").selectExpr(
        "*", "'C' company", "'Customer' party_type", "'P' party", "'Debtors' account", "1 docstatus", "true is_advance",
        "0D debit_in_account_currency", "1D exchange_rate")
    payments = spark.createDataFrame([
        (f"p{d}", "C", "Customer", "P", "Receive", "Debtors", "Bank", DAY(2025, 2, d), 1, 1.0, float(d), "A" if d % 2 else "B") for d in range(1, 8)
    ] + [("other", "C", "Customer", "Q", "Receive", "Debtors", "Bank", DAY(2025, 1, 1), 1, 1.0, 1.0, "A")], PAYMENTS)
    references = spark.createDataFrame(
        [("p5", "x", "Sales Order", "S1", 3.0)], "parent string, name string, reference_doctype string, reference_name string, allocated_amount double")

    def names(**options):
        found = advances.advance_candidates(invoices, lines, journals, payments, references, **options).collect()
        assert len(found) == len({(r.invoice, r.source, r.reference_name) for r in found})
        return {(i, s): sorted(r.reference_name for r in found if (r.invoice, r.source) == (i, s)) for i, s in {(r.invoice, r.source) for r in found}}

    free = [f"p{d}" for d in range(1, 8)]
    assert names() == {("i1", 1): ["j1", "j2", "j3", "j5"], ("i1", 2): ["p5"], ("i1", 3): free, ("i2", 1): ["j1", "j3", "j5"], ("i2", 3): free}
    assert names(limit=2) == {("i1", 1): ["j2", "j3"], ("i1", 2): ["p5"], ("i1", 3): ["p1", "p2"], ("i2", 1): ["j3", "j5"], ("i2", 3): ["p1", "p2"]}
    chosen = names(payment_filter="cost_center = 'B' and unallocated_amount >= 3", limit=5, include_unallocated=True)
    assert chosen["i1", 3] == ["p4", "p6"] and ("i1", 2) not in chosen
    assert names(include_unallocated=False) == {("i1", 1): ["j2"], ("i1", 2): ["p5"]}


def test_vouchers_are_reposted_for_changed_added_and_removed_lines(spark):
    columns = "parent string, idx int, account string, centre string"
    before = spark.createDataFrame(
        [("same", 1, "A", None), ("changed", 1, "A", "M"), ("changed", 2, "A", "M"), ("null", 1, None, "M"), ("grown", 1, "A", "M"),
         ("cut", 1, "A", "M"), ("cut", 2, "A", "M"), ("deleted", 1, "A", "M")], columns)
    after = spark.createDataFrame(
        [("same", 1, "A", None), ("changed", 1, "B", "N"), ("changed", 2, "B", "M"), ("null", 1, "A", "M"), ("grown", 1, "A", "M"),
         ("grown", 2, "A", "M"), ("cut", 2, "A", "M"), ("new", 1, "A", "M")], columns)
    rows = vouchers.repost_candidates(before, after, ["centre", "account"]).collect()
    assert {r.name: tuple(r)[1:] for r in rows} == {
        "changed": (2, 0, 0, ["account", "centre"]), "null": (1, 0, 0, ["account"]), "grown": (0, 1, 0, []), "cut": (0, 0, 1, [])}


def test_purge_rewrites_only_partitions_with_deleted_vouchers(spark, tmp_path):
    path, schema = f"{tmp_path}/ledger", "voucher_type string, voucher_no string, against_type string, against_no string, day date"
    rows = [("Pay", "1", "Inv", "9", DAY(2025, 1, 1)), ("Pay", "2", "Inv", "8", DAY(2025, 2, 1)), ("Pay", "3", None, None, DAY(2025, 2, 1)),
            ("Inv", "1", None, None, DAY(2025, 3, 1)), ("Pay", "4", None, None, DAY(2025, 4, 1))]
    day_tables.write_days(spark.createDataFrame(rows, schema), path)
    files = {day: set(os.listdir(f"{path}/day={day}")) for day in ("2025-01-01", "2025-02-01", "2025-03-01", "2025-04-01")}
    deleted = spark.createDataFrame([("Inv", "8"), ("Pay", "4"), ("Pay", "4"), ("Inv", "7"), (None, "1")], "voucher_type string, voucher_no string")
    for _ in range(2):  # a rerun changes nothing
        stored = tables.read_or_empty(spark, path, schema)
        left = vouchers.purge_stored(stored, path, deleted, [("voucher_type", "voucher_no"), ("against_type", "against_no")])
        for found in (left, tables.read_or_empty(spark, path, schema)):
            assert sorted((r.voucher_type, r.voucher_no) for r in found.collect()) == [("Inv", "1"), ("Pay", "1"), ("Pay", "3")]
    assert {day for day, names in files.items() if names <= set(os.listdir(f"{path}/day={day}"))} == {"2025-01-01", "2025-03-01"}


def test_numbers_go_on_after_the_last_run(spark, tmp_path):
    companies = spark.createDataFrame([("C", "CC")], "company string, abbr string")

    def run(*names):
        docs = spark.createDataFrame(
            [("Journal", n, c, None if n == "undated" else DAY(2025, 1, 1), TS(2025, 1, 1), ".{custom_abbr}.-.YYYY.-.###") for n, c in names],
            "doctype string, name string, company string, period_date date, creation timestamp_ntz, naming_series string")
        docs = docs.selectExpr("*", "'25' custom_id_year", "'01' custom_id_month")
        return {r.name: r.new_name for r in numbers.reserve_numbers(docs, companies, str(tmp_path)).collect()}

    first = run(("b", "C"), ("a", "C"), ("lost", "X"), ("undated", "C"))
    assert first == {"a": "CC-2025-001", "b": "CC-2025-002"}
    rejects = spark.read.parquet(f"{tmp_path}/rejects").collect()
    assert {(r.name, r.error) for r in rejects} == {("lost", "no company abbreviation"), ("undated", "no date")}
    assert run(("b", "C"), ("a", "C")) == first
    assert run(("0", "C"), ("b", "C")) == {**first, "0": "CC-2025-003"}
    # Numbers that were reserved but never given out stay unused.
    spark.createDataFrame([("CC-2025-", 9)], numbers.COUNTER_SCHEMA).write.mode("append").parquet(f"{tmp_path}/counters")
    assert run(("c", "C")) == {**first, "0": "CC-2025-003", "c": "CC-2025-010"}
