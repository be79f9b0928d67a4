"""Tables stored by day, and the two streams that keep such tables: single days are
replaced, late and repeated rows count once. All rows are made up."""

import datetime as dt
import os
from decimal import Decimal as D

import pytest

from hatloom.plans.attendance import punch_checkin_job
from hatloom.sources import day_tables, tables
from hatloom.sources.checkins import CHECKIN_COLUMNS, read_checkins, upsert_checkins
from hatloom.streaming import checkins, stock_balances
from helpers import frame

TS = dt.datetime


def files(path):
    return {os.path.relpath(os.path.join(folder, f), path) for folder, _, names in os.walk(path) for f in names if f.endswith(".parquet")}


def test_only_given_days_are_replaced(spark, tmp_path):
    path, schema = f"{tmp_path}/table", "x int, day date"
    assert tables.read_or_empty(spark, path, schema).count() == 0
    days = [dt.date(2025, 1, d) for d in range(1, 5)]
    day_tables.write_days(spark.createDataFrame([(i, d) for i, d in enumerate(days)], schema), path)
    before = files(path)
    table = tables.read_or_empty(spark, path, schema)
    # Day 2 gets another row, day 3 none at all, day 9 was never there.
    touched = [days[1], days[2], dt.date(2025, 1, 9)]
    left = day_tables.replace_days(table.where("x = 1").selectExpr("x + 10 AS x", "day"), touched, table, path)
    for rows in (left.collect(), tables.read_or_empty(spark, path, schema).collect()):
        assert sorted((r.x, r.day.day) for r in rows) == [(0, 1), (3, 4), (11, 2)]
    assert {f for f in before if "-01-01/" in f or "-01-04/" in f} <= files(path)
    assert not {f for f in before if "-01-02/" in f or "-01-03/" in f} & files(path)


def checkin(employee, kind, time, device="d"):
    return (employee, employee.upper(), kind, time, device, False, True)


def test_upsert_leaves_other_days_alone(spark, tmp_path):
    path = f"{tmp_path}/checkins"
    schema = "employee string, employee_name string, log_type string, time timestamp_ntz, device_id string, offshift boolean, skip_auto_attendance boolean"
    first = [checkin("a", "IN", TS(2025, 1, d, 8)) for d in (1, 2, 3)] + [checkin("b", "IN", TS(2025, 1, 2, 9))]
    upsert_checkins(spark, path, spark.createDataFrame(first, schema))
    before = files(path)
    again = spark.createDataFrame([checkin("a", "IN", TS(2025, 1, 2, 7)), checkin("a", "OUT", TS(2025, 1, 2, 17))], schema)
    for _ in range(2):  # a rerun changes nothing
        upsert_checkins(spark, path, again)
        found = read_checkins(spark, path).select(*CHECKIN_COLUMNS).collect()
        want = [first[0], first[2], first[3], checkin("a", "IN", TS(2025, 1, 2, 7)), checkin("a", "OUT", TS(2025, 1, 2, 17))]
        assert sorted(map(tuple, found)) == sorted(want)
    assert {f for f in before if "-01-02/" not in f} <= files(path)


@pytest.fixture()
def employees(spark):
    return frame(spark, "employees", [{"name": n, "employee_name": n.upper(), "attendance_device_id": f"c{n}", "status": "Active"} for n in "ab"])


def page(page_id, *punches):
    return {"page_id": page_id, "device_sn": "d", "data": [{"emp_code": f"c{e}", "punch_time": t} for e, t in punches]}


def test_late_and_repeated_pages_give_the_same_checkins(spark, tmp_path, employees):
    batches = [
        [page("1", ("a", "2025-01-03 08:00:00"), ("a", "2025-01-03 17:00:00"), ("b", "2025-01-03 07:00:00"))],
        [page("2", ("a", "2025-01-04 08:00:00"))],
        # Two days late: a night punch turns the morning's IN into the end of a night shift.
        [page("3", ("b", "2025-01-01 22:00:00")), page("4", ("a", "2025-02-01 09:00:00"))],
        [],
    ]
    table, store = f"{tmp_path}/table", f"{tmp_path}/punches"
    for number, pages in enumerate(batches):
        for _ in range(2 if number == 2 else 1):  # a batch that is replayed after a failure
            checkins.process_pages(spark, frame(spark, "punch_pages", pages), employees, store, table)
    found = sorted(map(tuple, read_checkins(spark, table).select(*CHECKIN_COLUMNS).collect()))
    assert ("b", "B", "IN", TS(2025, 1, 1, 22), "d", False, True) in found
    assert ("b", "B", "OUT", TS(2025, 1, 3, 7), "d", False, True) in found
    assert all(None not in row for row in spark.read.parquet(table).collect())

    frame(spark, "punch_pages", sum(batches, [])).write.json(f"{tmp_path}/pages")
    whole = punch_checkin_job(spark, f"{tmp_path}/pages", employees, f"{tmp_path}/whole")
    assert sorted(map(tuple, whole.collect())) == found


@pytest.mark.parametrize("most, batches", [(1 << 20, 1), (1, 6)])
def test_small_files_share_a_batch(spark, tmp_path, monkeypatch, employees, most, batches):
    for day in range(1, 7):
        frame(spark, "punch_pages", [page(str(day), ("a", f"2025-01-0{day} 08:00:00"))]).coalesce(1).write.parquet(f"{tmp_path}/landed/{day}")
    taken, process = [], checkins.process_pages
    monkeypatch.setattr(checkins, "process_pages", lambda *a: (taken.append(a[1].count()), process(*a)))
    checkins.start_checkin_stream(spark, f"{tmp_path}/landed", employees, f"{tmp_path}/table", f"{tmp_path}/punches",
                                  f"{tmp_path}/checkpoint", max_bytes_per_trigger=most).awaitTermination()
    assert len(taken) == batches and sum(taken) == 6
    assert sorted(r.time.day for r in read_checkins(spark, f"{tmp_path}/table").collect()) == list(range(1, 7))


def entry(name, qty, created, item="cap", cancelled=False):
    return {"name": name, "item_code": item, "warehouse": "w", "actual_qty": D(qty), "stock_value_difference": D(2 * qty),
            "posting_ts": TS(2025, 1, qty % 28 + 1), "is_cancelled": cancelled, "creation": created}


def test_stock_balances_count_late_and_repeated_rows_once(spark, tmp_path):
    source, table = f"{tmp_path}/landed", f"{tmp_path}/stock"
    old, new = TS(2025, 1, 1), TS(2025, 6, 1)
    parts = [
        [entry("1", 5, old), entry("2", 7, old, "hat"), entry("3", 1, old, "pin", True)],
        [entry("4", 3, new)],
        # Months behind the newest row: a copy of the first, and one that was never seen.
        [entry("1", 5, old), entry("5", -2, old), entry("6", 4, None), entry("6", 4, None)],
    ]
    for i, rows in enumerate(parts):
        frame(spark, "stock_ledger", rows).write.parquet(f"{source}/{i}")
        stock_balances.start_stock_balance_stream(spark, source, table, f"{tmp_path}/checkpoint").awaitTermination()
        stock_balances.process_entries(spark, frame(spark, "stock_ledger", rows), i, table)  # a replay
    found = {r.item_code: (r.qty, r.value, r.rows, r.last_posting_ts) for r in stock_balances.read_balances(spark, table).collect()}
    assert found == {"cap": (D(10), D(20), 4, TS(2025, 1, 27)), "hat": (D(7), D(14), 1, TS(2025, 1, 8)), "pin": (D(0), D(0), 0, None)}


def test_rows_without_copies_are_written_as_they_lie(spark, tmp_path):
    days = [dt.date(2025, 1, 1)] * 300 + [dt.date(2025, 1, d) for d in range(2, 22)] + [None]
    rows = [(name, day) for i, day in enumerate(days) for name in (str(i), str(i), None)]
    once = day_tables.distinct_by_day(spark.createDataFrame(rows, "name string, day date").repartition(5), "name")
    assert once._jdf.queryExecution().executedPlan().toString().count("Exchange rangepartitioning") == 1
    assert "hashpartitioning" not in once._jdf.queryExecution().executedPlan().toString()
    assert sorted(map(tuple, once.collect()), key=str) == sorted(set(rows), key=str)

    kept = once.where("day is not null").checkpoint()
    assert sorted(day_tables.write_days(kept, f"{tmp_path}/table", gathered=True)) == sorted(set(days) - {None})
    assert len(files(f"{tmp_path}/table")) < 21 + kept.rdd.getNumPartitions()
    assert spark.read.parquet(f"{tmp_path}/table").count() == len({r for r in rows if r[1]})
