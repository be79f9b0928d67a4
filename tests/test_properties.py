"""Properties: lookups agree with brute force, results do not depend on
partitioning, approximate answers stay within their stated error."""

from __future__ import annotations

import bisect
import datetime as dt
import os
import random
from collections import defaultdict

from pyspark.sql import functions as F

from hatloom.functions.asof import asof_lookup
from hatloom.functions.ordering import with_previous
from hatloom.plans import accounts, production
from hatloom.sources.tables import Tables
from helpers import normalized, same_rows


def _skewed_rows(seed: int, n: int):
    """Made-up ledger-like rows: a third of them on one hot key, ties and NULL keys."""
    rnd = random.Random(seed)
    start = dt.datetime(2025, 1, 1)
    rows = []
    for i in range(n):
        key = "HOT" if i % 3 == 0 else rnd.choice(["a", "b", "c", None])
        ts = start + dt.timedelta(minutes=rnd.randrange(0, 60 * 24 * 20))
        rows.append((key, ts, rnd.randrange(0, 3), f"n{i:05d}", float(i)))
    return rows


def test_asof_lookup_matches_brute_force(spark):
    right = _skewed_rows(1, 1500)
    left_rnd = random.Random(2)
    left = [(f"q{i}", left_rnd.choice(["HOT", "a", "b", "zzz", None]),
             dt.datetime(2025, 1, 1) + dt.timedelta(minutes=left_rnd.randrange(-100, 60 * 24 * 22)))
            for i in range(400)]
    left.append(("qnull", "HOT", None))
    rdf = spark.createDataFrame(right, "k string, t timestamp_ntz, c int, name string, v double")
    ldf = spark.createDataFrame(left, "id string, k string, at timestamp_ntz")
    got = {r.id: r.asof_v for r in asof_lookup(ldf, rdf, ["k"], "at", "t", ["v"], tie_cols=["c", "name"]).collect()}

    by_key = defaultdict(list)
    for k, t, c, name, v in right:
        if k is not None:
            by_key[k].append(((t, c, name), v))
    for k in by_key:
        by_key[k].sort()
    for qid, k, at in left:
        want = None
        if k is not None and at is not None and by_key.get(k):
            keys = [x[0][0] for x in by_key[k]]
            pos = bisect.bisect_right(keys, at)
            want = by_key[k][pos - 1][1] if pos else None
        assert got[qid] == want, qid


def test_with_previous_matches_global_order(spark):
    rows = _skewed_rows(3, 1200)
    df = spark.createDataFrame(rows, "k string, t timestamp_ntz, c int, name string, v double").where("k IS NOT NULL")
    got = {r.name: r.prev_v for r in with_previous(df, ["k"], "t", ["c", "name"], ["v"]).collect()}
    by_key = defaultdict(list)
    for k, t, c, name, v in rows:
        if k is not None:
            by_key[k].append(((t, c, name), name, v))
    for k, items in by_key.items():
        items.sort()
        prev = None
        for _, name, v in items:
            assert got[name] == prev
            prev = v


def test_with_previous_without_key_or_time(spark):
    """Rows without a key see only their own hour; rows without a time come first."""
    at = dt.datetime(2025, 1, 1, 8)
    rows = [("a", None, "1", 1.0), ("a", None, "2", None), ("a", at, "3", 3.0), ("a", at + dt.timedelta(hours=5), "4", 4.0),
            (None, at, "5", 5.0), (None, at, "6", 6.0), (None, at + dt.timedelta(hours=5), "7", 7.0)]
    df = spark.createDataFrame(rows, "k string, t timestamp_ntz, name string, v double")
    want = {"1": None, "2": 1.0, "3": None, "4": 3.0, "5": None, "6": 5.0, "7": None}
    assert {r.name: r.prev_v for r in with_previous(df, ["k"], "t", ["name"], ["v"]).collect()} == want
    hours = df.withColumn("hour", F.date_trunc("hour", "t"))
    assert {r.name: r.prev_v for r in with_previous(hours, ["k"], "t", ["name"], ["v"], bucket_col="hour").collect()} == want


def test_results_do_not_depend_on_partitioning(spark, tiny_dir):
    base = normalized(production.bom_variance_detail_report(spark, tiny_dir).collect())
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        again = normalized(production.bom_variance_detail_report(spark, tiny_dir).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert same_rows(base, again)


def test_consumption_quantiles_rank_error(spark, data_dir):
    tables_dir = os.path.join(data_dir, "sf0.01")
    t = Tables(spark, tables_dir)
    got = {r.item_code: r for r in production.consumption_quantiles(spark, tables_dir).collect()}
    orders = t.work_orders.where("docstatus = 1 AND status = 'Completed' AND produced_qty > 0")
    fabric = t.item_master.where("item_group = 'Fabric'").select(F.col("name").alias("item_code"))
    ratios = (t.work_order_lines.join(fabric, "item_code", "left_semi")
              .join(orders.select(F.col("name").alias("parent"), "produced_qty"), "parent")
              .select("item_code", (F.col("consumed_qty").cast("double") / F.col("produced_qty").cast("double")).alias("r")))
    exact = defaultdict(list)
    for r in ratios.collect():
        exact[r.item_code].append(r.r)
    assert set(exact) == set(got)
    for item, values in exact.items():
        values.sort()
        n = len(values)
        assert got[item].n == n
        for q, v in ((0.5, got[item].p50), (0.9, got[item].p90)):
            lo, hi = bisect.bisect_left(values, v), bisect.bisect_right(values, v)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1, (item, q)


def test_distinct_buyers_within_five_percent(spark, data_dir):
    tables_dir = os.path.join(data_dir, "sf0.01")
    t = Tables(spark, tables_dir)
    got = {(r.item_code, r.month): r.buyers for r in accounts.distinct_buyers_per_item(spark, tables_dir).collect()}
    docs = t.invoices.where("doctype = 'Sales Invoice' AND docstatus = 1").select(
        F.col("name").alias("parent"), "party", F.trunc("posting_date", "month").alias("month"))
    exact = (t.invoice_lines.where("item_code IS NOT NULL").join(docs, "parent")
             .groupBy("item_code", "month").agg(F.count_distinct("party").alias("n")).collect())
    assert len(exact) == len(got)
    for r in exact:
        assert abs(got[(r.item_code, r.month)] - r.n) <= 0.05 * r.n
