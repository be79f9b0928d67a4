"""Document series and numbering: the distributed sequence numbers equal a plain
row_number, and numbering continues after held names and given counters."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Window
from pyspark.sql import functions as F

from hatloom.functions.constants import values_frame
from hatloom.functions.ordering import sequence_numbers
from hatloom.operators import numbering

DAY = dt.date
TS = dt.datetime


def test_sequence_numbers_match_row_number_under_skew(spark):
    # One hot group holds most rows and spans many tasks; NULL group included.
    df = spark.range(0, 20000, numPartitions=7).select(
        F.when(F.col("id") % 10 < 7, F.lit("hot")).when(F.col("id") % 10 == 9, F.lit(None))
        .otherwise(F.concat(F.lit("g"), (F.col("id") % 13).cast("string"))).alias("grp"),
        ((F.col("id") * 7919) % 20011).alias("k"),
        F.col("id"),
    )
    spark.conf.set("spark.sql.shuffle.partitions", "11")
    try:
        got = sequence_numbers(df, ["grp"], ["k", "id"])
        want = df.withColumn("seq", F.row_number().over(Window.partitionBy("grp").orderBy("k", "id")))
        assert got.count() == 20000
        assert got.exceptAll(want.select(*got.columns)).count() == 0
        assert got.select("id").distinct().count() == 20000
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")


def _docs(spark, rows):
    return spark.createDataFrame(rows, "doctype string, name string, company string, period_date date, "
                                       "creation timestamp_ntz, naming_series string")


def test_naming_series_hooks(spark):
    docs = _docs(spark, [
        ("Sales Invoice", "a", "C", DAY(2025, 3, 1), TS(2025, 3, 1), "ACC-SINV-.YYYY.-"),
        ("Work Order", "b", "C", DAY(2025, 3, 1), TS(2025, 3, 1), "MFG-WO-.YYYY.-"),
        ("Journal Entry", "c", "C", DAY(2025, 3, 1), TS(2025, 3, 1), "ACC-JV-2024-"),
        ("Journal Entry", "d", "L", DAY(2025, 3, 1), TS(2025, 3, 1), "ACC-JV-.YYYY.-"),
        ("Payment Entry", "e", "C", DAY(2026, 1, 5), TS(2026, 1, 5), "ACC-PAY-.YYYY.-"),
        # no date: the series stays as it is
        ("Sales Invoice", "f", "C", None, TS(2025, 3, 1), "ACC-SINV-.YYYY.-"),
    ])
    out = {r.name: r for r in numbering.naming_series(docs, local_company="L").collect()}
    assert out["a"].naming_series == "ACC-SINV-.2025.-" and out["a"].custom_id_month == "03"
    assert out["b"].naming_series == "MFG-WO-.YYYY.-"
    assert out["c"].naming_series == "ACC-JV-2024-"
    assert out["d"].naming_series == ".{custom_abbr}.-JV-.{custom_id_year}.-.{custom_id_month}.-.####"
    assert out["e"].naming_series == "ACC-PAY-2026-"
    assert out["f"].naming_series == "ACC-SINV-.YYYY.-" and out["f"].custom_id_year is None


def test_number_documents_after_held_names_and_counters(spark):
    companies = values_frame(spark, [("C", "CC", "AUD")], "company string, abbr string, default_currency string")
    wo = ".{custom_abbr}.-WO-.{custom_id_year}.-.{custom_id_month}.-.####"
    docs = numbering.naming_series(_docs(spark, [
        ("Sales Invoice", "ACC-SINV-2025-00007", "C", DAY(2025, 1, 2), TS(2025, 1, 2), "ACC-SINV-.YYYY.-"),
        ("Sales Invoice", "ACC-SINV-2025-00007-1", "C", DAY(2025, 1, 3), TS(2025, 1, 3), "ACC-SINV-.YYYY.-"),
        ("Sales Invoice", "draft-2", "C", DAY(2025, 1, 1), TS(2025, 1, 4), "ACC-SINV-.YYYY.-"),
        ("Work Order", "w1", "C", DAY(2025, 2, 1), TS(2025, 2, 1), wo),
        ("Work Order", "w2", "C", DAY(2025, 2, 1), TS(2025, 1, 1), wo),
        # unknown company: no abbreviation, no prefix, not numbered
        ("Work Order", "w3", "X", DAY(2025, 2, 1), TS(2025, 1, 1), wo),
    ]))
    counters = spark.createDataFrame([("CC-WO-25-02-", 41)], "prefix string, current int")
    out = {r.name: r for r in numbering.number_documents(docs, companies, counters).collect()}
    assert out["ACC-SINV-2025-00007"].number == 7 and not out["ACC-SINV-2025-00007"].renamed
    assert out["draft-2"].new_name == "ACC-SINV-2025-00008"
    assert out["ACC-SINV-2025-00007-1"].new_name == "ACC-SINV-2025-00009"
    assert out["w2"].new_name == "CC-WO-25-02-0042" and out["w1"].new_name == "CC-WO-25-02-0043"
    assert "w3" not in out


def test_series_prefix_parts_and_width(spark):
    df = spark.createDataFrame([
        ("XYZ-ACC-SINV-.MM.-.YYYY.-", "A", DAY(2025, 3, 9)),
        (".{custom_abbr}.-SI-.{custom_id_year}.-.{custom_id_month}.-.####", "HHW", DAY(2025, 3, 9)),
        ("ACC-PAY-.YYYY.-.#####", "A", DAY(2026, 1, 2)),
        ("X-.DD.-.YY.-", "A", DAY(2026, 1, 2)),
        # no abbreviation: the prefix is unknown
        (".{custom_abbr}.-WO-.####", None, DAY(2026, 1, 2)),
    ], "series string, abbr string, d date")
    out = df.select(numbering.series_prefix(
        F.col("series"), F.col("abbr"), F.col("d"), {"custom_id_year": F.lit("25"), "custom_id_month": F.lit("03")}
    ).alias("s")).collect()
    assert [(r.s.prefix, r.s.digits) for r in out] == [
        ("XYZ-ACC-SINV-03-2025-", 5), ("HHW-SI-25-03-", 4), ("ACC-PAY-2026-", 5), ("X-02-26-", 5), (None, 4),
    ]
