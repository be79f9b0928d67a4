"""Document periods and numbering: the two-digit year and month stamped on
documents, the series each document is named from, and numbering within a
series prefix after its last counter."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hatloom.functions.ordering import sequence_numbers

# Text forms of dates accepted when a document date arrives as text.
DATE_FORMATS = ["yyyy-MM-dd HH:mm:ss", "yyyy-MM-dd", "dd-MM-yyyy", "dd/MM/yyyy", "yyyy-MM-dd hh:mm:ss a"]


def read_document_date(c: Column, kind: str) -> Column:
    """A document date from a typed column (``kind`` date or timestamp) or from text
    in one of ``DATE_FORMATS`` or epoch seconds; NULL when unreadable."""
    if kind in ("date", "timestamp", "timestamp_ntz"):
        return F.to_date(c)
    text = F.trim(c.cast("string"))
    parsed = [F.to_date(F.try_to_timestamp(text, F.lit(f))) for f in DATE_FORMATS]
    epoch = F.when(text.rlike(r"^\d{9,11}$"), F.to_date(F.timestamp_seconds(text.cast("bigint"))))
    return F.coalesce(*parsed, epoch)


def document_periods(documents: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Stamp documents ``(doctype, name, period_date)`` with ``custom_id_year`` (year
    mod 100, two digits) and ``custom_id_month`` (two digits).

    Returns ``(stamped, rejects)``: every document with its fields (NULL when the
    date is missing) and one reject row per document without a readable date.
    """
    d = F.col("period_date")
    stamped = documents.select(
        "doctype", "name", "period_date",
        F.lpad((F.year(d) % 100).cast("string"), 2, "0").alias("custom_id_year"),
        F.lpad(F.month(d).cast("string"), 2, "0").alias("custom_id_month"),
    )
    rejects = documents.where(d.isNull()).select(
        "doctype", "name", F.lit("unreadable or missing document date").alias("error")
    )
    return stamped, rejects


def work_order_and_invoice_dates(work_orders: DataFrame, invoices: DataFrame) -> DataFrame:
    """Each work order (planned start) and invoice (posting date) with its period date."""
    wo = work_orders.select(
        F.lit("Work Order").alias("doctype"), "name",
        read_document_date(F.col("planned_start_date"), "timestamp").alias("period_date"),
    )
    inv = invoices.select("doctype", "name", read_document_date(F.col("posting_date"), "date").alias("period_date"))
    return wo.unionByName(inv)


# Series of journals, payments and assets: their kind code and the legacy series
# they may keep.
LEGACY_KINDS = [("Journal Entry", "JV"), ("Payment Entry", "PAY"), ("Asset", "ASS")]
LEGACY_YEAR = 2024
# Digits of the counter when a series names none.
DEFAULT_DIGITS = 5


def naming_series(documents: DataFrame, local_company: str | None = None) -> DataFrame:
    """The series each document is named from, as its save hooks set it.

    ``documents``: ``doctype, name, company, period_date, naming_series``. Journals,
    payments and assets keep the legacy ``ACC-<kind>-2024-`` series; otherwise
    ``local_company`` documents use ``.{custom_abbr}.-<kind>-.{custom_id_year}.-
    .{custom_id_month}.-.####`` and the rest ``ACC-<kind>-<year>-``. Other
    documents except work orders have ``YYYY`` replaced by their own year. A
    document without a date keeps its series. Adds ``custom_id_year,
    custom_id_month`` and replaces ``naming_series``.
    """
    stamped, _ = document_periods(documents.select("doctype", "name", "period_date"))
    d = documents.join(stamped.drop("period_date"), ["doctype", "name"])
    year = F.year("period_date").cast("string")
    series = F.col("naming_series")
    rule = None
    for doctype, kind in LEGACY_KINDS:
        legacy = f"ACC-{kind}-{LEGACY_YEAR}-"
        local = f".{{custom_abbr}}.-{kind}-.{{custom_id_year}}.-.{{custom_id_month}}.-.####"
        value = (
            F.when(series == legacy, series)
            .when(F.col("company") == F.lit(local_company), F.lit(local))
            .otherwise(F.concat(F.lit(f"ACC-{kind}-"), year, F.lit("-")))
        )
        cond = F.col("doctype") == doctype
        rule = F.when(cond, value) if rule is None else rule.when(cond, value)
    rule = rule.when(F.col("doctype") != "Work Order", F.replace(series, F.lit("YYYY"), year)).otherwise(series)
    resolved = F.when(F.col("period_date").isNotNull(), rule).otherwise(series)
    return d.withColumn("naming_series", resolved)


def series_prefix(series: Column, abbr: Column, period_date: Column, fields: dict[str, Column]) -> Column:
    """The name prefix and counter width of a series, as ``struct(prefix, digits)``.

    The series is split at dots; parts before the first ``#`` part are joined:
    ``YYYY``, ``YY``, ``MM``, ``DD`` are parts of ``period_date``, ``{field}`` the
    document's field (``custom_abbr`` is the company abbreviation), anything else
    literal. The ``#`` part's length is the width, ``DEFAULT_DIGITS`` without one.
    The prefix is NULL when a part has no value.
    """
    parts = F.split(series, r"\.")
    indexed = F.transform(parts, lambda p, i: F.struct(p.alias("p"), i.alias("i")))
    hashes = F.filter(indexed, lambda x: x["p"].startswith("#"))
    first_hash = F.when(F.size(hashes) > 0, hashes[0]["i"])
    head = F.when(first_hash.isNull(), parts).otherwise(F.slice(parts, 1, first_hash))
    values = {"{custom_abbr}": abbr, **{f"{{{k}}}": v for k, v in fields.items()}}

    def part_value(p: Column) -> Column:
        out = (
            F.when(p == "YYYY", F.date_format(period_date, "yyyy"))
            .when(p == "YY", F.date_format(period_date, "yy"))
            .when(p == "MM", F.date_format(period_date, "MM"))
            .when(p == "DD", F.date_format(period_date, "dd"))
        )
        for token, v in values.items():
            out = out.when(p == token, v)
        return out.otherwise(p)

    mapped = F.transform(head, part_value)
    # A part without a value (no abbreviation, no date) leaves the prefix unknown.
    prefix = F.when(~F.exists(mapped, lambda v: v.isNull()), F.array_join(mapped, ""))
    digits = F.when(first_hash.isNull(), F.lit(DEFAULT_DIGITS)).otherwise(F.length(hashes[0]["p"]))
    return F.struct(prefix.alias("prefix"), digits.alias("digits"))


def resolve_series(documents: DataFrame, companies: DataFrame) -> DataFrame:
    """``documents`` as from ``naming_series`` with the ``prefix`` and ``digits`` of their series."""
    abbr = companies.select("company", F.col("abbr").alias("_abbr"))
    return documents.join(F.broadcast(abbr), "company", "left").withColumn(
        "_s", series_prefix(F.col("naming_series"), F.col("_abbr"), F.col("period_date"), {
            "custom_id_year": F.col("custom_id_year"), "custom_id_month": F.col("custom_id_month"),
        })
    ).select("doctype", "name", "naming_series", "period_date", "creation", "_s.prefix", "_s.digits")


def unresolved_documents(documents: DataFrame, companies: DataFrame) -> DataFrame:
    """Documents that can't be numbered, as a part of their series has no value:
    ``doctype, name, naming_series, error``."""
    return resolve_series(documents, companies).where("prefix is null").select(
        "doctype", "name", "naming_series",
        F.when(F.col("naming_series").isNull(), "no series").when(F.col("period_date").isNull(), "no date")
        .otherwise("no company abbreviation").alias("error"))


def number_documents(documents: DataFrame, companies: DataFrame, counters: DataFrame | None = None) -> DataFrame:
    """Resolve each document's series into a prefix and number the documents in it.

    ``documents`` as from ``naming_series`` (with ``creation``). A name that is the
    prefix followed by digits already holds its number; the others are numbered in
    ``(period_date, creation, name)`` order after the prefix's last counter, which
    is the highest held number or the ``counters`` row (``prefix, current``),
    whichever is larger. Numbering is skew-safe (``sequence_numbers``). Documents without a
    prefix are left to ``unresolved_documents``.
    Columns: ``doctype, name, naming_series, prefix, number, new_name, renamed``.
    """
    resolved = resolve_series(documents, companies).where(F.col("prefix").isNotNull())
    rest = F.substring(F.col("name"), F.length("prefix") + 1, 1 << 30)
    held = F.startswith(F.col("name"), F.col("prefix")) & rest.rlike(r"^\d{1,18}$")
    resolved = resolved.withColumn("_held", F.when(held, rest.cast("long")))
    last = resolved.groupBy("prefix").agg(F.max("_held").alias("_last"))
    if counters is not None:
        last = last.join(counters.select("prefix", F.col("current").cast("long").alias("_given")), "prefix", "full_outer")
        last = last.select("prefix", F.greatest(F.coalesce("_last", F.lit(0)), F.coalesce("_given", F.lit(0))).alias("_last"))
    fresh = sequence_numbers(resolved.where(F.col("_held").isNull()), ["prefix"], ["period_date", "creation", "name"])
    fresh = fresh.join(last, "prefix", "left").withColumn(
        "number", F.coalesce(F.col("_last"), F.lit(0)) + F.col("seq")
    )
    kept = resolved.where(F.col("_held").isNotNull()).withColumn("number", F.col("_held"))
    digits = F.col("number").cast("string")
    padded = F.when(F.length(digits) >= F.col("digits"), digits).otherwise(F.lpad(digits, F.col("digits"), "0"))
    cols = ["doctype", "name", "naming_series", "prefix", "number"]
    return (
        kept.select(*cols, F.col("name").alias("new_name"), F.lit(False).alias("renamed"))
        .unionByName(fresh.select(*cols, F.concat("prefix", padded).alias("new_name"), F.lit(True).alias("renamed")))
    )
