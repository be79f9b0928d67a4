"""What follows when vouchers change, are cancelled or deleted, and what stays open on them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hatloom.functions.graph import union_all
from hatloom.sources.day_tables import days_of, replace_days


def receivables_ageing(invoices: DataFrame, as_of) -> DataFrame:
    """Outstanding amounts per party and account currency, by days overdue on ``as_of``.

    Submitted invoices posted by then count; without a due date they are due when posted.
    """
    amount = "decimal(38,6)"
    late = F.date_diff(F.lit(as_of), F.coalesce("due_date", "posting_date"))
    spans = [("not_due", late <= 0), ("days_1_30", late.between(1, 30)), ("days_31_60", late.between(31, 60)),
             ("days_61_90", late.between(61, 90)), ("over_90", late > 90)]
    open_items = invoices.where((F.col("docstatus") == 1) & (F.col("posting_date") <= F.lit(as_of)) & (F.col("outstanding_amount") != 0))
    return open_items.groupBy("company", "party_type", "party", "party_account_currency").agg(
        F.sum("outstanding_amount").cast(amount).alias("total"),
        *[F.sum(F.when(inside, F.col("outstanding_amount")).otherwise(0)).cast(amount).alias(name) for name, inside in spans])


def internal_transfers(invoices: DataFrame, settings: DataFrame, profit_accounts: DataFrame) -> DataFrame:
    """Invoices to a party that is part of the same company, with the settings they need.

    They use no pricing rules and no taxes included in prices, and take the company's account for
    unrealised profit (``profit_accounts``: company, profit_account) unless they have one. A
    purchase must name the sale it mirrors.
    """
    internal = settings.where("is_internal_party").select(
        "name", F.col("represents_company").alias("company"), "unrealised_profit_account", "inter_company_reference")
    docs = invoices.select("name", "doctype", "company").join(internal, ["name", "company"])
    return docs.join(F.broadcast(profit_accounts), "company", "left").select(
        "name", "doctype", "company", F.lit(True).alias("ignore_pricing_rule"), F.lit(False).alias("included_in_print_rate"),
        F.coalesce("unrealised_profit_account", "profit_account").alias("unrealised_profit_account"), "inter_company_reference",
        ((F.col("doctype") == "Purchase Invoice") & F.col("inter_company_reference").isNull()).alias("missing_reference"))


def repost_candidates(before: DataFrame, after: DataFrame, fields: list[str]) -> DataFrame:
    """Vouchers that differ from an earlier snapshot in a line's accounting ``fields``, or that
    have gained or lost lines since.

    Lines are compared by their place in the voucher. Vouchers that only one of the snapshots
    has are new or deleted and need no repost.
    Columns: name, changed_lines, added_lines, removed_lines, changed_fields.
    """
    old = before.select("parent", "idx", F.lit(True).alias("_old"), *[F.col(f).alias(f"_{f}") for f in fields])
    new = after.select("parent", "idx", F.lit(True).alias("_new"), *fields)
    both = F.col("_old") & F.col("_new")
    lines = new.join(old, ["parent", "idx"], "full_outer")
    differs = [F.max(both & ~F.col(f).eqNullSafe(F.col(f"_{f}"))).alias(f"_differs_{i}") for i, f in enumerate(fields)]
    lines = lines.groupBy("parent", "idx").agg(F.max("_old").alias("_old"), F.max("_new").alias("_new"), *differs)
    flags = [F.coalesce(f"_differs_{i}", F.lit(False)) for i in range(len(fields))]
    found = lines.groupBy(F.col("parent").alias("name")).agg(
        F.count_if(F.exists(F.array(*flags), lambda x: x)).alias("changed_lines"),
        F.count_if(F.col("_old").isNull()).alias("added_lines"),
        F.count_if(F.col("_new").isNull()).alias("removed_lines"),
        F.count("_old").alias("_olds"), F.count("_new").alias("_news"),
        F.array_sort(F.array_compact(F.array(*[F.when(F.max(flag), F.lit(f)) for flag, f in zip(flags, fields, strict=True)])))
        .alias("changed_fields"))
    return found.where("_olds > 0 and _news > 0 and changed_lines + added_lines + removed_lines > 0").drop("_olds", "_news")


def voucher_purge(table: DataFrame, deleted: DataFrame, references: list[tuple[str, str]]) -> DataFrame:
    """``table`` without the rows of deleted vouchers.

    ``references`` names the columns (voucher type, voucher number) by which a row belongs to a
    voucher; a row goes if any of them names a deleted one.
    """
    for kind, number in references:
        gone = deleted.select(F.col("voucher_type").alias("_kind"), F.col("voucher_no").alias("_number"))
        table = table.join(gone, (F.col(kind) == F.col("_kind")) & (F.col(number) == F.col("_number")), "left_anti")
    return table


def purge_stored(stored: DataFrame, path: str, deleted: DataFrame, references: list[tuple[str, str]]) -> DataFrame:
    """Remove the rows of deleted vouchers from the table at ``path``, partitioned by ``day``.

    Only partitions that hold such rows are rewritten; ``stored`` is the table as read before.
    Returns what is left. Running it again changes nothing.
    """
    kept = voucher_purge(stored, deleted, references)
    days = days_of(_of_deleted(stored, deleted, references))
    return replace_days(kept.where(F.col("day").isin(days)), days, stored, path) if days else stored


def _of_deleted(table: DataFrame, deleted: DataFrame, references: list[tuple[str, str]]) -> DataFrame:
    """The days of rows that name a deleted voucher."""
    gone = deleted.select("voucher_type", "voucher_no").distinct()
    found = [table.select("day", F.col(kind).alias("voucher_type"), F.col(number).alias("voucher_no")).join(
        gone, ["voucher_type", "voucher_no"], "left_semi").select("day") for kind, number in references]
    return union_all(found)


def cancellation_cascade(
    invoices: DataFrame, journal_lines: DataFrame, sales_orders: DataFrame, purchase_lines: DataFrame
) -> DataFrame:
    """What cancelled documents take with them: action, name, because_of.

    Credit and debit notes that the system booked for a cancelled invoice are cancelled too.
    Purchase order lines that are not cancelled lose their link to a cancelled sales order.
    """
    gone = invoices.where("docstatus = 2").select(F.col("doctype").alias("reference_type"), F.col("name").alias("reference_name"))
    journals = journal_lines.where(
        F.col("is_system_generated") & (F.col("docstatus") == 1) & F.col("voucher_type").isin("Credit Note", "Debit Note")
    ).join(gone, ["reference_type", "reference_name"]).groupBy(F.col("journal").alias("name")).agg(F.min("reference_name").alias("because_of"))
    orders = sales_orders.where("docstatus = 2").select(F.col("name").alias("because_of"))
    links = purchase_lines.where("docstatus < 2").select("name", F.col("sales_order").alias("because_of")).join(orders, "because_of")
    return journals.select(F.lit("cancel journal").alias("action"), "name", "because_of").unionByName(
        links.select(F.lit("clear order link").alias("action"), "name", "because_of"))
