"""Tax rows and pricing rules of invoices."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MONEY = "decimal(24,6)"


def posting_totals(invoices: DataFrame, invoice_lines: DataFrame, settings: DataFrame, tax_rows: DataFrame) -> DataFrame:
    """What each invoice posts per account: its taxes per account head, its lines per income account.

    Amounts are after discount. If the discount has an account of its own, lines post
    before discount, and so do taxes if the discount is on the grand total.
    Columns: name, row_type (tax, line), account, tax_amount, amount, base_amount.
    """
    own = F.coalesce((F.col("discount_amount") != 0) & F.col("discount_account").isNotNull(), F.lit(False))
    docs = invoices.select("name", "conversion_rate", "discount_amount").join(
        settings.select("name", "discount_account", "apply_discount_on"), "name", "left"
    ).select(F.col("name").alias("parent"), "conversion_rate", own.alias("_own"),
             (own & (F.col("apply_discount_on") == "Grand Total")).alias("_own_tax"))
    taxes = tax_rows.join(docs, "parent").groupBy(F.col("parent").alias("name"), F.col("account_head").alias("account")).agg(
        F.sum("tax_amount").cast(MONEY).alias("tax_amount"),
        F.sum(F.when(F.col("_own_tax"), F.col("tax_amount")).otherwise(F.col("tax_amount_after_discount"))).cast(MONEY).alias("amount"),
        F.sum(F.when(F.col("_own_tax"), F.col("base_tax_amount")).otherwise(F.col("base_tax_amount_after_discount")))
        .cast(MONEY).alias("base_amount"))
    amount = F.when(F.col("_own"), F.col("amount")).otherwise(F.col("net_amount"))
    lines = invoice_lines.select("parent", "income_account", "amount", "net_amount").join(docs, "parent").groupBy(
        F.col("parent").alias("name"), F.col("income_account").alias("account")
    ).agg(F.lit(None).cast(MONEY).alias("tax_amount"), F.sum(amount).cast(MONEY).alias("amount"),
          F.sum(F.round(amount * F.col("conversion_rate"), 2)).cast(MONEY).alias("base_amount"))
    columns = ["name", "row_type", "account", "tax_amount", "amount", "base_amount"]
    return taxes.withColumn("row_type", F.lit("tax")).select(*columns).unionByName(
        lines.withColumn("row_type", F.lit("line")).select(*columns))


def default_tax_rows(invoices: DataFrame, settings: DataFrame, tax_rows: DataFrame, template_rows: DataFrame) -> DataFrame:
    """Tax rows for drafts that have none: those of their template, else of the default
    template of their company and kind. Disabled templates give none."""
    live = template_rows.where("not disabled")
    rows = live.select("template", "company", "doctype", "idx", "charge_type", "account_head", "rate")
    default = live.where("is_default").groupBy("company", "doctype").agg(F.min("template").alias("_default"))
    bare = invoices.where("docstatus = 0").select("name", "company", "doctype").join(
        tax_rows.select(F.col("parent").alias("name")), "name", "left_anti")
    chosen = bare.join(settings.select("name", "tax_template"), "name", "left").join(
        F.broadcast(default), ["company", "doctype"], "left"
    ).withColumn("template", F.coalesce("tax_template", "_default"))
    return chosen.join(F.broadcast(rows), ["template", "company", "doctype"]).select(
        "name", "template", "idx", "charge_type", "account_head", "rate")


def item_tax_rows(invoice_lines: DataFrame, line_links: DataFrame, tax_rows: DataFrame, carry_rate: bool = False) -> DataFrame:
    """``On Net Total`` rows for accounts in the tax maps of an invoice's lines that the
    invoice has no tax row for.

    The rate is 0, as each line brings its own; with ``carry_rate`` it is that of the first
    line that names the account, and the description is the account without its company.
    """
    maps = line_links.where("item_tax_rate is not null").select(
        "name", F.explode(F.from_json("item_tax_rate", "map<string,decimal(18,6)>")).alias("account_head", "_rate"))
    wanted = invoice_lines.select("name", "parent", "idx").join(maps, "name").groupBy("parent", "account_head").agg(
        F.min_by("_rate", F.struct("idx", "name")).alias("_rate"))
    missing = wanted.join(tax_rows.select("parent", "account_head"), ["parent", "account_head"], "left_anti")
    return missing.select(
        F.col("parent").alias("name"), F.lit("On Net Total").alias("charge_type"), "account_head",
        (F.substring_index("account_head", " - ", 1) if carry_rate else F.col("account_head")).alias("description"),
        (F.col("_rate") if carry_rate else F.lit(0)).cast("decimal(18,6)").alias("rate"))


def merge_taxes(source_taxes: DataFrame, target_taxes: DataFrame) -> DataFrame:
    """Tax rows of target documents with the taxes of their sources added.

    ``source_taxes`` has the target in ``parent``. Tax after discount goes to the first row of
    the same account head and cost centre; without one it becomes an ``Actual`` row that is
    not included in prices. Columns: parent, account_head, cost_center, charge_type,
    tax_amount, base_tax_amount, included_in_print_rate, is_new.
    """
    keys = ["parent", "account_head", "cost_center"]
    # Cost centres may be NULL: joined on text that NULL can't equal.
    centre = F.coalesce(F.concat(F.lit("="), "cost_center"), F.lit(""))
    added = source_taxes.groupBy(*keys).agg(
        F.sum("tax_amount_after_discount").alias("_add"), F.sum("base_tax_amount_after_discount").alias("_base_add")
    ).select("parent", "account_head", centre.alias("_centre"), F.col("cost_center").alias("_new_centre"), "_add", "_base_add",
             F.lit(1).alias("_place"))
    place = F.row_number().over(Window.partitionBy(*keys).orderBy("idx", "name"))
    rows = target_taxes.withColumn("_place", place).withColumn("_centre", centre).select(
        *keys, "_centre", "_place", "charge_type", "tax_amount_after_discount", "base_tax_amount_after_discount", "included_in_print_rate")
    is_new = F.col("charge_type").isNull()
    zero = F.lit(0)
    return rows.join(added, ["parent", "account_head", "_centre", "_place"], "full").select(
        "parent", "account_head", F.when(is_new, F.col("_new_centre")).otherwise(F.col("cost_center")).alias("cost_center"),
        F.coalesce("charge_type", F.lit("Actual")).alias("charge_type"),
        (F.coalesce("tax_amount_after_discount", zero) + F.coalesce("_add", zero)).cast(MONEY).alias("tax_amount"),
        (F.coalesce("base_tax_amount_after_discount", zero) + F.coalesce("_base_add", zero)).cast(MONEY).alias("base_tax_amount"),
        F.coalesce("included_in_print_rate", F.lit(False)).alias("included_in_print_rate"), is_new.alias("is_new"))


def tax_audit(
    invoices: DataFrame, settings: DataFrame, tax_rows: DataFrame, accounts: DataFrame, template_rows: DataFrame, companies: DataFrame
) -> DataFrame:
    """Broken rules of tax rows: name, idx, rule. A disabled template has no idx.

    Rows may refer to an earlier row only if they are charged on one, and must then. A tax
    included in prices can't be an actual amount or for valuation, nor build on rows that are
    not included. Accounts and cost centres (``<label> - <company's abbreviation>``) must
    belong to the invoice's company, and accounts must not be groups.
    """
    on_row = F.col("charge_type").isin("On Previous Row Amount", "On Previous Row Total")
    referred = F.coalesce("row_id", F.lit(0))
    outside = tax_rows.where("not included_in_print_rate").groupBy("parent").agg(
        F.min("idx").alias("_first"), F.collect_set("idx").alias("_outside"))
    docs = invoices.select(F.col("name").alias("parent"), "company").join(
        F.broadcast(companies.select("company", "abbr")), "company", "left")
    heads = accounts.select(F.col("name").alias("account_head"), F.col("company").alias("_owner"), "is_group")
    rows = tax_rows.select("parent", "idx", "charge_type", "row_id", "account_head", "cost_center", "included_in_print_rate", "category").join(
        docs, "parent").join(heads, "account_head", "left").join(outside, "parent", "left")
    included = F.when(F.col("included_in_print_rate"),
                      F.when(F.col("charge_type") == "Actual", "inclusive_actual")
                      .when((F.col("charge_type") == "On Previous Row Amount") & F.array_contains("_outside", referred), "inclusive_on_exclusive_row")
                      .when((F.col("charge_type") == "On Previous Row Total") & (F.col("_first") < referred), "inclusive_on_exclusive_row")
                      .when(F.col("category") == "Valuation", "inclusive_valuation"))
    rules = F.array(
        F.when(~on_row & (referred != 0), "reference_not_allowed").when(on_row & (F.col("idx") == 1), "reference_on_first_row")
        .when(on_row & (referred == 0), "reference_missing").when(on_row & (referred >= F.col("idx")), "reference_forward"),
        included,
        F.when(~F.col("_owner").eqNullSafe(F.col("company")), "account_of_other_company"),
        F.when(F.col("is_group"), "group_account"),
        F.when(~F.endswith("cost_center", F.concat(F.lit(" - "), "abbr")), "cost_center_of_other_company"))
    broken = rows.select(F.col("parent").alias("name"), "idx", F.explode(F.array_compact(rules)).alias("rule"))
    disabled = template_rows.where("disabled").select(F.col("template").alias("tax_template")).distinct()
    return broken.unionByName(settings.join(F.broadcast(disabled), "tax_template", "left_semi").select(
        "name", F.lit(None).cast("int").alias("idx"), F.lit("disabled_template").alias("rule")))


def apply_pricing_rules(invoice_lines: DataFrame, settings: DataFrame, matches: DataFrame) -> DataFrame:
    """Invoice lines with the rates that their pricing rules give.

    A percentage is taken off the list price, a discount amount overrides it and a rate
    overrides both; of several rules of one kind that of the highest priority counts. Rules
    that only validate change nothing, but flag lines sold below what they give. Invoices
    that ignore pricing rules keep their rates.
    """
    lines = invoice_lines.select("name", "parent", "idx", "item_code", "price_list_rate", "rate").join(
        settings.where("ignore_pricing_rule").select(F.col("name").alias("parent")), "parent", "left_anti")
    rules = matches.select(F.col("invoice_line").alias("name"), "pricing_rule", "priority", "validate_only", "rule_for",
                           "discount_percentage", "discount_amount", F.col("price_list_rate").alias("rule_rate"), "only_items")
    found = lines.join(rules, "name").where(F.col("only_items").isNull() | F.array_contains("only_items", F.col("item_code")))
    order = F.struct("priority", "pricing_rule")

    def best(column: str, kind: str, validates: bool):
        return F.max_by(column, F.when((F.col("rule_for") == kind) & (F.col("validate_only") == validates), order))

    def price(p: str):
        listed = F.col("price_list_rate")
        return F.coalesce(f"{p}rate", listed - F.col(f"{p}off"), listed * (1 - F.col(f"{p}percent") / 100)).cast(MONEY)

    kinds = [("percent", "discount_percentage", "Discount Percentage"), ("off", "discount_amount", "Discount Amount"), ("rate", "rule_rate", "Rate")]
    out = found.groupBy("name", "parent", "idx", "item_code", "price_list_rate", "rate").agg(
        *[best(column, kind, validates).alias(prefix + short)
          for prefix, validates in (("_set_", False), ("_min_", True)) for short, column, kind in kinds],
        F.sort_array(F.collect_set(F.when(~F.col("validate_only"), F.col("pricing_rule")))).alias("pricing_rules"))
    new = F.coalesce(price("_set_"), F.col("rate"))
    return out.select(
        "name", F.col("parent").alias("invoice"), "idx", "item_code", "price_list_rate", F.col("rate").alias("old_rate"),
        new.alias("rate"), "pricing_rules", F.coalesce(new < price("_min_"), F.lit(False)).alias("below_rule"))
