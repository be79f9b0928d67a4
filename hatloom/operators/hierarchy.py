"""Hierarchies: bill-of-materials graphs and the chart of accounts.

BOMs and accounts are master data that grow slowly with the business, so their
walks are small. All roots are walked together in one frontier loop (see
``hatloom.functions.graph``); the fact tables that use the result (ledgers,
stock entries) are joined to it afterwards, after being pre-aggregated to one
row per BOM or account.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hatloom.functions.graph import cyclic_core, expand_levels, reach

# Item groups whose products are finished goods.
FINISHED_GOODS_GROUPS = ["CAP", "Trucker Cap", "Stubby Cooler", "Bucket Hat"]

# Cost-of-goods categories and the account group (before " - <company abbr>") that
# roots each of them, in report column order.
COST_CATEGORIES = [
    ("direct_material", "Raw Material Costs"),
    ("labour_cost", "Direct Labour"),
    ("machinery_depreciation", "Machinery Depreciation"),
    ("factory_rental_cost", "Factory Rent"),
    ("production_tool_cost", "Production Tools"),
    ("custom_and_shipping", "Freight and Customs"),
    ("material_cost", "Indirect Materials"),
    ("factory_staff_cost", "Factory Staff"),
    ("other_costs", "Other Factory Costs"),
]

SEMI_FINISHED = "Semi-finished"


def bom_headers(bom_lines: DataFrame) -> DataFrame:
    """One row per BOM: ``bom, item, quantity, is_active, is_default, docstatus``."""
    return bom_lines.groupBy("bom").agg(
        F.min("item").alias("item"),
        F.min("quantity").alias("quantity"),
        F.max("is_active").alias("is_active"),
        F.max("is_default").alias("is_default"),
        F.max("docstatus").alias("docstatus"),
    )


def active_default_boms(bom_lines: DataFrame) -> DataFrame:
    """Submitted BOMs that are active and the default of their item: ``bom, item``."""
    return (
        bom_lines.where(F.col("is_active") & F.col("is_default") & (F.col("docstatus") == 1))
        .select("bom", "item")
        .distinct()
    )


def finished_good_roots(
    bom_lines: DataFrame, items: DataFrame, fg_groups: list[str] | None = None
) -> DataFrame:
    """Active default BOMs of items in a finished-goods group: ``bom, item``."""
    groups = fg_groups or FINISHED_GOODS_GROUPS
    fg_items = items.where(F.col("item_group").isin(groups)).select(F.col("name").alias("item"))
    return active_default_boms(bom_lines).join(fg_items, "item", "left_semi")


def _bom_edges(bom_lines: DataFrame) -> DataFrame:
    return bom_lines.where(F.col("bom_no").isNotNull()).select(
        F.col("bom").alias("_src"), F.col("bom_no").alias("_dst"), F.col("item_code").alias("_edge_item")
    )


def bom_closure(
    bom_lines: DataFrame, roots: DataFrame | None = None, max_depth: int | None = 50
) -> DataFrame:
    """Every BOM reachable from each root through ``bom_no`` links, one row per path.

    ``roots`` has a ``bom`` column (default: active default submitted BOMs). The
    root itself is the depth-0 row with its output item; each further row ends a
    path ``root -> ... -> bom`` with the item of the line that links to ``bom``. A
    path never repeats a BOM, so cycles stop; a diamond yields one row per path.
    Columns: ``root_bom, bom, item_code, depth, path``.
    """
    if roots is None:
        roots = active_default_boms(bom_lines).select("bom")
    headers = bom_headers(bom_lines).select("bom", "item")
    start = roots.select("bom").distinct().join(headers, "bom", "left").select(
        F.col("bom").alias("root_bom"),
        F.col("bom"),
        F.col("item").alias("item_code"),
        F.lit(0).alias("depth"),
        F.array(F.col("bom")).alias("path"),
    )
    edges = _bom_edges(bom_lines)

    def step(frontier: DataFrame) -> DataFrame:
        return (
            frontier.join(edges, F.col("bom") == F.col("_src"))
            .where(~F.array_contains(F.col("path"), F.col("_dst")))
            .select(
                F.col("root_bom"),
                F.col("_dst").alias("bom"),
                F.col("_edge_item").alias("item_code"),
                (F.col("depth") + 1).alias("depth"),
                F.concat(F.col("path"), F.array(F.col("_dst"))).alias("path"),
            )
        )

    return expand_levels(start, step, max_depth)


def bom_reach(bom_lines: DataFrame, roots: DataFrame) -> DataFrame:
    """Distinct ``(root_bom, bom)`` pairs: each root and every BOM reachable from it."""
    edges = _bom_edges(bom_lines).select("_src", "_dst").distinct()
    start = roots.where(F.col("bom").isNotNull()).select(F.col("bom").alias("root_bom"), "bom")

    def step(pairs: DataFrame) -> DataFrame:
        return pairs.join(edges, F.col("bom") == F.col("_src")).select("root_bom", F.col("_dst").alias("bom"))

    return reach(start, step)


def bom_cost_subjects(
    bom_lines: DataFrame, items: DataFrame, fg_groups: list[str] | None = None
) -> DataFrame:
    """Label each BOM with every finished good above it: ``bom_name, top_item``.

    Roots are the active default submitted BOMs of finished goods; descendants are
    taken whatever their status.
    """
    roots = finished_good_roots(bom_lines, items, fg_groups)
    reach = bom_reach(bom_lines, roots.select("bom"))
    return (
        reach.join(roots.select(F.col("bom").alias("root_bom"), F.col("item").alias("top_item")), "root_bom")
        .select(F.col("bom").alias("bom_name"), "top_item")
        .distinct()
    )


def bom_unit_requirements(bom_lines: DataFrame, boms: DataFrame | None = None) -> DataFrame:
    """Leaf component quantity, rate and unit per one unit of each BOM's output.

    Lines with a ``bom_no`` are exploded into that BOM's lines; along a path the
    quantity multiplies ``stock_qty / quantity`` of every BOM passed, and a path
    never revisits a BOM. Per ``(bom, item_code)`` of the leaves: ``qty`` sums all
    paths and repeated lines, ``rate`` is quantity-weighted, ``stock_uom`` comes
    from the lowest-idx contributing line. ``boms`` (column ``bom``) limits the
    BOMs explained; default all.

    Paths that lead to the same BOM are summed at every level, so the walk grows
    with the BOMs below a root and not with the ways to them. Only among BOMs that
    contain each other are paths told apart, by the BOMs passed there.
    Columns: ``bom, item_code, qty, rate, stock_uom``.
    """
    lines = bom_lines.select(
        "bom", "idx", "item_code", "bom_no", "stock_uom",
        F.col("rate").cast("double").alias("rate"),
        F.try_divide(F.col("stock_qty").cast("double"), F.col("quantity").cast("double")).alias("per_unit"),
    )
    cycles = cyclic_core(_bom_edges(bom_lines))
    inner = cycles.select(F.explode(F.array("_src", "_dst")).alias("_node")).distinct()
    edges = (
        lines.where(F.col("bom_no").isNotNull())
        .groupBy(F.col("bom").alias("_src"), F.col("bom_no").alias("_dst")).agg(F.sum("per_unit").alias("_per_unit"))
        .join(inner, F.col("_dst") == F.col("_node"), "left")
        .select("_src", "_dst", "_per_unit", F.col("_node").isNotNull().alias("_in_cycle"))
    )
    roots = (lines if boms is None else boms).select("bom").where(F.col("bom").isNotNull()).distinct()
    start = roots.join(inner, F.col("bom") == F.col("_node"), "left").select(
        F.col("bom").alias("root"), "bom", F.lit(1.0).alias("factor"),
        F.when(F.col("_node").isNotNull(), F.array("bom")).otherwise(F.array().cast("array<string>")).alias("passed"),
    )

    def step(frontier: DataFrame) -> DataFrame:
        passed = F.when(F.col("_in_cycle"), F.concat("passed", F.array("_dst"))).otherwise(F.array().cast("array<string>"))
        return (
            frontier.join(edges, (F.col("bom") == F.col("_src")) & ~F.array_contains("passed", F.col("_dst")))
            .groupBy("root", F.col("_dst").alias("bom"), passed.alias("passed"))
            .agg(F.sum(F.col("factor") * F.col("_per_unit")).alias("factor"))
            .select("root", "bom", "factor", "passed")
        )

    factors = expand_levels(start, step).groupBy("root", "bom").agg(F.sum("factor").alias("factor"))
    leaves = lines.where(F.col("bom_no").isNull()).groupBy("bom", "item_code").agg(
        F.sum("per_unit").alias("per_unit"),
        F.sum(F.col("per_unit") * F.col("rate")).alias("amount"),
        F.min(F.struct("idx", "stock_uom")).alias("first"),
    )
    agg = factors.join(leaves, "bom").groupBy(F.col("root").alias("bom"), "item_code").agg(
        F.coalesce(F.sum(F.col("factor") * F.col("per_unit")), F.lit(0.0)).alias("qty"),
        F.sum(F.col("factor") * F.col("amount")).alias("_amount"),
        F.min("first").getField("stock_uom").alias("stock_uom"),
    )
    rate = F.when(F.col("qty") == 0, F.lit(0.0)).otherwise(F.col("_amount") / F.col("qty"))
    return agg.select("bom", "item_code", "qty", rate.alias("rate"), "stock_uom")


def bom_where_used(
    bom_lines: DataFrame, items: DataFrame, fg_groups: list[str] | None = None
) -> DataFrame:
    """Per component, each finished good whose default BOM tree uses it, with the
    leaf quantity per finished unit. Columns: ``item_code, finished_item, root_bom, qty``.
    """
    roots = finished_good_roots(bom_lines, items, fg_groups)
    req = bom_unit_requirements(bom_lines, roots.select("bom"))
    return req.join(roots.select(F.col("bom"), F.col("item").alias("finished_item")), "bom").select(
        "item_code", "finished_item", F.col("bom").alias("root_bom"), "qty"
    )


def company_roots(companies: DataFrame) -> DataFrame:
    """The nine category root accounts of each company: ``category, account, abbr``."""
    pairs = F.array(*[
        F.struct(F.lit(c).alias("category"), F.lit(label).alias("label")) for c, label in COST_CATEGORIES
    ])
    return companies.select("abbr", F.inline(pairs)).select(
        "category", F.concat_ws(" - ", F.col("label"), F.col("abbr")).alias("account"), "abbr"
    )


def account_closure(accounts: DataFrame, companies: DataFrame) -> DataFrame:
    """Each cost category expanded to its root accounts and all their descendants.

    ``companies`` has an ``abbr`` column; roots are ``'<group> - <abbr>'`` for every
    abbreviation. One row per ``(category, account)``; an account can belong to
    several categories. Columns: ``category, account, abbr``.
    """
    roots = company_roots(companies)
    start = roots.select("category", "abbr", "account", F.array("account").alias("path"))
    tree = accounts.where(F.col("parent_account").isNotNull()).select(
        F.col("name").alias("_child"), F.col("parent_account").alias("_parent")
    )

    def step(frontier: DataFrame) -> DataFrame:
        return (
            frontier.join(tree, F.col("account") == F.col("_parent"))
            .where(~F.array_contains(F.col("path"), F.col("_child")))
            .select(
                "category", "abbr", F.col("_child").alias("account"),
                F.concat(F.col("path"), F.array(F.col("_child"))).alias("path"),
            )
        )

    return expand_levels(start, step).select("category", "account", "abbr").distinct()
