"""Completing work orders in bulk: match job lists and completion sheets to open
orders, build the material transfers they need and the ordered postings.

Code matching is an equi-join on short pieces rather than a theta join; plan lists
are exploded and equi-joined; numbering within a product code is skew-safe; no
step collects a job or a sheet to the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hatloom.functions.asof import asof_lookup
from hatloom.functions.ordering import sequence_numbers
from hatloom.operators.hierarchy import SEMI_FINISHED


PIECE = 4  # characters by which texts and codes are looked up


def _pieces(text: Column, length: Column, name: str) -> Column:
    """Every piece of ``length`` characters with its 1-based place, as ``struct(<name>, _piece)``."""
    places = F.when(F.length(text) >= length, F.sequence(F.lit(1), F.length(text) - length + 1))
    return F.transform(places, lambda i: F.struct(i.alias(name), F.substring(text, i, length).alias("_piece")))


def code_matches(rows: DataFrame, text_col: str, codes: DataFrame, code_col: str) -> DataFrame:
    """Pairs of ``rows`` and ``codes`` where ``text_col`` contains ``code_col``,
    with ``_pos`` (1-based position of the first occurrence).

    A theta join on ``contains`` would compare every row with every code. Here texts are
    cut into pieces of a few characters, and each code is looked up by the one of its
    pieces that is rarest in the texts; only there is the whole code compared. So rows
    grow with the length of the texts, whatever the lengths of the codes. Codes shorter
    than a piece are looked up as they are. Empty codes match nothing.
    """
    text, code = F.col(text_col), F.col(code_col)
    size = F.least(F.length(code), F.lit(PIECE))
    sizes = sorted(r[0] for r in codes.select(size).distinct().collect() if r[0])  # at most PIECE values
    cut = F.flatten(F.array(*[F.coalesce(_pieces(text, F.lit(n), "_at"), F.array()) for n in sizes or [PIECE]]))
    places = rows.select("*", F.inline(cut))
    parts = codes.where(F.length(code) > 0).select("*", F.inline(_pieces(code, size, "_offset")))
    counts = places.join(parts.select("_piece").distinct(), "_piece", "left_semi").groupBy("_piece").agg(F.count("*").alias("_n"))
    rarest = parts.join(counts, "_piece").groupBy(*codes.columns).agg(
        F.min_by(F.struct("_piece", "_offset"), F.struct("_n", "_offset")).alias("_key")
    ).select(*codes.columns, F.col("_key._piece").alias("_key_piece"), "_key._offset")
    start = F.col("_at") - F.col("_offset") + 1
    hits = places.join(rarest, F.col("_piece") == F.col("_key_piece")).where(
        (start >= 1) & (F.substring(text, F.greatest(start, F.lit(1)), F.length(code)) == code))
    return hits.groupBy(*rows.columns, *codes.columns).agg(F.min(start).alias("_pos"))


def open_orders(work_orders: DataFrame) -> DataFrame:
    """Submitted orders that still take postings: not started or in process."""
    return work_orders.where((F.col("docstatus") == 1) & F.col("status").isin("Not Started", "In Process"))


def work_order_match(jobs: DataFrame, work_orders: DataFrame, items: DataFrame) -> DataFrame:
    """Work orders a completion job on product codes will complete.

    ``jobs``: ``name, product_code, wo, posting_ts, creation`` (a row names an
    order to complete). Submitted open orders that are named in the job table
    count; the order's latest job row (by creation, then name) gives the posting
    time. Pass 1: the produced item contains the code and is Semi-finished.
    Pass 2: the produced item starts with the code.
    Columns: ``product_code, pass, work_order, production_item, posting_ts``.
    """
    last_job = jobs.groupBy(F.col("wo").alias("work_order")).agg(
        F.max_by("posting_ts", F.struct("creation", "name")).alias("posting_ts")
    )
    listed = open_orders(work_orders).select(
        F.col("name").alias("work_order"), "production_item"
    ).join(last_job, "work_order")
    codes = jobs.select("product_code").where(F.length(F.trim("product_code")) > 0).distinct()
    matches = code_matches(listed, "production_item", codes, "product_code")
    semi = items.where(F.col("item_group") == SEMI_FINISHED).select(F.col("name").alias("production_item"))
    first = matches.join(semi, "production_item", "left_semi").withColumn("pass", F.lit(1))
    second = matches.where(F.col("_pos") == 1).withColumn("pass", F.lit(2))
    cols = ["product_code", "pass", "work_order", "production_item", "posting_ts"]
    return first.select(*cols).unionByName(second.select(*cols))


def transfer_lines(
    matches: DataFrame,
    work_orders: DataFrame,
    work_order_lines: DataFrame,
    items: DataFrame,
    ledger: DataFrame,
    warehouses: DataFrame,
    substitutions: DataFrame | None = None,
) -> DataFrame:
    """Material-transfer lines that move what matched orders still lack.

    Each matched order (``matches``: ``work_order, posting_ts``) transfers every line
    with ``required_qty - transferred_qty > 0``. Parts come from the company's main
    store, Semi-finished parts from its semi-finished store, into work in progress
    (``warehouses``: ``company, main_store, semi_store, wip_store``). The item group
    is looked up on the line's item; ``substitutions`` (``item_code,
    substitute``) then replace the item, none unless given. Every line is priced at the
    valuation rate of the latest uncancelled ledger row of its item in its source store
    at or before the posting time (skew-safe as-of lookup), NULL if there is none.
    Columns: ``work_order, posting_ts, idx, item_code, original_item_code, qty,
    s_warehouse, t_warehouse, basic_rate``.
    """
    orders = matches.select("work_order", "posting_ts").distinct().join(
        work_orders.select(F.col("name").alias("work_order"), "company"), "work_order"
    ).join(F.broadcast(warehouses), "company", "left")
    pending = (F.col("required_qty") - F.col("transferred_qty")).alias("qty")
    lines = work_order_lines.select(F.col("parent").alias("work_order"), "idx", "item_code", pending).where(
        F.col("qty") > 0
    ).join(orders, "work_order")
    groups = items.select(F.col("name").alias("item_code"), "item_group")
    lines = lines.join(groups, "item_code", "left").withColumnRenamed("item_code", "original_item_code")
    if substitutions is not None:
        subs = substitutions.select(F.col("item_code").alias("original_item_code"), "substitute")
        lines = lines.join(subs, "original_item_code", "left")
    else:
        lines = lines.withColumn("substitute", F.lit(None).cast("string"))
    semi = F.coalesce(F.col("item_group") == SEMI_FINISHED, F.lit(False))
    lines = lines.select(
        "work_order", "posting_ts", "idx",
        F.coalesce(F.col("substitute"), F.col("original_item_code")).alias("item_code"),
        "original_item_code", "qty",
        F.when(semi, F.col("semi_store")).otherwise(F.col("main_store")).alias("s_warehouse"),
        F.col("wip_store").alias("t_warehouse"),
    )
    live = ledger.where(~F.col("is_cancelled")).select(
        "item_code", F.col("warehouse").alias("s_warehouse"), F.col("posting_ts").alias("_at"), "creation", "name",
        "valuation_rate",
    )
    priced = asof_lookup(
        lines, live, ["item_code", "s_warehouse"], "posting_ts", "_at",
        ["valuation_rate"], tie_cols=["creation", "name"],
    ).withColumnRenamed("asof_valuation_rate", "basic_rate")
    return priced.select("work_order", "posting_ts", "idx", "item_code", "original_item_code", "qty", "s_warehouse",
                         "t_warehouse", "basic_rate")


# Steps of a completion job within one product code, in posting order:
# (pass, priority class, kind, phase rank).
COMPLETION_PHASES = [
    (1, "priority", "Material Transfer for Manufacture", 1),
    (1, "priority", "Manufacture", 2),
    (1, "normal", "Material Transfer for Manufacture", 3),
    (1, "normal", "Manufacture", 4),
    (2, None, "Material Transfer for Manufacture", 5),
    (2, None, "Manufacture", 6),
]


def completion_postings(
    matches: DataFrame, priorities: DataFrame, transfers: DataFrame, work_orders: DataFrame
) -> DataFrame:
    """The ordered postings of a completion job.

    Codes are taken in ascending order. Within a code: transfers then manufactures
    of pass-1 priority orders, then of pass-1 normal orders, then of pass-2 orders,
    each in order name order. An order is posted once, in its first pass and there
    under its first code;
    a transfer with no pending lines is left out; a manufacture is for the order's
    full quantity. ``step`` numbers the postings of a code (skew-safe, without
    putting a whole code in one task). Columns: ``product_code, step, pass,
    priority, kind, work_order, posting_ts, qty, lines``.
    """
    first = matches.groupBy("work_order").agg(
        F.min_by(F.struct("product_code", "pass", "posting_ts"), F.struct("pass", "product_code")).alias("_m")
    ).select("work_order", "_m.*")
    per_order = transfers.groupBy("work_order").agg(
        F.count(F.lit(1)).alias("_lines"), F.sum("qty").alias("_transfer_qty")
    )
    rows = (
        first.join(priorities, "work_order", "left")
        .join(per_order, "work_order", "left")
        .join(work_orders.select(F.col("name").alias("work_order"), F.col("qty").alias("_order_qty")), "work_order")
        .withColumn("priority", F.when(F.col("pass") == 1, F.coalesce(F.col("priority"), F.lit("normal"))))
    )
    phases = [F.struct(F.lit(p).alias("p"), F.lit(c).cast("string").alias("c"), F.lit(k).alias("kind"),
                       F.lit(r).alias("rank")) for p, c, k, r in COMPLETION_PHASES]
    steps = rows.select("*", F.inline(F.filter(
        F.array(*phases), lambda s: (s["p"] == F.col("pass")) & s["c"].eqNullSafe(F.col("priority"))
    ))).where((F.col("kind") == "Manufacture") | (F.coalesce(F.col("_lines"), F.lit(0)) > 0))
    numbered = sequence_numbers(steps, ["product_code"], ["rank", "work_order"], name="step")
    transfer = F.col("kind") != "Manufacture"
    return numbered.select(
        "product_code", "step", "pass", "priority", "kind", "work_order", "posting_ts",
        F.when(transfer, F.col("_transfer_qty")).otherwise(F.col("_order_qty")).cast("decimal(38,6)").alias("qty"),
        F.when(transfer, F.col("_lines")).otherwise(F.lit(0)).cast("long").alias("lines"),
    )


# Text forms of completion sheet dates: ISO date or date-time, or day/month/year.
SHEET_DATE_FORMATS = ["yyyy-MM-dd HH:mm:ss", "yyyy-MM-dd", "dd/MM/yyyy"]


def completion_sheet_ingest(sheet: DataFrame) -> DataFrame:
    """Clean completion sheet rows read as text.

    ``sheet``: ``name, date, item_code, plan, production_plans, qty,
    completed_qty`` (any text). The date is read in ``SHEET_DATE_FORMATS``; item
    and plan are trimmed; the plan list is split at commas and line breaks, parts
    trimmed and empty ones dropped; quantities become integers (fractions cut
    toward zero, empty as 0). A row whose date or a quantity cannot be read keeps
    NULL there and gets ``error``.
    Columns: ``name, date, item_code, plan, production_plans, qty, completed_qty,
    error``.
    """
    def text(c: str) -> Column:
        return F.trim(F.col(c).cast("string"))

    date = F.coalesce(*[F.to_date(F.try_to_timestamp(text("date"), F.lit(f))) for f in SHEET_DATE_FORMATS])

    def whole(c: str) -> Column:
        raw = text(c)
        number = F.expr(f"try_cast(trim(cast({c} AS string)) AS double)")
        return F.when(raw.isNull() | (raw == ""), F.lit(0)).otherwise(number.cast("long"))

    plans = F.filter(F.transform(F.split(F.coalesce(F.col("production_plans").cast("string"), F.lit("")), r"[,\n]"),
                                 lambda p: F.trim(p)), lambda p: p != "")
    out = sheet.select(
        "name", date.alias("date"), text("item_code").alias("item_code"), text("plan").alias("plan"),
        plans.alias("production_plans"), whole("qty").alias("qty"), whole("completed_qty").alias("completed_qty"),
    )
    error = (
        F.when(F.col("date").isNull(), F.lit("unreadable date"))
        .when(F.col("qty").isNull() | F.col("completed_qty").isNull(), F.lit("unreadable quantity"))
    )
    return out.withColumn("error", error)


def plan_completion_match(sheet: DataFrame, plan_items: DataFrame, work_orders: DataFrame) -> DataFrame:
    """One open order per clean sheet row and listed plan, to post the row's
    completed quantity on the row's date.

    A listed plan counts when it has a line (``plan_items``: ``parent, item_code,
    planned_qty``) of the row's item and quantity; the order is the lowest-named one
    of that plan, item and quantity that is not Completed. All rows see one
    snapshot, so two rows may pick the same order: ``shared_order`` flags it.
    Columns: ``name, plan_pos, plan, work_order, posting_date, completed_qty,
    shared_order``.
    """
    rows = sheet.where(F.col("error").isNull()).select(
        "name", "date", "item_code", "qty", "completed_qty",
        F.posexplode("production_plans").alias("plan_pos", "plan"),
    )
    lines = plan_items.select(
        F.col("parent").alias("plan"), "item_code", F.col("planned_qty").cast("decimal(18,6)").alias("_q")
    ).distinct()
    listed = rows.join(
        lines, (rows["plan"] == lines["plan"]) & (rows["item_code"] == lines["item_code"])
        & (rows["qty"].cast("decimal(18,6)") == lines["_q"]), "left_semi"
    )
    candidates = open_orders(work_orders).groupBy(
        F.col("production_plan").alias("plan"), F.col("production_item").alias("item_code"), F.col("qty").alias("_q")
    ).agg(F.min("name").alias("work_order"))
    picked = listed.join(
        candidates, (listed["plan"] == candidates["plan"]) & (listed["item_code"] == candidates["item_code"])
        & (listed["qty"].cast("decimal(18,6)") == candidates["_q"])
    ).select(listed["name"], "plan_pos", listed["plan"], "work_order", F.col("date").alias("posting_date"),
             "completed_qty")
    picks = Window.partitionBy("work_order")
    return picked.withColumn("shared_order", F.count(F.lit(1)).over(picks) > 1)


def check_picks(picks: DataFrame, work_orders: DataFrame) -> DataFrame:
    """Picks with ``reject``: NULL when the posting can go ahead, else why not —
    the completed quantity is not positive, exceeds what the order has left to
    produce (``qty - produced_qty``), or the order was picked more than once (by
    two rows, or twice by one row listing a plan twice)."""
    orders = work_orders.select(F.col("name").alias("work_order"), (F.col("qty") - F.col("produced_qty")).alias("_left"))
    return picks.join(orders, "work_order", "left").withColumn(
        "reject",
        F.when(F.col("completed_qty") <= 0, F.lit("completed quantity is not positive"))
        .when(F.col("completed_qty") > F.col("_left"), F.lit("completes more than the order has left"))
        .when(F.col("shared_order"), F.lit("order picked more than once")),
    ).drop("_left")


def plan_completion_outcomes(sheet: DataFrame, checked: DataFrame) -> DataFrame:
    """How each completion sheet row ends: ``created`` when at least one of its
    picks posts, ``rejected`` with a message (unreadable row, or every pick
    rejected by ``check_picks``), or ``skipped`` when no listed plan has an open
    order for it. ``checked`` as from ``check_picks``.
    Columns: ``name, outcome, message, postings``.
    """
    per_row = checked.groupBy("name").agg(
        F.count(F.when(F.col("reject").isNull(), F.lit(1))).alias("postings"),
        F.min("reject").alias("_first_reject"),
    )
    rows = sheet.select("name", "error").join(per_row, "name", "left")
    posted = F.coalesce(F.col("postings"), F.lit(0))
    outcome = (
        F.when(F.col("error").isNotNull(), F.lit("rejected"))
        .when(posted > 0, F.lit("created"))
        .when(F.col("_first_reject").isNotNull(), F.lit("rejected"))
        .otherwise(F.lit("skipped"))
    )
    message = F.when(F.col("error").isNotNull(), F.col("error")).when(posted == 0, F.col("_first_reject"))
    return rows.select("name", outcome.alias("outcome"), message.alias("message"), posted.cast("long").alias("postings"))
