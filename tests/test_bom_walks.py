"""BOM walks against a plain walk over every path, on made-up graphs."""

import random
from collections import defaultdict
from decimal import Decimal as D

import pytest

from hatloom.functions import graph
from hatloom.operators import hierarchy, shopfloor
from helpers import frame


def bom_rows(links, leaves=()):
    """Lines of BOMs: links (bom, child, per unit) and leaves (bom, item, per unit, rate, unit)."""
    count = defaultdict(int)
    rows = []
    for bom, child, item, qty, rate, uom in [*((b, c, c.lower(), q, 1, "Nos") for b, c, q in links), *((b, None, *x) for b, *x in leaves)]:
        count[bom] += 1
        rows.append({"bom": bom, "item": bom.lower(), "idx": count[bom], "item_code": item, "bom_no": child, "quantity": D(1),
                     "stock_qty": D(qty), "rate": D(rate), "stock_uom": uom, "is_active": True, "is_default": True, "docstatus": 1})
    return rows


def requirements(rows):
    """Quantity, value and unit of leaves by BOM and item, one path at a time."""
    by_bom = defaultdict(list)
    for r in rows:
        by_bom[r["bom"]].append(r)
    out = {}

    def walk(root, bom, factor, path):
        for r in by_bom.get(bom, ()):
            q = factor * float(r["stock_qty"])
            if r["bom_no"] is None:
                qty, value, unit = out.get((root, r["item_code"]), (0.0, 0.0, (99, "")))
                out[root, r["item_code"]] = qty + q, value + q * float(r["rate"]), min(unit, (r["idx"], r["stock_uom"]))
            elif r["bom_no"] not in path:
                walk(root, r["bom_no"], q, [*path, r["bom_no"]])

    for root in by_bom:
        walk(root, root, 1.0, [root])
    return {k: (q, v / q if q else 0.0, unit[1]) for k, (q, v, unit) in out.items()}


@pytest.mark.parametrize("seed", range(4))
def test_requirements_equal_a_walk_over_all_paths(spark, seed):
    rng = random.Random(seed)
    names = [f"B{i}" for i in range(9)]
    links = [(*rng.sample(names, 2), rng.randint(0, 3)) for _ in range(8 + 3 * seed)]
    leaves = [(rng.choice(names), rng.choice("xyz"), rng.randint(0, 3), rng.randint(1, 9), rng.choice(["m", "kg"])) for _ in range(12)]
    rows = bom_rows(links, leaves)
    found = hierarchy.bom_unit_requirements(frame(spark, "bom_lines", rows)).collect()
    want = requirements(rows)
    assert {(r.bom, r.item_code) for r in found} == set(want)
    for r in found:
        assert (r.qty, r.rate, r.stock_uom) == (pytest.approx(want[r.bom, r.item_code][0]), pytest.approx(want[r.bom, r.item_code][1]),
                                                want[r.bom, r.item_code][2])


def diamonds(levels):
    """A chain in which every BOM is reached by two ways from the one before: 2**levels paths."""
    links = [link for i in range(levels) for link in
             ((f"A{i}", f"L{i}", 1), (f"A{i}", f"R{i}", 1), (f"L{i}", f"A{i + 1}", 1), (f"R{i}", f"A{i + 1}", 1))]
    return links, [(f"A{levels}", "x", 3, 2, "m")]


def test_a_long_chain_of_diamonds_ends(spark):
    links, leaves = diamonds(30)
    lines = frame(spark, "bom_lines", bom_rows(links, leaves))
    root = spark.createDataFrame([("A0",)], "bom string")
    reached = hierarchy.bom_reach(lines, root).collect()
    assert len(reached) == len({r.bom for r in reached}) == 91
    (need,) = hierarchy.bom_unit_requirements(lines, root).collect()
    assert (need.item_code, need.qty, need.rate) == ("x", 3.0 * 2**30, 2.0)


def test_only_edges_of_cycles_are_left(spark):
    edges = [("a", "b"), ("b", "c"), ("c", "b"), ("c", "d"), ("d", "e"), ("e", "e"), ("e", "f"), ("x", "y")]
    core = graph.cyclic_core(spark.createDataFrame(edges * 2, "_src string, _dst string"))
    assert sorted(map(tuple, core.select("_src", "_dst").collect())) == [("b", "c"), ("c", "b"), ("c", "d"), ("d", "e"), ("e", "e")]
    assert graph.cyclic_core(core.where("false")).count() == 0


def test_plan_lines_hand_their_workstation_down(spark):
    lines = frame(spark, "bom_lines", bom_rows([("CAP", "PNL", 1), ("PNL", "TAPE", 1), ("HAT", "TAPE", 1)]))
    plan = spark.createDataFrame([("i1", "P", 1, "CAP", "W1"), ("i2", "P", 2, "HAT", "W2"), ("i3", "P", 3, "CAP", ""), ("i4", "Q", 1, None, "W9")],
                                 "name string, plan string, idx int, bom_no string, workstation string")
    parts = [("s1", "P", "pnl", "PNL", "old"), ("s2", "P", "tape", "TAPE", None), ("s3", "P", "pnl", None, None), ("s4", "P", "glue", None, "own"),
             ("s5", "Q", "pnl", "PNL", "old")]
    parts = spark.createDataFrame(parts, "name string, plan string, item_code string, bom_no string, workstation string")
    found = shopfloor.subassembly_workstations(plan, parts, lines).collect()
    # The later line wins where both reach the tape; a part without a BOM is matched by its item.
    assert {r.name: r.workstation for r in found} == {"s1": "W1", "s2": "W2", "s3": "W1", "s4": "own", "s5": "old"}
