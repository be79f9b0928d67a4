"""Level-by-level walks over small hierarchies (BOM graph, chart of accounts).

A recursive CTE cannot be bounded or guarded against cycles in Spark, so the walk
is a frontier loop: each level is one join of the current frontier with the edge
table. All roots are walked at once, so the number of Spark jobs grows with the
depth of the hierarchy, not with the number of roots or rows.

Levels are planned in batches of ``LEVELS_PER_JOB``: every level is marked for
caching and a single count of the batch's last frontier computes (and caches)
the whole batch, and tells whether the walk is done. After each batch the
frontier is written to the checkpoint directory, so the lineage a lost executor
would replay never spans more than one batch; the finished union is written there
too and the cached levels are released.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hatloom.functions.scratch import materialize

LEVELS_PER_JOB = 4


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _keep(df: DataFrame) -> DataFrame:
    return df.persist(StorageLevel.MEMORY_AND_DISK)


def expand_levels(
    start: DataFrame,
    step: Callable[[DataFrame], DataFrame],
    max_depth: int | None = None,
) -> DataFrame:
    """Union of ``start`` and every frontier reached by applying ``step`` repeatedly.

    ``step`` maps a frontier to the next one (same columns). The loop stops when a
    frontier is empty or, if ``max_depth`` is given, after so many steps. A step that
    never returns to a node of its path makes every walk end.
    """
    frontier = _keep(start)
    levels = [frontier]
    depth = 0
    batches = 0
    while max_depth is None or depth < max_depth:
        for _ in range(LEVELS_PER_JOB if max_depth is None else min(LEVELS_PER_JOB, max_depth - depth)):
            frontier = _keep(step(frontier))
            levels.append(frontier)
            depth += 1
        batches += 1
        if frontier.count() == 0:
            break
        if depth != max_depth:
            frontier = materialize(frontier)
    # Write the result once and release the cached levels, so a long session does
    # not keep every walk in executor memory and the result's lineage is one read.
    result = materialize(union_all(levels))
    for level in levels:
        level.unpersist()
    return result


def reach(start: DataFrame, step: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The distinct rows of ``start`` and all that ``step`` leads to from them.

    Only rows not met before are carried on, so the work grows with the pairs found and
    not with the paths to them, and cycles stop by themselves. Columns hold no NULL.
    """
    seen = frontier = _keep(start.distinct())
    while True:
        levels = [seen]
        for _ in range(LEVELS_PER_JOB):
            frontier = _keep(step(frontier).distinct().join(union_all(levels), start.columns, "left_anti"))
            levels.append(frontier)
        done = frontier.count() == 0
        seen = materialize(union_all(levels))
        if not done:
            frontier = materialize(frontier)
        for level in levels:
            level.unpersist()
        if done:
            return seen


def cyclic_core(edges: DataFrame) -> DataFrame:
    """The edges (``_src``, ``_dst``) on cycles or between them.

    Nodes that nothing leads to, or that lead nowhere, are on no cycle; they are peeled off
    from both ends until none is left.
    """
    edges = materialize(edges.select("_src", "_dst").distinct())
    size = edges.count()
    while size:
        for _ in range(LEVELS_PER_JOB):
            edges = (edges.join(edges.select(F.col("_src").alias("_dst")).distinct(), "_dst", "left_semi")
                     .join(edges.select(F.col("_dst").alias("_src")).distinct(), "_src", "left_semi"))
        edges = materialize(edges)
        before, size = size, edges.count()
        if size == before:
            break
    return edges
