"""Nearest vectors by inner product, through a hierarchical k-means tree.

The tree is fitted on a bounded sample and every vector is put into one of its leaves. A
query walks the tree best bin first: a priority queue holds the branches by how well
their centre fits, and leaves are visited in that order. How many leaves each query
visits is calibrated on the sample: the number is widened until the exact neighbours of
sample queries are found with the wanted recall. Equal vectors are searched once.

Leaves are laid side by side and cut into parts of equal size, so that a query is compared
with all it visits in a few large products, however many leaves these are.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hatloom.functions.scratch import materialize

SAMPLE = 20_000  # vectors the tree is fitted and calibrated on, at most about so many
BRANCHES = 8
LEAF_SAMPLE = 150  # sample vectors of a leaf
RECALL = 0.98  # wanted on the sample
PART_ROWS = 4_000  # vectors that queries are compared with at a time
SALT_ROWS = 1_000_000


@dataclass
class Tree:
    """Nodes with their centres; ``children`` of a leaf are empty, ``leaf`` numbers the leaves."""

    centres: list[np.ndarray] = field(default_factory=list)
    children: list[list[int]] = field(default_factory=list)
    leaf: dict[int, int] = field(default_factory=dict)
    visits: int = 1
    stacks: dict[int, np.ndarray] = field(default_factory=dict)

    def visit_order(self, query: np.ndarray, count: int) -> list[int]:
        """The ``count`` leaves that a best-bin-first walk reaches first."""
        queue, found = [(0.0, 0)], []
        while queue and len(found) < count:
            _, node = heapq.heappop(queue)
            if node in self.leaf:
                found.append(self.leaf[node])
            else:
                fits = self.stacked(node) @ query
                for fit, child in zip(fits.tolist(), self.children[node], strict=True):
                    heapq.heappush(queue, (-fit, child))
        return found

    def stacked(self, node: int) -> np.ndarray:
        """Centres of the children of a node of the finished tree, kept for the next call."""
        if node not in self.stacks:
            self.stacks[node] = np.stack([self.centres[c] for c in self.children[node]])
        return self.stacks[node]

    def assign(self, vectors: np.ndarray) -> np.ndarray:
        """Leaf of each vector, following the nearest centre down."""
        out = np.zeros(len(vectors), int)
        todo = [(0, np.arange(len(vectors)))]
        while todo:
            node, rows = todo.pop()
            if node in self.leaf:
                out[rows] = self.leaf[node]
            elif len(rows):
                near = _nearest(vectors[rows], self.stacked(node))
                todo += [(c, rows[near == i]) for i, c in enumerate(self.children[node])]
        return out


def _nearest(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (vectors @ centres.T - 0.5 * (centres ** 2).sum(1)).argmax(1)


def fit_tree(sample: np.ndarray, seed: int = 5) -> Tree:
    """Split the sample by k-means, level by level, until leaves are small."""
    rng, tree = np.random.default_rng(seed), Tree([sample.mean(0)], [[]])
    todo = [(0, sample)]
    while todo:
        node, rows = todo.pop()
        parts: list[np.ndarray] = []
        if len(rows) > 2 * LEAF_SAMPLE:
            centres = rows[rng.choice(len(rows), BRANCHES, replace=False)]
            for _ in range(12):
                near = _nearest(rows, centres)
                centres = np.stack([rows[near == i].mean(0) if (near == i).any() else centres[i] for i in range(BRANCHES)])
            near = _nearest(rows, centres)
            parts = [rows[near == i] for i in range(BRANCHES) if (near == i).any()]
        if len(parts) < 2:
            tree.leaf[node] = len(tree.leaf)
            continue
        for part in parts:
            tree.centres.append(part.mean(0))
            tree.children.append([])
            tree.children[node].append(len(tree.centres) - 1)
            todo.append((len(tree.centres) - 1, part))
    return tree


def calibrate(tree: Tree, sample: np.ndarray, k: int, recall: float = RECALL, queries: int = 300) -> Tree:
    """Widen the leaves visited until sample queries find their exact neighbours."""
    leaf = tree.assign(sample)
    asked = sample[:: max(1, len(sample) // queries)]
    best = np.argsort(-(asked @ sample.T), axis=1)[:, : k + 1]
    reached = np.zeros(len(tree.leaf))
    for query, rows in zip(asked, leaf[best], strict=True):
        place = {x: i for i, x in enumerate(tree.visit_order(query, len(tree.leaf)))}
        np.add.at(reached, [place[x] for x in rows.tolist()], 1)
    tree.visits = int(np.searchsorted(np.cumsum(reached), recall * reached.sum()) + 1)
    return tree


def usable(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """id and v (array<double>) of vectors that are not null or zero and have no null or
    non-finite component."""
    v = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("v"))
    bad = F.exists("v", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return v.where(F.col("id").isNotNull() & F.col("v").isNotNull() & ~bad & F.exists("v", lambda x: x != 0))


def _matrix(column: pd.Series) -> np.ndarray:
    return np.stack(column.to_list()).astype(float)


def _best(queries: pd.Series, there: pd.DataFrame, k: int) -> pd.DataFrame:
    """The ``k`` best ids among ``there`` (v, ids) for each query: q, scores, ids."""
    asking, base = _matrix(queries), _matrix(there["v"])
    rough = asking @ base.T
    take = min(k, len(base))
    least = np.partition(rough, -take, axis=1)[:, -take]
    # Equal sums must tie, so the few best are summed again in one fixed order.
    query, near = np.nonzero(rough >= (least - 1e-9 * (1 + abs(least)))[:, None])
    exact = (base[near] * asking[query]).sum(1)
    ids = there["ids"].to_numpy()[near]
    held = np.array([len(x) for x in ids])
    query, exact, ids = np.repeat(query, held), np.repeat(exact, held), np.concatenate(ids)
    order = np.lexsort((ids, -exact, query))
    starts = np.searchsorted(query[order], np.arange(len(asking) + 1))
    tops = [order[a:min(a + k, b)] for a, b in zip(starts[:-1], starts[1:], strict=True)]
    return pd.DataFrame({"q": queries.to_numpy(), "scores": [exact[t] for t in tops], "ids": [ids[t] for t in tops]})


def nearest(vectors: DataFrame, every: int = 20, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` nearest other vectors of each whose id is divisible by ``every``:
    query_id, rank (from 1), vec_id and score, the inner product in double precision.

    Nearest first, ties to the smaller id; fewer than ``k`` rows if there are fewer other
    vectors. Vectors that are null, zero or hold null or non-finite components take no
    part, nor do those of another length than most. Ids are integers and unique.
    """
    spark = vectors.sparkSession
    rows = usable(vectors, id_col, vector_col)
    shape = rows.groupBy(F.size("v").alias("d")).count().orderBy(F.desc("count"), "d").first()
    if shape is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    rows = rows.where(F.size("v") == shape["d"])
    # Equal vectors tie, so only the k + 1 smallest ids of each can be answers.
    salts = 1 + shape["count"] // SALT_ROWS
    first = F.slice(F.array_sort(F.collect_list("id")), 1, k + 1)
    distinct = (rows.groupBy("v", F.pmod(F.xxhash64("id"), F.lit(salts))).agg(first.alias("ids")).groupBy("v")
                .agg(F.slice(F.array_sort(F.flatten(F.collect_list("ids"))), 1, k + 1).alias("ids")))
    distinct = materialize(distinct.withColumn("rep", F.get("ids", F.lit(0))))
    total = distinct.count()
    sample = distinct.where(F.pmod(F.xxhash64("rep"), F.lit(total)) < SAMPLE).orderBy("rep").select("v").toPandas()
    sample = _matrix((sample if len(sample) else distinct.select("v").limit(1).toPandas())["v"])
    shared = spark.sparkContext.broadcast(calibrate(fit_tree(sample), sample, k))

    @F.pandas_udf("int")
    def leaf_of(v: pd.Series) -> pd.Series:
        return pd.Series(shared.value.assign(_matrix(v)) if len(v) else [], dtype="int32")

    indexed = materialize(distinct.withColumn("leaf", leaf_of("v")))
    # Leaves side by side: a row for each, whose number the sample bounds.
    sizes = np.zeros(len(shared.value.leaf), "i8")
    for leaf, size in indexed.groupBy("leaf").count().collect():
        sizes[leaf] = size
    before = np.cumsum(sizes) - sizes
    first, after = before // PART_ROWS, (before + sizes - 1) // PART_ROWS + 1

    @F.pandas_udf("array<long>")
    def parts_of(v: pd.Series) -> pd.Series:
        """The parts that the leaves visited by each query lie in."""
        def parts(query: np.ndarray) -> np.ndarray:
            leaves = np.array(shared.value.visit_order(query, shared.value.visits))
            leaves = leaves[sizes[leaves] > 0]
            held = np.bincount(first[leaves], minlength=after.max() + 1) - np.bincount(after[leaves], minlength=after.max() + 1)
            return np.flatnonzero(np.cumsum(held))
        return pd.Series([parts(q) for q in _matrix(v)] if len(v) else [], dtype=object)

    places = spark.createDataFrame([(i, int(b), int(n)) for i, (b, n) in enumerate(zip(before, sizes, strict=True))],
                                   "leaf int, before long, size long").where("size > 0")
    place = F.col("before") + F.pmod(F.xxhash64("rep"), F.col("size"))
    indexed = indexed.join(F.broadcast(places), "leaf").withColumn("part", F.floor(place / PART_ROWS))
    queries = rows.where(F.col("id") % every == 0).select("id", F.col("v").alias("q"))
    asked = queries.select("q").distinct().withColumn("part", F.explode(parts_of("q")))

    def compare(q: pd.DataFrame, there: pd.DataFrame) -> pd.DataFrame:
        if not len(q) or not len(there):
            return pd.DataFrame({"q": [], "scores": [], "ids": []})
        return pd.concat([_best(q["q"].iloc[i:i + 512], there, k + 1) for i in range(0, len(q), 512)])

    found = (asked.select("part", "q").groupBy("part").cogroup(indexed.select("part", "v", "ids").groupBy("part"))
             .applyInPandas(compare, "q array<double>, scores array<double>, ids array<long>"))
    pairs = F.transform(F.arrays_zip("scores", "ids"), lambda x: F.struct((-x["scores"]).alias("less"), x["ids"].alias("id")))
    best = found.groupBy("q").agg(F.slice(F.array_sort(F.flatten(F.collect_list(pairs))), 1, k + 1).alias("best"))
    own = queries.join(best, "q").select("id", F.slice(F.filter("best", lambda x: x["id"] != F.col("id")), 1, k).alias("best"))
    return own.select(F.col("id").alias("query_id"), F.posexplode("best").alias("pos", "b")).select(
        "query_id", (F.col("pos") + 1).alias("rank"), F.col("b.id").alias("vec_id"), (-F.col("b.less")).alias("score"))


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    return nearest(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
