"""Groups of near-duplicate documents by exact Jaccard similarity of word shingles.

Shingles are hashed into groups, and how many of a document's shingles fall into each
group makes it a point. Two documents share at most the sum of the smaller coordinates,
so points whose sum is too small can't be similar; boxes over points (the nodes of an
R-tree) rule out whole sets of pairs the same way. Pairs that survive are verified on
their shingles.

In this many dimensions a tree over all points would visit nearly every node, so points
are first dealt out by rare shingles: similar documents must share one of the few rarest
of each. A tree is packed for each such shingle; a frequent one gets several, joined two
by two. Exact copies are one point. Every document first tries one other, the one that is
central under most of its rare shingles. After that, shingles whose documents are all
connected need no tree, and only pairs that aren't connected yet are compared, so large
groups of copies never yield all their pairs. Of these, only pairs that share enough of
their rare shingles are verified: long documents that have no more than a phrase in common
never meet with all their shingles.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hatloom.functions.scratch import materialize, scratch_path
from hatloom.llm.components import connected_components
from hatloom.llm.words import map_batches, mix, run_hashes, short_batches, small_batches, split_words

GROUPS = 64  # coordinates of a point
RARE_GROUPS = 128  # coordinates of a point of rare shingles; a power of two, at least GROUPS
FREQUENT = 200_000  # shingles whose frequency sets the order in which shingles are tried
COUNTED = 2_000_000  # shingles of a task that are counted together
TILE = 1000  # points of a tree; a shingle with more has several
LEAF = 32
BUCKET_ROWS = 50_000
BROADCAST_ROWS = 2_000_000  # more ids than these are joined by a shuffle


def shingle_sets(texts: list[str | None], length: int) -> list[np.ndarray]:
    """Sorted hashes of each text's distinct runs of ``length`` words (A-Z folded).

    A text of fewer words is one shingle; one without words has none.
    """
    words = split_words(texts, lower=True)
    runs = run_hashes(words.hashes, length)
    return [np.unique(runs[a:b - length + 1]) if b - a >= length else run_hashes(words.hashes[a:b], b - a) if b > a else runs[:0]
            for a, b in zip(words.first[:-1], words.first[1:], strict=True)]


def _stored(df: DataFrame) -> DataFrame:
    """``df`` as a compressed table in the checkpoint folder: points repeat in their
    postings, which a plain checkpoint would write out in full each time."""
    path = scratch_path(df.sparkSession, "near-duplicates")
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.parquet(path)


def repeated_values(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The values that come more than once, in order, and how often each does. Sorts ``values``
    in place: millions of them are held only once."""
    values.sort()
    edges = np.flatnonzero(np.diff(np.concatenate(([False], values[1:] == values[:-1], [False]))))
    return values[edges[::2]], edges[1::2] - edges[::2] + 1


def _frequent(docs: DataFrame, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and counts of the ``FREQUENT`` most frequent shingles.

    They only set the order in which shingles are tried, rare ones first. Any order gives
    the same groups; a good one keeps few documents under each shingle.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[np.ndarray] = []

        def counted() -> pd.DataFrame:
            together = np.concatenate(held)
            held.clear()
            found, n = repeated_values(together)
            return pd.DataFrame({"shingle": found.view("i8"), "n": n})

        for b in small_batches(batches):
            held += shingle_sets(b["text"].tolist(), length)
            if sum(map(len, held)) > COUNTED:
                yield counted()
        if held:
            yield counted()

    rows = (docs.select("text").mapInPandas(count, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
            .orderBy(F.desc("n"), "shingle").limit(FREQUENT).toPandas())
    found = rows["shingle"].to_numpy("i8").view("u8")
    order = np.argsort(found)
    return found[order], rows["n"].to_numpy("i8")[order]


def _rarest(n: int | np.ndarray, percent: int) -> int | np.ndarray:
    """How many of its ``n`` shingles, rarest first, a document is looked up by. A partner
    shares ``percent`` % of them all, so at least one of these."""
    return n + percent * n // -100 + 1


def _counts(shingles: np.ndarray, groups: int) -> np.ndarray:
    """How many of the shingles fall into each group."""
    return np.bincount(shingles & (groups - 1), minlength=groups)


def _rare_point(shingles: pd.Series, step: pd.Series) -> pd.Series:
    """Points of some of each document's shingles, in the steps of its whole point. Only
    different texts under one id can have more than fits a byte; none of them does alone."""
    return pd.Series([np.minimum(-(-_counts(s, RARE_GROUPS) // k), 255).astype("u1").tobytes()
                      for s, k in zip(shingles, step, strict=True)], dtype=object)


def _points(docs: DataFrame, length: int, percent: int) -> DataFrame:
    """Per document: n shingles, digest of the set, its point and its rarest shingles."""
    shared = docs.sparkSession.sparkContext.broadcast(_frequent(docs, length))

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        frequent, often = shared.value
        for b in small_batches(batches):
            rows = []
            for s in shingle_sets(list(b["text"]), length):
                n = len(s)
                counts = _counts(s.view("i8"), GROUPS)
                step = max(1, -(-int(counts.max()) // 255))  # coordinates are rounded up to fit a byte
                known = np.zeros(n, int)
                if len(frequent) and n:
                    at = np.minimum(np.searchsorted(frequent, s), len(frequent) - 1)
                    known = np.where(frequent[at] == s, often[at], 0)
                rarest = s[np.argsort(known, kind="stable")[:_rarest(n, percent)]] if n else s
                rows.append((n, int(s.sum().view("i8")), int(mix(s ^ np.uint64(length)).sum().view("i8")), step,
                             (-(-counts // step)).astype("u1").tobytes(), rarest.view("i8")))
            out = pd.DataFrame(rows, columns=["n", "d1", "d2", "step", "point", "rarest"])
            out.insert(0, "id", b["id"].to_numpy())
            yield out

    return map_batches(docs, describe, "n long, d1 long, d2 long, step int, point binary, rarest array<long>")


def similar_leaves(tops: np.ndarray, fewest: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of R-tree leaves that may hold a similar pair, by the upper corners of their
    boxes and the size of their smallest members."""
    a, b = np.triu_indices(len(tops))
    keep = [(100 + percent) * np.minimum(tops[i], tops[j]).sum(1) >= percent * (fewest[i] + fewest[j])
            for i, j in zip(np.array_split(a, len(a) // 4096 + 1), np.array_split(b, len(b) // 4096 + 1), strict=True)]
    keep = np.concatenate(keep)
    return a[keep], b[keep]


def _index_pairs(group: np.ndarray, n: np.ndarray, points: np.ndarray, percent: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row pairs of equal ``group`` that their trees can't rule out. Rows are sorted by group and n."""
    starts = np.flatnonzero(np.r_[True, group[1:] != group[:-1]])
    sizes = np.diff(np.r_[starts, len(group)])
    # Trees of one leaf: all at once, by distance in the sorted order.
    small = np.repeat(sizes <= LEAF, sizes)
    live = np.flatnonzero(small)
    for step in range(1, LEAF):
        live = live[live + step < len(group)]
        live = live[group[live] == group[live + step]]
        yield live, live + step
    for start, size in zip(starts[sizes > LEAF], sizes[sizes > LEAF], strict=True):
        leaves = np.arange(start, start + size, LEAF)
        tops = np.maximum.reduceat(points[: start + size], leaves)
        for a, b in zip(*similar_leaves(tops, n[leaves], percent), strict=True):
            i, j = np.meshgrid(np.arange(leaves[a], min(leaves[a] + LEAF, start + size)),
                               np.arange(leaves[b], min(leaves[b] + LEAF, start + size)))
            yield i[i < j], j[i < j]


def _distinct(points: DataFrame) -> DataFrame:
    """One point of each set of shingles, that of the smallest id. Only points of sets that
    come more than once are moved for it."""
    same = ["n", "d1", "d2"]
    points = points.where("n > 0 and id is not null")
    repeated = _ids(materialize(points.groupBy(*same).count().where("count > 1").drop("count")))
    held = [c for c in points.columns if c not in same]
    first = points.join(repeated, same, "left_semi").groupBy(*same).agg(F.min_by(F.struct(*held), "id").alias("p"))
    return points.join(repeated, same, "left_anti").select(*same, *held).unionByName(
        _stored(first.select(*same, *[F.col(f"p.{c}").alias(c) for c in held])))


def _first_guesses(posted: DataFrame) -> DataFrame:
    """For each document the one that is central under most of its ``k`` rare shingles, if
    that is so for a quarter of them or more: a copy with many changes has as many rare
    shingles of its own.

    Central is the document with the fewest rare shingles of its own. Among copies with
    changes that is the one they were made from, to which they are closer than to each other.
    """
    central = posted.groupBy("shingle").agg(F.min(F.struct(F.col("k") - F.col("met"), -F.col("k"), "id"))["id"].alias("a"))
    met = posted.join(central, "shingle").groupBy(F.col("id").alias("b"), "k", "a").agg(F.count("*").alias("shared"))
    return met.where("a <> b and 4 * shared >= k").groupBy("b").agg(F.max_by("a", F.struct("shared", "a")).alias("a")).select("a", "b")


def _meetings(postings: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of different components whose points allow the similarity: how many rare
    shingles they share in a bucket, and how many are needed, times 100 + ``percent``.

    Rare shingles come in one order for all documents. So of two similar ones, that whose
    rare shingles end first shares some of these and at most all of its others. Points of
    the rare shingles tell at each meeting whether these can be enough, so a copy with too
    many changes doesn't yield a row for every member of a large group.
    """
    kind = postings.schema["id"].dataType.simpleString()

    def pairs(rows: pd.DataFrame) -> pd.DataFrame:
        group = rows.groupby(["shingle", "t1", "t2"], sort=False).ngroup().to_numpy()
        order = np.lexsort((rows["n"], group))
        rows, group = rows.iloc[order], group[order]
        ids, n, part, component = (rows[c].to_numpy() for c in ("id", "n", "part", "component"))
        step = rows["step"].to_numpy("i4")[:, None]
        points = np.frombuffer(b"".join(rows["point"]), "u1").reshape(-1, GROUPS) * step
        rare = np.frombuffer(b"".join(rows["rare"]), "u1").reshape(-1, RARE_GROUPS)
        across = (rows["t1"] != rows["t2"]).to_numpy()
        found = []
        for i, j in _index_pairs(group, n, points, percent):
            keep = (component[i] != component[j]) & (100 * np.minimum(n[i], n[j]) >= percent * np.maximum(n[i], n[j]))
            keep &= ~across[i] | (part[i] != part[j])
            i, j = i[keep], j[keep]
            if len(i):
                keep = (100 + percent) * np.minimum(points[i], points[j]).sum(1) >= percent * (n[i] + n[j])
                i, j = i[keep], j[keep]
                others = np.maximum(n[i] - _rarest(n[i], percent), n[j] - _rarest(n[j], percent))
                missing = percent * (n[i] + n[j]) - (100 + percent) * others
                keep = (100 + percent) * np.minimum(rare[i] * step[i], rare[j] * step[j]).sum(1) >= missing
                i, j, missing = i[keep], j[keep], missing[keep]
                found.append(np.column_stack([np.minimum(ids[i], ids[j]), np.maximum(ids[i], ids[j]), missing]))
        found, shared = np.unique(np.concatenate(found), axis=0, return_counts=True) if found else (np.zeros((0, 3), "i8"), [])
        return pd.DataFrame(found, columns=["a", "b", "missing"]).assign(shared=shared)

    spark = postings.sparkSession
    buckets = max(4 * int(spark.conf.get("spark.sql.shuffle.partitions")), postings.count() // BUCKET_ROWS)
    dealt = postings.withColumn("bucket", F.pmod(F.xxhash64("shingle", "t1", "t2"), F.lit(buckets)))
    return dealt.groupBy("bucket").applyInPandas(pairs, f"a {kind}, b {kind}, missing long, shared long")


def _candidates(postings: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of different components whose points and rare shingles allow the similarity."""
    return (_meetings(postings, percent).groupBy("a", "b").agg(F.sum("shared").alias("shared"), F.min("missing").alias("missing"))
            .where((100 + percent) * F.col("shared") >= F.col("missing")).select("a", "b"))


def _ids(ids: DataFrame) -> DataFrame:
    """``ids``, sent to all executors if they are few."""
    return F.broadcast(ids) if ids.count() <= BROADCAST_ROWS else ids


def _verified(docs: DataFrame, pairs: DataFrame, length: int, percent: int) -> DataFrame:
    """The pairs whose shingle sets are similar enough, by exact counts."""
    pairs = materialize(pairs)
    needed = materialize(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct())
    kind = docs.schema["id"].dataType.simpleString()

    def sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in small_batches(batches):
            yield pd.DataFrame({"id": b["id"], "s": [s.view("i8") for s in shingle_sets(list(b["text"]), length)]})

    found = docs.join(_ids(needed), "id", "left_semi").mapInPandas(sets, f"id {kind}, s array<long>")
    both = (pairs.join(found.select(F.col("id").alias("a"), F.col("s").alias("sa")), "a")
            .join(found.select(F.col("id").alias("b"), F.col("s").alias("sb")), "b"))
    shared = F.size(F.array_intersect("sa", "sb"))
    return materialize(both.where((100 + percent) * shared >= percent * (F.size("sa") + F.size("sb"))).select("a", "b"))


def _tiles(m: Column) -> list[Column]:
    """Part of a point among the trees of its shingle, and all pairs of trees it belongs to."""
    parts = F.ceil(m / TILE)
    part = F.pmod(F.xxhash64("id"), parts)
    other = F.sequence(F.lit(0).cast("long"), parts - 1)
    return [part.alias("part"), F.explode(F.transform(other, lambda o: F.struct(
        F.least(part, o).alias("t1"), F.greatest(part, o).alias("t2")))).alias("tile")]


def near_duplicate_groups(docs: DataFrame, length: int = 5, percent: int = 80,
                          id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, n_shingles and component_id.

    Documents link when their sets of ``length``-word shingles are at least ``percent`` %
    similar; component_id is the smallest id reachable by links. Documents without words
    (null or empty) link with nothing. Ids are integers; repeated rows stay, rows with a
    null id have a null component.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    same = ["n", "d1", "d2"]
    with short_batches(docs.sparkSession):
        points = _stored(_points(docs, length, percent))
        distinct = _distinct(points)
        rare = distinct.select("id", F.size("rarest").alias("k"), F.explode("rarest").alias("shingle"))
        under = rare.withColumn("m", F.count("*").over(Window.partitionBy("shingle")))
        posted = _stored(under.where("m > 1").select("shingle", "id", "k", F.count("*").over(Window.partitionBy("id")).alias("met")))
        links = _verified(docs, _first_guesses(posted), length, percent)
        placed = posted.join(materialize(connected_components(links)), F.col("id") == F.col("node"), "left").select(
            "shingle", "id", F.coalesce("component", "id").alias("component"))
        apart = placed.groupBy("shingle").agg(F.count("*").alias("m"), F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
        postings = _stored(
            placed.join(apart, "shingle").groupBy("id", "component").agg(F.collect_list(F.struct("shingle", "m")).alias("under"))
            .join(distinct.select("id", "n", "step", "point"), "id")
            .withColumn("rare", F.pandas_udf(_rare_point, "binary")("under.shingle", "step"))
            .select("id", "component", "n", "step", "point", "rare", F.inline("under"))
            .select("*", *_tiles(F.col("m")))
            .select("shingle", "id", "component", "part", "tile.t1", "tile.t2", "n", "step", "point", "rare"))
        more = _verified(docs, _candidates(postings, percent), length, percent)
        groups = connected_components(links.unionByName(more))
    classes = distinct.join(groups, distinct["id"] == groups["node"], "left").select(
        *same, F.coalesce("component", distinct["id"]).alias("component"))
    return points.select("id", *same).join(classes, same, "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"),
        F.when(F.col("id").isNotNull(), F.coalesce("component", "id")).alias("component_id"))


def keep_one_of_each(docs: DataFrame, length: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` without those that are near copies of a document with a smaller id.

    Rows that repeat an id and its text stay once, as do equal texts without an id; different
    texts without an id all stay.
    """
    found = near_duplicate_groups(docs, length, percent)
    dropped = materialize(found.where("component_id <> doc_id").select("doc_id").distinct())
    kept = docs.join(_ids(dropped), "doc_id", "left_anti").select(*docs.columns)
    repeated = materialize(docs.groupBy("doc_id").count().where("count > 1 and doc_id is not null").select("doc_id"))
    again = kept.join(_ids(repeated), "doc_id", "left_semi").unionByName(kept.where("doc_id is null"))
    once = kept.where("doc_id is not null").join(_ids(repeated), "doc_id", "left_anti").select(*docs.columns)
    digest = F.sha2(F.coalesce("text", F.lit("")), 256)
    return once.unionByName(again.withColumn("_digest", digest).dropDuplicates(["doc_id", "_digest"]).select(*docs.columns))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that are at least 90 % similar in three-word shingles."""
    return near_duplicate_groups(spark.read.parquet(f"{tables_dir}/documents.parquet"), 3, 90)
