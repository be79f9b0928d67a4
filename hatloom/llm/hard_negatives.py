"""Mines hard negatives for contrastive training: for an anchor and one of its positives, the
rows of other labels that score best while staying clearly below the positive.

Scores are inner products of whole numbers, so they are exact and ties are real. Rows are dealt
into buckets of similar length. In a bucket every coordinate has a sorted list of its values. A
score that an anchor needs limits the angle to it, and so the values that a row may have in the
anchor's largest coordinates, its focus. Rows inside all of these ranges are scored; all others
can't reach the score. Where even the shortest range holds much of a bucket, as with vectors
that point evenly in all directions, the bucket is scored as a whole, which is then cheaper.
The scores needed come from a few of the longest rows, which every anchor meets first.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from hatloom.functions.scratch import materialize

BUCKET_VALUES = 4_000_000  # numbers in the vectors of a bucket or a block of anchors, at most about so many
RATIO = 0.9  # lengths in a bucket differ by this factor at most
FIRST_ROWS = 2_000  # longest rows that every anchor meets first
FOCUS = 4  # coordinates of an anchor whose ranges are intersected
WHOLE = 0.2  # share of a bucket from which it is scored as a whole
SLACK = 1e-9  # for rounding in ranges; scores are exact
AT_ONCE = 2_000_000  # scores a task holds at a time


class Bucket:
    """Rows of similar length with the sorted lists of their coordinates."""

    def __init__(self, rows: pd.DataFrame):
        self.vectors, self.ids = np.stack(rows["v"].to_list()), rows["id"].to_numpy()
        self.codes, self.labels = pd.factorize(rows["label"])
        lengths = np.sqrt((self.vectors ** 2).sum(1))
        self.longest = lengths.max()
        self.directions = self.vectors / np.maximum(lengths, 1e-300)[:, None]
        self.lists: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def coordinate(self, i: int) -> tuple[np.ndarray, np.ndarray]:
        """The sorted values of coordinate ``i`` and the rows that hold them."""
        if i not in self.lists:
            order = np.argsort(self.directions[:, i], kind="stable")
            self.lists[i] = self.directions[order, i], order
        return self.lists[i]

    def reaching(self, anchor: np.ndarray, least: float) -> np.ndarray | None:
        """Rows that may score ``least`` or more with ``anchor``; None stands for all."""
        if least <= 0:
            return None
        length = np.sqrt((anchor ** 2).sum())
        if least > length * self.longest * (1 + SLACK):
            return np.zeros(0, int)
        widest = np.arccos(min(1.0, least / (length * self.longest)))
        ranges = []
        for i in np.argsort(-np.abs(anchor), kind="stable")[:FOCUS]:
            angle = np.arccos(np.clip(anchor[i] / length, -1, 1))
            low, high = np.cos(min(np.pi, angle + widest)) - SLACK, np.cos(max(0.0, angle - widest)) + SLACK
            start, end = np.searchsorted(self.coordinate(i)[0], [low, high])
            ranges.append((end - start, start, end, i, low, high))
        size, start, end, i, *_ = min(ranges)
        if size > WHOLE * len(self.ids):
            return None
        rows = self.coordinate(i)[1][start:end]
        for *_, i, low, high in ranges:
            values = self.directions[rows, i]
            rows = rows[(values >= low) & (values <= high)]
        return rows

    def scores(self, anchors: np.ndarray, least: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each anchor its place, the rows that may score ``least`` or more, and their scores."""
        whole = []
        for i, anchor in enumerate(anchors):
            rows = self.reaching(anchor, least[i])
            if rows is None:
                whole.append(i)
            elif len(rows):
                yield i, rows, self.vectors[rows] @ anchor
        every, step = np.arange(len(self.ids)), max(1, AT_ONCE // len(self.ids))
        for start in range(0, len(whole), step):
            part = whole[start:start + step]
            yield from ((i, every, s) for i, s in zip(part, anchors[part] @ self.vectors.T, strict=True))

    def best(self, anchors: pd.DataFrame, k: int, same_label: bool) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        """For each anchor and each of its bands (``lows`` to ``highs``) the first ``k`` rows
        whose score is inside: the anchor's place, the band's, ids and scores."""
        code = {label: i for i, label in enumerate(self.labels)}
        least = np.array([min(lows, default=np.inf) for lows in anchors["lows"]])
        own, labels = anchors["id"].to_numpy(), anchors["label"].tolist()
        bands = list(zip(anchors["lows"], anchors["highs"], strict=True))
        for i, rows, scores in self.scores(np.stack(anchors["v"].to_list()), least):
            fits = ((self.codes[rows] == code.get(labels[i], -1)) == same_label) & (self.ids[rows] != own[i]) & (scores >= least[i])
            rows, scores = rows[fits], scores[fits]
            for band, (low, high) in enumerate(zip(*bands[i], strict=True)):
                inside = np.flatnonzero((scores >= low) & (scores <= high))
                if len(inside) > k:
                    kth = np.partition(scores[inside], -k)[-k]
                    inside = inside[scores[inside] >= kth]
                ids = self.ids[rows[inside]]
                order = np.lexsort((ids, -scores[inside]))[:k]
                if len(order):
                    yield i, band, ids[order], scores[inside][order]


def whole_vectors(vectors: DataFrame, scale: int, id_col: str, vector_col: str, label_col: str) -> DataFrame:
    """id, label and v, the components times ``scale`` rounded down, of all rows that take part."""
    v = F.col(vector_col).cast("array<double>")
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("string").alias("label"), v.alias("v"))
    bad = F.exists("v", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = rows.where(F.col("id").isNotNull() & F.col("label").isNotNull() & (F.size("v") > 0) & ~bad)
    return rows.withColumn("v", F.transform("v", lambda x: F.floor(x * scale).cast("double")))


def _search(anchors: DataFrame, index: DataFrame, buckets: list[Row], first: pd.DataFrame, blocks: int, k: int,
            same_label: bool) -> DataFrame:
    """row, band and best (less, the score's negative, and id) for the bands of all anchors."""
    longest = index.sparkSession.sparkContext.broadcast(first)

    def raise_lows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """The k-th best of a few rows is a score that the k best of all rows reach too."""
        bucket = Bucket(longest.value)
        for b in filter(len, batches):
            lows = [np.array(x) for x in b["lows"]]
            for i, band, _, scores in bucket.best(b, k, same_label):
                if len(scores) == k:
                    lows[i][band] = scores[-1]
            yield b.assign(lows=lows)

    def compare(asked: pd.DataFrame, there: pd.DataFrame) -> pd.DataFrame:
        found = Bucket(there).best(asked, k, same_label) if len(asked) and len(there) else ()
        rows = asked["row"].to_numpy()
        return pd.DataFrame([(rows[i], band, ids, -scores) for i, band, ids, scores in found], columns=["row", "band", "ids", "less"])

    known = F.array(*(F.struct(F.lit(b["bucket"]).alias("bucket"), F.lit(b["parts"]).alias("parts"),
                               F.lit(b["longest"]).alias("longest")) for b in buckets))
    cell = ["bucket", "part", "block"]
    asked = (anchors.mapInPandas(raise_lows, anchors.schema).withColumn("b", F.explode(known))
             .where(F.array_min("lows") <= F.col("length") * F.col("b.longest") * (1 + SLACK) + SLACK)
             .select("row", "id", "label", "v", "lows", "highs", "b.bucket",
                     F.explode(F.sequence(F.lit(0).cast("long"), F.col("b.parts") - 1)).alias("part"),
                     F.pmod("row", F.lit(blocks)).alias("block")))
    there = index.select("id", "label", "v", "bucket", "part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1))).alias("block"))
    found = (asked.groupBy(*cell).cogroup(there.groupBy(*cell))
             .applyInPandas(compare, "row long, band int, ids array<long>, less array<double>"))
    pairs = F.transform(F.arrays_zip("less", "ids"), lambda x: F.struct(x["less"].alias("less"), x["ids"].alias("id")))
    return found.groupBy("row", "band").agg(F.slice(F.array_sort(F.flatten(F.collect_list(pairs))), 1, k).alias("best"))


def mine(vectors: DataFrame, every: int = 100, positives: int = 5, negatives: int = 10, percent: tuple[int, int] = (30, 90),
         scale: int = 256, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """Hard negatives of each row whose id is divisible by ``every``: anchor_id, positive_id,
    rank (from 1), negative_id, positive_score, negative_score.

    Components times ``scale`` are rounded down; a score is the inner product of such vectors.
    An anchor's positives are its ``positives`` best rows of the same label. The negatives of a
    pair are the best rows of other labels that score from ``percent[0]`` to ``percent[1]``
    percent of the positive. Higher scores come first, ties by smaller id; where there are fewer
    rows, all count. Rows take no part if their id, label or vector is null, their vector is
    empty or of another length than most, or a component is null or not finite. Rows with the
    anchor's own id are never its positives or negatives; apart from that, repeated rows count
    as often as they come. An empty table gives an empty result. Scores are exact below 2**45.
    """
    spark = vectors.sparkSession
    rows = whole_vectors(vectors, scale, id_col, vector_col, label_col)
    shape = rows.groupBy(F.size("v").alias("d")).count().orderBy(F.desc("count"), "d").first()
    if shape is None:
        return spark.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    length = F.sqrt(F.aggregate("v", F.lit(0.0), lambda total, x: total + x * x))
    rows = rows.where(F.size("v") == shape["d"]).withColumn("length", length)
    rows = rows.withColumn("bucket", F.when(F.col("length") > 0, F.floor(F.log("length") / -np.log(RATIO)).cast("int")).otherwise(-1))
    size = max(1, BUCKET_VALUES // shape["d"])
    # Small tables are still spread over the cores.
    spread = min(size, max(1_000, shape["count"] // spark.sparkContext.defaultParallelism))
    buckets = (rows.groupBy("bucket").agg(F.ceil(F.count("*") / spread).alias("parts"), F.max("length").alias("longest"))
               .orderBy("bucket").collect())  # a few hundred at most: lengths are whole numbers' roots
    parts = F.create_map(*(F.lit(x) for b in buckets for x in (b["bucket"], b["parts"])))
    index = materialize(rows.withColumn("row", F.monotonically_increasing_id())
                        .withColumn("part", F.pmod(F.xxhash64("row"), parts[F.col("bucket")])))
    first = index.orderBy(F.desc("length"), "id", "row").limit(FIRST_ROWS).select("id", "label", "v").toPandas()

    chosen = index.where(F.col("id") % every == 0).select("row", "id", "label", "v", "length")
    blocks = -(-chosen.count() // size) or 1
    unbounded = chosen.withColumn("lows", F.array(F.lit(float("-inf")))).withColumn("highs", F.array(F.lit(float("inf"))))
    near = materialize(_search(unbounded, index, buckets, first, blocks, positives, True).select("row", F.col("best").alias("near")))
    lows, highs = (F.transform("near.less", lambda less: less * F.lit(-p) / 100) for p in percent)
    banded = chosen.join(near.select("row", lows.alias("lows"), highs.alias("highs")), "row")
    found = _search(banded, index, buckets, first, blocks, negatives, False)
    pairs = found.join(near, "row").join(chosen.select("row", F.col("id").alias("anchor_id")), "row")
    return (pairs.select("anchor_id", F.get("near", F.col("band")).alias("p"), F.posexplode("best").alias("place", "n"))
            .select("anchor_id", F.col("p.id").alias("positive_id"), (F.col("place") + 1).alias("rank"), F.col("n.id").alias("negative_id"),
                    (-F.col("p.less")).cast("long").alias("positive_score"), (-F.col("n.less")).cast("long").alias("negative_score")))
