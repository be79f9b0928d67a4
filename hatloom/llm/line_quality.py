"""Document quality from a linear-chain conditional random field over lines.

Every line is good or bad. Its own make-up and that of the lines beside it, and the
label of the line before, decide how likely it is good; forward-backward gives the exact
marginals. Their mean, weighted by line length, is turned into the document's score.
The model is trained on a bounded sample of labelled documents, whose lines take the
document's label; features are computed where the texts are.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hatloom.llm.words import map_batches, mix, small_batches, split_words

TRAINING_DOCUMENTS = 6_000  # bound of the labelled sample the model is fitted on
_CLASSES = ["abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " \t\r\v\f", ".,", "!?", "#$%&*|~^<>=+_{}[]\\/@"]
_CLASS_OF = np.full(256, len(_CLASSES), np.uint8)  # the last class: quotes, dashes and other signs
_CLASS_OF[128:] = 0
for _i, _chars in enumerate(_CLASSES):
    _CLASS_OF[np.frombuffer(_chars.encode(), np.uint8)] = _i


@dataclass
class Lines:
    """Features of the lines of a batch; those of text i run from ``first[i]`` to ``first[i + 1]``."""

    features: np.ndarray
    lengths: np.ndarray
    first: np.ndarray


def read_lines(texts: list[str | None]) -> Lines:
    """Features of every line; a text without any has one empty line. ``texts`` isn't empty."""
    words = split_words(texts)
    data = np.frombuffer(words.buffer, np.uint8)
    ends = np.flatnonzero(data == 10)
    starts = np.concatenate(([0], ends[:-1] + 1))
    lengths = ends - starts
    kind = _CLASS_OF[data]
    counts = np.empty((len(ends), len(_CLASSES) + 1))
    for i in range(counts.shape[1]):
        counts[:, i] = np.add.reduceat((kind == i).view(np.uint8), starts, dtype=np.int64)
    counts[:, -1] -= 1  # the line's own end
    share = counts / np.maximum(lengths, 1)[:, None]
    # A line that came before in the same text has the same words at the same places.
    line_of = np.searchsorted(ends, words.starts)
    place = np.arange(len(line_of)) - np.searchsorted(line_of, line_of)
    sums = np.concatenate(([0], np.cumsum(mix(words.hashes + place.astype(np.uint64))))).astype(np.uint64)
    until = np.searchsorted(line_of, np.arange(len(ends) + 1))
    marks = sums[until[1:]] - sums[until[:-1]]
    first = np.searchsorted(starts, words.limits)
    text_of = np.repeat(np.arange(len(texts)), np.diff(first))
    _, new = np.unique(marks + mix(text_of.astype(np.uint64)), return_index=True)
    repeated = np.ones(len(ends))
    repeated[new] = 0
    # Words that only say the word before again.
    again = (words.hashes[1:] == words.hashes[:-1]) & (line_of[1:] == line_of[:-1])
    echoes = np.bincount(line_of[1:][again], minlength=len(ends)) / np.maximum(np.bincount(line_of, minlength=len(ends)), 1)
    own = np.column_stack([np.sqrt(share), np.sqrt(echoes), np.log1p(lengths) / 8, counts[:, 3] / 200, repeated,
                           lengths / np.maximum(counts[:, 3] + 1, 1) / 20])
    before, after = np.roll(own, 1, 0), np.roll(own, -1, 0)
    before[first[:-1]] = 0
    after[first[1:] - 1] = 0
    return Lines(np.column_stack([np.ones(len(own)), own, own ** 2, before, after]), lengths, first)


@dataclass
class LineModel:
    """Weights of a line being good, transitions between labels, and the two of the final score."""

    weights: np.ndarray
    moves: np.ndarray
    scale: float = 1.0
    shift: float = 0.0

    def forward_backward(self, lines: Lines) -> tuple[np.ndarray, np.ndarray]:
        """P(good) of each line and the expected label changes summed over all texts.

        All texts advance together, one line per step, longest first.
        """
        n = np.diff(lines.first)
        order = np.argsort(-n, kind="stable")
        heads, n = lines.first[:-1][order], n[order]
        emit = np.zeros((len(lines.features), 2))
        emit[:, 1] = lines.features @ self.weights
        alpha, beta = emit.copy(), np.zeros_like(emit)
        live = [int(np.searchsorted(-n, -t, "left")) for t in range(int(n.max(initial=0)))]
        for t in range(1, len(live)):
            i = heads[: live[t]] + t
            alpha[i] += np.logaddexp(alpha[i - 1, :1] + self.moves[0], alpha[i - 1, 1:] + self.moves[1])
        for t in range(len(live) - 1, 0, -1):
            i = heads[: live[t]] + t
            later = emit[i] + beta[i]
            beta[i - 1] = np.logaddexp(later[:, :1] + self.moves[:, 0], later[:, 1:] + self.moves[:, 1])
        belief = alpha + beta
        whole = np.logaddexp(belief[:, 0], belief[:, 1])
        inner = np.setdiff1d(np.arange(len(emit)), lines.first[:-1], assume_unique=True)
        pairs = (alpha[inner - 1, :, None] + self.moves + (emit + beta)[inner, None, :]) - whole[inner, None, None]
        return np.exp(belief[:, 1] - whole), np.exp(pairs).sum(0)

    def goodness(self, lines: Lines) -> np.ndarray:
        """Log odds of each text's length-weighted share of good lines."""
        good, _ = self.forward_backward(lines)
        weight = lines.lengths + 1.0
        share = np.add.reduceat(good * weight, lines.first[:-1]) / np.add.reduceat(weight, lines.first[:-1])
        share = np.clip(share, 1e-6, 1 - 1e-6)
        return np.log(share / (1 - share))

    def score(self, texts: list[str | None]) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.scale * self.goodness(read_lines(texts)) + self.shift, -500, 500)))


def fit(lines: Lines, labels: np.ndarray, steps: int = 150, rate: float = 0.1) -> LineModel:
    """Maximum likelihood of the line labels (Adam), then of the documents' labels."""
    n = np.diff(lines.first)
    y = np.repeat(labels, n).astype(int)
    inner = np.setdiff1d(np.arange(len(y)), lines.first[:-1], assume_unique=True)
    changes = np.zeros((2, 2))
    np.add.at(changes, (y[inner - 1], y[inner]), 1)
    k = lines.features.shape[1]
    theta, m, v = np.zeros(k + 4), np.zeros(k + 4), np.zeros(k + 4)
    for step in range(1, steps + 1):
        good, expected = LineModel(theta[:k], theta[k:].reshape(2, 2)).forward_backward(lines)
        grad = np.concatenate([lines.features.T @ (y - good), (changes - expected).ravel()]) / len(y) - 1e-4 * theta
        m, v = 0.9 * m + 0.1 * grad, 0.99 * v + 0.01 * grad ** 2
        theta = theta + rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-8)
    model = LineModel(theta[:k], theta[k:].reshape(2, 2))
    x = np.column_stack([model.goodness(lines), np.ones(len(labels))])
    final = np.array([1.0, 0.0])
    for _ in range(50):  # Newton's steps of a logistic regression with two weights
        p = 1 / (1 + np.exp(-np.clip(x @ final, -30, 30)))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2)
        final = final + np.clip(np.linalg.solve(hessian, x.T @ (labels - p) - 1e-3 * final), -1, 1)
    return LineModel(model.weights, model.moves, *map(float, final))


def held_out(id_col: str = "doc_id") -> F.Column:
    """Documents kept from training: a third, by the CRC-32 of the id."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 3 == 1


def train(docs: DataFrame, labels: DataFrame, label_col: str = "quality", max_documents: int = TRAINING_DOCUMENTS,
          id_col: str = "doc_id", text_col: str = "text") -> LineModel:
    """Fit on at most about ``max_documents`` labelled documents that are not held out,
    chosen by a hash of their ids. Without labels of both kinds ValueError is raised."""
    known = labels.where(F.col(label_col).isin(0, 1) & ~held_out(id_col)).select(id_col, F.col(label_col).alias("y_"))
    total = max(1, known.count())
    known = known.where(F.pmod(F.xxhash64(id_col), F.lit(total)) < max_documents)
    sample = docs.select(id_col, F.col(text_col).alias("t_")).join(F.broadcast(known), id_col).select(id_col, "y_", "t_")

    def features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in small_batches(batches, "t_"):
            lines = read_lines(list(b["t_"]))
            for i, (a, z) in enumerate(zip(lines.first[:-1], lines.first[1:], strict=True)):
                yield pd.DataFrame({"id": [str(b[id_col].iloc[i])], "y": [b["y_"].iloc[i]],
                                    "x": [lines.features[a:z].astype("f4").tobytes()],
                                    "n": [lines.lengths[a:z].astype("i8").tobytes()]})

    # What comes back is bounded by the sample: a few numbers a line.
    rows = sample.mapInPandas(features, "id string, y int, x binary, n binary").toPandas().sort_values("id")
    if rows["y"].nunique() < 2:
        raise ValueError("labels of both kinds are needed to train the quality model")
    lengths = [np.frombuffer(n, "i8") for n in rows["n"]]
    x = np.frombuffer(b"".join(rows["x"]), "f4").astype(float)
    lines = Lines(x.reshape(sum(map(len, lengths)), -1), np.concatenate(lengths), np.cumsum([0] + [len(n) for n in lengths]))
    return fit(lines, rows["y"].to_numpy())


def score_documents(docs: DataFrame, model: LineModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: id, held_out, score (0 to 1) and predicted (score >= 0.5).

    Null and empty texts are scored as one empty line. Only the text decides the score.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in small_batches(batches):
            yield pd.DataFrame({"id": b["id"], "score": shared.value.score(list(b["text"]))})

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    scored = map_batches(rows, score, "score double").withColumnRenamed("id", id_col)
    return scored.select(id_col, held_out(id_col).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train on the labelled documents and score them all."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return score_documents(docs, train(docs, spark.read.parquet(f"{tables_dir}/labels.parquet")))
