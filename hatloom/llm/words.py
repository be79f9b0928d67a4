"""Words of many texts at once: boundaries and 64-bit hashes, computed with numpy.

Texts are handled as one UTF-8 buffer per batch, so the work is a handful of array
passes and no Python runs per word. A word is a run of bytes that are not separators.
Equal words have equal hashes; runs of words are hashed from the words' hashes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH_CHARS = 1_500_000  # characters whose arrays a task holds at a time
BATCH_ROWS = 1000  # whole texts that Spark sends to a Python worker at a time
_BATCH_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"

_BASE = np.uint64(0x9E3779B97F4A7C15)
_ROLL = np.uint64(0xD6E8FEB86659FD93)
STRETCH = 500_000  # bytes hashed at a time
_WHITE = np.zeros(256, bool)
_WHITE[[0x20, *range(0x09, 0x0E)]] = True
_UPPER = np.arange(256, dtype=np.uint8)
_UPPER[0x41:0x5B] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one (the finalizer of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@cache
def _table(base: int, size: int) -> np.ndarray:
    out = np.full(size, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def _powers(base: np.uint64, n: int) -> np.ndarray:
    """The first ``n`` powers, from a table kept for the next call."""
    return _table(int(base), 1 << max(16, int(n).bit_length()))[:n]


def blocks(texts: Sequence[str | None], chars: int = BATCH_CHARS) -> Iterator[tuple[int, int]]:
    """Ranges of ``texts`` with at most so many characters, or a single longer text."""
    start = size = 0
    for i, text in enumerate(texts):
        n = len(text or "")
        if i > start and size + n > chars:
            yield start, i
            start, size = i, 0
        size += n
    if start < len(texts):
        yield start, len(texts)


def small_batches(batches: Iterable[pd.DataFrame], column: str = "text", chars: int = BATCH_CHARS) -> Iterator[pd.DataFrame]:
    """The rows of ``batches`` in frames of bounded text; no frame is empty."""
    for batch in batches:
        for start, end in blocks(batch[column].tolist(), chars):
            yield batch.iloc[start:end]


def limit_batches(spark: SparkSession, rows: int = BATCH_ROWS) -> str:
    """From now on, Spark sends at most ``rows`` rows at a time to its Python workers.

    Executor and worker each hold such a batch more than once, which is much for whole texts at
    Spark's default of 10000 rows. The limit holds for the session, so also for plans that run
    later; a smaller one stays. Returns the setting before.
    """
    before = spark.conf.get(_BATCH_SETTING)
    spark.conf.set(_BATCH_SETTING, min(int(before), rows) if int(before) > 0 else rows)
    return before


@contextmanager
def short_batches(spark: SparkSession, rows: int = BATCH_ROWS) -> Iterator[None]:
    """``limit_batches`` for what runs inside. Work must run there, not only be planned there."""
    before = limit_batches(spark, rows)
    try:
        yield
    finally:
        spark.conf.set(_BATCH_SETTING, before)


def map_batches(df: DataFrame, function: Callable, schema: str, ids: Sequence[str] = ("id",)) -> DataFrame:
    """``df.mapInPandas``, with the columns ``ids`` passed through as text: pandas would round
    large whole numbers next to nulls. ``schema`` lists the other columns that come back."""
    kinds = {c: df.schema[c].dataType for c in ids}
    sent = df.select(*[F.col(c).cast("string").alias(c) if c in kinds else F.col(c) for c in df.columns])
    found = sent.mapInPandas(function, ", ".join([*(f"`{c}` string" for c in ids), schema]))
    return found.select(*[F.col(c).cast(kinds[c]).alias(c) if c in kinds else F.col(c) for c in found.columns])


def _inverse(x: np.uint64) -> np.uint64:
    return np.uint64(pow(int(x), -1, 1 << 64))


@dataclass
class Words:
    """Words of a batch: ``hashes``, byte ``starts`` and ``ends`` in ``buffer``. The bytes of
    text i run from ``limits[i]`` to ``limits[i + 1]``, its words from ``first[i]`` to ``first[i + 1]``."""

    buffer: bytes
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    limits: np.ndarray


def split_words(texts: Iterable[str | None], lower: bool = False) -> Words:
    """Split texts at ASCII white space; ``lower`` folds A-Z first. None has no words."""
    raw = [b"" if t is None else t.encode("utf-8", "surrogatepass") for t in texts]
    buffer = b"\n".join(raw) + b"\n"
    data = np.frombuffer(buffer, np.uint8)
    white = _WHITE[data]
    edge = np.flatnonzero(white[1:] != white[:-1]) + 1
    if not white[0]:
        edge = np.concatenate(([0], edge))
    starts, ends = edge[::2], edge[1::2]
    # Hash of a word: sum of byte * base^place, from running sums over a stretch of words.
    hashes = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        low = starts[i]
        k = max(i + 1, int(np.searchsorted(ends, low + STRETCH)))
        part = data[low:ends[k - 1]]
        part = (_UPPER[part] if lower else part).astype(np.uint64) + np.uint64(1)
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(part * _powers(_BASE, len(part)), out=sums[1:])
        first, last = starts[i:k] - low, ends[i:k] - low
        hashes[i:k] = mix((sums[last] - sums[first]) * _powers(_inverse(_BASE), len(part))[first])
        i = k
    limits = np.cumsum([0] + [len(r) + 1 for r in raw])
    return Words(buffer, hashes, starts, ends, np.searchsorted(starts, limits), limits)


def run_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of each run of ``length`` consecutive values; one per start that has room."""
    n = len(hashes)
    if n < length:
        return np.zeros(0, np.uint64)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(hashes * _powers(_ROLL, n), out=sums[1:])
    return mix((sums[length:] - sums[:-length]) * _powers(_inverse(_ROLL), n)[: n - length + 1])
