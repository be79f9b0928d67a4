"""Remove passages of 50 and more words that an earlier document already has.

Documents are matched against suffix automata of reference text. The reference is the
whole corpus, so it is cut into shards: one holds the surroundings of runs of words that
several documents share. Such runs are chosen so that any two equal windows of 50 words
have one at the same place (the run of least hash in the window), which sends all that
can match to one shard. There documents stream by in the order of their ids: matching
statistics against the automaton of the earlier ones give the spans to remove, then the
document's own text extends the automaton.

Whole copies are settled by a digest of their words. A run found in very many documents
would make a shard of any size; its windows are compared by grouping on their hashes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hatloom.functions.scratch import materialize
from hatloom.llm.words import mix, run_hashes, small_batches, split_words

WINDOW = 50  # words of a passage that repeats
RUN = 16  # words of a run that leads to a shard
HOT = 500  # documents with a run from which its windows are grouped instead
BUCKET_ROWS = 5_000
BROADCAST_ROWS = 1_000_000


class SuffixAutomaton:
    """All substrings of the sequences added so far."""

    def __init__(self) -> None:
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]

    def add(self, sequence: Iterable[int]) -> None:
        last = 0
        for c in sequence:
            last = self._extend(last, c)

    def _split(self, p: int, q: int, c: int) -> int:
        """The state for the longest string of ``p`` and ``c``, parted from ``q``."""
        if self.length[p] + 1 == self.length[q]:
            return q
        new = len(self.next)
        self.next.append(self.next[q].copy())
        self.length.append(self.length[p] + 1)
        self.link.append(self.link[q])
        self.link[q] = new
        while p != -1 and self.next[p].get(c) == q:
            self.next[p][c] = new
            p = self.link[p]
        return new

    def _extend(self, last: int, c: int) -> int:
        if c in self.next[last]:
            return self._split(last, self.next[last][c], c)
        new = len(self.next)
        self.next.append({})
        self.length.append(self.length[last] + 1)
        self.link.append(0)
        p = last
        while p != -1 and c not in self.next[p]:
            self.next[p][c] = new
            p = self.link[p]
        if p != -1:
            self.link[new] = self._split(p, self.next[p][c], c)
        return new

    def long_matches(self, sequence: Iterable[int], least: int) -> list[tuple[int, int]]:
        """Spans (start, end) of ``sequence`` that are known and at least ``least`` long."""
        state = matched = 0
        spans: list[tuple[int, int]] = []
        for i, c in enumerate(sequence):
            while state and c not in self.next[state]:
                state = self.link[state]
                matched = self.length[state]
            if c in self.next[state]:
                state, matched = self.next[state][c], matched + 1
            if matched >= least:
                start = i + 1 - matched
                if spans and start <= spans[-1][1]:
                    spans[-1] = (spans[-1][0], i + 1)
                else:
                    spans.append((start, i + 1))
        return spans


def _chosen_runs(hashes: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash and place of the least run in each window of words."""
    if len(hashes) < window:
        return hashes[:0], np.zeros(0, int)
    runs = run_hashes(hashes, min(RUN, window))
    span = window - min(RUN, window) + 1
    at = np.unique(np.lib.stride_tricks.sliding_window_view(runs, span).argmin(1) + np.arange(len(runs) - span + 1))
    return runs[at], at


def _spans(docs: DataFrame, window: int) -> DataFrame:
    """Words to remove: id and spans (start, end), several rows for a document."""
    kind = docs.schema["id"].dataType.simpleString()

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in small_batches(batches):
            words, rows = split_words(b["text"]), []
            for start, end in zip(words.first[:-1], words.first[1:], strict=True):
                h = words.hashes[start:end]
                place = mix(np.arange(len(h), dtype=np.uint64))
                rows.append((len(h), int((mix(h) * (place | np.uint64(1))).sum().view("i8")), int(mix(h ^ place).sum().view("i8")),
                             np.unique(_chosen_runs(h, window)[0]).view("i8")))
            out = pd.DataFrame(rows, columns=["n", "d1", "d2", "runs"])
            out.insert(0, "id", b["id"].to_numpy())
            yield out

    described = materialize(docs.mapInPandas(describe, f"id {kind}, n int, d1 long, d2 long, runs array<long>")
                            .where((F.col("n") >= window) & F.col("id").isNotNull()))
    same = ["n", "d1", "d2"]
    first = described.groupBy(*same).agg(F.min("id").alias("first"), F.min_by("runs", "id").alias("runs"))
    first = materialize(first)
    copies = described.select("id", *same).join(first.select("first", *same), same).where("id > first")
    posted = first.select(F.col("first").alias("id"), F.explode("runs").alias("run"))
    shared = posted.groupBy("run").agg(F.count("*").alias("m")).where("m > 1")
    led = posted.join(shared, "run").groupBy("id").agg(
        F.collect_list(F.when(F.col("m") <= HOT, F.col("run"))).alias("runs"),
        F.collect_list(F.when(F.col("m") > HOT, F.col("run"))).alias("hot"))
    led = materialize(led)
    led = F.broadcast(led) if led.count() <= BROADCAST_ROWS // 10 else led
    texts = docs.join(led, "id")

    def around(batches: Iterator[pd.DataFrame], column: str) -> Iterator[tuple]:
        """id, run, first word and words around each place of the runs in ``column``."""
        for b in small_batches(batches):
            words = split_words(b["text"])
            for i, (start, end) in enumerate(zip(words.first[:-1], words.first[1:], strict=True)):
                wanted = np.asarray(b[column].iloc[i], "i8")
                if len(wanted):
                    h = words.hashes[start:end]
                    runs, at = _chosen_runs(h, window)
                    reach = window - min(RUN, window)
                    for run, p in zip(runs.view("i8"), at, strict=True):
                        if run in wanted:
                            low = max(0, p - reach)
                            yield b["id"].iloc[i], run, low, h[low:p + window]

    def surroundings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in small_batches(batches):
            yield pd.DataFrame([(i, r, s, w.tobytes()) for i, r, s, w in around([b], "runs")], columns=["id", "run", "start", "words"])

    def windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in small_batches(batches):
            rows = [(i, s + k, x) for i, _, s, w in around([b], "hot") for k, x in enumerate(run_hashes(w, window).view("i8").tolist())]
            yield pd.DataFrame(rows, columns=["id", "start", "window"]).drop_duplicates()

    def match(shard: pd.DataFrame) -> pd.DataFrame:
        found = []
        for _, rows in shard.sort_values(["run", "id", "start"]).groupby("run", sort=False):
            automaton, known = SuffixAutomaton(), set()
            own: list[bytes] = []
            before = None
            for i, start, raw in zip(rows["id"], rows["start"], rows["words"], strict=True):
                if i != before:
                    for text in own:
                        automaton.add(np.frombuffer(text, "u8").tolist())
                    known.update(own)
                    own, before = [], i
                if raw in known:
                    found.append((i, start, start + len(raw) // 8))
                    continue
                if known:
                    found += [(i, start + a, start + z) for a, z in automaton.long_matches(np.frombuffer(raw, "u8").tolist(), window)]
                own.append(raw)
        return pd.DataFrame(found, columns=["id", "start", "end"])

    shards = materialize(texts.where(F.size("runs") > 0).mapInPandas(surroundings, f"id {kind}, run long, start int, words binary"))
    buckets = max(4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), shards.count() // BUCKET_ROWS)
    spans = f"id {kind}, start int, end int"
    matched = shards.groupBy(F.pmod(F.xxhash64("run"), F.lit(buckets))).applyInPandas(match, spans)
    hot = materialize(texts.where(F.size("hot") > 0).mapInPandas(windows, f"id {kind}, start int, window long"))
    least = hot.groupBy("window").agg(F.min("id").alias("least"))
    frequent = hot.join(least, "window").where("id > least").select("id", "start", (F.col("start") + window).alias("end"))
    return (copies.select("id", F.lit(0).alias("start"), F.col("n").alias("end"))
            .unionByName(matched).unionByName(frequent))


def remove_repeats(docs: DataFrame, window: int = WINDOW, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, n_words, n_removed and kept, its other words joined by spaces.

    A word goes if it lies in ``window`` consecutive words that also stand in a document
    with a smaller id, as the documents were given. Null and empty texts have no words.
    Ids are unique integers; rows with a null id lose nothing. Other columns are ignored.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    spans = _spans(docs, window).groupBy("id").agg(F.collect_set(F.struct("start", "end")).alias("spans"))
    spans = materialize(spans.select("id", F.col("spans.start").alias("starts"), F.col("spans.end").alias("ends")))
    few = spans.count() <= BROADCAST_ROWS // 10
    kind = docs.schema["id"].dataType.simpleString()

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in small_batches(batches):
            rows = []
            for i, text, starts, ends in zip(b["id"], b["text"], b["starts"], b["ends"], strict=True):
                words = (text or "").encode().split()
                n = len(words)
                if starts is not None:
                    change = np.zeros(n + 1, int)
                    np.add.at(change, starts, 1)
                    np.add.at(change, ends, -1)
                    words = [words[k] for k in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
                rows.append((i, n, n - len(words), b" ".join(words).decode()))
            yield pd.DataFrame(rows, columns=["id", "n_words", "n_removed", "kept"])

    joined = docs.join(F.broadcast(spans) if few else spans, "id", "left")
    return (joined.mapInPandas(cut, f"id {kind}, n_words long, n_removed long, kept string")
            .withColumnRenamed("id", id_col))


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without repeated passages, as counts and a digest."""
    kept = remove_repeats(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
