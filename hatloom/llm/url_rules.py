"""Judges web addresses by rules for hosts and paths, such as published block lists.

Rules are kept as a digest array: the 64-bit xxhash of every rule's string, sorted, beside the
strings themselves. Executors write it once to their own working folder and map it into memory,
so all Python workers of a machine share one copy. Addresses are looked up a batch at a time by
binary search, and a hit counts only if the stored string is the same, so colliding digests do
no harm.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterable, Iterator, Sequence
from itertools import accumulate

import numpy as np
import pandas as pd
import xxhash
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hatloom.llm.words import small_batches

INDEX_BYTES = 512_000_000  # of rule strings that are sent to every executor; more are joined
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z in lower case; else ''."""
    return F.coalesce(F.translate(F.regexp_extract(url, "://([^/?#]*)", 1), _UPPER, _LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; '' if there is none."""
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def digests(strings: Iterable[str]) -> np.ndarray:
    return np.fromiter((xxhash.xxh64_intdigest(s.encode("utf-8", "surrogatepass")) for s in strings), np.uint64)


class DigestArray:
    """Distinct strings, found by the sorted array of their digests.

    ``extra`` is a whole number stored with each string. The arrays lie in one block of
    bytes, which may be a memory-mapped file: the count; keys, ends, extras; the strings.
    """

    def __init__(self, block: np.ndarray):
        n = int(block[:8].view(np.int64)[0])
        self.keys = block[8:8 + 8 * n].view(np.uint64)
        self.ends = block[8 + 8 * n:16 + 16 * n].view(np.int64)
        self.extra = block[16 + 16 * n:16 + 24 * n].view(np.int64)
        self.strings = block[16 + 24 * n:]

    @staticmethod
    def pack(strings: Sequence[str], extra: Sequence[int]) -> bytes:
        keys = digests(strings)
        order = np.argsort(keys, kind="stable")
        raw = [strings[i].encode("utf-8", "surrogatepass") for i in order]
        ends = np.fromiter(accumulate(map(len, raw), initial=0), np.int64)
        parts = (np.array([len(keys)]), keys[order], ends, np.asarray(extra, np.int64)[order])
        return b"".join([*(p.tobytes() for p in parts), *raw])

    def find(self, strings: Sequence[str]) -> np.ndarray:
        """The place of each string in the array, -1 for those that are not in it."""
        keys = digests(strings)
        place = np.searchsorted(self.keys, keys)
        found = np.full(len(keys), -1)
        waiting = np.arange(len(keys))
        while len(waiting):  # again only for strings whose digest another one shares
            waiting = waiting[place[waiting] < len(self.keys)]
            waiting = waiting[self.keys[place[waiting]] == keys[waiting]]
            same = np.fromiter((self.string(place[i]) == strings[i] for i in waiting), bool, len(waiting))
            found[waiting[same]] = place[waiting[same]]
            waiting = waiting[~same]
            place[waiting] += 1
        return found

    def string(self, i: int) -> str:
        return self.strings[self.ends[i]:self.ends[i + 1]].tobytes().decode("utf-8", "surrogatepass")


def map_file(name: str, content) -> np.ndarray:
    """The bytes of ``content.value`` as a file mapped into memory. The file lies in the
    executor's working folder, which Spark removes; the first worker there writes it."""
    path = os.path.join(SparkFiles.getRootDirectory(), name)
    if not os.path.exists(path):
        part = f"{path}.{uuid.uuid4().hex}"
        with open(part, "wb") as out:
            out.write(content.value)
        os.rename(part, path)
    return np.memmap(path, np.uint8, "r")


def longest_rules(rules: DigestArray, hosts: Sequence[str], paths: Sequence[str], host_limit: int,
                  path_lengths: Sequence[int]) -> list[int]:
    """The place in ``rules`` of the longest rule that fits each address, or -1.

    Hosts that have rules are stored with extra -1, so the paths are only looked up under them.
    """
    at, suffixes = [], []
    for i, host in enumerate(hosts):
        start = max(0, len(host) - host_limit)
        if start:
            start = host.find(".", start - 1) + 1 or len(host)
        while start < len(host):
            at.append(i)
            suffixes.append(host[start:])
            start = host.find(".", start) + 1 or len(host)
    rows, tries = [], []
    for j in np.flatnonzero(rules.find(suffixes) >= 0):
        path = paths[at[j]]
        for n in path_lengths:
            if n > len(path):
                break
            rows.append(at[j])
            tries.append(f"{suffixes[j]}\n{path[:n]}")
    best, longest = [-1] * len(hosts), [(0, 0)] * len(hosts)
    places = rules.find(tries)
    for j in np.flatnonzero(places >= 0):
        size = (len(tries[j]), tries[j].index("\n"))
        if size > longest[rows[j]]:
            best[rows[j]], longest[rows[j]] = int(places[j]), size
    return best


def judge(pages: DataFrame, rules: DataFrame, otherwise: str = "allow", id_col: str = "page_id", url_col: str = "url",
          index_bytes: int = INDEX_BYTES) -> DataFrame:
    """One row per row of ``pages``: id, host, path, rule and verdict.

    ``rules`` has host, path and verdict (allow or block). A rule fits its host and all
    subdomains, if the address's path starts with the rule's. The longest host and path together
    wins, then the longer host; of equal rules, block. Addresses that no rule fits get a null
    rule and the verdict ``otherwise``, as do null ones and those without ``://``. Rules without
    a host, with a null or with another verdict are left out. Repeated rows and null ids stay,
    other columns are ignored, an empty table gives an empty result.
    """
    rules = (rules.select(F.translate("host", _UPPER, _LOWER).alias("host"), "path", "verdict")
             .where((F.col("host") != "") & F.col("path").isNotNull() & F.col("verdict").isin("allow", "block"))
             .groupBy("host", "path").agg(F.max("verdict").alias("verdict")))
    sites = pages.select(F.col(id_col).alias("id"), host_of(F.col(url_col)).alias("host"), path_of(F.col(url_col)).alias("path"))
    size = rules.agg(F.sum(F.octet_length("host") + F.octet_length("path") + 24)).first()[0] or 0
    found = (_by_index if size <= index_bytes else _by_join)(sites, rules)
    return found.select(F.col("id").alias(id_col), "host", "path", "rule", F.coalesce("verdict", F.lit(otherwise)).alias("verdict"))


def _by_index(sites: DataFrame, rules: DataFrame) -> DataFrame:
    known = rules.toPandas()
    hosts = known["host"].drop_duplicates().tolist()
    strings = hosts + [f"{h}\n{p}" for h, p in zip(known["host"], known["path"], strict=True)]
    block = DigestArray.pack(strings, [-1] * len(hosts) + (known["verdict"] == "block").astype(int).tolist())
    content, name = sites.sparkSession.sparkContext.broadcast(block), f"rules-{uuid.uuid4().hex}"
    host_limit, path_lengths = max(map(len, hosts), default=0), sorted(set(map(len, known["path"])))

    def look_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        index = DigestArray(map_file(name, content))
        for b in small_batches(batches, "path"):
            best = longest_rules(index, b["host"].tolist(), b["path"].tolist(), host_limit, path_lengths)
            yield b.assign(rule=[None if i < 0 else index.string(i).replace("\n", "") for i in best],
                           verdict=[None if i < 0 else ("allow", "block")[index.extra[i]] for i in best])

    # pandas would round large whole numbers next to nulls, so ids travel as text.
    kind = sites.schema["id"].dataType.simpleString()
    found = sites.withColumn("id", F.col("id").cast("string")).mapInPandas(
        look_up, "id string, host string, path string, rule string, verdict string")
    return found.withColumn("id", F.col("id").cast(kind))


def _by_join(sites: DataFrame, rules: DataFrame) -> DataFrame:
    """The same for more rules than an executor should hold: every distinct address is joined
    with the rules by each of its host endings and path beginnings."""
    labels = F.split("host", "\\.")
    ending = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.concat_ws(".", F.slice(labels, i, F.size(labels))))
    tries = (sites.where("host != ''").select("host", "path").distinct().select("host", "path", F.explode(ending).alias("h"))
             .join(rules.select(F.col("host").alias("h"), F.length("path").alias("n")).distinct(), "h")
             .where(F.length("path") >= F.col("n")).withColumn("p", F.expr("substring(path, 1, n)")))
    fits = tries.join(rules.select(F.col("host").alias("h"), F.col("path").alias("p"), "verdict"), ["h", "p"])
    best = fits.groupBy("host", "path").agg(F.max_by(
        F.struct(F.concat("h", "p").alias("rule"), "verdict"), F.struct(F.length("h") + F.length("p"), F.length("h"))).alias("b"))
    return sites.join(best, ["host", "path"], "left").select("id", "host", "path", "b.rule", "b.verdict")
