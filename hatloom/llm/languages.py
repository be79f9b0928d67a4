"""Language of documents by Bayesian fusion of independent evidence.

- the text: byte trigrams under each language, counted on a bounded labelled sample;
- the language its markup declares, which is right with a known reliability;
- where it comes from: how often each language was read on the same host, smoothed
  towards the hosts of the same address suffix, and those towards the whole corpus.

The prior of a host is made by grouped aggregation of what the texts alone say, so it
covers all documents. A document with no letters, or whose text is closer to random
letters than to any language, is rejected, unless it may be in a language that the model
had too few documents to learn.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hatloom.functions.scratch import materialize
from hatloom.llm.words import blocks

TRAINING_DOCUMENTS = 2_500  # of each language, about so many are drawn to count trigrams on; all if it has fewer
LEAST_DOCUMENTS = 5  # labelled documents that a language needs
BUCKETS = 1 << 14
FULL_WEIGHT = 300  # trigrams that count in full; longer texts count as so many
DECLARED_RIGHT = 0.9  # how often markup declares the language that the text is in
SMOOTHING = 20.0  # documents that a host needs to weigh as much as its suffix
UNKNOWN = "und"
AT_ONCE = 300_000  # characters whose trigrams a task holds at a time, or those of one text
BROADCAST_HOSTS = 500_000  # more hosts than these are joined by a shuffle

_LETTER = np.zeros(256, np.uint8)
_LETTER[0x61:0x7B] = np.arange(0x61, 0x7B)
_LETTER[0x41:0x5B] = np.arange(0x61, 0x7B)
_LETTER[0x80:] = np.arange(0x80, 0x100)


def _trigrams(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of each trigram of letters (word ends count as one) and its text."""
    raw = [b" " + (t or "").encode("utf-8", "surrogatepass") + b" " for t in texts]
    data = _LETTER[np.frombuffer(b"".join(raw), np.uint8)].astype(np.uint32)
    gram = (data[:-2] << 16) | (data[1:-1] << 8) | data[2:]
    text_of = np.repeat(np.arange(len(raw)), [len(r) for r in raw])[:-2]
    real = data[1:-1] > 0
    return ((gram * np.uint32(2654435761)) >> np.uint32(18))[real], text_of[real]


@dataclass
class TextModel:
    """Log probability of each trigram bucket in each language, random letters last."""

    languages: list[str]
    table: np.ndarray

    def evidence(self, texts: list[str | None]) -> np.ndarray:
        """Log likelihood of each text under each language and under random letters."""
        out = np.zeros((len(texts), len(self.table)))
        for start, end in blocks(texts, AT_ONCE):
            gram, text_of = _trigrams(texts[start:end])
            n = np.bincount(text_of, minlength=end - start)
            sums = np.column_stack([np.bincount(text_of, row[gram], end - start) for row in self.table])
            out[start:end] = sums * (np.minimum(n, FULL_WEIGHT) / np.maximum(n, 1))[:, None]
        return out


def primary_tag(declared: Column) -> Column:
    """``en`` of ``en-US``, ``EN_gb`` or `` en ``; null if nothing is declared."""
    tag = F.regexp_extract(F.lower(F.trim(declared)), "^[a-z]{2,3}(?![a-z])", 0)
    return F.when(tag != "", tag)


def address_suffix(host: Column) -> Column:
    """The last label of a host name; empty if it has only one."""
    return F.when(F.instr(host, ".") > 0, F.lower(F.substring_index(host, ".", -1))).otherwise("")


def train(docs: DataFrame, declared_col: str = "lang", id_col: str = "doc_id", text_col: str = "text",
          max_documents: int = TRAINING_DOCUMENTS) -> TextModel:
    """Count trigrams on about ``max_documents`` documents of each declared language, chosen
    by a hash, or on all if it has no more. So a language is known however small its share
    of the table is. Rows repeated in full count once. A model without languages results if
    none is declared by ``LEAST_DOCUMENTS`` documents."""
    known = docs.select(primary_tag(F.col(declared_col)).alias("tag"), F.col(text_col).alias("text"),
                        F.xxhash64(id_col, text_col).alias("h")).where("tag is not null and text is not null")
    tags = (known.groupBy("tag").agg(F.count("*").alias("n"), F.approx_count_distinct("h").alias("different"))
            .where(F.col("n") >= LEAST_DOCUMENTS).select("tag", F.least("n", F.greatest("different", F.lit(1))).alias("size")))
    drawn = (known.join(F.broadcast(tags), "tag").where(F.pmod("h", F.col("size")) < max_documents)
             .select("tag", "h", "text").distinct())

    def count(tag: tuple, group: pd.DataFrame) -> pd.DataFrame:
        texts, counts = list(group["text"]), np.zeros(BUCKETS, "i8")
        for start, end in blocks(texts, AT_ONCE):
            counts += np.bincount(_trigrams(texts[start:end])[0], minlength=BUCKETS)
        return pd.DataFrame({"tag": [tag[0]], "counts": [counts.tobytes()]})

    rows = drawn.groupBy("tag").applyInPandas(count, "tag string, counts binary").orderBy("tag").collect()
    counts = np.array([np.frombuffer(r.counts, "i8") for r in rows]).reshape(len(rows), BUCKETS) + 0.1
    table = np.log(counts / counts.sum(1, keepdims=True))
    return TextModel([r.tag for r in rows], np.vstack([table, np.full(BUCKETS, -np.log(BUCKETS))]))


def host_priors(read: DataFrame, n: int) -> DataFrame:
    """Log prior of each of ``n`` languages per ``host`` of ``read`` (host, suffix, best)."""
    counted = [F.sum((F.col("best") == i).cast("double")).alias(f"n{i}") for i in range(n)]
    add = [F.sum(f"n{i}").alias(f"n{i}") for i in range(n)]
    hosts = read.groupBy("host", "suffix").agg(*counted)
    suffixes = hosts.groupBy("suffix").agg(*add)
    total = hosts.agg(*add)

    size = reduce(lambda a, b: a + b, [F.col(f"n{i}") for i in range(n)])

    def smoothed(above: Column | None) -> Column:
        """Shares of the languages, as if ``SMOOTHING`` documents more had the shares above."""
        return F.array(*[(F.col(f"n{i}") + SMOOTHING * (F.lit(1.0 / n) if above is None else above[i]))
                         / (size + SMOOTHING) for i in range(n)])

    whole = total.select(smoothed(None).alias("above"))  # one row
    suffixes = suffixes.crossJoin(whole).select("suffix", smoothed(F.col("above")).alias("above"))
    shares = hosts.join(suffixes, "suffix").select("host", smoothed(F.col("above")).alias("share"))
    return shares.select("host", F.transform("share", lambda p: F.log(F.greatest(p, F.lit(1e-6)))).alias("prior"))


def identify(docs: DataFrame, model: TextModel, declared_col: str | None = "lang", host_col: str | None = "source",
             text_col: str = "text") -> DataFrame:
    """``docs`` with one more column ``identified``: language, probability and accepted.

    All columns stay as they are (a column named ``identified`` is replaced), as do
    repeated rows. Null text is empty. Where the host or the declared language is null or
    unknown, that evidence is left out. ``language`` is ``und`` and ``accepted`` false for
    texts without letters and for texts in no known language; ties go to the language
    first in the alphabet. Texts in no known language are accepted, as ``und``, if the model
    cannot judge them: it knows no language, or not the one they declare.
    """
    n = len(model.languages)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("array<double>")
    def evidence(texts: pd.Series) -> pd.Series:
        return pd.Series(list(shared.value.evidence(list(texts))), dtype=object)

    # Read each text once: a filter on what a deterministic function returns would call it again.
    evidence = evidence.asNondeterministic()
    host = F.coalesce(F.col(host_col), F.lit("")) if host_col else F.lit("")
    packed = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), host.alias("host"),
                         (primary_tag(F.col(declared_col)) if declared_col else F.lit(None).cast("string")).alias("tag"),
                         evidence(F.col(text_col)).alias("text"))
    languages = F.array(*[F.lit(x) for x in model.languages]).cast("array<string>")
    if n:
        best = F.array_position(F.slice("text", 1, n), F.array_max(F.slice("text", 1, n))) - 1
        lettered = F.element_at("text", -1) < 0  # random letters have some likelihood, no letters have none
        seen = docs.select(host.alias("host"), evidence(F.col(text_col)).alias("text")).where(lettered)
        priors = host_priors(seen.select("host", address_suffix(F.col("host")).alias("suffix"), best.alias("best")), n)
        priors = materialize(priors)
        few = priors.count() <= BROADCAST_HOSTS
        packed = packed.join(F.broadcast(priors) if few else priors, "host", "left")
    else:
        packed = packed.withColumn("prior", F.lit(None).cast("array<double>"))
    right, wrong = float(np.log(DECLARED_RIGHT)), float(np.log((1 - DECLARED_RIGHT) / max(1, n - 1)))
    known = F.array_contains(languages, F.col("tag"))
    belief = F.transform(languages, lambda name, i: F.get("text", i) + F.coalesce(F.get("prior", i), F.lit(0.0))
                         + F.when(known & (F.col("tag") == name), right).when(known, wrong).otherwise(0.0))
    # Random letters: one document in a hundred, whatever the host and the markup say.
    belief = F.concat(belief, F.array(F.element_at("text", -1) + float(np.log(0.01)) + wrong))
    scored = packed.withColumn("belief", belief).withColumn("top", F.array_max("belief"))
    place = F.array_position("belief", F.col("top"))
    total = F.aggregate("belief", F.lit(0.0), lambda a, x: a + F.exp(x - F.col("top")))
    named = (F.element_at("text", -1) < 0) & (place <= n)
    unjudged = F.lit(n == 0) | (F.col("tag").isNotNull() & ~known)
    accepted = (F.element_at("text", -1) < 0) & ((place <= n) | unjudged)
    return scored.select(*[F.col("doc")[c].alias(c) for c in docs.columns if c != "identified"], F.struct(
        F.when(named, F.get(languages, (place - 1).cast("int"))).otherwise(UNKNOWN).alias("language"),
        F.when(F.element_at("text", -1) < 0, 1 / total).otherwise(0.0).alias("probability"),
        accepted.alias("accepted")).alias("identified"))


def keep_identified(docs: DataFrame) -> DataFrame:
    """Documents in a known language or in one that cannot be judged, with their columns unchanged."""
    return identify(docs, train(docs)).where("identified.accepted").select(*[F.col(f"`{c}`") for c in docs.columns])


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of all documents; ``lang`` is what each declares, ``source`` its host."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text", "lang", "source")
    return identify(docs, train(docs)).select("doc_id", F.col("lang").alias("declared"), "identified.*")
