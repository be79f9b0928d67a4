"""Token counts of documents under a sentencepiece vocabulary, without any shuffle.

No piece of such a vocabulary holds a space after another character, so merges never
cross from one run of spaces to the next and each pre-token (its leading spaces and the
characters up to the next space) can be counted alone. Counts come from two tiers: a
compact table of the frequent pre-tokens, the vocabulary's own whole words, broadcast to
all workers (its size is bounded by the vocabulary), and a bounded cache in each worker
for what the library had to encode. ``check_vocabulary`` refuses vocabularies for which
counting by pre-token would differ from encoding the whole text.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from pathlib import Path

import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hatloom.llm.words import map_batches

SPACE = "▁"  # how sentencepiece writes a space
CACHE_ENTRIES = 400_000  # of a worker; a full cache starts again from the broadcast table
_PRE_TOKEN = re.compile(" [^ ]+| +[^ ]*")


class _Lengths(dict):
    """Tokens of each pre-token, encoding those not seen yet."""

    def __init__(self, model: bytes, frequent: dict[str, int]):
        super().__init__(frequent)
        self.frequent = frequent
        self.encode = sentencepiece.SentencePieceProcessor(model_proto=model).encode

    def __missing__(self, pre_token: str) -> int:
        # The library puts one space before every text; the pre-token already has it.
        n = len(self.encode(pre_token[1:])) if len(pre_token) > 1 else 1
        if len(self) >= CACHE_ENTRIES:
            self.clear()
            self.update(self.frequent)
        if len(pre_token) <= 100:
            self[pre_token] = n
        return n

    def count(self, text: str) -> int:
        if not text:
            return 0
        return sum(map(self.__getitem__, _PRE_TOKEN.findall(" " + text.replace(SPACE, " "))))


def check_vocabulary(model: bytes) -> sentencepiece.SentencePieceProcessor:
    """The processor of ``model``; ValueError if its pieces can span several words."""
    processor = sentencepiece.SentencePieceProcessor(model_proto=model)
    pieces = (processor.id_to_piece(i) for i in range(processor.vocab_size()))
    if any(SPACE in p.lstrip(SPACE) for p in pieces) or processor.encode("a  b") == processor.encode("a b"):
        raise ValueError("the vocabulary joins words or drops spaces, so pre-tokens can't be counted alone")
    return processor


def frequent_lengths(model: bytes) -> dict[str, int]:
    """Token count of every whole word in the vocabulary, keyed by pre-token."""
    processor = check_vocabulary(model)
    words = [p[1:] for p in map(processor.id_to_piece, range(processor.vocab_size()))
             if p[:1] == SPACE and len(p) > 1 and p[1] != SPACE]
    return {f" {w}": len(ids) for w, ids in zip(words, processor.encode(words), strict=True)}


def count_tokens(docs: DataFrame, model_path: str, limit: int = 4096,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: id, n_bytes (UTF-8), n_tokens and over_limit.

    A null text counts as empty: no bytes, no tokens. Repeated rows and null ids stay,
    other columns are ignored, an empty table gives an empty result. Texts of any length
    are counted whole. The model is read where this is called and sent to the workers.
    """
    model = Path(model_path).read_bytes()
    context = docs.sparkSession.sparkContext
    tables = context.broadcast((model, frequent_lengths(model)))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        lengths = _Lengths(*tables.value)
        for batch in batches:
            yield pd.DataFrame({"id": batch["id"], "n_bytes": batch["n_bytes"],
                                "n_tokens": [lengths.count(t) for t in batch["text"]]})

    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    rows = rows.withColumn("n_bytes", F.octet_length("text").cast("long"))
    counted = map_batches(rows, count, "n_bytes long, n_tokens long")
    return counted.select(F.col("id").alias(id_col), "n_bytes", "n_tokens",
                          (F.col("n_tokens") > limit).alias("over_limit"))


def document_token_counts(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts of all documents, flagging those over a context of 4096 tokens."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return count_tokens(spark.read.parquet(f"{tables_dir}/documents.parquet"),
                        os.path.join(folder, "piece_bpe_32k.model"))
