"""Byte-level BPE encoding and decoding of whole texts, long ones in overlapping chunks.

A text is cut into chunks that overlap. Every chunk is split into pre-tokens by itself,
so the chunks of one long text are worked on in parallel. A chunk that starts inside a
pre-token begins with wrong boundaries; from the first boundary it shares with the chunk
before it, both agree, because the split pattern never looks back. There the chunks are
stitched, and the pre-tokens between two stitches are encoded one by one. If two chunks
share no boundary in their overlap (one endless word), they are joined and split again.
Decoding concatenates the raw bytes of the tokens.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Callable, Iterable, Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pandas as pd
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from hatloom.llm.words import small_batches

# How texts are split before merging, as published with the vocabulary.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CHUNK = 20_000  # characters of a chunk, so that lengths within it fit a smallint
OVERLAP = 500  # characters it shares with the next
LOOKAHEAD = 4  # characters past a boundary that can still move it
CACHE_ENTRIES = 40_000  # pre-tokens a worker keeps
AT_ONCE = 300_000  # characters whose pre-tokens a task holds at a time, or those of one text


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes to id, from a file of base64 tokens and ranks."""
    lines = Path(path).read_bytes().splitlines()
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, filter(None, lines))}


class Codec:
    """Encodes pre-tokens, keeping those it has met, and decodes ids."""

    def __init__(self, ranks: dict[bytes, int]):
        # One match spans the whole string: pre-tokens are found here, not by the library.
        self.bpe = tiktoken.Encoding("pieces", pat_str=r"[\s\S]+", mergeable_ranks=ranks, special_tokens={})
        self.bytes_of = {i: b for b, i in ranks.items()}
        self.cache: dict[str, list[int]] = {}
        self.split = regex.compile(SPLIT_PATTERN)

    def encode_piece(self, piece: str) -> list[int]:
        ids = self.cache.get(piece)
        if ids is None:
            ids = self.bpe.encode_ordinary(piece)
            if len(self.cache) >= CACHE_ENTRIES:
                self.cache.clear()
            if len(piece) <= 100:
                self.cache[piece] = ids
        return ids

    def encode(self, pieces: Iterable[str]) -> list[int]:
        return list(chain.from_iterable(map(self.encode_piece, pieces)))

    def decode(self, ids: Iterable[int]) -> bytes:
        return b"".join(map(self.bytes_of.__getitem__, ids))


def cut(text: str, lengths: Iterable[int]) -> list[str]:
    """``text`` in consecutive pieces of these lengths."""
    ends = np.cumsum(lengths, dtype="i8").tolist()
    return [text[start:end] for start, end in zip([0, *ends], ends)]


def stitch(left: list[str], left_start: int, right: list[str], right_start: int, end: int) -> tuple[int, int] | None:
    """How many pre-tokens of ``left`` to keep and of ``right`` to skip, so that they meet
    at their first common boundary; None if there is none before ``end``, where the left
    chunk's text stops."""
    ours = left_start + np.cumsum([0] + [len(p) for p in left])
    theirs = right_start + np.cumsum([0] + [len(p) for p in right])
    both = np.intersect1d(ours, theirs)
    both = both[both <= end - LOOKAHEAD]
    if not len(both):
        return None
    return int(np.searchsorted(ours, both[0])), int(np.searchsorted(theirs, both[0]))


def join_chunks(split: regex.Pattern, chunks: list[tuple[int, list[str]]]) -> list[str]:
    """Pre-tokens of a whole text from those of its chunks, given as (start, pre-tokens)."""
    chunks = sorted(chunks, key=lambda c: c[0])
    start, pieces = chunks[0]
    done: list[str] = []
    for next_start, following in chunks[1:]:
        end = start + sum(map(len, pieces))
        if met := stitch(pieces, start, following, next_start, end):
            done += pieces[: met[0]]
            start = next_start + sum(map(len, following[: met[1]]))
            pieces = following[met[1]:]
        else:
            text = "".join(pieces)
            pieces = split.findall(text + "".join(following)[end - next_start:])
    return done + list(pieces)


def encode_texts(docs: DataFrame, ranks_path: str, finish: Callable[[Codec, list[int]], tuple], schema: str,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every text and return what ``finish(codec, ids)`` makes of its ids.

    ``finish`` returns a tuple with a value for each column of ``schema``; the id comes
    first. Null texts count as empty. Ids may be null or repeated. Long texts are told apart
    by id and digest, so rows that are repeated in full are encoded once and returned as often
    as they came.
    """
    id_type = docs.schema[id_col].dataType
    # pandas would round large whole numbers next to nulls.
    kind = "string" if isinstance(id_type, IntegralType) else id_type.simpleString()
    schema = f"{id_col} {kind}, {schema}"
    names = [field.split()[0] for field in schema.split(", ")]
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))
    rows = docs.select(F.col(id_col).cast(kind).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    short = F.length("text") <= CHUNK

    def table(ids: Iterable, results: list[tuple]) -> pd.DataFrame:
        out = pd.DataFrame(results, columns=names[1:])
        out.insert(0, names[0], list(ids))
        return out

    def whole(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codec = Codec(ranks.value)
        for b in small_batches(batches, chars=AT_ONCE):
            yield table(b["id"], [finish(codec, codec.encode(codec.split.findall(t))) for t in b["text"]])

    def pre_tokenise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        split = regex.compile(SPLIT_PATTERN)
        for b in small_batches(batches, chars=AT_ONCE):
            yield b.assign(lengths=[np.array([len(p) for p in split.findall(t)], "i2") for t in b["text"]])

    kept: list[Codec] = []

    def stitched(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        if not kept:
            kept.append(Codec(ranks.value))
        pieces = join_chunks(kept[0].split, list(zip(group["start"], map(cut, group["text"], group["lengths"]), strict=True)))
        return table(key[:1], [finish(kept[0], kept[0].encode(pieces))]).assign(copies=group["copies"].iloc[0])

    starts = F.sequence(F.lit(0), F.length("text") - 1, F.lit(CHUNK - OVERLAP))
    chunks = (rows.where(~short).select("id", F.sha2("text", 256).alias("digest"), "text", F.explode(starts).alias("start"))
              .select("id", "digest", "start", F.expr(f"substring(text, start + 1, {CHUNK})").alias("text"))
              .groupBy("id", "digest", "start", "text").agg(F.count("*").alias("copies")))
    # A chunk is shuffled as its text and the lengths of its pre-tokens, about half the size of a list of strings.
    measured = chunks.mapInPandas(pre_tokenise, f"id {kind}, digest string, start int, text string, copies long, lengths array<smallint>")
    long = measured.groupBy("id", "digest").applyInPandas(stitched, f"{schema}, copies long")
    long = long.withColumn("copies", F.explode(F.sequence(F.lit(1), "copies"))).select(*names)
    encoded = rows.where(short).mapInPandas(whole, schema).unionByName(long)
    return encoded.withColumn(id_col, F.col(id_col).cast(id_type))


def encode_documents(docs: DataFrame, ranks_path: str, **columns: str) -> DataFrame:
    """Token ids of every text: id, n_tokens, ids. An empty or null text has no ids."""
    return encode_texts(docs, ranks_path, lambda _, ids: (len(ids), np.array(ids, "i4")), "n_tokens long, ids array<int>", **columns)


def decode_documents(encoded: DataFrame, ranks_path: str, id_col: str = "doc_id") -> DataFrame:
    """The bytes that ``ids`` stand for: id, data. Null ids give empty bytes."""
    kind = encoded.schema[id_col].dataType.simpleString()
    ranks = encoded.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bytes_of = {i: b for b, i in ranks.value.items()}
        for b in batches:
            yield pd.DataFrame({id_col: b["id"], "data": [
                b"" if ids is None else b"".join(bytes_of[i] for i in ids) for ids in b["ids"]]})

    return encoded.select(F.col(id_col).alias("id"), "ids").mapInPandas(decode, f"{id_col} {kind}, data binary")


def _digests(codec: Codec, ids: list[int]) -> tuple[int, str, str]:
    return (len(ids), hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest(),
            hashlib.sha256(codec.decode(ids)).hexdigest())


def encoding_digests(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Per document n_tokens and the SHA-256 of its ids and of the bytes they decode to,
    to compare encodings between runs without storing them."""
    return encode_texts(docs, ranks_path, _digests, "n_tokens long, ids_sha256 string, decoded_sha256 string")


def ranks_file(tokenizer_dir: str | None = None) -> str:
    """The rank file of the multilingual vocabulary, in TOKENIZER_DIR by default."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def document_encodings(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode and decode all documents; digests of both per document."""
    return encoding_digests(spark.read.parquet(f"{tables_dir}/documents.parquet"), ranks_file(tokenizer_dir))
