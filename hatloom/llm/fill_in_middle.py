"""Fill-in-the-middle training texts: a document is cut at two random places and its middle
moved to the end, so that a model learns to fill gaps.

Cuts are drawn in units: characters (code points), words or lines. A text's UTF-8 bytes are
divided into fixed blocks, and a Fenwick tree holds how many units and code points start in
each. Binary lifting over the tree finds the block of a cut, and only that block is then
searched for the exact byte. Draws come from a hash of the document's id, so a job that runs
again, or a task that is repeated, cuts every document at the same places.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hatloom.llm.words import blocks

BLOCK = 4096  # bytes
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
UNITS = ("character", "word", "line")
_WHITE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])


def unit_starts(data: np.ndarray, unit: str, low: int, high: int) -> np.ndarray:
    """Whether a unit starts at each byte of ``data`` from ``low`` to before ``high``."""
    part = data[low:high]
    if unit == "character":
        return (part & 0xC0) != 0x80
    before = data[max(0, low - 1):high - 1]
    starts = _WHITE[before] & ~_WHITE[part[-len(before):]] if unit == "word" else before == 0x0A
    first = [bool(not _WHITE[part[0]])] if unit == "word" else [True]
    return starts if low else np.concatenate((first, starts))


class BlockCounts:
    """Units and code points of a text by block, as a Fenwick tree: row i sums the blocks
    that end with the i-th, as many as the lowest set bit of i says."""

    def __init__(self, text: bytes, unit: str = "character"):
        self.data, self.unit = np.frombuffer(text, np.uint8), unit
        first = np.arange(0, len(text), BLOCK)
        masks = [unit_starts(self.data, kind, 0, len(text)) for kind in (unit, "character")] if len(text) else []
        sums = np.zeros((len(first) + 1, 2), np.int64)
        for column, mask in enumerate(masks):
            sums[1:, column] = np.add.reduceat(mask, first, dtype=np.int64).cumsum()
        self.units, self.points = sums[-1].tolist()
        i = np.arange(len(sums))
        self.tree = (sums - sums[i - (i & -i)]).tolist()

    def locate(self, count: int) -> tuple[int, int]:
        """The byte where the text's first ``count`` units end, and the code points before it."""
        if count <= 0:
            return 0, 0
        if count >= self.units:
            return len(self.data), self.points
        block = units = points = 0
        step = 1 << (len(self.tree) - 1).bit_length()
        while step:
            if block + step < len(self.tree) and units + self.tree[block + step][0] <= count:
                block += step
                units += self.tree[block][0]
                points += self.tree[block][1]
            step >>= 1
        low = block * BLOCK
        high = min(low + BLOCK, len(self.data))
        place = int(np.flatnonzero(unit_starts(self.data, self.unit, low, high))[count - units])
        return low + place, points + int(unit_starts(self.data, "character", low, low + place).sum())


def draws(id_column: Column, seed: int) -> list[Column]:
    """Four whole numbers below 2**32 from the seed and the id; a null id draws like ''."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(id_column.cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("long") for i in range(4)]


def fill_in_middle(docs: DataFrame, seed: int = 1, unit: str = "character", percent: int = 90, suffix_first: int = 20,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: id, n (units), form, prefix_chars, middle_chars and output.

    ``percent`` of the documents are rearranged, of them ``suffix_first`` percent in form spm
    (suffix, prefix, middle) and the others in form psm (prefix, suffix, middle). The rest
    stay plain, as do empty texts and those that hold a marker already; their prefix_chars and
    middle_chars are null. A null text counts as empty. Repeated rows and null ids stay, other
    columns are ignored, an empty table gives an empty result. Texts of any length are cut whole.
    """
    if unit not in UNITS:
        raise ValueError(f"unit must be one of {UNITS}")
    text = F.coalesce(F.col(text_col), F.lit(""))
    first, second, third, fourth = draws(F.col(id_col), seed)
    marked = text.contains(PREFIX) | text.contains(SUFFIX) | text.contains(MIDDLE)
    form = (F.when((text == "") | marked | (third % 100 >= percent), "plain")
            .when(fourth % 100 < suffix_first, "spm").otherwise("psm"))
    rows = docs.select(F.col(id_col).alias("id"), form.alias("form"), first.alias("a"), second.alias("b"),
                       text.cast("binary").alias("text"))
    p, s, m = (x.encode() for x in (PREFIX, SUFFIX, MIDDLE))

    def rearrange(text: bytes, form: str, a: int, b: int) -> tuple:
        counts = BlockCounts(text, unit)
        if form == "plain":
            return counts.units, None, None, text
        low, high = sorted((a % (counts.units + 1), b % (counts.units + 1)))
        (start, before), (end, until) = counts.locate(low), counts.locate(high)
        parts = (p, text[:start], s, text[end:]) if form == "psm" else (s, text[end:], p, text[:start])
        return counts.units, before, until - before, b"".join((*parts, m, text[start:end]))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for start, end in blocks(texts):
                part = batch.slice(start, end - start)
                given = (part.column(c).to_pylist() for c in ("form", "a", "b"))
                done = list(zip(*map(rearrange, texts[start:end], *given), strict=True))
                kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), part.column("form"), *(pa.array(c, k) for c, k in zip(done, kinds, strict=True))],
                    names=["id", "form", "n", "prefix_chars", "middle_chars", "output"])

    kind = docs.schema[id_col].dataType.simpleString()
    found = rows.mapInArrow(cut, f"id {kind}, form string, n long, prefix_chars long, middle_chars long, output binary")
    return found.select(F.col("id").alias(id_col), "n", "form", "prefix_chars", "middle_chars",
                        F.col("output").cast("string").alias("output"))


def restore(output: Column, form: Column) -> Column:
    """The original text of an output of ``fill_in_middle``."""
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}", -1)
    order = {"psm": (1, 3, 2), "spm": (2, 3, 1)}
    joined = {k: F.concat(*(F.get(parts, F.lit(i)) for i in places)) for k, places in order.items()}
    return F.when(form == "plain", output).when(form == "psm", joined["psm"]).otherwise(joined["spm"])


def document_rearrangements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rearrange all documents; digests of the outputs and of the texts restored from them,
    to compare runs without storing the texts."""
    done = fill_in_middle(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return done.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(restore(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
