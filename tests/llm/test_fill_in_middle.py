"""Fill-in-the-middle texts against plain slicing of whole strings. Texts are made up."""

import hashlib
import re

import pytest
from pyspark.sql import functions as F

from hatloom.llm import fill_in_middle as fim

TEXTS = [None, "", "a", "ab", "漢字かな 🙂🙂 naïve é\x00\r\n", "has <S> inside", "x<", "<P", "ends with <M", "same", "same",
         "🙂 word\n" * 4_000, "é" * 9_000, " " * 5_000 + "late", "line\n" * 3_000, "\n\n  \n"]


def expected(doc_id, text):
    """The same document cut by slicing the string."""
    text = text or ""
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    a, b, c, d = (int(digest[i:i + 8], 16) for i in range(0, 32, 8))
    if not text or re.search("<[PSM]>", text) or c % 100 >= 90:
        return len(text), "plain", None, None, text
    low, high = sorted((a % (len(text) + 1), b % (len(text) + 1)))
    prefix, middle, suffix = text[:low], text[low:high], text[high:]
    if d % 100 < 20:
        return len(text), "spm", low, high - low, f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(text), "psm", low, high - low, f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i * len(TEXTS) + j + 2**60, t, "clash", 5) for i in range(6) for j, t in enumerate(TEXTS)]
    rows += [(None, "no id", "x", 1), rows[4], rows[4]]
    return spark.createDataFrame(rows, "doc_id long, text string, form string, n long").repartition(3)


def test_outputs_equal_sliced_strings(docs):
    given = docs.select("doc_id", "text").collect()
    found = fim.fill_in_middle(docs).collect()
    assert sorted(map(tuple, found), key=str) == sorted(((r.doc_id, *expected(*r)) for r in given), key=str)
    assert {r.form for r in found} == {"plain", "psm", "spm"}


@pytest.mark.parametrize("unit", fim.UNITS)
def test_texts_are_restored(docs, unit):
    done = fim.fill_in_middle(docs, unit=unit, percent=100, suffix_first=50)
    restored = done.select("doc_id", fim.restore(F.col("output"), F.col("form")).alias("text"))
    given = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    assert restored.exceptAll(given).count() == given.exceptAll(restored).count() == 0


@pytest.mark.parametrize("unit, pattern", [("word", r"[^ \t-\r]+"), ("line", r"[^\n]*\n|[^\n]+$")])
def test_cuts_fall_where_units_start(unit, pattern):
    for text in filter(None, TEXTS):
        starts = [m.start() for m in re.finditer(pattern, text)]
        counts = fim.BlockCounts(text.encode(), unit)
        for i in {1, 2, 7, 2_000, len(starts) - 1} & set(range(1, len(starts))):
            assert counts.locate(i) == (len(text[:starts[i]].encode()), starts[i]), (text[:20], i)
        assert counts.units == len(starts)
        assert counts.locate(len(starts)) == ((len(text.encode()), len(text)) if starts else (0, 0))


def test_an_empty_table_and_an_unknown_unit(docs):
    assert fim.fill_in_middle(docs.where("false")).count() == 0
    with pytest.raises(ValueError):
        fim.fill_in_middle(docs, unit="page")
