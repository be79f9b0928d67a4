"""Ids come back as they were, also large ones beside rows without an id."""

import os

import numpy as np
import pytest

from hatloom.llm import line_quality, near_duplicates, page_text, token_counts
from hatloom.llm.line_quality import train

LARGE = 1152921504606846977  # a floating-point number can't hold it


def counted(docs):
    return token_counts.count_tokens(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def scored(docs):
    rows = [(i, f"word {i}\nline", i % 2) for i in range(40)]
    known = docs.sparkSession.createDataFrame(rows, "doc_id long, text string, quality int")
    return line_quality.score_documents(docs, train(known.drop("quality"), known.drop("text"), "quality"))


def extracted(docs):
    return page_text.extract_text(docs, id_cols=("doc_id",), html_col="text")


@pytest.mark.parametrize("job", [counted, scored, extracted, near_duplicates.near_duplicate_groups])
def test_large_ids_beside_nulls(spark, job):
    docs = spark.createDataFrame([(LARGE, "one two"), (None, "three"), (LARGE + 1, None)], "doc_id long, text string").coalesce(1)
    found = [r.doc_id for r in job(docs).collect()]
    assert sorted(found, key=lambda i: i or 0) == [None, LARGE, LARGE + 1]
    assert int(np.float64(LARGE)) != LARGE
