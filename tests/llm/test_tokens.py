"""Token counts and byte-level BPE against the tokenizer libraries on whole texts."""

import hashlib
import os

import pytest
import regex
import sentencepiece
import tiktoken

from hatloom.llm import byte_bpe, token_counts

TEXTS = [
    None, "", " ", "a", "  two  spaces ", "line\n\n\nbreaks\r\n\tand tabs\n", "it's we'll they'RE 'd",
    "▁literal ▁▁mark", "</s><s> <unk> <0x0A>", "naïve café 漢字かな 🙂🙂 é", "1234567890 12.5 ½ ٣",
    "\x00\x1c\x1f\x85\xa0​　x", "a" * 45_000, " " * 45_000 + "b", "word " * 12_000, "x\n" * 25_000,
    "it's " * 9_000 + "\n\n end", "the same", "the same",
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "other", -1) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, n_tokens string, start int")


def model(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_counts_equal_the_library(docs):
    library = sentencepiece.SentencePieceProcessor(model_file=model("piece_bpe_32k.model"))
    for row in token_counts.count_tokens(docs, model("piece_bpe_32k.model")).collect():
        text = TEXTS[row.doc_id] or ""
        assert (row.n_bytes, row.n_tokens) == (len(text.encode()), len(library.encode(text))), repr(text[:40])
        assert row.over_limit == (row.n_tokens > 4096)


def test_encoding_equals_the_library_and_round_trips(docs):
    ranks = byte_bpe.read_ranks(byte_bpe.ranks_file())
    library = tiktoken.Encoding("whole", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    encoded = byte_bpe.encode_documents(docs, byte_bpe.ranks_file())
    found = {r.doc_id: r for r in encoded.collect()}
    assert len(found) == len(TEXTS)
    for i, text in enumerate(TEXTS):
        assert found[i].ids == library.encode_ordinary(text or ""), repr((text or "")[:40])
    for row in byte_bpe.decode_documents(encoded, byte_bpe.ranks_file()).collect():
        assert bytes(row.data) == (TEXTS[row.doc_id] or "").encode()
    for row in byte_bpe.encoding_digests(docs, byte_bpe.ranks_file()).collect():
        assert row.decoded_sha256 == hashlib.sha256((TEXTS[row.doc_id] or "").encode()).hexdigest()


def test_long_texts_with_null_and_repeated_ids(spark):
    texts = ["one two " * 4_000, "three four " * 4_000, "short"]
    rows = [(i, t) for i in (None, 7, 2**60 + 1) for t in [*texts, *texts[:1]]]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    encoded = byte_bpe.encode_documents(docs, byte_bpe.ranks_file())
    codec = byte_bpe.Codec(byte_bpe.read_ranks(byte_bpe.ranks_file()))
    found = [(r.doc_id, codec.decode(r.ids).decode()) for r in encoded.collect()]
    assert sorted(found, key=str) == sorted(rows, key=str)


def test_chunks_stitch_to_the_same_pre_tokens():
    split = regex.compile(byte_bpe.SPLIT_PATTERN)
    text = "we'll see  what's\n\n here 12345 " * 40 + "z" * 300 + " \n" * 50
    for size, overlap in ((60, 20), (97, 31), (400, 100)):
        chunks = [(s, split.findall(text[s:s + size])) for s in range(0, len(text), size - overlap)]
        assert byte_bpe.join_chunks(split, chunks) == split.findall(text)


def test_chunks_are_shuffled_as_text_with_lengths(docs):
    text = "naïve café 漢字かな 🙂🙂  it's\n" * 3
    pieces = regex.findall(byte_bpe.SPLIT_PATTERN, text)
    assert byte_bpe.cut(text, [len(p) for p in pieces]) == pieces and byte_bpe.cut("", []) == []
    plan = byte_bpe.encoding_digests(docs, byte_bpe.ranks_file())._jdf.queryExecution().optimizedPlan().toJSON()
    types = {kind for kind in ("string", "short") if f'"elementType":"{kind}"' in plan}
    assert types == {"short"}


def test_empty_table(docs):
    none = docs.where("false")
    assert token_counts.count_tokens(none, model("piece_bpe_32k.model")).count() == 0
    assert byte_bpe.encode_documents(none, byte_bpe.ranks_file()).count() == 0
