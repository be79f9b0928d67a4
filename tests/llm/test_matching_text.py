"""Phrase index, near duplicates and repeated passages against brute force on small texts.

All texts are made up for the tests.
"""

import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from hatloom.llm import near_duplicates, phrase_index, repeated_passages


def prose(seed, n, size=400):
    rng = random.Random(seed)
    return [f"w{int(rng.random() ** 2 * size)}" for _ in range(n)]


def near_copy(words, seed, changes):
    rng, out = random.Random(seed), list(words)
    for _ in range(changes):
        out[rng.randrange(len(out))] = f"new{rng.random()}"
    return out


@pytest.fixture(scope="module")
def texts():
    base, shared = prose(1, 300), prose(2, 60)
    alike = [near_copy(prose(8, 300), 100 + s, 6) for s in range(25)]  # but below every threshold used here
    rows = [base, base, *[near_copy(base, s, s % 7) for s in range(40)], *alike, ["a", "b"], ["A", "b"], ["one"], [], [],
            [*prose(3, 80), *shared, *prose(4, 70)], [*prose(5, 30), *shared], shared[:50], shared[5:54], shared + shared,
            prose(6, 3000), near_copy(prose(6, 3000), 9, 30)]
    return [None, " \n\t ", *[" ".join(r) for r in rows], "é É x " * 30]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i * 3, t, None, -1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, id string, n long").repartition(5)


def split(text):
    return re.findall(r"[^ \t-\r]+", text or "")


@pytest.mark.parametrize("length,percent", [(3, 90), (5, 80)])
def test_near_duplicate_groups(docs, texts, length, percent):
    sets = []
    for t in texts:
        w = split((t or "").translate({c: c + 32 for c in range(65, 91)}))
        sets.append({tuple(w[i:i + length]) for i in range(len(w) - length + 1)} if len(w) >= length else {tuple(w)} - {()})
    group = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates.near_duplicate_groups(docs, length, percent).collect()}
    assert found == {i * 3: (len(sets[i]), group[i] * 3) for i in range(len(texts))}


@pytest.mark.parametrize("hot", [500, 3])
def test_repeated_passages(docs, texts, monkeypatch, hot):
    monkeypatch.setattr(repeated_passages, "HOT", hot)
    seen, expected = {}, {}
    for i, t in enumerate(texts):
        w, gone = split(t), set()
        for k in range(len(w) - 49):
            if seen.setdefault(tuple(w[k:k + 50]), i) < i:
                gone |= set(range(k, k + 50))
        expected[i * 3] = (len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone))
    found = repeated_passages.remove_repeats(docs).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in found} == expected


def test_benchmark_phrases(spark, docs, texts):
    items = [(1, texts[3].upper()), (20, " ".join(split(texts[-8])[70:100])), (3, "a b"), (4, "one"), (5, None), (6, "..."), (7, "not there at all")]
    sought = {}
    for i, t in items:
        w = re.findall("[0-9a-z\u0080-\U0010ffff]+", (t or "").translate({c: c + 32 for c in range(65, 91)}))
        for k in range(max(1, len(w) - 9) if w else 0):
            sought.setdefault(tuple(w[k:k + 10]), set()).add(str(i))
    expected = {}
    for d, t in enumerate(texts):
        w = re.findall("[0-9a-z\u0080-\U0010ffff]+", (t or "").translate({c: c + 32 for c in range(65, 91)}))
        hit, of = set(), set()
        for n in {len(p) for p in sought}:
            for k in range(len(w) - n + 1):
                if found := sought.get(tuple(w[k:k + n])):
                    hit |= set(range(k, k + n))
                    of |= found
        expected[d * 3] = (len(w), len(hit), sorted(of))
    marked = phrase_index.mark_overlap(docs, spark.createDataFrame(items, "item_id long, text string"))
    assert {r.doc_id: (r.overlap.n_words, r.overlap.n_hit, r.overlap["items"]) for r in marked.collect()} == expected
    assert marked.columns == [*docs.columns, "overlap"]


def test_benchmark_with_null_and_repeated_ids(spark):
    short, other, third = " ".join(f"s{i}" for i in range(14)), " ".join(f"o{i}" for i in range(12)), " ".join(f"t{i}" for i in range(11))
    items = [(1, short), (1, short), (1, other), (2, other.upper()), (None, third), (None, third), (None, short)]
    rows = [(1, f"x {short} y"), (2, " ".join(short.split()[:10])), (3, f"{other} {third}"), (4, " ".join(short.split()[:9])), (None, third)]
    marked = phrase_index.mark_overlap(spark.createDataFrame(rows, "doc_id long, text string"),
                                       spark.createDataFrame(items, "item_id long, text string"))
    found = {r.doc_id: (r.overlap.n_hit, r.overlap["items"]) for r in marked.collect()}
    assert found == {1: (14, ["1", None]), 2: (10, ["1", None]), 3: (23, ["1", "2", None]), 4: (0, []), None: (11, [None])}


def test_proximity_matches(spark):
    item = [f"i{k}" for k in range(10)]
    rows = [(1, " ".join([*item[:5], "x", "x", *item[5:]])), (2, " ".join(item[1:9] * 2)), (3, " ".join(["i0", *["x"] * 30, "i9"]))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    items = spark.createDataFrame([(5, " ".join(item)), (None, " ".join(item))], "item_id long, text string")
    assert {tuple(r) for r in phrase_index.proximity_matches(docs, items).collect()} == {(1, "5"), (1, None)}
    assert phrase_index.proximity_matches(docs, items, slop=0).count() == 0


def test_empty_tables(spark, docs):
    none = docs.where("false")
    items = spark.createDataFrame([], "item_id long, text string")
    assert near_duplicates.near_duplicate_groups(none).count() == 0
    assert repeated_passages.remove_repeats(none).count() == 0
    assert phrase_index.mark_overlap(docs, items).where("overlap.n_hit > 0").count() == 0


def test_one_of_each_group_stays(spark):
    text, other = " ".join(prose(1, 100)), " ".join(prose(2, 100))
    rows = [(5, text), (3, text), (3, text), (9, text + " end"), (7, other), (7, other), (None, text), (None, text), (None, other), (8, None), (8, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("n", F.lit(1))
    kept = near_duplicates.keep_one_of_each(docs).collect()
    assert sorted((r.doc_id or 0, r.text or "") for r in kept) == sorted([(3, text), (7, other), (8, ""), (0, text), (0, other)])


def test_only_pairs_that_share_enough_are_verified(spark, monkeypatch):
    phrase, verified = " ".join(f"p{k}" for k in range(30)), []
    rows = [(i, f"{phrase} " + " ".join(f"d{i}x{k}" for k in range(600))) for i in range(20)]
    verify = near_duplicates._verified
    monkeypatch.setattr(near_duplicates, "FREQUENT", 0)  # so that the phrase counts as rare
    monkeypatch.setattr(near_duplicates, "_verified", lambda docs, pairs, *a: verified.append(pairs.count()) or verify(docs, pairs, *a))
    found = near_duplicates.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.component_id) for r in found} == {(i, i) for i in range(20)}
    assert verified == [0, 0]


def test_copies_with_too_many_changes_do_not_meet_the_whole_group(spark, monkeypatch):
    base, rows = [f"b{k}" for k in range(400)], []
    meetings = near_duplicates._meetings
    monkeypatch.setattr(near_duplicates, "_meetings", lambda *a: rows.append(meetings(*a).count()) or meetings(*a))

    def changed(i, changes):  # each change, far from the others, replaces five shingles
        places = random.Random(i).sample(range(5, 395, 10), changes)
        return " ".join(f"new{i}x{k}" if k in places else w for k, w in enumerate(base))

    # 8 changes leave 356 of 396 shingles, enough for 80 % with the base text; 10 don't.
    texts = [" ".join(base) if i == 50 else changed(i, 8 if i < 80 else 10) for i in range(120)]
    found = near_duplicates.near_duplicate_groups(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in found} == {i: 0 if i < 80 else i for i in range(120)}
    assert rows[0] < 120


def test_near_duplicates_take_few_texts_at_a_time(spark, monkeypatch):
    def strict(batches):
        for batch in batches:
            assert len(batch) <= 1000
            if len(batch):
                yield batch

    monkeypatch.setattr(near_duplicates, "small_batches", strict)
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    docs = spark.range(1200).selectExpr("id AS doc_id", "concat('text ', id % 7, ' of few words') AS text").coalesce(1)
    found = near_duplicates.near_duplicate_groups(docs)
    assert found.where("component_id = doc_id % 7").count() == 1200
    assert spark.conf.get(name) == before


def test_repeated_values():
    for values in ([], [7], [3, 1, 3, 2, 1, 3], [5, 5]):
        found, n = near_duplicates.repeated_values(np.array(values, "u8"))
        assert dict(zip(found.tolist(), n.tolist(), strict=True)) == {v: k for v, k in Counter(values).items() if k > 1}
        assert sorted(found) == found.tolist()
