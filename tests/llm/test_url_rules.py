"""Rules for web addresses against a plain loop over all rules. Addresses are made up."""

import random

import pytest

from hatloom.llm import url_rules

RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("WWW.example.com", "/en/", "allow"), ("net", "/es/", "block"),
         ("example.com", "/en/x/é", "block"), ("b.org", "", "block"), ("a.b.org", "", "allow"), ("a.b.org", "", "block"),
         ("b.org", "/1", "allow"), ("c.b.org", "/", "allow"), (None, "/", "block"), ("", "", "block"), ("org", None, "block"), ("org", "", "maybe")]
ODD = [None, "", "no scheme", "http://", "http:///en/", "HTTP://WWW.Example.COM/en/", "a://b://c.com/en", "http://example.com",
       "http://example.com?x=/en/", "http://example.com/en/x/é1", "http://notexample.com/en/", "http://com./", "http://com/",
       "http://x.net/es/a b\nc#f?", "http://x.net:80/es/", "http://.b.org/", "http://" + "a." * 3_000 + "b.org/" + "1" * 9_000]


def expected(url):
    host = path = ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        end = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
        host = "".join(c.lower() if "A" <= c <= "Z" else c for c in rest[:end])
        path = rest[end:].split("?")[0].split("#")[0]
    fits = [(len(h) + len(p), len(h), v == "block", h.lower() + p, v) for h, p, v in RULES if h and p is not None and v in ("allow", "block")
            and f".{host}".endswith(f".{h.lower()}") and path.startswith(p)]
    return host, path, *(max(fits)[3:] if fits else (None, "allow"))


@pytest.fixture(scope="module")
def given(spark):
    rng = random.Random(3)
    hosts, paths = ["a", "b", "c", "www", "example", "com", "net", "org"], ["/", "en/", "es/", "x/", "1", "é"]
    urls = [f"https://{'.'.join(rng.choices(hosts, k=rng.randint(1, 4)))}{''.join(['/', *rng.choices(paths, k=rng.randint(0, 3))])}" for _ in range(400)]
    rows = [(2**60 + i if i % 7 else None, url, "clash", 1) for i, url in enumerate(ODD + ODD + urls)]
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    return spark.createDataFrame(rows, "page_id long, url string, host string, id int").repartition(3), rules


@pytest.mark.parametrize("index_bytes", [url_rules.INDEX_BYTES, 0])
def test_verdicts_equal_a_loop_over_all_rules(given, index_bytes):
    pages, rules = given
    found = url_rules.judge(pages, rules, index_bytes=index_bytes)
    want = [(r.page_id, *expected(r.url)) for r in pages.collect()]
    assert sorted(map(tuple, found.collect()), key=str) == sorted(want, key=str)
    assert len({w[3] for w in want}) > 7


def test_no_pages_and_no_rules(given):
    pages, rules = given
    assert url_rules.judge(pages.where("false"), rules).count() == 0
    assert {(r.rule, r.verdict) for r in url_rules.judge(pages, rules.where("false"), "block").collect()} == {(None, "block")}


def test_colliding_digests_are_told_apart(monkeypatch):
    monkeypatch.setattr(url_rules.xxhash, "xxh64_intdigest", lambda s: len(s) % 3)
    strings = [f"{i}.com" for i in range(0, 300, 3)]
    index = url_rules.DigestArray(url_rules.np.frombuffer(url_rules.DigestArray.pack(strings, range(100)), "uint8"))
    found = index.find([f"{i}.com" for i in range(300)])
    assert [i for i in range(300) if found[i] >= 0] == list(range(0, 300, 3))
    assert all(index.extra[found[i]] == i // 3 for i in range(0, 300, 3))
