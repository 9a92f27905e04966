"""Secrets found through the trigram index against plain matching. All credentials are made up for the test."""

from lakeward.llm import secrets as S

TEXTS = [
    "password = hunter2hunter2", "PassWord: 'abcdef' and token=abc then api_key:\"0123456789\"", "secret=token: abcdefgh", "",
    None, "AKIA" + "A" * 16 + " AKIAshort AKIA" + "B" * 15, "é" * 5 + "0123456789abcdef0123456789abcdef", "f" * 23 + " " + "a" * 24,
    "pass", "word=abcdef", "ſecret=abcdefgh toKen=abcdefgh", "-----BEGIN RSA PRIVATE KEY-----", "https://me:open-sesame@example.org/",
    "ghp_" + "x1" * 20, "x " * 70_000 + "token = " + "k" * 300, "password" * 3 + "=" * 9, "tokenpasswordsecretapikey",
]


def plain(text):
    found = []
    for nth, rule in enumerate(S.RULES):
        for match in rule.compiled().finditer(text or ""):
            if len(match.group(rule.group)) >= rule.least:
                found.append((match.start(), nth, match.end()))
    return [(S.RULES[nth].kind, start, end) for start, nth, end in sorted(found)]


def test_index_loses_no_match(spark):
    rows = [(i, text, "x") for i, text in enumerate(TEXTS * 2)] + [(3, "token=again99", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans string").coalesce(1)
    got = [(r["doc_id"], [tuple(s) for s in r["spans"]]) for r in S.find_secrets(docs).collect()]
    assert sorted(got) == sorted((i, plain(text)) for i, text, _ in rows)
    assert dict(got)[0] and dict(got)[5] == [("access", 0, 20)] and not dict(got)[10]


def test_no_documents(spark):
    assert S.find_secrets(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def query(pattern):
    return S.trigram_query(list(S.syntax.parse(pattern)))


def test_queries_hold_what_every_match_needs():
    assert query("abcd[0-9]+xyz") == [[frozenset({b"abc", b"bcd"})], [frozenset({b"xyz"})]]
    assert {frozenset(x) for x in query("(foo|bars?)=")[0]} == {
        frozenset({b"foo", b"oo="}), frozenset({b"bar", b"ar="}), frozenset({b"bar", b"ars", b"rs="})}
    assert query("[0-9a-f]{24,}") == [] and query("a?b?c?") == [] and query("(?:abc)*") == []


def test_candidates_hold_all_trigrams_of_an_alternative():
    import numpy as np
    import pyarrow as pa
    wanted = np.array([int.from_bytes(t, "big") for t in (b"abc", b"bcd", b"xyz")])
    texts = pa.array(["ab", "cd", "ABCD", "abc", "xyz abcd", None, "xy", "z"])
    index = S.postings(texts, wanted)
    assert S.candidates(query("abcd"), index, 8).tolist() == [2, 4]
    assert S.candidates(query("abcd|xyz"), index, 8).tolist() == [2, 4]
    assert S.candidates(query("abcd.*xyz"), index, 8).tolist() == [4]
    assert S.candidates([], index, 8).tolist() == list(range(8))
