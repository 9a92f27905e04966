"""Phrase counts and scores against plain counting in Python."""

import re
from collections import Counter, defaultdict

from lakeward.llm import collocations as C

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def plain(rows, least, most):
    counts, words = defaultdict(Counter), Counter()
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            found = re.findall(r"[^\x20\x09]+", piece)
            words[lang or "und"] += len(found)
            for i in range(len(found)):
                for size in range(1, min(4, len(found) - i) + 1):
                    counts[lang or "und"][tuple(found[i:i + size])] += 1
    out = []
    for lang, f in counts.items():
        phrases = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inside = {q[i:j] for q, a in phrases.items() for i in range(len(q)) for j in range(i + 2, len(q) + 1)
                  if j - i < len(q) and 100 * a >= 80 * phrases[q[i:j]]}
        rows = []
        for p in phrases.keys() - inside:
            score, k = min((2_000_000 * f[p] // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
            rows.append((-score, -f[p], " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, rank, p.decode(), -a, left, right, words[lang], -score)
                for rank, (score, a, p, left, right) in enumerate(sorted(rows)[:most], 1)]
    return sorted(out)


ROWS = [("en", "New York is big. new york is far, New York"), ("en", "the big city of new york is the big city"),
        ("en", "tab\tand  spaces\tand  spaces"), (None, "sans langue, sans langue"), ("und", "sans langue"), ("en", None), ("de", ""),
        ("en", "a a a a a a a"), ("en", "low\x01 low low\x01 low"), ("fr", "é è é è\né è"), ("e n\n", "odd name odd name")] * 3


def mined(spark, rows, **options):
    docs = spark.createDataFrame([(*row, "x", 1) for row in rows], "lang string, text string, phrase string, n int")
    return sorted(tuple(row) for row in C.collocations(docs, **options).collect())


def test_phrases_match_plain_counting(spark):
    assert mined(spark, ROWS, least=3, most=5) == plain(ROWS, 3, 5)
    assert mined(spark, ROWS, least=7, most=100) == plain(ROWS, 7, 100)


def test_phrases_over_many_tasks_and_stretches(spark, monkeypatch):
    monkeypatch.setattr(C, "STRETCH_BYTES", 50)
    rows = [("en", " ".join(f"w{(i * j) % 7}" for j in range(200)) + ". end") for i in range(60)]
    old = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        assert mined(spark, rows, least=5, most=500) == plain(rows, 5, 500)
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", old)


def test_no_rows_give_no_phrases(spark):
    assert mined(spark, []) == [] and mined(spark, [("en", None), (None, " .")], least=1) == []


def test_long_texts_are_cut_after_pieces(monkeypatch):
    monkeypatch.setattr(C, "STRETCH_BYTES", 10)
    text = b"one two three. four five six seven eight nine ten. eleven"
    parts = list(C.stretches([text, b"", b"short"]))
    assert b"".join(parts).replace(b"\n", b"") == text + b"short"
    assert all(part.endswith(b".") for part in parts[:2])
