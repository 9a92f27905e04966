"""Operators on web pages, and the corpus pipeline. All pages and texts are made up."""

from __future__ import annotations

import os

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from lakeward.llm import url_rules
from lakeward.session import stored

RULES = [("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block")]


def test_url_verdicts(spark):
    rows = [(1, "HTTPS://WWW.Example.ORG/es/5?q", "x"), (2, "http://example.org/en/17#t", "x"), (3, "http://example.org/en/27", "x"),
            (4, "http://notorg/x", "x"), (5, None, "x"), (6, "no host", "x"), (7, "http://b.org", "x"), (7, "http://b.org", "x")]
    rows += [(i, f"http://s{i}.example.org/{'es' if i % 2 else 'en'}/9", "x") for i in range(100, 140)]
    rows += [(500, "http://other.net/es/9", "x"), (501, "http://other.net/en/9", "x")]
    found = url_rules.judge(spark.createDataFrame(rows, "page_id long, url string, verdict string"), RULES).collect()
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in found}
    assert len(found) == len(rows)
    assert got[1] == ("www.example.org", "/es/5", "example.org/es/", "block")
    assert got[2] == ("example.org", "/en/17", "example.org/en/1", "block") and got[3][2:] == ("org/", "allow")
    assert got[4][2] is None and got[5][:3] == ("", "", None) and got[6][:3] == ("", "", None)
    assert got[7] == ("b.org", "", None, "allow")
    assert got[500][3] == "block" and got[501][3] == "allow"  # mined from the judged ones


def test_pipeline_keeps_clean_documents(spark, tmp_path):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR names the folder of tokenizer files")
    text = lambda seed: " ".join(f"w{(seed * 7919 + i * i * 31) % 9973}x" for i in range(200))
    leak = " ".join(f"question{i}" for i in range(20))
    rows = [(i, text(i), "en", "s", 9) for i in range(1, 9)]
    rows += [(10, text(1) + "\n", "en", "s", 9), (1, text(1), "en", "s", 9), (11, text(2) + " end", "en", "s", 9), (12, "123 !", "en", "s", 9),
             (13, None, None, None, None), (14, text(14) + " " + leak, "en", "s", 9), (None, text(15), None, "s", 9)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    left = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, left, str(tmp_path))
        assert sorted(left.columns) == sorted(docs.columns)
    assert {r.lang for r in left.collect()} == {"en"}  # also where it was not given
    ids = [r.doc_id for r in left.collect()]
    # 11 is a near copy of 2: one more word may still move its fingerprint further than the distance allows.
    assert sorted(i or 0 for i in ids if i != 11) == [0, *range(1, 9)]
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == set(ids)


def test_pipeline_drops_rows_not_ids(spark, tmp_path):
    """Rows without a doc_id are filtered like others, and a dropped row takes no other with its doc_id along."""
    text = lambda seed: " ".join(f"w{(seed * 7919 + i * i * 31) % 9973}x" for i in range(200))
    leak = " ".join(f"question{i}" for i in range(20))
    rows = [(None, text(1), "en"), (None, text(1), "en"), (5, text(1) + "\n", "en"), (None, text(2), "en"), (None, text(2).upper(), "en"),
            (None, None, "en"), (None, text(3) + " " + leak, "en"), (7, None, "en"), (7, text(4), "en"), (7, text(5) + " " + leak, "en"),
            (7, text(2) + " ", "en"), (8, text(4), "en"), (8, text(6), "en"), (None, text(7), "en")]
    spark.createDataFrame(rows, "doc_id long, text string, lang string").repartition(3).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    left = spark.read.parquet(str(tmp_path / "documents.parquet"))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        left = stored(stage(spark, left, str(tmp_path)), f"test-{name}")
    got = sorted((r.doc_id or 0, r.text.strip().lower()) for r in left.collect())
    assert got == sorted([(5, text(1)), (7, text(2)), (7, text(4)), (8, text(6)), (0, text(7))])


def test_stages_send_long_texts_to_python_in_small_batches(spark):
    batches = []

    def stage(spark, docs, tables_dir):
        def sizes(found):
            for batch in found:
                yield pa.RecordBatch.from_arrays([pa.array([batch.num_rows])], names=["n"])
        batches.extend(r.n for r in docs.mapInArrow(sizes, "n long").collect())
        return docs

    docs = spark.range(0, 40, numPartitions=1).select(F.expr("repeat('word ', 100000)").alias("text"))  # 20 MB
    corpus_pipeline.in_small_batches(stage)(spark, docs, "")
    assert sum(batches) == 40
    assert max(batches) < 20
