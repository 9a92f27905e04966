"""Bucketed, projected and text storage, and raw text tables published by name."""

from __future__ import annotations

import pytest
from pyspark.sql import types as T
from lakeward.session import run_dir
from lakeward.sources.typed import compared_rows, projected_glob, read_projected


def test_projected_reads_list_only_the_domains(spark):
    root = run_dir(spark, "projected")
    for year, campus in (("2020", "01"), ("2021", "0,2"), ("2023", "01"), ("2021", "03")):
        spark.createDataFrame([(f"{year}-{campus}",)], "v string").write.parquet(f"{root}/{year}/x/{campus}")
    domains = {"campus": ["01", "0,2"], "year": {"type": "integer", "range": (2020, 2022)}}
    schema = T.StructType([T.StructField("v", T.StringType())])
    got = read_projected(spark, root, "{year}/x/{campus}", domains, schema)
    assert sorted(tuple(r) for r in got.collect()) == [("2020-01", "01", "2020"), ("2021-0,2", "0,2", "2021")]
    none = read_projected(spark, root, "{year}/y/{campus}", domains, schema)
    assert none.collect() == [] and none.columns == ["v", "campus", "year"]
    assert projected_glob("/r/", "/{a}/b/", {"a": ["1", "{2}"]}) == "/r/{1,\\{2\\}}/b"


# Made-up records with everything that a raw file may hold.
LINES = ["1|a b|x;y;;\\N|k:1;k:2;z;\\N:3;t:a:b|12|note\rwith return", "2||||n/a|", "", "3|\\N|\\N|\\N|\\N", "4|\"q\"|one|a:\\N|7|end|extra|more", "5|cut\r"]


def test_copies_are_compared_in_one_shuffle_of_their_rows(spark, monkeypatch):
    rows = spark.createDataFrame([(1, None), (1, None), (2, "b")], "id int, name string")
    once, other = rows.distinct(), rows.replace("b", "c")
    plans, frame = [], type(rows)
    first = frame.first
    monkeypatch.setattr(frame, "first", lambda df: plans.append(df._jdf.queryExecution().executedPlan().toString()) or first(df))
    assert compared_rows(rows, [rows, once, other, rows.limit(0)]) == [(3, 3, True), (3, 2, False), (3, 3, False), (3, 0, False)]
    assert compared_rows(rows.limit(0), [rows.limit(0)]) == [(0, 0, True)]
    assert plans[0].count("Exchange hashpartitioning(c0") == 1
