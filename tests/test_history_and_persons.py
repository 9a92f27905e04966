"""Spans of permissions, configured grants, set-aside records and persons, on small built rows. All records are made up."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from lakeward.functions.layouts import THIRD_WEEK
from lakeward.operators import grants as G
from lakeward.operators.conform import set_aside
from lakeward.operators.persons import person_index
from tests.test_policy_and_drift import GRANT_SCHEMA, _grant


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_spans_begin_and_end_with_changes_that_matter(spark):
    tag = {"kind": "TAG", "role": "r", "tag_expr": [("zone", ["raw"])]}
    changes = spark.createDataFrame([
        _grant(9, "REVOKE", ["SELECT"], **tag), _grant(1, "GRANT", ["SELECT"], **tag), _grant(2, "GRANT", ["SELECT", "ALTER"], ["SELECT"], **tag),
        _grant(3, "REVOKE", [], ["SELECT"], **tag), _grant(4, "REVOKE", ["DROP"], **tag), _grant(12, "GRANT", ["SELECT"], **tag),
        _grant(13, "GRANT", ["SELECT"], **tag | {"role": "unknown"})], GRANT_SCHEMA).withColumn("changed_at", F.timestamp_seconds(F.col("seq") * -60))
    principals = spark.createDataFrame([(7, "r")], "principal_id bigint, role_name string")
    filters = spark.createDataFrame([], "db string, table_name string, filter_name string")
    got = G.grant_history(changes, principals, filters, filters, "dev")
    assert rows(got.select("permission", "from_seq", "until_seq")) == [("ALTER", 2, None), ("SELECT", 1, 9), ("SELECT", 12, None)]
    assert got.where(F.unix_seconds("granted_at") != F.col("from_seq") * -60).isEmpty()
    assert G.grant_history(changes.limit(0), principals, filters, filters, "dev").collect() == []


def test_every_record_is_clean_or_set_aside(spark):
    raw = {c: None for c in THIRD_WEEK.raw_columns}
    records = [raw | {"identification_number": "1" * 11, "file_year": "x"}, raw | {"file_year": " "}, raw | {"name": "n" * 36}, raw]
    df = spark.createDataFrame([tuple(r.values()) + (i, "2020", "1", "3", "01") for i, r in enumerate(records)], ", ".join(
        [f"{c} string" for c in raw] + ["line_no int"] + [f"{k} string" for k in ("year_registered", "term_registered_code", "record_type", "campus_registered_code")]))
    clean, aside = set_aside(df, THIRD_WEEK)
    assert clean.count() == 2
    assert rows(aside.select("line_no", "bad_columns")) == [(0, ["identification_number", "file_year_registered"]), (2, ["name"])]


def test_persons_are_linked_over_several_numbers(spark):
    records = [("5", "111-22-3333"), ("4", "111223333"), ("4", "1 2 3 4 5 6 7 8 9"), ("30", "123456789"), ("6", "000000000"), ("7", "000-00-0000"),
               ("8", None), ("8", "12345678"), (None, "123456789"), ("", "123456789"), ("9", "12345678x"), ("ä", "987654321"), ("z", "987654321")]
    df = spark.createDataFrame(records * 2, "identification_number string, social_security_number string")
    assert rows(person_index(df)) == sorted([("5", "30", 3), ("4", "30", 3), ("30", "30", 3), ("6", "6", 1), ("7", "7", 1), ("8", "8", 1),
                                             ("9", "9", 1), ("ä", "z", 2), ("z", "z", 2)], key=str)
    assert person_index(df.limit(0)).collect() == []
