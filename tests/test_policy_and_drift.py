"""Policy replays, access evaluation and drift rules, on small built tables with odd rows."""

from __future__ import annotations

import itertools
import json
import random

import pytest
from pyspark.sql import functions as F
from lakeward.operators import grants as G
from lakeward.operators import policy as P

TAG_SCHEMA = "seq bigint, op string, tag_key string, tag_values array<string>"


def test_define_tags_replays_in_seq_order(spark):
    rows = [(5, "CREATE", "k", ["a", "B"]), (1, "CREATE", "k", ["old"]), (3, "DELETE", "k", None),
            (2, "CREATE", "e", []), (4, "DELETE", "never", None), (6, "CREATE", "k", ["a", "b"])]
    got = {(r.tag_key, r.tag_value) for r in P.define_tags(spark.createDataFrame(rows, TAG_SCHEMA)).collect()}
    assert got == {("k", "a"), ("k", "B"), ("k", "b"), ("e", None)}


ASSIGN_SCHEMA = ("seq bigint, op string, db string, resource_type string, resource_name string, tag_key string, "
                 "tag_values array<string>, column_names array<string>")


def test_assign_tags_remove_needs_the_current_value(spark):
    tags = spark.createDataFrame([("s", "x"), ("s", "y")], "tag_key string, tag_value string")
    rows = [(1, "ADD", "d", "TABLE", "t", "s", ["x"], None),
            (2, "REMOVE", "d", "table", "t", "s", ["y"], None),
            (3, "ADD", "d", "COLUMNS", "t", "s", ["y"], ["c1", "c2"]),
            (4, "REMOVE", "d", "COLUMNS", "t", "s", ["y"], ["c2"]),
            (4, "REMOVE", "d", "COLUMNS", "t", "s", ["y"], ["c2"]),
            (5, "ADD", "d", "DATABASE", "t", "s", ["x"], None),
            (6, "ADD", "d", "TABLE", "t2", "s", ["x", "y"], None),
            (7, "ADD", "d", "TABLE", "t2", "s", ["z"], None)]
    changes = spark.createDataFrame(rows, ASSIGN_SCHEMA)
    got = {tuple(r) for r in P.assign_tags(changes, tags).collect()}
    assert got == {("d", "t", None, "s", "x"), ("d", "t", "c1", "s", "y")}
    rejects = {r.seq: r.reason for r in P.assign_tag_rejects(changes, tags).collect()}
    assert rejects == {5: "resource_type", 6: "value_count", 7: "undefined_tag"}


GRANT_SCHEMA = ("seq bigint, op string, grant_kind string, env string, role_name string, "
                "tag_expr array<struct<key:string,values:array<string>>>, filter_name string, db string, "
                "table_name string, table_prefix string, table_suffix string, location string, "
                "permissions array<string>, permissions_with_grant array<string>")


def _grant(seq, op, perms, with_grant=(), kind="LOCATION", role="r-{env}", env="dev", location="s3a://b-{env}/p/",
           **kw):
    base = dict(seq=seq, op=op, grant_kind=kind, env=env, role_name=role, tag_expr=None, filter_name=None, db=None,
                table_name=None, table_prefix=None, table_suffix=None, location=location,
                permissions=list(perms), permissions_with_grant=list(with_grant))
    base.update(kw)
    return base


def _grants(spark, rows, specs=None, filters=None):
    changes = spark.createDataFrame(rows, GRANT_SCHEMA)
    principals = spark.createDataFrame([(1, "r-dev"), (2, "lit-{env}")], "principal_id bigint, role_name string")
    specs = specs if specs is not None else spark.createDataFrame([("d", "t")], "db string, table_name string")
    filters = filters if filters is not None else spark.createDataFrame(
        [], "db string, table_name string, filter_name string")
    return G.current_grants(changes, principals, filters, specs, "dev")


def test_grant_then_revoke_restores_the_state(spark):
    rows = [_grant(1, "GRANT", ["SELECT"]), _grant(2, "REVOKE", ["SELECT"])]
    assert _grants(spark, rows).count() == 0


def test_revoking_only_the_option_keeps_the_permission(spark):
    rows = [_grant(1, "GRANT", ["SELECT", "ALTER"], ["SELECT", "ALTER"]), _grant(2, "REVOKE", [], ["SELECT"]),
            _grant(3, "REVOKE", ["ALTER"])]
    got = {(r.resource, r.permission, r.grantable) for r in _grants(spark, rows).collect()}
    assert got == {("s3a://b-dev/p", "SELECT", False)}


def test_replay_depends_on_seq_not_row_order(spark):
    rows = [_grant(1, "GRANT", ["A", "B"], ["A"]), _grant(2, "REVOKE", ["A"]), _grant(3, "GRANT", ["A"]),
            _grant(4, "GRANT", ["B"]), _grant(5, "REVOKE", [], ["B"]), _grant(6, "GRANT", ["C"], ["C"])]
    want = {(r.permission, r.grantable) for r in _grants(spark, rows).collect()}
    assert want == {("A", False), ("B", False), ("C", True)}
    for seed in range(3):
        shuffled = rows[:]
        random.Random(seed).shuffle(shuffled)
        assert {(r.permission, r.grantable) for r in _grants(spark, shuffled).collect()} == want


def test_tag_expressions_are_canonical_and_roles_resolve(spark):
    a = [{"key": "zone", "values": ["b", "a", "a"]}, {"key": "sens", "values": ["x"]}]
    b = [{"key": "sens", "values": ["x"]}, {"key": "zone", "values": ["a", "b"]}]
    rows = [_grant(1, "GRANT", ["DESCRIBE"], kind="TAG", tag_expr=a), _grant(2, "REVOKE", ["DESCRIBE"], kind="TAG", tag_expr=b),
            _grant(3, "GRANT", ["ALTER"], kind="TAG", tag_expr=b),
            _grant(4, "GRANT", ["ASSOCIATE"], kind="TAG_MANAGEMENT", role="lit-{env}", tag_expr=a),
            _grant(5, "GRANT", ["ASSOCIATE"], kind="TAG_MANAGEMENT", role="lit-{env}", env="prod", tag_expr=b),
            _grant(6, "GRANT", ["ALTER"], role="nobody-{env}")]
    got = {(r.principal_id, r.grant_kind, r.resource, r.permission) for r in _grants(spark, rows).collect()}
    assert got == {(1, "TAG", "sens=x;zone=a,b", "ALTER"), (2, "TAG_MANAGEMENT", "sens=x;zone=a,b", "ASSOCIATE")}


def test_table_selection_by_prefix_and_suffix_matches_brute_force(spark):
    names = ["student_reg_3wk", "student_reg_eot", "stud", "reg_student", "student_x_old", "x"]
    specs = spark.createDataFrame([("d", n) for n in names] + [("e", "student_reg_3wk")], "db string, table_name string")
    patterns = [("student", None), (None, "_old"), ("student", "3wk"), ("", ""), ("zzz", None), ("stud", "stud")]
    rows = [_grant(i, "GRANT", ["SELECT"], kind="TABLE", db="d", table_prefix=p, table_suffix=s)
            for i, (p, s) in enumerate(patterns)]
    got = {r.resource for r in _grants(spark, rows, specs).collect()}
    want = {f"d.{n}" for n, (p, s) in itertools.product(names, patterns)
            if n.startswith(p or "") and n.endswith(s or "")}
    assert got == want


def _table(name, **kw):
    base = {"db": "d", "table_name": name, "table_type": "EXTERNAL_TABLE", "comment": "Some  table",
            "location": f"s3a://z/{name}",
            "columns": [{"name": "a", "type": "string", "comment": None}, {"name": "b", "type": "varchar(35)", "comment": ""}],
            "partition_keys": [], "bucket_columns": [], "num_buckets": None, "row_format_kind": "delimited",
            "serde": None, "serde_params": {"field.delim": "|"}, "stored_as": "TEXTFILE", "input_format": None,
            "output_format": None, "properties": {"classification": "csv", "transient_lastDdlTime": "1"}}
    base.update(kw)
    return base


def _live(t, **kw):
    live = dict(t)
    live.update({"row_format_kind": None, "stored_as": None, "serde": "org.apache.hadoop.hive.serde2.lazy.LazySimpleSerDe",
                 "serde_params": {"field.delim": "|", "serialization.format": "|"},
                 "input_format": "org.apache.hadoop.mapred.TextInputFormat",
                 "output_format": "org.apache.hadoop.hive.ql.io.HiveIgnoreKeyTextOutputFormat",
                 "properties": {**(t["properties"] or {}), "EXTERNAL": "TRUE", "transient_lastDdlTime": "9"}})
    live.update(kw)
    return live
