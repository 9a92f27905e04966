"""Rows that ``explode`` multiplied must not be broadcast: the planner takes them for few, and they pass through the driver."""

from __future__ import annotations

import re
from itertools import takewhile

import pytest
from pyspark.sql import functions as F
from lakeward.operators.grants import targeted_changes
from lakeward.operators.policy import define_cell_filters
from lakeward.plans import governance
from lakeward.streaming.policy import current_permissions, grant_change_schema, policy_change_stream

TAG_TERMS = "array<struct<key:string,values:array<string>>>"
TABLES = {  # made-up rows
    "table_specs": ("db string, table_name string, table_type string, location string, columns array<struct<name:string,type:string,comment:string>>",
                    [("d", "t_1", "EXTERNAL_TABLE", "s3a://b/t", [("a", "string", None), ("b", "int", None)])]),
    "principals": ("principal_id long, role_name string", [(1, "r-dev")]),
    "tag_changes": ("seq long, op string, tag_key string, tag_values array<string>", [(1, "CREATE", "sensitivity", ["restricted"])]),
    "assignment_changes": ("seq long, op string, db string, resource_type string, resource_name string, tag_key string, tag_values array<string>, "
                           "column_names array<string>", [(1, "ADD", "d", "COLUMNS", "t_1", "sensitivity", ["restricted"], ["a"])]),
    "filter_changes": ("seq long, op string, db string, table_name string, filter_name string, filter_expression string, "
                       "excluded_columns array<string>", [(1, "CREATE", "d", "t_1", "f", "true", ["b"])]),
    "grant_changes": (f"seq long, op string, grant_kind string, env string, role_name string, tag_expr {TAG_TERMS}, filter_name string, db string, "
                      "table_name string, table_prefix string, table_suffix string, location string, permissions array<string>, "
                      "permissions_with_grant array<string>",
                      [(1, "GRANT", "TABLE", "dev", "r-{env}", None, None, "d", None, "t_", "", None, ["SELECT"], []),
                       (2, "GRANT", "FILTER", "dev", "r-{env}", None, "f", "d", "t_1", None, None, None, ["SELECT"], []),
                       (3, "GRANT", "TABLE", "dev", "nobody", None, None, "d", None, "t_", "", None, ["SELECT"], [])]),
}


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    for name, (schema, rows) in TABLES.items():
        df = spark.createDataFrame(rows, schema)
        if name == "grant_changes":
            df = df.withColumn("changed_at", F.timestamp_seconds("seq"))
        df.write.parquet(f"{folder}/{name}.parquet")
    return folder


def broadcast_multiplied(plan: str) -> list[str]:
    """Steps of a physical plan that make rows of each table's names or columns, below a broadcast."""
    found, above = [], None
    for line in plan.splitlines():
        depth = re.search("[A-Za-z*]|$", line).start()
        if above is not None and depth <= above:
            above = None
        if above is None and "BroadcastExchange" in line:
            above = depth
        if above is not None and re.search(r"Generate .*(\bcolumns#|sequence\()", line):
            found.append(line.strip())
    return found


def broadcast_scans(plan: str, table: str) -> list[str]:
    """Broadcasts of a physical plan that take rows of ``table`` without a join before."""
    lines, found = plan.splitlines(), []
    depth = lambda line: re.search("[A-Za-z*]|$", line).start()
    for i, line in enumerate(lines):
        if "BroadcastExchange" in line:
            below = list(takewhile(lambda x: depth(x) > depth(line), lines[i + 1:]))
            if re.search(rf"/{table}(\.parquet|-[0-9a-f]{{12}})", "".join(below)) and not any("Join" in x for x in below):
                found.append(line.strip())
    return found


@pytest.mark.parametrize("job", ["grant_by_table", "tag_coverage"])
def test_table_names_are_not_broadcast(spark, tables, job):
    shown = "spark.sql.maxMetadataStringLength"
    before = spark.conf.get(shown)
    spark.conf.set(shown, 1000)  # whole paths
    try:
        found = getattr(governance, f"{job}_job")(spark, tables)
        plan = found._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(shown, before)
    assert "/table_specs.parquet" in plan
    assert broadcast_scans(plan, "table_specs") == []


@pytest.mark.parametrize("job", [
    "current_grants",
    "effective_tags",
    "export_permissions",
    "grant_by_table",
    "grant_history",
    "grant_rejects",
    "tag_coverage",
    "untagged_columns",
    "permissions_by_type",
])
def test_multiplied_rows_are_not_broadcast(spark, tables, monkeypatch, job):
    plans = []
    plan_of = lambda df: df._jdf.queryExecution().executedPlan().toString()
    frame = type(spark.range(0))
    write = frame.write.fget
    monkeypatch.setattr(frame, "write", property(lambda df: plans.append(plan_of(df)) or write(df)))
    found = getattr(governance, f"{job}_job")(spark, tables)
    plans.append(plan_of(found))
    assert found.count() > 0
    assert any(re.search(r"Generate .*(\bcolumns#|sequence\()", p) for p in plans)
    assert [x for p in plans for x in broadcast_multiplied(p)] == []


def test_streamed_changes_are_not_joined_with_broadcast_names(spark, tables):
    read = lambda name: spark.read.parquet(f"{tables}/{name}.parquet")
    changes = spark.readStream.schema(grant_change_schema()).parquet(f"{tables}/grant_changes.parquet")
    found = targeted_changes(changes, read("principals"), define_cell_filters(read("filter_changes")), read("table_specs"), "dev")
    assert "strategy=merge" in found._jdf.queryExecution().analyzed().toString()


def test_exposure_does_not_broadcast_columns_or_readers(spark, tables):
    found = governance.sensitive_exposure_job(spark, tables)
    assert found.count() == 1
    assert found._jdf.queryExecution().analyzed().toString().count("strategy=merge") == 2


@pytest.mark.parametrize("job", ["export_permissions", "grant_history", "grant_rejects", "permissions_by_type"])
def test_principals_and_filters_are_not_broadcast(spark, tables, monkeypatch, job):
    shown = "spark.sql.maxMetadataStringLength"
    before, plans = spark.conf.get(shown), []
    plan_of = lambda df: df._jdf.queryExecution().executedPlan().toString()
    frame = type(spark.range(0))
    write = frame.write.fget
    monkeypatch.setattr(frame, "write", property(lambda df: plans.append(plan_of(df)) or write(df)))
    spark.conf.set(shown, 1000)  # whole paths
    try:
        plans.append(plan_of(getattr(governance, f"{job}_job")(spark, tables)))
    finally:
        spark.conf.set(shown, before)
    for table in ("principals", "filter_changes"):
        assert any(f"/{table}.parquet" in p for p in plans)
        assert [x for p in plans for x in broadcast_scans(p, table)] == []


def test_changed_permissions_of_a_stream_are_not_broadcast(spark, tables, tmp_path, monkeypatch):
    read = lambda name: spark.read.parquet(f"{tables}/{name}.parquet")
    plans, frame = [], type(spark.range(0))
    for seq in (1, 2):  # the second run joins its changes with the state that the first one left
        read("grant_changes").where(F.col("seq") == seq).write.mode("append").parquet(f"{tmp_path}/in")
        write = frame.write.fget
        if seq == 2:
            monkeypatch.setattr(frame, "write", property(
                lambda df: plans.append(df._jdf.queryExecution().executedPlan().toString()) or write(df)))
        policy_change_stream(spark, f"{tmp_path}/in", f"{tmp_path}/state", f"{tmp_path}/checkpoint", read("principals"),
                             define_cell_filters(read("filter_changes")), read("table_specs"), "dev")
    assert any("LeftAnti" in p for p in plans)
    assert not any("BroadcastExchange" in p for p in plans)
    assert current_permissions(spark, f"{tmp_path}/state").count() == 2


def test_access_is_not_looked_up_in_broadcast_tables(spark, tables, monkeypatch):
    shown = "spark.sql.maxMetadataStringLength"
    before, plans = spark.conf.get(shown), []
    frame = type(spark.range(0))
    write = frame.write.fget
    monkeypatch.setattr(frame, "write", property(
        lambda df: plans.append(df._jdf.queryExecution().executedPlan().toString()) or write(df)))
    spark.conf.set(shown, 1000)  # whole paths
    try:
        assert governance.access_matrix_job(spark, tables).count() == 1
    finally:
        spark.conf.set(shown, before)
    assert any("/tag-sets-" in p for p in plans)
    assert [x for p in plans for table in ("table_specs", "tag-sets") for x in broadcast_scans(p, table)] == []
