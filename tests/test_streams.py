"""Streaming jobs: restarts add nothing, out-of-order changes give the batch result."""

from __future__ import annotations

import datetime as dt

from lakeward.functions.layouts import THIRD_WEEK
from lakeward.operators import grants as G
from lakeward.operators import landing as L
from lakeward.session import run_dir
from lakeward.sources.typed import read_typed
from lakeward.streaming import landing as SL
from lakeward.streaming import policy as SP
from tests.test_policy_and_drift import GRANT_SCHEMA, _grant


def _lines(spark, deliveries):
    rows = []
    for name, did, day, texts in deliveries:
        for i, t in enumerate(texts, 1):
            rows.append((name, did, i, t, dt.datetime(2023, 1, day)))
    return spark.createDataFrame(rows, SL.LANDED_SCHEMA)


def _record(student: str, units: str) -> str:
    fields = [""] * len(THIRD_WEEK.raw_columns)
    fields[0], fields[2] = "3", student
    fields[25] = units
    return "|".join(fields)


def test_route_stream_restarts_without_duplicates(spark):
    base = run_dir(spark, "test_route_stream")
    first = _lines(spark, [("3wk_2023_1_3_01_1.txt", 1, 1, ["a|1", "b|2"]), ("3WK_2023_1_3_01_1.txt", 2, 1, ["z"])])
    second = _lines(spark, [("3wk_2023_1_3_01_1.txt", 3, 5, ["a|1"]), ("eot_2023_1_E_02_7.txt", 4, 6, ["e", "e2"])])
    args = (f"{base}/landing/*", f"{base}/routed", f"{base}/rejects", f"{base}/ckpt")
    first.write.parquet(f"{base}/landing/a=0")
    SL.route_landing_stream(spark, *args)
    SL.route_landing_stream(spark, *args)
    second.write.parquet(f"{base}/landing/a=1")
    SL.route_landing_stream(spark, *args)
    SL.route_landing_stream(spark, *args)
    streamed = {tuple(r) for r in SL.current_routed(spark, f"{base}/routed").collect()}
    batch = {tuple(r) for r in L.route_landing(first.unionByName(second)).collect()}
    assert streamed == batch and len(streamed) == 3
    assert spark.read.parquet(f"{base}/rejects").count() == 1


def test_convert_stream_keeps_the_zone_current(spark):
    base = run_dir(spark, "test_convert_stream")
    first = _lines(spark, [("3wk_2023_1_3_01_1.txt", 1, 1, [_record("0000000001", "1.0"), _record("0000000002", "2.0")])])
    second = _lines(spark, [("3wk_2023_1_3_01_1.txt", 2, 3, [_record("0000000001", "5.0")])])
    args = (f"{base}/landing/*", f"{base}/store", f"{base}/zone", f"{base}/ckpt", THIRD_WEEK)
    first.write.parquet(f"{base}/landing/a=0")
    SL.convert_zone_stream(spark, *args)
    second.write.parquet(f"{base}/landing/a=1")
    SL.convert_zone_stream(spark, *args)
    SL.convert_zone_stream(spark, *args)
    zone = read_typed(spark, f"{base}/zone", THIRD_WEEK.typed_schema)
    assert [(r.identification_number, float(r.units_completed_ttd)) for r in zone.collect()] == [("0000000001", 5.0)]


def test_policy_stream_applies_changes_in_seq_order(spark):
    base = run_dir(spark, "test_policy_stream")
    rows = [_grant(1, "GRANT", ["A", "B"], ["A"]), _grant(2, "REVOKE", ["A"]), _grant(3, "GRANT", ["A"]),
            _grant(4, "REVOKE", [], ["B"]), _grant(5, "GRANT", ["C"], ["C"])]
    principals = spark.createDataFrame([(1, "r-dev")], "principal_id bigint, role_name string")
    specs = spark.createDataFrame([], "db string, table_name string")
    filters = spark.createDataFrame([], "db string, table_name string, filter_name string")
    for i, part in enumerate([rows[3:], rows[:3]]):
        spark.createDataFrame(part, GRANT_SCHEMA).write.parquet(f"{base}/src/arrival={i}")
        SP.policy_change_stream(spark, f"{base}/src/*", f"{base}/state", f"{base}/ckpt", principals, filters, specs, "dev")
    streamed = {(r.permission, r.grantable) for r in SP.current_permissions(spark, f"{base}/state").collect()}
    batch = {(r.permission, r.grantable) for r in G.current_grants(
        spark.createDataFrame(rows, GRANT_SCHEMA), principals, filters, specs, "dev").collect()}
    assert streamed == batch == {("A", False), ("B", False), ("C", True)}
