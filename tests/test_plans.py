"""Physical-plan checks: partitions and columns are pruned, filters reach the scan, no Python runs."""

from __future__ import annotations

import decimal

from pyspark.sql import functions as F

from lakeward.functions.layouts import PARTITION_KEYS, THIRD_WEEK
from lakeward.operators import enrollment as E
from lakeward.operators import landing as L
from lakeward.plans.convert import typed_rows
from lakeward.session import run_dir
from lakeward.sources.typed import read_typed, write_partitioned

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def _plan(df) -> str:
    df.sparkSession.conf.set("spark.sql.maxMetadataStringLength", "10000")
    return df._jdf.queryExecution().executedPlan().toString()


def _typed_zone(spark):
    out = f"{run_dir(spark, 'test_plans')}/zone"
    rows = []
    for year, campus in [("2022", "01"), ("2023", "01"), ("2023", "02")]:
        row = {c.name: None for c in THIRD_WEEK.typed_columns}
        row.update(identification_number=f"{year}{campus}", units_completed_ttd=decimal.Decimal("1.5"),
                   professional_school_fee_amount=7, year_registered=year, term_registered_code="1",
                   record_type="3", campus_registered_code=campus)
        rows.append(row)
    write_partitioned(spark.createDataFrame(rows, THIRD_WEEK.typed_schema), out, PARTITION_KEYS)
    return out


def test_typed_scan_prunes_partitions_and_columns(spark):
    zone = _typed_zone(spark)
    cols = ["identification_number", "term_registered_code", "units_completed_ttd", "professional_school_fee_amount"]
    df = read_typed(spark, zone, THIRD_WEEK.typed_schema,
                    (F.col("year_registered") == "2023") & (F.col("campus_registered_code") == "01"), cols)
    plan = _plan(df)
    assert "PartitionFilters: [isnotnull(year_registered" in plan and "(year_registered" in plan
    read_schema = plan.split("ReadSchema: ")[1].split("\n")[0]
    assert read_schema == ("struct<identification_number:string,units_completed_ttd:decimal(4,1),"
                           "professional_school_fee_amount:int>")
    assert [tuple(r) for r in df.collect()] == [("202301", "1", decimal.Decimal("1.5"), 7)]


def test_no_python_evaluation_in_the_main_queries(spark, tables_dir):
    lines = spark.read.parquet(f"{tables_dir}/landed_lines.parquet")
    routed = L.route_landing(lines)
    frames = [routed, E.enrollment_by_partition(typed_rows(routed, THIRD_WEEK)),
              E.shared_identity(typed_rows(routed, THIRD_WEEK)), L.redelivered_files(lines)]
    for df in frames:
        plan = _plan(df)
        assert not any(node in plan for node in PYTHON_NODES), plan[:2000]
