"""Control files applied to tags, filters and grants; who can reach what; student reports."""

from __future__ import annotations

from decimal import Decimal
from lakeward.operators import control_changes as CC
from lakeward.operators import enrollment as E
from lakeward.operators import policy as P
import pytest

HELD = ("principal_id bigint, permission string, grantable boolean, grant_kind string, resource string, "
        "target struct<db:string,table_name:string,filter_name:string,terms:array<struct<key:string,values:array<string>>>>")
TAGS = "tag_key string, tag_value string"
ASSIGNMENTS = ("seq bigint, op string, db string, resource_type string, resource_name string, tag_key string, "
               "tag_values array<string>, column_names array<string>")
FILTERS = ("seq bigint, op string, db string, table_name string, filter_name string, filter_expression string, "
           "excluded_columns array<string>")


def _files(spark, **files):
    """Control lines of made-up files, given as kind=[header, record, ...]."""
    return spark.createDataFrame([(f"control/{kind}_000001.csv", i, line) for kind, lines in files.items()
                                  for i, line in enumerate(lines, 1)], "file_name string, line_no bigint, line string")


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_assignment_files_follow_the_log(spark):
    tags = spark.createDataFrame([("zone", "raw"), ("zone", "typed")], TAGS)
    log = spark.createDataFrame([(9, "ADD", "d", "TABLE", "t", "zone", ["raw"], None)], ASSIGNMENTS)
    header = "DB_NAME|RESOURCE_TYPE|RESOURCE_NAME|LF_TAG_KEY|LF_TAG_VALUES|COLUMN_NAMES"
    lines = _files(spark,
                   add_lf_tags_to_resource=[header, 'd|columns|t|zone| ["typed"] |["a", "b"]\r', 'd|columns|t|zone|["raw"]|oops',
                                            'd|table|t|zone|["raw", "typed"]|[]', 'd|table|u|zone|["raw"]'],
                   remove_lf_tags_from_resource=[header, 'd|table|t|zone|["raw"]|[]', 'd|columns|t|zone|["typed"]|["b"]'])
    changes, rejects = CC.assignment_file_changes(lines, log, tags)
    assert _rows(P.assign_tags(changes, tags)) == [("d", "t", "a", "zone", "typed"), ("d", "u", None, "zone", "raw")]
    assert [(r[1], r[2]) for r in _rows(rejects)] == [(3, "malformed_columns"), (4, "value_count")]
    none = _files(spark, create_lf_tag=["LF_TAG_KEY|LF_TAG_VALUES"])
    assert _rows(P.assign_tags(CC.assignment_file_changes(none, log, tags)[0], tags)) == _rows(P.assign_tags(log, tags))


def test_filter_files_follow_the_log(spark):
    log = spark.createDataFrame([(5, "CREATE", "d", "t", "kept", "TRUE", None), (6, "CREATE", "d", "t", "gone", "TRUE", [])],
                                FILTERS)
    lines = _files(spark,
                   create_data_cell_filters=["FILTER_NAME|DB_NAME|TABLE_NAME|FILTER_EXPRESSION|EXCLUDED_COLUMNS",
                                             '''new|d|t|"a = 'x'"|["b", "a"]''', '''kept|d|t|"a || b"|["c"]'''],
                   delete_data_cell_filters=["FILTER_NAME|DB_NAME|TABLE_NAME", "gone|d|t", "never|d|t"])
    changes, rejects = CC.filter_file_changes(lines, log)
    assert _rows(CC.filters_with_origin(changes)) == [
        ("d", "t", "kept", "TRUE", None, None, None),
        ("d", "t", "new", "a = 'x'", ["b", "a"], "control/create_data_cell_filters_000001.csv", 2)]
    assert [(r[1], r[2]) for r in _rows(rejects)] == [(3, "malformed_expression")]


def test_grant_files(spark):
    principals = spark.createDataFrame([(1, "r-dev"), (2, "r-{env}")], "principal_id bigint, role_name string")
    lines = _files(spark,
                   data_cell_access=["ROLE_NAME|FILTER_NAME|DB_NAME|TABLE_NAME|PERMS|PERMS_WITH_GRANT",
                                     'r-{env}|f|d|t|["SELECT"]|[]', 'r-{env}|f|d|t|["SELECT"]|["SELECT"]',
                                     'who|f|d|t|["SELECT"]|[]', 'r-dev|f|d|t|["SELECT"]'],
                   data_location_access=["ROLE_NAME|RESOURCE_ARN|PERMS|PERMS_WITH_GRANT", 'r-dev|s3a://x-{env}/y/|["USE"]|[]'],
                   lf_tag_management_access=["ENV|ROLE_NAME|LF_TAG_KEY|LF_TAG_VALUES|PERMS|PERMS_WITH_GRANT",
                                             'dev|r-{env}|k|["b", "a"]|["ALTER"]|[]', 'prod|nobody|k|["a"]|["ALTER"]|[]'])
    grants, rejects = CC.grant_file_changes(lines, principals, "dev")
    assert _rows(P.replay_grants(grants).select(*P.GRANT_COLUMNS)) == [
        (1, "r-dev", "FILTER", "d.t.f", "SELECT", True), (1, "r-dev", "LOCATION", "s3a://x-dev/y", "USE", False),
        (2, "r-{env}", "TAG_MANAGEMENT", "k=a,b", "ALTER", False)]
    assert [(r[1], r[2]) for r in _rows(rejects)] == [(4, "unknown_role"), (5, "malformed_json")]


def test_cohorts_and_histories(spark):
    columns = ("identification_number string, year_registered string, term_registered_code string, "
               "campus_registered_code string, major_code string, units_completed_ttd decimal(4,1)")
    third = spark.createDataFrame([
        ("a", "2020", "1", "01", "X", Decimal("1.0")), ("a", "2020", "1", "02", "", None), ("a", "2021", "2", "01", "W", Decimal("9.5")),
        ("b", "2020", "1", "01", None, None), ("c", "2021", "2", "01", None, None), (None, "2019", "1", "01", None, None)], columns)
    assert _rows(E.cohort_retention(third)) == [
        ("2020", "1", "2020", "1", 2, 2, 1.0), ("2020", "1", "2021", "2", 2, 1, 0.5), ("2021", "2", "2021", "2", 1, 1, 1.0)]
    end = spark.createDataFrame([
        ("a", "2022", "1", "03", "X", Decimal("4.0"), Decimal("12.0"), Decimal("4.0")),
        ("d", "2022", "1", "03", None, None, None, Decimal("0.0"))],
        columns + ", grade_points_curr_term decimal(4,1), units_attempted_graded_current_term decimal(3,1)")
    got = {r.identification_number: r for r in E.student_history(third, end).collect()}
    assert tuple(got["a"])[1:] == (3, "2020", "1", "2022", "1", ["01", "02", "03"], ["W", "X"], Decimal("9.5"),
                                   Decimal("12.0"), Decimal("4.0"), 3.0)
    assert tuple(got["d"])[7:] == ([], None, None, Decimal("0.0"), None) and set(got) == {"a", "b", "c", "d"}
