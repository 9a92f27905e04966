"""Delimited text, dialects, nested fields, typing and storage formats, on small built rows."""

from __future__ import annotations

import decimal
import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeward.functions.layouts import END_OF_TERM, PARTITION_KEYS, THIRD_WEEK
from lakeward.operators import enrollment, landing
from lakeward.operators.conform import conform, conform_with_rejects, invalid_value_counts
from lakeward.plans import ingest
from lakeward.sources.control import read_control_file
from lakeward.sources.delimited import (decode_nested, number_file_lines, parse_dialect, read_delimited, read_dialect,
                                        split_routed, strip_carriage_return)
from lakeward.sources.typed import read_projected, read_typed, same_rows, stored_as, write_partitioned
from lakeward.session import run_dir


def test_layouts_have_declared_widths():
    assert len(THIRD_WEEK.raw_columns) == 135 and len(THIRD_WEEK.typed_columns) == 134
    assert len(END_OF_TERM.raw_columns) == 136 and len(END_OF_TERM.typed_columns) == 135
    names = [c.name for c in THIRD_WEEK.typed_columns]
    assert names[:4] == ["file_campus_registered_code", "identification_number", "file_year_registered",
                         "file_term_registered_code"]
    assert "part_time_code" in names and "record_type_code" not in names


def test_positional_split_matches_text_reader(spark, tmp_path):
    # Edge cases of a three-column text table, written as text and read back by position.
    lines = ["a||c", '"x|y"|z', "short", "1|2|3|4", "\\N| b |c", "", "p\\|q|r|s"]
    folder = tmp_path / "t" / "k=01"
    folder.mkdir(parents=True)
    (folder / "part.txt").write_text("\n".join(lines) + "\n")
    df = read_delimited(spark, str(tmp_path / "t"), ["a", "b", "c"], ["k"])
    got = [tuple(r) for r in df.collect()]
    want = sorted([("a", "", "c", "01"), ('"x', 'y"', "z", "01"), ("short", None, None, "01"),
                   ("1", "2", "3", "01"), (None, " b ", "c", "01"), ("", None, None, "01"),
                   ("p\\", "q", "r", "01")], key=str)
    assert sorted(got, key=str) == want
    assert dict(df.dtypes)["k"] == "string"


def test_crlf_line_end_is_dropped_like_the_text_reader(spark):
    routed = spark.createDataFrame([("a|b\r", "2020"), ("c|d", "2020")], "line string, year string")
    out = split_routed(routed, ["x", "y"], ["year"]).collect()
    assert sorted(tuple(r) for r in out) == [("a", "b", "2020"), ("c", "d", "2020")]


def test_dialect_escapes_null_marker_and_header(spark):
    # Made-up control lines: header, an escaped separator, a NULL marker and a trailing CR.
    rows = [("f1", 1, "A|B|C"), ("f1", 2, "p\\|q|NULL|\\\\x"), ("f1", 3, "a||c\r"), ("f2", 1, "H"), ("f2", 2, "only")]
    df = spark.createDataFrame(rows, "file_name string, line_no bigint, line string")
    got = {(r.file_name, r.line_no): (r.f1, r.f2, r.f3) for r in read_dialect(df, 3).collect()}
    assert got[("f1", 2)] == ("p|q", None, "\\x")
    assert got[("f1", 3)] == ("a", "", "c\r")
    assert got[("f2", 2)] == ("only", None, None)
    assert ("f1", 1) not in got


def test_decode_nested_arrays_and_maps(spark):
    df = spark.createDataFrame([("a,b,,c", "k1:v1,k2"), ("", ""), (None, None)], "arr string, m string")
    out = decode_nested(df, {"arr": T.ArrayType(T.StringType()), "m": T.MapType(T.StringType(), T.StringType())},
                        item_sep=",", key_sep=":")
    rows = out.collect()
    assert rows[0].arr == ["a", "b", "", "c"] and rows[0].m == {"k1": "v1", "k2": None}
    assert rows[1].arr == [] and rows[1].m == {}
    assert rows[2].arr is None and rows[2].m is None


def test_lines_of_both_layouts_are_decoded(spark, tmp_path):
    # The names are made up for the test.
    rows = [("3wk_2022_2_3_04_000002.txt", 1, 1, "3|04|id|2|2|Doe, Jo|x"), ("eot_2022_2_E_01_000003.txt", 2, 1, "E|01|id|2|2|Roe, Al|x")]
    lines = spark.createDataFrame(rows, "file_name string, delivery_id long, line_no long, line string")
    lines.withColumn("landed_at", F.current_timestamp()).write.parquet(str(tmp_path / "landed_lines.parquet"))
    got = {r.file_name[:3]: (len(r.fields), r.name) for r in ingest.decode_nested_job(spark, str(tmp_path)).collect()}
    assert got == {"3wk": (7, {"Doe": "Jo"}), "eot": (7, {"Roe": "Al"})}


def _raw_row(layout, **values):
    row = {c: "" for c in layout.raw_columns}
    row.update(values)
    row.update({"year_registered": "2023", "term_registered_code": "4", "record_type": layout.record_type,
                "campus_registered_code": "01"})
    return row


def test_conform_casts_like_the_typed_table(spark):
    L = THIRD_WEEK
    samples = [
        _raw_row(L, units_completed_ttd="12.35", file_year="23", professional_school_fee_amount=" 45 ",
                 identification_number="0000012345", name="X" * 40),
        _raw_row(L, units_completed_ttd="999.95", file_year="2019", professional_school_fee_amount="12.5",
                 identification_number=" 000012345 "),
        _raw_row(L, units_completed_ttd="  ", file_year="", professional_school_fee_amount="n/a",
                 identification_number=None),
    ]
    raw = spark.createDataFrame(samples, L.raw_schema)
    rows = conform(raw, L).orderBy(F.col("identification_number").asc_nulls_last()).collect()
    first, second, third = rows
    assert first.units_completed_ttd == decimal.Decimal("12.4")
    assert first.file_year_registered == 23 and first.professional_school_fee_amount == 45
    assert first.name is None, "a 40-character name exceeds varchar(35)"
    assert second.units_completed_ttd is None and second.file_year_registered is None
    assert second.professional_school_fee_amount is None and second.identification_number is None
    assert third.units_completed_ttd is None and third.sex_code == ""
    counts = {r.column: r.lines for r in invalid_value_counts(raw, L).collect()}
    assert counts["units_completed_ttd"] == 1, "blank numbers are not invalid"
    assert counts["file_year_registered"] == 1
    assert counts["professional_school_fee_amount"] == 2
    assert counts["name"] == 1 and counts["identification_number"] == 1
    accepted, rejected = conform_with_rejects(raw, L)
    assert accepted.count() == 0 and rejected.count() == 3
    reasons = sorted(sorted(r.invalid_columns) for r in rejected.collect())
    assert ["professional_school_fee_amount"] in reasons and ["name"] in reasons


def test_dynamic_partition_write_replaces_only_touched(spark):
    out = f"{run_dir(spark, 'test_write')}/zone"
    schema = "v int, year_registered string, term_registered_code string, record_type string, campus_registered_code string"
    first = spark.createDataFrame([(1, "2020", "1", "3", "01"), (2, "2020", "1", "3", "02")], schema)
    write_partitioned(first, out, PARTITION_KEYS)
    second = spark.createDataFrame([(3, "2020", "1", "3", "02")], schema)
    write_partitioned(second, out, PARTITION_KEYS)
    write_partitioned(second, out, PARTITION_KEYS)
    back = read_typed(spark, out, T._parse_datatype_string(schema))
    assert sorted((r.v, r.campus_registered_code) for r in back.collect()) == [(1, "01"), (3, "02")]
    assert dict(back.dtypes)["campus_registered_code"] == "string"


def test_stored_as_round_trips_nulls_and_empty_strings(spark):
    df = spark.createDataFrame([("a", None, decimal.Decimal("1.5"), "2020"), ("", "x", None, "2021")],
                               "s string, t string, d decimal(4,1), year_registered string")
    spark.sql("CREATE DATABASE IF NOT EXISTS lakeward_test")
    base = run_dir(spark, "test_stored")
    for fmt in ["textfile", "parquet", "orc"]:
        back = stored_as(spark, df, f"lakeward_test.t_{fmt}", fmt, f"{base}/{fmt}", ["year_registered"])
        assert same_rows(df, back), fmt


def test_projected_read_lists_only_domain_folders(spark):
    root = run_dir(spark, "test_projected")
    df = spark.createDataFrame([("a", 1)], "id string, n int")
    for y, c in [("2020", "01"), ("2021", "02"), ("2019", "01")]:
        df.write.parquet(f"{root}/{y}/{c}")
    out = read_projected(spark, root, "{year}/{campus}", {"year": {"type": "integer", "range": (2020, 2022)},
                                                          "campus": ["01", "02"]}, df.schema)
    assert sorted((r.year, r.campus) for r in out.collect()) == [("2020", "01"), ("2021", "02")]


def test_control_file_fields(spark):
    # Made-up control file lines: header, comment, blank, CRLF and a pipe inside the last field.
    rows = [("control/create_lf_tag_0.csv", 1, "LF_TAG_KEY|LF_TAG_VALUES\r"),
            ("control/create_lf_tag_0.csv", 2, "# comment\r"),
            ("control/create_lf_tag_0.csv", 3, "\r"),
            ("control/create_lf_tag_0.csv", 4, 'k1 |["a", "b|c"]\r'),
            ("control/create_lf_tag_0.csv", 5, "k2")]
    df = spark.createDataFrame(rows, "file_name string, line_no bigint, line string")
    got = {r.line_no: (r.kind, r.fields) for r in read_control_file(df).collect()}
    assert got == {4: ("create_lf_tag", ["k1 ", '["a", "b|c"]']), 5: ("create_lf_tag", ["k2", None])}


def test_files_numbered_across_splits_feed_the_dialect_reader(spark, tmp_path):
    # Made-up access control files, small enough that a tiny split size cuts each into pieces.
    for name, n in [("data_cell_access_1.csv", 25), ("data_cell_access_2.csv", 4)]:
        body = "ROLE|FILTER\n" + "".join(f"role-{i}|f\\|{i}\n" for i in range(2, n + 1))
        (tmp_path / name).write_text(body)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64")
    try:
        numbered = number_file_lines(spark, str(tmp_path), line_sep="\n")
        rows = read_dialect(numbered, 2).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert len(rows) == 24 + 3
    assert all(r.f1 == f"role-{r.line_no}" and r.f2 == f"f|{r.line_no}" for r in rows)


@pytest.mark.parametrize("line, fields", [
    ("a\x02b|c\x01d", ["a\x02b", "c\x01d", None]),
    ("|x\\|y|", ["", "x|y", ""]),
    ("a\\\rb|c\\\\|d", ["a\rb", "c\\", "d"]),
    ("NULL|\\NULL|z\\", [None, "NULL", "z\\"]),
])
def test_dialect_takes_any_escaped_character(spark, line, fields):
    df = spark.createDataFrame([(line,)], "line string")
    assert list(df.select(*parse_dialect(F.col("line"), 3)).first()) == fields


def test_one_trailing_carriage_return_is_dropped(spark):
    df = spark.createDataFrame([("x\r\r",), ("x\r\n",)], "line string")
    assert [r[0] for r in df.select(strip_carriage_return(F.col("line"))).collect()] == ["x\r", "x\r\n"]


def test_repeated_map_key_keeps_its_last_entry(spark):
    df = spark.createDataFrame([("k:1;j:3;k:2",)], "m string")
    found = decode_nested(df, {"m": T.MapType(T.StringType(), T.StringType())}, item_sep=";", key_sep=":").first().m
    assert found == {"k": "2", "j": "3"}


def test_groups_without_student_ids_are_listed(spark):
    rows = spark.createDataFrame([(None, "2023", "4", "01", "FR"), ("1", "2023", "4", "02", "FR")],
                                 "identification_number string, year_registered string, term_registered_code string, "
                                 "campus_registered_code string, class_year_code string")
    assert sorted(r.students for r in enrollment.class_year_mix(rows).collect()) == [0, 1]
    found = enrollment.third_week_vs_end_of_term(rows, rows.limit(0)).collect()
    assert sorted((r.campus_registered_code, r.students_3wk, r["left"], r.added) for r in found) == [("01", 0, 0, 0), ("02", 1, 1, 0)]


def test_no_shuffle_of_lines_by_delivery_alone(spark):
    """A delivery that holds most lines must not become one task."""
    delivery = F.when(F.col("id") < 1900, 1).otherwise(2).cast("long")
    rows = spark.range(2000).select(F.format_string("3wk_2023_4_3_01_%d.txt", delivery).alias("file_name"), delivery.alias("delivery_id"),
                                    F.col("id").alias("line_no"), F.lit("a|b").alias("line"), F.current_timestamp().alias("landed_at"))
    kept = {k: spark.conf.get(k) for k in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold")}
    try:
        for k in kept:
            spark.conf.set(k, "-1")
        routed = landing.route_landing(rows)
        plan = routed._jdf.queryExecution().executedPlan().toString()
        assert re.search(r"hashpartitioning\(delivery_id#\w+, _share#", plan), plan
        assert not re.search(r"hashpartitioning\(delivery_id#\w+, \d+\)", plan), plan
        assert routed.count() == 2000
    finally:
        for k, v in kept.items():
            spark.conf.set(k, v)
