"""Jobs of the documented data path: land → route → convert → publish → query.

Each job takes the Spark session and the folder holding the input tables (one Parquet table per
name), reads what it needs, writes its zones under a fresh run folder in the shared work root,
and returns its result as a DataFrame.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeward.functions.layouts import END_OF_TERM, LAYOUTS, PARTITION_KEYS, THIRD_WEEK, Layout
from lakeward.operators import enrollment as E
from lakeward.operators import landing as L
from lakeward.operators.conform import invalid_value_counts, set_aside, typed_sql
from lakeward.operators.persons import person_index
from lakeward.plans.catalog import TableSpec, load_partitions, publish_rows, publish_table, publish_view
from lakeward.plans.convert import (convert_incoming, convert_zone, read_incoming, routed_raw, typed_rows,
                                    write_incoming)
from lakeward.plans.text_tables import column_profile, publish_text_table
from lakeward.session import read_table, run_dir
from lakeward.sources.delimited import decode_nested, split_routed
from lakeward.sources.typed import (compared_rows, read_typed, same_rows, stored_as, write_bucketed, write_partitioned)

PROCESSING_DB = "reg_processing_dev"
INCOMING_DB = "reg_incoming_dev"
RAW_TABLES = {THIRD_WEEK.name: "student_reg_3wk", END_OF_TERM.name: "student_reg_eot"}
# Advising notes: a list of courses and a map of test scores within one delimited line.
ADVISING_COLUMNS = [("identification_number", "string"), ("term", "string"), ("courses", "array<string>"),
                    ("test_scores", "map<string,string>"), ("note", "string")]
TYPED_TABLES = {THIRD_WEEK.name: "student_reg_3wk_parquet", END_OF_TERM.name: "student_reg_eot_parquet"}


def landed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "landed_lines")


def routed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.route_landing(landed(spark, tables_dir))


def typed(spark: SparkSession, tables_dir: str, layout: Layout) -> DataFrame:
    """Typed rows of a layout, derived in one pass from the landed lines."""
    return typed_rows(routed_lines(spark, tables_dir), layout)


# --- landing -------------------------------------------------------------------------------

def route_landing_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Route landed lines to the incoming text zone and set misnamed deliveries aside."""
    lines = landed(spark, tables_dir)
    out = run_dir(spark, "route_landing")
    routed = L.route_landing(lines)
    write_incoming(routed, f"{out}/incoming")
    L.landing_rejects(lines).write.mode("overwrite").parquet(f"{out}/rejects")
    return routed


def landing_rejects_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.landing_rejects(landed(spark, tables_dir))


def redelivered_files_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.redelivered_files(landed(spark, tables_dir))


def late_deliveries_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.late_deliveries(landed(spark, tables_dir), days=180)


def landing_volume_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.landing_volume(landed(spark, tables_dir))


def partition_freshness_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.partition_freshness(landed(spark, tables_dir))


# --- conversion ----------------------------------------------------------------------------

def convert_layout(spark: SparkSession, tables_dir: str, layout: Layout, processing: str | None = None) -> DataFrame:
    """Convert all current lines of one layout to the typed zone; returns the zone read back."""
    processing = processing or f"{run_dir(spark, 'convert_' + layout.name)}/processing"
    raw = routed_raw(routed_lines(spark, tables_dir), layout)
    return convert_zone(raw, layout, processing)


def convert_3wk_zone_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return convert_layout(spark, tables_dir, THIRD_WEEK)


def convert_eot_zone_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return convert_layout(spark, tables_dir, END_OF_TERM)


def convert_partitions_job(spark: SparkSession, tables_dir: str, year: str = "2023") -> DataFrame:
    """Convert the whole 3wk zone, then re-convert only the partitions of one year from the
    incoming text zone; the other partitions keep their files (checked by file names)."""
    out = run_dir(spark, "convert_partitions")
    routed = routed_lines(spark, tables_dir)
    write_incoming(routed, f"{out}/incoming")
    processing = f"{out}/processing"
    convert_incoming(spark, THIRD_WEEK, f"{out}/incoming", processing)
    chosen = [r.asDict() for r in (read_typed(spark, processing, THIRD_WEEK.typed_schema)
                                   .where(F.col("year_registered") == year)
                                   .select(*PARTITION_KEYS).distinct().collect())]
    before = _files_by_partition(spark, processing)
    convert_incoming(spark, THIRD_WEEK, f"{out}/incoming", processing, partitions=chosen)
    after = _files_by_partition(spark, processing)
    untouched = before.where(F.col("year_registered") != year)
    if not same_rows(untouched, after.where(F.col("year_registered") != year)):
        raise RuntimeError("a partition outside the chosen ones was rewritten")
    return read_typed(spark, processing, THIRD_WEEK.typed_schema)


def _files_by_partition(spark: SparkSession, path: str) -> DataFrame:
    df = spark.read.option("basePath", path).schema(THIRD_WEEK.typed_schema).parquet(path)
    return df.select(*PARTITION_KEYS, F.col("_metadata.file_path").alias("file")).distinct()


def write_partitioned_job(spark: SparkSession, tables_dir: str, waves: int = 3) -> DataFrame:
    """Replay 3wk deliveries in landed order as ``waves`` batches.

    Each batch rewrites only the partitions its deliveries touch, carrying all current files of
    those partitions as of the batch; the last batch is then written again to show the write is
    idempotent. Returns the rows per partition read back from the folders.
    """
    lines = landed(spark, tables_dir)
    out = f"{run_dir(spark, 'write_partitioned')}/processing"
    dels = L.deliveries(lines).where(F.col("well_formed") & (F.col("layout") == THIRD_WEEK.name))
    cuts = _wave_cutoffs(dels, waves)
    lower = None
    for cut in cuts:
        _write_wave(lines, dels, lower, cut, out)
        lower = cut
    if cuts:
        _write_wave(lines, dels, cuts[-2] if len(cuts) > 1 else None, cuts[-1], out)
    zone = read_typed(spark, out, THIRD_WEEK.typed_schema)
    return zone.groupBy(*PARTITION_KEYS).agg(F.count(F.lit(1)).cast("bigint").alias("rows"))


def _wave_cutoffs(dels: DataFrame, waves: int) -> list[int]:
    """Upper landed_at bound (epoch microseconds) of each batch of deliveries."""
    ts = F.unix_micros("landed_at")
    qs = [i / waves for i in range(1, waves)]
    aggs = [F.max(ts).alias("top")]
    if qs:
        aggs.append(F.percentile_approx(ts, qs, 10_000).alias("cuts"))
    row = dels.agg(*aggs).collect()[0]
    if row["top"] is None:
        return []
    return sorted(set((row["cuts"] if qs else []) + [row["top"]]))


def _write_wave(lines: DataFrame, dels: DataFrame, lower: int | None, upper: int, out: str) -> None:
    ts = F.unix_micros("landed_at")
    seen = dels.where(ts <= F.lit(upper))
    arriving = seen if lower is None else seen.where(ts > F.lit(lower))
    touched = arriving.select(*PARTITION_KEYS).distinct()
    keys = (L.current_deliveries(seen).join(touched, PARTITION_KEYS, "left_semi")
            .select("delivery_id", "file_name", "layout", *PARTITION_KEYS))
    routed = lines.select("delivery_id", "line_no", "line").join(keys, "delivery_id").distinct()
    write_partitioned(typed_rows(routed, THIRD_WEEK), out, PARTITION_KEYS)


# --- publishing ----------------------------------------------------------------------------

def typed_table_spec(layout: Layout, location: str, db: str = PROCESSING_DB) -> TableSpec:
    return TableSpec(db=db, table=TYPED_TABLES[layout.name], location=location,
                     columns=[(c.name, c.hive_type) for c in layout.typed_columns],
                     partition_keys=[(k, "string") for k in PARTITION_KEYS],
                     properties={"parquet.compress": "SNAPPY"})


def publish_typed(spark: SparkSession, tables_dir: str, layout: Layout, register: bool = True,
                  db: str = PROCESSING_DB) -> TableSpec:
    """Convert a layout and publish its zone as ``db.<typed table>``; returns the table's spec."""
    processing = f"{run_dir(spark, 'publish_' + layout.name)}/processing"
    convert_layout(spark, tables_dir, layout, processing)
    spec = typed_table_spec(layout, processing, db)
    publish_table(spark, spec, register_partitions=register)
    return spec


def publish_table_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish both typed zones (twice, to show re-creation keeps the data) and describe them."""
    rows = []
    for layout in (THIRD_WEEK, END_OF_TERM):
        spec = publish_typed(spark, tables_dir, layout)
        publish_table(spark, spec)
        n = spark.table(spec.name).count()
        rows.append((spec.db, spec.table, len(spec.columns), len(spec.partition_keys), n))
    schema = "db string, table_name string, columns int, partition_keys int, rows bigint"
    return spark.createDataFrame(rows, schema)


def publish_text_tables_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store routed and advising lines as text, publish the three raw tables and profile them by name.

    Each table is published twice, which keeps its files.
    """
    out = run_dir(spark, "publish_text_tables")
    write_incoming(routed_lines(spark, tables_dir), f"{out}/incoming")
    read_table(spark, tables_dir, "advising_lines").select("line").write.text(f"{out}/advising")
    keys = [(k, "string") for k in PARTITION_KEYS]
    specs = [TableSpec(INCOMING_DB, RAW_TABLES[name], f"{out}/incoming/layout={name}", [(c, "string") for c in layout.raw_columns],
                       keys, options={"field.delim": "|"}) for name, layout in LAYOUTS.items()]
    specs.append(TableSpec(INCOMING_DB, "student_advising", f"{out}/advising", ADVISING_COLUMNS,
                           options={"field.delim": "|", "collection.delim": ";", "mapkey.delim": ":"}))
    profiles = []
    for spec in specs:
        publish_text_table(spark, spec)
        table = publish_text_table(spark, spec)
        profiles.append(column_profile(table, [n for n, *_ in spec.columns]).select(F.lit(spec.table).alias("table_name"), "*"))
    return reduce(DataFrame.unionByName, profiles)


def load_partitions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the 3wk table without registering partitions, then register them and count rows
    per registered partition through the table."""
    name = publish_typed(spark, tables_dir, THIRD_WEEK, register=False).name
    if spark.table(name).limit(1).count() != 0:
        raise RuntimeError("unregistered partitions should read as empty")
    load_partitions(spark, name)
    parts = load_partitions(spark, name)
    counts = spark.table(name).groupBy(*PARTITION_KEYS).agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
    return (parts.join(counts, [parts[k].eqNullSafe(counts[k]) for k in PARTITION_KEYS], "left")
            .select(*[parts[k] for k in PARTITION_KEYS], F.coalesce(counts["rows"], F.lit(0)).cast("bigint").alias("rows")))


# A reporting view: which terms each student appears in, at third week and at end of term.
ENROLLMENT_TERMS_SQL = """
SELECT identification_number, year_registered, term_registered_code,
       bool_or(src = '3wk') AS in_3wk, bool_or(src = 'eot') AS in_eot
FROM (
  SELECT identification_number, year_registered, term_registered_code, '3wk' AS src
  FROM {db}.student_reg_3wk_parquet WHERE identification_number IS NOT NULL
  UNION ALL
  SELECT identification_number, year_registered, term_registered_code, 'eot' AS src
  FROM {db}.student_reg_eot_parquet WHERE identification_number IS NOT NULL
) GROUP BY identification_number, year_registered, term_registered_code
"""


def publish_view_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    publish_typed(spark, tables_dir, THIRD_WEEK)
    publish_typed(spark, tables_dir, END_OF_TERM)
    name = f"{PROCESSING_DB}.enrollment_terms"
    publish_view(spark, name, ENROLLMENT_TERMS_SQL.format(db=PROCESSING_DB))
    publish_view(spark, name, ENROLLMENT_TERMS_SQL.format(db=PROCESSING_DB))
    return spark.table(name)


def enrollment_by_partition_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land, convert and publish the 3wk layout, register partitions, then query by name."""
    spec = publish_typed(spark, tables_dir, THIRD_WEEK)
    return E.enrollment_by_partition(spark.table(spec.name))


# --- raw and typed readers -----------------------------------------------------------------

def read_delimited_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write routed lines as text, then expose the 3wk raw table over them, field by position."""
    out = run_dir(spark, "read_delimited")
    write_incoming(routed_lines(spark, tables_dir), f"{out}/incoming")
    return read_incoming(spark, f"{out}/incoming", THIRD_WEEK)


def read_typed_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scan the 3wk zone for year 2023 and campus 01, reading only those folders and 4 columns."""
    path = f"{run_dir(spark, 'read_typed')}/processing"
    convert_layout(spark, tables_dir, THIRD_WEEK, path)
    where = (F.col("year_registered") == "2023") & (F.col("campus_registered_code") == "01")
    return read_typed(spark, path, THIRD_WEEK.typed_schema, where,
                      ["identification_number", "term_registered_code", "units_completed_ttd",
                       "professional_school_fee_amount"])


def stored_as_roundtrip_job(spark: SparkSession, tables_dir: str,
                            formats: tuple[str, ...] = ("textfile", "parquet", "orc")) -> DataFrame:
    """Write the 3wk typed rows as one catalog table per format and compare what reads back."""
    zone = convert_3wk_zone_job(spark, tables_dir)
    out = run_dir(spark, "stored_as")
    db = "lakeward_formats"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {db}")
    back = [stored_as(spark, zone, f"{db}.student_reg_3wk_{fmt.lower()}", fmt, f"{out}/{fmt.lower()}",
                      partition_cols=PARTITION_KEYS) for fmt in formats]
    rows = [(fmt, *found) for fmt, found in zip(formats, compared_rows(zone, back))]
    return spark.createDataFrame(rows, "format string, rows_written bigint, rows_read bigint, same boolean")


def write_bucketed_job(spark: SparkSession, tables_dir: str, buckets: int = 32) -> DataFrame:
    """Publish the 3wk typed rows bucketed by student id; returns the table read by name."""
    rows = typed(spark, tables_dir, THIRD_WEEK)
    out = run_dir(spark, "write_bucketed")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {PROCESSING_DB}")
    return write_bucketed(rows, f"{PROCESSING_DB}.student_reg_3wk_bucketed", ["identification_number"],
                          buckets, f"{out}/bucketed")


def decode_nested_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decode each routed line as a collection (items split at '|') and its layout's name field as a
    map of family name to given names (entry separator ';', key separator ', ')."""
    routed = routed_lines(spark, tables_dir)
    clean = F.regexp_replace("line", "\r\\z", "")
    name_at = F.coalesce(*[F.when(F.col("layout") == x.name, x.raw_columns.index("name")) for x in LAYOUTS.values()])
    text = routed.select("file_name", "line_no", clean.alias("fields"),
                         F.get(F.split(clean, r"\|", -1), name_at).alias("name"))
    schema = {"fields": T.ArrayType(T.StringType())}
    decoded = decode_nested(text, schema, item_sep="|")
    return decode_nested(decoded, {"name": T.MapType(T.StringType(), T.StringType())}, item_sep=";", key_sep=", ")


def invalid_value_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    routed = routed_lines(spark, tables_dir)
    return invalid_value_counts(routed_raw(routed, THIRD_WEEK), THIRD_WEEK).unionByName(
        invalid_value_counts(routed_raw(routed, END_OF_TERM), END_OF_TERM))


def quarantine_records_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write clean records of both layouts as typed zones, and set the others aside, unchanged, with their bad columns."""
    out = run_dir(spark, "quarantine_records")
    routed = routed_lines(spark, tables_dir)
    carried = ["file_name", "line_no", "layout", "line", *PARTITION_KEYS]
    for name, layout in LAYOUTS.items():
        clean, aside = set_aside(split_routed(routed.where(F.col("layout") == name), layout.raw_columns, carried), layout)
        write_partitioned(clean, f"{out}/processing/{name}", PARTITION_KEYS)
        aside.select("file_name", "line_no", "layout", "campus_registered_code", "line", "bad_columns").write.mode("append").parquet(
            f"{out}/quarantine")
    return spark.read.parquet(f"{out}/quarantine")


def person_index_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The person behind every student id of both layouts."""
    routed = routed_lines(spark, tables_dir)
    records = []
    for name, layout in LAYOUTS.items():
        raw = split_routed(routed.where(F.col("layout") == name), layout.raw_columns, [])
        student = next(c for c in layout.typed_columns if c.name == "identification_number")
        records.append(raw.selectExpr(f"{typed_sql(student.raw_name, student)} AS identification_number", "social_security_number"))
    return person_index(records[0].unionByName(records[1]))


# --- enrollment reporting ------------------------------------------------------------------

def third_week_vs_end_of_term_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    routed = routed_lines(spark, tables_dir)
    return E.third_week_vs_end_of_term(typed_rows(routed, THIRD_WEEK), typed_rows(routed, END_OF_TERM))


def term_gpa_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.term_gpa(typed(spark, tables_dir, END_OF_TERM))


def units_progress_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.units_progress(typed(spark, tables_dir, THIRD_WEEK))


def class_year_mix_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.class_year_mix(typed(spark, tables_dir, THIRD_WEEK))


def major_changes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.major_changes(typed(spark, tables_dir, THIRD_WEEK))


def distinct_students_approx_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.distinct_students_approx(typed(spark, tables_dir, THIRD_WEEK))


def units_quantiles_approx_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.units_quantiles_approx(typed(spark, tables_dir, THIRD_WEEK))


def shared_identity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    routed = routed_lines(spark, tables_dir)
    return E.shared_identity(typed_rows(routed, THIRD_WEEK), typed_rows(routed, END_OF_TERM))


def ethnicity_flag_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.ethnicity_flag_counts(typed(spark, tables_dir, THIRD_WEEK))


def typed_null_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.typed_null_profile(typed(spark, tables_dir, THIRD_WEEK))


def cohort_retention_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.cohort_retention(typed(spark, tables_dir, THIRD_WEEK))


def student_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The curated student table, published as ``reg_curated.student_history`` and read by name."""
    routed = routed_lines(spark, tables_dir)
    history = E.student_history(typed_rows(routed, THIRD_WEEK), typed_rows(routed, END_OF_TERM))
    return publish_rows(history, "reg_curated.student_history", f"{run_dir(spark, 'student_history')}/table")
