"""Governance jobs: replay policy change logs and control files, audit and apply access.

Each job takes the Spark session and the folder of input tables and returns its result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeward.functions import json as J
from lakeward.functions.layouts import THIRD_WEEK
from lakeward.operators import access as A
from lakeward.operators import control_changes as CC
from lakeward.operators import grants as G
from lakeward.operators import policy as P
from lakeward.operators.config import grant_config_tables
from lakeward.plans.catalog import publish_rows
from lakeward.plans.ingest import typed
from lakeward.session import multiplied, read_table, run_dir, stored
from lakeward.sources.control import read_control_file
from lakeward.sources.delimited import read_dialect

ENV = "dev"


def _t(spark, d, name):
    return read_table(spark, d, name)


def tag_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.define_tags(_t(spark, tables_dir, "tag_changes"))


def assignment_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.assign_tags(_t(spark, tables_dir, "assignment_changes"), tag_state(spark, tables_dir))


def filter_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.define_cell_filters(_t(spark, tables_dir, "filter_changes"))


def held(spark: SparkSession, tables_dir: str, kinds: list[str] | None = None) -> DataFrame:
    return G.held_permissions(_t(spark, tables_dir, "grant_changes"), _t(spark, tables_dir, "principals"),
                              filter_state(spark, tables_dir), _t(spark, tables_dir, "table_specs"), ENV, kinds)


def grants_of(spark: SparkSession, tables_dir: str, kinds: list[str] | None = None) -> DataFrame:
    return held(spark, tables_dir, kinds).select(*P.GRANT_COLUMNS)


# --- tags and filters ----------------------------------------------------------------------

def define_tags_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tag_state(spark, tables_dir)


def assign_tags_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return assignment_state(spark, tables_dir)


def assign_tag_rejects_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.assign_tag_rejects(_t(spark, tables_dir, "assignment_changes"), tag_state(spark, tables_dir))


def effective_tags_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.effective_tags(_t(spark, tables_dir, "table_specs"), assignment_state(spark, tables_dir))


# The tag expression searched for: every key must hold one of its listed values.
SEARCH_EXPRESSION = [("sensitivity", ["confidential", "restricted"]), ("zone", ["processing", "curated"])]


def search_tables_by_tags_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.search_tables_by_tags(assignment_state(spark, tables_dir), SEARCH_EXPRESSION)


def untagged_columns_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    specs = _t(spark, tables_dir, "table_specs")
    return P.untagged_columns(specs, P.effective_tags(specs, assignment_state(spark, tables_dir)))


def tag_coverage_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    specs = _t(spark, tables_dir, "table_specs")
    return P.tag_coverage(specs, P.effective_tags(specs, assignment_state(spark, tables_dir)))


def define_cell_filters_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return filter_state(spark, tables_dir)


# A cell filter over the typed third-week table: non-US citizens, without orientation or SSN.
CELL_FILTER = ("citizenship_country_code <> 'USA'",
               ["sexual_orientation", "social_security_number", "sexual_orientation_please_specify"])


def apply_cell_filter_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.apply_cell_filter(typed(spark, tables_dir, THIRD_WEEK), *CELL_FILTER)


def governed_read_job(spark: SparkSession, tables_dir: str, principal_id: int | None = None,
                      db: str = "reg_processing_dev", table_name: str = "student_reg_3wk_parquet") -> DataFrame:
    """What a principal may see of the typed third-week table through all its grants together.

    Without ``principal_id``, the one with the most rules on the table. Only that principal's rules
    for this one table come to the driver, where they become row and column expressions. The table's
    own logs hold filters that name columns it lacks; those show nothing.
    """
    filters = P.define_cell_filters(_t(spark, tables_dir, "enroll_filter_changes"))
    specs = _t(spark, tables_dir, "table_specs")
    own = G.held_permissions(_t(spark, tables_dir, "enroll_grant_changes"), _t(spark, tables_dir, "principals"),
                             filters, specs, ENV, ["FILTER"])
    columns = [c.name for c in THIRD_WEEK.typed_columns]
    listed = spark.createDataFrame([(db, table_name, c) for c in columns], "db string, table_name string, column_name string")
    # The table may also be granted as a whole or through tags, by the log of all tables.
    here = specs.where((F.col("db") == db) & (F.col("table_name") == table_name))
    tags = P.effective_tags(here, assignment_state(spark, tables_dir)).where("column_name is not null")
    every = G.held_permissions(_t(spark, tables_dir, "grant_changes"), _t(spark, tables_dir, "principals"),
                               filters, here, ENV, ["TABLE", "TAG"])
    access = A.readable(stored(own.unionByName(every), "held"), filters, listed, tags)
    rules = stored(A.select_rules(access, columns), "select-rules")
    if principal_id is None:
        most = rules.groupBy("principal_id").count().orderBy(F.desc("count"), "principal_id").first()
        principal_id = most["principal_id"] if most else None
    mine = [(r.filter_expression, r.excluded_columns) for r in rules.where(F.col("principal_id") == principal_id).collect()]
    rows = typed(spark, tables_dir, THIRD_WEEK)
    good = {None, *A.resolvable(rows, sorted({f for f, _ in mine if f is not None}))}
    return A.governed_read(rows, [rule for rule in mine if rule[0] in good])


def visible_cells_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each declared table with the third-week layout, how many rows each principal sees of each column."""
    names = [c.name for c in THIRD_WEEK.typed_columns]
    specs = _t(spark, tables_dir, "table_specs").dropDuplicates(["db", "table_name"])
    alike = F.transform("columns", lambda c: F.lower(c["name"])) == F.array(*[F.lit(n.lower()) for n in names])
    tables = stored(specs.where((F.col("table_type") == "EXTERNAL_TABLE") & alike), "third-week-tables")
    columns = tables.select("db", "table_name", F.explode(F.array(*[F.lit(n) for n in names])).alias("column_name"))
    tags = P.effective_tags(tables, assignment_state(spark, tables_dir)).where("column_name is not null")
    # Declared names may differ in case.
    own_name = {n.lower(): n for n in names}
    tags = tags.withColumn("column_name", F.create_map(*[F.lit(x) for pair in own_name.items() for x in pair])[F.lower("column_name")])
    replayed = stored(held(spark, tables_dir, ["TABLE", "FILTER", "TAG"]), "held")
    access = stored(A.readable(replayed, filter_state(spark, tables_dir), columns, tags), "readable")
    return A.visible_cells(typed(spark, tables_dir, THIRD_WEEK), access)


# --- grants --------------------------------------------------------------------------------

def resolve_principals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.resolve_principals(_t(spark, tables_dir, "grant_changes"), _t(spark, tables_dir, "principals"))


def current_grants_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return grants_of(spark, tables_dir)


def grant_by_tags_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return grants_of(spark, tables_dir, ["TAG"])


def grant_by_filter_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return grants_of(spark, tables_dir, ["FILTER"])


def grant_by_table_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return grants_of(spark, tables_dir, ["TABLE"])


def grant_location_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return grants_of(spark, tables_dir, ["LOCATION"])


def grant_tag_management_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return grants_of(spark, tables_dir, ["TAG_MANAGEMENT"])


def grant_rejects_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return G.grant_rejects(_t(spark, tables_dir, "grant_changes"), _t(spark, tables_dir, "principals"),
                           filter_state(spark, tables_dir), _t(spark, tables_dir, "table_specs"), ENV)


def grant_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return G.grant_history(_t(spark, tables_dir, "grant_changes"), _t(spark, tables_dir, "principals"),
                           filter_state(spark, tables_dir), _t(spark, tables_dir, "table_specs"), ENV)


def grant_config_tables_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Grants of permission documents; those of tables that no configuration lists are also kept as errors."""
    grants = stored(grant_config_tables(_t(spark, tables_dir, "config_docs"), ENV), "config-grants")
    _keep_rejects(grants.where("not granted").drop("granted"), "grant_config_tables")
    return grants


def permissions_by_type_job(spark: SparkSession, tables_dir: str, resource_type: str = "TABLE") -> DataFrame:
    return A.permissions_by_type(grants_of(spark, tables_dir), resource_type)


def _access(spark: SparkSession, tables_dir: str, tables: DataFrame) -> DataFrame:
    """Access to ``tables``; grants on other tables are left out before the replay."""
    filters = filter_state(spark, tables_dir).join(multiplied(tables.select("db", "table_name").distinct()),
                                                   ["db", "table_name"], "left_semi")
    replayed = G.held_permissions(_t(spark, tables_dir, "grant_changes"), _t(spark, tables_dir, "principals"), filters,
                                  tables, ENV, ["TABLE", "FILTER", "TAG"])
    return A.table_access(stored(replayed, "held"), assignment_state(spark, tables_dir), tables).select(
        "db", "table_name", "principal_id", "permission", "grantable", "via")


def table_permissions_job(spark: SparkSession, tables_dir: str, db: str = "reg_processing_u00001",
                          table_name: str = "advisor_note_00001") -> DataFrame:
    return _access(spark, tables_dir, _t(spark, tables_dir, "table_specs").where(
        (F.col("db") == db) & (F.col("table_name") == table_name)))


def access_matrix_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The access matrix of every declared table, published as ``access_reports.access_matrix``."""
    return publish_rows(_access(spark, tables_dir, _t(spark, tables_dir, "table_specs")),
                        "access_reports.access_matrix", f"{run_dir(spark, 'access_matrix')}/table")


def location_coverage_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.location_coverage(grants_of(spark, tables_dir, ["LOCATION"]), _t(spark, tables_dir, "table_specs"))


def sensitive_exposure_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    effective = P.effective_tags(_t(spark, tables_dir, "table_specs"), assignment_state(spark, tables_dir))
    return A.sensitive_exposure(stored(effective, "effective-tags"),
                                stored(held(spark, tables_dir, ["TABLE", "FILTER", "TAG"]), "held"),
                                filter_state(spark, tables_dir))


def export_permissions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = f"{run_dir(spark, 'export_permissions')}/snapshot"
    return A.export_permissions(grants_of(spark, tables_dir), out)


# --- control files -------------------------------------------------------------------------

def read_control_file_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_control_file(_t(spark, tables_dir, "control_lines"))


def read_dialect_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = _t(spark, tables_dir, "control_lines").where(F.col("file_name").startswith("control/data_cell_access_"))
    return read_dialect(lines, 6, sep="|", escape="\\", null_marker="NULL", skip_header=1)


def tag_file_changes(control: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Tag changes from create and delete control files, ordered by (file_name, line_no), and
    the rejected lines (file_name, line_no, reason)."""
    rows = read_control_file(control).where(F.col("kind").isin("create_lf_tag", "delete_lf_tag"))
    seq = F.struct("file_name", "line_no")
    values = J.string_array(F.col("fields")[1])
    changes = rows.select(
        seq.alias("seq"),
        F.when(F.col("kind") == "create_lf_tag", F.lit("CREATE")).otherwise(F.lit("DELETE")).alias("op"),
        F.col("fields")[0].alias("tag_key"),
        F.when(F.col("kind") == "create_lf_tag", values).alias("tag_values"),
        "file_name", "line_no", "kind")
    bad = (F.col("kind") == "create_lf_tag") & F.col("tag_values").isNull()
    rejects = changes.where(bad).select("file_name", "line_no", F.lit("malformed_values").alias("reason"))
    return changes.where(~bad).select("seq", "op", "tag_key", "tag_values"), rejects


def apply_tag_files_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    changes, rejects = tag_file_changes(_t(spark, tables_dir, "control_lines"))
    rejects.write.mode("overwrite").parquet(f"{run_dir(spark, 'apply_tag_files')}/rejects")
    return P.define_tags(changes)


def tag_access_grants(control: DataFrame, principals: DataFrame, env: str) -> tuple[DataFrame, DataFrame]:
    """GRANT changes from tag-access control files, and rejected lines with their reason."""
    rows = read_control_file(control).where(F.col("kind") == "lf_tag_access")
    f = F.col("fields")
    terms = []
    malformed = F.lit(False)
    for i in range(3):
        key, raw_values = f[1 + 2 * i], f[2 + 2 * i]
        used = key.isNotNull() & (key != "")
        vals = J.string_array(raw_values)
        malformed = malformed | (used & vals.isNull())
        terms.append(F.when(used, F.struct(key.alias("key"), vals.alias("values"))))
    perms, with_grant = J.string_array(f[7]), J.string_array(f[8])
    malformed = malformed | perms.isNull() | with_grant.isNull()
    role = P.fill_env(f[0], F.lit(env))
    parsed = rows.select("file_name", "line_no", role.alias("role"), malformed.alias("_bad"),
                         F.array_compact(F.array(*terms)).alias("tag_expr"),
                         perms.alias("permissions"), with_grant.alias("permissions_with_grant"))
    p = principals.select(F.col("role_name").alias("role"), "principal_id")
    resolved = parsed.join(p, "role", "left")
    reason = F.when(F.col("_bad"), F.lit("malformed_json")).when(F.col("principal_id").isNull(), F.lit("unknown_role"))
    resolved = resolved.withColumn("reason", reason)
    rejects = resolved.where(F.col("reason").isNotNull()).select("file_name", "line_no", "reason")
    grants = resolved.where(F.col("reason").isNull()).select(
        F.struct("file_name", "line_no").alias("seq"), F.lit("GRANT").alias("op"), "principal_id", "role",
        F.lit("TAG").alias("grant_kind"), P.tag_resource(F.col("tag_expr")).alias("resource"),
        "permissions", "permissions_with_grant",
        F.struct(F.lit(None).cast("string").alias("db"), F.lit(None).cast("string").alias("table_name"),
                 F.lit(None).cast("string").alias("filter_name"),
                 P.canonical_terms(F.col("tag_expr")).alias("terms")).alias("target"))
    return grants, rejects


def apply_policy_files_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    grants, rejects = tag_access_grants(_t(spark, tables_dir, "control_lines"), _t(spark, tables_dir, "principals"), ENV)
    rejects.write.mode("overwrite").parquet(f"{run_dir(spark, 'apply_policy_files')}/rejects")
    return P.replay_grants(grants).select(*P.GRANT_COLUMNS)


def _keep_rejects(rejects: DataFrame, job: str) -> None:
    rejects.write.mode("overwrite").parquet(f"{run_dir(rejects.sparkSession, job)}/rejects")


def apply_grant_files_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Permissions given by the control files for cell filters, locations and tag management."""
    grants, rejects = CC.grant_file_changes(_t(spark, tables_dir, "control_lines"), _t(spark, tables_dir, "principals"), ENV)
    _keep_rejects(rejects, "apply_grant_files")
    return P.replay_grants(grants).select(*P.GRANT_COLUMNS)


def apply_assignment_files_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tag assignments after the logged changes and then the control files."""
    tags = tag_state(spark, tables_dir)
    changes, rejects = CC.assignment_file_changes(
        _t(spark, tables_dir, "control_lines"), _t(spark, tables_dir, "assignment_changes"), tags)
    _keep_rejects(rejects, "apply_assignment_files")
    return P.assign_tags(changes, tags)


def apply_filter_files_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cell filters after the logged changes and then the control files, with their origin."""
    changes, rejects = CC.filter_file_changes(_t(spark, tables_dir, "control_lines"), _t(spark, tables_dir, "filter_changes"))
    _keep_rejects(rejects, "apply_filter_files")
    return CC.filters_with_origin(changes)
