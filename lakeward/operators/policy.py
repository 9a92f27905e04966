"""Access policy as tables: tags, tag assignments, cell filters and grants, replayed from change logs.

Administrators submit changes as rows ordered by ``seq``. Each replay reduces a log to its final
state with order-aware aggregates (``max_by`` over ``seq``) per key, which are combined map-side
and need no window over a whole log and no per-row driver work. Because the state only depends
on which change is latest per key, the same reduction serves a stream that delivers changes out
of order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeward.session import multiplied

# --- tags ----------------------------------------------------------------------------------


def define_tags(changes: DataFrame) -> DataFrame:
    """The tag vocabulary after replaying CREATE and DELETE changes in ``seq`` order.

    CREATE makes the key exist and adds its values; DELETE removes the key and all its values.
    A key with no value is listed once with tag_value NULL. Keys and values are exact text.
    """
    deletes = (changes.where(F.col("op") == "DELETE").groupBy("tag_key")
               .agg(F.max("seq").alias("_deleted_at")))
    live = (changes.where(F.col("op") == "CREATE").join(deletes, "tag_key", "left")
            .where(F.col("_deleted_at").isNull() | (F.col("seq") > F.col("_deleted_at"))))
    values = (live.select("tag_key", F.explode_outer(F.coalesce("tag_values", F.array().cast("array<string>")))
                          .alias("tag_value")))
    per_key = values.groupBy("tag_key").agg(F.count("tag_value").alias("_n"))
    with_values = values.where(F.col("tag_value").isNotNull()).distinct()
    empty_keys = per_key.where(F.col("_n") == 0).select("tag_key", F.lit(None).cast("string").alias("tag_value"))
    return with_values.unionByName(empty_keys)


ASSIGNMENT_TARGET = ["db", "table_name", "column_name", "tag_key"]


def _valid_assignments(changes: DataFrame, tags: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Changes split into applicable ones and rejects (seq, reason)."""
    rtype = F.upper(F.col("resource_type"))
    one_value = F.coalesce(F.size("tag_values") == 1, F.lit(False))
    c = (changes.dropDuplicates(["seq"])
         .withColumn("tag_value", F.when(one_value, F.col("tag_values")[0])))
    defined = tags.where(F.col("tag_value").isNotNull()).select("tag_key", "tag_value").distinct() \
        .withColumn("_defined", F.lit(True))
    c = c.join(defined, ["tag_key", "tag_value"], "left")
    reason = (F.when(~rtype.isin("TABLE", "COLUMNS"), F.lit("resource_type"))
              .when(~one_value, F.lit("value_count"))
              .when(F.col("_defined").isNull(), F.lit("undefined_tag")))
    c = c.withColumn("_reason", reason)
    rejects = c.where(F.col("_reason").isNotNull()).select("seq", F.col("_reason").alias("reason"))
    valid = c.where(F.col("_reason").isNull())
    targets = valid.select(
        "seq", "op", "db", F.col("resource_name").alias("table_name"), "tag_key", "tag_value",
        F.explode(F.when(F.upper(F.col("resource_type")) == "TABLE", F.array(F.lit(None).cast("string")))
                  .otherwise(F.coalesce("column_names", F.array().cast("array<string>")))).alias("column_name"))
    return targets, rejects


def assign_tags(changes: DataFrame, tags: DataFrame) -> DataFrame:
    """Tags attached to tables and columns after replaying ADD and REMOVE changes.

    ADD sets the target's value for a key; REMOVE deletes it only when the current value equals
    the given one. column_name is NULL for table-level tags.
    """
    targets, _ = _valid_assignments(changes, tags)
    key = [F.col(k) for k in ASSIGNMENT_TARGET]
    adds = (targets.where(F.col("op") == "ADD").groupBy(*key)
            .agg(F.max_by("tag_value", "seq").alias("tag_value"), F.max("seq").alias("_added_at")))
    removes = multiplied(targets.where(F.col("op") == "REMOVE").select(
        *[F.col(k).alias("_r_" + k) for k in ASSIGNMENT_TARGET], F.col("tag_value").alias("_r_value"),
        F.col("seq").alias("_r_seq")))
    cond = [adds[k].eqNullSafe(removes["_r_" + k]) for k in ASSIGNMENT_TARGET]
    cond += [adds["tag_value"] == removes["_r_value"], removes["_r_seq"] > adds["_added_at"]]
    return adds.join(removes, cond, "left_anti").select(*ASSIGNMENT_TARGET, "tag_value")


def assign_tag_rejects(changes: DataFrame, tags: DataFrame) -> DataFrame:
    """Assignment changes that were refused: seq and the first reason that applies."""
    return _valid_assignments(changes, tags)[1]


def declared_columns(specs: DataFrame) -> DataFrame:
    """One row per declared data column: db, table_name, column_name, position (0-based)."""
    return multiplied(specs.dropDuplicates(["db", "table_name"])
                      .select("db", "table_name", "table_type", F.posexplode("columns").alias("position", "c"))
                      .select("db", "table_name", "table_type", F.col("c.name").alias("column_name"),
                              F.col("position").cast("int").alias("position")))


def effective_tags(specs: DataFrame, assignments: DataFrame) -> DataFrame:
    """Tags in force on each declared table and each of its data columns.

    A column carries its own value for a key, else its table's (``inherited`` true). Column
    names match in lower case; output keeps the declared name.
    """
    tables = multiplied(specs.select("db", "table_name").distinct())
    table_tags = (assignments.where(F.col("column_name").isNull())
                  .join(tables, ["db", "table_name"], "left_semi")
                  .select("db", "table_name", "tag_key", "tag_value"))
    cols = declared_columns(specs).select("db", "table_name", "column_name", F.lower("column_name").alias("_lc"))
    own = (assignments.where(F.col("column_name").isNotNull())
           .groupBy("db", "table_name", F.lower("column_name").alias("_lc"), "tag_key")
           .agg(F.min("tag_value").alias("own_value")))
    own_rows = cols.join(own, ["db", "table_name", "_lc"])
    inherited = cols.join(table_tags, ["db", "table_name"]).select(
        "db", "table_name", "column_name", "_lc", "tag_key", F.col("tag_value").alias("table_value"))
    column_rows = (own_rows.join(inherited, ["db", "table_name", "column_name", "_lc", "tag_key"], "full")
                   .select("db", "table_name", "column_name", "tag_key",
                           F.coalesce("own_value", "table_value").alias("tag_value"),
                           F.col("own_value").isNull().alias("inherited")))
    table_rows = table_tags.select("db", "table_name", F.lit(None).cast("string").alias("column_name"),
                                   "tag_key", "tag_value", F.lit(False).alias("inherited"))
    return table_rows.unionByName(column_rows)


def tag_expression(terms: list[tuple[str, list[str]]], spark) -> DataFrame:
    """A tag expression (key, allowed values) as rows of (tag_key, tag_value)."""
    rows = [(k, v) for k, values in terms for v in values]
    return spark.createDataFrame(rows, "tag_key string, tag_value string")


def search_tables_by_tags(assignments: DataFrame, terms: list[tuple[str, list[str]]]) -> DataFrame:
    """Tables whose table-level tags satisfy every term (any listed value for the term's key)."""
    n_terms = len({k for k, _ in terms})
    expr = F.broadcast(tag_expression(terms, assignments.sparkSession))
    return (assignments.where(F.col("column_name").isNull())
            .join(expr, ["tag_key", "tag_value"])
            .groupBy("db", "table_name").agg(F.count_distinct("tag_key").alias("_keys"))
            .where(F.col("_keys") == n_terms).select("db", "table_name"))


def untagged_columns(specs: DataFrame, effective: DataFrame, tag_key: str = "sensitivity") -> DataFrame:
    """Declared data columns of external tables with no effective value for ``tag_key``."""
    tagged = effective.where((F.col("tag_key") == tag_key) & F.col("column_name").isNotNull())
    cols = declared_columns(specs).where(F.col("table_type") == "EXTERNAL_TABLE")
    return (cols.join(tagged, ["db", "table_name", "column_name"], "left_anti")
            .select("db", "table_name", "column_name", "position"))


# --- cell filters --------------------------------------------------------------------------

FILTER_KEY = ["db", "table_name", "filter_name"]


def define_cell_filters(changes: DataFrame) -> DataFrame:
    """Cell filters in force after replaying CREATE and DELETE changes in ``seq`` order."""
    last = changes.groupBy(*FILTER_KEY).agg(
        F.max_by(F.struct("op", "filter_expression", "excluded_columns", "seq"), "seq").alias("_last"))
    return (last.where(F.col("_last.op") == "CREATE")
            .select(*FILTER_KEY, F.col("_last.filter_expression").alias("filter_expression"),
                    F.col("_last.excluded_columns").alias("excluded_columns"),
                    F.col("_last.seq").alias("defined_seq")))


# --- principals and grants -----------------------------------------------------------------


def fill_env(text: Column, env: Column, every: bool = False) -> Column:
    """Replace the first (or every) ``{env}`` in ``text`` with ``env``."""
    if every:
        return F.replace(text, F.lit("{env}"), env)
    pos = F.instr(text, "{env}")
    return F.when(pos > 0, F.overlay(text, env, pos, F.lit(5))).otherwise(text)


def location_resource(location: Column, env: Column) -> Column:
    """A granted storage path: every ``{env}`` filled in, trailing slashes removed."""
    return F.regexp_replace(fill_env(location, env, every=True), "/+$", "")


def with_principals(changes: DataFrame, principals: DataFrame) -> DataFrame:
    """Changes with ``role`` (the role each names for its environment) and ``principal_id``.

    Tag-management changes name their role literally; others replace the first ``{env}``. The
    principal is the one whose role_name equals the role exactly; NULL when there is none.
    """
    role = F.when(F.col("grant_kind") == "TAG_MANAGEMENT", F.col("role_name")).otherwise(
        fill_env(F.col("role_name"), F.col("env")))
    p = multiplied(principals.select(F.col("role_name").alias("role"), "principal_id"))
    return changes.withColumn("role", role).join(p, "role", "left")


def resolve_principals(changes: DataFrame, principals: DataFrame) -> DataFrame:
    """seq, the role each change names for its environment, and its principal id (NULL if unknown)."""
    return with_principals(changes, principals).select("seq", "role", "principal_id")


def canonical_terms(terms: Column) -> Column:
    """Tag expression terms sorted by key, each key's distinct values sorted."""
    return F.array_sort(F.transform(F.coalesce(terms, F.array()), lambda t: F.struct(
        t["key"].alias("key"),
        F.array_sort(F.array_distinct(F.coalesce(t["values"], F.array().cast("array<string>")))).alias("values"))))


def tag_resource(terms: Column) -> Column:
    """A canonical tag expression written ``key=v1,v2;key2=v3``."""
    return F.array_join(F.transform(canonical_terms(terms),
                                    lambda t: F.concat(t["key"], F.lit("="), F.array_join(t["values"], ","))), ";")


# Grant events, as small integers so the replay aggregates with fixed-width hash buffers.
GRANT, GRANT_WITH_OPTION, REVOKE, REVOKE_OPTION = 1, 2, 3, 4


def grant_events(changes: DataFrame) -> DataFrame:
    """One event per (change, permission): grant, grant with option, revoke, or revoke of the
    grant option only (a revoke naming a permission only in permissions_with_grant)."""
    perms = F.array_distinct(F.coalesce("permissions", F.array().cast("array<string>")))
    with_grant = F.array_distinct(F.coalesce("permissions_with_grant", F.array().cast("array<string>")))
    granted = F.transform(perms, lambda p: F.struct(
        p.alias("permission"),
        F.when(F.array_contains(with_grant, p), F.lit(GRANT_WITH_OPTION)).otherwise(F.lit(GRANT)).alias("event")))
    revoked = F.concat(
        F.transform(perms, lambda p: F.struct(p.alias("permission"), F.lit(REVOKE).alias("event"))),
        F.transform(F.array_except(with_grant, perms),
                    lambda p: F.struct(p.alias("permission"), F.lit(REVOKE_OPTION).alias("event"))))
    events = F.when(F.col("op") == "GRANT", granted).when(F.col("op") == "REVOKE", revoked)
    return changes.withColumn("_e", F.explode(events)).withColumn("permission", F.col("_e.permission")) \
        .withColumn("event", F.col("_e.event")).drop("_e")


GRANT_KEY = ["principal_id", "grant_kind", "resource", "permission"]


def grant_state_aggregates() -> list[Column]:
    """The latest hold-changing and option-changing event per key, by ``seq``."""
    hold = F.col("event").isin(GRANT, GRANT_WITH_OPTION, REVOKE)
    opt = F.col("event").isin(GRANT_WITH_OPTION, REVOKE, REVOKE_OPTION)
    return [F.max_by(F.when(hold, F.col("event")), F.when(hold, F.col("seq"))).alias("_hold"),
            F.max_by(F.when(opt, F.col("event")), F.when(opt, F.col("seq"))).alias("_opt")]


def held_from_state(state: DataFrame) -> DataFrame:
    """Held permissions from the per-key latest events."""
    return (state.where(F.col("_hold").isin(GRANT, GRANT_WITH_OPTION))
            .withColumn("grantable", F.coalesce(F.col("_opt") == GRANT_WITH_OPTION, F.lit(False)))
            .drop("_hold", "_opt"))


def replay_grants(targeted: DataFrame) -> DataFrame:
    """Permissions held after replaying grants and revokes in ``seq`` order.

    ``targeted`` has one row per change and resource: seq (any orderable value), op,
    principal_id, role, grant_kind, resource, permissions, permissions_with_grant, and a
    ``target`` struct describing the resource. Role and target depend only on the principal and
    the resource, so they ride along as grouping keys.

    A permission is held when its latest grant or revoke is a grant; it is grantable when its
    latest grant-with-option, revoke or option revoke is a grant-with-option.
    """
    state = grant_events(targeted).groupBy(*GRANT_KEY, "role", "target").agg(*grant_state_aggregates())
    return held_from_state(state).select("principal_id", "role", "grant_kind", "resource", "permission",
                                         "grantable", "target")


GRANT_COLUMNS = ["principal_id", "role", "grant_kind", "resource", "permission", "grantable"]


def tag_coverage(specs: DataFrame, effective: DataFrame, tag_key: str = "sensitivity") -> DataFrame:
    """Per database: external tables, their data columns, and how many carry ``tag_key``
    (directly or through their table), as a count and a share."""
    cols = declared_columns(specs).where(F.col("table_type") == "EXTERNAL_TABLE")
    tagged = (effective.where((F.col("tag_key") == tag_key) & F.col("column_name").isNotNull())
              .select("db", "table_name", "column_name").distinct().withColumn("_tagged", F.lit(1)))
    joined = cols.join(tagged, ["db", "table_name", "column_name"], "left")
    return (joined.groupBy("db").agg(
        F.count_distinct("table_name").cast("bigint").alias("tables"),
        F.count(F.lit(1)).cast("bigint").alias("columns"),
        F.coalesce(F.sum("_tagged"), F.lit(0)).cast("bigint").alias("tagged_columns"))
        .withColumn("tagged_share", F.col("tagged_columns") / F.col("columns")))
