"""Grants and revokes of every kind, turned into the permissions each principal holds.

Each grant kind names its resource differently; this module maps every change to one row per
(change, resource) and hands all kinds to the single replay in :mod:`lakeward.operators.policy`.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeward.operators.policy import (FILTER_KEY, GRANT_COLUMNS, GRANT_KEY, REVOKE, REVOKE_OPTION, canonical_terms,
                                       grant_events, location_resource, replay_grants, tag_resource, with_principals)
from lakeward.session import multiplied

KINDS = ["TAG", "FILTER", "TABLE", "LOCATION", "TAG_MANAGEMENT"]
_REPLAY = ["seq", "op", "principal_id", "role", "grant_kind", "resource", "permissions",
           "permissions_with_grant", "target"]


def resolved_changes(changes: DataFrame, principals: DataFrame) -> DataFrame:
    """Changes with the principal their role resolves to (NULL when the role is unknown)."""
    return with_principals(changes, principals)


def grant_target(**fields) -> F.Column:
    """What a grant applies to, for joins with tables, filters and tags; unset parts are NULL."""
    names = ["db", "table_name", "filter_name", "terms"]
    vals = {k: F.lit(None).cast("string") for k in names[:3]}
    vals["terms"] = F.lit(None).cast("array<struct<key:string,values:array<string>>>")
    vals.update(fields)
    return F.struct(*[vals[k].alias(k) for k in names])


def tag_targets(c: DataFrame, kind: str = "TAG") -> DataFrame:
    rows = c.where(F.col("grant_kind") == kind)
    return rows.withColumn("resource", tag_resource(F.col("tag_expr"))) \
        .withColumn("target", grant_target(terms=canonical_terms(F.col("tag_expr"))))


def _filter_names(filters: DataFrame) -> DataFrame:
    return multiplied(filters.select(*FILTER_KEY).distinct())


def filter_targets(c: DataFrame, filters: DataFrame) -> DataFrame:
    rows = c.where(F.col("grant_kind") == "FILTER")
    rows = rows.join(_filter_names(filters), FILTER_KEY, "left_semi")
    return rows.withColumn("resource", F.concat_ws(".", "db", "table_name", "filter_name")) \
        .withColumn("target", grant_target(db=F.col("db"), table_name=F.col("table_name"),
                                      filter_name=F.col("filter_name")))


def _name_anchors(specs: DataFrame) -> DataFrame:
    """Every prefix ('P') and suffix ('S') of every declared table name, for equi-joins."""
    t = specs.select("db", F.col("table_name").alias("_t")).distinct()
    cuts = F.sequence(F.lit(0), F.length("_t"))
    anchors = F.concat(
        F.transform(cuts, lambda i: F.struct(F.lit("P").alias("_kind"), F.left(F.col("_t"), i).alias("_anchor"))),
        F.transform(cuts, lambda i: F.struct(F.lit("S").alias("_kind"), F.right(F.col("_t"), i).alias("_anchor"))))
    return multiplied(t.select("db", "_t", F.explode(F.array_distinct(anchors)).alias("_a")).select(
        "db", "_t", "_a._kind", "_a._anchor"))


def table_targets(c: DataFrame, specs: DataFrame) -> DataFrame:
    """TABLE changes, one row per selected declared table.

    A change names a table, or (with table_name NULL) selects the tables of its database whose
    names start with table_prefix and end with table_suffix. The selection joins on the longer
    of the two as an exact prefix or suffix, so only candidate tables are ever paired with it.
    """
    rows = c.where(F.col("grant_kind") == "TABLE")
    tables = multiplied(specs.select("db", F.col("table_name").alias("_t")).distinct())
    named = rows.where(F.col("table_name").isNotNull()).join(
        tables, (rows["db"] == tables["db"]) & (rows["table_name"] == tables["_t"])).drop(tables["db"])
    p = F.coalesce(F.col("table_prefix"), F.lit(""))
    s = F.coalesce(F.col("table_suffix"), F.lit(""))
    by_pattern = rows.where(F.col("table_name").isNull()).withColumns({
        "_p": p, "_s": s,
        "_kind": F.when(F.length(p) >= F.length(s), F.lit("P")).otherwise(F.lit("S")),
        "_anchor": F.when(F.length(p) >= F.length(s), p).otherwise(s)})
    matched = (by_pattern.join(_name_anchors(specs), ["db", "_kind", "_anchor"])
               .where(F.col("_t").startswith(F.col("_p")) & F.col("_t").endswith(F.col("_s")))
               .drop("_p", "_s", "_kind", "_anchor"))
    sel = named.unionByName(matched)
    return sel.withColumn("resource", F.concat_ws(".", "db", "_t")) \
        .withColumn("target", grant_target(db=F.col("db"), table_name=F.col("_t"))).drop("_t")


def location_targets(c: DataFrame) -> DataFrame:
    rows = c.where(F.col("grant_kind") == "LOCATION")
    loc = location_resource(F.col("location"), F.col("env"))
    return rows.withColumn("resource", loc).withColumn("target", grant_target())


def targeted_changes(changes: DataFrame, principals: DataFrame, filters: DataFrame, specs: DataFrame,
                     env: str, kinds: list[str] | None = None) -> DataFrame:
    """Changes of the chosen kinds by known principals, one row per change and resource."""
    kinds = kinds or KINDS
    c = resolved_changes(changes, principals).where(F.col("principal_id").isNotNull())
    parts = []
    if "TAG" in kinds:
        parts.append(tag_targets(c))
    if "FILTER" in kinds:
        parts.append(filter_targets(c, filters))
    if "TABLE" in kinds:
        parts.append(table_targets(c, specs))
    if "LOCATION" in kinds:
        parts.append(location_targets(c))
    if "TAG_MANAGEMENT" in kinds:
        parts.append(tag_targets(c.where(F.col("env") == env), "TAG_MANAGEMENT"))
    out = parts[0].select(*_REPLAY)
    for p in parts[1:]:
        out = out.unionByName(p.select(*_REPLAY))
    return out


def held_permissions(changes: DataFrame, principals: DataFrame, filters: DataFrame, specs: DataFrame,
                     env: str, kinds: list[str] | None = None) -> DataFrame:
    """Permissions held now, with the ``target`` struct describing each resource."""
    return replay_grants(targeted_changes(changes, principals, filters, specs, env, kinds))


def current_grants(changes: DataFrame, principals: DataFrame, filters: DataFrame, specs: DataFrame,
                   env: str, kinds: list[str] | None = None) -> DataFrame:
    """One row per permission a principal holds: principal_id, role, grant_kind, resource,
    permission, grantable."""
    return held_permissions(changes, principals, filters, specs, env, kinds).select(*GRANT_COLUMNS)


def grant_history(changes: DataFrame, principals: DataFrame, filters: DataFrame, specs: DataFrame,
                  env: str) -> DataFrame:
    """Who held which permission from when to when: one row per unbroken span.

    A span runs from the change that granted a permission (from_seq, granted_at) to the one that revoked it
    (until_seq, revoked_at; NULL while it is held). Granting what is held, revoking what is not, and revoking
    the grant option change nothing.
    """
    moments = changes.withColumn("seq", F.struct("seq", "changed_at"))
    events = (grant_events(targeted_changes(moments, principals, filters, specs, env)).where(F.col("event") != REVOKE_OPTION)
              .select(*GRANT_KEY, "seq", (F.col("event") != REVOKE).alias("held")))
    in_order = Window.partitionBy(*GRANT_KEY).orderBy("seq")
    turns = (events.withColumn("before", F.coalesce(F.lag("held").over(in_order), F.lit(False)))
             .where("held <> before").withColumn("until", F.lead("seq").over(in_order)).where("held"))
    return turns.select(*GRANT_KEY, F.col("seq.seq").alias("from_seq"), F.col("seq.changed_at").alias("granted_at"),
                        F.col("until.seq").alias("until_seq"), F.col("until.changed_at").alias("revoked_at"))


def grant_rejects(changes: DataFrame, principals: DataFrame, filters: DataFrame, specs: DataFrame,
                  env: str) -> DataFrame:
    """Changes skipped for a reason other than environment: seq and the first reason."""
    c = resolved_changes(changes, principals)
    c = c.where(~((F.col("grant_kind") == "TAG_MANAGEMENT") & (F.col("env") != env)))
    known = c.where(F.col("principal_id").isNotNull())
    # Each kind is only joined with what it names, so no task gets all the changes that name nothing of the sort.
    unlisted = known.where(F.col("grant_kind") == "FILTER").join(_filter_names(filters), FILTER_KEY, "left_anti")
    of_tables = known.where(F.col("grant_kind") == "TABLE")
    unselected = of_tables.join(multiplied(table_targets(of_tables, specs).select("seq").distinct()), "seq", "left_anti")
    found = [(c.where(F.col("principal_id").isNull()), "unknown_role"), (unlisted, "unknown_filter"), (unselected, "empty_selection")]
    return reduce(DataFrame.unionByName, [rows.select("seq", F.lit(reason).alias("reason")) for rows, reason in found])
