"""Current permissions maintained from a stream of grant changes.

Changes may arrive in any order of ``seq``. The permission state is a streaming aggregation of
``max_by`` over ``seq`` per (principal, kind, resource, permission): the result only depends on
which change is latest per key, not on arrival order, and the aggregation state lives in the
checkpoint, so a restart neither loses nor repeats a change. The published state lies in folders by the
hash of its key. A micro-batch only holds the keys that it changed, and rewrites only their folders;
writing a batch again after a failure gives the same state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeward.operators import grants as G
from lakeward.operators import policy as P
from lakeward.session import multiplied, stored
from lakeward.sources.typed import write_partitioned


STATE_FOLDERS = 64
STATE = ("principal_id bigint, role string, grant_kind string, resource string, permission string, grantable boolean, "
         "held boolean, folder int")


def grant_change_schema() -> T.StructType:
    term = T.StructType([T.StructField("key", T.StringType()), T.StructField("values", T.ArrayType(T.StringType()))])
    s = T.StringType()
    return T.StructType([
        T.StructField("seq", T.LongType()), T.StructField("op", s), T.StructField("grant_kind", s),
        T.StructField("env", s), T.StructField("role_name", s), T.StructField("tag_expr", T.ArrayType(term)),
        T.StructField("filter_name", s), T.StructField("db", s), T.StructField("table_name", s),
        T.StructField("table_prefix", s), T.StructField("table_suffix", s), T.StructField("location", s),
        T.StructField("permissions", T.ArrayType(s)), T.StructField("permissions_with_grant", T.ArrayType(s)),
        T.StructField("changed_at", T.TimestampType()),
    ])


def policy_change_stream(spark: SparkSession, source: str, out: str, checkpoint: str, principals: DataFrame,
                         filters: DataFrame, specs: DataFrame, env: str, fmt: str = "parquet") -> None:
    """Fold all grant change files present in ``source`` into the permission state at ``out``.

    Runs until the files present at start are processed, then stops; call again for later
    arrivals. Principals, filters and declared tables are joined as static tables.
    """
    changes = spark.readStream.schema(grant_change_schema()).format(fmt).load(source)
    events = P.grant_events(G.targeted_changes(changes, principals, filters, specs, env))
    state = events.groupBy(*P.GRANT_KEY, "role").agg(*P.grant_state_aggregates())

    folder = F.pmod(F.xxhash64(*P.GRANT_KEY), F.lit(STATE_FOLDERS)).cast("int")
    held = F.coalesce(F.col("_hold").isin(P.GRANT, P.GRANT_WITH_OPTION), F.lit(False))
    grantable = held & F.coalesce(F.col("_opt") == P.GRANT_WITH_OPTION, F.lit(False))

    def publish(batch: DataFrame, batch_id: int) -> None:
        # Permissions no longer held keep a row, so that no touched folder is left without rows.
        changed = stored(batch.select("principal_id", "role", "grant_kind", "resource", "permission", grantable.alias("grantable"),
                                      held.alias("held"), folder.alias("folder")), "changed-permissions")
        touched = [r["folder"] for r in changed.select("folder").distinct().collect()]
        before = _state(batch.sparkSession, out).where(F.col("folder").isin(touched))
        same = [before[k].eqNullSafe(changed[k]) for k in P.GRANT_KEY]
        write_partitioned(before.join(multiplied(changed), same, "left_anti").unionByName(changed), out, ["folder"])

    (state.writeStream.outputMode("update").foreachBatch(publish)
     .option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination())


def _state(spark: SparkSession, out: str) -> DataFrame:
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(out)
    if not folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(folder):
        return spark.createDataFrame([], STATE)
    return spark.read.schema(STATE).parquet(out)


def current_permissions(spark: SparkSession, out: str) -> DataFrame:
    """The permissions held now, from the state kept by :func:`policy_change_stream`."""
    return _state(spark, out).where("held").drop("held", "folder")
