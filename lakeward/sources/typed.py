"""The typed, columnar zone: partitioned Parquet, plus other storage formats and layouts."""

from __future__ import annotations

import re
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeward.sources.delimited import HIVE_NULL


def read_typed(spark: SparkSession, path: str, schema: T.StructType, where: Column | str | None = None,
               columns: list[str] | None = None) -> DataFrame:
    """Scan the typed zone with its declared schema; partition keys stay strings.

    A filter on partition keys prunes folders, other filters are pushed to the Parquet reader,
    and only ``columns`` are read.
    """
    df = spark.read.schema(schema).option("basePath", path).parquet(path)
    if where is not None:
        df = df.where(where)
    if columns is not None:
        df = df.select(*columns)
    return df


def write_partitioned(df: DataFrame, path: str, partition_cols: list[str], compression: str = "snappy") -> None:
    """Write ``df`` under ``key=value`` folders, replacing only the partitions it holds.

    Rows are rebalanced by partition key first: AQE splits a hot partition over several tasks
    and packs small ones together, so each folder gets a few large files instead of one file
    per task. Rewriting the same rows gives the same folders.
    """
    (df.hint("rebalance", *partition_cols)
     .write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .option("compression", compression)
     .partitionBy(*partition_cols)
     .parquet(path))


def partition_predicate(partitions: list[dict[str, str]]) -> Column:
    """A filter selecting the listed partitions, each a mapping of key to value."""
    if not partitions:
        return F.lit(False)
    pred = F.lit(False)
    for p in partitions:
        term = F.lit(True)
        for k, v in p.items():
            term = term & (F.col(k) == F.lit(v))
        pred = pred | term
    return pred


# Compression used by each storage format unless a table property says otherwise.
DEFAULT_COMPRESSION = {"textfile": "none", "parquet": "snappy", "orc": "zlib"}


# How a text table writes what would end a field or a line; None is the separator. The backslash comes first, so
# that the others are not written twice, and is read last.
ESCAPES = {"\\": "\\s", None: "\\p", "\n": "\\n", "\r": "\\r"}


def to_delimited_text(df: DataFrame, sep: str = "|", null_marker: str = HIVE_NULL,
                      partition_cols: list[str] | None = None) -> DataFrame:
    """One text line per row, fields joined by ``sep`` and NULL written as the null marker.

    In a value, a backslash, the separator and line ends are written as an escape sequence.
    """
    partition_cols = partition_cols or []
    data = [f for f in df.schema.fields if f.name not in partition_cols]

    def text(f: T.StructField) -> Column:
        value = F.col(f.name).cast("string")
        if isinstance(f.dataType, T.StringType):
            for plain, written in ESCAPES.items():
                value = F.replace(value, F.lit(plain or sep), F.lit(written))
        return F.coalesce(value, F.lit(null_marker))

    line = F.concat_ws(sep, *map(text, data))
    return df.select(line.alias("value"), *partition_cols)


def from_delimited_text(text: DataFrame, schema: T.StructType, sep: str = "|", null_marker: str = HIVE_NULL,
                        partition_cols: list[str] | None = None) -> DataFrame:
    """Typed rows back from lines written by :func:`to_delimited_text`."""
    partition_cols = partition_cols or []
    data = [f for f in schema.fields if f.name not in partition_cols]
    parts = F.split(F.col("value"), re.escape(sep), -1)
    cols = []
    for i, f in enumerate(data):
        v = raw = F.get(parts, i)
        if isinstance(f.dataType, T.StringType):
            for plain, written in reversed(ESCAPES.items()):
                v = F.replace(v, F.lit(written), F.lit(plain or sep))
        cols.append(F.when(raw != F.lit(null_marker), v).cast(f.dataType).alias(f.name))
    return text.select(*cols, *partition_cols)


def stored_as(spark: SparkSession, df: DataFrame, table: str, fmt: str, path: str,
              partition_cols: list[str] | None = None, compression: str | None = None) -> DataFrame:
    """Write ``df`` as a catalog table stored as text, Parquet or ORC, and return it read back.

    A text table stores one delimited line per row (NULL as ``\\N``) and is read back through
    the same positional split as the raw zone, then cast to ``df``'s schema.
    """
    fmt_l = fmt.lower()
    if fmt_l not in DEFAULT_COMPRESSION:
        raise ValueError(f"unsupported storage format {fmt!r}; supported: {sorted(DEFAULT_COMPRESSION)}")
    partition_cols = partition_cols or []
    codec = compression or DEFAULT_COMPRESSION[fmt_l]
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    out = to_delimited_text(df, partition_cols=partition_cols) if fmt_l == "textfile" else df
    writer = out.write.mode("overwrite").option("compression", codec).option("path", path)
    if partition_cols:
        writer = writer.partitionBy(*partition_cols)
    writer.format("text" if fmt_l == "textfile" else fmt_l).saveAsTable(table)
    back = spark.table(table)
    if fmt_l == "textfile":
        back = from_delimited_text(back, df.schema, partition_cols=partition_cols)
    return back.select(*df.columns)


def compared_rows(written: DataFrame, copies: list[DataFrame]) -> list[tuple[int, int, bool]]:
    """For each copy of ``written``: the rows of both, and whether they are the same rows as multisets.

    NULL equals NULL, and columns are matched by position. Equal rows of all tables are counted together,
    so each table is read and shuffled once.
    """
    names = [f"c{i}" for i in range(len(written.columns))]
    sides = [df.toDF(*names).withColumn("side", F.lit(i)) for i, df in enumerate([written, *copies])]
    counts = reduce(DataFrame.union, sides).groupBy(*names).agg(
        *[F.count_if(F.col("side") == i).alias(f"n{i}") for i in range(len(sides))])
    found = counts.agg(*[F.coalesce(F.sum(f"n{i}"), F.lit(0)).alias(f"rows{i}") for i in range(len(sides))],
                       *[F.coalesce(F.bool_and(F.col(f"n{i}") == F.col("n0")), F.lit(True)).alias(f"same{i}")
                         for i in range(1, len(sides))]).first()
    return [(found["rows0"], found[f"rows{i}"], found[f"same{i}"]) for i in range(1, len(sides))]


def same_rows(a: DataFrame, b: DataFrame) -> bool:
    """True when ``a`` and ``b`` hold the same rows as multisets (NULL equal to NULL)."""
    return compared_rows(a, [b])[0][2]


BUCKET_ROWS = 4_000_000  # rows that one bucket holds where the number of buckets is left open


def write_bucketed(df: DataFrame, table: str, cols: list[str], n: int | None, path: str,
                   fmt: str = "parquet") -> DataFrame:
    """Publish ``df`` as an external catalog table hash-bucketed on ``cols`` into ``n`` buckets.

    Later joins and aggregations on the bucket columns read the buckets in place instead of
    shuffling. Without ``n``, it follows from the number of rows, as a power of two, so that tables of
    different sizes can still be joined bucket by bucket. Rows move to the task of their bucket first,
    which writes it as one file. Spark's bucket hash is not Hive's, so other engines see an unbucketed table.
    """
    spark = df.sparkSession
    if n is None:
        n = 1 << max(0, -(-df.count() // BUCKET_ROWS) - 1).bit_length()
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    # Shuffles and buckets use the same hash.
    (df.repartition(n, *cols).write.mode("overwrite").format(fmt).bucketBy(n, *cols).sortBy(*cols)
     .option("path", path).saveAsTable(table))
    return spark.table(table)


def _template_regex(template: str, keys: list[str]) -> str:
    pattern = re.escape(template.strip("/"))
    for k in keys:
        pattern = pattern.replace(re.escape("{" + k + "}"), "([^/]+)")
    return "/" + pattern + "/[^/]*$"


def domain_values(domain) -> list[str]:
    """Values of one projected key: an enumerated list, or an inclusive integer ``range`` tuple."""
    if isinstance(domain, dict) and domain.get("type") == "integer":
        lo, hi = int(domain["range"][0]), int(domain["range"][1])
        width = int(domain.get("digits", 0))
        return [str(v).zfill(width) for v in range(lo, hi + 1)]
    return [str(v) for v in domain]


def projected_glob(root: str, template: str, domains: dict) -> str:
    """One path pattern that matches every folder the template names inside the domains, and no other."""
    path = template.strip("/")
    for key, domain in domains.items():
        values = [re.sub(r"([\\\[\]{}*?,^])", r"\\\1", v) for v in domain_values(domain)]
        path = path.replace("{" + key + "}", "{" + ",".join(values) + "}")
    return f"{root.rstrip('/')}/{path}"


def read_projected(spark: SparkSession, root: str, template: str, domains: dict,
                   schema: T.StructType) -> DataFrame:
    """Read Parquet folders laid out by a path template instead of ``key=value`` names.

    ``template`` names keys in braces, such as ``{year}/{term}/{campus}``; ``domains`` gives each
    key's values. Only folders inside the domains are listed and read; the keys are taken from
    each file's path and stay strings. All folders are found by one listing.
    """
    keys = list(domains)
    try:
        df = spark.read.schema(schema).parquet(projected_glob(root, template, domains))
    except AnalysisException as failure:
        if failure.getCondition() != "PATH_NOT_FOUND":
            raise
        empty = T.StructType(schema.fields + [T.StructField(k, T.StringType()) for k in keys])
        return spark.createDataFrame([], empty)
    in_path_order = sorted(keys, key=lambda k: template.index("{" + k + "}"))
    rx = _template_regex(template, in_path_order)
    path_col = F.col("_metadata.file_path")
    group = {k: i + 1 for i, k in enumerate(in_path_order)}
    return df.select(*schema.fieldNames(), *[F.regexp_extract(path_col, rx, group[k]).alias(k) for k in keys])
