"""Raw all-string enrollment rows to the typed layout.

One ``select`` does the whole conversion: the record type code is dropped, four fields are
renamed, numbers are cast with ``try_cast`` and strings are checked against their ``varchar``
length. A blank number (empty or spaces) is NULL and not an error. A bad or out-of-range number,
or an over-long string, is an invalid value; ``on_error`` decides what happens to it:

* ``"null"``: the value becomes NULL (the default, what the typed tables hold);
* ``"reject"``: :func:`conform_with_rejects` returns the rows with invalid values apart, with
  the names of the offending columns;
* ``"fail"``: the job stops at the first invalid value.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeward.functions.layouts import PARTITION_KEYS, Layout, TypedColumn


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def typed_sql(raw: str, col: TypedColumn) -> str:
    """SQL for the typed value of one raw field; NULL when blank, bad or out of range."""
    if col.hive_type == "string":
        return raw
    n = col.max_length
    if n is not None:
        return f"CASE WHEN length({raw}) <= {n} THEN {raw} END"
    return f"CASE WHEN trim({raw}) != '' THEN try_cast({raw} AS {col.spark_type.simpleString()}) END"


def invalid_sql(raw: str, col: TypedColumn) -> str:
    """SQL that is true when the raw field holds a value that could not be typed."""
    if col.hive_type == "string":
        return "false"
    n = col.max_length
    if n is not None:
        return f"coalesce(length({raw}) > {n}, false)"
    return (f"({raw} IS NOT NULL AND trim({raw}) != '' AND "
            f"try_cast({raw} AS {col.spark_type.simpleString()}) IS NULL)")


def _invalid_columns_sql(layout: Layout) -> str:
    names = ", ".join(f"CASE WHEN {invalid_sql(_q(c.raw_name), c)} THEN '{c.name}' END" for c in layout.typed_columns)
    return f"array_compact(array({names}))"


def typed_select(layout: Layout) -> list[str]:
    """The conversion as one list of SQL expressions, handed to Spark in a single call."""
    return ([f"CAST({typed_sql(_q(c.raw_name), c)} AS {c.spark_type.simpleString()}) AS {_q(c.name)}"
             for c in layout.typed_columns] + [_q(k) for k in PARTITION_KEYS])


def conform(raw: DataFrame, layout: Layout, on_error: str = "null") -> DataFrame:
    """Typed rows of ``layout`` from its raw all-string rows (partition keys carried along)."""
    if on_error not in ("null", "fail"):
        raise ValueError("on_error must be 'null' or 'fail'; use conform_with_rejects to reject rows")
    if on_error == "fail":
        bad = _invalid_columns_sql(layout)
        raw = raw.where(f"(CASE WHEN size({bad}) > 0 THEN raise_error(concat('invalid values in ', "
                        f"array_join({bad}, ', '))) END) IS NULL")
    # The row-count metric also keeps later filters on typed columns above the conversion:
    # pushed below it, each reference to a typed column would re-split the raw line.
    metric = f"conformed_{layout.name}_{uuid.uuid4().hex[:8]}"
    return raw.selectExpr(*typed_select(layout)).observe(metric, F.count(F.lit(1)).alias("rows"))


def conform_with_rejects(raw: DataFrame, layout: Layout) -> tuple[DataFrame, DataFrame]:
    """Typed rows without invalid values, and the raw rows that had some, with column names."""
    flagged = raw.selectExpr("*", f"{_invalid_columns_sql(layout)} AS invalid_columns")
    accepted = conform(flagged.where(F.size("invalid_columns") == 0).drop("invalid_columns"), layout)
    rejected = flagged.where(F.size("invalid_columns") > 0)
    return accepted, rejected


def set_aside(raw: DataFrame, layout: Layout) -> tuple[DataFrame, DataFrame]:
    """Like :func:`conform_with_rejects` for rows that must go back to their sender.

    Returns the typed rows, and the other rows with all columns of ``raw`` besides the layout's and with
    ``bad_columns``, the typed names of the columns with invalid values in layout order.
    """
    fields = set(layout.raw_columns)
    kept = [_q(c) for c in raw.columns if c not in fields]
    # As in conform, the metric keeps the filters above the split of the line.
    flagged = raw.selectExpr("*", f"{_invalid_columns_sql(layout)} AS bad_columns").observe(
        f"checked_{layout.name}_{uuid.uuid4().hex[:8]}", F.count(F.lit(1)).alias("rows"))
    return conform(flagged.where("size(bad_columns) = 0"), layout), flagged.where("size(bad_columns) > 0").selectExpr(*kept, "bad_columns")


def invalid_value_counts(raw: DataFrame, layout: Layout) -> DataFrame:
    """Per typed column, the number of rows whose raw value was set to NULL by typing.

    All columns are counted in one aggregation (combined map-side into one row per task), and
    only that one-row result is unpivoted.
    """
    cols = layout.typed_columns
    sums = raw.selectExpr(*[f"sum(CAST({invalid_sql(_q(c.raw_name), c)} AS INT)) AS {_q(c.name)}" for c in cols])
    long = sums.unpivot([], [c.name for c in cols], "column", "lines")
    return (long.where(F.col("lines") > 0)
            .select(F.lit(layout.name).alias("layout"), "column", F.col("lines").cast("bigint").alias("lines")))
