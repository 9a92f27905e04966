"""Reporting and data-quality queries over typed enrollment rows.

Every query takes typed rows (as the typed tables hold them) and returns an aggregate. Distinct
student counts aggregate on (group, student) first, so a hot partition (one term and campus can
hold a large share of all rows) is spread by student id rather than landing in one task, and
per-student windows only ever see one row per term.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeward.functions.layouts import FLAG_COLUMNS

STUDENT = "identification_number"
TERM = ["year_registered", "term_registered_code"]
TERM_CAMPUS = ["year_registered", "term_registered_code", "campus_registered_code"]


def _students(df: DataFrame) -> DataFrame:
    return df.where(F.col(STUDENT).isNotNull())


def enrollment_by_partition(typed: DataFrame) -> DataFrame:
    """Students, records, units completed and fees per year, term and campus."""
    return typed.groupBy(*TERM_CAMPUS).agg(
        F.count_distinct(STUDENT).cast("bigint").alias("students"),
        F.count(F.lit(1)).cast("bigint").alias("records"),
        F.sum("units_completed_ttd").cast("decimal(14,1)").alias("units_completed"),
        F.sum("professional_school_fee_amount").cast("bigint").alias("fee_total"),
    )


def third_week_vs_end_of_term(third_week: DataFrame, end_of_term: DataFrame) -> DataFrame:
    """Per term and campus: students at third week and at end of term, who stayed, left, or were added."""
    # Records without a student id count no student, but their term and campus are still listed.
    known = F.col(STUDENT).isNotNull().cast("int")
    a = third_week.select(*TERM_CAMPUS, STUDENT, known.alias("w3"), F.lit(0).alias("eot"))
    b = end_of_term.select(*TERM_CAMPUS, STUDENT, F.lit(0).alias("w3"), known.alias("eot"))
    per_student = a.unionByName(b).groupBy(*TERM_CAMPUS, STUDENT).agg(F.max("w3").alias("w3"), F.max("eot").alias("eot"))
    return per_student.groupBy(*TERM_CAMPUS).agg(
        F.sum("w3").cast("bigint").alias("students_3wk"),
        F.sum("eot").cast("bigint").alias("students_eot"),
        F.sum(F.col("w3") * F.col("eot")).cast("bigint").alias("stayed"),
        F.sum(F.col("w3") * (1 - F.col("eot"))).cast("bigint").alias("left"),
        F.sum((1 - F.col("w3")) * F.col("eot")).cast("bigint").alias("added"),
    )


def term_gpa(end_of_term: DataFrame) -> DataFrame:
    """Each student's grade point average per term, over all of that term's records."""
    agg = _students(end_of_term).groupBy(STUDENT, *TERM).agg(
        F.sum("grade_points_curr_term").cast("decimal(14,1)").alias("grade_points"),
        F.sum("units_attempted_graded_current_term").cast("decimal(13,1)").alias("units"),
    )
    gpa = F.when(F.col("units") != 0, F.col("grade_points").cast("double") / F.col("units").cast("double"))
    return agg.withColumn("gpa", gpa)


def _term_order():
    return [F.col("year_registered"), F.col("term_registered_code")]


def units_progress(third_week: DataFrame) -> DataFrame:
    """Units completed to date per student and term, with the gain since the previous term."""
    per_term = _students(third_week).groupBy(STUDENT, *TERM).agg(
        F.max("units_completed_ttd").alias("units"))
    w = Window.partitionBy(STUDENT).orderBy(*_term_order())
    return (per_term
            .withColumn("prev_year", F.lag("year_registered").over(w))
            .withColumn("prev_term", F.lag("term_registered_code").over(w))
            .withColumn("gain", (F.col("units") - F.lag("units").over(w)).cast("decimal(5,1)"))
            .select(STUDENT, *TERM, F.col("units").cast("decimal(4,1)").alias("units"),
                    "prev_year", "prev_term", "gain"))


def class_year_mix(third_week: DataFrame) -> DataFrame:
    """Students per class year, term and campus; NULL and empty class years are separate groups.

    A group whose records all lack a student id is listed with no students.
    """
    return (third_week.groupBy(*TERM_CAMPUS, "class_year_code")
            .agg(F.count_distinct(STUDENT).cast("bigint").alias("students")))


def major_changes(third_week: DataFrame) -> DataFrame:
    """Students whose major differs from the one in their previous term that had a major."""
    majors = (_students(third_week).where(F.col("major_code").isNotNull() & (F.col("major_code") != ""))
              .groupBy(STUDENT, *TERM).agg(F.min("major_code").alias("to_major")))
    w = Window.partitionBy(STUDENT).orderBy(*_term_order())
    return (majors.withColumn("from_major", F.lag("to_major").over(w))
            .where(F.col("from_major").isNotNull() & (F.col("from_major") != F.col("to_major")))
            .select(STUDENT, *TERM, "from_major", "to_major"))


def distinct_students_approx(third_week: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct students per year and campus (HyperLogLog++, relative error ``rsd``)."""
    return (third_week.groupBy("year_registered", "campus_registered_code")
            .agg(F.approx_count_distinct(STUDENT, rsd).cast("bigint").alias("students_approx")))


def units_quantiles_approx(third_week: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Count, approximate median and 90th percentile of units completed per campus."""
    vals = third_week.where(F.col("units_completed_ttd").isNotNull())
    q = F.percentile_approx("units_completed_ttd", [0.5, 0.9], accuracy)
    return (vals.groupBy("campus_registered_code")
            .agg(F.count(F.lit(1)).cast("bigint").alias("n"), q.alias("_q"))
            .select("campus_registered_code", "n",
                    F.col("_q")[0].cast("decimal(4,1)").alias("p50"),
                    F.col("_q")[1].cast("decimal(4,1)").alias("p90")))


def shared_identity(*typed: DataFrame) -> DataFrame:
    """Social security numbers used under two or more student ids, with the sorted ids."""
    pairs = None
    for df in typed:
        p = df.where(F.col("social_security_number").isNotNull() & (F.col("social_security_number") != "")
                     & F.col(STUDENT).isNotNull()).select("social_security_number", STUDENT)
        pairs = p if pairs is None else pairs.unionByName(p)
    distinct_pairs = pairs.distinct()
    return (distinct_pairs.groupBy("social_security_number")
            .agg(F.array_sort(F.collect_list(STUDENT)).alias("ids"))
            .where(F.size("ids") >= 2))


def ethnicity_flag_counts(third_week: DataFrame) -> DataFrame:
    """Students per ethnicity flag, year and campus, counting flags set to exactly 'Y'."""
    flags = F.array_compact(F.array(*[F.when(F.col(c) == "Y", F.lit(c)) for c in FLAG_COLUMNS]))
    set_flags = (_students(third_week)
                 .select("year_registered", "campus_registered_code", STUDENT, F.explode(flags).alias("flag")))
    return (set_flags.groupBy("year_registered", "campus_registered_code", "flag")
            .agg(F.count_distinct(STUDENT).cast("bigint").alias("students")))


def typed_null_profile(typed: DataFrame) -> DataFrame:
    """Rows and NULL count of every column, in one aggregation over the table."""
    cols = typed.columns
    agg = typed.agg(F.count(F.lit(1)).alias("_rows"),
                    *[F.count(F.when(F.col(c).isNull(), 1)).alias(c) for c in cols])
    return (agg.unpivot(["_rows"], cols, "column", "nulls")
            .select("column", F.col("_rows").cast("bigint").alias("rows"), F.col("nulls").cast("bigint").alias("nulls")))


def cohort_retention(third_week: DataFrame) -> DataFrame:
    """For each entering cohort and later term: students still enrolled, and their share.

    A student's cohort is the first term with a record. Students with the same terms are counted
    together before anything is expanded, so the work after that grows with the number of histories.
    """
    histories = (_students(third_week).groupBy(STUDENT)
                 .agg(F.array_sort(F.collect_set(F.struct(*TERM))).alias("terms"))
                 .groupBy("terms").agg(F.count("*").alias("students")))
    enrolled = (histories.select(F.col("terms")[0].alias("cohort"), F.explode("terms").alias("term"), "students")
                .groupBy("cohort", "term").agg(F.sum("students").alias("enrolled")))
    at_start = F.max(F.when(F.col("cohort") == F.col("term"), F.col("enrolled"))).over(Window.partitionBy("cohort"))
    return enrolled.withColumn("cohort_students", at_start).select(
        F.col("cohort.year_registered").alias("cohort_year"), F.col("cohort.term_registered_code").alias("cohort_term"),
        "term.year_registered", "term.term_registered_code", "cohort_students", "enrolled",
        (F.col("enrolled") / F.col("cohort_students")).alias("rate"))


def student_history(third_week: DataFrame, end_of_term: DataFrame) -> DataFrame:
    """One record per student over all terms and both layouts.

    Terms, campuses and majors are sets of few values, combined before the shuffle, so a
    placeholder id with many records stays small.
    """
    points, units = "grade_points_curr_term", "units_attempted_graded_current_term"
    common = [STUDENT, *TERM, "campus_registered_code", "major_code", "units_completed_ttd"]
    rows = _students(end_of_term).select(*common, points, units).unionByName(
        _students(third_week).select(*common), allowMissingColumns=True)
    per_student = rows.groupBy(STUDENT).agg(
        F.array_sort(F.collect_set(F.struct(*TERM))).alias("_terms"),
        F.array_sort(F.collect_set("campus_registered_code")).alias("campuses"),
        F.array_sort(F.collect_set(F.when(F.col("major_code") != "", F.col("major_code")))).alias("majors"),
        F.max("units_completed_ttd").cast("decimal(4,1)").alias("units_completed"),
        F.sum(points).cast("decimal(14,1)").alias("grade_points"),
        F.sum(units).cast("decimal(13,1)").alias("graded_units"))
    first, last = F.col("_terms")[0], F.element_at("_terms", -1)
    gpa = F.when(F.col("graded_units") != 0, F.col("grade_points").cast("double") / F.col("graded_units").cast("double"))
    return per_student.select(
        STUDENT, F.size("_terms").cast("bigint").alias("terms"),
        first["year_registered"].alias("first_year"), first["term_registered_code"].alias("first_term"),
        last["year_registered"].alias("last_year"), last["term_registered_code"].alias("last_term"),
        "campuses", "majors", "units_completed", "grade_points", "graded_units", gpa.alias("gpa"))
