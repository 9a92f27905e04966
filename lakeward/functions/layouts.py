"""Enrollment file layouts: the raw field order and the typed columns of each layout.

A layout lists every raw field by position. Field 1 is the record type code, which the typed
table drops (the ``record_type`` partition key carries it); every other field keeps its position
order in the typed table, under its typed name and type. All four tables are partitioned by the
same four string keys, taken from the landed file's name.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import types as T

# Partition keys of every enrollment table, in folder order.
PARTITION_KEYS = ["year_registered", "term_registered_code", "record_type", "campus_registered_code"]

# The 6 IPEDS ethnicity flags, in field order; each column is ethnic_ipeds_new_<x>_reg, varchar(1).
IPEDS_FLAGS = ["hispanic", "african", "amind", "asian", "pacific", "white"]

# The 74 detailed ethnicity flags, in field order; each column is ethnic_uc_<x>_reg, varchar(1).
UC_FLAGS = [
    "african_american", "african", "caribbean", "other_bl", "am_indian_ak_nat", "asian_indian",
    "east_indian_pak", "bangladeshi", "cambodian", "chinese", "filipino", "hmong", "indonesian",
    "japanese", "korean", "laotian", "malaysian", "pakistani", "sri_lankan", "taiwanese", "thai",
    "vietnamese", "other_asian", "cuban", "latin_amer", "mexican_chicano", "puerto_rican",
    "other_hisp_latino", "fijian", "guamanian", "hawaiian", "samoan", "tongan", "other_pac_island",
    "hawaiian_pac_isle", "white_european", "middleeastern", "north_african", "other_white", "other",
    "afghan", "armenian", "assyrian_chaldean", "azerbaijani", "bahraini", "circassian", "emirati",
    "georgian", "iranian", "iraqi", "israeli", "jordanian", "kurdish", "kuwaiti", "lebanese", "omani",
    "palestinian", "qatari", "saudi_arabian", "syrian", "turkish", "yemeni", "other_sw_asian",
    "algerian", "berber", "djiboutian", "egyptian", "libyan", "mauritanian", "moroccan", "somali",
    "sudanese", "tunisian", "other_n_african",
]

FLAG_COLUMNS = [f"ethnic_ipeds_new_{x}_reg" for x in IPEDS_FLAGS] + [f"ethnic_uc_{x}_reg" for x in UC_FLAGS]

# Third-week layout, raw fields 1-51 as (raw name, typed type); None drops the field.
_THIRD_WEEK_HEAD = [
    ("record_type_code", None),
    ("campus_code", "varchar(2)"),
    ("identification_number", "varchar(10)"),
    ("file_year", "tinyint"),
    ("term_code", "varchar(1)"),
    ("name", "varchar(35)"),
    ("social_security_number", "varchar(9)"),
    ("date_of_birth", "varchar(6)"),
    ("sex_code", "varchar(1)"),
    ("ethnic_origin_code", "varchar(1)"),
    ("home_location_code", "varchar(3)"),
    ("citizenship_country_code", "varchar(3)"),
    ("citizenship_status_code", "varchar(2)"),
    ("registration_status_fees_code", "varchar(1)"),
    ("registration_status_code", "varchar(1)"),
    ("college_code", "varchar(2)"),
    ("college_code_1", "varchar(2)"),
    ("college_code_2", "varchar(2)"),
    ("college_code_3", "varchar(2)"),
    ("major_code", "varchar(3)"),
    ("major_code_1", "varchar(3)"),
    ("major_code_2", "varchar(3)"),
    ("major_code_3", "varchar(3)"),
    ("special_program_code", "varchar(6)"),
    ("class_year_code", "varchar(1)"),
    ("units_completed_ttd", "decimal(4,1)"),
    ("units_attempted_graded_pnp_current_term", "decimal(3,1)"),
    ("units_attempted_ttd_graded_uc", "decimal(4,1)"),
    ("grade_points_ttd_uc", "decimal(4,1)"),
    ("units_passed_ttd_graded_uc", "decimal(4,1)"),
    ("units_incomplete_ttd_uc", "decimal(3,1)"),
    ("units_attempted_lower_division", "decimal(3,1)"),
    ("units_attempted_upper_division", "decimal(3,1)"),
    ("units_attempted_graduate", "decimal(3,1)"),
    ("part_time_code_student", "varchar(1)"),
    ("qtrs_reg_since_adv_to_candidacy", "tinyint"),
    ("degree_program_code_1", "varchar(2)"),
    ("degree_program_code_2", "varchar(2)"),
    ("degree_program_code_3", "varchar(2)"),
    ("student_level_code", "varchar(1)"),
    ("semester_quarter_code", "varchar(1)"),
    ("disability_code", "varchar(1)"),
    ("professional_school_fee_amount", "int"),
    ("units_credited_by_exam_ap", "decimal(4,1)"),
    ("units_credited_by_exam_ib", "decimal(4,1)"),
    ("units_credited_by_exam_uc", "decimal(4,1)"),
    ("units_credited_from_ccc", "decimal(4,1)"),
    ("units_credited_from_other_non_uc", "decimal(4,1)"),
    ("non_degree_units_attempted_curr", "decimal(3,1)"),
    ("units_passed_ttd_pnp_uc", "decimal(4,1)"),
    ("in_absentia_status_code", "varchar(1)"),
]

# End-of-term layout, raw fields 1-52 as (raw name, typed type); None drops the field.
_END_OF_TERM_HEAD = [
    ("record_type_code", None),
    ("campus_code", "varchar(2)"),
    ("identification_number", "varchar(10)"),
    ("file_year", "tinyint"),
    ("term_code", "varchar(1)"),
    ("name", "varchar(35)"),
    ("social_security_number", "varchar(9)"),
    ("date_of_birth", "varchar(6)"),
    ("sex_code", "varchar(1)"),
    ("ethnic_origin_code", "varchar(1)"),
    ("home_location_code", "varchar(3)"),
    ("citizenship_country_code", "varchar(3)"),
    ("citizenship_status_code", "varchar(2)"),
    ("registration_status_fees_code", "varchar(1)"),
    ("registration_status_code", "varchar(1)"),
    ("reg_status_prior_to_withdrawal", "varchar(1)"),
    ("college_code", "varchar(2)"),
    ("college_code_1", "varchar(2)"),
    ("college_code_2", "varchar(2)"),
    ("college_code_3", "varchar(2)"),
    ("major_code", "varchar(3)"),
    ("major_code_1", "varchar(3)"),
    ("major_code_2", "varchar(3)"),
    ("major_code_3", "varchar(3)"),
    ("special_program_code", "varchar(6)"),
    ("class_year_code", "varchar(1)"),
    ("units_completed_ttd", "decimal(4,1)"),
    ("units_attempted_graded_current_term", "decimal(3,1)"),
    ("grade_points_curr_term", "decimal(4,1)"),
    ("units_passed_curr_term_graded", "decimal(3,1)"),
    ("units_attempted_curr_pnp", "decimal(3,1)"),
    ("units_passed_curr_pnp", "decimal(3,1)"),
    ("units_attempted_ttd_graded_uc", "decimal(4,1)"),
    ("grade_points_ttd_uc", "decimal(4,1)"),
    ("units_passed_ttd_graded_uc", "decimal(4,1)"),
    ("units_attempted_ttd_pnp_uc", "decimal(4,1)"),
    ("units_passed_ttd_pnp_uc", "decimal(4,1)"),
    ("units_incomplete_ttd_uc", "decimal(3,1)"),
    ("degree_program_code_1", "varchar(2)"),
    ("degree_program_code_2", "varchar(2)"),
    ("degree_program_code_3", "varchar(2)"),
    ("student_level_code", "varchar(1)"),
    ("semester_quarter_code", "varchar(1)"),
    ("disability_code", "varchar(1)"),
    ("professional_school_fee_amount", "int"),
    ("units_credited_by_exam_ap", "decimal(4,1)"),
    ("units_credited_by_exam_ib", "decimal(4,1)"),
    ("units_credited_by_exam_uc", "decimal(4,1)"),
    ("units_credited_from_ccc", "decimal(4,1)"),
    ("units_credited_from_other_non_uc", "decimal(4,1)"),
    ("non_degree_units_attempted_curr", "decimal(3,1)"),
    ("in_absentia_status_code", "varchar(1)"),
]

# Fields after the ethnicity flags, the same in both layouts.
_TAIL = [
    ("gender_identification", "varchar(2)"),
    ("gender_at_birth", "varchar(1)"),
    ("sexual_orientation", "varchar(2)"),
    ("sexual_orientation_please_specify", "varchar(250)"),
]

# Raw fields whose typed column has another name.
RENAMES = {
    "campus_code": "file_campus_registered_code",
    "file_year": "file_year_registered",
    "term_code": "file_term_registered_code",
    "part_time_code_student": "part_time_code",
}

_VARCHAR = re.compile(r"^varchar\((\d+)\)$")
_DECIMAL = re.compile(r"^decimal\((\d+),(\d+)\)$")


@dataclass(frozen=True)
class TypedColumn:
    """One typed column: its raw field position (0-based), raw and typed names, and type."""

    position: int
    raw_name: str
    name: str
    hive_type: str

    @property
    def max_length(self) -> int | None:
        m = _VARCHAR.match(self.hive_type)
        return int(m.group(1)) if m else None

    @property
    def is_string(self) -> bool:
        return self.hive_type == "string" or self.max_length is not None

    @property
    def spark_type(self) -> T.DataType:
        return spark_type(self.hive_type)


def spark_type(hive_type: str) -> T.DataType:
    """The Spark type that stores a Hive type name; ``varchar(n)`` is stored as a string."""
    t = hive_type.strip().lower()
    if t == "string" or _VARCHAR.match(t):
        return T.StringType()
    m = _DECIMAL.match(t.replace(" ", ""))
    if m:
        return T.DecimalType(int(m.group(1)), int(m.group(2)))
    simple = {"tinyint": T.ByteType(), "smallint": T.ShortType(), "int": T.IntegerType(),
              "bigint": T.LongType(), "double": T.DoubleType(), "float": T.FloatType(),
              "boolean": T.BooleanType(), "date": T.DateType(), "timestamp": T.TimestampType()}
    if t in simple:
        return simple[t]
    return T._parse_datatype_string(t)


@dataclass(frozen=True)
class Layout:
    """A delimited enrollment layout and its typed twin."""

    name: str
    record_type: str
    fields: tuple[tuple[str, str | None], ...]

    @property
    def raw_columns(self) -> list[str]:
        return [f for f, _ in self.fields]

    @property
    def typed_columns(self) -> list[TypedColumn]:
        return [TypedColumn(i, raw, RENAMES.get(raw, raw), t)
                for i, (raw, t) in enumerate(self.fields) if t is not None]

    @property
    def raw_schema(self) -> T.StructType:
        return T.StructType([T.StructField(c, T.StringType()) for c in self.raw_columns]
                            + [T.StructField(k, T.StringType()) for k in PARTITION_KEYS])

    @property
    def typed_schema(self) -> T.StructType:
        return T.StructType([T.StructField(c.name, c.spark_type) for c in self.typed_columns]
                            + [T.StructField(k, T.StringType()) for k in PARTITION_KEYS])

    def typed_columns_meta(self) -> list[dict]:
        """Declared (name, type, comment) list of the typed table, as in ``table_meta``."""
        return [{"name": c.name, "type": c.hive_type, "comment": None} for c in self.typed_columns]


def _flag_fields() -> list[tuple[str, str]]:
    return [(c, "varchar(1)") for c in FLAG_COLUMNS]


THIRD_WEEK = Layout("3wk", "3", tuple(_THIRD_WEEK_HEAD + _flag_fields() + _TAIL))
END_OF_TERM = Layout("eot", "E", tuple(_END_OF_TERM_HEAD + _flag_fields() + _TAIL))
LAYOUTS = {THIRD_WEEK.name: THIRD_WEEK, END_OF_TERM.name: END_OF_TERM}


def layout(name: str) -> Layout:
    try:
        return LAYOUTS[name]
    except KeyError:
        raise ValueError(f"unknown layout {name!r}; known: {sorted(LAYOUTS)}") from None
