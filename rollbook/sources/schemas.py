"""Source table schemas and mappings from source to internal column names."""

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame

CREDIT_TOTAL_TYPE = "decimal(17,3)"
MONEY_TOTAL_TYPE = "decimal(21,2)"


class MissingColumnsError(ValueError):
    """Raised when a source is missing columns required by its declared schema."""


class Field(NamedTuple):
    """A source column's name, data type and optional internal name."""

    column: str
    type: str
    renamed: str | None = None

    @property
    def name(self) -> str:
        return self.renamed or self.column


TABLES: dict[str, tuple[Field, ...]] = {
    "sfrstcr": (
        Field("sfrstcr_pidm", "bigint", "pidm"),
        Field("sfrstcr_term_code", "string", "term_code"),
        Field("sfrstcr_crn", "string", "crn"),
        Field("sfrstcr_credit_hr", "decimal(7,3)", "credit_hr"),
        Field("sfrstcr_rsts_code", "string", "rsts_code"),
        Field("sfrstcr_camp_code", "string", "camp_code"),
        Field("sfrstcr_levl_code", "string", "levl_code"),
        Field("sfrstcr_rsts_date", "timestamp_ntz", "rsts_date"),
        Field("sfrstcr_activity_date", "timestamp_ntz", "activity_date"),
    ),
    "ssbsect": (
        Field("ssbsect_term_code", "string", "term_code"),
        Field("ssbsect_crn", "string", "crn"),
        Field("ssbsect_subj_code", "string", "subject"),
        Field("ssbsect_crse_numb", "string", "course_number"),
        Field("ssbsect_ssts_code", "string", "ssts_code"),
        Field("ssbsect_max_enrl", "int", "max_enrl"),
    ),
    "sgbstdn": (
        Field("sgbstdn_pidm", "bigint", "pidm"),
        Field("sgbstdn_term_code_eff", "string", "effective_term"),
        Field("sgbstdn_stst_code", "string", "stst_code"),
        Field("sgbstdn_styp_code", "string", "styp_code"),
        Field("sgbstdn_levl_code", "string", "levl_code"),
        Field("sgbstdn_coll_code_1", "string", "coll_code"),
        Field("sgbstdn_program_1", "string", "program_code"),
        Field("sgbstdn_resd_code", "string", "resd_code"),
    ),
    "sfbetrm": (
        Field("sfbetrm_pidm", "bigint", "pidm"),
        Field("sfbetrm_term_code", "string", "term_code"),
        Field("sfbetrm_initial_reg_date", "timestamp_ntz", "initial_reg_date"),
    ),
    "sortest": (
        Field("sortest_pidm", "bigint", "pidm"),
        Field("sortest_tesc_code", "string", "test_code"),
        Field("sortest_test_score", "int", "score"),
        Field("sortest_test_date", "date", "test_date"),
    ),
    "shrdgmr": (
        Field("shrdgmr_pidm", "bigint", "pidm"),
        Field("shrdgmr_program", "string", "program_code"),
        Field("shrdgmr_term_code_grad", "string", "award_term"),
        Field("shrdgmr_levl_code", "string", "levl_code"),
        Field("shrdgmr_degs_code", "string", "degs_code"),
    ),
    "sprhold": (
        Field("sprhold_pidm", "bigint", "pidm"),
        Field("sprhold_hldd_code", "string", "hold_type"),
        Field("sprhold_release_ind", "string", "release_ind"),
        Field("sprhold_from_date", "timestamp_ntz", "from_date"),
        Field("sprhold_to_date", "timestamp_ntz", "to_date"),
    ),
    "rpratrm": (
        Field("rpratrm_pidm", "bigint", "pidm"),
        Field("rpratrm_period", "string", "term_code"),
        Field("rpratrm_fund_code", "string", "fund_code"),
        Field("rpratrm_offer_amt", "decimal(11,2)", "offer_amt"),
    ),
    "person_details": (
        Field("pidm", "bigint"),
        Field("source_table", "string"),
        Field("spriden_id", "string"),
        Field("spriden_first_name", "string"),
        Field("spriden_last_name", "string"),
        Field("spriden_change_ind", "string"),
        Field("spbpers_citz_code", "string"),
        Field("spbpers_ethn_cde", "string"),
        Field("gorprac_race_cde", "string"),
        Field("sorhsch_sbgi_code", "string"),
        Field("sorhsch_gpa", "string"),
        Field("sorhsch_graduation_date", "date"),
        Field("shrlgpa_gpa_type_ind", "string"),
        Field("shrlgpa_hours_earned", "decimal(7,3)"),
        Field("shrtmcm_comment", "string"),
        Field("sfrblpa_term_code", "string"),
        Field("sfrblpa_blck_code", "string"),
        Field("table_name", "string"),
        Field("attribute_name", "string"),
        Field("seq", "int"),
        Field("attribute_value", "string"),
    ),
    "student_term_level": (
        Field("student_id", "string"),
        Field("term_id", "string"),
        Field("level_id", "string"),
        Field("term_desc", "string"),
        Field("student_type_desc", "string"),
        Field("residency_code", "string"),
        Field("residency_code_desc", "string"),
        Field("institutional_cumulative_gpa", "decimal(5,3)"),
        Field("transfer_cumulative_gpa", "decimal(5,3)"),
        Field("athlete_activity_desc", "string"),
        Field("is_athlete", "boolean"),
        Field("student_time_code", "string"),
        Field("transfer_earned_credits", "decimal(7,3)"),
        Field("institutional_cumulative_credits_earned", "decimal(7,3)"),
        Field("primary_major_college_id", "string"),
        Field("primary_major_college_desc", "string"),
        Field("primary_major_desc", "string"),
        Field("primary_major_campus_id", "string"),
        Field("secondary_major_college_id", "string"),
        Field("secondary_major_college_desc", "string"),
        Field("secondary_major_desc", "string"),
        Field("is_registered", "boolean"),
    ),
    "student": (
        Field("student_id", "string"),
        Field("sis_system_id", "string"),
        Field("birth_date", "date"),
        Field("gender_code", "string"),
        Field("us_citizenship_code", "string"),
        Field("first_admit_country_desc", "string"),
        Field("first_admit_state_code", "string"),
        Field("first_admit_county_desc", "string"),
        Field("latest_high_school_gpa", "decimal(5,3)"),
        Field("is_international", "boolean"),
        Field("is_hispanic_latino_ethnicity", "boolean"),
        Field("is_multi_racial", "boolean"),
        Field("is_hawaiian_pacific_islander", "boolean"),
        Field("is_black", "boolean"),
        Field("is_american_indian_alaskan", "boolean"),
        Field("is_asian", "boolean"),
        Field("is_white", "boolean"),
        Field("is_first_generation", "boolean"),
    ),
    "prospect_exam": (
        Field("sis_system_id", "string"),
        Field("exam_code", "string"),
        Field("highest_exam_score", "int"),
    ),
    "code_values": (
        Field("source_table", "string"),
        Field("code", "string"),
        Field("description", "string"),
        Field("incl_sect_enrl", "string"),
        Field("reg_hold_ind", "string"),
        Field("grad_hold_ind", "string"),
        Field("curr_ind", "string"),
        Field("term_start_date", "date"),
    ),
}


def _person_table_fields(name: str) -> tuple[Field, ...]:
    fields = [
        field
        for field in TABLES["person_details"]
        if field.column.startswith(f"{name}_")
    ]
    return (Field(f"{name}_pidm", "bigint", "pidm"), *fields)


def _code_table_fields(name: str, **columns: str) -> tuple[Field, ...]:
    return tuple(
        Field(f"{name}_{suffix}", "string", alias) for alias, suffix in columns.items()
    )


# Schemas of the tables unioned into ``person_details``, for sources that store them separately.
PERSON_TABLES = {
    **{
        name: _person_table_fields(name)
        for name in (
            "spriden",
            "spbpers",
            "gorprac",
            "sorhsch",
            "shrlgpa",
            "shrtmcm",
            "sfrblpa",
        )
    },
    "student_attribute": (
        Field("pidm", "bigint"),
        Field("table_name", "string"),
        Field("attribute_name", "string"),
        Field("seq", "int"),
        Field("attribute_value", "string"),
    ),
}

# Schemas of the tables unioned into ``code_values``, for sources that store them separately.
CODE_TABLES = {
    **{
        name: _code_table_fields(name, code="code", description="desc")
        for name in ("stvterm", "stvlevl", "stvcoll", "stvresd")
    },
    "stvrsts": _code_table_fields(
        "stvrsts", code="code", incl_sect_enrl="incl_sect_enrl"
    ),
    "stvhldd": _code_table_fields(
        "stvhldd",
        code="code",
        description="desc",
        reg_hold_ind="reg_hold_ind",
        grad_hold_ind="grad_hold_ind",
    ),
    "smrprle": _code_table_fields(
        "smrprle", code="program", description="program_desc", curr_ind="curr_ind"
    ),
    "gorrace": _code_table_fields("gorrace", code="race_cde", description="desc"),
    "term": (Field("term_id", "string", "code"), Field("term_start_date", "date")),
}


def declared_schema(table: str) -> str:
    """Return the table's schema as a DDL string, using the source column names."""
    return ", ".join(f"{field.column} {field.type}" for field in TABLES[table])


def require_columns(
    table: str, fields: Iterable[Field], columns: Iterable[str]
) -> None:
    """Raise on missing columns, which a file reader would silently fill with nulls."""
    actual_columns = {column.lower() for column in columns}
    missing = [field.column for field in fields if field.column not in actual_columns]
    if missing:
        raise MissingColumnsError(f"{table} lacks the columns {', '.join(missing)}")


def conform_to_schema(
    df: DataFrame, table: str, fields: tuple[Field, ...] | None = None
) -> DataFrame:
    """Cast ``df`` to the declared types, apply internal column names and drop extra columns."""
    fields = fields or TABLES[table]
    require_columns(table, fields, df.columns)
    return df.selectExpr(
        *(f"CAST({field.column} AS {field.type}) AS {field.name}" for field in fields)
    )


def with_source_names(df: DataFrame, table: str) -> DataFrame:
    """Undo the renames of ``conform_to_schema``, for files read by other systems or later runs."""
    return df.withColumnsRenamed({field.name: field.column for field in TABLES[table]})
