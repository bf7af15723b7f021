"""Freshmen report: academic preparation, course registrations and holds of incoming freshmen.

Each one-to-many source is aggregated to one row per person before joining to avoid fan-out. The
double counting of earlier report versions is reproduced by applying multipliers at the end.
"""

from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook import rules
from rollbook.functions.academics import index_score, is_full_time, credit_load_label
from rollbook.functions.choices import (
    first_match,
    is_true,
    matching_condition_names,
    yes_no,
)
from rollbook.functions.lists import distinct_list, format_list
from rollbook.functions.terms import in_years
from rollbook.functions.times import at_hour, timestamp_or_now
from rollbook.operators.joins import (
    flag_matches,
    lookup_join,
    prefilter_by_keys,
    repeat_rows,
)
from rollbook.operators.sizing import is_small, with_reliable_size_estimate
from rollbook.operators.skew import Skew
from rollbook.policy import PolicyOverrides, Policy
from rollbook.scratch import materialize, new_scratch_path
from rollbook.settings import (
    FIRST_YEAR,
    LAST_YEAR,
    OPENING_HOUR,
    TARGET_TERM,
    TARGET_TERM_OPENING,
    FreshmenSettings,
)
from rollbook.sources.records import Records, Source, open_records
from rollbook.sources.schemas import CREDIT_TOTAL_TYPE
from rollbook.sources.sinks import write_report
from rollbook.sources.stored import StoredTable
from rollbook.students import courses, holds, people
from rollbook.students.aid import is_pell_offer, with_pell_flag
from rollbook.students.cohorts import (
    get_admitted_freshmen,
    get_cohort_members,
    with_member_labels,
    with_registration_day,
)
from rollbook.students.registrations import (
    ENROLLED,
    PERSON_TERM_KEYS,
    SECTION_KEYS,
    WAITING,
    classify_enrollment_status,
    total_credits,
)
from rollbook.students.scores import pivot_best_scores

# The report's columns, in the order its consumers expect.
REPORT_COLUMNS = """
    stvterm_desc student_id first_name last_name race_desc first_gen pell_award stvresd_desc
    index_score act_score act_math act_english hs_gpa accuplacer_wri aleks ap_courses stvcoll_desc
    program initial_reg_date term_registered_credits ft_pt_ind hrs_earned block_code
    registration_holds graduation_holds hold_description waitlisted engl_registered
    math_registered fye_registered oth_registered engl_prior math_prior oth_prior
""".split()

_SOURCE_TABLES = """
    sfrstcr ssbsect sgbstdn sfbetrm sortest sprhold rpratrm person_details code_values
""".split()

AT_TERM_OPENING = FreshmenSettings(holds_at=TARGET_TERM_OPENING)

# Policy changes that the college is considering.
PROPOSED_POLICY_OVERRIDES = {
    "student_types": ("F", "T"),
    "excluded_campus": "O01",
    "full_time_credits": 15,
    "pell_funds": ("FPELL", "FPELL2"),
    "ged_schools": ("960000",),
    "college_code_mergers": {**rules.COLLEGE_CODE_MERGERS, "NU": "HL"},
    "first_year_courses": (*rules.FIRST_YEAR_COURSES, ("COMM", "1010")),
}
_POLICY_DEPENDENT_FIELDS = """
    member stvcoll_desc ft_pt_ind pell_award hs_gpa fye_registered oth_registered
""".split()


def build_freshmen_report(records: Records, settings: FreshmenSettings) -> DataFrame:
    """Build the freshmen report DataFrame without writing it."""
    records.check(*_SOURCE_TABLES)
    active_holds = holds.get_blocking_holds(records).filter(
        holds.is_active_at(timestamp_or_now(settings.holds_at))
    )
    profiles = _build_profiles(
        records, [settings.term], settings, holds.summarize_holds(active_holds)
    )
    return profiles.select(*(["pidm"] if settings.corrected else []), *REPORT_COLUMNS)


def freshmen_report(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    settings: FreshmenSettings = AT_TERM_OPENING,
) -> DataFrame:
    """Report the preparation, courses, aid and holds of one term's incoming freshmen.

    Writes the report to ``output`` as Parquet, overwriting any previous run, and returns the
    stored rows.
    """
    return write_report(
        build_freshmen_report(open_records(spark, source), settings), output
    )


def freshmen_report_corrected(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    settings: FreshmenSettings = AT_TERM_OPENING,
) -> DataFrame:
    """Write the freshmen report with one row per student, ``pidm`` and uninflated credits."""
    return freshmen_report(spark, source, output, replace(settings, corrected=True))


def freshmen_cohort_backfill(
    spark: SparkSession,
    source: Source,
    store: str | None = None,
    first_year: int = FIRST_YEAR,
    last_year: int = LAST_YEAR,
    terms_per_batch: int = 15,
) -> DataFrame:
    """Backfill corrected freshmen profiles for every term in a range of years.

    Each batch of terms is processed in one pass over the sources and committed atomically.
    Rerunning with the same ``store`` resumes with the missing terms. Holds are evaluated as of
    the morning each term starts.
    """
    if terms_per_batch < 1:
        raise ValueError("a batch needs at least one term")
    records = open_records(spark, source)
    records.check(*_SOURCE_TABLES)
    settings = FreshmenSettings(str(last_year), first_year, last_year, corrected=True)
    table = StoredTable(
        spark, store or new_scratch_path(spark, "freshmen"), "term_code"
    )
    admitted = get_admitted_freshmen(
        records, in_years("term_code", first_year, last_year)
    )
    terms = sorted(table.partitions_of(admitted))
    pending_terms = [term for term in terms if term not in table.folders]
    while pending_terms or not table.batches:
        batch = pending_terms[:terms_per_batch]
        pending_terms = pending_terms[terms_per_batch:]
        profiles = _build_profiles(
            records, batch, settings, _holds_at_term_start(records, batch)
        )
        batch_df = profiles.select("term_code", "pidm", *REPORT_COLUMNS)
        table.replace(f"terms-{len(table.batches) + 1}", batch_df, batch)
    return table.read(terms)


def rule_change_impact(
    spark: SparkSession,
    source: Source,
    proposed: PolicyOverrides = PROPOSED_POLICY_OVERRIDES,
    settings: FreshmenSettings = AT_TERM_OPENING,
) -> DataFrame:
    """Return a field-level diff of corrected profiles under the current and proposed policies.

    ``proposed`` is a mapping of policy overrides or the path to a JSON file containing them.
    Students who are in the cohort under only one policy have null values under the other.
    """
    current_records = open_records(spark, source)
    corrected_settings = replace(settings, corrected=True)

    def build_policy_fields(records: Records, output_col: str) -> DataFrame:
        profiles = build_freshmen_report(records, corrected_settings).withColumn(
            "member", F.lit("Y")
        )
        return profiles.select(
            "pidm", F.array(*_POLICY_DEPENDENT_FIELDS).alias(output_col)
        )

    old_value, new_value = (
        F.col(side)[F.col("place")] for side in ("present", "proposed")
    )
    return (
        build_policy_fields(current_records.under(proposed), "proposed")
        .join(build_policy_fields(current_records, "present"), "pidm", "full")
        .select(
            "*", F.posexplode(F.lit(_POLICY_DEPENDENT_FIELDS)).alias("place", "field")
        )
        .filter(~old_value.eqNullSafe(new_value))
        .select(
            "pidm",
            "field",
            old_value.alias("present_value"),
            new_value.alias("proposed_value"),
        )
    )


def freshmen_credit_inflation(spark: SparkSession, source: Source) -> DataFrame:
    """List freshmen whose credits the uncorrected report multiplies by their AP comment count."""
    records = open_records(spark, source)
    ap_comment_counts = (
        people.ap_comments(records.details)
        .groupBy("pidm")
        .agg(F.count("*").alias("ap_comments"))
        .filter(F.col("ap_comments") > 1)
    )
    reported_credits = (F.col("credits") * F.col("ap_comments")).cast(CREDIT_TOTAL_TYPE)
    is_misclassified = is_full_time(reported_credits, records.policy) & ~is_full_time(
        "credits", records.policy
    )
    return (
        get_cohort_members(records)
        .join(ap_comment_counts, "pidm")
        .select(
            *PERSON_TERM_KEYS,
            "ap_comments",
            F.col("credits").alias("true_credits"),
            reported_credits.alias("reported_credits"),
            is_misclassified.alias("wrongly_full_time"),
        )
    )


def freshmen_outreach_list(
    spark: SparkSession,
    source: Source,
    term: str = TARGET_TERM,
    holds_at: datetime | None = None,
) -> DataFrame:
    """List incoming freshmen for adviser outreach, with one row per student and reason.

    The reasons are a registration hold, a part-time load, no English course and no math course.
    Holds are evaluated as of ``holds_at``, which defaults to the morning the term starts.
    """
    records = open_records(spark, source)
    holds_at = holds_at or _get_term_opening(term, records)
    active_holds = holds.registration_holds(records).filter(
        holds.is_active_at(timestamp_or_now(holds_at))
    )
    history = _get_course_history(
        records, _get_admitted_persons(records, [term]), [term]
    )
    is_current_term = F.col("taken_in") == term
    members = (
        history.filter(F.col("enrl_status") == ENROLLED)
        .groupBy("pidm")
        .agg(
            F.bool_or(is_current_term).alias("is_member"),
            F.sum(F.when(is_current_term, F.col("credits"))).alias("credits"),
            F.bool_or(F.col("subject").isin(*records.policy.english_subjects)).alias(
                "has_english"
            ),
            F.bool_or(F.col("subject").isin(*records.policy.math_subjects)).alias(
                "has_math"
            ),
        )
        .filter("is_member")
        .transform(flag_matches, active_holds, ["pidm"], "is_held")
    )
    outreach_conditions = {
        "hold": F.col("is_held"),
        "part_time": ~is_full_time("credits", records.policy),
        "no_english": ~is_true("has_english"),
        "no_math": ~is_true("has_math"),
    }
    reasons = matching_condition_names(outreach_conditions)
    return members.select(
        "pidm", F.explode(reasons).alias("reason"), F.size(reasons).alias("n_reasons")
    )


def _get_term_opening(term: str, records: Records) -> datetime:
    if term == TARGET_TERM:
        return TARGET_TERM_OPENING
    calendar_row = records.calendar.filter(F.col("term_code") == term).first()
    if calendar_row is None:
        raise ValueError(
            f"the calendar has no start for term {term}; say when to judge holds"
        )
    return datetime.combine(calendar_row.term_start_date, time(OPENING_HOUR))


def _build_profiles(
    records: Records,
    terms: Sequence[str],
    settings: FreshmenSettings,
    hold_summary: DataFrame,
) -> DataFrame:
    """Build all report columns for the cohorts of ``terms``.

    ``hold_summary`` is keyed by person, or by person and term.

    Sources keyed by person and term are joined first, while rows are narrow. After the course
    lists are added, every join is on person and reuses the same partitioning.
    """
    in_terms = F.col("term_code").isin(*terms)
    admitted = get_admitted_freshmen(records, in_terms).drop(
        "stst_code", "styp_code", "levl_code"
    )
    offers = records.aid_offers.filter(in_terms)
    persons = _get_admitted_persons(records, terms)
    details = _get_person_details(persons, records)
    blocks = people.get_schedule_blocks(details).filter(in_terms)
    attempts = prefilter_by_keys(records.test_attempts, persons)

    admitted = with_registration_day(admitted, records.term_headers.filter(in_terms))
    if settings.corrected:
        admitted = _join_aggregated_aid_and_blocks(
            admitted, offers, blocks, records.policy
        )
    history = _get_course_history(records, persons, terms)
    members = (
        _enrolled_with_courses(admitted, history, settings, records.policy)
        .join(_aggregate_person_details(details, records.policy), "pidm", "left")
        .join(
            people.summarize_ap_comments(
                people.ap_comments(details, settings.ap_marker)
            ),
            "pidm",
            "left",
        )
        .join(pivot_best_scores(attempts, records.policy), "pidm", "left")
        .join(
            hold_summary,
            [key for key in PERSON_TERM_KEYS if key in hold_summary.columns],
            "left",
        )
        .transform(with_member_labels, records)
        .transform(people.with_race_desc, records)
    )
    if not settings.corrected:
        members = _fan_out_aid_and_blocks(members, offers, blocks, records.policy)
    return _with_display_columns(
        members.select("*", "name.*"), settings, records.policy
    )


def _get_admitted_persons(records: Records, terms: Sequence[str]) -> DataFrame:
    admitted = get_admitted_freshmen(records, F.col("term_code").isin(*terms))
    return with_reliable_size_estimate(admitted.select("pidm"))


def _get_person_details(persons: DataFrame, records: Records) -> DataFrame:
    """Return the cohort's person details, materialized if the source is large to avoid rescans."""
    if is_small(records.details):
        return prefilter_by_keys(records.details, persons)
    cohort_details = prefilter_by_keys(records.details, persons).join(
        persons, "pidm", "left_semi"
    )
    return materialize(cohort_details, "details")


def _get_course_history(
    records: Records, persons: DataFrame, terms: Sequence[str]
) -> DataFrame:
    """Return course counts for ``persons`` by term and enrollment status.

    Includes enrolled courses through the last of ``terms`` and waitlisted courses within ``terms``.
    """
    in_terms = F.col("term_code").isin(*terms)
    through_last_term = F.col("term_code") <= max(terms, default="")
    status = F.col("enrl_status")
    registrations = classify_enrollment_status(
        records.registrations.filter(through_last_term), records
    ).filter((status == ENROLLED) | ((status == WAITING) & in_terms))
    registrations = registrations.select(
        *PERSON_TERM_KEYS, "crn", "credit_hr", "enrl_status"
    )
    skew = Skew(registrations, ["pidm"], SECTION_KEYS)
    cohort_registrations = lookup_join(
        registrations, persons, ["pidm"], "left_semi", skew, spread_by=["crn"]
    )
    sections = courses.get_active_sections(records).filter(through_last_term)
    course_counts = courses.count_courses(
        cohort_registrations, sections, [*PERSON_TERM_KEYS, "enrl_status"], "left", skew
    )
    return course_counts.withColumnRenamed("term_code", "taken_in")


def _enrolled_with_courses(
    admitted: DataFrame, history: DataFrame, settings: FreshmenSettings, policy: Policy
) -> DataFrame:
    """Return freshmen enrolled in their cohort term, with term credits and courses by category."""
    is_current_term = F.col("taken_in") == F.col("term_code")
    is_enrolled = F.col("enrl_status") == ENROLLED
    is_currently_enrolled = is_enrolled & is_current_term
    category = first_match(
        [
            (is_currently_enrolled, courses.registered_course_category(policy)),
            (is_enrolled, courses.prior_course_category(policy)),
            (
                is_current_term,
                courses.waitlist_course_category(policy, settings.waitlist_skips),
            ),
        ]
    )
    return courses.collect_courses_by_category(
        history.join(admitted, "pidm").filter(F.col("taken_in") <= F.col("term_code")),
        admitted.columns,
        category,
        F.sum(F.when(is_currently_enrolled, F.col("n_rows"))).alias("enrolled_rows"),
        total_credits(F.when(is_currently_enrolled, F.col("credits"))).alias("credits"),
    ).filter(F.col("enrolled_rows") > 0)


def _aggregate_person_details(details: DataFrame, policy: Policy) -> DataFrame:
    source_tables = (
        "spriden",
        "spbpers",
        "gorprac",
        "sorhsch",
        "shrlgpa",
        "student_attribute",
    )
    return (
        details.filter(people.is_from_source(*source_tables))
        .groupBy("pidm")
        .agg(
            people.current_name().alias("name"),
            people.aggregate_race().alias("race"),
            people.attribute_value(people.is_attribute()).alias("first_gen"),
            people.aggregate_latest_school(policy)["hs_gpa"].alias("hs_gpa"),
            people.sum_institutional_hours().alias("hrs_earned"),
        )
    )


def _holds_at_term_start(records: Records, terms: Sequence[str]) -> DataFrame:
    admitted = get_admitted_freshmen(records, F.col("term_code").isin(*terms)).select(
        *PERSON_TERM_KEYS
    )
    cohort_holds = lookup_join(
        holds.get_blocking_holds(records), admitted, ["pidm"], "inner"
    )
    term_opening = at_hour("term_start_date", OPENING_HOUR)
    active_holds = cohort_holds.join(records.calendar, "term_code").filter(
        holds.is_active_at(term_opening)
    )
    return holds.summarize_holds(active_holds, PERSON_TERM_KEYS)


def _join_aggregated_aid_and_blocks(
    members: DataFrame, offers: DataFrame, blocks: DataFrame, policy: Policy
) -> DataFrame:
    block_lists = blocks.groupBy(*PERSON_TERM_KEYS).agg(
        distinct_list("block_code").alias("block_code")
    )
    return with_pell_flag(members, offers, policy).join(
        block_lists, PERSON_TERM_KEYS, "left"
    )


def _fan_out_aid_and_blocks(
    members: DataFrame, offers: DataFrame, blocks: DataFrame, policy: Policy
) -> DataFrame:
    """Repeat each member once per (Pell offer, block) pair, using pre-aggregated counts."""
    pell_offers = offers.filter(is_pell_offer(policy))
    pell_counts = pell_offers.groupBy(*PERSON_TERM_KEYS).agg(
        F.count("*").alias("offers")
    )
    block_counts = blocks.groupBy(*blocks.columns).agg(
        F.count("*").alias("assignments")
    )
    joined = members.join(pell_counts, PERSON_TERM_KEYS, "left").join(
        block_counts, PERSON_TERM_KEYS, "left"
    )
    repeat_count = F.coalesce("offers", F.lit(1)) * F.coalesce("assignments", F.lit(1))
    flagged = joined.withColumn("has_pell", F.col("offers").isNotNull())
    return repeat_rows(
        flagged, repeat_count, spread=not (is_small(offers) and is_small(blocks))
    )


def _with_display_columns(
    members: DataFrame, settings: FreshmenSettings, policy: Policy
) -> DataFrame:
    """Add the display columns.

    In the uncorrected report, each course is counted once per AP comment and vice versa.
    """
    course_multiplier = 1 if settings.corrected else F.coalesce("n_comments", F.lit(1))
    comment_multiplier = 1 if settings.corrected else F.col("enrolled_rows")
    credits = (F.col("credits") * course_multiplier).cast(CREDIT_TOTAL_TYPE)
    derived_columns = {
        "pell_award": yes_no(F.col("has_pell")),
        "index_score": index_score("act_score", "hs_gpa"),
        "term_registered_credits": credits,
        "ft_pt_ind": credit_load_label(credits, policy),
        "ap_courses": format_list("ap_runs", comment_multiplier),
    }
    return (
        members.withColumns(derived_columns)
        .transform(
            courses.spell_lists, courses.REGISTERED_LISTS, times=course_multiplier
        )
        .transform(courses.spell_lists, [courses.WAITLIST], settings.max_list_bytes)
        .transform(courses.spell_prior_lists, settings.max_list_bytes)
    )
