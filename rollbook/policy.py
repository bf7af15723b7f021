"""Business rules that each college can configure. Jobs read them from their source."""

import json
from collections.abc import Mapping
from dataclasses import dataclass, field, fields, replace
from pathlib import Path
from typing import Any

from rollbook import rules

# A mapping of setting names to values, or the path to a JSON file containing one.
PolicyOverrides = str | Mapping[str, Any]


@dataclass(frozen=True)
class Policy:
    """Inclusion criteria and code mappings. An override fully replaces the setting's default."""

    # Student types whose new records define an entering cohort.
    student_types: tuple[str, ...] = (rules.FRESHMAN,)
    active_student_statuses: tuple[str, ...] = (rules.ACTIVE_STUDENT,)
    active_section_statuses: tuple[str, ...] = (rules.ACTIVE_SECTION,)
    course_level: str = rules.UNDERGRADUATE
    excluded_campus: str = rules.EXCLUDED_CAMPUS
    full_time_credits: float = rules.FULL_TIME_CREDITS
    pell_funds: tuple[str, ...] = (rules.PELL_FUND,)
    ged_schools: tuple[str, ...] = rules.GED_SCHOOLS
    # Gateway subjects, which are reported in separate course lists.
    english_subjects: tuple[str, ...] = (rules.ENGLISH,)
    math_subjects: tuple[str, ...] = (rules.MATH,)
    # First-year experience: entire subjects, plus individual (subject, number) courses.
    first_year_subjects: tuple[str, ...] = (rules.FIRST_YEAR_SUBJECT,)
    first_year_courses: tuple[tuple[str, str], ...] = rules.FIRST_YEAR_COURSES
    college_code_mergers: Mapping[str, str] = field(
        default_factory=rules.COLLEGE_CODE_MERGERS.copy
    )
    college_name_mergers: Mapping[str, str] = field(
        default_factory=rules.COLLEGE_NAME_MERGERS.copy
    )
    # The canonical test code for each report score column, and aliases for those codes.
    placement_tests: Mapping[str, str] = field(
        default_factory=rules.PLACEMENT_TESTS.copy
    )
    test_code_aliases: Mapping[str, str] = field(
        default_factory=rules.TEST_CODE_ALIASES.copy
    )

    def __post_init__(self) -> None:
        for setting in fields(self):
            # A bare string would otherwise be treated as a sequence of characters.
            if isinstance(getattr(self, setting.name), str) != (setting.type is str):
                raise ValueError(f"{setting.name} must be a {setting.type.__name__}")
        columns = rules.PLACEMENT_TESTS.keys()
        tests = dict(self.placement_tests)
        if tests.keys() != columns or len(set(tests.values())) < len(columns):
            raise ValueError(
                f"placement_tests needs a code of its own for {', '.join(columns)}"
            )
        if overlap := set(tests.values()).intersection(self.test_code_aliases):
            raise ValueError(
                f"test_code_aliases renames the main codes {', '.join(sorted(overlap))}"
            )

    @property
    def gateway_subjects(self) -> tuple[str, ...]:
        """The combined English and math subjects."""
        return (*self.english_subjects, *self.math_subjects)

    def changed(self, overrides: PolicyOverrides) -> "Policy":
        """Return a copy with ``overrides`` applied. Raise ``ValueError`` on unknown settings."""
        settings = (
            json.loads(Path(overrides).read_text())
            if isinstance(overrides, str)
            else overrides
        )
        if unknown := settings.keys() - {setting.name for setting in fields(self)}:
            raise ValueError(f"unknown settings: {', '.join(sorted(unknown))}")
        return replace(self, **settings)
