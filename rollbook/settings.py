"""Per-run configuration: the reporting period and report options."""

from dataclasses import dataclass
from datetime import datetime

from rollbook import rules

# Default reporting period.
TARGET_TERM = "202140"
TARGET_TERM_OPENING = datetime(2021, 8, 23, 8)
FIRST_YEAR = 2012
LAST_YEAR = 2021
FIRST_CENSUS_TERM = "201540"
LAST_CENSUS_TERM = "202040"

# Holds are evaluated at this hour of the day, when the offices open.
OPENING_HOUR = 8


@dataclass(frozen=True)
class EnrollmentSettings:
    """Options for the enrollment report.

    By default the report preserves two legacy behaviors so that its totals match earlier
    versions: duplicate exam rows produce duplicate student rows, and an unmerged primary college
    shows its name instead of its ID. ``corrected`` fixes both.
    """

    first_term: str = FIRST_CENSUS_TERM
    last_term: str = LAST_CENSUS_TERM
    corrected: bool = False

    def __post_init__(self) -> None:
        if self.first_term > self.last_term:
            raise ValueError(
                f"term range {self.first_term} to {self.last_term} is empty"
            )


@dataclass(frozen=True)
class FreshmenSettings:
    """Options for the freshmen report.

    ``holds_at`` is the local time at which holds are evaluated; ``None`` uses the time of the run.
    Legacy join fan-out is preserved by default: AP comments inflate credits and course lists, and
    Pell offers and schedule blocks duplicate rows. ``corrected`` removes the fan-out and returns
    one row per student.
    """

    term: str = TARGET_TERM
    first_year: int = FIRST_YEAR
    last_year: int = LAST_YEAR
    holds_at: datetime | None = None
    corrected: bool = False
    ap_marker: str = rules.AP_MARKER
    # Subjects excluded from the waitlist output; ``None`` uses the policy's English and math.
    waitlist_skips: tuple[str, ...] | None = None
    max_list_bytes: int = rules.MAX_LIST_BYTES

    def __post_init__(self) -> None:
        if not str(self.first_year) <= self.term[:4] <= str(self.last_year):
            raise ValueError(
                f"term {self.term} lies outside the years {self.first_year} to {self.last_year}"
            )
