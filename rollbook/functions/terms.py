"""Helpers for academic term codes: a four-digit year followed by a two-digit season.

Codes are compared as strings. Arithmetic on a malformed code returns null instead of raising.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from rollbook import rules
from rollbook.functions.choices import ColumnOrName, as_column


def fall_terms(first_year: int, last_year: int) -> list[str]:
    """Return the fall term codes for an inclusive range of years."""
    return [f"{year}{rules.FALL}" for year in range(first_year, last_year + 1)]


def previous_main_term(term: str) -> str:
    """Return the code of the latest spring or fall term before ``term``."""
    year = int(term[:4])
    candidates = (
        f"{y}{season}"
        for y in (year - 1, year)
        for season in (rules.SPRING, rules.FALL)
    )
    return max(code for code in candidates if code < term)


def year_text(term: ColumnOrName) -> Column:
    """Return the four-character year prefix of a term code."""
    return F.substring(term, 1, 4)


def in_years(term: ColumnOrName, first_year: int, last_year: int) -> Column:
    """Check that the year is in an inclusive range, using bounds that allow predicate pushdown."""
    last_prefix = str(last_year)
    upper_bound = last_prefix[:-1] + chr(ord(last_prefix[-1]) + 1)
    return (as_column(term) >= str(first_year)) & (as_column(term) < upper_bound)


def has_season(term: ColumnOrName, *seasons: str) -> Column:
    """Return whether a term code is four digits followed by one of ``seasons``."""
    return as_column(term).rlike(rf"^[0-9]{{4}}({'|'.join(seasons)})\z")


def term_year(term: ColumnOrName) -> Column:
    """Return the year of a term code as an integer."""
    return year_text(term).try_cast("int")


def is_well_formed(term: ColumnOrName) -> Column:
    """Return whether a term code is exactly six digits."""
    return as_column(term).rlike(r"^[0-9]{6}\z")


def add_years(term: ColumnOrName, years: Column | int) -> Column:
    """Add ``years`` to a term code, keeping the season."""
    shifted_term = (
        F.when(is_well_formed(term), as_column(term).try_cast("int")) + years * 100
    )
    return F.when(shifted_term.isNotNull(), F.format_string("%06d", shifted_term))


def main_term_index(term: ColumnOrName) -> Column:
    """Return a sequential index for spring and fall terms, or null for any other term."""
    index = term_year(term) * 2 + as_column(term).endswith(rules.FALL).cast("int")
    return F.when(has_season(term, rules.SPRING, rules.FALL), index)
