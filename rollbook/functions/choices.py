"""Conditional and null-handling column expressions."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def first_match(
    cases: Iterable[tuple[Column, object]], default: object = None
) -> Column:
    """Build a CASE WHEN from (condition, value) pairs. Null conditions count as false."""
    (condition, value), *remaining_cases = cases
    case_expr = F.when(condition, value)
    for condition, value in remaining_cases:
        case_expr = case_expr.when(condition, value)
    return case_expr.otherwise(default)


def matching_condition_names(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the names of all conditions that are true."""
    return F.array_compact(
        F.array(*(F.when(cond, name) for name, cond in conditions.items()))
    )


def recode(
    value: ColumnOrName,
    mapping: Mapping[str, str],
    fallback: ColumnOrName | None = None,
) -> Column:
    """Apply ``mapping`` to ``value``. Unmapped values are unchanged unless ``fallback`` is set."""
    value = as_column(value)
    cases = [(value == old, new) for old, new in mapping.items()]
    default = value if fallback is None else as_column(fallback)
    return first_match(cases, default) if cases else default


def yes_no(condition: Column) -> Column:
    """Return ``Y`` if the condition is true, or ``N`` if it is false or null."""
    return F.when(condition, "Y").otherwise("N")


def is_true(condition: ColumnOrName) -> Column:
    """Evaluate the condition, treating null as false."""
    return as_column(condition).eqNullSafe(True)


def null_to_zero(value: ColumnOrName) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def nulls_last_fields(sort_cols: Iterable[ColumnOrName]) -> list[Column]:
    """Build struct fields that sort by ``sort_cols`` in order, with nulls last."""
    fields = []
    for position, column in enumerate(map(as_column, sort_cols)):
        fields += [
            column.isNull().alias(f"missing_{position}"),
            column.alias(f"value_{position}"),
        ]
    return fields


def first_by(
    row: Column, order_by: Iterable[ColumnOrName], condition: Column
) -> Column:
    """Aggregate to the first ``row`` by ``order_by`` (nulls last) that satisfies ``condition``."""
    return F.min_by(row, F.when(condition, F.struct(*nulls_last_fields(order_by))))
