"""String aggregation: format multiple rows as one delimited list for display.

Lists are run-length encoded: each *run* holds a distinct item and its count. Callers pre-aggregate
the counts, so memory per group scales with the number of distinct items rather than rows. Null and
empty items are dropped, and an empty list is returned as null.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from rollbook.functions.choices import ColumnOrName, as_column, nulls_last_fields

SEPARATOR = ", "
ELLIPSIS = "..."


def empty_to_null(text: ColumnOrName) -> Column:
    """Replace an empty string with null."""
    return F.nullif(as_column(text), F.lit(""))


def distinct_list(item: ColumnOrName) -> Column:
    """Aggregate distinct items into a sorted, delimited string. Use for low-cardinality codes."""
    return empty_to_null(
        F.array_join(F.sort_array(F.collect_set(empty_to_null(item))), SEPARATOR)
    )


def collect_runs(
    item: ColumnOrName,
    count: ColumnOrName,
    order_by: Sequence[ColumnOrName] = (),
    list_name: ColumnOrName | None = None,
) -> Column:
    """Aggregate a group's runs into an array sorted by ``order_by`` (nulls last), then by item.

    Prefer collecting multiple lists in one aggregation: tag each item with ``list_name`` (a null
    value drops the item), then extract each list with ``filter_runs_by_list``.
    """
    item = as_column(item)
    fields = [
        *nulls_last_fields(order_by),
        item.alias("item"),
        as_column(count).alias("count"),
    ]
    is_included = item != ""
    if list_name is not None:
        fields.append(as_column(list_name).alias("shelf"))
        is_included &= as_column(list_name).isNotNull()
    return F.sort_array(F.collect_list(F.when(is_included, F.struct(*fields))))


def filter_runs_by_list(runs: ColumnOrName, list_name: str) -> Column:
    """Return the runs tagged with ``list_name``, preserving their order."""
    return F.filter(runs, lambda run: run["shelf"] == list_name)


def format_list(
    runs: ColumnOrName, times: Column | int = 1, separator: str = SEPARATOR
) -> Column:
    """Expand ``runs`` into a delimited string, multiplying each item's count by ``times``."""

    def expand_run(run: Column) -> Column:
        repeats = (run["count"] * times - 1).cast("int")
        return F.concat(
            F.repeat(_item_with_separator(run, separator), repeats), run["item"]
        )

    return empty_to_null(F.array_join(F.transform(runs, expand_run), separator))


def format_truncated_list(runs: ColumnOrName, max_bytes: int) -> Column:
    """Expand ``runs`` into a delimited string of at most ``max_bytes`` UTF-8 bytes.

    An oversized list is truncated to the whole items that fit along with a trailing ellipsis.
    The dropped portion is never materialized.
    """
    if max_bytes < len(ELLIPSIS):
        raise ValueError(f"a list needs at least {len(ELLIPSIS)} bytes")

    def add_bytes(total: Column, run: Column) -> Column:
        return total + run["count"] * F.octet_length(_item_with_separator(run))

    def append_items(acc: Column, run: Column) -> Column:
        entry = _item_with_separator(run)
        remaining_bytes = max_bytes - len(ELLIPSIS) - F.octet_length(acc["text"])
        repeats = F.least(
            run["count"], F.floor(remaining_bytes / F.octet_length(entry))
        )
        text = F.concat(acc["text"], F.repeat(entry, repeats.cast("int")))
        return F.when(acc["full"], acc).otherwise(_kept(text, repeats < run["count"]))

    total_bytes = F.aggregate(runs, F.lit(-len(SEPARATOR)).cast("bigint"), add_bytes)
    prefix = F.aggregate(runs, _kept(F.lit(""), F.lit(False)), append_items)["text"]
    return F.when(total_bytes <= max_bytes, format_list(runs)).otherwise(
        F.concat(prefix, F.lit(ELLIPSIS))
    )


def _item_with_separator(run: Column, separator: str = SEPARATOR) -> Column:
    return F.concat(run["item"], F.lit(separator))


def _kept(text: Column, is_full: Column) -> Column:
    return F.struct(text.alias("text"), is_full.alias("full"))
