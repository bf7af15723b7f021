"""Allow or block URLs by host and path, using only built-in Spark functions.

Each URL is expanded into *expressions*: a host suffix followed by a path prefix. These are
equi-joined to the rules on a four-byte SHA-256 prefix, and the full digest confirms each match.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.llm.rows import broadcast_if_small, unique_column_name
from rollbook.scratch import materialize

ALLOW, BLOCK = "allow", "block"

_HOST_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


def url_host(url: Column) -> Column:
    """Extract the host, from the first ``://`` up to ``/``, ``?`` or ``#``, lowercasing A-Z."""
    return _ascii_lower(_extract_url_part(url, 1))


def url_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return _extract_url_part(url, 2)


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    default: str = ALLOW,
    prefix_bytes: int = 4,
    max_broadcast_rules: int = 500_000,
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``url`` for each page row.

    A rule (``host``, ``path``, ``verdict``) matches URLs on its host or any subdomain whose path
    starts with the rule's path. The longest match wins, and blocking rules win ties. If no rule
    matches, ``rule`` is null and the verdict is ``default``. A URL that is null or lacks ``://``
    has an empty host and path. Duplicate rows are preserved. A rule without a path matches all
    paths, and one without a host or a verdict is ignored.
    """
    if not 1 <= prefix_bytes <= 7:
        raise ValueError("prefix_bytes must be between 1 and 7")
    prefix = F.conv(F.hex(F.substring("digest", 1, prefix_bytes)), 16, 10).cast(
        "bigint"
    )
    rules = materialize(_hash_rules(rules), "rules")
    # Only generate expressions for host label counts and path lengths that occur in the rules.
    label_counts, path_lengths = rules.agg(
        F.collect_set("labels"), F.collect_set("length")
    ).first()
    rule_index = rules.select(
        prefix.alias("prefix"), F.col("digest").alias("rule_digest"), "ruling"
    )

    def explode_lengths(lengths: list[int], max_length: Column) -> Column:
        candidates = F.lit(sorted(lengths)).cast("array<int>")
        return F.explode_outer(
            F.filter(candidates, lambda length: length <= max_length)
        )

    # Counting duplicates first keys the only shuffle on (page_id, url), so hot hosts cause no skew.
    urls = pages.groupBy("page_id", "url").agg(F.count("*").alias("copies"))
    urls = urls.withColumns(
        {"host": url_host(F.col("url")), "path": url_path(F.col("url"))}
    )
    host_suffix = F.expr("substring_index(host, '.', -labels)")
    expressions = (
        urls.withColumn("labels", explode_lengths(label_counts, _count_host_labels()))
        .withColumn("length", explode_lengths(path_lengths, F.length("path")))
        .withColumn("digest", _hash_host_path(host_suffix, F.left("path", "length")))
        .withColumn("prefix", prefix)
    )
    confirmed_match = F.when(F.col("digest") == F.col("rule_digest"), F.col("ruling"))
    return (
        expressions.join(
            broadcast_if_small(rule_index, max_broadcast_rules), "prefix", "left"
        )
        .groupBy(*urls.columns)
        .agg(F.max(confirmed_match).alias("ruling"))
        .withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))
        .withColumn("verdict", F.coalesce("ruling.verdict", F.lit(default)))
        .select("page_id", "host", "path", "ruling.rule", "verdict", "url")
    )


def filter_allowed_pages(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Return the allowed rows of ``pages`` unchanged, preserving duplicates."""
    key_name = unique_column_name(pages, "refused")
    url = F.coalesce("url", F.lit(""))
    blocked = apply_url_rules(pages, rules, default).filter(F.col("verdict") != ALLOW)
    blocked = materialize(blocked.select(url.alias(key_name)).distinct(), "refused")
    return pages.join(blocked, url == F.col(key_name), "left_anti")


def _hash_rules(rules: DataFrame) -> DataFrame:
    """Return each distinct rule's digest, host label count, path length and ``ruling``.

    The ``ruling`` struct sorts by precedence.
    """
    rule = F.concat("host", "path")
    ruling = F.struct(
        F.length(rule).alias("precedence"),
        (F.col("verdict") == BLOCK).alias("blocks"),
        rule.alias("rule"),
        "verdict",
    )
    length_cols = [
        _count_host_labels().alias("labels"),
        F.length("path").alias("length"),
    ]
    return (
        rules.select("host", "path", "verdict")
        .dropna(subset=["host", "verdict"])
        .withColumns(
            {"host": _ascii_lower(F.col("host")), "path": F.coalesce("path", F.lit(""))}
        )
        .groupBy(
            _hash_host_path(F.col("host"), F.col("path")).alias("digest"), *length_cols
        )
        .agg(F.max(ruling).alias("ruling"))
    )


def _hash_host_path(host: Column, path: Column) -> Column:
    # "#" is an unambiguous delimiter because it cannot occur in a host or path.
    return F.unhex(F.sha2(F.concat(host, F.lit("#"), path), 256))


def _count_host_labels() -> Column:
    return F.size(F.split("host", r"\."))


def _extract_url_part(url: Column, group: int) -> Column:
    return F.regexp_extract(
        F.coalesce(url.cast("string"), F.lit("")), _HOST_PATH_PATTERN, group
    )


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)
