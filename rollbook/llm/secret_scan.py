"""Detect and redact credentials in text.

An Aho-Corasick automaton finds the keywords of all detectors in one pass. A detector's regular
expression runs only at its keyword offsets, and each match is validated against the detector's
minimum length and checksum, if it has one.
"""

import re
from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import ahocorasick
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.llm.checksums import (
    has_crc32_suffix,
    is_base58check,
    is_bech32,
    passes_luhn,
)
from rollbook.llm.rows import unique_column_name
from rollbook.llm.texts import map_texts

# The *shape* of a text replaces every lowercase hex digit with 0. This allows keyword matching for
# secrets that have no fixed prefix.
_SHAPE_TRANSLATION = bytes.maketrans(b"123456789abcdef", b"0" * 15)


@dataclass(frozen=True)
class Detector:
    """Detection rule for one kind of secret.

    Every match of ``pattern`` must begin with one of the ASCII ``keywords``, which are matched
    case-insensitively or, if ``by_shape`` is set, against the text's shape. The value to validate
    and redact is the capture group named ``secret`` if present, otherwise the whole match.
    """

    kind: str
    keywords: tuple[str, ...]
    pattern: str
    min_length: int = 1
    checksum: Callable[[str], bool] | None = None
    by_shape: bool = False


# Three generic rules, followed by the published formats of common credentials.
DETECTORS = (
    Detector(
        "assign",
        ("password", "passwd", "secret", "token", "apikey", "api_key"),
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?"""
        r"(?P<secret>[A-Za-z0-9+/_.=-]+)",
        min_length=8,
    ),
    Detector("access", ("AKIA",), r"AKIA[A-Z0-9]+", min_length=16),
    Detector("hex", ("0" * 32,), r"[0-9a-f]+", min_length=32, by_shape=True),
    Detector(
        "github",
        ("ghp_", "gho_", "ghu_", "ghs_", "ghr_"),
        r"\bgh[pousr]_[0-9A-Za-z]{36}\b",
        checksum=has_crc32_suffix,
    ),
    Detector("npm", ("npm_",), r"\bnpm_[0-9A-Za-z]{36}\b", checksum=has_crc32_suffix),
    Detector(
        "wallet",
        ("xprv",),
        r"\bxprv[1-9A-HJ-NP-Za-km-z]{107}\b",
        checksum=is_base58check,
    ),
    Detector(
        "age",
        ("AGE-SECRET-KEY-1",),
        r"AGE-SECRET-KEY-1[02-9AC-HJ-NP-Z]{58}\b",
        checksum=is_bech32,
    ),
    Detector(
        "card",
        ("0" * 15, "0000 0000 0000", "0000-0000-0000"),
        r"(?<![\w.])(?:3[47]\d{13}|(?:4\d|5[1-5]|2[2-7]|6[05])\d\d([ -]?)\d{4}\1\d{4}\1\d{4})\b",
        checksum=passes_luhn,
        by_shape=True,
    ),
    Detector(
        "pem",
        ("-----BEGIN ",),
        r"-----BEGIN ([A-Z]{2,9} |)PRIVATE KEY-----[A-Za-z0-9+/=\\\s]+-----END \1PRIVATE KEY-----",
    ),
)


def find_secrets(
    docs: DataFrame, detectors: Sequence[Detector] = DETECTORS
) -> DataFrame:
    """Add a ``secrets`` column of detected spans, replacing any existing column of that name.

    Spans are (``kind``, ``start``, ``end``) in code points, end-exclusive, sorted by start and then
    by detector order. A span covers the whole match, so an assignment's span starts at its keyword.
    Matches of the same kind are leftmost and non-overlapping; invalid matches are dropped but
    still consume their characters. Null or empty texts have no secrets.
    """
    spans_type = "array<struct<kind: string, start: bigint, end: bigint>>"
    scanner = _Scanner(detectors)
    secrets = map_texts(
        lambda text: scanner.spans(text.decode(errors="replace")), spans_type
    )
    return docs.withColumn("secrets", secrets)


def redact_secrets(
    docs: DataFrame,
    placeholder: str = "[SECRET]",
    detectors: Sequence[Detector] = DETECTORS,
) -> DataFrame:
    """Replace secrets in ``text`` with ``placeholder``, merging overlapping spans.

    All rows and columns are preserved. For assignments, only the value is redacted. Null texts and
    texts without secrets are unchanged. If ``n_chars`` exists, it is updated for redacted texts.
    """
    scanner = _Scanner(detectors)

    def redact_text(raw: bytes) -> str | None:
        text = raw.decode(errors="replace")
        segments, cursor = [], 0
        for _, start, end in scanner.spans(text, whole=False):
            if start >= cursor:
                segments.append(text[cursor:start])
            cursor = max(cursor, end)
        return placeholder.join([*segments, text[cursor:]]) if segments else None

    redacted_col = unique_column_name(docs, "redacted")
    updates = {"text": F.coalesce(redacted_col, "text")}
    if "n_chars" in docs.columns:
        length = F.length(redacted_col).cast(docs.schema["n_chars"].dataType)
        updates["n_chars"] = F.coalesce(length, "n_chars")
    return (
        docs.withColumn(redacted_col, map_texts(redact_text, "string"))
        .withColumns(updates)
        .drop(redacted_col)
    )


class _Scanner:
    def __init__(self, detectors: Sequence[Detector]):
        self._detectors = list(detectors)
        self._patterns = [
            re.compile(detector.pattern, re.ASCII) for detector in detectors
        ]
        self._in_text, self._in_shape = self._automaton(False), self._automaton(True)

    def spans(self, text: str, whole: bool = True) -> list[tuple[str, int, int]]:
        findings = []
        next_offsets = [0] * len(self._detectors)
        for start, index in sorted(self._hits(text)):
            if start >= next_offsets[index] and (
                match := self._patterns[index].match(text, start)
            ):
                next_offsets[index] = match.end()
                detector = self._detectors[index]
                group = match.re.groupindex.get("secret", 0)
                passes_checksum = detector.checksum is None or detector.checksum(
                    match[group]
                )
                if passes_checksum and len(match[group]) >= detector.min_length:
                    span_start, span_end = match.span(0 if whole else group)
                    findings.append((span_start, index, span_end))
        return [
            (self._detectors[index].kind, start, end)
            for start, index, end in sorted(findings)
        ]

    def _hits(self, text: str) -> set[tuple[int, int]]:
        """Return (start offset, detector index) for every keyword match."""
        # Encode one byte per code point so that offsets match the original text.
        ascii_bytes = text.encode("ascii", "replace")
        views = (self._in_text, ascii_bytes.lower()), (
            self._in_shape,
            ascii_bytes.translate(_SHAPE_TRANSLATION),
        )
        return {
            (last_offset + 1 - length, index)
            for automaton, view in views
            if len(automaton)
            for last_offset, (length, detector_indices) in automaton.iter(view.decode())
            for index in detector_indices
        }

    def _automaton(self, by_shape: bool) -> ahocorasick.Automaton:
        detectors_by_keyword = defaultdict(list)
        for index, detector in enumerate(self._detectors):
            for keyword in detector.keywords if detector.by_shape == by_shape else ():
                detectors_by_keyword[keyword if by_shape else keyword.lower()].append(
                    index
                )
        automaton = ahocorasick.Automaton()
        for keyword, detector_indices in detectors_by_keyword.items():
            automaton.add_word(keyword, (len(keyword), detector_indices))
        automaton.make_automaton()
        return automaton
