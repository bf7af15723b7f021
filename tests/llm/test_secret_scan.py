"""Check the secret scanner against plain regular expressions. All credentials are fake."""

import hashlib
import re
import zlib

import pyarrow as pa
import pyarrow.parquet as pq

from rollbook.llm import checksums
from rollbook.llm.queries import secret_findings
from rollbook.llm.secret_scan import find_secrets, redact_secrets
from tests.llm.prose import sort_by_repr, documents

ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
GENERIC_RULES = [
    ("assign", ASSIGNMENT_PATTERN, 2, 8),
    ("access", "AKIA[A-Z0-9]+", 0, 16),
    ("hex", "[0-9a-f]+", 0, 32),
]


def encode_base_n(number: int, alphabet: str, width: int) -> str:
    base = len(alphabet)
    return "".join(
        alphabet[number // base**power % base] for power in reversed(range(width))
    )


def make_crc_token(prefix: str) -> str:
    body = "MadeUpForTheTest".ljust(30, "x")
    return prefix + body + encode_base_n(zlib.crc32(body.encode()), checksums.BASE62, 6)


def make_wallet_key() -> str:
    payload = bytes.fromhex("0488ade4") + bytes(42) + b"made up for the test".ljust(32)
    checksum = hashlib.sha256(hashlib.sha256(payload).digest()).digest()[:4]
    return encode_base_n(int.from_bytes(payload + checksum), checksums.BASE58, 111)


def test_generic_rules_match_full_text_regex_scan(spark, chance, tmp_path):
    parts = ["token", "TOKEN", "secretoken", "Api_Key", "apikey", "passwd", "password"]
    parts += ["=", ": ", ' = "', "'", " ", "\n", "AKIA", "akia", "ABCD1234EFGH", "🎓"]
    parts += ["0f" * 8, "9" * 20, "ab", "to\u212aen"]
    texts = [
        "".join(chance.choices(parts, k=chance.randint(1, 40))) for _ in range(1500)
    ]
    texts += [
        None,
        "",
        "İ" * 9 + "f" * 31 + " " + "f" * 32,
        "é " * 500_000 + "token=" + "a" * 5000,
    ]
    table = pa.table({"doc_id": range(len(texts)), "text": texts, "secrets": texts})
    pq.write_table(table, tmp_path / "documents.parquet")

    expected = []
    for doc_id, text in enumerate(texts):
        spans = sorted(
            (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
            for rule_index, (kind, pattern, group, min_length) in enumerate(
                GENERIC_RULES
            )
            for match in re.finditer(pattern, text or "", re.ASCII)
            if len(match[group]) >= min_length
        )
        counts = [
            [span[1] for span in spans].count(rule_index) for rule_index in range(3)
        ]
        findings = ",".join(span[2] for span in spans)
        expected.append(
            (doc_id, *counts, hashlib.sha256(findings.encode()).hexdigest(), findings)
        )
    assert all(sum(row[column] for row in expected) > 20 for column in (1, 2, 3))
    assert sort_by_repr(
        secret_findings(spark, str(tmp_path)).collect()
    ) == sort_by_repr(expected)


def test_assignment_span_starts_at_keyword_and_min_length_applies_to_value(spark):
    rows = [(1, f"é token = '{'ab' * 16}'"), (2, "password = 1234567")]
    actual = dict(
        find_secrets(documents(spark, rows)).select("doc_id", "secrets").collect()
    )
    assert actual == {1: [("assign", 2, 43), ("hex", 11, 43)], 2: []}


def test_credentials_require_valid_checksum(spark):
    valid = [
        ("github", make_crc_token("ghp_")),
        ("npm", make_crc_token("npm_")),
        ("wallet", make_wallet_key()),
        ("card", "4111 1111 1111 1111"),
        ("card", "5555555555554444"),
        (
            "pem",
            "-----BEGIN EC PRIVATE KEY-----\nbWFkZSB1cA==\n-----END EC PRIVATE KEY-----",
        ),
    ]
    rows = [(n, f"é {token}, not {token[:-1]}7.") for n, (_, token) in enumerate(valid)]
    actual = dict(
        find_secrets(documents(spark, rows)).select("doc_id", "secrets").collect()
    )
    assert actual == {
        n: [(kind, 2, 2 + len(token))] for n, (kind, token) in enumerate(valid)
    }


def test_bech32_accepts_spec_test_vectors():
    for example in ("A12UEL5L", "abcdef1qpzry9x8gf2tvdw0s3jn54khce6mua7lmqqqxw"):
        assert checksums.is_bech32(example)
        assert not checksums.is_bech32(example[:-1] + "q")


def test_redaction_merges_overlapping_spans_and_preserves_clean_rows(spark):
    secret_text = f'é token = "{"ab" * 20}" and AKIA{"X" * 16}.'
    clean_rows = [(2, None, None), (None, "token = short", 99), (3, "", 0), (3, "", 0)]
    schema = "doc_id bigint, text string, n_chars bigint"
    docs = documents(spark, [(1, secret_text, len(secret_text)), *clean_rows], schema)
    redacted_df = redact_secrets(docs)
    assert redacted_df.dtypes == docs.dtypes
    assert sort_by_repr(row[:3] for row in redacted_df.collect()) == sort_by_repr(
        [(1, 'é token = "[SECRET]" and [SECRET].', 34), *clean_rows]
    )
