"""Tests for secret scanning against a Python regex reference, and for the ledger's incremental scans."""

import base64
import hashlib
import json
import re
import string
from random import Random

from ledgerwash.llm import jobs
from ledgerwash.llm.secret_ledger import (
    BASE_RULES,
    FORMAT_RULES,
    RULES,
    SecretLedger,
    SecretRule,
    redact,
)
from tests.llm.corpus import (
    create_documents_df,
    make_document_rows,
    make_edge_case_documents,
    get_physical_plan,
    load_document_rows,
)
from tests.support import assert_rows

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([\w+/.=-]+)"""
SECRET_RULES = {
    "assign": (ASSIGNMENT_PATTERN, 2, 12),
    "access": ("AKIA[A-Z0-9]+", 0, 18),
    "hex": ("[0-9a-f]+", 0, 16),
}

# All credentials in this file are fake test data.
HEX = "0123456789abcdef"
FRAGMENTS = (
    *(
        "token",
        "Api_Key",
        "PASSWD",
        "secret",
        "toKen",
        "toKen",
        "=",
        " = ",
        ":",
        '"',
        "'",
        "\n",
    ),
    *(HEX, HEX[1:], "AKIA", "MADEUP0", "MADEUPKEY00000", "😀", "é", " "),
)


def find_expected_secrets(text, whole_match=False):
    findings = [
        (match.start(0 if whole_match else group), rule_index, match.end(group), kind)
        for rule_index, (kind, (pattern, group, min_length)) in enumerate(
            SECRET_RULES.items()
        )
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [(kind, start, end) for start, _, end, kind in sorted(findings)]


def test_job_matches_regex_reference_without_python_udfs(spark, shop):
    expected = []
    for doc_id, text, _ in load_document_rows(shop):
        findings = find_expected_secrets(text, whole_match=True)
        serialized = ",".join(f"{kind}:{start}:{end}" for kind, start, end in findings)
        counts = [
            sum(finding[0] == kind for finding in findings) for kind in SECRET_RULES
        ]
        expected.append(
            (
                doc_id,
                *counts,
                hashlib.sha256(serialized.encode()).hexdigest(),
                serialized,
            )
        )
    scanned_df = jobs.secret_scan(spark, shop.folder)
    assert_rows(scanned_df, expected)
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(scanned_df))


def test_job_reports_full_assignments_and_redaction_masks_only_values(spark, tmp_path):
    cases = {
        f'😀 Token = "{HEX}"': ("assign:2:27,hex:11:27", '😀 Token = "#"'),
        "my_api_key:made-up-1234": ("assign:3:23", "my_api_key:#"),
        "password = made-up-123": ("", "password = made-up-123"),
    }
    documents = create_documents_df(spark, make_document_rows(cases))
    documents.write.parquet(f"{tmp_path}/documents.parquet")
    spans, texts = zip(*cases.values())
    scanned_df = jobs.secret_scan(spark, str(tmp_path), str(tmp_path))
    expected = [
        (n, doc_spans, hashlib.sha256(doc_spans.encode()).hexdigest())
        for n, doc_spans in enumerate(spans)
    ]
    assert_rows(scanned_df.select("doc_id", "spans", "base_sha256"), expected)
    redacted_df = redact(SecretLedger(spark, f"{tmp_path}/ledger").scan(documents), "#")
    assert_rows(redacted_df.select("doc_id", "text"), enumerate(texts))


def test_edge_case_findings_match_regex_reference(spark, low_limits, tmp_path):
    rng = Random(0)
    texts = ["".join(rng.choices(FRAGMENTS, k=40)) for _ in range(300)]
    texts += [
        "token=secret = swallowed-by-a-short-match",
        f"é{HEX} " * 20_000,
        *texts[:3] * 20,
    ]
    rows = make_edge_case_documents() + make_document_rows(texts) * 2
    scanned_rows = (
        SecretLedger(spark, str(tmp_path), BASE_RULES)
        .scan(create_documents_df(spark, rows))
        .collect()
    )
    assert len(scanned_rows) == len(rows)
    assert all(
        list(map(tuple, row.findings)) == find_expected_secrets(row.text)
        for row in scanned_rows
    )
    assert {finding.kind for row in scanned_rows for finding in row.findings} == set(
        SECRET_RULES
    )


def test_scans_only_new_text_and_rule_pairs(spark, tmp_path):
    def create_history_df(*rows):
        return spark.createDataFrame(rows, "path string, commit int, text string")

    key_cols = ["path", "commit"]
    initial_rows = [("a", 1, HEX), ("copy of a", 1, HEX), ("b", 1, "pin 1234")]
    later_rows = [("a", 2, "removed"), ("a", 3, HEX)]
    ledger = SecretLedger(spark, str(tmp_path))
    assert ledger.update(create_history_df(*initial_rows), key_cols) == 2 * len(RULES)
    assert ledger.update(
        create_history_df(*initial_rows, *later_rows), key_cols
    ) == len(RULES)
    assert ledger.update(create_history_df(*initial_rows, *later_rows), key_cols) == 0

    for pattern, end in ((r"pin \d", 5), (r"pin \d+", 8)):
        ledger = SecretLedger(
            spark, str(tmp_path), [*RULES, SecretRule("pin", pattern)]
        )
        assert (
            ledger.update(create_history_df(*initial_rows, *later_rows), key_cols) == 3
        )
        findings_df = ledger.scan(
            create_history_df(*initial_rows, *later_rows), key_cols
        ).selectExpr(*key_cols, "inline(findings)")
        hex_findings = [
            (path, commit, "hex", 0, 16)
            for path, commit, _ in (*initial_rows[:2], later_rows[1])
        ]
        assert_rows(findings_df, [*hex_findings, ("b", 1, "pin", 0, end)])

    mostly_new_df = create_history_df(
        *initial_rows,
        *(("c", n, f"new {n // 2}") for n in range(9, 40, 2)),
        *later_rows * 2,
    )
    assert SecretLedger(spark, str(tmp_path)).update(
        mostly_new_df, key_cols
    ) == 16 * len(RULES)
    ledger_df = spark.read.parquet(str(tmp_path)).select("blob", "rule_version")
    assert ledger_df.count() == ledger_df.distinct().count() == 19 * len(RULES) + 6


def test_redaction_replaces_only_matched_spans(spark, tmp_path):
    cases = {
        f'😀 token = "{HEX}" é {HEX}': '😀 token = "#" é #',
        "a -----BEGIN RSA PRIVATE KEY-----\nMADE/UP==\n-----END RSA PRIVATE KEY----- z": "a # z",
        "eyJmade-up-1.eyJmade-up-2.made-up-3 at db://me:madeup@host": "# at db://me:#@host",
        "see http://host:80/a@b": "see http://host:80/a@b",
        f"{HEX}😀 \n" * 5000 + "é😀" * 999: "#😀 \n" * 5000 + "é😀" * 999,
        " " * 240 + HEX: " " * 240 + "#",
        "": "",
        None: None,
    }
    documents = create_documents_df(spark, make_document_rows(cases))
    redacted_df = redact(SecretLedger(spark, str(tmp_path)).scan(documents), "#")
    assert redacted_df.columns == documents.drop("findings").columns
    assert_rows(redacted_df.select("doc_id", "text"), enumerate(cases.values()))


def generate_fake_secret(rng):
    """Generate a random fake secret and return (kind, prefix, secret, suffix)."""
    kind = rng.choice(["private_key"] * 4 + ["web_token", "url_password"])
    if kind == "url_password":
        return (
            kind,
            "db://me:",
            "".join(rng.choices(string.ascii_letters + ":%!", k=9)),
            "@host",
        )
    if kind == "web_token":
        parts = (base64.urlsafe_b64encode(b'{"a' + rng.randbytes(21)) for _ in range(3))
        return kind, "", b".".join(parts).decode(), ""
    label = rng.choice(["", "RSA ", "ENCRYPTED ", "OPENSSH "]) + "PRIVATE KEY"
    headers = rng.choice(
        [[], ["Proc-Type: 4,ENCRYPTED", "DEK-Info: AES-128-CBC,00FF", ""]]
    )
    body = base64.encodebytes(rng.randbytes(rng.randrange(60, 3000))).decode().split()
    footer = rng.choice([[], [f"-----END {label}-----"]])
    lines = [f"-----BEGIN {label}-----", *headers, *body, *footer]
    key = rng.choice(["\n", "\r\n", "\n    ", "\n> ", '\\n"\n  "']).join(lines)
    escaped = json.dumps(key)[1:-1]
    return kind, '"', rng.choice([key, escaped, escaped.replace("/", "\\/")]), '"'


def test_detects_exact_spans_of_injected_keys_tokens_and_passwords(spark, tmp_path):
    rng = Random(0)
    texts = []
    spans = []
    expected = []
    for doc_id in range(120):
        text = redacted_text = "😀 "
        for _ in range(rng.randrange(4)):
            kind, prefix, secret, suffix = generate_fake_secret(rng)
            spans.append(
                (doc_id, kind, len(text + prefix), len(text + prefix + secret))
            )
            text += f"{prefix}{secret}{suffix}\nThis stays -- so does that. "
            redacted_text += f"{prefix}#{suffix}\nThis stays -- so does that. "
        texts.append(text)
        expected.append((doc_id, redacted_text))
    documents = create_documents_df(spark, make_document_rows(texts))
    scanned_df = SecretLedger(spark, str(tmp_path), FORMAT_RULES).scan(documents)
    assert_rows(scanned_df.selectExpr("doc_id", "inline(findings)"), spans)
    assert_rows(redact(scanned_df, "#").select("doc_id", "text"), expected)


def test_redacts_long_and_repeated_unterminated_keys(spark, tmp_path):
    pem_header = "-----BEGIN PRIVATE KEY-----"
    texts = [pem_header + "\nMADE/UP0" * 100_000, f"{pem_header} in prose, " * 20_000]
    documents = create_documents_df(spark, make_document_rows(texts))
    redacted_df = redact(SecretLedger(spark, str(tmp_path)).scan(documents), mark="#")
    assert_rows(
        redacted_df.select("doc_id", "text"), enumerate(["#", "# in prose, " * 20_000])
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert redact(
        SecretLedger(spark, str(tmp_path)).scan(create_documents_df(spark, []))
    ).isEmpty()
