"""Tests for secret scanning against Python regexes, and for the ledger. All credentials are fake."""

import random
import re
from dataclasses import replace

import pytest

from shelfcast.llm import queries
from shelfcast.llm.secrets import GENERIC_RULES, SecretRule, SecretLedger
from tests.llm import brute_force
from tests.llm.texts import make_documents_df, read_rows
from tests.support import assert_same_rows, get_physical_plan, to_sorted_tuples

HEX_DIGITS = "0123456789abcdef"


@pytest.fixture
def ledger(spark, tmp_path) -> SecretLedger:
    return SecretLedger(spark, str(tmp_path / "ledger"))


def test_counts_and_spans_match_brute_force(spark, data_dir):
    expected = []
    for doc_id, text in read_rows(data_dir):
        findings = brute_force.find_generic_secrets(text)
        counts = [
            sum(finding[0] == rule.kind for finding in findings)
            for rule in GENERIC_RULES
        ]
        spans = ",".join(f"{kind}:{start}:{end}" for kind, start, end in findings)
        expected.append((doc_id, *counts, brute_force.digest(spans), spans))
    result_df = queries.secret_scan(spark, data_dir)
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(result_df))
    assert_same_rows(result_df, expected)


def test_scan_of_random_fragments_matches_brute_force(spark, ledger):
    rng = random.Random(5)
    fragments = [
        "token",
        "SeCret",
        "api_key",
        "apiKEY",
        "=",
        ": ",
        " ",
        '"',
        "\n",
        "😀",
        "é",
        "AKIA",
    ]
    fragments += ["ABCDEFG", "0123456", "deadbeef", "to\N{KELVIN SIGN}en", "token="]
    rows = [(n, "".join(rng.choices(fragments, k=60))) for n in range(400)]
    scanned_rows = (
        ledger.scan(make_documents_df(spark, rows)).orderBy("doc_id").collect()
    )
    expected = [brute_force.find_generic_secrets(text) for _, text in rows]
    assert [list(map(tuple, row.findings)) for row in scanned_rows] == expected
    assert {kind for findings in expected for kind, _, _ in findings} == {
        "assign",
        "access",
        "hex",
    }


def test_detects_known_credential_formats(spark, ledger):
    texts = {
        "github": "ghp_" + "Zz" * 18,
        "slack": "xoxb-" + "Z" * 12,
        "stripe": "sk_live_" + "Z" * 20,
        "google": "AIza" + "Z" * 35,
        "jwt": ".".join(["eyJ" + "Z" * 9] * 3),
        "url_login": "postgres://me:made-up@localhost",
        "private_key": "-----BEGIN RSA PRIVATE KEY-----\nZZZZ\n-----END RSA PRIVATE KEY-----",
    }
    scanned_rows = (
        ledger.scan(make_documents_df(spark, enumerate(texts.values())))
        .orderBy("doc_id")
        .collect()
    )
    assert [[finding.kind for finding in row.findings] for row in scanned_rows] == [
        [kind] for kind in texts
    ]


def test_redacts_entire_private_key_regardless_of_formatting(spark, ledger):
    def make_key_block(label: str, separator: str, *lines: str) -> str:
        return separator.join(
            [f"-----BEGIN {label}-----", *lines, f"-----END {label}-----"]
        )

    line = "Zz+/" * 16
    keys = [
        make_key_block("RSA PRIVATE KEY", "\r\n", "Proc-Type: 4,ENCRYPTED", "", line),
        make_key_block("PRIVATE KEY", r"\n", line, line),
        make_key_block("OPENSSH PRIVATE KEY", "\n    ", line, line),
        make_key_block("PGP PRIVATE KEY BLOCK", " ", line, "=ZzZz"),
        make_key_block("EC PRIVATE KEY", "\n", *[line] * 5000),
    ]
    truncated_keys = [
        key[: key.rindex(line) + 9] for key in (keys[1], keys[2], keys[4])
    ]
    cases = {
        f"{key} stays {key}, too": "[REDACTED] stays [REDACTED], too" for key in keys
    }
    cases |= {
        f"{key} stays {keys[0]}": "[REDACTED] stays [REDACTED]"
        for key in truncated_keys
    }
    public_key = make_key_block("PUBLIC KEY", "\n", line)
    cases[public_key] = public_key
    redacted_df = ledger.redact(make_documents_df(spark, enumerate(cases)))
    assert_same_rows(redacted_df.select("doc_id", "text"), enumerate(cases.values()))


def test_small_scan_reads_only_relevant_ledger_entries(spark, ledger):
    ledger.scan(
        make_documents_df(spark, [(n, f"{n} {HEX_DIGITS}") for n in range(500)])
    )
    result_df = ledger.scan(
        make_documents_df(spark, [(1, f"7 {HEX_DIGITS}"), (2, "new")])
    )
    assert to_sorted_tuples(result_df.selectExpr("doc_id", "size(findings)")) == [
        (1, 1),
        (2, 0),
    ]
    assert spark.read.parquet(*result_df.inputFiles()).count() <= 4


def test_only_unseen_blob_and_rule_pairs_are_scanned(spark, ledger):
    def scan(ledger: SecretLedger, *versions: tuple) -> list[tuple]:
        history_df = spark.createDataFrame(
            versions, "path string, commit int, text string"
        )
        result_df = ledger.scan(history_df, keys=["path", "commit"])
        return to_sorted_tuples(
            result_df.selectExpr("path", "commit", "array_join(findings.kind, ',')")
        )

    def count_scanned_pairs() -> int:
        return ledger.entries().selectExpr("sum(size(rule_versions))").first()[0]

    ledger = replace(ledger, rules=GENERIC_RULES)
    first_batch = [
        ("a", 1, HEX_DIGITS),
        ("copy", 1, HEX_DIGITS),
        ("copy", 1, HEX_DIGITS),
        ("a", 2, "PIN 1234"),
    ]
    expected = [("a", 1, "hex"), ("a", 2, ""), ("copy", 1, "hex"), ("copy", 1, "hex")]
    assert (scan(ledger, *first_batch), count_scanned_pairs()) == (expected, 6)
    assert (scan(ledger, ("moved", 3, HEX_DIGITS)), count_scanned_pairs()) == (
        [("moved", 3, "hex")],
        6,
    )

    revised_ledger = replace(
        ledger, rules=[*GENERIC_RULES[:2], SecretRule("hex", r"PIN \d{4}")]
    )
    assert scan(revised_ledger, *first_batch[::3], ("b", 4, "")) == [
        ("a", 1, ""),
        ("a", 2, "hex"),
        ("b", 4, ""),
    ]
    assert count_scanned_pairs() == 6 + 2 + 3


@pytest.mark.usefixtures("as_if_large")
def test_redaction_merges_overlapping_spans_and_preserves_other_data(spark, ledger):
    cases = {
        f"é token={HEX_DIGITS}zz 😀 {HEX_DIGITS}": "é [REDACTED] 😀 [REDACTED]",
        f"{HEX_DIGITS}AKIA{'Z' * 14} end": "[REDACTED] end",
        "token=short": "token=short",
        "": "",
        None: None,
    }
    documents_df = make_documents_df(spark, enumerate(list(cases) * 15))
    redacted_df = ledger.redact(documents_df)
    assert redacted_df.columns == documents_df.columns
    assert_same_rows(redacted_df.drop("text"), documents_df.drop("text"))
    assert_same_rows(
        redacted_df.select("doc_id", "text"), enumerate(list(cases.values()) * 15)
    )
