"""Tests for PII and secret detection against reference regexes. All addresses, numbers and keys are synthetic."""

import random
import re
import string
import time
from hashlib import sha256

import pytest

from hoplake.llm.pii import PATTERN_KINDS, scan_personal_data, redact_pii
from hoplake.llm.queries import SECRET_VOCABULARY, personal_data_report, secret_report
from hoplake.llm.secret_scan import SecretScanner
from hoplake.llm.vocabulary import Vocabulary
from tests.llm.corpus import read_documents
from tests.support import assert_rows, evaluate_expression


def passes_luhn(digits):
    doubled = [2 * int(digit) for digit in digits[-2::-2]]
    return (
        sum(map(int, digits[::-2])) + sum(value - 9 * (value > 9) for value in doubled)
    ) % 10 == 0


def plain_personal_data(text):
    def extract_digits(value):
        return re.sub("[^0-9]", "", value)

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda value: 13 <= len(extract_digits(value)) <= 19
            and passes_luhn(extract_digits(value)),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 9 <= len(extract_digits(value)) <= 15,
        ),
    }
    return [
        (kind, *m.span())
        for kind, (pattern, is_valid) in rules.items()
        for m in re.finditer(pattern, text)
        if is_valid(m[0])
    ]


def plain_secrets(text):
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    spans = [
        ("assign", *match.span())
        for match in re.finditer(assignment_pattern, text)
        if len(match[2]) >= 6
    ]
    spans += [
        ("access", *match.span())
        for match in re.finditer("AKIA[A-Z0-9]+", text)
        if len(match[0]) >= 20
    ]
    spans += [
        ("hex", *match.span())
        for match in re.finditer("[0-9a-f]+", text)
        if len(match[0]) >= 24
    ]
    return sorted(spans, key=lambda span: span[1])


def generate_random_texts(fragments):
    rng = random.Random(0)
    return ("".join(rng.choices(fragments, k=rng.randint(1, 24))) for _ in range(5_000))


def extract_matches(text, scan):
    return [(kind, text[start:end]) for kind, start, end in scan(text)]


@pytest.fixture(scope="module")
def scanner():
    return SecretScanner(Vocabulary.read(SECRET_VOCABULARY))


@pytest.mark.parametrize(
    ("report", "plain", "kinds"),
    [
        (personal_data_report, plain_personal_data, ("email", "ip", "card", "phone")),
        (secret_report, plain_secrets, ("assign", "access", "hex")),
    ],
)
def test_reports_match_reference_without_false_positives_on_prose(
    spark, corpus_dir, report, plain, kinds
):
    def build_expected_row(doc_id, text):
        spans = plain(text or "")
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        counts = (sum(span[0] == kind for span in spans) for kind in kinds)
        return (
            doc_id,
            *counts,
            sha256(serialized_spans.encode()).hexdigest(),
            serialized_spans,
        )

    assert_rows(
        report(spark, corpus_dir),
        [build_expected_row(*row) for row in read_documents(corpus_dir)],
    )


def test_anchor_expansion_matches_reference_regexes_on_fuzzed_input():
    fragments = [
        *"@@..+- ()aZ%é😀٣0129",
        "a.b",
        "255",
        "256",
        "007",
        ".1.2.",
        "4111111111111111",
        "5551234",
        "\n",
    ]
    for text in generate_random_texts(fragments):
        assert [
            span for span in scan_personal_data(text) if span.kind in PATTERN_KINDS
        ] == plain_personal_data(text)


def test_secret_scanner_matches_reference_regexes_on_fuzzed_input(scanner):
    fragments = [
        *"=: \"'.x-İſ😀",
        "token",
        "PassWord",
        "API_KEY",
        "apikey",
        "ecret",
        "AKIA",
        "ABCD1234",
        "0123456789ab",
    ]
    for text in generate_random_texts(fragments):
        assert [
            span for span in scanner.scan(text) if span.kind != "random"
        ] == plain_secrets(text)


@pytest.mark.parametrize(
    ("text", "kind", "value"),
    [
        (
            "write to ana.b [at] mail (dot) example now",
            "spelt_email",
            "ana.b [at] mail (dot) example",
        ),
        ("😀 ftp://ana:pw!@localhost/x", "url_login", "ana:pw!"),
        ("from 2001:db8::8a2e:7334.", "ipv6", "2001:db8::8a2e:7334"),
        ("Tel.: (020) 555-0199, ask", "local_phone", "(020) 555-0199"),
        (
            "lives at 221B Old Maple Street, near",
            "street_address",
            "221B Old Maple Street",
        ),
        (
            "IBAN: GB82 WEST 1234 5698 7654 32 and more",
            "iban",
            "GB82 WEST 1234 5698 7654 32",
        ),
        ("my Social Security number is 123-45-6789.", "ssn", "123-45-6789"),
        ("Passport no. X1234567", "account", "X1234567"),
    ],
)
def test_detects_pii_by_context_keyword_or_format(text, kind, value):
    assert extract_matches(text, scan_personal_data) == [(kind, value)]


@pytest.mark.parametrize(
    "text",
    [
        "hotel 1234567 and accountant 1234567",
        "IBAN GB82 WEST 1234 5698 7654 33",
        "ssn 000-12-3456",
        "at 12:30:45, std::bad and https://example.org/a@b",
        "3 cars on the road; 999.1.1.1; 4111 1111 1111 1112",
    ],
)
def test_pii_scan_avoids_false_positives(text):
    assert scan_personal_data(text) == []


def test_detects_random_strings_by_token_efficiency(scanner):
    rng = random.Random(0)
    alphabets = [
        string.ascii_letters + string.digits + "+/",
        string.ascii_lowercase + string.digits,
    ]
    keys = [
        "".join(rng.choices(alphabet, k=rng.randint(28, 64)))
        for alphabet in alphabets * 200
    ]
    n_detected = sum(
        extract_matches(f"é use {key} here", scanner.scan) == [("random", key)]
        for key in keys
    )
    assert n_detected >= 0.97 * len(keys)
    assert extract_matches("xqzjvkwpfbnmdghtrlcsyzqkxvjw", scanner.scan)


# These keys are synthetic.
@pytest.mark.parametrize(
    "key",
    [
        "qzvk-xjwp-mbfr-tkdl-hgsn-wqxz",
        "QZVKX_JWPMB_FRTKD_LHGSN",
        "xqzjvkwpfbnmdghtrlcs",
        "qzVkxJwpMbfrTkdlHgsn",
        "3f2b8c1e-9d4a-4e7b-b6c5-0a1d2e3f4a5b/qzvk-xjwp-mbfr-tkdl-hgsn",
    ],
)
def test_detects_random_keys_formatted_like_words(scanner, key):
    assert extract_matches(f"use {key} here", scanner.scan) == [("random", key)]


@pytest.mark.parametrize(
    "text",
    [
        "id 3f2b8c1e-9d4a-4e7b-b6c5-0a1d2e3f4a5b and jobs/3F2B8C1E-9D4A-4E7B-B6C5-0A1D2E3F4A5B/logs",
        "D41D8CD98F00B204E9800998ECF8427E",
        'integrity="sha384-oqVuAfXRKap7fdgcCY5uykM6+R9GqQ8K/uxy9rx7HNQlGYl1kPzQho1wx4JwY8wC"',
        "checksum: 9xQeWvG816bUx9EPjHmaT23yvVM2ZWbr",
        "01ARZ3NDEKTSV4RRFFQ69G5FAV",
        "getHTTPResponseCodeForRequest2 MAX_RETRY_COUNT_PER_HOST /usr/lib/x86_64-linux-gnu/libssl3",
        "Donaudampfschifffahrtsgesellschaft ------------------------",
        "logs/2024/01/15/part-00001 +---+---+---+---+---+x",
    ],
)
def test_digests_and_identifiers_are_not_flagged_as_secrets(scanner, text):
    assert scanner.scan(text) == []


@pytest.mark.parametrize(
    "unit",
    ["1", "1.", "1 ", "a", "a@", "+1", ":", "a:", "://", "token ", "[at] ", "aB"],
)
def test_scans_repeated_anchors_in_linear_time(scanner, unit):
    start_time = time.process_time()
    scan_personal_data(unit * 50_000)
    scanner.scan(unit * 50_000)
    assert time.process_time() - start_time < 5


def test_redaction_merges_overlapping_spans_and_preserves_other_text(spark, scanner):
    texts = [
        "é ana@mail.example or +4111111111111111@mail.example.",
        "nothing here",
        "",
        None,
    ]
    assert evaluate_expression(spark, redact_pii("value"), texts) == [
        "é <EMAIL> or <EMAIL>.",
        *texts[1:],
    ]
    assert evaluate_expression(
        spark, scanner.masked("value"), [f"a token={'ab12' * 8} b", None]
    ) == ["a <ASSIGN> b", None]
