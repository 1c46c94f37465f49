import hashlib
import random
import re

from rentledger.llm.pii import find_personal_data, redact_personal_data
from rentledger.llm.queries import personal_data_spans, read_table
from tests.llm.support import assert_rows_preserved, collect_by_text, make_documents_df

# All addresses, numbers and credentials in this module are synthetic.
CONTEXTUAL_PII_CASES = {
    "write to ana.b [at] mail [dot] example now": (
        "spelt_email",
        "ana.b [at] mail [dot] example",
    ),
    "from 2001:DB8::8a2e:7334, twice": ("ipv6", "2001:DB8::8a2e:7334"),
    "use postgresql://ana:hunter2@localhost/books": ("url_login", "ana:hunter2"),
    "Tel.: (011) 5550-0100.": ("local_phone", "(011) 5550-0100"),
    "Amex 3782 822463 10005": ("short_card", "3782 822463 10005"),
    "IBAN GB82 WEST 1234 5698 7654 32 is it": ("iban", "GB82 WEST 1234 5698 7654 32"),
    "account no. 1234567-8": ("account", "1234567-8"),
    "SSN: 123-45-6789": ("ssn", "123-45-6789"),
    "CPF 111.444.777-35": ("cpf", "111.444.777-35"),
    'auth_token = "0123abcd4567EF89"': ("secret", "0123abcd4567EF89"),
}
NON_PII_TEXTS = [
    "IBAN GB83 WEST 1234 5698 7654 32",
    "CPF 111.444.777-36",
    "hotel 5550100 at 12:30:45, std::vector",
    "token = something, on account of 2024",
    "see https://example.org:8080/a or meet (at) noon",
]


def extract_digits(value):
    return [int(character) for character in value if character.isdigit()]


def passes_luhn(value):
    products = (
        digit * (1 + i % 2) for i, digit in enumerate(reversed(extract_digits(value)))
    )
    return sum(product // 10 + product % 10 for product in products) % 10 == 0


PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda v: max(map(int, v.split("."))) <= 255),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda v: 16 <= len(extract_digits(v)) <= 19 and passes_luhn(v),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda v: 8 <= len(extract_digits(v)) <= 15),
}


def find_spans_by_regex(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def collect_pii_spans(spark, texts):
    return collect_by_text(
        find_personal_data(make_documents_df(spark, list(enumerate(texts)))), "spans"
    )


def test_anchor_scan_matches_regex_reference(spark):
    fragments = [
        *"@@..  -+(_İ😀aZ017",
        "255",
        "256",
        "007",
        "1.2",
        "10.0.0",
        "4111 1111",
        "1" * 8,
        "x.y",
        "+1",
    ]
    rng = random.Random(4)
    texts = {"".join(rng.choices(fragments, k=rng.randint(1, 40))) for _ in range(6000)}
    spans_by_text = collect_pii_spans(spark, texts)
    for text in texts:
        assert [
            tuple(span) for span in spans_by_text[text] if span.kind in PATTERNS
        ] == find_spans_by_regex(text)
    assert {span.kind for spans in spans_by_text.values() for span in spans} == set(
        PATTERNS
    )


def test_detects_contextual_pii_only_when_valid(spark):
    spans_by_text = collect_pii_spans(spark, [*CONTEXTUAL_PII_CASES, *NON_PII_TEXTS])
    actual = {
        text: [(s.kind, text[s.start : s.end]) for s in spans]
        for text, spans in spans_by_text.items()
    }
    assert actual == {
        text: [CONTEXTUAL_PII_CASES[text]] if text in CONTEXTUAL_PII_CASES else []
        for text in spans_by_text
    }


def test_scans_long_anchor_runs_in_linear_time(spark):
    runs = [
        "9" * 10**5,
        "1." * 10**5 + "x",
        "a" * 10**5 + "@",
        "+1" * 10**5,
        "a:" * 10**5,
    ]
    padded_ip = "0" * 10**4 + "1.2.3.4"
    spans_by_text = collect_pii_spans(spark, [*runs, padded_ip])
    assert [len(spans_by_text[text]) for text in [*runs, padded_ip]] == [
        0,
        25_000,
        0,
        0,
        0,
        1,
    ]


def test_redaction_merges_overlapping_spans(spark):
    text = "é a@b.example, 1.2.3.4@c.example or +1 (555) 010-0100."
    redacted_df = redact_personal_data(make_documents_df(spark, [(1, text)]))
    assert redacted_df.first().text == "é [EMAIL], [EMAIL] or [PHONE]."


def test_texts_without_pii_are_unchanged(odd_docs, no_docs):
    assert_rows_preserved(redact_personal_data(odd_docs))
    assert_rows_preserved(
        find_personal_data(odd_docs).filter("size(spans) = 0"), "spans"
    )
    assert find_personal_data(no_docs).isEmpty()


def test_report_counts_and_hashes_spans(spark, sample):
    report_df = personal_data_spans(spark, sample).join(
        read_table(spark, sample, "documents"), "doc_id"
    )
    for row in report_df.collect():
        expected_spans = ",".join(
            ":".join(map(str, span)) for span in find_spans_by_regex(row.text)
        )
        assert row.base_sha256 == hashlib.sha256(expected_spans.encode()).hexdigest()
        assert row.spans.startswith(expected_spans)
        assert [row[f"n_{kind}"] for kind in PATTERNS] == [
            expected_spans.count(kind) for kind in PATTERNS
        ]
