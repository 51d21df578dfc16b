"""Tests for PII detection and redaction. All addresses, numbers and credentials are synthetic."""

import hashlib
import re
import time

from hypothesis import example, given, settings
from hypothesis import strategies as st

from shortfall.llm.identifiers import find_mentions
from shortfall.llm.personal_data import (
    BootstrapConfig,
    discover_identifiers,
    redact,
    with_personal_data,
)
from shortfall.llm.queries import personal_data_spans
from tests.llm.corpora import (
    documents,
    sort_rows,
    make_edge_case_documents,
    table,
    with_clashing_columns,
)

PII_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
FRAGMENTS = [
    *"a@._+- (é\n٣",
    "1",
    "25",
    "256",
    "0001",
    ".1.2",
    "@b.c",
    "+1",
    "4111111111111111",
]


def is_valid(kind, value):
    digits = [int(digit) for digit in re.findall("[0-9]", value)][::-1]
    luhn_checksum = (
        sum(int(c) for i, digit in enumerate(digits) for c in str(digit * (1 + i % 2)))
        % 10
    )
    if kind == "ip":
        return all(int(octet) <= 255 for octet in value.split("."))
    if kind == "card":
        return 13 <= len(digits) <= 19 and luhn_checksum == 0
    return kind == "email" or 9 <= len(digits) <= 15


def reference_pii_spans(text):
    return [
        (*match.span(), kind)
        for kind, pattern in PII_PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid(kind, match[0])
    ]


@settings(max_examples=1500)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join))
@example("a@b.c_d@e.f @x.y@z.w 1.2.3.4.5.6.7.8 999.1.2.3.4")
def test_mentions_match_reference_regexes(text):
    assert [
        mention[:3] for mention in find_mentions(text) if mention.kind
    ] == reference_pii_spans(text)


def test_scans_long_repetitive_input_in_linear_time():
    start = time.process_time()
    for unit in ("a", "1", "1 ", "@", "a.", "+1", "@a"):
        find_mentions(unit * 200_000 + " @")
    assert time.process_time() - start < 10


def test_sample_document_spans_match_reference_regexes(spark, small_dir, sample_rows):
    rows_by_id = {
        row.doc_id: row for row in personal_data_spans(spark, small_dir).collect()
    }
    assert len(rows_by_id) == len(sample_rows)
    for doc_id, text in sample_rows:
        spans = reference_pii_spans(text)
        serialized = ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)
        counts = [sum(span[2] == kind for span in spans) for kind in PII_PATTERNS]
        assert rows_by_id[doc_id][1:6] == (
            *counts,
            hashlib.sha256(serialized.encode()).hexdigest(),
        )
        assert rows_by_id[doc_id].spans.startswith(serialized)


def test_bootstrapping_discovers_identifiers_transitively_from_seed_contexts(spark):
    texts = [f"Please ring us on +44 20 7946 {i:04} today" for i in range(200)]
    texts += [f"Please ring us on 555-01{i:02} today" for i in range(20)]
    texts += [f"Fax no 555-01{i:02}" for i in range(20)]
    texts += [
        "Fax no 0161/496-X7",
        "Also 555-0107.",
        "See order 555-9999",
        "Ring us on Monday",
    ]
    texts += ['PASSWORD = "hunter22"']
    redacted = dict(redact(documents(spark, enumerate(texts))).collect())
    assert {redacted[i] for i in range(220)} == {"Please ring us on [PHONE] today"}
    assert [redacted[i] for i in range(240, 245)] == [
        "Fax no [PHONE]",
        "Also [PHONE].",
        "See order 555-9999",
        "Ring us on Monday",
        'PASSWORD = "[CREDENTIAL]"',
    ]


def test_discovery_ignores_low_support_or_ambiguous_patterns_and_breaks_ties(spark):
    seeds = [(f"{kind}{i}", kind) for kind in ("card", "phone") for i in range(6)]
    edges = [("mixed _", value) for value, _ in seeds] + [
        (f"{k} _", value) for value, k in seeds
    ]
    edges += [("thin _", "card0"), ("thin _", "a"), ("mixed _", "b")]
    edges += [("card _", "tied"), ("phone _", "tied")]
    identifiers_df = discover_identifiers(
        table(spark, edges, "pattern string, value string"),
        table(spark, seeds, "value string, kind string"),
        BootstrapConfig(min_confidence=0.75, decay=1),
    )
    assert sort_rows(identifiers_df.where("confidence < 1").collect()) == [
        ("tied", "phone", 0.75)
    ]


def test_custom_seeds_add_new_kind_but_duplicates_add_no_support(spark):
    texts = [f"patient no. P-{i:05}" for i in range(7)] + ["ward list P-00001"] * 50
    docs_df = documents(spark, enumerate([*texts, "ward list W-12345"]))
    seeds_df = table(
        spark, [("patient", f"P-{i:05}") for i in range(6)], "kind string, value string"
    )
    spans = {
        row.doc_id: row.spans for row in with_personal_data(docs_df, seeds_df).collect()
    }
    assert spans[6] == [(12, 19, "patient", False)]
    assert spans[57] == []


def test_fully_redacts_credentials_of_any_length_and_format(spark):
    # These credentials are synthetic test data.
    expected = {
        "token = eyJ0." + "aB3_" * 100 + ".c2ln": "token = [CREDENTIAL]",
        "password = correcthorsebattery": "password = [CREDENTIAL]",
        "passcode: 4821.": "passcode: [CREDENTIAL].",
        '{"Secret": "two plain words"}': '{"Secret": "[CREDENTIAL]"}',
        "passwd=no!t#real$9 and so on": "passwd=[CREDENTIAL] and so on",
        "secret: the": "secret: [CREDENTIAL]",
    }
    expected |= {
        text: text for text in ("the room 4821", 'password = ""', "password:\nNext")
    }
    redacted_df = redact(documents(spark, enumerate(expected)))
    assert sort_rows(redacted_df.collect()) == list(enumerate(expected.values()))


def test_seeds_and_trusted_patterns_match_values_of_any_length(spark):
    # These names and numbers are synthetic test data.
    expected = {
        f"ring us on +44 20 7946 {i:04}": "ring us on [PHONE]" for i in range(20)
    }
    expected |= {f"locker code {i}7": "locker code [PIN]" for i in range(7)}
    expected |= {
        "ring us on 112": "ring us on [PHONE]",
        "ring us on " + "5" * 300: "ring us on [PHONE]",
        "see page 112": "see page 112",
        "Zoë Example met Zoë Examples": "[NAME] met Zoë Examples",
    }
    seed_rows = [("name", "Zoë Example"), *[("pin", f"{i}7") for i in range(6)]]
    seeds_df = table(spark, seed_rows, "kind string, value string")
    redacted_df = redact(documents(spark, enumerate(expected)), seeds_df)
    assert sort_rows(redacted_df.collect()) == list(enumerate(expected.values()))


def test_redaction_changes_only_pii_spans_in_edge_cases(spark):
    pii_text = "😀 +1 555 010 0199@10.0.0.1 or 4111-1111-1111-1111"
    pii_rows = [
        (20, pii_text),
        (20, pii_text),
        (None, pii_text),
        (20, "é" * 50_000 + " a@b.example"),
    ]
    redacted_texts = ["😀 [PHONE] or [CARD]"] * 3 + ["é" * 50_000 + " [EMAIL]"]
    docs_df = with_clashing_columns(
        documents(spark, make_edge_case_documents() + pii_rows)
    )
    redacted_df = redact(docs_df)
    assert redacted_df.columns == docs_df.columns
    rows = redacted_df.collect()
    expected = make_edge_case_documents() + [
        (doc_id, text) for (doc_id, _), text in zip(pii_rows, redacted_texts)
    ]
    assert sort_rows(row[:2] for row in rows) == sort_rows(expected)
    assert {value for row in rows for value in row[2:]} == {"theirs"}


def test_empty_input_returns_no_rows(no_docs):
    assert redact(no_docs).collect() == []
