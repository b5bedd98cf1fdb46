"""Tests for PII detection and redaction. All addresses, numbers and keys are synthetic."""

import re
from hashlib import sha256

from hypothesis import given as given_examples
from hypothesis import settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cohortloom.llm import queries
from cohortloom.llm.identifiers import STRUCTURED_KINDS, find_mentions
from cohortloom.llm.personal_data import BootstrapConfig, find_personal_data, redact
from cohortloom.operators.frames import create_local_dataframe
from tests.llm.corpus import (
    documents,
    read_synthetic_rows,
    make_edge_case_rows,
    generate_text,
)
from tests.support import assert_rows, data_dir

FRAGMENTS = [
    *"a@._-+() é0",
    "255",
    "256",
    "1.2.",
    "b.c",
    "4111 1111 ",
    "11111111",
    "555",
    "0007",
]


def reference_pii_spans(text):
    """Return structured PII spans using an unoptimized regex reference implementation."""

    def extract_digits(value):
        return [int(char) for char in value if char.isdigit()]

    def is_card_number(value):
        weighted = "".join(
            str(d * (1 + i % 2)) for i, d in enumerate(extract_digits(value)[::-1])
        )
        return (
            13 <= len(extract_digits(value)) <= 19
            and sum(extract_digits(weighted)) % 10 == 0
        )

    detectors = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (r"[0-9]([ -]?[0-9])+", is_card_number),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 9 <= len(extract_digits(value)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in detectors.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def get_detected_values(docs, **options):
    rows = find_personal_data(docs, **options).attach(docs).collect()
    return {
        row.text[span.start : span.end]: span.kind for row in rows for span in row.spans
    }


@given_examples(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join))
@settings(deadline=None, max_examples=1000)
def test_structured_pii_spans_match_reference(text):
    for text in (text, f"+1{text}555555555", f"+ {text}555555555", f"x@y.z{text}@b.c"):
        assert [
            m for m in find_mentions(text) if m.kind in STRUCTURED_KINDS
        ] == reference_pii_spans(text)


def test_detection_does_not_hang_on_long_repetitive_input():
    for unit in ["a", "1", "1.", "a@", "+1 "]:
        assert all(
            mention.kind in (None, "ip")
            for mention in find_mentions(unit * 250_000 + " @")
        )


def test_bootstrapping_discovers_new_formats_iteratively(spark, either_size):
    texts = [
        f"{generate_text(n, 3)} tel: +1 202 555 01{n:02d} {generate_text(-n, 3)}"
        for n in range(1, 61)
    ]
    texts += [
        f"{generate_text(n, 3)} tel: 555/01{n}\nFax no 555/01{n}" for n in range(70, 82)
    ]
    texts += [
        "Fax no 77-0199",
        "In 1999-2000 all was well.",
        "order 123456 was late",
    ] * 9
    docs = documents(spark, enumerate(texts))
    first_step_values = get_detected_values(docs, bootstrap=BootstrapConfig(steps=1))
    assert (
        first_step_values["+1 202 555 0101"] == "phone"
        and first_step_values["555/0170"] == "phone_like"
    )
    assert get_detected_values(docs) == first_step_values | {"77-0199": "phone_like"}
    assert len(first_step_values) == 72


def test_known_values_seed_patterns_for_their_kind(spark):
    docs = documents(
        spark, [(n, f"{generate_text(n, 2)} chart# {n}0042") for n in range(10, 20)]
    )
    known_values = [(f"{n}0042", "chart") for n in range(10, 19)] + [
        (None, "chart"),
        ("190042", None),
    ]
    known_values = create_local_dataframe(
        spark, known_values, "value string, kind string"
    )
    detected = get_detected_values(docs, known=known_values)
    assert (detected["100042"], detected["190042"]) == ("chart", "chart_like")
    patterns = find_personal_data(docs, known_values).patterns
    assert "chart # <>" in {row.pattern for row in patterns.collect()}


def test_trusted_patterns_find_grouped_and_short_numbers(spark):
    # These phone numbers are synthetic.
    numbers = [
        "202 555 0143",
        "(202) 555-0144",
        "1 (202) 555 0145",
        "+49 30 12",
        "55 01 46",
        "147",
    ]
    texts = [
        f"{generate_text(n, 3)} tel: +1 202 555 01{n:02d} {generate_text(-n, 3)}"
        for n in range(1, 41)
    ]
    non_pii_texts = ["page 147 of 200", "sizes 38 40 42 (44)"]
    rows = [
        *zip([0] * len(texts), texts),
        *((1, f"tel: {number}, ok") for number in numbers),
    ]
    docs = documents(spark, [*rows, *((1, text) for text in non_pii_texts)])
    assert_rows(
        redact(docs, find_personal_data(docs)).filter("doc_id = 1").select("text"),
        [("tel: [PHONE_LIKE], ok",)] * len(numbers) + list(zip(non_pii_texts)),
    )


def test_known_values_are_detected_regardless_of_format(spark):
    # These names and the bed ID are synthetic.
    known_values = [
        ("Jo", "name"),
        ("Ann O'Néill", "name"),
        ("山田", "name"),
        ("B7", "bed"),
        ("", "bed"),
    ]
    known_values = create_local_dataframe(
        spark, known_values, "value string, kind string"
    )
    docs = documents(
        spark, [(1, "Jo, not Joël or Ann, met Ann O'Néill at B7, B77. 山田さん")]
    )
    assert_rows(
        redact(docs, find_personal_data(docs, known_values)).select("text"),
        [("[NAME], not Joël or Ann, met [NAME] at [BED], B77. [NAME]さん",)],
    )


def test_redaction_changes_only_pii_spans_and_text_length(spark, either_size):
    redactions = {
        "é 😀 jo@mail.example, 192.0.2.1.": "é 😀 [EMAIL], [IP].",
        "+4222222222222@fax.example!": "[PHONE]!",
        "key=0a1b2c3d4e5f6a7b8c9d card 4111-1111-1111-1111": "key=[SECRET] card [CARD]",
    }
    rows = [*zip([1, 1, None], redactions), *make_edge_case_rows()] * 2
    docs = documents(spark, rows).withColumn("n_chars", F.lit(-1))
    redacted_df = redact(docs, find_personal_data(docs), length="n_chars")
    assert redacted_df.dtypes == docs.dtypes
    assert_rows(
        redacted_df.filter("spans = 'extra' AND _salt = 'extra'").select(
            "doc_id", "text", "n_chars"
        ),
        [
            (n, redactions[t], len(redactions[t])) if t in redactions else (n, t, -1)
            for n, t in rows
        ],
    )


def test_redaction_handles_empty_input(spark):
    docs = documents(spark, [])
    assert redact(docs, find_personal_data(docs)).collect() == []


def test_spans_match_reference_on_synthetic_corpus(spark):
    rows = queries.personal_data_spans(spark, data_dir("sf0.001")).collect()
    rows_by_doc_id = {row.doc_id: row for row in rows}
    for doc_id, text in read_synthetic_rows("documents", "doc_id", "text"):
        spans, row = reference_pii_spans(text), rows_by_doc_id[doc_id]
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        assert row.base_sha256 == sha256(serialized_spans.encode()).hexdigest()
        assert row.spans.startswith(serialized_spans)
        assert all(
            row[f"n_{k}"] == sum(span[0] == k for span in spans)
            for k in STRUCTURED_KINDS
        )
