"""Tests for PII detection and masking. All addresses, numbers and secrets here are synthetic."""

from random import Random

from tests.llm import brute_force
from tests.llm.samples import (
    DOCS_SCHEMA,
    assert_columns_preserved,
    documents,
    make_edge_case_docs,
)
from tests.support import assert_rows_equal, make_df
from tradewind.llm.personal_data import COMMON_KINDS, find_personal_data

MASKING_CASES = {
    "𝔘 Write to a.b@mail.example.com.": "𝔘 Write to <EMAIL>.",
    "Call +1 (202) 555-0100 from 192.0.2.1, not 192.0.2.256": "Call <PHONE> from <IP>, not 192.0.2.256",
    "4111 1111 1111 1111 and 4111 1111 1111 1112": "<CARD> and 4111 1111 1111 1112",
    "jo [at] example [dot] org": "<SPELLED_EMAIL>",
    "From 2001:db8::8a2e:7334 at 12:30:45 in std::abs": "From <IPV6> at 12:30:45 in std::abs",
    "Tel.: (202) 555-0100 at the hotel 1234567": "Tel.: <LOCAL_PHONE> at the hotel 1234567",
    "ftp://jo:madeup@localhost/x": "ftp://<LOGIN>@localhost/x",
    "https://jo:madeup@example.com/x": "https://<LOGIN>/x",
    "IBAN GB82 WEST 1234 5698 7654 32, iban GB83WEST12345698765432": "IBAN <ACCOUNT>, iban GB83WEST12345698765432",
    "SSN: 123-45-6789, account no. 12345678, account 12": "SSN: <ACCOUNT>, account no. <ACCOUNT>, account 12",
    'API_TOKEN = "made1up2value"; the key: patience': 'API_TOKEN = "<SECRET>"; the key: patience',
    "AKIA" + "MADEUP0123456789" + " in Slovakia": "<SECRET> in Slovakia",
    "At 12 Old Mill Road, down the road": "At <ADDRESS>, down the road",
    None: None,
}


def test_common_kinds_match_reference_patterns_on_fuzzed_text(spark):
    rng = Random(4)
    fragments = [*"@@...++-- ()1205aZ%_é\n", "255", "256", "007", "10.0.0.1", "a.b"]
    fragments += ["4111111111111111", "5555 5555", "+49 "]
    docs = [(i, "".join(rng.choices(fragments, k=40))) for i in range(3000)]
    docs += [
        (0, "0" * 3000 + "1.1.1.1"),
        (0, "+1 " * 30_000),
        (0, "a@" * 20_000),
        (0, "1." * 20_000),
    ]
    docs += [
        (doc_id, text and text.replace("x" * 20, "x "))
        for doc_id, text in make_edge_case_docs()
    ]
    result = find_personal_data(documents(spark, docs)).toArrow().to_pylist()
    actual_spans = [
        [tuple(span.values()) for span in row["spans"] if span["kind"] in COMMON_KINDS]
        for row in result
    ]
    assert actual_spans == [
        brute_force.base_spans(row["text"]) for row in result
    ] and len(result) == len(docs)
    assert {span[0] for spans in actual_spans for span in spans} == set(COMMON_KINDS)
    assert_columns_preserved(result, "spans")


def test_keyword_and_scheme_matches_are_expanded_validated_and_masked(spark):
    masked_df = find_personal_data(
        make_df(spark, DOCS_SCHEMA, enumerate(MASKING_CASES))
    )
    assert dict(masked_df.select("text", "masked_text").collect()) == MASKING_CASES


def test_text_without_pii_is_unchanged(spark):
    assert_rows_equal(
        find_personal_data(make_df(spark, DOCS_SCHEMA, make_edge_case_docs())).select(
            "doc_id", "masked_text"
        ),
        make_edge_case_docs(),
    )


def test_empty_input_returns_no_rows(spark):
    assert find_personal_data(documents(spark, [])).collect() == []
