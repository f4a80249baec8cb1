from __future__ import annotations

import math
import random
import re

from modelyard.llm.sanitization import sanitize
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_passthrough_columns_unchanged,
    collect_sorted_by_id,
    documents,
    make_random_text,
    with_conflicting_columns,
)
from tests.support import get_physical_plan

# All addresses, numbers and names in this file are synthetic.
FRAGMENTS = [
    "a@b.co",
    "@",
    "x.y",
    "_",
    "10.0.0.255",
    "256",
    "0007",
    ".",
    "-",
    " ",
    "😀é",
]
FRAGMENTS += ["+1 (555) 010-9999", "+4", "\n"]
FRAGMENTS += ["4111 1111 1111 1111", "4111-1111-1111-1112", "\ufeff"]


def mask_spans(text, spans):
    parts, offset = [], 0
    for kind, start, end in spans:
        parts = [*parts, text[offset:start], f"[{kind}]"]
        offset = max(offset, end)
    return "".join(parts) + text[offset:]


def test_pii_spans_match_reference_patterns(spark):
    rng = random.Random(0)
    texts = ["".join(rng.choices(FRAGMENTS, k=12)) for _ in range(1500)]
    rows = collect_sorted_by_id(sanitize(documents(spark, texts), support=10**6))
    assert [row.spans for row in rows] == list(map(brute_force.identifier_spans, texts))
    assert [row.clean_text for row in rows] == [
        mask_spans(row.text, row.spans) for row in rows
    ]
    assert {span.kind for row in rows for span in row.spans} == set(
        brute_force.PII_PATTERNS
    )


def test_quasi_identifiers_are_generalized_or_removed(spark):
    # The email appears in 4 of 64 documents, so its information content is 4 bits. Each name discloses all 4 bits
    # and "north" discloses 1. The prefix "ma" carries less than 1 bit.
    pii_texts = [
        f"Ask Marwenna Zyxt of the north é, m.z@example.org, on day {day}"
        for day in range(4)
    ]
    low_support_texts = [f"Quillon of q@example.org on day {day}" for day in range(2)]
    non_pii_texts = [
        f"Ask the man of the {'north' if day < 28 else 'south'} é on day {day}"
        for day in range(58)
    ]
    docs_df = documents(spark, [*pii_texts, *low_support_texts, *non_pii_texts])
    result_df = sanitize(docs_df)
    rows = collect_sorted_by_id(result_df)
    assert rows[0].spans == [
        ("generalized", 4, 12),
        ("removed", 13, 17),
        ("email", 34, 49),
    ]
    assert rows[0].clean_text == "Ask ma* [removed] of the north é, [email], on day 0"
    assert rows[4].clean_text == "[removed] of [email] on day 0"
    assert (
        collect_sorted_by_id(sanitize(docs_df, support=3))[4].clean_text
        == "Quillon of [email] on day 0"
    )
    assert [(row.spans, row.clean_text) for row in rows[6:]] == [
        ([], text) for text in non_pii_texts
    ]
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(result_df))


def test_quasi_identifier_is_redacted_throughout_document(spark):
    filler = "and so on " * 50
    expected_by_text = {
        f"Zyxt {filler}z@example.org": f"[removed] {filler}[email]",
        f"Quillon quillon@example.org 😀 {filler}QUILLON": f"[removed] [email] 😀 {filler}[removed]",
        "Marwenna, age 42, card 4111 1111 1111 1111": "[removed], age 42, card [card]",
        f"ΖΥΞΟΣ.and {filler}10.0.0.1": f"[removed].and {filler}[ip]",
    }
    non_pii_texts = ["and so on, age, card"] * 60
    rows = collect_sorted_by_id(
        sanitize(documents(spark, [*expected_by_text, *non_pii_texts]))
    )
    assert [row.clean_text for row in rows] == [
        *expected_by_text.values(),
        *non_pii_texts,
    ]


def test_redacted_terms_match_document_level_brute_force(spark):
    rng = random.Random(0)
    words = make_random_text(0, 400).split()
    texts = [
        " ".join(rng.choices(words, [1 / rank for rank in range(1, 401)], k=60))
        for _ in range(70)
    ]
    texts = [
        text + "".join(f" 10.0.0.{rng.randrange(12)}" for _ in range(rng.randrange(3)))
        for text in texts
    ]
    doc_ids = [*range(70), 0, 1, 2, 3]
    term_sets = [set(texts[doc_id].split()) for doc_id in doc_ids]

    def information_content(*terms):
        return math.log2(
            len(term_sets) / sum(term_set.issuperset(terms) for term_set in term_sets)
        )

    def is_quasi_identifier(term, text):
        return any(
            information_content(ip)
            + information_content(term)
            - information_content(ip, term)
            > 0.9 * information_content(ip)
            for ip in re.findall("[0-9.]+", text)
        )

    rows = collect_sorted_by_id(
        sanitize(documents(spark, [texts[doc_id] for doc_id in doc_ids], doc_ids))
    )
    expected = [
        [
            term.span()
            for term in re.finditer("[a-z]+", row.text)
            if is_quasi_identifier(term[0], row.text)
        ]
        for row in rows
    ]
    assert (
        any(expected)
        and [[span[1:] for span in row.spans if span.kind != "ip"] for row in rows]
        == expected
    )


def test_redacts_large_contact_list(spark):
    names = make_random_text(0, 20_000).split()
    contact_list = "".join(
        f"x{name} {index}@example.org\n" for index, name in enumerate(names)
    )
    rows = collect_sorted_by_id(
        sanitize(documents(spark, [contact_list, "other", "texts"]))
    )
    assert rows[0].clean_text.splitlines() == ["[removed] [email]"] * len(names)


def test_handles_edge_case_rows_and_long_repetitive_texts(spark):
    repetitive_texts = [
        "7" * 300_000,
        "1 " * 200_000,
        "a" * 300_000 + "@",
        "a@b" + ".c" * 100_000,
        "to a@b.co, " * 20_000,
    ]
    texts = [*EDGE_CASE_TEXTS, *repetitive_texts, "x@y.org", "x@y.org"]
    docs_df = documents(spark, texts, [*range(len(texts) - 2), None, None])
    rows = collect_sorted_by_id(
        sanitize(with_conflicting_columns(docs_df, "spans", "kind"))
    )
    expected = [
        *EDGE_CASE_TEXTS,
        *repetitive_texts[:3],
        "[email]",
        "to [email], " * 20_000,
        "[email]",
        "[email]",
    ]
    assert [row.clean_text for row in rows] == expected
    assert_passthrough_columns_unchanged(rows)


def test_handles_empty_input(spark):
    assert not sanitize(documents(spark, [])).collect()
