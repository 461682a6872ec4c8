from __future__ import annotations

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import to_multiset, make_doc, read_rows, sha256, write_documents
from tillstar.llm import queries
from tillstar.llm.secret_scan import FORMAT_RULES, RULES, Rule, find_secrets
from tillstar.llm.trigrams import (
    MATCH_ALL,
    build_index,
    search_index,
    build_trigram_query,
)

# All of these credentials are fake test data.
SECRET_SAMPLES = [
    "😀é PassWord = 'hunter2hunter2' and API_KEY\":abcdefgh, apikey=short",
    "token=secret: abcdefgh",
    "secret="
    + "0f" * 16
    + " "
    + "a" * 31
    + " AKIA"
    + "Z" * 11
    + " xAKIA"
    + "Z9" * 6
    + " akia"
    + "z" * 16,
    "paſſword=abcdefghij to\u212aen=abcdefghij",
    "-----BEGIN RSA PRIVATE KEY----- ghp_"
    + "x" * 36
    + " xoxb-"
    + "1" * 12
    + " sk_live_"
    + "x" * 24,
    "AIza" + "x" * 35 + " eyJ" + "x" * 9 + ".eyJ" + "x" * 9 + "." + "x" * 9,
    "Authorization: Bearer " + "x" * 20 + " db://user:madeup@host.example",
    "passwd:12345678 " * 3000,
    *["." * (8192 - offset) + "token=abcdefgh" for offset in range(5)],
]

ASSIGNMENT_PATTERN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
REFERENCE_BASE_RULES = [
    Rule("assign", f"(?i){ASSIGNMENT_PATTERN}", 2, 8),
    Rule("access", "AKIA[A-Z0-9]+", 0, 16),
    Rule("hex", "[0-9a-f]+", 0, 32),
]


def reference_scan(text, rules):
    matches = [
        (match.start(), rule_index, f"{rule.kind}:{match.start()}:{match.end()}")
        for rule_index, rule in enumerate(rules)
        for match in re.finditer(rule.pattern, text or "", re.ASCII)
        if len(match[rule.group]) >= rule.min_chars
    ]
    return [span for *_, span in sorted(matches)]


def matches_query(text, query):
    if isinstance(query, str):
        return query in text.lower()
    return (all if query.needs_all else any)(
        matches_query(text, term) for term in query.terms
    )


def test_spans_match_full_scan(spark, corpus_dir, tmp_path):
    secret_docs = [
        make_doc(doc_id, text)
        for i, text in enumerate(SECRET_SAMPLES)
        for doc_id in (-70 - i, None, 7, 7)
    ]
    docs = read_rows(corpus_dir) + secret_docs

    def build_expected_row(row):
        counts = [
            len(reference_scan(row["text"], [rule])) for rule in REFERENCE_BASE_RULES
        ]
        base_spans = reference_scan(row["text"], REFERENCE_BASE_RULES)
        all_spans = reference_scan(row["text"], [*REFERENCE_BASE_RULES, *FORMAT_RULES])
        return row["doc_id"], *counts, sha256(",".join(base_spans)), ",".join(all_spans)

    rows = queries.secret_scan(spark, write_documents(tmp_path, docs)).collect()
    assert to_multiset(rows) == to_multiset(map(build_expected_row, docs))
    assert {rule.kind for rule in RULES} <= {
        span.split(":")[0] for row in rows for span in row.spans.split(",")
    }


def test_span_offsets_count_code_points(documents):
    (row,) = find_secrets(
        documents([make_doc(1, SECRET_SAMPLES[0])]), RULES[:1]
    ).collect()
    assert [tuple(span) for span in row.spans] == [
        ("assign", 3, 29),
        ("assign", 35, 52),
    ]


def test_index_search_returns_exactly_the_documents_matching_trigram_query(documents):
    texts = {
        -65: "a Token",
        0: "tok ken oke",
        63: "toke",
        64: "SECRET é token",
        2**50: "secrets",
        5: None,
        6: "é",
    }
    trigram_queries = {
        "both": build_trigram_query("secret.*token"),
        "either": build_trigram_query("secret|token"),
    }
    index = build_index(
        documents([make_doc(*row) for row in texts.items()]).selectExpr(
            "doc_id AS entry", "text"
        )
    )
    assert dict(search_index(index, trigram_queries).collect()) == {
        -65: ["either"],
        0: ["either"],
        64: ["both", "either"],
        2**50: ["either"],
    }


@pytest.mark.parametrize(
    "pattern",
    ["[0-9a-f]{32,}", "ab", "abc|d", "(abc)*", "[^a]bc", r"\p{Lu}abc", "[a&&b]cde"],
)
def test_patterns_without_required_trigrams_fall_back_to_full_scan(pattern):
    assert build_trigram_query(pattern) == MATCH_ALL


def test_all_rules_except_hex_use_index():
    assert [
        rule.kind for rule in RULES if build_trigram_query(rule.pattern) == MATCH_ALL
    ] == ["hex"]
    assert build_trigram_query("AKIA[A-Z0-9]+").trigrams() == {"aki", "kia"}


PATTERNS = st.recursive(
    st.sampled_from(["a", "B", "abc", "cab", "[ab]", "[^a]", "[a-c]", ".", "é"]),
    lambda inner: st.one_of(
        st.builds("{}{}".format, inner, inner),
        st.builds("({}|{})".format, inner, inner),
        st.builds(
            "(?:{}){}".format,
            inner,
            st.sampled_from(["?", "{0,3}", "{1,3}", "{2}", "{4}"]),
        ),
    ),
    max_leaves=6,
)


@settings(max_examples=200, deadline=None)
@given(PATTERNS, st.data())
def test_trigram_query_has_no_false_negatives(pattern, data):
    assert matches_query(
        data.draw(st.from_regex(pattern, fullmatch=True)), build_trigram_query(pattern)
    )


def test_empty_table(spark, no_corpus_dir):
    assert queries.secret_scan(spark, no_corpus_dir).collect() == []
