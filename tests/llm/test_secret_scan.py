import hashlib
import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from barloom.llm import jobs
from barloom.llm.secret_scan import (
    RULES,
    SecretRule,
    candidates,
    find_secrets,
    build_trigram_index,
)
from barloom.llm.trigram_queries import MATCH_ALL, build_trigram_query
from tests.llm.texts import (
    EDGE_CASE_DOCS,
    sort_rows,
    folder,
    create_docs_df,
    generate_text,
    plan_uses_python,
    with_conflicting_columns,
)

# Fake credentials for testing; none has ever been valid.
EXAMPLES = {
    "assign": 'API_Key" : "made/up+value',
    "access": "AKIA" + "MADEUP00" * 2,
    "hex": "0f" * 16,
    "github": "ghp_" + "MadeUp" * 6,
    "slack": "xoxb-" + "made-up-" * 2,
    "stripe": "sk_live_" + "MadeUp" * 3,
    "google": "AIza" + "MadeUp0" * 5,
    "jwt": "eyJmadeupXY.eyJmadeupXY.madeupXYZ",
    "pem": "-----BEGIN MADE UP PRIVATE KEY-----\nTWFkZSB1cA==\n-----END MADE UP PRIVATE KEY-----",
    "url": "db://user:madeup@host",
}
TEXT_FRAGMENTS = [
    *EXAMPLES.values(),
    "token",
    "TOKEN:",
    "passwd = ",
    "secret='",
    "ſecret=",
    "AKIA",
    "0f" * 8,
    *"😀 \nx",
]
BASE_PATTERNS = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    ("access", r"AKIA[A-Z0-9]+", 0, 16),
    ("hex", r"[0-9a-f]+", 0, 32),
]


def find_expected_spans(text, patterns):
    matches = [
        (match.start(), rank, kind, match.end())
        for rank, (kind, pattern, group, min_length) in enumerate(patterns)
        for match in re.finditer(pattern, text or "", re.ASCII)
        if len(match[group]) >= min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(matches)]


def format_spans(spans):
    return ",".join(":".join(map(str, span)) for span in spans)


def matches_query(query, text):
    results = (
        term in text if isinstance(term, str) else matches_query(term, text)
        for term in query.terms
    )
    return all(results) if query.needs_all else any(results)


@pytest.fixture(scope="module")
def docs():
    rng = random.Random(0)
    random_texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(9))) for _ in range(300)
    ]
    many_secrets_text = " é ".join([EXAMPLES["hex"]] * 700)
    edge_case_id_docs = [
        (None, EXAMPLES["access"]),
        (-65, EXAMPLES["assign"]),
        (9005, EXAMPLES["github"]),
    ]
    return [
        *enumerate(
            [
                *EXAMPLES.values(),
                *random_texts,
                many_secrets_text,
                "token: token: abcdefgh",
            ]
        ),
        *EDGE_CASE_DOCS,
        *edge_case_id_docs,
    ]


def test_report_matches_brute_force_scan(spark, tmp_path, docs):
    def build_expected_row(doc_id, text):
        base_spans = find_expected_spans(text, BASE_PATTERNS)
        all_spans = find_expected_spans(
            text,
            [*BASE_PATTERNS, *((rule.kind, rule.pattern, 0, 0) for rule in RULES[3:])],
        )
        counts = [
            sum(span[0] == kind for span in base_spans) for kind, *_ in BASE_PATTERNS
        ]
        return (
            doc_id,
            *counts,
            hashlib.sha256(format_spans(base_spans).encode()).hexdigest(),
            format_spans(all_spans),
        )

    result_df = jobs.secret_report(spark, folder(tmp_path, docs))
    assert not plan_uses_python(result_df)
    rows = sort_rows(result_df)
    assert rows == sort_rows(build_expected_row(*doc) for doc in docs)
    assert all(any(f"{rule.kind}:" in row[-1] for row in rows) for rule in RULES)


def test_full_index_with_shuffle_join_matches_default(spark, docs):
    docs_df = create_docs_df(spark, docs)
    assert sort_rows(
        find_secrets(docs_df, postings=build_trigram_index(docs_df), max_broadcast=0)
    ) == sort_rows(find_secrets(docs_df))


def test_index_prunes_clean_documents(spark):
    docs_df = create_docs_df(
        spark,
        [
            *((i, generate_text(i, 200)) for i in range(130)),
            (131, EXAMPLES["access"]),
            (132, "aki kia"),
        ],
    )
    assert sort_rows(
        candidates(build_trigram_index(docs_df), [build_trigram_query("AKIA[A-Z]+")])
    ) == [(2, [1 << 3 | 1 << 4])]


@pytest.mark.parametrize(
    "pattern",
    [r"[0-9a-f]{32,}", "abc|d", "(abc)*", r"\p{L}abc", "[a[bc]]de", "(?u)secret"],
)
def test_patterns_without_required_trigrams_fall_back_to_full_scan(pattern):
    assert build_trigram_query(pattern) == MATCH_ALL


@pytest.mark.parametrize(
    "pattern",
    [*(rule.pattern for rule in RULES[:7]), "a(bc|de+f)?gh[ij]k", "(ab){2,3}c.de|xyz$"],
)
@settings(max_examples=25, deadline=None, database=None)
@given(st.data())
def test_every_regex_match_satisfies_trigram_query(pattern, data):
    text = data.draw(
        st.from_regex(
            re.compile(pattern, re.ASCII), alphabet=st.characters(codec="ascii")
        )
    )
    assert matches_query(build_trigram_query(pattern), text.lower())


def test_redaction_merges_overlapping_spans(spark):
    texts = [
        f"😀 token={EXAMPLES['hex']}Z é\n{EXAMPLES['access']}",
        EXAMPLES["hex"],
        "clean",
        "",
        None,
    ]
    rows = (
        find_secrets(create_docs_df(spark, list(enumerate(texts))))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.redacted for row in rows] == [
        "😀 <SECRET> é\n<SECRET>",
        "<SECRET>",
        "clean",
        "",
        None,
    ]


def test_empty_input_conflicting_columns_and_unindexed_rules(spark):
    assert find_secrets(create_docs_df(spark, [])).count() == 0
    docs_df = with_conflicting_columns(
        create_docs_df(spark, [(1, "pin 1234")]), "block", "bitmaps", "secrets"
    )
    assert find_secrets(docs_df).first().secrets == []
    assert sort_rows(
        find_secrets(docs_df, [SecretRule("pin", "[0-9]{4}")]).first().secrets
    ) == [("pin", 4, 8)]


def test_supports_string_doc_ids(spark):
    # Fake credentials for testing.
    rows = [
        ("a/b", "password=madeup123"),
        ("7", "nothing"),
        ("", "token: madeup456"),
        (None, "secret=madeup789"),
    ]
    result_df = find_secrets(spark.createDataFrame(rows, "doc_id string, text string"))
    assert sort_rows(result_df.selectExpr("doc_id", "size(secrets)")) == sort_rows(
        [("a/b", 1), ("7", 0), ("", 1), (None, 1)]
    )
