import hashlib
import random
import re
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from barloom.llm import jobs, pii_candidates
from barloom.llm.boosted_trees import (
    BoostedTrees,
    fit_platt_scaling,
    find_threshold_at_precision,
)
from barloom.llm.pii import find_personal_data, fit_span_model
from barloom.llm.pii_candidates import PREFILTER_PATTERN, candidates
from barloom.llm.pii_examples import generate_synthetic_examples
from tests.llm.texts import (
    EDGE_CASE_DOCS,
    sort_rows,
    folder,
    create_docs_df,
    generate_text,
    with_conflicting_columns,
)

# Synthetic PII, taken from ranges reserved for examples.
TEXT_FRAGMENTS = [
    "jo@mail.example",
    "a@b",
    "192.0.2.1",
    "256.1.1.1",
    "0007.0.2.000",
    "4111 1111 1111 1111",
    "4111111111111112",
]
TEXT_FRAGMENTS += [
    "+1 (202) 555-0100",
    "+12",
    "@",
    ".",
    "_",
    "-",
    " ",
    "7",
    "0000",
    "😀",
    "٣",
    "\n",
    "x",
]


def is_luhn_valid(digits):
    weighted_digits = [int(digit) * (1 + i % 2) for i, digit in enumerate(digits[::-1])]
    return sum(value - 9 * (value > 9) for value in weighted_digits) % 10 == 0


def find_expected_strict_spans(text):
    rules = [
        (
            "email",
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda value, digits: True,
        ),
        (
            "ip",
            r"[0-9]+(\.[0-9]+){3}",
            lambda value, digits: max(map(int, value.split("."))) <= 255,
        ),
        (
            "card",
            r"[0-9]([\x20-]?[0-9])+",
            lambda value, digits: 16 <= len(digits) <= 19 and is_luhn_valid(digits),
        ),
        (
            "phone",
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda value, digits: 8 <= len(digits) <= 15,
        ),
    ]
    return [
        (kind, *match.span())
        for kind, pattern, is_valid in rules
        for match in re.finditer(pattern, text if re.search("[0-9@]", text) else "")
        if is_valid(match[0], re.sub("[^0-9]", "", match[0]))
    ]


def generate_random_texts(count):
    rng = random.Random(0)
    return [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(10))) for _ in range(count)
    ]


@pytest.fixture(scope="module")
def model():
    return fit_span_model()


def test_strict_spans_match_reference_regexes():
    for text in generate_random_texts(5000):
        assert [
            span[:3] for span in candidates(text) if span.strict
        ] == find_expected_strict_spans(text), text


def test_prefilters_do_not_drop_candidates(monkeypatch):
    # Synthetic addresses.
    at_variants = (" [at] ", "(at)", "[AT]", " (At) ", " at ", " AT ", "@", " @ ")
    texts = [
        f"kim{at}mail{dot}example"
        for at in at_variants
        for dot in (".", " dot ", "[dot]", " (DOT) ")
    ]
    texts += [
        "fdab:beef:cafe:face:feed:fade:bead:deaf",
        "FDAB::CAFE",
        *generate_random_texts(1000),
    ]
    prefilter_mask = pc.match_substring_regex(texts, PREFILTER_PATTERN).to_pylist()
    filtered_candidates = [
        list(candidates(text)) if is_match else []
        for text, is_match in zip(texts, prefilter_mask)
    ]
    for prefilter_name in ("_MASKED", "_COLON"):
        monkeypatch.setattr(pii_candidates, prefilter_name, re.compile(""))
        assert filtered_candidates == [list(candidates(text)) for text in texts]


def test_report_includes_every_strict_span(spark, tmp_path):
    def build_expected_row(doc_id, text):
        spans = find_expected_strict_spans(text or "")
        counts = [
            sum(span[0] == kind for span in spans)
            for kind in ("email", "ip", "card", "phone")
        ]
        return (
            doc_id,
            *counts,
            hashlib.sha256(
                ",".join("%s:%d:%d" % span for span in spans).encode()
            ).hexdigest(),
        )

    docs = [
        *enumerate(
            [
                *generate_random_texts(200),
                f"{generate_text(1, 50_000)} {TEXT_FRAGMENTS[0]}",
            ]
        ),
        *EDGE_CASE_DOCS,
    ]
    rows = jobs.personal_data_report(spark, folder(tmp_path, docs)).collect()
    assert sort_rows(row[:6] for row in rows) == sort_rows(
        build_expected_row(*doc) for doc in docs
    )
    spans_by_doc = {row.doc_id: row.spans.split(",") for row in rows}
    assert all(
        "%s:%d:%d" % span in spans_by_doc[doc_id]
        for doc_id, text in docs[:201]
        for span in find_expected_strict_spans(text)
    )


def test_precision_and_recall_on_holdout_examples(model):
    texts, expected = zip(*generate_synthetic_examples(2000, seed=1))
    predicted = [
        {span[:3] for span in spans} for spans in model.find(pa.array(texts))[0]
    ]
    true_positives = sum(
        len(spans & expected_spans)
        for spans, expected_spans in zip(predicted, expected)
    )
    assert true_positives > 0.97 * sum(
        map(len, expected)
    ) and true_positives > 0.97 * sum(map(len, predicted))


# Synthetic PII.
@pytest.mark.parametrize(
    ("text", "redacted"),
    [
        (
            "Ring (202) 555-0143 or write to kim [at] mail [dot] example.",
            "Ring <PHONE> or write to <EMAIL>.",
        ),
        ("kim [at] mail.example", "<EMAIL>"),
        (
            "Ask kim(at)mail.example or kim.lee [AT] mail.example.",
            "Ask <EMAIL> or <EMAIL>.",
        ),
        ("Have a look at docs.example for more", None),
        ("From +1 (202) 555-0143 198.51.100.204 today", "From <PHONE> <IP> today"),
        ("Please call 2025550143 today", "Please call <PHONE> today"),
        (
            "😀 paid with 3782 822463 10005, from 2001:db8:1f::a7",
            "😀 paid with <CARD>, from <IP>",
        ),
        ("SSN: 000-12-3456 and +12025550100@sms.example", "SSN: <SSN> and <EMAIL>"),
        ("Your order 2025550143 left on 2021-03-04 at 10:15:00 for $1,250,000.", None),
        (
            "Between 1914-1918 the ratio was 3.1415926, see ISBN 978-0-000-00000-2.",
            None,
        ),
    ],
)
def test_redaction_uses_format_and_context(model, text, redacted):
    assert model.find(pa.array([text]))[1].to_pylist() == [redacted or text]


# Handwritten sentences, phrased differently from the training data. All values are synthetic; braces mark PII spans.
ANNOTATED_TEXT = """My number is {07911 123456}, but evenings are best.
If the line is busy, call {2 0 2 5 5 5 0 1 4 3} and ask for the night desk.
Reach the landlord on {(415) 555-0188} before Friday.
Front office: {312-555-0147}; back office: {312.555.0199}
Appelez le {06 39 98 12 34} avant midi.
Unser Telefon: {030 2312 5000} (nur vormittags)
She read it out, mobile {612 345 678}, and hung up.
They charged my Amex {3714 496353 98431} twice last month.
The old card, {4 0 1 2 8 8 8 8 8 8 8 8 1 8 8 1}, expired in May.
Please wire the deposit to {GB82 WEST 1234 5698 7654 32} by the third.
Kontonummer {DE89370400440532013000} bei der Hausbank.
The form wants a social security number, so I put {219-09-9999}.
Drop me a line: {robin.hale [at] post [dot] example} works fine.
Questions go to {help(at)desk.example} from now on.
Blocked {203[.]0[.]113[.]77} after nine failed logins.
The laptop was last seen as {2001:db8:85a3::8a2e:370:7334} on the guest network.
The switch reports the adapter 3c:22:fb:9a:01:7e on port 4.
Interface eth0 has link/ether 00:1b:44:11:3a:b7 and is up.
Use the mask ffff:ffff:ffff:ffff:ffff:ffff:ffff:ffff to match one host.
Rights are restricted by clause 252.227-7014 of the regulation.
Released on 2019-11-05 as build 10.0.18362 for all platforms.
The census counted 8 336 817 people in 2019.
Invoice 4471902 came to 12,480.50 including tax.
See pages 1123-1145 of volume 38, printed 1998-2001.
Pi begins 3.14159265358979 and never repeats.
The sequence runs 1 1 2 3 5 8 13 21 34 55 and so on.
Kick-off is at 19:45, and we meet at home.
The job ran for 86400000 ms and wrote 1073741824 bytes.
Commit 9fceb02d0ae598e95dc970b74767f19372d61af8 fixed it.
The parcel's tracking code is 9400 1000 0000 0000 0000 01."""


def test_precision_and_recall_on_handwritten_sentences(model):
    lines = ANNOTATED_TEXT.splitlines()
    texts = [re.sub("[{}]", "", line) for line in lines]
    expected = {value for line in lines for value in re.findall("{(.*?)}", line)}
    predicted = {
        text[span[1] : span[2]]
        for text, spans in zip(texts, model.find(pa.array(texts))[0])
        for span in spans
    }
    assert len(predicted & expected) >= 0.8 * len(expected) and len(
        predicted & expected
    ) >= 0.85 * len(predicted), (predicted ^ expected)


def test_candidates_cover_full_number_regardless_of_digit_grouping():
    text = " ".join("1234567890123456789012")
    assert {("card", 0, 37), ("phone", 0, 29)} <= {
        span[:3] for span in candidates(text)
    }
    assert max(span.end - span.start for span in candidates(text)) == 37


def test_overlapping_spans_break_ties_by_length_then_start_then_kind(model):
    constant_score_model = replace(
        model, slope=0.0, offset=0.0, thresholds=dict.fromkeys(model.thresholds, 0.5)
    )
    predicted, _ = constant_score_model.find(
        pa.array(["123 456 789", "1234567890 12345 1234567890"])
    )
    assert [span[:3] for spans in predicted for span in spans] == [
        ("phone", 0, 11),
        ("card", 0, 16),
        ("phone", 17, 27),
    ]


def test_long_character_runs_take_linear_time(model):
    assert model.find(
        pa.array(["a" * 300_000 + "@", "1" * 300_000, "+1" + "(" * 300_000])
    )[0] == [[], [], []]


def test_trees_learn_feature_interaction_and_calibration_recovers_log_odds():
    rng = np.random.default_rng(0)
    features = rng.random((6000, 3))
    labels = (features[:, 0] > 0.3) ^ (features[:, 1] > 0.6)
    trees = BoostedTrees.fit(features[:4000], labels[:4000], n_trees=15, depth=3)
    assert np.mean((trees.margins(features[4000:]) > 0) == labels[4000:]) > 0.96
    margins = rng.normal(size=20_000)
    sampled_labels = rng.random(20_000) < 1 / (1 + np.exp(1 - 2 * margins))
    assert fit_platt_scaling(margins, sampled_labels) == pytest.approx((2, -1), abs=0.1)
    assert find_threshold_at_precision(
        np.array([0.2, 0.605, 0.9]), np.array([0, 0, 1]), 0.9
    ) == pytest.approx(0.61)


def test_empty_input_and_conflicting_columns(spark, model):
    assert find_personal_data(create_docs_df(spark, []), model).count() == 0
    docs_df = with_conflicting_columns(
        create_docs_df(spark, [(1, None), (2, ""), (3, TEXT_FRAGMENTS[0])]),
        "spans",
        "redacted",
    )
    assert sort_rows(find_personal_data(docs_df, model).drop("spans")) == [
        (1, None),
        (2, ""),
        (3, "<EMAIL>"),
    ]
