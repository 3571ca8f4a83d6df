import random
import re
import string
import zlib

import numpy as np
import pyarrow as pa
import pytest

from barloom.llm import jobs, recurrent, toxicity
from barloom.llm.labelled import LabelledSample
from barloom.llm.toxicity import fit_toxicity, score_toxicity, train
from barloom.llm.words import hash_spans
from tests.llm.texts import (
    EDGE_CASE_DOCS,
    sort_rows,
    folder,
    create_docs_df,
    generate_text,
    with_conflicting_columns,
)


def generate_toxic_text(seed, insults):
    """Generate text with the given synthetic insults inserted at random positions."""
    rng = random.Random(seed)
    words = generate_text(seed, 20 + seed % 150).split()
    for insult in insults:
        words.insert(rng.randrange(len(words)), insult)
    return " ".join(words)


def choose_insults(doc_id):
    """Return insults for every fifth document: a fixed one, one with a varying suffix, or both."""
    insults = ["Blorf,", f"zxqv{generate_text(doc_id, 1)}"]
    return (
        []
        if doc_id % 5
        else insults[1:] if doc_id % 3 == 1 else insults[: 1 + doc_id % 2]
    )


DOCS = [
    (doc_id, generate_toxic_text(doc_id, choose_insults(doc_id)))
    for doc_id in range(600)
]


@pytest.fixture(scope="module")
def model():
    return train(
        LabelledSample(
            pa.array([text for _, text in DOCS]),
            np.array([int(doc_id % 5 == 0) for doc_id, _ in DOCS]),
        )
    )


def test_classifies_holdout_documents_without_label_leakage(spark, tmp_path):
    holdout_ids = {
        doc_id for doc_id, _ in DOCS if zlib.crc32(str(doc_id).encode()) % 4 == 2
    }
    labels = [
        (doc_id, None, int((doc_id % 5 == 0) != (doc_id in holdout_ids)))
        for doc_id, _ in DOCS
    ] + [(None, 1, 1), (9001, 1, 1), (9002, 1, 1)]
    rows = jobs.toxicity_scores(
        spark, folder(tmp_path, [*DOCS, *EDGE_CASE_DOCS], labels=labels * 2)
    ).collect()
    assert len(rows) == len(DOCS) + len(EDGE_CASE_DOCS)
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in rows
    )
    assert (
        np.mean(
            [
                row.predicted == (row.doc_id % 5 == 0)
                for row in rows
                if row.doc_id in holdout_ids
            ]
        )
        > 0.97
    )
    assert {row.score for row in rows if row.doc_id in (9001, 9002, 9003)} == {0}


def embed_word(word, model):
    padded = f" {word.lower().strip(string.punctuation)} ".encode()
    bits = model.settings.table_bits
    ngrams = [
        padded[start : start + size]
        for size in range(4, 9)
        for start in range(len(padded) - size + 1)
    ] or [padded]
    ngram_buckets = [
        int.from_bytes(ngram, "little") * 0x9E3779B97F4A7C15 % 2**64 >> 64 - bits
        for ngram in ngrams
    ]
    word_bucket = (
        int(
            hash_spans(
                np.frombuffer(padded, np.uint8), np.array([0]), np.array([len(padded)])
            )[0]
        )
        >> 64 - bits
    )
    return np.append(
        model.embeddings[:, word_bucket],
        sum(model.embeddings[:, 2**bits + bucket] for bucket in ngram_buckets),
    )


def compute_expected_score(text, model):
    def sigmoid(value):
        return 1 / (1 + np.exp(-value))

    def run_gru(inputs, direction):
        state = np.zeros(model.settings.hidden)
        for x in inputs:
            input_proj = [
                x @ weights["input"][gate, direction]
                + weights["gate_bias"][gate, direction, 0]
                for gate in range(3)
            ]
            hidden_proj = [
                state @ weights["recurrent"][gate, direction] for gate in range(3)
            ]
            update = sigmoid(input_proj[0] + hidden_proj[0])
            reset = sigmoid(input_proj[1] + hidden_proj[1])
            state = update * state + (1 - update) * np.tanh(
                input_proj[2] + reset * hidden_proj[2]
            )
            yield state

    weights = model.weights
    window_size = model.settings.window
    scores = [0.0]
    embeddings = [
        embed_word(word, model) for word in re.findall(r"[^\x20\x09-\x0D]+", text or "")
    ]
    last_start = max(len(embeddings) - window_size, 0)
    for start in (
        {*range(0, last_start, model.settings.stride), last_start} if embeddings else ()
    ):
        window = embeddings[start : start + window_size]
        padded = window + [0 * window[0]] * (window_size - len(window))
        hidden_states = np.hstack(
            [list(run_gru(padded, 0)), list(run_gru(padded[::-1], 1))[::-1]]
        )[: len(window)]
        attention = np.exp(
            np.tanh(hidden_states @ np.vstack(weights["attention"]))
            @ weights["query"][:, 0]
        )
        scores.append(
            sigmoid(
                attention / attention.sum() @ hidden_states @ weights["output"].ravel()
                + weights["bias"][0]
            )
        )
    return max(scores)


def test_scores_match_reference_network(spark, tmp_path, model, monkeypatch):
    monkeypatch.setattr(toxicity, "fit_toxicity", lambda *_: model)
    docs = [*DOCS[::23], (700, None), (701, "a ... É")]
    scores = dict(
        jobs.toxicity_scores(spark, folder(tmp_path, docs))
        .select("doc_id", "score")
        .collect()
    )
    assert scores == pytest.approx(
        {doc_id: compute_expected_score(text, model) for doc_id, text in docs}, abs=1e-4
    )


def test_unseen_words_get_distinct_word_and_character_embeddings(model):
    embeddings = np.array([embed_word(f"unseen{i}", model) for i in range(300)])
    assert all(len(np.unique(half, axis=0)) > 295 for half in np.hsplit(embeddings, 2))


def test_detects_single_toxic_word_at_any_position(model):
    words = generate_text(1000, 130).split()
    texts = [" ".join([*words[:i], "blorf", *words[i:]]) for i in range(131)]
    long_text = generate_text(1001, 60_000)
    scores, n_windows = model.score(
        pa.array([*texts, f"{long_text} ZXQVunseen!", long_text])
    )
    assert scores[:-1].min() > 0.3 > scores[-1]
    assert n_windows[[0, -1]].tolist() == [4, 1500]


def test_scores_are_independent_of_batching(model):
    texts = pa.array([text for _, text in DOCS[:20]])
    assert model.score(texts)[0] == pytest.approx(
        [model.score(texts[i : i + 1])[0][0] for i in range(20)], abs=1e-5
    )


def test_model_learns_word_order():
    texts = [
        generate_toxic_text(i, [("you gronk", "gronk you", "you")[i % 3]])
        for i in range(900)
    ]
    labels = np.array([int(i % 3 == 0) for i in range(900)])
    scores, _ = train(LabelledSample(pa.array(texts[:750]), labels[:750])).score(
        pa.array(texts[750:])
    )
    assert np.mean((scores > 0.5) == labels[750:]) > 0.95


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = {
        name: value.astype(float)
        for name, value in recurrent.init_weights(3, 4, rng).items()
    }
    vectors = rng.normal(size=(5, 3))
    labels = np.array([1, 0])
    windows = np.array([[1, 2, 3, 2], [4, 1, 0, 0]])
    d_weights, d_vectors = recurrent.compute_gradients(
        weights, vectors, windows, labels
    )

    def compute_loss():
        return np.logaddexp(
            0,
            (1 - 2 * labels)
            * recurrent.compute_window_logits(weights, vectors, windows),
        ).mean()

    for values, gradient in [
        (vectors, d_vectors),
        *((weights[name], d_weights[name]) for name in weights),
    ]:
        for index in np.ndindex(values.shape):
            baseline_loss = compute_loss()
            values[index] += 1e-7
            assert gradient[index] == pytest.approx(
                (compute_loss() - baseline_loss) / 1e-7, abs=1e-5
            )
            values[index] -= 1e-7


def test_empty_input_and_conflicting_columns(spark):
    labels_df = spark.createDataFrame([], "doc_id long, toxic int")
    untrained_model = fit_toxicity(
        with_conflicting_columns(create_docs_df(spark, []), "label", "toxic"), labels_df
    )
    assert score_toxicity(create_docs_df(spark, []), untrained_model).count() == 0
    assert sort_rows(
        score_toxicity(
            with_conflicting_columns(create_docs_df(spark, [(1, "blorf")]), "score"),
            untrained_model,
        )
    ) == [(1, 0.0, 1)]
