"""PII detection and redaction using gradient boosting over candidate spans.

High-recall generators produce overlapping candidates. Boosted trees score each one on format and context features, the
scores are calibrated on held-out examples, and a threshold per kind selects the redactions. Spans in a validated
standard format are always redacted; the model adds what those formats miss, such as local numbers and obfuscated
addresses.
"""

from bisect import bisect_right
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from barloom.llm.boosted_trees import (
    BoostedTrees,
    fit_platt_scaling,
    find_threshold_at_precision,
)
from barloom.llm.corpus import ID_COLUMNS, map_texts
from barloom.llm.pii_candidates import (
    KINDS,
    PREFILTER_PATTERN,
    Span,
    candidates,
    features,
)
from barloom.llm.pii_examples import AnnotatedText, generate_synthetic_examples
from barloom.llm.recurrent import sigmoid

_CANDIDATES_PER_BATCH = 8192
_CALIBRATION_STRIDE = 4
_SPANS_TYPE = "array<struct<kind: string, start: int, end: int, strict: boolean, probability: double>>"


@dataclass(frozen=True)
class SpanModel:
    """A span classifier: boosted ``trees``, the Platt scaling ``slope`` and ``offset``, and ``thresholds`` by kind."""

    trees: BoostedTrees
    slope: float
    offset: float
    thresholds: dict[str, float]

    def find(self, texts: pa.Array) -> tuple[list[list[tuple]], pa.Array]:
        """Return the selected spans of each text with their probabilities, and the redacted texts."""
        prefilter_mask = pc.match_substring_regex(texts, PREFILTER_PATTERN).fill_null(
            False
        )
        texts_by_row = dict(
            zip(
                np.flatnonzero(prefilter_mask).tolist(),
                texts.filter(prefilter_mask).to_pylist(),
            )
        )
        accepted: list[dict[Span, float]] = [{} for _ in range(len(texts))]
        candidate_spans = (
            (row, span)
            for row, text in texts_by_row.items()
            for span in candidates(text)
        )
        for batch in batched(candidate_spans, _CANDIDATES_PER_BATCH):
            loose_scores = iter(
                self.probabilities(
                    [
                        features(texts_by_row[row], span)
                        for row, span in batch
                        if not span.strict
                    ]
                )
            )
            for row, span in batch:
                probability = 1.0 if span.strict else next(loose_scores)
                if span.strict or probability >= self.thresholds[span.kind]:
                    accepted[row][span] = probability
        selected = [_resolve_overlaps(spans) for spans in accepted]
        redacted = pa.array(
            [_redact(text, selected[row]) for row, text in texts_by_row.items()],
            texts.type,
        )
        scored_spans = [
            [(*span, scores[span]) for span in spans]
            for spans, scores in zip(selected, accepted)
        ]
        return scored_spans, pc.replace_with_mask(texts, prefilter_mask, redacted)

    def probabilities(self, feature_rows: list[list[float]]) -> list[float]:
        """Return the calibrated PII probability of each feature vector."""
        return (
            sigmoid(
                self.slope * self.trees.margins(np.array(feature_rows, float))
                + self.offset
            ).tolist()
            if feature_rows
            else []
        )


def _resolve_overlaps(scores: dict[Span, float]) -> list[Span]:
    """Keep all strict spans, then greedily add non-overlapping loose ones: most probable, longest, earliest first."""
    selected = [span for span in scores if span.strict]
    boundaries = [
        boundary
        for span in _merge_spans(selected)
        for boundary in (span.start, span.end)
    ]
    for span in sorted(
        scores.keys() - selected,
        key=lambda s: (-scores[s], s.start - s.end, s.start, s.kind),
    ):
        index = bisect_right(boundaries, span.start)
        if index % 2 == 0 and (
            index == len(boundaries) or span.end <= boundaries[index]
        ):
            boundaries[index:index] = span.start, span.end
            selected.append(span)
    return sorted(selected, key=lambda span: (KINDS.index(span.kind), span.start))


def _merge_spans(spans: list[Span]) -> list[Span]:
    """Merge overlapping spans, keeping the kind of the earliest."""
    merged: list[Span] = []
    for span in sorted(spans, key=lambda span: span.start):
        if merged and span.start < merged[-1].end:
            merged[-1] = merged[-1]._replace(end=max(span.end, merged[-1].end))
        else:
            merged.append(span)
    return merged


def _redact(text: str, spans: list[Span]) -> str:
    pieces, position = [], 0
    for span in _merge_spans(spans):
        pieces += text[position : span.start], f"<{span.kind.upper()}>"
        position = span.end
    return "".join([*pieces, text[position:]])


def fit_span_model(
    examples: Iterable[AnnotatedText] | None = None, precision: float = 0.98
) -> SpanModel:
    """Train a span model on annotated texts, by default 6,000 synthetic sentences.

    A candidate is labelled positive if it exactly matches an annotated span. Every fourth example is held out to
    calibrate the trees and set each kind's threshold at the target ``precision``. A kind that cannot reach the target
    keeps only its strict spans.
    """
    samples = [
        (
            features(text, span),
            span[:3] in spans,
            span.kind,
            index % _CALIBRATION_STRIDE == 0,
        )
        for index, (text, spans) in enumerate(
            generate_synthetic_examples(6000) if examples is None else examples
        )
        for span in candidates(text)
        if not span.strict
    ]
    if all(is_holdout for *_, is_holdout in samples):
        raise ValueError("the examples hold no candidate spans to learn from")
    feature_rows, labels, kinds, holdout_mask = map(np.array, zip(*samples))
    trees = BoostedTrees.fit(feature_rows[~holdout_mask], labels[~holdout_mask])
    margins, labels, kinds = (
        trees.margins(feature_rows[holdout_mask]),
        labels[holdout_mask],
        kinds[holdout_mask],
    )
    slope, offset = fit_platt_scaling(margins, labels)
    calibrated = sigmoid(slope * margins + offset)
    thresholds = {
        kind: find_threshold_at_precision(
            calibrated[kinds == kind], labels[kinds == kind], precision
        )
        for kind in KINDS
    }
    return SpanModel(trees, slope, offset, thresholds)


def find_personal_data(
    docs: DataFrame, model: SpanModel, keep: Sequence[str] = ID_COLUMNS
) -> DataFrame:
    """Return one row per document: the ``keep`` columns, ``spans`` sorted by kind and start, and the ``redacted`` text.

    Each span has a kind, start and end offsets in code points, a ``strict`` flag, and a probability (1 if strict).
    Only strict spans of different kinds can overlap. Among overlapping loose spans the most probable is kept, with ties
    broken by greatest length, earliest start, then kind name. Null and empty texts have no spans and are returned
    unchanged. Texts are never truncated, duplicate rows are preserved, and empty input produces empty output.
    """
    return map_texts(docs, model.find, f"spans {_SPANS_TYPE}, redacted string", keep)
