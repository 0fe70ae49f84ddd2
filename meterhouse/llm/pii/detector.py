"""Train the candidate span classifier, and apply it to a corpus together with the PII rules."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterhouse.errors import ConfigurationError
from meterhouse.llm.frames import column, store, sanitize_text
from meterhouse.llm.pii.boosting import BoostedTrees
from meterhouse.llm.pii.candidates import features, find_candidate_spans
from meterhouse.llm.pii.rules import KINDS, Span, rule_spans
from meterhouse.llm.tasks import add_computed_columns, map_batches

_FINDINGS_SCHEMA = "array<struct<kind: string, start: int, end: int, by_rule: boolean, probability: double>>"
_CANDIDATES_PER_BATCH = 4096
_THRESHOLDS = np.linspace(0.3, 0.99, 70)

Finding = tuple[str, int, int, bool, float]


@dataclass(frozen=True)
class PersonalDataModel:
    """Calibrated boosted trees, with a minimum probability for redaction per kind of PII."""

    trees: BoostedTrees
    thresholds: dict[str, float]

    def findings(self, texts: list[str]) -> list[list[Finding]]:
        """Return each text's rule matches, plus the additional spans accepted by the classifier."""
        accepted: list[list[tuple[float, Span]]] = [[] for _ in texts]
        candidate_spans = (
            (row, span)
            for row, text in enumerate(texts)
            for span in find_candidate_spans(text)
        )
        while batch := list(islice(candidate_spans, _CANDIDATES_PER_BATCH)):
            probabilities = self.trees.probabilities(
                np.array([features(texts[row], span) for row, span in batch])
            )
            for (row, span), probability in zip(batch, probabilities.tolist()):
                if probability >= self.thresholds[span.kind]:
                    accepted[row].append((probability, span))
        return [
            _resolve_findings(text, candidates)
            for text, candidates in zip(texts, accepted)
        ]


def fit_personal_data_model(
    labelled_docs: DataFrame,
    *,
    text_col: str = "text",
    spans_col: str = "spans",
    max_candidates: int = 50_000,
    precision: float = 0.98,
) -> PersonalDataModel:
    """Fit a model on texts whose PII is fully annotated as spans of ``kind``, ``start`` and ``end``.

    A candidate is labelled positive if it covers an annotated span, and at most ``max_candidates`` are
    sampled by hash. Two thirds of the texts are used for training. The rest are held out to calibrate the
    trees and set each kind's threshold as low as ``precision`` allows. Null texts and spans are treated as
    empty. Raises ``ConfigurationError`` if the input is empty or too small to train on.
    """
    examples = labelled_docs.select(
        sanitize_text(text_col).alias("text"), column(spans_col).alias("spans")
    )
    schema = (
        "digest long, start int, kind string, label boolean, features array<double>"
    )
    candidates = map_batches(
        examples.withColumn("digest", F.xxhash64("text")), _label_candidates, schema
    )
    with_sample_key = candidates.withColumn(
        "draw", F.xxhash64("digest", "start", "features")
    )
    sample = (
        store(with_sample_key.orderBy("draw").limit(max_candidates))
        .toArrow()
        .sort_by("draw")
    )
    labels = sample["label"].to_numpy()
    held_out = sample["digest"].to_numpy() % 3 == 0
    if any(len(set(labels[split])) < 2 for split in (held_out, ~held_out)):
        raise ConfigurationError(
            "too few labelled texts: both personal data and harmless look-alikes are needed"
        )

    rows = (
        sample["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(sample), -1)
    )
    trees = BoostedTrees.fit(rows[~held_out], labels[~held_out]).calibrated(
        rows[held_out], labels[held_out]
    )
    kinds = sample["kind"].to_numpy()
    probabilities = trees.probabilities(rows)
    masks_by_kind = {kind: held_out & (kinds == kind) for kind in KINDS}
    thresholds = {
        kind: _select_threshold(probabilities[mask], labels[mask], precision)
        for kind, mask in masks_by_kind.items()
    }
    return PersonalDataModel(trees, thresholds)


def find_personal_data(
    docs: DataFrame, model: PersonalDataModel, *, text_col: str = "text"
) -> DataFrame:
    """Scan each full text for PII, and add its ``spans`` and the ``redacted`` text without a shuffle.

    A span has a ``kind``, ``start`` and exclusive ``end`` in code points, ``by_rule`` and a ``probability``.
    Spans are ordered by start, then kind. Rule matches are always kept, even if they overlap. Among overlapping
    candidates, the most probable (the longest on a tie) is added unless rule matches already cover it.
    Redaction replaces each group of overlapping spans with a single ``[KIND]`` placeholder.

    A null text is treated as empty and has no spans. Runtime is linear in text length. All rows are returned,
    including duplicates, and empty input returns no rows. Output columns replace existing ones of the same name.
    """

    def detect_and_redact(texts: list[str]) -> list[tuple]:
        return [
            (findings, _redact(text, findings))
            for text, findings in zip(texts, model.findings(texts))
        ]

    return add_computed_columns(
        docs,
        sanitize_text(text_col),
        detect_and_redact,
        f"spans {_FINDINGS_SCHEMA}, redacted string",
    )


def _label_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    column_names = ("digest", "start", "kind", "label", "features")
    for batch in batches:
        rows = []
        for example in batch.to_pylist():
            text = example["text"]
            true_spans = [
                Span(span["kind"], span["start"], span["end"])
                for span in example["spans"] or []
                if span
            ]
            for span in find_candidate_spans(text):
                is_pii = any(_covers(span, true_span) for true_span in true_spans)
                rows.append(
                    (
                        example["digest"],
                        span.start,
                        span.kind,
                        is_pii,
                        features(text, span),
                    )
                )
        if rows:
            columns = dict(zip(column_names, zip(*rows)))
            yield columns | {"features": list(np.array(columns["features"], float))}


def _covers(candidate: Span, true_span: Span) -> bool:
    """Return whether ``candidate`` covers a ``true_span`` of its kind, with at most one extra character per side."""
    return candidate.kind == true_span.kind and {
        true_span.start - candidate.start,
        candidate.end - true_span.end,
    } <= {0, 1}


def _select_threshold(
    probabilities: np.ndarray, labels: np.ndarray, precision: float
) -> float:
    for threshold in _THRESHOLDS:
        accepted_labels = labels[probabilities >= threshold]
        if accepted_labels.sum() >= precision * len(accepted_labels):
            break
    return float(threshold)


def _resolve_findings(text: str, candidates: list[tuple[float, Span]]) -> list[Finding]:
    findings: list[Finding] = [(*span, True, 1.0) for span in rule_spans(text)]
    if candidates:
        rule_mask = np.zeros(len(text), bool)
        model_mask = np.zeros(len(text), bool)
        for _, start, end, _, _ in findings:
            rule_mask[start:end] = True
        for probability, span in sorted(
            candidates, key=lambda item: (-item[0], item[1].start - item[1].end)
        ):
            if (
                not rule_mask[span.start : span.end].all()
                and not model_mask[span.start : span.end].any()
            ):
                model_mask[span.start : span.end] = True
                findings.append((*span, False, probability))
    return sorted(
        findings, key=lambda finding: (finding[1], KINDS.index(finding[0]), finding[2])
    )


def _redact(text: str, findings: list[Finding]) -> str:
    parts, cursor = [], 0
    for kind, start, end, _, _ in findings:
        if start >= cursor:
            parts += text[cursor:start], f"[{kind.upper()}]"
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:]
