"""Tests for PII detection. All addresses, numbers and credentials are synthetic."""

import hashlib
import random
import re

import numpy as np
import pytest

from meterhouse.errors import ConfigurationError
from meterhouse.llm.pii import (
    find_personal_data,
    fit_personal_data_model,
    surrogate_examples,
)
from meterhouse.llm.pii.boosting import BoostedTrees
from meterhouse.llm.pii.rules import RULE_KINDS, rule_spans
from meterhouse.llm.queries import personal_data_spans
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    documents,
    plan_of,
    make_random_text,
    with_conflicting_columns,
)

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def reference_pii_spans(text):
    def is_valid(kind, value):
        digits = [int(char) for char in value if char.isdigit()]
        if kind == "ip":
            return all(int(octet) <= 255 for octet in value.split("."))
        if kind == "card":
            luhn_sum = sum(
                digit if i % 2 == 0 else 2 * digit - 9 * (digit > 4)
                for i, digit in enumerate(digits[::-1])
            )
            return 12 <= len(digits) <= 19 and luhn_sum % 10 == 0
        return kind == "email" or 9 <= len(digits) <= 15

    matches = (
        (kind, match)
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
    )
    return [
        (kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])
    ]


@pytest.fixture(scope="module")
def model(spark):
    return fit_personal_data_model(surrogate_examples(spark))


def test_rules_match_reference_patterns(model):
    rng = random.Random(0)
    fragments = [
        "a",
        "_",
        "@",
        "@b.c",
        ".",
        ".1",
        "0",
        "255",
        "256",
        " ",
        "-",
        "+1",
        "(",
        "é",
    ]
    fragments += ["4111 1111 ", "000000", "1.2.3"]
    texts = ["".join(rng.choices(fragments, k=12)) for _ in range(5000)]
    for text, findings in zip(texts, model.findings(texts)):
        assert rule_spans(text) == reference_pii_spans(text)
        assert sorted(finding[:3] for finding in findings if finding[3]) == sorted(
            reference_pii_spans(text)
        )
    assert {span[0] for text in texts for span in reference_pii_spans(text)} == set(
        RULE_KINDS
    )


@pytest.mark.parametrize(
    ("before", "value", "kind"),
    [
        ("You can reach me:", "jane.roe [at] example [dot] org", "email"),
        ("Please call", "(415) 555-0134", "phone"),
        ("Their mobile is", "4155550134", "phone"),
        ("Your tracking number is", "4155550134", None),
        ("Paid with", "4111 1111 1111 1112", "card"),
        ("Invoice", "4111111111111112", None),
        ("The form lists", "123-45-6789", "national_id"),
        ("Transfer it to", "DE89 3704 0044 0532 0130 00", "iban"),
        ("Requests came from", "2001:db8::8a2e:370:7334", "ip"),
        ("api_key =", "9f86d081884c7d659a2feaa0c55ad015a3bf4f1b", "secret"),
        ("Fixed in commit", "9f86d081884c7d659a2feaa0c55ad015a3bf4f1b", None),
        ("It opened on", "2021-03-15", None),
        ("The city has", "12 500 000", None),
    ],
)
def test_classifies_pii_by_format_and_context(model, before, value, kind):
    text = f"{before} {value} as noted above."
    (findings,) = model.findings([text])
    assert [(label, text[start:end]) for label, start, end, _, _ in findings] == (
        [(kind, value)] if kind else []
    )


def test_held_out_precision_and_recall(spark, model):
    examples = surrogate_examples(spark, 2000, seed=1).collect()
    findings = model.findings([row.text for row in examples])
    outcomes = [
        (bool(row.spans), bool(predicted_spans))
        for row, predicted_spans in zip(examples, findings)
    ]
    true_positives = outcomes.count((True, True))
    assert true_positives >= 0.95 * sum(
        label for label, _ in outcomes
    ) and true_positives >= 0.95 * sum(pred for _, pred in outcomes)


def test_boosted_probabilities_are_calibrated():
    rng = np.random.default_rng(0)
    features = rng.integers(0, 4, (9000, 3)).astype(float)
    true_probabilities = np.where((features[:, 0] > 1) ^ (features[:, 1] > 0), 0.9, 0.2)
    labels = rng.random(9000) < true_probabilities
    trees = BoostedTrees.fit(features[:6000], labels[:6000]).calibrated(
        features[6000:], labels[6000:]
    )
    assert np.abs(trees.probabilities(features) - true_probabilities).mean() < 0.04


def test_handles_edge_case_rows(spark, model):
    adversarial_text = " ".join(
        [
            "a" * 200_000 + "@",
            "1" * 200_000,
            "9" * 5000 + ".1.1.1",
            "a." * 50_000,
            make_random_text(1, 50_000),
        ]
    )
    rows = [
        (1, None),
        (2, ""),
        (None, "🙂 a@b.co."),
        *[(3, "+4111 1111 1117")] * 2,
        (4, adversarial_text + " z@y.de"),
    ]
    result_df = find_personal_data(
        with_conflicting_columns(documents(spark, rows)), model
    )
    results = result_df.collect()

    assert [row.redacted for row in results[:5]] == [
        "",
        "",
        "🙂 [EMAIL].",
        "[PHONE]",
        "[PHONE]",
    ]
    assert results[2].spans == [("email", 2, 8, True, 1.0)]
    assert [span.kind for span in results[3].spans] == ["phone", "card"]
    assert results[5].redacted.endswith(" [EMAIL]")
    assert_conflicting_columns_preserved(results)
    assert "Exchange" not in plan_of(result_df)


def test_empty_input_is_allowed_for_detection_but_not_training(spark, model):
    assert find_personal_data(documents(spark, []), model).collect() == []
    with pytest.raises(ConfigurationError):
        fit_personal_data_model(surrogate_examples(spark, 0))


def test_query_includes_rule_matches_and_does_not_flag_clean_documents(
    spark, training_dir
):
    texts = dict(
        spark.read.parquet(f"{training_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    rows = personal_data_spans(spark, training_dir).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row.doc_id]
        spans = sorted(reference_pii_spans(text), key=lambda span: span[1])
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in spans) for kind in RULE_KINDS
        )
        secret_spans = [
            f"secret:{match.start(1)}:{match.end(1)}"
            for match in re.finditer(r'token = "(\w+)"', text)
        ]
        assert {*serialized_spans, *secret_spans} <= set(row.spans.split(","))
        assert not row.spans or re.search(r"@|\d\d", text)
