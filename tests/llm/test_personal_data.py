"""Tests for PII detection against reference regexes, and for the label model against known accuracies.

All addresses, numbers, names and keys in this module are synthetic.
"""

import random
import re

import numpy as np
import pytest

from tallyhouse.llm.label_model import fit_label_model
from tallyhouse.llm.personal_data import (
    find_personal_data,
    fit_span_classifier,
    redact_personal_data,
)
from tests.llm.support import make_edge_case_rows, table

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+){3}",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
REDACTIONS = {
    "😀 Mail kim@example.org now": "😀 Mail [EMAIL] now",
    "write to kim [at] example [dot] org": "write to [EMAIL]",
    "Call (212) 555-0142 or +1 (212) 555-0143.": "Call [PHONE] or [PHONE].",
    "host 10.0.0.1, not version 1.2.3.400": "host [IP], not version 1.2.3.400",
    "card 4111 1111 1111 1111": "card [CARD]",
    "root@10.0.0.1 logged in": "[EMAIL] logged in",
    "SSN: 123-45-6789, order 000-12-3456": "SSN: [NATIONAL_ID], order 000-12-3456",
    "IBAN GB82 WEST 1234 5698 7654 32": "IBAN [IBAN]",
    f"token = {'a1' * 20}, commit {'b2' * 20}": f"token = [SECRET], commit {'b2' * 20}",
    "Dear Anna Weber, of 12 Elm Street": "Dear [NAME], of [ADDRESS]",
    "The The General Public License of 2007, version 3.0": "The The General Public License of 2007, version 3.0",
    "": "",
    None: None,
}


def find_reference_spans(text: str) -> list[tuple]:
    def is_valid(kind: str, candidate: str) -> bool:
        digits = [int(digit) for digit in reversed(re.findall("[0-9]", candidate))]
        luhn = sum(digits[::2]) + sum(
            sum(divmod(2 * digit, 10)) for digit in digits[1::2]
        )
        if kind == "ip":
            return max(map(int, candidate.split("."))) <= 255
        return {
            "card": 16 <= len(digits) <= 19 and luhn % 10 == 0,
            "phone": 8 <= len(digits) <= 15,
        }.get(kind, True)

    matches = [
        (kind, match)
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
    ]
    return [
        (kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])
    ]


@pytest.fixture(scope="module")
def classifier(spark):
    return fit_span_classifier(
        table(spark, [*enumerate(REDACTIONS), *make_edge_case_rows()])
    )


def test_spans_marked_certain_match_reference_patterns(spark, classifier):
    rng = random.Random(10)
    fragments = [*"0123456789..  --+@@_(é😀\n", "a", "b.c", "255.", "256.", "0007."]
    fragments += ["+49 30", "4111111111111111", "1.2.3.4"]
    rows = [
        (n, "".join(rng.choices(fragments, k=rng.randint(0, 80)))) for n in range(600)
    ]
    rows.append((600, "a@b.c_d@e.f " * 3_000))
    for row in find_personal_data(table(spark, rows), classifier).collect():
        assert [span[:3] for span in row.spans if span.certain] == find_reference_spans(
            row.text
        )


def test_redacts_classified_spans_and_preserves_lookalikes(spark, classifier):
    redacted = redact_personal_data(
        table(spark, list(enumerate(REDACTIONS))), classifier
    )
    assert [row.text for row in redacted.collect()] == list(REDACTIONS.values())


def test_edge_case_rows_and_long_near_matches_have_no_spans(spark, classifier):
    long_near_matches = [
        "1 " * 200_000,
        "9" * 200_000,
        "a" * 200_000 + " @ dot ",
        "+1" + "." * 99_999,
    ]
    rows = [*make_edge_case_rows(), *enumerate(long_near_matches)]
    actual = (
        find_personal_data(table(spark, rows), classifier)
        .select("spans", "key")
        .collect()
    )
    assert list(map(tuple, actual)) == [([], "theirs")] * len(rows)


def test_fitting_and_detection_handle_empty_input(spark):
    assert find_personal_data(
        table(spark, []), fit_span_classifier(table(spark, []))
    ).isEmpty()


def test_label_model_recovers_accuracies_without_labels_and_beats_majority_vote():
    rng = np.random.default_rng(1)
    accuracies = np.array([0.95, 0.85, 0.65, 0.6, 0.6])
    true_labels = rng.choice([-1, 1], (40_000, 1))
    votes = (
        true_labels
        * np.where(rng.random((40_000, 5)) < accuracies, 1, -1)
        * (rng.random((40_000, 5)) < 0.8)
    )
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    model = fit_label_model(patterns, np.ones((len(patterns), 1)), counts)
    assert model.accuracies == pytest.approx(accuracies, abs=0.02)
    is_positive = true_labels[:, 0] > 0
    model_accuracy, majority_accuracy = (
        np.mean((votes @ weights > 0) == is_positive)
        for weights in (model.vote_weights, [1] * 5)
    )
    assert model_accuracy > majority_accuracy + 0.05
