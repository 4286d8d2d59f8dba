"""Detect and redact personal data (PII) using weak supervision.

Rules generate candidate spans, and labeling functions based on patterns, gazetteers and context vote on each. The first
pass over the corpus counts vote patterns, which are used to estimate labeler accuracies and fit a span classifier. The
second pass applies the classifier. Both use column expressions, and no text is shuffled.

Span offsets are zero-based code point positions with an exclusive end. Null and empty texts have no spans. Spans depend
only on the text, so IDs may be null or duplicated and duplicate rows get the same spans. Other columns pass through.
Empty input produces empty output and fits a classifier that weights all labelers equally. Texts are never truncated.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import groupby

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.corpus import text_or_empty
from tallyhouse.llm.expressions import count_below, let, prefix_sums
from tallyhouse.llm.label_model import LabelModel, fit_label_model
from tallyhouse.llm.span_rules import LABELERS, RULES, SpanRule

CONTEXT_CHARACTERS = 40

# A span's length bucket is the number of these bounds that its length meets or exceeds.
_SPAN_LENGTH_BOUNDS = (8, 16, 32)


@dataclass(frozen=True)
class SpanClassifier:
    """Accepts a candidate span if its PII probability, given its votes, rule and length, is at least ``confidence``."""

    rules: Sequence[SpanRule]
    model: LabelModel
    confidence: float = 0.7

    def spans(self, text: Column) -> Column:
        """Return each span's ``kind``, ``start``, ``end`` and ``certain``, sorted by kind (in rule order), then start.

        Spans flagged ``certain`` are always included. Other accepted spans are included unless they overlap one.
        """
        kinds = list(dict.fromkeys(rule.kind for rule in self.rules))
        ranks = F.lit([kinds.index(rule.kind) for rule in self.rules])

        def with_rank(span: Column) -> Column:
            return _named_struct(
                rank=ranks[span["rule"]],
                start=span["start"],
                end=span["end"],
                certain=span["certain"],
            )

        def with_kind(span: Column) -> Column:
            kind = F.lit(kinds)[span["rank"]]
            return _named_struct(
                kind=kind, start=span["start"], end=span["end"], certain=span["certain"]
            )

        return F.transform(
            F.sort_array(
                F.transform(
                    let(_find_candidate_spans(text, self.rules), self._chosen),
                    with_rank,
                )
            ),
            with_kind,
        )

    def _chosen(self, candidates: Column) -> Column:
        def filter_candidates(certain_bounds: Column) -> Column:
            def has_no_overlap(span: Column) -> Column:
                return count_below(
                    certain_bounds["starts"], span["end"]
                ) == count_below(certain_bounds["ends"], span["start"] + 1)

            return F.filter(
                candidates,
                lambda span: span["certain"]
                | (self._accepts(span) & has_no_overlap(span)),
            )

        return let(
            _span_boundaries(F.filter(candidates, lambda span: span["certain"])),
            filter_candidates,
        )

    def _accepts(self, span: Column) -> Column:
        weights = F.lit(self.model.feature_weights.tolist())
        logit = sum(
            span["votes"][i] * weight
            for i, weight in enumerate(self.model.vote_weights.tolist())
        )
        logit += weights[span["rule"]] + weights[span["length"] + len(self.rules)]
        return 1 / (1 + F.exp(-logit)) >= self.confidence


def fit_span_classifier(
    documents: DataFrame, rules: Sequence[SpanRule] = RULES
) -> SpanClassifier:
    """Fit a classifier to the labeler votes on all candidate spans in the documents."""
    candidates = documents.select(
        F.inline(_find_candidate_spans(text_or_empty(), rules))
    )
    patterns = sorted(
        candidates.groupBy("votes", "rule", "length")
        .agg(F.count("*").alias("spans"))
        .collect()
    )
    votes = np.array([pattern.votes for pattern in patterns]).reshape(-1, len(LABELERS))
    features = np.zeros((len(patterns), len(rules) + len(_SPAN_LENGTH_BOUNDS) + 1))
    for row, pattern in zip(features, patterns):
        row[[pattern.rule, len(rules) + pattern.length]] = 1
    return SpanClassifier(
        rules,
        fit_label_model(
            votes, features, np.array([pattern.spans for pattern in patterns])
        ),
    )


def find_personal_data(documents: DataFrame, classifier: SpanClassifier) -> DataFrame:
    """Add a ``spans`` column of detected PII spans, replacing any existing one."""
    return documents.withColumn("spans", classifier.spans(text_or_empty()))


def redact_personal_data(documents: DataFrame, classifier: SpanClassifier) -> DataFrame:
    """Replace each PII span in ``text`` with a placeholder such as ``[EMAIL]``.

    Overlapping spans share one placeholder, and null text stays null.
    """

    def redact(spans: Column) -> Column:
        return F.when(
            F.size(spans) > 0, _redact_spans(text_or_empty(), spans)
        ).otherwise(F.col("text"))

    return documents.withColumn("text", let(classifier.spans(text_or_empty()), redact))


def _find_candidate_spans(text: Column, rules: Sequence[SpanRule]) -> Column:
    """Return the candidate spans of all rules with their votes. Each distinct ``needs`` prefilter is evaluated once."""
    rules_by_prefilter = groupby(
        sorted(enumerate(rules), key=lambda entry: entry[1].needs),
        lambda entry: entry[1].needs,
    )
    return F.concat(
        *(
            F.when(
                text.rlike(prefilter),
                F.concat(*(_find_rule_spans(text, *entry) for entry in entries)),
            ).otherwise(F.array())
            for prefilter, entries in rules_by_prefilter
        )
    )


def _find_rule_spans(text: Column, rule_index: int, rule: SpanRule) -> Column:
    """Return one rule's spans. Offsets are the cumulative lengths of the matches and the gaps between them."""

    def build_span(
        match: Column, end: Column, gap_before: Column, gap_after: Column
    ) -> Column:
        votes = rule.votes(
            match,
            F.right(gap_before, F.lit(CONTEXT_CHARACTERS)),
            F.left(gap_after, F.lit(1)),
        )
        return _named_struct(
            rule=F.lit(rule_index),
            start=end - F.length(match),
            end=end,
            certain=F.lit(rule.certain) & (votes[LABELERS.index("validity")] >= 0),
            votes=F.array(*votes),
            length=sum(
                (F.length(match) >= bound).cast("int") for bound in _SPAN_LENGTH_BOUNDS
            ),
        )

    def locate_matches(matches: Column, gaps: Column) -> Column:
        ends = prefix_sums(
            F.transform(matches, lambda match, i: F.length(gaps[i]) + F.length(match))
        )
        return F.transform(
            ends, lambda end, i: build_span(matches[i], end, gaps[i], gaps[i + 1])
        )

    def matches_to_spans(matches: Column) -> Column:
        spans = let(
            F.split(text, rule.pattern), lambda gaps: locate_matches(matches, gaps)
        )
        return F.when(F.size(matches) > 0, spans).otherwise(F.array())

    return let(F.regexp_extract_all(text, F.lit(rule.pattern), 0), matches_to_spans)


def _span_boundaries(spans: Column) -> Column:
    return _named_struct(
        starts=F.sort_array(spans["start"]), ends=F.sort_array(spans["end"])
    )


def _redact_spans(text: Column, spans: Column) -> Column:
    """Replace spans with placeholders, merging spans that overlap.

    With starts and ends sorted independently, the text from the i-th end to the next start lies outside every span,
    provided that start comes later.
    """

    def build_redacted_text(inputs: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return F.array_join(F.slice(inputs["letters"], start + 1, end - start), "")

        def build_segment(span: Column, i: Column) -> Column:
            previous_end = F.coalesce(F.get(inputs["ends"], i - 1), F.lit(0))
            segment = F.concat(
                slice_text(previous_end, span["start"]),
                F.lit("["),
                F.upper(span["kind"]),
                F.lit("]"),
            )
            return F.when(previous_end <= span["start"], segment)

        suffix = slice_text(F.array_max(inputs["ends"]), F.size(inputs["letters"]))
        return F.concat(
            F.array_join(F.transform(inputs["spans"], build_segment), ""), suffix
        )

    sorted_spans = F.sort_array(
        F.transform(
            spans, lambda span: _named_struct(start=span["start"], kind=span["kind"])
        )
    )
    return let(
        _named_struct(
            letters=F.split(text, ""),
            spans=sorted_spans,
            ends=F.sort_array(spans["end"]),
        ),
        build_redacted_text,
    )


def _named_struct(**fields: Column) -> Column:
    return F.struct(*(value.alias(name) for name, value in fields.items()))
