"""PII detection with weak supervision (Ratner et al. 2016), using DataFrame functions.

Regex patterns generate candidate spans, and labelers vote on them. Expectation-maximisation
estimates each labeler's reliability from their agreement, giving every candidate a soft label
without manual annotation. A logistic classifier trained on those labels makes the final prediction.

Both models are fitted on all candidates in the corpus, aggregated into counts per feature
combination. The feature set limits the number of combinations to a few thousand.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from floorwatch.llm.pii_labelers import (
    CONTEXT_CHARS,
    DETECTORS,
    KINDS,
    LABELERS,
    Detector,
)
from floorwatch.llm.spans import (
    sort_spans,
    evaluate_once,
    find_regex_matches,
    prefix_scan,
    make_span,
)
from floorwatch.sources.scratch import materialize

# Classifier features in addition to the votes, as (match field, regex) pairs.
SHAPE_FEATURES = (
    ("value", r"[\x20().-]"),
    ("value", r"^.{16}"),
    ("before", r"[:=]\s*\z"),
    ("before", r"(?:^|[.!?\n])\s*\z"),
)
# Prior on labeler accuracy, and its weight as a pseudo-count of votes.
ASSUMED_RELIABILITY, ASSUMED_VOTES = 0.8, 10
RELIABILITY_RANGE = (0.55, 0.99)
PREVALENCE_RANGE = (0.05, 0.5)
EM_ROUNDS, NEWTON_ROUNDS, RIDGE = 100, 25, 0.05


@dataclass(frozen=True)
class SpanModel:
    """Fitted label model and classifier parameters for one kind of candidate."""

    prevalence: float
    reliabilities: dict[str, float]
    bias: float
    weights: list[float]


def find_personal_data(docs: DataFrame, min_probability: float = 0.6) -> DataFrame:
    """Return each row's `doc_id` and the PII `spans` detected in its full `text`.

    A span has `kind`, `start`, `end`, the classifier's `probability`, and `base`, which flags
    well-formed emails, IP addresses, card numbers and international phone numbers. Base spans are
    always included, and the classifier adds others. Null texts have no spans, null ids are passed
    through, duplicate rows are preserved, and other columns are ignored. Texts are read once, and
    only counts are shuffled.
    """
    candidates = materialize(find_candidate_spans(docs), "candidates")
    return classify_spans(candidates, fit_span_models(candidates), min_probability)


def find_candidate_spans(docs: DataFrame) -> DataFrame:
    """Return each row's `doc_id` and sorted `candidates`, with their votes and shape features."""
    candidates = F.concat(
        *(_detect_candidates(detector, F.col("text")) for detector in DETECTORS)
    )
    return docs.select("doc_id", sort_spans(candidates, KINDS).alias("candidates"))


def fit_span_models(candidates: DataFrame) -> dict[str, SpanModel]:
    """Fit labeler reliabilities and a classifier for each kind that has candidates."""
    feature_counts = (
        candidates.select(F.inline("candidates")).groupBy("kind", "features").count()
    )
    combinations = sorted(feature_counts.collect())
    models = {}
    for kind in {row.kind for row in combinations}:
        features = np.array(
            [row.features for row in combinations if row.kind == kind], float
        )
        counts = np.array(
            [row["count"] for row in combinations if row.kind == kind], float
        )
        prevalence, reliabilities, soft_labels = fit_label_model(
            features[:, : len(LABELERS)], counts
        )
        bias, *weights = _fit_classifier(features, soft_labels, counts).tolist()
        reliability_by_labeler = dict(zip(LABELERS, reliabilities.tolist()))
        models[kind] = SpanModel(prevalence, reliability_by_labeler, bias, weights)
    return models


def classify_spans(
    candidates: DataFrame, models: dict[str, SpanModel], min_probability: float
) -> DataFrame:
    """Keep base spans, plus candidates meeting the threshold and not nested in an earlier span."""

    def score_candidate(candidate: Column) -> Column:
        probability = F.lit(0.0)
        for kind, model in sorted(models.items()):
            terms = (
                candidate["features"][i] * weight
                for i, weight in enumerate(model.weights)
            )
            kind_probability = 1 / (1 + F.exp(-sum(terms, F.lit(model.bias))))
            probability = F.when(candidate["kind"] == kind, kind_probability).otherwise(
                probability
            )
        return candidate.dropFields("features").withField("probability", probability)

    def drop_nested_spans(spans: Column) -> Column:
        return evaluate_once(
            prefix_scan(F.array_prepend(spans["end"], 0), F.greatest),
            lambda max_ends: F.filter(
                spans, lambda s, i: s["base"] | (s["end"] > max_ends[i])
            ),
        )

    scored = F.transform("candidates", score_candidate)
    accepted = F.filter(
        scored, lambda s: s["base"] | (s["probability"] >= min_probability)
    )
    return candidates.select(
        "doc_id", evaluate_once(accepted, drop_nested_spans).alias("spans")
    )


def fit_label_model(
    votes: np.ndarray, counts: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Estimate PII prevalence, each labeler's reliability and each row's posterior probability.

    Rows of `votes` are weighted by `counts`. Labeler errors are assumed to be independent.
    Prevalence is capped at 0.5, so a candidate needs positive votes for a posterior above 0.5.
    """
    prevalence = PREVALENCE_RANGE[1]
    reliabilities = np.full(votes.shape[1], ASSUMED_RELIABILITY)
    for _ in range(EM_ROUNDS):
        posteriors = _logistic(_log_odds(prevalence) + votes @ _log_odds(reliabilities))
        correct = (counts * posteriors) @ (votes > 0) + (counts * (1 - posteriors)) @ (
            votes < 0
        )
        correct += ASSUMED_RELIABILITY * ASSUMED_VOTES
        reliabilities = np.clip(
            correct / (counts @ (votes != 0) + ASSUMED_VOTES), *RELIABILITY_RANGE
        )
        prevalence = np.clip(
            (counts @ posteriors + 1) / (counts.sum() + 2), *PREVALENCE_RANGE
        )
    return float(prevalence), reliabilities, posteriors


def _fit_classifier(
    features: np.ndarray, labels: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Fit the bias and weights of a ridge logistic regression to soft labels by Newton's method."""
    design = np.column_stack((np.ones(len(features)), features))
    weights = np.zeros(design.shape[1])
    for _ in range(NEWTON_ROUNDS):
        predicted = _logistic(design @ weights)
        gradient = design.T @ (counts * (predicted - labels)) + RIDGE * weights
        hessian = (design.T * (counts * predicted * (1 - predicted))) @ design
        weights -= np.linalg.solve(hessian + RIDGE * np.eye(len(weights)), gradient)
    return weights


def _detect_candidates(detector: Detector, text: Column) -> Column:
    def build_candidate(match: Column, votes: Column) -> Column:
        shape = F.array(
            *(
                match[field].rlike(pattern).cast("int")
                for field, pattern in SHAPE_FEATURES
            )
        )
        well_formed = votes[LABELERS.index("format")] > 0
        return (
            make_span(F.lit(detector.kind), match)
            .withField("base", well_formed & detector.base)
            .withField("features", F.concat(votes, shape))
        )

    return F.transform(
        find_regex_matches(text, detector.pattern, CONTEXT_CHARS),
        lambda match: evaluate_once(
            detector.votes(match), lambda votes: build_candidate(match, votes)
        ),
    )


def _logistic(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def _log_odds(probability: np.ndarray) -> np.ndarray:
    return np.log(probability / (1 - probability))
