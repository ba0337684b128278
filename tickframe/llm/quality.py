"""Score document quality using weak supervision, without labelled data.

Each rule votes good or bad, or abstains. Documents are counted by vote pattern, and
expectation-maximisation over those counts estimates each rule's accuracy on good and bad documents
(Dawid and Skene, 1979). Documents are then filtered by their posterior probability of being good,
so a single unreliable rule cannot reject a document as it would if all rules had to pass.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickframe.llm.corpus import wrap_in_row_struct
from tickframe.llm.text_measures import MEASURES, text_measures
from tickframe.sources.tables import materialize

log = logging.getLogger(__name__)

GOOD, ABSTAIN, BAD = 1, 0, -1

# Documents with fewer words, or a higher percentage of words in repeated n-grams, are always dropped.
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20

# The model is fitted on one count per vote pattern, and there are at most 3 ** MAX_RULES patterns.
MAX_RULES = 12

# Priors: most documents are good, and a rule rarely rejects a good document but detects only some
# kinds of bad ones. They prevent label switching between the two classes, and carry the weight of
# 1% of the corpus plus a few documents.
_PRIOR_GOOD_SHARE = 0.8
_PRIOR_ACCURACY_ON_GOOD = 0.98
_PRIOR_ACCURACY_ON_BAD = 0.3
_PRIOR_WEIGHT, _PRIOR_DOCS = 0.01, 20
_MAX_STEPS, _TOLERANCE = 500, 1e-9


class LabelingRule(NamedTuple):
    """A pair of SQL predicates on the ``MEASURES`` columns. The rule abstains if neither holds."""

    name: str
    good: str
    bad: str

    def vote(self) -> Column:
        """Return the rule's vote, abstaining on texts too short for ratios to be meaningful."""
        vote = F.when(F.col("n_words") < MIN_WORDS, ABSTAIN).when(F.expr(self.bad), BAD)
        return vote.when(F.expr(self.good), GOOD).otherwise(ABSTAIN).cast("byte")


LABELING_RULES = (
    LabelingRule("symbols", "n_symbols <= 0.02 * n_words", "n_symbols > 0.2 * n_words"),
    LabelingRule(
        "punctuation",
        "n_punctuation <= 0.1 * word_chars",
        "n_punctuation > 0.25 * word_chars",
    ),
    LabelingRule(
        "exclamations",
        "n_exclamations <= 0.05 * n_words",
        "n_exclamations > 0.4 * n_words",
    ),
    LabelingRule(
        "capitals", "n_capitals <= 0.1 * word_chars", "n_capitals > 0.4 * word_chars"
    ),
    LabelingRule(
        "letterless",
        "n_letterless_words <= 0.1 * n_words",
        "n_letterless_words > 0.4 * n_words",
    ),
    LabelingRule(
        "repeated_lines", "n_dup_lines <= 0.1 * n_lines", "n_dup_lines > 0.4 * n_lines"
    ),
    LabelingRule(
        "repeated_phrases",
        "n_repeat_words <= 0.1 * n_words",
        "n_repeat_words > 0.2 * n_words",
    ),
    LabelingRule(
        "doubled_words",
        "n_doubled_words <= 0.05 * n_words",
        "n_doubled_words > 0.25 * n_words",
    ),
    LabelingRule(
        "top_word",
        "n_top_word <= 0.15 * n_words",
        "n_top_word > greatest(0.3 * n_words, 5)",
    ),
    LabelingRule(
        "vocabulary",
        "n_distinct >= 1.3 * pow(n_words, 0.8)",
        "n_distinct < pow(n_words, 0.8)",
    ),
    LabelingRule(
        "sentences",
        "n_ended_lines >= 0.8 * n_lines",
        "n_ended_lines + 1 < 0.2 * n_lines",
    ),
    LabelingRule(
        "word_length",
        "word_chars BETWEEN 3 * n_words AND 10 * n_words",
        "word_chars NOT BETWEEN 2 * n_words AND 15 * n_words",
    ),
)


@dataclass(frozen=True)
class LabelModel:
    """The estimated fraction of good documents and each rule's per-class accuracy."""

    rules: Sequence[LabelingRule]
    good_share: float
    accuracy_on_good: np.ndarray
    accuracy_on_bad: np.ndarray

    def log_odds(self) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the prior log-odds of being good and the log-likelihood ratios of good/bad votes."""
        return (
            float(np.log(self.good_share / (1 - self.good_share))),
            np.log(self.accuracy_on_good / (1 - self.accuracy_on_bad)),
            np.log((1 - self.accuracy_on_good) / self.accuracy_on_bad),
        )

    def probability(self) -> Column:
        """Return the posterior probability that a row is good, given its ``MEASURES`` columns."""
        logit, good_weights, bad_weights = self.log_odds()
        for rule, good_weight, bad_weight in zip(
            self.rules, good_weights.tolist(), bad_weights.tolist()
        ):
            logit += F.lit([bad_weight, 0.0, good_weight])[rule.vote() - BAD]
        return 1 / (1 + F.exp(-logit))


def _maximisation_step(
    rules: Sequence[LabelingRule],
    votes: np.ndarray,
    good_counts: np.ndarray,
    bad_counts: np.ndarray,
):
    """Return the MAP model, given the expected good and bad document counts per vote pattern."""
    prior_weight = _PRIOR_WEIGHT * (good_counts.sum() + bad_counts.sum()) + _PRIOR_DOCS

    def smoothed_ratio(count, total, prior: float):
        return (count + prior_weight * prior) / (total + prior_weight)

    return LabelModel(
        rules,
        smoothed_ratio(
            good_counts.sum(), good_counts.sum() + bad_counts.sum(), _PRIOR_GOOD_SHARE
        ),
        smoothed_ratio(
            good_counts @ (votes == GOOD),
            good_counts @ (votes != ABSTAIN),
            _PRIOR_ACCURACY_ON_GOOD,
        ),
        smoothed_ratio(
            bad_counts @ (votes == BAD),
            bad_counts @ (votes != ABSTAIN),
            _PRIOR_ACCURACY_ON_BAD,
        ),
    )


def fit_label_model(
    metrics_df: DataFrame, rules: Sequence[LabelingRule] = LABELING_RULES
) -> LabelModel:
    """Estimate rule accuracies from the rules' agreement across all rows of ``MEASURES`` values."""
    if not 0 < len(rules) <= MAX_RULES:
        raise ValueError(f"Give from 1 to {MAX_RULES} rules.")
    vote_cols = {f"vote_{i}": rule.vote() for i, rule in enumerate(rules)}
    pattern_counts = (
        metrics_df.withColumns(vote_cols).groupBy(*vote_cols).count().toArrow()
    )
    table = np.column_stack(
        pattern_counts.sort_by([(name, "ascending") for name in vote_cols]).columns
    )
    votes, counts = table[:, :-1], table[:, -1]

    # Initialise by treating a document as good only if no rule votes bad.
    posterior = (votes != BAD).all(axis=1).astype(float)
    for _ in range(_MAX_STEPS):
        model = _maximisation_step(
            rules, votes, counts * posterior, counts * (1 - posterior)
        )
        prior_logit, good_weights, bad_weights = model.log_odds()
        logits = (
            prior_logit + (votes == GOOD) @ good_weights + (votes == BAD) @ bad_weights
        )
        previous_posterior = posterior
        posterior = 1 / (1 + np.exp(-logits))
        if np.abs(posterior - previous_posterior).max(initial=0) < _TOLERANCE:
            return model
    log.warning("The rules' accuracies had not settled after %d steps.", _MAX_STEPS)
    return model


def _with_quality_scores(
    metrics_df: DataFrame, model: LabelModel, min_quality: float
) -> DataFrame:
    n_words = F.col("n_words")
    n_repeat_words = F.col("n_repeat_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * n_repeat_words > MAX_REPEAT_PERCENT * n_words
    )
    scored_df = metrics_df.withColumns(
        {"base_failed": base_failed, "quality": model.probability()}
    )
    return scored_df.withColumn(
        "kept", ~F.col("base_failed") & (F.col("quality") >= min_quality)
    )


def score_quality(
    docs: DataFrame,
    rules: Sequence[LabelingRule] = LABELING_RULES,
    min_quality: float = 0.5,
) -> DataFrame:
    """Return each row's ``doc_id``, the first five ``MEASURES`` of ``text``, and its filter result.

    ``base_failed`` flags texts that are too short or too repetitive, regardless of the rule votes.
    Other texts are ``kept`` if their posterior ``quality`` is at least ``min_quality``.
    ``objections`` lists the rules that voted bad.

    Null and empty texts have no words and therefore fail. Long texts are not truncated. IDs are
    passed through unchanged, including nulls. Duplicate rows are each counted and get identical
    results. Other columns are ignored regardless of name. Empty input produces empty output.
    """
    nested_metrics_df = docs.select("doc_id", text_measures("text").alias("measures"))
    metrics_df = materialize(
        nested_metrics_df.select("doc_id", "measures.*"), "text-measures"
    )
    failed_rules = F.concat_ws(
        ",", *(F.when(rule.vote() == BAD, rule.name) for rule in rules)
    )
    return _with_quality_scores(
        metrics_df, fit_label_model(metrics_df, rules), min_quality
    ).select(
        "doc_id",
        *list(MEASURES)[:5],
        "base_failed",
        "kept",
        "quality",
        failed_rules.alias("objections"),
    )


def drop_low_quality(
    docs: DataFrame,
    rules: Sequence[LabelingRule] = LABELING_RULES,
    min_quality: float = 0.5,
) -> DataFrame:
    """Return the full rows that pass ``score_quality``. Texts are read twice but never shuffled."""
    metrics_df = wrap_in_row_struct(docs, F.inline(F.array(text_measures("text"))))
    scored_df = _with_quality_scores(
        metrics_df, fit_label_model(metrics_df, rules), min_quality
    )
    return scored_df.filter("kept").select("row.*")
