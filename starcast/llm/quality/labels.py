"""Heuristic labeling functions and a label model of their accuracy (Dawid and Skene, 1979)."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from starcast.llm.quality.words import (
    LOWER,
    NOTHING,
    NUMBER,
    OTHER,
    TITLE,
    UPPER,
    WordBatch,
)

JUNK, GOOD, ABSTAIN = range(3)
# Prior pseudo-counts for every labeling function, indexed by [true class, vote]. They break the
# symmetry between the classes and regularise a small corpus; a large one outweighs them.
PRIOR_VOTES = np.array([[3.0, 7.0], [0.1, 19.9]])
PRIOR_DOCUMENTS = np.array([2.0, 8.0])


@dataclass(frozen=True)
class LabelingFunction:
    """A heuristic that votes when `signal` reaches the `junk` or `good` threshold.

    It abstains between the thresholds, and on texts shorter than `min_words`, whose ratios are
    unreliable.
    """

    name: str
    signal: Callable[[WordBatch], np.ndarray]
    good: float
    junk: float
    min_words: int = 5

    def vote(self, words: WordBatch) -> np.ndarray:
        """Return `JUNK`, `GOOD` or `ABSTAIN` for each text."""
        junk_score = (self.signal(words) - self.good) / (self.junk - self.good)
        conditions = [words.counts < self.min_words, junk_score >= 1, junk_score <= 0]
        return np.select(conditions, [ABSTAIN, JUNK, GOOD], ABSTAIN).astype(np.int8)


def _is_plain_word(words: WordBatch) -> np.ndarray:
    return np.isin(words.form, (LOWER, TITLE, OTHER)) & (words.marks <= 1)


def _running_text_ratio(words: WordBatch) -> np.ndarray:
    is_plain = _is_plain_word(words).astype(np.int8)
    return words.mean((is_plain == 1) & (words.earlier(is_plain, 1) != 0))


LABELING_FUNCTIONS = (
    LabelingFunction(
        "plain_words", lambda w: w.mean(_is_plain_word(w)), good=0.85, junk=0.7
    ),
    LabelingFunction("running_text", _running_text_ratio, good=0.75, junk=0.5),
    LabelingFunction(
        "capitals", lambda w: w.mean(w.form == UPPER), good=0.1, junk=0.35
    ),
    LabelingFunction("mark_runs", lambda w: w.mean(w.marks >= 2), good=0.1, junk=0.3),
    LabelingFunction(
        "symbols", lambda w: w.mean(w.marks / w.length), good=0.08, junk=0.16
    ),
    LabelingFunction(
        "no_letters", lambda w: w.mean(np.isin(w.form, (NOTHING, NUMBER))), 0.1, 0.25
    ),
    LabelingFunction("stutter", lambda w: w.mean(w.stutters), good=0.08, junk=0.3),
    LabelingFunction("echo", lambda w: w.mean(w.echoes), good=0.08, junk=0.25),
    LabelingFunction(
        "repeated_phrases", lambda w: w.mean(w.repeats_phrase), 0.25, 0.55, min_words=20
    ),
    LabelingFunction(
        "sentences",
        lambda w: w.mean(w.ends_sentence),
        good=0.02,
        junk=0.004,
        min_words=80,
    ),
)


@dataclass(frozen=True)
class LabelModel:
    """Class priors (`classes`) and confusion matrices (`votes[labeling function, class, vote]`).

    Abstentions provide no evidence for either class.
    """

    classes: np.ndarray
    votes: np.ndarray

    @classmethod
    def fit(
        cls, patterns: np.ndarray, counts: np.ndarray, tolerance: float = 1e-8
    ) -> LabelModel:
        """Fit by expectation-maximisation on vote `patterns` weighted by their document `counts`."""
        one_hot_votes = np.eye(3, 2)[patterns]
        model = cls._estimate(one_hot_votes, np.zeros((len(patterns), 2)))
        while True:
            p_good = model.posterior(patterns)
            updated = cls._estimate(
                one_hot_votes, np.column_stack([1 - p_good, p_good]) * counts[:, None]
            )
            if np.abs(updated.votes - model.votes).max() < tolerance:
                return updated
            model = updated

    @property
    def accuracies(self) -> np.ndarray:
        """The estimated fraction of correct votes for each labeling function."""
        joint = self.votes * self.classes[:, None]
        return np.trace(joint, axis1=1, axis2=2) / joint.sum(axis=(1, 2))

    def posterior(self, patterns: np.ndarray) -> np.ndarray:
        """Return the posterior probability that a document is good, for each vote pattern."""
        log_likelihood_ratios = np.log(self.votes[:, GOOD] / self.votes[:, JUNK])
        log_odds = np.einsum("plv,lv->p", np.eye(3, 2)[patterns], log_likelihood_ratios)
        return sigmoid(log_odds + np.log(self.classes[GOOD] / self.classes[JUNK]))

    @classmethod
    def _estimate(
        cls, one_hot_votes: np.ndarray, expected_counts: np.ndarray
    ) -> LabelModel:
        class_counts = PRIOR_DOCUMENTS + expected_counts.sum(axis=0)
        vote_counts = PRIOR_VOTES + np.einsum(
            "plv,pc->lcv", one_hot_votes, expected_counts
        )
        return cls(
            class_counts / class_counts.sum(),
            vote_counts / vote_counts.sum(axis=2, keepdims=True),
        )


def sigmoid(log_odds: np.ndarray | float) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return (1 + np.tanh(log_odds / 2)) / 2
