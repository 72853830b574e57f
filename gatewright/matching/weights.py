"""The Fellegi-Sunter record linkage model, fitted by unsupervised expectation maximization.

An agreement *pattern* is a bitmask in which bit i is set if two records agree on field i. The model
only needs pair counts per pattern, so its input size is independent of table size.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np

_MAX_ITERATIONS = 500
_TOLERANCE = 1e-9


@dataclass(frozen=True)
class MatchModel:
    """Per-field agreement probabilities for matches (``m``) and non-matches (``u``).

    ``prior`` is the proportion of all pairs that are matches.
    """

    m: np.ndarray
    u: np.ndarray
    prior: float

    @property
    def agreement_weights(self) -> np.ndarray:
        return np.log2(self.m / self.u)

    @property
    def disagreement_weights(self) -> np.ndarray:
        return np.log2((1 - self.m) / (1 - self.u))

    def weights(self, patterns: Sequence[int]) -> np.ndarray:
        """Return each pattern's match weight (log2 likelihood ratio)."""
        return np.where(
            _decode_agreement_patterns(patterns, len(self.m)),
            self.agreement_weights,
            self.disagreement_weights,
        ).sum(1)

    def probabilities(self, patterns: Sequence[int]) -> np.ndarray:
        odds = self.prior / (1 - self.prior) * np.exp2(self.weights(patterns))
        return odds / (1 + odds)


def exact_pattern_counts(
    inclusive_counts: Mapping[int, int], field_count: int
) -> dict[int, int]:
    """Convert counts of pairs agreeing on at least each pattern to exact counts, using inclusion-exclusion.

    ``inclusive_counts`` must include every superset of a listed pattern that has a nonzero count.
    """
    counts = dict(inclusive_counts)
    for bit in (1 << field for field in range(field_count)):
        for pattern in counts:
            if not pattern & bit:
                counts[pattern] -= counts.get(pattern | bit, 0)
    return counts


def fit_model(
    candidate_pairs: Mapping[int, int], agreeing_pairs: Sequence[int], total_pairs: int
) -> MatchModel:
    """Fit the model to ``total_pairs`` pairs, of which ``agreeing_pairs[i]`` agree on field i.

    ``candidate_pairs`` holds candidate counts by exact pattern; all other pairs are treated as non-matches.
    """
    patterns = list(candidate_pairs)
    pair_counts = np.array([float(candidate_pairs[pattern]) for pattern in patterns])
    agreement_counts = np.array([float(count) for count in agreeing_pairs])
    agreement_matrix = _decode_agreement_patterns(patterns, len(agreement_counts))

    def maximize_likelihood(expected_matches: np.ndarray) -> MatchModel:
        total_matches = expected_matches.sum()
        matches_by_field = expected_matches @ agreement_matrix
        u = _smoothed_proportion(
            agreement_counts - matches_by_field, float(total_pairs) - total_matches
        )
        # Enforce m >= u so agreement never lowers a weight, and a record's best match has a maximal pattern.
        return MatchModel(
            np.maximum(_smoothed_proportion(matches_by_field, total_matches), u),
            u,
            float(_smoothed_proportion(total_matches, float(total_pairs))),
        )

    posteriors = np.full(len(patterns), 0.5)
    for _ in range(_MAX_ITERATIONS):
        model = maximize_likelihood(pair_counts * posteriors)
        previous_posteriors = posteriors
        posteriors = model.probabilities(patterns)
        if np.allclose(previous_posteriors, posteriors, rtol=0, atol=_TOLERANCE):
            break
    return model


def _decode_agreement_patterns(patterns: Sequence[int], field_count: int) -> np.ndarray:
    return (np.array(patterns, dtype=np.int64)[:, None] >> np.arange(field_count)) & 1


def _smoothed_proportion(successes: np.ndarray | float, trials: float) -> np.ndarray:
    """Return a proportion with additive smoothing (0.5 per outcome), so it is never 0 or 1."""
    return (np.maximum(successes, 0) + 0.5) / (trials + 1)
