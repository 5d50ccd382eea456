"""A linear-chain conditional random field with two states, boilerplate and content (Lafferty et al., 2001)."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

BOILERPLATE, CONTENT, UNLABELLED = 0, 1, -1
_LOG_ZERO = -1e4


@dataclass(frozen=True, eq=False)
class LineCrf:
    """CRF with content emission scores ``features @ weights`` and transition scores ``transitions[previous, next]``."""

    weights: np.ndarray
    transitions: np.ndarray

    def viterbi(self, content_scores: Sequence[float]) -> list[bool]:
        """Return the most likely label sequence for the lines, with True for content. Ties go to content."""
        if not content_scores:
            return []
        (stay_out, enter), (leave, stay_in) = self.transitions.tolist()
        outside = 0.0
        inside = content_scores[0]
        backpointers = []
        for score in content_scores[1:]:
            backpointers.append(
                (
                    inside + leave >= outside + stay_out,
                    inside + stay_in >= outside + enter,
                )
            )
            outside, inside = (
                max(inside + leave, outside + stay_out),
                max(inside + stay_in, outside + enter) + score,
            )
        states = [inside >= outside]
        for previous_states in reversed(backpointers):
            states.append(previous_states[states[-1]])
        return states[::-1]

    def refitted(
        self,
        features: Sequence[np.ndarray],
        labels: Sequence[np.ndarray],
        precision: float = 0.5,
        steps: int = 100,
    ) -> "LineCrf":
        """Return the MAP estimate for these sequences, using a Gaussian prior centred on the current parameters.

        ``UNLABELLED`` lines are marginalized out. Runs ``steps`` iterations of Rprop, which needs no feature scaling.
        """
        if not features:
            return self
        max_len = max(map(len, labels))
        padded = np.stack(
            [np.pad(rows, ((0, max_len - len(rows)), (0, 0))) for rows in features],
            axis=1,
        )
        targets = np.stack(
            [
                np.pad(row, (0, max_len - len(row)), constant_values=UNLABELLED)
                for row in labels
            ],
            axis=1,
        )
        mask = np.arange(max_len)[:, None] < np.array([len(row) for row in labels])
        label_penalties = _LOG_ZERO * np.stack(
            [targets == CONTENT, targets == BOILERPLATE], axis=1
        )

        prior = np.concatenate([self.weights, self.transitions.ravel()])
        params = prior.copy()
        step_sizes = np.full(len(prior), 0.1)
        directions = np.zeros(len(prior))
        for _ in range(steps):
            scores = padded @ params[:-4]
            emissions = np.stack([np.zeros_like(scores), scores], axis=1)
            transitions = params[-4:].reshape(2, 2)
            observed = _expected_counts(
                padded, emissions + label_penalties, transitions, mask
            )
            expected = _expected_counts(padded, emissions, transitions, mask)
            gradient_signs = np.sign(observed - expected - precision * (params - prior))
            step_sizes = np.minimum(
                step_sizes * np.where(gradient_signs * directions < 0, 0.5, 1.2), 1.0
            )
            directions = np.where(gradient_signs * directions < 0, 0, gradient_signs)
            params += step_sizes * directions
        return LineCrf(params[:-4], params[-4:].reshape(2, 2))


def _expected_counts(
    features: np.ndarray,
    emissions: np.ndarray,
    transitions: np.ndarray,
    mask: np.ndarray,
) -> np.ndarray:
    """Return expected feature sums, then transition counts, by forward-backward on ``emissions[line, state, seq]``."""
    log_potentials = transitions[None, :, :, None] + emissions[:, None]
    forward = emissions.copy()
    backward = np.zeros_like(emissions)
    for line in range(1, len(emissions)):
        next_forward = np.logaddexp(
            *(forward[line - 1][:, None] + log_potentials[line])
        )
        forward[line] = np.where(mask[line], next_forward, forward[line - 1])
    for line in range(len(emissions) - 1, 0, -1):
        backward[line - 1] = (
            np.logaddexp(*(log_potentials[line] + backward[line]).swapaxes(0, 1))
            * mask[line]
        )
    log_partition = np.logaddexp(*forward[-1])

    content_probs = (
        np.exp(forward[:, CONTENT] + backward[:, CONTENT] - log_partition) * mask
    )
    transition_log_probs = (
        forward[:-1, :, None] + log_potentials[1:] + backward[1:, None] - log_partition
    )
    transition_probs = np.exp(
        np.where(mask[1:, None, None], transition_log_probs, -np.inf)
    )
    return np.concatenate(
        [
            np.einsum("ls,lsf->f", content_probs, features),
            transition_probs.sum(axis=(0, 3)).ravel(),
        ]
    )
