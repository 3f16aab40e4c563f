"""Spherical-cap filters from random product codes (Becker, Ducas, Gama and Laarhoven 2016).

A code consists of a few subcodes of Gaussian codewords. A filter direction is the sum of one codeword per subcode,
and a unit vector passes the filter if its inner product with that direction exceeds a threshold. A few hundred
inner products therefore evaluate millions of filters, and list decoding enumerates only those a vector passes.
"""

import math
from dataclasses import dataclass
from statistics import NormalDist

import numpy as np

from tillwise.errors import TillwiseError
from tillwise.functions.arrays import concatenated_ranges, iter_row_chunks

CODEWORDS = 256
# Minimum number of filters in a code per input vector, which keeps random collisions rare.
FILTERS_PER_VECTOR = 1024
_CALIBRATION_PAIRS = 4000
_MAX_SUBCODES = 6


@dataclass(frozen=True)
class CapFilters:
    """`codes` independent product codes with `subcodes` subcodes each. On average, a vector passes one filter per code."""

    subcodes: int
    codes: int
    seed: int = 42

    @classmethod
    def for_cosine(
        cls, cosine: float, num_vectors: int, miss_rate: float = 1e-6, seed: int = 42
    ) -> "CapFilters":
        """Calibrate filters for `num_vectors` vectors, with a false negative rate of `miss_rate` at exactly `cosine`.

        Gaussian codewords are isotropic, so the probability that a pair shares a filter depends only on its angle.
        It is estimated from simulated inner products rather than from the data.
        """
        if not 0 < cosine <= 1:
            raise TillwiseError(
                f"A cosine threshold must be above 0 and at most 1, not {cosine}"
            )
        num_subcodes = min(
            math.ceil(math.log(max(num_vectors, 1) * FILTERS_PER_VECTOR, CODEWORDS)),
            _MAX_SUBCODES,
        )
        shape = (2, _CALIBRATION_PAIRS, num_subcodes, CODEWORDS)
        left_scores, noise = np.random.default_rng(seed).standard_normal(
            shape, np.float32
        )
        right_scores = cosine * left_scores + math.sqrt(1 - cosine**2) * noise
        passed_filters = [
            set(zip(*list_decode(scores))) for scores in (left_scores, right_scores)
        ]
        num_collisions = len(
            {pair for pair, _ in passed_filters[0] & passed_filters[1]}
        )
        collision_prob = (
            num_collisions - 2 * math.sqrt(num_collisions)
        ) / _CALIBRATION_PAIRS
        if collision_prob < 0.002:
            raise TillwiseError(
                f"A cosine of {cosine} is too low for cap filters on {num_vectors} vectors"
            )
        return cls(
            num_subcodes,
            math.ceil(math.log(miss_rate) / math.log1p(-collision_prob)),
            seed,
        )

    def codewords(self, code_index: int, dimensions: int) -> np.ndarray:
        """Generate the codewords of one code as matrix columns, ordered by subcode."""
        rng = np.random.default_rng([self.seed, code_index, dimensions])
        return rng.standard_normal((dimensions, self.subcodes * CODEWORDS), np.float32)

    def passed(self, unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel arrays of row indices and filter IDs for every filter that each vector passes."""
        unit_vectors = unit_vectors.astype(np.float32)
        row_ids = []
        filter_ids = []
        for code_index in range(self.codes):
            codewords = self.codewords(code_index, unit_vectors.shape[1])
            for chunk in iter_row_chunks(len(unit_vectors), CODEWORDS):
                chunk_rows, directions = list_decode(
                    (unit_vectors[chunk] @ codewords).reshape(
                        -1, self.subcodes, CODEWORDS
                    )
                )
                row_ids.append(chunk_rows + chunk.start)
                filter_ids.append(directions * self.codes + code_index)
        return np.concatenate(row_ids), np.concatenate(filter_ids)


def cap_threshold(num_subcodes: int) -> float:
    """Return the inner product threshold that one direction per code exceeds on average."""
    return -math.sqrt(num_subcodes) * NormalDist().inv_cdf(CODEWORDS**-num_subcodes)


def list_decode(scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return every (row, direction) above the threshold, given inner products indexed by (row, subcode, codeword).

    Uses branch and bound, extending directions one subcode at a time. A row's slack is its best direction's margin
    over the threshold. Each codeword costs its score gap to the best one in its subcode, and a branch is pruned
    once its total cost exceeds the slack.
    """
    max_scores = scores.max(axis=2)
    slack = max_scores.sum(axis=1, dtype=np.float64) - cap_threshold(scores.shape[1])
    passing_rows = np.flatnonzero(slack >= 0)
    rows = np.arange(len(passing_rows))
    directions = np.zeros(len(passing_rows), np.int64)
    branch_slack = slack[passing_rows]
    for subcode in range(scores.shape[1]):
        costs = max_scores[passing_rows, subcode, None] - scores[passing_rows, subcode]
        candidate_rows, codewords = np.divmod(
            np.flatnonzero(costs <= slack[passing_rows, None]), CODEWORDS
        )
        candidate_counts = np.bincount(candidate_rows, minlength=len(passing_rows))
        indices = concatenated_ranges(
            (np.cumsum(candidate_counts) - candidate_counts)[rows],
            candidate_counts[rows],
        )
        directions = (
            np.repeat(directions, candidate_counts[rows]) * CODEWORDS
            + codewords[indices]
        )
        branch_slack = (
            np.repeat(branch_slack, candidate_counts[rows])
            - costs[candidate_rows[indices], codewords[indices]]
        )
        rows = candidate_rows[indices][branch_slack >= 0]
        directions = directions[branch_slack >= 0]
        branch_slack = branch_slack[branch_slack >= 0]
    return passing_rows[rows], directions
