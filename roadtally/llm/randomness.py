"""Statistical tests of whether tokens are uniformly random over an encoding's alphabet."""

from __future__ import annotations

import math
from string import ascii_lowercase, ascii_uppercase, digits
from typing import NamedTuple

import numpy as np

from roadtally.llm.arrays import enumerate_items, counts_to_offsets


class Encoding(NamedTuple):
    """A token encoding. `coincidence` is the minimum index of coincidence of non-random tokens."""

    name: str
    alphabet: str
    coincidence: float


# Ordered by alphabet size. A token is assigned the first encoding that contains all its symbols.
ENCODINGS = (
    Encoding("decimal", digits, 0.2),
    Encoding("hex", digits + "abcdef", 0.14),
    Encoding("upper-case hex", digits + "ABCDEF", 0.14),
    Encoding("lower-case letters", ascii_lowercase, 0.06),
    Encoding("upper-case letters", ascii_uppercase, 0.06),
    Encoding("base32", ascii_uppercase + "234567", 0.07),
    Encoding("base36", digits + ascii_lowercase, 0.065),
    Encoding("upper-case base36", digits + ascii_uppercase, 0.065),
    Encoding("letters", ascii_uppercase + ascii_lowercase, 0.045),
    Encoding("base62", digits + ascii_uppercase + ascii_lowercase, 0.05),
    Encoding("base64", "+/" + digits + ascii_uppercase + ascii_lowercase, 0.05),
    Encoding("base64url", "-_" + digits + ascii_uppercase + ascii_lowercase, 0.05),
    Encoding("mixed", "+/-_" + digits + ascii_uppercase + ascii_lowercase, 0.05),
)

_ALPHABET_SIZES = np.array([len(encoding.alphabet) for encoding in ENCODINGS])
_COINCIDENCE_RATES = np.array([encoding.coincidence for encoding in ENCODINGS])
_SYMBOL_INDICES = np.array(
    [[e.alphabet.find(chr(byte)) for byte in range(256)] for e in ENCODINGS]
)
_ALPHABET_BITMASKS = ((_SYMBOL_INDICES >= 0) << np.arange(len(ENCODINGS))[:, None]).sum(
    axis=0
)

# In natural language, P(three symbols are equal) is about this factor times coincidence ** 2.
_TRIPLE_EXCESS = 1.25


class RandomnessResults(NamedTuple):
    """Test results with one value per token.

    Small `p_uniform`, `p_runs` and `p_serial` indicate a non-random token. A small `p_ordinary`
    indicates a random one: it is the probability that a non-random token of the same length is at
    least as uniform.
    """

    encoding: np.ndarray
    bits: np.ndarray
    p_uniform: np.ndarray
    p_runs: np.ndarray
    p_serial: np.ndarray
    p_ordinary: np.ndarray

    def p_random(self) -> np.ndarray:
        """Combine the p-values of the three randomness tests using the Simes method."""
        sorted_p_values = np.sort([self.p_uniform, self.p_runs, self.p_serial], axis=0)
        return (sorted_p_values * [[3], [3 / 2], [1]]).min(axis=0)


def run_randomness_tests(
    data: bytes, starts: np.ndarray, ends: np.ndarray
) -> RandomnessResults:
    """Test the tokens `data[start:end]`. Each must be two or more symbols from `ENCODINGS[-1]`."""
    n = ends - starts
    token_idx, position = enumerate_items(n)
    symbols = np.frombuffer(data, np.uint8)[starts[token_idx] + position]
    encoding_mask = np.bitwise_and.reduceat(
        _ALPHABET_BITMASKS[symbols], counts_to_offsets(n)[:-1]
    )
    encoding = np.bitwise_count((encoding_mask & -encoding_mask) - 1).astype(np.int32)
    k = _ALPHABET_SIZES[encoding]
    values = _SYMBOL_INDICES[encoding[token_idx], symbols]

    bins, counts = np.unique(
        token_idx * _ALPHABET_SIZES[-1] + values, return_counts=True
    )
    sum_sq = np.bincount(bins // _ALPHABET_SIZES[-1], counts**2, len(n))
    p_uniform = _chi_squared_tail(k * sum_sq / n - n, k - 1)

    # Random symbols are equally likely to be in either half of the alphabet, and are uncorrelated.
    z_scores = (values - ((k - 1) / 2)[token_idx]) / np.sqrt((k**2 - 1) / 12)[token_idx]
    products = np.where(position > 0, z_scores * np.roll(z_scores, 1), 0)
    sign_changes = np.bincount(token_idx, products < 0, len(n))
    p_runs = 2 * _normal_tail(np.abs(2 * sign_changes - (n - 1)) / np.sqrt(n - 1))
    p_serial = 2 * _normal_tail(
        np.abs(np.bincount(token_idx, products, len(n))) / np.sqrt(n - 1)
    )

    p_ordinary = _equal_pairs_cdf(
        (sum_sq - n) / 2, n.astype(float), _COINCIDENCE_RATES[encoding]
    )
    return RandomnessResults(
        encoding, n * np.log2(k), p_uniform, p_runs, p_serial, p_ordinary
    )


def _equal_pairs_cdf(
    n_pairs: np.ndarray, n: np.ndarray, coincidence: np.ndarray
) -> np.ndarray:
    """Approximate the CDF of the equal-pair count, using a square-root transform to reduce skew."""
    mean = n * (n - 1) / 2 * coincidence
    triple_covariance = n * (n - 1) * (n - 2) * (_TRIPLE_EXCESS - 1) * coincidence**2
    variance = mean * (1 - coincidence) + triple_covariance
    return _normal_tail(
        (np.sqrt(mean) - np.sqrt(n_pairs + 1)) / np.sqrt(variance / (4 * mean))
    )


def _chi_squared_tail(statistic: np.ndarray, dof: np.ndarray) -> np.ndarray:
    """Approximate the chi-squared upper tail with the Wilson-Hilferty transformation."""
    variance = 2 / (9 * dof)
    return _normal_tail((np.cbrt(statistic / dof) - 1 + variance) / np.sqrt(variance))


def _normal_tail(z: np.ndarray) -> np.ndarray:
    return np.fromiter(map(math.erfc, (z / math.sqrt(2)).tolist()), float, len(z)) / 2
