"""4-bit scalar quantization of unit vectors, with an upper bound on the quantization error.

A code is one eighth the size of a float32 vector. Codes cannot confirm that two vectors are close, but
they can rule out distant pairs using the triangle inequality.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

_QUANTIZATION_LEVELS = 7
# A code's last byte stores its error in multiples of this step, rounded up. Unit vectors are at most 2 apart.
_ERROR_STEP = 1 / 127
_ROUNDING_MARGIN = 1e-9


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def encode(unit_vectors: np.ndarray) -> np.ndarray:
    """Quantize each unit vector to a row of bytes: packed 4-bit components followed by the error bound."""
    unit_vectors = np.pad(unit_vectors, ((0, 0), (0, unit_vectors.shape[1] % 2)))
    levels = np.rint(
        unit_vectors
        / np.abs(unit_vectors).max(axis=1, keepdims=True)
        * _QUANTIZATION_LEVELS
    )
    errors = np.ceil(
        np.linalg.norm(unit_vectors - _l2_normalize(levels), axis=1) / _ERROR_STEP
    )
    nibbles = (levels + _QUANTIZATION_LEVELS).astype(np.uint8)
    return np.column_stack(
        [nibbles[:, ::2] << 4 | nibbles[:, 1::2], errors.astype(np.uint8)]
    )


class QuantizedVectors(NamedTuple):
    """Decoded unit vectors, where `errors` bounds each one's distance from the original vector."""

    directions: np.ndarray
    errors: np.ndarray

    @classmethod
    def decode(cls, codes: np.ndarray) -> QuantizedVectors:
        nibbles = np.stack([codes[:, :-1] >> 4, codes[:, :-1] & 15], axis=2).reshape(
            len(codes), -1
        )
        return cls(
            _l2_normalize(nibbles - float(_QUANTIZATION_LEVELS)),
            codes[:, -1] * _ERROR_STEP,
        )

    def may_be_within(
        self, distance: float, left_idx: np.ndarray, right_idx: np.ndarray
    ) -> np.ndarray:
        """Return a pairwise mask that is false only where the original vectors are more than `distance` apart."""
        radius = (distance + self.errors[left_idx, None]) + self.errors[right_idx]
        return (
            self.directions[left_idx] @ self.directions[right_idx].T
            >= 1 - _ROUNDING_MARGIN - radius**2 / 2
        )
