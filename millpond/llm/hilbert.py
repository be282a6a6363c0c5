"""Randomly projected and shifted Hilbert curves that tend to give nearby keys to vectors with a large inner product."""

from dataclasses import dataclass

import numpy as np

_NUM_AXES = 12
_BITS_PER_AXIS = 5
_MAX_SHIFT = 0.25


@dataclass(frozen=True)
class Curves:
    """A set of Hilbert curves, each with orthonormal projection ``directions`` and grid ``shifts`` along them."""

    directions: np.ndarray
    shifts: np.ndarray

    @classmethod
    def draw(cls, num_curves: int, dimensions: int, seed: int) -> "Curves":
        rng = np.random.default_rng(seed)
        num_axes = min(_NUM_AXES, dimensions + 1)
        directions, _ = np.linalg.qr(
            rng.normal(size=(num_curves, dimensions + 1, num_axes))
        )
        return cls(directions, rng.uniform(0, _MAX_SHIFT, (num_curves, num_axes)))

    def keys(self, vectors: np.ndarray) -> np.ndarray:
        """Compute Hilbert keys, with one row per vector and one column per curve. Vector norms must be at most 1.

        An extra coordinate maps the vectors onto the unit sphere, where the nearest neighbors of a unit-norm query
        are the vectors with the largest inner product.
        """
        augmented = np.column_stack(
            [vectors, np.sqrt(np.maximum(1 - np.square(vectors).sum(axis=1), 0))]
        )
        keys = []
        for directions, shifts in zip(self.directions, self.shifts):
            # Projections of the sphere are roughly Gaussian; this tanh transform makes them roughly uniform on [0, 1].
            uniform_coords = (
                1 + np.tanh(0.85 * np.sqrt(len(directions)) * (augmented @ directions))
            ) / 2
            cells = (uniform_coords * (1 - _MAX_SHIFT) + shifts) * 2**_BITS_PER_AXIS
            keys.append(hilbert_index(cells.T.astype(np.uint8), _BITS_PER_AXIS))
        return np.column_stack(keys)


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """Compute the Hilbert index of each column of coordinates, following Skilling, "Programming the Hilbert Curve"."""
    axes = np.array(cells, order="C")
    for level in range(bits - 1, 0, -1):
        low_bits_mask = axes.dtype.type(2**level - 1)
        for axis in axes:
            invert_mask = ((axis >> level) & 1) * low_bits_mask
            swap_mask = (axes[0] ^ axis) & (low_bits_mask ^ invert_mask)
            axes[0] ^= invert_mask | swap_mask
            axis ^= swap_mask

    index = np.zeros(axes.shape[1], np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            index = (index << 1) | ((index ^ (axis >> level)) & 1)
    return index
