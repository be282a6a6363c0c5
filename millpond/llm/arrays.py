"""Executor-side NumPy and Arrow helpers for ragged arrays, cost-based batching and 64-bit hashing."""

from itertools import pairwise, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Odd multipliers of the SplitMix64 generator.
_SPREAD, _FIRST_MIX, _SECOND_MIX = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)


def segment_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments with the given sizes."""
    return np.cumsum(sizes, dtype=np.int64) - sizes


def segment_ids(sizes: np.ndarray) -> np.ndarray:
    """Return each element's segment index, given the sizes of consecutive segments."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    return np.repeat(starts - segment_offsets(sizes), sizes) + np.arange(sizes.sum())


def slice_by_cost(costs: np.ndarray, limit: int) -> list[slice]:
    """Split rows into one or more slices, each costing less than ``limit`` when its last row is excluded."""
    split_points = np.flatnonzero(np.diff(segment_offsets(costs) // limit)) + 1
    return [
        slice(*bounds) for bounds in pairwise([0, *split_points.tolist(), len(costs)])
    ]


def to_list_array(values: np.ndarray | pa.Array, sizes: np.ndarray) -> pa.ListArray:
    """Group values into lists of the given sizes. NumPy uint64 is viewed as int64, as Spark has no unsigned types."""
    if isinstance(values, np.ndarray) and values.dtype == np.uint64:
        values = values.view(np.int64)
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(sizes)).astype(np.int32), values
    )


def flatten_list_array(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and the size of each list. Null lists are treated as empty."""
    sizes = pc.list_value_length(lists).fill_null(0).to_numpy().astype(np.int64)
    return lists.flatten().to_numpy(), sizes


def to_struct(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def hash_strings(strings: pa.Array, seed: int = 42) -> np.ndarray:
    """Hash each string's UTF-8 bytes with XXH64. With the default seed, the bits match Spark's ``xxhash64``."""
    encoded = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh64_intdigest, encoded, repeat(seed)), np.uint64, len(encoded)
    )


def hash_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Combine each ordered pair of hashes into a single hash."""
    mixed = (left ^ (left >> 32)) * _SPREAD + right
    mixed = (mixed ^ (mixed >> 30)) * _FIRST_MIX
    mixed = (mixed ^ (mixed >> 27)) * _SECOND_MIX
    return mixed ^ (mixed >> 31)
