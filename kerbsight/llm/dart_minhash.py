"""DartMinHash (Christiani, 2020): signatures that estimate weighted Jaccard similarity.

Each element has a (weight, rank) plane with points, called darts, drawn from a Poisson process
seeded only by the element's hash. A dart hits a weighted set if it lies below its element's weight.
Each dart is assigned to one signature coordinate, which stores the hit with the minimum rank. Two
sets agree in a coordinate if and only if the minimum-rank dart that hits either set hits both. The
probability of this is the sum of their element-wise minimum weights over the sum of the maximums.

Only darts near the origin can affect the result, so the plane is divided into regions that double
in size, and each region into unit-area cells whose darts are generated on demand. A signature of k
coordinates therefore costs about k log k darts plus one per element, rather than k per element.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from kerbsight.llm.arrays import draw, enumerate_runs, mix64

# The Poisson(1) CDF scaled to 2^64, for inverse transform sampling from a uniform 64-bit hash.
_POISSON_CDF_BOUNDS = (
    np.cumsum([math.exp(-1) / math.factorial(n) for n in range(16)]) * 2.0**64
).astype(np.uint64)


class WeightedSets(NamedTuple):
    """`count` sparse sets as parallel arrays of set index, 64-bit element hash and weight (> 0)."""

    owners: np.ndarray
    elements: np.ndarray
    weights: np.ndarray
    count: int

    def totals(self) -> np.ndarray:
        """Return the total weight of each set."""
        return np.bincount(self.owners, self.weights, self.count)


def compute_signatures(sets: WeightedSets, num_hashes: int) -> np.ndarray:
    """Compute a signature of `num_hashes` coordinates per set. It is undefined for an empty set.

    Each coordinate holds the bit pattern of its minimum dart rank, which identifies the dart.
    """
    min_ranks = np.full((sets.count, num_hashes), np.inf)
    # This rank limit gives a set enough hits to fill all coordinates with about 95% probability.
    rank_limits = num_hashes * (math.log(num_hashes) + 3) / sets.totals()[sets.owners]
    pending = np.arange(len(sets.owners))
    while len(pending):
        row_offsets = sets.owners[pending] * num_hashes
        dart_batches = _generate_darts(
            sets.elements[pending], sets.weights[pending], rank_limits[pending]
        )
        for entry_idx, dart_hashes, ranks in dart_batches:
            coordinates = ((dart_hashes >> 32) * num_hashes >> 32).view(np.int64)
            np.minimum.at(
                min_ranks.ravel(), row_offsets[entry_idx] + coordinates, ranks
            )
        is_incomplete = np.isinf(min_ranks).any(axis=1)
        pending = pending[is_incomplete[sets.owners[pending]]]
        rank_limits[pending] *= 2
    return min_ranks.view(np.uint64)


def compute_band_keys(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Split each signature into `num_bands` equal LSH bands and return one hash per band."""
    positional_hashes = draw(signatures, np.arange(signatures.shape[1]))
    return (
        positional_hashes.reshape(len(positional_hashes), num_bands, -1)
        .sum(axis=2)
        .view(np.int64)
    )


def _generate_darts(
    elements: np.ndarray, weights: np.ndarray, rank_limits: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the darts below each entry's weight and rank limit, one region at a time.

    Each item is a tuple of entry indices, dart hashes and ranks. Region (i, j) starts at weight
    2^i - 1 and rank 2^j - 1, is 2^i by 2^j in size, and has 2^j columns and 2^i rows of cells.
    """
    for i, weight_entries in _iter_entries_by_level(weights, np.arange(len(weights))):
        for j, region_entries in _iter_entries_by_level(rank_limits, weight_entries):
            cell_width = 2.0 ** (i - j)
            x_limits = np.minimum(
                (weights[region_entries] - (2.0**i - 1)) / cell_width, 2.0**j
            )
            y_limits = np.minimum(
                (rank_limits[region_entries] - (2.0**j - 1)) * cell_width, 2.0**i
            )
            num_columns = np.ceil(x_limits).astype(np.int64)
            num_rows = np.ceil(y_limits).astype(np.int64)
            entry_idx, position = enumerate_runs(num_columns * num_rows)
            row, column = (
                np.divmod(position, num_columns[entry_idx])
                if i
                else (0 * position, position)
            )

            region_seeds = draw(elements[region_entries], np.array([i << 16 | j]))
            cell_seeds = draw(region_seeds[entry_idx], row << 32 | column)
            cell_idx, position = enumerate_runs(
                np.searchsorted(_POISSON_CDF_BOUNDS, cell_seeds)
            )
            darts = draw(cell_seeds[cell_idx], position)
            entry_idx = entry_idx[cell_idx]
            x = column[cell_idx] + (darts & 0xFFFFF).view(np.int64) / 2**20
            y = row[cell_idx] + (darts >> 20).view(np.int64) / 2**44
            hits = np.flatnonzero((x < x_limits[entry_idx]) & (y < y_limits[entry_idx]))
            yield region_entries[entry_idx[hits]], mix64(darts[hits]), 2.0**j - 1 + y[
                hits
            ] / cell_width


def _iter_entries_by_level(
    limits: np.ndarray, entries: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each level n, starting at 0, with the `entries` whose limit exceeds 2^n - 1."""
    level = 0
    while len(entries):
        yield level, entries
        level += 1
        entries = entries[limits[entries] > 2.0**level - 1]
