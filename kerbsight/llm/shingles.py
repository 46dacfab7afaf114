"""Texts as weighted sets of word shingles, and their exact similarity, inside a task."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from kerbsight.llm.arrays import (
    GOLDEN_GAMMA,
    draw,
    enumerate_runs,
    hash_strings,
    mix64,
    run_offsets,
)
from kerbsight.llm.dart_minhash import WeightedSets
from kerbsight.llm.tasks import SLICE_BYTES, SLICE_ROWS, iter_slices
from kerbsight.llm.words import split_words

# A shingle's hash leaves room in 64 bits for its text's number in the slice.
_HASH_BITS = 64 - (SLICE_ROWS - 1).bit_length()

_SHINGLES_PER_STEP = 4096


def build_shingle_sets(texts: pa.Array, size: int) -> WeightedSets:
    """For one slice of texts, every `size` consecutive lower-case words, weighted by their count.

    A text with fewer words is a single shingle, and one without words has none.
    """
    words = split_words(texts)
    owners, places = enumerate_runs(words.lengths)
    # Zeros between the texts fill up short ones.
    spots = np.arange(len(owners)) + owners * (size - 1)
    hashes = np.zeros(len(owners) + len(texts) * (size - 1), np.uint64)
    hashes[spots] = hash_strings(pc.utf8_lower(words.distinct))[words.codes]
    rolled = np.zeros(len(hashes) - (size - 1), np.uint64)
    for step in range(size):
        rolled *= GOLDEN_GAMMA
        rolled += hashes[step : step + len(rolled)]
    starts = places <= np.maximum(words.lengths - size, 0)[owners]
    shingles = mix64(rolled[spots[starts]]) >> (64 - _HASH_BITS)
    keys = owners[starts].view(np.uint64) << _HASH_BITS | shingles
    keys, counts = np.unique(keys, return_counts=True)
    owners = (keys >> _HASH_BITS).view(np.int64)
    shingles = keys & ((1 << _HASH_BITS) - 1)
    return WeightedSets(owners, shingles, counts, len(texts))


def hash_shingle_occurrences(texts: pa.Array, size: int) -> pa.ListArray:
    """For each text, a hash per shingle and occurrence.

    The plain Jaccard similarity of these sets is the weighted one of the shingles.
    """
    sets = build_shingle_sets(texts, size)
    entries, numbers = enumerate_runs(sets.weights)
    offsets = run_offsets(sets.totals().astype(np.int64)).astype(np.int32)
    return pa.ListArray.from_arrays(
        offsets, draw(sets.elements[entries], numbers).view(np.int64)
    )


def similar_classes(texts: pa.ChunkedArray, size: int, threshold: float) -> np.ndarray:
    """For each of some hundred texts, the first that a chain of similar texts links it to."""
    batches = pa.table({"text": texts}).to_batches()
    sets = pa.concat_arrays(
        [
            hash_shingle_occurrences(some, size)
            for (some,) in iter_slices(batches, SLICE_BYTES)
        ]
    )
    sizes = sets.value_lengths().to_numpy()
    overlaps = _count_pairwise_overlaps(sets)
    similar = overlaps / np.maximum(sizes[:, None] + sizes - overlaps, 1) >= threshold
    firsts = np.arange(len(sets))
    while True:
        lowered = (
            np.where(similar, firsts, firsts[:, None]).min(axis=1).clip(max=firsts)
        )
        if (lowered == firsts).all():
            return firsts
        firsts = lowered[lowered]


def _count_pairwise_overlaps(sets: pa.ListArray) -> np.ndarray:
    """How many elements each two different sets share: a matrix product over shared elements."""
    columns = pc.dictionary_encode(sets.flatten()).indices.to_numpy()
    is_shared = np.bincount(columns) > 1
    entries = np.flatnonzero(is_shared[columns])
    entries = entries[np.argsort(columns[entries])]
    rows = pc.list_parent_indices(sets).to_numpy()[entries]
    columns = (np.cumsum(is_shared) - 1)[columns[entries]]
    overlaps = np.zeros((len(sets), len(sets)))
    shared = is_shared.sum()
    for start in range(0, shared, _SHINGLES_PER_STEP):
        step = slice(*np.searchsorted(columns, [start, start + _SHINGLES_PER_STEP]))
        holds = np.zeros(
            (len(sets), min(_SHINGLES_PER_STEP, shared - start)), np.float32
        )
        holds[rows[step], columns[step] - start] = 1
        overlaps += holds @ holds.T
    return overlaps
