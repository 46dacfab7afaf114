"""Vectorised building blocks for tasks. A "run" is one row's stretch of a flat array."""

import numpy as np
import pyarrow as pa
import xxhash

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_2 = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit integers, one to one."""
    values = (values ^ (values >> 30)) * _MIX_1
    values ^= values >> 27
    values *= _MIX_2
    values ^= values >> 31
    return values


def draw(seeds: np.ndarray, numbers: np.ndarray) -> np.ndarray:
    """Value `numbers`, counted from 0, of the random stream that each seed starts."""
    return mix64(seeds + (numbers + 1).view(np.uint64) * GOLDEN_GAMMA)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """A 64-bit hash of each string that is the same on every machine, and never 0."""
    hashes = map(xxhash.xxh3_64_intdigest, strings.cast(pa.binary()).to_numpy(False))
    return np.maximum(np.fromiter(hashes, np.uint64, len(strings)), 1)


def run_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each run starts, followed by where the last one ends."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def run_ids(lengths: np.ndarray) -> np.ndarray:
    """For each element, the number of its run."""
    return np.repeat(np.arange(len(lengths)), lengths)


def enumerate_runs(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each element, the number of its run and its place in that run."""
    owners = run_ids(lengths)
    return owners, np.arange(len(owners)) - run_offsets(lengths)[owners]


def run_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The sum of each run of integers or truth values."""
    sums = np.zeros(len(lengths), np.int64)
    filled = lengths > 0
    sums[filled] = np.add.reduceat(
        values, run_offsets(lengths)[:-1][filled], dtype=np.int64
    )
    return sums


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of text or binary values without nulls, end to end, and the length of each."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]], np.diff(
        offsets
    )


def runs_to_binary(data: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """The bytes of each run as a binary value."""
    buffers = [
        None,
        pa.py_buffer(run_offsets(lengths) * data.itemsize),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(lengths), buffers)


class HashTable:
    """A read-only map from distinct, non-zero 64-bit keys to numbers, held in two flat arrays.

    It uses linear probing and is at most half full. Being flat, it is cheap to broadcast and to
    hold in every worker, and a whole array of keys is looked up at once.
    """

    def __init__(self, keys: np.ndarray, values: np.ndarray, missing: int):
        bits = max(2 * len(keys) - 1, 1).bit_length()
        self._shift = 64 - bits
        self._keys = np.zeros(1 << bits, np.uint64)
        self._values = np.full(1 << bits, missing, values.dtype)
        slots = self._home(keys)
        while len(keys):
            free = self._keys[slots] == 0
            self._keys[slots[free]] = keys[free]
            placed = self._keys[slots] == keys
            self._values[slots[placed]] = values[placed]
            keys = keys[~placed]
            values = values[~placed]
            slots = self._after(slots[~placed])

    def get(self, keys: np.ndarray) -> np.ndarray:
        """The value of each key, or the table's `missing`."""
        slots = self._home(keys)
        held = self._keys[slots]
        probing = np.flatnonzero((held != keys) & (held != 0))
        while len(probing):
            slots[probing] = self._after(slots[probing])
            held = self._keys[slots[probing]]
            probing = probing[(held != keys[probing]) & (held != 0)]
        return self._values[slots]

    def _home(self, keys: np.ndarray) -> np.ndarray:
        return (keys * GOLDEN_GAMMA >> self._shift).view(np.int64)

    def _after(self, slots: np.ndarray) -> np.ndarray:
        return (slots + 1) & (len(self._keys) - 1)
