"""Language identification with hyperdimensional profiles (Joshi, Halseth and Kanerva, 2016).

Every letter has a random vector of +1 and -1. A trigram binds its three letters: their vectors are
rotated by their distance from its end, then multiplied. A profile bundles trigrams by summing their
vectors. A text is assigned the language whose profile, or prototype, has the highest cosine
similarity to its own.

Letter vectors are derived from code points, so no alphabet is stored, and the model size does not
depend on the amount of training text.
"""

import sys
import unicodedata
from dataclasses import dataclass
from functools import cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbsight.llm.arrays import draw, mix64
from kerbsight.llm.tasks import annotate, map_slices, sanitize_text

UNDETERMINED = "und"
MAX_LANGUAGES = 4096

_LETTER_BITS = 21
_TRIGRAMS_PER_STEP = 512


@dataclass(frozen=True)
class Prototypes:
    """Language labels in ascending order, with one row of `vectors` per language."""

    languages: tuple[str, ...]
    vectors: np.ndarray


def learn_prototypes(docs: DataFrame, dimensions: int = 2048) -> Prototypes:
    """Train one prototype per `lang` by bundling the trigrams of its documents.

    Rows with no language or no letters are ignored, and duplicate rows count each time. Unrelated
    profiles have a cosine similarity of about 1 / sqrt(`dimensions`). `dimensions` must be a
    multiple of 64. More than `MAX_LANGUAGES` languages is an error, since prototypes are broadcast.
    """
    if dimensions < 192 or dimensions % 64:
        raise ValueError("dimensions must be a multiple of 64, and at least 192")
    labelled = docs.select(sanitize_text(), F.col("lang").cast("string")).filter(
        "lang IS NOT NULL"
    )
    counts = (
        map_slices(
            labelled,
            _count_trigrams_by_language,
            "lang string, trigram long, count long",
        )
        .groupBy("lang", "trigram")
        .agg(F.sum("count"))
    )
    partial_vectors = map_slices(
        counts,
        partial(_bundle_by_language, dimensions),
        "lang string, vector array<long>",
    )
    prototype_rows = (
        partial_vectors.select("lang", F.posexplode("vector"))
        .groupBy("lang", "pos")
        .agg(F.sum("col").alias("value"))
        .groupBy("lang")
        .agg(
            F.sort_array(F.collect_list(F.struct("pos", "value")))["value"].alias(
                "vector"
            )
        )
        .orderBy("lang")
        .limit(MAX_LANGUAGES + 1)
        .collect()
    )
    if len(prototype_rows) > MAX_LANGUAGES:
        raise ValueError(f"the column lang has more than {MAX_LANGUAGES} values")
    vectors = np.array([row.vector for row in prototype_rows], np.float64).reshape(
        -1, dimensions
    )
    return Prototypes(tuple(row.lang for row in prototype_rows), vectors)


def identify_languages(docs: DataFrame, prototypes: Prototypes) -> DataFrame:
    """Add the predicted language `lang_pred` and its cosine similarity `score`, from 0 to 1.

    Each row is classified independently, using only its full `text`. Null or letterless texts get
    `und` and 0, as do all texts if there are no prototypes. Ties go to the first language in
    ascending order.
    """
    broadcast_prototypes = docs.sparkSession.sparkContext.broadcast(prototypes)
    return annotate(
        docs,
        lambda texts: _predict_nearest_language(texts, broadcast_prototypes.value),
        "lang_pred string, score double",
        sanitize_text(),
    )


def compute_text_profiles(texts: pa.Array, dimensions: int) -> np.ndarray:
    """Return a matrix with one row of bundled trigram vectors per text."""
    trigram_counts = _count_trigrams(texts, np.arange(len(texts)))
    return _bundle_trigram_vectors(*trigram_counts, len(texts), dimensions)


def letter_bits(code_points: np.ndarray, dimensions: int) -> np.ndarray:
    """Return each code point's random vector, packed 64 components per word. A set bit means -1."""
    return draw(
        mix64(code_points.astype(np.uint64))[:, None], np.arange(dimensions // 64)
    )


def _predict_nearest_language(
    texts: pa.Array, prototypes: Prototypes
) -> tuple[pa.Array, np.ndarray]:
    if not prototypes.languages:
        return pa.repeat(UNDETERMINED, len(texts)), np.zeros(len(texts))
    profiles = compute_text_profiles(texts, prototypes.vectors.shape[1])
    norms = np.outer(
        np.linalg.norm(profiles, axis=1), np.linalg.norm(prototypes.vectors, axis=1)
    )
    cosines = profiles @ prototypes.vectors.T / np.maximum(norms, 1)
    nearest = pa.array(prototypes.languages).take(cosines.argmax(axis=1))
    return pc.if_else(profiles.any(axis=1), nearest, UNDETERMINED), cosines.max(
        axis=1
    ).clip(0, 1)


def _count_trigrams_by_language(texts: pa.Array, languages: pa.Array) -> tuple:
    encoded = pc.dictionary_encode(languages)
    group_ids, trigrams, counts = _count_trigrams(texts, encoded.indices.to_numpy())
    return encoded.dictionary.take(group_ids), trigrams, counts


def _bundle_by_language(
    dimensions: int, languages: pa.Array, trigrams: pa.Array, counts: pa.Array
) -> tuple:
    encoded = pc.dictionary_encode(languages)
    order = np.argsort(trigrams.to_numpy())
    columns = (
        column.to_numpy()[order] for column in (encoded.indices, trigrams, counts)
    )
    return encoded.dictionary, list(
        _bundle_trigram_vectors(*columns, len(encoded.dictionary), dimensions)
    )


def _count_trigrams(texts: pa.Array, group_ids: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return (group, trigram, count) arrays sorted by trigram, centring a trigram on each letter."""
    case_map, is_letter = _build_character_tables()
    joined = " " + " ".join(texts.to_pylist()) + " "
    code_points = np.frombuffer(joined.encode("utf-32-le"), "<u4").astype(np.intp)

    # Dictionary-encode this slice's alphabet so that the group id fits in the same sort key.
    observed = np.flatnonzero(np.bincount(code_points))
    alphabet, inverse = np.unique(case_map[observed], return_inverse=True)
    shape = (*[len(alphabet)] * 3, int(group_ids.max()) + 1)
    code_lookup = np.zeros(
        observed[-1] + 1, np.int32 if np.prod(shape) < 2**31 else np.int64
    )
    code_lookup[observed] = inverse
    codes = code_lookup[code_points]
    keys = ((codes[:-2] * shape[1] + codes[1:-1]) * shape[2] + codes[2:]) * shape[3]
    keys += np.repeat(
        group_ids.astype(keys.dtype), pc.utf8_length(texts).to_numpy() + 1
    )[:-1]
    keys, counts = np.unique(keys[is_letter[code_points[1:-1]]], return_counts=True)

    *letter_codes, group_ids = np.unravel_index(keys, shape)
    first, middle, last = (alphabet[code] for code in letter_codes)
    return group_ids, first << 2 * _LETTER_BITS | middle << _LETTER_BITS | last, counts


def _bundle_trigram_vectors(
    group_ids: np.ndarray,
    trigrams: np.ndarray,
    counts: np.ndarray,
    num_groups: int,
    dimensions: int,
) -> np.ndarray:
    """Compute the weighted sum of each group's trigram vectors. Inputs must be sorted by trigram.

    Each trigram is weighted by the square root of its count, so repeated words or texts do not
    dominate. Weights are integers, which keeps each sum independent of other rows in the batch.
    """
    weights = np.ceil(np.sqrt(counts))
    totals = np.bincount(group_ids, weights, num_groups)
    exact_dtype = np.float32 if totals.max() < 2**24 else np.float64
    is_new = np.diff(trigrams, prepend=-1) != 0
    distinct = trigrams[is_new]
    columns = np.cumsum(is_new) - 1
    negative_sums = np.zeros((num_groups, dimensions), exact_dtype)
    for start in range(0, len(distinct), _TRIGRAMS_PER_STEP):
        vectors = _bind_trigram_vectors(
            distinct[start : start + _TRIGRAMS_PER_STEP], dimensions
        )
        entries = slice(*np.searchsorted(columns, [start, start + _TRIGRAMS_PER_STEP]))
        weight_matrix = np.zeros((num_groups, len(vectors)), exact_dtype)
        weight_matrix[group_ids[entries], columns[entries] - start] = weights[entries]
        negative_sums += weight_matrix @ np.unpackbits(
            vectors.view(np.uint8), axis=1
        ).astype(exact_dtype)
    return totals[:, None] - 2 * negative_sums


def _bind_trigram_vectors(trigrams: np.ndarray, dimensions: int) -> np.ndarray:
    """Return bit-packed trigram vectors, using XOR to multiply signs."""
    vectors = np.zeros((len(trigrams), dimensions // 64), np.uint64)
    for distance in range(3):
        code_points = trigrams >> distance * _LETTER_BITS & (1 << _LETTER_BITS) - 1
        letters, inverse = np.unique(code_points, return_inverse=True)
        vectors ^= np.roll(letter_bits(letters, dimensions), distance, axis=1)[inverse]
    return vectors


@cache
def _build_character_tables() -> tuple[np.ndarray, np.ndarray]:
    """Build the lowercase and is-letter lookup tables, indexed by code point.

    Characters other than letters and marks map to a space.
    """
    case_map = np.full(sys.maxunicode + 1, ord(" "), np.int64)
    is_letter = np.zeros(sys.maxunicode + 1, bool)
    # Only the first four Unicode planes contain letters.
    for code_point in range(4 << 16):
        category = unicodedata.category(chr(code_point))[0]
        if category in "LM":
            case_map[code_point], is_letter[code_point] = (
                ord(chr(code_point).lower()[0]),
                category == "L",
            )
    return case_map, is_letter
