import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from kerbsight.llm import queries
from kerbsight.llm.arrays import mix64
from kerbsight.llm.dart_minhash import WeightedSets, compute_signatures
from kerbsight.llm.near_dedup import SimilaritySettings, cluster_near_duplicates
from kerbsight.llm.shingles import similar_classes
from tests.comparison import assert_same_rows
from tests.llm import brute_force
from tests.llm.corpus import (
    edge_case_rows,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)


def signatures_of(*sets: Counter, size: int = 4096) -> np.ndarray:
    entries = [
        (set_id, *entry)
        for set_id, counts in enumerate(sets)
        for entry in counts.items()
    ]
    set_ids, elements, weights = map(np.array, zip(*entries))
    return compute_signatures(
        WeightedSets(set_ids, mix64(elements.astype(np.uint64)), weights, len(sets)),
        size,
    )


def apply_random_edits(text: str, seed: int, n_edits: int) -> str:
    rng, words = random.Random(seed), text.split()
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = rng.choice(["", "the", f"new{seed}", f"two words{seed}"])
    return " ".join(words)


def as_rows(clusters: dict) -> list[tuple]:
    return [
        (doc_id, cluster_id, doc_id == cluster_id)
        for doc_id, cluster_id in clusters.items()
    ]


@pytest.mark.parametrize(
    "elements, scale", [(1, 1), (3, 1e-4), (50, 1), (50, 1e5), (60_000, 2)]
)
def test_signature_match_rate_approximates_weighted_jaccard(elements, scale):
    rng = random.Random(elements)
    set_a, set_b = (
        Counter({n: scale * rng.uniform(0.1, 5) for n in range(elements)}) for _ in "ab"
    )
    signature_a, signature_b = signatures_of(set_a, set_b)
    assert np.mean(signature_a == signature_b) == pytest.approx(
        brute_force.weighted_jaccard(set_a, set_b), abs=0.03
    )


def test_signature_is_independent_of_other_sets_in_batch():
    target = Counter({1: 2, 2: 1})
    others = [Counter({2: 900}), Counter(), Counter(range(5000))]
    assert (
        signatures_of(target, size=160)[0]
        == signatures_of(*others, target, size=160)[3]
    ).all()


def test_threshold_is_inclusive_and_shingles_are_weighted_by_count():
    def make_numeric_text(count):
        return " ".join(map(str, range(count)))

    # The first three texts have 100, 80 and 63 shingles; the rest repeat one 96 and 6 times.
    texts = pa.chunked_array(
        [
            [
                make_numeric_text(104),
                make_numeric_text(84),
                make_numeric_text(67),
                "x " * 100,
                "x " * 10,
            ]
        ]
    )
    assert similar_classes(texts, 5, 0.8).tolist() == [0, 0, 2, 3, 4]


def test_clusters_match_brute_force_on_sample(spark, sample_dir, sample_texts):
    expected = brute_force.near_duplicate_clusters(sample_texts)
    assert_same_rows(queries.find_near_duplicates(spark, sample_dir), as_rows(expected))


def test_splitting_buckets_into_blocks_preserves_clusters(spark, as_if_large):
    base = generate_text(1, 200)
    boilerplate = generate_text(2, 150)
    texts = [apply_random_edits(base, seed, 1 + seed % 9) for seed in range(120)]
    # Add near-duplicate pairs that share LSH buckets with many non-matching documents.
    for seed in range(40):
        texts += [
            f"{boilerplate} {generate_text(100 + seed, 18)} {generate_text(seed + offset, 12)}"
            for offset in (200, 300)
        ]
    texts += [texts[8]] * 100
    random.Random(0).shuffle(texts)
    expected = brute_force.near_duplicate_clusters(dict(enumerate(texts)))
    assert 40 < len(set(expected.values())) < 150
    settings = SimilaritySettings(bands=12, band_size=1, block_docs=6)
    assert_same_rows(
        cluster_near_duplicates(make_documents_df(spark, enumerate(texts)), settings),
        as_rows(expected),
    )


def test_duplicate_ids_do_not_create_oversized_blocks(spark, monkeypatch):
    def cluster_with_size_check(texts, *settings):
        if len(texts) > 40:
            raise MemoryError(f"a block has {len(texts)} texts")
        return similar_classes(texts, *settings)

    monkeypatch.setattr(
        "kerbsight.llm.near_dedup.similar_classes", cluster_with_size_check
    )
    base = generate_text(1, 200)
    other = generate_text(2, 200)
    rows = [*[(1, base)] * 300, (2, apply_random_edits(base, 0, 1))]
    rows += [(3, generate_text(seed, 20)) for seed in range(10, 310)]
    rows += [(3, other), (4, apply_random_edits(other, 0, 1))]
    actual = cluster_near_duplicates(
        make_documents_df(spark, rows), SimilaritySettings(block_docs=16)
    )
    clusters = {1: 1, 2: 1, 3: 3, 4: 3}
    assert_same_rows(
        actual, [(doc_id, clusters[doc_id], doc_id in (1, 3)) for doc_id, _ in rows]
    )


def test_handles_edge_case_rows(spark):
    rows = edge_case_rows()
    texts = dict(rows)
    rows += [
        (200, None),
        (201, ""),
        (202, " X "),
        (203, texts[99] + " More."),
        (204, texts[None]),
    ]
    rows += [
        (205, texts[100].upper()),
        (205, generate_text(9, 60)),
        (206, generate_text(9, 60)),
    ]
    duplicate_of = {201: 1, 202: 3, 203: 99, 205: 100, 206: 100}
    docs = with_conflicting_columns(
        make_documents_df(spark, rows), "class_id", "kept", "size", "node", "_salt"
    )
    expected = [
        (doc_id, duplicate_of.get(doc_id, doc_id), doc_id not in duplicate_of)
        for doc_id, _ in rows
    ]
    assert_same_rows(cluster_near_duplicates(docs), expected)


def test_empty_input_returns_no_clusters(spark):
    assert cluster_near_duplicates(make_documents_df(spark, [])).isEmpty()
