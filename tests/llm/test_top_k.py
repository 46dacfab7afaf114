import math
import random

import pytest

from kerbsight.llm import definitions, queries
from kerbsight.llm.top_k import quantize, search
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.llm.corpus import with_conflicting_columns

SPARSE_SCHEMA = "vec_id long, terms array<long>, weights array<long>"


def brute_force_top_k(
    vectors: dict[int, dict[int, int]], query_ids, k: int
) -> list[tuple]:
    def score(query_id, vec_id):
        dot_product = sum(
            weight * vectors[vec_id].get(term, 0)
            for term, weight in vectors[query_id].items()
        )
        return max(-(2**63), min(dot_product, 2**63 - 1))

    return [
        (query_id, rank, vec_id, -neg_score)
        for query_id in query_ids
        for rank, (neg_score, vec_id) in enumerate(
            sorted(
                (-score(query_id, vec_id), vec_id)
                for vec_id in vectors
                if vec_id != query_id
            )[:k],
            start=1,
        )
    ]


def test_top_k_matches_reference_sql_on_sample(spark, sample_dir):
    actual = queries.find_top_k_inner_products(spark, sample_dir)
    assert_matches_sql(actual, definitions.TOP_K_INNER_PRODUCTS_SQL, sample_dir)


@pytest.mark.parametrize("block_entries", [300, 1 << 21])
def test_sparse_search_with_ties_matches_brute_force(spark, block_entries):
    rng = random.Random(2)
    n_vectors = 300 if block_entries == 300 else 10_000
    vectors = {
        vec_id: {
            term: rng.randint(-2, 2)
            for term in rng.sample(range(60), rng.randint(0, 4))
        }
        for vec_id in range(n_vectors)
    }
    df = spark.createDataFrame(
        [(vec_id, [*v], [*v.values()]) for vec_id, v in vectors.items()], SPARSE_SCHEMA
    )
    actual = search(df.filter("vec_id < 150"), df, 7, block_entries)
    assert_same_rows(actual, brute_force_top_k(vectors, range(150), 7))


def test_handles_edge_case_embeddings(spark):
    valid = {
        1: [0.5, -0.001],
        2: [],
        3: [0.0, 0.0],
        4: [1.0, 1.0, 1.0],
        5: [1e6, 3.0],
        6: [1e14, 1.0],
    }
    invalid = {
        7: None,
        8: [None, 1.0],
        9: [math.nan],
        10: [1.0, -math.inf],
        None: [1.0],
    }
    rows = [*valid.items(), (4, valid[4]), (4, [1.0, 1.0, 0.5]), *invalid.items()]
    embeddings = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    vectors = with_conflicting_columns(
        quantize(with_conflicting_columns(embeddings, "terms", "whole")), "row", "score"
    )
    quantized = {
        vec_id: {n: math.floor(256 * x) for n, x in enumerate(v)}
        for vec_id, v in valid.items()
    }
    assert_same_rows(
        search(vectors, vectors, 9), brute_force_top_k(quantized, valid, 9)
    )
    assert search(vectors, vectors.limit(0), 9).isEmpty()
    assert search(vectors.limit(0), vectors, 9).isEmpty()
