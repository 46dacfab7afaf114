import numpy as np
import pytest

from kerbsight.operators.tree_tops import TOP_LEVELS, TreeTopIndex


@pytest.mark.parametrize("depth", [0, 1, 5, 10])
@pytest.mark.parametrize("row_count", [1, 64, 131])
def test_exit_nodes_match_traversal_from_root(depth, row_count):
    rng = np.random.default_rng(depth)
    shape = (3, 1 << depth)
    feature = rng.choice([0, 1, 3], shape)
    threshold = rng.integers(4, size=shape) / 2
    rows = rng.choice([0, 0.5, 1, 2, np.nan, np.inf, -np.inf], (row_count, 5))
    top_index = TreeTopIndex.of(feature, threshold)
    split_results = top_index.answers(rows)
    assert len(split_results) <= 12
    for tree in range(3):
        for row, actual in zip(
            rows, top_index.exits(tree, split_results)[:row_count], strict=True
        ):
            node, levels = 1, min(depth, TOP_LEVELS)
            for _ in range(levels):
                node = 2 * node + (
                    not row[feature[tree, node]] <= threshold[tree, node]
                )
            assert actual == node - 2**levels
