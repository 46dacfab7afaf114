"""Feature bundling, to build the histograms of several features in one pass.

Features with few bins are packed into a single code. Rows are counted by that code into a joint
histogram, which is then marginalized to get each feature's histogram.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

# Keep the joint histogram (all codes in all groups) small enough to fit in the CPU cache.
_MAX_CELLS = 1 << 15


class Bundle(NamedTuple):
    """A subset of features that share a joint histogram.

    `features` holds the bundled feature indices, `widths` the bin count of every feature (including
    those outside the bundle), and `groups` the number of groups that rows fall into.
    """

    features: list[int]
    widths: Sequence[int]
    groups: int

    @property
    def cells(self) -> int:
        """The joint histogram size: one cell per combination of feature bins and group."""
        return self.groups * math.prod(
            self.widths[feature] for feature in self.features
        )

    def encode(self, bins: np.ndarray) -> np.ndarray:
        """Return each row's cell index for group 0, given `bins` indexed by (feature, row)."""
        codes = np.zeros(bins.shape[1], np.min_scalar_type(self.cells))
        for feature in self.features:
            codes = codes * self.widths[feature] + bins[feature]
        return codes * self.groups

    def count_into(
        self, histogram: np.ndarray, cell_indices: np.ndarray, weights: np.ndarray
    ) -> None:
        """Accumulate integer-valued row `weights` into `histogram` in place.

        `histogram` is indexed by (bin, group), with the bins of all features concatenated.
        """
        joint = np.bincount(cell_indices, weights, self.cells)
        for feature in self.features:
            offset = sum(self.widths[:feature])
            num_bins = self.widths[feature]
            joint = joint.reshape(num_bins, -1, self.groups)
            if feature == self.features[-1]:
                marginal = joint[:, 0]
            else:
                marginal = np.ones(joint.shape[1]) @ joint
                joint = joint.sum(axis=0)
            histogram[offset : offset + num_bins] += marginal.astype(histogram.dtype)


def bundle_features(widths: Sequence[int], num_groups: int) -> list[Bundle]:
    """Pack all features into bundles using first-fit decreasing on their number of bins."""
    bundles = []
    for feature in sorted(range(len(widths)), key=lambda i: -widths[i]):
        for bundle in bundles:
            if bundle.cells * widths[feature] <= _MAX_CELLS:
                bundle.features.append(feature)
                break
        else:
            bundles.append(Bundle([feature], widths, num_groups))
    return bundles
