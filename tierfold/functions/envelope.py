"""Lower-envelope search for the cluster with the lowest z-score in one dimension.

Each cluster's z-score, ``|x - centroid| / sigma``, is V-shaped in ``x``. With clusters sorted by
centroid, the distance to a range divided by its largest sigma is a lower bound on its z-scores.
A branch-and-bound search avoids a full scan by bisecting the ranges and pruning those that cannot
beat a cluster already seen. The bound holds under floating-point rounding, so the result matches
a full scan exactly, including ties. Computed breakpoints would not guarantee this.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from tierfold.functions.arrays import may_overflow

LINE_DTYPE = np.dtype([("centroid", float), ("sigma", float), ("id", np.int64)])

# A range of consecutive clusters: its min and max centroid, and two representatives, the cluster
# with the largest sigma ("widest") and the one with the lowest id ("first").
RANGE_DTYPE = np.dtype(
    [("low", float), ("high", float), ("widest", LINE_DTYPE), ("first", LINE_DTYPE)]
)

# Above this many candidate ranges, the search processes half of its values at a time.
MAX_OPEN = 1 << 16


def build_leaf_ranges(
    centroids: np.ndarray, sigmas: np.ndarray, ids: np.ndarray
) -> np.ndarray:
    """Build one range per cluster, sorted by centroid."""
    ranges = np.empty(len(ids), RANGE_DTYPE)
    ranges["low"] = ranges["high"] = centroids
    ranges["widest"] = ranges["first"] = np.rec.fromarrays(
        [centroids, sigmas, ids], dtype=LINE_DTYPE
    )
    return ranges[np.lexsort((sigmas, centroids))]


@may_overflow
def z_of(values: np.ndarray, lines: np.ndarray) -> np.ndarray:
    return np.abs(values - lines["centroid"]) / lines["sigma"]


class Envelope:
    """A binary tree over sorted ranges, where each layer merges pairs from the layer below."""

    def __init__(self, ranges: np.ndarray):
        self.layers = [ranges]
        while len(ranges) > 1:
            padded = np.append(ranges, ranges[-1:]) if len(ranges) % 2 else ranges
            ranges, right = padded[::2].copy(), padded[1::2]
            ranges["high"] = right["high"]
            for field, is_better in (
                ("widest", right["widest"]["sigma"] > ranges["widest"]["sigma"]),
                ("first", right["first"]["id"] < ranges["first"]["id"]),
            ):
                ranges[field][is_better] = right[field][is_better]
            self.layers.append(ranges)

    def contenders(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Find the candidate ranges that may contain each value's best cluster.

        Returns parallel arrays of row indices and range indices, ordered by row. If every range
        holds a single cluster, each value has exactly one candidate: its best cluster.
        """
        rows = np.arange(len(values))
        candidates = self._narrow(
            values, rows, np.zeros_like(rows), len(self.layers) - 1
        )
        return tuple(map(np.concatenate, zip((rows[:0], rows[:0]), *candidates)))

    def _narrow(
        self, values: np.ndarray, rows: np.ndarray, places: np.ndarray, layer: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        while layer and len(rows):
            if len(rows) > MAX_OPEN and rows[0] < rows[-1]:
                split = rows.searchsorted((rows[0] + rows[-1]) // 2, "right")
                yield from self._narrow(values, rows[:split], places[:split], layer)
                rows, places = rows[split:], places[split:]
                continue
            layer -= 1
            rows = rows.repeat(2)
            places = (2 * places[:, None] + [0, 1]).ravel()
            in_bounds = places < len(self.layers[layer])
            rows, places = rows[in_bounds], places[in_bounds]
            is_candidate = _may_win(values[rows], rows, self.layers[layer][places])
            rows = rows[is_candidate]
            places = places[is_candidate]
        yield rows, places


@may_overflow
def _may_win(values: np.ndarray, rows: np.ndarray, ranges: np.ndarray) -> np.ndarray:
    """Return a mask of the ranges that could match or beat their row's best representative."""
    row_starts = np.flatnonzero(np.diff(rows, prepend=-1))

    def min_per_row(per_range: np.ndarray) -> np.ndarray:
        return np.minimum.reduceat(per_range, row_starts).repeat(
            np.diff(row_starts, append=len(rows))
        )

    representatives = ranges["widest"], ranges["first"]
    scores = [z_of(values, lines) for lines in representatives]
    best_z = min_per_row(np.minimum(*scores))
    sentinel_id = np.iinfo(np.int64).max
    tied_ids = (
        np.where(z == best_z, lines["id"], sentinel_id)
        for z, lines in zip(scores, representatives)
    )
    best_id = min_per_row(np.minimum(*tied_ids))
    distance = np.abs(values - np.clip(values, ranges["low"], ranges["high"]))
    lower_bound = distance / ranges["widest"]["sigma"]
    return (lower_bound < best_z) | (
        (lower_bound == best_z) & (ranges["first"]["id"] <= best_id)
    )
