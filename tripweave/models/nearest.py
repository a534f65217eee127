"""Nearest-neighbour search over one tile of travel profiles, run inside an executor task.

The module is pickled by value for the executors, so it must not import anything from this package.
"""

import numpy as np


def nearest_pairs(
    queries: np.ndarray, donors: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the query index, donor index and Manhattan distance of each query's nearest donors, including ties.

    The difference between two profiles' totals is a lower bound on their distance. Donors are scanned in increasing
    order of that bound, and a query is pruned once the bound exceeds its best distance so far.
    """
    min_distances = np.full(len(queries), np.iinfo(np.int64).max)
    candidates = []
    query_totals = queries.sum(axis=1)
    donor_totals = donors.sum(axis=1)
    donors_by_total = {
        total: np.flatnonzero(donor_totals == total)
        for total in np.unique(donor_totals)
    }
    for query_total in np.unique(query_totals):
        rows = np.flatnonzero(query_totals == query_total)
        for donor_total in sorted(
            donors_by_total, key=lambda total: abs(total - query_total)
        ):
            rows, columns = (
                rows[min_distances[rows] >= abs(donor_total - query_total)],
                donors_by_total[donor_total],
            )
            if not len(rows):
                break
            distances = sum(
                abs(x[:, None] - y) for x, y in zip(queries[rows].T, donors[columns].T)
            )
            min_distances[rows] = np.minimum(min_distances[rows], distances.min(axis=1))
            row, column = np.nonzero(distances == min_distances[rows, None])
            candidates.append(
                np.array([rows[row], columns[column], distances[row, column]])
            )
    pairs = np.hstack(candidates)
    return tuple(pairs[:, pairs[2] == min_distances[pairs[0]]])
