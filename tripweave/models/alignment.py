"""Sequence alignment of a batch of timelines against a few cluster centres, run inside an executor task.

A timeline lists spells with their durations in minutes, as in home:480>travel:25>work:500. The module is pickled
by value for the executors, so it must not import anything from this package.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def unmatched_minutes(timelines: pa.Array, centres: Sequence[str]) -> np.ndarray:
    """Return the timeline-by-centre distance matrix: the minutes of both left unmatched by their optimal alignment.

    An alignment pairs spells of the same activity and preserves their order. A pair matches the minutes of its
    shorter spell. Runtime is proportional to the product of the spell counts, regardless of spell duration.
    """
    spells = pc.split_pattern(timelines, ">")
    parts = pc.split_pattern(spells.flatten(), ":")
    parent_indices = spells.value_parent_indices().to_numpy()
    activities = pc.list_element(parts, 0)
    minutes = pc.list_element(parts, 1).cast(pa.int64()).to_numpy()
    activity_minutes = {
        name.as_py(): minutes * np.asarray(pc.equal(activities, name))
        for name in activities.unique()
    }
    last_indices = np.flatnonzero(np.diff(parent_indices, append=-1))
    totals = np.diff(np.cumsum(minutes)[last_indices], prepend=0)
    # Offset each timeline by the total minutes before it, so one cumulative maximum covers the whole batch.
    offsets = (np.cumsum(totals) - totals)[parent_indices]

    distances = np.empty((len(timelines), len(centres)), np.int64)
    for centre_index, centre in enumerate(centres):
        matched, centre_total = offsets, 0
        for activity, duration in (spell.split(":") for spell in centre.split(">")):
            prev_matched = np.maximum(np.r_[0, matched[:-1]], offsets)
            paired = prev_matched + np.minimum(
                activity_minutes.get(activity, 0), int(duration)
            )
            matched = np.maximum.accumulate(np.maximum(matched, paired))
            centre_total += int(duration)
        distances[:, centre_index] = (
            totals + centre_total - 2 * (matched - offsets)[last_indices]
        )
    return distances


def medoid_costs(
    timelines: pa.Array, weights: np.ndarray, centres: Sequence[str], clusters: int
) -> np.ndarray:
    """Return three weighted distance sums per cluster and centre. The first `clusters` centres are the medoids.

    The sums are the cost of a cluster's members if they were all assigned to that centre, if it were added as
    another medoid, and if it were swapped with their current medoid.
    """
    distances = unmatched_minutes(timelines, centres)
    is_member = distances[:, :clusters].argmin(axis=1)[:, None] == np.arange(clusters)
    best = distances[:, :clusters].min(axis=1, keepdims=True)
    next_best = distances[:, :clusters].min(
        axis=1, keepdims=True, where=~is_member, initial=distances.max()
    )
    return (is_member.T * weights) @ np.stack(
        [distances, np.minimum(distances, best), np.minimum(distances, next_best)]
    )
