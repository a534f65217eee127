"""DartMinHash (Christiani, 2020): signatures whose coordinates collide with probability equal to weighted Jaccard.

Each element has a (weight, rank) plane with random points, called darts, at a mean density of one per unit area. A
dart hits a weighted set if it lies below the set's weight for that element. Each dart is assigned to one signature
coordinate, which keeps its minimum-rank hit. All randomness comes from hashes, so darts are consistent across sets.

Filling k coordinates takes only about the first k ln k darts, so the cost per set is roughly k ln k plus its total
weight, compared with k per element for MinHash.
"""

import math

import numpy as np

from tripweave.llm.words import mix64, expand_group_indices

# CDF of the Poisson(1) dart count per unit square, scaled to the uint32 range.
_POISSON_CDF = np.cumsum(
    [2**32 / math.e / math.factorial(count) for count in range(11)]
).astype(np.uint32)
_NO_DART = np.iinfo(np.uint64).max
_RANK_BITS = 36


def _generate_darts(
    set_ids: np.ndarray,
    element_hashes: np.ndarray,
    weights: np.ndarray,
    max_ranks: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the set ID, rank and hash of every dart that hits a set below that set's maximum rank.

    Each element's region is split into strips of unit weight, and each strip into squares of unit rank.
    """
    element_idx, weight_offsets = expand_group_indices(
        np.ceil(weights).astype(np.int64)
    )
    strip_hashes = mix64(
        element_hashes[element_idx] + mix64(weight_offsets.view(np.uint64))
    )
    heights = weights[element_idx] - weight_offsets
    set_ids = set_ids[element_idx]
    strip_idx, rank_offsets = expand_group_indices(
        np.ceil(max_ranks).astype(np.int64)[set_ids]
    )
    square_hashes = mix64(strip_hashes[strip_idx] + rank_offsets.view(np.uint64))
    uniform_draws = square_hashes.astype(np.uint32)
    square_idx, dart_idx = expand_group_indices(
        sum((uniform_draws > bound).view(np.uint8) for bound in _POISSON_CDF)
    )

    dart_hashes = mix64(square_hashes[square_idx] + dart_idx.view(np.uint64))
    strip_idx = strip_idx[square_idx]
    ranks = (
        rank_offsets[square_idx] + (dart_hashes >> (64 - _RANK_BITS)) * 2.0**-_RANK_BITS
    )
    is_hit = (ranks < max_ranks[set_ids[strip_idx]]) & (
        (dart_hashes & 0xFFFFFF) * 2.0**-24 < heights[strip_idx]
    )
    return set_ids[strip_idx[is_hit]], ranks[is_hit], mix64(dart_hashes[is_hit])


def compute_signatures(
    set_ids: np.ndarray,
    element_hashes: np.ndarray,
    weights: np.ndarray,
    num_hashes: int,
) -> np.ndarray:
    """Compute a signature matrix with one row of `num_hashes` hashes per weighted set.

    Args:
        set_ids: Zero-based set ID of each element. Every set must be non-empty.
        element_hashes: 64-bit hashes, unique within each set.
        weights: Positive weights, ideally on the order of 1.
    """
    total_weights = np.bincount(set_ids, weights)
    signatures = np.full((len(total_weights), num_hashes), _NO_DART, np.uint64)
    target_darts = num_hashes * (math.log(num_hashes) + 2)
    while len(set_ids):
        dart_set_ids, ranks, dart_hashes = _generate_darts(
            set_ids, element_hashes, weights, target_darts / total_weights
        )
        flat_idx = dart_set_ids * num_hashes + (
            (dart_hashes >> 32) * num_hashes >> 32
        ).view(np.int64)
        min_ranks = np.full(signatures.size, np.inf)
        np.minimum.at(min_ranks, flat_idx, ranks)
        is_min_rank = ranks == min_ranks[flat_idx]
        np.minimum.at(
            signatures.reshape(-1), flat_idx[is_min_rank], dart_hashes[is_min_rank]
        )
        # Retry the few sets that still have an empty coordinate, doubling the rank limit.
        is_incomplete = (signatures == _NO_DART).any(axis=1)[set_ids]
        set_ids = set_ids[is_incomplete]
        element_hashes = element_hashes[is_incomplete]
        weights = weights[is_incomplete]
        target_darts = 2 * target_darts
    return signatures


def compute_band_hashes(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Hash each LSH band of consecutive coordinates. Each dart maps to one coordinate, so no band index is needed."""
    return (
        mix64(signatures)
        .reshape(len(signatures), num_bands, -1)
        .sum(axis=2)
        .view(np.int64)
    )
