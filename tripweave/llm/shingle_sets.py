"""Sketches, similarity upper bounds and exact similarity for texts represented as weighted sets of word shingles.

A shingle's weight is its occurrence count. The similarity of two texts is the weighted Jaccard index: the sum of the
per-shingle minimum weights divided by the sum of the maximum weights.
"""

from collections.abc import Iterator, Sequence
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa

from tripweave.llm.columns import BatchResults
from tripweave.llm.dart_minhash import compute_band_hashes, compute_signatures
from tripweave.llm.words import (
    WordBatch,
    mix64,
    counts_to_offsets,
    expand_group_indices,
)

# With at least this many bits per shingle, a bitmap overestimates a similarity near 0.8 by about 0.01 or less.
BITS_PER_SHINGLE = 4


def _factorize_pairs(
    group_ids: np.ndarray, shingles: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Encode (group, shingle) pairs as integers, returning the codes and one input position per distinct code."""
    codes, uniques = pd.factorize(shingles + group_ids.view(np.uint64))
    positions = np.empty(len(uniques), np.int64)
    positions[codes] = np.arange(len(codes))
    return codes, positions


def compute_weighted_shingles(
    texts: pa.Array, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, hash and weight of each distinct shingle in each text."""
    text_ids, shingles = WordBatch(texts).shingles(width)
    codes, positions = _factorize_pairs(text_ids, shingles)
    return text_ids[positions], shingles[positions], np.bincount(codes)


def buckets(texts: pa.Array, width: int, bands: int, band_rows: int) -> BatchResults:
    hashes = compute_band_hashes(
        compute_signatures(*compute_weighted_shingles(texts, width), bands * band_rows),
        bands,
    )
    return {"buckets": pa.FixedSizeListArray.from_arrays(hashes.ravel(), bands)}


def similarities(left: pa.Array, right: pa.Array, width: int) -> BatchResults:
    text_ids, shingles = WordBatch(pa.concat_arrays([left, right])).shingles(width)
    pair_ids = text_ids % len(left)
    is_left = text_ids < len(left)
    codes, positions = _factorize_pairs(pair_ids, shingles)
    intersection = np.bincount(
        pair_ids[positions],
        np.minimum(np.bincount(codes, is_left), np.bincount(codes, ~is_left)),
    )
    return {"similarity": intersection / (np.bincount(pair_ids) - intersection)}


def parity_bitmaps(texts: pa.Array, width: int) -> BatchResults:
    """Compute each text's total shingle `weight` and a `bitmap` in which every shingle occurrence flips one bit.

    Shared occurrences cancel out, so the Hamming distance of two bitmaps is at most the weight of the texts' symmetric
    difference (Sandes, Teodoro and Melo, 2020). Lengths are powers of two, so bitmaps can be XOR-folded to match.
    """
    text_ids, shingles, weights = compute_weighted_shingles(texts, width)
    shingle_ids, occurrence_ids = expand_group_indices(weights)
    text_ids = text_ids[shingle_ids]
    total_weights = np.bincount(text_ids)
    sizes = np.maximum(
        1 << np.ceil(np.log2(total_weights * BITS_PER_SHINGLE)).astype(np.int64), 64
    )
    offsets = counts_to_offsets(sizes)
    bits = offsets[text_ids] + (
        mix64(shingles[shingle_ids] + occurrence_ids.view(np.uint64)).view(np.int64)
        & (sizes[text_ids] - 1)
    )
    packed = np.packbits(np.bincount(bits, minlength=offsets[-1]) & 1)
    return {
        "weight": total_weights,
        "bitmap": [bitmap.tobytes() for bitmap in np.split(packed, offsets[1:-1] // 8)],
    }


class TileMember(NamedTuple):
    """A text in one tile of an LSH bucket. `is_outsider` is true if it is not in the bucket's largest group."""

    node: int
    group: int
    weight: int
    bitmap: bytes
    is_outsider: bool
    is_probe: bool
    is_target: bool


def _xor_fold(bitmaps: np.ndarray, n_blocks: int) -> np.ndarray:
    return (
        bitmaps
        if bitmaps.shape[1] <= n_blocks
        else np.bitwise_xor.reduce(bitmaps.reshape(len(bitmaps), -1, n_blocks), 1)
    )


def iter_candidate_pairs(
    members: Sequence[TileMember], threshold: float, nearest_only: bool
) -> Iterator[tuple[int, int, float]]:
    """Yield (probe node, target node, bound) for cross-group pairs whose similarity upper bound meets `threshold`."""
    probes = [member for member in members if member.is_probe]
    targets = sorted(
        (member for member in members if member.is_target),
        key=lambda member: member.weight,
    )
    for _, same_size_targets in groupby(targets, key=lambda member: len(member.bitmap)):
        nodes, groups, weights, bitmaps, is_outsider, _, _ = zip(*same_size_targets)
        nodes, groups, weights, is_outsider = map(
            np.array, (nodes, groups, weights, is_outsider)
        )
        bitmaps = np.frombuffer(b"".join(bitmaps), np.uint64).reshape(len(nodes), -1)
        for probe in probes:
            if min(probe.weight / weights[0], weights[-1] / probe.weight) < threshold:
                continue
            probe_bitmap = _xor_fold(
                np.frombuffer(probe.bitmap, np.uint64)[None], bitmaps.shape[1]
            )
            hamming = np.bitwise_count(
                probe_bitmap ^ _xor_fold(bitmaps, probe_bitmap.shape[1])
            ).sum(axis=1, dtype=np.int64)
            min_distances = np.maximum(hamming, abs(weights - probe.weight))
            total_weights = weights + probe.weight
            # Pairs with both members outside the largest group occur twice, once with each as the probe.
            is_eligible = (groups != probe.group) & (
                nearest_only | ~is_outsider | (nodes > probe.node)
            )
            upper_bounds = (
                is_eligible
                * (total_weights - min_distances)
                / (total_weights + min_distances)
            )
            for target in (
                [upper_bounds.argmax()]
                if nearest_only
                else np.flatnonzero(upper_bounds >= threshold)
            ):
                if upper_bounds[target] >= threshold:
                    yield probe.node, nodes[target], upper_bounds[target]
