"""Build a suffix array over tokenized pages and use it to find substrings shared across pages."""

import numpy as np
import pandas as pd


def build_suffix_array(
    tokens: np.ndarray, page_ends: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort suffixes by their first `depth` tokens using prefix doubling (Manber and Myers, 1993).

    Returns the suffix positions in sorted order and an interval id for each. Equal prefixes share an interval id.

    Args:
        page_ends: The end offset of each token's page. Suffixes never cross a page boundary.
    """
    positions = np.arange(len(tokens))
    ranks, prefix_length = pd.factorize(tokens)[0], 1
    while True:
        step = min(prefix_length, depth - prefix_length)
        next_ranks = np.where(
            positions + step < page_ends, np.roll(ranks, -step) + 1, 0
        )
        keys = ranks * (len(tokens) + 1) + next_ranks
        suffixes = np.argsort(keys)
        interval_ids = np.cumsum(np.diff(keys[suffixes], prepend=-1) > 0) - 1
        ranks[suffixes] = interval_ids
        prefix_length += step
        if prefix_length == depth:
            return suffixes, interval_ids


def find_shared_substrings(
    tokens: np.ndarray, page_offsets: np.ndarray, length: int, min_pages: float
) -> np.ndarray:
    """Return one start position for each distinct substring of `length` tokens found in at least `min_pages` pages.

    A longer shared substring is covered exactly by its substrings of this length.
    """
    page_count = len(page_offsets) - 1
    page_ids = np.repeat(np.arange(page_count), np.diff(page_offsets))
    page_ends = page_offsets[page_ids + 1]
    suffixes, interval_ids = build_suffix_array(tokens, page_ends, length)
    is_candidate = (np.bincount(interval_ids)[interval_ids] >= min_pages) & (
        suffixes + length <= page_ends[suffixes]
    )
    interval_page_keys = np.unique(
        interval_ids[is_candidate] * page_count + page_ids[suffixes[is_candidate]]
    )
    candidate_intervals, pages_per_interval = np.unique(
        interval_page_keys // page_count, return_counts=True
    )
    return suffixes[
        np.searchsorted(
            interval_ids, candidate_intervals[pages_per_interval >= min_pages]
        )
    ]
