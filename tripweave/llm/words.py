"""Vectorized word splitting and word-range hashing for text batches, using NumPy to avoid a Python object per word."""

from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = ord(" ")
WHITE_SPACE = b" \t\n\v\f\r"
ASCII_NON_ALPHANUMERICS = bytes(code for code in range(128) if not chr(code).isalnum())

_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)
_ROLLING_HASH_BASE = 0x9E3779B97F4A7C15


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix 64-bit integers with the bijective SplitMix64 finalizer (Steele, Lea and Flood, 2014)."""
    mixed = values ^ (values >> 30)
    mixed *= 0xBF58476D1CE4E5B9
    mixed ^= mixed >> 27
    mixed *= 0x94D049BB133111EB
    mixed ^= mixed >> 31
    return mixed


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert consecutive group sizes to start offsets, followed by the total size."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def expand_group_indices(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand consecutive group sizes into each item's group index and position within that group."""
    group_ids = np.repeat(np.arange(len(counts)), counts)
    return group_ids, np.arange(len(group_ids)) - counts_to_offsets(counts)[group_ids]


def group_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(counts_to_offsets(values)[offsets])


def ranges_to_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a boolean mask of length `size` marking the positions covered by any of the half-open ranges."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0


def mask_to_ranges(
    mask: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the maximal half-open ranges of true values in `mask`, split at `offsets`."""
    continues_run = np.zeros(len(mask) + 1, bool)
    continues_run[1:-1] = mask[:-1] & mask[1:]
    continues_run[offsets] = False
    return (
        np.flatnonzero(mask & ~continues_run[:-1]),
        np.flatnonzero(mask & ~continues_run[1:]) + 1,
    )


def group_into_lists(
    values: pa.Array | np.ndarray, group_ids: np.ndarray, n_groups: int
) -> pa.Array:
    """Collect values into one list per group. The input must be sorted by group id."""
    return pa.ListArray.from_arrays(
        np.searchsorted(group_ids, np.arange(n_groups + 1)).astype(np.int32), values
    )


def encode_utf8(texts: pa.Array, terminator: bytes = b"") -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes and offsets of the texts, each followed by `terminator`. Nulls count as empty."""
    empty, suffix = (pa.scalar(value, pa.large_binary()) for value in (b"", terminator))
    joined = pc.binary_join_element_wise(
        texts.cast(pa.large_binary()).fill_null(empty), suffix, empty
    )
    _, offsets, data = joined.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1)
    return data.to_pybytes()[: offsets[-1]], offsets


class WordBatch:
    """A batch of texts split into words on runs of `separators`, with ASCII letters lowercased.

    Attributes:
        data: The original bytes, with a newline appended to each text.
        folded: The same bytes lowercased, with every separator replaced by a space.
        text_offsets: The byte offset of each text.
        starts, ends: The byte range of each word.
        offsets: The index of each text's first word, followed by the total word count.
        counts: The number of words in each text.
    """

    def __init__(self, texts: pa.Array, separators: bytes = WHITE_SPACE):
        self.data, self.text_offsets = encode_utf8(texts, b"\n")
        translation_table = bytes.maketrans(separators, b" " * len(separators)).lower()
        self.folded = np.frombuffer(self.data.translate(translation_table), np.uint8)
        boundaries = np.flatnonzero(np.diff(self.folded != SPACE, prepend=False))
        self.starts = boundaries[0::2]
        self.ends = boundaries[1::2]
        self.offsets = np.searchsorted(self.starts, self.text_offsets)
        self.counts = np.diff(self.offsets)

    def __len__(self) -> int:
        return len(self.starts)

    @property
    def original(self) -> np.ndarray:
        return np.frombuffer(self.data, np.uint8)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text containing each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, computed in 8-byte chunks."""
        padded = np.concatenate([self.folded, np.zeros(8, np.uint8)])
        chunks = np.ndarray(len(self.folded), "<u8", padded, strides=(1,))
        lengths = self.ends - self.starts
        hashes = mix64(chunks[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        long_word_ids = np.flatnonzero(lengths > 8)
        word_ids, chunk_ids = expand_group_indices((lengths[long_word_ids] - 1) // 8)
        word_ids = long_word_ids[word_ids]
        chunk_starts = self.starts[word_ids] + 8 * (chunk_ids + 1)
        chunk_hashes = mix64(
            chunks[chunk_starts]
            & _LOW_BYTE_MASKS[np.minimum(self.ends[word_ids] - chunk_starts, 8)]
        )
        np.add.at(hashes, word_ids, mix64(chunk_hashes + chunk_ids.view(np.uint64)))
        return mix64(hashes + lengths.view(np.uint64))

    def run_hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return a 64-bit polynomial hash of each half-open word range, independent of its position in the batch."""
        powers = np.cumprod(np.full(len(self), _ROLLING_HASH_BASE, np.uint64))
        inverse_powers = np.cumprod(
            np.full(len(self) + 1, pow(_ROLLING_HASH_BASE, -1, 2**64), np.uint64)
        )
        prefix_sums = np.concatenate(
            [np.zeros(1, np.uint64), np.cumsum(self.hashes * powers)]
        )
        return mix64((prefix_sums[ends] - prefix_sums[starts]) * inverse_powers[starts])

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and hash of every `width`-word shingle. A shorter or empty text yields one shingle."""
        text_ids, positions = expand_group_indices(
            np.maximum(self.counts - width + 1, 1)
        )
        starts = self.offsets[text_ids] + positions
        return text_ids, self.run_hashes(
            starts, starts + np.minimum(self.counts, width)[text_ids]
        )

    def ends_line(self) -> np.ndarray:
        """Return a boolean mask marking the last word of each line."""
        is_last = np.zeros(len(self) + 1, bool)
        is_last[
            np.searchsorted(self.starts, np.flatnonzero(self.original == ord("\n")))
        ] = True
        return is_last[1:]

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Convert sorted word ranges to one list of `SPAN_SCHEMA` structs per text.

        Each struct holds zero-based code point offsets into the original text, the first word index and the word count.
        """
        text_ids = self.owners[starts]
        continuation_offsets = np.flatnonzero((self.original & 0xC0) == 0x80)
        text_start, start, end = (
            byte_offsets - np.searchsorted(continuation_offsets, byte_offsets)
            for byte_offsets in (
                self.text_offsets[text_ids],
                self.starts[starts],
                self.ends[ends - 1],
            )
        )
        fields = [
            start - text_start,
            end - text_start,
            starts - self.offsets[text_ids],
            ends - starts,
        ]
        spans = pa.StructArray.from_arrays(
            fields, ["start", "end", "first_word", "n_words"]
        )
        return group_into_lists(spans, text_ids, len(self.counts))


SPAN_SCHEMA = "struct<start bigint, end bigint, first_word bigint, n_words bigint>"
