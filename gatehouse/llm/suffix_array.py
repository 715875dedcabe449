"""Blockwise suffix sorting with a difference cover (Kärkkäinen, "Fast BWT in small space", 2007).

Suffixes starting at difference cover positions are ranked first. For any two positions, some offset smaller than the
period shifts both into the cover, so suffixes that match for a full period can be ordered by comparing two ranks,
regardless of their common prefix length. The suffix array is produced bucket by bucket and never fully materialised.
"""

from collections.abc import Iterator

import numpy as np

from gatehouse.llm.arrays import changes, sliding_uint64_view, groups

# Every residue modulo the period is the difference of two members of the cover.
PERIOD = 32
DIFFERENCE_COVER = (0, 1, 2, 3, 7, 11, 19)

BUCKET_SIZE = 40_000

_RESIDUE_MASK = PERIOD - 1
_COVER_INDEX = np.searchsorted(DIFFERENCE_COVER, np.arange(PERIOD))
_IS_IN_COVER = np.isin(
    np.add.outer(np.arange(PERIOD), np.arange(PERIOD)) % PERIOD, DIFFERENCE_COVER
)
_COMMON_COVER_OFFSET = np.argmax(_IS_IN_COVER[:, None] & _IS_IN_COVER[None, :], axis=2)


def iter_suffix_buckets(
    data: bytes, mask: np.ndarray, bucket_size: int = BUCKET_SIZE
) -> Iterator[np.ndarray]:
    """Yield the positions selected by ``mask`` in suffix order, one bucket at a time.

    Suffixes with the same two-byte prefix share a bucket, so a bucket may exceed ``bucket_size``.
    """
    words = sliding_uint64_view(data, padding=PERIOD)
    ranks = _cover_ranks(words, len(data))
    prefixes = np.ndarray(len(data), ">u2", data + bytes(2), strides=(1,)).astype(
        np.uint16
    )
    bucket_by_prefix = (
        np.cumsum(np.bincount(prefixes[mask], minlength=2**16)) // bucket_size
    ).astype(np.int32)
    bucket_by_position = np.where(mask, bucket_by_prefix[prefixes], np.int32(-1))
    for bucket in bucket_by_prefix[changes(bucket_by_prefix)]:
        if len(positions := np.flatnonzero(bucket_by_position == bucket)):
            yield _break_ties(*_sort_by_period(words, positions), ranks)


def _sort_by_period(
    words: np.ndarray, positions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort suffixes by at least their first ``PERIOD`` bytes and flag the start of each tied group."""
    keys = words[positions].astype(np.uint64)
    order = np.argsort(keys)
    positions = positions[order]
    is_group_start = changes(keys[order])
    # Each subsequent sort key packs the suffix's group ID with as many of its next bytes as fit in 64 bits.
    width = (64 - len(positions).bit_length()) // 8
    for depth in range(8, PERIOD, width):
        keys = (
            np.cumsum(is_group_start, dtype=np.uint64) << 8 * width
            | words[depth:][positions] >> 64 - 8 * width
        )
        order = np.argsort(keys, kind="stable")
        positions = positions[order]
        is_group_start = changes(keys[order])
    return positions, is_group_start


def _cover_ranks(words: np.ndarray, size: int) -> np.ndarray:
    """Rank the difference cover suffixes by prefix doubling and return the ranks in text order.

    Positions past the end get decreasing negative ranks, so a suffix sorts before any longer suffix it is a prefix of.
    """
    sample = np.add.outer(np.arange(0, size, PERIOD), DIFFERENCE_COVER).ravel()
    positions, is_group_start = _sort_by_period(words, sample[sample < size])
    count = len(positions)
    ranks = -np.arange(2 * (count + len(DIFFERENCE_COVER)), dtype=np.int32)
    sample_indices = _sample_index(positions)
    slots = np.arange(count)
    step = len(DIFFERENCE_COVER)
    while len(sample_indices):
        starts, sizes = groups(is_group_start)
        ranks[sample_indices] = np.repeat(slots[starts], sizes)
        tied = _tied_indices(is_group_start)
        sample_indices = sample_indices[tied]
        slots = slots[tied]
        keys = (ranks[sample_indices].astype(np.int64) << 32) + ranks[
            sample_indices + step
        ]
        order = np.argsort(keys, kind="stable")
        sample_indices = sample_indices[order]
        is_group_start = changes(keys[order])
        step = 2 * step
    return ranks


def _break_ties(
    positions: np.ndarray, is_group_start: np.ndarray, ranks: np.ndarray
) -> np.ndarray:
    """Quicksort all tied groups at once, comparing each suffix with its group's pivot by their cover ranks."""
    rng = np.random.default_rng(0)
    slots = np.arange(len(positions))
    while len(tied := _tied_indices(is_group_start)):
        slots = slots[tied]
        tied_positions = positions[slots]
        starts, sizes = groups(is_group_start[tied])
        pivots = np.repeat(
            tied_positions[starts + (sizes * rng.random()).astype(int)], sizes
        )
        offsets = _COMMON_COVER_OFFSET[
            tied_positions & _RESIDUE_MASK, pivots & _RESIDUE_MASK
        ]
        comparison = np.sign(
            ranks[_sample_index(tied_positions + offsets)]
            - ranks[_sample_index(pivots + offsets)]
        )
        keys = np.repeat(3 * starts, sizes) + comparison
        order = np.argsort(keys, kind="stable")
        positions[slots], is_group_start = tied_positions[order], changes(keys[order])
    return positions


def _sample_index(positions: np.ndarray) -> np.ndarray:
    return (
        positions // PERIOD * len(DIFFERENCE_COVER)
        + _COVER_INDEX[positions & _RESIDUE_MASK]
    )


def _tied_indices(is_group_start: np.ndarray) -> np.ndarray:
    """Return the indices of all elements in groups of two or more."""
    return np.flatnonzero(~(is_group_start & np.append(is_group_start[1:], True)))
