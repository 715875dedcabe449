"""Compute anchors and find duplicate windows in the document passages of a single task.

A window is a fixed-length byte string. Its anchor is the minimum hash over its substrings of half that length
(winnowing: Schleimer, Wilkerson and Aiken, 2003). Identical windows have the same anchor, and adjacent windows
usually share one, so the anchors form a compact set of fingerprints that misses no duplicates.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from gatehouse.llm.arrays import (
    GOLDEN_RATIO_64,
    changes,
    sliding_uint64_view,
    groups,
    concat_ranges,
    find_runs,
    mix64,
)
from gatehouse.llm.suffix_array import iter_suffix_buckets

# A run of ``count`` consecutive windows from byte ``start`` of row ``key``. ``tag`` holds their anchor or block.
WINDOW_RUN_DTYPE = np.dtype(
    [("tag", "<i8"), ("start", "<i4"), ("count", "<i4"), ("key", "<i8")]
)


class Passage(NamedTuple):
    """A byte slice of a row starting at ``offset``. ``key`` distinguishes different texts with the same ``doc_id``."""

    block: int
    doc_id: int
    key: int
    offset: int
    data: bytes


class PassageBatch:
    """Concatenated passages, each at least one window long. Windows are identified by their position in ``data``."""

    def __init__(self, passages: Sequence[Passage], window_size: int):
        self.passages, self.window = passages, window_size
        self.data = b"".join(passage.data for passage in passages)
        metadata = np.array(
            [
                (doc_id, key, offset, len(data))
                for _, doc_id, key, offset, data in passages
            ],
            np.int64,
        )
        self.doc_ids, self.keys, self.offsets, self.sizes = metadata.reshape(-1, 4).T
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.passage_at = np.repeat(
            np.arange(len(passages), dtype=np.int32), self.sizes
        )
        self.is_window = np.ones(len(self.data), bool)
        self.is_window[
            np.subtract.outer(self.starts + self.sizes, np.arange(1, window_size))
        ] = False

    def repeats(self) -> np.ndarray:
        """Return a mask of the windows that also occur in a document with a smaller ID.

        Relies on identical windows being adjacent in the suffix array.
        """
        words = sliding_uint64_view(self.data).view(np.uint64)
        is_duplicate = np.zeros(len(self.data), bool)
        for suffixes in iter_suffix_buckets(self.data, self.is_window):
            change_masks = [
                changes(words[offset:][suffixes])
                for offset in _word_offsets(self.window)
            ]
            starts, sizes = groups(np.logical_or.reduce(change_masks))
            doc_ids = self.doc_ids[self.passage_at[suffixes]]
            is_duplicate[suffixes] = doc_ids > np.repeat(
                np.minimum.reduceat(doc_ids, starts), sizes
            )
        return is_duplicate

    def spans(self, mask: np.ndarray) -> dict[str, np.ndarray]:
        """Return the row-relative byte span of each run of windows selected by ``mask``."""
        starts, counts = find_runs(mask)
        indices, offsets = self._locate(starts)
        return {
            "doc_id": self.doc_ids[indices],
            "key": self.keys[indices],
            "start": offsets,
            "end": offsets + counts + self.window - 1,
        }

    def cut(self, mask: np.ndarray) -> list[Passage]:
        """Extract one passage for each run of windows selected by ``mask``."""
        starts, counts = find_runs(mask)
        indices, offsets = self._locate(starts)
        runs = zip(
            indices.tolist(),
            offsets.tolist(),
            starts.tolist(),
            (starts + counts + self.window - 1).tolist(),
        )
        return [
            Passage(*self.passages[i][:3], offset, self.data[start:end])
            for i, offset, start, end in runs
        ]

    def settle(
        self, hot_anchors: np.ndarray
    ) -> tuple[dict[str, np.ndarray], np.ndarray]:
        """Return the duplicate spans within this batch and the runs of unresolved windows, tagged by anchor.

        Deduplicating locally means that even text shared by a third of all documents is emitted only once per task.
        """
        anchors, starts, counts = self._anchors(hot_anchors)
        order = np.argsort(anchors)
        _, sizes = groups(changes(anchors[order]))
        candidate_runs = np.sort(order[np.repeat(sizes > 1, sizes)])
        mask = np.zeros(len(self.data), bool)
        mask[concat_ranges(starts[candidate_runs], counts[candidate_runs])] = True
        candidates = PassageBatch(self.cut(mask), self.window)
        is_duplicate = candidates.repeats()

        is_unresolved = np.ones(len(anchors), bool)
        first_windows = np.cumsum(counts[candidate_runs]) - counts[candidate_runs]
        is_unresolved[candidate_runs] = ~np.logical_and.reduceat(
            is_duplicate[candidates.is_window], first_windows
        )
        indices, offsets = self._locate(starts[is_unresolved])
        fields = [
            anchors[is_unresolved],
            offsets,
            counts[is_unresolved],
            self.keys[indices],
        ]
        return candidates.spans(is_duplicate), np.asarray(
            np.rec.fromarrays(fields, WINDOW_RUN_DTYPE)
        )

    def _anchors(
        self, hot_anchors: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the anchor, start position and length of each run of windows that share an anchor.

        A window whose anchor is in the sorted array ``hot_anchors`` uses its own hash instead. This avoids the skew
        caused by a common phrase sending all of its different contexts to the same key.
        """
        anchor_at = np.zeros(len(self.data), np.int64)
        for start, passage in zip(self.starts.tolist(), self.passages):
            minima = _window_minima(passage.data, self.window)
            anchor_at[start : start + len(minima)] = minima
        starts, counts = self._runs_of(anchor_at)
        if len(hot_anchors):
            is_hot = (
                hot_anchors[
                    np.searchsorted(hot_anchors, anchor_at[starts]) % len(hot_anchors)
                ]
                == anchor_at[starts]
            )
            windows = concat_ranges(starts[is_hot], counts[is_hot])
            words = sliding_uint64_view(self.data).view(np.uint64)
            anchor_at[windows] = _combine_hashes(
                [
                    mix64(words[offset:][windows])
                    for offset in _word_offsets(self.window)
                ]
            )
            starts, counts = self._runs_of(anchor_at)
        return anchor_at[starts], starts, counts

    def _runs_of(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        starts, counts = groups(changes(values) | changes(self.is_window))
        return starts[self.is_window[starts]], counts[self.is_window[starts]]

    def _locate(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        indices = self.passage_at[positions]
        return indices, positions - self.starts[indices] + self.offsets[indices]


def _window_minima(data: bytes, window_size: int) -> np.ndarray:
    ngram_size = window_size // 2
    hashes = mix64(sliding_uint64_view(data).astype(np.uint64))
    minima = _combine_hashes(
        [
            hashes[offset : offset + len(data) - ngram_size + 1]
            for offset in _word_offsets(ngram_size)
        ]
    )
    covered = 1
    while step := min(covered, window_size - ngram_size + 1 - covered):
        minima = np.minimum(minima[:-step], minima[step:])
        covered = covered + step
    return minima


def _word_offsets(length: int) -> list[int]:
    """Return the offsets of the 8-byte words that cover a string of ``length`` bytes."""
    return [*range(0, length - 8, 8), length - 8]


def _combine_hashes(hashes: list[np.ndarray]) -> np.ndarray:
    combined = hashes[0] * GOLDEN_RATIO_64
    for next_hash in hashes[1:]:
        combined += next_hash
        combined *= GOLDEN_RATIO_64
    return combined.view(np.int64)
