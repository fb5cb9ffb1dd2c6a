"""Minimizer-based partitioning that co-locates identical text windows without shuffling each one individually.

A *window* is a fixed-length substring of a text. Its *anchor* is the substring within it that starts at the eight
bytes with the lowest hash (a minimizer), so identical windows have the same anchor at the same offset. Consecutive
windows that share an anchor form a *piece*, which is shuffled as a single string. A piece with a unique anchor
contains no duplicate windows and does not need to be shuffled.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tapewatch.llm.arrays import (
    sliding_uint64,
    find_run_offsets,
    flatten_bytes,
    list_array,
    find_true_runs,
)
from tapewatch.llm.suffix_sort import first_difference
from tapewatch.llm.words import hash_spans

# ``places`` holds bit-packed ``Pieces``. Each span stores its start in the high 32 bits and its end in the low 32.
ANCHOR_SUMMARY_SCHEMA = (
    "anchors ARRAY<BIGINT>, places ARRAY<BIGINT>, periodic_spans ARRAY<BIGINT>"
)

SHORTEST_WINDOW, LONGEST_WINDOW = 8, 0xFFFF

_MAX_ANCHOR_BYTES = 64
_WINDOW_BATCH_SIZE = 1 << 16


class Pieces(NamedTuple):
    """Parallel arrays of each piece's start position, window count and relative anchor offset (``leads``)."""

    starts: np.ndarray
    windows: np.ndarray
    leads: np.ndarray

    @classmethod
    def unpack(cls, packed: np.ndarray) -> "Pieces":
        return cls(packed >> 32, (packed >> 16) & 0xFFFF, packed & 0xFFFF)

    def pack(self) -> np.ndarray:
        return self.starts << 32 | self.windows << 16 | self.leads


@dataclass(frozen=True)
class AnchorSplitter:
    """Splits texts into pieces: runs of ``length``-byte windows that share an anchor."""

    length: int

    @property
    def anchor_bytes(self) -> int:
        return max(SHORTEST_WINDOW, min(_MAX_ANCHOR_BYTES, self.length // 2))

    def summarize(self, texts: pa.Array) -> pa.Array:
        """Return each text's anchor hashes, pieces and detected periodic spans, per ``ANCHOR_SUMMARY_SCHEMA``."""
        data, offsets = flatten_bytes(texts)
        batches = [
            self._slab(data, offsets, start)
            for start in range(0, len(data) - self.length + 1, _WINDOW_BATCH_SIZE)
        ]
        columns = [np.concatenate(parts) for parts in zip(*batches)] or [
            np.zeros(0, np.int64)
        ] * 5
        piece_text_ids, hashes, packed, span_text_ids, spans = columns
        piece_offsets, span_offsets = (
            np.searchsorted(ids, np.arange(len(texts) + 1))
            for ids in (piece_text_ids, span_text_ids)
        )
        fields = (
            list_array(hashes, piece_offsets),
            list_array(packed, piece_offsets),
            list_array(spans, span_offsets),
        )
        return pa.StructArray.from_arrays(
            fields, ["anchors", "places", "periodic_spans"]
        )

    def _slab(
        self, data: np.ndarray, offsets: np.ndarray, start: int
    ) -> tuple[np.ndarray, ...]:
        """Summarize one batch of windows beginning at ``start``.

        Periodic text produces one piece per period. All pieces in a run of identical pieces are known duplicates,
        so only the first is kept for comparison with other texts.
        """
        data = data[start : start + _WINDOW_BATCH_SIZE + self.length - 1]
        offsets = offsets - start
        text_ids, pieces = self._pieces(data, offsets)
        is_repeat = self._echoes(data, text_ids, pieces)
        keep_mask = ~is_repeat
        relative = pieces._replace(starts=pieces.starts - offsets[text_ids])
        hashes = hash_spans(
            data,
            (pieces.starts + pieces.leads)[keep_mask],
            np.full(keep_mask.sum(), self.anchor_bytes),
        )

        first_idx, last_idx = (
            bound - 1
            for bound in find_true_runs(is_repeat, np.array([0, len(is_repeat)]))
        )
        spans = relative.starts[first_idx] << 32 | (
            relative.starts[last_idx] + relative.windows[last_idx] + self.length - 1
        )
        return (
            text_ids[keep_mask],
            hashes.view(np.int64),
            relative.pack()[keep_mask],
            text_ids[first_idx],
            spans,
        )

    def _pieces(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, Pieces]:
        """Return the text indices and their pieces, excluding windows that cross a text boundary."""
        anchor_positions = self._anchor_positions(data)
        text_bounds = np.concatenate([offsets, offsets - self.length + 1]).clip(
            0, len(anchor_positions)
        )
        split_points = np.sort(
            np.concatenate([find_run_offsets(anchor_positions), text_bounds])
        )
        starts = split_points[:-1]
        window_counts = np.diff(split_points)
        text_ids = np.searchsorted(offsets, starts, side="right") - 1
        is_valid = (window_counts > 0) & (starts + self.length <= offsets[text_ids + 1])
        starts = starts[is_valid]
        return text_ids[is_valid], Pieces(
            starts, window_counts[is_valid], anchor_positions[starts] - starts
        )

    def _anchor_positions(self, data: np.ndarray) -> np.ndarray:
        """Return each window's anchor position, using a sliding minimum of (hash, position) computed by doubling."""
        n_candidates = self.length - self.anchor_bytes + 1
        keys = sliding_uint64(data)[: len(data) - self.anchor_bytes + 1] + np.uint64(
            0x9E3779B97F4A7C15
        )
        keys *= np.uint64(0xBF58476D1CE4E5B9)
        keys &= np.uint64(0xFFFFFFFF00000000)
        keys |= np.arange(len(keys), dtype=np.uint64)
        width = 1
        while step := min(width, n_candidates - width):
            keys = np.minimum(keys[:-step], keys[step:])
            width += step
        return keys.astype(np.uint32)

    def _echoes(
        self, data: np.ndarray, text_ids: np.ndarray, pieces: Pieces
    ) -> np.ndarray:
        """Return a mask of pieces identical to the previous piece in the same text.

        Comparing the first and last windows is sufficient because together they cover the whole piece.
        """
        starts, window_counts, anchor_offsets = pieces
        matches = 1 + np.flatnonzero(
            (np.diff(text_ids) == 0)
            & (np.diff(window_counts) == 0)
            & (np.diff(anchor_offsets) == 0)
        )
        for pos in (starts, starts + window_counts - 1):
            matches = matches[
                first_difference(data, pos[matches - 1], pos[matches], self.length)
                == 8 * self.length
            ]
        is_repeat = np.zeros(len(starts), bool)
        is_repeat[matches] = True
        return is_repeat
