"""Words, meaning runs of anything but ASCII white space: as columns, and as hashed spans of bytes in tasks."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from tapewatch.llm.arrays import (
    sliding_uint64,
    flatten_bytes,
    splitmix64,
    lengths_to_offsets,
    concat_ranges,
    find_true_runs,
)
from tapewatch.llm.columns import or_empty

# In the JVM's patterns, white space is exactly these six bytes.
WORD_PATTERN = r"\S+"
WHITE_SPACE = b" \t\n\v\f\r"

_LEADING_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


def words_of(text: Column | str) -> Column:
    return F.regexp_extract_all(or_empty(text), F.lit(WORD_PATTERN), 0)


def word_count(text: Column | str) -> Column:
    return F.size(words_of(text)).cast("long")


@dataclass(frozen=True)
class Words:
    """The words of some texts, with A to Z in lower case. ``offsets`` tell which words belong to which text."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, separators: bytes = WHITE_SPACE) -> "Words":
        data, offsets = flatten_bytes(texts)
        folding = bytes.maketrans(separators, b" " * len(separators)).lower()
        data = np.frombuffer(data.tobytes().translate(folding), np.uint8)
        starts, ends = find_true_runs(data != ord(" "), offsets)
        return cls(data, starts, ends - starts, np.searchsorted(starts, offsets))

    def hashes(self) -> np.ndarray:
        return hash_spans(self.data, self.starts, self.lengths)

    def prefixes(self, size: int) -> np.ndarray:
        """Each word's first ``size`` bytes, eight at most, as an integer."""
        return (
            sliding_uint64(self.data)[self.starts]
            & _LEADING_BYTE_MASKS[np.minimum(self.lengths, size)]
        )

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """The hashes and offsets of each text's runs of ``width`` words. Fewer words, but not none, make one run."""
        hashes = self.hashes()
        words = np.diff(self.offsets)
        counts = np.maximum(words - width + 1, words > 0)
        firsts = concat_ranges(self.offsets[:-1], counts)
        widths = np.repeat(words, counts)
        shingles = np.zeros(len(firsts), np.uint64)
        for place in range(width):
            following = hashes.take(firsts + place, mode="clip")
            shingles = np.where(
                place < widths, splitmix64(shingles) + following, shingles
            )
        return splitmix64(shingles), lengths_to_offsets(counts)


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """A 64-bit hash of all the bytes of each span, however long."""
    eights = sliding_uint64(data)
    hashes = splitmix64(eights[starts] & _LEADING_BYTE_MASKS[np.minimum(lengths, 8)])
    longer = np.flatnonzero(lengths > 8)
    counts = (lengths[longer] - 1) // 8
    span = np.repeat(longer, counts)
    skipped = 8 * concat_ranges(1, counts)
    chunks = (
        eights[starts[span] + skipped]
        & _LEADING_BYTE_MASKS[np.minimum(lengths[span] - skipped, 8)]
    )
    hashes[longer] += np.add.reduceat(
        splitmix64(chunks ^ splitmix64(skipped)), lengths_to_offsets(counts)[:-1]
    )
    return splitmix64(hashes + lengths.astype(np.uint64))
