"""A compressed n-gram trie that supports batched lookups without decompression.

The layout follows Pibiri and Venturini, "Efficient Data Structures for Massive N-Gram Datasets" (2017).
Within a level, the child pointers are monotonic. So are the child labels, once each sibling group is offset
by the last stored label before it. Both sequences are Elias-Fano encoded.

A trie is serialized as a sequence of length-prefixed arrays of 64-bit words.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from strongroom.llm.arrays import lengths_to_offsets

_MAGIC = int.from_bytes(b"NGTRIE01", "little")
_SAMPLE_STEP = 16
# Lookup table of set-bit positions for each byte value, least significant first.
_SET_BITS = np.argsort(
    1 - (np.arange(256)[:, None] >> np.arange(8) & 1), axis=1, kind="stable"
).ravel()

Arrays = Iterator[np.ndarray]


@dataclass(frozen=True)
class PackedInts:
    """Bit-packed integers, stored as offsets from the minimum value in `width` bits each (at most 56)."""

    least: int
    width: int
    words: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray) -> "PackedInts":
        min_value = int(values.min()) if len(values) else 0
        deltas = (values - min_value).astype(np.uint64)
        width = int(deltas.max(initial=0)).bit_length()
        bit_offsets = np.arange(len(values)) * width
        word_idx = bit_offsets >> 6
        shift = (bit_offsets & 63).view(np.uint64)
        words = np.zeros(len(values) * width // 64 + 2, np.uint64)
        np.add.at(words, word_idx, deltas << shift)
        np.add.at(words, word_idx + 1, deltas >> (64 - shift))
        return cls(min_value, width, words)

    def __getitem__(self, indices: np.ndarray) -> np.ndarray:
        bit_offsets = indices * self.width
        unaligned_words = np.ndarray(
            self.words.nbytes - 7, "<i8", self.words, strides=1
        )
        return (
            unaligned_words[bit_offsets >> 3] >> (bit_offsets & 7)
            & (1 << self.width) - 1
        ) + self.least

    def arrays(self) -> list[np.ndarray]:
        return [np.array([self.least, self.width], np.int64), self.words]

    @classmethod
    def read(cls, arrays: Arrays) -> "PackedInts":
        return cls(*next(arrays).view(np.int64).tolist(), next(arrays))


class _BitSelector:
    """Selects the n-th set bit of a bit vector, locating the word by sampled index and the byte by binary search."""

    def __init__(self, words: np.ndarray):
        self._words = words
        self._set_before = lengths_to_offsets(np.bitwise_count(words))
        samples_per_word = np.diff(
            (self._set_before + _SAMPLE_STEP - 1) // _SAMPLE_STEP
        )
        self._sampled_word = np.repeat(
            np.arange(len(words), dtype=np.int32), samples_per_word
        )

    def __call__(self, ranks: np.ndarray) -> np.ndarray:
        word_idx = self._sampled_word.take(ranks // _SAMPLE_STEP).astype(np.int64)
        word_idx += self._set_before[1:].take(word_idx) <= ranks
        unresolved = np.flatnonzero(self._set_before[1:].take(word_idx) <= ranks)
        word_idx[unresolved] = (
            np.searchsorted(self._set_before, ranks[unresolved], "right") - 1
        )
        bits = self._words[word_idx]
        local_rank = (ranks - self._set_before[word_idx]).astype(np.uint8)
        shift = np.zeros(len(ranks), np.uint8)
        for half_dtype in (np.uint32, np.uint16, np.uint8):
            lower_popcount = np.bitwise_count((bits >> shift).astype(half_dtype))
            in_upper_half = local_rank >= lower_popcount
            local_rank -= lower_popcount * in_upper_half
            shift += np.uint8(np.iinfo(half_dtype).bits) * in_upper_half
        return (
            word_idx * 64
            + shift
            + _SET_BITS[(bits >> shift & 255).view(np.int64) * 8 + local_rank]
        )


@dataclass(frozen=True)
class EliasFano:
    """A non-decreasing sequence, stored as bit-packed low bits and unary-coded gaps between the high bits."""

    low_bits: int
    buckets: int
    lows: PackedInts
    highs: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray) -> "EliasFano":
        count = len(values)
        max_value = int(values.max(initial=0))
        low_bits = min(max((max_value // max(count, 1)).bit_length() - 1, 0), 56)
        num_buckets = (max_value >> low_bits) + 1
        # A zero bit starts each bucket of equal high bits, including an empty sentinel bucket at the end.
        bits = np.zeros(((count + num_buckets + 2) // 64 + 1) * 64, bool)
        bits[(values >> low_bits) + np.arange(1, count + 1)] = True
        lows = PackedInts.of(values & ((1 << low_bits) - 1))
        return cls(
            low_bits,
            num_buckets,
            lows,
            np.packbits(bits, bitorder="little").view(np.uint64),
        )

    def __getitem__(self, indices: np.ndarray) -> np.ndarray:
        return (self._nth_one(indices) - indices - 1) << self.low_bits | self.lows[
            indices
        ]

    def successor(self, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of the first value >= each target, and whether it is an exact match."""
        bucket = np.minimum(targets >> self.low_bits, self.buckets)
        target_lows = targets & ((1 << self.low_bits) - 1)
        start = self._nth_zero(bucket) - bucket
        end = self._nth_zero(bucket + 1) - bucket - 1
        # Binary search the low bits of each bucket. Sorting by step count keeps the active searches contiguous.
        num_steps = np.frexp(end - start)[1].astype(np.uint8)
        order = np.argsort(num_steps, kind="stable")
        lower = start[order]
        size = (end - start)[order]
        search_keys = target_lows[order]
        for num_finished in np.cumsum(np.bincount(num_steps))[:-1]:
            active = slice(num_finished, None)
            half = size[active] >> 1
            lower[active] += (size[active] - half) * (
                self.lows[lower[active] + half] < search_keys[active]
            )
            size[active] = half
        start[order] = lower
        in_bucket = start < end
        return start, in_bucket & (self.lows[start * in_bucket] == target_lows)

    @cached_property
    def _nth_one(self) -> _BitSelector:
        return _BitSelector(self.highs)

    @cached_property
    def _nth_zero(self) -> _BitSelector:
        return _BitSelector(~self.highs)

    def arrays(self) -> list[np.ndarray]:
        return [
            np.array([self.low_bits, self.buckets], np.int64),
            *self.lows.arrays(),
            self.highs,
        ]

    @classmethod
    def read(cls, arrays: Arrays) -> "EliasFano":
        return cls(*next(arrays).tolist(), PackedInts.read(arrays), next(arrays))


@dataclass(frozen=True)
class Level:
    """The child nodes of the previous trie level. Each has a value and a label that is unique among its siblings."""

    pointers: EliasFano
    labels: EliasFano
    values: PackedInts

    @classmethod
    def of(
        cls,
        parent_count: int,
        parents: np.ndarray,
        labels: np.ndarray,
        values: np.ndarray,
    ) -> "Level":
        """Build a level from nodes sorted by parent and label."""
        child_counts = np.bincount(parents, minlength=parent_count)
        pointers = lengths_to_offsets(child_counts)
        offset_labels = np.concatenate([[0], labels + 1])
        offset_labels[1:] += lengths_to_offsets(
            offset_labels[pointers[1:]] * (child_counts > 0)
        )[parents]
        return cls(
            EliasFano.of(pointers), EliasFano.of(offset_labels), PackedInts.of(values)
        )

    def children(
        self, parents: np.ndarray, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the child index for each (parent, label) pair and whether it exists. Sorted queries are fastest."""
        is_new_parent = np.diff(parents, prepend=-1) != 0
        is_new = is_new_parent | (np.diff(labels, prepend=-1) != 0)
        contexts = parents[is_new_parent]
        context_idx = np.cumsum(is_new_parent[is_new]) - 1
        inverse = np.cumsum(is_new) - 1
        bases = self.labels[self.pointers[contexts]]
        ends = self.pointers[contexts + 1]
        positions, is_match = self.labels.successor(
            bases[context_idx] + labels[is_new] + 1
        )
        return (
            positions[inverse] - 1,
            (is_match & (positions <= ends[context_idx]))[inverse],
        )

    def arrays(self) -> list[np.ndarray]:
        return [*self.pointers.arrays(), *self.labels.arrays(), *self.values.arrays()]

    @classmethod
    def read(cls, arrays: Arrays) -> "Level":
        return cls(
            EliasFano.read(arrays), EliasFano.read(arrays), PackedInts.read(arrays)
        )


@dataclass(frozen=True)
class Trie:
    """Unigram word ids, counts and values, plus higher-order `levels` whose labels are indices into `words`."""

    words: EliasFano
    running_counts: EliasFano
    values: PackedInts
    levels: list[Level]

    def counts(self, indices: np.ndarray) -> np.ndarray:
        """Return the counts of the words at the given indices."""
        return self.running_counts[indices + 1] - self.running_counts[indices]

    def deepest_values(self, paths: np.ndarray, missing: int) -> np.ndarray:
        """Return the value of each path's longest matching prefix, or `missing` if there is none.

        `paths` has one row of word indices per level, with -1 for an absent word.
        """
        values = np.full(paths.shape[1], missing)
        active = np.flatnonzero(paths[0] >= 0)
        nodes = paths[0][active]
        values[active] = self.values[nodes]
        for level, labels in zip(self.levels, paths[1:], strict=True):
            has_word = labels[active] >= 0
            active = active[has_word]
            nodes, found = level.children(nodes[has_word], labels[active])
            active, nodes = active[found], nodes[found]
            values[active] = level.values[nodes]
        return values

    def file_parts(self) -> Iterator[bytes]:
        """Yield the serialized trie as chunks of bytes."""
        parts = [self.words, self.running_counts, self.values, *self.levels]
        for array in [
            np.array([_MAGIC, len(self.levels)]),
            *(array for part in parts for array in part.arrays()),
        ]:
            yield len(array).to_bytes(8, "little")
            yield array.tobytes()

    @classmethod
    def over(cls, buffer) -> "Trie":
        """Load a trie as zero-copy views of a buffer, such as a memory-mapped file."""
        arrays = _iter_arrays(np.frombuffer(buffer, np.uint64))
        magic, depth = next(arrays).tolist()
        if magic != _MAGIC:
            raise ValueError("not an n-gram trie")
        first_level = (
            EliasFano.read(arrays),
            EliasFano.read(arrays),
            PackedInts.read(arrays),
        )
        return cls(*first_level, [Level.read(arrays) for _ in range(depth)])


def _iter_arrays(words: np.ndarray) -> Arrays:
    while len(words):
        end = int(words[0]) + 1
        yield words[1:end]
        words = words[end:]
