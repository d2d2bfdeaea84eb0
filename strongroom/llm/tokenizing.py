"""Tokenize text with the `tokenizers` library, caching the result for each distinct word.

The library takes microseconds per word, and most words in a corpus are repeats. Texts are therefore split at
boundaries the pre-tokenizer would use anyway, and each worker caches the token IDs of the segments it has seen.
"""

import os
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from strongroom.llm.arrays import binary_array, bytes_and_offsets
from strongroom.llm.tasks import Batches, iter_chunks

TOKEN_ID = np.dtype("<u4")

_TEXT_CHUNK_BYTES = 6 << 20
_MAX_CACHED_IDS = 10_000_000
_PARTS_PER_CALL = 512
_ID_LISTS = pa.list_(pa.uint32())
# A cache key is three 64-bit words: the segment's bytes, with its length in the last byte. Longer segments always miss.
_KEY_BYTES = 24
_KEY_MASKS = (
    (255 * np.tri(_KEY_BYTES + 1, _KEY_BYTES, -1, np.uint8)).view("<u8").T.copy()
)
_KEY_FACTORS = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)
# Synthetic text covering every split rule. If splitting changes its token IDs, splitting is disabled for that tokenizer.
_PROBE_TEXT = (
    "It's one,  two. Three...\nFour,\n\nfive   Öl\t é.\n 12.5 a.b,c\r\nΟΔΟΣ. é ́ x\n"
)


def resolve_tokenizer_path(file_name: str, folder: str | None = None) -> str:
    """Return the path to a tokenizer file in `folder`, which defaults to the `TOKENIZER_DIR` environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], file_name)


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast a tokenizer file to the executors. It is only a few megabytes regardless of corpus size."""
    return spark.sparkContext.broadcast(Path(path).read_text(encoding="utf-8"))


def tokenize_batches(
    batches: Batches, tokenizer: Broadcast, end_id: int | None = None
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Yield chunks of rows, each with its flattened token IDs and per-text offsets.

    Null text is treated as empty. Special token strings are encoded as plain text so that documents cannot
    inject control tokens. If `end_id` is set, it is appended to each text.
    """
    encoder = _get_encoder(tokenizer.value)
    for chunk in iter_chunks(batches, "text", _TEXT_CHUNK_BYTES):
        token_ids, offsets = encoder.encode(chunk["text"])
        if end_id is not None:
            token_ids = np.insert(token_ids, offsets[1:], end_id)
            offsets = offsets + np.arange(len(offsets))
        yield chunk, token_ids, offsets


class _TokenCache:
    """Direct-mapped cache of token IDs by text segment. Each key hashes to one slot; a hit requires an exact match."""

    def __init__(self, max_ids: int):
        self._max_ids, self._count = max_ids, 1
        self._slot_bits = max_ids.bit_length() - 1
        self._entry_in_slot = np.zeros(1 << self._slot_bits, np.int32)
        self._keys = np.zeros((1, 3), np.uint64)
        self._offsets = np.zeros(2, np.int32)
        self._ids = np.zeros(0, TOKEN_ID)

    def find(self, keys: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Return the entry index for each key and a cache hit mask. Indices stay valid until the next call."""
        while self._offsets[self._count] + self._count > self._max_ids:
            # Frequent words are seen first, so evict the newest entries when the cache is full.
            self._count = self._count * 3 // 4
            self._entry_in_slot[self._entry_in_slot >= self._count] = 0
        entries = self._entry_in_slot.take(self._slots(keys)).astype(np.int64)
        cached_keys = self._keys.take(entries, axis=0)
        return entries, np.logical_and.reduce(
            [cached == key for cached, key in zip(cached_keys.T, keys, strict=True)]
        )

    def add(self, keys: list[np.ndarray], id_lists: pa.Array) -> np.ndarray:
        """Cache a list of token IDs under each key and return the new entry indices."""
        entries = self._count + np.arange(len(id_lists))
        next_offset = self._offsets[self._count]
        self._keys = _write_with_resize(self._keys, self._count, np.column_stack(keys))
        self._offsets = _write_with_resize(
            self._offsets, self._count, next_offset + id_lists.offsets.to_numpy()
        )
        self._ids = _write_with_resize(
            self._ids, next_offset, id_lists.values.to_numpy()
        )
        self._entry_in_slot[self._slots(keys)] = entries
        self._count += len(id_lists)
        return entries

    def ids(self, entries: np.ndarray) -> pa.Array:
        """Return the list of token IDs for each entry."""
        offsets = self._offsets[: self._count + 1]
        return pa.ListArray.from_arrays(offsets, self._ids[: offsets[-1]]).take(entries)

    def _slots(self, keys: list[np.ndarray]) -> np.ndarray:
        return (
            sum(key * factor for key, factor in zip(keys, _KEY_FACTORS))
            >> 64 - self._slot_bits
        ).view(np.int64)


def _write_with_resize(array: np.ndarray, start: int, values: np.ndarray) -> np.ndarray:
    """Write `values` at index `start`, growing the array if needed, and return the resulting array."""
    if len(array) < start + len(values):
        resized = np.empty((2 * (start + len(values)), *array.shape[1:]), array.dtype)
        resized[:start], array = array[:start], resized
    array[start : start + len(values)] = values
    return array


class CachingEncoder:
    """Tokenizer wrapper that produces identical token IDs, using a cache of about `memory_ids` IDs where possible."""

    def __init__(self, tokenizer: Tokenizer, memory_ids: int = _MAX_CACHED_IDS):
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._tokenizer = tokenizer
        self._memory = _TokenCache(memory_ids)
        self.cuts_texts = True
        self.cuts_texts = (
            self.encode(pa.array([_PROBE_TEXT]))[0].tolist()
            == self._ask([_PROBE_TEXT])[0].as_py()
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token IDs of all texts and the per-text offsets."""
        text_bytes, text_offsets = bytes_and_offsets(texts)
        split_mask = (
            _find_safe_split_points(text_bytes)
            if self.cuts_texts
            else np.zeros(len(text_bytes) + 1, bool)
        )
        split_mask[text_offsets] = True
        segment_offsets = np.flatnonzero(split_mask)
        id_lists = self._memory.ids(self._entries(text_bytes, segment_offsets))
        token_offsets = id_lists.offsets.to_numpy()[
            np.searchsorted(segment_offsets, text_offsets)
        ]
        return id_lists.values.to_numpy(), token_offsets.astype(np.int64)

    def _entries(self, text_bytes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the cache entry index for each segment, tokenizing and caching any misses."""
        lengths = np.minimum(np.diff(offsets), _KEY_BYTES)
        uint64_windows = np.ndarray(
            len(text_bytes) + 17, "<u8", np.pad(text_bytes, (0, _KEY_BYTES)), strides=1
        )
        keys = [
            uint64_windows[8 * i :][offsets[:-1]] & masks.take(lengths)
            for i, masks in enumerate(_KEY_MASKS)
        ]
        keys[-1] |= lengths.view(np.uint64) << 56
        entries, is_hit = self._memory.find(keys)

        miss_indices = np.flatnonzero(~is_hit | (lengths == _KEY_BYTES))
        misses = (
            binary_array(text_bytes, offsets)
            .take(miss_indices)
            .cast(pa.string())
            .dictionary_encode()
        )
        unique_segments = misses.dictionary.to_numpy(False).tolist()
        dict_indices = misses.indices.to_numpy()
        source_indices, new_entries = np.empty((2, len(unique_segments)), np.int64)
        source_indices[dict_indices] = miss_indices
        for start in range(0, len(unique_segments), _PARTS_PER_CALL):
            batch = slice(start, start + _PARTS_PER_CALL)
            new_entries[batch] = self._memory.add(
                [key[source_indices[batch]] for key in keys],
                self._ask(unique_segments[batch]),
            )
        entries[miss_indices] = new_entries[dict_indices]
        return entries

    def _ask(self, texts: list[str]) -> pa.Array:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return pa.array([encoding.ids for encoding in encodings], _ID_LISTS)


def _find_safe_split_points(text_bytes: np.ndarray) -> np.ndarray:
    """Return a mask of safe split points in UTF-8 text: before a word's leading space, around a single newline,
    and between a letter and a period or comma."""
    # Non-ASCII whitespace starts with the byte C2, E1, E2 or E3.
    ends_word = (text_bytes > 0x20) & (text_bytes < 0x7F)
    starts_word = ends_word | (
        (text_bytes > 0xC2) & ((text_bytes < 0xE1) | (text_bytes > 0xE3))
    )
    is_letter = (text_bytes | 0x20) - np.uint8(ord("a")) < 26
    is_single_newline = (
        ends_word[:-2] & (text_bytes[1:-1] == ord("\n")) & starts_word[2:]
    )
    split_mask = np.zeros(len(text_bytes) + 1, bool)
    split_mask[:-2] = (text_bytes[:-1] == ord(" ")) & starts_word[1:]
    split_mask[1:-1] |= is_letter[:-1] & (
        (text_bytes[1:] == ord(".")) | (text_bytes[1:] == ord(","))
    )
    split_mask[1:-2] |= is_single_newline
    split_mask[2:-1] |= is_single_newline
    return split_mask


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> CachingEncoder:
    """Return the worker's encoder, reused across tasks. Parallelism defaults to off as Spark runs one task per core."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return CachingEncoder(Tokenizer.from_str(definition))
