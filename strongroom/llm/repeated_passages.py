"""Detect passages repeated across documents using a sparse suffix array.

A word is repeated if it lies in a window of `min_words` words that also occurs in a document with a smaller id.
Each window samples one position based on its content: the minimiser (Roberts et al., 2004), i.e. the start of the
`head_words`-word n-gram with the smallest hash. That n-gram is the suffix's head. Identical windows sample the
same position, so only the suffixes starting there are kept (Grabowski and Raniszewski, "Sampled suffix array with
minimizers", 2017).

1. Drop suffixes whose head occurs in only one document, since they cannot match another document.
2. Attach the surrounding words to the remaining suffixes, and sort by head and right context.
3. Compare adjacent suffixes to extend matches to the right, then sort by left context to extend them to the
   left. Together these identify the identical windows, and therefore the first document containing each one.

Skewed heads are salted into slices that are sorted separately. A second pass compares each slice's first occurrences.
Words are compared by 32-bit hashes and heads by 64-bit hashes. Differences in whitespace are ignored.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strongroom.functions.columns import quoted_col, sum_or_zero
from strongroom.llm.arrays import (
    binary_array,
    bytes_and_offsets,
    mix64,
    concat_ranges,
    run_offsets,
    rolling_hashes,
)
from strongroom.llm.packets import PACKET_SCHEMA, pack, unpack
from strongroom.llm.steps import (
    deduplicate_by_doc_id,
    join_groups,
    materialize_step,
    repartition_if_small,
    select_texts,
)
from strongroom.llm.tasks import (
    Batches,
    Columns,
    iter_chunks,
    iter_groups,
    map_batches,
    rebatch_by_group,
)
from strongroom.llm.words import WORD_PATTERN, Words, hash_words
from strongroom.operators.sizing import get_shuffle_partitions

_MAX_WINDOWS_IN_MEMORY = 2 << 20
_WINDOWS_IN_MEMORY = 1 << 21
_SUFFIX_SCHEMA = """
    head long, slice int, sliced boolean, doc_id long, position int, nearest int, farthest int, around binary"""
_MATCH_SCHEMA = f"{PACKET_SCHEMA}, is_repeat boolean"
_SPANS_SCHEMA = "doc_id long, spans array<struct<start: int, end: int>>"
_WORD_AND_SPACE = re.compile(rf"{WORD_PATTERN}[\x20\x09-\x0D]*")


@dataclass(frozen=True)
class _WindowConfig:
    """Window dimensions: `min_words` words long, with the head at an offset of 0 to `reach` words."""

    min_words: int

    @property
    def head_words(self) -> int:
        return max(1, self.min_words * 2 // 5)

    @property
    def reach(self) -> int:
        return self.min_words - self.head_words


def find_repeated_spans(
    docs: DataFrame, min_words: int = 50, slice_rows: int = 512
) -> DataFrame:
    """Return the `doc_id` and repeated `spans` of each document that contains repeated words.

    Spans are disjoint (start, end) word offsets, sorted by start. Passages that repeat only within one document
    are not reported. `slice_rows` is the approximate maximum number of suffixes per head that are sorted
    together; it does not affect which words are reported.
    """
    if min_words < 2:
        raise ValueError("a passage has at least two words")
    texts = select_texts(docs)
    shape = _WindowConfig(min_words)
    shared_positions, suffix_count = _find_shared_suffixes(texts, shape, slice_rows)
    destinations = max(
        get_shuffle_partitions(docs.sparkSession),
        suffix_count * (shape.reach + 1) // _WINDOWS_IN_MEMORY,
    )

    def shuffle_by_destination(packets: DataFrame) -> DataFrame:
        return packets.repartition("destination").sortWithinPartitions("destination")

    suffixes = map_batches(
        _join_position_lists(texts, shared_positions, "inner"),
        _extract_contexts,
        _SUFFIX_SCHEMA,
        shape,
    )
    by_slice = (
        suffixes.withColumn("bucket", F.xxhash64("head", "slice"))
        .drop("slice")
        .repartition("bucket")
    )
    sorted_suffixes = by_slice.sortWithinPartitions("bucket")
    matches = materialize_step(
        map_batches(
            sorted_suffixes, _match_neighbours, _MATCH_SCHEMA, shape, destinations
        )
    )
    first_occurrences = shuffle_by_destination(matches.where("NOT is_repeat"))
    cross_slice_matches = map_batches(
        first_occurrences, _match_across_slices, _MATCH_SCHEMA, shape, destinations
    )
    return map_batches(
        shuffle_by_destination(matches.where("is_repeat").union(cross_slice_matches)),
        _merge_spans,
        _SPANS_SCHEMA,
    )


def remove_repeated_passages(
    docs: DataFrame,
    min_words: int = 50,
    slice_rows: int = 512,
    count_column: str = "removed_words",
) -> DataFrame:
    """Remove repeated words from `text` and record the number removed in `count_column`.

    All documents and columns are returned. Each passage is retained in the document with the smallest id. Words
    are removed with their trailing whitespace. Texts without repeats, including nulls, are unchanged. An existing
    `count_column` is overwritten.
    """
    spans, docs = materialize_step(
        find_repeated_spans(docs, min_words, slice_rows)
    ), docs.drop(count_column)
    other_columns = F.struct(
        *(quoted_col(name) for name in docs.columns if name != "text")
    ).alias("others")
    docs_with_spans = _join_position_lists(
        deduplicate_by_doc_id(docs).select("doc_id", "text", other_columns),
        spans,
        "left",
    )
    schema = (
        f"text string, removed long, {docs_with_spans.select('others').schema.toDDL()}"
    )
    output_columns = (
        name if name == "text" else F.col("others")[name].alias(name)
        for name in docs.columns
    )
    return map_batches(docs_with_spans, _remove_spans, schema).select(
        *output_columns, F.col("removed").alias(count_column)
    )


def _join_position_lists(
    docs: DataFrame, position_lists: DataFrame, how: str
) -> DataFrame:
    """Sort-merge join position lists. Broadcasting is avoided because they are far larger in memory than on disk."""
    return docs.join(position_lists.hint("merge"), "doc_id", how)


def _find_shared_suffixes(
    texts: DataFrame, shape: _WindowConfig, slice_rows: int
) -> tuple[DataFrame, int]:
    """Return each document's positions whose head is also sampled in another document, with the head's slice count.

    Also returns the total number of these positions.
    """
    suffixes = materialize_step(
        map_batches(
            repartition_if_small(texts),
            _select_suffixes,
            "head long, doc_id long, position int",
            shape,
        )
    )
    in_multiple_docs = (F.min("doc_id") < F.max("doc_id")).alias("in_several")
    heads = (
        suffixes.groupBy("head")
        .agg(F.count("*").alias("suffixes"), in_multiple_docs)
        .where("in_several")
    )
    heads = materialize_step(heads.drop("in_several"))
    suffix_count = heads.agg(sum_or_zero("suffixes")).first()[0]
    shared_suffixes = join_groups(suffixes, heads, ["head"], "suffixes")
    entry = F.struct("position", F.ceil(F.col("suffixes") / slice_rows).alias("slices"))
    return (
        materialize_step(
            shared_suffixes.groupBy("doc_id").agg(F.collect_list(entry).alias("wanted"))
        ),
        suffix_count,
    )


@dataclass(frozen=True)
class _Minimisers:
    """Minimiser positions in a batch of texts. A minimiser's windows start `nearest` to `farthest` words before it."""

    words: np.ndarray
    text_offsets: np.ndarray
    positions: np.ndarray
    heads: np.ndarray
    nearest: np.ndarray
    farthest: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, shape: _WindowConfig) -> "_Minimisers":
        tokenized = Words.of(texts)
        word_hashes = hash_words(tokenized.distinct)[tokenized.index]
        head_hashes = mix64(rolling_hashes(word_hashes, shape.head_words))
        starts = concat_ranges(
            tokenized.offsets[:-1],
            np.maximum(tokenized.counts - shape.min_words + 1, 0),
        )
        window_minimisers = _sliding_argmin(head_hashes, shape.reach + 1)[starts]
        bounds = run_offsets(window_minimisers)
        positions = window_minimisers[bounds[:-1]]
        nearest = positions - starts[bounds[1:] - 1]
        farthest = positions - starts[bounds[:-1]]
        return cls(
            word_hashes,
            tokenized.offsets,
            positions,
            head_hashes[positions].view(np.int64),
            nearest,
            farthest,
        )


def _sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the argmin of each window of `width` hashes, comparing the upper 32 bits. Ties go to the first position."""
    minima = hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        minima = np.minimum(minima[:-step], minima[step:])
        current_width = current_width + step
    return (minima & 0xFFFFFFFF).view(np.int64)


def _select_suffixes(batches: Batches, shape: _WindowConfig) -> Iterator[Columns]:
    for chunk in iter_chunks(batches, "text", _MAX_WINDOWS_IN_MEMORY):
        minimisers = _Minimisers.of(chunk["text"], shape)
        rows = (
            np.searchsorted(minimisers.text_offsets, minimisers.positions, "right") - 1
        )
        positions = minimisers.positions - minimisers.text_offsets[rows]
        yield {
            "head": minimisers.heads,
            "doc_id": chunk["doc_id"].take(rows),
            "position": positions,
        }


def _extract_contexts(batches: Batches, shape: _WindowConfig) -> Iterator[Columns]:
    for chunk in iter_chunks(batches, "text", _MAX_WINDOWS_IN_MEMORY):
        minimisers = _Minimisers.of(chunk["text"], shape)
        rows = np.repeat(
            np.arange(len(chunk)), chunk["wanted"].value_lengths().to_numpy()
        )
        positions, slice_counts = (
            field.to_numpy() for field in chunk["wanted"].flatten().flatten()
        )
        doc_ids = chunk["doc_id"].to_numpy()[rows]
        chunk_positions = minimisers.text_offsets[rows] + positions
        minimiser_indices = np.searchsorted(minimisers.positions, chunk_positions)
        nearest = minimisers.nearest[minimiser_indices]
        farthest = minimisers.farthest[minimiser_indices]

        # Emit only the words in the suffix's own windows. Zero out the rest, which may belong to another text.
        contexts = sliding_window_view(
            np.pad(minimisers.words.astype(np.uint32), shape.reach), shape.reach
        )
        offsets = np.arange(shape.reach)
        left_context = contexts[chunk_positions] * (
            offsets >= shape.reach - farthest[:, None]
        )
        right_context = contexts[chunk_positions + shape.min_words] * (
            offsets < shape.reach - nearest[:, None]
        )
        yield {
            "head": minimisers.heads[minimiser_indices],
            "slice": (mix64(doc_ids * 1_000_003 + positions) >> 1).view(np.int64)
            % slice_counts,
            "sliced": slice_counts > 1,
            "doc_id": doc_ids,
            "position": positions,
            "nearest": nearest,
            "farthest": farthest,
            "around": binary_array(
                np.hstack([left_context, right_context]).ravel(),
                np.arange(len(chunk_positions) + 1) * 2 * shape.reach,
            ),
        }


def _match_neighbours(
    batches: Batches, shape: _WindowConfig, destinations: int
) -> Iterator[Columns]:
    """Emit packets of confirmed repeated spans and, for salted heads, of each window's first occurrence per slice."""
    for batch in rebatch_by_group(batches, "bucket"):
        buckets, doc_ids, positions = (
            batch[name].to_numpy() for name in ("bucket", "doc_id", "position")
        )
        contexts = (
            bytes_and_offsets(batch["around"])[0]
            .view(np.uint32)
            .reshape(len(batch), -1)
        )
        # Column `n` represents the window that starts `n` words before the suffix.
        all_offsets = np.arange(shape.reach + 1)
        window_mask = (all_offsets >= batch["nearest"].to_numpy()[:, None]) & (
            all_offsets <= batch["farthest"].to_numpy()[:, None]
        )
        repeat_mask = window_mask & _has_earlier_match(
            buckets, doc_ids, contexts, window_mask
        )

        edges = np.diff(np.pad(repeat_mask, ((0, 0), (1, 1))).astype(np.int8))
        (rows, run_starts), (_, run_ends) = np.nonzero(edges > 0), np.nonzero(edges < 0)
        starts = positions[rows] - run_ends + 1
        ends = positions[rows] - run_starts + shape.min_words
        yield _build_span_packets(doc_ids[rows], starts, ends, destinations)

        sliced_rows = np.flatnonzero(batch["sliced"].to_numpy(False))
        rows, head_offsets = np.nonzero((window_mask & ~repeat_mask)[sliced_rows])
        context_hashes = rolling_hashes(mix64(contexts[sliced_rows]), shape.reach)[
            rows, shape.reach - head_offsets
        ]
        rows = sliced_rows[rows]
        window_hashes = mix64(
            context_hashes ^ mix64(batch["head"].to_numpy()[rows] + head_offsets)
        ).view(np.int64)
        yield _build_match_packets(
            window_hashes % destinations,
            [doc_ids[rows], positions[rows] - head_offsets, window_hashes],
            is_repeat=False,
        )


def _match_across_slices(
    batches: Batches, shape: _WindowConfig, destinations: int
) -> Iterator[Columns]:
    """Emit windows that also occur in an earlier document in another slice.

    Each slice contributes a given window from only one document.
    """
    for _, packets in iter_groups(batches, "destination"):
        doc_ids, starts, window_hashes = np.hstack(
            [unpack(batch, width=3) for batch in packets]
        )
        is_duplicate = _is_duplicate_window(window_hashes, doc_ids)
        yield _build_span_packets(
            doc_ids[is_duplicate],
            starts[is_duplicate],
            starts[is_duplicate] + shape.min_words,
            destinations,
        )


def _build_span_packets(
    doc_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray, destinations: int
) -> Columns:
    return _build_match_packets(
        mix64(doc_ids).view(np.int64) % destinations,
        [doc_ids, starts, ends],
        is_repeat=True,
    )


def _build_match_packets(
    destinations: np.ndarray, columns: list[np.ndarray], is_repeat: bool
) -> Columns:
    packets = pack(destinations, columns)
    return packets | {"is_repeat": np.full(len(packets["destination"]), is_repeat)}


def _merge_spans(batches: Batches) -> Iterator[Columns]:
    """Merge overlapping or adjacent spans within each document."""
    for _, packets in iter_groups(batches, "destination"):
        span_doc_ids, starts, ends = np.hstack(
            [unpack(batch, width=3) for batch in packets]
        )
        doc_ids, doc_indices = np.unique(span_doc_ids, return_inverse=True)
        starts = np.sort(doc_indices << 32 | starts)
        ends = np.sort(doc_indices << 32 | ends)
        has_gap = starts[1:] > ends[:-1]
        starts = starts[np.append(True, has_gap)]
        ends = ends[np.append(has_gap, True)]
        spans = pa.StructArray.from_arrays(
            [starts.astype(np.int32), ends.astype(np.int32)], ["start", "end"]
        )
        yield {
            "doc_id": doc_ids,
            "spans": pa.ListArray.from_arrays(run_offsets(starts >> 32), spans),
        }


def _is_duplicate_window(window_keys: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
    """Return a mask of the windows that also occur in a document with a smaller id."""
    codes, unique_keys = pd.factorize(window_keys)
    min_doc_ids = np.full(len(unique_keys), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, codes, doc_ids)
    return doc_ids > min_doc_ids[codes]


def _has_earlier_match(
    buckets: np.ndarray,
    doc_ids: np.ndarray,
    contexts: np.ndarray,
    window_mask: np.ndarray,
) -> np.ndarray:
    """Return, per suffix and window, whether a suffix of an earlier document matches its left and right context."""
    reach = contexts.shape[1] // 2
    right_rank, right_lcp = _compute_ranks_and_lcp(buckets, contexts[:, reach:])
    left_rank, left_lcp = _compute_ranks_and_lcp(buckets, contexts[:, reach - 1 :: -1])
    has_match = np.zeros(window_mask.shape, bool)
    for head_offset in range(reach + 1):
        rows = np.flatnonzero(window_mask[:, head_offset])
        left_class = np.cumsum(left_lcp < head_offset)[left_rank[rows]]
        right_class = np.cumsum(right_lcp < reach - head_offset)[right_rank[rows]]
        has_match[rows, head_offset] = _is_duplicate_window(
            left_class << 32 | right_class, doc_ids[rows]
        )
    return has_match


def _compute_ranks_and_lcp(
    buckets: np.ndarray, words: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort rows by bucket and words. Return each row's rank and the longest common prefix (LCP) array: the number
    of leading words each rank shares with the previous one, which is negative at the start of a bucket.
    """
    keys = np.hstack([buckets.view(np.uint32).reshape(-1, 2), words])
    order = np.argsort(keys.view(f"S{keys.strides[0]}").ravel(), kind="stable")
    sorted_keys = keys[order]
    mismatches = np.ones((len(keys), keys.shape[1] + 1), bool)
    mismatches[1:, :-1] = sorted_keys[1:] != sorted_keys[:-1]
    return np.argsort(order), mismatches.argmax(axis=1) - 2


def _remove_spans(batches: Batches) -> Iterator[Columns]:
    for chunk in iter_chunks(batches, "text", _MAX_WINDOWS_IN_MEMORY):
        texts = chunk["text"].to_pylist()
        removed_counts = np.zeros(len(chunk), np.int64)
        for row in np.flatnonzero(chunk["spans"].is_valid().to_numpy(False)):
            starts, ends = (
                field.to_numpy() for field in chunk["spans"][row].values.flatten()
            )
            texts[row], removed_counts[row] = _remove_word_ranges(
                texts[row], starts, ends
            )
        yield {"text": texts, "removed": removed_counts, "others": chunk["others"]}


def _remove_word_ranges(
    text: str, starts: np.ndarray, ends: np.ndarray
) -> tuple[str, int]:
    words = _WORD_AND_SPACE.findall(text)
    retained_ranges = zip(
        [0, *ends.tolist()], [*starts.tolist(), len(words)], strict=True
    )
    retained_words = [
        word for start, end in retained_ranges for word in words[start:end]
    ]
    return text[: text.index(words[0])] + "".join(retained_words), len(words) - len(
        retained_words
    )
