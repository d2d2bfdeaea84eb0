"""Detect benchmark contamination in documents using approximate string matching.

By the q-gram lemma (Jokinen and Ukkonen, 1991), a match of `m` characters with at most `k` edits leaves
`m + 1 - q (k + 1)` of its q-grams intact, all within `k + 1` adjacent diagonals of the alignment matrix.
As in Rasmussen, Stoye and Myers (2006), shared q-grams are counted in overlapping bands of diagonals, using a
sliding window of `m` characters over the item, and only windows that reach this threshold are aligned.
There are therefore no false negatives, wherever a match starts in the item, and no false positives.

Both sides are lowercased before comparison, and each run of whitespace is collapsed to a single space.
"""

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strongroom.functions.columns import union_all
from strongroom.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
    rolling_hashes,
)
from strongroom.llm.steps import (
    materialize_step,
    repartition_if_small,
    select_texts,
    exclude_documents,
)
from strongroom.llm.tasks import Batches, Columns, iter_chunks, map_batches

_TEXT_CHUNK_BYTES = 1 << 17
_MAX_SCAN_CHARS = 1 << 20
_MAX_HITS = 1 << 21
_BANDS_PER_ALIGNMENT = 4096
_PASSAGES_PER_SECTION = 4096
_SENTINEL_CHAR = 0x110000
_POSITION_MASK = 0xFFFFFFFF


@dataclass(frozen=True)
class EditBudget:
    """Contamination thresholds: a benchmark passage matches with at most `error_rate` edits per character.

    Every window of `passage_chars` characters in an item is a passage. A shorter item is a single passage.
    Items shorter than `min_chars` must match exactly, since approximate matches would often occur by chance.
    """

    passage_chars: int = 80
    error_rate: float = 0.075
    min_chars: int = 32

    def edits(self, length):
        """Return the maximum edit distance allowed for a passage of this length."""
        return np.floor(length * self.error_rate + 1e-9).astype(np.int64) * (
            length >= self.min_chars
        )

    @property
    def q(self) -> int:
        """The largest q that leaves at least one q-gram intact in every match, and about `q` in a full passage."""
        lengths = np.arange(self.min_chars, self.passage_chars + 1)
        full_passage_q = (self.passage_chars + 1) // (
            self.edits(self.passage_chars) + 2
        )
        return int(min((lengths // (self.edits(lengths) + 1)).min(), full_passage_q))

    def passages(self, text: str) -> dict[str, int]:
        """Map each distinct passage of a normalized item to the offset of its first occurrence, in order."""
        n_windows = max(len(text) - self.passage_chars, 0) + 1
        first_offsets = {}
        for start in range(n_windows if text else 0):
            first_offsets.setdefault(text[start : start + self.passage_chars], start)
        return first_offsets

    def sections(self, text: str) -> list[str]:
        """Split a normalized item into sections covering each passage once. Only long or repetitive items are split."""
        starts = np.fromiter(self.passages(text).values(), np.int64)
        runs = run_offsets(
            starts - np.arange(len(starts)) + starts // _PASSAGES_PER_SECTION
        )
        return [
            text[starts[first] : starts[end - 1] + self.passage_chars]
            for first, end in pairwise(runs)
        ]


def find_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    budget: EditBudget = EditBudget(),
    passages_per_block: int = 50_000,
) -> DataFrame:
    """Return one row per matching document and benchmark item: `doc_id`, `item_id`, `n_passages` and minimum `edits`.

    `benchmark` has `item_id` and `text` columns. A passage shared by several items counts for each of them.
    Null and empty texts never match. To avoid shuffling document text, items are broadcast in blocks of about
    `passages_per_block * budget.passage_chars` characters, and the corpus is scanned once per block.
    """
    spark = docs.sparkSession
    texts = repartition_if_small(select_texts(docs))
    items = benchmark.select(F.col("item_id").cast("long"), "text")
    item_sections = map_batches(
        items, _split_benchmark_items, "item_id long, section string", budget
    )
    # Wrap the ID in a struct so that collect_set keeps nulls.
    deduped = item_sections.groupBy("section").agg(
        F.collect_set(F.struct("item_id"))["item_id"].alias("item_ids")
    )
    sections = materialize_step(deduped.withColumn("key", F.xxhash64("section")))
    total_chars = sections.agg(F.sum(F.length("section"))).first()[0] or 0
    n_blocks = total_chars // (passages_per_block * budget.passage_chars) + 1
    block_matches = []
    schema = "doc_id long, item_id long, n_passages long, edits int"
    for block_id in range(n_blocks):
        block = (
            sections.where(F.pmod("key", F.lit(n_blocks)) == block_id)
            .select("section", "item_ids")
            .collect()
        )
        broadcast_block = spark.sparkContext.broadcast([tuple(row) for row in block])
        block_matches.append(
            materialize_step(
                map_batches(texts, _scan_texts, schema, broadcast_block, budget)
            )
        )
        broadcast_block.destroy()
    by_doc_and_item = union_all(block_matches).groupBy("doc_id", "item_id")
    return by_doc_and_item.agg(
        F.sum("n_passages").alias("n_passages"), F.min("edits").alias("edits")
    )


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, budget: EditBudget = EditBudget()
) -> DataFrame:
    """Return each `doc_id` with a `contaminated` flag, matched item count (`n_items`), and minimum `edits` or null."""
    matches = find_benchmark_matches(docs, benchmark, budget)
    match_stats = matches.groupBy("doc_id").agg(
        F.count("*").alias("n_items"), F.min("edits").alias("edits")
    )
    doc_stats = (
        docs.select("doc_id")
        .dropna()
        .distinct()
        .join(match_stats, "doc_id", "left")
        .fillna({"n_items": 0})
    )
    return doc_stats.select(
        "doc_id", (F.col("n_items") > 0).alias("contaminated"), "n_items", "edits"
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, budget: EditBudget = EditBudget()
) -> DataFrame:
    """Drop documents that match any benchmark item, preserving all columns."""
    return exclude_documents(docs, find_benchmark_matches(docs, benchmark, budget))


def normalise_text(text: str | None) -> str:
    """Lowercase the text, trim it and collapse whitespace. None becomes an empty string."""
    return " ".join((text or "").lower().split())


def _characters(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


class PassageIndex:
    """Inverted q-gram index over a block of sections, sorted by hash, with a bitmap filter that rejects most misses.

    The sections are concatenated. A passage is identified by its start offset, and `owners` maps each
    offset to its section.
    """

    def __init__(self, sections: list[str], budget: EditBudget):
        sizes = np.array([len(section) for section in sections], np.int64)
        self._q = int(sizes.min(initial=budget.q))
        self._longest = budget.passage_chars
        self._lengths = np.minimum(sizes, self._longest)
        self._first_starts = lengths_to_offsets(sizes)[:-1]
        self._last_starts = self._first_starts + sizes - self._lengths
        self._allowed = budget.edits(self._lengths)
        self._needed = self._lengths + 1 - self._q * (self._allowed + 1)
        # Bands are two strides wide and start one stride apart, so every match is fully contained in some band.
        self._stride = int(budget.edits(self._longest)) + 1
        # Padding between concatenated texts, wide enough that no band contains matches from two of them.
        self.gap = 6 * self._stride

        self.owners = np.repeat(np.arange(len(sections), dtype=np.int32), sizes)
        self._characters = _characters("".join(sections))
        gram_offsets = concat_ranges(self._first_starts, sizes - self._q + 1)
        hashes = self._grams(self._characters)[gram_offsets]
        order = np.argsort(hashes)
        self._places = gram_offsets[order].astype(np.int32)
        self._bounds = run_offsets(hashes[order])
        self._hashes = pd.Index(hashes[order][self._bounds[:-1]])
        self._shift = 32 - min(26, len(self._hashes).bit_length() + 4)
        self._possible = np.zeros(1 << 32 - self._shift, bool)
        self._possible[self._hashes.to_numpy() >> self._shift] = True

    def matches(
        self, text: np.ndarray, offset: int = 0
    ) -> Iterator[tuple[int, int, int]]:
        """Yield (passage offset, match midpoint, edit distance) for every match, possibly with duplicates."""
        overlap = self._longest + self.gap
        hits = (
            self._hits(text, must=len(text) <= 4 * overlap)
            if len(text) <= _MAX_SCAN_CHARS
            else None
        )
        if hits is None:
            half = len(text) // 2
            yield from self.matches(text[: half + overlap], offset)
            yield from self.matches(text[half:], offset + half)
            return
        for passages, diagonals in self._candidates(
            text, *self._regions_meeting_bound(*hits)
        ):
            section_ids = self.owners[passages]
            edits, midpoints = self._align(
                text, passages, self._lengths[section_ids], diagonals
            )
            matched = edits <= self._allowed[section_ids]
            yield from zip(
                passages[matched].tolist(),
                (midpoints[matched] + offset).tolist(),
                edits[matched].tolist(),
            )

    def _grams(self, code_points: np.ndarray) -> np.ndarray:
        return rolling_hashes(code_points * np.uint32(0x85EBCA6B), self._q)

    def _hits(
        self, text: np.ndarray, must: bool
    ) -> tuple[np.ndarray, np.ndarray] | None:
        """Return each shared q-gram's index offset and diagonal, or None above `_MAX_HITS` unless `must` is set."""
        hashes = self._grams(text)
        positions = np.flatnonzero(self._possible.take(hashes >> self._shift))
        entries = self._hashes.get_indexer(hashes[positions])
        positions = positions[entries >= 0]
        entries = entries[entries >= 0]
        starts = self._bounds[entries]
        counts = self._bounds[entries + 1] - self._bounds[entries]
        if counts.sum() > _MAX_HITS and not must:
            return None
        gram_offsets = self._places[concat_ranges(starts, counts)]
        return gram_offsets, np.repeat(positions, counts) - gram_offsets

    def _regions_meeting_bound(
        self, gram_offsets: np.ndarray, diagonals: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the first passage, passage count and lowest diagonal of each run with enough q-grams in a band."""
        packed_hits = (
            diagonals + len(self._characters)
        ) // self._stride << 32 | gram_offsets
        # Each q-gram falls in two bands. Sort the hits by band, then by offset.
        hits = np.sort(np.concatenate([packed_hits, packed_hits + (1 << 32)]))
        section_ids = self.owners[hits & _POSITION_MASK]
        # Passages starting between `earliest` and a hit contain that hit and enough later ones to meet the threshold.
        last_hit_idx = np.arange(len(hits)) + self._needed[section_ids] - 1
        earliest = (
            hits.take(last_hit_idx, mode="clip") + self._q - self._lengths[section_ids]
        )
        meets_bound = (last_hit_idx < len(hits)) & (earliest <= hits)
        hits = hits[meets_bound]
        earliest = earliest[meets_bound]
        section_ids = section_ids[meets_bound]
        starts = np.maximum(
            earliest, hits & ~_POSITION_MASK | self._first_starts[section_ids]
        )
        ends = np.minimum(hits, hits & ~_POSITION_MASK | self._last_starts[section_ids])
        starts, ends = starts[starts <= ends], ends[starts <= ends]
        region_offsets = run_offsets(np.cumsum(starts > np.roll(ends, 1)))
        starts = starts[region_offsets[:-1]]
        ends = ends[region_offsets[1:] - 1]
        return (
            starts & _POSITION_MASK,
            ends - starts + 1,
            ((starts >> 32) - 1) * self._stride - len(self._characters),
        )

    def _candidates(
        self,
        text: np.ndarray,
        region_starts: np.ndarray,
        counts: np.ndarray,
        diagonals: np.ndarray,
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield batches of candidate passages and their diagonals from the given regions.

        Adjacent passages share a substring whose edit distance is a lower bound for each of them. One alignment
        can therefore prune a whole group that has only a short phrase in common with the text.
        """
        step = self._longest // 3 + 1
        n_groups = (counts + step - 1) // step
        regions = np.repeat(np.arange(len(n_groups)), n_groups)
        offsets = step * concat_ranges(np.zeros_like(n_groups), n_groups)
        groups = (
            region_starts[regions] + offsets,
            np.minimum(counts[regions] - offsets, step),
            diagonals[regions],
        )
        for starts, sizes, min_diags in _iter_batches(*groups):
            section_ids = self.owners[starts]
            edits, _ = self._align(
                text,
                starts + sizes - 1,
                self._lengths[section_ids] - sizes + 1,
                min_diags,
            )
            keep = edits <= self._allowed[section_ids]
            yield from _iter_batches(
                concat_ranges(starts[keep], sizes[keep]),
                np.repeat(min_diags[keep], sizes[keep]),
            )

    def _align(
        self,
        text: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        diagonals: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each span's minimum edit distance to a substring of `text` near its band, and that match's midpoint.

        The alignment is vectorized across bands, one matrix row at a time. Each band is widened by a stride on
        both sides, since a match can leave the diagonals of its intact q-grams.
        """
        width = 4 * self._stride
        text_starts = starts + diagonals - self._stride
        n_rows = lengths.max()
        positions = text_starts + np.arange(n_rows + width)[:, None]
        windows = np.where(
            (positions >= 0) & (positions < len(text)),
            text.take(positions, mode="clip"),
            _SENTINEL_CHAR,
        )
        insertion_costs = np.arange(width, dtype=np.int16)[:, None]
        costs, final_costs = np.zeros((2, width, len(starts)), np.int16)
        for row, code_points in enumerate(
            self._characters.take(starts + np.arange(n_rows)[:, None], mode="clip")
        ):
            deletion_costs = costs[1:] + 1
            costs = costs + (windows[row : row + width] != code_points)
            np.minimum(costs[:-1], deletion_costs, out=costs[:-1])
            costs = np.minimum.accumulate(costs - insertion_costs) + insertion_costs
            np.copyto(final_costs, costs, where=lengths == row + 1)
        return (
            final_costs.min(axis=0),
            text_starts + final_costs.argmin(axis=0) + lengths // 2,
        )


def _iter_batches(*columns: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    for start in range(0, len(columns[0]), _BANDS_PER_ALIGNMENT):
        yield tuple(column[start : start + _BANDS_PER_ALIGNMENT] for column in columns)


def _split_benchmark_items(batches: Batches, budget: EditBudget) -> Iterator[Columns]:
    for batch in batches:
        items = zip(
            batch["item_id"].to_pylist(),
            map(normalise_text, batch["text"].to_pylist()),
            strict=True,
        )
        rows = [
            (item_id, section)
            for item_id, text in items
            for section in budget.sections(text)
        ]
        yield {"item_id": [row[0] for row in rows], "section": [row[1] for row in rows]}


def _find_leaks(
    index: PassageIndex, texts: list[str]
) -> Iterator[tuple[int, int, int, int]]:
    """Yield (text index, section index, matched passage count, minimum edits) per matching text and section."""
    # Pad with newlines, which never occur in a normalized passage.
    padded = [text + "\n" * index.gap for text in texts]
    ends = (
        lengths_to_offsets([len(text) for text in padded])[1:] - index.gap // 2
    ).tolist()
    matches = defaultdict(dict)
    for passage, midpoint, edits in index.matches(_characters("".join(padded))):
        min_edits = matches[bisect_left(ends, midpoint), index.owners.item(passage)]
        min_edits[passage] = min(edits, min_edits.get(passage, edits))
    return (
        (*pair, len(min_edits), min(min_edits.values()))
        for pair, min_edits in matches.items()
    )


def _scan_texts(
    batches: Batches, block: Broadcast, budget: EditBudget
) -> Iterator[Columns]:
    # Index sections shorter than q separately for each length, so they don't reduce q for the other sections.
    q, by_q = budget.q, defaultdict(dict)
    for section, item_ids in block.value:
        by_q[min(len(section), q)][section] = item_ids
    indexes = [
        (PassageIndex(list(group), budget), list(group.values()))
        for group in by_q.values()
    ]
    for chunk in iter_chunks(batches, "text", _TEXT_CHUNK_BYTES):
        texts = [normalise_text(text) for text in chunk["text"].to_pylist()]
        matches = [
            (row, item_id, *match)
            for index, item_ids_by_section in indexes
            for row, section_id, *match in _find_leaks(index, texts)
            for item_id in item_ids_by_section[section_id]
        ]
        if matches:
            rows, item_ids, counts, edits = map(list, zip(*matches, strict=True))
            yield {
                "doc_id": chunk["doc_id"].take(rows),
                "item_id": item_ids,
                "n_passages": counts,
                "edits": edits,
            }
