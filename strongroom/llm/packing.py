"""Pack tokenized documents into fixed-capacity training sequences.

Uses the sum-of-squares algorithm of Csirik et al., "On the Sum-of-Squares Algorithm for Bin Packing"
(2006). It keeps a small number of windows (bins) open at each fill level, so most documents find an exact fit.
"""

from collections import defaultdict
from collections.abc import Iterator
from itertools import count
from typing import NamedTuple

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strongroom.llm.steps import select_texts
from strongroom.llm.tasks import Batches, Columns, iter_groups, map_batches
from strongroom.llm.tokenizing import TOKEN_ID, broadcast_tokenizer, tokenize_batches
from strongroom.operators.sizing import get_shuffle_partitions

_PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, token_ids binary"


class Piece(NamedTuple):
    """A contiguous slice of a document's token ids, beginning at offset `start`."""

    doc_id: int
    doc_tokens: int
    start: int
    ids: np.ndarray

    def cut(self, length: int) -> tuple["Piece", "Piece"]:
        """Split the piece into its first `length` tokens and the remainder."""
        return self._replace(ids=self.ids[:length]), self._replace(
            start=self.start + length, ids=self.ids[length:]
        )


Window = list[Piece]


class SumOfSquaresPacker:
    """Packs one stream of documents. `levels[h]` is the number of open windows that hold `h` tokens."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.levels = np.zeros(capacity + 1, np.int32)
        self._open: dict[int, list[Window]] = defaultdict(list)

    def add(self, piece: Piece) -> Iterator[Window]:
        """Add a document and yield any windows it fills. The document is split only if it exceeds the capacity."""
        while len(piece.ids) > self.capacity:
            head, piece = piece.cut(self.capacity)
            yield [head]
        level = self.best_level(len(piece.ids))
        window = [
            *(self._take(level) if level else []),
            piece._replace(ids=piece.ids.copy()),
        ]
        level += len(piece.ids)
        if level == self.capacity:
            yield window
        else:
            self._open[level].append(window)
            self.levels[level] += 1

    def best_level(self, size: int) -> int:
        """Return the fill level at which adding `size` tokens minimizes the sum of squared level counts.

        Level 0 means a new window. Empty and full windows are not counted. Ties go to the highest fill level.
        """
        candidates = np.append(
            np.flatnonzero(self.levels[: self.capacity - size + 1] > 0)[::-1], 0
        )
        removal_cost = np.where(candidates > 0, 1 - 2 * self.levels[candidates], 0)
        insertion_cost = np.where(
            candidates + size < self.capacity, 1 + 2 * self.levels[candidates + size], 0
        )
        return int(candidates[np.argmin(removal_cost + insertion_cost)])

    def finish(self, allowed_padding: float) -> Iterator[Window]:
        """Flush the open windows, splitting the emptiest across the others while padding exceeds the limit."""
        fill_levels = np.repeat(np.arange(self.capacity + 1), self.levels)[
            ::-1
        ].tolist()
        windows = [self._take(level) for level in fill_levels]
        padding = self.capacity * len(fill_levels) - sum(fill_levels)
        while padding > allowed_padding and padding >= self.capacity:
            fill_levels.pop()
            pending_pieces = windows.pop()
            padding = padding - self.capacity
            while pending_pieces:
                head, tail = pending_pieces.pop().cut(self.capacity - fill_levels[-1])
                windows[-1].append(head)
                fill_levels[-1] += len(head.ids)
                if len(tail.ids):
                    pending_pieces.append(tail)
                if fill_levels[-1] == self.capacity:
                    fill_levels.pop()
                    yield windows.pop()
        yield from windows

    def _take(self, level: int) -> Window:
        self.levels[level] -= 1
        return self._open[level].pop()


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int = 4096,
    max_padding: float = 0.002,
    docs_per_stream: int = 4096,
) -> DataFrame:
    """Tokenize the documents, append `end_id` to each, and pack them into sequences of at most `capacity` tokens.

    Returns one row per piece: `doc_id`, `start` and `length` within the document, `doc_tokens`, `sequence_id`,
    `offset` within the sequence, and `token_ids` as little-endian unsigned 32-bit integers. Null or empty text
    produces a piece containing only `end_id`.

    Documents are hash-partitioned by id into streams, and each stream is packed in id order. The result is
    therefore independent of input partitioning and deterministic across task retries. At the end of a stream,
    more documents are split only until padding is within the `max_padding` fraction or less than one sequence.
    """
    texts = select_texts(docs)
    spark = docs.sparkSession
    num_streams = texts.count() // docs_per_stream + 1
    bucketed_df = texts.withColumn(
        "stream", F.pmod(F.xxhash64("doc_id"), F.lit(num_streams)).cast("int")
    )
    num_partitions = min(num_streams, 4 * get_shuffle_partitions(spark))
    sorted_df = bucketed_df.repartitionById(
        num_partitions, "stream"
    ).sortWithinPartitions("stream", "doc_id")
    tokenizer = broadcast_tokenizer(spark, tokenizer_path)
    return map_batches(
        sorted_df,
        _pack_streams,
        _PIECE_SCHEMA,
        tokenizer,
        end_id,
        capacity,
        max_padding,
    )


def assemble_sequences(
    pieces: DataFrame, pad_id: int, capacity: int = 4096
) -> DataFrame:
    """Return one row per `sequence_id`, with `token_ids` padded to `capacity` and the `lengths` of its pieces."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "length", "token_ids"))
    )
    concatenated = F.aggregate(
        "pieces.token_ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padded = F.rpad(
        concatenated,
        capacity * TOKEN_ID.itemsize,
        F.lit(np.array(pad_id, TOKEN_ID).tobytes()),
    )
    sequences = pieces.groupBy("sequence_id").agg(sorted_pieces.alias("pieces"))
    return sequences.select(
        "sequence_id",
        padded.alias("token_ids"),
        F.col("pieces.length").alias("lengths"),
    )


def _pack_streams(
    batches: Batches,
    tokenizer: Broadcast,
    end_id: int,
    capacity: int,
    max_padding: float,
) -> Iterator[Columns]:
    for stream_id, stream_batches in iter_groups(batches, "stream"):
        packer, sequence_ids, num_tokens = (
            SumOfSquaresPacker(capacity),
            count(stream_id << 32),
            0,
        )
        for chunk, token_ids, offsets in tokenize_batches(
            stream_batches, tokenizer, end_id
        ):
            documents = zip(
                chunk["doc_id"].to_pylist(),
                np.split(token_ids, offsets[1:-1]),
                strict=True,
            )
            full_windows = [
                window
                for doc_id, ids in documents
                for window in packer.add(Piece(doc_id, len(ids), 0, ids))
            ]
            num_tokens += len(token_ids)
            yield from _build_piece_rows(full_windows, sequence_ids)
        yield from _build_piece_rows(
            list(packer.finish(max_padding * num_tokens)), sequence_ids
        )


def _build_piece_rows(
    windows: list[Window], sequence_ids: Iterator[int]
) -> Iterator[Columns]:
    rows = []
    for window, sequence_id in zip(windows, sequence_ids):
        offset = 0
        for doc_id, doc_tokens, start, ids in window:
            rows.append(
                (
                    doc_id,
                    start,
                    len(ids),
                    doc_tokens,
                    sequence_id,
                    offset,
                    ids.tobytes(),
                )
            )
            offset += len(ids)
    if rows:
        yield dict(
            zip(
                [
                    "doc_id",
                    "start",
                    "length",
                    "doc_tokens",
                    "sequence_id",
                    "offset",
                    "token_ids",
                ],
                zip(*rows),
            )
        )
