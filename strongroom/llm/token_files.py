"""Read and write compressed token ID files.

A dataset folder contains the token files in `data/` and a Parquet `manifest/` that lists them. Each file is a
sequence of blocks that can be validated and decoded independently. Documents never span blocks.
Block layout (all integers are little-endian):

    frame: "TKRC", body size in bytes (u32), CRC-32 of the body (u32)
    body:  document count (u32), CRC-32 of the decoded token IDs (u32), ID of each document (i64),
           token count of each document (u32), range-coded token IDs
"""

import struct
import uuid
import zlib
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession

from strongroom.llm import range_coder
from strongroom.llm.arrays import binary_array, lengths_to_offsets
from strongroom.llm.files import open_file, write_file
from strongroom.llm.steps import eager_shuffle_cleanup, select_texts
from strongroom.llm.tasks import Batches, Columns, map_batches
from strongroom.llm.tokenizing import broadcast_tokenizer, tokenize_batches
from strongroom.sources.folders import Folder

_MAGIC = b"TKRC"
_FRAME = struct.Struct("<4sII")
_BODY_HEADER = struct.Struct("<II")
_MANIFEST_SCHEMA = (
    "file string, first_doc_id long, documents long, tokens long, bytes long"
)


class CorruptTokenFile(Exception):
    """Raised when a token file fails an integrity check."""


def write_token_files(
    docs: DataFrame, path: str, tokenizer_path: str, end_id: int
) -> None:
    """Tokenize documents, append `end_id` to each, and write the token IDs to a new folder in `doc_id` order.

    Each task writes one file covering a range of document IDs. Null or empty text is stored as just `end_id`.
    """
    spark = docs.sparkSession
    folder = Folder(docs.sparkSession, path)
    (folder / "data").make()
    sorted_df = select_texts(docs).orderBy("doc_id")
    tokenizer = broadcast_tokenizer(spark, tokenizer_path)
    with eager_shuffle_cleanup(spark):
        manifest_df = map_batches(
            sorted_df,
            _write_partition,
            _MANIFEST_SCHEMA,
            tokenizer,
            end_id,
            (folder / "data").uri,
        )
        manifest_df.write.parquet((folder / "manifest").path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per document with `doc_id`, `start` (global token offset), `n_tokens` and `token_ids`.

    Token IDs are little-endian unsigned 32-bit integers. A corrupt or truncated file fails the job.
    Only the manifest (one row per file) is collected to the driver.
    """
    folder = Folder(spark, path)
    manifest_df = spark.read.schema(_MANIFEST_SCHEMA).parquet(
        (folder / "manifest").path
    )
    files = sorted(manifest_df.collect(), key=lambda file: file.first_doc_id)
    start_offsets = accumulate((file.tokens for file in files), initial=0)
    file_metadata = spark.sparkContext.broadcast(
        [(file.file, start, file.tokens) for file, start in zip(files, start_offsets)]
    )
    file_indices_df = spark.range(len(files), numPartitions=max(len(files), 1))
    schema = "doc_id long, start long, n_tokens long, token_ids binary"
    return map_batches(
        file_indices_df, _read_files, schema, (folder / "data").uri, file_metadata
    )


def encode_block(
    doc_ids: np.ndarray, lengths: np.ndarray, token_ids: np.ndarray
) -> bytes:
    """Serialize documents into a single compressed, checksummed block."""
    doc_index = doc_ids.astype("<i8").tobytes() + lengths.astype("<u4").tobytes()
    body = (
        _BODY_HEADER.pack(len(doc_ids), zlib.crc32(token_ids))
        + doc_index
        + range_coder.encode(token_ids)
    )
    return _FRAME.pack(_MAGIC, len(body), zlib.crc32(body)) + body


def decode_blocks(
    stream: pa.NativeFile,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Validate each block in a file and yield its document IDs, document lengths and token IDs."""
    while frame := stream.read(_FRAME.size):
        magic, body_size, body_crc = _FRAME.unpack(frame.ljust(_FRAME.size))
        body = stream.read(min(body_size, stream.size() - stream.tell()))
        if magic != _MAGIC or len(body) != body_size or zlib.crc32(body) != body_crc:
            raise CorruptTokenFile(f"the block before byte {stream.tell()} is damaged")
        doc_count, token_ids_crc = _BODY_HEADER.unpack_from(body)
        doc_ids = np.frombuffer(body, "<i8", doc_count, _BODY_HEADER.size)
        lengths = np.frombuffer(
            body, "<u4", doc_count, _BODY_HEADER.size + doc_ids.nbytes
        )
        token_ids = range_coder.decode(
            body[_BODY_HEADER.size + doc_ids.nbytes + lengths.nbytes :]
        )
        if zlib.crc32(token_ids) != token_ids_crc:
            raise CorruptTokenFile(
                f"the block before byte {stream.tell()} decodes to other ids than were written"
            )
        yield doc_ids, lengths, token_ids


def _write_partition(
    batches: Batches, tokenizer: Broadcast, end_id: int, folder_uri: str
) -> Iterator[Columns]:
    block_stats = []

    def generate_blocks() -> Iterator[bytes]:
        for chunk, token_ids, offsets in tokenize_batches(batches, tokenizer, end_id):
            doc_ids = chunk["doc_id"].to_numpy()
            block = encode_block(doc_ids, np.diff(offsets), token_ids)
            block_stats.append((doc_ids[0], len(doc_ids), len(token_ids), len(block)))
            yield block

    # Each task attempt uses a unique file name; only the successful attempt is recorded in the manifest.
    file_name = f"tokens-{uuid.uuid4().hex}.tkrc"
    write_file(folder_uri, file_name, generate_blocks())
    if block_stats:
        first_doc_ids, *block_counts = zip(*block_stats)
        totals = {
            column: [sum(counts)]
            for column, counts in zip(["documents", "tokens", "bytes"], block_counts)
        }
        yield {"file": [file_name], "first_doc_id": first_doc_ids[:1], **totals}


def _read_files(
    batches: Batches, folder_uri: str, places: Broadcast
) -> Iterator[Columns]:
    for file_index in (
        file_index for batch in batches for file_index in batch["id"].to_pylist()
    ):
        file_name, start, token_count = places.value[file_index]
        end = start + token_count
        with open_file(folder_uri, file_name) as stream:
            for doc_ids, lengths, flat_ids in decode_blocks(stream):
                offsets = lengths_to_offsets(lengths)
                token_ids = binary_array(flat_ids, offsets)
                yield {
                    "doc_id": doc_ids,
                    "start": start + offsets[:-1],
                    "n_tokens": lengths,
                    "token_ids": token_ids,
                }
                start += len(flat_ids)
        if start != end:
            raise CorruptTokenFile(
                f"{file_name} lacks {end - start} of its {token_count} tokens"
            )
