"""Near-duplicate detection with SimHash (Charikar, 2002) and pigeonhole-based search (Manku et al., 2007).

Fingerprints within Hamming distance `k` agree on at least one of any `k + 1` disjoint blocks of bits, so only those
that share a bucket for some block are compared. The same holds within a bucket, so oversized buckets are split
recursively on the bits where their members still differ until all are small enough. Splitting never loses a match.
"""

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from strongroom.functions.columns import union_all
from strongroom.llm.arrays import run_offsets
from strongroom.llm.steps import (
    join_groups,
    materialize_step,
    repartition_if_small,
    select_texts,
    exclude_documents,
)
from strongroom.llm.tasks import Batches, Columns, map_batches, rebatch_by_group
from strongroom.operators.graphs import find_connected_components

_SEED = 42


def compute_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Compute a 64-bit `fingerprint` per `doc_id`: the bits set in more than half of its shingles' XXH64 hashes.

    Only ASCII letters are lowercased. A text shorter than one shingle is treated as a single shingle. Null texts
    and texts without words have fingerprint 0.
    """
    return map_batches(
        repartition_if_small(select_texts(docs)),
        _fingerprint_texts,
        "doc_id long, fingerprint long",
        shingle_words,
    )


def group_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return each `doc_id` with its `fingerprint` and `component_id`, the smallest id in its connected component."""
    return group_fingerprints(
        materialize_step(compute_fingerprints(docs, shingle_words)), max_distance
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group, preserving all columns."""
    groups = group_near_duplicates(docs, shingle_words, max_distance)
    return exclude_documents(
        docs, groups.where(F.col("doc_id") != F.col("component_id"))
    )


def group_fingerprints(
    fingerprints: DataFrame, max_distance: int = 3, max_bucket: int = 512
) -> DataFrame:
    """Add `component_id` to a DataFrame of `doc_id` and `fingerprint`.

    Identical fingerprints are deduplicated before the search. At most `max_bucket` fingerprints are compared
    pairwise; this limit affects performance but never the result.
    """
    if max_bucket < 2**max_distance:
        raise ValueError(
            f"buckets cannot be split below {2**max_distance} fingerprints"
        )
    nodes = materialize_step(
        fingerprints.groupBy("fingerprint").agg(
            F.min("doc_id").alias("node"), F.count("*").alias("copies")
        )
    )
    bucketed = _bucket_fingerprints(
        nodes.select("fingerprint", "node"), max_distance + 1, max_bucket
    )
    by_bucket = bucketed.repartition("bucket").sortWithinPartitions("bucket")
    edges = map_batches(
        by_bucket, _link_close_fingerprints, "high long, low long", max_distance
    )
    node_roots = find_connected_components(
        materialize_step(edges.distinct())
    ).withColumnRenamed("high", "node")
    components = nodes.join(node_roots, "node", "left").withColumn(
        "component_id", F.coalesce("low", "node")
    )
    grouped = join_groups(
        fingerprints.select("doc_id", "fingerprint"),
        materialize_step(components),
        ["fingerprint"],
        "copies",
    )
    return grouped.select("doc_id", "fingerprint", "component_id")


def _bucket_fingerprints(
    nodes: DataFrame, num_blocks: int, max_bucket: int
) -> DataFrame:
    """Assign fingerprints to buckets of size 2 to `max_bucket` so that every near-duplicate pair shares a bucket."""
    initial_masks = (
        nodes.sparkSession.range(1, numPartitions=1)
        .select(_block_masks(F.expr("-1L"), num_blocks))
        .scalar()
    )
    pending = nodes.withColumns({"bucket": F.lit(0), "masks": initial_masks})
    varying_bits = F.bit_or("fingerprint").bitwiseXOR(F.bit_and("fingerprint"))
    is_oversized = F.col("members") > max_bucket
    completed = []
    while True:
        exploded = pending.select(
            "fingerprint", "node", "bucket", F.explode("masks").alias("mask")
        )
        bucket = F.xxhash64(
            "bucket", "mask", F.col("fingerprint").bitwiseAND(F.col("mask"))
        )
        entries = materialize_step(
            exploded.select("fingerprint", "node", bucket.alias("bucket"))
        )
        bucket_stats = entries.groupBy("bucket").agg(
            F.count("*").alias("members"), varying_bits.alias("varying")
        )
        masks = F.when(is_oversized, _block_masks(F.col("varying"), num_blocks))
        candidate_buckets = materialize_step(
            bucket_stats.where(F.col("members") > 1).select(
                "bucket", "members", masks.alias("masks")
            )
        )
        entries_with_size = join_groups(
            entries, candidate_buckets, ["bucket"], "members"
        )
        completed.append(
            entries_with_size.where(~is_oversized).select(
                "bucket", "fingerprint", "node"
            )
        )
        if candidate_buckets.where(is_oversized).isEmpty():
            return union_all(completed)
        pending = entries_with_size.where(is_oversized)


def _block_masks(bits: Column, num_blocks: int) -> Column:
    """Distribute the set bits round-robin across `num_blocks` bitmasks."""
    single_bits = F.transform(
        F.sequence(F.lit(0), F.lit(63)),
        lambda n: F.call_function("shiftleft", F.expr("1L"), n),
    )
    set_bits = F.filter(single_bits, lambda bit: bits.bitwiseAND(bit) != 0)

    def build_mask(block: int) -> Column:
        block_bits = F.filter(set_bits, lambda _, index: index % num_blocks == block)
        return F.aggregate(
            block_bits, F.expr("0L"), lambda acc, bit: acc.bitwiseOR(bit)
        )

    return F.array(*map(build_mask, range(num_blocks)))


def _fingerprint_texts(batches: Batches, shingle_words: int) -> Iterator[Columns]:
    for batch in batches:
        fingerprints = [
            _compute_simhash(text.as_py(), shingle_words)
            for text in batch["text"].cast(pa.binary())
        ]
        yield {
            "doc_id": batch["doc_id"],
            "fingerprint": np.frombuffer(b"".join(fingerprints), np.int64),
        }


def _compute_simhash(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), np.uint64)
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.min_scalar_type(len(hashes)))
    )
    return np.packbits(bit_counts > len(hashes) // 2).tobytes()


def _link_close_fingerprints(batches: Batches, max_distance: int) -> Iterator[Columns]:
    """Compare fingerprints pairwise within each bucket and emit at most one edge per node per batch."""
    for batch in rebatch_by_group(batches, "bucket"):
        fingerprints = batch["fingerprint"].to_numpy().view(np.uint64)
        bounds = run_offsets(batch["bucket"].to_numpy())
        bucket_end = np.repeat(bounds[1:], np.diff(bounds))
        nodes, node_indices = np.unique(batch["node"].to_numpy(), return_inverse=True)
        roots = np.arange(len(nodes))
        rows = np.arange(len(batch))
        for offset in range(1, np.diff(bounds).max()):
            rows = rows[rows + offset < bucket_end[rows]]
            matched_rows = rows[
                np.bitwise_count(fingerprints[rows] ^ fingerprints[rows + offset])
                <= max_distance
            ]
            _union_sets(
                roots, node_indices[matched_rows], node_indices[matched_rows + offset]
            )
        is_non_root = nodes[roots] != nodes
        yield {"high": nodes[is_non_root], "low": nodes[roots[is_non_root]]}


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge the sets of each node pair in place (union-find).

    On entry and on exit, `roots` maps every node to the smallest node in its set.
    """
    while (roots_differ := roots[left] != roots[right]).any():
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots[:] = grandparents
