"""Train a smoothed trigram model on a full corpus, store it as a sharded Elias-Fano trie, and score documents.

The model grows with the corpus, so it is never broadcast: each token is shuffled to the shard with its n-grams.

    p1(w)       = (c(w) + 1/2) / (N + (V + 1) / 2)
    p2(w | v)   = (c(v w) + m(v) p1(w)) / (c(v) + m(v))
    p3(w | u v) = (c(u v w) + m(u v) p2(w | v)) / (c(u v) + m(u v))

This is Dirichlet smoothing (MacKay and Peto, 1995); `Smoothing` gives the prior strengths `m`. The trie is traversed
in reverse, from `w` to `v` to `u`. Each node stores its n-gram's quantised log probability with the next token's
back-off weight `m / (c + m)` already applied (Heafield, Koehn and Lavie, 2012). This leaves the probability of a
text unchanged and allows a token to be scored using only the shard that contains `v w`.

A text's tokens are its ASCII-lowercased words followed by one end token, which also serves as the context of
the first word. Words are identified by a 61-bit hash.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strongroom.llm.arrays import mix64, lengths_to_offsets, run_offsets
from strongroom.llm.files import open_file, write_file
from strongroom.llm.ngram_trie import EliasFano, Level, PackedInts, Trie
from strongroom.llm.packets import PACKET_SCHEMA, pack, unpack
from strongroom.llm.steps import (
    eager_shuffle_cleanup,
    materialize_step,
    repartition_if_small,
    select_texts,
)
from strongroom.llm.tasks import Batches, Columns, iter_chunks, iter_groups, map_batches
from strongroom.llm.words import Words, hash_words
from strongroom.operators.sizing import get_shuffle_partitions
from strongroom.sources.folders import Folder
from strongroom.sources.scratch import scratch_scope

# Stored log10 probabilities are integer multiples of this step.
QUANTISATION_STEP = 1 / 128

# Partial sums are shuffled as fixed-point integers so that totals do not depend on summation order.
_FIXED_POINT_SCALE = 2.0**36
_TRIE_FILE = "{:08d}.trie"
_NO_WORD = 0
_END_KEY = 1 << 61
_TEXT_CHUNK_BYTES = 3 << 20
_PACKET_CHUNK_BYTES = 3 << 20
_TOKENS_IN_CACHE = 1 << 14


@dataclass(frozen=True)
class Smoothing:
    """Dirichlet prior strength: the count at which a context gets the same weight as the next shorter one.

    Like the number of distinct words that follow a context, it grows as a power of the context's expected
    count under independence.
    """

    strength: float = 20.0
    growth: float = 0.7

    def prior(self, expected_count: np.ndarray) -> np.ndarray:
        """Return the prior strength for contexts with the given expected counts."""
        return self.strength * (1 + expected_count) ** self.growth


@dataclass(frozen=True)
class _Vocabulary:
    """Corpus totals and a bounded list of the most frequent words, broadcast to every task.

    Listed words use their frequency rank as their id, which keeps packets small. Other words use their hash key.
    """

    keys: np.ndarray
    counts: np.ndarray
    tokens: int
    distinct: int
    shards: int

    def ids(self, keys: np.ndarray) -> np.ndarray:
        ranks = self._index.get_indexer(keys) + 1
        return np.where(ranks > 0, ranks, keys)

    def listed_counts(self, ids: np.ndarray) -> np.ndarray:
        """Return the count for each word id, or 0 for unlisted words."""
        return np.concatenate([[0], self.counts, [0]]).take(ids, mode="clip")

    def unigram(self, counts):
        return (counts + 0.5) / (self.tokens + 0.5 * (self.distinct + 1))

    def shard_of(self, word_ids: np.ndarray, previous_ids: np.ndarray) -> np.ndarray:
        """Assign n-grams to shards by their last word, salting hot words with the previous word to reduce skew."""
        salt = np.where(word_ids <= self.hot_words, previous_ids, 0).view(np.uint64)
        return (
            mix64(word_ids.view(np.uint64) + (salt << 24) + salt) % self.shards
        ).astype(np.int32)

    @cached_property
    def hot_words(self) -> int:
        """The number of top-ranked words that each exceed 1/64 of an average shard's tokens."""
        return int(np.count_nonzero(self.counts > self.tokens / self.shards / 64))

    @cached_property
    def _index(self) -> pd.Index:
        return pd.Index(self.keys)


def train_language_model(
    docs_df: DataFrame,
    path: str,
    smoothing: Smoothing = Smoothing(),
    tokens_per_shard: int = 1 << 21,
    listed_words: int = 1 << 20,
) -> None:
    """Count all unigrams, bigrams and trigrams in the documents and write the model to a new directory.

    Building a shard takes about 150 bytes of memory per token. `listed_words` caps the broadcast vocabulary.
    N-grams with unlisted words are still counted exactly, but their expected count for smoothing is zero.
    Null text is treated as empty. With no documents, the model assigns every token probability 1.
    """
    spark = docs_df.sparkSession
    model_dir = Folder(docs_df.sparkSession, path)
    texts_df = repartition_if_small(select_texts(docs_df))
    with scratch_scope():
        lexicon = _write_vocabulary(texts_df, model_dir, tokens_per_shard, listed_words)
    broadcast_lexicon = spark.sparkContext.broadcast(lexicon)
    tries_dir = model_dir / "tries"
    tries_dir.make()
    counts_df = map_batches(texts_df, _count_trigrams, PACKET_SCHEMA, broadcast_lexicon)
    # Add an empty packet per shard to ensure that every shard gets a file.
    packets_df = counts_df.union(
        spark.range(lexicon.shards, numPartitions=1).select(
            F.col("id").cast("int"), F.lit(b"")
        )
    )
    num_partitions = min(lexicon.shards, 4 * get_shuffle_partitions(spark))
    sharded_df = packets_df.repartitionById(
        num_partitions, "destination"
    ).sortWithinPartitions("destination")
    sizes_df = map_batches(
        sharded_df,
        _write_tries,
        "shard int, pairs long, triples long",
        broadcast_lexicon,
        smoothing,
        tries_dir.uri,
    )
    with eager_shuffle_cleanup(spark):
        sizes_df.write.parquet((model_dir / "shards").path)
    broadcast_lexicon.destroy()


def score_documents(docs_df: DataFrame, path: str) -> DataFrame:
    """Score each document with the model at `path`. Null text is treated as empty and has only the end token.

    Returns `doc_id`, `n_tokens`, `n_known` (tokens seen in training), `train_tokens`, and the log10 probability
    of the text under the unigram model (`base_score`) and under the full model (`score`).
    """
    spark = docs_df.sparkSession
    model_dir = Folder(docs_df.sparkSession, path)
    lexicon = _read_vocabulary(spark, model_dir)
    buckets = get_shuffle_partitions(spark)
    unseen_log_prob = float(np.log10(lexicon.unigram(0)))

    requests_df = map_batches(
        repartition_if_small(select_texts(docs_df)),
        _ask,
        PACKET_SCHEMA,
        spark.sparkContext.broadcast(lexicon),
    )
    # Any task can open any shard, so Spark can safely split skewed partitions.
    sharded_df = requests_df.hint("rebalance", "destination").sortWithinPartitions(
        "destination"
    )
    partial_scores_df = map_batches(
        sharded_df,
        _score_packets,
        PACKET_SCHEMA,
        (model_dir / "tries").uri,
        unseen_log_prob,
        buckets,
    )
    schema = (
        "doc_id long, n_tokens long, n_known long, above_unseen double, score double"
    )
    scores_df = map_batches(
        partial_scores_df.repartitionById(buckets, "destination"),
        _sum_partial_scores,
        schema,
    )
    base_score = F.col("above_unseen") + F.col("n_tokens") * unseen_log_prob
    train_tokens = F.lit(lexicon.tokens).cast("long")
    return scores_df.select(
        "doc_id",
        "n_tokens",
        "n_known",
        train_tokens.alias("train_tokens"),
        base_score.alias("base_score"),
        "score",
    )


def _write_vocabulary(
    texts_df: DataFrame, model_dir: Folder, tokens_per_shard: int, listed_words: int
) -> _Vocabulary:
    partial_counts_df = map_batches(texts_df, _count_words, "key long, count long")
    vocabulary_df = materialize_step(
        partial_counts_df.groupBy("key").agg(F.sum("count").alias("count"))
    )
    # Find the frequency cutoff from a histogram of a few hundred bins to avoid sorting the vocabulary.
    frequency_bin = F.floor(8 * F.log2("count"))
    histogram = sorted(
        vocabulary_df.groupBy(frequency_bin)
        .agg(F.count("*"), F.sum("count"))
        .collect(),
        reverse=True,
    )
    num_distinct, num_tokens, cutoff_bin = 0, 0, -1
    for bin_id, bin_words, bin_tokens in histogram:
        num_distinct = num_distinct + bin_words
        num_tokens = num_tokens + bin_tokens
        if num_distinct > listed_words:
            cutoff_bin = max(cutoff_bin, bin_id)
    vocabulary_df.where(frequency_bin > cutoff_bin).write.parquet(
        (model_dir / "words").path
    )
    # Use smaller shards for a small corpus to keep all cores busy.
    min_shards = min(
        texts_df.sparkSession.sparkContext.defaultParallelism,
        8 * num_tokens // tokens_per_shard,
    )
    totals = {
        "tokens": num_tokens,
        "distinct": num_distinct,
        "shards": max(num_tokens // tokens_per_shard + 1, min_shards),
    }
    totals_df = texts_df.sparkSession.range(1, numPartitions=1).select(
        *(F.lit(n).alias(name) for name, n in totals.items())
    )
    totals_df.write.parquet((model_dir / "totals").path)
    return _read_vocabulary(texts_df.sparkSession, model_dir)


def _read_vocabulary(spark: SparkSession, model_dir: Folder) -> _Vocabulary:
    words = (
        spark.read.schema("key long, count long")
        .parquet((model_dir / "words").path)
        .toArrow()
    )
    ranked = words.sort_by([("count", "descending"), ("key", "ascending")])
    totals = spark.read.parquet((model_dir / "totals").path).first()
    return _Vocabulary(
        ranked["key"].to_numpy(), ranked["count"].to_numpy(), **totals.asDict()
    )


def _tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct token keys, each token's index into those keys, and the token offsets of the texts."""
    words = Words.of(pc.ascii_lower(texts))
    keys = np.append(
        (hash_words(words.distinct) >> 3).view(np.int64) | _END_KEY, _END_KEY
    )
    indices = np.insert(words.index, words.offsets[1:], len(keys) - 1)
    return keys, indices, lengths_to_offsets(words.counts + 1)


def _extract_trigrams(
    texts: pa.Array, lexicon: _Vocabulary
) -> tuple[np.ndarray, list[np.ndarray], np.ndarray]:
    """Return the distinct word ids, the indices into them of each token and its two predecessors, and text offsets."""
    keys, indices, offsets = _tokenize(texts)
    lag2_indices = np.roll(indices, 2)
    lag2_indices[offsets[:-1]] = len(keys)
    return (
        np.append(lexicon.ids(keys), _NO_WORD),
        [indices, np.roll(indices, 1), lag2_indices],
        offsets,
    )


def _sum_by_key(columns, keys: int) -> list[np.ndarray]:
    """Group records by their first `keys` columns and sum the remaining columns."""
    names = [str(position) for position in range(len(columns))]
    grouped = pa.table(list(columns), names).group_by(names[:keys], use_threads=False)
    return [
        column.to_numpy()
        for column in grouped.aggregate(
            [(name, "sum") for name in names[keys:]]
        ).columns
    ]


def _aggregate_packets(packets: Batches, width: int, keys: int) -> np.ndarray:
    """Unpack all packets, partially aggregating with `_sum_by_key` so that memory scales with the distinct keys."""
    parts = [np.empty((width, 0), np.int64)]
    for chunk in iter_chunks(packets, "payload", _PACKET_CHUNK_BYTES):
        if sum(part.shape[1] for part in parts[1:]) > max(parts[0].shape[1], 1 << 21):
            parts = [np.array(_sum_by_key(np.concatenate(parts, axis=1), keys))]
        parts.append(unpack(chunk, width))
    return np.concatenate(parts, axis=1)


def _count_words(batches: Batches) -> Iterator[Columns]:
    for chunk in iter_chunks(batches, "text", 5 * _TEXT_CHUNK_BYTES):
        keys, indices, _ = _tokenize(chunk["text"])
        yield {"key": keys, "count": np.bincount(indices)}


def _count_trigrams(batches: Batches, lexicon: Broadcast) -> Iterator[Columns]:
    for chunk in iter_chunks(batches, "text", _TEXT_CHUNK_BYTES):
        ids, trigrams, offsets = _extract_trigrams(chunk["text"], lexicon.value)
        id_order = np.argsort(ids)
        # Each part has fewer than 2^21 distinct words, so a trigram fits in one 64-bit integer.
        for part in np.array_split(
            np.array(trigrams), 3 * offsets[-1] // (1 << 21) + 1, axis=1
        ):
            used, rank = np.zeros(len(ids), bool), np.empty(len(ids), np.int64)
            used[part] = True
            rank[id_order] = np.cumsum(used[id_order]) - 1
            keys, counts = np.unique(
                rank[part[0]] << 42 | rank[part[1]] << 21 | rank[part[2]],
                return_counts=True,
            )
            w, v, u = (
                ids[id_order[used[id_order]]].take(keys >> shift & (1 << 21) - 1)
                for shift in (42, 21, 0)
            )
            yield pack(lexicon.value.shard_of(w, v), [w, v, u, counts])


def _argsort_keys(keys: np.ndarray) -> np.ndarray:
    """Argsort non-negative keys, using a faster sort of packed (key, index) values when they fit in 63 bits."""
    index_bits = len(keys).bit_length()
    if int(keys.max(initial=0)).bit_length() + index_bits > 63:
        return np.argsort(keys)
    return np.sort(keys << index_bits | np.arange(len(keys))) & ((1 << index_bits) - 1)


def _write_tries(
    batches: Batches, lexicon: Broadcast, smoothing: Smoothing, folder_uri: str
) -> Iterator[Columns]:
    for shard, packets in iter_groups(batches, "destination"):
        counts = _Counts.of(packets, lexicon.value)
        write_file(
            folder_uri,
            _TRIE_FILE.format(shard),
            _build_trie(counts, lexicon.value, smoothing).file_parts(),
        )
        yield {
            "shard": [shard],
            "pairs": [len(counts.pairs.counts)],
            "triples": [len(counts.triples.counts)],
        }


@dataclass(frozen=True)
class _Nodes:
    """One trie level of n-gram counts, sorted by parent n-gram and then by the prepended word."""

    parents: np.ndarray
    labels: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(
        cls, parents: np.ndarray, labels: np.ndarray, counts: np.ndarray
    ) -> tuple["_Nodes", np.ndarray]:
        """Sum counts by (parent, label) and return the nodes along with each record's node index."""
        keys = parents.astype(np.int64) * (labels.max(initial=0) + 1) + labels
        order = _argsort_keys(keys)
        bounds = run_offsets(keys[order])
        node_indices = np.empty(len(keys), np.int32)
        first_rows = order[bounds[:-1]]
        node_indices[order] = np.repeat(
            np.arange(len(first_rows), dtype=np.int32), np.diff(bounds)
        )
        return (
            cls(
                parents[first_rows],
                labels[first_rows],
                np.add.reduceat(counts[order], bounds[:-1]),
            ),
            node_indices,
        )


@dataclass(frozen=True)
class _Counts:
    """N-gram counts for one shard. Every shard includes the hot words, even if none of its bigrams end in them."""

    words: np.ndarray
    counts: np.ndarray
    pairs: _Nodes
    triples: _Nodes

    @classmethod
    def of(cls, packets: Batches, lexicon: _Vocabulary) -> "_Counts":
        records = _aggregate_packets(packets, width=4, keys=3)
        words = np.sort(
            pd.unique(
                np.concatenate(
                    [np.arange(lexicon.hot_words + 1), pd.unique(records[:3].ravel())]
                )
            )
        )
        index = pd.Index(words)
        (w, v, u), counts = [
            index.get_indexer(ids).astype(np.int32) for ids in records[:3]
        ], records[3].copy()
        del records
        bigrams, bigram_indices = _Nodes.of(w, v, counts)
        # Unlisted words are never salted, so all their occurrences are in the shard that serves their lookups.
        word_counts = np.maximum(
            lexicon.listed_counts(words),
            np.bincount(w, counts, len(words)).astype(np.int64),
        )
        bigram_indices, u, counts = (
            column[u != _NO_WORD] for column in (bigram_indices, u, counts)
        )
        return cls(words, word_counts, bigrams, _Nodes.of(bigram_indices, u, counts)[0])


def _build_trie(shard: _Counts, lexicon: _Vocabulary, smoothing: Smoothing) -> Trie:
    words = shard.words
    bigrams = shard.pairs
    trigrams = shard.triples
    unigram_values, bigram_values, trigram_values = map(
        _quantise, _compute_node_values(shard, lexicon, smoothing)
    )
    levels = [
        Level.of(len(words), bigrams.parents, bigrams.labels, bigram_values),
        Level.of(len(bigram_values), trigrams.parents, trigrams.labels, trigram_values),
    ]
    return Trie(
        EliasFano.of(words),
        EliasFano.of(lengths_to_offsets(shard.counts)),
        PackedInts.of(unigram_values),
        levels,
    )


def _compute_node_values(
    shard: _Counts, lexicon: _Vocabulary, smoothing: Smoothing
) -> list[np.ndarray]:
    """Return the nodes' log10 probabilities for each trie level, with the next token's back-off weights applied."""
    words = shard.words
    counts = shard.counts
    bigrams = shard.pairs
    trigrams = shard.triples
    listed_counts = lexicon.listed_counts(words)
    unigram_probs = lexicon.unigram(counts)
    prior = smoothing.prior(listed_counts)
    unigram_values = np.log10(unigram_probs * prior / (counts + prior))

    def compute_relative_prior(first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Compute m(first second) / (c(second) + m(second)) using only the broadcast vocabulary."""
        return (
            smoothing.prior(
                listed_counts[first] / lexicon.tokens * listed_counts[second]
            )
            / (listed_counts + prior)[second]
        )

    w, v = bigrams.parents, bigrams.labels
    bigram_pseudocounts = prior[v] * unigram_probs[w]
    bigram_prior = compute_relative_prior(v, w) * (counts + prior)[w]
    is_end_token = words[w] == lexicon.ids(np.array([_END_KEY]))
    back_off = np.where(
        is_end_token, 1.0, bigram_prior / (bigrams.counts + bigram_prior)
    )
    bigram_values = unigram_values[w] + np.log10(
        (1 + bigrams.counts / bigram_pseudocounts) * back_off
    )

    trigram_pseudocounts = (
        compute_relative_prior(trigrams.labels, v[trigrams.parents])
        * (bigrams.counts + bigram_pseudocounts)[trigrams.parents]
    )
    return [
        unigram_values,
        bigram_values,
        bigram_values[trigrams.parents]
        + np.log10(1 + trigrams.counts / trigram_pseudocounts),
    ]


def _quantise(log_probabilities) -> np.ndarray:
    return np.rint(log_probabilities / QUANTISATION_STEP).astype(np.int64)


def _ask(batches: Batches, lexicon: Broadcast) -> Iterator[Columns]:
    for chunk in iter_chunks(batches, "text", _TEXT_CHUNK_BYTES):
        sorted_chunk = chunk.sort_by("doc_id")
        ids, trigrams, offsets = _extract_trigrams(sorted_chunk["text"], lexicon.value)
        w, v, u = (ids[indices] for indices in trigrams)
        yield pack(
            lexicon.value.shard_of(w, v),
            [np.repeat(sorted_chunk["doc_id"].to_numpy(), np.diff(offsets)), w, v, u],
        )


def _score_packets(
    batches: Batches, folder_uri: str, unseen: float, buckets: int
) -> Iterator[Columns]:
    for shard, packets in iter_groups(batches, "destination"):
        trie = Trie.over(open_file(folder_uri, _TRIE_FILE.format(shard)).read_buffer())
        for chunk in iter_chunks(packets, "payload", _PACKET_CHUNK_BYTES):
            requests = unpack(chunk, width=4)
            bounds = run_offsets(requests[0])
            doc_ids = requests[0][bounds[:-1]]
            token_stats = _lookup_trigrams(trie, requests[1:], unseen)
            known_counts, above_unseen, quantised_scores = (
                np.add.reduceat(values, bounds[:-1]) for values in token_stats
            )
            partial_sums = [
                doc_ids,
                np.diff(bounds),
                known_counts,
                above_unseen,
                -quantised_scores,
            ]
            yield pack((mix64(doc_ids) % buckets).astype(np.int32), partial_sums)


def _lookup_trigrams(
    trie: Trie, trigrams: np.ndarray, unseen: float
) -> list[np.ndarray]:
    """Return each token's in-vocabulary flag, unigram log probability ratio to an unseen word, and quantised score."""
    codes, ids = pd.factorize(trigrams.ravel())
    indices, found = trie.words.successor(ids)
    counts = np.zeros(len(ids), np.int64)
    target_codes = np.flatnonzero(found[: codes[: trigrams.shape[1]].max() + 1])
    counts[target_codes] = trie.counts(indices[target_codes])
    above_unseen = np.rint(np.log10(2 * counts + 1) * _FIXED_POINT_SCALE).astype(
        np.int64
    )[codes[: trigrams.shape[1]]]

    paths = np.where(found, indices, -1)[codes].reshape(trigrams.shape)
    order = _argsort_keys((paths[0] + 1) * (paths[1].max() + 2) + paths[1] + 1)
    quantised_scores = np.empty(len(order), np.int64)
    for part in np.array_split(order, len(order) // _TOKENS_IN_CACHE + 1):
        quantised_scores[part] = trie.deepest_values(
            paths.take(part, axis=1), missing=int(_quantise(unseen))
        )
    return [np.sign(above_unseen), above_unseen, quantised_scores]


def _sum_partial_scores(batches: Batches) -> Iterator[Columns]:
    doc_ids, token_counts, known_counts, above_unseen, negated_scores = _sum_by_key(
        _aggregate_packets(batches, width=5, keys=1), keys=1
    )
    sums = {
        "above_unseen": above_unseen / _FIXED_POINT_SCALE,
        "score": -negated_scores * QUANTISATION_STEP,
    }
    yield {"doc_id": doc_ids, "n_tokens": token_counts, "n_known": known_counts, **sums}
