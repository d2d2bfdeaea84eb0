"""Test the trie against uncompressed arrays, and the sharded model against a reference implementation."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from strongroom.llm.language_model import (
    QUANTISATION_STEP,
    Smoothing,
    score_documents,
    train_language_model,
)
from strongroom.llm.ngram_trie import EliasFano, Level, PackedInts, Trie
from strongroom.llm.packets import pack, unpack
from tests.llm.corpus import (
    ascii_lower,
    index_by_doc_id,
    create_documents_df,
    prose,
    add_dirty_data,
    with_edge_case_texts,
    split_on_whitespace,
)

END_TOKEN = " "
NUMBERS = st.lists(st.integers(0, 40) | st.integers(0, 2**62 - 1), max_size=200)
ANY_LONG = st.integers(-(2**63), 2**63 - 1)


class ReferenceTrigramModel:
    """Dictionary-based interpolated trigram model without precomputed back-off weights."""

    def __init__(self, texts, min_count=1):
        self.counts = Counter()
        for text in texts:
            for u, v, w in self.trigrams(text):
                self.counts.update([(w,), (v, w), (u, v, w)])
        self.tokens = sum(
            count for ngram, count in self.counts.items() if len(ngram) == 1
        )
        self.words = [ngram[0] for ngram in self.counts if len(ngram) == 1]
        self.listed_from = min_count

    @staticmethod
    def trigrams(text):
        tokens = [None, END_TOKEN, *split_on_whitespace(ascii_lower(text)), END_TOKEN]
        return list(zip(tokens, tokens[1:], tokens[2:]))

    def listed(self, word):
        return self.counts[word,] if self.counts[word,] >= self.listed_from else 0

    def unigram(self, w):
        return (self.counts[w,] + 0.5) / (self.tokens + 0.5 * (len(self.words) + 1))

    def probability(self, u, v, w):
        counts = self.counts
        prior = Smoothing().prior(self.listed(v))
        bigram_prob = (counts[v, w] + prior * self.unigram(w)) / (counts[v,] + prior)
        if u is None:
            return bigram_prob
        expected_count = self.listed(u) * self.listed(v) / self.tokens
        prior = (
            Smoothing().prior(expected_count)
            * (counts[v,] + prior)
            / (self.listed(v) + prior)
        )
        return (counts[u, v, w] + prior * bigram_prob) / (counts[u, v] + prior)


@given(NUMBERS, NUMBERS)
@settings(deadline=None, database=None)
def test_elias_fano_round_trip_and_successor_lookup(values, targets):
    values, targets = np.array(sorted(values), np.int64), np.array(
        targets + values, np.int64
    )
    encoded = EliasFano.of(values)
    assert encoded[np.arange(len(values))].tolist() == values.tolist()
    indices, is_exact_match = encoded.successor(targets)
    assert indices.tolist() == np.searchsorted(values, targets).tolist()
    assert is_exact_match.tolist() == np.isin(targets, values).tolist()


def test_elias_fano_overhead_is_about_two_bits_per_value():
    values = np.cumsum(np.random.default_rng(0).integers(0, 512, 50_000))
    assert 8 * sum(
        array.nbytes for array in EliasFano.of(values).arrays()
    ) < 10.1 * len(values)


def test_trie_lookup_is_zero_copy_and_searches_only_siblings():
    level = Level.of(
        3, np.array([0, 0, 2]), np.array([1, 2, 0]), np.array([10, -20, 30])
    )
    words = EliasFano.of(np.array([5, 6, 9]))
    counts = EliasFano.of(np.array([0, 1, 3, 7]))
    buffer = b"".join(
        Trie(words, counts, PackedInts.of(np.array([1, 2, 3])), [level]).file_parts()
    )
    trie = Trie.over(buffer)
    paths = np.array([[0, 0, 0, 1, 2, 2, -1], [1, 2, 3, 0, 0, -1, 1]])
    assert trie.deepest_values(paths, missing=99).tolist() == [10, -20, 1, 2, 30, 3, 99]
    assert trie.counts(np.arange(3)).tolist() == [1, 2, 4]
    assert np.shares_memory(
        trie.levels[0].labels.highs, np.frombuffer(buffer, np.uint8)
    )


@given(st.lists(st.tuples(st.integers(0, 4), ANY_LONG, ANY_LONG), min_size=1))
@settings(deadline=None, database=None)
def test_packets_round_trip_any_int64(records):
    destinations, *columns = np.array(records, np.int64).T
    unpacked = unpack(pa.record_batch(pack(destinations, columns)), 2)
    assert list(zip(*unpacked.tolist())) == [
        record[1:] for record in sorted(records, key=lambda record: record[0])
    ]


@pytest.mark.parametrize("options", [{}, {"tokens_per_shard": 500, "listed_words": 30}])
def test_scores_match_reference_regardless_of_sharding(spark, tmp_path, options):
    texts = with_edge_case_texts(
        [prose(seed % 50, 5 * seed, 400) for seed in range(60)]
    )
    train_texts = {doc_id: text for doc_id, text in texts.items() if doc_id % 4}
    train_language_model(
        add_dirty_data(create_documents_df(spark, train_texts)),
        str(tmp_path),
        **options,
    )
    min_count = (
        spark.read.parquet(f"{tmp_path}/words").groupBy().min("count").first()[0]
    )
    reference = ReferenceTrigramModel(train_texts.values(), min_count)

    scores = index_by_doc_id(
        score_documents(
            add_dirty_data(create_documents_df(spark, texts)), str(tmp_path)
        )
    )
    assert scores.keys() == texts.keys()
    for doc_id, text in texts.items():
        row, trigrams = scores[doc_id], reference.trigrams(text)
        num_known = sum(reference.counts[w,] > 0 for _, _, w in trigrams)
        assert (row.n_tokens, row.n_known, row.train_tokens) == (
            len(trigrams),
            num_known,
            reference.tokens,
        )
        assert row.base_score == pytest.approx(
            sum(math.log10(reference.unigram(w)) for _, _, w in trigrams), rel=1e-10
        )
        expected_score = sum(
            math.log10(reference.probability(*trigram)) for trigram in trigrams
        )
        assert row.score == pytest.approx(
            expected_score, abs=len(trigrams) * QUANTISATION_STEP / 2 + 1e-9
        )
    for u, v, _ in reference.trigrams(texts[7])[:5]:
        assert sum(
            reference.probability(u, v, w) for w in [*reference.words, "unseen"]
        ) == pytest.approx(1)


def test_model_scores_learned_word_order_above_shuffled_text(spark, tmp_path):
    phrases = [prose(seed, 6) for seed in range(20)]
    rng = random.Random(1)
    texts = [" ".join(rng.choices(phrases, k=30)) for _ in range(81)]
    train_language_model(
        create_documents_df(spark, dict(enumerate(texts[1:]))), str(tmp_path)
    )
    shuffled = " ".join(rng.sample(texts[0].split(), 180))
    scores = index_by_doc_id(
        score_documents(
            create_documents_df(spark, {0: texts[0], 1: shuffled}), str(tmp_path)
        )
    )
    assert (
        scores[0].score > scores[0].base_score == scores[1].base_score > scores[1].score
    )


def test_empty_corpora(spark, tmp_path):
    train_language_model(create_documents_df(spark, {}), str(tmp_path))
    assert (
        score_documents(create_documents_df(spark, {}), str(tmp_path)).collect() == []
    )
    assert score_documents(
        create_documents_df(spark, {1: "a b"}), str(tmp_path)
    ).collect() == [(1, 3, 0, 0, 0.0, 0.0)]
