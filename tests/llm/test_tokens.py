"""Tests for tokenization, packing, token files and token totals, using the tokenizer library as the reference."""

import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer, pre_tokenizers

from strongroom.llm import range_coder
from strongroom.llm.packing import (
    Piece,
    SumOfSquaresPacker,
    assemble_sequences,
    pack_documents,
)
from strongroom.llm.token_counts import TokenLedger, count_tokens
from strongroom.llm.token_files import (
    CorruptTokenFile,
    decode_blocks,
    encode_block,
    read_token_files,
    write_token_files,
)
from strongroom.llm.tokenizing import CachingEncoder
from strongroom.sources.tables import Table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    index_by_doc_id,
    create_documents_df,
    reference_token_ids,
    prose,
    add_dirty_data,
    with_edge_case_texts,
)
from tests.support import to_multiset, create_df

TOKEN_COUNTS_DDL = (
    "doc_id long, source string, lang string, tokenizer string, n_tokens long"
)
RNG = np.random.default_rng(0)


def unpack_token_ids(row) -> list[int]:
    return np.frombuffer(row.token_ids, "<u4").tolist()


@pytest.mark.parametrize("which", ["byte_tokenizer", "word_tokenizer"])
def test_word_splitting_and_caching_preserve_token_ids(request, which):
    tokenizer_path = request.getfixturevalue(which)
    rng = random.Random(0)
    fragments = [
        *"aZs't1.,.,!  \n\n\t\r",
        "'s",
        "the",
        "é",
        "é",
        "́",
        " ",
        " ",
        "\u0085",
        "\x1c",
        "Σ",
        "日",
        "🙂",
    ]
    encoder = CachingEncoder(Tokenizer.from_file(tokenizer_path), memory_ids=5000)
    assert encoder.cuts_texts
    for _ in range(3):
        texts = EDGE_CASE_TEXTS + [
            "".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(3000)
        ]
        ids, offsets = encoder.encode(pa.array(texts))
        assert [
            part.tolist() for part in np.split(ids, offsets[1:-1])
        ] == reference_token_ids(tokenizer_path, texts)


def test_split_sensitive_tokenizer_encodes_whole_texts(byte_tokenizer):
    tokenizer = Tokenizer.from_file(byte_tokenizer)
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    assert (
        CachingEncoder(tokenizer).encode(pa.array(["One, two."]))[0].tolist()
        == tokenizer.encode("One, two.").ids
    )


def test_packer_picks_fill_level_that_minimizes_sum_of_squares():
    packer, level_counts = SumOfSquaresPacker(20), Counter()

    def simulate_add(level, size):
        counts = level_counts - Counter([level]) + Counter([level + size])
        return counts - Counter({20: counts[20]})

    for size in RNG.integers(1, 21, 500).tolist():
        levels = [level for level in [0, *level_counts] if level + size <= 20]
        best_level = min(
            levels,
            key=lambda level: (
                sum(count**2 for count in simulate_add(level, size).values()),
                -level,
            ),
        )
        assert packer.best_level(size) == best_level
        assert len(list(packer.add(Piece(0, size, 0, np.zeros(size))))) == (
            best_level + size == 20
        )
        level_counts = simulate_add(best_level, size)


def test_packing_keeps_each_token_once_with_little_padding(spark, word_tokenizer):
    texts = with_edge_case_texts([prose(seed, seed % 150) for seed in range(600)])
    options = {"end_id": 2, "capacity": 256, "docs_per_stream": 250}
    pieces = pack_documents(
        add_dirty_data(create_documents_df(spark, texts)), word_tokenizer, **options
    ).collect()

    tokens_by_doc = defaultdict(list)
    sequence_lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.start):
        assert (
            piece.start == len(tokens_by_doc[piece.doc_id])
            and piece.length == len(unpack_token_ids(piece)) > 0
        )
        tokens_by_doc[piece.doc_id] += unpack_token_ids(piece)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[
            piece.sequence_id
        ] and piece.doc_tokens == len(tokens_by_doc[piece.doc_id])
        sequence_lengths[piece.sequence_id] += piece.length
    expected = zip(texts, reference_token_ids(word_tokenizer, list(texts.values())))
    assert tokens_by_doc == {doc_id: [*ids, 2] for doc_id, ids in expected}
    assert max(
        sequence_lengths.values()
    ) == 256 and sequence_lengths.total() > 0.99 * 256 * len(sequence_lengths)
    avoidably_split_docs = {
        piece.doc_id for piece in pieces if piece.length < piece.doc_tokens <= 256
    }
    assert len(avoidably_split_docs) < 0.1 * len(texts)
    assert to_multiset(
        pack_documents(
            create_documents_df(spark, texts).repartition(5), word_tokenizer, **options
        )
    ) == to_multiset(pieces)


def test_sequences_are_assembled_and_padded(spark, word_tokenizer):
    pieces_df = pack_documents(
        create_documents_df(spark, {1: "a b", 2: None}),
        word_tokenizer,
        end_id=2,
        capacity=6,
    )
    (sequence,) = assemble_sequences(pieces_df, pad_id=9, capacity=6).collect()
    assert unpack_token_ids(sequence) == [
        *reference_token_ids(word_tokenizer, ["a b"])[0],
        2,
        2,
        9,
        9,
    ] and sequence.lengths == [3, 1]


@pytest.mark.parametrize(
    "ids",
    [
        [7],
        [0, 0],
        [5] * 40_000,
        range(70_000),
        RNG.integers(0, 2, 513),
        RNG.zipf(1.3, 200_000) % 50_000,
    ],
    ids=["one", "two", "constant", "all different", "bits", "skewed"],
)
def test_range_coder_round_trip(ids):
    ids = np.array(ids, np.uint32)
    assert np.array_equal(range_coder.decode(range_coder.encode(ids)), ids)


def test_each_context_order_in_mixture_improves_compression():
    def bits_per_token(ids):
        return 8 * len(range_coder.encode(np.array(ids, np.uint32))) / len(ids)

    # One bit of entropy per token, in a block of typical size.
    random_bits = RNG.integers(0, 2, 2_000_000)
    second_order_ids = [0, 1]
    for noise in RNG.integers(0, 640, 200_000).tolist():
        second_order_ids.append(
            noise if noise < 64 else sum(second_order_ids[-2:]) % 64
        )
    assert bits_per_token(random_bits * 1000) < 1.2
    assert bits_per_token(np.cumsum(random_bits) % 64) < 1.2
    assert bits_per_token(second_order_ids) < 2.5


def test_blocks_decode_independently_and_detect_corruption():
    block = encode_block(
        np.array([4, 9]), np.array([30, 70]), RNG.integers(0, 50, 100).astype(np.uint32)
    )
    first, second = decode_blocks(pa.BufferReader(block * 2))
    assert all(map(np.array_equal, first, second)) and first[0].tolist() == [4, 9]
    # Deliberately corrupt the block by flipping one bit at each byte offset or truncating it.
    flipped_blocks = (
        block[:offset] + bytes([block[offset] ^ 1]) + block[offset + 1 :]
        for offset in range(len(block))
    )
    for corrupt_block in [*flipped_blocks, block[:-1], block[:7]]:
        with pytest.raises(CorruptTokenFile):
            list(decode_blocks(pa.BufferReader(corrupt_block)))


def test_token_file_round_trip_preserves_ids_and_order(spark, tmp_path, byte_tokenizer):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    texts = with_edge_case_texts([prose(seed, seed) for seed in range(100)])
    output_dir = tmp_path / "token files"
    write_token_files(
        add_dirty_data(create_documents_df(session, texts)),
        str(output_dir),
        byte_tokenizer,
        end_id=2,
    )
    rows_by_doc_id = index_by_doc_id(read_token_files(session, str(output_dir)))
    start = 0
    assert rows_by_doc_id.keys() == texts.keys()
    for doc_id, ids in sorted(
        zip(texts, reference_token_ids(byte_tokenizer, list(texts.values())))
    ):
        row = rows_by_doc_id[doc_id]
        assert (row.start, row.n_tokens, unpack_token_ids(row)) == (
            start,
            len(ids) + 1,
            [*ids, 2],
        )
        start += len(ids) + 1

    files = list((output_dir / "data").glob("*.tkrc"))
    (output_dir / "data" / "tokens-of-a-lost-task.tkrc").write_bytes(
        files[0].read_bytes()[:50]
    )
    assert len(files) > 1 and read_token_files(session, str(output_dir)).count() == len(
        texts
    )
    files[0].write_bytes(b"")
    with pytest.raises(Exception, match="lacks"):
        read_token_files(session, str(output_dir)).collect()


def test_empty_corpora(spark, tmp_path, byte_tokenizer):
    empty_df = create_documents_df(spark, {})
    ledger = TokenLedger(spark, str(tmp_path / "ledger"))
    write_token_files(empty_df, str(tmp_path), byte_tokenizer, end_id=2)
    ledger.commit("first", deleted=empty_df)
    ledger.commit("second", count_tokens(empty_df, byte_tokenizer, "v1"))
    for result_df in (
        read_token_files(spark, str(tmp_path)),
        pack_documents(empty_df, byte_tokenizer, 2),
        ledger.totals(),
    ):
        assert result_df.collect() == []


def test_token_counts(spark, byte_tokenizer):
    texts = with_edge_case_texts([prose(1, 50)])
    counts_df = count_tokens(
        add_dirty_data(create_documents_df(spark, texts)), byte_tokenizer, "v1"
    )
    expected = zip(
        texts, map(len, reference_token_ids(byte_tokenizer, list(texts.values())))
    )
    assert to_multiset(counts_df, "doc_id", "n_tokens") == to_multiset(list(expected))


def test_incremental_totals_match_full_recount_after_each_batch(spark, tmp_path):
    ledger, expected_state, rng = (
        TokenLedger(spark, str(tmp_path), compact_after=2),
        {},
        random.Random(2),
    )
    for batch in range(4):
        deleted_ids = rng.choices(range(40), k=8)
        upserts = {
            (rng.randrange(30), rng.choice("xy")): (
                rng.choice(["a", None]),
                rng.choice(["en", None]),
                n_tokens,
            )
            for n_tokens in range(25)
        }
        rows = [
            (doc_id, source, lang, version, n_tokens)
            for (doc_id, version), (source, lang, n_tokens) in upserts.items()
        ]
        counts_df = create_df(
            spark, TOKEN_COUNTS_DDL, [*rows, *rows[:5], (None, "a", "en", "x", 5)]
        )
        assert ledger.commit(
            f"batch-{batch}",
            counts_df,
            create_df(spark, "doc_id long", list(zip([*deleted_ids, None]))),
        )
        assert not ledger.commit("batch-0", counts_df)

        expected_state = {
            key: value
            for key, value in expected_state.items()
            if key[0] not in deleted_ids
        } | upserts
        counts_by_group = defaultdict(list)
        for (_, version), (source, lang, n_tokens) in expected_state.items():
            counts_by_group[source, lang, version].append(n_tokens)
        assert to_multiset(ledger.totals()) == to_multiset(
            [
                (*group, len(counts), sum(counts))
                for group, counts in counts_by_group.items()
            ]
        )


def test_zero_is_valid_batch_id(spark, tmp_path):
    ledger = TokenLedger(spark, str(tmp_path))
    counts_df = create_df(spark, TOKEN_COUNTS_DDL, [(1, "a", "en", "x", 5)])
    initial_totals_df = ledger.totals()
    with pytest.raises(ValueError, match="needs an id"):
        ledger.commit("", counts_df)
    assert ledger.commit(0, counts_df) and not ledger.commit(0, deleted=counts_df)
    assert (
        initial_totals_df.collect() == []
        and initial_totals_df.dtypes == ledger.totals().dtypes
    )
    assert ledger.totals().collect() == [("a", "en", "x", 1, 5)]


def test_retrying_interrupted_commit_is_idempotent(spark, tmp_path, monkeypatch):
    def fail_replace(*_):
        raise OSError("stopped")

    counts_df = create_df(spark, TOKEN_COUNTS_DDL, [(1, "a", "en", "x", 5)])
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Table, "replace", fail_replace)
        TokenLedger(spark, str(tmp_path)).commit("night", counts_df)
    ledger = TokenLedger(spark, str(tmp_path))
    ledger.commit("night", counts_df)
    ledger.commit("night", counts_df)
    assert ledger.totals().collect() == [("a", "en", "x", 1, 5)]
