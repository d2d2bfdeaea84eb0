"""Test SimHash grouping and repeated passage removal against brute-force reference implementations."""

import random
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from strongroom.llm.repeated_passages import remove_repeated_passages
from strongroom.llm.simhash import (
    drop_near_duplicates,
    group_fingerprints,
    group_near_duplicates,
)
from tests.llm.corpus import (
    ascii_lower,
    index_by_doc_id,
    create_documents_df,
    prose,
    add_dirty_data,
    with_edge_case_texts,
    split_on_whitespace,
)
from tests.support import to_multiset, create_df


def reference_fingerprint(text) -> int:
    words = split_on_whitespace(ascii_lower(text))
    shingles = (
        [words[pos : pos + 3] for pos in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_connected_components(
    fingerprints: dict[int, int], max_distance: int = 3
) -> dict[int, int]:
    components = {doc_id: doc_id for doc_id in fingerprints}
    for left_id, right_id in combinations(fingerprints, 2):
        if (
            (fingerprints[left_id] ^ fingerprints[right_id]) % 2**64
        ).bit_count() <= max_distance:
            low, high = sorted([components[left_id], components[right_id]])
            if low < high:
                components = {
                    doc_id: low if label == high else label
                    for doc_id, label in components.items()
                }
    return components


def reference_retained_words(
    texts: dict[int, str | None], window_size: int
) -> dict[int, list[str]]:
    seen_windows, retained_words = set(), {}
    for doc_id in sorted(texts):
        words = split_on_whitespace(texts[doc_id])
        windows = [
            tuple(words[pos : pos + window_size])
            for pos in range(len(words) - window_size + 1)
        ]
        removed_positions = {
            pos + offset
            for pos, window in enumerate(windows)
            if window in seen_windows
            for offset in range(window_size)
        }
        retained_words[doc_id] = [
            word for pos, word in enumerate(words) if pos not in removed_positions
        ]
        seen_windows.update(windows)
    return retained_words


def test_fingerprints_and_groups_match_reference(spark):
    originals = [prose(seed, 400) for seed in range(15)]
    near_duplicates = [f"{text} more" for text in originals]
    texts = with_edge_case_texts(
        [*originals, *near_duplicates, originals[0].upper(), prose(0, 70_000)]
    )
    fingerprints = {
        doc_id: reference_fingerprint(text) for doc_id, text in texts.items()
    }
    components = reference_connected_components(fingerprints)
    docs_df = add_dirty_data(create_documents_df(spark, texts))

    results = index_by_doc_id(group_near_duplicates(docs_df))
    assert {
        doc_id: row.fingerprint % 2**64 for doc_id, row in results.items()
    } == fingerprints
    assert {doc_id: row.component_id for doc_id, row in results.items()} == components
    assert len(set(components.values())) < len(set(fingerprints.values()))
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns and index_by_doc_id(
        deduplicated_df
    ).keys() == set(components.values())


def test_splitting_oversized_buckets_preserves_components(spark):
    rng = random.Random(3)

    def flip_random_bits(value, num_bits, positions=range(63)):
        return value ^ sum(1 << bit for bit in rng.sample(positions, num_bits))

    cluster = [
        flip_random_bits(-12345, rng.randrange(3, 8), range(0, 63, 2))
        for _ in range(400)
    ]
    chain = [99]
    for step in range(40):
        chain.append(flip_random_bits(chain[-1], 4 if step == 20 else 3))
    values = cluster + chain + [0] * 300
    fingerprints = dict(zip(rng.sample(range(10_000), len(values)), values))
    fingerprints_df = create_df(
        spark, "doc_id long, fingerprint long", list(fingerprints.items())
    )
    groups_df = group_fingerprints(fingerprints_df, max_bucket=24)
    assert to_multiset(groups_df, "doc_id", "component_id") == to_multiset(
        list(reference_connected_components(fingerprints).items())
    )


@pytest.mark.parametrize(
    ("min_words", "slice_rows", "vocabulary"),
    [(50, 512, 5000), (50, 2, 5000), (8, 3, 4), (2, 5, 90)],
)
def test_removes_exactly_the_words_in_repeated_windows(
    spark, min_words, slice_rows, vocabulary
):
    rng = random.Random(min_words)
    shared_passages = [
        prose(-seed, 3 * min_words, vocabulary).split() for seed in range(1, 4)
    ]

    def sample_excerpt():
        start = rng.randrange(min_words)
        return " ".join(
            rng.choice(shared_passages)[
                start : start + min_words + rng.choice([-1, 0, 1, min_words])
            ]
        )

    def make_filler():
        return prose(rng.random(), rng.randrange(min_words), vocabulary)

    mixed_texts = [
        f"{make_filler()} {sample_excerpt()}\n{make_filler()}  {sample_excerpt()}"
        for _ in range(80)
    ]
    texts = with_edge_case_texts(
        [
            *mixed_texts,
            *mixed_texts[:3],
            "again " * 120,
            f"{prose(7, 60)} {prose(7, 60)}",
        ]
    )
    docs_df = add_dirty_data(create_documents_df(spark, texts))
    result_df = remove_repeated_passages(docs_df, min_words, slice_rows)
    assert sorted(result_df.columns) == sorted(docs_df.columns)

    results = index_by_doc_id(result_df)
    assert {
        doc_id: split_on_whitespace(row.text) for doc_id, row in results.items()
    } == reference_retained_words(texts, min_words)
    for doc_id, row in results.items():
        assert row.removed_words == len(split_on_whitespace(texts[doc_id])) - len(
            split_on_whitespace(row.text)
        )
        assert row.removed_words or row.text == texts[doc_id]


def test_preserves_whitespace_around_removed_passage(spark):
    texts = {1: "a b c d", 2: "  Title\n\na  b\tc d\nThe   end\n"}
    assert (
        index_by_doc_id(remove_repeated_passages(create_documents_df(spark, texts), 4))[
            2
        ].text
        == "  Title\n\nThe   end\n"
    )


def test_empty_corpora(spark):
    assert group_near_duplicates(create_documents_df(spark, {})).collect() == []
    assert remove_repeated_passages(create_documents_df(spark, {})).collect() == []
