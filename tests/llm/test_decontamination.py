"""Test the q-gram filter and banded alignment against a full alignment of every passage with every text."""

import random

import numpy as np
import pytest

from strongroom.llm import decontamination
from strongroom.llm.decontamination import (
    EditBudget,
    PassageIndex,
    find_benchmark_matches,
    flag_contamination,
    normalise_text,
)
from tests.llm.corpus import (
    index_by_doc_id,
    create_documents_df,
    prose,
    add_dirty_data,
    with_edge_case_texts,
)
from tests.support import to_multiset, create_df

BENCHMARK_DDL = "item_id long, text string"


def reference_substring_edit_distance(passage: str, text: str) -> int:
    """Return the minimum edit distance between `passage` and any substring of `text`."""
    chars = np.array(list(text), str)
    offsets = np.arange(len(text) + 1)
    costs = np.zeros(len(text) + 1, int)
    for row, char in enumerate(passage, start=1):
        costs = np.append(row, np.minimum(costs[:-1] + (chars != char), costs[1:] + 1))
        costs = np.minimum.accumulate(costs - offsets) + offsets
    return int(costs.min())


def apply_random_edits(text: str, num_edits: int, rng: random.Random) -> str:
    """Corrupt the text with random insertions, deletions or substitutions."""
    edit_ops = rng.choice([[(0, "x")], [(1, "")], [(0, "x"), (1, ""), (1, "é")]])
    for _ in range(num_edits):
        pos, (num_deleted, inserted) = rng.randrange(len(text)), rng.choice(edit_ops)
        text = text[:pos] + inserted + text[pos + num_deleted :]
    return text


@pytest.mark.parametrize(
    "budget", [EditBudget(), EditBudget(30, 0.2, 12), EditBudget(40, 0.0, 20)]
)
def test_matches_agree_with_full_alignment(spark, budget):
    rng = random.Random(4)
    items = {i: prose(-i - 1, 3 + 2 * i, 10**6) for i in range(8)}

    def make_contaminated_text():
        padding = [prose(rng.random(), rng.choice([0, 0, 8])) for _ in range(2)]
        return apply_random_edits(rng.choice(items), rng.randrange(10), rng).join(
            padding
        )

    texts = with_edge_case_texts([make_contaminated_text() for _ in range(120)])
    expected = []
    for doc_id, text in texts.items():
        for item_id, item in items.items():
            distances = (
                (
                    reference_substring_edit_distance(passage, normalise_text(text)),
                    passage,
                )
                for passage in budget.passages(item)
            )
            if match_distances := [
                edits
                for edits, passage in distances
                if edits <= budget.edits(len(passage))
            ]:
                expected.append(
                    (doc_id, item_id, len(match_distances), min(match_distances))
                )
    expected += [
        (doc_id, 50, *match) for doc_id, item_id, *match in expected if item_id == 7
    ]
    benchmark_df = create_df(
        spark, BENCHMARK_DDL, [*items.items(), (50, items[7]), (51, None), (None, "")]
    )
    matches_df = find_benchmark_matches(
        add_dirty_data(create_documents_df(spark, texts)),
        benchmark_df,
        budget,
        passages_per_block=16,
    )
    assert expected and to_multiset(matches_df) == to_multiset(expected)


def test_chunked_scan_finds_all_exact_matches(monkeypatch):
    passage = prose(1, 30, 10**6)[:80]
    code_points = np.array(
        [ord(c) for seed in range(40) for c in prose(seed + 2, seed) + passage],
        np.uint32,
    )
    exact_matches = {
        match
        for match in PassageIndex([passage], EditBudget()).matches(code_points)
        if match[2] == 0
    }
    monkeypatch.setattr(decontamination, "_MAX_HITS", 50)
    assert len(exact_matches) == 40 and exact_matches <= set(
        PassageIndex([passage], EditBudget()).matches(code_points)
    )


def test_excerpt_matching_ignores_case_and_whitespace(spark):
    item = prose(1, 80, 10**6)
    texts = {
        1: f"{prose(2, 200_000)} {item[100:220].upper()}",
        2: item.replace(" ", "\n "),
        3: item[:50],
        4: None,
    }
    results = index_by_doc_id(
        flag_contamination(
            add_dirty_data(create_documents_df(spark, texts)),
            create_df(spark, BENCHMARK_DDL, [(None, item)]),
        )
    )
    assert {doc_id: row.contaminated for doc_id, row in results.items()} == {
        1: True,
        2: True,
        3: False,
        4: False,
    }


def test_empty_tables(spark):
    assert (
        flag_contamination(
            create_documents_df(spark, {}),
            create_df(spark, BENCHMARK_DDL, [(1, prose(1, 30))]),
        ).collect()
        == []
    )
    assert flag_contamination(
        create_documents_df(spark, {1: "a"}), create_df(spark, BENCHMARK_DDL, [])
    ).collect() == [(1, False, 0, None)]


@pytest.mark.parametrize("edits", [0, 6])
def test_finds_excerpt_at_every_offset(spark, edits):
    item = prose(1, 80, 10**6)[:300].strip()
    texts = {}
    for start in range(len(item) - 79):
        # Synthetic worst case: corrupt the excerpt at the positions that invalidate the most q-grams.
        excerpt = list(item[start : start + 80])
        excerpt[9 : 10 * edits : 10] = "#" * edits
        texts[start] = (
            f"{prose(start + 2, 9)}<{''.join(excerpt)}>{prose(-start - 1, 9)}"
        )
    results = index_by_doc_id(
        flag_contamination(
            create_documents_df(spark, texts),
            create_df(spark, BENCHMARK_DDL, [(1, item)]),
        )
    )
    num_missed = sum(not row.contaminated for row in results.values())
    assert not num_missed, f"{num_missed} of {len(texts)} missed"
    assert {doc_id: row.edits for doc_id, row in results.items()} == dict.fromkeys(
        texts, edits
    )


def test_counts_distinct_passages_of_long_or_repetitive_items(spark):
    repeated_text = prose(3, 30, 10**6)
    items = {
        1: prose(1, 2000, 10**6),
        2: "ab" * 500,
        3: f"{repeated_text} {prose(4, 20, 10**6)} {repeated_text} end",
    }
    benchmark_df = create_df(spark, BENCHMARK_DDL, list(items.items()))
    expected = [
        (n, n, len({item[pos : pos + 80] for pos in range(len(item) - 79)}), 0)
        for n, item in items.items()
    ]
    assert to_multiset(
        find_benchmark_matches(
            create_documents_df(spark, items), benchmark_df, passages_per_block=64
        )
    ) == to_multiset(expected)


def test_shared_text_matches_every_item_containing_it(spark):
    shared_text = prose(1, 40, 10**6)
    items = [
        (1, shared_text),
        (1, shared_text),
        (2, shared_text.upper()),
        (None, shared_text),
        (3, f"{shared_text} {prose(2, 20, 10**6)}"),
    ]
    docs_df = create_documents_df(spark, {7: shared_text})
    benchmark_df = create_df(spark, BENCHMARK_DDL, items)
    assert flag_contamination(docs_df, benchmark_df).collect() == [(7, True, 4, 0)]
    counts = {
        row.item_id: row.n_passages
        for row in find_benchmark_matches(docs_df, benchmark_df).collect()
    }
    assert counts[1] == counts[2] == counts[None] == len(shared_text) - 79 <= counts[3]


def test_short_items_require_exact_match(spark):
    # Synthetic data: one item per length, with no characters shared between items, plus a corrupted copy of each.
    items = {
        length: "".join(chr(0x4E00 + 32 * length + pos) for pos in range(length))
        for length in range(1, 32)
    }
    texts = {
        length: f"{prose(length, length % 3)} {item} {prose(-length, length % 2)}"
        for length, item in items.items()
    }
    texts |= {
        -length: texts[length].replace(item[length // 2], "#")
        for length, item in items.items()
    }
    matches_df = find_benchmark_matches(
        create_documents_df(spark, texts),
        create_df(spark, BENCHMARK_DDL, [*items.items(), (0, " \n")]),
    )
    assert sorted(map(tuple, matches_df.collect())) == [
        (length, length, 1, 0) for length in items
    ]
