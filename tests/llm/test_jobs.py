"""Test the built-in jobs and the corpus pipeline on the sample tables and on synthetic data with known defects."""

import html
import re
import zlib
from collections import Counter

import duckdb
import numpy as np
import pytest

import corpus_pipeline
from strongroom.llm import jobs
from strongroom.llm.__main__ import main
from strongroom.sources.scratch import materialize
from tests.llm.corpus import (
    index_by_doc_id,
    create_documents_df,
    reference_token_ids,
    prose,
    add_dirty_data,
    with_edge_case_texts,
    split_on_whitespace,
)
from tests.support import to_multiset, create_df


@pytest.fixture(scope="module")
def sample_texts(spark, corpus_dir):
    return dict(
        jobs.read_corpus_table(spark, corpus_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )


@pytest.fixture(scope="module")
def planted(spark, tmp_path_factory):
    """Write label and benchmark tables, and return their directory along with synthetic documents.

    There are 40 clean and 20 low-quality documents, followed by an exact duplicate, a document with a
    repeated passage, a substring of another document, a benchmark-contaminated document and the edge cases.
    """
    folder = tmp_path_factory.mktemp("planted")
    benchmark_item = prose(-1, 30, 10**6)
    clean_texts = [prose(seed, 150) for seed in range(40)]
    junk_texts = [
        prose(seed, 150).upper().replace(" ", "!!! ") for seed in range(40, 60)
    ]
    passage = " ".join(clean_texts[1].split()[20:80])
    cases = [
        clean_texts[0],
        f"{prose(61, 100)} {passage}",
        passage,
        f"{prose(63, 100)} {benchmark_item}",
    ]
    labels = [(doc_id, int(doc_id < 40), 0) for doc_id in range(0, 60, 2)]
    create_df(spark, "doc_id long, quality int, toxic int", labels).write.parquet(
        f"{folder}/labels.parquet"
    )
    create_df(spark, "item_id long, text string", [(1, benchmark_item)]).write.parquet(
        f"{folder}/benchmark.parquet"
    )
    return str(folder), with_edge_case_texts(clean_texts + junk_texts + cases)


def test_language_model_beats_unigram_baseline_on_held_out_documents(
    spark, corpus_dir, sample_texts
):
    scores = index_by_doc_id(jobs.run_language_model_scoring(spark, corpus_dir))
    held_out_ids = {
        doc_id for doc_id in sample_texts if zlib.crc32(str(doc_id).encode()) % 5 == 1
    }
    assert {doc_id for doc_id, row in scores.items() if row.held_out} == held_out_ids
    num_train_tokens = sum(
        len(split_on_whitespace(text)) + 1
        for doc_id, text in sample_texts.items()
        if doc_id not in held_out_ids
    )
    assert {row.train_tokens for row in scores.values()} == {num_train_tokens}
    assert (
        sum(scores[doc_id].score - scores[doc_id].base_score for doc_id in held_out_ids)
        > 0
    )


def test_token_file_checksums(spark, corpus_dir, sample_texts, byte_tokenizer):
    token_ids_per_doc = reference_token_ids(byte_tokenizer, list(sample_texts.values()))
    expected = [
        (doc_id, zlib.crc32(np.array([*token_ids, 2], "<u4")))
        for doc_id, token_ids in zip(sample_texts, token_ids_per_doc)
    ]
    assert to_multiset(
        jobs.run_token_file_round_trip(spark, corpus_dir), "doc_id", "ids_crc32"
    ) == to_multiset(expected)


def test_exact_duplicates_share_a_group(spark, corpus_dir, sample_texts):
    groups = index_by_doc_id(jobs.run_simhash_grouping(spark, corpus_dir))
    assert all(re.fullmatch("[0-9a-f]{16}", row.fingerprint) for row in groups.values())
    text_component_pairs = {
        (text, groups[doc_id].component_id) for doc_id, text in sample_texts.items()
    }
    assert len(text_component_pairs) == len(set(sample_texts.values()))


def test_quality_rules_match_reference_sql(spark, corpus_dir):
    conn = duckdb.connect()
    conn.sql(f"CREATE VIEW documents AS FROM '{corpus_dir}/documents.parquet'")
    expected = conn.sql(jobs.TEXT_SIGNALS_SQL)
    assert to_multiset(
        jobs.run_quality_rules(spark, corpus_dir), *expected.columns
    ) == to_multiset(expected.fetchall())


def test_finds_every_verbatim_benchmark_item(spark, corpus_dir, sample_texts):
    items = [
        row.text
        for row in jobs.read_corpus_table(spark, corpus_dir, "benchmark").collect()
    ]
    verbatim_ids = {
        doc_id
        for doc_id, text in sample_texts.items()
        if any(item in text for item in items)
    }
    flagged_ids = index_by_doc_id(
        jobs.run_contamination_check(spark, corpus_dir).where("contaminated")
    ).keys()
    assert (
        verbatim_ids
        and verbatim_ids <= flagged_ids
        and len(flagged_ids) < 1.2 * len(verbatim_ids)
    )


def test_page_texts_cli_extracts_article_text(spark, corpus_dir, tmp_path, monkeypatch):
    monkeypatch.setattr("strongroom.llm.__main__.build_session", lambda: spark)
    main(["page_texts", "--corpus", corpus_dir, "--output", str(tmp_path / "texts")])
    expected = []
    for page in jobs.read_corpus_table(spark, corpus_dir, "pages").collect():
        article = re.search("<article>(.*)</article>", page.html, re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page.page_id, page.url, text, len(text)))
    assert to_multiset(spark.read.parquet(str(tmp_path / "texts"))) == to_multiset(
        expected
    )


def test_each_stage_removes_only_expected_documents(spark, planted):
    folder, texts = planted
    docs_df, removed_by_stage = add_dirty_data(create_documents_df(spark, texts)), {}
    remaining_ids = set(range(64))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result_df = stage(spark, docs_df, folder)
        assert result_df.dtypes == docs_df.dtypes
        docs_df = materialize(result_df)
        retained_docs = index_by_doc_id(docs_df)
        removed_by_stage[name], remaining_ids = (
            remaining_ids - retained_docs.keys(),
            remaining_ids & retained_docs.keys(),
        )
    assert list(removed_by_stage.values()) == [set(range(40, 60)), {60}, {62}, {63}]
    assert all(retained_docs[doc_id].text == texts[doc_id] for doc_id in range(40))
    assert retained_docs[61].text.split() == prose(61, 100).split() and retained_docs[
        61
    ].n_chars == len(retained_docs[61].text)
    assert {
        segment.doc_id
        for segment in corpus_pipeline.pack(spark, docs_df, folder).collect()
    } == retained_docs.keys()


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_each_stage_handles_edge_cases_and_empty_input(spark, planted, name):
    stage = dict(corpus_pipeline.STAGES)[name]
    edge_case_texts = with_edge_case_texts([])
    rows = stage(
        spark, add_dirty_data(create_documents_df(spark, edge_case_texts)), planted[0]
    ).collect()
    assert {row.doc_id for row in rows} <= edge_case_texts.keys() and len(
        set(rows)
    ) == len(rows) > 0
    assert stage(spark, create_documents_df(spark, {}), planted[0]).collect() == []


def test_pipeline_packs_into_minimum_number_of_sequences(spark, data_dir):
    sequence_lengths = Counter()
    for segment in corpus_pipeline.run(spark, str(data_dir / "sf0.001")).collect():
        sequence_lengths[segment.sequence_id] += segment.length
    assert max(sequence_lengths.values()) == 4096 and len(sequence_lengths) == -(
        -sequence_lengths.total() // 4096
    )
