"""Test the adaptive quality rules and the quality classifier, including its site priors."""

import math

import duckdb
import pytest
from pyspark.sql import functions as F

from strongroom.llm.jobs import TEXT_SIGNALS_SQL, read_corpus_table
from strongroom.llm.quality_classifier import (
    classify_documents,
    compute_site_posteriors,
    parse_host_and_path,
)
from strongroom.llm.quality_rules import (
    apply_quality_rules,
    build_signal_sketches,
    compute_text_signals,
)
from tests.llm.corpus import (
    DOCUMENTS_DDL,
    index_by_doc_id,
    create_documents_df,
    prose,
    add_dirty_data,
    with_edge_case_texts,
)
from tests.support import to_multiset, create_df, get_physical_plan

LABELS_DDL = "doc_id long, quality int, toxic int"
EVIDENCE_DDL = "doc_id long, host string, path string, junk double"


def make_words_of_length(seed: int, length: int) -> str:
    return " ".join(f"{seed + i:x}".rjust(length, "q") for i in range(20))


def test_signals_match_reference_sql(spark):
    multiline_text = "a b\n\n a b\na b\n \n \na b\r\n#*$%&|<> !\na b"
    texts = with_edge_case_texts(
        [
            multiline_text,
            "a b c d e a b c d",
            "a a a a a a",
            *(prose(n, 3 * n, 4) for n in range(40)),
        ]
    )
    docs_df = create_documents_df(spark, texts)
    conn = duckdb.connect()
    conn.register("documents", docs_df.toArrow())
    expected = conn.sql(TEXT_SIGNALS_SQL)
    result_df = apply_quality_rules(add_dirty_data(docs_df))
    assert to_multiset(result_df, *expected.columns) == to_multiset(expected.fetchall())
    assert result_df.where("base_failed AND kept OR kept IS NULL").isEmpty()


def test_signals_split_each_text_once_without_python_udfs(spark, corpus_dir):
    plan = get_physical_plan(
        compute_text_signals(read_corpus_table(spark, corpus_dir, "documents"))
    )
    assert (
        plan.count("array_join") == 1 and "Python" not in plan and "Arrow" not in plan
    )


def test_thresholds_fall_back_from_group_to_language_to_corpus(spark):
    baseline = (
        [("en", "web", 4)] * 400 + [("en", "papers", 12)] * 30 + [("de", None, 12)] * 30
    )
    cases = [
        ("en", "web", 12),
        ("en", "papers", 4),
        ("de", "tiny", 12),
        ("de", "tiny", 4),
    ]
    cases += [(None, None, 4), (None, None, 12)]
    rows = [
        (n, make_words_of_length(n, word_length), lang, source, None)
        for n, (lang, source, word_length) in enumerate(cases + baseline)
    ]
    docs_df = create_df(spark, DOCUMENTS_DDL, rows)
    results = index_by_doc_id(apply_quality_rules(docs_df, min_documents=20))
    assert {doc_id for doc_id, row in results.items() if not row.kept} == {0, 1, 3, 5}
    assert results[0].failed_rules == ["word_length"]

    baseline_sketches = build_signal_sketches(
        compute_text_signals(docs_df.where("doc_id >= 6"))
    )
    incremental_df = apply_quality_rules(
        docs_df.where("doc_id < 6"),
        min_documents=20,
        earlier_sketches=baseline_sketches,
    )
    assert index_by_doc_id(incremental_df.where("NOT kept")).keys() == {0, 1, 3, 5}


def test_classifier_accuracy_on_held_out_labels(spark, data_dir):
    docs_df, labels_df = (
        read_corpus_table(spark, str(data_dir / "sf0.1"), name)
        for name in ("documents", "labels")
    )
    held_out_df = classify_documents(docs_df, labels_df.where("doc_id % 4 > 0")).join(
        labels_df.where("doc_id % 4 = 0"), "doc_id"
    )
    clean_keep_rate, junk_keep_rate, toxic_keep_rate = (
        held_out_df.where(condition).agg(F.avg(F.col("kept").cast("int"))).first()[0]
        for condition in ("quality = 1 AND toxic = 0", "quality = 0", "toxic = 1")
    )
    assert clean_keep_rate > 0.99 and junk_keep_rate < 0.03 and toxic_keep_rate < 0.03


def test_site_prior_effect_on_borderline_documents_grows_with_site_size(spark):
    sites = [
        ("spam", "a", 200, 4.0),
        ("good", "a", 400, -4.0),
        ("good", "forum", 100, 4.0),
        (None, None, 1, 4.0),
    ]
    sites += [(f"plain{i}", "a", 30, -1.0) for i in range(20)] + [("new", "a", 0, 0.0)]
    rows = [
        (-1, host, path, log_odds)
        for host, path, num_docs, log_odds in sites
        for _ in range(num_docs)
    ]
    borderline_rows = [
        (doc_id, host, path, 0.0) for doc_id, (host, path, _, _) in enumerate(sites)
    ]
    posteriors_df = compute_site_posteriors(
        create_df(
            spark, EVIDENCE_DDL, rows + borderline_rows + [(99, "spam", "a", -12.0)]
        ),
        ["junk"],
    )
    junk_probs = {
        doc_id: row.junk
        for doc_id, row in index_by_doc_id(posteriors_df.where("doc_id >= 0")).items()
    }
    assert (
        junk_probs[1] < 0.1
        and 0.5 < junk_probs[3] < 0.9 < junk_probs[2] < junk_probs[0]
    )
    assert junk_probs[len(sites) - 1] == pytest.approx(0.5) and junk_probs[99] < 0.01


def test_site_priors_shrink_to_corpus_rate_when_differences_are_noise(spark):
    rows = [
        (doc_id, f"host{doc_id % 7}", "a", 5.0 if doc_id % 10 == 0 else -5.0)
        for doc_id in range(703)
    ]
    corpus_rate = sum(1 / (1 + math.exp(-row[3])) for row in rows) / len(rows)
    priors = [
        row.junk_prior
        for row in compute_site_posteriors(
            create_df(spark, EVIDENCE_DDL, rows), ["junk"]
        ).collect()
    ]
    assert priors == pytest.approx([corpus_rate] * len(rows), abs=1e-4)


def test_parses_host_and_path_from_url(spark):
    urls = ["https://A.example.org/en/1.html?x=/y/", "http://b.example.org/1", "a b"]
    urls_df = create_df(spark, "url string", list(zip(urls)))
    expected = [("a.example.org", "en"), ("b.example.org", ""), (None, None)]
    assert to_multiset(
        urls_df.withColumns(parse_host_and_path("url")), "host", "path"
    ) == to_multiset(expected)


@pytest.mark.parametrize(
    "labels", [[], [(0, 1, None), (0, 1, None), (1, None, 0), (None, 0, 1), (77, 0, 1)]]
)
def test_keeps_all_documents_when_training_set_has_no_junk_or_toxic_examples(
    spark, labels
):
    texts = with_edge_case_texts([prose(seed, 50) for seed in range(5)])
    docs_df = add_dirty_data(
        create_documents_df(spark, texts).withColumn(
            "source", F.when(F.col("doc_id") > 2, "web")
        )
    )
    results = index_by_doc_id(
        classify_documents(docs_df, create_df(spark, LABELS_DDL, labels))
    )
    assert results.keys() == texts.keys() and all(row.kept for row in results.values())


def test_empty_corpora(spark):
    assert apply_quality_rules(create_documents_df(spark, {})).collect() == []
    assert (
        classify_documents(
            create_documents_df(spark, {}), create_df(spark, LABELS_DDL, [(1, 1, 0)])
        ).collect()
        == []
    )
