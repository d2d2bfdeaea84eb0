"""Jobs that run each corpus operator with its production parameters on a directory of Parquet tables.

The directory contains `documents` (doc_id, text, lang, source, n_chars), `labels` (doc_id, quality, toxic),
`benchmark` (item_id, text) and `pages` (page_id, url, html).
"""

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strongroom.llm.decontamination import flag_contamination
from strongroom.llm.html_extraction import extract_main_text
from strongroom.llm.language_model import score_documents, train_language_model
from strongroom.llm.packing import pack_documents
from strongroom.llm.quality_classifier import classify_documents
from strongroom.llm.quality_rules import apply_quality_rules
from strongroom.llm.repeated_passages import remove_repeated_passages
from strongroom.llm.simhash import group_near_duplicates
from strongroom.llm.steps import repartition_if_small
from strongroom.llm.token_files import read_token_files, write_token_files
from strongroom.llm.tokenizing import resolve_tokenizer_path
from strongroom.sources.scratch import create_scratch_folder

END_ID = 2
PACKING_TOKENIZER = "word_bpe_49k.json"
STORAGE_TOKENIZER = "byte_bpe_50k.json"

# DuckDB SQL for the counts and base check of `run_quality_rules`, which do not depend on any sketch.
TEXT_SIGNALS_SQL = (Path(__file__).parent / "sql" / "text_signals.sql").read_text(
    encoding="utf-8"
)


def read_corpus_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the corpus directory."""
    return spark.read.parquet(f"{corpus_dir}/{name}.parquet")


def run_language_model_scoring(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Train a trigram model on 80% of the documents and score all of them, flagging the other 20% as `held_out`."""
    docs_df = read_corpus_table(spark, corpus_dir, "documents")
    model_path = create_scratch_folder(spark, "language-model").path
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    train_language_model(docs_df.where(~is_held_out), model_path)
    scores_df = score_documents(docs_df, model_path)
    return scores_df.select(
        "doc_id", is_held_out.alias("held_out"), *scores_df.columns[1:]
    )


def run_sequence_packing(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Pack all documents into 4,096-token sequences and return each segment with a checksum of its token ids."""
    segments_df = pack_documents(
        read_corpus_table(spark, corpus_dir, "documents"),
        resolve_tokenizer_path(PACKING_TOKENIZER),
        END_ID,
    )
    checksum = F.crc32("token_ids").alias("ids_crc32")
    return segments_df.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def run_token_file_round_trip(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Write all documents to compressed token files, read them back and return the rows with token id checksums."""
    output_dir = create_scratch_folder(spark, "token-files").path
    write_token_files(
        read_corpus_table(spark, corpus_dir, "documents"),
        output_dir,
        resolve_tokenizer_path(STORAGE_TOKENIZER),
        END_ID,
    )
    tokens_df = read_token_files(spark, output_dir)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32")
    )


def run_quality_classifier(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Predict each document's junk and toxicity probabilities, using source as the host and language as the path."""
    return classify_documents(
        read_corpus_table(spark, corpus_dir, "documents"),
        read_corpus_table(spark, corpus_dir, "labels"),
    )


def run_simhash_grouping(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's hex-encoded SimHash fingerprint and near-duplicate group."""
    groups_df = group_near_duplicates(read_corpus_table(spark, corpus_dir, "documents"))
    return groups_df.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def run_quality_rules(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Compute each document's text statistics and check whether they are typical for its language and source."""
    results_df = apply_quality_rules(read_corpus_table(spark, corpus_dir, "documents"))
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return results_df.select(
        "doc_id", *count_cols, "base_failed", "kept", "failed_rules"
    )


def run_contamination_check(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark passage."""
    return flag_contamination(
        read_corpus_table(spark, corpus_dir, "documents"),
        read_corpus_table(spark, corpus_dir, "benchmark"),
    )


def page_texts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    pages_df = repartition_if_small(
        read_corpus_table(spark, corpus_dir, "pages").select("page_id", "url", "html"),
        "page_id",
    )
    return extract_main_text(pages_df).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def run_passage_deduplication(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that also appear in an earlier document."""
    return remove_repeated_passages(
        read_corpus_table(spark, corpus_dir, "documents").select("doc_id", "text")
    )
