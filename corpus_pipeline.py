"""Pipeline from raw documents to packed training sequences, built on `strongroom.llm`.

Every stage takes `(spark, docs, corpus_dir)` and processes the full output of the previous stage. All but the last
preserve the input columns. Rows with a null `doc_id` are dropped, and rows with the same `doc_id` count once.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strongroom.llm.decontamination import drop_contaminated
from strongroom.llm.jobs import END_ID, PACKING_TOKENIZER, read_corpus_table
from strongroom.llm.packing import pack_documents
from strongroom.llm.quality_classifier import drop_rejected
from strongroom.llm.repeated_passages import remove_repeated_passages
from strongroom.llm.simhash import drop_near_duplicates
from strongroom.llm.steps import eager_shuffle_cleanup
from strongroom.llm.tokenizing import resolve_tokenizer_path
from strongroom.llm.words import WORD_PATTERN
from strongroom.sources.scratch import create_scratch_folder, scratch_scope


def filter_by_quality(
    spark: SparkSession, docs: DataFrame, corpus_dir: str
) -> DataFrame:
    """Drop documents classified as low quality or toxic."""
    return drop_rejected(docs, read_corpus_table(spark, corpus_dir, "labels"))


def deduplicate_by_simhash(
    spark: SparkSession, docs: DataFrame, corpus_dir: str
) -> DataFrame:
    """Keep the first document in each near-duplicate cluster. All texts without words form one cluster."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def deduplicate_passages(
    spark: SparkSession, docs: DataFrame, corpus_dir: str
) -> DataFrame:
    """Remove passages seen in an earlier document, update `n_chars`, and drop documents that lose all their words."""
    # Pad the name to be longer than every input column name, so it cannot collide.
    count_col = "removed_words".ljust(max(map(len, docs.columns)) + 1, "_")
    deduped = remove_repeated_passages(docs, count_column=count_col)
    changed = F.col(count_col) > 0
    n_chars = F.when(changed, F.length("text")).otherwise(F.col("n_chars"))
    return (
        deduped.where(~changed | F.col("text").rlike(WORD_PATTERN))
        .withColumn("n_chars", n_chars)
        .drop(count_col)
    )


def decontaminate(spark: SparkSession, docs: DataFrame, corpus_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage."""
    return drop_contaminated(docs, read_corpus_table(spark, corpus_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, corpus_dir: str) -> DataFrame:
    """Pack documents into 4,096-token sequences, returning one row per document segment with its token IDs."""
    return pack_documents(docs, resolve_tokenizer_path(PACKING_TOKENIZER), END_ID)


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("simhash_near_dedup", deduplicate_by_simhash),
    ("suffix_array_dedup", deduplicate_passages),
    ("benchmark_decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Run all stages on the documents in `corpus_dir`, materializing each stage's output as Parquet."""
    docs = read_corpus_table(spark, corpus_dir, "documents")
    scratch_dir = create_scratch_folder(spark, "pipeline")
    for name, stage in STAGES:
        with scratch_scope(), eager_shuffle_cleanup(spark):
            stage(spark, docs, corpus_dir).write.parquet((scratch_dir / name).path)
        docs = spark.read.parquet((scratch_dir / name).path)
    return docs
