"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.support import create_df

DOCUMENTS_DDL = "doc_id long, text string, lang string, source string, n_chars long"
# Column names that collide with the operators' internal columns or require quoting.
CONFLICTING_COLUMNS = [
    *"count row others spans kept host path bucket stream fingerprint n_words words removed_words".split(),
    "a.b",
    "unit `price`",
]
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "One two",
    "  ÄÖ äö nbsp   emoji 🙂 İstanbul\x00 ß\n\nend\r\n",
    "a <|endoftext|>  b's  <|startoftext|>",
    "x" * 5000,
    "again " * 300,
]


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def prose(seed, num_words: int, vocab_size: int = 5000) -> str:
    """Generate text from pseudo-words with a Zipf-like frequency distribution."""
    rng = random.Random(seed)
    word_ids = (int(vocab_size ** rng.random()) for _ in range(num_words))
    syllables = "ba ke di lo mu na pe ri so tu".split()
    return " ".join(
        "".join(syllables[int(digit)] for digit in str(word_id)) for word_id in word_ids
    )


def create_documents_df(spark: SparkSession, texts: dict[int, str | None]) -> DataFrame:
    rows = [
        (doc_id, text, "en", "web", text and len(text) or None)
        for doc_id, text in texts.items()
    ]
    return create_df(spark, DOCUMENTS_DDL, rows)


def with_edge_case_texts(texts: list[str]) -> dict[int, str | None]:
    """Key the texts by sequential IDs from 0, and add the edge cases under negative and int64 boundary IDs."""
    edge_case_ids = [-(2**63), 2**63 - 1, *range(-1, -len(EDGE_CASE_TEXTS), -1)]
    return dict(enumerate(texts)) | dict(zip(edge_case_ids, EDGE_CASE_TEXTS))


def add_dirty_data(docs_df: DataFrame) -> DataFrame:
    """Add duplicate rows, rows with a null ID, and columns with conflicting names."""
    null_id_df = docs_df.withColumn("doc_id", F.lit(None).cast("long"))
    dirty_df = (
        docs_df.union(docs_df.where("doc_id % 3 = 0")).union(null_id_df).coalesce(3)
    )
    return dirty_df.select("*", *(F.lit(7).alias(name) for name in CONFLICTING_COLUMNS))


def reference_token_ids(
    tokenizer_path: str, texts: list[str | None]
) -> list[list[int]]:
    """Return the expected token IDs for each text by calling the tokenizer directly."""
    tokenizer = Tokenizer.from_file(tokenizer_path)
    tokenizer.encode_special_tokens = True
    return [
        encoding.ids
        for encoding in tokenizer.encode_batch(
            [text or "" for text in texts], add_special_tokens=False
        )
    ]


def index_by_doc_id(df: DataFrame) -> dict:
    """Collect the rows into a dict keyed by `doc_id`, asserting that the IDs are unique."""
    rows = df.collect()
    assert len({row.doc_id for row in rows}) == len(rows)
    return {row.doc_id: row for row in rows}
