"""Incrementally maintained token totals by source, language and tokenizer version."""

from collections.abc import Iterator

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strongroom.functions.columns import any_of, union_all
from strongroom.llm.steps import (
    deduplicate_by_doc_id,
    materialize_step,
    repartition_if_small,
)
from strongroom.llm.tasks import Batches, Columns, map_batches
from strongroom.llm.tokenizing import broadcast_tokenizer, tokenize_batches
from strongroom.sources.folders import Folder
from strongroom.sources.scratch import scratch_scope
from strongroom.sources.tables import Table

GROUP_COLUMNS = ["source", "lang", "tokenizer"]
MEASURES = ["n_docs", "n_tokens"]

_COUNT_SCHEMA = "doc_id long, source string, lang string, n_tokens long"
_TOTALS_SCHEMA = (
    "source string, lang string, tokenizer string, n_docs long, n_tokens long"
)


def count_tokens(docs: DataFrame, tokenizer_path: str, version: str) -> DataFrame:
    """Count the tokens in each document. A null text has zero tokens.

    Returns `doc_id`, `source`, `lang`, `n_tokens`, and a `tokenizer` column set to `version`.
    """
    texts = repartition_if_small(
        deduplicate_by_doc_id(
            docs.select(F.col("doc_id").cast("long"), "source", "lang", "text")
        )
    )
    counts = map_batches(
        texts,
        _count,
        _COUNT_SCHEMA,
        broadcast_tokenizer(docs.sparkSession, tokenizer_path),
    )
    return counts.withColumn("tokenizer", F.lit(version))


class TokenLedger:
    """A journal of signed per-document deltas and their aggregated totals. Assumes a single writer.

    Each batch is appended to the journal and then applied to the totals, both under its batch id. Commits are
    idempotent, and a commit interrupted between the two writes is completed by the next one.
    Every `compact_after` batches, the journal is compacted to one row per document and tokenizer version.
    """

    def __init__(self, spark: SparkSession, path: str, compact_after: int = 100):
        self._compact_after = compact_after
        self._journal = Table(Folder(spark, path) / "journal")
        self._totals = Table(Folder(spark, path) / "totals")

    def commit(
        self,
        batch_id: str | int,
        counts: DataFrame | None = None,
        deleted: DataFrame | None = None,
    ) -> bool:
        """Apply a batch unless its id has already been committed. Return whether the batch was new.

        `deleted` contains the `doc_id`s to remove; unknown ids are ignored. `counts` contains rows from
        `count_tokens` and is applied after the deletions. Each row is upserted by document and tokenizer version,
        which may change the document's source or language. If several rows have the same document and version,
        the greatest by (`n_tokens`, `source`, `lang`) is kept.

        `batch_id` is a number, such as a streaming micro-batch id, or a string of letters, digits, '-' and '_'.
        """
        if batch_id in (None, ""):
            raise ValueError("a batch needs an id")
        if counts is None and deleted is None:
            raise ValueError("a batch needs counts, deleted documents, or both")
        batch_id = str(batch_id)
        is_new = not self._journal.holds(batch_id)
        if is_new:
            with scratch_scope():
                self._journal.append(
                    self._changes(counts, deleted).withColumn(
                        "batch_id", F.lit(batch_id)
                    ),
                    batch_id,
                )
        for pending_id in sorted(self._journal.labels() - self._totals.labels()):
            dfs = [
                self._journal.read().where(F.col("batch_id") == pending_id),
                self._totals.read_if_exists(),
            ]
            self._totals.replace(
                _sum_deltas([df for df in dfs if df is not None], GROUP_COLUMNS),
                pending_id,
            )
        if self._journal.needs_compaction(self._compact_after):
            compacted = _sum_deltas([self._journal.read()], ["doc_id", *GROUP_COLUMNS])
            self._journal.replace(
                compacted.withColumn("batch_id", F.lit(None).cast("string"))
            )
        return is_new

    def totals(self) -> DataFrame:
        """Return `n_docs` and `n_tokens` for each non-empty group. The result is empty before the first commit.

        A null source or language forms its own group.
        """
        stored_totals = self._totals.read_if_exists()
        return (
            self._totals.folder.spark.createDataFrame([], _TOTALS_SCHEMA)
            if stored_totals is None
            else stored_totals
        )

    def _changes(
        self, counts: DataFrame | None, deleted: DataFrame | None
    ) -> DataFrame:
        """Compute the batch's deltas: the new counts minus the existing journal entries for the affected documents."""
        journal = self._journal.read_if_exists()
        deltas = []
        if deleted is not None and journal is not None:
            deltas.append(
                _negate_measures(
                    journal.join(deleted.select("doc_id"), "doc_id", "left_semi")
                )
            )
            journal = journal.join(deleted.select("doc_id"), "doc_id", "left_anti")
        if counts is not None:
            max_row = F.max(F.struct("n_tokens", "source", "lang")).alias("row")
            deduplicated = (
                counts.dropna(subset=["doc_id", "tokenizer"])
                .groupBy("doc_id", "tokenizer")
                .agg(max_row)
            )
            upserts = materialize_step(
                deduplicated.select(
                    "doc_id", "tokenizer", "row.*", F.lit(1).alias("n_docs")
                ).fillna(0, "n_tokens")
            )
            deltas.append(upserts)
            if journal is not None:
                deltas.append(
                    _negate_measures(
                        journal.join(upserts, ["doc_id", "tokenizer"], "left_semi")
                    )
                )
        if not deltas:
            spark = self._journal.folder.spark
            deltas.append(
                spark.createDataFrame(
                    [], f"{_COUNT_SCHEMA}, tokenizer string, n_docs long"
                )
            )
        return _sum_deltas(deltas, ["doc_id", *GROUP_COLUMNS])


def _negate_measures(entries: DataFrame) -> DataFrame:
    return entries.withColumns({measure: -F.col(measure) for measure in MEASURES})


def _sum_deltas(deltas: list[DataFrame], keys: list[str]) -> DataFrame:
    """Sum signed deltas by key, dropping keys whose measures all net to zero."""
    entries = union_all(df.select(*keys, *MEASURES) for df in deltas)
    sums = entries.groupBy(*keys).agg(
        *(F.sum(measure).alias(measure) for measure in MEASURES)
    )
    return sums.where(any_of(F.col(measure) != 0 for measure in MEASURES))


def _count(batches: Batches, tokenizer: Broadcast) -> Iterator[Columns]:
    for chunk, _, offsets in tokenize_batches(batches, tokenizer):
        yield {name: chunk[name] for name in ("doc_id", "source", "lang")} | {
            "n_tokens": np.diff(offsets)
        }
