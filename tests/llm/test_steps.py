"""Tests for the DataFrame steps and Arrow batch helpers shared by the operators."""

import pyarrow as pa

from strongroom.llm.steps import deduplicate_by_doc_id, join_groups
from strongroom.llm.tasks import iter_chunks, iter_groups, rebatch_by_group
from tests.support import to_multiset, create_df


def test_deduplicate_keeps_one_row_per_doc_id(spark):
    rows = [
        (1, "a", 9),
        (1, "b", 1),
        (1, "b", 2),
        (2, None, None),
        (2, None, None),
        (None, "c", 3),
    ]
    docs_df = create_df(spark, "doc_id long, text string, row int", rows)
    assert to_multiset(deduplicate_by_doc_id(docs_df)) == to_multiset(
        [(1, "b", 2), (2, None, None)]
    )


def test_join_groups_spreads_hot_keys_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = session.range(9000, numPartitions=8).selectExpr(
        "id", "IF(id % 3 = 0, NULL, id % 1000) AS key"
    )
    joined_df = join_groups(df, df.groupBy("key").count(), ["key"], "count")
    assert to_multiset(joined_df, "count") == {(3000,): 3000, (6,): 6000}
    assert max(to_multiset(joined_df, "spark_partition_id()").values()) < 1500


def test_rebatching_preserves_all_rows():
    keys = [1, 1, 1, 1, 2, 3, 3, 4]
    table = pa.table(
        {
            "key": keys,
            "text": ["a" * 100, None, "", "b" * 1000, "c", "d" * 90, "e" * 90, "f"],
        }
    )
    batches = table.to_batches(3)
    assert [len(chunk) for chunk in iter_chunks(batches, "text", 200)] == [4, 3, 1]
    assert [batch["key"].to_pylist() for batch in rebatch_by_group(batches, "key")] == [
        [1, 1, 1, 1, 2],
        [3, 3],
        [4],
    ]
    assert [
        (key, sum(map(len, group))) for key, group in iter_groups(batches, "key")
    ] == [(1, 4), (2, 1), (3, 2), (4, 1)]
