"""Resolve self-referencing hub links: hierarchies and same-as links.

For both, the number of iterations is logarithmic in the length of the longest path. Each iteration is
materialized to shared storage, which keeps query plans short and limits recomputation after executor loss to one iteration.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from strongroom.functions.columns import sum_or_zero
from strongroom.operators.lookups import lookup
from strongroom.sources.scratch import materialize


def build_hierarchy_bridge(nodes_df: DataFrame, key: str, parent_col: str) -> DataFrame:
    """Return the transitive closure: each (`descendant`, `ancestor`) pair, including self-pairs, with its `distance` in hops.

    `nodes_df` must have one row per key. Traversal stops at a missing parent or a cycle.
    """
    edges_df = lookup(
        nodes_df.select(key, parent_col),
        nodes_df.select(key),
        {parent_col: key},
        "left_semi",
    )
    self_pairs_df = nodes_df.select(
        F.col(key).alias("descendant"),
        F.col(key).alias("ancestor"),
        F.lit(0).alias("distance"),
    )
    one_hop_df = edges_df.where(F.col(key) != F.col(parent_col)).select(
        key, parent_col, F.lit(1)
    )
    max_distance = 1
    bridge_df, frontier_count = _materialize_and_count(
        self_pairs_df.union(one_hop_df), F.col("distance") == max_distance
    )
    while frontier_count:
        # Path doubling: extend each maximum-length path with every path that starts at its endpoint.
        frontier_df = bridge_df.where(F.col("distance") == max_distance).select(
            "descendant", F.col("ancestor").alias("_via")
        )
        joined_df = lookup(
            frontier_df,
            bridge_df.where(F.col("distance") > 0),
            {"_via": "descendant"},
            "inner",
        )
        extended_df = joined_df.select(
            "descendant", "ancestor", F.col("distance") + max_distance
        )
        shortest_paths_df = (
            bridge_df.union(extended_df)
            .groupBy("descendant", "ancestor")
            .agg(F.min("distance").alias("distance"))
        )
        max_distance *= 2
        bridge_df, frontier_count = _materialize_and_count(
            shortest_paths_df, F.col("distance") == max_distance
        )
    return bridge_df


def roll_up(
    bridge_df: DataFrame, totals_df: DataFrame, key: str, measures: Sequence[str]
) -> DataFrame:
    """Return each subtree's `node_count`, `height` and summed measures. `totals_df` must have at most one row per node."""
    subtrees_df = lookup(
        bridge_df, totals_df.select(key, *measures), {"descendant": key}
    )
    return subtrees_df.groupBy(F.col("ancestor").alias(key)).agg(
        F.count("*").alias("node_count"),
        F.max("distance").alias("height"),
        *(sum_or_zero(name).alias(name) for name in measures),
    )


def build_same_as_groups(
    members_df: DataFrame, links_df: DataFrame, key: str, same_as_col: str
) -> DataFrame:
    """Group keys into connected components, adding the component's smallest key as `master` and its `group_size`.

    The result covers all keys in `members_df` and both endpoints of every link.
    """
    endpoints_df = links_df.select(F.explode(F.array(key, same_as_col)))
    keys_df = members_df.select(key).union(endpoints_df).dropna().distinct()
    edges_df = links_df.where(F.col(key) != F.col(same_as_col))
    oriented_edges_df = edges_df.select(
        F.greatest(key, same_as_col).alias("high"),
        F.least(key, same_as_col).alias("low"),
    )
    components_df = find_connected_components(oriented_edges_df.distinct())
    sizes_df = components_df.groupBy("low").agg((F.count("*") + 1).alias("group_size"))
    key_to_master_df = lookup(keys_df, components_df, {key: "high"}).select(
        key, F.coalesce("low", key).alias("master")
    )
    return lookup(key_to_master_df, sizes_df, {"master": "low"}).fillna(
        {"group_size": 1}
    )


def find_connected_components(edges_df: DataFrame) -> DataFrame:
    """Rewire edges (`high` > `low`) until each connected component is a star centred on its smallest node.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014). The edge count never grows, and no adjacency lists are built.
    """
    high = F.col("high")
    low = F.col("low")
    min_neighbour = F.col("_lowest")
    changed = True
    while changed:
        # Large-star: replace each edge's low endpoint with that node's minimum neighbour.
        large_star_df = lookup(
            edges_df, _min_neighbours(edges_df), {"low": "high"}
        ).select(
            high,
            F.coalesce(min_neighbour, low).alias("low"),
            min_neighbour.isNotNull().alias("_moved"),
        )
        # Small-star: connect each node and its other smaller neighbours to its minimum neighbour.
        small_star_df = lookup(
            large_star_df, _min_neighbours(large_star_df), ["high"]
        ).select(
            F.when(low == min_neighbour, high).otherwise(low).alias("high"),
            min_neighbour.alias("low"),
            (F.col("_moved") | (low != min_neighbour)).alias("_moved"),
        )
        deduplicated_df = small_star_df.groupBy("high", "low").agg(
            F.bool_or("_moved").alias("_moved")
        )
        edges_df, changed = _materialize_and_count(deduplicated_df, F.col("_moved"))
        edges_df = edges_df.drop("_moved")
    return edges_df


def _min_neighbours(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("high").agg(F.min("low").alias("_lowest"))


def _materialize_and_count(df: DataFrame, condition: Column) -> tuple[DataFrame, int]:
    """Materialize `df` and count the rows matching `condition` in the same pass."""
    observation = Observation()
    materialized_df = materialize(
        df.observe(observation, F.count_if(condition).alias("matches"))
    )
    return materialized_df, observation.get["matches"]
