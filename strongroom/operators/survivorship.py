"""Survivorship rules for building one golden record per key from overlapping, conflicting sources."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from strongroom.conventions import DSS, SystemColumns
from strongroom.functions.columns import union_all
from strongroom.functions.text import trim_to_null
from strongroom.operators.picking import aggregate_by_key


def build_golden_record(
    sources: Sequence[DataFrame],
    key: Sequence[str],
    attributes: Sequence[str],
    names: SystemColumns = DSS,
) -> DataFrame:
    """Return one row per key with the most recently loaded non-null, non-blank value of each attribute.

    Ties on load time go to the source listed first. `<attribute>_source` is the record source of the
    selected value, the load time is the key's latest, and `source_count` counts the sources containing the key.
    """
    combined_df = union_all(
        source.select(
            *key, *attributes, *names.lineage, F.lit(-rank).alias("_priority")
        )
        for rank, source in enumerate(sources)
    )

    def select_surviving_value(name: str) -> Column:
        value = (
            trim_to_null(F.col(name))
            if isinstance(combined_df.schema[name].dataType, StringType)
            else F.col(name)
        )
        candidate = F.struct(
            names.load_time, "_priority", names.sequence_no, name, names.record_source
        )
        return F.max(F.when(value.isNotNull(), candidate)).alias(name)

    source_flags = (
        F.bool_or(F.col("_priority") == -rank).cast("int")
        for rank in range(len(sources))
    )
    max_load_time = F.max(names.load_time).alias(names.load_time)
    golden_df = aggregate_by_key(
        combined_df,
        key,
        *map(select_surviving_value, attributes),
        max_load_time,
        sum(source_flags).alias("source_count"),
    )
    return golden_df.select(
        *key,
        *(F.col(name)[name].alias(name) for name in attributes),
        *(
            F.col(name)[names.record_source].alias(f"{name}_source")
            for name in attributes
        ),
        names.load_time,
        "source_count",
    )
