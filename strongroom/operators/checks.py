"""Data quality checks. Each check returns its findings as a DataFrame instead of failing the job."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from strongroom.conventions import CLOSED, CURRENT, DSS, SystemColumns
from strongroom.functions.columns import (
    differs_from,
    existing_columns,
    sum_or_zero,
    union_all,
    unique_names,
)
from strongroom.functions.hashing import change_hash, hash_key, is_hex, concat_key
from strongroom.functions.keys import key_is_complete
from strongroom.functions.text import empty_as_null
from strongroom.functions.times import end_before, timestamp
from strongroom.operators.declared import DeclaredColumn
from strongroom.operators.lookups import Timeline, as_of_lookup, lookup
from strongroom.operators.series import Series, lead_scan, row_number_scan, running_max
from strongroom.operators.staging import (
    normalize_keys,
    get_high_water_mark,
    filter_complete_keys,
)


def count_missing_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute `row_count`, `null_count`, `blank_count` (strings only) and `passed` per column in a single scan."""

    def build_counts(name: str) -> Column:
        is_blank = (
            F.trim(name) == ""
            if isinstance(df.schema[name].dataType, StringType)
            else F.lit(False)
        )
        return F.struct(
            F.lit(name).alias("column_name"),
            F.count("*").alias("row_count"),
            F.count_if(F.col(name).isNull()).alias("null_count"),
            F.count_if(is_blank).alias("blank_count"),
        )

    counts_df = df.agg(F.array(*map(build_counts, columns)).alias("_counts")).select(
        F.inline("_counts")
    )
    return counts_df.withColumn(
        "passed", (F.col("null_count") == 0) & (F.col("blank_count") == 0)
    )


def find_duplicate_keys(
    df: DataFrame,
    key: Sequence[str],
    payload_columns: Sequence[str],
    system_columns: SystemColumns = DSS,
) -> DataFrame:
    """Return duplicate keys, with counts that identify the type of duplication.

    More rows than deliveries indicates double ingestion, multiple batches with one payload indicate resends,
    and multiple payloads indicate conflicts. `clash_in_batch` flags keys duplicated within a single batch.
    """
    # Distinct counts multiply the rows to shuffle, so filter out the many unique keys first.
    # Filtering by hash keeps the shuffle small but allows a few false positives; the final count is exact.
    hashed_df = df.select(
        *unique_names(key, system_columns.arrival, payload_columns),
        F.xxhash64(*key).alias("_hash"),
    )
    duplicate_hashes_df = (
        hashed_df.groupBy("_hash").count().where(F.col("count") > 1).select("_hash")
    )
    counts_df = (
        lookup(hashed_df, duplicate_hashes_df, ["_hash"], "left_semi")
        .groupBy(*key)
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct(*system_columns.arrival).alias("delivery_count"),
            F.count_distinct(system_columns.load_time).alias("batch_count"),
            F.count_distinct(F.struct(*payload_columns)).alias("payload_count"),
        )
    )
    duplicates_df = counts_df.where(F.col("row_count") > 1)
    return duplicates_df.withColumn(
        "clash_in_batch", F.col("row_count") > F.col("batch_count")
    )


def find_change_hash_mismatches(
    df: DataFrame,
    key: Sequence[str],
    payload_columns: Sequence[str],
    system_columns: SystemColumns = DSS,
) -> DataFrame:
    """Return the rows whose `stored_hash` differs from the `expected_hash` recomputed from their payload.

    `left_out` is the first payload column, if any, whose omission reproduces the stored hash.
    """
    as_hex = is_hex(df, system_columns.change_hash)
    stored_hash = F.col(system_columns.change_hash)
    omission_checks = (
        F.when(
            change_hash(
                df, [other for other in payload_columns if other != name], as_hex
            )
            == stored_hash,
            name,
        )
        for name in sorted(payload_columns, key=str.lower)
    )
    mismatches_df = df.withColumn(
        "expected_hash", change_hash(df, payload_columns, as_hex)
    ).where(~stored_hash.eqNullSafe(F.col("expected_hash")))
    return mismatches_df.select(
        *key,
        stored_hash.alias("stored_hash"),
        "expected_hash",
        F.coalesce(*omission_checks).alias("left_out"),
    )


def count_type_mismatches(
    raw_df: DataFrame, columns: Sequence[DeclaredColumn], by: Sequence[str] = ()
) -> DataFrame:
    """Count missing, valid and unparseable values per group and string column, with an unparseable `example`."""

    def build_parse_result(column: DeclaredColumn) -> Column:
        is_valid = column.parsed.isNotNull()
        return F.struct(
            F.lit(column.name).alias("column_name"),
            is_valid.alias("_fits"),
            column.text.alias("_text"),
        )

    # A hash aggregation collapses valid values, so only distinct invalid values reach the sort-based aggregation.
    values_df = raw_df.select(*by, F.inline(F.array(*map(build_parse_result, columns))))
    invalid_value = F.when(~F.col("_fits"), F.col("_text")).alias("_misfit")
    counts_df = values_df.groupBy(*by, "column_name", "_fits", invalid_value).count()

    def count_where(condition: Column) -> Column:
        return sum_or_zero(F.when(condition, F.col("count")))

    return counts_df.groupBy(*by, "column_name").agg(
        count_where(~F.col("_fits") & F.col("_misfit").isNull()).alias("missing_count"),
        count_where(F.col("_fits")).alias("fit_count"),
        count_where(F.col("_misfit").isNotNull()).alias("misfit_count"),
        F.min("_misfit").alias("example"),
    )


def find_hash_key_collisions(
    sources: Sequence[DataFrame], key: Sequence[str], hash_column: str
) -> DataFrame:
    """Return the hash keys shared by multiple raw keys.

    `finding` is `collision` if the normalized keys still differ (possible because the separator is not escaped),
    `missing_key` if the placeholder for a missing key part made them equal, and `spelling` otherwise.
    """
    variants_df = normalize_keys(
        union_all(df.select(*key) for df in sources).groupBy(*key).count(), key
    )
    keys_df = variants_df.groupBy(*key).agg(
        F.count("*").alias("_spellings"), F.sum("count").alias("_rows")
    )
    hashes_df = keys_df.groupBy(hash_key(keys_df, key).alias(hash_column)).agg(
        F.sum("_spellings").alias("spelling_count"),
        F.count("*").alias("key_count"),
        F.sum("_rows").alias("row_count"),
        F.bool_and(key_is_complete(keys_df, key)).alias("_complete"),
    )
    finding = (
        F.when(F.col("key_count") > 1, "collision")
        .when(F.col("_complete"), "spelling")
        .otherwise("missing_key")
    )
    return (
        hashes_df.where(F.col("spelling_count") > 1)
        .withColumn("finding", finding)
        .drop("_complete")
    )


def find_orphan_keys(
    child_df: DataFrame,
    parent_dfs: Sequence[DataFrame],
    key: Sequence[str],
    system_columns: SystemColumns = DSS,
) -> DataFrame:
    """Return complete foreign keys found in no parent table, with row counts and first and last load times."""

    def select_business_key(df: DataFrame, *extra_columns: str) -> DataFrame:
        normalized_df = filter_complete_keys(normalize_keys(df, key), key)
        return normalized_df.select(
            concat_key(normalized_df, key).alias("business_key"), *extra_columns
        )

    referenced_keys_df = (
        select_business_key(child_df, system_columns.load_time)
        .groupBy("business_key")
        .agg(
            F.count("*").alias("row_count"),
            F.min(system_columns.load_time).alias("first_seen"),
            F.max(system_columns.load_time).alias("last_seen"),
        )
    )
    return referenced_keys_df.join(
        union_all(map(select_business_key, parent_dfs)).distinct(),
        "business_key",
        "left_anti",
    )


def find_interval_violations(
    df: DataFrame,
    key: Sequence[str],
    start_column: str,
    end_column: str,
    system_columns: SystemColumns = DSS,
) -> DataFrame:
    """Return the inclusive date intervals that are `inverted`, `overlap` earlier intervals, or follow a `gap`.

    `day_count` is the length of the overlap or gap. Inverted intervals are treated as empty.
    """
    start_date = F.col(start_column)
    end_date = F.col(end_column)
    covered_until = F.col("_covered_until")
    is_inverted = end_date < start_date
    days_after = F.datediff(start_date, covered_until)
    series = Series.of(df, key, [start_column, *system_columns.arrival], first_by=())
    annotated_df = series.annotate(
        _covered_until=running_max(
            F.when(~is_inverted, end_date), include_current=False
        )
    ).rows
    finding = (
        F.when(is_inverted, "inverted")
        .when(days_after <= 0, "overlap")
        .when(days_after > 1, "gap")
    )
    day_count = F.when(
        days_after <= 0, F.datediff(F.least(end_date, covered_until), start_date) + 1
    ).otherwise(days_after - 1)
    classified_df = annotated_df.select(
        *df.columns,
        finding.alias("finding"),
        F.when(~is_inverted, day_count).alias("day_count"),
    )
    return classified_df.where(F.col("finding").isNotNull())


def find_rows_below_watermark(
    source_df: DataFrame,
    target_df: DataFrame,
    key: Sequence[str],
    system_columns: SystemColumns = DSS,
) -> DataFrame:
    """Count the source deliveries per key that the target's high-water mark would silently skip.

    Stage loads skip rows at or before the watermark; history loads skip only rows before it. `is_lost` flags
    keys that have no rows after the watermark and do not exist in the target.
    """
    load_time = F.col(system_columns.load_time)
    watermark = timestamp(get_high_water_mark(target_df, system_columns))
    deliveries_df = source_df.select(*key, *system_columns.arrival).distinct()
    counts_df = deliveries_df.groupBy(*key).agg(
        F.count_if(load_time <= watermark).alias("skipped_by_stage"),
        F.count_if(load_time < watermark).alias("skipped_by_history"),
        F.count_if(load_time > watermark).alias("passed"),
    )
    target_keys_df = (
        target_df.select(*key).distinct().withColumn("_is_known", F.lit(True))
    )
    affected_df = counts_df.where(F.col("skipped_by_stage") > 0).join(
        target_keys_df, list(key), "left"
    )
    return affected_df.withColumn(
        "is_lost", (F.col("passed") == 0) & F.col("_is_known").isNull()
    ).drop("_is_known")


def find_total_mismatches(
    headers_df: DataFrame,
    lines_df: DataFrame,
    key: Sequence[str],
    total_column: str,
    amount: Column,
) -> DataFrame:
    """Return the keys whose header total does not reconcile with the sum of `amount` over their line items.

    `finding` is `no_header`, `no_lines`, `no_total` or `mismatch`.
    """
    line_totals_df = lines_df.groupBy(*key).agg(
        F.count("*").alias("line_count"), F.sum(amount).alias("line_total")
    )
    joined_df = headers_df.select(
        *key, total_column, F.lit(True).alias("_has_header")
    ).join(line_totals_df, list(key), "full")
    joined_df = joined_df.withColumns(
        {name: F.coalesce(name, F.lit(0)) for name in ("line_count", "line_total")}
    )
    finding = (
        F.when(F.col("_has_header").isNull(), "no_header")
        .when(F.col("line_count") == 0, "no_lines")
        .when(F.col(total_column).isNull(), "no_total")
        .when(F.col(total_column) != F.col("line_total"), "mismatch")
    )
    return (
        joined_df.withColumn("finding", finding)
        .where(F.col("finding").isNotNull())
        .drop("_has_header")
    )


def find_attribute_mismatches(
    sources: Mapping[str, DataFrame], key: Sequence[str], attributes: Sequence[str]
) -> DataFrame:
    """Return the attributes whose string values differ for keys present in both named sources.

    Each source must have one row per key. The result has the `attribute` and a `<source>_value` for each side.
    `finding` is `<source>_missing`, `spelling` if only case or surrounding spaces differ, or `conflict`.
    Empty strings count as missing.
    """
    left, right = sources

    def pack_attributes(source: str) -> DataFrame:
        values = (
            empty_as_null(F.col(name).cast("string")).alias(name) for name in attributes
        )
        return sources[source].select(*key, F.struct(*values).alias(f"_{source}"))

    def build_pair(name: str) -> Column:
        values = (
            F.col(f"_{source}")[name].alias(f"{source}_value") for source in sources
        )
        return F.struct(F.lit(name).alias("attribute"), *values)

    pairs_df = (
        pack_attributes(left)
        .join(pack_attributes(right), list(key))
        .select(*key, F.inline(F.array(*map(build_pair, attributes))))
    )
    left_value = F.col(f"{left}_value")
    right_value = F.col(f"{right}_value")
    finding = (
        F.when(left_value.isNull(), f"{left}_missing")
        .when(right_value.isNull(), f"{right}_missing")
        .when(F.upper(F.trim(left_value)) == F.upper(F.trim(right_value)), "spelling")
        .otherwise("conflict")
    )
    return pairs_df.where(~left_value.eqNullSafe(right_value)).withColumn(
        "finding", finding
    )


def count_history_violations(
    history_df: DataFrame, key: Sequence[str], system_columns: SystemColumns = DSS
) -> DataFrame:
    """Validate an SCD Type 2 table, counting versions (`version_count`) and violations (`fault_count`) per `rule`.

    Versions must be numbered consecutively from 1, each must end one tick before the next starts, only the
    latest is current, and consecutive versions must have different change hashes.
    """
    hash_columns = existing_columns(history_df, [system_columns.change_hash])
    versions_df = history_df.select(
        *key,
        system_columns.version,
        system_columns.start_time,
        system_columns.end_time,
        system_columns.current_flag,
        *hash_columns,
    )
    series = Series.of(
        versions_df, key, [system_columns.version, system_columns.start_time]
    )
    annotated_df = series.annotate(
        _position=row_number_scan(),
        _next=lead_scan(system_columns.start_time, *hash_columns),
    ).rows
    next_version = F.col("_next")
    rules = {
        "numbered": F.col(system_columns.version) == F.col("_position"),
        "contiguous": F.col(system_columns.end_time)
        == end_before(next_version[system_columns.start_time]),
        "last_is_current": F.col(system_columns.current_flag)
        == F.when(next_version.isNull(), CURRENT).otherwise(CLOSED),
    }
    if hash_columns:
        rules["changes"] = next_version.isNull() | differs_from("_next", hash_columns)
    rule_counts = (
        F.struct(
            F.lit(rule).alias("rule"),
            F.count("*").alias("version_count"),
            (F.count("*") - F.count_if(condition)).alias("fault_count"),
        )
        for rule, condition in rules.items()
    )
    return annotated_df.agg(F.array(*rule_counts).alias("_counts")).select(
        F.inline("_counts")
    )


def satellite_coverage(
    staged_df: DataFrame,
    satellite_df: DataFrame,
    key: Sequence[str],
    system_columns: SystemColumns = DSS,
) -> DataFrame:
    """Count how many staged rows in each batch can be reconstructed from the satellite.

    A row is `recovered` if the version effective at its load time has the same change hash, `shadowed` if the
    hash differs (e.g. when a batch contains a duplicate key), and `missing` if no such version exists.
    """
    staged_hashes_df = staged_df.select(
        *key, system_columns.load_time, system_columns.change_hash
    )
    timeline = Timeline(
        satellite_df,
        system_columns.load_time,
        [system_columns.load_time],
        [system_columns.change_hash],
    )
    hash_matches = F.col("_version")[system_columns.change_hash] == F.col(
        system_columns.change_hash
    )
    return (
        as_of_lookup(staged_hashes_df, key, system_columns.load_time, _version=timeline)
        .groupBy(system_columns.load_time)
        .agg(
            F.count_if(hash_matches).alias("recovered"),
            F.count_if(~hash_matches).alias("shadowed"),
            F.count_if(F.col("_version").isNull()).alias("missing"),
        )
    )
