"""Quality rules with adaptive thresholds per language and source. Everything here runs in the JVM.

Each signal's quartiles are estimated with KLL sketches (Karnin, Lang and Liberty, 2016). A document fails if it
falls outside Tukey's fences for its group. Unlike a percentile cutoff, this rejects nothing in a group without
outliers. Sketches can be persisted and merged with those of later batches.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strongroom.llm.steps import (
    deduplicate_by_doc_id,
    join_groups,
    materialize_step,
    repartition_if_small,
)

GROUP_COLUMNS = ["lang", "source"]

_WORD = r"[^\x20\x09-\x0D]+"
_SYMBOLS = "#*$%&|<>"
_REPEAT_WORDS = 5
_SKETCH_SIZE = 2048


@dataclass(frozen=True)
class Rule:
    """An outlier check on `signal`, a SQL expression over the output of `compute_text_signals`.

    High outliers fail, as do low outliers if `two_sided`. `min_spread` is a lower bound on the interquartile
    range (IQR), which would otherwise be zero for a signal that is mostly zero.
    """

    name: str
    signal: str
    min_spread: float
    two_sided: bool = False


RULES = (
    Rule("word_length", "word_chars / greatest(n_words, 1)", 0.75, two_sided=True),
    Rule("symbols", "n_symbols / greatest(n_words, 1)", 0.05),
    Rule("duplicate_lines", "n_dup_lines / greatest(n_lines, 1)", 0.12),
    Rule("repetition", "n_repeat_words / greatest(n_words, 1)", 0.06),
)


def compute_text_signals(docs: DataFrame) -> DataFrame:
    """Return each document's `doc_id`, `lang`, `source` and counts over its full text (all 0 for null text).

    The counts are `n_words`, `word_chars` (code points in words), `n_symbols`, `n_lines` (non-blank lines),
    `n_dup_lines` (non-blank lines that duplicate an earlier one) and `n_repeat_words` (words in repeated 5-grams).
    """
    text = F.coalesce("text", F.lit(""))
    words = F.regexp_extract_all(text, F.lit(_WORD), 0)
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(_WORD))
    counts = {
        "words": _evaluate_once(words, _word_counts),
        "n_symbols": F.regexp_count(text, F.lit(f"[{_SYMBOLS}]")).cast("long"),
        "lines": _evaluate_once(lines, _line_counts),
    }
    deduplicated_df = repartition_if_small(
        deduplicate_by_doc_id(docs.select("doc_id", *GROUP_COLUMNS, "text"))
    )
    # Inline the counts as a single row so Spark does not recompute each struct for every field.
    counts_df = deduplicated_df.select(
        "doc_id",
        *GROUP_COLUMNS,
        F.inline(F.array(F.struct(*(c.alias(n) for n, c in counts.items())))),
    )
    return counts_df.select("doc_id", *GROUP_COLUMNS, "words.*", "n_symbols", "lines.*")


def build_signal_sketches(
    signals: DataFrame, rules: Sequence[Rule] = RULES
) -> DataFrame:
    """Aggregate a `documents` count and one KLL sketch per rule for each language and source, including nulls."""
    values = {rule.name: F.expr(rule.signal).cast("double") for rule in rules}
    sketches = (
        F.kll_sketch_agg_double(value, _SKETCH_SIZE).alias(name)
        for name, value in values.items()
    )
    return signals.groupBy(*GROUP_COLUMNS).agg(
        F.count("*").alias("documents"), *sketches
    )


def merge_sketches(
    sketches: DataFrame,
    keys: Sequence[str] = GROUP_COLUMNS,
    rules: Sequence[Rule] = RULES,
) -> DataFrame:
    """Merge `build_signal_sketches` output, for example from several batches, into one row per key."""
    merged = (
        F.kll_merge_agg_double(rule.name, _SKETCH_SIZE).alias(rule.name)
        for rule in rules
    )
    return sketches.groupBy(*keys).agg(F.sum("documents").alias("documents"), *merged)


def compute_adaptive_thresholds(
    sketches: DataFrame,
    rules: Sequence[Rule] = RULES,
    iqr_multiplier: float = 3.0,
    min_documents: int = 100,
) -> DataFrame:
    """Compute `fences` per language and source: each rule's `low` and `high`, `iqr_multiplier` IQRs beyond the quartiles.

    Groups smaller than `min_documents` fall back to their language's fences, or to the corpus-wide fences if the
    language is also too small.
    """
    fences = F.struct(
        *(_iqr_fences(rule, iqr_multiplier).alias(rule.name) for rule in rules)
    )
    group_fences = F.when(F.col("documents") >= min_documents, fences)
    sketches = materialize_step(sketches)
    corpus_fences = (
        merge_sketches(sketches, [], rules)
        .select(F.when(F.col("documents") > 0, fences))
        .scalar()
    )
    language_fences_df = merge_sketches(sketches, ["lang"], rules).select(
        "lang",
        F.col("documents").alias("in_language"),
        F.coalesce(group_fences, corpus_fences).alias("of_language"),
    )
    groups = join_groups(
        sketches, materialize_step(language_fences_df), ["lang"], "in_language"
    )
    return groups.select(
        *GROUP_COLUMNS,
        "documents",
        F.coalesce(group_fences, "of_language").alias("fences"),
    )


def apply_quality_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    iqr_multiplier: float = 3.0,
    min_documents: int = 100,
    min_words: int = 10,
    max_repeat_percent: int = 20,
    earlier_sketches: DataFrame | None = None,
) -> DataFrame:
    """Return `compute_text_signals` output with `base_failed`, `failed_rules` (rule names) and `kept` columns.

    The base check is the same for every group: at least `min_words` words, of which at most `max_repeat_percent`
    percent are in repeated 5-grams. Null and empty texts fail it. A value exactly on a fence passes.
    Sketches are randomized above about 2,000 documents per group, so fences can differ slightly between runs.
    """
    signals = materialize_step(compute_text_signals(docs))
    sketches = build_signal_sketches(signals, rules)
    if earlier_sketches is not None:
        sketches = merge_sketches(
            sketches.unionByName(earlier_sketches), GROUP_COLUMNS, rules
        )
    thresholds = materialize_step(
        compute_adaptive_thresholds(sketches, rules, iqr_multiplier, min_documents)
    )

    def get_name_if_failed(rule: Rule) -> Column:
        fence = F.col("fences")[rule.name]
        value = F.expr(rule.signal)
        return F.when((value < fence["low"]) | (value > fence["high"]), rule.name)

    too_repetitive = 100 * F.col("n_repeat_words") > max_repeat_percent * F.col(
        "n_words"
    )
    results_df = join_groups(signals, thresholds, GROUP_COLUMNS, "documents").select(
        *signals.columns,
        ((F.col("n_words") < min_words) | too_repetitive).alias("base_failed"),
        F.array_compact(F.array(*map(get_name_if_failed, rules))).alias("failed_rules"),
    )
    return results_df.withColumn(
        "kept", ~F.col("base_failed") & (F.size("failed_rules") == 0)
    )


def _iqr_fences(rule: Rule, iqr_multiplier: float) -> Column:
    q1, q3 = (
        F.kll_sketch_get_quantile_double(rule.name, F.lit(rank))
        for rank in (0.25, 0.75)
    )
    margin = iqr_multiplier * F.greatest(q3 - q1, F.lit(rule.min_spread))
    low = q1 - margin if rule.two_sided else F.lit(float("-inf"))
    return F.struct(low.alias("low"), (q3 + margin).alias("high"))


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once however many times `func` references it."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def _word_counts(words: Column) -> Column:
    def hash_windows(hashes: Column) -> Column:
        start_hashes = F.slice(
            hashes, 1, F.greatest(F.size(hashes) - _REPEAT_WORDS + 1, F.lit(0))
        )
        return F.transform(
            start_hashes,
            lambda h, i: F.xxhash64(
                h, *(hashes[i + n] for n in range(1, _REPEAT_WORDS))
            ),
        )

    windows = _evaluate_once(
        F.transform(words, lambda word: F.xxhash64(word)), hash_windows
    )
    return F.struct(
        F.size(words).cast("long").alias("n_words"),
        F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
        _evaluate_once(windows, _count_repeated_words)
        .cast("long")
        .alias("n_repeat_words"),
    )


def _count_repeated_words(windows: Column) -> Column:
    """Count the words covered by duplicate windows.

    Sorting the window hashes makes duplicates adjacent. Most texts have no duplicates and skip the sort.
    """

    def find_duplicate_starts(sorted_windows: Column) -> Column:
        def is_duplicate(window: Column, i: Column) -> Column:
            return window["hash"].isin(
                F.get(sorted_windows, i - 1)["hash"],
                F.get(sorted_windows, i + 1)["hash"],
            )

        return F.sort_array(F.filter(sorted_windows, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        new_word_counts = F.transform(
            starts,
            lambda start, i: F.least(
                start - F.get(starts, i - 1), F.lit(_REPEAT_WORDS)
            ),
        )
        return F.aggregate(new_word_counts, F.lit(0), lambda acc, words: acc + words)

    sorted_windows = F.sort_array(
        F.transform(windows, lambda h, i: F.struct(h.alias("hash"), i.alias("start")))
    )
    has_duplicates = F.size(F.array_distinct(windows)) < F.size(windows)
    return F.when(
        has_duplicates,
        _evaluate_once(
            _evaluate_once(sorted_windows, find_duplicate_starts), count_covered_words
        ),
    ).otherwise(0)


def _line_counts(lines: Column) -> Column:
    count = F.size(lines).cast("long")
    return F.struct(
        count.alias("n_lines"),
        (count - F.size(F.array_distinct(lines))).alias("n_dup_lines"),
    )
