"""A lightweight text defect classifier: logistic regression over shape features (text statistics) and cue terms.

Terms are a text's lowercased words, plus their prefixes as crude stems. Cues are a small set of terms that
indicate a defect, selected so that each covers positive (defective) examples that the others do not.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from string import ascii_uppercase, digits, punctuation

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strongroom.functions.columns import Expression, to_column
from strongroom.llm.arrays import bytes_and_offsets
from strongroom.llm.steps import materialize_step, repartition_if_small, select_texts
from strongroom.llm.tasks import Batches, Columns, iter_chunks, map_batches
from strongroom.llm.words import Words, hash_words

_TEXT_CHUNK_BYTES = 4 << 20
_STEM_CHARS = 4
_CHARACTER_KINDS = (
    ascii_uppercase,
    digits,
    ".,",
    punctuation.replace(".", "").replace(",", ""),
    "\n",
)
_KIND_OF_BYTE = sum(
    np.isin(range(256), list(char_class.encode())) * np.uint8(class_id)
    for class_id, char_class in enumerate(_CHARACTER_KINDS, start=1)
)
_SHAPE_FEATURES = len(_CHARACTER_KINDS) + 4
# Minimum G-test statistic for a candidate cue. About 1 in 100,000 terms reaches it by chance.
_MIN_SIGNIFICANCE = 20.0
_MAX_CANDIDATES = 2048
_MAX_CUES = 256
_TARGET_CUES_PER_EXAMPLE = 3
_PRIOR_LOG_ODDS = -2.0


@dataclass(frozen=True)
class DefectModel:
    """Logistic regression model for a single defect."""

    bias: float
    shape_weights: np.ndarray
    count_weights: np.ndarray
    cues: np.ndarray
    cue_weights: np.ndarray

    def log_odds(self, features: "TextFeatures") -> np.ndarray:
        """Return the log odds of the defect for each text."""
        rows, cue_indices = features.occurrences(self.cues)
        log_odds = self.bias + features.shape @ self.shape_weights
        log_odds += (
            _encode_cue_counts(np.bincount(rows, minlength=len(log_odds)))
            @ self.count_weights
        )
        return log_odds + np.bincount(
            rows, self.cue_weights[cue_indices], len(log_odds)
        )


class TextFeatures:
    """Shape and term features for a batch of complete texts."""

    def __init__(self, texts: pa.Array):
        self._words = words = Words.of(texts)
        self._rows = np.repeat(np.arange(len(texts)), words.counts)
        normalized = pc.utf8_lower(pc.ascii_trim(words.distinct, ".,"))
        stems = pc.utf8_slice_codeunits(normalized, 0, _STEM_CHARS)
        self._terms = hash_words(normalized).view(np.int64), ~hash_words(stems).view(
            np.int64
        )
        self.shape = self._shape(texts)

    @property
    def terms(self) -> np.ndarray:
        """The distinct term hashes in the batch."""
        return pd.unique(np.concatenate(self._terms))

    def occurrences(self, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return sorted, distinct (row index, index into `terms`) pairs for the terms that occur in each text."""
        index, pairs = pd.Index(terms), []
        for term_hashes in self._terms:
            term_indices = index.get_indexer(term_hashes)[self._words.index]
            pairs.append(
                self._rows[term_indices >= 0] << 32 | term_indices[term_indices >= 0]
            )
        unique_pairs = _distinct(np.concatenate(pairs))
        return unique_pairs >> 32, unique_pairs & 0xFFFFFFFF

    def _shape(self, texts: pa.Array) -> np.ndarray:
        """Compute log-scaled shape features.

        These are the per-word rates of each character class, repeated words and consecutive repeats, followed by
        bytes per word and the word count.
        """
        num_texts = len(texts)
        rows = self._rows
        word_ids = self._words.index
        data, offsets = bytes_and_offsets(texts)
        char_classes = _KIND_OF_BYTE[data]
        totals = [
            np.diff(np.flatnonzero(char_classes == n + 1).searchsorted(offsets))
            for n in range(len(_CHARACTER_KINDS))
        ]
        totals.append(
            self._words.counts
            - np.bincount(_distinct(rows << 32 | word_ids) >> 32, minlength=num_texts)
        )
        totals.append(
            np.bincount(
                rows[1:][(word_ids[1:] == word_ids[:-1]) & (rows[1:] == rows[:-1])],
                minlength=num_texts,
            )
        )
        per_word_rates = np.column_stack([*totals, np.diff(offsets)]) / (
            self._words.counts[:, None] + 1
        )
        return np.log1p(np.column_stack([per_word_rates, self._words.counts]))


def train_classifier(
    docs: DataFrame,
    labels: DataFrame,
    defects: Mapping[str, Expression],
    max_examples: int = 20_000,
) -> dict[str, DefectModel]:
    """Fit one model per defect, each defined by a condition on `labels`. A null result means the label is unknown.

    At most `max_examples` labelled documents are used, sampled by a hash of their id. Only their features are
    collected to the driver. If a document has conflicting labels, the positive one takes precedence. A defect
    with no examples is assumed to be rare.
    """
    texts = select_texts(docs)
    defect_names = list(defects)
    flags = F.array(
        *(
            F.coalesce(F.max(to_column(condition)).cast("int"), F.lit(-1))
            for condition in defects.values()
        )
    )
    labelled = (
        labels.groupBy("doc_id")
        .agg(flags.alias("flags"))
        .join(texts.select("doc_id"), "doc_id", "left_semi")
    )
    sampled = labelled.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples)
    examples = repartition_if_small(
        materialize_step(texts.join(F.broadcast(sampled), "doc_id"))
    )

    candidates = _find_candidate_cues(examples, len(defect_names))
    schema = "doc_id long, flags array<int>, shape array<double>, holds binary"
    table = (
        map_batches(examples, _extract_example_features, schema, candidates)
        .toArrow()
        .sort_by("doc_id")
    )
    flags = (
        pc.list_flatten(table["flags"])
        .to_numpy()
        .reshape(len(table), len(defect_names))
    )
    shape_features = (
        pc.list_flatten(table["shape"]).to_numpy().reshape(len(table), _SHAPE_FEATURES)
    )
    term_bitmaps = bytes_and_offsets(table["holds"].combine_chunks())[0].reshape(
        len(table), -(-len(candidates) // 8)
    )
    models = {}
    for name, flag in zip(defect_names, flags.T, strict=True):
        term_matrix = np.unpackbits(
            term_bitmaps[flag >= 0], axis=1, count=len(candidates)
        ).view(bool)
        models[name] = _fit_defect_model(
            shape_features[flag >= 0], term_matrix, flag[flag >= 0] == 1, candidates
        )
    return models


def classify(df: DataFrame, models: Mapping[str, DefectModel]) -> DataFrame:
    """Replace the `text` column with one log-odds column per defect. Null texts are treated as empty."""
    passthrough_df = df.drop("text")
    schema = ", ".join(
        [passthrough_df.schema.toDDL(), *(f"{name} double" for name in models)]
    )
    return map_batches(df, _classify_texts, schema, passthrough_df.columns, models)


def _find_candidate_cues(examples: DataFrame, defects: int) -> np.ndarray:
    """Return up to `_MAX_CANDIDATES` terms per defect that occur mostly in positive examples and pass a G-test."""
    flags = examples.select(F.posexplode("flags").alias("defect", "flag")).where(
        "flag >= 0"
    )
    base_rates = dict(
        flags.groupBy("defect")
        .agg((F.sum("flag") + 0.5) / (F.count("*") + 1))
        .collect()
    )
    partial_counts = map_batches(
        examples, _count_terms, "term long, counts array<int>", defects
    )
    term_counts = partial_counts.groupBy("term").agg(
        *(F.sum(F.col("counts")[n]).alias(f"count_{n}") for n in range(2 * defects))
    )

    def compute_g_statistic(defect: int):
        negatives = F.col(f"count_{2 * defect}")
        positives = F.col(f"count_{2 * defect + 1}")
        base_rate = base_rates.get(defect, 0.5)
        precision = F.try_divide(positives, negatives + positives)
        statistic = 2 * (
            positives * F.log(precision / base_rate)
            + F.coalesce(negatives * F.log((1 - precision) / (1 - base_rate)), F.lit(0))
        )
        return F.when(
            (precision > (1 + base_rate) / 2) & (statistic >= _MIN_SIGNIFICANCE),
            statistic,
        ).alias(f"g_{defect}")

    significant_terms = materialize_step(
        term_counts.select("term", *map(compute_g_statistic, range(defects))).dropna(
            thresh=2
        )
    )
    top_terms = (
        significant_terms.dropna(subset=g_col)
        .orderBy(F.desc(g_col), "term")
        .take(_MAX_CANDIDATES)
        for g_col in significant_terms.columns[1:]
    )
    return np.array(sorted({row.term for rows in top_terms for row in rows}), np.int64)


def _fit_defect_model(
    shape_features: np.ndarray,
    term_matrix: np.ndarray,
    is_positive: np.ndarray,
    candidates: np.ndarray,
) -> DefectModel:
    """Fit a logistic regression using Newton's method, with a standard normal prior on each weight."""
    cue_indices = _select_covering_cues(term_matrix, is_positive)
    mean, scale = (
        (shape_features.mean(axis=0), shape_features.std(axis=0) + 0.05)
        if len(shape_features)
        else (0.0, 1.0)
    )
    cue_features = term_matrix[:, cue_indices]
    design_matrix = np.column_stack(
        [
            np.ones(len(shape_features)),
            _encode_cue_counts(cue_features.sum(axis=1)),
            (shape_features - mean) / scale,
            cue_features,
        ]
    )
    weights = np.zeros(design_matrix.shape[1])
    for _ in range(100):
        probabilities = (
            1 + np.tanh((design_matrix @ weights + _PRIOR_LOG_ODDS) / 2)
        ) / 2
        hessian = (
            design_matrix.T * (probabilities * (1 - probabilities))
        ) @ design_matrix + np.eye(len(weights))
        step = np.linalg.solve(
            hessian, design_matrix.T @ (is_positive - probabilities) - weights
        )
        weights += step / max(1.0, np.abs(step).max() / 2)
        if np.abs(step).max() < 1e-6:
            break
    (bias,), count_weights, standardised_weights, cue_weights = np.split(
        weights, np.cumsum([1, _TARGET_CUES_PER_EXAMPLE, _SHAPE_FEATURES])
    )
    bias += _PRIOR_LOG_ODDS - np.sum(standardised_weights * mean / scale)
    return DefectModel(
        bias,
        standardised_weights / scale,
        count_weights,
        candidates[cue_indices],
        cue_weights,
    )


def _encode_cue_counts(cue_counts: np.ndarray) -> np.ndarray:
    """Encode cue counts as threshold indicators (>= 1, >= 2, ...), since a single cue may occur by chance."""
    return cue_counts[:, None] > np.arange(_TARGET_CUES_PER_EXAMPLE)


def _select_covering_cues(
    term_matrix: np.ndarray, is_positive: np.ndarray
) -> list[int]:
    """Select cues by greedy set cover until every positive example has enough or no candidate has a net gain.

    A cluster of near-duplicates therefore contributes a few cues rather than every rare word its members share.
    """
    positive_matrix = term_matrix[is_positive]
    false_positives = term_matrix.sum(axis=0, where=~is_positive[:, None])
    cues_needed = np.full(len(positive_matrix), _TARGET_CUES_PER_EXAMPLE)
    gain = positive_matrix.sum(axis=0) - 4 * false_positives
    selected = []
    while len(selected) < _MAX_CUES and gain.max(initial=0) > 0:
        selected.append(best := int(gain.argmax()))
        cues_needed -= positive_matrix[:, best]
        gain -= positive_matrix[positive_matrix[:, best] & (cues_needed == 0)].sum(
            axis=0
        )
        gain[best] = 0
    return selected


def _distinct(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    return sorted_values[np.diff(sorted_values, prepend=-1) != 0]


def _count_terms(batches: Batches, defects: int) -> Iterator[Columns]:
    """Count the negative and positive examples that contain each term, per defect."""
    for chunk in iter_chunks(batches, "text", _TEXT_CHUNK_BYTES):
        features = TextFeatures(chunk["text"])
        terms, flags = features.terms, chunk["flags"].flatten().to_numpy().reshape(
            -1, defects
        )
        rows, term_indices = features.occurrences(terms)
        label_masks = (flag[rows] == value for flag in flags.T for value in (0, 1))
        counts = [
            np.bincount(term_indices[mask], minlength=len(terms))
            for mask in label_masks
        ]
        counts_per_term = pa.ListArray.from_arrays(
            np.arange(len(terms) + 1) * len(counts), np.column_stack(counts).ravel()
        )
        yield {"term": terms, "counts": counts_per_term}


def _extract_example_features(
    batches: Batches, candidates: np.ndarray
) -> Iterator[Columns]:
    for chunk in iter_chunks(batches, "text", _TEXT_CHUNK_BYTES):
        features, term_matrix = TextFeatures(chunk["text"]), np.zeros(
            (len(chunk), len(candidates)), bool
        )
        term_matrix[features.occurrences(candidates)] = True
        term_bitmaps = [row.tobytes() for row in np.packbits(term_matrix, axis=1)]
        yield {
            "doc_id": chunk["doc_id"],
            "flags": chunk["flags"],
            "shape": features.shape.tolist(),
            "holds": term_bitmaps,
        }


def _classify_texts(
    batches: Batches, carried: Sequence[str], models: Mapping[str, DefectModel]
) -> Iterator[Columns]:
    for chunk in iter_chunks(batches, "text", _TEXT_CHUNK_BYTES):
        features = TextFeatures(chunk["text"].fill_null(""))
        log_odds = {name: model.log_odds(features) for name, model in models.items()}
        yield {name: chunk[name] for name in carried} | log_odds
