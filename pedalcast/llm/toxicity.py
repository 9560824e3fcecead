"""A linear toxicity classifier on character n-grams scaled by naive Bayes log-count ratios.

Based on Wang and Manning, "Baselines and bigrams" (2012). Features are n-grams within a lowercased, space-padded
word. Term frequency (TF) is sublinear and not normalized by text length, so an insult has the same weight in long
and short texts, and several words with the same stem outweigh a spurious match. Spark counts n-grams per class and
selects the discriminative ones. Each TF value is multiplied by the log ratio of the n-gram's frequencies in the two
classes, and a logistic regression is fitted on the result.
"""

from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import cached_property
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count_if, log, when, xxhash64

from pedalcast.llm.arrays import (
    flatten_list_array,
    lengths_to_segment_ids,
    find_run_starts,
    sorted_distinct,
    to_list_array,
    to_struct_array,
)
from pedalcast.llm.cluster import doc_id, map_texts, store, make_text_udf, text_column
from pedalcast.llm.model_files import load_model, save_model

NGRAM_ORDERS = range(3, 9)
FEATURE_BITS = 24
# Cap n-gram counts so that spurious matches cannot accumulate in very long texts.
SATURATING_COUNT = 4

_PUNCTUATION_TO_SPACE = bytes(
    byte if byte >= 0x80 or chr(byte).isalnum() else 0x20 for byte in range(256)
)
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
# N-grams take about 40x the memory of their text, so use smaller slices than elsewhere.
_SLICE_BYTES = 1 << 18


class _SparseMatrix(NamedTuple):
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    width: int


@dataclass(frozen=True)
class ToxicitySettings:
    """Training settings for the toxicity classifier.

    Training samples at most ``max_rows_per_class`` labelled documents per class by doc_id hash, and selects at most
    ``max_features`` n-grams, each with a likelihood-ratio statistic of at least ``min_evidence``. These two limits
    bound memory use during training. ``penalty`` is the L2 regularization strength.
    """

    max_rows_per_class: int = 8_000
    max_features: int = 2_000
    min_evidence: float = 12.0
    smoothing: float = 0.25
    penalty: float = 4.0


@dataclass(frozen=True)
class ToxicityModel:
    """The selected n-gram hashes, with their log-count ``ratios`` and regression ``coefficients``."""

    features: np.ndarray
    ratios: np.ndarray
    coefficients: np.ndarray
    intercept: float

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        settings: ToxicitySettings = ToxicitySettings(),
    ) -> Self:
        """Train on the documents labelled 0 or 1 in ``labels`` (doc_id, toxic).

        Null ids and null labels are ignored. Identical texts are deduplicated and treated as toxic if any of their
        labels is. If either class is missing, no n-grams are selected; with no toxic examples, all scores are below 0.5.
        """
        examples, class_sizes = _sample_examples(
            docs, labels, settings.max_rows_per_class
        )
        sample_sizes = _count_by_class(examples)
        features, counts = _select_features(examples, sample_sizes, settings)
        # Smooth in proportion to class size, so an n-gram that is equally common in both classes has a log ratio of 0.
        rates = (
            counts
            + 2 * settings.smoothing * (sample_sizes + 1) / (sample_sizes + 1).sum()
        ) / (sample_sizes + 1)
        ratios = np.log(rates[:, 1] / rates[:, 0])

        unfitted = cls(features, ratios, np.zeros(len(features)), 0.0)
        features_schema = "numbers array<short>, counts array<byte>"
        extract_features_udf = make_text_udf(
            docs.sparkSession, unfitted._feature_lists, features_schema, _SLICE_BYTES
        )
        feature_table = (
            examples.select("toxic", extract_features_udf("text").alias("present"))
            .select("toxic", "present.*")
            .toArrow()
        )
        toxic = feature_table["toxic"].to_numpy()
        weights = (class_sizes / np.maximum(sample_sizes, 1))[toxic]
        feature_indices, lengths = flatten_list_array(feature_table["numbers"])
        values = ratios[feature_indices] * _sublinear_tf(
            flatten_list_array(feature_table["counts"])[0]
        )
        design_matrix = _SparseMatrix(
            lengths_to_segment_ids(lengths),
            feature_indices.astype(np.intp),
            values,
            len(features),
        )
        solution = _fit_logistic_regression(
            design_matrix, toxic, weights, settings.penalty
        )
        return cls(features, ratios, solution[:-1], float(solution[-1]))

    def save(self, spark: SparkSession, directory: str) -> None:
        save_model(spark, directory, "toxicity model", asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, directory: str) -> Self:
        saved = load_model(spark, directory, "toxicity model")
        return cls(
            saved["features"],
            saved["ratios"],
            saved["coefficients"],
            float(saved["intercept"]),
        )

    def score(self, spark: SparkSession, text: Column) -> Column:
        """Return the probability that ``text`` is toxic. The text must not be null."""
        return make_text_udf(spark, self._probabilities, "double", _SLICE_BYTES)(text)

    @cached_property
    def _numbers(self) -> np.ndarray:
        index_by_hash = np.full(1 << FEATURE_BITS, -1, np.int16)
        index_by_hash[self.features] = np.arange(len(self.features))
        return index_by_hash

    def _present(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, feature index and capped count for each feature found in each text."""
        pairs = []
        for text_indices, hashes in _hash_ngrams(texts):
            feature_indices = self._numbers.take(hashes)
            matched = np.flatnonzero(feature_indices >= 0)
            pairs.append(text_indices[matched] << 16 | feature_indices[matched])
        distinct, counts = np.unique(np.concatenate(pairs), return_counts=True)
        return *np.divmod(distinct, 1 << 16), np.minimum(
            counts, SATURATING_COUNT
        ).astype(np.int8)

    def _feature_lists(self, texts: list[bytes]) -> pa.Array:
        text_indices, feature_indices, counts = self._present(texts)
        lengths = np.bincount(text_indices, minlength=len(texts))
        return to_struct_array(
            numbers=to_list_array(feature_indices.astype(np.int16), lengths),
            counts=to_list_array(counts, lengths),
        )

    def _probabilities(self, texts: list[bytes]) -> pa.Array:
        text_indices, feature_indices, counts = self._present(texts)
        margins = np.bincount(
            text_indices,
            (self.ratios * self.coefficients)[feature_indices] * _sublinear_tf(counts),
            len(texts),
        )
        return pa.array(_sigmoid(margins + self.intercept))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return doc_id and a toxicity score between 0 and 1 for each input row, without a shuffle.

    Texts are not truncated. A null or empty text scores the same as a text with no matching features.
    Null ids and duplicate rows are preserved, and empty input returns no rows.
    """
    return docs.select(
        doc_id(), model.score(docs.sparkSession, text_column()).alias("score")
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Filter to rows with a toxicity score below ``threshold``, keeping all columns."""
    return docs.filter(model.score(docs.sparkSession, text_column()) < threshold)


def _hash_ngrams(texts: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram order, yield the text indices and hashes of all n-grams with no interior space."""
    padded = [
        f" {text.translate(_PUNCTUATION_TO_SPACE).decode(errors='replace').lower()} "
        for text in texts
    ]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4")
    text_indices = lengths_to_segment_ids(np.array([len(text) for text in padded]))
    is_non_space = code_points != 0x20
    hashes = code_points * _HASH_MULTIPLIER
    within_word = np.ones(len(code_points), bool)
    for order in range(2, NGRAM_ORDERS.stop):
        hashes = (
            (hashes ^ hashes >> 15)[:-1] + code_points[order - 1 :]
        ) * _HASH_MULTIPLIER
        within_word = (
            within_word[:-1] & is_non_space[order - 2 : -1]
            if order > 2
            else within_word[:-1]
        )
        if order in NGRAM_ORDERS:
            starts = np.flatnonzero(within_word)
            yield text_indices.take(starts), hashes.take(starts) >> (32 - FEATURE_BITS)


def _sublinear_tf(counts: np.ndarray) -> np.ndarray:
    return 1 + np.log(counts, dtype=np.float64)


def _count_by_class(rows: DataFrame) -> np.ndarray:
    return np.array(
        rows.agg(count_if(col("toxic") == 0), count_if(col("toxic") == 1)).first()
    )


def _sample_examples(
    docs: DataFrame, labels: DataFrame, max_rows_per_class: int
) -> tuple[DataFrame, np.ndarray]:
    """Return the sampled (text, toxic) rows and the document count per class before sampling."""
    labels = labels.select(doc_id(), col("toxic").cast("int")).filter("toxic IN (0, 1)")
    labels = labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    labels = store(labels.join(docs.select(doc_id()), "doc_id", "left_semi"))
    by_class = (labels.filter(col("toxic") == label) for label in (0, 1))
    clean, toxic = (
        rows.orderBy(xxhash64("doc_id")).limit(max_rows_per_class) for rows in by_class
    )
    sampled = docs.select(doc_id(), text_column()).join(
        broadcast(clean.union(toxic)), "doc_id"
    )
    return store(
        sampled.groupBy("text").agg(F.max("toxic").alias("toxic"))
    ), _count_by_class(labels)


def _count_document_frequencies(
    texts: list[bytes], rows: pa.RecordBatch
) -> pa.RecordBatch:
    pairs = [
        hashes.astype(np.int64) << 32 | text_indices
        for text_indices, hashes in _hash_ngrams(texts)
    ]
    distinct = sorted_distinct(np.concatenate(pairs))
    features = distinct >> 32
    toxic = rows["toxic"].to_numpy()[distinct & 0xFFFFFFFF]
    starts = find_run_starts(features)
    toxic_counts = np.add.reduceat(toxic, starts, dtype=np.int64)
    clean_counts = np.diff(starts, append=len(features)) - toxic_counts
    return pa.record_batch(
        {"feature": features[starts], "clean": clean_counts, "toxic": toxic_counts}
    )


def _select_features(
    examples: DataFrame, rows: np.ndarray, settings: ToxicitySettings
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top n-grams by likelihood-ratio (G) statistic and their document frequencies in each class."""
    counts = map_texts(
        examples, _count_document_frequencies, "feature long, clean long, toxic long"
    )
    counts = counts.groupBy("feature").agg(
        F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")
    )
    total_count = col("clean") + col("toxic")
    g_statistic = 2 * sum(
        when(
            col(name) > 0,
            col(name) * log(col(name) / (total_count * float(class_prior))),
        ).otherwise(0.0)
        for name, class_prior in zip(["clean", "toxic"], rows / max(rows.sum(), 1))
    )
    limit = min(settings.max_features, np.iinfo(np.int16).max)
    selected = (
        counts.filter(g_statistic >= settings.min_evidence)
        .orderBy(g_statistic.desc(), "feature")
        .limit(limit)
        .toArrow()
    )
    return selected["feature"].to_numpy(), np.column_stack(
        [selected["clean"].to_numpy(), selected["toxic"].to_numpy()]
    )


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


def _fit_logistic_regression(
    matrix: _SparseMatrix, labels: np.ndarray, weights: np.ndarray, penalty: float
) -> np.ndarray:
    """Fit an L2-regularized logistic regression and return the coefficients followed by the intercept.

    Uses Newton-CG with a backtracking line search. One extra clean row with no features and a small intercept
    penalty keep the intercept finite, and make it negative when there is no training signal.
    """
    labels, weights = np.append(labels, 0), np.append(weights, 1.0)
    weights = weights / weights.mean()
    rows, columns, values, num_features = matrix
    penalties = np.append(np.full(num_features, penalty), 0.01)

    def compute_margins(solution: np.ndarray) -> np.ndarray:
        return np.bincount(rows, values * solution[columns], len(labels)) + solution[-1]

    def transpose_matvec(errors: np.ndarray) -> np.ndarray:
        return np.append(
            np.bincount(columns, values * errors[rows], num_features), errors.sum()
        )

    def compute_loss(solution: np.ndarray) -> float:
        return (
            weights @ np.logaddexp(0, (1 - 2 * labels) * compute_margins(solution))
            + penalties @ solution**2 / 2
        )

    solution = np.zeros(num_features + 1)
    for _ in range(25):
        predicted = _sigmoid(compute_margins(solution))
        curvature = weights * predicted * (1 - predicted)
        residual = (
            -transpose_matvec(weights * (predicted - labels)) - penalties * solution
        )
        step = np.zeros_like(solution)
        direction = residual
        initial_sq_norm = residual @ residual
        if initial_sq_norm < 1e-6:
            break
        for _ in range(40):
            hessian_product = (
                transpose_matvec(curvature * compute_margins(direction))
                + penalties * direction
            )
            previous_sq_norm = residual @ residual
            step_size = previous_sq_norm / (direction @ hessian_product)
            step = step + step_size * direction
            residual = residual - step_size * hessian_product
            if residual @ residual < 1e-3 * initial_sq_norm:
                break
            direction = residual + residual @ residual / previous_sq_norm * direction
        current_loss = compute_loss(solution)
        while compute_loss(solution + step) > current_loss:
            step /= 2
        solution += step
    return solution
