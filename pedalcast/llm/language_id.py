"""Language identification with a small byte-level convolutional network.

Each text is split into overlapping, fixed-length windows. Filters of several widths are convolved over each window's
one-hot encoded bytes and max-pooled, and a softmax layer maps the pooled features to language probabilities. A text's
logits are the length-weighted mean over all its windows.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, struct, when, xxhash64

from pedalcast.llm.adam import Adam
from pedalcast.llm.arrays import (
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    softmax,
    to_list_array,
    to_struct_array,
)
from pedalcast.llm.cluster import doc_id, store, make_text_udf, text_column
from pedalcast.llm.model_files import load_model, save_model

UNDETERMINED = "und"
WINDOW_BYTES = 128
FILTER_WIDTHS = (2, 3, 5)
FILTERS_PER_WIDTH = 16

# This byte never occurs in valid UTF-8.
_PADDING_BYTE = 0xFF
_WINDOW_OVERLAP = max(FILTER_WIDTHS) - 1
_BATCH_WINDOWS = 64


@dataclass(frozen=True)
class LanguageSettings:
    """Training settings. The network is fitted on at most ``max_windows`` windows, balanced across languages.

    Documents are sampled by a hash of their text. Each contributes up to ``windows_per_document`` evenly spaced windows.
    """

    max_windows: int = 60_000
    windows_per_document: int = 4
    steps: int = 1_200
    rate: float = 0.02
    seed: int = 0


class ByteConvNet:
    """Byte-level CNN. Convolution over one-hot bytes is computed by summing ``filters[tap, byte]`` over the taps."""

    def __init__(self, num_classes: int, weights: np.ndarray | None = None):
        channels = len(FILTER_WIDTHS) * FILTERS_PER_WIDTH
        shapes = [
            (sum(FILTER_WIDTHS), 256, FILTERS_PER_WIDTH),
            (channels, num_classes),
            (num_classes,),
        ]
        offsets = lengths_to_offsets([math.prod(shape) for shape in shapes])
        self.weights = np.zeros(offsets[-1], np.float32) if weights is None else weights
        self.filters, self.output, self.bias = map(
            np.reshape, np.split(self.weights, offsets[1:-1]), shapes
        )

    def __reduce__(self):
        return ByteConvNet, (len(self.bias), self.weights)

    def logits(self, windows: np.ndarray) -> np.ndarray:
        pooled = [
            np.hstack(
                [
                    feature_map.max(axis=0)
                    for feature_map in self._responses(
                        windows[start : start + _BATCH_WINDOWS]
                    )
                ]
            )
            for start in range(0, len(windows), _BATCH_WINDOWS)
        ]
        return np.maximum(np.vstack(pooled), 0) @ self.output + self.bias

    def gradient(self, windows: np.ndarray, labels: np.ndarray) -> np.ndarray:
        """Return the gradient of the mean cross-entropy. Max pooling routes it only to each filter's argmax position."""
        feature_maps = self._responses(windows)
        pooled = np.maximum(
            np.hstack([feature_map.max(axis=0) for feature_map in feature_maps]), 0
        )
        logit_grads = softmax(pooled @ self.output + self.bias, axis=1)
        logit_grads[np.arange(len(labels)), labels] -= 1
        logit_grads /= len(labels)
        gradient = ByteConvNet(len(self.bias), np.zeros_like(self.weights))
        gradient.output[:], gradient.bias[:] = pooled.T @ logit_grads, logit_grads.sum(
            axis=0
        )
        pooled_grads = np.hsplit(
            logit_grads @ self.output.T * (pooled > 0), len(FILTER_WIDTHS)
        )
        for taps, feature_map, pooled_grad in zip(
            gradient._taps(), feature_maps, pooled_grads
        ):
            max_positions = feature_map.argmax(axis=0)
            for offset, tap in enumerate(taps):
                np.add.at(
                    tap,
                    (
                        np.take_along_axis(windows, max_positions + offset, 1),
                        np.arange(FILTERS_PER_WIDTH),
                    ),
                    pooled_grad,
                )
        return gradient.weights

    def train(
        self, windows: np.ndarray, labels: np.ndarray, settings: LanguageSettings
    ) -> None:
        """Train in place, randomly truncating about half of each batch so the model also handles short texts."""
        rng = np.random.default_rng(settings.seed)
        self.weights[:] = rng.normal(0, 0.1, len(self.weights))
        optimiser = Adam(self.weights)
        for step in range(settings.steps):
            batch_indices = rng.integers(len(windows), size=_BATCH_WINDOWS)
            lengths = rng.integers(8, 2 * WINDOW_BYTES, size=(_BATCH_WINDOWS, 1))
            truncated = np.where(
                np.arange(WINDOW_BYTES) < lengths, windows[batch_indices], _PADDING_BYTE
            )
            optimiser.step(
                self.gradient(truncated, labels[batch_indices]),
                settings.rate * (1 - step / settings.steps),
            )

    def _taps(self) -> list[np.ndarray]:
        return np.split(self.filters, lengths_to_offsets(FILTER_WIDTHS)[1:-1])

    def _responses(self, windows: np.ndarray) -> list[np.ndarray]:
        """Return one feature map of shape (positions, windows, filters) per filter width."""
        bytes_by_position = np.ascontiguousarray(windows.T, np.intp)
        feature_maps = []
        for taps in self._taps():
            num_positions = WINDOW_BYTES - len(taps) + 1
            feature_map = taps[0].take(bytes_by_position[:num_positions], axis=0)
            for offset in range(1, len(taps)):
                feature_map += taps[offset].take(
                    bytes_by_position[offset : offset + num_positions], axis=0
                )
            feature_maps.append(feature_map)
        return feature_maps


@dataclass(frozen=True)
class LanguageIdentifier:
    languages: list[str]
    network: ByteConvNet

    @classmethod
    def fit(
        cls, docs: DataFrame, settings: LanguageSettings = LanguageSettings()
    ) -> "LanguageIdentifier":
        """Train on rows with a non-null ``lang`` and at least one letter in the text. Windows are deduplicated."""
        labelled = docs.select(col("lang").cast("string"), text_column()).filter(
            "lang IS NOT NULL"
        )
        language_counts = store(labelled.groupBy("lang").count())
        docs_per_language = max(
            settings.max_windows
            / settings.windows_per_document
            / max(language_counts.count(), 1),
            1,
        )
        hash_bucket = pmod(xxhash64(lit(settings.seed), "text"), col("count"))
        sampled_docs = labelled.join(language_counts, "lang").filter(
            (hash_bucket < docs_per_language) & _has_letter()
        )
        sample_windows_udf = make_text_udf(
            docs.sparkSession,
            lambda texts: _sample_windows(texts, settings.windows_per_document),
            "array<binary>",
        )
        examples = sampled_docs.withColumn(
            "windows", sample_windows_udf("text")
        ).selectExpr("lang", "explode(windows) AS window")
        sample = (
            examples.distinct()
            .orderBy(xxhash64("window"), "lang")
            .limit(settings.max_windows)
            .toArrow()
        )

        languages, labels = np.unique(sample["lang"].to_numpy(), return_inverse=True)
        network = ByteConvNet(len(languages))
        if len(labels):
            windows = np.frombuffer(
                b"".join(sample["window"].to_pylist()), np.uint8
            ).reshape(-1, WINDOW_BYTES)
            network.train(windows, labels, settings)
        return cls(languages.tolist(), network)

    def save(self, spark: SparkSession, folder: str) -> None:
        save_model(
            spark,
            folder,
            "language identifier",
            {"languages": self.languages, "weights": self.network.weights},
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "LanguageIdentifier":
        saved = load_model(spark, folder, "language identifier")
        return cls(
            saved["languages"].tolist(),
            ByteConvNet(len(saved["languages"]), saved["weights"]),
        )

    def predict(self, texts: list[bytes]) -> pa.Array:
        windows, counts = _split_into_windows(texts)
        lengths = np.count_nonzero(windows != _PADDING_BYTE, axis=1)[:, None].astype(
            float
        )
        text_offsets = lengths_to_offsets(counts)[:-1]
        logits = np.add.reduceat(
            self.network.logits(windows) * lengths, text_offsets
        ) / np.add.reduceat(lengths, text_offsets)
        probs = softmax(logits, axis=1)
        return to_struct_array(
            lang_pred=pa.array(self.languages).take(probs.argmax(axis=1)),
            score=probs.max(axis=1),
        )


def identify_languages(docs: DataFrame, identifier: LanguageIdentifier) -> DataFrame:
    """Return doc_id, lang_pred and its ``score`` from 0 to 1 for each input row. Requires no shuffle.

    Every window of a text is used, regardless of its length. Ties go to the language that sorts first. Null texts
    and texts without letters are labelled ``und`` with score 0, as is every text if the model had no training data.
    Null ids and duplicate rows are preserved, and empty input returns no rows.
    """
    prediction = struct(lit(UNDETERMINED).alias("lang_pred"), lit(0.0).alias("score"))
    if identifier.languages:
        predict_udf = make_text_udf(
            docs.sparkSession, identifier.predict, "lang_pred string, score double"
        )
        prediction = when(_has_letter(), predict_udf(text_column())).otherwise(
            prediction
        )
    return docs.select(doc_id(), prediction.alias("prediction")).select(
        "doc_id", "prediction.*"
    )


def _has_letter() -> Column:
    return text_column().rlike(r"\p{L}")


def _split_into_windows(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return all windows and the window count per text, after ASCII-lowercasing and adding a space at both ends."""
    stride = WINDOW_BYTES - _WINDOW_OVERLAP
    counts = np.array(
        [
            max(1, math.ceil((len(text) + 2 - _WINDOW_OVERLAP) / stride))
            for text in texts
        ]
    )
    sizes = counts * stride + _WINDOW_OVERLAP
    padded = b"".join(
        (b" %b " % text.lower()).ljust(size, bytes([_PADDING_BYTE]))
        for text, size in zip(texts, sizes)
    )
    starts = lengths_to_offsets(sizes)[
        lengths_to_segment_ids(counts)
    ] + stride * concat_ranges(np.zeros_like(counts), counts)
    return (
        np.lib.stride_tricks.sliding_window_view(
            np.frombuffer(padded, np.uint8), WINDOW_BYTES
        )[starts],
        counts,
    )


def _sample_windows(texts: list[bytes], max_per_text: int) -> pa.Array:
    windows, counts = _split_into_windows(texts)
    sample_sizes = np.minimum(counts, max_per_text)
    text_indices = lengths_to_segment_ids(sample_sizes)
    midpoints = (
        concat_ranges(np.zeros_like(sample_sizes), sample_sizes) + 0.5
    ) / sample_sizes[text_indices]
    window_indices = lengths_to_offsets(counts)[text_indices] + (
        midpoints * counts[text_indices]
    ).astype(np.int64)
    return to_list_array(
        pa.array([window.tobytes() for window in windows[window_indices]], pa.binary()),
        sample_sizes,
    )
