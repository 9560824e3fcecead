"""Document scoring with a gated recurrent (GRU) language model trained on the corpus.

Each text is tokenised into ASCII-lowercased words, identified by a 61-bit hash, plus one end-of-text token. The most
frequent words have their own symbols in the network. Every other word maps to one of eight open classes by its word
shape. The network predicts the class, and the word's probability within it is estimated from corpus counts, so the
model assigns a proper probability to every word. The counts remain a Spark table; only a fixed-size subset is broadcast.

Training uses every token. Each task runs truncated backpropagation on its own shard, over a few rounds (waves), and
the weights are averaged after each wave. Sharding depends only on the data, not on the cluster configuration.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    lit,
    log10,
    monotonically_increasing_id,
    pmod,
    shiftright,
    size,
    struct,
    xxhash64,
)

from pedalcast.llm.arrays import (
    lengths_to_offsets,
    lengths_to_segment_ids,
    find_run_starts,
    to_list_array,
    to_struct_array,
)
from pedalcast.llm.cluster import (
    doc_id,
    map_texts,
    store,
    make_text_udf,
    text_column,
    iter_text_slices,
)
from pedalcast.llm.gru import END_SYMBOL, Network
from pedalcast.llm.model_files import load_model, save_model
from pedalcast.llm.words import WordIndex

# The low bits of a word's key flag its shape: ends a sentence (1), ends in another non-letter (2), is non-ASCII (4).
NUM_WORD_SHAPES = 8

_SHAPE_OF_LAST_BYTE = np.array(
    [
        1 if byte in b".!?" else 0 if byte >= 0x80 or chr(byte).isalpha() else 2
        for byte in range(256)
    ],
    np.uint64,
)
_COUNT_SLICE_BYTES = 16 << 20
_SCORING_TOKENS_PER_TASK = 4_000_000


@dataclass(frozen=True)
class LanguageModelSettings:
    """Model and training settings.

    The network's vocabulary has ``words`` words in ``word_classes`` classes, and ``2 ** lookup_bits`` counts are
    broadcast. Each shard has about ``shard_tokens`` tokens. The network first trains on one shard for ``first_epochs``
    epochs so that all tasks start from the same features, then on each other shard once, over ``waves`` rounds.
    """

    words: int = 512
    word_classes: int = 16
    embedding: int = 8
    hidden: int = 16
    lookup_bits: int = 19
    shard_tokens: int = 1_000_000
    first_epochs: int = 2
    waves: int = 2
    rate: float = 0.02
    seed: int = 0


@dataclass(frozen=True)
class Vocabulary:
    """Direct-mapped lookup table holding the key, count and symbol (or -1) of each slot's most frequent word."""

    keys: np.ndarray
    counts: np.ndarray
    symbols: np.ndarray

    def encode(self, texts: list[bytes]) -> pa.Array:
        """Return each text's symbols, the log-count sums of its words in the table, and the keys of lookup misses."""
        keys, word_counts = _hash_words(texts)
        slots = keys // NUM_WORD_SHAPES & len(self.keys) - 1
        counts = np.where(self.keys.take(slots) == keys, self.counts.take(slots), 0)
        symbols = np.where(counts > 0, self.symbols.take(slots), -1)
        is_open_class = symbols < 0
        symbols = np.where(
            is_open_class, END_SYMBOL + 1 + (keys & NUM_WORD_SHAPES - 1), symbols
        ).astype("<u2")
        stream = np.insert(symbols, np.cumsum(word_counts), END_SYMBOL)
        offsets = lengths_to_offsets(word_counts + 1).tolist()
        text_indices = lengths_to_segment_ids(word_counts)
        log_counts = np.log10(counts + 1.0)
        miss_indices = np.flatnonzero(counts == 0)
        return to_struct_array(
            symbols=pa.array(
                [
                    stream[start:end].tobytes()
                    for start, end in zip(offsets, offsets[1:])
                ],
                pa.binary(),
            ),
            log_counts=np.bincount(text_indices, log_counts, len(texts)).astype(float),
            open_log_counts=np.bincount(
                text_indices, log_counts * is_open_class, len(texts)
            ).astype(float),
            unlisted=to_list_array(
                keys[miss_indices],
                np.bincount(text_indices[miss_indices], minlength=len(texts)),
            ),
        )


@dataclass(frozen=True)
class LanguageModel:
    """A trained model. ``word_counts`` has one (key, count) row per distinct training word; other fields are fixed-size.

    ``open_masses`` holds each open class's normaliser: the sum of count + 1 over its words, plus 1 for an unseen word.
    """

    word_counts: DataFrame
    documents: int
    tokens: int
    distinct_tokens: int
    open_masses: np.ndarray
    vocabulary: Vocabulary
    network: Network

    @classmethod
    def fit(
        cls, docs: DataFrame, settings: LanguageModelSettings = LanguageModelSettings()
    ) -> "LanguageModel":
        """Train on every token of every row, including duplicate rows. A null text is a single end-of-text token."""
        texts = docs.select(doc_id(), text_column())
        partial_counts = map_texts(
            texts.select("text"),
            _count_words,
            "key long, count long",
            _COUNT_SLICE_BYTES,
        )
        word_counts = store(
            partial_counts.groupBy("key").agg(F.sum("count").alias("count"))
        )
        num_documents = texts.count()
        total_counts, distinct_counts = np.zeros((2, NUM_WORD_SHAPES), np.int64)
        shape_stats = word_counts.groupBy(pmod("key", lit(NUM_WORD_SHAPES))).agg(
            F.sum("count"), count("*")
        )
        for shape, total, num_distinct in shape_stats.collect():
            total_counts[shape], distinct_counts[shape] = total, num_distinct

        vocabulary, symbol_slots = _build_vocabulary(word_counts, settings)
        smoothed_counts = vocabulary.counts[symbol_slots] + 1.0
        open_masses = (
            total_counts
            + distinct_counts
            + 1
            - np.bincount(
                vocabulary.keys[symbol_slots] % NUM_WORD_SHAPES,
                smoothed_counts,
                NUM_WORD_SHAPES,
            )
        )
        network = Network(
            _compute_class_bounds(smoothed_counts, settings.word_classes),
            settings.embedding,
            settings.hidden,
        )
        network = network.initialised(
            np.concatenate([[num_documents + 1.0], open_masses, smoothed_counts]),
            settings.seed,
        )
        num_tokens = int(total_counts.sum()) + num_documents
        if num_tokens:
            network = _train_network(
                network, _encode(texts, vocabulary), num_tokens, settings
            )
        distinct_tokens = int(distinct_counts.sum()) + (num_documents > 0)
        return cls(
            word_counts,
            num_documents,
            num_tokens,
            distinct_tokens,
            open_masses,
            vocabulary,
            network,
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the model. The executors write the word counts as a table."""
        network = self.network
        arrays = asdict(self.vocabulary) | {
            "totals": [self.documents, self.tokens, self.distinct_tokens],
            "open_masses": self.open_masses,
            "class_bounds": network.class_bounds,
            "layer_sizes": [network.embedding, network.hidden],
            "weights": network.weights,
        }
        save_model(
            spark, folder, "language model", arrays, word_counts=self.word_counts
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "LanguageModel":
        saved = load_model(spark, folder, "language model")
        vocabulary = Vocabulary(saved["keys"], saved["counts"], saved["symbols"])
        network = Network(
            saved["class_bounds"], *saved["layer_sizes"].tolist(), saved["weights"]
        )
        return cls(
            saved["word_counts"],
            *saved["totals"].tolist(),
            saved["open_masses"],
            vocabulary,
            network,
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Return doc_id, n_tokens, n_known, unigram_score and score for each input row.

        ``score`` is the model's log10 probability of the full, untruncated text, and ``unigram_score`` is the same
        under a unigram model with add-one smoothing. ``n_known`` counts the tokens seen in training. A null or empty
        text is a single end-of-text token. Null ids and duplicate rows are preserved, and empty input returns no rows.
        """
        encoded = _encode(docs.select(doc_id(), text_column()), self.vocabulary)
        scored = _score_encoded_texts(encoded, self.network, self.open_masses)
        rows = store(scored.withColumn("row", monotonically_increasing_id()))
        rare_word_stats = (
            rows.select("row", explode("unlisted").alias("key"))
            .join(self.word_counts, "key")
            .groupBy("row")
            .agg(
                count("*").alias("rare_known"),
                F.sum(log10(col("count") + 1)).alias("rare_log_counts"),
            )
        )
        doc_stats = rows.withColumn("unlisted", size("unlisted")).join(
            rare_word_stats, "row", "left"
        )
        doc_stats = doc_stats.fillna(0, ["rare_known", "rare_log_counts"])
        num_tokens = col("n_tokens")
        rare_log_counts = col("rare_log_counts")
        total_log_counts = (
            col("log_counts") + rare_log_counts + math.log10(self.documents + 1)
        )
        return doc_stats.select(
            "doc_id",
            "n_tokens",
            (
                num_tokens
                - col("unlisted")
                + col("rare_known")
                - int(self.documents == 0)
            ).alias("n_known"),
            (
                total_log_counts
                - num_tokens * math.log10(self.tokens + self.distinct_tokens + 1)
            ).alias("unigram_score"),
            (col("network_score") + col("open_log_counts") + rare_log_counts).alias(
                "score"
            ),
        )


def _hash_words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash key of every word and the word count of each text."""
    words = WordIndex([text.lower() for text in texts])
    shapes = _SHAPE_OF_LAST_BYTE.take(words.data.take(words.ends - 1))
    shapes[
        np.searchsorted(words.ends, np.flatnonzero(words.data >= 0xC0), side="right")
    ] |= np.uint64(4)
    return (words.hashes & ~np.uint64(NUM_WORD_SHAPES - 1) | shapes).view(
        np.int64
    ), words.counts


def _count_words(_: list[bytes], rows: pa.RecordBatch) -> pa.RecordBatch:
    keys = np.sort(
        np.concatenate(
            [_hash_words(texts)[0] for _, texts in iter_text_slices(rows["text"])]
        )
    )
    starts = find_run_starts(keys)
    return pa.record_batch(
        {"key": keys[starts], "count": np.diff(starts, append=len(keys))}
    )


def _build_vocabulary(
    word_counts: DataFrame, settings: LanguageModelSettings
) -> tuple[Vocabulary, np.ndarray]:
    """Return the lookup table and the slots of the network's words, in descending order of frequency."""
    num_slots = 1 << settings.lookup_bits
    slot = (
        shiftright("key", NUM_WORD_SHAPES.bit_length() - 1)
        .bitwiseAND(num_slots - 1)
        .alias("slot")
    )
    most_frequent = F.max(struct("count", "key")).alias("best")
    top_words = (
        word_counts.filter("count > 1")
        .groupBy(slot)
        .agg(most_frequent)
        .select("slot", "best.*")
        .toArrow()
    )
    vocabulary = Vocabulary(
        np.zeros(num_slots, np.int64),
        np.zeros(num_slots, np.int64),
        np.full(num_slots, -1, np.int32),
    )
    slots = top_words["slot"].to_numpy()
    vocabulary.keys[slots], vocabulary.counts[slots] = (
        top_words["key"].to_numpy(),
        top_words["count"].to_numpy(),
    )
    num_words = min(
        settings.words, len(slots), np.iinfo(np.uint16).max - NUM_WORD_SHAPES
    )
    symbol_slots = np.argsort(-vocabulary.counts, kind="stable")[:num_words]
    vocabulary.symbols[symbol_slots] = (
        END_SYMBOL + 1 + NUM_WORD_SHAPES + np.arange(num_words)
    )
    return vocabulary, symbol_slots


def _compute_class_bounds(smoothed_counts: np.ndarray, num_classes: int) -> np.ndarray:
    """Bin words into classes of equal total square-root frequency. The end token and open classes are singletons."""
    sqrt_counts = np.sqrt(smoothed_counts)
    class_starts = find_run_starts(
        (np.cumsum(sqrt_counts) - sqrt_counts)
        * num_classes
        // max(sqrt_counts.sum(), 1)
    )
    return np.concatenate(
        [
            np.arange(1 + NUM_WORD_SHAPES),
            1 + NUM_WORD_SHAPES + np.append(class_starts, len(smoothed_counts)),
        ]
    )


def _encode(texts: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    broadcast_vocabulary = texts.sparkSession.sparkContext.broadcast(vocabulary)
    schema = "symbols binary, log_counts double, open_log_counts double, unlisted array<long>"
    encode_udf = make_text_udf(
        texts.sparkSession,
        lambda batch: broadcast_vocabulary.value.encode(batch),
        schema,
    )
    return texts.select("doc_id", encode_udf("text").alias("encoded")).select(
        "doc_id", "encoded.*"
    )


def _train_network(
    network: Network,
    encoded: DataFrame,
    num_tokens: int,
    settings: LanguageModelSettings,
) -> Network:
    num_shards = math.ceil(num_tokens / settings.shard_tokens)
    shuffled = encoded.select(
        xxhash64(lit(settings.seed), "doc_id", "symbols").alias("turn"), "symbols"
    )
    shards = store(
        shuffled.withColumn("shard", pmod("turn", lit(num_shards)).cast("int"))
    )
    network = _train_and_average_shards(
        network, shards, range(1), settings.rate, settings.first_epochs
    )
    wave_size = max(1, math.ceil((num_shards - 1) / settings.waves))
    for start in range(1, num_shards, wave_size):
        network = _train_and_average_shards(
            network,
            shards,
            range(start, min(start + wave_size, num_shards)),
            settings.rate / 2,
            1,
        )
    return network


def _train_and_average_shards(
    network: Network,
    shards: DataFrame,
    shard_ids: range,
    learning_rate: float,
    epochs: int,
) -> Network:
    """Train a replica of the network on each shard in ``shard_ids`` and return their token-weighted average."""

    def train_shard(shard: pa.Table) -> pa.Table:
        stream = np.frombuffer(
            b"".join(shard.sort_by("turn")["symbols"].to_pylist()), "<u2"
        )
        weights = network.trained(stream, learning_rate, epochs).weights.astype(float)
        token_counts = np.full(len(weights), len(stream))
        return pa.table(
            {
                "index": np.arange(len(weights)),
                "weight": weights,
                "tokens": token_counts,
            }
        )

    selected_shards = shards.withColumn("shard", col("shard") - shard_ids.start).filter(
        col("shard").between(0, len(shard_ids) - 1)
    )
    by_shard = selected_shards.repartitionById(len(shard_ids), "shard").groupBy("shard")
    replica_weights = by_shard.applyInArrow(
        train_shard, "index long, weight double, tokens long"
    )
    mean_weights = (
        replica_weights.groupBy("index")
        .agg(expr("sum(weight * tokens) / sum(tokens) AS weight"))
        .toArrow()
    )
    if not mean_weights.num_rows:
        return network
    return network.with_weights(
        mean_weights.sort_by("index")["weight"].to_numpy().astype(np.float32)
    )


def _score_encoded_texts(
    encoded: DataFrame, network: Network, open_masses: np.ndarray
) -> DataFrame:
    """Replace ``symbols`` with their count and log10 probability, minus the log normaliser of each open-class token."""
    log_masses = np.zeros(len(network.class_of))
    log_masses[END_SYMBOL + 1 : END_SYMBOL + 1 + NUM_WORD_SHAPES] = np.log10(
        open_masses
    )

    def score_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice, documents in iter_text_slices(
                batch["symbols"], 2 * _SCORING_TOKENS_PER_TASK
            ):
                symbols = np.frombuffer(b"".join(documents), "<u2")
                lengths = np.array([len(document) // 2 for document in documents])
                scores = network.log_likelihoods(symbols, lengths) / math.log(10)
                scores -= np.add.reduceat(
                    log_masses.take(symbols), lengths_to_offsets(lengths)[:-1]
                )
                passthrough = batch[row_slice].drop_columns("symbols")
                yield passthrough.append_column(
                    "n_tokens", pa.array(lengths)
                ).append_column("network_score", pa.array(scores))

    schema = encoded.drop("symbols").schema.toDDL()
    return encoded.mapInArrow(
        score_batches, f"{schema}, n_tokens long, network_score double"
    )
