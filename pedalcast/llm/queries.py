"""Queries that apply each operator to a data directory's ``documents`` table and report per-document results."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    regexp_replace,
    sha2,
    size,
    transform,
    trim,
)

from pedalcast.llm.cluster import text_column
from pedalcast.llm.exact_dedup import mark_duplicates
from pedalcast.llm.jaccard_join import JoinSettings, find_near_duplicate_groups
from pedalcast.llm.language_id import LanguageIdentifier, identify_languages
from pedalcast.llm.language_model import LanguageModel
from pedalcast.llm.line_quality import STATISTIC_COLUMNS, evaluate_quality
from pedalcast.llm.mixing import Mix
from pedalcast.llm.packing import pack_pieces
from pedalcast.llm.secret_scan import BASE_RULES, find_secrets
from pedalcast.llm.substring_dedup import remove_repeated_passages
from pedalcast.llm.tokenizing import split_into_token_pieces, resolve_tokenizer_path
from pedalcast.llm.toxicity import ToxicityModel, score_toxicity
from pedalcast.sources.tables import read_table

TOKENIZER_FILENAME = "word_bpe_49k.json"
SEQUENCE_TOKENS = 4096
EOS_TOKEN_ID = 1


def held_out(folds: int = 5, fold: int = 0) -> Column:
    """Flag documents held out from training, by the CRC-32 of the id as a string. Null ids are always held out."""
    return coalesce(
        crc32(col("doc_id").cast("string")) % folds == fold, lit(True)
    ).alias("held_out")


def fit_toxicity(docs: DataFrame, data_dir: str) -> ToxicityModel:
    """Train the toxicity classifier on the data directory's ``labels`` table, excluding held-out rows."""
    return ToxicityModel.fit(
        docs, read_table(docs.sparkSession, data_dir, "labels").filter(~held_out())
    )


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    return split_into_token_pieces(
        docs,
        resolve_tokenizer_path(TOKENIZER_FILENAME, tokenizer_dir),
        SEQUENCE_TOKENS,
        EOS_TOKEN_ID,
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the id of the retained copy and the size of the exact-duplicate group for each document."""
    return mark_duplicates(read_table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score. A fifth of the labels are held out to measure accuracy."""
    docs = read_table(spark, data_dir, "documents")
    scores = score_toxicity(docs, fit_toxicity(docs, data_dir))
    return scores.select(
        "doc_id",
        held_out(),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, with counts and a digest for the base rules. Secret values are omitted."""

    def format_spans(spans: Column) -> Column:
        return concat_ws(
            ",",
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
        )

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    base_kinds = [rule.kind for rule in BASE_RULES]
    return find_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability and a unigram baseline. A seventh of the documents are held out."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = held_out(folds=7, fold=2)
    model = LanguageModel.fit(docs.filter(~is_held_out))
    train_tokens = lit(model.tokens).cast("long").alias("train_tokens")
    base_score = col("unigram_score").alias("base_score")
    return model.score(docs).select(
        "doc_id", is_held_out, "n_tokens", "n_known", train_tokens, base_score, "score"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, using Jaccard similarity of at least 90% on three-word shingles."""
    return find_near_duplicate_groups(
        read_table(spark, data_dir, "documents"), JoinSettings(width=3, percent=90)
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words removed as 50-word repeats of earlier documents, and hash the remaining text."""
    normalised_text = trim(regexp_replace(text_column(), r"[\x20\x09-\x0D]+", " "))
    deduplicated = remove_repeated_passages(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalised_text, 256).alias("kept_sha256"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language. A fifth of the documents are held out to measure accuracy."""
    docs = read_table(spark, data_dir, "documents")
    identifier = LanguageIdentifier.fit(docs.filter(~held_out()))
    return identify_languages(docs, identifier).select(
        "doc_id", held_out(), "lang_pred", "score"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to a corpus-sized mix with source weights 1, 2, 3, 1, ..."""
    allocation = Mix.fit(read_table(spark, data_dir, "documents")).allocation()
    return allocation.selectExpr(
        "doc_id", "size", "source_size", "target", "size * copies AS taken", "copies"
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document piece's position in the 4096-token training sequences, with a checksum of its token ids."""
    pieces = tokenize_into_pieces(
        read_table(spark, data_dir, "documents"), tokenizer_dir
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repetition statistics and whether it passes after per-source boilerplate removal."""
    evaluated = evaluate_quality(read_table(spark, data_dir, "documents"))
    return evaluated.select(
        "doc_id", *STATISTIC_COLUMNS, "base_failed", "kept", "n_removed_words"
    )
