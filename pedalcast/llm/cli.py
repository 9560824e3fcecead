"""Run a corpus operator on a Parquet table of documents, or fit and save a corpus model."""

import argparse
import inspect
import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from pedalcast.llm import (
    exact_dedup,
    jaccard_join,
    language_id,
    line_quality,
    secret_scan,
    substring_dedup,
    toxicity,
)
from pedalcast.llm.language_model import LanguageModel
from pedalcast.llm.mixing import Mix, weights_by_source
from pedalcast.llm.packing import assemble_sequences, pack_pieces
from pedalcast.llm.tokenizing import split_into_token_pieces


def fit_toxicity(docs: DataFrame, labels: str, model_dir: str) -> None:
    """Train a toxicity classifier from a Parquet table of labels (doc_id, toxic)."""
    spark = docs.sparkSession
    toxicity.ToxicityModel.fit(docs, spark.read.parquet(labels)).save(spark, model_dir)


def fit_languages(docs: DataFrame, model_dir: str) -> None:
    """Train a language identifier on the documents that have a lang label."""
    language_id.LanguageIdentifier.fit(docs).save(docs.sparkSession, model_dir)


def fit_language_model(docs: DataFrame, model_dir: str) -> None:
    """Train a language model on the full text of the documents."""
    LanguageModel.fit(docs).save(docs.sparkSession, model_dir)


def drop_toxic(docs: DataFrame, model_dir: str, threshold: float = 0.5) -> DataFrame:
    """Keep the documents that a saved toxicity model scores below the threshold."""
    return toxicity.drop_toxic(
        docs, toxicity.ToxicityModel.load(docs.sparkSession, model_dir), threshold
    )


def identify_languages(docs: DataFrame, model_dir: str) -> DataFrame:
    """Predict each document's language with a saved language identifier."""
    return language_id.identify_languages(
        docs, language_id.LanguageIdentifier.load(docs.sparkSession, model_dir)
    )


def score_texts(docs: DataFrame, model_dir: str) -> DataFrame:
    """Compute each document's log10 probability under a saved language model."""
    return LanguageModel.load(docs.sparkSession, model_dir).score(docs)


def drop_copies(docs: DataFrame) -> DataFrame:
    """Remove exact duplicate documents, ignoring ASCII case."""
    return exact_dedup.drop_duplicates(docs)


def drop_near_copies(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Remove near-duplicate documents by the Jaccard similarity of their word shingles."""
    return jaccard_join.drop_near_duplicates(
        docs, jaccard_join.JoinSettings(width, percent)
    )


def drop_passages(docs: DataFrame, window: int = 50) -> DataFrame:
    """Remove passages that also occur in an earlier document."""
    return substring_dedup.remove_repeated_passages(
        docs, substring_dedup.PassageSettings(window)
    )


def drop_boilerplate(docs: DataFrame, host: str = "source") -> DataFrame:
    """Remove lines shared by many documents from the same host, and reject short or repetitive documents."""
    return line_quality.clean_documents(docs, host=host)


def mask_secrets(docs: DataFrame, mask: str = "[SECRET]") -> DataFrame:
    """Replace credentials with a mask."""
    return secret_scan.mask_secrets(docs, mask=mask)


def mix(
    docs: DataFrame,
    weights: str,
    others: float = 0.0,
    share: float = 1.0,
    max_passes: int = 3,
) -> DataFrame:
    """Downsample or upsample documents so word counts per source follow weights such as '{"web": 1, "books": 3}'."""
    return Mix.fit(
        docs, weights_by_source(json.loads(weights), others), [share], max_passes
    ).apply(docs, share)


def pack(docs: DataFrame, tokenizer: str, end_id: int, length: int = 4096) -> DataFrame:
    """Encode the documents with a tokenizer file and pack them into as few sequences as possible."""
    return assemble_sequences(
        pack_pieces(split_into_token_pieces(docs, tokenizer, length, end_id), length)
    )


COMMANDS = (
    fit_toxicity,
    fit_languages,
    fit_language_model,
    drop_toxic,
    identify_languages,
    score_texts,
    drop_copies,
    drop_near_copies,
    drop_passages,
    drop_boilerplate,
    mask_secrets,
    mix,
    pack,
)


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(_build_parser().parse_args(argv))
    command = options.pop("command")
    input_path = options.pop("docs")
    output_path = options.pop("result", None)
    spark = SparkSession.builder.appName("pedalcast-corpus").getOrCreate()
    result_df = command(spark.read.parquet(input_path), **options)
    if result_df is not None:
        result_df.write.parquet(output_path)


def _build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, deriving each subcommand's options from its function signature."""
    parser = argparse.ArgumentParser(prog="pedalcast.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for func in COMMANDS:
        signature = inspect.signature(func)
        help_text = func.__doc__
        subparser = subparsers.add_parser(
            _to_kebab_case(func.__name__), help=help_text, description=help_text
        )
        subparser.add_argument(
            "--docs", required=True, help="a Parquet table with doc_id and text"
        )
        if signature.return_annotation is DataFrame:
            subparser.add_argument(
                "--result",
                required=True,
                help="a new folder for the result, as Parquet",
            )
        for name, parameter in list(signature.parameters.items())[1:]:
            optional_kwargs = {
                "default": parameter.default,
                "help": "default: %(default)s",
            }
            arg_kwargs = (
                {"required": True}
                if parameter.default is parameter.empty
                else optional_kwargs
            )
            subparser.add_argument(
                f"--{_to_kebab_case(name)}", type=parameter.annotation, **arg_kwargs
            )
        subparser.set_defaults(command=func)
    return parser


def _to_kebab_case(name: str) -> str:
    return name.replace("_", "-")
