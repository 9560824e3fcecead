"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage reads the full output of the previous stage and is written as Parquet. All stages but the last preserve
the input schema, including any extra columns. Null text is treated as an empty string, text is never truncated,
and empty input produces empty output.

    spark-submit --conf spark.checkpoint.dir=hdfs:///scratch corpus_pipeline.py DATA_DIR OUTPUT_DIR
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from pedalcast.llm.cluster import store
from pedalcast.llm.exact_dedup import drop_duplicates
from pedalcast.llm.jaccard_join import drop_near_duplicates
from pedalcast.llm.mixing import Mix
from pedalcast.llm.packing import assemble_sequences, pack_pieces
from pedalcast.llm.queries import SEQUENCE_TOKENS, fit_toxicity, tokenize_into_pieces
from pedalcast.llm.toxicity import drop_toxic
from pedalcast.sources.tables import read_table


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic rows using a classifier trained on the labelled documents in ``sf_dir``.

    Each row is scored independently.
    """
    return drop_toxic(
        docs, fit_toxicity(read_table(spark, sf_dir, "documents"), sf_dir)
    )


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case. Keep one row with the largest id, even if that row is repeated."""
    return drop_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, using a Jaccard similarity threshold of 0.8 on five-word shingles.

    Keeps the smallest id in each cluster, as well as rows with a null id or no words.
    """
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample rows so that the word counts per source match the weights 1, 2, 3, 1, ... (null source last).

    Rows are either dropped or repeated up to three times.
    """
    return Mix.fit(docs).apply(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents, returning one row per chunk with its token ids and position in a sequence.

    Duplicate rows and rows with a null id are included.
    """
    return pack_pieces(
        tokenize_into_pieces(docs).withColumn("ids_crc32", crc32("ids")),
        SEQUENCE_TOKENS,
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_copies),
    ("jaccard_join", remove_near_copies),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output_dir", help="a new folder for the sequences, as Parquet")
    options = parser.parse_args()
    session = SparkSession.builder.appName("corpus-pipeline").getOrCreate()
    assemble_sequences(run(session, options.data_dir)).write.parquet(options.output_dir)
