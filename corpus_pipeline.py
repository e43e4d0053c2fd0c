"""Convert raw documents to token IDs: quality filtering, document and passage deduplication, mixing and tokenization.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the data directory, and processes the full output of the
previous stage. Every stage except the last returns the columns of `documents`.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from flightlens.llm import bpe, mixing, quality, simhash, substrings
from flightlens.llm.batches import configure_arrow_batch_size
from flightlens.llm.pretokens import resolve_tokenizer_path
from flightlens.llm.queries import RANKS_FILE, SOURCE_WEIGHTS, quality_model
from flightlens.llm.tables import read_corpus_table
from flightlens.session import build_session
from flightlens.workspace import as_table, tidy_run

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def _select_document_columns(docs: DataFrame) -> DataFrame:
    configure_arrow_batch_size(docs.sparkSession)
    return docs.select(*DOCUMENT_COLUMNS)


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier, or none if there are no labels. Null text scores as empty."""
    docs = _select_document_columns(docs)
    return quality.filter_high_quality_documents(
        docs, quality_model(spark, docs, sf_dir)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-ID row per SimHash cluster. Duplicate rows share a cluster, as do texts with no words."""
    return simhash.drop_near_duplicates(_select_document_columns(docs))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeats of earlier passages of 20 or more words. Drop documents whose words are all removed."""
    deduplicated = substrings.remove_repeated_passages(_select_document_columns(docs))
    is_unchanged = col("n_removed") == 0
    remaining_docs = deduplicated.filter(
        is_unchanged | (col("n_removed") < col("n_words"))
    )
    n_chars = when(is_unchanged, col("n_chars")).otherwise(length("text"))
    return remaining_docs.withColumn("n_chars", n_chars).select(*DOCUMENT_COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample by source weight, emitting each document zero, one or two times. Null counts as its own source."""
    docs = _select_document_columns(docs)
    return mixing.mix_documents(
        docs, mixing.assign_cyclic_weights(docs, SOURCE_WEIGHTS), mixing.prose_weight()
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document and flag whether its token IDs decode to the original text. Null text has no tokens."""
    codec = bpe.ByteCodec.from_file(resolve_tokenizer_path(RANKS_FILE))
    encoded = bpe.encode_and_verify(_select_document_columns(docs), codec).withColumn(
        "n_tokens", size("token_ids").cast("bigint")
    )
    return encoded.select(
        "doc_id", "lang", "source", "token_ids", "n_tokens", "round_trip"
    )


STAGES = [
    ("quality", filter_by_quality),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("mix", mix_sources),
    ("encode", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result as Parquet in the shared directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = as_table(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline on a data directory and write the result as Parquet."""
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("input", help="the folder with the tables documents and labels")
    parser.add_argument(
        "output", help="where to write the token ids; it must not exist yet"
    )
    args = parser.parse_args()
    with tidy_run():
        run(build_session("corpus pipeline"), args.input).write.parquet(args.output)


if __name__ == "__main__":
    main()
