"""Named corpus queries: functions of `(spark, data_dir)` that apply one operator to a whole table.

When an operator outputs texts or token ids, its query reports their sizes and SHA-256 digests, so two runs can be
compared without storing another copy of the corpus.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, length, lower, lpad, sha2, size

from flightlens.llm import (
    bpe,
    extraction,
    mixing,
    neighbours,
    quality,
    simhash,
    substrings,
    token_counts,
    toxicity,
)
from flightlens.llm.batches import configure_arrow_batch_size
from flightlens.llm.examples import in_fold
from flightlens.llm.pretokens import resolve_tokenizer_path
from flightlens.llm.tables import read_corpus_table
from flightlens.llm.words import normalise_whitespace
from flightlens.sources.tables import table_path

RANKS_FILE = "byte_bpe_50k.tiktoken"
TOKENIZER_FILE = "byte_bpe_50k.json"
CONTEXT_TOKENS = 1024
SOURCE_WEIGHTS = (5, 2, 1)
NUM_NEIGHBOURS = 20
QUERY_ID_STEP = 20

# (fold index, number of folds) held out from training, so each classifier can be evaluated on unseen labels.
QUALITY_FOLD = (1, 3)
TOXICITY_FOLD = (0, 5)


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")


def _read_training_labels(
    spark: SparkSession, data_dir: str, held_out: Column
) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "labels")).filter(~held_out)


def quality_model(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> quality.QualityModel:
    """Fit the quality classifier on the `docs` that have labels in `data_dir`, excluding the held-out fold."""
    return quality.fit_quality(
        docs, _read_training_labels(spark, data_dir, in_fold(*QUALITY_FOLD))
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality and whether its label was held out."""
    docs = _read_texts(spark, data_dir)
    scored = quality.score_quality(docs, quality_model(spark, docs, data_dir))
    return scored.select(
        "doc_id", in_fold(*QUALITY_FOLD).alias("held_out"), "score", "predicted"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability, held-out flag and number of toxic passages."""
    docs = _read_texts(spark, data_dir)
    held_out = in_fold(*TOXICITY_FOLD)
    scored = toxicity.score_toxicity(
        docs,
        toxicity.fit_toxicity(docs, _read_training_labels(spark, data_dir, held_out)),
    )
    n_passages = size("passages").alias("n_passages")
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", "predicted", n_passages
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan the words sampled per document, with cyclic source weights 5, 2, 1 and a budget of 150% of all words."""
    docs = read_corpus_table(spark, data_dir, "documents")
    plan = mixing.plan_mix(
        docs, mixing.assign_cyclic_weights(docs, SOURCE_WEIGHTS), mixing.prose_weight()
    )
    return plan.select("doc_id", "size", "source_size", "target", "taken", "source")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the top 20 by inner product, for each embedding whose id is divisible by 20."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    query_embeddings = embeddings.filter(col("vec_id") % QUERY_ID_STEP == 0)
    return neighbours.nearest_neighbours(embeddings, query_embeddings, NUM_NEIGHBOURS)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main text of each web page and its length in code points."""
    texts = extraction.extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", length("text").cast("bigint"))


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of the token ids and decoded bytes."""
    configure_arrow_batch_size(spark)
    codec = bpe.ByteCodec.from_file(resolve_tokenizer_path(RANKS_FILE))
    return bpe.encode_and_decode(_read_texts(spark, data_dir), codec).select(
        "doc_id",
        size("token_ids").cast("bigint").alias("n_tokens"),
        sha2(concat_ws(" ", col("token_ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds a 1,024-token context window."""
    counter = token_counts.PieceCounter.from_file(
        resolve_tokenizer_path(TOKENIZER_FILE)
    )
    counts = token_counts.count_tokens(_read_texts(spark, data_dir), counter)
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hexadecimal and the minimum id in its near-duplicate group."""
    groups = simhash.near_duplicate_groups(_read_texts(spark, data_dir))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that repeat an earlier passage of 20 or more words, and hash the remaining text."""
    deduplicated = substrings.remove_repeated_passages(_read_texts(spark, data_dir))
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalise_whitespace("text"), 256).alias("kept_sha256"),
    )
