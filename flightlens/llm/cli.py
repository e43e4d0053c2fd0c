"""Prepare a text corpus on Spark. Every command reads a folder of tables and writes one Parquet table."""

import argparse
import inspect
from argparse import Namespace
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from flightlens.llm import (
    bpe,
    extraction,
    mixing,
    quality,
    simhash,
    substrings,
    token_counts,
    toxicity,
)
from flightlens.llm.batches import configure_arrow_batch_size
from flightlens.llm.fingerprints import fingerprint_documents
from flightlens.llm.neighbours import nearest_neighbours
from flightlens.llm.pretokens import resolve_tokenizer_path
from flightlens.llm.queries import NUM_NEIGHBOURS, RANKS_FILE, TOKENIZER_FILE
from flightlens.llm.tables import read_corpus_table
from flightlens.session import build_session
from flightlens.workspace import tidy_run

Reader = Callable[[str], DataFrame]


def extract_text(read: Reader, args: Namespace) -> DataFrame:
    """Extract the main text of `pages`."""
    return extraction.extract_main_text(read("pages"))


def score_quality(read: Reader, args: Namespace) -> DataFrame:
    """Learn from `labels` what a good document is, and score `documents`."""
    return quality.score_quality(
        read("documents"), quality.fit_quality(read("documents"), read("labels"))
    )


def score_toxicity(read: Reader, args: Namespace) -> DataFrame:
    """Learn from `labels` what is toxic, score `documents` and locate their toxic passages."""
    return toxicity.score_toxicity(
        read("documents"), toxicity.fit_toxicity(read("documents"), read("labels"))
    )


def fingerprint(read: Reader, args: Namespace) -> DataFrame:
    """Store the Merkle trees of `documents` in place of their texts."""
    return fingerprint_documents(read("documents")).drop("text")


def drop_near_duplicates(read: Reader, args: Namespace) -> DataFrame:
    """Keep one of each group of nearly equal `documents`."""
    return simhash.drop_near_duplicates(read("documents"), radius=args.radius)


def cut_repeats(read: Reader, args: Namespace) -> DataFrame:
    """Cut from `documents` the passages that occur earlier in the corpus."""
    return substrings.remove_repeated_passages(read("documents"), args.window)


def mix(read: Reader, args: Namespace) -> DataFrame:
    """Repeat or thin out `documents` until their sources have the weights in the table `source_weights`."""
    rules = mixing.MixRules(args.budget, args.max_epochs)
    return mixing.mix_documents(
        read("documents"), read("source_weights"), mixing.prose_weight(), rules
    )


def count_tokens(read: Reader, args: Namespace) -> DataFrame:
    """Count the bytes and tokens of `documents`."""
    counter = token_counts.PieceCounter.from_file(
        args.vocabulary or resolve_tokenizer_path(TOKENIZER_FILE)
    )
    return token_counts.count_tokens(read("documents"), counter)


def encode(read: Reader, args: Namespace) -> DataFrame:
    """Store the token ids of `documents` in place of their texts."""
    codec = bpe.ByteCodec.from_file(
        args.vocabulary or resolve_tokenizer_path(RANKS_FILE)
    )
    return bpe.encode_documents(read("documents"), codec).drop("text")


def find_neighbours(read: Reader, args: Namespace) -> DataFrame:
    """Find the nearest `embeddings` for each row of a table of queries."""
    return nearest_neighbours(read("embeddings"), read(args.queries), args.neighbours)


_COMMANDS = {
    extract_text: {},
    score_quality: {},
    score_toxicity: {},
    fingerprint: {},
    drop_near_duplicates: {
        "--radius": {
            "type": int,
            "default": simhash.HAMMING_RADIUS,
            "help": "most differing bits",
        }
    },
    cut_repeats: {
        "--window": {
            "type": int,
            "default": substrings.WINDOW_WORDS,
            "help": "fewest words of a passage",
        }
    },
    mix: {
        "--budget": {
            "type": float,
            "default": mixing.MixRules.budget,
            "help": "words of the mix per word given",
        },
        "--max-epochs": {
            "type": int,
            "default": mixing.MixRules.max_epochs,
            "help": "most copies of a document",
        },
    },
    count_tokens: {
        "--vocabulary": {
            "help": f"a tokenizer's .json file, if not {TOKENIZER_FILE} in TOKENIZER_DIR"
        }
    },
    encode: {
        "--vocabulary": {
            "help": f"a .tiktoken file, if not {RANKS_FILE} in TOKENIZER_DIR"
        }
    },
    find_neighbours: {
        "--queries": {"default": "embeddings", "help": "name of the table of queries"},
        "--neighbours": {
            "type": int,
            "default": NUM_NEIGHBOURS,
            "help": "how many to find for each",
        },
    },
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, using the module and command docstrings as `--help` text."""
    parser = argparse.ArgumentParser(prog="flightlens.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for handler, options in _COMMANDS.items():
        summary = inspect.getdoc(handler)
        formatter = argparse.ArgumentDefaultsHelpFormatter
        name = handler.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=summary, description=summary, formatter_class=formatter
        )
        subparser.add_argument("input", help="the folder of tables")
        subparser.add_argument("output", help="where to write; it must not exist yet")
        for option, kwargs in options.items():
            subparser.add_argument(option, **kwargs)
        subparser.set_defaults(run=handler)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    args = build_parser().parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session(
        f"flightlens {args.run.__name__}"
    )
    configure_arrow_batch_size(spark)
    with tidy_run():
        args.run(partial(read_corpus_table, spark, args.input), args).write.parquet(
            args.output
        )
