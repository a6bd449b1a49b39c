"""Run one corpus operator on a directory of tables and write the full result as Parquet."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from fitloom.llm import queries
from fitloom.llm.chat import format_conversations
from fitloom.llm.corpus import read_corpus_table
from fitloom.llm.packing import assemble_sequences, pack_pieces
from fitloom.llm.repeats import remove_repeats
from fitloom.llm.sharding import write_shards
from fitloom.llm.tokens import tokenize_into_pieces
from fitloom.llm.whitening import fit_whitening
from fitloom.session import build_session


def shortened_texts(spark: SparkSession, data_dir: str, min_bytes: int) -> DataFrame:
    """Remove repeated passages from each document and report their spans."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return remove_repeats(docs, min_bytes).drop("text", "kept_bytes")


def chat_texts(
    spark: SparkSession, data_dir: str, segment_turns: int | None
) -> DataFrame:
    """Format each conversation as training text with loss mask spans."""
    conversations = read_corpus_table(spark, data_dir, "conversations")
    return format_conversations(conversations, segment_turns=segment_turns)


def training_sequences(
    spark: SparkSession, data_dir: str, tokenizer: str, tokens: int, end_id: int
) -> DataFrame:
    """Tokenize all documents and pack them into padded sequences."""
    docs = read_corpus_table(spark, data_dir, "documents")
    pieces = tokenize_into_pieces(docs, tokenizer, tokens, end_id, defuse=True)
    return assemble_sequences(pack_pieces(pieces, tokens), tokens, end_id)


def whitened_vectors(
    spark: SparkSession, data_dir: str, components: int | None
) -> DataFrame:
    """Project embeddings onto their principal components, each scaled to unit variance."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return fit_whitening(embeddings, components).transform(embeddings)


JOBS = {
    "languages": queries.document_languages,
    "licenses": queries.document_licenses,
    "quality": queries.quality_verdicts,
    "toxicity": queries.toxicity_scores,
    "duplicates": queries.near_duplicate_classes,
    "leaks": queries.benchmark_leaks,
    "extract": queries.page_texts,
    "audit": queries.source_divergences,
    "whiten": whitened_vectors,
    "repeats": shortened_texts,
    "chat": chat_texts,
    "pack": training_sequences,
}


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(_build_parser().parse_args(argv))
    command, data_dir, output_dir = (
        options.pop(name) for name in ("command", "data", "result")
    )
    spark = build_session(options.pop("master"))
    if command == "shard":
        write_shards(
            read_corpus_table(spark, data_dir, "documents"), output_dir, **options
        )
    else:
        JOBS[command](spark, data_dir, **options).write.parquet(output_dir)


def _build_parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument("--data", required=True, help="the folder of the corpus tables")
    common.add_argument("--result", required=True, help="a new folder for the result")
    common.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )

    parser = argparse.ArgumentParser(prog="python -m fitloom.llm", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    help_texts = {
        name: inspect.getdoc(job).splitlines()[0] for name, job in JOBS.items()
    }
    help_texts["shard"] = (
        "All documents, shuffled into subfolders with equal numbers of rows."
    )
    add_argument = {
        name: subparsers.add_parser(name, parents=[common], help=summary).add_argument
        for name, summary in help_texts.items()
    }

    def add_int_option(
        command: str, flag: str, default: int | None, summary: str
    ) -> None:
        add_argument[command](
            flag, type=int, default=default, help=f"{summary} (default: {default})"
        )

    add_int_option(
        "repeats",
        "--min-bytes",
        queries.REPEAT_BYTES,
        "the shortest repeat that is cut",
    )
    add_int_option("whiten", "--components", None, "keep only so many components")
    add_int_option(
        "chat", "--segment-turns", None, "start a new row after this many turn numbers"
    )
    add_argument["pack"](
        "--tokenizer", required=True, help="the JSON file of a tokenizer"
    )
    add_int_option(
        "pack", "--tokens", queries.SEQUENCE_TOKENS, "the length of a sequence"
    )
    add_int_option(
        "pack",
        "--end-id",
        queries.END_ID,
        "the id that ends a document and pads a sequence",
    )
    add_int_option("shard", "--shards", queries.SHARDS, "how many shards to make")
    add_int_option("shard", "--seed", 42, "the seed of the shuffle")
    return parser
