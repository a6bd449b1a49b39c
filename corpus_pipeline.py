"""Five-stage pipeline that converts raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir), where ``sf_dir`` is the corpus table directory, and
processes the full output of the previous stage. Every stage except the last preserves the columns
of ``docs``, regardless of their names. Empty input produces empty output.
"""

import argparse
from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.llm.corpus import read_corpus_table
from fitloom.llm.decontamination import drop_contaminated
from fitloom.llm.jaccard import drop_near_duplicates
from fitloom.llm.packing import assemble_sequences, pack_pieces
from fitloom.llm.quality import drop_low_quality
from fitloom.llm.queries import END_ID, SEQUENCE_TOKENS, TOKENIZER
from fitloom.llm.repeats import cut_passages
from fitloom.llm.storage import temporary_results
from fitloom.llm.tokens import tokenize_into_pieces, resolve_tokenizer_path
from fitloom.plans.runs import open_run
from fitloom.session import build_session
from fitloom.sources.folders import OutputFolder


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality documents using per-language thresholds calibrated on ``labels``.

    Null and empty texts are dropped, and long texts are scored without truncation. A score equal
    to a threshold passes. Duplicate rows get the same result, and rows with a null ID or language
    are evaluated normally.
    """
    return drop_low_quality(docs, read_corpus_table(spark, sf_dir, "labels"))


def keep_one_of_each_class(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the smallest ID in each cluster of exact or near duplicates.

    Null IDs sort last, and ties are broken by text hash. Duplicate rows collapse to one. Null and
    empty texts never match other documents, and long texts are compared without truncation.
    """
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that occur more than once, and drop documents left blank as a result.

    A passage has more than 50 words or, for scripts without spaces, at least 400 bytes. Every
    occurrence is removed, including across duplicate rows, so no tie-breaking is needed. Null and
    empty texts pass through unchanged, long texts are searched in full, and IDs are ignored.
    """
    deduped_df = cut_passages(
        docs.select("doc_id", "text", F.struct("*").alias("whole"))
    )
    is_unchanged = F.size("removed_spans") == 0
    text = F.col("kept_text")
    updated_row = F.col("whole").withField("text", text)
    if "n_chars" in docs.columns:
        n_chars = F.length(text).cast(docs.schema["n_chars"].dataType)
        updated_row = updated_row.withField("n_chars", n_chars)
    row = F.when(is_unchanged, F.col("whole")).otherwise(updated_row).alias("row")
    return (
        deduped_df.filter(is_unchanged | text.rlike(r"\S")).select(row).select("row.*")
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table.

    Null and empty texts are kept, and long texts are searched in full. A score equal to a threshold
    counts as contamination. Duplicate rows get the same result, and IDs are ignored.
    """
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents into one row per sequence, with token IDs and source documents.

    A null or empty text produces only the end token, which cannot be injected through the text.
    Long texts span multiple sequences. Duplicate rows and rows with a null ID are packed normally.
    The relative placement of equal-length pieces is not guaranteed.
    """
    pieces = tokenize_into_pieces(
        docs, resolve_tokenizer_path(TOKENIZER), SEQUENCE_TOKENS, END_ID, defuse=True
    )
    return assemble_sequences(
        pack_pieces(pieces, SEQUENCE_TOKENS), SEQUENCE_TOKENS, END_ID
    )


STAGES = [
    ("quality_rules", keep_good_documents),
    ("near_duplicates", keep_one_of_each_class),
    ("repeated_passages", cut_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, writing each result as Parquet under the stage name.

    Rerunning with the same ``output_dir`` resumes after the last completed stage.
    """
    tables = ["documents", "labels", "benchmark"]
    output = open_run(spark, sf_dir, output_dir, "corpus_pipeline", tables)
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        with temporary_results(spark):
            docs = output.table(name, partial(stage, spark, docs, sf_dir))
    return docs


def build_stage_report(spark: SparkSession, sf_dir: str, output_dir: str) -> DataFrame:
    """Report row counts and sizes for the input (``step`` 0) and each completed stage.

    Documents are measured in ``text_bytes`` and sequences in ``tokens``, excluding padding. The
    metric that does not apply is null.
    """
    output = OutputFolder(spark, output_dir)
    tables = [("documents", read_corpus_table(spark, sf_dir, "documents"))]
    tables += [(name, output.read(name)) for name, _ in STAGES if output.has(name)]

    def summarize_stage(step: int, name: str, df: DataFrame) -> DataFrame:
        is_packed = step == len(STAGES)
        size = F.coalesce(
            F.sum("n_tokens" if is_packed else F.octet_length("text")), F.lit(0)
        )
        return df.agg(
            F.lit(step).alias("step"),
            F.lit(name).alias("stage"),
            F.count("*").alias("rows"),
            F.when(F.lit(not is_packed), size).alias("text_bytes"),
            F.when(F.lit(is_packed), size).alias("tokens"),
        )

    summaries = (
        summarize_stage(step, name, df) for step, (name, df) in enumerate(tables)
    )
    return reduce(DataFrame.unionByName, summaries)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("--data", required=True, help="the folder of the corpus tables")
    parser.add_argument(
        "--output", required=True, help="for the stages; give it again to resume"
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    run(spark, args.data, args.output)
    build_stage_report(spark, args.data, args.output).orderBy("step").show()


if __name__ == "__main__":
    main()
