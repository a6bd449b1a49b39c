"""End-to-end tests for the five-stage pipeline on a synthetic corpus with cases for each stage."""

import tracemalloc
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from fitloom.llm.queries import TOKENIZER
from fitloom.llm.tokens import resolve_tokenizer_path
from tests.llm.support import (
    create_documents_df,
    replace_random_words,
    capture_svd_weights,
    generate_text,
    generate_small_vocab_text,
    table,
)

ITEM = generate_text("item", 30)
QUOTE = generate_text("quote", 45)
# Fewer bytes than QUOTE, but more words.
PASSAGE = " ".join(word[:4] for word in generate_text("passage", 51).split())
CLEAN_DOCS = {n: generate_text(n, 60) for n in range(100)} | {
    100: generate_text("long", 30_000),
    None: generate_text("", 60),
}
CLEAN_DOCS |= {
    101: f"{generate_text(101, 60)}.{QUOTE}",
    102: f"{generate_text(102, 60)}!{QUOTE}",
}
DIRTY_DOCS = {
    201: generate_text("junk", 60).replace(" ", "### "),
    202: "spam " * 200,
    203: None,
    204: "",
    301: CLEAN_DOCS[1],
    302: replace_random_words(CLEAN_DOCS[100], 100, seed=0),
    401: f"{generate_text('a', 90)}.{PASSAGE}.{generate_text('b', 90)}",
    402: f"{generate_text('c', 90)}!{PASSAGE}",
    403: PASSAGE,
    501: f"{generate_text('d', 50)} {replace_random_words(ITEM, 4, seed=0)} {generate_text('e', 50)}",
}


def write_corpus(spark, data_dir, rows, labels, items):
    docs = create_documents_df(spark, rows).withColumn(
        "n_chars", F.length("text").cast("long")
    )
    docs.write.parquet(f"{data_dir}/documents.parquet")
    table(spark, labels, "doc_id long, quality int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    table(spark, items, "item_id long, text string").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def test_each_stage_drops_expected_docs_and_failed_run_resumes(
    spark, tmp_path, output_dir, monkeypatch, capsys
):
    rows = [*CLEAN_DOCS.items(), *DIRTY_DOCS.items(), (2, CLEAN_DOCS[2])]
    labels = [(n, 1) for n in range(100)] + [(201, 0)]
    docs = write_corpus(spark, tmp_path, rows, labels, [(7, ITEM)])
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_tables = set(checkpoint_dir.iterdir())
    with monkeypatch.context() as patched, pytest.raises(NameError):
        patched.delattr(corpus_pipeline, "drop_contaminated")
        corpus_pipeline.run(spark, str(tmp_path), output_dir)
    assert (
        corpus_pipeline.build_stage_report(spark, str(tmp_path), output_dir).count()
        == 4
    )
    monkeypatch.delattr(corpus_pipeline, "cut_passages")
    sequences = corpus_pipeline.run(spark, str(tmp_path), output_dir).collect()
    assert set(checkpoint_dir.iterdir()) == existing_tables

    remaining_ids = {*CLEAN_DOCS, *DIRTY_DOCS}
    removed_ids_by_stage = [{201, 202, 203, 204}, {301, 302}, {403}, {501}]
    for (name, _), removed_ids in zip(corpus_pipeline.STAGES, removed_ids_by_stage):
        stage_df = spark.read.parquet(f"{output_dir}/{name}")
        remaining_ids -= removed_ids
        assert stage_df.schema == docs.schema
        assert {row.doc_id for row in stage_df.collect()} == remaining_ids
        assert stage_df.filter("n_chars != length(text) OR whole != 'other'").isEmpty()

    pieces = []
    for sequence in sequences:
        ids = iter(sequence.input_ids)
        for doc_id, start, length in zip(
            sequence.doc_ids, sequence.starts, sequence.lengths
        ):
            pieces.append((start, doc_id, [next(ids) for _ in range(length)]))
    tokens = {doc_id: [] for doc_id in remaining_ids}
    for _, doc_id, ids in sorted(pieces, key=lambda piece: piece[0]):
        tokens[doc_id] += ids
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(TOKENIZER))
    shortened = {n: DIRTY_DOCS[n].replace(PASSAGE, "") for n in (401, 402)}
    assert {
        key: tokenizer.decode(ids[:-1]) for key, ids in tokens.items()
    } == CLEAN_DOCS | shortened

    corpus_pipeline.main(["--data", str(tmp_path), "--output", output_dir])
    report = capsys.readouterr().out.replace(" ", "")
    n_bytes = sum(len(text.encode()) for text in (CLEAN_DOCS | shortened).values())
    assert f"|0|documents|{len(rows)}|" in report
    assert f"|4|decontamination|{len(remaining_ids)}|{n_bytes}|NULL|" in report
    assert (
        f"|5|packing|{len(sequences)}|NULL|{sum(map(len, tokens.values()))}|" in report
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, None), (2, ""), (None, None)]], ids=["empty", "no text"]
)
def test_all_stages_handle_empty_input_and_missing_text(spark, tmp_path, rows):
    docs = write_corpus(spark, tmp_path, rows, labels=[], items=[])
    counts = [
        stage(spark, docs, str(tmp_path)).count() for _, stage in corpus_pipeline.STAGES
    ]
    assert counts == ([0, 3, 3, 3, 1] if rows else [0] * 5)


def test_decontamination_fits_latent_space_on_all_documents(
    spark, tmp_path, monkeypatch
):
    weights = capture_svd_weights(monkeypatch)
    item = generate_text("item", 12)
    rows = [(n, generate_small_vocab_text(n, 1_616)) for n in range(600)] + [
        (600, item)
    ]
    docs = write_corpus(spark, tmp_path, rows, [], [(7, item)])
    clean_df = corpus_pipeline.drop_benchmark_leaks(spark, docs, str(tmp_path))
    assert sorted(row.doc_id for row in clean_df.select("doc_id").collect()) == list(
        range(600)
    )
    # The corpus has 60,001 passages, and the benchmark item gets the same total weight.
    assert weights == [pytest.approx(2 * 60_001, abs=5)]


def test_decontamination_runs_on_viewfs_with_bounded_driver_memory(
    spark, tmp_path, configured
):
    rows = [(n, CLEAN_DOCS[n]) for n in range(100)] + [(501, DIRTY_DOCS[501])]
    write_corpus(spark, tmp_path, rows, [], [(7, ITEM)])
    with configured({"fs.viewfs.mounttable.lake.link./corpus": tmp_path.as_uri()}):
        docs = spark.read.parquet("viewfs://lake/corpus/documents.parquet")
        tracemalloc.start()
        try:
            clean_df = corpus_pipeline.drop_benchmark_leaks(
                spark, docs, "viewfs://lake/corpus"
            )
            _, peak_bytes = tracemalloc.get_traced_memory()
        finally:
            tracemalloc.stop()
        assert sorted(row.doc_id for row in clean_df.collect()) == list(range(100))
    # One basis matrix of the latent space takes 13 MB.
    assert peak_bytes < 40e6
