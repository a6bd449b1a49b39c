"""Tests for Kneser-Ney models against a recursive reference, and language ID on held-out texts."""

import math
import random
import re
import sys
import zlib
from collections import Counter, defaultdict
from collections.abc import Callable

import pytest
from pyspark.sql import functions as F

from fitloom.llm import queries
from fitloom.llm.kneser_ney import count_ngrams, estimate_models
from fitloom.llm.language import fit_language_identifier
from fitloom.llm.queries import document_languages
from tests.llm.support import (
    SYLLABLES,
    collect_by_doc_id,
    create_documents_df,
    generate_text,
)
from tests.support import assert_rows_equal, load_arrow_table


def char_ngrams(text: str, order: int) -> list[str]:
    words = re.findall(r"[^\W\d_]+", text.lower())
    padded = " " * (order - 1) + "".join(word + " " for word in words)
    return [padded[i : i + order] for i in range(len(padded) - order + 1)]


def build_reference_model(counts: Counter) -> Callable[[str], float]:
    """Return a function that computes the Kneser-Ney P(last character | prefix) of an n-gram."""
    if "" in counts:
        return lambda _: 1 / (sys.maxunicode + 1)
    lower_order = build_reference_model(Counter(gram[1:] for gram in counts))
    counts_by_context = defaultdict(list)
    for gram, count in counts.items():
        counts_by_context[gram[:-1]].append(count)
    count_of_counts = Counter(counts.values())
    discount = min(
        max(
            count_of_counts[1] / max(count_of_counts[1] + 2 * count_of_counts[2], 1),
            0.1,
        ),
        0.9,
    )

    def probability(gram: str) -> float:
        if not (next_counts := counts_by_context.get(gram[:-1])):
            return lower_order(gram[1:])
        discounted = max(counts[gram] - discount, 0)
        return (discounted + discount * len(next_counts) * lower_order(gram[1:])) / sum(
            next_counts
        )

    return probability


def reference_entropy(model: Callable[[str], float], grams: list[str]) -> float:
    return -sum(math.log2(model(gram)) for gram in grams) / len(grams)


def generate_cjk_text(seed, length: int) -> str:
    """Generate random text from 3,000 CJK characters, so nearly every n-gram is unique."""
    return "".join(
        map(chr, random.Random(seed).choices(range(0x4E00, 0x4E00 + 3_000), k=length))
    )


def test_cross_entropies_match_reference(spark):
    texts = [generate_text(n, 8) + ". Über 7 Brücken!" * (n == 0) for n in range(6)]
    train_df = create_documents_df(spark, [(0, text, "only") for text in texts]).select(
        "lang", "text"
    )
    test_texts = [generate_text("new", 5), "ÜBER... stor", "未知 x"]
    models = estimate_models(count_ngrams(train_df, 3), 3)
    actual = models.cross_entropies(
        create_documents_df(spark, enumerate(test_texts)).select("doc_id", "text")
    )
    model = build_reference_model(
        Counter(gram for text in texts for gram in char_ngrams(text, 3))
    )
    doc_grams = enumerate(char_ngrams(test_text, 3) for test_text in test_texts)
    assert_rows_equal(
        actual,
        [(n, len(grams), [reference_entropy(model, grams)]) for n, grams in doc_grams],
    )


def test_models_sharded_across_broadcasts_retain_all_ngrams(
    spark, tmp_path, monkeypatch
):
    texts = [
        (generate_text(n, 20, lang), lang) for lang in SYLLABLES for n in range(20)
    ]
    texts += [(generate_cjk_text(n % 25, 60), "wide") for n in range(30)]
    rows = [(n, *example) for n, example in enumerate(texts)] + [(0, *texts[0])]
    create_documents_df(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    fitted = []

    def fit_in_small_shards(docs):
        fitted.append(fit_language_identifier(docs, shard_entries=5_000))
        return fitted[0]

    monkeypatch.setattr(queries, "fit_language_identifier", fit_in_small_shards)
    actual = document_languages(spark, str(tmp_path))

    counts = defaultdict(Counter)
    for doc_id, text, lang in rows:
        counts[lang].update(
            char_ngrams(text, 4) if zlib.crc32(b"%d" % doc_id) % 4 != 2 else ()
        )
    models = {
        lang: build_reference_model(lang_counts) for lang, lang_counts in counts.items()
    }
    expected = []
    for doc_id, text, _ in rows:
        grams = char_ngrams(text, 4)
        expected.append(
            (doc_id, *min((reference_entropy(models[k], grams), k) for k in models))
        )
    assert_rows_equal(actual.select("doc_id", "cross_entropy", "lang_pred"), expected)

    known = {
        (lang, gram[start:])
        for lang in counts
        for gram in counts[lang]
        for start in range(4)
    }
    shard_sizes = [
        n for _, n in fitted[0].models.entries.groupBy("shard").count().collect()
    ]
    assert sum(shard_sizes) == len(known) + len(
        {(lang, gram[:-1]) for lang, gram in known}
    )
    assert len(shard_sizes) == 3 and max(shard_sizes) < 5_200


def test_identifies_known_languages_and_rejects_unknown(spark):
    rows = [
        (n, generate_text(n, 5 + n % 40, lang), lang)
        for lang in SYLLABLES
        for n in range(400)
    ]
    rows += [
        (0, None, "north"),
        (0, "123", "digits"),
        (None, generate_text(0, 30, "south"), None),
    ]
    identifier = fit_language_identifier(
        create_documents_df(spark, rows), false_rejection=0.05
    )

    known = [
        (f"{generate_text(-n, 30, lang)}.", lang)
        for lang in SYLLABLES
        for n in range(1, 41)
    ]
    edge_cases = {
        -1: None,
        -2: "",
        -3: "12 + 30 = 42 \N{COMBINING ACUTE ACCENT}",
        -4: "The quick brown fox jumps over the lazy dog",
        -5: "これは別の言語です",
        -6: generate_text(1, 2_000) + " " + generate_text(2, 700_000, "south"),
        None: generate_text(3, 20, "east"),
    }
    test_rows = [
        *((i, text, "wrong") for i, (text, _) in enumerate(known)),
        *edge_cases.items(),
    ]
    predicted = identifier.transform(
        create_documents_df(spark, [*test_rows, test_rows[0]])
    ).collect()
    by_id = {row.doc_id: row for row in predicted}
    assert len(predicted) == len(test_rows) + 1 and len(set(predicted)) == len(
        test_rows
    )
    assert [by_id[i].lang_pred for i in range(120)] == [lang for _, lang in known]
    assert min(by_id[i].score for i in range(120)) > 0.99
    assert sum(by_id[i].rejected for i in range(120)) <= 12
    assert {tuple(by_id[i])[1:] for i in (-1, -2, -3)} == {("und", 0.0, None, True)}
    assert all(by_id[i].rejected and by_id[i].lang_pred in SYLLABLES for i in (-4, -5))
    assert (by_id[-6].lang_pred, by_id[None].lang_pred) == ("south", "east")


def test_ties_are_broken_alphabetically(spark):
    docs = create_documents_df(spark, [(1, "same words", "b"), (2, "same words", "a")])
    prediction = collect_by_doc_id(fit_language_identifier(docs).transform(docs))[1]
    assert (prediction.lang_pred, prediction.score) == ("a", pytest.approx(0.5))


def test_empty_training_set(spark):
    empty_df = create_documents_df(spark, [])
    identifier = fit_language_identifier(empty_df)
    assert identifier.transform(empty_df).collect() == []
    assert (
        identifier.transform(create_documents_df(spark, [(1, "words")]))
        .first()
        .lang_pred
        == "und"
    )


def test_classifies_held_out_documents_without_label_leakage(
    spark, medium_dir, tmp_path
):
    labels = (
        load_arrow_table(medium_dir, "documents").to_pandas().set_index("doc_id").lang
    )
    held_out = [
        doc_id for doc_id in labels.index if zlib.crc32(str(doc_id).encode()) % 4 == 2
    ]
    masked_lang = F.when(F.col("doc_id").isin(held_out), "hidden").otherwise(
        F.col("lang")
    )
    docs = spark.read.parquet(f"{medium_dir}/documents.parquet").withColumn(
        "lang", masked_lang
    )
    docs.write.parquet(f"{tmp_path}/documents.parquet")

    actual = document_languages(spark, str(tmp_path)).toPandas().set_index("doc_id")
    assert sorted(actual.index[actual.held_out]) == held_out and len(actual) == len(
        labels
    )
    is_correct = actual.lang_pred[held_out] == labels[held_out]
    assert is_correct.mean() > 0.97 and actual.score.between(0, 1).all()
    assert actual.score[held_out].mean() == pytest.approx(is_correct.mean(), abs=0.04)
