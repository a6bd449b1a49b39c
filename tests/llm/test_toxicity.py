"""Tests for the recurrent toxicity classifier. Made-up words stand in for real insults."""

import random
import re
import zlib

import numpy as np
import pytest

from fitloom.llm import toxicity
from fitloom.llm.hashing import span_hashes
from fitloom.llm.queries import toxicity_scores
from fitloom.llm.recurrent import ForwardPass, Weights
from fitloom.llm.toxicity import fit_toxicity_model, score_toxicity
from fitloom.llm.toxicity_model import (
    Inputs,
    ToxicityModel,
    TrainingConfig,
    Windows,
    generate_balanced_batches,
    train_model,
    build_word_inputs,
)
from fitloom.llm.words import split_words
from tests.llm.support import (
    collect_by_doc_id,
    create_documents_df,
    generate_text,
    to_string_array,
    table,
)
from tests.support import load_arrow_table

LABELS_SCHEMA = "doc_id long, toxic int"
FAST_TRAINING = TrainingConfig(min_steps=100, batch=16)


def generate_text_with_words(seed, *extra_words: str, n_words: int = 40) -> str:
    words = generate_text(seed, n_words).split()
    rng = random.Random(seed)
    for word in extra_words:
        words.insert(rng.randrange(len(words) + 1), word)
    return " ".join(words)


def random_weights(n_inputs: int, n_units: int) -> Weights:
    rng = np.random.default_rng(0)
    return Weights(
        *(rng.normal(0, 0.4, w.shape) for w in Weights.initial(n_inputs, n_units, rng))
    )


def reference_attention_sums(
    weights: Weights, vectors: np.ndarray, n_words: int
) -> np.ndarray:
    """Return the attention-weighted sum of a window's hidden states, then the total weight."""

    def gru_states(direction: int, inputs: np.ndarray):
        state = np.zeros(2)
        for x in inputs:
            input_proj = weights.inputs[direction] @ x + weights.biases[direction, :, 0]
            hidden_proj = weights.states[direction] @ state
            reset, update = np.split(
                1 / (1 + np.exp(-input_proj[:4] - hidden_proj[:4])), 2
            )
            state = update * state + (1 - update) * np.tanh(
                input_proj[4:] + reset * hidden_proj[4:]
            )
            yield state

    states = np.hstack(
        [list(gru_states(0, vectors)), list(gru_states(1, vectors[::-1]))[::-1]]
    )[:n_words]
    attention_weights = np.exp(6 * np.tanh(states @ weights.attention))
    return np.append(attention_weights @ states, attention_weights.sum())


def reference_score(model: ToxicityModel, text: str) -> float:
    word_embeddings, ngram_embeddings = np.split(model.embeddings, 2)

    def hash_token(token: str) -> np.uint64:
        code_points = np.array(list(map(ord, token)), np.uint32)
        return span_hashes(code_points, np.array([0]), np.array([len(token)]))[0]

    def embed_word(word: str) -> np.ndarray:
        ngram_hashes = [
            ~hash_token(word[:stop]) for stop in range(3, min(len(word), 10) + 1)
        ]
        ngram_hashes += [
            hash_token(f"{word} "[start : start + 4]) for start in range(len(word) - 2)
        ]
        subword_vector = sum(
            (ngram_embeddings[h % len(ngram_embeddings)] for h in ngram_hashes),
            np.zeros(2),
        )
        return np.append(
            word_embeddings[hash_token(word) % len(word_embeddings)], subword_vector
        )

    if not (
        vectors := [embed_word(word) for word in re.findall(r"[^\W_]+", text.lower())]
    ):
        return 0.0
    windows = [
        vectors[start : start + 32] for start in range(0, max(len(vectors) - 8, 1), 24)
    ]
    section_sums = np.zeros((-(-len(windows) // 32), 5))
    for i, window in enumerate(windows):
        padded = np.pad(window, ((0, 32 - len(window)), (0, 0)))
        section = i * len(section_sums) // len(windows)
        section_sums[section] += reference_attention_sums(
            model.weights, padded, len(window)
        )
    max_logit = max(
        sums[:-1] @ model.weights.output / sums[-1] for sums in section_sums
    )
    return 1 / (1 + np.exp(-max_logit - model.weights.intercept[0]))


def test_forward_pass_matches_reference_bidirectional_gru():
    weights = random_weights(3, 2)
    vectors = np.random.default_rng(1).normal(size=(5, 1, 3))
    (sums,) = ForwardPass(weights, vectors, np.ones((5, 1))).sums
    assert sums == pytest.approx(reference_attention_sums(weights, vectors[:, 0], 5))


def test_scores_match_reference_implementation():
    model = ToxicityModel(
        np.random.default_rng(3).normal(size=(200, 2)), random_weights(4, 2)
    )
    texts = [
        "",
        "?",
        "A",
        "Übel, übel: 42x!",
        *(generate_text(n, n) for n in (32, 33, 57, 777, 2_000)),
    ]
    assert model.score(to_string_array(texts)) == pytest.approx(
        [reference_score(model, t) for t in texts]
    )


def test_unseen_words_get_distinct_nonzero_embeddings():
    model = train_model(
        to_string_array(["good", "bad"]),
        np.array([0, 1]),
        0.5,
        TrainingConfig(min_steps=1),
    )
    _, inputs = build_word_inputs(
        split_words(to_string_array([f"x 7 {generate_text(0, 3_000, 'east')}"])),
        1 << 18,
    )
    vectors = inputs.vectors(model.embeddings)[:-1]
    assert vectors.any(axis=1).all() and len(np.unique(vectors, axis=0)) == len(vectors)


@pytest.mark.parametrize(
    "sizes, epochs, steps", [((6_000, 5_000), 2, 1_000), ((7, 30), 1, 240)]
)
def test_balanced_batches_cover_every_text_each_epoch(sizes, epochs, steps):
    class_indices = np.split(np.arange(sum(sizes)), sizes[:1])
    batches = list(
        generate_balanced_batches(
            class_indices, TrainingConfig(epochs=epochs), np.random.default_rng(0)
        )
    )
    assert len(batches) == steps and all(
        (batch < sizes[0]).sum() == 12 for batch in batches
    )
    assert np.bincount(np.ravel(batches), minlength=sum(sizes)).min() >= epochs


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(2)
    model = ToxicityModel(rng.normal(size=(4, 2)), random_weights(4, 2))
    inputs = Inputs(np.array([0, 1, 1, 2, 3]), np.array([0, 2, 2, 5]))
    offsets = np.array([0, 7, 60, 1_000])
    windows = Windows.over(rng.integers(0, 3, 1_000), offsets[:-1], offsets[1:])
    batch = inputs, windows, np.array([1, 0, 1])
    assert windows.section_texts.tolist() == [0, 1, 2, 2]

    d_rows, *d_weights = model.gradients(*batch)[1]
    d_embeddings = np.array(
        [d_rows[inputs.rows == row].sum(axis=0) for row in range(4)]
    )
    for param, gradient in zip(
        [model.embeddings, *model.weights], [d_embeddings, *d_weights]
    ):
        for index in np.ndindex(param.shape):
            losses = []
            for delta in (1e-6, -2e-6, 1e-6):
                param[index] += delta
                losses.append(model.gradients(*batch)[0])
            assert gradient[index] == pytest.approx(
                (losses[0] - losses[1]) / 2e-6, abs=1e-7
            )


@pytest.mark.parametrize("length", [1, 31, 32, 33, 56, 57, 5_000])
def test_windows_overlap_and_cover_every_word(length):
    words = Windows.over(np.arange(length), np.array([0]), np.array([length])).words
    assert set(words.ravel()) - {-1} == set(range(length))
    assert (words[-8:, :-1] == words[:8, 1:]).all()


def test_model_learns_word_order():
    texts = [
        generate_text_with_words(n, ("grulk you", "you grulk")[n % 2], n_words=6)
        for n in range(700)
    ]
    labels = np.arange(700) % 2
    model = train_model(
        to_string_array(texts[:600]), labels[:600], 0.5, TrainingConfig(min_steps=400)
    )
    assert (
        (model.score(to_string_array(texts[600:])) >= 0.5) == labels[600:]
    ).mean() > 0.95


@pytest.fixture(scope="module")
def labelled(spark):
    insults = ["grulk", "fwomp", "zighead", "zigface", "zigwit"]
    rows = [
        (
            n,
            generate_text_with_words(
                n, *random.Random(n).sample(insults, 2 * (n < 80))
            ),
        )
        for n in range(300)
    ]
    label_rows = [(n, int(n < 80)) for n in range(303)] + [
        (0, 0),
        (90, None),
        (None, 1),
        (999, 1),
    ]
    rows += [(300, None), (301, ""), (302, "?!"), rows[0], (None, "no id")]
    return create_documents_df(spark, rows), table(spark, label_rows, LABELS_SCHEMA)


def test_scores_unseen_word_forms_long_texts_and_edge_case_rows(spark, labelled):
    model = fit_toxicity_model(*labelled, training=FAST_TRAINING)
    long_text = generate_text("long", 120_000)
    toxic_text = generate_text_with_words("a", *["grulk", "fwomp"] * 15, n_words=100)
    toxic = {
        1: generate_text_with_words("b", "GRULK!", "Fwomp"),
        2: generate_text_with_words("c", "grulkish", "zigheaded"),
    }
    toxic |= {3: f"{long_text} {toxic_text}", None: toxic_text}
    non_toxic = {
        4: generate_text_with_words("d"),
        5: long_text,
        6: None,
        7: "",
        8: "... !",
    }
    rows = [*toxic.items(), *non_toxic.items(), (1, toxic[1])]
    scored_rows = score_toxicity(create_documents_df(spark, rows), model).collect()
    scores = dict(scored_rows)
    assert len(scored_rows) == len(rows)
    assert (
        min(scores[doc_id] for doc_id in toxic)
        > 0.5
        > max(scores[doc_id] for doc_id in non_toxic)
    )
    assert scores[6] == scores[7] == scores[8] == 0
    assert scores[1] == pytest.approx(
        model.score(to_string_array([toxic[1]]))[0], abs=1e-6
    )


def test_training_sample_respects_count_and_byte_limits(labelled, monkeypatch):
    monkeypatch.setattr(toxicity, "train_model", lambda *args: args)
    texts, labels, prior, _ = fit_toxicity_model(*labelled, max_texts_per_class=50)
    assert (
        np.bincount(labels).tolist() == [50, 50] and len(set(texts.to_pylist())) == 100
    )
    assert prior == pytest.approx(80 / 302, abs=0.002)
    texts, *_ = fit_toxicity_model(*labelled, max_bytes_per_class=3_000)
    assert 5_000 < sum(len(text.encode()) for text in texts.to_pylist()) <= 6_000


def test_scores_are_low_without_toxic_training_examples(spark, labelled):
    docs_df, labels_df = labelled
    empty_df = create_documents_df(spark, [])
    non_toxic_df = labels_df.filter("toxic = 0")
    for model in (
        fit_toxicity_model(empty_df, labels_df),
        fit_toxicity_model(docs_df, non_toxic_df),
    ):
        assert max(row.score for row in score_toxicity(docs_df, model).collect()) < 0.2
    assert score_toxicity(empty_df, model).collect() == []


def test_held_out_accuracy_on_full_corpus(spark, medium_dir):
    results = collect_by_doc_id(toxicity_scores(spark, medium_dir))
    assert len(results) == len(load_arrow_table(medium_dir, "documents"))
    assert all(
        row.held_out == (zlib.crc32(b"%d" % doc_id) % 5 == 0)
        for doc_id, row in results.items()
    )
    held_out_labels = [
        row
        for row in load_arrow_table(medium_dir, "labels").to_pylist()
        if results[row["doc_id"]].held_out
    ]
    false_positive_rate, true_positive_rate = (
        np.mean(
            [
                results[row["doc_id"]].predicted
                for row in held_out_labels
                if row["toxic"] == label
            ]
        )
        for label in (0, 1)
    )
    assert false_positive_rate < 0.05 and true_positive_rate >= 0.5
