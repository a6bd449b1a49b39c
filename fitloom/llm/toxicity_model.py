"""The toxicity classifier: how texts become windows of word vectors, and how it is trained.

A word's vector joins an embedding of the word to the sum of the embeddings of its character
n-grams, so unseen forms of a known stem are recognised. Every word and n-gram is hashed to an
embedding, so there is no vocabulary to fall out of. A text is read in overlapping windows and
pooled in sections of bounded length. Its worst section decides, so length cannot hide abuse.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa

from fitloom.llm.chunks import (
    iter_chunks,
    lengths_to_offsets,
    is_run_start,
    offsets_to_row_indices,
    concat_ranges,
)
from fitloom.llm.hashing import span_hashes
from fitloom.llm.recurrent import ForwardPass, Weights, logit_gradients, section_logits
from fitloom.llm.words import TokenizedTexts, split_words

WINDOW, STRIDE, WINDOWS_PER_SECTION = 32, 24, 32

_GRAM = 4
_SHORTEST_PREFIX = 3
_LONGEST_PREFIX = 10
_READ_BATCH_SIZE = 256
_MEAN_DECAY = 0.9
_SQUARE_DECAY = 0.99
_EPSILON = 1e-5
# An embedding starts from its log odds if its likelihood-ratio statistic for the toxic class
# reaches this, which chance gives about one in 100,000.
_SIGNIFICANCE_THRESHOLD = 20.0


@dataclass(frozen=True)
class TrainingConfig:
    """Sizes of the network, and its schedule. A batch is half toxic and half harmless texts.

    Words and n-grams each have ``buckets`` embeddings. An epoch goes through every text, and
    through those of the smaller class again until the larger is done. There are ``epochs`` of
    them, or as many more as a small sample needs for ``min_steps`` batches.
    """

    buckets: int = 1 << 18
    embedding: int = 8
    units: int = 12
    epochs: int = 1
    min_steps: int = 240
    batch: int = 24
    learning_rate: float = 0.03
    embedding_rate: float = 0.1
    seed: int = 42


class Windows(NamedTuple):
    """Numbers of words by (step, window), -1 for padding, and how the windows are grouped."""

    words: np.ndarray
    section_starts: np.ndarray
    section_texts: np.ndarray

    @classmethod
    def over(
        cls, words: np.ndarray, starts: np.ndarray, stops: np.ndarray
    ) -> "Windows":
        """Windows that cover each text ``words[start:stop]``, in sections of even length."""
        lengths = stops - starts
        counts = np.where(
            lengths > 0, -(-np.maximum(lengths - WINDOW, 0) // STRIDE) + 1, 0
        )
        texts = offsets_to_row_indices(lengths_to_offsets(counts))
        nth = concat_ranges(0, counts)
        places = starts[texts] + nth * STRIDE + np.arange(WINDOW)[:, None]
        numbers = np.where(places < stops[texts], words.take(places, mode="clip"), -1)
        section = nth * -(-counts[texts] // WINDOWS_PER_SECTION) // counts[texts]
        section_starts = np.flatnonzero(is_run_start(section) | is_run_start(texts))
        return cls(numbers, section_starts, texts[section_starts])


class Inputs(NamedTuple):
    """The rows of the embedding table that each distinct word is the sum of."""

    rows: np.ndarray
    offsets: np.ndarray

    def take(self, words: np.ndarray) -> "Inputs":
        counts = self.offsets[words + 1] - self.offsets[words]
        return Inputs(
            self.rows[concat_ranges(self.offsets[words], counts)],
            lengths_to_offsets(counts),
        )

    def vectors(self, embeddings: np.ndarray) -> np.ndarray:
        """One row per word, and a last one of zeros for padding."""
        halves = self.halves(len(embeddings))
        n_rows = len(self.offsets)
        return _sum_by_group(halves, embeddings.take(self.rows, 0), 2 * n_rows).reshape(
            n_rows, -1
        )

    def halves(self, n_embeddings: int) -> np.ndarray:
        """Where each row is added: a word to the first half of its vector, n-grams to the other."""
        return 2 * offsets_to_row_indices(self.offsets) + (
            self.rows >= n_embeddings // 2
        )


@dataclass(frozen=True)
class ToxicityModel:
    """The first half of the ``embeddings`` is for words, and the second for character n-grams."""

    embeddings: np.ndarray
    weights: Weights

    def score(self, texts: pa.Array) -> np.ndarray:
        """The probability that each text is toxic; 0 for one without a word."""
        words = split_words(texts)
        numbers, inputs = build_word_inputs(words, len(self.embeddings) // 2)
        windows = Windows.over(numbers, words.offsets[:-1], words.offsets[1:])
        vectors = inputs.vectors(self.embeddings)
        logits = np.full(len(texts), -np.inf)
        if len(numbers):
            starts = range(0, windows.words.shape[1], _READ_BATCH_SIZE)
            parts = (
                windows.words[:, start : start + _READ_BATCH_SIZE] for start in starts
            )
            sums = [
                ForwardPass(self.weights, vectors.take(part, 0), part >= 0).sums
                for part in parts
            ]
            sums = np.add.reduceat(np.concatenate(sums), windows.section_starts)
            np.maximum.at(
                logits, windows.section_texts, section_logits(self.weights, sums)
            )
        return _sigmoid(logits)

    def gradients(
        self, inputs: Inputs, windows: Windows, labels: np.ndarray
    ) -> tuple[float, list[np.ndarray]]:
        """The mean log loss of some texts, and its gradients for ``inputs.rows`` and weights."""
        vectors = inputs.vectors(self.embeddings)
        reading = ForwardPass(self.weights, vectors[windows.words], windows.words >= 0)
        sums = np.add.reduceat(reading.sums, windows.section_starts)
        logits = section_logits(self.weights, sums)
        worst = np.lexsort([-logits, windows.section_texts])[
            is_run_start(windows.section_texts)
        ]
        loss = np.mean(np.logaddexp(0, logits[worst]) - labels * logits[worst])

        d_logits = np.zeros_like(logits)
        d_logits[worst] = (_sigmoid(logits[worst]) - labels) / len(labels)
        d_last, d_sums = logit_gradients(self.weights, sums, d_logits)
        sizes = np.diff(windows.section_starts, append=len(reading.sums))
        d_first, d_read = reading.backward(np.repeat(d_sums, sizes, axis=0))
        places = windows.words.ravel() % len(vectors)
        d_vectors = _sum_by_group(places, d_read.reshape(len(places), -1), len(vectors))
        d_rows = d_vectors.reshape(2 * len(vectors), -1)[
            inputs.halves(len(self.embeddings))
        ]
        return loss, [d_rows, *d_first, *d_last]


def train_model(
    texts: pa.Array, labels: np.ndarray, prior: float, plan: TrainingConfig
) -> ToxicityModel:
    """Train on balanced batches, then move the intercept to the ``prior`` share."""
    random = np.random.default_rng(plan.seed)
    numbers, offsets, inputs, holders = _encode(texts, labels, plan.buckets)
    embeddings = 0.01 * random.standard_normal(
        (2 * plan.buckets, plan.embedding), np.float32
    )
    embeddings += (
        np.repeat([0.25, 0.08], plan.buckets) * _significant_log_odds(holders)
    )[:, None]
    model = ToxicityModel(
        embeddings, Weights.initial(2 * plan.embedding, plan.units, random)
    )

    classes = [
        np.flatnonzero((labels == label) & (np.diff(offsets) > 0)) for label in (0, 1)
    ]
    batches = list(generate_balanced_batches(classes, plan, random))
    optimisers = [_Adam(values) for values in model.weights]
    for step, batch in enumerate(batches):
        lengths = np.diff(offsets)[batch]
        used, words = np.unique(
            numbers[concat_ranges(offsets[batch], lengths)], return_inverse=True
        )
        windows = Windows.over(
            words, lengths_to_offsets(lengths)[:-1], lengths_to_offsets(lengths)[1:]
        )
        own = inputs.take(used)
        _, (d_rows, *d_weights) = model.gradients(own, windows, labels[batch])
        # The rates fall to 0 over the second half.
        pace = min(1, 2 * (1 - step / len(batches)))
        for optimiser, gradient in zip(optimisers, d_weights):
            optimiser.step(gradient, pace * plan.learning_rate)
        # Adam would give rare words full steps, by which they learn single texts by heart.
        cells = np.add.outer(
            own.rows * plan.embedding, np.arange(plan.embedding)
        ).ravel()
        np.subtract.at(
            embeddings.ravel(), cells, pace * plan.embedding_rate * d_rows.ravel()
        )
    model.weights.intercept[:] += np.log(prior / (1 - prior))
    return model


def generate_balanced_batches(
    classes: list[np.ndarray], plan: TrainingConfig, random: np.random.Generator
) -> Iterator[np.ndarray]:
    """The texts of each batch of each epoch; none if a class is empty."""
    if not all(map(len, classes)):
        return
    half = plan.batch // 2
    steps = -(-max(map(len, classes)) // half)
    for _ in range(max(plan.epochs, -(-plan.min_steps // steps))):
        yield from np.hstack(
            [np.resize(random.permutation(own), (steps, half)) for own in classes]
        )


def build_word_inputs(words: TokenizedTexts, buckets: int) -> tuple[np.ndarray, Inputs]:
    """The number of each word among the distinct ones, and the inputs of those.

    A word's inputs are itself, its beginnings, and its n-grams with the gap after it.
    """
    numbers, distinct = pd.factorize(words.hashes)
    examples = np.flatnonzero(is_run_start(np.maximum.accumulate(numbers)))
    starts = words.starts[examples]
    lengths = (words.stops - words.starts)[examples]
    n_prefixes = (np.minimum(lengths, _LONGEST_PREFIX) + 1 - _SHORTEST_PREFIX).clip(
        min=0
    )
    n_grams = (lengths + 2 - _GRAM).clip(min=0)
    gram_starts = concat_ranges(starts, n_grams)
    prefix_stops = concat_ranges(starts + _SHORTEST_PREFIX, n_prefixes)
    prefixes = span_hashes(words.codes, np.repeat(starts, n_prefixes), prefix_stops)
    grams = span_hashes(words.codes, gram_starts, gram_starts + _GRAM)

    offsets = lengths_to_offsets(1 + n_prefixes + n_grams)
    rows = np.empty(offsets[-1], np.int32)
    rows[offsets[:-1]] = distinct % buckets
    rows[concat_ranges(offsets[:-1] + 1, n_prefixes)] = buckets + ~prefixes % buckets
    rows[concat_ranges(offsets[1:] - n_grams, n_grams)] = buckets + grams % buckets
    return numbers, Inputs(rows, offsets)


class _Adam:
    """Moves one array of parameters, in place (Kingma and Ba, 2015)."""

    def __init__(self, values: np.ndarray):
        self._values, self._steps = values, 0
        self._mean = np.zeros_like(values)
        self._square = np.zeros_like(values)

    def step(self, gradient: np.ndarray, rate: float) -> None:
        self._steps += 1
        self._mean += (1 - _MEAN_DECAY) * (gradient - self._mean)
        self._square += (1 - _SQUARE_DECAY) * (gradient**2 - self._square)
        rate *= np.sqrt(1 - _SQUARE_DECAY**self._steps) / (1 - _MEAN_DECAY**self._steps)
        self._values -= rate * self._mean / (np.sqrt(self._square) + _EPSILON)


def _encode(texts: pa.Array, labels: np.ndarray, buckets: int) -> tuple:
    """All texts as numbers of words with offsets, the inputs of those words, and for each
    embedding how many harmless and how many toxic texts have it."""
    numbers, lengths, rows, counts = ([np.empty(0, np.int32)] for _ in range(4))
    holders = np.zeros((2 * buckets, 2))
    for chunk in iter_chunks([pa.record_batch({"text": texts, "label": labels})]):
        words = split_words(chunk["text"])
        own, inputs = build_word_inputs(words, buckets)
        numbers.append((own + sum(map(len, counts))).astype(np.int32))
        lengths.append(np.diff(words.offsets))
        rows.append(inputs.rows)
        counts.append(np.diff(inputs.offsets))
        distinct_words, owners = _distinct_pairs(
            own, offsets_to_row_indices(words.offsets)
        )
        used = inputs.take(distinct_words)
        held, owners = _distinct_pairs(
            used.rows, np.repeat(owners, np.diff(used.offsets))
        )
        np.add.at(holders.ravel(), 2 * held + chunk["label"].to_numpy()[owners], 1.0)
    numbers, lengths, rows, counts = map(
        np.concatenate, (numbers, lengths, rows, counts)
    )
    return (
        numbers,
        lengths_to_offsets(lengths),
        Inputs(rows, lengths_to_offsets(counts)),
        holders,
    )


def _significant_log_odds(holders: np.ndarray) -> np.ndarray:
    """The log odds of the embeddings that clearly lean toxic, and 0 for all others."""
    harmless, toxic = holders.T
    share = (toxic.sum() + 1) / (holders.sum() + 2)
    expected = np.outer(np.maximum(harmless + toxic, 1), [1 - share, share])
    statistic = 2 * (holders * np.log(np.maximum(holders, 1) / expected)).sum(axis=1)
    log_odds = np.log((toxic / share + 1) / (harmless / (1 - share) + 1))
    return log_odds * ((statistic >= _SIGNIFICANCE_THRESHOLD) & (log_odds > 1))


def _distinct_pairs(
    first: np.ndarray, second: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    pairs = np.sort(first.astype(np.int64) << 32 | second)
    pairs = pairs[is_run_start(pairs)]
    return pairs >> 32, pairs & 0xFFFFFFFF


def _sum_by_group(groups: np.ndarray, rows: np.ndarray, n_groups: int) -> np.ndarray:
    sums = [np.bincount(groups, values, n_groups) for values in rows.T]
    return np.column_stack(sums).astype(rows.dtype)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)
