"""Character n-gram models with interpolated Kneser-Ney smoothing (Chen and Goodman, 1998).

    P(c | context) = share(context + c) + backoff(context) * P(c | context[1:])

Counting and discounting run on Spark, without pruning any n-grams. In log space the recursion is a
sum of a cost for each known context and a saving for each known n-gram. A model is therefore a
sorted array of hashes with a value in bits for each, and totals do not depend on how it is sharded.
Texts are lowercased, and each run of non-letter characters is collapsed to a single space.
"""

import math
import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructType

from fitloom.llm.chunks import iter_chunks, code_points, lengths_to_offsets, iter_runs
from fitloom.llm.hashing import look_up, rolling_hashes, span_hashes
from fitloom.llm.storage import Store, join_summary, scratch_tables, materialize
from fitloom.llm.words import SEPARATOR, normalize_texts, is_alphabetic
from fitloom.sources.small import BroadcastModel, collect_at_most, create_local_df

# Approximate number of entries per shard. Shards are broadcast and take 16 bytes per entry.
SHARD_ENTRIES = 1 << 21

_CHUNK_BYTES = 1 << 21
_ALPHABET = sys.maxunicode + 1
_MAX_LANGUAGES = 10_000


class HashLookupTable(NamedTuple):
    """Sorted hashes and their corresponding values."""

    hashes: np.ndarray
    values: np.ndarray


class _NGrams(NamedTuple):
    """Distinct n-grams as rows of code points, plus the row and text index of each occurrence."""

    distinct: np.ndarray
    rows: np.ndarray
    texts: np.ndarray


@dataclass(frozen=True)
class ModelShard:
    """A subset of the model entries, as lookup tables keyed by language index."""

    order: int
    n_languages: int
    tables: dict[int, HashLookupTable]

    def bits(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return this shard's total bits per text and language, and the length of each text."""
        bits = np.zeros((len(texts), self.n_languages))
        lengths = np.zeros(len(texts), np.int64)
        for ngrams in _iter_ngrams(texts, self.order):
            lengths += np.bincount(ngrams.texts, minlength=len(texts))
            codes, ends = (
                ngrams.distinct.ravel(),
                np.arange(1, len(ngrams.distinct) + 1) * self.order,
            )
            starts = [ends - n for n in range(1, self.order + 1)]
            keys = [span_hashes(codes, start, ends) for start in starts]
            keys += [~span_hashes(codes, start, ends - 1) for start in starts]
            unique_keys, inverse = np.unique(keys, return_inverse=True)
            for language, table in self.tables.items():
                costs = (
                    look_up(*table, unique_keys, 0)[inverse]
                    .reshape(len(keys), -1)
                    .sum(axis=0)
                )
                bits[:, language] += np.bincount(
                    ngrams.texts, costs[ngrams.rows], len(texts)
                )
        return bits, lengths


@dataclass(frozen=True)
class CharacterModels:
    """One model per language, backed by a stored ``entries`` table. ``languages`` is sorted."""

    order: int
    languages: list[str]
    entries: DataFrame
    n_shards: int

    def cross_entropies(self, df: DataFrame) -> DataFrame:
        """Replace ``text`` with ``length`` and per-language ``entropies`` in bits per character.

        The texts are scanned once per shard and are never shuffled.
        """
        df = df.withColumn("text_hash", F.xxhash64("text"))
        if self.n_shards == 1:
            total = _with_bits(df, BroadcastModel(df.sparkSession, self.shard(0)))
        else:
            with scratch_tables(df.sparkSession) as store:
                shard_scores = (
                    self._stored_bits(df, shard_id, store)
                    for shard_id in range(self.n_shards)
                )
                total = materialize(reduce(partial(_add_bits, store), shard_scores))
        length = F.greatest("length", F.lit(1))
        entropies = F.transform(
            "bits", lambda bits: bits / length + math.log2(_ALPHABET)
        )
        return total.withColumn("entropies", entropies).drop("text_hash", "bits")

    def shard(self, shard_id: int) -> ModelShard:
        entries = self.entries.where(F.col("shard") == shard_id).drop("shard").toArrow()
        codes, offsets = code_points(entries["gram"].combine_chunks())
        hashes = span_hashes(codes, offsets[:-1], offsets[1:])
        hashes = np.where(entries["is_context"].to_numpy(), ~hashes, hashes)
        languages = entries["language"].to_numpy()
        bits = entries["bits"].to_numpy()
        sort_order = np.lexsort([hashes, languages])
        lang_groups = (
            sort_order[start:stop] for start, stop in iter_runs(languages[sort_order])
        )
        tables = {
            int(languages[idx[0]]): HashLookupTable(hashes[idx], bits[idx])
            for idx in lang_groups
        }
        return ModelShard(self.order, len(self.languages), tables)

    def _stored_bits(self, df: DataFrame, shard_id: int, store: Store) -> DataFrame:
        shard = BroadcastModel(df.sparkSession, self.shard(shard_id))
        scores = store(_with_bits(df, shard))
        shard.destroy()
        return scores


def count_ngrams(examples: DataFrame, order: int) -> DataFrame:
    """Return the ``count`` of each ``gram`` in ``text``, grouped by all other columns."""
    group_cols = [name for name in examples.columns if name != "text"]
    schema = StructType([examples.schema[name] for name in group_cols])
    partial_counts = examples.mapInArrow(
        partial(_count_ngram_batches, group_cols, order),
        schema.add("gram", "string").add("count", "long"),
    )
    return partial_counts.groupBy(*group_cols, "gram").agg(
        F.sum("count").alias("count")
    )


def estimate_models(
    counts: DataFrame, order: int, shard_entries: int = SHARD_ENTRIES
) -> CharacterModels:
    """Estimate one model per ``lang`` from the ``count`` of each ``gram``.

    The models are concatenated and then split into shards, so each shard covers few languages.
    """
    with scratch_tables(counts.sparkSession) as store:
        entries = materialize(
            _build_model_entries(store(_discount_counts(counts, order)), order)
        )
    sizes = sorted(
        collect_at_most(entries.groupBy("lang").count(), _MAX_LANGUAGES, "languages")
    )
    starts = list(accumulate((size for _, size in sizes), initial=0))
    layout = create_local_df(
        counts.sparkSession,
        [
            (lang, index, starts[index], size)
            for index, (lang, size) in enumerate(sizes)
        ],
        "lang string, language int, start long, size long",
    )
    position = F.col("start") + F.pmod(F.xxhash64("gram", "is_context"), F.col("size"))
    sharded_entries = entries.join(F.broadcast(layout), "lang").select(
        F.floor(position / shard_entries).alias("shard"),
        "language",
        "gram",
        "is_context",
        "bits",
    )
    n_shards = max(1, -(-starts[-1] // shard_entries))
    return CharacterModels(
        order, [lang for lang, _ in sizes], sharded_entries, n_shards
    )


def _discount_counts(counts: DataFrame, order: int) -> DataFrame:
    """Compute each n-gram's discounted probability (``share``) and its context's ``backoff``."""
    levels = [counts.groupBy("lang", "gram").agg(F.sum("count").alias("count"))]
    while len(levels) < order:
        # Lower orders use continuation counts: the number of distinct preceding characters.
        levels.append(
            levels[-1].groupBy("lang", F.substr("gram", F.lit(2)).alias("gram")).count()
        )
    ngrams = reduce(DataFrame.unionByName, levels).withColumn("n", F.length("gram"))
    n1, n2 = (F.count_if(F.col("count") == frequency) for frequency in (1, 2))
    raw_discount = n1 / F.greatest(n1 + 2 * n2, F.lit(1))
    discount = F.least(F.greatest(raw_discount, F.lit(0.1)), F.lit(0.9)).alias(
        "discount"
    )
    # Each window partition has at most one row per character of the alphabet.
    context_window = Window.partitionBy("lang", "context")
    total = F.sum("count").over(context_window)
    return (
        ngrams.join(ngrams.groupBy("lang", "n").agg(discount), ["lang", "n"])
        .withColumn("context", F.left("gram", F.col("n") - 1))
        .withColumn("share", (F.col("count") - F.col("discount")) / total)
        .withColumn(
            "backoff", F.col("discount") * F.count("*").over(context_window) / total
        )
        .drop("count", "discount")
    )


def _build_model_entries(ngrams: DataFrame, order: int) -> DataFrame:
    """Compute each context's backoff cost and each n-gram's saving over backoff, in ``bits``."""
    levels = [ngrams.where("n = 1").withColumn("lower", F.lit(1 / _ALPHABET))]
    probability = F.col("share") + F.col("backoff") * F.col("lower")
    for n in range(2, order + 1):
        lower_order = levels[-1].select(
            "lang", F.col("gram").alias("suffix"), probability.alias("lower")
        )
        current_order = ngrams.where(F.col("n") == n).withColumn(
            "suffix", F.substr("gram", F.lit(2))
        )
        levels.append(
            current_order.join(lower_order, ["lang", "suffix"]).drop("suffix")
        )
    saving = F.log2(F.col("backoff") * F.col("lower") / probability)
    savings = reduce(DataFrame.unionByName, levels).select(
        "lang", "gram", F.lit(False), saving
    )
    costs = ngrams.select("lang", "context", F.lit(True), -F.log2("backoff")).distinct()
    return savings.union(costs).toDF("lang", "gram", "is_context", "bits")


def _with_bits(df: DataFrame, shard: BroadcastModel) -> DataFrame:
    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, size=_CHUNK_BYTES):
            bits, lengths = shard.value.bits(chunk["text"])
            bits = pa.ListArray.from_arrays(
                np.arange(len(bits) + 1) * bits.shape[1], bits.ravel()
            )
            passthrough = chunk.drop_columns("text")
            yield passthrough.append_column("length", pa.array(lengths)).append_column(
                "bits", bits
            )

    schema = StructType(list(df.drop("text").schema)).add("length", "long")
    return df.mapInArrow(score_batches, schema.add("bits", ArrayType(DoubleType())))


def _add_bits(store: Store, total: DataFrame, part: DataFrame) -> DataFrame:
    join_keys = ["text_hash", "length"]
    shard_bits = part.groupBy(*join_keys).agg(F.first("bits").alias("more"))
    bits = F.zip_with("bits", "more", lambda acc, x: acc + x)
    return store(
        join_summary(total, shard_bits, join_keys, store)
        .withColumn("bits", bits)
        .drop("more")
    )


def _iter_ngrams(texts: pa.Array, order: int) -> Iterator[_NGrams]:
    """Yield the n-gram ending at each character in bounded batches, left-padding with spaces."""
    codes, offsets = normalize_texts(texts, is_alphabetic)
    keep_mask = codes != SEPARATOR
    keep_mask[1:] |= codes[:-1] != SEPARATOR
    offsets = lengths_to_offsets(
        np.add.reduceat(keep_mask, offsets[:-1], dtype=np.int32)
    )
    symbols = np.insert(codes[keep_mask], np.repeat(offsets[:-1], order - 1), SEPARATOR)
    # N-grams that cross a text boundary get index -1 and are skipped.
    text_indices = np.repeat(np.arange(len(texts), dtype=np.int32), np.diff(offsets))
    text_indices = np.insert(text_indices, np.repeat(offsets[1:-1], order - 1), -1)
    for block_start in range(0, len(text_indices), 2 * _CHUNK_BYTES):
        block = symbols[block_start : block_start + 2 * _CHUNK_BYTES + order - 1]
        starts = np.flatnonzero(
            text_indices[block_start : block_start + 2 * _CHUNK_BYTES] >= 0
        )
        rows, hashes = pd.factorize(
            rolling_hashes(block, order)[starts], size_hint=1 << 15
        )
        distinct_starts = np.empty(len(hashes), np.int64)
        distinct_starts[rows] = starts
        yield _NGrams(
            sliding_window_view(block, order)[distinct_starts],
            rows,
            text_indices[block_start:][starts],
        )


def _count_ngram_batches(
    groups: list[str], order: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_indices in (
            batch.select(groups).to_pandas().groupby(groups).indices.values()
        ):
            for chunk in iter_chunks([batch.take(row_indices)], size=_CHUNK_BYTES):
                for ngrams in _iter_ngrams(chunk["text"], order):
                    group = chunk.select(groups).take(
                        np.zeros(len(ngrams.distinct), np.int64)
                    )
                    ngram_strings = pa.array(
                        ngrams.distinct.view(f"<U{order}").ravel(), pa.string()
                    )
                    counts = pa.array(np.bincount(ngrams.rows))
                    yield group.append_column("gram", ngram_strings).append_column(
                        "count", counts
                    )
