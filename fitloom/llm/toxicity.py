"""Score toxicity with a recurrent network trained on a bounded sample of labelled texts."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fitloom.llm.chunks import iter_chunks
from fitloom.llm.corpus import doc_id, sanitize_utf8
from fitloom.llm.storage import scratch_tables
from fitloom.llm.toxicity_model import ToxicityModel, TrainingConfig, train_model
from fitloom.sources.small import BroadcastModel, create_local_df

_CHUNK_BYTES = 1 << 21


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_texts_per_class: int = 6_000,
    max_bytes_per_class: int = 12_000_000,
    training: TrainingConfig = TrainingConfig(),
) -> ToxicityModel:
    """Train a model on the documents whose ``doc_id`` has ``toxic`` set to 0 or 1 in ``labels``.

    Training uses a seeded sample of deduplicated, untruncated texts from each class, within both
    per-class limits. The class prior is computed over all distinct labelled texts. Null labels are
    ignored, and a text with conflicting labels is treated as toxic. If a class is missing, the
    model predicts the smoothed prior for every text that contains a word.
    """
    doc_labels_df = labels.groupBy(doc_id()).agg(
        F.max(F.col("toxic").cast("int") > 0).alias("toxic")
    )
    text_hash = F.xxhash64(F.lit(training.seed), sanitize_utf8()).alias("text_hash")
    sizes_df = docs.select(
        doc_id(), text_hash, F.octet_length(sanitize_utf8()).alias("bytes")
    )
    with scratch_tables(docs.sparkSession) as store:
        labelled_df = store(
            sizes_df.join(doc_labels_df.dropna(), "doc_id")
            .groupBy("text_hash", "bytes")
            .agg(F.max("toxic").cast("long").alias("toxic"))
        )
        class_counts = dict(labelled_df.groupBy("toxic").count().collect())
        sample = [
            (sampled_hash, label)
            for label in class_counts
            for sampled_hash in _sample_text_hashes(
                labelled_df.filter(F.col("toxic") == label),
                max_texts_per_class,
                max_bytes_per_class,
            )
        ]
    sample_df = create_local_df(docs.sparkSession, sample, "text_hash long, toxic long")
    examples = (
        docs.select(text_hash, sanitize_utf8())
        .join(F.broadcast(sample_df), "text_hash")
        .distinct()
    )
    examples = examples.toArrow().sort_by("text_hash")
    prior = (class_counts.get(1, 0) + 0.1) / (sum(class_counts.values()) + 1)
    texts = examples["text"].combine_chunks()
    targets = examples["toxic"].to_numpy()
    return train_model(texts, targets, prior, training)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each document's ``doc_id`` and ``score``, the probability that it is toxic.

    The model evaluates every window of the full text and uses no other features. Null texts and
    texts without a letter or digit score 0.
    """
    broadcast_model = BroadcastModel(docs.sparkSession, model)
    texts_df = docs.select(doc_id(), sanitize_utf8())
    return texts_df.mapInArrow(
        partial(_score_batches, broadcast_model), "doc_id long, score double"
    )


def _sample_text_hashes(
    texts_df: DataFrame, max_texts: int, byte_budget: int
) -> Iterator[int]:
    """Yield the lowest ``max_texts`` hashes, skipping texts that exceed the remaining budget."""
    for row in texts_df.orderBy("text_hash").take(max_texts):
        if row.bytes <= byte_budget:
            byte_budget -= row.bytes
            yield row.text_hash


def _score_batches(
    model: BroadcastModel, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches, size=_CHUNK_BYTES):
        scores = model.value.score(chunk["text"]).astype(np.float64)
        yield pa.record_batch({"doc_id": chunk["doc_id"], "score": scores})
