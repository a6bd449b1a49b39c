"""Helpers for building small test corpora. All text is synthetic."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.llm import latent
from fitloom.sources.small import create_local_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string"

SYLLABLES = {
    "north": "sk ra vik hol dr en stor ul ny bj".split(),
    "south": "la mi to ce qua ri zzo ne pa è".split(),
    "east": "жи ко ва ль сто ны щу бре ду мя".split(),
}

# Intermediate and output column names used by the operators.
CONFLICTING_COLUMN_NAMES = (
    "key row start size anchor piece digest node tile words lines score spans kept serial cell "
    "part rank level stratum toxic quality count whole spare gram text_hash entries segment a.b "
    "term crowd number block vector label documents"
).split()


def generate_text(seed, n_words: int, lang: str = "north") -> str:
    """Generate words of two to four syllables. Texts from different seeds rarely share a phrase."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 4)))
        for _ in range(n_words)
    )


def generate_small_vocab_text(seed, n_words: int) -> str:
    """Generate text with a vocabulary small enough for a lossless latent space projection."""
    return " ".join(random.Random(seed).choices("abcdefghijklmnop", k=n_words))


def replace_random_words(text: str, n_edits: int, seed) -> str:
    """Replace ``n_edits`` randomly chosen words with generated ones."""
    words = text.split(" ")
    for position in random.Random(seed).sample(range(len(words)), n_edits):
        words[position] = generate_text(f"{seed}/{position}", 1)
    return " ".join(words)


def table(spark: SparkSession, rows, schema: str) -> DataFrame:
    """Create a DataFrame of up to three partitions, with extra columns to expose name collisions."""
    df = create_local_df(spark, rows, schema)
    extra_columns = {
        name: F.lit("other")
        for name in CONFLICTING_COLUMN_NAMES
        if name not in df.columns
    }
    return df.withColumns(extra_columns).coalesce(3)


def create_documents_df(spark: SparkSession, rows) -> DataFrame:
    """Create a documents DataFrame from (doc_id, text) or (doc_id, text, lang) tuples."""
    return table(spark, [(*row, None)[:3] for row in rows], DOCUMENTS_SCHEMA)


def to_string_array(texts) -> pa.Array:
    return pa.array(texts, pa.string())


def collect_by_doc_id(df: DataFrame) -> dict:
    return {row.doc_id: row for row in df.collect()}


def capture_svd_weights(monkeypatch) -> list[float]:
    """Record each SVD's sum of squared singular values (the total passage weight at full rank)."""
    weights, original_svd = [], latent.randomized_svd

    def svd_spy(*args):
        values, vectors = original_svd(*args)
        weights.append(float(values @ values))
        return values, vectors

    monkeypatch.setattr(latent, "randomized_svd", svd_spy)
    return weights
