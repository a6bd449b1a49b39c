"""Language identification by lowest cross-entropy under per-language character models."""

import math
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitloom.llm.corpus import doc_id, let, sanitize_utf8
from fitloom.llm.kneser_ney import (
    SHARD_ENTRIES,
    CharacterModels,
    count_ngrams,
    estimate_models,
)
from fitloom.llm.storage import scratch_tables, temporary_results

UNDETERMINED = "und"

_CALIBRATION_FOLDS = 10
_SHARPNESS_GRID = [2 ** (step / 2) for step in range(-8, 5)]


@dataclass(frozen=True)
class LanguageIdentifier:
    """Per-language character models and their calibration parameters.

    ``sharpness`` is the softmax inverse temperature that converts cross-entropies to probabilities.
    ``limits`` maps each language to a rejection threshold: a cross-entropy that texts in that
    language rarely exceed.
    """

    models: CharacterModels
    sharpness: float = 1.0
    limits: dict[str, float] = field(default_factory=dict)

    def transform(self, docs: DataFrame) -> DataFrame:
        """Predict the language of each document from its text alone.

        ``lang_pred`` is the language with the lowest ``cross_entropy`` in bits per character, with
        ties broken by name. ``score`` is its probability among the known languages. ``rejected``
        is true if the cross-entropy exceeds that language's threshold, meaning the text is
        probably in an unknown language or is not natural language.

        Null texts and texts without letters are rejected as ``und`` with a score of 0, as are all
        texts if no language was learned. Duplicate rows each get a result, and long texts are not
        truncated.
        """
        texts = docs.select(
            doc_id(), F.when(_has_letter(), sanitize_utf8()).otherwise("").alias("text")
        )
        languages = self.models.languages
        min_entropy = F.col("cross_entropy")
        thresholds = F.lit([self.limits.get(lang, math.inf) for lang in languages])
        best_index = (F.array_position("entropies", min_entropy) - 1).cast("int")
        return (
            self.models.cross_entropies(texts)
            .withColumn(
                "cross_entropy", F.when(F.col("length") > 0, F.array_min("entropies"))
            )
            .select(
                "doc_id",
                F.coalesce(
                    F.get(F.lit(languages), best_index), F.lit(UNDETERMINED)
                ).alias("lang_pred"),
                F.zeroifnull(
                    F.exp(-_log_loss(min_entropy, F.lit(self.sharpness)))
                ).alias("score"),
                min_entropy,
                F.coalesce(
                    min_entropy > F.get(thresholds, best_index), F.lit(True)
                ).alias("rejected"),
            )
        )


def fit_language_identifier(
    docs: DataFrame,
    order: int = 4,
    false_rejection: float = 0.01,
    shard_entries: int = SHARD_ENTRIES,
) -> LanguageIdentifier:
    """Fit an identifier on all rows with a non-null ``lang`` and at least one letter in ``text``.

    N-grams are not pruned and rows are not deduplicated. ``shard_entries`` limits the size of each
    broadcast and does not affect the result.

    For calibration, a tenth of the texts is held out and scored by models trained on the rest.
    Each language's threshold rejects a ``false_rejection`` fraction of its own texts. Languages
    with too few held-out texts get no threshold.
    """
    examples = docs.select(F.col("lang").cast("string"), sanitize_utf8())
    examples = examples.filter(F.col("lang").isNotNull() & _has_letter())
    is_holdout = F.pmod(F.xxhash64("text"), F.lit(_CALIBRATION_FOLDS)) == 0
    with scratch_tables(docs.sparkSession) as store:
        counts = store(count_ngrams(examples.withColumn("spare", is_holdout), order))
        with temporary_results(docs.sparkSession):
            calibration_models = estimate_models(
                counts.filter(~F.col("spare")), order, shard_entries
            )
            calibration = _calibrate(
                calibration_models, examples.filter(is_holdout), false_rejection
            )
        return LanguageIdentifier(
            estimate_models(counts, order, shard_entries), *calibration
        )


def _calibrate(
    models: CharacterModels, examples: DataFrame, false_rejection: float
) -> tuple[float, dict[str, float]]:
    """Return the sharpness that minimises held-out log loss, and the rejection thresholds."""
    lang_position = F.array_position(
        F.lit(models.languages).cast("array<string>"), F.col("lang")
    )
    losses = F.transform(
        F.lit(_SHARPNESS_GRID), lambda sharpness: _log_loss(F.col("own"), sharpness)
    )
    lang_stats = (
        models.cross_entropies(examples)
        .withColumn("own", F.get("entropies", (lang_position - 1).cast("int")))
        .filter(F.col("own").isNotNull())
        .withColumn("losses", losses)
        .groupBy("lang")
        .agg(
            F.count("*").alias("n"),
            F.percentile_approx("own", 1 - false_rejection).alias("limit"),
            F.array(
                *(F.sum(F.col("losses")[i]) for i in range(len(_SHARPNESS_GRID)))
            ).alias("losses"),
        )
        .collect()
    )
    if not lang_stats:
        return 1.0, {}
    total_losses = np.sum([row.losses for row in lang_stats], axis=0)
    thresholds = {
        row.lang: row.limit for row in lang_stats if (row.n + 1) * false_rejection >= 1
    }
    return _SHARPNESS_GRID[total_losses.round(6).argmin()], thresholds


def _has_letter() -> Column:
    return F.col("text").rlike(r"\p{L}")


def _log_loss(target_entropy: Column, sharpness: Column) -> Column:
    """Return the negative log probability of the language with ``target_entropy``.

    Probabilities are a softmax over the row's ``entropies``. Characters are strongly correlated,
    so the logits scale with the square root of the text length.
    """
    scale = sharpness * F.sqrt("length")

    def compute_shifted_loss(min_entropy: Column) -> Column:
        odds = F.transform(
            "entropies", lambda entropy: F.exp(scale * (min_entropy - entropy))
        )
        return scale * (target_entropy - min_entropy) + F.log(
            F.aggregate(odds, F.lit(0.0), lambda acc, x: acc + x)
        )

    return let(F.array_min("entropies"), compute_shifted_loss)
