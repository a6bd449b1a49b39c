"""Quality rules with cutoffs calibrated to bound the false rejection rate on clean documents.

All rules tighten together over ``LEVELS`` steps. For each stratum, an exact binomial test on the
labelled documents certifies the levels with an acceptable false rejection rate, following Learn
then Test (Angelopoulos et al., 2021). The rules are fixed in advance, so all labels are holdout
data. Levels are nested, which allows fixed-sequence testing without a multiplicity correction,
and a Bonferroni correction is applied across strata. Only native Spark expressions are used.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fitloom.functions.names import ColumnOrName, column
from fitloom.llm.binomial import lower_tail
from fitloom.llm.corpus import (
    doc_id,
    to_keyed_rows,
    let,
    sanitize_utf8,
    row_key,
    exclude_keys,
)
from fitloom.llm.storage import scratch_tables, materialize

LEVELS = 50
# Level at which the rules reject nothing.
DISABLED_LEVEL = -1

# In Java regexes, whitespace is the space plus the five characters from tab to carriage return.
_WORD_PATTERN = r"\S+"
_REPEAT_WIDTH = 5
_MIN_WORDS, _MAX_REPEAT_PERCENT = 10, 20


@dataclass(frozen=True)
class QualityRule:
    """A cutoff on the ratio of two ``measure_texts`` columns.

    The cutoff is interpolated linearly from ``lenient`` at level 0 to ``strict`` at the last
    level. Values beyond it in the direction opposite to ``strict`` are rejected.
    """

    name: str
    count: str
    per: str
    lenient: float
    strict: float

    def first_level(self) -> Column:
        """Return the lowest level that rejects the row, or ``LEVELS + 1`` if none does.

        A value equal to the cutoff passes.
        """
        ratio = F.try_divide(F.col(self.count), F.col(self.per))
        steps = F.round(
            (ratio - self.lenient) / (self.strict - self.lenient) * LEVELS, 9
        )
        level = F.least(F.floor(steps) + 1, F.lit(LEVELS + 1))
        return F.greatest(level, F.lit(0)).cast("int")

    def cutoff(self, level: Column) -> Column:
        return F.when(
            level > DISABLED_LEVEL,
            self.lenient + (self.strict - self.lenient) * level / LEVELS,
        )


RULES = (
    QualityRule("symbols", "n_symbols", "n_words", lenient=0.5, strict=0.02),
    QualityRule("non_letters", "n_non_letters", "word_chars", lenient=0.9, strict=0.3),
    QualityRule("capitals", "n_capitals", "word_chars", lenient=0.7, strict=0.2),
    QualityRule("duplicate_lines", "n_dup_lines", "n_lines", lenient=0.8, strict=0.3),
    QualityRule("long_words", "word_chars", "n_words", lenient=30, strict=10),
    QualityRule("short_words", "word_chars", "n_words", lenient=1.5, strict=3),
)


@dataclass(frozen=True)
class QualityPolicy:
    """Calibration settings. With probability ``confidence``, the rules reject at most a fraction
    ``false_rejection`` of the clean documents that pass the base rule, jointly for all strata.
    """

    stratum: ColumnOrName = "lang"
    false_rejection: float = 0.05
    confidence: float = 0.95
    rules: Sequence[QualityRule] = RULES

    def __post_init__(self):
        if not (0 < self.false_rejection < 1 and 0 < self.confidence < 1):
            raise ValueError("false_rejection and confidence must lie between 0 and 1")


def evaluate_quality(
    docs: DataFrame, labels: DataFrame, policy: QualityPolicy = QualityPolicy()
) -> DataFrame:
    """Return the ``measure_texts`` columns, ``failed_rules`` and ``kept`` for each document.

    ``labels`` has ``doc_id`` and ``quality`` (1 for clean, 0 for junk). Null labels are ignored,
    duplicate texts count once, and a text with conflicting labels is treated as clean. The null
    stratum and strata with too few labels to certify any level are pooled, and the guarantee holds
    for the pool as a whole. If no level is certified (e.g. without labels), only the base rule
    applies. Null and empty texts fail the base rule.
    """
    return _apply_quality_rules(docs, labels, policy).drop("key")


def drop_low_quality(
    docs: DataFrame, labels: DataFrame, policy: QualityPolicy = QualityPolicy()
) -> DataFrame:
    """Return the rows of ``docs`` that pass ``evaluate_quality``, including duplicates."""
    return exclude_keys(
        to_keyed_rows(docs),
        _apply_quality_rules(docs, labels, policy).filter(~F.col("kept")),
    )


def measure_texts(docs: DataFrame, stratum: ColumnOrName = "lang") -> DataFrame:
    """Compute the quality metrics over each full text and evaluate the base rule.

    Words are delimited by ASCII whitespace, and blank lines are ignored. A text fails the base
    rule if it has fewer than 10 words, or if over 20% of them are in 5-grams repeated within it.
    """
    text = F.col("text")
    words = F.col("words")
    lines = F.col("lines")
    keyed_docs = docs.select(
        row_key(), doc_id(), column(stratum).alias("stratum"), sanitize_utf8()
    )
    tokenized = keyed_docs.withColumns(
        {
            "words": F.regexp_extract_all(text, F.lit(_WORD_PATTERN), 0),
            "lines": F.filter(
                F.split(text, "\n"), lambda line: line.rlike(_WORD_PATTERN)
            ),
        }
    )
    count_exprs = {
        "n_words": F.size(words),
        "word_chars": F.length(F.concat_ws("", words)),
        "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": let(words, _count_words_in_repeats),
        "n_lines": F.size(lines),
        "n_non_letters": F.regexp_count(text, F.lit(r"[^\p{L}\p{M}\s]")),
        "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
    }
    metrics = tokenized.select(
        "key",
        "doc_id",
        "stratum",
        *(expr.cast("long").alias(name) for name, expr in count_exprs.items())
    )
    is_repetitive = 100 * F.col("n_repeat_words") > _MAX_REPEAT_PERCENT * F.col(
        "n_words"
    )
    return metrics.withColumn(
        "base_failed", (F.col("n_words") < _MIN_WORDS) | is_repetitive
    )


def calibrate(
    metrics: DataFrame, labels: DataFrame, policy: QualityPolicy = QualityPolicy()
) -> DataFrame:
    """Return the selected ``level``, ``cutoffs`` and test statistics for each stratum.

    Pooled strata are reported under a null stratum. The certified level with the fewest errors on
    the labels is selected. Ties resolve to the median level, which maximizes the margin to both
    clean and junk texts.
    """
    with scratch_tables(metrics.sparkSession) as store:
        rejection_counts = store(_count_rejections_by_level(metrics, labels, policy))
        n_tests = rejection_counts.select("stratum").distinct().count() + 1
        alpha = (1 - policy.confidence) / n_tests
        min_clean_labels = math.log(alpha) / math.log1p(-policy.false_rejection)
        has_enough_labels = (
            F.sum("clean").over(Window.partitionBy("stratum")) >= min_clean_labels
        )
        is_rejected = F.col("first_level") <= F.col("level")
        error_curves = (
            rejection_counts.withColumn(
                "stratum", F.when(has_enough_labels, F.col("stratum"))
            )
            .withColumn(
                "level", F.explode(F.sequence(F.lit(DISABLED_LEVEL), F.lit(LEVELS)))
            )
            .groupBy("stratum", "level")
            .agg(
                F.sum("clean").alias("n_clean"),
                F.sum(F.when(is_rejected, F.col("clean")).otherwise(0)).alias(
                    "clean_rejected"
                ),
                F.sum("junk").alias("n_junk"),
                F.sum(F.when(is_rejected, 0).otherwise(F.col("junk"))).alias(
                    "junk_kept"
                ),
            )
        )
        p_value = lower_tail(
            F.col("clean_rejected"), F.col("n_clean"), policy.false_rejection
        )
        certified_levels = error_curves.withColumn("p_value", p_value).filter(
            (F.col("p_value") <= alpha) | (F.col("level") == DISABLED_LEVEL)
        )
        cutoffs = (
            rule.cutoff(F.col("level")).alias(rule.name) for rule in policy.rules
        )
        return materialize(
            _select_best_levels(certified_levels).withColumn(
                "cutoffs", F.struct(*cutoffs)
            )
        )


def _apply_quality_rules(
    docs: DataFrame, labels: DataFrame, policy: QualityPolicy
) -> DataFrame:
    metrics = materialize(measure_texts(docs, policy.stratum))
    levels = calibrate(metrics, labels, policy).select("stratum", "level")
    pooled_row = levels.filter(F.col("stratum").isNull()).first()
    level = F.coalesce(
        "level", F.lit(pooled_row.level if pooled_row else DISABLED_LEVEL)
    )
    failed_rules = (
        F.when(rule.first_level() <= level, rule.name) for rule in policy.rules
    )
    return (
        metrics.join(levels, "stratum", "left")
        .select(
            *metrics.columns,
            F.array_compact(F.array(*failed_rules)).alias("failed_rules")
        )
        .withColumn("kept", ~F.col("base_failed") & (F.size("failed_rules") == 0))
    )


def _count_rejections_by_level(
    metrics: DataFrame, labels: DataFrame, policy: QualityPolicy
) -> DataFrame:
    """Count distinct clean and junk texts by stratum and the lowest level that rejects them."""
    doc_labels = labels.groupBy(doc_id()).agg(
        F.max(F.col("quality").cast("int")).alias("quality")
    )
    first_level = F.array_min(F.array(*(rule.first_level() for rule in policy.rules)))
    return (
        metrics.filter(~F.col("base_failed"))
        .join(doc_labels.dropna(), "doc_id")
        .groupBy("stratum", "key.text_hash", first_level.alias("first_level"))
        .agg((F.max("quality") > 0).alias("is_clean"))
        .groupBy("stratum", "first_level")
        .agg(
            F.count_if("is_clean").alias("clean"),
            F.count_if(~F.col("is_clean")).alias("junk"),
        )
    )


def _select_best_levels(certified_levels: DataFrame) -> DataFrame:
    by_stratum = Window.partitionBy("stratum")
    n_errors = F.col("clean_rejected") + F.col("junk_kept")
    best_levels = certified_levels.withColumn(
        "wins", n_errors == F.min(n_errors).over(by_stratum)
    ).filter("wins")
    is_median = F.row_number().over(by_stratum.orderBy("level")) == F.ceil(
        F.count("*").over(by_stratum) / 2
    )
    return best_levels.withColumn("wins", is_median).filter("wins").drop("wins")


def _count_words_in_repeats(words: Column) -> Column:
    """Count the words covered by repeated n-grams.

    Sorting makes equal n-grams adjacent. Comparing hashes first avoids most word comparisons, and
    most texts skip the sort entirely because unique hashes imply unique n-grams.
    """
    width = F.lit(_REPEAT_WIDTH)

    def hash_ngram(_: Column, start: Column) -> Column:
        return F.xxhash64(*(words[start + offset] for offset in range(_REPEAT_WIDTH)))

    def build_entry(ngram_hash: Column, start: Column) -> Column:
        ngram = F.slice(words, start + 1, width).alias("window")
        return F.struct(ngram_hash.alias("hash"), ngram, start.alias("start"))

    def find_duplicate_starts(sorted_entries: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            matches_prev, matches_next = (
                (entry.hash == neighbour.hash) & (entry.window == neighbour.window)
                for neighbour in (
                    F.get(sorted_entries, i - 1),
                    F.get(sorted_entries, i + 1),
                )
            )
            return matches_prev | matches_next

        return F.sort_array(F.filter(sorted_entries, is_duplicate).getField("start"))

    def count_covered_words(starts: Column) -> Column:
        increments = F.transform(
            starts, lambda start, i: F.least(start - F.get(starts, i - 1), width)
        )
        return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)

    def count_from_hashes(hashes: Column) -> Column:
        sorted_entries = F.sort_array(F.transform(hashes, build_entry))
        all_unique = F.size(F.array_distinct(hashes)) == F.size(hashes)
        return F.when(all_unique, 0).otherwise(
            let(let(sorted_entries, find_duplicate_starts), count_covered_words)
        )

    start_words = F.slice(words, 1, F.greatest(F.size(words) - width + 1, F.lit(0)))
    return let(F.transform(start_words, hash_ngram), count_from_hashes)
