"""Evaluate external classifiers from their prediction log.

Evaluation deduplicates redelivered predictions and excludes flowers without a valid species label.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fitloom.functions.arrays import argmax, finite_maximum, has_length
from fitloom.operators import classification_metrics as metrics
from fitloom.operators.columns import with_argmax
from fitloom.operators.joins import deduplicate_and_join
from fitloom.plans.flowers.data import NUM_CLASSES, STUDY, read_species_names
from fitloom.plans.sql_parts import argmax_sql, class_report_sql
from fitloom.sources.tables import read_table

_BY_MODEL = ["model_name"]


def most_probable_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the argmax class and its probability for each probability vector."""
    predictions = read_table(spark, data_dir, "flower_guesses").filter(
        F.isnotnull("probabilities")
    )
    confidence = finite_maximum("probabilities").alias("confidence")
    classified = with_argmax(predictions, "probabilities", "prediction")
    return classified.select("guess_id", "prediction", confidence).distinct()


def model_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the accuracy of each classifier."""
    return metrics.accuracy(
        _read_labelled_predictions(spark, data_dir, F.col("guessed")),
        "target",
        "said",
        _BY_MODEL,
    )


def loss_and_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean cross-entropy and accuracy for each classifier that outputs probabilities."""
    labelled = _read_labelled_predictions(spark, data_dir, _class_probabilities())
    return metrics.cross_entropy_and_accuracy(labelled, "target", "said", _BY_MODEL)


def generalization_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute training accuracy minus test accuracy for each classifier."""
    prediction = F.coalesce("guessed", argmax(_class_probabilities()))
    labelled = _read_labelled_predictions(spark, data_dir, prediction, "side")
    return metrics.accuracy_gap(labelled, "target", "said", by=_BY_MODEL)


def confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the full confusion matrix for each classifier."""
    return metrics.confusion_matrix(_outcome_counts(spark, data_dir), _BY_MODEL)


def per_class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-class precision, recall and F1 for each classifier, with summary rows."""
    counts = _outcome_counts(spark, data_dir)
    return metrics.classification_report(
        counts, read_species_names(spark, data_dir), _BY_MODEL
    )


def anomalous_flowers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find flowers scored by at least two classifiers and misclassified every time.

    ``usual_guess`` is the flower's most frequently predicted class.
    """
    labelled = _read_labelled_predictions(spark, data_dir, F.col("guessed"))
    # Pre-aggregate to one row per flower, model and class, regardless of prediction volume.
    vote_counts = (
        labelled.groupBy(
            "flower_id", "target", "model_name", F.col("said").alias("guessed")
        )
        .agg(F.count("*").alias("n"))
        .repartition("flower_id")
        .withColumn(
            "votes", F.sum("n").over(Window.partitionBy("flower_id", "guessed"))
        )
    )
    flower_stats = vote_counts.groupBy("flower_id", "target").agg(
        F.count_distinct("model_name").alias("n_models"),
        F.sum("n").alias("n_guesses"),
        F.min_by("guessed", F.struct(-F.col("votes"), "guessed")).alias("usual_guess"),
        F.bool_or(F.col("guessed") == F.col("target")).alias("recognised"),
    )
    return flower_stats.filter((F.col("n_models") >= 2) & ~F.col("recognised")).drop(
        "recognised"
    )


def read_ground_truth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``flower_id, target`` for flowers with a valid class label."""
    flowers = read_table(spark, data_dir, "flowers")
    return flowers.filter(STUDY.has_class()).select("flower_id", "target")


def _read_labelled_predictions(
    spark: SparkSession, data_dir: str, prediction: Column, *keep: str
) -> DataFrame:
    """Deduplicate non-null predictions, aliased as ``said``, and join them to the ground truth."""
    raw_log = read_table(spark, data_dir, "flower_guesses")
    predictions = raw_log.select(
        "guess_id", "flower_id", "model_name", prediction.alias("said"), *keep
    )
    non_null = predictions.filter(F.isnotnull("said"))
    return deduplicate_and_join(
        non_null, read_ground_truth(spark, data_dir), "flower_id", "guess_id"
    )


def _outcome_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    labelled = _read_labelled_predictions(spark, data_dir, F.col("guessed"))
    return metrics.outcome_counts(labelled, "target", "said", _BY_MODEL)


def _class_probabilities() -> Column:
    return F.when(has_length("probabilities", NUM_CLASSES), F.col("probabilities"))


_PREDICTIONS_SQL = """(
    SELECT DISTINCT *,
           CASE WHEN len(list_filter(probabilities, lambda p: isfinite(p))) = len(probabilities)
                THEN probabilities::DOUBLE[] END AS chances
    FROM flower_guesses)"""

LABELLED_PREDICTIONS_SQL = f"""(
    SELECT g.*, target, CASE WHEN len(chances) = 3 THEN {argmax_sql("chances")} END AS favoured
    FROM {_PREDICTIONS_SQL} g JOIN flowers USING (flower_id) WHERE target IN (0, 1, 2))"""

_CLASS_PREDICTIONS_SQL = (
    f"SELECT * FROM {LABELLED_PREDICTIONS_SQL} WHERE guessed IS NOT NULL"
)

MOST_PROBABLE_CLASS_SQL = f"""
    SELECT guess_id, {argmax_sql("chances")} AS prediction, list_max(chances) AS confidence
    FROM {_PREDICTIONS_SQL} WHERE probabilities IS NOT NULL"""

MODEL_ACCURACY_SQL = f"""
    SELECT model_name, count(*) AS n, count(*) FILTER (guessed = target) AS n_correct,
           n_correct / n AS accuracy
    FROM {LABELLED_PREDICTIONS_SQL} WHERE guessed IS NOT NULL GROUP BY model_name"""

LOSS_AND_ACCURACY_SQL = f"""
    SELECT model_name, count(*) AS n,
           avg(-ln(least(greatest(chances[target + 1], 1e-7), 1 - 1e-7))) AS loss,
           avg((favoured = target)::INT) AS accuracy
    FROM {LABELLED_PREDICTIONS_SQL} WHERE favoured IS NOT NULL GROUP BY model_name"""

GENERALIZATION_GAP_SQL = f"""
    SELECT model_name, count(*) FILTER (side = 'train') AS n_train,
           count(*) FILTER (side = 'test') AS n_test,
           avg(correct) FILTER (side = 'train') AS train_accuracy,
           avg(correct) FILTER (side = 'test') AS test_accuracy,
           train_accuracy - test_accuracy AS gap
    FROM (SELECT *, (coalesce(guessed, favoured) = target)::INT AS correct
          FROM {LABELLED_PREDICTIONS_SQL})
    WHERE correct IS NOT NULL AND side IN ('train', 'test') GROUP BY model_name"""

CONFUSION_COUNTS_SQL = f"""
    WITH coded AS ({_CLASS_PREDICTIONS_SQL}),
    classes AS (SELECT DISTINCT model_name, unnest([target, guessed]) AS code FROM coded)
    SELECT a.model_name, a.code AS actual, p.code AS predicted, count(guess_id) AS n
    FROM classes a JOIN classes p USING (model_name)
    LEFT JOIN coded c ON c.model_name = a.model_name AND target = a.code AND guessed = p.code
    GROUP BY ALL"""

PER_CLASS_REPORT_SQL = class_report_sql(_CLASS_PREDICTIONS_SQL)

ANOMALOUS_FLOWERS_SQL = f"""
    SELECT flower_id, target, count(DISTINCT model_name) AS n_models, count(*) AS n_guesses,
           first(guessed ORDER BY votes DESC, guessed) AS usual_guess
    FROM (SELECT *, count(*) OVER (PARTITION BY flower_id, guessed) AS votes
          FROM {LABELLED_PREDICTIONS_SQL} WHERE guessed IS NOT NULL)
    GROUP BY flower_id, target HAVING n_models >= 2 AND bool_and(guessed <> target)"""
