"""Streaming accuracy monitoring for predictions from external classifiers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.functions.dates import utc_date
from fitloom.operators.classification_metrics import accuracy
from fitloom.operators.joins import join_batch
from fitloom.plans.flowers.guesses import LABELLED_PREDICTIONS_SQL, read_ground_truth
from fitloom.streaming.runtime import Pace, StreamJob, deduplicate_stream

_DAILY_KEYS = ["model_name", "guess_day"]
_DAILY_SCHEMA = (
    "model_name string, guess_day date, n bigint, n_correct bigint, accuracy double"
)


def stream_daily_accuracy(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Compute each classifier's accuracy per UTC day, assigning late predictions by event time.

    Each micro-batch adds its counts to the affected days in a new version of ``daily_accuracy``.
    It reads ground truth only for IDs near those in the batch, and salts its skewed join keys.
    """
    job = StreamJob.open(spark, data_dir, output_dir, "stream_daily_accuracy", pace)
    ground_truth_df = read_ground_truth(spark, data_dir)
    prediction_date = utc_date("guessed_at").alias("guess_day")
    predictions_df = (
        job.source("flower_guesses")
        .filter(F.isnotnull("guessed") & F.isnotnull("guessed_at"))
        .select("guess_id", "flower_id", "model_name", "guessed", prediction_date)
    )
    daily_table = job.table("daily_accuracy", _DAILY_SCHEMA)

    def update_accuracy(batch_df: DataFrame, batch_id: int) -> None:
        labelled_df = join_batch(batch_df, ground_truth_df, "flower_id", "guess_id")
        totals_df = (
            accuracy(labelled_df, "target", "guessed", _DAILY_KEYS)
            .unionByName(daily_table.latest(before=batch_id))
            .groupBy(*_DAILY_KEYS)
            .agg(F.sum("n").alias("n"), F.sum("n_correct").alias("n_correct"))
        )
        daily_table.add(
            batch_id, totals_df.withColumn("accuracy", F.col("n_correct") / F.col("n"))
        )

    job.each_batch(deduplicate_stream(predictions_df, "guess_id"), update_accuracy)
    return daily_table.latest()


DAILY_ACCURACY_SQL = f"""
    SELECT model_name, make_timestamp(epoch_us(guessed_at))::DATE AS guess_day, count(*) AS n,
           count(*) FILTER (guessed = target) AS n_correct, n_correct / n AS accuracy
    FROM {LABELLED_PREDICTIONS_SQL} WHERE guessed IS NOT NULL AND guessed_at IS NOT NULL
    GROUP BY model_name, guess_day"""
