"""Online learning jobs that update models as rows arrive, without reprocessing earlier data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.functions.hashing import DEFAULT_SEED
from fitloom.models.checkpoints import CheckpointStore
from fitloom.models.least_squares import TERMS_SCHEMA, Moments, aggregate_moments
from fitloom.models.network_passes import run_epoch, evaluate_network
from fitloom.models.network_progress import Progress, EpochMetrics
from fitloom.models.network_training import EPOCH_RATE, network_blocks
from fitloom.plans.flowers import data as flowers
from fitloom.plans.flowers.saved_models import NETWORK, saved_network, load_saved_scaler
from fitloom.plans.houses import data as houses
from fitloom.sources.tables import SCHEMAS
from fitloom.streaming.runtime import Pace, StreamJob, deduplicate_stream

_EPOCHS_PER_BATCH = 5
_BATCH_SIZE = 16
_VERSIONS_SCHEMA = (
    "version int, n_readings bigint, loss_before double, accuracy_before double, "
    "loss double, accuracy double"
)


def stream_least_squares(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Incrementally fit a least-squares price model on all sales seen so far.

    Publishes to ``model`` after each micro-batch. The only streaming state is one row of moments.
    """
    job = StreamJob.open(spark, data_dir, output_dir, "stream_least_squares", pace)
    model_table = job.table("model", TERMS_SCHEMA)

    def refit_model(totals_df: DataFrame, batch_id: int) -> None:
        row = totals_df.first()
        if row.n:
            model_table.add(
                batch_id, Moments.from_row(row, houses.FEATURES).fit().to_table(spark)
            )

    moments_df = aggregate_moments(job.source("houses"), houses.FEATURES, "price")
    job.each_batch(moments_df, refit_model, "complete")
    return model_table.latest().withColumnRenamed("n", "n_houses")


def stream_network_updates(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Continue training the saved flower network on each micro-batch of labelled readings.

    Each non-empty batch publishes a model version numbered by batch ID, with weights in ``units``
    and metrics in ``versions``, which is returned. Pre-update metrics evaluate the previous version
    on unseen readings. Weights and optimizer state are checkpointed and restored on restart.
    """
    job = StreamJob.open(spark, data_dir, output_dir, "stream_network_updates", pace)
    units_table = job.table("units", SCHEMAS["saved_units"])
    versions_table = job.table("versions", _VERSIONS_SCHEMA)
    checkpoints = CheckpointStore(job.output.child("progress"))
    initial_progress = Progress.start(saved_network(spark, data_dir))

    def update_network(batch_df: DataFrame, batch_id: int) -> None:
        if batch_df.isEmpty():
            return
        progress = Progress.latest(checkpoints) or initial_progress
        if not progress.history or progress.history[-1].number < batch_id:
            progress = _train_on_batch(progress, batch_df, batch_id)
            progress.save(checkpoints)
        units_table.add(batch_id, progress.learner.network.to_table(spark, NETWORK))
        versions_table.add(batch_id, _build_version_row(spark, progress))

    feed_df = flowers.with_reading_features(job.source("flower_feed"))
    labelled_df = feed_df.filter(flowers.STUDY.is_usable()).select(
        "reading_id", *flowers.NUMERIC_COLUMNS
    )
    readings_df = deduplicate_stream(labelled_df, "reading_id")
    job.each_batch(
        load_saved_scaler(spark, data_dir).transform(readings_df), update_network
    )
    return versions_table.all_rows()


def _train_on_batch(
    progress: Progress, readings_df: DataFrame, batch_id: int
) -> Progress:
    """Train for several epochs on a micro-batch, using its pre-update metrics for validation."""
    learner, epoch_metrics = progress.learner, []
    with network_blocks(
        readings_df, learner.network, "target", key="reading_id"
    ) as blocks:
        for _ in range(_EPOCHS_PER_BATCH):
            metrics_before, _, learner = run_epoch(
                blocks, learner, _BATCH_SIZE, EPOCH_RATE, DEFAULT_SEED
            )
            epoch_metrics.append(metrics_before)
        metrics_after, _ = evaluate_network(blocks, learner.network)
    batch_metrics = EpochMetrics(
        batch_id, blocks.n_train, blocks.n_train, *metrics_after, *epoch_metrics[0]
    )
    return Progress(learner, (batch_metrics,), learner.network)


def _build_version_row(spark: SparkSession, progress: Progress) -> DataFrame:
    return progress.history_table(spark, "version").select(
        "version",
        F.col("n_train").alias("n_readings"),
        F.col("val_loss").alias("loss_before"),
        F.col("val_accuracy").alias("accuracy_before"),
        "loss",
        "accuracy",
    )
