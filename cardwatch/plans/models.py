"""Jobs that train and apply ML models on the payment archive."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.learning import classifier, outliers, segments
from cardwatch.plans import inputs
from cardwatch.plans.backtesting import TEST_FROM_MS
from cardwatch.sources.folders import new_work_path
from cardwatch.sources.versioned import VersionedTable
from cardwatch.streaming.queries import Run
from cardwatch.streaming.serving import start_model_scoring


def _read_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return inputs.archive(spark, data_dir), inputs.cards(spark, data_dir)


def learn_anomaly_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a classifier using a time-based split of the archive, then score the test period."""
    return classifier.learn_and_evaluate(
        *_read_inputs(spark, data_dir), TEST_FROM_MS, new_work_path(spark, "classifier")
    )


def stream_model_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the live stream with the saved classifier and join the batch scores for comparison."""
    (payments, cards), work_dir = _read_inputs(spark, data_dir), new_work_path(
        spark, "serving"
    )
    batch_scores = classifier.learn_and_evaluate(
        payments, cards, TEST_FROM_MS, work_dir
    )
    model = PipelineModel.load(f"{work_dir}/model")
    output = f"{work_dir}/scores"
    run = Run(f"{work_dir}/checkpoint")
    start_model_scoring(
        inputs.read_stream(spark, data_dir), cards, model, output, run, TEST_FROM_MS
    ).awaitTermination()
    stream_scores = (
        VersionedTable(spark, output, batch_scores.schema).read().drop("rule_flag")
    )
    return stream_scores.join(
        batch_scores.select("seq", F.col("score").alias("batch_score")), "seq", "left"
    )


def unsupervised_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank payments with an unsupervised outlier model over amount, velocity and location."""
    return outliers.detect_outliers(*_read_inputs(spark, data_dir))


def card_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster cards by spending behaviour as a basis for per-segment rule settings."""
    return segments.cluster_cards(inputs.archive(spark, data_dir))
