"""A random forest trained on labelled payments, as a challenger model to the three rules."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.functions import confusion
from cardwatch.learning.features import FEATURES, build_batch_features
from cardwatch.sources.folders import materialize
from cardwatch.sources.versioned import publish


def train(features_df: DataFrame, seed: int = 42) -> PipelineModel:
    if features_df.isEmpty():
        raise ValueError("there are no payments to learn from")
    forest = RandomForestClassifier(
        numTrees=16,
        maxDepth=7,
        maxBins=64,
        minInstancesPerNode=3,
        featureSubsetStrategy="0.7",
        seed=seed,
    )
    stages = [VectorAssembler(inputCols=list(FEATURES), outputCol="features"), forest]
    return Pipeline(stages=stages).fit(
        features_df.withColumn("label", F.col("labelled").cast("double"))
    )


def predict(model: PipelineModel, features_df: DataFrame) -> DataFrame:
    """Return each payment's anomaly probability (`score`) and binary prediction (`predicted`)."""
    # A model trained without anomalies has only one class in its probability vector.
    score = F.coalesce(F.get(vector_to_array(F.col("probability")), 1), F.lit(0.0))
    scored_df = model.transform(features_df).select(
        "seq", "labelled", "rule_flag", score.alias("score")
    )
    return scored_df.withColumn("predicted", F.col("score") >= 0.5)


def compare_with_rules(predictions: DataFrame) -> DataFrame:
    """Compute accuracy metrics for the model and the rules on the same payments."""
    verdicts = predictions.select(
        "labelled", F.col("predicted").alias("model"), F.col("rule_flag").alias("rules")
    )
    return (
        verdicts.unpivot("labelled", ["model", "rules"], "detector", "flagged")
        .groupBy("detector")
        .agg(
            *confusion.outcome_counts(
                confusion.outcome(F.col("labelled"), F.col("flagged"))
            )
        )
        .withColumns(confusion.ratios())
    )


def learn_and_evaluate(
    payments: DataFrame, cards: DataFrame, test_from_ms: int, output_dir: str
) -> DataFrame:
    """Train on the payments that arrived before `test_from_ms`, and return predictions for the held-out ones.

    Writes `model`, `predictions` and `accuracy` under `output_dir`, which must be a new directory.
    """
    features_df = materialize(build_batch_features(payments, cards))
    is_held_out = F.col("arrival_ts_ms") >= test_from_ms
    model = train(features_df.filter(~is_held_out))
    model.save(f"{output_dir}/model")
    predictions = publish(
        predict(model, features_df.filter(is_held_out)), f"{output_dir}/predictions"
    )
    publish(compare_with_rules(predictions), f"{output_dir}/accuracy")
    return predictions
