"""Run streaming inference on payments with the trained classifier."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cardwatch.learning import classifier, features
from cardwatch.operators import rules
from cardwatch.schemas import ARRIVAL_ORDER
from cardwatch.sources.versioned import VersionedTable
from cardwatch.streaming.detector import create_card_state_store
from cardwatch.streaming.memory import IS_NEW
from cardwatch.streaming.queries import Run


def start_model_scoring(
    payments: DataFrame,
    cards: DataFrame,
    model: PipelineModel,
    output: str,
    run: Run,
    from_ms: int | None = None,
) -> StreamingQuery:
    """Write the model's score for each payment. Payments that arrived before `from_ms` only update card state."""
    spark = payments.sparkSession
    state_store = create_card_state_store(spark, run, features.RULE_CONFIG)
    output_table = VersionedTable(spark, output)
    should_score = (
        F.col(IS_NEW)
        if from_ms is None
        else F.col(IS_NEW) & (F.col("arrival_ts_ms") >= from_ms)
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with state_store.extended(batch_df, batch_id) as combined_df:
            with_history_df = features.with_history(combined_df).filter(should_score)
            output_table.append(
                classifier.predict(
                    model, features.features(with_history_df, cards, batch_df)
                ),
                batch_id,
            )

    return run.each_batch(
        rules.with_key_and_clock(payments), ARRIVAL_ORDER, process_batch, [output]
    )
