"""End-to-end experiment: score raw messages, publish them, store them by ID and evaluate them against their labels."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cardwatch.config import RuleConfig
from cardwatch.operators.accuracy import accuracy_by_scope
from cardwatch.sources.folders import make_folder
from cardwatch.sources.store import TransactionStore
from cardwatch.sources.topics import FolderTopic
from cardwatch.streaming.detector import start_detector
from cardwatch.streaming.queries import Retry, Run
from cardwatch.streaming.writers import scored_log, start_store_writer


class Experiment:
    """A detector and a store writer that keep all their files under one run's checkpoint folder.

    The two queries share only the scored topic, so each can resume independently.
    """

    def __init__(
        self, spark: SparkSession, run: Run, config: RuleConfig = RuleConfig()
    ) -> None:
        self._spark = spark
        self._run = run
        self._config = config
        self.topic = FolderTopic(f"{run.checkpoint}/scored")
        self.store = TransactionStore(spark, f"{run.checkpoint}/store")
        make_folder(spark, self.topic.path)

    def start_detector(self, raw_df: DataFrame) -> StreamingQuery:
        return start_detector(
            raw_df, self.topic, self._run_of("detector"), self._config
        )

    def start_writer(self, retry: Retry = Retry()) -> StreamingQuery:
        log_df = scored_log(self.topic.read_stream(self._spark), by_time=True)
        return start_store_writer(
            log_df, self.store, self._run_of("writer"), retry=retry
        )

    def _run_of(self, component: str) -> Run:
        return replace(
            self._run, checkpoint=f"{self._run.checkpoint}/checkpoints/{component}"
        )

    def report(self) -> DataFrame:
        """Return overall and per-label accuracy for the stored records. Raises an error if the store is empty."""
        return accuracy_by_scope(self.store.read())
