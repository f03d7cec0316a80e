"""Base class and helpers for streaming jobs: checkpointing, triggers and exactly-once table updates."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from quoteloom.sinks.compaction import compact_all
from quoteloom.sinks.table import Table, TableGroup
from quoteloom.streaming.state import TimePartitionedState

POLL_TRIGGER = "10 minutes"


class StreamJob(TableGroup, ABC):
    """Incrementally updates a group of tables from a stream.

    Spark replays an interrupted micro-batch on restart. Non-idempotent updates therefore commit
    the batch ID with their rows and use ``should_apply_batch`` to skip the replay.
    """

    # About once a day at the default trigger.
    batches_per_compaction = 144
    # Batches are read several times. Disable caching only for wide ones where each read needs few columns.
    caches_batch = True

    def __init__(self, spark: SparkSession, location: str | None = None):
        super().__init__(spark, location)
        self._states: list[TimePartitionedState] = []

    def timed_state(
        self, name: str, schema: StructType, time_col: str, **options
    ) -> TimePartitionedState:
        """Register a state table queried by time; ``options`` are passed to ``TimePartitionedState``."""
        self._states.append(
            TimePartitionedState(self, name, schema, time_col, **options)
        )
        return self._states[-1]

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Filter rows and prune columns so that the scan reads only what the job needs."""
        return stream

    @abstractmethod
    def update(self, batch: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch of prepared rows to the tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's current output."""

    def compact(self) -> None:
        """Compact small files from past batches. The job does this itself as the tables' only writer."""
        for state in self._states:
            state.fold()
        compact_all(self)

    def start(
        self, stream: DataFrame, every: str | None = POLL_TRIGGER
    ) -> StreamingQuery:
        """Start or resume from the checkpoint; with ``every=None``, stop after processing available data."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = (
            self.prepare(stream)
            .writeStream.foreachBatch(self._process)
            .trigger(**trigger)
        )
        return writer.option(
            "checkpointLocation", f"{self.location}/_checkpoint"
        ).start()

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all available data, stop, and return the result."""
        self.start(stream, every=None).awaitTermination()
        return self.result()

    def _process(self, batch: DataFrame, batch_id: int) -> None:
        try:
            self.update(batch.persist() if self.caches_batch else batch, batch_id)
        finally:
            batch.unpersist()
        if (batch_id + 1) % self.batches_per_compaction == 0:
            self.compact()


def should_apply_batch(table: Table, batch_id: int) -> bool:
    """Return False if the table was last written with ``batch=batch_id``."""
    return table.note("batch") != batch_id


def union_feeds(quotes: DataFrame, rates: DataFrame) -> DataFrame:
    """Union quotes and rates into one batch or streaming DataFrame with an ``is_rate`` flag."""
    tagged = quotes.withColumn("is_rate", lit(False)), rates.withColumn(
        "is_rate", lit(True)
    )
    return tagged[0].unionByName(tagged[1], allowMissingColumns=True)


def split_feeds(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the output of ``union_feeds`` back into quotes and rates."""
    return df.filter(~col("is_rate")), df.filter(col("is_rate"))
