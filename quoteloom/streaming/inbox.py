"""File-based streaming source that delivers complete runs in run order."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from quoteloom.runs import RunRange, split_runs
from quoteloom.sinks.files import Files
from quoteloom.sinks.table import COMPRESSION
from quoteloom.streaming.job import StreamJob


class RunInbox:
    """Input directory where each delivery of complete runs is committed with a single rename.

    A stream therefore sees either all files of a delivery or none. This requires a file system with
    atomic directory renames, such as HDFS or an object store with a hierarchical namespace.
    """

    def __init__(self, spark: SparkSession, location: str, schema: StructType):
        self.spark = spark
        self.location = location
        self.schema = schema
        self._files = Files(spark, location)
        self._files.make_folder("arrived")

    def deliver(self, df: DataFrame, runs: RunRange) -> None:
        """Commit the rows of ``runs``, which must follow all previously delivered runs. Idempotent."""
        staging_dir = f"arriving/{uuid.uuid4().hex}"
        target_dir = f"arrived/runs_{runs.first}_to_{runs.last}"
        if not self._files.exists(target_dir):
            df.filter(runs.condition()).write.parquet(
                f"{self.location}/{staging_dir}", compression=COMPRESSION
            )
            self._files.rename(staging_dir, target_dir)

    def last_run(self) -> int | None:
        """Return the last run ID of the latest delivery, or None if the inbox is empty."""
        return max(
            (int(name.rpartition("_")[2]) for name in self._files.names("arrived")),
            default=None,
        )

    def stream(self) -> DataFrame:
        """Read the deliveries as a stream. No per-trigger limit is set, as it could split a run."""
        reader = self.spark.readStream.schema(self.schema).option(
            "recursiveFileLookup", "true"
        )
        return reader.parquet(f"{self.location}/arrived")


def replay_in_order(job: StreamJob, df: DataFrame, deliveries: int = 2) -> DataFrame:
    """Replay the unprocessed runs of ``df`` through ``job`` and return its result.

    The backlog is split into several deliveries, and the job is stopped and restarted between them.
    """
    inbox = RunInbox(job.spark, f"{job.location}/inbox", df.schema)
    last_run_id = inbox.last_run()
    if last_run_id is not None:
        job.catch_up(inbox.stream())
        df = df.filter(col("run_id") > last_run_id)
    for runs in split_runs(df, deliveries):
        inbox.deliver(df, runs)
        job.catch_up(inbox.stream())
    return job.result()
