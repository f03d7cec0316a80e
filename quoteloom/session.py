"""Spark session configuration and the shared directory for checkpoints and scratch tables."""

import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import urlparse

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"

# Required for correct results, so always applied.
REQUIRED_SETTINGS = {
    # Timestamps have no time zone and are interpreted as UTC.
    "spark.sql.session.timeZone": "UTC",
    # Prices use the full precision of 38; by default Spark reduces the scale to avoid overflow.
    "spark.sql.decimalOperations.allowPrecisionLoss": "false",
    # Duplicate keys are valid in a JSON object; the last value is used.
    "spark.sql.variant.allowDuplicateKeys": "true",
}

# Applied only if not already set on the session.
DEFAULT_SETTINGS = {
    # Split skewed join partitions even when the next step groups by the join key.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Shuffled rows are narrow but expensive to process, so even small partitions justify a task.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # A response body can reach 300 KB, so the default batch of 4,096 rows would exceed a gigabyte.
    "spark.sql.parquet.columnarReaderBatchSize": "1024",
}

# Static settings, which must be set before the session starts.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A load generates more classes than the default cache holds, and would recompile them each run.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Aggregate pushdown to Parquet footers requires the DataSource V2 reader, which is off by default.
FOOTER_SETTINGS = {
    "spark.sql.sources.useV1SourceList": "",
    "spark.sql.parquet.aggregatePushdown": "true",
}


def configure_session(spark: SparkSession) -> SparkSession:
    """Apply the library's settings to a running session."""
    for name, value in REQUIRED_SETTINGS.items():
        spark.conf.set(name, value)
    for name, value in DEFAULT_SETTINGS.items():
        spark.conf.set(name, spark.conf.get(name, value))
    return spark


def build_session(settings: dict[str, str] | None = None) -> SparkSession:
    """Get or create a session configured for the library."""
    settings = STARTUP_SETTINGS | (settings or {})
    return configure_session(
        SparkSession.builder.appName("quoteloom").config(map=settings).getOrCreate()
    )


def build_footer_session(spark: SparkSession) -> SparkSession:
    """Clone the session with aggregate pushdown, so count, min and max read only Parquet footers.

    Unlike ``newSession``, cloning preserves runtime configuration, such as file system credentials.
    """
    cloned_session = SparkSession(
        spark.sparkContext, spark._jsparkSession.cloneSession(), FOOTER_SETTINGS
    )
    # PySpark binds ``RDD.toDF`` to the most recently wrapped session, so rebind it to the caller's.
    SparkSession(spark.sparkContext, spark._jsparkSession)
    return cloned_session


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a session on a single machine may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    current_dir = sc.getCheckpointDir()
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_SETTING, None) or current_dir
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise ValueError(
                f"set {CHECKPOINT_DIR_SETTING} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="quoteloom-")
    if not current_dir or urlparse(checkpoint_dir).path.rstrip("/") not in current_dir:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def truncate_lineage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as a reliable checkpoint, which survives executor loss."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def run_concurrently(spark: SparkSession, *jobs: Callable[[], object]) -> list:
    """Run independent jobs concurrently and wait for all; return their results or re-raise an error."""
    with ThreadPoolExecutor(max(len(jobs), 1)) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]
