"""Materialize intermediate results as compressed Parquet in shared storage, so they survive executor loss."""

import uuid

from pyspark.sql import DataFrame, SparkSession

from quoteloom.session import new_scratch_path

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Small row groups limit the writer's buffer size and let downstream reads split the files.
_WRITE_OPTIONS = {"compression": "zstd", "parquet.block.size": str(16 * 2**20)}


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Materialize ``df`` to a new scratch path that is not cleaned up, for results that are read lazily."""
    return _materialize(df, new_scratch_path(df.sparkSession, purpose))


def disable_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join. Spark picks broadcasts by file size, and stored tables can compress 100x."""
    return df.hint("merge")


class Workspace:
    """Context manager for a scratch directory of intermediate tables. The directory is deleted on exit."""

    def __init__(self, spark: SparkSession, purpose: str):
        self._spark = spark
        self._folder = new_scratch_path(spark, purpose)

    def store(self, df: DataFrame) -> DataFrame:
        return _materialize(df, f"{self._folder}/{uuid.uuid4().hex}")

    def __enter__(self) -> "Workspace":
        return self

    def __exit__(self, *exc_info) -> None:
        hadoop_path = getattr(self._spark._jvm, "org.apache.hadoop.fs.Path")(
            self._folder
        )
        hadoop_path.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(
            hadoop_path, True
        )


def _materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to Parquet and read it back, letting Spark delete the now unneeded shuffle files at once."""
    spark = df.sparkSession
    original_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        df.write.options(**_WRITE_OPTIONS).parquet(path)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, original_setting)
    return spark.read.schema(df.schema).parquet(path)
