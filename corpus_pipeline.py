"""Build training batches from raw documents: filter, deduplicate, redact, mix and pack.

Each stage consumes the full output of the previous stage. All stages except the last preserve the
input columns, regardless of their names, and return empty output for empty input. Any column may
contain nulls, and texts are never truncated.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit

from quoteloom.llm.corpus import read_table, unique_column_name
from quoteloom.llm.mixing import mix_sources
from quoteloom.llm.near_duplicates import drop_near_duplicates
from quoteloom.llm.packing import pack_batches
from quoteloom.llm.quality_rules import calibrate_rules, drop_rejected
from quoteloom.llm.secret_scan import redact_secrets
from quoteloom.llm.tokens import Tokenizer
from quoteloom.llm.workspace import stored
from quoteloom.session import configure_session


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, empty, short, repetitive and incompressible texts. Duplicate rows get the same result."""
    configure_session(spark)
    return drop_rejected(docs, calibrate_rules(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the lowest id in each near-duplicate group (80% five-word shingle overlap).

    Null ids sort last. Texts without words are not grouped and are kept once per id.
    """
    configure_session(spark)
    return drop_near_duplicates(docs)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask all secrets and adjust ``n_chars``. No rows are dropped; rows without secrets are unchanged."""
    configure_session(spark)
    original_length_col = unique_column_name(docs, "length")
    redacted = redact_secrets(docs.withColumn(original_length_col, length("text")))
    length_delta = coalesce(length("text") - col(original_length_col), lit(0))
    return redacted.withColumn("n_chars", col("n_chars") + length_delta).drop(
        original_length_col
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to 150% of the input word count, with source weights cycling through 5, 2 and 1.

    Each row is sampled at most twice, and duplicate rows are sampled independently. Rows with a null
    source are treated as the last source.
    """
    configure_session(spark)
    return mix_sources(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per token sequence, with its batch. Keep duplicates and skip null or empty texts."""
    configure_session(spark)
    return pack_batches(docs, Tokenizer.from_file())


STAGES = [
    ("quality_rules", filter_quality),
    ("near_dedup", deduplicate),
    ("secret_scan", redact),
    ("source_mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each output as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
