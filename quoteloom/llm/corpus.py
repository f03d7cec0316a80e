"""Corpus table reader, plus column expressions and helpers shared by the document operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    crc32,
    lit,
    pmod,
    regexp_count,
    sha2,
    substring,
    unhex,
    xxhash64,
    zeroifnull,
)

from quoteloom.operators.joins import semi_join
from quoteloom.operators.ranking import first_per_group
from quoteloom.session import configure_session

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Maximum number of 64-bit slots in the Bloom filter, regardless of the number of keys.
_FILTER_SLOTS = 2**18


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels`` or ``embeddings`` Parquet table from ``data_dir``."""
    return configure_session(spark).read.parquet(f"{data_dir}/{name}.parquet")


def text_or_empty() -> Column:
    return coalesce("text", lit(""))


def text_bytes() -> Column:
    return text_or_empty().cast("binary")


def text_hash() -> Column:
    """Return the first 16 bytes of the text's SHA-256 digest, used to avoid shuffling the full text."""
    return substring(unhex(sha2(text_bytes(), 256)), 1, 16)


def word_count() -> Column:
    return regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("long")


def in_fold(fold: int, num_folds: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string, modulo ``num_folds``, is ``fold``; false if null."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {name.lower() for name in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name


def lookup_join(df: DataFrame, join_key: Column, lookup: DataFrame) -> DataFrame:
    """Left-join ``df`` to ``lookup``, whose first column must be a unique key. Unmatched rows get nulls."""
    key_col = unique_column_name(df, "key")
    keyed = df.withColumn(key_col, join_key).drop(*lookup.columns[1:])
    return keyed.join(
        lookup.withColumnRenamed(lookup.columns[0], key_col), key_col, "left"
    ).drop(key_col)


def bloom_lookup_join(df: DataFrame, join_key: Column, lookup: DataFrame) -> DataFrame:
    """Run ``lookup_join`` with a Bloom filter to avoid shuffling unmatched rows.

    Intended for wide rows, many of them unmatched, and a lookup table that grows with the input.
    Only the filter, with one bit set per lookup key, is broadcast. Rows that it rejects skip the shuffle.
    All others are joined, so false positives affect performance but not correctness.
    """

    def slot_index(col_name: str) -> Column:
        return pmod(xxhash64(col_name), _FILTER_SLOTS)

    def bit_mask(col_name: str) -> Column:
        return call_function(
            "shiftleft", lit(1).cast("long"), pmod(F.hash(col_name), 64)
        )

    key_field, *value_fields = lookup.schema
    key_col = unique_column_name(df, "own")
    bits_col = unique_column_name(df, "bits")
    bloom = lookup.groupBy(slot_index(key_field.name).alias("slot")).agg(
        bit_or(bit_mask(key_field.name)).alias(bits_col)
    )
    probed = lookup_join(
        df.withColumn(key_col, join_key), slot_index(key_col), broadcast(bloom)
    ).drop(*lookup.columns[1:])
    may_match = zeroifnull(bits_col).bitwiseAND(bit_mask(key_col)) != 0
    joined = lookup_join(probed.filter(may_match), col(key_col), lookup.hint("merge"))
    null_cols = {field.name: lit(None) for field in value_fields}
    return joined.union(probed.filter(~may_match).withColumns(null_cols)).drop(
        key_col, bits_col
    )


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample up to ``max_examples`` documents by ``doc_id`` hash and return their ``text`` and ``label``.

    ``labels`` has ``doc_id`` and ``label``. Nulls and labels without a document are ignored. Texts are
    deduplicated and their labels averaged, so that a large group of duplicates counts as one example.
    """
    valid_labels = labels.select("doc_id", col("label").cast("double")).dropna()
    mean_labels = (
        semi_join(valid_labels, docs, ["doc_id"])
        .groupBy("doc_id")
        .agg(avg("label").alias("label"))
    )
    sampled = mean_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(max_examples)
    examples = docs.select("doc_id", text_or_empty().alias("text")).join(
        broadcast(sampled), "doc_id"
    )
    return (
        first_per_group(examples, ["doc_id"], "text")
        .groupBy("text")
        .agg(avg("label").alias("label"))
    )
