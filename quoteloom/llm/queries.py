"""One query per corpus operator, each reading the tables in ``data_dir`` and returning per-document metrics."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    col,
    concat_ws,
    length,
    lit,
    sha2,
    size,
    transform,
)

from quoteloom.llm.corpus import in_fold, read_table, text_bytes
from quoteloom.llm.language import identify_languages, fit_language_model
from quoteloom.llm.minhash import SimilarityConfig
from quoteloom.llm.mixing import plan_mixture
from quoteloom.llm.near_duplicates import group_near_duplicates
from quoteloom.llm.neighbours import build_index, nearest_neighbours
from quoteloom.llm.packing import pack_batches
from quoteloom.llm.quality_classifier import fit_quality_model, score_quality
from quoteloom.llm.quality_rules import apply_quality_rules, calibrate_rules
from quoteloom.llm.repeats import remove_repeats
from quoteloom.llm.secret_scan import PATTERNS, RANDOM_KIND, find_secrets
from quoteloom.llm.tokens import Tokenizer
from quoteloom.llm.toxicity import fit_toxicity_model, score_toxicity

DECISION_THRESHOLD = 0.3


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and language spans, holding out 25% of documents from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(2, 4)
    predictions = identify_languages(docs, fit_language_model(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "lang_spans"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 400-byte substrings and return per-document counts and a hash of the remaining bytes.

    ``n_passage_words`` counts the words in repeated passages of over 50 words, whether or not they are removed.
    """
    n_bytes = length(text_bytes()).cast("long")
    n_passage_words = aggregate(
        "passages", lit(0), lambda acc, span: acc + span["stop"] - span["start"]
    )
    return remove_repeats(
        read_table(spark, data_dir, "documents"), passage_words=51
    ).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - length("kept_bytes")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
        n_passage_words.cast("long").alias("n_passage_words"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality from its labelled neighbours, holding out 20% of the labels."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(0, 5)
    model = fit_quality_model(
        docs, _read_training_labels(spark, data_dir, "quality", held_out)
    )
    return _to_predictions(score_quality(docs, model), held_out)


def training_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize all documents and pack the sequences into batches that minimize padding."""
    return pack_batches(read_table(spark, data_dir, "documents"), Tokenizer.from_file())


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and list each document's secrets, with a hash of the regex-based findings only."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        entries = transform(
            secrets,
            lambda span: concat_ws(":", span["kind"], span["start"], span["stop"]),
        )
        return array_join(entries, ",")

    return find_secrets(
        read_table(spark, data_dir, "documents"), whole_matches=True
    ).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERNS
        ),
        sha2(format_spans(filter_by_kind(*PATTERNS)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
        size(filter_by_kind(RANDOM_KIND)).cast("long").alias("n_random"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word statistics, compression ratios and whether it passes the quality rules."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return apply_quality_rules(docs, calibrate_rules(docs)).drop("text")


def near_copy_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents into connected components at 80% similarity of two-word shingles."""
    components = group_near_duplicates(
        read_table(spark, data_dir, "documents"), SimilarityConfig(shingle_words=2)
    )
    return components.select("doc_id", "n_shingles", "component_id", "kept")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index all embeddings and find the 10 nearest neighbours of each vector whose id is a multiple of 100."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        build_index(vectors), vectors.filter(col("vec_id") % 100 == 0)
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity using weak supervision, holding out 25% of the labels."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(2, 4)
    model = fit_toxicity_model(
        docs, _read_training_labels(spark, data_dir, "toxic", held_out)
    )
    return _to_predictions(score_toxicity(docs, model), held_out)


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled per document, with source weights cycling through 5, 2 and 1."""
    plan = plan_mixture(read_table(spark, data_dir, "documents"))
    sampled_words = col("size") * col("copies")
    return plan.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words.alias("taken"),
        "source",
        "copies",
    )


def _read_training_labels(
    spark: SparkSession, data_dir: str, label_col: str, held_out: Column
) -> DataFrame:
    labels = read_table(spark, data_dir, "labels")
    return labels.filter(~held_out).select("doc_id", col(label_col).alias("label"))


def _to_predictions(scored_docs: DataFrame, held_out: Column) -> DataFrame:
    predicted = (col("score") >= DECISION_THRESHOLD).cast("int")
    return scored_docs.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )
