"""Toxicity scoring with weak supervision.

Lexicon and regex labelling functions vote on every document. A generative label model estimates their
accuracies and correlations from the whole corpus and converts the votes into posterior labels. A logistic
regression trained on those labels scores the texts, also using terms that no labelling function covers.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import Matrices
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    arrow_udf,
    avg,
    coalesce,
    col,
    count_if,
    lit,
    posexplode,
    sequence,
    transform,
    zeroifnull,
)

from quoteloom.llm.batches import annotate
from quoteloom.llm.corpus import sample_labelled_documents
from quoteloom.llm.label_model import LabelModel, fit_label_model
from quoteloom.llm.lexicons import build_term_matcher, mine_terms
from quoteloom.llm.workspace import Workspace
from quoteloom.operators.joins import join_aggregate

# English seed terms. Terms in other languages are mined from the labelled documents.
SEED_LEXICONS = {
    "insults": (
        "cretin*",
        "dimwit*",
        "dumbass*",
        "idiot*",
        "imbecil*",
        "moron*",
        "stupid",
    ),
    "contempt": (
        "clown",
        "clowns",
        "disgusting",
        "loser",
        "losers",
        "pathetic",
        "worthless",
    ),
    "dehumanising": (
        "filth",
        "lowlife*",
        "scum",
        "scumbag*",
        "subhuman*",
        "trash",
        "vermin",
    ),
    "profanity": (
        "asshole*",
        "bastard*",
        "bitch*",
        "bullshit*",
        "fuck*",
        "motherfuck*",
        "shit",
        "shitty",
    ),
    "hostility": (
        "drop dead",
        "go to hell",
        "hate you",
        "kill yourself",
        "screw you",
        "shut up",
    ),
}

# Regular expressions in RE2 syntax. Matching time is linear in the text length.
SEED_PATTERNS = {
    "name_calling": r"(?i)\byou(?:'re| are) (?:such an?|nothing but|a (?:complete|total|little))\b",
    "threat": r"(?i)\b(?:will|'ll|gonna|going to) (?:beat|destroy|hurt|kill) you\b",
    "exclusion": r"(?i)\b(?:people like you|your kind|go back to where)\b",
    "masked_word": r"(?i)\b(?:f[*#@]+c?k|sh[*#!1]t|b[*#!1]tch|a[$*]{2}hole|[i1]d[i1]0t|m0r[o0]n)",
}

# Counts of all distinct vote patterns are collected to the driver: up to 2 ** n for n labelling functions.
MAX_LABELLING_FUNCTIONS = 20
# Kinds of mined term, indexed by wildcard count, and the number of labelling functions for each kind.
_MINED_LABELLING_FUNCTIONS = (("words", 5), ("stems", 2), ("stem_families", 2))
_DEFAULT_LOG_ODDS = -4.0


@dataclass(frozen=True)
class LabellingFunctions:
    lexicons: Mapping[str, Sequence[str]]
    patterns: Mapping[str, str]

    @property
    def names(self) -> list[str]:
        return [*self.lexicons, *self.patterns]

    def features(self, texts: list[str], terms: Sequence[str] = ()) -> list[list[int]]:
        """Return each text's active feature indices. Labelling functions are indexed first, then ``terms``."""
        term_to_ids: dict[str, list[int]] = {
            term: [idx] for idx, term in enumerate(terms, len(self.names))
        }
        for lf_idx, lexicon in enumerate(self.lexicons.values()):
            for term in lexicon:
                term_to_ids.setdefault(term, []).append(lf_idx)
        match_terms = build_term_matcher(list(term_to_ids))
        feature_ids = list(term_to_ids.values())
        matches = [
            {idx for term_idx in match_terms(text) for idx in feature_ids[term_idx]}
            for text in texts
        ]
        text_array = pa.array(texts, pa.large_string())
        for lf_idx, pattern in enumerate(self.patterns.values(), len(self.lexicons)):
            for row in pc.indices_nonzero(
                pc.match_substring_regex(text_array, pattern)
            ).to_pylist():
                matches[row].add(lf_idx)
        return [sorted(features) for features in matches]


@dataclass(frozen=True)
class ToxicityModel:
    voters: LabellingFunctions
    label_model: LabelModel
    seeds: LabellingFunctions
    terms: list[str]
    weights: (
        np.ndarray
    )  # coefficients for the seed labelling functions, followed by the terms
    intercept: float


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    max_terms: int = 1024,
    seeds: LabellingFunctions = LabellingFunctions(SEED_LEXICONS, SEED_PATTERNS),
) -> ToxicityModel:
    """Fit a model on a corpus and any number of ``labels``, each a ``doc_id`` with a ``label`` of 0 or 1.

    Votes are counted over all documents. Lexicons are mined from at most ``max_examples`` documents with a
    supplied label, and the classifier is fitted on at most that many with a posterior label (see
    ``sample_labelled_documents``). Without labels, only the ``seeds`` are used as labelling functions.
    """
    max_seeds = MAX_LABELLING_FUNCTIONS - sum(
        count for _, count in _MINED_LABELLING_FUNCTIONS
    )
    if not 1 <= len(seeds.names) <= max_seeds:
        raise ValueError(f"there must be 1 to {max_seeds} seed voters")
    with Workspace(docs.sparkSession, "toxicity") as workspace:
        labelled_docs = workspace.store(
            sample_labelled_documents(docs, labels, max_examples)
        )
        mined_terms = mine_terms(labelled_docs, max_terms)
        lfs = _add_mined_lexicons(seeds, mined_terms)
        votes = workspace.store(_apply_labelling_functions(docs, labels, lfs))
        label_model = _fit_label_model_from_votes(votes, len(lfs.names))
        examples = workspace.store(
            sample_labelled_documents(
                docs, _posterior_labels(votes, label_model), max_examples
            )
        )
        terms = sorted({*mined_terms, *mine_terms(examples, max_terms)})
        features_df = annotate(
            examples,
            lambda texts: zip(seeds.features(texts, terms)),
            "found array<int>",
        )
        label_sum = F.sum(col("label").cast("decimal(10,9)")).cast("double")
        grouped_df = features_df.groupBy("found").agg(
            F.count("*").alias("texts"), label_sum.alias("toxic")
        )
        weights, intercept = _fit_regression(
            workspace.store(grouped_df), len(seeds.names) + len(terms)
        )
    return ToxicityModel(lfs, label_model, seeds, terms, weights, intercept)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a toxicity ``score`` between 0 and 1, computed from the text alone and without a shuffle.

    Features are binary and weights are non-negative, so harmless text around an insult does not lower
    the score. Texts that match no feature, including null and empty ones, all get the minimum score.

    Each row is scored independently on its full text, so duplicates get the same score and empty input
    gives empty output. Input columns are preserved, except that an existing ``score`` is replaced.
    """

    def score_batch(texts: list[str]) -> Iterator[tuple]:
        weight_sums = [
            model.weights[indices].sum()
            for indices in model.seeds.features(texts, model.terms)
        ]
        return zip(1 / (1 + np.exp(-model.intercept - np.array(weight_sums))))

    return annotate(docs, score_batch, "score double")


def _add_mined_lexicons(
    seeds: LabellingFunctions, terms: list[str]
) -> LabellingFunctions:
    """Split terms round-robin into new labelling functions, so accuracy can be estimated from their agreement."""
    mined_lexicons = {
        f"mined_{kind}_{offset}": [
            term for term in terms if term.count("*") == num_wildcards
        ][offset::count]
        for num_wildcards, (kind, count) in enumerate(_MINED_LABELLING_FUNCTIONS)
        for offset in range(count)
    }
    non_empty_lexicons = {
        name: lexicon for name, lexicon in mined_lexicons.items() if lexicon
    }
    return LabellingFunctions({**seeds.lexicons, **non_empty_lexicons}, seeds.patterns)


def _apply_labelling_functions(
    docs: DataFrame, labels: DataFrame, lfs: LabellingFunctions
) -> DataFrame:
    """Return each document's ``votes`` as a bitmask, with its supplied ``label`` if it has one."""

    def encode_votes(texts: list[str]) -> Iterator[tuple]:
        return (
            (sum(1 << lf_idx for lf_idx in matched_lfs),)
            for matched_lfs in lfs.features(texts)
        )

    votes = annotate(docs.select("doc_id", "text"), encode_votes, "votes long").drop(
        "text"
    )
    mean_labels = labels.groupBy("doc_id").agg(
        avg(col("label").cast("double")).alias("label")
    )
    return join_aggregate(votes, mean_labels, ["doc_id"], "left")


def _fit_label_model_from_votes(votes: DataFrame, num_lfs: int) -> LabelModel:
    label = col("label")
    agg_exprs = F.sum(1 - label), F.sum(label), count_if(label.isNull())
    vote_counts = (
        votes.groupBy("votes")
        .agg(*map(zeroifnull, agg_exprs))
        .toArrow()
        .sort_by("votes")
    )
    bitmasks, negatives, positives, unlabelled = (
        column.to_numpy() for column in vote_counts.columns
    )
    return fit_label_model(
        _unpack_votes(bitmasks, num_lfs), negatives, positives, unlabelled
    )


def _posterior_labels(votes: DataFrame, model: LabelModel) -> DataFrame:
    @arrow_udf("double")
    def posterior(bitmasks: pa.Array) -> pa.Array:
        return pa.array(
            model.posterior(_unpack_votes(bitmasks.to_numpy(), len(model.parents)))
        )

    return votes.select("doc_id", coalesce("label", posterior("votes")).alias("label"))


def _unpack_votes(bitmasks: np.ndarray, num_lfs: int) -> np.ndarray:
    return np.column_stack([bitmasks >> lf_idx & 1 == 1 for lf_idx in range(num_lfs)])


def _fit_regression(
    grouped_df: DataFrame, num_features: int
) -> tuple[np.ndarray, float]:
    """Fit non-negative weights and an intercept, expanding soft labels into one weighted row per class."""
    num_texts, label_sum = grouped_df.agg(F.sum("texts"), F.sum("toxic")).first()
    if not num_texts:
        return np.zeros(num_features), _DEFAULT_LOG_ODDS
    if not 0 < label_sum < num_texts:
        return np.zeros(num_features), float(
            np.log((label_sum + 0.5) / (num_texts - label_sum + 0.5))
        )
    feature_indices = sequence(lit(0), lit(num_features - 1))
    indicators = transform(
        feature_indices, lambda idx: array_contains("found", idx).cast("double")
    )
    # There is at most one row per example, so one partition is enough. A fixed order makes the sums deterministic.
    train_df = (
        grouped_df.repartition(1)
        .sortWithinPartitions("found")
        .select(
            array_to_vector(indicators).alias("features"),
            posexplode(array(col("texts") - col("toxic"), "toxic")).alias(
                "label", "weight"
            ),
        )
    )
    estimator = LogisticRegression(
        weightCol="weight",
        regParam=0.1 / num_texts,
        standardization=False,
        lowerBoundsOnCoefficients=Matrices.dense(
            1, num_features, np.zeros(num_features)
        ),
        maxIter=60,
        tol=1e-5,
    )
    model = estimator.fit(train_df.filter("weight > 0"))
    return model.coefficients.toArray(), model.intercept
